"""Conversations as training windows with a loss mask.

Each turn is written as `<s>[INST] role [/INST]text</s>`.  Control strings
inside roles and texts get a backslash, which reading takes away again.  Long
conversations are cut at turns by prefix sums of their tokens: every window
opens with the conversation's system turn and a little history, and only
assistant texts that no earlier window has taught count for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tokens of new turns in a window, and of the history repeated before them.
SPAN_TOKENS = 1_024
HISTORY_TOKENS = 256
HISTORY_TURNS = 2
# What a turn's marks cost.
TURN_TOKENS = 8

OPEN, CLOSE, END = "<s>[INST] ", " [/INST]", "</s>"
CONTROL = r"(/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of each control string, escaped ones included."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def estimated_tokens(text: Column) -> Column:
    """Four UTF-8 bytes to a token, the usual rule of thumb for byte-level vocabularies."""
    return F.ceil(F.octet_length(text) / 4)


def format_conversations(
    conversations: DataFrame,
    span_tokens: int = SPAN_TOKENS,
    history_tokens: int = HISTORY_TOKENS,
    history_turns: int = HISTORY_TURNS,
    tokens=estimated_tokens,
) -> DataFrame:
    """Windows of each conversation (conv_id, turn, role, text).

    Returns conv_id, window (ascending), text, repeated_turns (how many turns at
    the start an earlier window holds too) and loss_spans (array of start and
    length in characters, from 1).  New turns of a window have at most `span_tokens`
    tokens, unless a single turn has more; a turn is never cut.  Turns are
    ordered by turn, then role and text; null roles and texts are empty, and repeated rows are
    turns of their own.  Other columns are ignored.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("body")
    ).withColumn("tokens", tokens(F.col("body")) + TURN_TOKENS)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    is_system = (F.col("place") == 1) & (F.col("role") == "system")
    # Whole turns inside one stretch of `span_tokens` share a window; a turn across two stretches has its own.
    stretch = F.floor(F.col("start") / span_tokens)
    crosses = (F.floor((F.col("end") - 1) / span_tokens) > stretch).cast("long")
    placed = (
        turns.withColumn("place", F.row_number().over(order))
        .withColumn("end", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("start", F.col("end") - F.col("tokens"))
        .withColumn("window", 2 * stretch + crosses)
    )
    own = F.struct("window", "place", F.lit(False).alias("repeated"), "role", "body")
    copies = [own]
    for ahead in range(1, history_turns + 1):
        # This turn is history of the window that opens `ahead` turns later, if that is near enough.
        target = F.lead("window", ahead).over(order)
        opens = target != (F.lead("window", ahead - 1).over(order) if ahead > 1 else F.col("window"))
        near = F.lead("start", ahead).over(order) - F.col("start") <= history_tokens
        copies.append(
            F.when(opens & near & ~is_system, F.struct(target.alias("window"), "place", F.lit(True).alias("repeated"), "role", "body"))
        )
    system = F.first(F.when(is_system, F.col("body")), ignorenulls=True).over(order)
    opening = F.col("window") != F.lag("window").over(order)
    copies.append(
        F.when(
            opening & system.isNotNull(),
            F.struct("window", F.lit(0).alias("place"), F.lit(True).alias("repeated"), F.lit("system").alias("role"), system.alias("body")),
        )
    )
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(CLOSE))
    inside = Window.partitionBy("conv_id", "window").orderBy("place")
    pieces = (
        placed.select("conv_id", F.array(*copies).alias("copies"))
        .select("conv_id", F.explode(F.array_compact("copies")).alias("t"))
        .select("conv_id", "t.*")
        .withColumn("head", head)
        .withColumn("body", escape(F.col("body")))
        .withColumn("piece", F.concat("head", "body", F.lit(END)))
        .withColumn("upto", F.sum(F.length("piece")).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    )
    first = F.col("upto") - F.length("piece") + F.length("head") + 1
    taught = (F.col("role") == "assistant") & ~F.col("repeated")
    span = F.when(taught, F.struct(first.cast("long").alias("start"), F.length("body").cast("long").alias("length")))
    return (
        pieces.select("conv_id", "window", "repeated", F.struct("place", "piece").alias("p"), span.alias("span"))
        .groupBy("conv_id", "window")
        .agg(
            F.array_join(F.transform(F.sort_array(F.collect_list("p")), lambda p: p["piece"]), "").alias("text"),
            F.count_if("repeated").alias("repeated_turns"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """The conversations back from their windows: conv_id, turns (array of role and text),
    taught (array of the texts under the loss mask), both in order, and formatted_chars."""
    pieces = F.filter(F.split("text", END), lambda piece: piece != "")
    fresh = F.slice(pieces, F.col("repeated_turns").cast("int") + 1, F.greatest(F.size(pieces), F.lit(1)))
    role = lambda piece: F.substring_index(piece, CLOSE, 1)
    turns = F.transform(
        fresh,
        lambda piece: F.struct(
            unescape(F.substring(role(piece), len(OPEN) + 1, F.length(piece))).alias("role"),
            unescape(F.substring(piece, F.length(role(piece)) + len(CLOSE) + 1, F.length(piece))).alias("text"),
        ),
    )
    masked = F.transform(
        "loss_spans", lambda s: unescape(F.substring(F.col("text"), s["start"].cast("int"), s["length"].cast("int")))
    )
    read = windows.select(
        "conv_id", F.length("text").alias("chars"), F.struct("window", turns.alias("turns"), masked.alias("taught")).alias("w")
    )
    ordered = F.sort_array(F.collect_list("w"))
    return (
        read.groupBy("conv_id")
        .agg(ordered.alias("w"), F.sum("chars").alias("formatted_chars"))
        .select("conv_id", F.flatten("w.turns").alias("turns"), F.flatten("w.taught").alias("taught"), "formatted_chars")
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back and digest what was read, one row per conversation."""
    shown = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    taught = F.array_join("taught", "")
    return read_turns(format_conversations(conversations)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(shown, "")).alias("turns_sha256"),
        F.length(taught).cast("long").alias("loss_chars"),
        digest(taught).alias("loss_sha256"),
        "formatted_chars",
    )
