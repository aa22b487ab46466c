"""Ledger-wide building blocks over the clean tables.

Clean outputs are unique per outpoint and clean inputs per spend, so resolving
an input matches at most one output.  Per-transaction summaries are
aggregated by txid before they meet the (txid-keyed) clean transactions, which
lets Spark join co-partitioned sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import is_coinbase_input
from ledgerflow.operators.trace import OUTPOINT, outpoint_side, spendable


def spend_edges(clean_outputs: DataFrame, clean_inputs: DataFrame) -> DataFrame:
    """(txid, n, address, amount_sat, spent_by): each clean output with each clean input spending it."""
    spends = spendable(clean_inputs).select(
        F.col("prev_txid").alias("txid"), F.col("prev_idx").alias("n"), F.col("txid").alias("spent_by")
    )
    return clean_outputs.join(spends, ["txid", "n"]).select("txid", "n", "address", "amount_sat", "spent_by")


def spent_outpoints(clean_inputs: DataFrame) -> DataFrame:
    """Distinct outpoints (txid, n) named by some clean input."""
    return spendable(clean_inputs).select(
        F.col("prev_txid").alias("txid"), F.col("prev_idx").alias("n")
    ).distinct()


def spent_at(clean_inputs: DataFrame, times: DataFrame) -> DataFrame:
    """(txid, n, spent, spent_s): every outpoint that an input names, spent = true, and its earliest known spending time."""
    spends = spendable(clean_inputs).join(times, "txid", "left")
    return spends.groupBy(F.col("prev_txid").alias("txid"), F.col("prev_idx").alias("n")).agg(
        F.lit(True).alias("spent"), F.min("time_s").alias("spent_s")
    )


def with_spent_flag(clean_outputs: DataFrame, clean_inputs: DataFrame) -> DataFrame:
    """Clean outputs with `spent`: whether some clean input resolves to the output."""
    return flagged(clean_outputs, spent_outpoints(clean_inputs))


def flagged(clean_outputs: DataFrame, spent: DataFrame) -> DataFrame:
    """Clean outputs with `spent`: whether the distinct outpoints `spent` (txid, n) name the output."""
    flags = spent.withColumn("spent", F.lit(True))
    return clean_outputs.join(flags, ["txid", "n"], "left").select(
        *clean_outputs.columns, F.coalesce(F.col("spent"), F.lit(False)).alias("spent")
    )


def unspent_outputs(clean_outputs: DataFrame, clean_inputs: DataFrame) -> DataFrame:
    """Clean outputs no clean input resolves to."""
    return clean_outputs.join(spent_outpoints(clean_inputs), ["txid", "n"], "left_anti").select(
        *clean_outputs.columns
    )


def resolved_inputs(clean_inputs: DataFrame, clean_outputs: DataFrame) -> DataFrame:
    """Clean inputs joined to the clean output each spends: (txid, prev_txid, prev_n, address, amount_sat)."""
    return (
        spendable(clean_inputs)
        .join(outpoint_side(clean_outputs, "address", "amount_sat"), OUTPOINT)
        .drop("prev_idx")
    )


def tx_senders(clean_inputs: DataFrame, clean_outputs: DataFrame) -> DataFrame:
    """Distinct (txid, sender): addresses of the outputs a transaction's inputs resolve to.

    Dealt out by transaction, as tx_recipients are, so that meeting them by txid shuffles neither side again.
    """
    senders = resolved_inputs(clean_inputs, clean_outputs).select("txid", F.col("address").alias("sender"))
    return senders.repartition("txid").distinct()


def tx_recipients(clean_outputs: DataFrame) -> DataFrame:
    """(txid, recipient, amount_sat): a transaction's clean outputs summed per address (NULL skipped)."""
    paid = clean_outputs.select("txid", F.col("address").alias("recipient"), "amount_sat")
    return paid.repartition("txid").groupBy("txid", "recipient").agg(F.sum("amount_sat").alias("amount_sat"))


def pair_flows(senders: DataFrame, recipients: DataFrame) -> DataFrame:
    """Flows from each sender to each recipient, counted once per transaction.

    Rows are (sender, recipient, tx_count, total_sat).  Each transaction pairs
    its distinct senders with its recipients; the pair rows are the result's
    own grain and are reduced at once by a partial aggregation.
    """
    return (
        senders.join(recipients, "txid")
        .groupBy("sender", "recipient")
        .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount_sat").alias("total_sat"))
    )


def counterparties(clean_inputs: DataFrame, clean_outputs: DataFrame) -> DataFrame:
    """(address, senders, recipients): how many distinct addresses funded payments to each address, and how many it paid.

    Every address with an output has a row.  Each distinct pair is found once and counts for both its ends.
    """
    pairs = (
        tx_senders(clean_inputs, clean_outputs)
        .join(tx_recipients(clean_outputs), "txid")
        .select("sender", "recipient")
        .distinct()
    )
    none, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    ends = pairs.select(F.inline(F.array(
        F.struct(F.col("recipient").alias("address"), one.alias("senders"), none.alias("recipients")),
        F.struct(F.col("sender").alias("address"), none.alias("senders"), one.alias("recipients")),
    )))
    everyone = clean_outputs.select("address", none.alias("senders"), none.alias("recipients"))
    return ends.unionByName(everyone).groupBy("address").agg(
        F.sum("senders").alias("senders"), F.sum("recipients").alias("recipients")
    )


def outputs_per_tx(clean_outputs: DataFrame) -> DataFrame:
    """(txid, outputs, output_sat, output_nulls) per transaction."""
    return clean_outputs.groupBy("txid").agg(
        F.count(F.lit(1)).alias("outputs"),
        F.sum("amount_sat").alias("output_sat"),
        F.count(F.when(F.col("amount_sat").isNull(), 1)).alias("output_nulls"),
    )


def inputs_per_tx(clean_inputs: DataFrame, clean_outputs: DataFrame) -> DataFrame:
    """(txid, inputs, resolved, input_sat, input_nulls, coinbase) per spending transaction."""
    resolved = (
        spendable(clean_inputs)
        .join(outpoint_side(clean_outputs, "amount_sat").withColumn("hit", F.lit(True)), OUTPOINT, "left")
        .drop("prev_idx")
    )
    everything = resolved.unionByName(
        clean_inputs.where(~F.col("prev_n").between(-(2**31), 2**31 - 1)).select(
            "prev_txid", "prev_n", "txid",
            F.lit(None).cast("bigint").alias("amount_sat"), F.lit(None).cast("boolean").alias("hit"),
        )
    )
    return everything.groupBy("txid").agg(
        F.count(F.lit(1)).alias("inputs"),
        F.count(F.col("hit")).alias("resolved"),
        F.sum("amount_sat").alias("input_sat"),
        F.count(F.when(F.col("hit") & F.col("amount_sat").isNull(), 1)).alias("input_nulls"),
        F.max(is_coinbase_input("prev_txid")).alias("coinbase"),
    )


def tx_times(clean_transactions: DataFrame) -> DataFrame:
    """(txid, time_s) of clean transactions."""
    return clean_transactions.select("txid", "time_s")
