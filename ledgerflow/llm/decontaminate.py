"""Benchmark passages in training documents, found with a positional inverted index.

The index posts every place at which a document has a word that some test item
has too.  A window of test words is looked up by its rarest word; the
other words' postings, shifted by their offsets, then have to meet at the same place.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.watch import bounded_broadcast

WINDOW_WORDS = 10
# Stands for a missing doc_id inside the index, where ids are joined.
NO_ID = 2**63 - 1
# The end of each document is posted under this term, which is no word; its place is the number of words.
END = ""
# Most distinct test words that are looked up within the documents' rows.
TERMS_LIMIT = 100_000


def word_list(text: str = "text") -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased; none for null."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def test_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the items' words: words, items (sorted ids) and window, a number made from the words.

    An item of fewer than `size` words is one window; one without words has none.  A window has at most 64
    words, because its met places are kept as the bits of one number.
    """
    if not 1 <= size <= 64:
        raise ValueError(f"a window has 1 to 64 words, not {size}")
    words = items.select("item_id", word_list().alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1)))
    each = words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("all", i, size))).alias("words"))
    found = each.groupBy("words").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    return found.withColumn("window", F.xxhash64(F.array_join("words", " ")))


def _posted_runs(terms: list[str], shortest: int) -> Column:
    """The document's runs of at least `shortest` test words, each as the place before it and its words.

    Other words break the text into pieces that start with the breaking word's place.  The last
    piece posts END behind the last word.
    """
    words = word_list()
    marked = F.transform(words, lambda word, i: F.when(word.isin(terms), word).otherwise(F.concat(F.lit("\n"), i.cast("string"))))
    pieces = F.split(F.concat(F.lit("-1 "), F.array_join(marked, " ")), "\n")
    enough = rf"^[^ ]+( [^ ]+){{{shortest}}}"
    runs = F.filter(pieces, lambda piece: (F.length(piece) > 2 * shortest) & piece.rlike(enough))
    end = F.concat((F.size(words) - 1).cast("string"), F.lit(" "), F.lit(END))
    return F.array_append(F.transform(runs, lambda run: F.rtrim(run)), end)


def write_postings(documents: DataFrame, windows: DataFrame, path: str, phrases_only: bool = True) -> None:
    """Index `documents` (doc_id, text) for the words of `windows`: term, doc_id and place.

    Each task indexes its own documents, so nothing is shuffled and a frequent
    word is nowhere gathered.  A phrase lies in an unbroken run of test words;
    with `phrases_only`, shorter runs than the shortest window are not
    posted.  Searches for nearby words need all postings, which are also
    written when there are more than TERMS_LIMIT test words.
    """
    doc_id = F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id")
    terms = windows.select(F.explode("words").alias("term")).distinct()
    listed = [row[0] for row in terms.limit(TERMS_LIMIT + 1).collect()] if phrases_only else []
    if phrases_only and len(listed) <= TERMS_LIMIT:
        shortest = windows.select(F.min(F.size("words"))).first()[0] or 1
        runs = documents.select(doc_id, F.explode(_posted_runs(listed, shortest)).alias("run"))
        parts = runs.select("doc_id", F.split("run", " ").alias("parts"))
        places = parts.select("doc_id", F.col("parts")[0].cast("int").alias("before"), F.posexplode("parts").alias("i", "term"))
        postings = places.where("i > 0").select("term", "doc_id", (F.col("before") + F.col("i")).alias("place"))
    else:
        end = documents.sparkSession.range(1).select(F.lit(END).alias("term"))
        places = documents.select(doc_id, F.posexplode(F.array_append(word_list(), END)).alias("place", "term"))
        postings = places.join(bounded_broadcast(terms.unionByName(end)), "term").select("term", "doc_id", "place")
    postings.sortWithinPartitions("term").write.parquet(path)


def _ranked_terms(postings: DataFrame, windows: DataFrame) -> DataFrame:
    """The words of each window, rarest first: window and `terms`, an array of (count, offset, term)."""
    counts = postings.groupBy("term").agg(F.count(F.lit(1)).alias("count"))
    placed = windows.select("window", F.size("words").alias("size"), F.posexplode("words").alias("offset", "term"))
    ranked = (
        placed.join(counts, "term")
        .groupBy("window", "size")
        .agg(F.sort_array(F.collect_list(F.struct("count", "offset", "term"))).alias("terms"))
    )
    # A window with a word that no document has occurs nowhere.
    return ranked.where(F.size("terms") == F.col("size")).drop("size")


def phrase_matches(postings: DataFrame, windows: DataFrame) -> DataFrame:
    """Every place where a document has a window's words in a row: doc_id, start, window."""
    ranked = _ranked_terms(postings, windows).checkpoint()
    rarest = ranked.select("window", F.col("terms")[0]["term"].alias("term"), F.col("terms")[0]["offset"].alias("offset"))
    found = (
        postings.join(bounded_broadcast(rarest), "term")
        .select("doc_id", (F.col("place") - F.col("offset")).alias("start"), "window")
        .where("start >= 0")
        .distinct()
        .checkpoint()
    )
    # Postings of documents without a candidate are dropped while they are read, if the candidates are few.
    near = postings.join(bounded_broadcast(found.select("doc_id").distinct()), "doc_id", "left_semi")
    expected = (
        found.join(bounded_broadcast(ranked), "window")
        .select("doc_id", "start", "window", F.size("terms").alias("size"), F.explode("terms").alias("t"))
        .select("doc_id", "start", "window", "size", "t.offset", "t.term", (F.col("start") + F.col("t.offset")).alias("place"))
    )
    # Bits, not a count, so that a document given twice doesn't count twice.
    met = F.bit_or(F.expr("shiftleft(1L, offset)"))
    return (
        expected.join(near, ["doc_id", "place", "term"])
        .groupBy("doc_id", "start", "window", "size")
        .agg(met.alias("met"))
        .where(F.bit_count("met") == F.col("size"))
        .select("doc_id", "start", "window")
    )


def proximity_matches(postings: DataFrame, windows: DataFrame, terms: int = 4, within: int = 20) -> DataFrame:
    """Looser matches: doc_id, place and window where a window's `terms` rarest distinct words all
    occur at most `within` words from a place of the rarest one, in any order."""
    rare = _ranked_terms(postings, windows).select(
        "window", F.slice(F.array_distinct(F.transform("terms", lambda t: t["term"])), 1, terms).alias("rare")
    )
    first = postings.join(rare.withColumn("term", F.col("rare")[0]), "term").select("doc_id", "place", "window", "rare")
    wanted = first.select("doc_id", "place", "window", F.size("rare").alias("size"), F.explode("rare").alias("term"))
    other = postings.select("doc_id", "term", F.col("place").alias("at"))
    return (
        wanted.join(other, ["doc_id", "term"])
        .where(F.abs(F.col("at") - F.col("place")) <= within)
        .groupBy("doc_id", "place", "window", "size")
        .agg(F.count_distinct("term").alias("met"))
        .where("met = size")
        .select("doc_id", "place", "window")
    )


def find_contamination(documents: DataFrame, items: DataFrame, path: str, size: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, and items, the sorted item_ids with a window in it.

    n_hit counts the document's words inside any occurrence of a window.  The
    index is written to `path`, which must not exist.  Null and empty texts have no words; rows that share
    a doc_id are searched as one document and each get its result.  Other columns are ignored.
    """
    spark: SparkSession = documents.sparkSession
    windows = test_windows(items, size).checkpoint()
    write_postings(documents, windows, path)
    postings = spark.read.parquet(path)
    matches = phrase_matches(postings.where(F.col("term") != END), windows)
    described = matches.join(
        bounded_broadcast(windows.select("window", "items", F.size("words").alias("size"))), "window"
    ).checkpoint()
    places = described.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("place"))
    hits = places.distinct().groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit"))
    found = described.select("doc_id", F.explode("items").alias("item")).groupBy("doc_id").agg(F.collect_set("item").alias("items"))
    lengths = postings.where(F.col("term") == END).select("doc_id", F.col("place").cast("long").alias("n_words"))
    return lengths.join(hits.join(found, "doc_id"), "doc_id", "left").select(
        F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.sort_array("items"), F.array().cast("array<long>")).alias("items"),
    )
