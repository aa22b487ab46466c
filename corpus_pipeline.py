"""From raw documents to token ids: one stage after another, each over all that its predecessor kept.

Every stage takes (spark, docs, folder) and returns a DataFrame.  `docs` has the
columns of the documents table, of which a stage uses doc_id and text; all
stages but the last return the same columns.  `folder` holds the other corpus
tables.  Null texts count as empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, decontaminate, quality_classifier, simhash, substring_dedup
from ledgerflow.llm.keys import OWN_KEYS, keyed_rows
from ledgerflow.operators.watch import bounded_broadcast
from ledgerflow.sources.sinks import output_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose most similar labelled documents are mostly marked bad."""
    model = quality_classifier.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_classifier.quality(model) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest doc_id of each near-duplicate group.

    Rows whose doc_id is null or shared are told apart by their texts and come after others; of equal rows one stays.
    """
    rows = keyed_rows(docs)
    found = simhash.near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"))
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct().checkpoint()
    kept = rows.join(first, "key", "left_semi")
    if not first.where(F.col("key") >= OWN_KEYS).isEmpty():
        once = kept.where(F.col("key") >= OWN_KEYS).dropDuplicates(["key"])
        kept = kept.where(F.col("key") < OWN_KEYS).unionByName(once)
    return kept.select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    given = docs.select("doc_id", "text", F.struct("*").alias("row"))
    cut = substring_dedup.remove_repeated_passages(given).where("n_removed = 0 or n_removed < n_words")
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cut.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, whether or not they have a doc_id of their own."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    rows = keyed_rows(docs)
    given = rows.select(F.col("key").alias("doc_id"), "row.text")
    found = decontaminate.find_contamination(given, items, output_dir(spark, "postings"))
    leaked = found.where("n_hit > 0").select(F.col("doc_id").alias("key")).distinct().checkpoint()
    return rows.join(bounded_broadcast(leaked), "key", "left_anti").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, token ids, their number, and whether they decode to exactly the text."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "ids", bpe.encode(ranks, F.col("text"))
    )
    intact = bpe.decode(ranks, F.col("ids")) == F.col("text").cast("binary")
    return encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), intact.alias("intact"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in `folder`.  Each stage's result is written to the shared folder and
    read again, so a lost executor never costs more than the stage it was in."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
