"""The text operators applied to a folder of corpus tables.

Every function takes (spark, folder) and returns one row per input row or
document, with long texts reduced to digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    bpe,
    decontaminate,
    quality_classifier,
    quality_rules,
    simhash,
    source_audit,
    substring_dedup,
    toxicity,
    url_filter,
    warc,
    whitening,
    word_bpe,
)
from ledgerflow.llm.labelled import held_out
from ledgerflow.sources.sinks import output_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    return url_filter.filter_urls(_table(spark, folder, "pages"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict for every document."""
    return quality_rules.judge_quality(_table(spark, folder, "documents"))


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and describe each capture."""
    path = output_dir(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    fields = F.col("metadata.fields")
    return warc.assemble_captures(warc.read_records(spark, path, payloads=False)).select(
        fields["page-id"].cast("long").alias("page_id"),
        F.coalesce("response.block_bytes", fields["payload-bytes"].cast("long")).alias("payload_bytes"),
        F.coalesce("response.block_digest", "response.header_digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        fields["refers-to-page"].cast("long").alias("refers_to"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality score of every document, fitted without the held-out fold's labels."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality_classifier.fit_quality(documents, labels.where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), quality_classifier.quality(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again and digest both.

    `tokenizer` is the folder of the rank file; by default the one named by TOKENIZER_DIR.
    """
    ranks = bpe.read_ranks(os.path.join(tokenizer or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = _table(spark, folder, "documents").select("doc_id", bpe.encode(ranks, F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(ranks, F.col("ids")), 256).alias("decoded_sha256"),
    )


def document_word_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document with the lower-casing word-end vocabulary, write the ids out again and digest both.

    `tokenizer` is the folder of the vocabulary file; by default the one named by TOKENIZER_DIR.
    """
    vocabulary = word_bpe.Vocabulary(os.path.join(tokenizer or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = _table(spark, folder, "documents").select("doc_id", word_bpe.encode(vocabulary, F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(word_bpe.decode(vocabulary, F.col("ids")).cast("binary"), 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, fitted without the held-out fold's labels."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit_toxicity(documents, labels.where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document as repeated passages, and a digest of those kept."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontaminate.find_contamination(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), output_dir(spark, "postings")
    )
    listed = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(listed.cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the sixteen leading whitened components."""
    found = whitening.whiten_embeddings(_table(spark, folder, "embeddings"), output_dir(spark, "distinct-embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return source_audit.audit_sources(_table(spark, folder, "documents"), output_dir(spark, "source-terms"))
