"""Digests of whole folders.  The text is made up for this test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import decontaminate, queries
from tests.conftest import table_dir


def test_kept_words_keep_a_last_word_that_looks_like_a_line_end(spark, scratch):
    texts = [" one  two \x85", "\u2028", "three\n\u2029 ", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows.write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r.kept_sha256 for r in queries.documents_without_repeats(spark, scratch).collect()}
    words = ["one two \x85", "\u2028", "three \u2029", ""]
    assert got == {i: hashlib.sha256(w.encode()).hexdigest() for i, w in enumerate(words)}


def test_windows_too_long_to_match_are_refused(spark):
    items = spark.createDataFrame([(1, "word " * 80)], "item_id long, text string")
    with pytest.raises(ValueError, match="64 words"):
        decontaminate.test_windows(items, 70)


def test_toxicity_is_found_in_every_language(spark):
    """Documents kept from fitting, at the query's own threshold."""
    root = table_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    scored = queries.document_toxicity(spark, root).where("held_out").join(labels, "doc_id")
    rows = scored.join(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang"), "doc_id").groupBy("lang").agg(
        F.sum("toxic").alias("toxic"), F.expr("sum(toxic * predicted)").alias("found"), F.sum("predicted").alias("marked")
    ).collect()
    print(sorted(map(tuple, rows)))
    assert all(r.found >= 0.8 * r.toxic for r in rows)
    assert sum(r.found for r in rows) >= 0.9 * sum(r.toxic for r in rows)
    assert sum(r.found for r in rows) >= 0.95 * sum(r.marked for r in rows)
