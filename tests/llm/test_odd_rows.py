"""Rows whose doc_id is missing or shared, and columns named like the operators' own.  All texts are made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from ledgerflow.llm import simhash, substring_dedup

RNG = random.Random(11)


def prose(n: int) -> str:
    return " ".join("".join(RNG.choice("abcdefgh") for _ in range(5)) for _ in range(n))


PASSAGE, LONG, SHORT, OTHER, TWICE = prose(40), prose(200), prose(30), prose(60), prose(50)
ROWS = [
    (1, f"{prose(20)} {PASSAGE}", 7),
    (None, LONG, 7),
    (None, SHORT, 7),
    (None, f"{PASSAGE} {OTHER}", 7),
    (5, f"{prose(300)}", 7),
    (5, f"{prose(25)}", 7),
    (6, TWICE, 7),
    (6, TWICE, 7),
    (None, None, 7),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, n_words int").repartition(4)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_passages_are_cut_from_the_right_rows(docs):
    found = {(r.doc_id, r.text): (r.n_words, r.n_removed) for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert found[None, OTHER] == (100, 40)
    assert found[None, LONG] == (200, 0) and found[None, SHORT] == (30, 0) and found[None, ""] == (0, 0)
    assert {n for (i, _), n in found.items() if i == 5} == {(300, 0), (25, 0)}
    assert found[6, TWICE] == (50, 0)


def test_near_duplicates_link_through_rows_without_a_doc_id(spark):
    # Fingerprint zero, and texts that only rows without a doc_id have.
    given = [(None, LONG), (None, LONG), (3, None), (None, ""), (9, SHORT), (None, SHORT)]
    found = simhash.near_duplicates(spark.createDataFrame(given, "doc_id long, text string"))
    assert rows(found.select("doc_id", "component_id")) == sorted(
        [(None, None), (None, None), (3, 3), (None, 3), (9, 9), (None, 9)], key=str
    )


def test_stages_keep_clean_rows_and_their_columns(spark, docs, scratch):
    spark.createDataFrame([(1, LONG)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    single = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert rows(single) == sorted(set(ROWS), key=str)
    cut = corpus_pipeline.cut_repeated_passages(spark, single, scratch)
    expected = {(i, OTHER if t and OTHER in t else t or "", n) for i, t, n in ROWS}
    assert cut.columns == docs.columns and rows(cut) == sorted(expected, key=str)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, cut, scratch)
    assert rows(clean) == sorted((r for r in expected if r[1] != LONG), key=str)
    none = docs.limit(0)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages, corpus_pipeline.drop_benchmark_leaks):
        assert stage(spark, none, scratch).count() == 0
