"""A bounded sample of labelled documents, from which the classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import utf8


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text as bytes, label) of at most about `rows` labelled documents.

    The sample is the labelled rows of smallest hashed doc_id, so it is the same on
    every run.  Rows with a null id or label teach nothing and are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    return documents.select("doc_id", utf8().alias("text")).join(F.broadcast(sample), "doc_id")


def labelled_features(documents: DataFrame, labels: DataFrame, label: str, rows: int, features) -> list:
    """(doc_id, label, features of the text) of the sampled documents; only these features reach the driver."""
    found = labelled_texts(documents, labels, label, rows)
    return sorted(found.select("doc_id", "label", features(F.col("text"))).collect(), key=lambda r: (r[0], r[1]))


def held_out(doc_id: str = "doc_id", folds: int = 3, fold: int = 1) -> Column:
    """Whether a document belongs to the fold kept from training, by the CRC-32 of its id's text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))
