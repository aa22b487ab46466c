"""Keys that tell rows apart whose doc_id is missing or shared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.watch import bounded_broadcast

# Keys of rows without a doc_id of their own start here, above every doc_id.
OWN_KEYS = 1 << 61


def hashed_key(*columns: Column | str, start: int = OWN_KEYS) -> Column:
    """A number from `start`, a power of two, to below twice that, made from the columns' values."""
    return F.xxhash64(*columns).bitwiseAND(F.lit(start - 1)).bitwiseOR(F.lit(start))


def keyed_rows(documents: DataFrame) -> DataFrame:
    """(key, row): every row as a struct, with a key for use in place of its doc_id.

    The key is the doc_id (below 2**61) if it is filled and no other row has it.
    Other rows get one made from doc_id and text, so only rows equal in both
    share a key.  Finding the shared ids reads and shuffles nothing but ids.
    """
    ids = documents.where("doc_id is not null").groupBy(F.col("doc_id").alias("shared"))
    shared = ids.count().where("count > 1").select("shared").checkpoint()
    rows = documents.select(F.struct("*").alias("row"))
    own = F.col("row.doc_id").isNull() | F.col("shared").isNotNull()
    key = F.when(own, hashed_key("row.doc_id", "row.text")).otherwise(F.col("row.doc_id").cast("long"))
    return rows.join(bounded_broadcast(shared), F.col("row.doc_id") == F.col("shared"), "left").select(key.alias("key"), "row")
