"""Merging delivered rows into keyed tables.

Applying deliveries one by one in (batch_id, line_id) order, each replacing the
row with its key, ends with the latest delivery of every key.  So a merge is
one aggregation of the deliveries (latest per key) and one full outer join
with the current table, both keyed the same way and therefore co-partitioned.
A log of applied batch ids makes re-applying a batch a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(delivered: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """The latest delivery (greatest batch_id, then line_id) of each key, with its batch_id."""
    best = F.max(F.struct("batch_id", "line_id", *values))
    return delivered.groupBy(*key).agg(best.alias("b")).select(
        *key, *[F.col(f"b.{v}").alias(v) for v in values], F.col("b.batch_id").alias("last_batch_id")
    )


def replace_by_key(current: DataFrame, delivered: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """`current` (key, values..., last_batch_id) after the deliveries replace or insert rows by key."""
    latest = latest_per_key(delivered, key, values).select(
        *key, *[F.col(v).alias(f"_new_{v}") for v in values + ["last_batch_id"]], F.lit(True).alias("_hit")
    )
    merged = current.join(latest, key, "full")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return merged.select(
        *key,
        *[F.when(hit, F.col(f"_new_{v}")).otherwise(F.col(v)).alias(v) for v in values + ["last_batch_id"]],
    )


def insert_missing(current: DataFrame, delivered: DataFrame, key: list[str]) -> DataFrame:
    """`current` (key..., first_batch_id) plus delivered keys not yet present, with their first batch.

    Keys already present keep their row unchanged.
    """
    firsts = delivered.groupBy(*key).agg(F.min("batch_id").alias("_first"))
    marked = current.withColumn("_present", F.lit(True))
    merged = marked.join(firsts, key, "full")
    present = F.coalesce(F.col("_present"), F.lit(False))
    return merged.select(
        *key, F.when(present, F.col("first_batch_id")).otherwise(F.col("_first")).alias("first_batch_id")
    )


def unapplied(delivered: DataFrame, applied_batches: DataFrame | None) -> DataFrame:
    """Deliveries whose batch is not in the applied-batch log."""
    if applied_batches is None:
        return delivered
    return delivered.join(applied_batches.select("batch_id"), "batch_id", "left_anti")
