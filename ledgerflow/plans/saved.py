"""Saving a job's result and handing back the saved table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from ledgerflow.sources.sinks import output_dir, write_result


def save_and_reload(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    path: str | None = None,
    order: list[Column] | None = None,
) -> DataFrame:
    """Write `df` (sorted by `order` when given) to a new folder and read it back.

    Reading the written files back also cuts the lineage: later use of the
    result never recomputes the job.
    """
    target = path or output_dir(spark, name)
    write_result(df.orderBy(*order) if order else df, target)
    back = spark.read.parquet(target)
    return back.orderBy(*order) if order else back
