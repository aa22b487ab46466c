"""Small aggregations with the result conventions the jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, key: Column | str, name: str = "count") -> DataFrame:
    """Rows per key (partial counts combined map-side, then merged)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """One row holding the row count (0 for no rows)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def sum_amounts(df: DataFrame, amount: str = "amount_sat", name: str = "total_sat") -> DataFrame:
    """One row holding the sum of `amount`, NULLs skipped, 0 when nothing is summed."""
    return df.agg(F.coalesce(F.sum(amount), F.lit(0).cast("bigint")).alias(name))


def sum_by_address(df: DataFrame, amount: Column | str = "amount_sat", name: str = "total_sat") -> DataFrame:
    """(address, total) with NULLs skipped; NULL when every amount of an address is NULL."""
    return df.groupBy("address").agg(F.sum(amount).alias(name))


def count_addresses(df: DataFrame, name: str = "addresses") -> DataFrame:
    """One row holding the exact number of distinct non-NULL addresses."""
    return df.agg(F.countDistinct("address").alias(name))
