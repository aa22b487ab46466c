"""Ordering helpers: global top-k, full sorts and top-k within groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def by_amount(amount: str = "total_sat", key: str = "address") -> list[Column]:
    """Largest amount first, NULL last, ties by key ascending."""
    return [F.col(amount).desc_nulls_last(), F.col(key).asc()]


def sort_by_amount(df: DataFrame, amount: str = "total_sat", key: str = "address") -> DataFrame:
    """The whole result sorted by amount (largest first, NULL last), then key; a range-partitioned sort."""
    return df.orderBy(*by_amount(amount, key))


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first k rows in `order` (planned as a take-ordered, no full sort)."""
    return df.orderBy(*order).limit(k)


def ranked_top_k(df: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """Top k rows numbered 1..k; the numbering runs over the k rows only."""
    top = top_k(df, k, order)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """Top k rows of each group numbered 1..k.

    The row_number filter lets Spark keep only k rows per group on each map
    task before the shuffle, so a group holding most rows stays cheap.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)
