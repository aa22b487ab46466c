"""The hand-kept watchlist as one row per watched address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import normalise_address


# Largest watchlist joined by broadcast; a longer list is joined by shuffle.
BROADCAST_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """`df` marked for broadcast only when it holds at most `limit` rows (counted first)."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def watchlist_entries(watchlist: DataFrame) -> DataFrame:
    """One row per normalised address: category, label, first listing and entries merged.

    Addresses are trimmed and given the braces they lack.  category is the
    trimmed, lower-cased category of the earliest-listed entry that has one;
    label likewise (ties by label).  listed_at is the earliest listing.
    """
    category = F.lower(F.regexp_replace("category", r"^\s+|\s+$", ""))
    entries = watchlist.select(
        normalise_address("address").alias("address"),
        F.col("label"),
        category.alias("category"),
        F.col("listed_at"),
    )
    first_category = F.min(F.when(F.col("category").isNotNull(), F.struct("listed_at", "label", "category")))
    first_label = F.min(F.when(F.col("label").isNotNull(), F.struct("listed_at", "label")))
    return entries.groupBy("address").agg(
        first_category.getField("category").alias("category"),
        first_label.getField("label").alias("label"),
        F.min("listed_at").alias("listed_at"),
        F.count(F.lit(1)).alias("entries"),
    )
