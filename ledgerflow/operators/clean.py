"""Reduce loaded rows to one row per key: the clean tables the ledger-wide analyses use.

Each reduction is a single hash aggregation with map-side combine, so repeated
rows (even a group of copies holding a large share of a table) collapse before
the shuffle.

Loaded outputs and inputs always have their ids.  Saying so here, before the
aggregation, spares joins on the ids a filter of their own: all uses of a clean
table in one job then have the same plan, and Spark shuffles its rows once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_transactions(transactions: DataFrame) -> DataFrame:
    """One row per txid.

    Among rows of one txid the kept row has a non-empty block hash first, then
    the greatest time, block hash, input count and output count (NULL lowest).
    The kept row is always one of the loaded rows.
    """
    has_block = F.coalesce(F.col("block_hash") != "", F.lit(False))
    best = F.max(
        F.struct(
            has_block.alias("has_block"),
            F.col("time_s"),
            F.col("block_hash"),
            F.col("in_count"),
            F.col("out_count"),
        )
    )
    return transactions.groupBy("txid").agg(best.alias("b")).select(
        "txid", "b.block_hash", "b.time_s", "b.in_count", "b.out_count"
    )


def dedup_outputs(outputs: DataFrame) -> DataFrame:
    """One row per outpoint (txid, n), for rows with a readable index.

    Differing rows of one outpoint resolve to the greatest amount (NULL lowest),
    then the greatest address.
    """
    best = F.max(F.struct(F.col("amount_sat"), F.col("address")))
    return (
        outputs.where(F.col("txid").isNotNull() & F.col("n").isNotNull())
        .groupBy("txid", "n")
        .agg(best.alias("b"))
        .select("txid", "n", "b.amount_sat", "b.address")
    )


def dedup_inputs(inputs: DataFrame) -> DataFrame:
    """Distinct spends (txid, prev_txid, prev_n) with a readable index; coinbase inputs stay."""
    named = F.col("txid").isNotNull() & F.col("prev_txid").isNotNull()
    return inputs.where(named & F.col("prev_n").isNotNull()).select("txid", "prev_txid", "prev_n").distinct()
