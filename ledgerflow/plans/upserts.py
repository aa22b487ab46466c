"""Merging delivered export lines into the clean tables, and what the merges reveal.

Each merge job writes the merged table and the log of applied batches to a new
folder; a batch already in the log is skipped, so re-applying it changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.ledger import Ledger
from ledgerflow.operators.merge import insert_missing, replace_by_key, unapplied
from ledgerflow.operators.numbers import with_packed_ids, with_unpacked_ids
from ledgerflow.plans.sql_prelude import TABLES
from ledgerflow.sources.sinks import output_dir, write_result

TX_VALUES = ["block_hash", "time_s", "in_count", "out_count"]
OUTPUT_VALUES = ["amount_sat", "address"]
INPUT_KEY = ["txid", "prev_txid", "prev_n"]


def delivered_transactions(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("source") == "transactions")


def delivered_outputs(parsed: DataFrame) -> DataFrame:
    return parsed.where((F.col("source") == "vout") & F.col("n").isNotNull())


def delivered_inputs(parsed: DataFrame) -> DataFrame:
    return parsed.where((F.col("source") == "vin") & F.col("prev_n").isNotNull())


def merge_transactions(current: DataFrame, parsed: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """Transactions table (with last_batch_id) after delivered transaction lines replace rows by txid."""
    return replace_by_key(current, unapplied(delivered_transactions(parsed), applied), ["txid"], TX_VALUES)


def merge_outputs(current: DataFrame, parsed: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """Outputs table (with last_batch_id) after delivered output lines replace rows by outpoint."""
    merged = replace_by_key(current, unapplied(delivered_outputs(parsed), applied), ["txid", "n"], OUTPUT_VALUES)
    return merged.select("txid", "n", "amount_sat", "address", "last_batch_id")


def merge_inputs(current: DataFrame, parsed: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """Inputs table (with first_batch_id) after delivered spends not yet present are inserted."""
    return insert_missing(current, unapplied(delivered_inputs(parsed), applied), INPUT_KEY)


# Per table: the merge, the ledger's clean table it starts from, and the column naming a row's batch.
MERGES = {
    "transactions": (merge_transactions, "clean_transactions", "last_batch_id"),
    "outputs": (merge_outputs, "clean_outputs", "last_batch_id"),
    "inputs": (merge_inputs, "clean_inputs", "first_batch_id"),
}


def write_merge(
    spark: SparkSession, lg: Ledger, parsed: DataFrame, name: str, target: str, previous: str | None
) -> DataFrame:
    """Write `<target>/table` and `<target>/applied_batches`, continuing from the merge saved in `previous`."""
    merge, clean, batch_column = MERGES[name]
    batches = parsed.select("batch_id").distinct()
    if previous is None:
        applied = None
        current = getattr(lg.packed, clean).withColumn(batch_column, F.lit(None).cast("bigint"))
    else:
        applied = spark.read.parquet(f"{previous}/applied_batches")
        current = with_packed_ids(spark.read.parquet(f"{previous}/table"))
        batches = batches.union(applied).distinct()
    # Both sides are shuffled by transaction ids, which take half the room as bytes.
    write_result(with_unpacked_ids(merge(current, with_packed_ids(parsed), applied)), f"{target}/table")
    write_result(batches, f"{target}/applied_batches")
    return spark.read.parquet(f"{target}/table")


def write_merges(
    spark: SparkSession, lg: Ledger, parsed: DataFrame, target: str, previous: str | None = None
) -> None:
    """All three merges, each in a folder of `target` named for its table."""
    for name in MERGES:
        write_merge(spark, lg, parsed, name, f"{target}/{name}", f"{previous}/{name}" if previous else None)


def _upsert(spark, root, name, path, previous) -> DataFrame:
    lg = Ledger.of(spark, root)
    return write_merge(spark, lg, lg.parsed_lines, name, path or output_dir(spark, f"{name}_merged"), previous)


def upsert_transactions_from_batches(
    spark: SparkSession, root: str | Ledger, path: str | None = None, previous: str | None = None
) -> DataFrame:
    """Clean transactions merged with every delivered transaction line, the latest delivery winning.

    `previous` names the folder of an earlier merge to continue from; batches in its log are skipped.
    """
    return _upsert(spark, root, "transactions", path, previous)


def upsert_outputs_from_batches(
    spark: SparkSession, root: str | Ledger, path: str | None = None, previous: str | None = None
) -> DataFrame:
    """Clean outputs merged with every delivered output line by outpoint, the latest delivery winning.

    `previous` names the folder of an earlier merge to continue from; batches in its log are skipped.
    """
    return _upsert(spark, root, "outputs", path, previous)


def upsert_inputs_from_batches(
    spark: SparkSession, root: str | Ledger, path: str | None = None, previous: str | None = None
) -> DataFrame:
    """Clean inputs with every delivered spend not yet present inserted, tagged with its first batch.

    `previous` names the folder of an earlier merge to continue from; batches in its log are skipped.
    """
    return _upsert(spark, root, "inputs", path, previous)


def block_conflicts(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Transactions seen with more than one block, and the block the merged table keeps."""
    lg = Ledger.of(spark, root)
    seen = lg.transactions.select("txid", "block_hash").unionByName(
        delivered_transactions(lg.parsed_lines).select("txid", "block_hash")
    ).where(F.col("block_hash").isNotNull() & (F.col("block_hash") != ""))
    conflicts = seen.groupBy("txid").agg(F.countDistinct("block_hash").alias("blocks")).where(F.col("blocks") >= 2)
    start = lg.clean_transactions.withColumn("last_batch_id", F.lit(None).cast("bigint"))
    current = merge_transactions(start, lg.parsed_lines)
    return conflicts.join(current.select("txid", F.col("block_hash").alias("current_block")), "txid").select(
        "txid", "blocks", "current_block"
    )


# DuckDB statements of what the jobs above return, used by the tests.
_TX_MERGED = """
, latest AS (
  SELECT * FROM parsed_lines WHERE source = 'transactions'
  QUALIFY row_number() OVER (PARTITION BY txid ORDER BY batch_id DESC, line_id DESC) = 1),
merged AS (
  SELECT coalesce(l.txid, c.txid) AS txid,
         CASE WHEN l.txid IS NOT NULL THEN l.block_hash ELSE c.block_hash END AS block_hash,
         CASE WHEN l.txid IS NOT NULL THEN l.time_s ELSE c.time_s END AS time_s,
         CASE WHEN l.txid IS NOT NULL THEN l.in_count ELSE c.in_count END AS in_count,
         CASE WHEN l.txid IS NOT NULL THEN l.out_count ELSE c.out_count END AS out_count,
         l.batch_id AS last_batch_id
  FROM clean_tx c FULL JOIN latest l ON l.txid = c.txid)
"""
UPSERT_TRANSACTIONS_FROM_BATCHES_SQL = TABLES + _TX_MERGED + "SELECT * FROM merged"
UPSERT_OUTPUTS_FROM_BATCHES_SQL = TABLES + """
, latest AS (
  SELECT * FROM parsed_lines WHERE source = 'vout' AND n IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY txid, n ORDER BY batch_id DESC, line_id DESC) = 1)
SELECT coalesce(l.txid, c.txid) AS txid, coalesce(l.n, c.n) AS n,
       CASE WHEN l.txid IS NOT NULL THEN l.amount_sat ELSE c.amount_sat END AS amount_sat,
       CASE WHEN l.txid IS NOT NULL THEN l.address ELSE c.address END AS address,
       l.batch_id AS last_batch_id
FROM clean_outputs c FULL JOIN latest l ON l.txid = c.txid AND l.n = c.n
"""
UPSERT_INPUTS_FROM_BATCHES_SQL = TABLES + """
, d AS (SELECT txid, prev_txid, prev_n, min(batch_id) AS b FROM parsed_lines
        WHERE source = 'vin' AND prev_n IS NOT NULL GROUP BY 1, 2, 3)
SELECT coalesce(c.txid, d.txid) AS txid, coalesce(c.prev_txid, d.prev_txid) AS prev_txid,
       coalesce(c.prev_n, d.prev_n) AS prev_n, CASE WHEN c.txid IS NULL THEN d.b END AS first_batch_id
FROM clean_inputs c FULL JOIN d ON d.txid = c.txid AND d.prev_txid = c.prev_txid AND d.prev_n = c.prev_n
"""
BLOCK_CONFLICTS_SQL = TABLES + _TX_MERGED + """
, seen AS (
  SELECT txid, block_hash FROM transactions
  UNION ALL SELECT txid, block_hash FROM parsed_lines WHERE source = 'transactions')
SELECT s.txid, count(DISTINCT s.block_hash) AS blocks, any_value(m.block_hash) AS current_block
FROM seen s JOIN merged m ON m.txid = s.txid
WHERE s.block_hash IS NOT NULL AND s.block_hash <> ''
GROUP BY s.txid HAVING count(DISTINCT s.block_hash) >= 2
"""
