"""Data-quality reports: unreadable amounts, duplicates, double spends, orphans, odd recipients, late and replayed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import is_coinbase_input, join_fields, strip_trailing_cr
from ledgerflow.ledger import Ledger
from ledgerflow.functions import INT_MAX, INT_MIN
from ledgerflow.operators.trace import OUTPOINT, outpoint_side, spendable
from ledgerflow.plans.sql_prelude import TABLES


def _null_counts(rows: DataFrame, origin: str) -> DataFrame:
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("amount_sat").isNull(), 1)).alias("null_amounts"),
        F.count(F.when(F.col("n").isNull(), 1)).alias("null_index"),
    ).select(F.lit(origin).alias("origin"), "rows", "null_amounts", "null_index")


def null_amount_report(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Loaded outputs whose amount or index could not be read, from the export and from delivered lines."""
    lg = Ledger.of(spark, root)
    delivered = lg.parsed_lines.where(F.col("source") == "vout")
    return _null_counts(lg.outputs, "btc_vout").unionByName(_null_counts(delivered, "export_lines"))


def double_spends(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Outpoints that more than one transaction claims to spend, with the spenders sorted.

    One aggregation per outpoint counts and lists the spenders (clean inputs
    are distinct, so each spender appears once); a list is a single txid for
    almost every outpoint.  Coinbase inputs, which share one outpoint, are
    left out before the shuffle.
    """
    ins = Ledger.of(spark, root).clean_inputs.where(~is_coinbase_input())
    return (
        ins.groupBy("prev_txid", "prev_n")
        .agg(F.count(F.lit(1)).alias("c"), F.sort_array(F.collect_list("txid")).alias("spenders"))
        .where(F.col("c") >= 2)
        .select("prev_txid", "prev_n", "spenders")
    )


def orphan_inputs(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Clean inputs (not coinbase) whose spent output is absent from the export."""
    lg = Ledger.of(spark, root)
    ins = lg.clean_inputs.where(~is_coinbase_input())
    unresolved = spendable(ins).join(outpoint_side(lg.clean_outputs), OUTPOINT, "left_anti")
    # An index outside the 32-bit range names no output at all.
    impossible = ins.where(~F.col("prev_n").between(INT_MIN, INT_MAX))
    return unresolved.select("txid", "prev_txid", "prev_n").unionByName(
        impossible.select("txid", "prev_txid", "prev_n")
    )


def duplicate_rows(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Export rows stored more than once (all fields equal, NULL equal to NULL), with their copy counts."""
    lg = Ledger.of(spark, root)
    parts = []
    for origin, df in (("btc_tx", lg.raw_transactions), ("btc_vout", lg.raw_outputs), ("btc_vin", lg.raw_inputs)):
        cols = df.columns
        parts.append(
            df.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(F.lit(origin).alias("origin"), join_fields(*cols).alias("content"), "copies")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def nonstandard_outputs(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Exported outputs whose recipient is empty, holds several keys, or is long raw script text."""
    raw = Ledger.of(spark, root).raw_outputs
    key = F.col("public_key")
    kind = (
        F.when(key == "", "empty")
        .when(key.contains(","), "multi")
        .when(F.length(key) > 40, "long")
    )
    rows = raw.where(key.isNotNull() & (key != "publicKey")).withColumn("kind", kind).where(F.col("kind").isNotNull())
    return rows.groupBy("kind").agg(F.count(F.lit(1)).alias("outputs"), F.min("hash").alias("examples_hash"))


def late_lines_report(spark: SparkSession, root: str | Ledger, late_after_hours: float = 2.0) -> DataFrame:
    """Per delivery batch: transaction lines, how many arrived late relative to their time, and the worst delay."""
    tx = Ledger.of(spark, root).parsed_lines.where(F.col("source") == "transactions")
    delay_us = F.unix_micros("arrived_at") - F.col("time_s") * 1_000_000
    return tx.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("tx_lines"),
        F.count(F.when(delay_us > int(late_after_hours * 3_600_000_000), 1)).alias("late_lines"),
        F.max(delay_us / 3_600_000_000.0).alias("max_delay_hours"),
    )


def replayed_lines(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Lines delivered more than once, with their first and last delivery batches."""
    lines = Ledger.of(spark, root).export_lines.select(
        "source", strip_trailing_cr("line").alias("line"), "batch_id"
    ).where(~F.col("line").rlike(r"^\s*$"))
    return (
        lines.groupBy("source", "line")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
        .where(F.col("deliveries") >= 2)
    )


# DuckDB statements of what the jobs above return, used by the tests.
NULL_AMOUNT_REPORT_SQL = TABLES + """
SELECT 'btc_vout' AS origin, count(*) AS rows, count(*) FILTER (WHERE amount_sat IS NULL) AS null_amounts,
       count(*) FILTER (WHERE n IS NULL) AS null_index FROM outputs
UNION ALL
SELECT 'export_lines', count(*), count(*) FILTER (WHERE amount_sat IS NULL), count(*) FILTER (WHERE n IS NULL)
FROM parsed_lines WHERE source = 'vout'
"""
DOUBLE_SPENDS_SQL = TABLES + """
SELECT prev_txid, prev_n, list_sort(list(txid)) AS spenders
FROM clean_inputs WHERE prev_txid <> repeat('0', 64)
GROUP BY prev_txid, prev_n HAVING count(DISTINCT txid) >= 2
"""
ORPHAN_INPUTS_SQL = TABLES + """
SELECT i.txid, i.prev_txid, i.prev_n FROM clean_inputs i
WHERE i.prev_txid <> repeat('0', 64)
  AND NOT EXISTS (SELECT 1 FROM clean_outputs o WHERE o.txid = i.prev_txid AND o.n = i.prev_n)
"""
DUPLICATE_ROWS_SQL = """
SELECT 'btc_tx' AS origin,
       concat_ws(',', coalesce(tx_hash, ''), coalesce(blockhash, ''), coalesce(time, ''),
                 coalesce(tx_in_count, ''), coalesce(tx_out_count, '')) AS content, count(*) AS copies
FROM btc_tx GROUP BY tx_hash, blockhash, time, tx_in_count, tx_out_count HAVING count(*) >= 2
UNION ALL
SELECT 'btc_vout', concat_ws(',', coalesce(hash, ''), coalesce(value, ''), coalesce(n, ''), coalesce(public_key, '')),
       count(*)
FROM btc_vout GROUP BY hash, value, n, public_key HAVING count(*) >= 2
UNION ALL
SELECT 'btc_vin', concat_ws(',', coalesce(txid, ''), coalesce(tx_hash, ''), coalesce(vout, '')), count(*)
FROM btc_vin GROUP BY txid, tx_hash, vout HAVING count(*) >= 2
"""
NONSTANDARD_OUTPUTS_SQL = """
SELECT kind, count(*) AS outputs, min(hash) AS examples_hash FROM (
  SELECT hash, CASE WHEN public_key = '' THEN 'empty' WHEN contains(public_key, ',') THEN 'multi'
                    WHEN length(public_key) > 40 THEN 'long' END AS kind
  FROM btc_vout WHERE public_key IS NOT NULL AND public_key <> 'publicKey')
WHERE kind IS NOT NULL GROUP BY kind
"""
LATE_LINES_REPORT_SQL = TABLES + """
SELECT batch_id, count(*) AS tx_lines,
       count(*) FILTER (WHERE epoch(arrived_at) - time_s > 7200) AS late_lines,
       max((epoch(arrived_at) - time_s) / 3600.0) AS max_delay_hours
FROM parsed_lines WHERE source = 'transactions' GROUP BY batch_id
"""
REPLAYED_LINES_SQL = """
SELECT source, line, count(*) AS deliveries, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM (SELECT source, regexp_replace(line, '\\r$', '') AS line, batch_id FROM export_lines)
WHERE NOT regexp_matches(line, '^\\s*$')
GROUP BY source, line HAVING count(*) >= 2
"""
