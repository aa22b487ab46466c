"""Every watched address at once: receipts, senders, destinations, flows and first funders.

The watchlist is a small hand-kept table.  It is joined to ledger rows with a
broadcast only after its size has been checked, so the hot addresses it names
(an exchange receives about a tenth of all outputs) never become a shuffle key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import utc_month
from ledgerflow.ledger import Ledger
from ledgerflow.operators import ledger as ops
from ledgerflow.operators.rank import by_amount, top_k_per_group
from ledgerflow.operators.trace import OUTPOINT, outpoint_side, spending_inputs, spendable
from ledgerflow.operators.watch import bounded_broadcast
from ledgerflow.plans.sql_prelude import TABLES

def _watched(lg: Ledger, *cols: str) -> DataFrame:
    return bounded_broadcast(lg.watched.select("address", *cols))


def watchlist_addresses(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """One row per watched address (trimmed, braced) with its category, label and first listing."""
    return Ledger.of(spark, root).watched.select("address", "category", "label", "listed_at", "entries")


def watchlist_receipts(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Per watched address: outputs paid to it and total received (loaded rows, repeats included)."""
    lg = Ledger.of(spark, root)
    watched = _watched(lg, "category")
    paid = lg.outputs.join(watched.select("address"), "address").groupBy("address").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("amount_sat").alias("total_sat")
    )
    zero = F.lit(0).cast("bigint")
    return watched.join(paid, "address", "left").select(
        "address", "category",
        F.coalesce("receipts", zero).alias("receipts"),
        F.coalesce("total_sat", zero).alias("total_sat"),
    )


def watchlist_top_senders(spark: SparkSession, root: str | Ledger, k: int = 10) -> DataFrame:
    """The top k senders by spent input value for every watched address, ranked 1..k."""
    lg = Ledger.of(spark, root)
    watched = _watched(lg).withColumnRenamed("address", "watched")
    pays = lg.outputs.join(watched, F.col("address") == F.col("watched")).groupBy("txid", "watched").agg(
        F.count(F.lit(1)).alias("pay_rows")
    )
    per_outpoint = (
        spendable(lg.inputs).join(pays, "txid")
        .groupBy("watched", *OUTPOINT)
        .agg(F.sum("pay_rows").alias("w"))
    )
    credits = (
        per_outpoint.join(outpoint_side(lg.outputs, "address", "amount_sat"), OUTPOINT)
        .groupBy("watched", F.col("address").alias("sender"))
        .agg(F.sum(F.col("amount_sat") * F.col("w")).alias("total_sat"))
    )
    return top_k_per_group(credits, ["watched"], k, by_amount("total_sat", "sender")).select(
        "watched", "rank", "sender", "total_sat"
    )


def watchlist_onward_destinations(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Onward destinations of every watched address, credited as in the single-address forward trace."""
    lg = Ledger.of(spark, root)
    watched = _watched(lg).withColumnRenamed("address", "watched")
    pays = lg.outputs.join(watched, F.col("address") == F.col("watched")).groupBy("watched", "txid", "n").agg(
        F.sum("amount_sat").alias("pay_sat")
    )
    spends = spending_inputs(pays, lg.inputs).groupBy("watched", "spent_by").agg(F.sum("pay_sat").alias("credit"))
    dest = spends.join(lg.outputs.select(F.col("txid").alias("spent_by"), F.col("address").alias("destination")), "spent_by")
    return dest.groupBy("watched", "destination").agg(F.sum("credit").alias("total_sat"))


def watchlist_flows(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Value moving in one hop between watched addresses, counted once per transaction."""
    lg = Ledger.of(spark, root)
    watched = _watched(lg)
    senders = ops.tx_senders(lg.clean_inputs, lg.clean_outputs).join(
        watched.withColumnRenamed("address", "sender"), "sender"
    )
    recipients = ops.tx_recipients(lg.clean_outputs.join(watched, "address"))
    return ops.pair_flows(senders, recipients).select(
        F.col("sender").alias("from_address"), F.col("recipient").alias("to_address"), "tx_count", "total_sat"
    )


def _monthly_receipts(lg: Ledger) -> DataFrame:
    watched = _watched(lg)
    dated = lg.clean_outputs.join(watched, "address").join(ops.tx_times(lg.clean_transactions), "txid")
    return dated.groupBy("address", utc_month("time_s").alias("month")).agg(
        F.count(F.lit(1)).alias("outputs"),
        F.coalesce(F.sum("amount_sat"), F.lit(0).cast("bigint")).alias("total_sat"),
    )


def watchlist_monthly_receipts(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Monthly outputs and value received by each watched address (UTC months)."""
    return _monthly_receipts(Ledger.of(spark, root))


def category_monthly_inflow(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Monthly value received by watched addresses, totalled per watchlist category."""
    lg = Ledger.of(spark, root)
    monthly = _monthly_receipts(lg).join(lg.watched.select("address", "category"), "address")
    return (
        monthly.where(F.col("category").isNotNull())
        .groupBy("category", "month")
        .agg(
            F.count(F.lit(1)).alias("addresses"),
            F.sum("outputs").alias("outputs"),
            F.sum("total_sat").alias("total_sat"),
        )
    )


def watchlist_first_funders(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Each watched address's earliest paying transaction and the addresses whose outputs funded it."""
    lg = Ledger.of(spark, root)
    watched = _watched(lg)
    pays = (
        lg.clean_outputs.join(watched, "address")
        .join(ops.tx_times(lg.clean_transactions), "txid")
        .groupBy("address", "txid", "time_s")
        .agg(F.sum("amount_sat").alias("paid_sat"))
    )
    first = pays.groupBy("address").agg(F.min(F.struct("time_s", "txid", "paid_sat")).alias("f")).select(
        "address", "f.txid", "f.time_s", "f.paid_sat"
    )
    # One row per watched address, so this side is bounded like the watchlist.
    funders = (
        ops.resolved_inputs(lg.clean_inputs.join(bounded_broadcast(first.select("txid")), "txid"), lg.clean_outputs)
        .groupBy("txid")
        .agg(F.array_sort(F.collect_set("address")).alias("funders"))
    )
    return first.join(funders, "txid", "left").select(
        "address", "txid", "time_s", "paid_sat",
        F.coalesce("funders", F.array().cast("array<string>")).alias("funders"),
    )


# DuckDB statements of what the jobs above return, used by the tests.
WATCHLIST_ADDRESSES_SQL = TABLES + "SELECT address, category, label, listed_at, entries FROM watched"
WATCHLIST_RECEIPTS_SQL = TABLES + """
SELECT w.address, w.category,
       (SELECT count(*) FROM outputs o WHERE o.address = w.address) AS receipts,
       (SELECT CAST(coalesce(sum(amount_sat), 0) AS BIGINT) FROM outputs o WHERE o.address = w.address) AS total_sat
FROM watched w
"""
WATCHLIST_TOP_SENDERS_SQL = TABLES + """
SELECT watched, CAST(row_number() OVER (PARTITION BY watched ORDER BY total_sat DESC NULLS LAST, sender) AS INTEGER) AS rank,
       sender, total_sat
FROM (SELECT p.address AS watched, s.address AS sender, CAST(sum(s.amount_sat) AS BIGINT) AS total_sat
      FROM outputs p JOIN inputs i ON i.txid = p.txid
      JOIN outputs s ON s.txid = i.prev_txid AND CAST(s.n AS BIGINT) = i.prev_n
      WHERE p.address IN (SELECT address FROM watched) GROUP BY 1, 2)
QUALIFY rank <= 10
"""
WATCHLIST_ONWARD_DESTINATIONS_SQL = TABLES + """
SELECT p.address AS watched, d.address AS destination, CAST(sum(p.amount_sat) AS BIGINT) AS total_sat
FROM outputs p JOIN inputs i ON i.prev_txid = p.txid AND i.prev_n = CAST(p.n AS BIGINT)
JOIN outputs d ON d.txid = i.txid
WHERE p.address IN (SELECT address FROM watched) GROUP BY 1, 2
"""
WATCHLIST_FLOWS_SQL = TABLES + """
, f AS (SELECT DISTINCT i.txid, o.address AS a FROM clean_inputs i
        JOIN clean_outputs o ON o.txid = i.prev_txid AND o.n = i.prev_n
        WHERE o.address IN (SELECT address FROM watched)),
r AS (SELECT txid, address AS b, sum(amount_sat) AS amt FROM clean_outputs
      WHERE address IN (SELECT address FROM watched) GROUP BY txid, address)
SELECT a AS from_address, b AS to_address, count(*) AS tx_count, CAST(sum(amt) AS BIGINT) AS total_sat
FROM f JOIN r USING (txid) GROUP BY a, b
"""
_MONTHLY_RECEIPTS = """
SELECT o.address, strftime(make_timestamp(t.time_s * 1000000), '%Y-%m') AS month, count(*) AS outputs,
       CAST(coalesce(sum(o.amount_sat), 0) AS BIGINT) AS total_sat
FROM clean_outputs o JOIN clean_tx t ON t.txid = o.txid
WHERE o.address IN (SELECT address FROM watched) GROUP BY 1, 2
"""
WATCHLIST_MONTHLY_RECEIPTS_SQL = TABLES + _MONTHLY_RECEIPTS
CATEGORY_MONTHLY_INFLOW_SQL = TABLES + f"""
SELECT w.category, m.month, count(*) AS addresses, CAST(sum(m.outputs) AS BIGINT) AS outputs,
       CAST(sum(m.total_sat) AS BIGINT) AS total_sat
FROM ({_MONTHLY_RECEIPTS}) m JOIN watched w ON w.address = m.address
WHERE w.category IS NOT NULL GROUP BY 1, 2
"""
WATCHLIST_FIRST_FUNDERS_SQL = TABLES + """
, pays AS (
  SELECT o.address, o.txid, t.time_s, CAST(sum(o.amount_sat) AS BIGINT) AS paid_sat
  FROM clean_outputs o JOIN clean_tx t ON t.txid = o.txid
  WHERE o.address IN (SELECT address FROM watched) GROUP BY 1, 2, 3),
first AS (SELECT * FROM pays QUALIFY row_number() OVER (PARTITION BY address ORDER BY time_s, txid) = 1)
SELECT f.address, f.txid, f.time_s, f.paid_sat,
       coalesce((SELECT list_sort(list(DISTINCT o.address)) FROM clean_inputs i
                 JOIN clean_outputs o ON o.txid = i.prev_txid AND o.n = i.prev_n WHERE i.txid = f.txid),
                CAST([] AS VARCHAR[])) AS funders
FROM first f
"""
