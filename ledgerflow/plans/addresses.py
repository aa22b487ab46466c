"""Address-level views of the whole ledger: totals, balances, reuse, counterparties and flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import utc_month, utc_timestamp
from ledgerflow.ledger import Ledger
from ledgerflow.operators import ledger as ops
from ledgerflow.operators.rank import by_amount, ranked_top_k
from ledgerflow.operators.sketch import heavy_hitters
from ledgerflow.plans.sql_prelude import TABLES


def received_totals(clean_outputs: DataFrame) -> DataFrame:
    """(address, outputs, total_sat) over clean outputs; total 0 when every amount is NULL."""
    return clean_outputs.groupBy("address").agg(
        F.count(F.lit(1)).alias("outputs"),
        F.coalesce(F.sum("amount_sat"), F.lit(0).cast("bigint")).alias("total_sat"),
    )


def address_received_totals(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Outputs and total value received by every address (exact text; the empty address counts)."""
    return received_totals(Ledger.of(spark, root).clean_outputs)


def top_receivers(spark: SparkSession, root: str | Ledger, k: int = 100) -> DataFrame:
    """The k addresses that received the most value, ranked 1..k (ties by address)."""
    totals = received_totals(Ledger.of(spark, root).clean_outputs)
    return ranked_top_k(totals, k, by_amount()).select("rank", "address", "outputs", "total_sat")


def spend_edges(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Every spent output with the transaction that spends it: the ledger's edge list."""
    lg = Ledger.of(spark, root)
    return ops.spend_edges(lg.clean_outputs, lg.clean_inputs)


def utxo_set(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Clean outputs that no clean input spends: the unspent set at the end of the export."""
    lg = Ledger.of(spark, root)
    return ops.unspent_outputs(lg.clean_outputs, lg.clean_inputs)


def balances(clean_outputs: DataFrame, clean_inputs: DataFrame) -> DataFrame:
    """(address, received_sat, spent_sat, balance_sat, unspent_outputs) per address."""
    flagged = ops.with_spent_flag(clean_outputs, clean_inputs)
    zero = F.lit(0).cast("bigint")
    return (
        flagged.groupBy("address")
        .agg(
            F.coalesce(F.sum("amount_sat"), zero).alias("received_sat"),
            F.coalesce(F.sum(F.when(F.col("spent"), F.col("amount_sat"))), zero).alias("spent_sat"),
            F.count(F.when(~F.col("spent"), 1)).alias("unspent_outputs"),
        )
        .select(
            "address", "received_sat", "spent_sat",
            (F.col("received_sat") - F.col("spent_sat")).alias("balance_sat"),
            "unspent_outputs",
        )
    )


def address_balances(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Received, spent and remaining value of every address at the end of the export."""
    lg = Ledger.of(spark, root)
    return balances(lg.clean_outputs, lg.clean_inputs)


def address_first_last_seen(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """When each address was first and last paid (UTC), and in how many transactions."""
    lg = Ledger.of(spark, root)
    paid = lg.clean_outputs.join(ops.tx_times(lg.clean_transactions), "txid")
    return paid.groupBy("address").agg(
        utc_timestamp(F.min("time_s")).alias("first_seen"),
        utc_timestamp(F.max("time_s")).alias("last_seen"),
        F.countDistinct("txid").alias("tx_count"),
    )


def address_reuse_histogram(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """How many addresses were paid exactly once, twice and so on."""
    totals = received_totals(Ledger.of(spark, root).clean_outputs)
    return totals.groupBy("outputs").agg(F.count(F.lit(1)).alias("addresses"))


def address_pair_flows(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Flows from each funding address to each recipient, counted once per transaction."""
    lg = Ledger.of(spark, root)
    return ops.pair_flows(
        ops.tx_senders(lg.clean_inputs, lg.clean_outputs), ops.tx_recipients(lg.clean_outputs)
    )


def address_counterparties(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Per address: distinct addresses that funded transactions paying it, and that it paid onward."""
    lg = Ledger.of(spark, root).packed
    return ops.counterparties(lg.clean_inputs, lg.clean_outputs)


def balance_history_monthly(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Per address and month: received, spent, net and running balance.

    An output is received in the month of its transaction and spent in the
    month of the earliest transaction spending it; events without a time, and
    NULL amounts, are left out.
    """
    lg = Ledger.of(spark, root)
    times = ops.tx_times(lg.clean_transactions)
    outputs = lg.clean_outputs.where(F.col("amount_sat").isNotNull())
    received = outputs.join(times, "txid").select(
        "address", utc_month("time_s").alias("month"),
        F.col("amount_sat").alias("received"), F.lit(None).cast("bigint").alias("spent"),
    )
    first_spend = (
        ops.spend_edges(outputs, lg.clean_inputs)
        .join(times.withColumnRenamed("txid", "spent_by"), "spent_by")
        .groupBy("txid", "n", "address", "amount_sat")
        .agg(F.min("time_s").alias("time_s"))
    )
    spent = first_spend.select(
        "address", utc_month("time_s").alias("month"),
        F.lit(None).cast("bigint").alias("received"), F.col("amount_sat").alias("spent"),
    )
    zero = F.lit(0).cast("bigint")
    monthly = received.unionByName(spent).groupBy("address", "month").agg(
        F.coalesce(F.sum("received"), zero).alias("received_sat"),
        F.coalesce(F.sum("spent"), zero).alias("spent_sat"),
    )
    running = Window.partitionBy("address").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    net = F.col("received_sat") - F.col("spent_sat")
    return monthly.select(
        "address", "month", "received_sat", "spent_sat", net.alias("net_sat"),
        F.sum(net).over(running).alias("balance_sat"),
    )


def approx_top_receivers(spark: SparkSession, root: str | Ledger, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Addresses receiving at least `support` of all clean outputs, found in one pass with bounded memory.

    Counts come from mergeable frequent-items sketches and overcount by at most
    `error` of the clean output count.
    """
    hits = heavy_hitters(Ledger.of(spark, root).clean_outputs, "address", support, error)
    return hits.select(F.col("value").alias("address"), F.col("approx_count").alias("approx_outputs"))


def _latest_time(lg: Ledger) -> int | None:
    """The latest transaction time of the export (one scalar)."""
    return lg.clean_transactions.agg(F.max("time_s")).first()[0]


SECONDS_PER_YEAR = 365 * 86400


def utxo_age_histogram(spark: SparkSession, root: str | Ledger, as_of: int | None = None) -> DataFrame:
    """Unspent outputs and their value by whole years of age at `as_of` (default: the export's last time).

    Sizes dormant supply: how much of the unspent set has not moved for 0, 1, 2... years.
    Outputs without a transaction time, or created after `as_of`, are left out.
    """
    lg = Ledger.of(spark, root)
    at = as_of if as_of is not None else _latest_time(lg)
    dated = ops.unspent_outputs(lg.clean_outputs, lg.clean_inputs).join(ops.tx_times(lg.clean_transactions), "txid")
    aged = dated.where(F.col("time_s") <= F.lit(at)).withColumn(
        "age_years", F.floor((F.lit(at) - F.col("time_s")) / SECONDS_PER_YEAR).cast("int")
    )
    return aged.groupBy("age_years").agg(
        F.count(F.lit(1)).alias("outputs"),
        F.coalesce(F.sum("amount_sat"), F.lit(0).cast("bigint")).alias("total_sat"),
    )


def address_balance_as_of(spark: SparkSession, root: str | Ledger, as_of: int | None = None) -> DataFrame:
    """Received, spent and remaining value of every address at time `as_of` (default: the export's last time).

    An output counts as received when its transaction's time is at most
    `as_of`, and as spent when some transaction at most `as_of` spends it.
    NULL amounts are skipped; events without a time are left out.
    """
    lg = Ledger.of(spark, root).packed
    at = as_of if as_of is not None else _latest_time(lg)
    times = ops.tx_times(lg.clean_transactions)
    # Spends are dated before they meet the outputs, which then move once more only, to their own transaction's time.
    by_then = times.where(F.col("time_s") <= F.lit(at))
    spent = ops.spent_outpoints(lg.clean_inputs.join(by_then, "txid"))
    flagged = ops.flagged(lg.clean_outputs, spent).join(by_then, "txid")
    zero = F.lit(0).cast("bigint")
    return flagged.groupBy("address").agg(
        F.coalesce(F.sum("amount_sat"), zero).alias("received_sat"),
        F.coalesce(F.sum(F.when(F.col("spent"), F.col("amount_sat"))), zero).alias("spent_sat"),
    ).withColumn("balance_sat", F.col("received_sat") - F.col("spent_sat"))


# DuckDB statements of what the jobs above return, used by the tests.
_RECEIVED = """
SELECT address, count(*) AS outputs, CAST(coalesce(sum(amount_sat), 0) AS BIGINT) AS total_sat
FROM clean_outputs GROUP BY address
"""
ADDRESS_RECEIVED_TOTALS_SQL = TABLES + _RECEIVED
TOP_RECEIVERS_SQL = TABLES + f"""
SELECT CAST(row_number() OVER (ORDER BY total_sat DESC, address) AS INTEGER) AS rank, address, outputs, total_sat
FROM ({_RECEIVED}) QUALIFY rank <= 100
"""
_EDGES = """
SELECT o.txid, o.n, o.address, o.amount_sat, i.txid AS spent_by
FROM clean_outputs o JOIN clean_inputs i ON i.prev_txid = o.txid AND i.prev_n = o.n
"""
SPEND_EDGES_SQL = TABLES + _EDGES
UTXO_SET_SQL = TABLES + """
SELECT o.txid, o.n, o.amount_sat, o.address FROM clean_outputs o
WHERE NOT EXISTS (SELECT 1 FROM clean_inputs i WHERE i.prev_txid = o.txid AND i.prev_n = o.n)
"""
ADDRESS_BALANCES_SQL = TABLES + """
, flagged AS (
  SELECT o.*, EXISTS (SELECT 1 FROM clean_inputs i WHERE i.prev_txid = o.txid AND i.prev_n = o.n) AS spent
  FROM clean_outputs o)
SELECT address, CAST(coalesce(sum(amount_sat), 0) AS BIGINT) AS received_sat,
       CAST(coalesce(sum(amount_sat) FILTER (WHERE spent), 0) AS BIGINT) AS spent_sat,
       CAST(coalesce(sum(amount_sat), 0) - coalesce(sum(amount_sat) FILTER (WHERE spent), 0) AS BIGINT) AS balance_sat,
       count(*) FILTER (WHERE NOT spent) AS unspent_outputs
FROM flagged GROUP BY address
"""
ADDRESS_FIRST_LAST_SEEN_SQL = TABLES + """
SELECT o.address, to_timestamp(min(t.time_s)) AS first_seen, to_timestamp(max(t.time_s)) AS last_seen,
       count(DISTINCT o.txid) AS tx_count
FROM clean_outputs o JOIN clean_tx t ON t.txid = o.txid GROUP BY o.address
"""
ADDRESS_REUSE_HISTOGRAM_SQL = TABLES + f"""
SELECT outputs, count(*) AS addresses FROM ({_RECEIVED}) GROUP BY outputs
"""
_PAIRS = """
, s AS (SELECT DISTINCT i.txid, o.address AS sender
        FROM clean_inputs i JOIN clean_outputs o ON o.txid = i.prev_txid AND o.n = i.prev_n),
r AS (SELECT txid, address AS recipient, sum(amount_sat) AS amt FROM clean_outputs GROUP BY txid, address)
"""
ADDRESS_PAIR_FLOWS_SQL = TABLES + _PAIRS + """
SELECT sender, recipient, count(*) AS tx_count, CAST(sum(amt) AS BIGINT) AS total_sat
FROM s JOIN r USING (txid) GROUP BY sender, recipient
"""
ADDRESS_COUNTERPARTIES_SQL = TABLES + _PAIRS + """
, p AS (SELECT DISTINCT sender, recipient FROM s JOIN r USING (txid))
SELECT a.address,
       (SELECT count(*) FROM p WHERE p.recipient = a.address) AS senders,
       (SELECT count(*) FROM p WHERE p.sender = a.address) AS recipients
FROM (SELECT DISTINCT address FROM clean_outputs) a
"""
BALANCE_HISTORY_MONTHLY_SQL = TABLES + """
, ev AS (
  SELECT o.address, strftime(make_timestamp(t.time_s * 1000000), '%Y-%m') AS month,
         o.amount_sat AS received, CAST(NULL AS BIGINT) AS spent
  FROM clean_outputs o JOIN clean_tx t ON t.txid = o.txid WHERE o.amount_sat IS NOT NULL
  UNION ALL
  SELECT address, strftime(make_timestamp(min_t * 1000000), '%Y-%m'), NULL, amount_sat FROM (
    SELECT o.txid, o.n, o.address, o.amount_sat, min(t.time_s) AS min_t
    FROM clean_outputs o JOIN clean_inputs i ON i.prev_txid = o.txid AND i.prev_n = o.n
    JOIN clean_tx t ON t.txid = i.txid WHERE o.amount_sat IS NOT NULL
    GROUP BY o.txid, o.n, o.address, o.amount_sat)),
m AS (
  SELECT address, month, CAST(coalesce(sum(received), 0) AS BIGINT) AS received_sat,
         CAST(coalesce(sum(spent), 0) AS BIGINT) AS spent_sat
  FROM ev GROUP BY address, month)
SELECT address, month, received_sat, spent_sat, received_sat - spent_sat AS net_sat,
       CAST(sum(received_sat - spent_sat) OVER (PARTITION BY address ORDER BY month) AS BIGINT) AS balance_sat
FROM m
"""
UTXO_AGE_HISTOGRAM_SQL = TABLES + """
, cutoff AS (SELECT max(time_s) AS t FROM clean_tx),
u AS (SELECT o.*, t.time_s FROM clean_outputs o JOIN clean_tx t ON t.txid = o.txid
      WHERE NOT EXISTS (SELECT 1 FROM clean_inputs i WHERE i.prev_txid = o.txid AND i.prev_n = o.n))
SELECT CAST(floor(((SELECT t FROM cutoff) - time_s) / (365 * 86400)) AS INTEGER) AS age_years, count(*) AS outputs,
       CAST(coalesce(sum(amount_sat), 0) AS BIGINT) AS total_sat
FROM u WHERE time_s <= (SELECT t FROM cutoff) GROUP BY 1
"""
ADDRESS_BALANCE_AS_OF_SQL = TABLES + """
, cutoff AS (SELECT max(time_s) AS t FROM clean_tx),
r AS (SELECT o.* FROM clean_outputs o JOIN clean_tx t ON t.txid = o.txid WHERE t.time_s <= (SELECT t FROM cutoff)),
f AS (SELECT r.*, EXISTS (SELECT 1 FROM clean_inputs i JOIN clean_tx s ON s.txid = i.txid
                          WHERE i.prev_txid = r.txid AND i.prev_n = r.n AND s.time_s <= (SELECT t FROM cutoff)) AS spent
      FROM r)
SELECT address, CAST(coalesce(sum(amount_sat), 0) AS BIGINT) AS received_sat,
       CAST(coalesce(sum(amount_sat) FILTER (WHERE spent), 0) AS BIGINT) AS spent_sat,
       CAST(coalesce(sum(amount_sat), 0) - coalesce(sum(amount_sat) FILTER (WHERE spent), 0) AS BIGINT) AS balance_sat
FROM f GROUP BY address
"""
