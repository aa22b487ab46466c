"""Activity over time: transactions per month, day and block; volume, growth and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import is_coinbase_input, month_label, utc_day, utc_month
from ledgerflow.ledger import Ledger
from ledgerflow.operators import ledger as ops
from ledgerflow.operators.aggregate import count_by_key
from ledgerflow.operators.rank import by_amount, top_k_per_group
from ledgerflow.plans.saved import save_and_reload
from ledgerflow.plans.sql_prelude import TABLES
from ledgerflow.sources.sinks import output_dir, write_key_counts


def monthly_counts(transactions: DataFrame, tz: str = "UTC", style: str = "iso") -> DataFrame:
    """Rows per calendar month of their time in `tz`; repeated rows count each time.

    The month comes from the wall clock in `tz`, never from the session zone.
    Empty months are absent.
    """
    return count_by_key(transactions, month_label("time_s", tz, style).alias("month"), "tx_count")


def monthly_tx_counts(spark: SparkSession, root: str | Ledger, tz: str = "UTC", path: str | None = None) -> DataFrame:
    """Transactions per month labelled like 2009-01, from the raw export to a saved result."""
    lg = Ledger.of(spark, root)
    return save_and_reload(spark, monthly_counts(lg.transactions, tz, "iso"), "monthly_tx_counts", path)


def monthly_tx_counts_named(spark: SparkSession, root: str | Ledger, tz: str = "UTC", path: str | None = None) -> DataFrame:
    """Transactions per month labelled like 2009 Jan (English month names)."""
    lg = Ledger.of(spark, root)
    return save_and_reload(spark, monthly_counts(lg.transactions, tz, "named"), "monthly_tx_counts_named", path)


def write_monthly_counts_text(spark: SparkSession, root: str | Ledger, tz: str = "UTC", path: str | None = None) -> DataFrame:
    """Monthly counts saved as '"2009-01"<TAB>2575' lines in month order; refuses an existing folder."""
    lg = Ledger.of(spark, root)
    target = path or output_dir(spark, "monthly_counts_text")
    write_key_counts(monthly_counts(lg.transactions, tz, "iso"), "month", "tx_count", target, quote_keys=True)
    return spark.read.text(target).select(F.col("value").alias("line"))


def write_monthly_counts_bare(spark: SparkSession, root: str | Ledger, tz: str = "UTC", path: str | None = None) -> DataFrame:
    """Monthly counts saved as '2009-01<TAB>2575' lines in month order; refuses an existing folder."""
    lg = Ledger.of(spark, root)
    target = path or output_dir(spark, "monthly_counts_bare")
    write_key_counts(monthly_counts(lg.transactions, tz, "iso"), "month", "tx_count", target, quote_keys=False)
    return spark.read.text(target).select(F.col("value").alias("line"))


# DuckDB statements of what the jobs above return, used by the tests.

MONTHLY_TX_COUNTS_SQL = TABLES + """
SELECT strftime(make_timestamp(time_s * 1000000), '%Y-%m') AS month, count(*) AS tx_count
FROM transactions GROUP BY 1
"""
MONTHLY_TX_COUNTS_NAMED_SQL = TABLES + """
SELECT strftime(make_timestamp(time_s * 1000000), '%Y %b') AS month, count(*) AS tx_count
FROM transactions GROUP BY 1
"""
WRITE_MONTHLY_COUNTS_TEXT_SQL = TABLES + """
SELECT '"' || strftime(make_timestamp(time_s * 1000000), '%Y-%m') || '"' || chr(9) || CAST(count(*) AS VARCHAR) AS line
FROM transactions GROUP BY strftime(make_timestamp(time_s * 1000000), '%Y-%m')
"""
WRITE_MONTHLY_COUNTS_BARE_SQL = f"SELECT replace(line, '\"', '') AS line FROM ({WRITE_MONTHLY_COUNTS_TEXT_SQL})"


# ---------------------------------------------------------------------------
# Ledger-wide activity over the clean tables (each transaction counted once).


def _dated_outputs(lg: Ledger) -> DataFrame:
    """Clean outputs with their transaction's UTC month (outputs without a transaction time left out)."""
    return lg.clean_outputs.join(ops.tx_times(lg.clean_transactions), "txid").withColumn(
        "month", utc_month("time_s")
    )


def output_volume(clean_transactions: DataFrame, clean_outputs: DataFrame) -> DataFrame:
    """(month, txs, outputs, total_sat) per UTC month of clean transactions."""
    per_tx = ops.outputs_per_tx(clean_outputs)
    zero = F.lit(0).cast("bigint")
    return (
        clean_transactions.select("txid", utc_month("time_s").alias("month"))
        .join(per_tx, "txid", "left")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("txs"),
            F.coalesce(F.sum("outputs"), zero).alias("outputs"),
            F.coalesce(F.sum("output_sat"), zero).alias("total_sat"),
        )
    )


def monthly_output_volume(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Per UTC month: distinct transactions, outputs they created and value moved."""
    lg = Ledger.of(spark, root)
    return output_volume(lg.clean_transactions, lg.clean_outputs)


def monthly_growth(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Month-over-month change in distinct transactions; NULL when the month before is absent."""
    lg = Ledger.of(spark, root)
    vol = output_volume(lg.clean_transactions, lg.clean_outputs).select("month", "txs")
    before = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), -1), "yyyy-MM")
    prev = vol.select(F.col("month").alias("prev_month"), F.col("txs").alias("prev_txs"))
    return (
        vol.withColumn("prev_month", before)
        .join(prev, "prev_month", "left")
        .select("month", "txs", "prev_txs", (F.col("txs") / F.col("prev_txs") - 1).alias("growth"))
    )


def coinbase_rewards_monthly(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Per UTC month: newly minted (coinbase) transactions and the value of their outputs."""
    lg = Ledger.of(spark, root)
    minted = lg.clean_inputs.where(is_coinbase_input()).select("txid").distinct()
    per_tx = ops.outputs_per_tx(lg.clean_outputs)
    zero = F.lit(0).cast("bigint")
    return (
        lg.clean_transactions.join(minted, "txid")
        .join(per_tx, "txid", "left")
        .groupBy(utc_month("time_s").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("coinbase_txs"),
            F.coalesce(F.sum("output_sat"), zero).alias("reward_sat"),
        )
    )


def daily_counts(clean_transactions: DataFrame) -> DataFrame:
    return clean_transactions.groupBy(utc_day("time_s").alias("day")).agg(F.count(F.lit(1)).alias("txs"))


def daily_tx_counts(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Distinct transactions per UTC day."""
    return daily_counts(Ledger.of(spark, root).clean_transactions)


def rolling_30d_tx_counts(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """For each active day, distinct transactions in the thirty calendar days ending that day.

    Each day's count is sent to the 30 days it contributes to and summed there,
    an ordinary distributed aggregation with no single-partition window.
    """
    days = daily_counts(Ledger.of(spark, root).clean_transactions)
    spread = days.select(
        F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), 29))).alias("day"), F.col("txs").alias("c")
    )
    windowed = spread.groupBy("day").agg(F.sum("c").alias("txs_30d"))
    return days.join(windowed, "day").select("day", "txs", "txs_30d")


def block_tx_counts(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Transactions per block, with the block's smallest and largest time."""
    tx = Ledger.of(spark, root).clean_transactions
    return (
        tx.where(F.col("block_hash").isNotNull() & (F.col("block_hash") != ""))
        .groupBy("block_hash")
        .agg(
            F.count(F.lit(1)).alias("txs"),
            F.min("time_s").alias("first_time_s"),
            F.max("time_s").alias("last_time_s"),
        )
    )


def output_value_buckets(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Clean outputs by order of magnitude: bucket = decimal digits of the amount in satoshis."""
    out = Ledger.of(spark, root).clean_outputs.where(F.col("amount_sat").isNotNull())
    amount = F.col("amount_sat")
    bucket = F.when(amount == 0, 0).otherwise(F.length(F.abs(amount).cast("string"))).cast("int")
    return out.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("outputs"), F.sum("amount_sat").alias("total_sat")
    )


def _timed_edges(lg: Ledger) -> DataFrame:
    """Spend edges with the creating and spending transaction times (both known)."""
    times = ops.tx_times(lg.clean_transactions)
    return (
        ops.spend_edges(lg.clean_outputs, lg.clean_inputs)
        .join(times.withColumnRenamed("time_s", "created_s"), "txid")
        .join(times.select(F.col("txid").alias("spent_by"), F.col("time_s").alias("spent_s")), "spent_by")
    )


def coin_days_destroyed_monthly(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Per UTC month of spending: spends and value spent weighted by days held (BTC x days)."""
    edges = _timed_edges(Ledger.of(spark, root)).where(F.col("amount_sat").isNotNull())
    age_days = (F.col("spent_s") - F.col("created_s")) / 86400.0
    return edges.groupBy(utc_month("spent_s").alias("month")).agg(
        F.count(F.lit(1)).alias("spends"),
        F.sum(F.col("amount_sat") / 100000000.0 * age_days).alias("btc_days"),
    )


def dormant_spends(spark: SparkSession, root: str | Ledger, min_days: int = 365) -> DataFrame:
    """Outputs spent after being held at least `min_days` days."""
    edges = _timed_edges(Ledger.of(spark, root))
    held = F.col("spent_s") - F.col("created_s")
    return edges.where(held >= min_days * 86400).select(
        "txid", "n", "spent_by", "address", "amount_sat", (held / 86400.0).alias("age_days")
    )


def distinct_addresses_monthly(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Exact number of distinct addresses paid in each UTC month."""
    return _dated_outputs(Ledger.of(spark, root)).groupBy("month").agg(
        F.countDistinct("address").alias("addresses")
    )


def approx_distinct_addresses_monthly(spark: SparkSession, root: str | Ledger, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct addresses per month from mergeable HyperLogLog++ sketches.

    With a 1% relative standard deviation every month's estimate lies well
    within 5% of the exact count; each month's sketch sees only its own rows.
    """
    return _dated_outputs(Ledger.of(spark, root)).groupBy("month").agg(
        F.approx_count_distinct("address", rsd).cast("double").alias("approx_addresses")
    )


def approx_value_quantiles_monthly(spark: SparkSession, root: str | Ledger, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile output value per month (rank error 1/accuracy)."""
    dated = _dated_outputs(Ledger.of(spark, root)).where(F.col("amount_sat").isNotNull())
    q = F.percentile_approx("amount_sat", [0.5, 0.9, 0.99], accuracy)
    return dated.groupBy("month").agg(q.alias("q")).select(
        "month", *[F.col("q")[i].cast("double").alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


def monthly_top_receivers(spark: SparkSession, root: str | Ledger, k: int = 10) -> DataFrame:
    """The k addresses receiving the most value in each UTC month (NULL amounts skipped)."""
    dated = _dated_outputs(Ledger.of(spark, root)).where(F.col("amount_sat").isNotNull())
    totals = dated.groupBy("month", "address").agg(
        F.sum("amount_sat").alias("total_sat"), F.count(F.lit(1)).alias("outputs")
    )
    return top_k_per_group(totals, ["month"], k, by_amount()).select(
        "month", "rank", "address", "total_sat", "outputs"
    )


def monthly_volume_anomalies(spark: SparkSession, root: str | Ledger, history: int = 6, threshold: float = 3.0) -> DataFrame:
    """Months whose output value is more than `threshold` standard deviations from the previous `history` months present."""
    lg = Ledger.of(spark, root)
    vol = output_volume(lg.clean_transactions, lg.clean_outputs).select("month", "total_sat")
    # One row per month: the window holds a bounded calendar, not ledger rows.
    prior = Window.orderBy("month").rowsBetween(-history, -1)
    stats = vol.select(
        "month", "total_sat",
        F.count(F.lit(1)).over(prior).alias("k"),
        F.avg("total_sat").over(prior).alias("mean_sat"),
        F.stddev_pop("total_sat").over(prior).alias("sd_sat"),
    )
    z = (F.col("total_sat") - F.col("mean_sat")) / F.col("sd_sat")
    return (
        stats.where((F.col("k") == history) & (F.col("sd_sat") > 0))
        .select("month", "total_sat", "mean_sat", "sd_sat", z.alias("z"))
        .where(F.abs(F.col("z")) > threshold)
    )


_MONTH = "strftime(make_timestamp({t} * 1000000), '%Y-%m')"
_DATED = """
, dated AS (
  SELECT o.*, t.time_s, strftime(make_timestamp(t.time_s * 1000000), '%Y-%m') AS month
  FROM clean_outputs o JOIN clean_tx t ON t.txid = o.txid)
"""
_VOLUME = """
SELECT strftime(make_timestamp(t.time_s * 1000000), '%Y-%m') AS month, count(*) AS txs,
       CAST(coalesce(sum(o.c), 0) AS BIGINT) AS outputs, CAST(coalesce(sum(o.s), 0) AS BIGINT) AS total_sat
FROM clean_tx t LEFT JOIN (SELECT txid, count(*) AS c, sum(amount_sat) AS s FROM clean_outputs GROUP BY txid) o
  ON o.txid = t.txid
GROUP BY 1
"""
MONTHLY_OUTPUT_VOLUME_SQL = TABLES + _VOLUME
MONTHLY_GROWTH_SQL = TABLES + f"""
, v AS ({_VOLUME})
SELECT v.month, v.txs, p.txs AS prev_txs, v.txs / p.txs - 1 AS growth
FROM v LEFT JOIN v p ON p.month = strftime(CAST(v.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""
COINBASE_REWARDS_MONTHLY_SQL = TABLES + """
SELECT strftime(make_timestamp(t.time_s * 1000000), '%Y-%m') AS month, count(*) AS coinbase_txs,
       CAST(coalesce(sum(o.s), 0) AS BIGINT) AS reward_sat
FROM clean_tx t
LEFT JOIN (SELECT txid, sum(amount_sat) AS s FROM clean_outputs GROUP BY txid) o ON o.txid = t.txid
WHERE t.txid IN (SELECT txid FROM clean_inputs WHERE prev_txid = repeat('0', 64))
GROUP BY 1
"""
_DAILY = "SELECT CAST(to_timestamp(time_s) AS DATE) AS day, count(*) AS txs FROM clean_tx GROUP BY 1"
DAILY_TX_COUNTS_SQL = TABLES + _DAILY
ROLLING_30D_TX_COUNTS_SQL = TABLES + f"""
, d AS ({_DAILY})
SELECT a.day, a.txs, CAST(sum(b.txs) AS BIGINT) AS txs_30d
FROM d a JOIN d b ON b.day BETWEEN a.day - INTERVAL 29 DAY AND a.day GROUP BY a.day, a.txs
"""
BLOCK_TX_COUNTS_SQL = TABLES + """
SELECT block_hash, count(*) AS txs, min(time_s) AS first_time_s, max(time_s) AS last_time_s
FROM clean_tx WHERE block_hash <> '' GROUP BY block_hash
"""
OUTPUT_VALUE_BUCKETS_SQL = TABLES + """
SELECT CAST(CASE WHEN amount_sat = 0 THEN 0 ELSE length(CAST(abs(amount_sat) AS VARCHAR)) END AS INTEGER) AS bucket,
       count(*) AS outputs, CAST(sum(amount_sat) AS BIGINT) AS total_sat
FROM clean_outputs WHERE amount_sat IS NOT NULL GROUP BY 1
"""
_TIMED_EDGES = """
, edges AS (
  SELECT o.txid, o.n, o.address, o.amount_sat, i.txid AS spent_by, c.time_s AS created_s, s.time_s AS spent_s
  FROM clean_outputs o JOIN clean_inputs i ON i.prev_txid = o.txid AND i.prev_n = o.n
  JOIN clean_tx c ON c.txid = o.txid JOIN clean_tx s ON s.txid = i.txid)
"""
COIN_DAYS_DESTROYED_MONTHLY_SQL = TABLES + _TIMED_EDGES + """
SELECT strftime(make_timestamp(spent_s * 1000000), '%Y-%m') AS month, count(*) AS spends,
       sum(amount_sat / 100000000.0 * ((spent_s - created_s) / 86400.0)) AS btc_days
FROM edges WHERE amount_sat IS NOT NULL GROUP BY 1
"""
DORMANT_SPENDS_SQL = TABLES + _TIMED_EDGES + """
SELECT txid, n, spent_by, address, amount_sat, (spent_s - created_s) / 86400.0 AS age_days
FROM edges WHERE spent_s - created_s >= 365 * 86400
"""
DISTINCT_ADDRESSES_MONTHLY_SQL = TABLES + _DATED + """
SELECT month, count(DISTINCT address) AS addresses FROM dated GROUP BY month
"""
MONTHLY_TOP_RECEIVERS_SQL = TABLES + _DATED + """
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY total_sat DESC, address) AS INTEGER) AS rank,
       address, total_sat, outputs
FROM (SELECT month, address, CAST(sum(amount_sat) AS BIGINT) AS total_sat, count(*) AS outputs
      FROM dated WHERE amount_sat IS NOT NULL GROUP BY month, address)
QUALIFY rank <= 10
"""
MONTHLY_VOLUME_ANOMALIES_SQL = TABLES + f"""
, v AS ({_VOLUME}),
w AS (
  SELECT month, total_sat,
         count(*) OVER p AS k, avg(total_sat) OVER p AS mean_sat, stddev_pop(total_sat) OVER p AS sd_sat
  FROM v WINDOW p AS (ORDER BY month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING))
SELECT month, total_sat, mean_sat, sd_sat, (total_sat - mean_sat) / sd_sat AS z
FROM w WHERE k = 6 AND sd_sat > 0 AND abs((total_sat - mean_sat) / sd_sat) > 3
"""
