"""How coins move on: who gets them next, how long they rest, and which come back to where they left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.ledger import Ledger
from ledgerflow.operators import ledger as ops
from ledgerflow.operators.numbers import numbered, stored, with_number
from ledgerflow.operators.trace import coins_in_order
from ledgerflow.plans.sql_prelude import TABLES

DAY_S = 86_400


def onward_value_in_order(spark: SparkSession, root: str | Ledger, address: str | None = None) -> DataFrame:
    """What each next recipient got of `address`'s coins when they are dealt to outputs in order.

    Unlike the onward destinations, no satoshi counts twice.  Returns
    (address, value_sat, txs) for recipients of at least one.
    """
    lg = Ledger.of(spark, root)
    addr = address if address is not None else lg.ransom_address()
    per_tx = coins_in_order(lg.clean_outputs, lg.clean_inputs, addr)
    return per_tx.groupBy("address").agg(F.sum("value_sat").alias("value_sat"), F.count(F.lit(1)).alias("txs"))


def survival_curve(ages: DataFrame, span: int = DAY_S) -> DataFrame:
    """Kaplan-Meier estimate from (age_s, spent): whole ages of 0 or more, and whether they ended or were cut off.

    Rows are counted per age first.  Ages are then handled in ranges of `span`
    seconds: one window runs over the ranges' totals, of which there are as
    many as days in the longest age, and another within each range, so no task
    sorts all ages.  Returns (age_s, at_risk, spent, survival) for every age at
    which something ended.
    """
    counts = ages.groupBy("age_s").agg(
        F.count(F.lit(1)).alias("seen"), F.count(F.when(F.col("spent"), 1)).alias("spent")
    ).withColumn("part", F.floor(F.col("age_s") / span))
    older = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    later = counts.groupBy("part").agg(F.sum("seen").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(older), F.lit(0)).alias("older")
    )
    within = Window.partitionBy("part").orderBy(F.desc("age_s"))
    steps = (
        counts.join(later, "part")
        .withColumn("at_risk", F.col("older") + F.sum("seen").over(within))
        .where("spent > 0")
        .withColumn("left", (F.col("at_risk") - F.col("spent")) / F.col("at_risk"))
        .checkpoint()
    )
    younger = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = steps.groupBy("part").agg(F.product("left").alias("left")).select(
        "part", F.coalesce(F.product("left").over(younger), F.lit(1.0)).alias("before")
    )
    so_far = Window.partitionBy("part").orderBy("age_s").rowsBetween(Window.unboundedPreceding, 0)
    return steps.join(earlier, "part").select(
        "age_s", "at_risk", "spent", (F.col("before") * F.product("left").over(so_far)).alias("survival")
    )


def output_lifetime_survival(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Share of outputs still unspent after each age, unspent ones counted for as long as they were observed.

    Observation ends with the latest transaction.  Outputs without a creation
    time, spent ones without any known spending time and negative ages are left out.
    """
    lg = Ledger.of(spark, root)
    times = ops.tx_times(lg.clean_transactions)
    spends = ops.spent_at(lg.clean_inputs, times)
    end = times.agg(F.max("time_s").alias("end_s"))
    ages = (
        lg.clean_outputs.select("txid", "n")
        .join(spends, ["txid", "n"], "left")
        .join(times, "txid")
        .join(F.broadcast(end))  # a single row
        .select(
            F.col("spent").isNotNull().alias("spent"),
            (F.when(F.col("spent"), F.col("spent_s")).otherwise(F.col("end_s")) - F.col("time_s")).alias("age_s"),
        )
        .where("age_s >= 0")
    )
    return survival_curve(ages)


def round_trip_payments(spark: SparkSession, root: str | Ledger, max_spends: int = 6) -> DataFrame:
    """Outputs whose coins may return to their address within `max_spends` transactions, by way of others.

    Outputs of one address that one transaction spends share their trails, so a
    trail is kept once per address and first transaction.  It is three numbers;
    the ids they stand for are joined at the end.  Trails are followed from both
    ends: for the last third of the spends, one row per address and transaction
    tells from where the address can still be paid, and only trails that can
    return are followed there.  Returns
    (txid, n, return_txid, address, amount_sat, spends, returned_sat).
    """
    if max_spends < 2:
        raise ValueError("a round trip takes at least 2 spends")
    lg = Ledger.of(spark, root)
    edges = stored(ops.spend_edges(lg.clean_outputs, lg.clean_inputs))
    # Trails only visit transactions that spend something.
    txs = numbered(edges, "spent_by")
    paid = stored(
        with_number(lg.clean_outputs.where("address <> ''"), txs, "txid", "at")
        .groupBy("address", "at")
        .agg(F.coalesce(F.sum("amount_sat"), F.lit(0)).alias("returned_sat"))
    )
    owners = numbered(paid.join(edges, "address", "left_semi"), "address")
    coded = stored(with_number(with_number(edges, txs, "spent_by", "start"), owners, "address", "owner", "left").drop("spent_by"))
    paid = stored(with_number(paid, owners, "address", "owner").select("owner", "at", "returned_sat"))
    # An address that can't get coins back needs no number: it differs from all that can.
    moves = with_number(coded, txs, "txid", "at").select("at", F.coalesce("owner", F.lit(-1)).alias("via"), F.col("start").alias("next"))
    moves = stored(moves.distinct())
    # payable[k]: where `owner` is paid now or at most k spends later.
    payable = [paid.select("owner", "at")]
    for _ in range(max_spends // 3):
        later = payable[-1].withColumnRenamed("at", "next")
        earlier = moves.join(later, "next").where("via <> owner").select("owner", "at")
        payable.append(stored(earlier.unionByName(payable[-1]).distinct()))
    trails = coded.where("owner is not null").select("owner", "start", F.col("start").alias("at")).distinct()
    returns = None
    for spends in range(2, max_spends + 1):
        trails = moves.join(trails, "at").where("via <> owner").select("owner", "start", F.col("next").alias("at"))
        if max_spends - spends < len(payable):
            trails = trails.join(payable[max_spends - spends], ["owner", "at"], "left_semi")
        trails = stored(trails.distinct())
        reached = trails.withColumn("spends", F.lit(spends))
        returns = reached if returns is None else returns.unionByName(reached)
    # An output that several transactions spend may return by each of them.
    trips = (
        returns.join(paid, ["owner", "at"])
        .join(coded, ["owner", "start"])
        .groupBy("txid", "n", "at", "address", "amount_sat", "returned_sat")
        .agg(F.min("spends").alias("spends"))
    )
    ends = txs.select(F.col("id").alias("at"), F.col("value").alias("return_txid"))
    return trips.join(ends, "at").select("txid", "n", "return_txid", "address", "amount_sat", "spends", "returned_sat")


# DuckDB statements of what the jobs above return, used by the tests.
ONWARD_VALUE_IN_ORDER_SQL = TABLES + """
, coins AS (
  SELECT i.txid, o.address, o.amount_sat, sum(o.amount_sat) OVER (PARTITION BY i.txid ORDER BY o.txid, o.n) AS stop
  FROM clean_inputs i JOIN clean_outputs o ON o.txid = i.prev_txid AND o.n = i.prev_n WHERE o.amount_sat > 0),
places AS (
  SELECT txid, address, amount_sat, sum(amount_sat) OVER (PARTITION BY txid ORDER BY n) AS stop
  FROM clean_outputs WHERE amount_sat > 0),
shared AS (
  SELECT p.address, p.txid, least(c.stop, p.stop) - greatest(c.stop - c.amount_sat, p.stop - p.amount_sat) AS sat
  FROM coins c JOIN places p ON p.txid = c.txid WHERE c.address = (SELECT address FROM ransom))
SELECT address, CAST(sum(sat) AS BIGINT) AS value_sat, count(DISTINCT txid) AS txs FROM shared WHERE sat > 0 GROUP BY address
"""
OUTPUT_LIFETIME_SURVIVAL_SQL = TABLES + """
, spends AS (
  SELECT i.prev_txid AS txid, i.prev_n AS n, min(t.time_s) AS spent_s
  FROM clean_inputs i LEFT JOIN clean_tx t ON t.txid = i.txid GROUP BY ALL),
ages AS (
  SELECT s.txid IS NOT NULL AS spent,
         CASE WHEN s.txid IS NULL THEN (SELECT max(time_s) FROM clean_tx) ELSE s.spent_s END - t.time_s AS age_s
  FROM clean_outputs o JOIN clean_tx t ON t.txid = o.txid LEFT JOIN spends s ON s.txid = o.txid AND s.n = o.n),
counts AS (SELECT age_s, count(*) AS seen, count(*) FILTER (WHERE spent) AS spent FROM ages WHERE age_s >= 0 GROUP BY age_s),
risks AS (SELECT age_s, CAST(sum(seen) OVER (ORDER BY age_s DESC) AS BIGINT) AS at_risk, spent FROM counts)
SELECT age_s, at_risk, spent, product(1 - spent / at_risk) OVER (ORDER BY age_s) AS survival FROM risks WHERE spent > 0
"""
ROUND_TRIP_PAYMENTS_SQL = TABLES.replace("WITH\n", "WITH RECURSIVE\n", 1) + """
, edges AS MATERIALIZED (
  SELECT o.txid, o.n, o.address, o.amount_sat, i.txid AS spent_by
  FROM clean_outputs o JOIN clean_inputs i ON i.prev_txid = o.txid AND i.prev_n = o.n),
trails AS (
  SELECT txid, n, address, amount_sat, spent_by AS at, 1 AS spends FROM edges WHERE address <> ''
  UNION
  SELECT t.txid, t.n, t.address, t.amount_sat, e.spent_by, t.spends + 1
  FROM trails t JOIN edges e ON e.txid = t.at AND e.address <> t.address WHERE t.spends < 6),
paid AS (SELECT txid, address, CAST(coalesce(sum(amount_sat), 0) AS BIGINT) AS returned_sat FROM clean_outputs GROUP BY ALL)
SELECT t.txid, t.n, t.at AS return_txid, t.address, t.amount_sat, min(t.spends) AS spends, p.returned_sat
FROM trails t JOIN paid p ON p.txid = t.at AND p.address = t.address WHERE t.spends >= 2 GROUP BY ALL
"""
