"""Multi-hop traces over the clean tables: self-funding, two hops forward, full forward and backward reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.ledger import Ledger
from ledgerflow.operators import ledger as ops
from ledgerflow.operators.graph import frontier_search
from ledgerflow.operators.links import StoredLinks
from ledgerflow.operators.numbers import numbered, stored, with_number, with_unpacked_ids
from ledgerflow.operators.trace import OUTPOINT, outpoint_side, payments_to, spendable
from ledgerflow.plans.sql_prelude import TABLES

_OUTPUT_COLS = ["txid", "n", "address", "amount_sat"]


def _donation(lg: Ledger, address: str | None) -> str | None:
    return address if address is not None else lg.donation_address()


def _ransom(lg: Ledger, address: str | None) -> str | None:
    return address if address is not None else lg.ransom_address()


def _coin(txid: str, n: str) -> Column:
    """One value that names an output, to look it up by a single column."""
    return F.concat_ws(":", txid, n).alias("coin")


def next_hop(clean_outputs: DataFrame, clean_inputs: DataFrame, frontier: DataFrame) -> DataFrame:
    """Clean outputs of the transactions that spend any output of `frontier`."""
    spenders = (
        spendable(clean_inputs)
        .join(frontier.select(F.col("txid").alias("prev_txid"), F.col("n").alias("prev_idx")), OUTPOINT)
        .select("txid")
        .distinct()
    )
    return clean_outputs.join(spenders, "txid").select(*_OUTPUT_COLS)


def previous_hop(clean_outputs: DataFrame, clean_inputs: DataFrame, frontier: DataFrame) -> DataFrame:
    """Clean outputs spent by the transactions that created any output of `frontier`."""
    creators = frontier.select("txid").distinct()
    spent = spendable(clean_inputs).join(creators, "txid").select(*OUTPOINT).distinct()
    return spent.join(outpoint_side(clean_outputs, "txid", "n", "address", "amount_sat"), OUTPOINT).select(
        *_OUTPUT_COLS
    )


def self_funded_payments(spark: SparkSession, root: str | Ledger, address: str | None = None) -> DataFrame:
    """Transactions paying `address` while spending `address`'s own coins."""
    lg = Ledger.of(spark, root)
    addr = _donation(lg, address)
    paid = payments_to(lg.clean_outputs, addr).groupBy("txid").agg(F.sum("amount_sat").alias("paid_sat"))
    own = payments_to(ops.resolved_inputs(lg.clean_inputs, lg.clean_outputs), addr).groupBy("txid").agg(
        F.coalesce(F.sum("amount_sat"), F.lit(0).cast("bigint")).alias("self_sat")
    )
    return paid.join(own, "txid").select("txid", "paid_sat", "self_sat")


def two_hop_destinations(spark: SparkSession, root: str | Ledger, address: str | None = None) -> DataFrame:
    """Addresses owning outputs two spends after `address`'s outputs, with those outputs' count and value."""
    lg = Ledger.of(spark, root)
    hop0 = payments_to(lg.clean_outputs, _ransom(lg, address)).select(*_OUTPUT_COLS)
    hop1 = next_hop(lg.clean_outputs, lg.clean_inputs, hop0)
    hop2 = next_hop(lg.clean_outputs, lg.clean_inputs, hop1)
    return hop2.groupBy("address").agg(
        F.count(F.lit(1)).alias("outputs"),
        F.coalesce(F.sum("amount_sat"), F.lit(0).cast("bigint")).alias("total_sat"),
    )


def forward_reach(
    spark: SparkSession, root: str | Ledger, address: str | None = None, max_hops: int | None = None
) -> DataFrame:
    """Every output reached by following `address`'s coins forward, with the first hop reaching it.

    The coins are followed until nothing new is reached, or for `max_hops` hops if that is given.
    Whoever reaches a transaction reaches all its outputs, so the search goes
    from transaction to transaction, on numbers, and looks up the outputs at its end.
    """
    lg = Ledger.of(spark, root).packed
    outputs = lg.clean_outputs.select(*_OUTPUT_COLS)
    spends = stored(ops.spend_edges(outputs, lg.clean_inputs).select("txid", "n", "spent_by"))
    own = stored(payments_to(outputs, _ransom(lg, address)))
    txs = numbered(spends.select("txid").unionByName(spends.select(F.col("spent_by").alias("txid"))), "txid")
    pairs = spends.select("txid", "spent_by").distinct()
    links = with_number(with_number(pairs, txs, "txid", "tx"), txs, "spent_by", "spender").select("tx", "spender")
    first = with_number(spends.join(own, ["txid", "n"]).select("spent_by").distinct(), txs, "spent_by", "tx").select("tx")
    with StoredLinks(links, "tx") as spenders:

        def step(frontier: DataFrame) -> DataFrame:
            return spenders.follow(frontier).select(F.col("spender").alias("tx"))

        found = frontier_search(first, step, ["tx"], None if max_hops is None else max(max_hops - 1, 0))
    hops = found.join(txs, found["tx"] == txs["id"]).select(F.col("value").alias("txid"), (F.col("hop") + 1).alias("hop"))
    if max_hops is not None:
        hops = hops.where(F.col("hop") <= max_hops)
    later = outputs.join(hops, "txid").join(own.select("txid", "n"), ["txid", "n"], "left_anti")
    return with_unpacked_ids(own.withColumn("hop", F.lit(0)).unionByName(later)).select(*_OUTPUT_COLS, "hop")


def backward_sources(spark: SparkSession, root: str | Ledger, address: str | None = None, max_hops: int = 10) -> DataFrame:
    """Every output reached by following the funding of `address`'s receipts backward, hop by hop.

    Spends and outputs are stored by what a hop looks them up by, so no hop
    shuffles them, and one with a small frontier reads only the parts that can hold it.
    """
    lg = Ledger.of(spark, root)
    outputs = lg.clean_outputs.select(*_OUTPUT_COLS).checkpoint()
    spent = spendable(lg.clean_inputs).select("txid", _coin("prev_txid", "prev_idx"))
    with StoredLinks(spent, "txid") as funding, StoredLinks(outputs.withColumn("coin", _coin("txid", "n")), "coin") as coins:

        def step(frontier: DataFrame) -> DataFrame:
            creators = frontier.select("txid").distinct().checkpoint()
            return coins.follow(funding.follow(creators).select("coin").distinct().checkpoint()).select(*_OUTPUT_COLS)

        return frontier_search(payments_to(outputs, _donation(lg, address)), step, ["txid", "n"], max_hops)


# DuckDB statements of what the jobs above return, used by the tests.
SELF_FUNDED_PAYMENTS_SQL = TABLES + """
, paid AS (SELECT txid, CAST(sum(amount_sat) AS BIGINT) AS paid_sat FROM clean_outputs
           WHERE address = (SELECT address FROM donation) GROUP BY txid),
own AS (SELECT i.txid, CAST(coalesce(sum(o.amount_sat), 0) AS BIGINT) AS self_sat
        FROM clean_inputs i JOIN clean_outputs o ON o.txid = i.prev_txid AND o.n = i.prev_n
        WHERE o.address = (SELECT address FROM donation) GROUP BY i.txid)
SELECT paid.txid, paid_sat, self_sat FROM paid JOIN own USING (txid)
"""
TWO_HOP_DESTINATIONS_SQL = TABLES + """
, h0 AS (SELECT * FROM clean_outputs WHERE address = (SELECT address FROM ransom)),
h1 AS (SELECT * FROM clean_outputs WHERE txid IN (
         SELECT i.txid FROM clean_inputs i JOIN h0 ON h0.txid = i.prev_txid AND h0.n = i.prev_n)),
h2 AS (SELECT * FROM clean_outputs WHERE txid IN (
         SELECT i.txid FROM clean_inputs i JOIN h1 ON h1.txid = i.prev_txid AND h1.n = i.prev_n))
SELECT address, count(*) AS outputs, CAST(coalesce(sum(amount_sat), 0) AS BIGINT) AS total_sat
FROM h2 GROUP BY address
"""
FORWARD_REACH_SQL = TABLES.replace("WITH\n", "WITH RECURSIVE\n", 1) + """
, walk(txid, n, hop) USING KEY (txid, n) AS (
  SELECT txid, n, 0 FROM clean_outputs WHERE address = (SELECT address FROM ransom)
  UNION
  SELECT DISTINCT o.txid, o.n, w.hop + 1 FROM walk w
  JOIN clean_inputs i ON i.prev_txid = w.txid AND i.prev_n = w.n
  JOIN clean_outputs o ON o.txid = i.txid
  ANTI JOIN recurring.walk r ON r.txid = o.txid AND r.n = o.n)
SELECT o.txid, o.n, o.address, o.amount_sat, CAST(w.hop AS INTEGER) AS hop
FROM walk w JOIN clean_outputs o USING (txid, n)
"""
BACKWARD_SOURCES_SQL = TABLES.replace("WITH\n", "WITH RECURSIVE\n", 1) + """
, walk(txid, n, hop) AS (
  SELECT txid, n, 0 FROM clean_outputs WHERE address = (SELECT address FROM donation)
  UNION
  SELECT o.txid, o.n, w.hop + 1 FROM walk w
  JOIN clean_inputs i ON i.txid = w.txid
  JOIN clean_outputs o ON o.txid = i.prev_txid AND o.n = i.prev_n
  WHERE w.hop < 10)
SELECT o.txid, o.n, o.address, o.amount_sat, CAST(min(w.hop) AS INTEGER) AS hop
FROM walk w JOIN clean_outputs o USING (txid, n) GROUP BY o.txid, o.n, o.address, o.amount_sat
"""
