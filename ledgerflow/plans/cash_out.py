"""Where coins end up: the shortest way to an exchange, what is still held, and deposit addresses of exchanges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.ledger import Ledger
from ledgerflow.operators import ledger as ops
from ledgerflow.operators.graph import frontier_search
from ledgerflow.operators.links import StoredLinks
from ledgerflow.operators.numbers import numbered, stored, unpacked_id, with_number, with_unpacked_ids
from ledgerflow.operators.trace import payments_to
from ledgerflow.operators.watch import bounded_broadcast
from ledgerflow.plans.sql_prelude import TABLES

DAY_S = 86_400


def _exchanges(lg: Ledger) -> DataFrame:
    """Watched addresses of exchanges."""
    return bounded_broadcast(lg.watched.where(F.col("category") == "exchange").select("address"))


def _known_value(outputs: DataFrame) -> DataFrame:
    return outputs.where(F.col("amount_sat") > 0)


def shortest_cash_out(spark: SparkSession, root: str | Ledger, address: str | None = None) -> DataFrame:
    """For every output paid to `address`, the fewest spends until a transaction pays a watched exchange.

    The search starts from all transactions that pay an exchange and goes
    backward through what they spend, each transaction keeping its distance and
    the smallest exit at that distance.  It ends when every spend of the
    address's outputs is reached, or nothing new is.  Returns (txid, n,
    amount_sat, spends, exit_txid), the last two NULL where no way exists.
    """
    lg = Ledger.of(spark, root).packed
    addr = address if address is not None else lg.ransom_address()
    spent = stored(ops.resolved_inputs(lg.clean_inputs, lg.clean_outputs).select("txid", "prev_txid", "prev_n", "address"))
    # The search moves numbers; only an exit keeps its id, as the smallest one counts.
    txs = numbered(spent.select("txid").unionByName(spent.select(F.col("prev_txid").alias("txid"))), "txid")
    own = stored(with_number(payments_to(spent, addr), txs, "txid", "tx").select("tx", "prev_txid", F.col("prev_n").cast("int").alias("n")))
    exits = lg.clean_outputs.join(_exchanges(lg), "address", "left_semi").select("txid").distinct()
    pairs = spent.select("txid", "prev_txid").distinct()
    links = with_number(with_number(pairs, txs, "txid", "tx"), txs, "prev_txid", "creator").select("tx", "creator")
    with StoredLinks(links, "tx") as funding:

        def creators(later: DataFrame) -> DataFrame:
            found = funding.follow(later).groupBy(F.col("creator").alias("tx"))
            return found.agg(F.min("exit_txid").alias("exit_txid"))

        seed = with_number(exits, txs, "txid", "tx").select("tx", unpacked_id("txid").alias("exit_txid"))
        reached = frontier_search(seed, creators, ["tx"], wanted=own.select("tx").distinct())
        best = F.min(F.struct((F.col("hop") + 1).alias("spends"), "exit_txid"))
        ways = stored(own.join(reached, "tx").groupBy(F.col("prev_txid").alias("txid"), "n").agg(best.alias("way")))
    return with_unpacked_ids(payments_to(lg.clean_outputs, addr).join(ways, ["txid", "n"], "left")).select(
        "txid", "n", "amount_sat", F.col("way.spends").alias("spends"), F.col("way.exit_txid").alias("exit_txid")
    )


def tainted_shares(
    outputs: DataFrame,
    inputs: DataFrame,
    address: str | None,
    error_sat: float = 0.25,
    block: int = 8,
    max_rounds: int = 1_000,
) -> DataFrame:
    """(txid, share): how much of each transaction's spent value stems from `address`'s outputs, from 0 to 1.

    The shares are the smallest that satisfy "a transaction's share is the
    amount-weighted mean of its inputs' shares".  They are approached from below,
    one spend further with every round; `block` rounds run as one plan over links
    that are stored by the transaction they start from.  The value that still
    moves in a block, and how fast it shrinks, bound what later rounds could
    add.  The search ends when that is below `error_sat` in all (or below what
    doubles can tell apart), and raises if it isn't after `max_rounds`.
    """
    spent = ops.resolved_inputs(inputs, _known_value(outputs))
    own = F.col("address").eqNullSafe(F.lit(address).cast("string"))
    sums = stored(spent.groupBy("txid", F.when(~own, F.col("prev_txid")).alias("source")).agg(F.sum("amount_sat").alias("sat")))
    # The rounds move numbers; coins that come from a transaction without known inputs carry no share and are left out.
    txs = numbered(sums, "txid")
    coded = stored(with_number(with_number(sums, txs, "txid", "at"), txs, "source", "from", "left").select(
        "at", "from", F.col("source").isNull().alias("own"), "sat"
    ))
    total = coded.groupBy("at").agg(F.sum("sat").alias("total"))
    parts = coded.join(total, "at").select(F.col("at").alias("txid"), F.col("from").alias("source"), "own", (F.col("sat") / F.col("total")).alias("part"))
    base = stored(parts.where("own").select("txid", F.col("part").alias("share")))
    passed_on = parts.where("source is not null").select("txid", "source", "part")
    created = _known_value(outputs).groupBy("txid").agg(F.sum("amount_sat").cast("double").alias("created"))
    created = with_number(created, txs, "txid", "at").select(F.col("at").alias("txid"), "created")
    names = txs.select(F.col("id").alias("at"), F.col("value").alias("txid"))
    share = base
    before, rounds = None, 0
    with StoredLinks(passed_on, "source") as links, StoredLinks(created, "txid") as values:
        while True:
            last = share
            for _ in range(block):
                passed = links.table.join(share.withColumnRenamed("txid", "source"), "source")
                flows = passed.select("txid", (F.col("part") * F.col("share")).alias("share")).unionByName(base)
                share = flows.groupBy("txid").agg(F.sum("share").alias("share"))
            share = stored(share)
            rounds += block
            change = share.join(last.withColumnRenamed("share", "was"), "txid", "left").join(values.table, "txid")
            moved, held = change.agg(
                F.coalesce(F.sum(F.abs(F.col("share") - F.coalesce("was", F.lit(0.0))) * F.col("created")), F.lit(0.0)),
                F.coalesce(F.sum(F.col("share") * F.col("created")), F.lit(0.0)),
            ).first()
            if moved <= 1e-13 * held:
                return share.withColumnRenamed("txid", "at").join(names, "at").select("txid", "share")
            if before is not None and moved < before and moved * moved / (before - moved) < error_sat:
                return share.withColumnRenamed("txid", "at").join(names, "at").select("txid", "share")
            if rounds >= max_rounds:
                raise RuntimeError(f"after {rounds} rounds {moved:.3g} satoshis still move; raise max_rounds or error_sat")
            before = moved


def tainted_holdings(spark: SparkSession, root: str | Ledger, address: str | None = None) -> DataFrame:
    """Unspent value of each address that stems from `address`'s outputs, diluted at every spend.

    Returns (address, tainted_sat, unspent_sat) for addresses with at least one such satoshi.
    """
    lg = Ledger.of(spark, root)
    addr = address if address is not None else lg.ransom_address()
    shares = tainted_shares(lg.clean_outputs, lg.clean_inputs, addr)
    unspent = _known_value(ops.unspent_outputs(lg.clean_outputs, lg.clean_inputs))
    own = F.col("address").eqNullSafe(F.lit(addr).cast("string"))
    share = F.when(own, 1.0).otherwise(F.coalesce("share", F.lit(0.0)))
    return (
        unspent.join(shares, "txid", "left")
        .groupBy("address")
        .agg(F.sum(F.col("amount_sat") * share).alias("tainted_sat"), F.sum("amount_sat").alias("unspent_sat"))
        .where("tainted_sat >= 1")
    )


def exchange_deposit_detection(spark: SparkSession, root: str | Ledger, within_s: int = DAY_S) -> DataFrame:
    """Addresses that send most of what they receive on to one watched exchange within `within_s` seconds.

    A transaction forwards the smaller of two sums: the address's outputs it
    spends soon after they were made, and its own outputs to the exchange.
    Only transactions that pay an exchange are followed, and both sums are per
    transaction, so a busy exchange address is never gathered.  Returns
    (address, exchange, received_sat, forwarded_sat).
    """
    lg = Ledger.of(spark, root)
    outputs = _known_value(lg.clean_outputs)
    times = ops.tx_times(lg.clean_transactions)
    paid = outputs.join(_exchanges(lg), "address", "left_semi").groupBy("txid", F.col("address").alias("exchange")).agg(
        F.sum("amount_sat").alias("paid_sat")
    )
    timed = ops.resolved_inputs(lg.clean_inputs, outputs).join(times, "txid", "left")
    # An output counts for its earliest spend; one without a time comes last.
    first = F.min(F.struct(F.col("time_s").isNull().alias("unknown"), F.col("time_s").alias("sent_s"), F.col("txid").alias("txid")))
    sent = timed.groupBy("prev_txid", "prev_n", "address", "amount_sat").agg(first.alias("s")).select(
        "prev_txid", "address", "amount_sat", "s.sent_s", "s.txid"
    )
    made = times.select(F.col("txid").alias("prev_txid"), F.col("time_s").alias("made_s"))
    prompt = (
        sent.where(F.col("address") != "")
        .join(paid.select("txid").distinct(), "txid", "left_semi")
        .join(made, "prev_txid")
        .where((F.col("sent_s") - F.col("made_s")).between(0, within_s))
        .groupBy("txid", "address")
        .agg(F.sum("amount_sat").alias("sent_sat"))
    )
    forwarded = (
        prompt.join(paid, "txid")
        .where(F.col("address") != F.col("exchange"))
        .groupBy("address", "exchange")
        .agg(F.sum(F.least("sent_sat", "paid_sat")).alias("forwarded_sat"))
    )
    received = outputs.groupBy("address").agg(F.sum("amount_sat").alias("received_sat"))
    return forwarded.join(received, "address").where(F.col("forwarded_sat") > F.col("received_sat") - F.col("forwarded_sat")).select(
        "address", "exchange", "received_sat", "forwarded_sat"
    )


# DuckDB statements of what the jobs above return, used by the tests.
SHORTEST_CASH_OUT_SQL = TABLES.replace("WITH\n", "WITH RECURSIVE\n", 1) + """
, funding AS (SELECT DISTINCT i.txid, i.prev_txid FROM clean_inputs i
              JOIN clean_outputs o ON o.txid = i.prev_txid AND o.n = i.prev_n),
walk(txid, spends, exit_txid) USING KEY (txid) AS (
  SELECT DISTINCT o.txid, 1, o.txid FROM clean_outputs o JOIN watched w ON w.address = o.address AND w.category = 'exchange'
  UNION
  SELECT f.prev_txid, min(w.spends) + 1, min(w.exit_txid) FROM walk w JOIN funding f ON f.txid = w.txid
  ANTI JOIN recurring.walk r ON r.txid = f.prev_txid GROUP BY f.prev_txid),
ways AS (SELECT i.prev_txid, i.prev_n, min((w.spends, w.exit_txid)) AS way
         FROM clean_inputs i JOIN walk w ON w.txid = i.txid GROUP BY ALL)
SELECT o.txid, o.n, o.amount_sat, CAST(way[1] AS INTEGER) AS spends, way[2] AS exit_txid
FROM clean_outputs o LEFT JOIN ways ON ways.prev_txid = o.txid AND ways.prev_n = o.n
WHERE o.address = (SELECT address FROM ransom)
"""
EXCHANGE_DEPOSIT_DETECTION_SQL = TABLES + """
, known AS (SELECT * FROM clean_outputs WHERE amount_sat > 0),
sent AS (
  SELECT o.address, o.amount_sat, o.txid AS made, i.txid, t.time_s
  FROM known o JOIN clean_inputs i ON i.prev_txid = o.txid AND i.prev_n = o.n LEFT JOIN clean_tx t ON t.txid = i.txid
  QUALIFY row_number() OVER (PARTITION BY o.txid, o.n ORDER BY t.time_s NULLS LAST, i.txid) = 1),
prompt AS (
  SELECT s.address, s.txid, sum(s.amount_sat) AS sent_sat FROM sent s JOIN clean_tx m ON m.txid = s.made
  WHERE s.time_s - m.time_s BETWEEN 0 AND 86400 GROUP BY ALL),
paid AS (
  SELECT o.txid, o.address AS exchange, sum(o.amount_sat) AS paid_sat
  FROM known o JOIN watched w ON w.address = o.address AND w.category = 'exchange' GROUP BY ALL),
received AS (SELECT address, sum(amount_sat) AS received_sat FROM known GROUP BY address)
SELECT p.address, e.exchange, CAST(any_value(r.received_sat) AS BIGINT) AS received_sat,
       CAST(sum(least(p.sent_sat, e.paid_sat)) AS BIGINT) AS forwarded_sat
FROM prompt p JOIN paid e ON e.txid = p.txid AND e.exchange <> p.address JOIN received r ON r.address = p.address
WHERE p.address <> '' GROUP BY p.address, e.exchange
HAVING 2 * sum(least(p.sent_sat, e.paid_sat)) > any_value(r.received_sat)
"""
