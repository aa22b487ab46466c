"""Single-address traces: who paid an address, and where its coins went next.

The backward trace ranks the senders whose spent outputs funded payments to the
address; the forward trace counts what the address received and ranks the
recipients of the transactions that spent it.  Totals keep every repeated row
and may count the same coins more than once: they rank who is involved and
are not amounts of money moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.ledger import Ledger
from ledgerflow.operators.aggregate import count_addresses, count_rows, sum_amounts
from ledgerflow.operators.rank import by_amount, top_k
from ledgerflow.operators.trace import (
    onward_credits,
    payment_sender_lists,
    payments_to,
    sender_credits,
)
from ledgerflow.plans.saved import save_and_reload
from ledgerflow.plans.sql_prelude import TABLES
from ledgerflow.sources.sinks import output_dir, write_result


def _donation(lg: Ledger, address: str | None) -> str | None:
    return address if address is not None else lg.donation_address()


def _ransom(lg: Ledger, address: str | None) -> str | None:
    return address if address is not None else lg.ransom_address()


def top_senders_by_input(spark: SparkSession, root: str | Ledger, address: str | None = None, k: int = 10) -> DataFrame:
    """The k senders whose spent outputs funding payments to `address` were worth most.

    Each spent output counts in full (change included) once per payment of its
    transaction; the address may rank as its own sender.
    Default address: the watchlist's braced 'Leak site donations' entry.
    """
    lg = Ledger.of(spark, root)
    credits = sender_credits(lg.outputs, lg.inputs, _donation(lg, address), credit="input")
    return top_k(credits, k, by_amount())


def top_senders_by_payment(spark: SparkSession, root: str | Ledger, address: str | None = None, k: int = 10) -> DataFrame:
    """The k senders ranked by payments to `address`, each funding input credited with the whole payment."""
    lg = Ledger.of(spark, root)
    credits = sender_credits(lg.outputs, lg.inputs, _donation(lg, address), credit="payment")
    return top_k(credits, k, by_amount())


def _payment_senders(spark, root, address, match, name, path):
    lg = Ledger.of(spark, root)
    lists = payment_sender_lists(lg.outputs, lg.inputs, _donation(lg, address), match=match)
    return save_and_reload(spark, lists, name, path, by_amount("amount_sat", "txid"))


def payment_senders(spark: SparkSession, root: str | Ledger, address: str | None = None, path: str | None = None) -> DataFrame:
    """Each transaction paying `address` with every address of the transactions it spends from.

    Saved as a folder sorted by amount (largest first), then txid.
    """
    return _payment_senders(spark, root, address, "transaction", "payment_senders", path)


def payment_senders_outpoint(spark: SparkSession, root: str | Ledger, address: str | None = None, path: str | None = None) -> DataFrame:
    """As payment_senders, listing only the outputs the transaction actually spent."""
    return _payment_senders(spark, root, address, "outpoint", "payment_senders_outpoint", path)


def receipt_count(spark: SparkSession, root: str | Ledger, address: str | None = None) -> DataFrame:
    """Number of outputs paid to `address` (outputs, not transactions).

    Default address: the watchlist's 'File-locker ransom collector' entry.
    """
    lg = Ledger.of(spark, root)
    return count_rows(payments_to(lg.outputs, _ransom(lg, address)), "receipts")


def _total_received(outputs: DataFrame, address: str | None) -> DataFrame:
    return sum_amounts(payments_to(outputs, address))


def total_received(spark: SparkSession, root: str | Ledger, address: str | None = None, path: str | None = None) -> DataFrame:
    """Total paid to `address`, spent or not; 0 when nothing was paid.  Saved as a folder."""
    lg = Ledger.of(spark, root)
    return save_and_reload(spark, _total_received(lg.outputs, _ransom(lg, address)), "total_received", path)


def onward_destinations(spark: SparkSession, root: str | Ledger, address: str | None = None, path: str | None = None) -> DataFrame:
    """Recipients of the transactions that spent `address`'s outputs, credited with the spent amount.

    Saved as a folder sorted by total (largest first, NULL last), then address.
    """
    lg = Ledger.of(spark, root)
    credits = onward_credits(lg.outputs, lg.inputs, _ransom(lg, address))
    return save_and_reload(spark, credits, "onward_destinations", path, by_amount())


def destination_count(spark: SparkSession, root: str | Ledger, address: str | None = None) -> DataFrame:
    """Distinct addresses receiving from transactions that spent `address`'s outputs."""
    lg = Ledger.of(spark, root)
    return count_addresses(onward_credits(lg.outputs, lg.inputs, _ransom(lg, address)), "destinations")


def forward_trace_report(
    spark: SparkSession, root: str, address: str | None = None, folder: str | None = None
) -> DataFrame:
    """The whole forward trace of one address in one run.

    Saves the total received and the sorted onward destinations under
    `folder`, then reports receipts, total received, the number of
    destinations and the top destination as one row.
    """
    lg = Ledger.of(spark, root)
    addr = _ransom(lg, address)
    base = folder or output_dir(spark, "forward_trace")
    pays = payments_to(lg.outputs, addr)
    summary = pays.agg(
        F.count(F.lit(1)).alias("receipts"),
        F.coalesce(F.sum("amount_sat"), F.lit(0).cast("bigint")).alias("total_sat"),
    )
    write_result(summary, f"{base}/total_received")
    write_result(onward_credits(lg.outputs, lg.inputs, addr).orderBy(*by_amount()), f"{base}/destinations")

    dest = spark.read.parquet(f"{base}/destinations")
    first = F.min(
        F.struct(
            F.col("total_sat").isNull().alias("no_total"),
            (-F.col("total_sat")).alias("neg_total"),
            F.col("address"),
            F.col("total_sat"),
        )
    )
    dest_summary = dest.agg(F.count(F.lit(1)).alias("destinations"), first.alias("top"))
    none = F.lit(None)
    parts = spark.read.parquet(f"{base}/total_received").select(
        "receipts", "total_sat",
        none.cast("bigint").alias("destinations"),
        none.cast("string").alias("top_destination"),
        none.cast("bigint").alias("top_destination_sat"),
    ).unionByName(
        dest_summary.select(
            none.cast("bigint").alias("receipts"),
            none.cast("bigint").alias("total_sat"),
            "destinations",
            F.col("top.address").alias("top_destination"),
            F.col("top.total_sat").alias("top_destination_sat"),
        )
    )
    return parts.agg(*[F.max(c).alias(c) for c in
                       ["receipts", "total_sat", "destinations", "top_destination", "top_destination_sat"]])


# DuckDB statements of what the jobs above return (brute-force joins, no
# pre-aggregation), used by the tests.

_SENDERS_SQL = """
SELECT s.address, CAST(sum({credit}) AS BIGINT) AS total_sat
FROM outputs p JOIN inputs i ON i.txid = p.txid
JOIN outputs s ON s.txid = i.prev_txid AND CAST(s.n AS BIGINT) = i.prev_n
WHERE p.address = (SELECT address FROM donation)
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 LIMIT 10
"""
TOP_SENDERS_BY_INPUT_SQL = TABLES + _SENDERS_SQL.format(credit="s.amount_sat")
TOP_SENDERS_BY_PAYMENT_SQL = TABLES + _SENDERS_SQL.format(credit="p.amount_sat")

_PAYMENT_SENDERS_SQL = """
, pay AS (SELECT * FROM outputs WHERE address = (SELECT address FROM donation)),
amounts AS (
  SELECT txid, arg_max(amount_sat, (n IS NOT NULL, n, amount_sat IS NOT NULL, amount_sat)) AS amount_sat
  FROM pay GROUP BY txid)
SELECT p.txid, list_sort(list(s.address)) AS senders, any_value(a.amount_sat) AS amount_sat
FROM pay p JOIN inputs i ON i.txid = p.txid
JOIN outputs s ON s.txid = i.prev_txid {outpoint}
JOIN amounts a ON a.txid = p.txid
GROUP BY p.txid
"""
PAYMENT_SENDERS_SQL = TABLES + _PAYMENT_SENDERS_SQL.format(outpoint="")
PAYMENT_SENDERS_OUTPOINT_SQL = TABLES + _PAYMENT_SENDERS_SQL.format(outpoint="AND CAST(s.n AS BIGINT) = i.prev_n")

RECEIPT_COUNT_SQL = TABLES + """
SELECT count(*) AS receipts FROM outputs WHERE address = (SELECT address FROM ransom)
"""

TOTAL_RECEIVED_SQL = TABLES + """
SELECT CAST(coalesce(sum(amount_sat), 0) AS BIGINT) AS total_sat
FROM outputs WHERE address = (SELECT address FROM ransom)
"""

_ONWARD = """
SELECT d.address, CAST(sum(p.amount_sat) AS BIGINT) AS total_sat
FROM outputs p JOIN inputs i ON i.prev_txid = p.txid AND i.prev_n = CAST(p.n AS BIGINT)
JOIN outputs d ON d.txid = i.txid
WHERE p.address = (SELECT address FROM ransom) GROUP BY 1
"""
ONWARD_DESTINATIONS_SQL = TABLES + _ONWARD
DESTINATION_COUNT_SQL = TABLES + f"SELECT count(*) AS destinations FROM ({_ONWARD})"

FORWARD_TRACE_REPORT_SQL = TABLES + f"""
, d AS ({_ONWARD})
SELECT (SELECT count(*) FROM outputs WHERE address = (SELECT address FROM ransom)) AS receipts,
       (SELECT CAST(coalesce(sum(amount_sat), 0) AS BIGINT) FROM outputs
        WHERE address = (SELECT address FROM ransom)) AS total_sat,
       (SELECT count(*) FROM d) AS destinations,
       (SELECT address FROM d ORDER BY total_sat DESC NULLS LAST, address LIMIT 1) AS top_destination,
       (SELECT total_sat FROM d ORDER BY total_sat DESC NULLS LAST, address LIMIT 1) AS top_destination_sat
"""
