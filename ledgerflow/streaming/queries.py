"""Streaming jobs run over a landed export folder, whose export_lines table is the delivered stream.

Each takes (spark, root) like the batch jobs; the stream source is the
export_lines table itself and the checkpoint and outputs go to a new folder
under the shared checkpoint folder unless `work` names one (pass the same
`work` again to resume).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.ledger import Ledger
from ledgerflow.plans.sql_prelude import TABLES
from ledgerflow.sources.sinks import output_dir
from ledgerflow.streaming import ingest, jobs


def _folder(root: str | Ledger) -> str:
    """The landed export folder; a stream needs its files, so a Ledger over DataFrames will not do."""
    folder = root.root if isinstance(root, Ledger) else root.rstrip("/")
    if not folder:
        raise ValueError("streaming jobs read a landed export folder; this ledger has none")
    return folder


def _lines(root: str | Ledger) -> str:
    # A glob, so the stream accepts the table landed as one file or as a folder of delivered files.
    return f"{_folder(root)}/export_lines.parquet*"


def stream_dedup_lines(spark: SparkSession, root: str | Ledger, work: str | None = None) -> DataFrame:
    """First delivery of each distinct line; repeated deliveries dropped."""
    return jobs.dedup_lines(spark, _lines(root), work or output_dir(spark, "stream_dedup_lines")).select(
        "line_id", "batch_id", "source"
    )


def stream_watchlist_alerts(spark: SparkSession, root: str | Ledger, work: str | None = None) -> DataFrame:
    """One alert per output paid to a watched address, as soon as its first delivery arrives."""
    return jobs.watchlist_alerts(
        spark, _lines(root), f"{_folder(root)}/watchlist.parquet", work or output_dir(spark, "stream_alerts")
    )


def stream_watchlist_spends(spark: SparkSession, root: str | Ledger, work: str | None = None) -> DataFrame:
    """One alert per delivered spend of coins held by a watched address."""
    return jobs.watchlist_spends(
        spark, _lines(root), f"{_folder(root)}/watchlist.parquet", Ledger.of(spark, root).clean_outputs,
        work or output_dir(spark, "stream_spends"),
    )


def stream_running_address_totals(spark: SparkSession, root: str | Ledger, work: str | None = None) -> DataFrame:
    """Received totals per address over the latest delivery of each outpoint."""
    return jobs.running_address_totals(spark, _lines(root), work or output_dir(spark, "stream_address_totals"))


def stream_monthly_counts(spark: SparkSession, root: str | Ledger, work: str | None = None) -> DataFrame:
    """Monthly transaction counts over the delivered lines, each txid counted once."""
    return jobs.monthly_counts_stream(spark, _lines(root), work or output_dir(spark, "stream_monthly_counts"))


def stream_hourly_tx_counts(spark: SparkSession, root: str | Ledger, work: str | None = None) -> DataFrame:
    """Hourly event-time counts with a six-hour watermark; late lines dropped and counted."""
    return jobs.hourly_tx_counts(spark, _lines(root), work or output_dir(spark, "stream_hourly_counts"))


def stream_address_sessions(spark: SparkSession, root: str | Ledger, work: str | None = None) -> DataFrame:
    """Sessions of each address's incoming outputs by arrival, closed after six quiet hours."""
    return jobs.address_sessions(spark, _lines(root), work or output_dir(spark, "stream_sessions"))


def restartable_batch_ingest(spark: SparkSession, root: str | Ledger, work: str | None = None) -> DataFrame:
    """Ingest every delivered batch into the typed tables; per-batch statistics are returned.

    The merged typed tables are published under `<work>/tables` (read them with `ingest.typed_tables`)
    and rejected lines under `<work>/quarantine`.
    """
    folder = work or output_dir(spark, "batch_ingest")
    stats = ingest.ingest_batches(spark, _lines(root), folder)
    ingest.write_typed_tables(spark, Ledger.of(spark, root), folder)
    return stats


# DuckDB statements of the final result each stream reaches, used by the tests.
STREAM_DEDUP_LINES_SQL = """
SELECT line_id, batch_id, source FROM (
  SELECT line_id, batch_id, source, regexp_replace(line, '\\r$', '') AS text FROM export_lines)
WHERE NOT regexp_matches(text, '^\\s*$')
QUALIFY row_number() OVER (PARTITION BY source, text ORDER BY batch_id, line_id) = 1
"""
STREAM_WATCHLIST_ALERTS_SQL = TABLES + """
SELECT p.txid, p.n, p.address, w.category, p.amount_sat, p.batch_id, p.arrived_at
FROM parsed_lines p JOIN watched w ON w.address = p.address
WHERE p.source = 'vout' AND p.n IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.txid, p.n ORDER BY p.batch_id, p.line_id) = 1
"""
STREAM_WATCHLIST_SPENDS_SQL = TABLES + """
, spends AS (
  SELECT txid, prev_txid, prev_n, min(batch_id) AS batch_id FROM parsed_lines
  WHERE source = 'vin' AND prev_n IS NOT NULL GROUP BY ALL),
delivered AS (
  SELECT txid, n, address, amount_sat, batch_id FROM parsed_lines p WHERE source = 'vout' AND n IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM clean_outputs c WHERE c.txid = p.txid AND c.n = p.n)
  QUALIFY row_number() OVER (PARTITION BY txid, n ORDER BY batch_id, line_id) = 1),
held AS (SELECT * FROM delivered UNION ALL SELECT txid, n, address, amount_sat, 0 FROM clean_outputs)
SELECT s.txid, s.prev_txid, s.prev_n, h.address, w.category, h.amount_sat, greatest(s.batch_id, h.batch_id) AS batch_id
FROM spends s JOIN held h ON h.txid = s.prev_txid AND h.n = s.prev_n JOIN watched w ON w.address = h.address
"""
STREAM_RUNNING_ADDRESS_TOTALS_SQL = TABLES + """
SELECT address, count(*) AS outputs, CAST(coalesce(sum(amount_sat), 0) AS BIGINT) AS total_sat FROM (
  SELECT * FROM parsed_lines WHERE source = 'vout' AND n IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY txid, n ORDER BY batch_id DESC, line_id DESC) = 1)
GROUP BY address
"""
STREAM_MONTHLY_COUNTS_SQL = TABLES + """
SELECT strftime(make_timestamp(time_s * 1000000), '%Y-%m') AS month, count(*) AS tx_count FROM (
  SELECT * FROM parsed_lines WHERE source = 'transactions'
  QUALIFY row_number() OVER (PARTITION BY txid ORDER BY batch_id DESC, line_id DESC) = 1)
GROUP BY 1
"""
STREAM_HOURLY_TX_COUNTS_SQL = TABLES + """
, tx AS (SELECT * FROM parsed_lines WHERE source = 'transactions'),
marks AS (
  SELECT batch_id, max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 21600 AS wm
  FROM (SELECT batch_id, max(time_s) AS m FROM tx GROUP BY batch_id)),
classified AS (
  SELECT tx.*, (marks.wm IS NULL OR tx.time_s >= marks.wm) AS kept
  FROM tx JOIN marks USING (batch_id))
SELECT to_timestamp(floor(time_s / 3600) * 3600) AS window_start,
       count(DISTINCT txid) FILTER (WHERE kept) AS txs, count(*) FILTER (WHERE NOT kept) AS dropped
FROM classified GROUP BY 1
"""
STREAM_ADDRESS_SESSIONS_SQL = TABLES + """
, firsts AS (
  SELECT * FROM parsed_lines WHERE source = 'vout' AND n IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY txid, n ORDER BY batch_id, line_id) = 1),
gaps AS (
  SELECT *, CASE WHEN lag(arrived_at) OVER w IS NULL
                   OR arrived_at - lag(arrived_at) OVER w > INTERVAL 6 HOUR THEN 1 ELSE 0 END AS fresh
  FROM firsts WINDOW w AS (PARTITION BY address ORDER BY arrived_at, batch_id, line_id)),
numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY address ORDER BY arrived_at, batch_id, line_id
                             ROWS UNBOUNDED PRECEDING) AS session FROM gaps)
SELECT address, min(arrived_at) AS session_start, max(arrived_at) AS session_end, count(*) AS outputs,
       CAST(coalesce(sum(amount_sat), 0) AS BIGINT) AS total_sat
FROM numbered GROUP BY address, session
"""
RESTARTABLE_BATCH_INGEST_SQL = TABLES + """
SELECT e.batch_id, count(*) AS lines, count(p.line_id) AS kept, count(*) - count(p.line_id) AS rejected,
       count(*) FILTER (WHERE p.source = 'transactions') AS tx_rows,
       count(*) FILTER (WHERE p.source = 'vout') AS output_rows,
       count(*) FILTER (WHERE p.source = 'vin') AS input_rows
FROM export_lines e LEFT JOIN parsed_lines p USING (line_id) GROUP BY e.batch_id
"""
