"""Ingest jobs: type the exports, clean them and quarantine what is dropped.

Each job writes its table to a new folder (under the shared checkpoint folder
unless a path is given) and returns the written table read back.  Running
load -> dedup once and pointing `Ledger(clean_root=...)` at the written clean
tables lets every later analysis skip the parsing and deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.ledger import Ledger
from ledgerflow.plans.saved import save_and_reload
from ledgerflow.plans.sql_prelude import TABLES
from ledgerflow.sources import exports


def load_transactions(spark: SparkSession, root: str | Ledger, path: str | None = None) -> DataFrame:
    """Typed transactions table: rows whose time is an integer in years 1-9999, repeats kept."""
    return save_and_reload(spark, Ledger.of(spark, root).transactions, "transactions", path)


def load_outputs(spark: SparkSession, root: str | Ledger, path: str | None = None) -> DataFrame:
    """Typed outputs table: four-field rows, BTC text converted to exact satoshis."""
    return save_and_reload(spark, Ledger.of(spark, root).outputs, "outputs", path)


def load_inputs(spark: SparkSession, root: str | Ledger, path: str | None = None) -> DataFrame:
    """Typed inputs table: three-field rows with the spent outpoint typed."""
    return save_and_reload(spark, Ledger.of(spark, root).inputs, "inputs", path)


def parse_export_lines(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Delivered raw lines split into typed transaction, output and input rows."""
    return Ledger.of(spark, root).parsed_lines


def rejected_rows(spark: SparkSession, root: str | Ledger, path: str | None = None) -> DataFrame:
    """Quarantine table of every export row or delivered line the loads drop, with the reason."""
    lg = Ledger.of(spark, root)
    dropped = exports.rejected_rows(lg.raw_transactions, lg.raw_outputs, lg.raw_inputs, lg.export_lines)
    return save_and_reload(spark, dropped, "rejected_rows", path)


def dedup_transactions(spark: SparkSession, root: str | Ledger, path: str | None = None) -> DataFrame:
    """Clean transactions table: one row per txid, repeated export rows resolved deterministically."""
    return save_and_reload(spark, Ledger.of(spark, root).clean_transactions, "clean_transactions", path)


def dedup_outputs(spark: SparkSession, root: str | Ledger, path: str | None = None) -> DataFrame:
    """Clean outputs table: one row per outpoint."""
    return save_and_reload(spark, Ledger.of(spark, root).clean_outputs, "clean_outputs", path)


def dedup_inputs(spark: SparkSession, root: str | Ledger, path: str | None = None) -> DataFrame:
    """Clean inputs table: distinct spends."""
    return save_and_reload(spark, Ledger.of(spark, root).clean_inputs, "clean_inputs", path)


# Sort order within each written file.  Files sorted by address keep narrow
# address ranges per Parquet row group, so a filter on one address (every
# single-address trace) skips almost all row groups.  The sort is local to each
# task: no shuffle, and a hot address cannot pile up in one task.
_FILE_ORDER = {
    "transactions": ["txid"],
    "outputs": ["address", "txid", "n"],
    "inputs": ["txid", "prev_txid", "prev_n"],
    "clean_transactions": ["txid"],
    "clean_outputs": ["address", "txid", "n"],
    "clean_inputs": ["txid", "prev_txid", "prev_n"],
}


def write_clean_tables(spark: SparkSession, root: str | Ledger, clean_root: str) -> Ledger:
    """Write the typed and clean tables under `clean_root` and return a Ledger reading them."""
    lg = Ledger.of(spark, root)
    tables = {
        "transactions": lg.transactions,
        "outputs": lg.outputs,
        "inputs": lg.inputs,
        "clean_transactions": lg.clean_transactions,
        "clean_outputs": lg.clean_outputs,
        "clean_inputs": lg.clean_inputs,
    }
    for name, df in tables.items():
        (
            df.sortWithinPartitions(*_FILE_ORDER[name])
            .write.mode("errorifexists")
            .parquet(f"{clean_root.rstrip('/')}/{name}")
        )
    written = Ledger(spark, lg.root, clean_root=clean_root)
    # A Ledger built from frames keeps its watchlist and delivered lines.
    for name in ("export_lines", "watchlist"):
        if name in vars(lg):
            vars(written)[name] = vars(lg)[name]
    return written


# DuckDB statements of what the jobs above return, used by the tests.
LOAD_TRANSACTIONS_SQL = TABLES + "SELECT * FROM transactions"
LOAD_OUTPUTS_SQL = TABLES + "SELECT * FROM outputs"
LOAD_INPUTS_SQL = TABLES + "SELECT * FROM inputs"
PARSE_EXPORT_LINES_SQL = TABLES + "SELECT * FROM parsed_lines"
DEDUP_TRANSACTIONS_SQL = TABLES + "SELECT * FROM clean_tx"
DEDUP_OUTPUTS_SQL = TABLES + "SELECT txid, n, amount_sat, address FROM clean_outputs"
DEDUP_INPUTS_SQL = TABLES + "SELECT * FROM clean_inputs"

REJECTED_ROWS_SQL = TABLES + """
SELECT 'btc_tx' AS origin, CAST(NULL AS BIGINT) AS line_id,
       concat_ws(',', coalesce(tx_hash, ''), coalesce(blockhash, ''), coalesce(time, ''),
                 coalesce(tx_in_count, ''), coalesce(tx_out_count, '')) AS content, 'bad_time' AS reason
FROM btc_tx
WHERE NOT coalesce(TRY_CAST(NULLIF(regexp_extract(time, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT)
                   BETWEEN -62135596800 AND 253402300799, false)
UNION ALL
SELECT 'btc_vout', NULL, concat_ws(',', coalesce(hash, ''), coalesce(value, ''), coalesce(n, ''),
       coalesce(public_key, '')), 'field_count'
FROM btc_vout
WHERE NOT coalesce(hash IS NOT NULL AND value IS NOT NULL AND n IS NOT NULL AND public_key IS NOT NULL
      AND NOT contains(hash, ',') AND NOT contains(value, ',') AND NOT contains(n, ',')
      AND NOT contains(public_key, ','), false)
UNION ALL
SELECT 'btc_vin', NULL, concat_ws(',', coalesce(txid, ''), coalesce(tx_hash, ''), coalesce(vout, '')), 'field_count'
FROM btc_vin
WHERE NOT coalesce(txid IS NOT NULL AND tx_hash IS NOT NULL AND vout IS NOT NULL
      AND NOT contains(txid, ',') AND NOT contains(tx_hash, ',') AND NOT contains(vout, ','), false)
UNION ALL
SELECT 'export_lines', line_id, text, CASE WHEN source = 'transactions' THEN 'bad_time' ELSE 'field_count' END
FROM split_lines WHERE line_id NOT IN (SELECT line_id FROM parsed_lines)
"""
