"""DuckDB statements of the typed and clean tables, for checking jobs against plain SQL.

`TABLES` is a WITH clause over the landed tables (btc_tx, btc_vout, btc_vin,
export_lines, watchlist registered as views).  It states the load, line-parse
and dedup rules independently of the Spark code, so a query written after it
is a brute-force statement of what a job returns.
"""

INTEGER_TEXT = r"'^\s*([+-]?[0-9]+)\s*$'"
DECIMAL_TEXT = r"'^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$'"


def _int(expr: str, type_name: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({expr}, {INTEGER_TEXT}, 1), '') AS {type_name})"


def _sat(expr: str) -> str:
    dec = f"TRY_CAST(NULLIF(regexp_extract({expr}, {DECIMAL_TEXT}, 1), '') AS DECIMAL(29,18))"
    return f"TRY_CAST(round({dec} * CAST(100000000 AS DECIMAL(9,0)), 0) AS BIGINT)"


def _no_comma(*cols: str) -> str:
    return " AND ".join(f"{c} IS NOT NULL AND NOT contains({c}, ',')" for c in cols)


_TIME_OK = "BETWEEN -62135596800 AND 253402300799"

TABLES = f"""
WITH
transactions AS (
  SELECT * FROM (
    SELECT tx_hash AS txid, blockhash AS block_hash, {_int('time', 'BIGINT')} AS time_s,
           {_int('tx_in_count', 'INTEGER')} AS in_count, {_int('tx_out_count', 'INTEGER')} AS out_count
    FROM btc_tx) WHERE time_s {_TIME_OK}),
outputs AS (
  SELECT hash AS txid, {_sat('value')} AS amount_sat, {_int('n', 'INTEGER')} AS n, public_key AS address
  FROM btc_vout WHERE {_no_comma('hash', 'value', 'n', 'public_key')}),
inputs AS (
  SELECT txid, tx_hash AS prev_txid, {_int('vout', 'BIGINT')} AS prev_n
  FROM btc_vin WHERE {_no_comma('txid', 'tx_hash', 'vout')}),
clean_tx AS (
  SELECT txid, block_hash, time_s, in_count, out_count FROM (
    SELECT *, row_number() OVER (PARTITION BY txid ORDER BY coalesce(block_hash <> '', false) DESC,
      time_s DESC NULLS LAST, block_hash DESC NULLS LAST, in_count DESC NULLS LAST,
      out_count DESC NULLS LAST) AS rn FROM transactions) WHERE rn = 1),
clean_outputs AS (
  SELECT txid, amount_sat, n, address FROM (
    SELECT *, row_number() OVER (PARTITION BY txid, n ORDER BY amount_sat DESC NULLS LAST,
      address DESC NULLS LAST) AS rn FROM outputs WHERE n IS NOT NULL) WHERE rn = 1),
clean_inputs AS (
  SELECT DISTINCT txid, prev_txid, prev_n FROM inputs WHERE prev_n IS NOT NULL),
split_lines AS (
  SELECT line_id, batch_id, arrived_at, source, regexp_replace(line, '\\r$', '') AS text,
         string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM export_lines),
parsed_lines AS (
  SELECT line_id, batch_id, arrived_at, source,
    CASE WHEN source IN ('transactions', 'vout', 'vin') THEN f[1] END AS txid,
    CASE WHEN source = 'transactions' THEN f[2] END AS block_hash,
    CASE WHEN source = 'transactions' THEN {_int('f[3]', 'BIGINT')} END AS time_s,
    CASE WHEN source = 'transactions' THEN {_int('f[4]', 'INTEGER')} END AS in_count,
    CASE WHEN source = 'transactions' THEN {_int('f[5]', 'INTEGER')} END AS out_count,
    CASE WHEN source = 'vout' THEN {_sat('f[2]')} END AS amount_sat,
    CASE WHEN source = 'vout' THEN {_int('f[3]', 'INTEGER')} END AS n,
    CASE WHEN source = 'vout' THEN f[4] END AS address,
    CASE WHEN source = 'vin' THEN f[2] END AS prev_txid,
    CASE WHEN source = 'vin' THEN {_int('f[3]', 'BIGINT')} END AS prev_n
  FROM split_lines
  WHERE (source = 'transactions' AND len(f) >= 3 AND coalesce({_int('f[3]', 'BIGINT')} {_TIME_OK}, false))
     OR (source = 'vout' AND len(f) = 4) OR (source = 'vin' AND len(f) = 3)),
watch_entries AS (
  SELECT CASE WHEN ends_with(a1, '}}') THEN a1 ELSE a1 || '}}' END AS address, label, category, listed_at
  FROM (SELECT CASE WHEN starts_with(a0, '{{') THEN a0 ELSE '{{' || a0 END AS a1, label, category, listed_at
        FROM (SELECT regexp_replace(address, '^\\s+|\\s+$', '', 'g') AS a0, label,
                     lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS category, listed_at
              FROM watchlist))),
watched AS (
  SELECT address,
    first(category ORDER BY listed_at, label NULLS FIRST) FILTER (WHERE category IS NOT NULL) AS category,
    first(label ORDER BY listed_at, label) FILTER (WHERE label IS NOT NULL) AS label,
    min(listed_at) AS listed_at, count(*) AS entries
  FROM watch_entries GROUP BY address),
donation AS (
  SELECT min(address) AS address FROM watchlist
  WHERE label = 'Leak site donations' AND starts_with(address, '{{')),
ransom AS (
  SELECT min(address) AS address FROM watchlist WHERE label = 'File-locker ransom collector')
"""
