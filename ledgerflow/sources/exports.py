"""Typed loads of the three ledger exports and of delivered export lines.

The exports are comma-separated text with no quoting.  A transactions row is
kept when its time is a usable integer; an outputs row when its line had
exactly four fields; an inputs row when it had exactly three.  Rows that do
not pass are not lost: `rejected_rows` lists them with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schema
from ledgerflow.functions import (
    btc_to_satoshi,
    join_fields,
    split_fields,
    strict_integer,
    strip_trailing_cr,
    valid_epoch,
)

_FIELD_COUNT = {"btc_vout": 4, "btc_vin": 3}


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    return spark.read.schema(schema.TABLE_FILES[table]).parquet(path)


def read_export_text(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a raw comma-separated export file into the landed all-text form.

    Lines are split on every comma with no quoting or trimming.  For outputs
    and inputs the last column keeps any surplus commas, so the field-count
    rule of the typed load drops such lines; a short line leaves trailing
    columns NULL.  For transactions only the first five fields are kept.
    """
    lines = spark.read.text(path).select(strip_trailing_cr("value").alias("line"))
    names = schema.TABLE_FILES[table].fieldNames()
    if table == "btc_tx":
        parts = split_fields("line")
    else:
        parts = F.split("line", ",", len(names))
    return lines.select(*[F.get(parts, i).alias(name) for i, name in enumerate(names)])


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Typed transactions from a raw comma-separated export file or folder."""
    return load_transactions(read_export_text(spark, path, "btc_tx"))


def read_outputs(spark: SparkSession, path: str) -> DataFrame:
    """Typed outputs from a raw comma-separated export file or folder."""
    return load_outputs(read_export_text(spark, path, "btc_vout"))


def read_inputs(spark: SparkSession, path: str) -> DataFrame:
    """Typed inputs from a raw comma-separated export file or folder."""
    return load_inputs(read_export_text(spark, path, "btc_vin"))


# Typed columns from the text fields, by name; shared by the table loads and the line parser.
def _transaction_columns(txid: Column, block: Column, time: Column, ins: Column, outs: Column) -> dict:
    return {
        "txid": txid,
        "block_hash": block,
        "time_s": strict_integer(time, "bigint"),
        "in_count": strict_integer(ins, "int"),
        "out_count": strict_integer(outs, "int"),
    }


def _output_columns(txid: Column, value: Column, n: Column, key: Column) -> dict:
    return {
        "txid": txid,
        "amount_sat": btc_to_satoshi(value),
        "n": strict_integer(n, "int"),
        "address": key,
    }


def _input_columns(txid: Column, prev: Column, vout: Column) -> dict:
    return {"txid": txid, "prev_txid": prev, "prev_n": strict_integer(vout, "bigint")}


def _named(cols: dict) -> list:
    return [c.alias(name) for name, c in cols.items()]


def _transaction_kept(time: Column) -> Column:
    return F.coalesce(valid_epoch(strict_integer(time, "bigint")), F.lit(False))


def _fields_kept(*cols: Column) -> Column:
    """All fields present and none holding a comma: the line had exactly len(cols) fields."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull() & ~c.contains(",")
    return F.coalesce(cond, F.lit(False))


def valid_transaction_rows(raw: DataFrame) -> DataFrame:
    """Landed transactions rows whose time is an integer in years 1-9999 (no field-count check)."""
    return raw.where(_transaction_kept(F.col("time")))


def valid_output_rows(raw: DataFrame) -> DataFrame:
    """Landed outputs rows that were exactly four-field lines; contents are not checked."""
    return raw.where(_fields_kept(*[F.col(c) for c in ("hash", "value", "n", "public_key")]))


def valid_input_rows(raw: DataFrame) -> DataFrame:
    """Landed inputs rows that were exactly three-field lines."""
    return raw.where(_fields_kept(*[F.col(c) for c in ("txid", "tx_hash", "vout")]))


def load_transactions(raw: DataFrame) -> DataFrame:
    """Typed transactions: rows whose time is an integer in years 1-9999.

    Repeated rows are kept; other fields may be null or anything.
    """
    c = F.col
    return valid_transaction_rows(raw).select(
        *_named(_transaction_columns(c("tx_hash"), c("blockhash"), c("time"), c("tx_in_count"), c("tx_out_count")))
    )


def load_outputs(raw: DataFrame) -> DataFrame:
    """Typed outputs: rows that were four-field lines, amounts in exact satoshis."""
    c = F.col
    return valid_output_rows(raw).select(
        *_named(_output_columns(c("hash"), c("value"), c("n"), c("public_key")))
    )


def load_inputs(raw: DataFrame) -> DataFrame:
    """Typed inputs: rows that were three-field lines, with the spent outpoint typed."""
    c = F.col
    return valid_input_rows(raw).select(
        *_named(_input_columns(c("txid"), c("tx_hash"), c("vout")))
    )


def _split_lines(lines: DataFrame) -> DataFrame:
    text = strip_trailing_cr("line")
    return lines.select(
        "line_id", "batch_id", "arrived_at", "source",
        text.alias("text"), split_fields(text).alias("f"),
    )


def _line_kept() -> Column:
    f = F.col("f")
    size = F.size(f)
    src = F.col("source")
    return (
        F.when(src == "transactions", (size >= 3) & _transaction_kept(F.get(f, 2)))
        .when(src == "vout", size == 4)
        .when(src == "vin", size == 3)
        .otherwise(F.lit(False))
    )


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Delivered raw lines to typed rows under the same rules as the table loads.

    One row per line that passes its source's rule; repeated deliveries stay.
    A trailing carriage return is not part of the line.  Columns a source does
    not have are NULL.
    """
    f = F.col("f")
    src = F.col("source")
    tx = _transaction_columns(*[F.get(f, i) for i in range(5)])
    out = _output_columns(*[F.get(f, i) for i in range(4)])
    inp = _input_columns(*[F.get(f, i) for i in range(3)])

    def pick(name: str, dtype: str) -> Column:
        expr = F.lit(None).cast(dtype)
        for source, cols in (("transactions", tx), ("vout", out), ("vin", inp)):
            if name in cols:
                expr = F.when(src == source, cols[name].cast(dtype)).otherwise(expr)
        return expr.alias(name)

    typed = [
        pick(field.name, field.dataType.simpleString())
        for field in schema.PARSED_LINES.fields[4:]
    ]
    return (
        _split_lines(lines)
        .where(_line_kept())
        .select("line_id", "batch_id", "arrived_at", "source", *typed)
    )


def rejected_lines(lines: DataFrame, *also: str) -> DataFrame:
    """Delivered lines the line parser drops: (origin, line_id, content, reason) and the columns `also`."""
    return _split_lines(lines).where(~_line_kept()).select(
        F.lit("export_lines").alias("origin"),
        F.col("line_id"),
        F.col("text").alias("content"),
        F.when(F.col("source") == "transactions", "bad_time").otherwise("field_count").alias("reason"),
        *also,
    )


def rejected_rows(
    raw_transactions: DataFrame,
    raw_outputs: DataFrame,
    raw_inputs: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Quarantine: every export row or delivered line the loads drop, with the reason.

    For each origin, kept rows plus rejected rows equal the input rows.
    """
    c = F.col
    null_id = F.lit(None).cast("bigint").alias("line_id")
    tx = raw_transactions.where(~_transaction_kept(c("time"))).select(
        F.lit("btc_tx").alias("origin"), null_id,
        join_fields("tx_hash", "blockhash", "time", "tx_in_count", "tx_out_count").alias("content"),
        F.lit("bad_time").alias("reason"),
    )
    vout = raw_outputs.where(~_fields_kept(c("hash"), c("value"), c("n"), c("public_key"))).select(
        F.lit("btc_vout").alias("origin"), null_id,
        join_fields("hash", "value", "n", "public_key").alias("content"),
        F.lit("field_count").alias("reason"),
    )
    vin = raw_inputs.where(~_fields_kept(c("txid"), c("tx_hash"), c("vout"))).select(
        F.lit("btc_vin").alias("origin"), null_id,
        join_fields("txid", "tx_hash", "vout").alias("content"),
        F.lit("field_count").alias("reason"),
    )
    return tx.unionByName(vout).unionByName(vin).unionByName(rejected_lines(lines))
