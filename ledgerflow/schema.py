"""Declared schemas of the exported tables and of their typed forms."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _text(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


# The exports land with every field as text, exactly as exported.
RAW_TRANSACTIONS = _text("tx_hash", "blockhash", "time", "tx_in_count", "tx_out_count")
RAW_OUTPUTS = _text("hash", "value", "n", "public_key")
RAW_INPUTS = _text("txid", "tx_hash", "vout")

EXPORT_LINES = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("batch_id", LongType(), True),
        StructField("arrived_at", TimestampType(), True),
        StructField("source", StringType(), True),
        StructField("line", StringType(), True),
    ]
)

WATCHLIST = StructType(
    [
        StructField("address", StringType(), True),
        StructField("label", StringType(), True),
        StructField("category", StringType(), True),
        StructField("listed_at", TimestampType(), True),
    ]
)

TRANSACTIONS = StructType(
    [
        StructField("txid", StringType(), True),
        StructField("block_hash", StringType(), True),
        StructField("time_s", LongType(), True),
        StructField("in_count", IntegerType(), True),
        StructField("out_count", IntegerType(), True),
    ]
)

OUTPUTS = StructType(
    [
        StructField("txid", StringType(), True),
        StructField("amount_sat", LongType(), True),
        StructField("n", IntegerType(), True),
        StructField("address", StringType(), True),
    ]
)

INPUTS = StructType(
    [
        StructField("txid", StringType(), True),
        StructField("prev_txid", StringType(), True),
        StructField("prev_n", LongType(), True),
    ]
)

PARSED_LINES = StructType(
    list(EXPORT_LINES.fields[:4])
    + list(TRANSACTIONS.fields)
    + [
        StructField("amount_sat", LongType(), True),
        StructField("n", IntegerType(), True),
        StructField("address", StringType(), True),
        StructField("prev_txid", StringType(), True),
        StructField("prev_n", LongType(), True),
    ]
)

# Table names of an export folder: one Parquet file or folder per table.
TABLE_FILES = {
    "btc_tx": RAW_TRANSACTIONS,
    "btc_vout": RAW_OUTPUTS,
    "btc_vin": RAW_INPUTS,
    "export_lines": EXPORT_LINES,
    "watchlist": WATCHLIST,
}
