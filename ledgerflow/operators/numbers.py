"""Whole numbers in place of long ids.

A search or an iteration that carries transaction ids and addresses from step
to step mostly moves text.  Numbered once, a row of it takes a few bytes, and
the text comes back with a join at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.sinks import output_dir, write_result


def packed_id(column: str) -> Column:
    """A transaction id as bytes, different for different ids: half the size of the usual 64 hexadecimal digits.

    Any other text keeps its bytes and gets 33 more, so it can't be taken for packed digits.
    """
    text = F.col(column)
    other = F.concat(text, F.lit("." * 33)).cast("binary")
    return F.when(text.rlike(r"\A[0-9a-f]{64}\z"), F.unhex(text)).otherwise(other)


def unpacked_id(column: str) -> Column:
    """The transaction id that packed_id made bytes of."""
    packed = F.col(column)
    text = packed.cast("string")
    return F.when(F.length(packed) == 32, F.lower(F.hex(packed))).otherwise(F.substring(text, F.lit(1), F.length(text) - 33))


def with_packed_ids(df: DataFrame) -> DataFrame:
    """`df` with packed transaction ids in txid and prev_txid, as far as it has them."""
    return df.withColumns({c: packed_id(c) for c in df.columns if c in ("txid", "prev_txid")})


def with_unpacked_ids(df: DataFrame) -> DataFrame:
    """`df` as it was before with_packed_ids."""
    return df.withColumns({c: unpacked_id(c) for c in df.columns if c in ("txid", "prev_txid")})


def stored(df: DataFrame) -> DataFrame:
    """`df` written once to the shared folder and read back; compressed columns take less room than a checkpoint's rows."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_result(df, output_dir(spark, "steps")))


def numbered(values: DataFrame, column: str | Column) -> DataFrame:
    """(value, id): a number for every distinct value of `column`.  They are written out, so later uses see the same ones."""
    named = values.select(F.col(column).alias("value") if isinstance(column, str) else column.alias("value"))
    return stored(named.distinct().withColumn("id", F.monotonically_increasing_id()))


def with_number(df: DataFrame, ids: DataFrame, column: str, name: str, how: str = "inner") -> DataFrame:
    """`df` with `name`, the number that `ids` has for `column`."""
    return df.join(ids.select(F.col("value").alias(column), F.col("id").alias(name)), column, how)
