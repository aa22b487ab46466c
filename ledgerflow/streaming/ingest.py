"""Restartable ingest of delivered batches into the typed tables.

Delivery batches are applied in ascending batch_id.  Lines are parsed for a
group of batches at a time and written with their rejected lines and
statistics to folders of that attempt; then each batch is committed by itself,
in order, by one entry of a commit log that names the attempt holding its rows.
Readers take only committed batches, so a stop at any point loses nothing and
repeats nothing: the next run starts at the first batch that is not in the log.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schema
from ledgerflow.ledger import Ledger
from ledgerflow.plans import upserts
from ledgerflow.sources.commits import commit, committed
from ledgerflow.sources.exports import parse_export_lines, rejected_lines


def _applied(spark: SparkSession, work: str) -> list[tuple[int, str]]:
    """(batch_id, attempt) of every committed batch; one short entry per delivery batch."""
    entries = [name.split("-") for name in committed(spark, f"{work}/commits/batches")]
    return sorted((int(batch), attempt) for batch, attempt in entries)


def _committed_rows(spark: SparkSession, work: str, name: str) -> DataFrame:
    """Rows of `name` (delivered, quarantine or stats) that belong to committed batches."""
    log = spark.createDataFrame(_applied(spark, work), "batch_id long, attempt string")
    return spark.read.parquet(f"{work}/{name}").join(log, ["batch_id", "attempt"], "left_semi").drop("attempt")


def _batch_stats(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    kept = parsed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count(F.when(F.col("source") == "transactions", 1)).alias("tx_rows"),
        F.count(F.when(F.col("source") == "vout", 1)).alias("output_rows"),
        F.count(F.when(F.col("source") == "vin", 1)).alias("input_rows"),
    )
    stats = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines")).join(kept, "batch_id", "left")
    return stats.na.fill(0).select(
        "batch_id", "lines", "kept", (F.col("lines") - F.col("kept")).alias("rejected"),
        "tx_rows", "output_rows", "input_rows",
    )


def ingest_batches(spark: SparkSession, landing: str, work: str, batches_per_group: int = 336) -> DataFrame:
    """Apply every delivered batch not yet committed under `work`; safe to call again after a stop.

    Returns one row per committed batch_id with its lines, kept and rejected
    lines and kept rows by source.  A stop repeats the parsing of at most
    `batches_per_group` batches (two weeks of hourly ones).  A batch is
    delivered whole: lines landing under a committed batch_id are a repeated
    delivery and are skipped.  Lines without a batch_id belong to no batch.
    """
    lines = spark.read.schema(schema.EXPORT_LINES).parquet(landing)
    done = {batch for batch, _ in _applied(spark, work)}
    # One value per delivery batch, not per line.
    landed = [r["batch_id"] for r in lines.select("batch_id").where("batch_id is not null").distinct().collect()]
    pending = sorted(set(landed) - done)
    for start in range(0, len(pending), batches_per_group):
        group = pending[start:start + batches_per_group]
        attempt = uuid.uuid4().hex
        rows = lines.where(F.col("batch_id").isin(group))
        parse_export_lines(rows).write.parquet(f"{work}/delivered/attempt={attempt}")
        rejected_lines(rows, "batch_id").write.parquet(f"{work}/quarantine/attempt={attempt}")
        parsed = spark.read.parquet(f"{work}/delivered/attempt={attempt}")
        _batch_stats(rows, parsed).write.parquet(f"{work}/stats/attempt={attempt}")
        for batch in group:
            commit(spark, f"{work}/commits/batches", f"{batch}-{attempt}")
    return _committed_rows(spark, work, "stats")


def quarantined_lines(spark: SparkSession, work: str) -> DataFrame:
    """Rejected lines of every committed batch."""
    return _committed_rows(spark, work, "quarantine")


def write_typed_tables(spark: SparkSession, ledger: Ledger, work: str) -> None:
    """Merge the committed batches into the typed tables and publish them under `<work>/tables`.

    The first merge starts from the ledger's clean tables, a later one from
    the tables published last, adding only the batches committed since.
    """
    applied = [batch for batch, _ in _applied(spark, work)]
    published = _published(spark, work)
    if published and published[0] == len(applied):
        return
    target = f"{work}/tables/{len(applied)}-{uuid.uuid4().hex}"
    delivered = _committed_rows(spark, work, "delivered")
    previous = f"{work}/tables/{published[0]}-{published[1]}" if published else None
    upserts.write_merges(spark, ledger, delivered, target, previous)
    commit(spark, f"{work}/commits/tables", target.rsplit("/", 1)[1])


def _published(spark: SparkSession, work: str) -> tuple[int, str] | None:
    """(number of batches, attempt) of the tables published last."""
    entries = [name.split("-") for name in committed(spark, f"{work}/commits/tables")]
    return max(((int(batches), attempt) for batches, attempt in entries), default=None)


def typed_tables(spark: SparkSession, work: str) -> dict[str, DataFrame]:
    """The transactions, outputs and inputs tables published last under `work`."""
    published = _published(spark, work)
    if published is None:
        raise ValueError(f"no typed tables were published under {work}")
    folder = f"{work}/tables/{published[0]}-{published[1]}"
    return {name: spark.read.parquet(f"{folder}/{name}/table") for name in upserts.MERGES}
