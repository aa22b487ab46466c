"""Reading delivered lines as a stream and running a query to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerflow import schema
from ledgerflow.sources.exports import parse_export_lines


def line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered export lines from the landing folder (or one file) as a streaming DataFrame."""
    reader = spark.readStream.schema(schema.EXPORT_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def parsed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed rows of the delivered lines, under the same rules as the batch line parser."""
    return parse_export_lines(line_stream(spark, landing, max_files_per_trigger))


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; a later call resumes from the checkpoint."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def vout_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where((F.col("source") == "vout") & F.col("n").isNotNull())


def tx_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("source") == "transactions")
