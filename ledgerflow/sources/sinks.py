"""Writing results to shared storage.

Results go to folders under the cluster's shared checkpoint folder unless the
caller names a path.  Writes refuse an existing path, so a result is never
overwritten by accident.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir."""
    folder = None
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:
        folder = None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one result under the shared folder."""
    return f"{shared_dir(spark)}/ledgerflow/{name}-{uuid.uuid4().hex}"


def write_result(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Save a result as a folder of part files; fails if the path exists.

    A sorted DataFrame keeps its order across the part files.  Parquet files are
    compressed with zstd: ids are random digits, which faster codecs leave at full length.
    """
    writer = df.write.mode("errorifexists").format(fmt)
    (writer.option("compression", "zstd") if fmt == "parquet" else writer).save(path)
    return path


def write_key_counts(df: DataFrame, key: str, count: str, path: str, quote_keys: bool = True) -> str:
    """Save `key<TAB>count` text lines, keys in double quotes when asked.

    Lines are written in ascending key order; the job fails if the folder exists.
    """
    shown = F.concat(F.lit('"'), F.col(key), F.lit('"')) if quote_keys else F.col(key)
    lines = df.orderBy(key).select(F.concat_ws("\t", shown, F.col(count).cast("string")).alias("value"))
    lines.write.mode("errorifexists").text(path)
    return path
