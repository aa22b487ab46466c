"""A durable log of finished steps: one empty file per step in a folder on shared storage.

A step is either in the log or not, wherever a job was stopped.  That needs a
store on which creating a file that must not exist yet is atomic: HDFS and
POSIX file systems are.  Object stores often aren't; keep the log elsewhere there.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _folder(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def commit(spark: SparkSession, folder: str, step: str) -> None:
    """Record `step` as finished; fails if it already is."""
    path, files = _folder(spark, f"{folder}/{step}")
    files.create(path, False).close()


def committed(spark: SparkSession, folder: str) -> list[str]:
    """Names of the finished steps, in no particular order; none when nothing was recorded yet."""
    path, files = _folder(spark, folder)
    if not files.exists(path):
        return []
    return [status.getPath().getName() for status in files.listStatus(path)]
