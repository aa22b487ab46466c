"""Links stored for searches of many hops.

A search follows the same links again and again.  They are written once,
bucketed by the column that they are followed from, so no hop shuffles them.
How a hop reads them depends on how many rows it comes from: for a few, only
the buckets that can hold their keys are read; some more are broadcast; many
are dealt out to the buckets.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.watch import BROADCAST_LIMIT
from ledgerflow.sources.sinks import shared_dir

# Most keys that are looked up by name.
NAMED_KEYS = 500


class StoredLinks:
    """`links` bucketed by `key`, for use in a with statement: the table's name is dropped at its end."""

    def __init__(self, links: DataFrame, key: str, buckets: int | None = None):
        spark = links.sparkSession
        self.key = key
        self.name = f"ledgerflow_{uuid.uuid4().hex}"
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        path = f"{shared_dir(spark)}/ledgerflow/links/{self.name}"
        # Dealt out first, so that each bucket is one sorted file instead of one from every task.
        dealt = links.repartition(buckets, key)
        dealt.write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(self.name)
        self.table = spark.table(self.name)

    def __enter__(self) -> "StoredLinks":
        return self

    def __exit__(self, *_) -> None:
        self.table.sparkSession.sql(f"DROP TABLE IF EXISTS {self.name}")

    def follow(self, rows: DataFrame) -> DataFrame:
        """The links that start at `rows` (already computed, one row per key), with the columns of both."""
        few = [r[0] for r in rows.select(self.key).limit(NAMED_KEYS + 1).collect()]
        if len(few) <= NAMED_KEYS:
            return self.table.where(F.col(self.key).isin(few)).join(F.broadcast(rows), self.key)
        if rows.limit(BROADCAST_LIMIT + 1).count() <= BROADCAST_LIMIT:
            return self.table.join(F.broadcast(rows), self.key)
        return self.table.join(rows, self.key)
