"""A spend that is delivered before the output it spends.  All rows are made up for this test."""

from __future__ import annotations

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerflow.streaming import jobs

WHEN = datetime.datetime(2014, 10, 1, tzinfo=datetime.timezone.utc)
# Batches of (source, line): t1 and t2 both spend a0:0, which comes last and is then sent again to someone else.
BATCHES = [
    [("vin", "t1,a0,0"), ("vin", "t3,x0,1")],
    [("vin", "t1,a0,0"), ("vin", "t2,a0,00")],
    [("vout", "a0,0.5,0,{w}"), ("vout", "x0,1,1,{w}")],
    [("vout", "a0,0.5,0,{w}"), ("vout", "a0,0.7,0,{other}"), ("vin", "t1,a0,0")],
]


def test_a_late_output_raises_each_alert_once(spark, scratch):
    landing = f"{scratch}/lines"
    os.makedirs(landing)
    entries = {"address": ["{w}"], "label": ["made up"], "category": ["scam"], "listed_at": pa.array([WHEN], pa.timestamp("us", "UTC"))}
    pq.write_table(pa.table(entries), f"{scratch}/watchlist.parquet")
    # x0:1 was exported as paid to {w} with 2 satoshis, so its delivery changes nothing.
    exported = spark.createDataFrame([("x0", 1, "{w}", 2)], "txid string, n int, address string, amount_sat long")
    x0 = ("t3", "x0", 1, "{w}", "scam", 2, 10)
    late = [("t1", "a0", 0, "{w}", "scam", 50_000_000, 12), ("t2", "a0", 0, "{w}", "scam", 50_000_000, 12)]
    for i, (lines, expected) in enumerate(zip(BATCHES, [[x0], [x0], [*late, x0], [*late, x0]], strict=True)):
        columns = {
            "line_id": pa.array([i * 10 + k for k in range(len(lines))], pa.int64()),
            "batch_id": pa.array([10 + i] * len(lines), pa.int64()),
            "arrived_at": pa.array([WHEN] * len(lines), pa.timestamp("us", "UTC")),
            "source": [source for source, _ in lines],
            "line": [line for _, line in lines],
        }
        pq.write_table(pa.table(columns), f"{landing}/part-{i}.parquet")
        for _ in range(2):
            alerts = jobs.watchlist_spends(spark, landing, f"{scratch}/watchlist.parquet", exported, f"{scratch}/work")
            assert sorted(map(tuple, alerts.collect())) == expected
