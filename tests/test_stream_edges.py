"""Edge cases of the streaming jobs on delivered lines built here (all ids and addresses made up)."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerflow import schema
from ledgerflow.streaming import jobs

T0 = dt.datetime(2014, 10, 1, 1, 4, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def _land(spark, folder, rows):
    df = spark.createDataFrame(rows, schema.EXPORT_LINES)
    df.write.parquet(os.path.join(folder, "landing"))
    return os.path.join(folder, "landing")


def test_sessions_split_only_after_more_than_six_hours(spark, scratch):
    micro = dt.timedelta(microseconds=1)
    arrivals = [T0, T0 + 6 * HOUR, T0 + 12 * HOUR + micro, T0 + 12 * HOUR + micro]
    rows = []
    for i, at in enumerate(arrivals):
        rows.append((i, 100 + i, at, "vout", f"t{i},0.5,0,{{hot}}"))
    rows.append((10, 110, arrivals[0], "vout", "t0,0.5,0,{hot}"))  # a replay: not a new delivery
    rows.append((11, 111, arrivals[1], "vout", "t9,oops,0,{hot}"))  # amount unreadable: counted, not summed
    landing = _land(spark, scratch, rows)
    got = sorted(
        (r["session_start"], r["outputs"], r["total_sat"])
        for r in jobs.address_sessions(spark, landing, os.path.join(scratch, "work")).collect()
    )
    starts = [r[0].astimezone(dt.timezone.utc) for r in got]
    assert starts == [T0, T0 + 12 * HOUR + micro]
    assert [(r[1], r[2]) for r in got] == [(3, 100_000_000), (2, 100_000_000)]


def test_a_late_delivery_joins_the_sessions_around_it(spark, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    for i, hours in enumerate([(0, 10), (5,)]):
        rows = [(h, 100 + h, T0 + h * HOUR, "vout", f"t{h},0.5,0,{{late}}") for h in hours]
        spark.createDataFrame(rows, schema.EXPORT_LINES).coalesce(1).write.mode("append").parquet(landing)
        found = jobs.address_sessions(spark, landing, work).collect()
        assert len(found) == 2 - i
    assert (found[0].session_end - found[0].session_start, found[0].outputs, found[0].total_sat) == (10 * HOUR, 3, 150_000_000)


def _hour(seconds: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds - seconds % 3600, dt.timezone.utc)


def test_hourly_watermark_drops_rows_below_it(spark, scratch):
    base = 1_412_121_600  # 2014-10-01 00:00:00 UTC
    rows = [
        (0, 1, T0, "transactions", f"a,b,{base + 30000},1,1"),
        (1, 2, T0 + HOUR, "transactions", f"c,b,{base + 30000 - 21600},1,1"),  # exactly at the watermark: kept
        (2, 2, T0 + HOUR, "transactions", f"d,b,{base + 30000 - 21601},1,1"),  # below it: dropped
        (3, 2, T0 + HOUR, "transactions", f"e,b,{base + 30000 - 21601},1,1"),  # a second dropped line
        (4, 3, T0 + 2 * HOUR, "transactions", f"a,b,{base + 30000},1,1"),  # same txid again: counted once
    ]
    landing = _land(spark, scratch, rows)
    got = {r["window_start"].astimezone(dt.timezone.utc): (r["txs"], r["dropped"])
           for r in jobs.hourly_tx_counts(spark, landing, os.path.join(scratch, "work")).collect()}
    # c, d and e share the 02:00 hour: one kept transaction, two dropped lines.
    assert got == {_hour(base + 30000): (1, 0), _hour(base + 8400): (1, 2)}


def test_a_late_file_never_repeats_a_line(spark, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    for line_id, batch_id in [(5, 20), (1, 10)]:  # the earlier batch arrives last
        row = [(line_id, batch_id, T0, "vout", "t0,0.5,0,{a}")]
        spark.createDataFrame(row, schema.EXPORT_LINES).write.mode("append").parquet(landing)
        seen = jobs.dedup_lines(spark, landing, work).collect()
    assert [(r["line_id"], r["batch_id"]) for r in seen] == [(5, 20)]


def test_an_unreadable_earlier_result_fails_the_job(spark, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    for i in range(2):
        row = [(i, i, T0, "transactions", f"t{i},b,1412121600,1,1")]
        spark.createDataFrame(row, schema.EXPORT_LINES).write.mode("append").parquet(landing)
        if i == 0:
            assert jobs.monthly_counts_stream(spark, landing, work).first()["tx_count"] == 1
    damaged = os.path.join(work, "results", "epoch=0", "part-damaged.parquet")
    with open(damaged, "w") as f:
        f.write("deliberately not a Parquet file, made up for this test")
    with pytest.raises(Exception, match="(?i)parquet|stream"):
        jobs.monthly_counts_stream(spark, landing, work)
