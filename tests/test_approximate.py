"""Approximate queries checked against exact counts within their stated error bounds."""

from __future__ import annotations

import math

import pytest

from ledgerflow.plans import activity, addresses
from tests.compare import duck_rows
from tests.conftest import table_dir
from ledgerflow.plans.sql_prelude import TABLES

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_bounds(spark, folder):
    root = table_dir(folder)
    _, exact = duck_rows(root, TABLES + "SELECT address, count(*) FROM clean_outputs GROUP BY address")
    n = sum(c for _, c in exact)
    got = {r["address"]: r["approx_outputs"] for r in addresses.approx_top_receivers(spark, root).collect()}
    for address, c in exact:
        if c >= 0.01 * n:
            assert address in got
        if c < 0.005 * n:
            assert address not in got
        if address in got:
            assert abs(got[address] - c) <= 0.0025 * n


def test_heavy_hitters_small_partitions(spark):
    """Many tiny partitions force summaries to prune; bounds must still hold."""
    from ledgerflow.operators.sketch import heavy_hitters

    # Made-up values: one hot value, a few warm ones and a long tail.
    rows = [("hot",)] * 3000 + [(f"warm{i}",) for i in range(5) for _ in range(300)] + [
        (f"tail{i}",) for i in range(5000)
    ]
    df = spark.createDataFrame(rows, "v string").repartition(37)
    n = len(rows)
    got = {r["value"]: r["approx_count"] for r in heavy_hitters(df, "v", 0.01, 0.0025).collect()}
    assert abs(got["hot"] - 3000) <= 0.0025 * n
    for i in range(5):
        assert abs(got[f"warm{i}"] - 300) <= 0.0025 * n
    assert not any(k.startswith("tail") for k in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_five_percent(spark, folder):
    root = table_dir(folder)
    exact = {r["month"]: r["addresses"] for r in activity.distinct_addresses_monthly(spark, root).collect()}
    approx = {r["month"]: r["approx_addresses"] for r in activity.approx_distinct_addresses_monthly(spark, root).collect()}
    assert set(exact) == set(approx)
    for m, v in exact.items():
        assert abs(approx[m] - v) <= 0.05 * v


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_rank_error(spark, folder):
    root = table_dir(folder)
    _, rows = duck_rows(root, TABLES + """
        SELECT strftime(make_timestamp(t.time_s * 1000000), '%Y-%m') AS month, o.amount_sat
        FROM clean_outputs o JOIN clean_tx t ON t.txid = o.txid WHERE o.amount_sat IS NOT NULL""")
    by_month: dict[str, list[int]] = {}
    for m, a in rows:
        by_month.setdefault(m, []).append(a)
    got = {r["month"]: r for r in activity.approx_value_quantiles_monthly(spark, root).collect()}
    assert set(got) == set(by_month)
    for m, values in by_month.items():
        size = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[m][col]
            assert sum(1 for x in values if x <= v) >= (q - 0.01) * size
            assert sum(1 for x in values if x >= v) >= (1 - q - 0.01) * size


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_is_exact_per_month_and_reproducible(spark, folder):
    from ledgerflow.plans import transactions

    root = table_dir(folder)
    _, rows = duck_rows(root, TABLES + """
        SELECT strftime(make_timestamp(time_s * 1000000), '%Y-%m') AS month, count(*) FROM clean_tx GROUP BY 1""")
    sample = transactions.sample_transactions(spark, root, fraction=0.01, seed=5)
    got = sample.collect()
    counts: dict[str, int] = {}
    for r in got:
        counts[r["month"]] = counts.get(r["month"], 0) + 1
    assert counts == {m: math.ceil(0.01 * t) for m, t in rows}
    assert len({r["txid"] for r in got}) == len(got)
    again = transactions.sample_transactions(spark, root, fraction=0.01, seed=5).collect()
    assert sorted(again) == sorted(got)
    _, tx = duck_rows(root, TABLES + "SELECT txid, strftime(make_timestamp(time_s * 1000000), '%Y-%m') FROM clean_tx")
    months = dict(tx)
    assert all(months[r["txid"]] == r["month"] for r in got)


def test_sample_large_fraction_uses_edge_bucket(spark):
    """Strata larger than one bucket: the cut falls inside a bucket and must still be exact."""
    from ledgerflow.operators.sample import stratified_sample

    rows = [(f"id{i}", "a" if i % 3 else "b") for i in range(20000)]
    df = spark.createDataFrame(rows, "id string, s string")
    for fraction in (0.0, 0.013, 0.5, 1.0):
        got = stratified_sample(df, "s", "id", fraction, seed=11, rows_per_bucket=64).collect()
        per = {}
        for r in got:
            per[r["s"]] = per.get(r["s"], 0) + 1
        sizes = {"a": sum(1 for i in range(20000) if i % 3), "b": sum(1 for i in range(20000) if i % 3 == 0)}
        assert per == {k: math.ceil(fraction * v) for k, v in sizes.items() if math.ceil(fraction * v) > 0}
