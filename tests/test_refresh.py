"""Refreshed balances: against DuckDB, and the same however the batches are applied."""

from __future__ import annotations

import pytest

from ledgerflow.ledger import Ledger
from ledgerflow.plans import refresh
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import table_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    root = table_dir(folder)
    assert_same_rows(refresh.refresh_address_balances(spark, root), root, refresh.REFRESH_ADDRESS_BALANCES_SQL)


def test_parts_stops_and_repeats_give_the_same_table(spark, scratch, monkeypatch):
    root = table_dir("sf0.001")
    whole = Ledger(spark, root)
    cuts = [r[0] for r in whole.export_lines.selectExpr("explode(percentile(batch_id, array(0.3, 0.6)))").collect()]

    def upto(batch):
        part = Ledger(spark, root)
        part.__dict__["export_lines"] = whole.export_lines.where(f"batch_id <= {batch}")
        return part

    at_once = sorted(spark_rows(refresh.refresh_address_balances(spark, whole, f"{scratch}/once"))[1])
    assert at_once
    refresh.refresh_address_balances(spark, upto(cuts[0]), f"{scratch}/parts")
    before = sorted(spark_rows(refresh.refreshed_balances(spark, f"{scratch}/parts"))[1])
    with monkeypatch.context() as stopped:
        stopped.setattr(refresh, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_address_balances(spark, upto(cuts[1]), f"{scratch}/parts")
    assert sorted(spark_rows(refresh.refreshed_balances(spark, f"{scratch}/parts"))[1]) == before
    refresh.refresh_address_balances(spark, upto(cuts[1]), f"{scratch}/parts")
    for _ in range(2):
        assert sorted(spark_rows(refresh.refresh_address_balances(spark, whole, f"{scratch}/parts"))[1]) == at_once
    tables = [sorted(spark_rows(refresh.refreshed_balances(spark, f"{scratch}/{w}"))[1]) for w in ("once", "parts")]
    assert tables[0] == tables[1]
