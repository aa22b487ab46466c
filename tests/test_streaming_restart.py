"""Streaming jobs stopped part-way and resumed from their checkpoint end with the one-run result."""

from __future__ import annotations

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerflow.ledger import Ledger
from ledgerflow.plans import upserts
from ledgerflow.sources.commits import commit
from ledgerflow.streaming import ingest, jobs, queries
from tests.compare import assert_same_rows
from tests.conftest import table_dir

SOURCE = "sf0.001"
CHUNKS = 5


def _land(folder: str, first: int, last: int) -> None:
    """Write delivery chunks first..last-1 as separate files, in delivery order."""
    table = pq.read_table(os.path.join(table_dir(SOURCE), "export_lines.parquet"))
    batches = sorted(set(table.column("batch_id").to_pylist()))
    edges = [batches[len(batches) * i // CHUNKS] for i in range(CHUNKS)] + [batches[-1] + 1]
    for i in range(first, last):
        lo, hi = edges[i], edges[i + 1]
        part = table.filter(pc.and_(pc.greater_equal(table["batch_id"], lo), pc.less(table["batch_id"], hi)))
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        stamp = 1_700_000_000 + i * 60
        os.utime(path, (stamp, stamp))
        time.sleep(0.01)


CASES = {
    "dedup": (lambda s, land, work: jobs.dedup_lines(s, land, work, 1), queries.STREAM_DEDUP_LINES_SQL),
    "alerts": (
        lambda s, land, work: jobs.watchlist_alerts(s, land, f"{table_dir(SOURCE)}/watchlist.parquet", work, 1),
        queries.STREAM_WATCHLIST_ALERTS_SQL,
    ),
    "spends": (
        lambda s, land, work: jobs.watchlist_spends(
            s, land, f"{table_dir(SOURCE)}/watchlist.parquet", Ledger(s, table_dir(SOURCE)).clean_outputs, work, 1
        ),
        queries.STREAM_WATCHLIST_SPENDS_SQL,
    ),
    "totals": (lambda s, land, work: jobs.running_address_totals(s, land, work, 1),
               queries.STREAM_RUNNING_ADDRESS_TOTALS_SQL),
    "monthly": (lambda s, land, work: jobs.monthly_counts_stream(s, land, work, 1), queries.STREAM_MONTHLY_COUNTS_SQL),
    "hourly": (lambda s, land, work: jobs.hourly_tx_counts(s, land, work, max_files_per_trigger=1),
               queries.STREAM_HOURLY_TX_COUNTS_SQL),
    "sessions": (lambda s, land, work: jobs.address_sessions(s, land, work, max_files_per_trigger=1),
                 queries.STREAM_ADDRESS_SESSIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_resume_gives_one_run_result(spark, scratch, name):
    job, sql = CASES[name]
    landing = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "work")
    os.makedirs(landing)
    _land(landing, 0, 2)
    job(spark, landing, work)
    _land(landing, 2, CHUNKS)
    result = job(spark, landing, work)
    assert_same_rows(result, table_dir(SOURCE), sql)


def test_ingest_stopped_inside_a_batch_ends_with_the_one_run_tables(spark, scratch, monkeypatch):
    root = table_dir(SOURCE)
    work = os.path.join(scratch, "work")
    commits = []

    def stop_in_third(session, folder, step):
        if len(commits) == 2:
            raise RuntimeError("stopped")
        commits.append(step)
        commit(session, folder, step)

    with monkeypatch.context() as patch:
        patch.setattr(ingest, "commit", stop_in_third)
        with pytest.raises(RuntimeError, match="stopped"):
            queries.restartable_batch_ingest(spark, root, work)
    assert [int(c.split("-")[0]) for c in commits] == sorted(int(c.split("-")[0]) for c in commits)
    ingest.write_typed_tables(spark, Ledger(spark, root), work)  # the two committed batches only
    stats = queries.restartable_batch_ingest(spark, root, work)
    assert_same_rows(stats, root, queries.RESTARTABLE_BATCH_INGEST_SQL)
    tables = ingest.typed_tables(spark, work)
    assert_same_rows(tables["transactions"], root, upserts.UPSERT_TRANSACTIONS_FROM_BATCHES_SQL)
    assert_same_rows(tables["outputs"], root, upserts.UPSERT_OUTPUTS_FROM_BATCHES_SQL)
    assert_same_rows(tables["inputs"], root, upserts.UPSERT_INPUTS_FROM_BATCHES_SQL)
    assert ingest.quarantined_lines(spark, work).count() == stats.agg({"rejected": "sum"}).first()[0]


def test_merging_the_same_batches_again_changes_nothing(spark, scratch):
    root = table_dir(SOURCE)
    once = upserts.upsert_transactions_from_batches(spark, root, f"{scratch}/first")
    again = upserts.upsert_transactions_from_batches(spark, root, f"{scratch}/second", previous=f"{scratch}/first")
    assert sorted(again.collect(), key=str) == sorted(once.collect(), key=str)


def test_ingest_resumes_without_repeating_batches(spark, scratch):
    landing = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "work")
    os.makedirs(landing)
    _land(landing, 0, 3)
    ingest.ingest_batches(spark, landing, work, 50)
    _land(landing, 3, CHUNKS)
    stats = ingest.ingest_batches(spark, landing, work)
    assert_same_rows(stats, table_dir(SOURCE), queries.RESTARTABLE_BATCH_INGEST_SQL)
    # A rerun with nothing new changes nothing.
    again = ingest.ingest_batches(spark, landing, work)
    assert sorted(again.collect()) == sorted(stats.collect())
