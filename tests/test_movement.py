"""Coins dealt in order, lifetimes of outputs and round trips, against DuckDB and against hand-worked ledgers.

All transactions and addresses of the small ledgers are made up for these tests.
"""

from __future__ import annotations

import hashlib
import pathlib

import pytest
from pyspark.sql import functions as F

from ledgerflow.ledger import Ledger
from ledgerflow.plans import addresses, movement
from ledgerflow.sources.sinks import shared_dir
from tests.compare import assert_same_rows
from tests.conftest import table_dir

CASES = {
    "onward_value_in_order": (movement.onward_value_in_order, movement.ONWARD_VALUE_IN_ORDER_SQL),
    "output_lifetime_survival": (movement.output_lifetime_survival, movement.OUTPUT_LIFETIME_SURVIVAL_SQL),
    "round_trip_payments": (movement.round_trip_payments, movement.ROUND_TRIP_PAYMENTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    root = table_dir(folder)
    assert_same_rows(job(spark, root), root, sql)


def ledger(spark, outputs, inputs, times=()):
    """A ledger of outputs (txid, n, address, satoshis), inputs (txid, prev_txid, prev_n) and times (txid, seconds)."""
    return Ledger.from_frames(
        spark,
        raw_transactions=spark.createDataFrame(
            [(t, "00000000", str(s), "1", "1") for t, s in times],
            "tx_hash string, blockhash string, time string, tx_in_count string, tx_out_count string",
        ),
        raw_outputs=spark.createDataFrame(
            [(t, "oops" if s is None else f"{s / 1e8:.8f}", str(n), a) for t, n, a, s in outputs],
            "hash string, value string, n string, public_key string",
        ),
        raw_inputs=spark.createDataFrame([(t, p, str(n)) for t, p, n in inputs], "txid string, tx_hash string, vout string"),
    )


def test_each_satoshi_goes_to_one_output(spark):
    outputs = [
        ("a", 0, "{x}", 10), ("b", 0, "{me}", 20), ("c", 0, "{me}", 5), ("d", 0, "{me}", None),
        # Spends a, b and c: {me}'s coins lie at 10 to 35, of which 33 to 35 are the fee.
        ("t", 0, "{p}", 12), ("t", 1, "{q}", 0), ("t", 2, "{r}", 8), ("t", 3, "{p}", 13),
        # Spends c again, and pays more than its known inputs hold.
        ("u", 0, "", 3), ("u", 1, "{me}", 40),
    ]
    inputs = [("t", "a", 0), ("t", "b", 0), ("t", "c", 0), ("t", "d", 0), ("t", "gone", 1), ("u", "c", 0)]
    found = movement.onward_value_in_order(spark, ledger(spark, outputs, inputs), "{me}").collect()
    assert {tuple(r) for r in found} == {("{p}", 15, 1), ("{r}", 8, 1), ("", 3, 1), ("{me}", 2, 1)}


def test_no_more_is_dealt_than_was_spent(spark):
    lg = Ledger(spark, table_dir("sf0.01"))
    dealt = movement.onward_value_in_order(spark, lg).agg(F.sum("value_sat")).first()[0]
    own = addresses.spend_edges(spark, lg).where((F.col("address") == lg.ransom_address()) & (F.col("amount_sat") > 0))
    assert 0 < dealt <= own.agg(F.sum("amount_sat")).first()[0]


@pytest.mark.parametrize("span", [1, 4, 1_000])
def test_survival_is_the_same_however_ages_are_split(spark, span):
    ages = [(0, True), (2, True), (2, False), (5, True), (5, True), (7, False), (9, True)]
    df = movement.survival_curve(spark.createDataFrame(ages, "age_s long, spent boolean"), span)
    got = [tuple(r) for r in df.orderBy("age_s").collect()]
    assert [r[:3] for r in got] == [(0, 7, 1), (2, 6, 1), (5, 4, 2), (9, 1, 1)]
    assert [r[3] for r in got] == pytest.approx([6 / 7, 5 / 7, 5 / 14, 0])


def test_round_trips_pass_through_others(spark):
    outputs = [
        ("s", 0, "{me}", 9),
        ("t1", 0, "{me}", 4), ("t1", 1, "{x}", 5),  # change paid straight back is no round trip
        ("t2", 0, "", 5),
        ("t3", 0, "{me}", 2), ("t3", 1, "{me}", None), ("t3", 2, "{y}", 1),
        ("t4", 0, "{me}", 1),
    ]
    inputs = [("t1", "s", 0), ("t2", "t1", 1), ("t3", "t2", 0), ("t4", "t3", 2), ("t4", "t1", 0)]
    small = ledger(spark, outputs, inputs)
    trips = {(r.txid, r.n, r.return_txid, r.spends, r.returned_sat) for r in movement.round_trip_payments(spark, small).collect()}
    assert trips == {("s", 0, "t3", 3, 2), ("s", 0, "t4", 4, 1)}
    assert {r.return_txid for r in movement.round_trip_payments(spark, small, 3).collect()} == {"t3"}
    assert movement.round_trip_payments(spark, small, 2).count() == 0


def test_outputs_spent_together_share_their_trails(spark):
    """Thousands of outputs that one transaction spends must not be carried through every further spend."""
    ids = [hashlib.sha256(str(n).encode()).hexdigest() for n in range(5_000)]
    outputs = [(i, 0, "{me}", 1) for i in ids] + [(f"t{k}", 0, "{x}", 1) for k in range(1, 6)] + [("t6", 0, "{me}", 1)]
    inputs = [("t1", i, 0) for i in ids] + [(f"t{k + 1}", f"t{k}", 0) for k in range(1, 6)]
    small = ledger(spark, outputs, inputs)
    shared = pathlib.Path(shared_dir(spark).removeprefix("file:"))

    def written() -> int:
        return sum(f.stat().st_size for f in shared.rglob("*") if f.is_file())

    sizes = [written()]
    for spends in (2, 6):
        trips = movement.round_trip_payments(spark, small, spends)
        sizes.append(written())
    assert sizes[2] - sizes[1] < 1.2 * (sizes[1] - sizes[0])
    assert [tuple(r) for r in trips.groupBy("return_txid", "spends").count().collect()] == [("t6", 6, 5_000)]
