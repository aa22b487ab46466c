"""Invariants the jobs promise, checked on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.ledger import Ledger
from ledgerflow.plans import addresses, ingest, reach, trace, watchlist
from tests.conftest import table_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def root(request):
    return table_dir(request.param)


def test_received_outputs_sum_to_clean_outputs(spark, root):
    totals = addresses.address_received_totals(spark, root)
    assert totals.agg(F.sum("outputs")).first()[0] == Ledger(spark, root).clean_outputs.count()


def test_reuse_histogram_accounts_for_every_output(spark, root):
    hist = addresses.address_reuse_histogram(spark, root)
    assert hist.agg(F.sum(F.col("outputs") * F.col("addresses"))).first()[0] == Ledger(spark, root).clean_outputs.count()


def test_unspent_and_spent_partition_the_clean_outputs(spark, root):
    lg = Ledger(spark, root)
    unspent = addresses.utxo_set(spark, root).select("txid", "n")
    spent = addresses.spend_edges(spark, root).select("txid", "n").distinct()
    assert unspent.join(spent, ["txid", "n"]).count() == 0
    assert unspent.count() + spent.count() == lg.clean_outputs.count()


def test_dedup_transactions_keeps_loaded_rows(spark, root):
    lg = Ledger(spark, root)
    clean = ingest.dedup_transactions(spark, root)
    assert clean.count() == clean.select("txid").distinct().count()
    assert clean.exceptAll(lg.transactions).count() == 0


def test_kept_plus_rejected_equals_input(spark, root):
    lg = Ledger(spark, root)
    rejected = ingest.rejected_rows(spark, root).groupBy("origin").count()
    counts = {r["origin"]: r["count"] for r in rejected.collect()}
    assert counts.get("btc_tx", 0) + lg.transactions.count() == lg.raw_transactions.count()
    assert counts.get("btc_vout", 0) + lg.outputs.count() == lg.raw_outputs.count()
    assert counts.get("btc_vin", 0) + lg.inputs.count() == lg.raw_inputs.count()
    assert counts.get("export_lines", 0) + lg.parsed_lines.count() == lg.export_lines.count()


def test_destination_count_equals_destinations(spark, root):
    count = trace.destination_count(spark, root).first()["destinations"]
    assert count == trace.onward_destinations(spark, root).count()


def test_outpoint_senders_are_a_sub_multiset(spark, root):
    loose = {r["txid"]: r["senders"] for r in trace.payment_senders(spark, root).collect()}
    for r in trace.payment_senders_outpoint(spark, root).collect():
        remaining = list(loose[r["txid"]])
        for s in r["senders"]:
            remaining.remove(s)


def test_watchlist_receipts_match_single_address_jobs(spark, root):
    lg = Ledger(spark, root)
    address = lg.ransom_address()
    rows = {r["address"]: r for r in watchlist.watchlist_receipts(spark, root).collect()}
    if address is None:
        pytest.skip("no default address in these tables")
    assert rows[address]["receipts"] == trace.receipt_count(spark, root).first()["receipts"]
    assert rows[address]["total_sat"] == trace.total_received(spark, root).first()["total_sat"]


def test_pair_flows_agree_with_watchlist_flows(spark, root):
    watched = {r["address"] for r in Ledger(spark, root).watched.collect()}
    flows = {(r["sender"], r["recipient"]): (r["tx_count"], r["total_sat"])
             for r in addresses.address_pair_flows(spark, root).collect()
             if r["sender"] in watched and r["recipient"] in watched}
    between = {(r["from_address"], r["to_address"]): (r["tx_count"], r["total_sat"])
               for r in watchlist.watchlist_flows(spark, root).collect()}
    assert flows == between


def test_unlimited_forward_reach_is_closed_under_spending(spark, root):
    lg = Ledger(spark, root)
    reached = reach.forward_reach(spark, root, max_hops=1000).select("txid", "n")
    beyond = reach.next_hop(lg.clean_outputs, lg.clean_inputs, reached).select("txid", "n")
    assert beyond.join(reached, ["txid", "n"], "left_anti").count() == 0


def test_forward_reach_follows_coins_to_their_end(spark):
    """The chain of 20 spends is made up for this test."""
    ledger = Ledger.from_frames(
        spark,
        raw_outputs=spark.createDataFrame(
            [(f"t{i}", "1.0", "0", f"{{a{i}}}") for i in range(21)], "hash string, value string, n string, public_key string"
        ),
        raw_inputs=spark.createDataFrame(
            [(f"t{i + 1}", f"t{i}", "0") for i in range(20)], "txid string, tx_hash string, vout string"
        ),
    )
    hops = {r["txid"]: r["hop"] for r in reach.forward_reach(spark, ledger, "{a0}").collect()}
    assert hops == {f"t{i}": i for i in range(21)}


def test_results_do_not_depend_on_partitioning(spark, root):
    lg = Ledger(spark, root)
    shuffled = Ledger.from_frames(
        spark,
        raw_transactions=lg.raw_transactions.repartition(13),
        raw_outputs=lg.raw_outputs.repartition(1),
        raw_inputs=lg.raw_inputs.repartition(7),
        export_lines=lg.export_lines,
        watchlist=lg.watchlist,
    )
    for job in (trace.top_senders_by_input, addresses.address_balances, addresses.spend_edges):
        assert sorted(job(spark, shuffled).collect()) == sorted(job(spark, root).collect())
