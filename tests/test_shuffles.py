"""How often jobs shuffle the ledger's rows: on a large ledger that decides what they cost."""

from __future__ import annotations

import pytest

from ledgerflow.ledger import Ledger
from ledgerflow.operators.graph import frontier_search
from ledgerflow.operators.numbers import packed_id, unpacked_id
from ledgerflow.plans import addresses, behaviour, cash_out, network, reach
from ledgerflow.sources.sinks import write_result
from tests.conftest import table_dir


def _shuffles(df) -> int:
    """Shuffles by key in the plan that Spark starts with."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def _features(spark, root):
    lg = Ledger(spark, root)
    return behaviour.address_features(lg.clean_transactions, lg.clean_outputs, lg.clean_inputs)


@pytest.mark.parametrize(
    ("job", "most"), [(addresses.address_counterparties, 9), (addresses.address_balance_as_of, 8), (_features, 17),
                      (behaviour.change_output_detection, 10)],
    ids=["address_counterparties", "address_balance_as_of", "address_features", "change_output_detection"],
)
def test_jobs_shuffle_no_more_than_they_need(spark, job, most):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _shuffles(job(spark, table_dir("sf0.001"))) <= most
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_packed_ids_differ_where_ids_do(spark):
    digits = "0123456789abcdef" * 4
    ids = ["", "ab", digits, digits.upper(), digits[:-1], digits + "\n", digits + "00", "0123456789abcdef" * 2, "é" * 16, "." * 33]
    rows = spark.createDataFrame([(i,) for i in ids], "txid string").select("txid", packed_id("txid").alias("packed"))
    assert [r[0] for r in rows.select(unpacked_id("packed")).collect()] == ids
    rows = rows.collect()
    assert len({bytes(r["packed"]) for r in rows}) == len(ids)
    assert {r["txid"]: bytes(r["packed"]) for r in rows}[digits] == bytes.fromhex(digits)


@pytest.mark.parametrize("job", [network.cluster_pair_flows, network.cluster_pair_flows_monthly], ids=lambda j: j.__name__)
def test_cluster_flows_match_transactions_by_packed_ids(spark, job):
    assert "unhex(" in job(spark, table_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()


def test_the_classifier_matches_transactions_by_packed_ids(spark, monkeypatch):
    seen = []

    def features(txs, outputs, inputs):
        seen.extend(df.schema["txid"].dataType.typeName() for df in (txs, outputs, inputs))
        raise InterruptedError

    monkeypatch.setattr(behaviour, "address_features", features)
    with pytest.raises(InterruptedError):
        behaviour.address_category_classifier(spark, table_dir("sf0.001"))
    assert seen == ["binary"] * 3


def test_rank_moves_along_numbers(spark, monkeypatch):
    seen = []

    def ranks(edges, nodes, **limits):
        seen.extend([edges.schema["src"], edges.schema["dst"], nodes.schema["node"]])
        raise InterruptedError

    monkeypatch.setattr(network, "pagerank", ranks)
    with pytest.raises(InterruptedError):
        network.address_pagerank(spark, table_dir("sf0.001"))
    assert [column.dataType.typeName() for column in seen] == ["long"] * 3


def test_saved_results_are_compressed_with_zstd(spark, scratch):
    files = spark.read.parquet(write_result(spark.range(3), f"{scratch}/saved")).inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)


@pytest.mark.parametrize("search", [(reach, "forward_reach"), (cash_out, "shortest_cash_out")], ids=lambda s: s[1])
def test_searches_go_from_transaction_to_transaction_on_numbers(spark, monkeypatch, search):
    module, name = search
    seen = []

    def search_once(seed, step, key, *limits, **wanted):
        seen.append([seed.schema[c].dataType.typeName() for c in key])
        return frontier_search(seed, step, key, *limits, **wanted)

    monkeypatch.setattr(module, "frontier_search", search_once)
    getattr(module, name)(spark, table_dir("sf0.001"))
    assert seen == [["long"]]


def test_reach_stops_after_the_hops_asked_for(spark):
    everything = reach.forward_reach(spark, table_dir("sf0.001")).groupBy("hop").count().collect()
    for hops in (0, 1, 2):
        some = reach.forward_reach(spark, table_dir("sf0.001"), max_hops=hops).groupBy("hop").count().collect()
        assert sorted(some) == sorted(r for r in everything if r["hop"] <= hops)
