"""Physical-plan properties the jobs rely on to scale: no Python in batch plans, no global sort for
top-k, per-task limits before a per-group top-k, and joins that reuse existing partitioning."""

from __future__ import annotations

import re

import pytest

from ledgerflow.plans import activity, addresses, quality, trace, transactions, watchlist
from tests.conftest import table_dir

ROOT = "sf0.001"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_auto_broadcast(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


BATCH_JOBS = [
    trace.top_senders_by_input, trace.onward_destinations, trace.destination_count,
    addresses.address_balances, addresses.spend_edges, addresses.address_pair_flows,
    transactions.tx_fees, quality.double_spends, watchlist.watchlist_top_senders, activity.monthly_top_receivers,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_batch_plans_run_no_python(spark, job):
    plan = _plan(job(spark, table_dir(ROOT)))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_is_take_ordered(spark):
    plan = _plan(trace.top_senders_by_input(spark, table_dir(ROOT)))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize("job", [activity.monthly_top_receivers, watchlist.watchlist_top_senders],
                         ids=lambda j: j.__name__)
def test_top_k_per_group_limits_before_shuffle(spark, job):
    plan = _plan(job(spark, table_dir(ROOT)))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_outpoint_join_reuses_output_partitioning(spark, no_auto_broadcast):
    plan = _plan(addresses.spend_edges(spark, table_dir(ROOT)))
    # Outputs are shuffled once, for their de-duplication; the join reuses that partitioning.
    output_side = re.findall(r"Exchange hashpartitioning\(txid#\d+, n#\d+,", plan)
    assert len(output_side) == 2  # one for the outputs' dedup, one for the spends side of the join
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_coinbase_inputs_never_reach_resolving_joins(spark):
    plan = _plan(addresses.spend_edges(spark, table_dir(ROOT)))
    assert "-2147483648" in plan and "2147483647" in plan


@pytest.mark.parametrize("job", [addresses.address_received_totals, addresses.address_balances],
                         ids=lambda j: j.__name__)
def test_hot_address_aggregations_combine_before_the_shuffle(spark, job):
    """A hot address (or a large group of copies) must be reduced map-side before any exchange."""
    plan = _plan(job(spark, table_dir(ROOT)))
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(address" in line]
    assert exchanges
    for i in exchanges:
        below = "\n".join(lines[i + 1:i + 4])
        assert "partial_" in below or "keys=[address" in below
