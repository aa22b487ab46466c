"""Graph jobs against brute-force versions computed in plain Python and numpy."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerflow.plans import addresses, network
from ledgerflow.plans.sql_prelude import TABLES
from tests.compare import duck_rows
from tests.conftest import table_dir

FOLDERS = ["sf0.001", "odd"]


def _union_find_clusters(root: str) -> dict[str, tuple[str, int]]:
    _, senders = duck_rows(root, TABLES + """
        SELECT DISTINCT i.txid, o.address FROM clean_inputs i
        JOIN clean_outputs o ON o.txid = i.prev_txid AND o.n = i.prev_n WHERE o.address <> ''""")
    _, everyone = duck_rows(root, TABLES + "SELECT DISTINCT address FROM clean_outputs WHERE address <> ''")
    parent = {a: a for (a,) in everyone}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_tx: dict[str, list[str]] = {}
    for tx, a in senders:
        by_tx.setdefault(tx, []).append(a)
    for group in by_tx.values():
        for a in group[1:]:
            ra, rb = find(a), find(group[0])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members: dict[str, list[str]] = {}
    for a in parent:
        members.setdefault(find(a), []).append(a)
    out = {}
    for group in members.values():
        smallest = min(group)
        for a in group:
            out[a] = (smallest, len(group))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_clusters_match_union_find(spark, folder):
    root = table_dir(folder)
    expected = _union_find_clusters(root)
    got = {r["address"]: (r["cluster_id"], r["cluster_size"]) for r in network.address_clusters(spark, root).collect()}
    assert got == expected


def test_components_of_a_long_chain(spark):
    """A path needs many label-propagation rounds; star contraction must still find one component."""
    from ledgerflow.operators.graph import connected_components

    n = 300
    names = [f"n{i:04d}" for i in range(n)]
    edges = spark.createDataFrame([(names[i], names[i + 1]) for i in range(n - 1)], "a string, b string")
    nodes = spark.createDataFrame([(x,) for x in names + ["lonely"]], "node string")
    got = {r["node"]: r["component"] for r in connected_components(edges, nodes).collect()}
    assert all(got[x] == "n0000" for x in names)
    assert got["lonely"] == "lonely"


def _pagerank_dense(root: str, damping: float = 0.85) -> dict[str, float]:
    _, flows = duck_rows(root, addresses.ADDRESS_PAIR_FLOWS_SQL)
    nodes = sorted({s for s, *_ in flows} | {r for _, r, *_ in flows})
    index = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, r, _, total in flows:
        if s != r and total is not None and total > 0:
            w[index[s], index[r]] += total
    out = w.sum(axis=1)
    dangling = out == 0
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = (1 - damping) / n + damping * (r @ p + r[dangling].sum() / n)
        if np.abs(nxt - r).sum() < 1e-15:
            r = nxt
            break
        r = nxt
    return {a: r[i] for a, i in index.items()}


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_pagerank_matches_dense_power_iteration(spark, folder):
    root = table_dir(folder)
    expected = _pagerank_dense(root)
    got = {r["address"]: r["rank"] for r in network.address_pagerank(spark, root).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for a, v in expected.items():
        assert abs(got[a] - v) < 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_cluster_balances_sum_member_balances(spark, folder):
    root = table_dir(folder)
    clusters = {r["address"]: r["cluster_id"] for r in network.address_clusters(spark, root).collect()}
    bal = {r["address"]: r for r in addresses.address_balances(spark, root).collect()}
    expected: dict[str, list[int]] = {}
    for a, c in clusters.items():
        e = expected.setdefault(c, [0, 0, 0, 0])
        e[0] += 1
        e[1] += bal[a]["received_sat"]
        e[2] += bal[a]["spent_sat"]
        e[3] += bal[a]["balance_sat"]
    got = {r["cluster_id"]: [r["addresses"], r["received_sat"], r["spent_sat"], r["balance_sat"]]
           for r in network.cluster_balances(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_cluster_flows_match_brute_force(spark, folder):
    root = table_dir(folder)
    cluster = {a: c for a, (c, _) in _union_find_clusters(root).items()}
    _, senders = duck_rows(root, TABLES + """
        SELECT DISTINCT i.txid, o.address FROM clean_inputs i
        JOIN clean_outputs o ON o.txid = i.prev_txid AND o.n = i.prev_n WHERE o.address <> ''""")
    _, outs = duck_rows(root, TABLES + "SELECT txid, address, amount_sat FROM clean_outputs WHERE address <> ''")
    from_by_tx: dict[str, set[str]] = {}
    for tx, a in senders:
        from_by_tx.setdefault(tx, set()).add(cluster[a])
    to_by_tx: dict[str, dict[str, list]] = {}
    for tx, a, amount in outs:
        to_by_tx.setdefault(tx, {}).setdefault(cluster[a], []).append(amount)
    expected: dict[tuple, list] = {}
    for tx, froms in from_by_tx.items():
        for c_to, amounts in to_by_tx.get(tx, {}).items():
            known = [x for x in amounts if x is not None]
            part = sum(known) if known else None
            for c_from in froms:
                e = expected.setdefault((c_from, c_to), [0, None])
                e[0] += 1
                if part is not None:
                    e[1] = part + (e[1] or 0)
    got = {(r["from_cluster"], r["to_cluster"]): [r["tx_count"], r["total_sat"]]
           for r in network.cluster_pair_flows(spark, root).collect()}
    assert got == {k: v for k, v in expected.items()}


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_monthly_cluster_flows_match_brute_force(spark, folder):
    root = table_dir(folder)
    cluster = {a: c for a, (c, _) in _union_find_clusters(root).items()}
    _, months = duck_rows(root, TABLES + "SELECT txid, strftime(make_timestamp(time_s * 1000000), '%Y-%m') FROM clean_tx")
    month_of = dict(months)
    _, senders = duck_rows(root, TABLES + """
        SELECT DISTINCT i.txid, o.address FROM clean_inputs i
        JOIN clean_outputs o ON o.txid = i.prev_txid AND o.n = i.prev_n WHERE o.address <> ''""")
    _, outs = duck_rows(root, TABLES + "SELECT txid, address, amount_sat FROM clean_outputs WHERE address <> ''")
    from_by_tx: dict[str, set[str]] = {}
    for tx, a in senders:
        from_by_tx.setdefault(tx, set()).add(cluster[a])
    to_by_tx: dict[str, dict[str, list]] = {}
    for tx, a, amount in outs:
        to_by_tx.setdefault(tx, {}).setdefault(cluster[a], []).append(amount)
    expected: dict[tuple, list] = {}
    for tx, froms in from_by_tx.items():
        if tx not in month_of:
            continue
        for c_to, amounts in to_by_tx.get(tx, {}).items():
            known = [x for x in amounts if x is not None]
            part = sum(known) if known else None
            for c_from in froms:
                e = expected.setdefault((month_of[tx], c_from, c_to), [0, None])
                e[0] += 1
                if part is not None:
                    e[1] = part + (e[1] or 0)
    got = {(r["month"], r["from_cluster"], r["to_cluster"]): [r["tx_count"], r["total_sat"]]
           for r in network.cluster_pair_flows_monthly(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("job", [network.cluster_pair_flows, network.cluster_pair_flows_monthly], ids=lambda j: j.__name__)
def test_flows_share_the_senders_that_the_clusters_used(spark, job):
    """Resolving every input is most of the work, so the flows must not read the inputs once more."""
    files = job(spark, table_dir("sf0.001")).inputFiles()
    assert files and not [f for f in files if "btc_vin" in f]
