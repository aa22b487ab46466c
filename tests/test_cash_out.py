"""Where coins end up: against DuckDB on the test tables, and against brute force on a small ledger with loops.

All transactions and addresses of the small ledger are made up for these tests.
"""

from __future__ import annotations

import datetime
import random

import numpy as np
import pytest

from ledgerflow.ledger import Ledger
from ledgerflow.operators.links import StoredLinks
from ledgerflow.plans import cash_out
from ledgerflow.plans.sql_prelude import TABLES
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import table_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_shortest_cash_out_matches_sql(spark, folder):
    root = table_dir(folder)
    assert_same_rows(cash_out.shortest_cash_out(spark, root), root, cash_out.SHORTEST_CASH_OUT_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_exchange_deposits_match_sql(spark, folder):
    root = table_dir(folder)
    assert_same_rows(cash_out.exchange_deposit_detection(spark, root), root, cash_out.EXCHANGE_DEPOSIT_DETECTION_SQL)


def shares_by_matrix(outputs, inputs, address) -> dict[str, float]:
    """Smallest shares by a dense solution: transactions that no tainted coin can reach hold none."""
    outputs = {(t, n): (a, s) for t, n, a, s in outputs if s is not None and s > 0}
    spends = {}
    for txid, prev, n in inputs:
        if (prev, n) in outputs:
            spends.setdefault(txid, set()).add((prev, n))
    order = sorted(spends)
    place = {t: i for i, t in enumerate(order)}
    m, b = np.zeros((len(order), len(order))), np.zeros(len(order))
    for txid, spent in spends.items():
        total = sum(outputs[o][1] for o in spent)
        for o in spent:
            if outputs[o][0] == address:
                b[place[txid]] += outputs[o][1] / total
            elif o[0] in place:
                m[place[txid], place[o[0]]] += outputs[o][1] / total
    reached = b > 0
    for _ in order:
        reached |= m @ reached > 0
    found = np.zeros(len(order))
    keep = np.flatnonzero(reached)
    found[keep] = np.linalg.solve(np.eye(len(keep)) - m[np.ix_(keep, keep)], b[keep])
    return dict(zip(order, found, strict=True))


def holdings(outputs, inputs, address) -> dict[str, tuple[float, int]]:
    shares, spent = shares_by_matrix(outputs, inputs, address), {(p, n) for _, p, n in inputs}
    held: dict[str, list] = {}
    for txid, n, owner, sat in outputs:
        if sat is not None and sat > 0 and (txid, n) not in spent:
            got = held.setdefault(owner, [0.0, 0])
            got[0] += sat * (1.0 if owner == address else shares.get(txid, 0.0))
            got[1] += sat
    return {a: tuple(h) for a, h in held.items()}


def assert_holdings(df, expected):
    got = {r.address: (r.tainted_sat, r.unspent_sat) for r in df.collect()}
    assert {a for a, h in expected.items() if h[0] >= 2} <= set(got) <= {a for a, h in expected.items() if h[0] >= 0.5}
    for address, (tainted, unspent) in got.items():
        assert unspent == expected[address][1]
        assert abs(tainted - expected[address][0]) < 1 and 1 <= tainted <= unspent + 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tainted_holdings_match_a_dense_solution(spark, folder):
    root = table_dir(folder)
    _, outputs = duck_rows(root, TABLES + "SELECT txid, n, address, amount_sat FROM clean_outputs")
    _, inputs = duck_rows(root, TABLES + "SELECT txid, prev_txid, prev_n FROM clean_inputs")
    _, [(address,)] = duck_rows(root, TABLES + "SELECT address FROM ransom")
    assert_holdings(cash_out.tainted_holdings(spark, root), holdings(outputs, inputs, address))


@pytest.fixture(scope="module")
def looped(spark):
    """A ledger whose spends form loops, with outputs spent twice and amounts that are zero or unreadable."""
    rng = random.Random(8)
    txs, people = [f"t{i:02d}" for i in range(40)], ["{bad}", "{ex}", *(f"{{p{i}}}" for i in range(8)), ""]
    outputs = [(t, n, rng.choice(people), rng.choice([None, 0, 2 * 10**7, 3 * 10**7, 10**8])) for t in txs for n in range(3)]
    inputs = [(rng.choice(txs), *rng.choice(outputs)[:2]) for _ in range(110)]
    raw = {
        "raw_outputs": spark.createDataFrame(
            [(t, "oops" if s is None else f"{s / 1e8:.8f}", str(n), a) for t, n, a, s in outputs],
            "hash string, value string, n string, public_key string",
        ),
        "raw_inputs": spark.createDataFrame([(t, p, str(n)) for t, p, n in inputs], "txid string, tx_hash string, vout string"),
        "watchlist": spark.createDataFrame(
            [("{ex}", "Shop", "exchange", datetime.datetime(2014, 1, 1))],
            "address string, label string, category string, listed_at timestamp",
        ),
    }
    return outputs, inputs, Ledger.from_frames(spark, **raw)


def test_loops_give_the_smallest_shares(spark, looped):
    outputs, inputs, ledger = looped
    assert_holdings(cash_out.tainted_holdings(spark, ledger, "{bad}"), holdings(outputs, inputs, "{bad}"))
    with pytest.raises(RuntimeError, match="still move"):
        cash_out.tainted_shares(ledger.clean_outputs, ledger.clean_inputs, "{bad}", error_sat=0, block=1, max_rounds=1)


def test_rounds_move_no_text(spark, looped, monkeypatch):
    """Shares pass along the same links many times: links that hold ids would move them all in every round."""
    kinds = set()

    class Watched(StoredLinks):
        def __init__(self, links, key):
            kinds.update(kind for _, kind in links.dtypes)
            super().__init__(links, key)

    monkeypatch.setattr(cash_out, "StoredLinks", Watched)
    outputs, inputs, ledger = looped
    assert_holdings(cash_out.tainted_holdings(spark, ledger, "{bad}"), holdings(outputs, inputs, "{bad}"))
    assert kinds == {"bigint", "double"}


def test_shortest_way_through_loops(spark, looped):
    outputs, inputs, ledger = looped
    exits = {t for t, _, a, _ in outputs if a == "{ex}"}
    makes = {t: [(t, n) for u, n, *_ in outputs if u == t] for t, *_ in outputs}
    spenders: dict[tuple, list[str]] = {}
    for t, p, n in inputs:
        spenders.setdefault((p, n), []).append(t)

    def way(start):
        level, seen, spends = set(spenders.get(start, [])), set(), 1
        while level:
            if found := level & exits:
                return spends, min(found)
            seen |= level
            level = {s for t in level for o in makes[t] for s in spenders.get(o, [])} - seen
            spends += 1
        return None, None

    expected = {(t, n): (s, *way((t, n))) for t, n, a, s in outputs if a == "{bad}"}
    got = {(r.txid, r.n): (r.amount_sat, r.spends, r.exit_txid) for r in cash_out.shortest_cash_out(spark, ledger, "{bad}").collect()}
    assert got == expected and len({s for _, s, _ in got.values()}) > 2


def test_stored_links_are_not_shuffled(spark):
    links = spark.range(5_000).selectExpr("cast(id as string) source", "id % 7 target")
    with StoredLinks(links, "source") as stored:
        few = spark.range(3).selectExpr("cast(id as string) source").checkpoint()
        plan = stored.follow(few)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" not in plan and "In(source" in plan
        assert stored.follow(few).count() == 3
        many = spark.range(4_000).selectExpr("cast(id as string) source").repartition(3).checkpoint()
        joined = stored.table.hint("merge").join(many, "source")
        assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        assert stored.follow(many).count() == 4_000
