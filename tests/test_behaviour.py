"""Behaviour models and heuristics on small ledgers built here, with known answers.

All addresses and transaction ids below are made up for the tests.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerflow.plans import behaviour
from ledgerflow.schema import INPUTS, OUTPUTS, TRANSACTIONS


def _features_for(spark, groups, per_group=60, seed=3):
    """Synthetic, well-separated feature rows: one centre per category."""
    rng = random.Random(seed)
    rows = []
    for g, (cat, centre) in enumerate(groups.items()):
        for i in range(per_group):
            rows.append((f"{{a{g}_{i}}}", cat, *[c + rng.gauss(0, 0.3) for c in centre]))
    cols = ", ".join(f"{f} double" for f in behaviour.FEATURES)
    return spark.createDataFrame(rows, f"address string, category string, {cols}")


def test_classifier_held_out_accuracy(spark):
    groups = {
        "exchange": [6, 9, 2, 0.9, 7, 1, 6, 6],
        "ransom": [3, 4, 1, 0.2, 3, 5, 3, 1],
        "mining": [5, 8, 3, 0.5, 7, 3, 0, 4],
    }
    data = _features_for(spark, groups)
    train = data.where(~F.col("address").rlike("_(4|5)[0-9]}$"))
    held = data.where(F.col("address").rlike("_(4|5)[0-9]}$"))
    model = behaviour.fit_category_model(train)
    scored = behaviour.predict_categories(model, held.drop("category")).join(held.select("address", "category"), "address")
    rows = scored.collect()
    accuracy = sum(r["predicted_category"] == r["category"] for r in rows) / len(rows)
    assert len(rows) == 60
    assert accuracy >= 0.95


def test_segments_recover_separated_groups(spark):
    groups = {"g0": [0] * 8, "g1": [5] * 8, "g2": [0, 5, 0, 5, 0, 5, 0, 5]}
    data = _features_for(spark, groups, per_group=40).drop("category")
    segs = behaviour.segment_addresses(data, k=3).collect()
    by_group: dict[str, set[int]] = {}
    for r in segs:
        by_group.setdefault(r["address"].split("_")[0], set()).add(r["segment"])
    assert all(len(s) == 1 for s in by_group.values())
    assert len({next(iter(s)) for s in by_group.values()}) == 3


def _ledger(spark, outputs, inputs, times):
    tx = spark.createDataFrame([(t, "b", s, None, None) for t, s in times.items()], TRANSACTIONS)
    out = spark.createDataFrame(outputs, OUTPUTS).select("txid", "n", "amount_sat", "address")
    ins = spark.createDataFrame(inputs, INPUTS)
    return tx, out, ins


def test_peel_chain_found_and_noise_ignored(spark):
    # A four-step peel chain: each step pays a small amount and sends the rest to a new address.
    outputs = [("t0", 1000, 0, "{src}")]
    inputs = []
    times = {"t0": 100}
    prev, amount = "t0", 1000
    for i in range(1, 5):
        pay, rest = 50, amount - 50 - 1
        outputs += [(f"t{i}", pay, 0, f"{{shop{i}}}"), (f"t{i}", rest, 1, f"{{fresh{i}}}")]
        inputs.append((f"t{i}", prev, 0 if i == 1 else 1))
        times[f"t{i}"] = 100 + i
        prev, amount = f"t{i}", rest
    # Noise: an even split, and a step whose remainder address is reused.
    outputs += [("x1", 500, 0, "{p}"), ("x1", 500, 1, "{q}"), ("x0", 1000, 0, "{src2}")]
    inputs.append(("x1", "x0", 0))
    times.update({"x0": 50, "x1": 60})
    tx, out, ins = _ledger(spark, outputs, inputs, times)
    chains = behaviour.peel_chains(tx, out, ins, min_steps=3).collect()
    assert len(chains) == 1
    c = chains[0]
    assert (c["chain_id"], c["steps"], c["peeled_sat"], c["first_txid"], c["last_txid"]) == ("t1", 4, 200, "t1", "t4")


def test_change_rules(spark):
    outputs = [
        ("f0", 100, 0, "{alice}"), ("f0", 100, 1, "{bob}"),
        # Spends alice's coin; pays carol and returns change to alice.
        ("s1", 60, 0, "{carol}"), ("s1", 39, 1, "{alice}"),
        # Spends bob's coin; pays carol (seen before) and a fresh address.
        ("s2", 70, 0, "{carol}"), ("s2", 29, 1, "{new}"),
    ]
    inputs = [("s1", "f0", 0), ("s2", "f0", 1)]
    times = {"f0": 1, "s1": 2, "s2": 3}
    tx, out, ins = _ledger(spark, outputs, inputs, times)
    got = {(r["txid"], r["n"]): r["rule"] for r in behaviour.change_outputs(tx, out, ins).collect()}
    assert got == {("s1", 0): None, ("s1", 1): "input_address", ("s2", 0): None, ("s2", 1): "fresh_address"}


def test_peel_chain_within_one_block_starts_and_ends_by_its_links(spark):
    order = ["c", "a", "d", "b"]  # neither txids nor times follow the order of the spends
    outputs, inputs, value, previous = [("z", 1000, 0, "{start}")], [], 1000, ("z", 0)
    for tx in order:
        value -= 10
        outputs += [(tx, 10, 0, "{shop}"), (tx, value, 1, f"{{fresh-{tx}}}")]
        inputs.append((tx, *previous))
        previous = (tx, 1)
    tx, out, ins = _ledger(spark, outputs, inputs, {t: 1_400_000_000 for t in ["z", *order]})
    chain = behaviour.peel_chains(tx, out, ins).collect()
    assert [(r["steps"], r["peeled_sat"], r["first_txid"], r["last_txid"]) for r in chain] == [(4, 40, "c", "b")]
