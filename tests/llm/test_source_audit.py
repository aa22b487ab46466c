"""The source audit against brute force.  All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerflow.llm import source_audit

RNG = random.Random(11)
SCHEMA = "doc_id long, text string, lang string, source string, value string, i int"
WORDS = ["".join(RNG.choice("abcÀé漢") for _ in range(RNG.randint(1, 3))) for _ in range(60)]


def brute_force(rows, min_documents: int, ranks: int) -> set[tuple]:
    by_lang = defaultdict(list)
    for _, text, lang, source, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        by_lang[lang or ""].append((source or "", terms))
    out = set()
    for lang, docs in by_lang.items():
        seen = Counter(t for _, terms in docs for t in set(terms))
        kept = [t for t, n in seen.items() if n >= min_documents]
        counts = defaultdict(Counter)
        for source, terms in docs:
            for t in terms:
                if seen[t] >= min_documents:
                    counts[source][t] += 1
            counts[source].update()
        whole = sum(counts.values(), Counter())

        def shares(count):
            n = sum(count.values())
            return {t: 1 + 10**9 * (count[t] + 1) // (n + len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in counts.items()}, shares(whole)
        for source, own in p.items():
            pairs = [(-sum((own[t] - o[t]) ** 2 // o[t] for t in kept), s.encode()) for s, o in p.items() if s != source]
            found = [(-((own[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[source][t] and own[t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", found, ranks)):
                for rank, (value, item) in enumerate(sorted(items)[:most], 1):
                    out.add((lang, source, part, item.decode(), -value, rank))
    return out


def document(i: int) -> tuple:
    words = [RNG.choice(WORDS[: RNG.choice([8, 30, 60])]) for _ in range(RNG.randint(1, 60))]
    text = RNG.choice([" ", "-", "\n3 "]).join(w.upper() if RNG.random() < 0.2 else w for w in words)
    return (i, text, RNG.choice(["en", "en", "de", "12", None]), RNG.choice(["web", "b/c=%", "wiki", None, "x"]), "kept", 1)


@pytest.mark.parametrize("ranks", [3, 200])
def test_matches_brute_force(spark, scratch, ranks):
    rows = [document(i) for i in range(150)]
    rows += [rows[0], rows[0], (None, None, "en", "silent", None, None), (1, "", "fr", "web", "", 0), (2, " ", "fr", "x", "", 0)]
    rows += [(i, "", "en", "web", "", 0) for i in range(5)] + [(3, "word " * 30_000, "en", "long", "", 0)]
    found = source_audit.audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(5), scratch, term_ranks=ranks)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows, source_audit.MIN_DOCUMENTS, ranks)


def test_empty_table(spark, scratch):
    assert source_audit.audit_sources(spark.createDataFrame([], SCHEMA), scratch).collect() == []


def test_counts_travel_in_few_rows(spark, scratch):
    rows = [document(i) for i in range(150)]
    source_audit.audit_sources(spark.createDataFrame(rows, SCHEMA), scratch)
    groups = {(lang or "", source or "") for _, _, lang, source, *_ in rows}
    assert spark.read.parquet(f"{scratch}/counts").count() <= len(groups)


def test_many_small_blocks(spark, scratch, monkeypatch):
    for name, size in (("TEXT_BYTES", 500), ("BLOCK_TEXT_BYTES", 2000), ("BLOCK_PAIRS", 7)):
        monkeypatch.setattr(source_audit, name, size)
    rows = [document(i) for i in range(150)]
    found = source_audit.audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(3), scratch, term_ranks=3)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, source_audit.MIN_DOCUMENTS, 3)


def test_shares_are_exact_for_large_counts():
    counts, total = [1, 10**9 + 7, 10**14 + 1, 3 * 10**14], 3 * 10**14
    assert source_audit.shares(np.array(counts), np.int64(total)).tolist() == [1 + 10**9 * c // total for c in counts]
