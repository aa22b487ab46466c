"""The document operators against brute force, on small rows with odd ones among them.

All texts are made up for these tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import string
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
import zstandard
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, decontaminate, quality_classifier, quality_rules, simhash, substring_dedup, toxicity

RNG = random.Random(5)
WORDS = ["".join(RNG.choice("abcdeé漢") for _ in range(RNG.randint(1, 6))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(n))


SHARED = prose(45)
LONG = prose(6_000)
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    prose(25),
    prose(10) + "\n" + SHARED + " " + prose(12),
    "  " + SHARED + "\n\n" + prose(30) + " ",
    prose(5) + " " + SHARED,
    LONG,
    LONG,
    LONG + " end",
    "x " * 90,
    "Shout! | # $ % " * 12 + prose(20),
]
SCHEMA = "doc_id long, text string, score double, n_words string, _id int"


@pytest.fixture(scope="module")
def documents(spark):
    """Columns besides doc_id and text have names that the operators use themselves."""
    rows = [(i * 7 % 31, t, None, "kept", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def texts(documents) -> dict[int, bytes]:
    return {r.doc_id: (r.text or "").encode() for r in documents.collect()}


def test_repeated_passages(documents):
    seen, expected = set(), {}
    for doc_id, text in sorted(texts(documents).items()):
        words = text.split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        expected[doc_id] = [w for w, g in zip(words, gone, strict=True) if not g], sum(gone)
    result = substring_dedup.remove_repeated_passages(documents)
    assert sorted(result.columns) == sorted([*documents.columns, "n_removed"])
    got = {r.doc_id: ((r.text or "").encode().split(), r.n_removed) for r in result.collect()}
    assert got == expected
    assert sum(removed for _, removed in got.values()) > 6_000


def test_untouched_documents_keep_their_layout(spark):
    text = " a\n\n b  c "
    docs = spark.createDataFrame([(1, text), (2, text), (2, text), (None, prose(30))], "doc_id long, text string")
    assert [r.text for r in substring_dedup.remove_repeated_passages(docs).where("doc_id <= 2").collect()] == [text] * 3


def test_cut_keeps_white_space_of_the_rest():
    text = b" a b\nc  d e"
    assert substring_dedup.cut(text, np.array([1, 2]), np.array([3, 4])) == (b" a e", 5, 3)


def brute_fingerprint(text: bytes) -> int:
    words = text.lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components(documents):
    prints = {i: brute_fingerprint(t) for i, t in texts(documents).items()}
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(documents).collect()}
    assert {i: f for i, (f, _) in got.items()} == prints
    for i, (_, component) in got.items():
        same = {j for j in prints if prints[j] == prints[i]}
        assert component <= min(same)


def test_anchors_find_every_link_within_the_threshold(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 400, dtype=np.int64).tolist()
    near = [b ^ sum({1 << int(k) for k in rng.integers(0, 63, RNG.randint(1, 4))}) for b in base]
    prints = sorted({*base, *near, 0, -1})
    found = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long").repartition(3))
    expected = {
        (a, b) for i, a in enumerate(prints) for b in prints[i + 1 :] if ((a ^ b) & (2**64 - 1)).bit_count() <= 2
    }
    assert {(r.a, r.b) for r in found.collect()} == expected
    assert len(expected) > 100


def test_benchmark_passages(spark, documents, scratch):
    items = [(1, SHARED.upper()), (2, "ONE"), (3, None), (4, " "), (5, SHARED), (6, "not there at all")]
    windows = defaultdict(set)
    split = lambda data: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", data.lower())
    for item, text in items:
        words = split((text or "").encode())
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(item)
    expected = {}
    for doc_id, text in texts(documents).items():
        words, hit, found = split(text), set(), set()
        for window, which in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= which
        expected[doc_id] = len(words), len(hit), sorted(found)
    frame = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_contamination(documents, frame, f"{scratch}/postings").collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.items) for r in got} == expected
    assert sum(1 for _, hit, _ in expected.values() if hit) == 4


def test_nearby_words_match_in_any_order(spark, scratch):
    docs = spark.createDataFrame([(1, "delta x gamma y beta alpha"), (2, "alpha " + "z " * 50 + "beta gamma delta")], "doc_id long, text string")
    windows = decontaminate.test_windows(spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string"))
    decontaminate.write_postings(docs, windows, f"{scratch}/all", phrases_only=False)
    postings = spark.read.parquet(f"{scratch}/all").where("term != ''")
    assert {r.doc_id for r in decontaminate.proximity_matches(postings, windows).collect()} == {1}


def test_tokens_equal_the_reference_library_and_decode(spark, documents):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = ["<|endoftext|>", "aaaa" * 300, "it's  12 34\r\n\n 🙂🙂", " " * 77, "abab" * 99]
    noise = ["".join(RNG.choice("aabcdeé漢🙂 '\n1-") for _ in range(40)) for _ in range(200)]
    frame = documents.select("text").union(spark.createDataFrame([(t,) for t in odd + noise], "text string"))
    encoded = frame.select("text", bpe.encode(ranks, F.col("text")).alias("ids"))
    for row in encoded.select("text", "ids", bpe.decode(ranks, F.col("ids")).alias("data")).collect():
        assert row.ids == known.encode_ordinary(row.text or "")
        assert bytes(row.data) == (row.text or "").encode()


def test_tokens_come_in_blocks_of_documents(spark, monkeypatch):
    made = []
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda function: made.append(function) or (lambda column: column))
    monkeypatch.setattr(bpe, "BLOCK_CHARS", 100)
    ranks = {bytes([b]): b for b in range(256)}
    bpe.encode(ranks, F.col("text"))
    bpe.decode(ranks, F.col("ids"))
    encode, decode = made
    texts = ["five words of a document. " * 2, None, ""] * 10
    ids = list(encode(iter([pa.array([text or "" for text in texts])])))
    data = list(decode(iter([pa.concat_arrays(ids)])))
    assert len(ids) == len(data) == 6
    assert [row.decode() for block in data for row in block.to_pylist()] == [text or "" for text in texts]


def test_quality_rules(documents):
    got = {r.doc_id: r for r in quality_rules.judge_quality(documents).collect()}
    for doc_id, text in texts(documents).items():
        row, words = got[doc_id], text.split()
        covered = set()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        for i, window in enumerate(windows):
            if len(windows) < 200 and windows.count(window) > 1:
                covered.update(range(i, i + 8))
        assert row.n_words == len(words)
        assert row.word_chars == sum(len(w.decode()) for w in words)
        if len(windows) < 200:
            assert row.n_repeat_words == len(covered)
            assert row.base_failed == (len(words) < 20 or len(covered) > 0.3 * len(words))
    assert quality_rules.in_band(5_000, 2.4)
    assert not quality_rules.in_band(5_000, 30.0)
    assert not quality_rules.in_band(5_000, 1.0)


def test_quality_rules_reject_encoded_data(spark):
    """The encoded lines are random bytes made up for this test."""
    rng = random.Random(8)
    encoded = lambda size: base64.encodebytes(rng.randbytes(size)).decode()
    sizes = (1_200, 1_700, 3_000, 6_000, 20_000)
    keys = " ".join("".join(rng.choices(string.ascii_letters + string.digits, k=8)) for _ in range(600))
    texts = [*map(encoded, sizes), keys]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    judged = quality_rules.judge_quality(docs).collect()
    assert [(r.base_failed, r.kept) for r in judged] == [(len(t.split()) < 20, False) for t in texts]
    assert sum(not r.base_failed for r in judged) >= 5


def test_quality_rules_judge_the_last_partial_chunk():
    compress = zstandard.ZstdCompressor(level=3).compress
    text = (prose(3_000).encode()[:4_096] + b"again and again " * 250)[:8_000]
    assert quality_rules.measure(text, compress)[-1] == pytest.approx(3_904 / 8_000)


def test_classifiers_learn_and_score_unseen_texts(spark):
    rows = []
    for i in range(300):
        bad = i % 3 == 0
        rows.append((i, prose(40) + (" vile fool " if bad else " ") + prose(5), int(not bad), int(bad)))
        if bad:
            rows[-1] = (i, re.sub(" ", " ### ", rows[-1][1]), 0, 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    train, test = docs.where("doc_id < 200"), docs.where("doc_id >= 200")
    odd = spark.createDataFrame([(None, None, None, None), (999, "", None, None)], docs.schema)
    quality = quality_classifier.quality(quality_classifier.fit_quality(docs, train))
    toxic = toxicity.toxicity(toxicity.fit_toxicity(docs, train))
    scored = test.union(odd).select("quality", "toxic", quality.alias("q"), toxic.alias("t")).collect()
    assert all(0 <= r.q <= 1 and 0 <= r.t <= 1 for r in scored)
    known = [r for r in scored if r.quality is not None]
    assert sum((r.q >= 0.5) == bool(r.quality) for r in known) > 0.95 * len(known)
    assert sum((r.t >= 0.5) == bool(r.toxic) for r in known) > 0.95 * len(known)
    nothing = quality_classifier.quality(quality_classifier.fit_quality(docs, train.limit(0)))
    assert {r[0] for r in docs.select(nothing).collect()} == {0.5}


def test_empty_tables(spark, documents, scratch):
    none = documents.limit(0)
    items = spark.createDataFrame([(1, SHARED)], "item_id long, text string")
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert quality_rules.judge_quality(none).count() == 0
    assert decontaminate.find_contamination(none, items, f"{scratch}/a").count() == 0
    clean = decontaminate.find_contamination(documents, items.limit(0), f"{scratch}/b")
    assert clean.where("n_hit > 0").count() == 0 and clean.count() == len(TEXTS)
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")
