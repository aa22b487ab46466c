"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Two halves of the 64-bit fingerprint are covered by the perfect binary Golay
code: every 23-bit word lies within three bits of exactly one codeword.  The
pairs of codewords are anchors.  A fingerprint is at home at its nearest
anchor and also visits every anchor within the covering radius plus the
threshold, so two fingerprints within the threshold always meet at the
first one's home, and comparing residents with visitors finds every link.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.keys import hashed_key
from ledgerflow.llm.text import release_memory, utf8
from ledgerflow.operators.graph import connected_components

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Hashes whose bits are counted at a time.
COUNTED = 1 << 15

# Fingerprints that only rows without a doc_id have stand for themselves by numbers from here on, above every doc_id.
NO_IDS = 1 << 62

# The Golay code: word length, covering radius and generator polynomial x^11+x^9+x^7+x^6+x^5+x+1.
LENGTH, RADIUS, GENERATOR = 23, 3, 0b101011100011


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """Bit i is set when more than half of the shingles' hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(min(shingle, len(words)))]
    shingles = map(b" ".join, zip(*runs, strict=False))
    count = len(words) - len(runs) + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for i in range(0, count, COUNTED):
        part = hashes[i : i + COUNTED].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(text: str = "text", shingle: int = SHINGLE_WORDS) -> Column:
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        prints = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
        release_memory()
        return pa.array(prints.view(np.int64))

    return of(utf8(text))


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each word, as a polynomial, by the generator; zero for codewords."""
    rest = words.astype(np.int64)
    for bit in range(LENGTH - 1, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


def error_patterns(threshold: int) -> list[np.ndarray]:
    """For each excess 0..threshold over the covering radius: by syndrome, the differences to all
    codewords at that distance (at excess 0, to the nearest one), padded with -1."""
    tables = []
    for excess in range(threshold + 1):
        weights = range(RADIUS + 1) if excess == 0 else [RADIUS + excess]
        patterns = np.array([sum(1 << b for b in c) for w in weights for c in combinations(range(LENGTH), w)], np.int64)
        syndrome = _syndrome(patterns)
        order = np.argsort(syndrome, kind="stable")
        patterns, syndrome = patterns[order], syndrome[order]
        sizes = np.bincount(syndrome, minlength=1 << 11)
        table = np.full((1 << 11, sizes.max()), -1, np.int64)
        table[syndrome, np.arange(len(syndrome)) - (np.cumsum(sizes) - sizes)[syndrome]] = patterns
        tables.append(table)
    return tables


def _anchors(prints: np.ndarray, tables: list[np.ndarray], threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) for every anchor within reach, whose excesses in both halves sum to at most `threshold`."""
    low, high = prints & ((1 << LENGTH) - 1), prints >> LENGTH & ((1 << LENGTH) - 1)
    low_syndrome, high_syndrome = _syndrome(low), _syndrome(high)
    rows, anchors = [], []
    for a in range(threshold + 1):
        for b in range(threshold + 1 - a):
            left, right = tables[a][low_syndrome], tables[b][high_syndrome]
            anchor = (low[:, None] ^ left)[:, :, None] | ((high[:, None] ^ right) << LENGTH)[:, None, :]
            row, i, j = np.nonzero((left >= 0)[:, :, None] & (right >= 0)[:, None, :])
            rows.append(row)
            anchors.append(anchor[row, i, j])
    return np.concatenate(rows), np.concatenate(anchors)


def _at_anchors(prints: DataFrame, threshold: int) -> DataFrame:
    """(anchor, fingerprint) for each fingerprint of `prints` and anchor within radius plus `threshold`."""
    tables = error_patterns(threshold)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_prints = batch["fingerprint"].to_numpy(zero_copy_only=False)
            for i in range(0, len(all_prints), 2_048):
                own = all_prints[i : i + 2_048]
                row, anchor = _anchors(own, tables, threshold)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(own[row])], names=["anchor", "fingerprint"])

    return prints.mapInArrow(place, "anchor long, fingerprint long")


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in at most `max_bits` bits."""
    residents = _at_anchors(prints, 0).withColumnRenamed("fingerprint", "a")
    visitors = _at_anchors(prints, max_bits).withColumnRenamed("fingerprint", "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return residents.join(visitors.hint("merge"), "anchor").where(near).select("a", "b")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every row of `documents`.

    component_id is the smallest doc_id reachable over links between fingerprints
    that differ in at most `max_bits` bits; equal fingerprints, those of empty and null
    texts included, are linked.  Documents are compared through their distinct
    fingerprints, so copies never meet pairwise.  Rows without a doc_id link others like any row; component_id is null where
    nothing reachable has a doc_id.  Other columns are ignored.
    """
    # Written out, so that the texts are read once and later joins can split a common fingerprint.
    prints = documents.select("doc_id", fingerprints(shingle=shingle).alias("fingerprint")).checkpoint()
    classes = prints.groupBy("fingerprint").agg(
        F.coalesce(F.min("doc_id"), hashed_key("fingerprint", start=NO_IDS)).alias("first_id")
    ).checkpoint()
    links = linked_fingerprints(classes.select("fingerprint"), max_bits)
    ids = (
        links.join(classes.toDF("a", "u"), "a").join(classes.toDF("b", "v"), "b").select(F.col("u").alias("a"), F.col("v").alias("b"))
    )
    components = connected_components(ids, classes.select(F.col("first_id").alias("node")))
    labels = (
        classes.join(components, classes.first_id == components.node, "left")
        .select("fingerprint", F.coalesce("component", "first_id").alias("component_id"))
        .checkpoint()
    )
    return prints.join(labels, "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("component_id") < NO_IDS, F.col("component_id")).alias("component_id"),
    )
