"""Removing passages that an earlier document, or the same one, already has.

A first pass counts passages in a count-min sketch: each task sketches its own
documents, the sketches are merged by ranges of cells, and the merged sketch
never reports fewer documents than hold a passage.  The second pass looks
only at windows that the sketch reports in two documents or more, groups
them exactly and removes all but the first.

To keep the sketch small it holds, for each window of words, the smallest hash of
its shorter runs of words, which equal windows share and neighbouring windows
mostly share too.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.llm.keys import keyed_rows
from ledgerflow.llm.text import blocks, release_memory, utf8

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW_WORDS = 20
# Stands for a missing doc_id where documents are ordered and joined.
NO_ID = 2**63 - 1
RUN_WORDS = 8
# Sketch cells for each byte of text (each row of the sketch has that many), and their greatest number.
# Beyond it the sketch lets more unique windows pass to the exact grouping; none is lost.
CELLS_PER_BYTE = 0.08
MAX_CELLS = 1 << 29
ROWS = 2
SHARDS = 64
# Bytes of text handled at a time, and words remembered by a task.
BLOCK_BYTES = 2_500_000
REMEMBERED_WORDS = 150_000

MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))
HALF = np.uint64(32)
SPLIT = re.compile(rb"([ \t-\r]+)")


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def rolling(h: np.ndarray, size: int, factor: np.uint64) -> np.ndarray:
    """A hash of every run of `size` elements, built from runs of doubling length."""
    if len(h) < size:
        return np.zeros(0, np.uint64)
    total, span, part, width = h, 0, h, 1
    while True:
        if size & width:
            count = len(h) - span - width + 1
            total = total[:count] * factor + part[span : span + count] if span else part
            span += width
        if span == size:
            return total
        part = part[:-width] * factor + part[width:]
        factor, width = np.uint64(int(factor) ** 2 % 2**64), 2 * width


def sliding_min(a: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while 2 * width <= size:
        a = np.minimum(a[:-width], a[width:])
        width *= 2
    return np.minimum(a[: len(a) - size + width], a[size - width :])


class Windows:
    """All windows of a block of texts, in order of document and place.

    `document` and `start` say where each begins, `shared` is the hash that the sketch counts.
    """

    def __init__(self, texts: list[bytes], hashes: WordHashes):
        if len(hashes) > REMEMBERED_WORDS:
            hashes.clear()
        words = [text.split() for text in texts]
        length = np.fromiter(map(len, words), np.int64, len(words))
        self.words = np.fromiter(map(hashes.__getitem__, chain.from_iterable(words)), np.uint64, length.sum())
        count = max(0, len(self.words) - WINDOW_WORDS + 1)
        document = np.repeat(np.arange(len(texts)), length)[:count]
        end = np.cumsum(length)
        at = np.arange(count)
        self.inside = at + WINDOW_WORDS <= end[document]  # others reach into the next text
        self.document = document[self.inside]
        self.start = (at - (end - length)[document])[self.inside]
        runs = rolling(self.words, RUN_WORDS, MIX[0])
        self.shared = (
            sliding_min(runs * MIX[1], WINDOW_WORDS - RUN_WORDS + 1)[self.inside] if count else np.zeros(0, np.uint64)
        )

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """95 bits that identify each window's words."""
        first = rolling(self.words, WINDOW_WORDS, MIX[1])[self.inside]
        second = rolling(self.words * MIX[0] ^ self.words >> HALF, WINDOW_WORDS, MIX[2])[self.inside]
        return first.view(np.int64), (second >> np.uint64(33)).astype(np.int32)


def _cells(shared: np.ndarray, width: int) -> list[np.ndarray]:
    """The cell of each hash in each row of the sketch."""
    return [
        (((shared * MIX[row + 1]) >> HALF) * np.uint64(width) >> HALF).astype(np.int64) + row * width for row in range(ROWS)
    ]


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc_id"), utf8().alias("text"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Blocks of documents, ascending by doc_id within each."""
    for batch in batches:
        rows = list(zip(batch["doc_id"].to_pylist(), batch["text"], strict=True))
        for block in blocks(rows, lambda r: len(r[1].as_buffer()), BLOCK_BYTES):
            block.sort(key=lambda r: r[0])
            yield np.array([r[0] for r in block], np.int64), [r[1].as_py() for r in block]
            release_memory()


def repeated_cells(documents: DataFrame, width: int) -> np.ndarray:
    """The merged sketch as a bitmap: whether a cell counts at least two documents."""
    shard_size = -(-ROWS * width // SHARDS)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for _, texts in _blocks(batches):
            w = Windows(texts, hashes)
            new = np.ones(len(w.shared), bool)
            new[1:] = (w.shared[1:] != w.shared[:-1]) | (w.document[1:] != w.document[:-1])
            shared, document = w.shared[new], w.document[new]
            order = np.lexsort((shared, document))
            shared, document = shared[order], document[order]
            once = np.ones(len(shared), bool)  # a document counts once
            once[1:] = (shared[1:] != shared[:-1]) | (document[1:] != document[:-1])
            cells, counts = np.unique(np.concatenate(_cells(shared[once], width)), return_counts=True)
            cuts = np.searchsorted(cells, np.arange(1, SHARDS) * shard_size)
            parts = list(zip(np.split(cells, cuts), np.split(counts > 1, cuts), strict=True))
            # Steps between cells are small numbers, which compress well; the lowest bit says "more than once".
            packed = [(np.diff(c, prepend=s * shard_size) * 2 + m).astype(np.uint32).tobytes() for s, (c, m) in enumerate(parts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(SHARDS, dtype=np.int32)), pa.array(packed, pa.binary())], names=["shard", "cells"]
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for shard, data in zip(batch["shard"].to_pylist(), batch["cells"], strict=True):
                total = counts.setdefault(shard, np.zeros(shard_size, np.uint8))
                packed = np.frombuffer(data.as_buffer(), np.uint32)
                at = np.cumsum(packed >> 1, dtype=np.int64)
                total[at] = np.minimum(2, total[at] + 1 + (packed & 1))
        for shard, total in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([np.packbits(total > 1).tobytes()], pa.binary())], names=["shard", "cells"]
            )

    schema = "shard int, cells binary"
    merged = _texts(documents).mapInArrow(sketch, schema).repartitionById(SHARDS, F.col("shard")).mapInArrow(merge, schema)
    bitmap = np.zeros((SHARDS, -(-shard_size // 8)), np.uint8)
    for shard, data in merged.toLocalIterator():
        bitmap[shard] = np.frombuffer(data, np.uint8)
    return bitmap


def _reported(bitmap: np.ndarray, shared: np.ndarray, width: int) -> np.ndarray:
    shard_size = -(-ROWS * width // SHARDS)
    hit = np.ones(len(shared), bool)
    for cell in _cells(shared, width):
        shard, place = np.divmod(cell, shard_size)
        hit &= (bitmap[shard, place >> 3] >> (7 - (place & 7)) & 1).astype(bool)
    return hit


OCCURRENCE = "k1 long, k2 int, doc_id long, start int, stop int"


def _merged_runs(document: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Removed windows, in order, as (document, first word, end) of the stretches they cover."""
    cut = np.ones(len(start), bool)
    cut[1:] = (document[1:] != document[:-1]) | (start[1:] > start[:-1] + WINDOW_WORDS)
    last = np.append(cut[1:], True)[: len(cut)]
    return document[cut], start[cut], start[last] + WINDOW_WORDS


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """doc_id, start and stop of stretches of words that repeated windows cover; they can overlap."""
    size = documents.select(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    width = int(min(MAX_CELLS, max(1 << 12, size * CELLS_PER_BYTE)))
    bitmap = documents.sparkSession.sparkContext.broadcast(repeated_cells(documents, width))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for ids, texts in _blocks(batches):
            w = Windows(texts, hashes)
            k1, k2 = w.keys()
            order = np.argsort(k1, kind="stable")
            a, b = k1[order], k2[order]
            first = np.ones(len(order), bool)
            first[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
            # Only a window's first place in the block can be the first of all; the others go here and now.
            head = order[np.flatnonzero(first)[np.cumsum(first) - 1]] if len(order) else order
            again = ~first & ~((ids[w.document[order]] == ids[w.document[head]]) & (w.start[order] == w.start[head]))
            here = np.sort(order[again])
            document, start, stop = _merged_runs(w.document[here], w.start[here])
            ask = order[first]
            ask = ask[_reported(bitmap.value, w.shared[ask], width)]
            columns = [
                np.concatenate([k1[ask], (ids[document] + start) * 0x9E3779B1]),
                np.concatenate([k2[ask], np.full(len(document), -1, np.int32)]),
                np.concatenate([ids[w.document[ask]], ids[document]]),
                np.concatenate([w.start[ask], start]).astype(np.int32),
                np.concatenate([w.start[ask] + WINDOW_WORDS, stop]).astype(np.int32),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["k1", "k2", "doc_id", "start", "stop"])

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key, document and start: all but a key's first place are repeats."""
        before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            k1, k2, doc, start, _ = (c.to_numpy() for c in batch.columns)
            new = np.ones(len(k1), bool)
            new[1:] = (k1[1:] != k1[:-1]) | (k2[1:] != k2[:-1])
            head = np.flatnonzero(new)[np.cumsum(new) - 1]
            first_doc, first_start = doc[head], start[head]
            if before and before[:2] == (k1[0], k2[0]):
                first_doc = np.where(head == 0, before[2], first_doc)
                first_start = np.where(head == 0, before[3], first_start)
            before = (k1[-1], k2[-1], first_doc[-1], first_start[-1])
            gone = (k2 < 0) | (doc != first_doc) | (start != first_start)
            yield batch.select(["doc_id", "start", "stop"]).filter(pa.array(gone))

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        _texts(documents)
        .mapInArrow(occurrences, OCCURRENCE)
        .repartition(parts, "k1")
        .sortWithinPartitions("k1", "k2", "doc_id", "start")
        .mapInArrow(removed, "doc_id long, start int, stop int")
    )


def cut(text: bytes, starts: np.ndarray, stops: np.ndarray) -> tuple[bytes, int, int]:
    """The text without the covered words and the white space after them, its words, and how many went."""
    parts = SPLIT.split(text)
    lead = not parts[0]  # white space before the first word leaves an empty part
    words = [i for i in range(0, len(parts), 2) if parts[i]]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(stops, len(words)), -1)
    covered = np.cumsum(change[:-1]) > 0
    kept = [b"".join(parts[i : i + 2]) for i, gone in zip(words, covered.tolist(), strict=True) if not gone]
    return (parts[1] if lead and len(parts) > 1 else b"") + b"".join(kept), len(words), int(covered.sum())


@F.arrow_udf(StructType().add("text", "string").add("n_words", "long").add("n_removed", "long"))
def _cut(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
    rows = []
    for text, start, stop in zip(texts, starts, stops, strict=True):
        data = text.as_py()
        if start.is_valid:
            rows.append(cut(data, start.values.to_numpy(), stop.values.to_numpy()))
        else:
            rows.append((data, len(data.split()), 0))
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    return pa.StructArray.from_arrays(
        [pa.array(columns[0], pa.binary()).cast(pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
        names=["text", "n_words", "n_removed"],
    )


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """`documents` with the text left after removal, and the columns n_words and n_removed.

    A word goes when a window of 20 words covers it whose word sequence also starts
    earlier: in a document of smaller doc_id, or before it in the same one.  Windows are judged on the
    texts as given.  A null text counts as empty and becomes so.  Rows whose doc_id is null or
    shared come after all others, in an order of their own; those with equal texts too count as one document.
    Existing columns n_words and n_removed are replaced.
    """
    # The given columns travel in a struct, where their names can't clash with these.
    rows = keyed_rows(documents).withColumnRenamed("key", "doc_id")
    stretches = (
        repeated_stretches(rows.select("doc_id", "row.text"))
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    )
    joined = rows.join(stretches, "doc_id", "left").select("row", _cut(utf8("row.text"), F.col("starts"), F.col("stops")).alias("cut"))
    kept = [c for c in documents.columns if c not in ("n_words", "n_removed")]
    return joined.select(
        *[F.col("cut.text") if c == "text" else F.col("row")[c].alias(c) for c in kept], "cut.n_words", "cut.n_removed"
    )
