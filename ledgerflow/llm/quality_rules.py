"""Rule-based document quality: text counts and compression bands.

Natural prose compresses within a narrow band that depends on its length.
Text far above the band repeats itself; text below it is close to random
(encoded data, keys).  Ratios are taken over the whole document and over
fixed chunks, the shorter last one included, so a long document that is mostly
boilerplate loops is caught even when its overall ratio looks normal.
"""

from __future__ import annotations

import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerflow.llm.text import code_points, utf8

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SYMBOLS = b"#*$%&|<>"

# (bytes from which the band holds, lowest ratio, highest ratio) of raw to compressed size.
# Short texts hardly compress, so both limits rise with length and the lower one starts at 300.
# From 1,500 bytes the lower limits lie between random letters and digits, which reach 1.39 in long texts,
# and Chinese, which compresses least of all prose; in shorter texts the two overlap and the prose is kept.
BANDS = (
    (0, 0.0, 2.5),
    (300, 1.1, 3.0),
    (1_000, 1.27, 3.5),
    (1_250, 1.33, 3.5),
    (1_500, 1.38, 3.5),
    (2_000, 1.45, 3.5),
    (3_000, 1.5, 4.0),
    (10_000, 1.5, 4.5),
)
CHUNK_BYTES = 4_096
# A document is rejected when more than this share of its bytes is in chunks outside their bands.
MAX_ODD_CHUNKS = 0.5
REPEAT_WINDOW = 8

FIELDS = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "ratio": pa.float64(),
    "odd_chunks": pa.float64(),
}
SCHEMA = from_arrow_schema(pa.schema(FIELDS))


def repeated_words(words: list[bytes], size: int = REPEAT_WINDOW) -> int:
    """Words lying in a window of `size` words that occurs at least twice, the first one included."""
    count = len(words) - size + 1
    if count < 2:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(count, np.uint64)
    for i in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + h[i : i + count]
    order = np.argsort(mixed, kind="stable")
    same = mixed[order][1:] == mixed[order][:-1]
    if not same.any():
        return 0
    # Equal hashes only nominate windows; the words themselves decide.
    nominated = np.zeros(count, bool)
    nominated[order[1:][same]] = True
    nominated[order[:-1][same]] = True
    starts = np.flatnonzero(nominated).tolist()
    seen = Counter(tuple(words[s : s + size]) for s in starts)
    covered = np.zeros(len(words) + 1, np.int64)
    for s in starts:
        if seen[tuple(words[s : s + size])] > 1:
            covered[s] += 1
            covered[s + size] -= 1
    return int((np.cumsum(covered) > 0).sum())


def in_band(size: int, ratio: float, bands=BANDS) -> bool:
    low, high = next((low, high) for start, low, high in reversed(bands) if size >= start)
    return low <= ratio <= high


def measure(text: bytes, compress, bands=BANDS, chunk: int = CHUNK_BYTES) -> tuple:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    ratio = len(text) / len(compress(text)) if text else 0.0
    chunks = [text[i : i + chunk] for i in range(0, len(text), chunk)]
    odd = sum(len(c) for c in chunks if not in_band(len(c), len(c) / len(compress(c)), bands))
    return (
        len(words),
        code_points(b"".join(words)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        ratio,
        odd / len(text) if text else 0.0,
    )


@F.arrow_udf(SCHEMA)
def _measures(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=3).compress
    rows = [measure(t.as_py(), compress) for t in texts]
    columns = list(zip(*rows, strict=True)) or [[] for _ in FIELDS]
    return pa.StructArray.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, FIELDS.values(), strict=True)], names=list(FIELDS)
    )


def _band_test(ratio: Column, size: Column, bands=BANDS) -> Column:
    test = F.lit(True)
    for start, low, high in bands:
        test = F.when(size >= start, ratio.between(low, high)).otherwise(test)
    return test


def judge_quality(documents: DataFrame, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """One row per document: doc_id, the counts, base_failed, ratio, odd_chunks and kept.

    A document fails the base rules with fewer than `min_words` words or with
    more than `max_repeat_percent` percent of its words in repeated
    eight-word windows.  It is kept when it passes them and its compression
    ratios lie in the bands.  Null texts count as empty and fail; repeated rows are
    judged each on its own; columns other than doc_id and text are ignored.
    """
    measured = documents.select("doc_id", F.octet_length(utf8()).alias("size"), _measures(utf8()).alias("m"))
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    in_bands = _band_test(F.col("ratio"), F.col("size")) & (F.col("odd_chunks") <= MAX_ODD_CHUNKS)
    return (
        measured.select("doc_id", "size", "m.*")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & in_bands)
        .drop("size")
    )
