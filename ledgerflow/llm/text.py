"""Helpers shared by the text operators: words of UTF-8 bytes and n-gram hashes."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Functions shipped to executors travel with their code, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UTF8_CONTINUATION = bytes(range(0x80, 0xC0))


def utf8(column: str = "text") -> Column:
    """The column's UTF-8 bytes; null reads as empty.

    bytes.split() without arguments splits on exactly the six ASCII white-space
    characters, and bytes.lower() changes only A-Z.
    """
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def code_points(data: bytes) -> int:
    return len(data.translate(None, UTF8_CONTINUATION))


def byte_grams(data: bytes, size: int, bits: int) -> np.ndarray:
    """Hashes, below 2**bits, of every run of `size` bytes, repeats kept."""
    return gram_hashes(np.frombuffer(data, np.uint8).astype(np.uint32), size, bits)


def gram_hashes(a: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Hashes, below 2**bits, of every run of `size` numbers (bytes or code points, as uint32), repeats kept."""
    count = len(a) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint32)
    h = np.zeros(count, np.uint32)
    for i in range(size):
        h *= np.uint32(0x9E3779B1)
        h += a[i : i + count]
        h += np.uint32(1)
    h ^= h >> np.uint32(15)
    h *= np.uint32(0x85EBCA6B)
    return h >> np.uint32(32 - bits)


def blocks(items: Iterable, size_of, limit: int) -> Iterator[list]:
    """Consecutive runs of `items` of about `limit` in total size, so that work on them stays small."""
    block, total = [], 0
    for item in items:
        block.append(item)
        total += size_of(item)
        if total >= limit:
            yield block
            block, total = [], 0
    if block:
        yield block


def release_memory() -> None:
    """Give freed memory back to the system: a Python worker outlives its task and serves later stages."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
        trim(0)
