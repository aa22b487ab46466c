"""Byte-level BPE encoding by replaying the merges over many words at once, and decoding.

The distinct words of a block of documents form one table of tokens.  An
inverted index leads from each mergeable token pair to its positions in that
table; merges are applied in rank order at all their positions, and each one
touches only the two neighbouring pairs.  A word is thus encoded once per
task however often it occurs.
"""

from __future__ import annotations

import base64
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.llm.text import blocks, release_memory

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The published split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words remembered by a task, and characters of text encoded or bytes decoded at a time.
REMEMBERED_WORDS = 200_000
BLOCK_CHARS = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a .tiktoken file (base64 token, space, rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class MergeReplay:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.span = max(ranks.values(), default=0) + 1
        self.byte = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int64)
        pairs = sorted(
            (left * self.span + right, rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None
        )
        self.pairs, self.merged = np.array(pairs or [(-1, -1)], np.int64).T.copy()
        self.forget()

    def forget(self) -> None:
        """Drop the remembered words: their numbers, and where their ids lie in `ids`."""
        self.words = Numbers()
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each two neighbours merge into, -1 where they don't."""
        key = left * self.span + right
        found = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[found] == key) & (left >= 0) & (right >= 0), self.merged[found], -1)

    def learn(self) -> None:
        """Encode the words numbered since the last call.  A word that is itself a token stays whole."""
        words = list(islice(self.words, len(self.starts) - 1, None))
        data = [word.encode() for word in words]
        whole = np.fromiter((self.ranks.get(d, -1) for d in data), np.int64, len(data))
        length = np.fromiter(map(len, data), np.int64, len(data))
        owner = np.repeat(np.arange(len(data)), length)
        place = np.arange(len(owner)) + owner + 1  # a free place before each word and after the last
        token = np.full(len(owner) + len(data) + 1, -1, np.int64)
        token[place] = self.byte[np.frombuffer(b"".join(data), np.uint8)]
        token[place[whole[owner] >= 0]] = -1
        first = np.cumsum(length) - length + np.arange(len(data)) + 1
        token[first[whole >= 0]] = whole[whole >= 0]
        word = np.zeros(len(token), np.int64)
        word[place] = owner
        self._merge(token, word)
        left = token >= 0
        ends = np.cumsum(np.bincount(word[left], minlength=len(data)))
        self.starts = np.concatenate([self.starts, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, token[left].astype(np.int32)])

    def _merge(self, token: np.ndarray, owner: np.ndarray) -> None:
        """Apply every merge in rank order; merged-away places become -2.

        A pass merges the leftmost place in each word.  Further places of the
        same word wait for the next pass, because a merge can create a pair of
        lower rank that comes before them.
        """
        after = np.arange(1, len(token) + 1)
        after[-1] = 0
        before = np.arange(-1, len(token) - 1)
        rank = self._rank(token, token[after])
        places = np.flatnonzero(rank >= 0)
        places = places[np.argsort(rank[places], kind="stable")]
        found, starts = np.unique(rank[places], return_index=True)
        initial = dict(zip(found.tolist(), np.split(places, starts[1:]), strict=False))
        index: defaultdict[int, list[int]] = defaultdict(list)
        queue = found.tolist()
        while queue:
            rank = heappop(queue)
            at = np.array(index.pop(rank, ()), np.int64)
            at = np.sort(np.concatenate([initial.pop(rank), at]) if rank in initial else at)
            at = at[self._rank(token[at], token[after[at]]) == rank]  # others lost a neighbour meanwhile
            if not len(at):
                continue
            first = np.ones(len(at), bool)
            first[1:] = owner[at[1:]] != owner[at[:-1]]
            if not first.all():
                index[rank] = at[~first].tolist()
                heappush(queue, rank)
                at = at[first]
            right = after[at]
            token[at], token[right] = rank, -2
            after[at] = after[right]
            before[after[at]] = at
            touched = np.concatenate([before[at], at])
            new = self._rank(token[touched], token[after[touched]])
            for r, left in zip(new[new >= 0].tolist(), touched[new >= 0].tolist(), strict=True):
                if r not in index:
                    heappush(queue, r)
                index[r].append(left)

    def encode(self, texts: Iterable[str], pattern: regex.Pattern) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each block of texts: the number of ids of each text, and all the ids."""
        for block in blocks(texts, len, BLOCK_CHARS):
            if len(self.words) > REMEMBERED_WORDS:
                self.forget()
            number = self.words.__getitem__
            split = [np.fromiter(map(number, pattern.findall(text)), np.int32) for text in block]
            self.learn()
            sizes, word = np.fromiter(map(len, split), np.int64, len(split)), np.concatenate(split)
            length = self.starts[word + 1] - self.starts[word]
            end = np.cumsum(length)
            ids = self.ids[np.arange(end[-1] if len(end) else 0) + np.repeat(self.starts[word] - end + length, length)]
            upto = np.concatenate([[0], end])[np.cumsum(sizes)]
            yield np.diff(upto, prepend=0), ids


def encode(ranks: dict[bytes, int], text: Column, pattern: str = PATTERN) -> Column:
    """Token ids (array of int) of the whole text; null reads as empty and gives no ids."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        replay, compiled = MergeReplay(ranks), regex.compile(pattern)
        for texts in batches:
            # A batch has thousands of whole documents: only a block of them is in memory as text or ids.
            for sizes, flat in replay.encode((text.as_py() for text in texts), compiled):
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
            release_memory()

    return ids(F.coalesce(text, F.lit("")))


def decode(ranks: dict[bytes, int], ids: Column) -> Column:
    """The bytes that token ids stand for; null ids give empty bytes."""

    @F.arrow_udf("binary")
    def data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = {rank: token for token, rank in ranks.items()}.__getitem__
        for batch in batches:
            rows = (row.values.to_numpy().tolist() if row.is_valid else () for row in batch)
            for block in blocks((b"".join(map(token, row)) for row in rows), len, BLOCK_CHARS):
                yield pa.array(block, pa.binary())
            release_memory()

    return data(ids)
