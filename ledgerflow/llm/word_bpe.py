"""BPE with word ends: encoding by backtracking over the longest token matches, and decoding.

The text is composed (NFC), lower-cased and split into words; white space is
dropped.  Of a word's bytes the last one is a symbol of its own kind, so
"end of word" needs no extra symbol and no token reaches over a word's end.
An Aho-Corasick automaton finds all tokens in all new words in one pass.  A
row of tokens is what the merges would give exactly when every two
neighbours are (the compatibility table), so a word is encoded by taking the
longest token that fits its predecessor, and stepping back where none does.
No place is given up twice, which keeps the time linear in the word's length.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Iterator
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.llm.text import blocks, release_memory

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words remembered by a task, and characters of text split at a time.
REMEMBERED_WORDS = 400_000
BLOCK_CHARS = 3_000_000


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if printable, else one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """A vocabulary file of the tokenizers library: BPE over bytes with an end-of-word suffix.

    Tokens are numbered in the order in which their merges apply, single
    symbols first; `ids` leads back to the file's ids.  Symbol `b` is byte b
    inside a word, symbol `256 + b` byte b at its end.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix:
            raise ValueError(f"{path} holds no BPE vocabulary with word ends")
        ids = model["vocab"]
        alphabet = byte_alphabet()
        number = {shown: byte for shown, byte in alphabet.items()}
        number |= {shown + suffix: 256 + byte for shown, byte in alphabet.items()}
        self.symbols = [chr(i) for i in range(512)]
        self.ids = [0] * 512
        for token, i in number.items():
            self.ids[i] = ids[token]
        # The two tokens that each merge joins; single symbols have none.
        self.parts: list[tuple[int, int] | None] = [None] * 512
        for left, right in (m.split(" ") if isinstance(m, str) else m for m in model["merges"]):
            if left + right in number:
                raise ValueError(f"{path} makes {left + right!r} by two merges; compatibility needs one merge a token")
            self.parts.append((number[left], number[right]))
            self.symbols.append(self.symbols[number[left]] + self.symbols[number[right]])
            number[left + right] = len(self.ids)
            self.ids.append(ids[left + right])
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.pattern = next(
            p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"
        )
        self.shown = {i: token for token, i in [*ids.items(), *self.special.items()]}


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Backtracker:
    """Encodes words, remembering the ids of those it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.parts = vocabulary.parts
        self.merged = {pair: i for i, pair in enumerate(self.parts) if pair}
        self.ids = np.array(vocabulary.ids, np.int32)
        self.length = list(map(len, vocabulary.symbols))
        self.fits: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        whole = []
        for token, (text, pair) in enumerate(zip(vocabulary.symbols, self.parts, strict=True)):
            # A token that the merges never leave whole can't be part of an encoding.
            whole.append(pair is None or whole[pair[0]] and whole[pair[1]] and self._apart(*pair, token))
            if whole[token]:
                self.automaton.add_word(text, token)
        # The next shorter token that begins each token.
        number = {text: token for token, text in enumerate(vocabulary.symbols) if whole[token]}
        self.shorter = [
            next((number[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in number), -1)
            for text in vocabulary.symbols
        ]
        self.automaton.make_automaton()
        self.special = vocabulary.special
        self.pattern = regex.compile(vocabulary.pattern)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.forget()

    def forget(self) -> None:
        """Drop the remembered words; special tokens come first and are never looked up in the automaton."""
        self.words = Numbers({token: i for i, token in enumerate(self.special)})
        self.found = np.array(list(self.special.values()), np.int32)
        self.starts = np.arange(len(self.special) + 1)

    def _apart(self, left: int, right: int, before: int) -> bool:
        """Whether no merge numbered below `before` joins the end of `left` to the start of `right`.

        Goes back in time: the later of the two tokens is taken apart until
        single symbols meet.  Equal merges apply from left to right.
        """
        while True:
            if self.merged.get((left, right), before) < before:
                return False
            if left > right:
                if self.parts[left] is None:
                    return True
                before, left = left, self.parts[left][1]
            else:
                if self.parts[right] is None:
                    return True
                before, right = right + 1, self.parts[right][0]

    def _compatible(self, left: int, right: int) -> bool:
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) >= 1_000_000:
                self.fits.clear()
            known = self.fits[left, right] = self._apart(left, right, len(self.parts))
        return known

    def _encode(self, longest: list[int], place: int, end: int) -> list[int]:
        """Tokens of the word from `place` to `end`; longest: the longest token that starts at each place."""
        tokens: list[int] = []
        given_up = set()
        token = longest[place]
        while place < end:
            after = place + self.length[token]
            if after not in given_up and (not tokens or self._compatible(tokens[-1], token)):
                tokens.append(token)
                place = after
                token = longest[place]
                continue
            while (token := self.shorter[token]) < 0:
                given_up.add(place)
                token = tokens.pop()
                place -= self.length[token]
        return tokens

    def learn(self, words: list[str]) -> None:
        """Encode new words."""
        data = [word.encode() for word in words]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        ends = np.cumsum(sizes)
        symbols = np.frombuffer(b"".join(data), np.uint8).astype(np.uint16)
        symbols[ends - 1] += 256
        longest = [0] * (len(symbols) + 1)
        # Matches come by their ends, so the last one written at a place is the longest.
        for last, token in self.automaton.iter(symbols.astype("<u2").tobytes().decode("utf-16-le")):
            longest[last + 1 - self.length[token]] = token
        found = [self._encode(longest, end - size, end) for size, end in zip(sizes.tolist(), ends.tolist(), strict=True)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((token for tokens in found for token in tokens), np.int64, int(lengths.sum()))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.found = np.concatenate([self.found, self.ids[flat]])

    def split(self, text: str) -> np.ndarray:
        """Numbers of the text's words and special tokens, new words included."""
        number = self.words.__getitem__
        parts = self.marks.split(text) if self.marks else [text]
        found = []
        for i, part in enumerate(parts):
            if i % 2:
                found.append([number(part)])
                continue
            # Lower-cased letter by letter: str.lower() alone would turn a word's last capital sigma into a final one.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            found.append(np.fromiter(map(number, self.pattern.findall(part)), np.int32))
        return np.concatenate(found)

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each block of texts: the number of ids of each text, and all the ids."""
        for block in blocks(texts, len, BLOCK_CHARS):
            if len(self.words) > REMEMBERED_WORDS:
                self.forget()
            split = [self.split(text) for text in block]
            if new := list(islice(self.words, len(self.starts) - 1, None)):
                self.learn(new)
            words = np.concatenate(split)
            ends = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))
            length = self.starts[words + 1] - self.starts[words]
            upto = np.concatenate([[0], np.cumsum(length)])
            ids = self.found[np.arange(upto[-1]) + np.repeat(self.starts[words] - upto[:-1], length)]
            yield np.diff(upto[ends], prepend=0), ids


def encode(vocabulary: Vocabulary, text: Column) -> Column:
    """Token ids (array of int) of the whole text; null and white space give none.

    A special token written out in a text becomes its id, as in the tokenizers library.  The two can
    only differ in characters that were added to Unicode after version 15.1, whose class and case they know or don't.
    """

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Backtracker(vocabulary)
        for texts in batches:
            parts = list(encoder.encode(texts.to_pylist()))
            offsets = np.cumsum(np.concatenate([[0], *(sizes for sizes, _ in parts)])).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.int32), *(flat for _, flat in parts)])
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
            del parts, flat
            release_memory()

    return ids(F.coalesce(text, F.lit("")))


def decode(vocabulary: Vocabulary, ids: Column) -> Column:
    """The tokens as the vocabulary writes them, separated by spaces; null and no ids give an empty text.

    All tokens lie in one table of bytes, each followed by a space, and an
    offset table says where each begins, so a text is gathered in one step.
    """

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shown = [(vocabulary.shown.get(i, "") + " ").encode() for i in range(max(vocabulary.shown) + 1)]
        table = np.frombuffer(b"".join(shown), np.uint8)
        offsets = np.cumsum([0, *map(len, shown)])
        for batch in batches:
            rows = []
            for row in batch:
                tokens = row.values.to_numpy() if row.is_valid else np.zeros(0, np.int32)
                length = offsets[tokens + 1] - offsets[tokens]
                upto = np.cumsum(length)
                gather = np.arange(upto[-1] if len(upto) else 0) + np.repeat(offsets[tokens] - upto + length, length)
                rows.append(table[gather[:-1]].tobytes())
            yield pa.array(rows, pa.binary()).cast(pa.string())
            del rows
            release_memory()

    return text(ids)
