"""Word-end BPE against the tokenizers library.  All texts are made up for these tests."""

from __future__ import annotations

import os
import random
import unicodedata

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm import word_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RNG = random.Random(4)
ALPHABETS = ["abc", "aeinrst", "aé漢ß", "=-*!", "lo", "0 '", " \n\x1c\x85 ", "ΑΣσ ", "é "]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def expected(library, texts):
    return [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def each_text(encoder, texts):
    for sizes, ids in encoder.encode(texts):
        ends = sizes.cumsum()
        yield from (ids[end - size : end].tolist() for size, end in zip(sizes, ends, strict=True))


def test_random_words_match_the_library(library):
    encoder = word_bpe.Backtracker(word_bpe.Vocabulary(PATH))
    texts = ["".join(RNG.choice(RNG.choice(ALPHABETS)) for _ in range(RNG.randint(0, 200))) for _ in range(5_000)]
    texts += ["a" * 20_001, "".join(RNG.choice("theinarou") for _ in range(50_000)), "It'LL don'tt 'S"]
    assert list(each_text(encoder, texts)) == expected(library, texts)


def test_every_character_of_the_basic_plane(library):
    encoder = word_bpe.Backtracker(word_bpe.Vocabulary(PATH))
    texts = [f"a{chr(c)}b 1{chr(c)}" for c in range(0xD800) if unicodedata.category(chr(c)) != "Cn"]
    assert list(each_text(encoder, texts)) == expected(library, texts)


def test_columns_with_nulls_repeats_and_special_tokens(spark, library):
    texts = [None, "", " \n ", "One two, THREE!", "One two, THREE!", "a<|endoftext|>b <|STARTOFTEXT|>", "x" * 9_000]
    vocabulary = word_bpe.Vocabulary(PATH)
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = rows.select("doc_id", "ids", word_bpe.encode(vocabulary, F.col("text")).alias("found"))
    got = sorted(encoded.select("doc_id", "ids", "found", word_bpe.decode(vocabulary, F.col("found"))).collect())
    ids = expected(library, [t or "" for t in texts])
    assert [(r[0], r[1], r[2]) for r in got] == [(i, "kept", found) for i, found in enumerate(ids)]
    assert [r[3] for r in got] == [library.decode(found, skip_special_tokens=False) for found in ids]


def test_empty_table_and_null_ids(spark):
    vocabulary = word_bpe.Vocabulary(PATH)
    none = spark.createDataFrame([], "text string").select(word_bpe.encode(vocabulary, F.col("text")).alias("ids"))
    assert none.select(word_bpe.decode(vocabulary, F.col("ids"))).collect() == []
    null = spark.createDataFrame([(None,)], "ids array<int>").select(word_bpe.decode(vocabulary, F.col("ids")))
    assert [r[0] for r in null.collect()] == [""]
