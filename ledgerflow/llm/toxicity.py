"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

How often a text uses an n-gram is weighted by how much more often toxic texts
use it than others do; a logistic regression over those scaled features gives
the score.  Only n-grams whose ratio is certain enough are used.  That keeps the
chance findings of a large language from drowning the few n-grams that tell in a
small one.  Fitting uses a bounded sample; scoring is one pass over the
documents without a shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.labelled import labelled_texts
from ledgerflow.llm.text import gram_hashes, utf8

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 20
SIZES = (4, 5, 6)
# Labelled rows used for fitting.
SAMPLE_ROWS = 6_000
# Rates are whole millionths, so that their sums don't depend on the order of adding.
RATE = 1_000_000
# Characters added to every length, so that a very short text doesn't outweigh others.
SHORT = 200


@dataclass(frozen=True)
class ToxicityModel:
    ratio: np.ndarray  # log-count ratio per hashed n-gram, 0 where it says little
    weight: np.ndarray
    bias: float

    def features(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The text's telling n-grams and their scaled values, of length 1 in all unless there is little of them."""
        grams, length = _grams(text)
        grams, counts = np.unique(grams[self.ratio[grams] != 0], return_counts=True)
        values = counts * self.ratio[grams].astype(np.float64) / np.sqrt(max(1, length))
        return grams, values / np.sqrt(max(1.0, float(values @ values)))

    def score(self, text: bytes) -> float:
        grams, values = self.features(text)
        z = self.bias + float(values @ self.weight[grams])
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _grams(text: bytes) -> tuple[np.ndarray, int]:
    """Hashed runs of characters, repeats kept, and the number of characters; case and kind of white space don't count."""
    plain = f" {' '.join(text.decode('utf-8', 'replace').lower().split())} "
    points = np.frombuffer(plain.encode("utf-32-le"), "<u4").astype(np.uint32)
    return np.concatenate([gram_hashes(points, n, BITS) for n in SIZES]), len(points)


def _usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per n-gram of a task's texts: summed rates and numbers of texts, by label."""
    rates, texts = np.zeros((2, 1 << BITS), np.int64), np.zeros((2, 1 << BITS), np.int64)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            grams, length = _grams(text.as_py())
            grams, counts = np.unique(grams, return_counts=True)
            rates[label, grams] += counts * RATE // (length + SHORT)
            texts[label, grams] += 1
    seen = np.flatnonzero(texts.sum(0))
    columns = [seen, rates[1, seen], rates[0, seen], texts[1, seen], texts[0, seen]]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["gram", "toxic", "other", "toxic_texts", "other_texts"])


def _ratios(sample: DataFrame, n_toxic: int, n_other: int, smoothing: float, min_texts: int, min_ratio: float, min_errors: float):
    usage = sample.select("text", "label").mapInArrow(
        _usage, "gram long, toxic long, other long, toxic_texts long, other_texts long"
    )
    # At most one row per hash value.
    total = usage.groupBy("gram").agg(*[F.sum(c).alias(c) for c in usage.columns[1:]]).toArrow()
    gram, toxic, other, toxic_texts, other_texts = (total[c].to_numpy() for c in total.column_names)
    smooth = smoothing * RATE / 1_000
    found = np.log((toxic + smooth) / n_toxic) - np.log((other + smooth) / n_other)
    error = np.sqrt(1 / (toxic_texts + 0.5) + 1 / (other_texts + 0.5))
    sure = (toxic_texts + other_texts >= min_texts) & (np.abs(found) >= np.maximum(min_ratio, min_errors * error))
    ratio = np.zeros(1 << BITS, np.float32)
    ratio[gram[sure]] = found[sure]
    return ratio


def _adam(gradient: np.ndarray, state: list, step: int, rate: float) -> np.ndarray:
    state[0] = 0.9 * state[0] + 0.1 * gradient
    state[1] = 0.999 * state[1] + 0.001 * gradient**2
    return rate * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.999**step)) + 1e-8)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    rows: int = SAMPLE_ROWS,
    smoothing: float = 1.0,
    min_texts: int = 4,
    min_ratio: float = 1.0,
    min_errors: float = 5.0,
    steps: int = 200,
    rate: float = 0.1,
) -> ToxicityModel:
    """Fit on at most `rows` labelled documents (labels 0 and 1), both labels weighing the same.

    An n-gram is used if at least `min_texts` sampled documents have it and its
    log-count ratio is at least `min_ratio` and `min_errors` standard errors away
    from 0.  `smoothing` is in uses per thousand characters.  If the sample lacks
    one of the labels, every text gets the same score; with no labels, one half.
    """
    sample = labelled_texts(documents, labels, label, rows).where("label in (0, 1)").checkpoint()
    n_toxic, n_all = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    n_other = n_all - n_toxic
    none = np.zeros(1 << BITS, np.float32)
    if not n_toxic or not n_other:
        return ToxicityModel(none, none, float(np.log((n_toxic + 1) / (n_other + 1))))
    ratio = _ratios(sample, n_toxic, n_other, smoothing, min_texts, min_ratio, min_errors)
    unfitted = ToxicityModel(ratio, none, 0.0)

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [unfitted.features(t.as_py()) for t in batch["text"]]
            grams = pa.array([g.astype(np.int32).tobytes() for g, _ in found], pa.binary())
            values = pa.array([v.tobytes() for _, v in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], grams, values], names=["doc_id", "label", "grams", "values"])

    id_type = sample.schema["doc_id"].dataType.simpleString()
    fitted = sample.select("doc_id", "text", "label").mapInArrow(scaled, f"doc_id {id_type}, label int, grams binary, values binary")
    texts = sorted(fitted.collect())
    y = np.array([t.label for t in texts], np.float64)
    row = np.repeat(np.arange(len(y)), [len(t.grams) // 4 for t in texts])
    used, column = np.unique(np.frombuffer(b"".join(t.grams for t in texts), np.int32), return_inverse=True)
    x = np.frombuffer(b"".join(t["values"] for t in texts), np.float64)
    share = np.where(y == 1, 0.5 / n_toxic, 0.5 / n_other)
    weight, bias = np.zeros(len(used)), 0.0
    weight_state, bias_state = [0.0, 0.0], [0.0, 0.0]
    for step in range(1, steps + 1):
        z = np.bincount(row, weights=weight[column] * x, minlength=len(y)) + bias
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) * share
        weight -= _adam(np.bincount(column, weights=error[row] * x, minlength=len(used)) + 1e-6 * weight, weight_state, step, rate)
        bias -= float(_adam(error.sum(), bias_state, step, rate))
    full = np.zeros(1 << BITS, np.float32)
    full[used] = weight
    return ToxicityModel(ratio, full, bias)


def toxicity(model: ToxicityModel, text: str = "text") -> Column:
    """The probability, 0 to 1, that the text is toxic; null reads as empty, scored like any text without telling n-grams."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score(utf8(text))
