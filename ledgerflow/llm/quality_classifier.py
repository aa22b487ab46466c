"""Learned document quality: votes of the nearest labelled neighbours.

A bounded sample of labelled documents is reduced to latent-semantic vectors
(singular vectors of its weighted n-gram matrix).  Those vectors, whose number
and width are fixed, go to every task; each document is projected alike and
compared with all of them in blocks of exact cosine products.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ledgerflow.llm.labelled import labelled_features
from ledgerflow.llm.text import byte_grams, release_memory, utf8

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 12
SIZES = (2, 3)
# One more feature per step of the share of words that repeat the word before them.
REPEAT_STEPS = 8
WIDTH = (1 << BITS) + REPEAT_STEPS
SAMPLE_ROWS = 4_000
DIMENSIONS = 64
NEIGHBOURS = 15
BLOCK = 256


def features(text: bytes) -> np.ndarray:
    """Square roots of n-gram frequencies, and how repetitive the words are."""
    counts = np.bincount(np.concatenate([byte_grams(text, n, BITS) for n in SIZES]), minlength=WIDTH)
    x = np.sqrt(counts.astype(np.float32) / max(1, len(text)))
    words = text.split()
    if words:
        share = sum(map(bytes.__eq__, words, words[1:])) / len(words)
        x[(1 << BITS) + min(REPEAT_STEPS - 1, int(share * 16))] = 1
    return x


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(1e-9, np.linalg.norm(x, axis=1, keepdims=True))


@dataclass(frozen=True)
class QualityModel:
    projection: np.ndarray  # features x dimensions, inverse document frequencies included
    vectors: np.ndarray  # labelled rows x dimensions, of length one
    labels: np.ndarray
    neighbours: int = NEIGHBOURS

    def score(self, texts: list[bytes]) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        latent = _unit(np.stack([features(t) for t in texts]) @ self.projection)
        cosine = latent @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(1e-6, np.take_along_axis(cosine, nearest, 1)).astype(np.float64) ** 4
        return np.clip((weight * self.labels[nearest]).sum(1) / weight.sum(1), 0.0, 1.0)


@F.arrow_udf(BinaryType())
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([features(t.as_py()).astype(np.float16).tobytes() for t in texts], pa.binary())


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    rows: int = SAMPLE_ROWS,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit on at most `rows` labelled documents; without any, every score is one half."""
    sample = labelled_features(documents, labels, label, rows, _features)
    if not sample:
        return QualityModel(np.zeros((WIDTH, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))
    x = np.stack([np.frombuffer(r[2], np.float16) for r in sample]).astype(np.float32)
    idf = (np.log((1 + len(x)) / (1 + (x > 0).sum(0))) + 1).astype(np.float32)
    x *= idf
    x = _unit(x)
    # Randomised range finder with one power iteration, then an exact decomposition in that range.
    start = np.random.default_rng(0).standard_normal((len(x), dimensions + 16)).astype(np.float32)
    basis, _ = np.linalg.qr(x.T @ (x @ (x.T @ start)))
    _, _, v = np.linalg.svd(x @ basis, full_matrices=False)
    latent = basis @ v.T[:, :dimensions]
    return QualityModel(idf[:, None] * latent, _unit(x @ latent), np.array([r[1] for r in sample], np.float64))


def quality(model: QualityModel, text: str = "text") -> Column:
    """The share, 0 to 1, of similar labelled documents marked good, weighted by cosine.

    Null reads as empty.  Texts without any feature are equally far from all
    labelled rows and get the votes of an arbitrary but fixed choice of them.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score([t.as_py() for t in texts[i : i + BLOCK]]) for i in range(0, len(texts), BLOCK)]
        release_memory()
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(utf8(text))
