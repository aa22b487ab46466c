"""Whitening of embeddings: projections on the principal components, scaled to unit variance.

Entries are counted in steps of 1/64, so all moments are sums of integers and
exact whatever their order.  The covariance is gathered in one distributed
pass; only sums over all vectors, of the size of the vectors' dimensions
squared, reach the driver.  There its eigenvectors are found in single
precision and refined with matrix multiplications in extended precision
(Ogita and Aishima, 2018); groups of nearly equal eigenvalues, which such steps
can't tell apart, are solved on their own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEPS_PER_UNIT = 64
COMPONENTS = 16
# Rows multiplied at a time, and the largest whole number up to which doubles are exact.
BLOCK_ROWS = 4_096
EXACT = 2**53


def usable(embedding: str = "embedding") -> Column:
    """Whether the vector is there, has entries, and all of them are finite numbers."""
    finite = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce((F.size(embedding) > 0) & finite, F.lit(False))


def steps(embedding: str = "embedding") -> Column:
    """Every entry as the whole number of steps below it."""
    return F.transform(embedding, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT))


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass(frozen=True)
class Moments:
    """Exact count, sums and sums of products of whole-number vectors."""

    n: int
    sums: list[int]
    products: list[list[int]]

    def covariance(self) -> list[list[Fraction]]:
        """Exact: the products are centred before the only rounding, which is the reader's."""
        n, s = self.n, self.sums
        return [[Fraction(n * p - s[i] * t, n * n) for p, t in zip(row, s, strict=True)] for i, row in enumerate(self.products)]


def moments(vectors: DataFrame, column: str = "x") -> Moments | None:
    """Moments of a table of equally long whole-number vectors; None when it is empty.

    Each task returns sums of its own; they are added exactly, without a limit on their size.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, None
        for batch in batches:
            x = _rows(batch.column(0))
            for block in np.array_split(x, -(-len(x) // BLOCK_ROWS) or 1):
                if not len(block):
                    continue
                # A leading one turns the products into count, sums and products at once.
                block = np.hstack([np.ones((len(block), 1), np.int64), block])
                if float(np.abs(block).max()) ** 2 * len(block) < EXACT:
                    part = (block.T.astype(float) @ block.astype(float)).astype(np.int64).astype(object)
                else:
                    part = block.T.astype(object) @ block.astype(object)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": range(len(total)), "row": [list(map(str, row)) for row in total]})

    parts = vectors.select(column).mapInArrow(add, "i long, row array<string>")
    each = parts.select("i", F.posexplode("row").alias("j", "part"))
    # Decimals of 38 digits can't hold every sum's square, but hold the sums of whole numbers that fit 64 bits.
    summed = each.groupBy("i", "j").agg(F.sum(F.col("part").cast("decimal(38,0)")).cast("string").alias("sum")).collect()
    if not summed:
        return None
    size = max(r["i"] for r in summed) + 1
    table = [[0] * size for _ in range(size)]
    for r in summed:
        table[r["i"]][r["j"]] = int(r["sum"])
    return Moments(table[0][0], table[0][1:], [row[1:] for row in table[1:]])


def refined_eigenvectors(a: np.ndarray, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix to the precision of its type.

    Each round measures how far the vectors are from orthogonal and from
    diagonalising `a`, and corrects both to first order, which doubles the
    number of right digits.  Where eigenvalues are too close for that, the group
    is diagonalised on its own, around its mean.
    """
    size, eps = len(a), np.finfo(a.dtype).eps
    scale = np.abs(a).max() * size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(a.dtype)
    one, last = np.eye(size, dtype=a.dtype), np.inf
    for done in range(rounds if scale else 0):
        r = one - x.T @ x
        s = x.T @ a @ x
        s = (s + s.T) / 2
        value = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(np.diag(s))
        near = 2 * (np.sqrt((off * off).sum()) + scale * np.sqrt((r * r).sum()))
        gap = value[None, :] - value[:, None]
        apart = np.abs(gap) > near
        step = np.where(apart, (s + value[None, :] * r) / np.where(apart, gap, 1), r / 2)
        x = x + x @ step
        for group in _groups(value, near):
            inside, mean = x[:, group], value[group].mean()
            spread = inside.T @ (a @ inside - mean * inside)
            widest = np.abs(spread).max()
            if widest > 4 * eps * scale:
                x[:, group] = inside @ np.linalg.eigh((spread / widest).astype(float))[1].astype(a.dtype)
        moved = np.abs(step).max()
        if moved < 4 * size * eps or done > 2 and moved > last / 2:
            break
        last = moved
    x = x @ (3 * one - x.T @ x) / 2
    value = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-value, kind="stable")
    return value[order], x[:, order]


def _groups(value: np.ndarray, near: float) -> list[np.ndarray]:
    """Positions of eigenvalues that lie closer to a neighbour than `near`, group by group."""
    order = np.argsort(value)
    cuts = np.flatnonzero(np.diff(value[order]) > near) + 1
    return [group for group in np.split(order, cuts) if len(group) > 1]


@dataclass(frozen=True)
class Whitening:
    n: int
    sums: list[int]
    projection: np.ndarray  # one column per component, divided by the root of its eigenvalue
    explained: list[float]

    def whiten(self, x: Column) -> Column:
        """The whitened components of whole-number vectors (array of double)."""
        mean = np.array([float(Fraction(s, self.n)) for s in self.sums])
        projection = self.projection

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            out = (_rows(vectors) - mean) @ projection
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * projection.shape[1]
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(out.ravel()))

        return project(x)

    def deviation(self, x: Column) -> Column:
        """Exact squared distance from the mean, times n squared (decimal)."""
        n, sums = self.n, self.sums

        @F.arrow_udf("string")
        def distance(vectors: pa.Array) -> pa.Array:
            x = _rows(vectors)
            largest = max(map(abs, sums), default=0) + n * int(np.abs(x).max(initial=0))
            kind = np.int64 if largest**2 * max(1, len(sums)) < 2**63 else object
            apart = n * x.astype(kind) - np.array(sums, kind)
            return pa.array([str(d) for d in (apart * apart).sum(axis=1)])

        return distance(x).cast("decimal(38,0)")


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, column: str = "x") -> Whitening | None:
    """Fit on every row of a table of whole-number vectors; None when it is empty.

    Components without any variance can't be scaled and are left out.
    """
    found = moments(vectors, column)
    if found is None:
        return None
    exact = found.covariance()
    high = np.array([[float(v) for v in row] for row in exact])
    low = np.array([[float(v - Fraction(h)) for v, h in zip(row, highs, strict=True)] for row, highs in zip(exact, high.tolist(), strict=True)])
    value, vector = refined_eigenvectors(high.astype(np.longdouble) + low)
    trace = float(sum(exact[i][i] for i in range(len(exact))))
    kept = [i for i in range(min(components, len(value))) if trace and value[i] > 1e-12 * trace]
    return Whitening(
        found.n,
        found.sums,
        (vector[:, kept] / np.sqrt(value[kept])).astype(float),
        [float(value[i]) / trace for i in kept],
    )


def identity_error(whitened: DataFrame, column: str = "w") -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity matrix.

    Measured over the rows themselves, centred by their own mean.
    """

    def add(batches: Iterator[pa.RecordBatch], centre: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            w = _rows(batch.column(0))
            w = w if centre is None else w - centre
            n += len(w)
            total = total + (w.sum(axis=0) if centre is None else w.T @ w)
        if n:
            yield pa.RecordBatch.from_pydict({"n": [n], "total": [np.ravel(total).tolist()]})

    def summed(centre: np.ndarray | None = None) -> np.ndarray:
        parts = whitened.select(column).mapInArrow(lambda batches: add(batches, centre), "n long, total array<double>")
        each = parts.select("n", F.posexplode("total").alias("i", "part")).groupBy("i")
        rows = sorted(each.agg((F.sum("part") / F.sum("n")).alias("mean")).collect())
        return np.array([r["mean"] for r in rows])

    mean = summed()
    if not len(mean):
        return 0.0
    covariance = summed(mean).reshape(len(mean), -1)
    return float(np.abs(covariance - np.eye(len(mean))).max())


def fit_table(embeddings: DataFrame, path: str, embedding: str = "embedding") -> DataFrame:
    """Each distinct vector of whole steps once (column x), written to `path` and read back.

    All have the length that most distinct vectors have, the smaller of two equally common ones.
    """
    embeddings.where(usable(embedding)).select(steps(embedding).alias("x")).distinct().write.parquet(path)
    found = embeddings.sparkSession.read.parquet(path)
    lengths = found.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return found.where(F.size("x") == F.lit(lengths["length"] if lengths else 0))


def whiten_embeddings(
    embeddings: DataFrame, path: str, components: int = COMPONENTS, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """One row per vector and component: vec_id, component (from 1, by falling variance), n, deviation, whitened,
    explained and identity_error.

    The components are those of the distinct vectors, which are written to `path`; copies don't count twice, but
    each gets its rows.  Vectors that are null, empty, of another length than most, or hold a null or non-finite
    entry are left out, and so are components without variance.  Repeated and null ids keep all their rows.
    """
    fitted = fit_table(embeddings, path, embedding)
    model = fit_whitening(fitted, components)
    columns = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if model is None or not model.explained:
        return embeddings.select(vec_id).limit(0).select("*", F.from_json(F.lit("{}"), columns).alias("_")).select(vec_id, "_.*")
    error = identity_error(fitted.select(model.whiten(F.col("x")).alias("w")))
    x = embeddings.where(usable(embedding) & (F.size(embedding) == len(model.sums))).select(vec_id, steps(embedding).alias("_x"))
    each = x.select(vec_id, model.deviation(F.col("_x")).alias("deviation"), F.posexplode(model.whiten(F.col("_x"))))
    share = F.element_at(F.array(*map(F.lit, model.explained)), F.col("pos") + 1)
    return each.select(
        vec_id, (F.col("pos") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        F.col("col").alias("whitened"), share.alias("explained"), F.lit(error).alias("identity_error"),
    )
