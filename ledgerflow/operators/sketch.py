"""Heavy hitters in one pass, from Spark's mergeable frequent-items sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Values of `column` making up at least `support` of the rows, with approximate counts.

    Every value with count >= support x N is returned, none below
    (support - error) x N, and each estimate overcounts by at most error x N.
    NULL values are not counted as candidates.  Returns (value, approx_count, rows).
    """
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    # A sketch that tracks m items is off by at most 3.5 / m of the rows.
    tracked = math.ceil(4 / error)
    most = math.ceil(1 / (support - error))
    found = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.expr(f"approx_top_k(cast(`{column}` as string), {most}, {tracked})").alias("top"),
    )
    each = found.select("rows", F.explode("top").alias("t")).select(
        F.col("t.item").alias("value"), F.col("t.count").cast("double").alias("approx_count"), "rows"
    )
    return each.where(F.col("value").isNotNull() & (F.col("approx_count") >= support * F.col("rows")))
