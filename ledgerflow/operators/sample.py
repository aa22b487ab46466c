"""Exact stratified sampling without collecting any stratum to one task.

Each row gets a pseudo-random key from a seeded 64-bit hash of its id.  A
stratum of t rows keeps the ceil(fraction x t) rows with the smallest keys.
To find them without sorting a whole stratum in one task, keys are first cut
into equal-width buckets (at most `max_buckets` per stratum, about 1024 rows
each); bucket counts locate the bucket holding the cut, every row below it is
taken, and only that one bucket is ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TWO_63 = float(2**63)


def stratified_sample(
    df: DataFrame,
    stratum: str,
    id_col: str,
    fraction: float,
    seed: int,
    rows_per_bucket: int = 1024,
    max_buckets: int = 65536,
) -> DataFrame:
    """Exactly ceil(fraction x t) rows of every stratum of t rows, drawn uniformly without replacement.

    The same seed and input give the same rows.  Row ids should be distinct.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    keyed = df.withColumn(
        "_key", F.xxhash64(F.lit(seed), F.col(id_col)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    )
    sizes = keyed.groupBy(stratum).agg(F.count(F.lit(1)).alias("_t")).select(
        stratum,
        F.ceil(F.col("_t") * F.lit(fraction)).alias("_want"),
        F.least(F.greatest(F.floor(F.col("_t") / rows_per_bucket), F.lit(1)), F.lit(max_buckets)).alias("_b"),
    )
    # One row per stratum; adaptive execution broadcasts it when it is small.
    bucketed = keyed.join(sizes, stratum).withColumn(
        "_bucket", F.floor(F.col("_key") / F.lit(_TWO_63) * F.col("_b")).cast("long")
    )
    counts = bucketed.groupBy(stratum, "_bucket", "_want").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(stratum).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_c").over(upto)).withColumn("_before", F.col("_cum") - F.col("_c"))
    # Buckets wholly inside the sample, and the single bucket the cut falls in.
    whole = cum.where(F.col("_cum") <= F.col("_want")).select(stratum, "_bucket")
    edge = cum.where((F.col("_before") < F.col("_want")) & (F.col("_cum") > F.col("_want"))).select(
        stratum, "_bucket", (F.col("_want") - F.col("_before")).alias("_take")
    )
    taken_whole = bucketed.join(whole, [stratum, "_bucket"])
    in_edge = bucketed.join(edge, [stratum, "_bucket"])
    rank = F.row_number().over(Window.partitionBy(stratum, "_bucket").orderBy("_key", id_col))
    taken_edge = in_edge.withColumn("_r", rank).where(F.col("_r") <= F.col("_take")).drop("_r", "_take")
    return taken_whole.unionByName(taken_edge).drop("_key", "_want", "_b", "_bucket")
