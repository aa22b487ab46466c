"""Iterative graph algorithms on DataFrames: hop-by-hop reach, connected components, PageRank.

Each iteration is a few joins and aggregations; the state carried between
iterations is cut from its lineage with reliable `checkpoint()` (written to the
session's shared checkpoint folder), so a lost executor recomputes at most
one iteration and plans never grow with the number of iterations.  The only
values brought to the driver are per-iteration scalars (is the frontier
empty, how much did the ranks move).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.sinks import shared_dir as _shared_dir

LEVELS_IN_UNION = 16


def frontier_search(
    seed: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    key: list[str],
    max_hops: int | None = None,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Breadth-first reach from `seed`, recording the first hop at which each row is reached.

    `step(frontier)` returns the rows one hop beyond `frontier` (same columns
    as `seed`); rows already reached (by `key`) are removed.  The search stops
    when a hop reaches nothing new, after hop `max_hops` if that is given, or
    once every row of `wanted` (columns `key`) is reached.
    Returns the seed's columns plus `hop` (0 for the seed).
    """
    frontier = seed.dropDuplicates(key).withColumn("hop", F.lit(0)).checkpoint()
    reached = frontier
    for hop in count(1) if max_hops is None else range(1, max_hops + 1):
        if wanted is not None:
            wanted = wanted.join(frontier.select(*key), key, "left_anti").checkpoint()
            if wanted.isEmpty():
                break
        found = step(frontier.drop("hop")).dropDuplicates(key)
        frontier = found.join(reached.select(*key), key, "left_anti").withColumn("hop", F.lit(hop)).checkpoint()
        if frontier.isEmpty():
            break
        # A union of checkpointed levels, written as one from time to time so that long searches keep small plans.
        reached = reached.unionByName(frontier)
        if hop % LEVELS_IN_UNION == 0:
            reached = reached.repartition(*key).checkpoint()
    return reached.withColumn("hop", F.col("hop").cast("int"))


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    `edges` has columns (a, b) of comparable node ids; `nodes` has column
    `node` and lists every node, linked or not.  Uses alternating large-star
    and small-star rounds (Kiveris et al., 2014), repeated until nothing changes,
    which takes a logarithmic number of rounds.  The neighbours of a node of very
    high degree are aggregated partially and joined by a join that Spark can
    split.  Returns (node, component).
    """
    e = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    mark = _fingerprint(e)
    changed = True
    while changed:
        e_next = _small_star(_large_star(e)).checkpoint()
        next_mark = _fingerprint(e_next)
        # Different fingerprints prove a change; equal ones are confirmed exactly.
        changed = next_mark != mark or not e_next.exceptAll(e).isEmpty() or not e.exceptAll(e_next).isEmpty()
        e, mark = e_next, next_mark
    # After convergence every edge points from a node to its component's minimum.
    labels = e.groupBy(F.col("v").alias("node")).agg(F.min("u").alias("component"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def _fingerprint(e: DataFrame) -> tuple:
    """Order-free summary of an edge set: its size and the sum of 64-bit edge hashes."""
    row = e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return (row[0], row[1])


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        e.select(F.col("v").alias("x"), F.col("u").alias("y"))
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of x to the smallest node of x's closed neighbourhood."""
    adj = _both_ways(e)
    # Written out, m no longer has the aggregation's partitioning.  Both sides of the join then get shuffles
    # of their own, which is what lets adaptive execution split a hub's neighbours over several tasks.
    m = adj.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m")).checkpoint()
    return (
        adj.where(F.col("y") > F.col("x"))
        .join(m, "x")
        .select(F.least("y", "m").alias("u"), F.greatest("y", "m").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Connect x and its smaller neighbours to the smallest of them."""
    down = e.select(F.col("v").alias("x"), F.col("u").alias("y"))
    m = down.groupBy("x").agg(F.min("y").alias("m"))
    linked = down.join(m, "x").select(F.col("m").alias("u"), F.col("y").alias("v"))
    own = m.select(F.col("m").alias("u"), F.col("x").alias("v"))
    return linked.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def _bucketed(df: DataFrame, key: str, buckets: int, folder: str, tables: list[str]) -> DataFrame:
    """`df` written as an external table bucketed by `key`, read back.

    A bucketed scan reports its hash partitioning, so joins on `key` with
    another side partitioned the same way need no shuffle.  Unlike a
    checkpoint, the layout survives being read back.
    """
    name = f"ledgerflow_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, key).option("path", f"{folder}/{name}").saveAsTable(name)
    tables.append(name)
    return df.sparkSession.table(name)


def _least_change(x: DataFrame, last: DataFrame) -> DataFrame:
    """The mix of two results (node, rank, change) whose changes cancel best, as (node, rank)."""
    both = x.join(last.select("node", F.col("rank").alias("rank_0"), F.col("change").alias("change_0")), "node")
    gap = F.col("change_0") - F.col("change")
    along, square = both.agg(F.sum(F.col("change") * gap), F.sum(gap * gap)).first()
    share = -along / square if square else 0.0
    return both.select("node", (F.col("rank") + share * (F.col("rank_0") - F.col("rank"))).alias("rank"))


def pagerank(
    edges: DataFrame,
    nodes: DataFrame | None = None,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 300,
    block: int = 5,
) -> DataFrame:
    """Stationary PageRank over weighted edges (src, dst, weight).

    Nodes are every src or dst, plus the `node` column of `nodes` when given
    (nodes without edges hold rank like any dangling node).  The ranks solve
    r(B) = (1-d)/N + d (sum_A r(A) w(A,B)/W(A) + D/N), where W(A) is A's
    outgoing weight and D the rank held by nodes without outgoing edges, and
    sum to 1.

    With uniform teleport and uniform redistribution of dangling rank, r is
    the normalised solution of x = (1-d)/N + d P^T x, so the iteration needs
    no global scalar: `block` iterations run as one lazy plan, then the ranks
    are written and the L1 change over the block decides whether to go on.
    The next block starts from the mix of the last two results that leaves
    the least change, which nearly halves the number of iterations.
    Only nodes with outgoing edges pass rank on, so the iterations leave out
    all others; these get their ranks in one last step over all links.
    Links are stored bucketed by source and the node sets and ranks bucketed
    by node, with as many buckets as shuffle partitions; every join of an
    iteration is then between sides already partitioned alike, and the only
    shuffle is the (map-side combined) rank contributions.  The links are
    never shuffled after the first write.  Tables are kept under the shared
    checkpoint folder and dropped from the catalog at the end.  Returns
    (node, rank).
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = f"{_shared_dir(spark)}/ledgerflow/pagerank-{uuid.uuid4().hex}"
    tables: list[str] = []
    try:
        out_weight = edges.groupBy("src").agg(F.sum("weight").alias("w_out"))
        senders = _bucketed(out_weight.select(F.col("src").alias("node")), "node", parts, folder, tables)
        onward = senders.select(F.col("node").alias("dst"), F.lit(True).alias("onward"))
        links = _bucketed(
            edges.join(onward, "dst", "left")
            .join(out_weight, "src")
            .select("src", "dst", "onward", (F.col("weight") / F.col("w_out")).alias("p")),
            "src", parts, folder, tables,
        )
        every = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
        if nodes is not None:
            every = every.unionByName(nodes.select("node"))
        node_set = _bucketed(every.distinct(), "node", parts, folder, tables)
        n = node_set.count()
        if n == 0:
            return spark.createDataFrame([], "node string, rank double")
        teleport = (1.0 - damping) / n

        def step(x: DataFrame, links: DataFrame, nodes: DataFrame) -> DataFrame:
            flow = (
                links.join(x.select(F.col("node").alias("src"), "rank"), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
            )
            return nodes.join(flow, "node", "left").select(
                "node", (F.lit(teleport) + damping * F.coalesce("inflow", F.lit(0.0))).alias("rank")
            )

        start, last = senders.select("node", F.lit(1.0 / n).alias("rank")), None
        done = 0
        while done < max_iter:
            x = start
            for _ in range(block):
                # Each step reads the previous ranks once, so a block stays one linear plan.
                x = step(x, links.where("onward"), senders)
            change = (F.col("rank") - F.col("before")).alias("change")
            x = x.join(start.withColumnRenamed("rank", "before"), "node").select("node", "rank", change)
            x = _bucketed(x, "node", parts, folder, tables)
            done += block
            moved = x.agg(F.sum(F.abs("change"))).first()[0] or 0.0
            if moved < tol:
                break
            start, last = _least_change(x, last) if last else x.select("node", "rank"), x
        else:
            raise RuntimeError(f"ranks still move by {moved:.3g} after {done} iterations; raise max_iter or tol")
        x = _bucketed(step(x, links, node_set), "node", parts, folder, tables)
        total = x.agg(F.sum("rank")).first()[0]
        return x.select("node", (F.col("rank") / F.lit(total)).alias("rank")).checkpoint()
    finally:
        for name in tables:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
