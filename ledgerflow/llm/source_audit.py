"""How far the sources of each language differ from one another and from the language as a whole.

Terms are counted per language and source in one pass over the documents.  The
counts travel in blocks: the terms that share a hash, as one array per source.
So Spark groups and joins few rows, and the arithmetic on terms runs on arrays.
What a pair of sources would add for terms that one or both lack depends on
counts alone and is taken from histograms, so only terms that both have are
paired.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.text import blocks, release_memory
from ledgerflow.operators.watch import bounded_broadcast

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_DOCUMENTS = 3
TERM_RANKS = 200
# Shares are whole numbers of billionths.
UNIT = 1_000_000_000
# Text counted at a time, text for each block of a language's terms, and pairs of counts held at a time.
TEXT_BYTES = 16 << 20
BLOCK_TEXT_BYTES = 16 << 20
BLOCK_PAIRS = 1 << 18
# Terms are runs of letters and non-ASCII characters; every other byte separates, and A-Z are lower-cased.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))

PARTIAL = "lang string, source string, block int, terms array<string>, counts array<long>, documents array<long>"
COUNTS = (
    "lang string, source string, block int, kept long, ids array<long>, terms array<string>, "
    "counts array<long>, everywhere array<long>"
)
Batches = Iterator[pa.RecordBatch]


def _lists(starts: np.ndarray, *values) -> list[pa.Array]:
    """The values cut into lists that begin at `starts`."""
    return [pa.ListArray.from_arrays(np.append(starts, len(v)).astype(np.int32), pa.array(v)) for v in values]


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def _count_terms(n_blocks: int) -> Callable[[Batches], Batches]:
    """Occurrences and documents of every term, by language, source and block, for parts of the input."""

    def count(rows: list[tuple[str, str, bytes]]) -> pa.RecordBatch:
        rows.sort(key=lambda row: row[:2])
        names = sorted({row[:2] for row in rows})
        number = {name: i for i, name in enumerate(names)}
        group = np.array([number[row[:2]] for row in rows])
        words = pc.ascii_split_whitespace(pa.array([row[2] for row in rows], pa.binary()).cast(pa.string()))
        document = np.repeat(np.arange(len(rows)), words.value_lengths().to_numpy())
        words = words.flatten()
        filled = pc.greater(pc.binary_length(words), 0)
        found = words.filter(filled).dictionary_encode()
        # One sort brings a term's occurrences together, by source and document.
        key = found.indices.to_numpy().astype(np.int64) * len(rows) + document[filled.to_numpy(zero_copy_only=False)]
        del words, document
        key.sort()
        at = _starts(key)
        times = np.diff(np.append(at, len(key)))
        term, document = np.divmod(key[at], len(rows))
        of = group[document]
        at = _starts(term, of)
        counts = np.add.reduceat(times, at) if len(at) else times
        documents = np.diff(np.append(at, len(term)))
        term, of = term[at], of[at]
        block = np.array([zlib.crc32(t) % n_blocks for t in found.dictionary.cast(pa.binary()).to_pylist()], np.int64)
        place = of * n_blocks + block[term]
        order = np.argsort(place, kind="stable")
        place = place[order]
        at = _starts(place)
        lang, source = (pa.array([names[i][c] for i in place[at] // n_blocks], pa.string()) for c in (0, 1))
        lists = _lists(at, found.dictionary.take(pa.array(term[order])), counts[order], documents[order])
        columns = [lang, source, pa.array((place[at] % n_blocks).astype(np.int32)), *lists]
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "block", "terms", "counts", "documents"])

    def run(batches: Batches) -> Batches:
        for batch in batches:
            texts = (t.as_py().translate(NORMAL) for t in batch.column(2))
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts)
            for part in blocks(rows, lambda row: len(row[2]), TEXT_BYTES):
                yield count(part)
                release_memory()

    return run


def _merge_counts(min_documents: int) -> Callable[[pa.Table], pa.Table]:
    """Totals of one block of a language's terms, without those in fewer than `min_documents` documents."""

    def merge(parts: pa.Table) -> pa.Table:
        lists = parts.column("terms").combine_chunks()
        terms = lists.flatten().dictionary_encode()
        sources = parts.column("source").combine_chunks().dictionary_encode()
        source = np.repeat(sources.indices.to_numpy(), lists.value_lengths().to_numpy())
        values = {c: parts.column(c).combine_chunks().flatten() for c in ("counts", "documents")}
        flat = pa.table({"source": source, "term": terms.indices, **values}).group_by(["source", "term"], use_threads=False)
        sums = flat.aggregate([("counts", "sum"), ("documents", "sum")]).sort_by([("source", "ascending")])
        source, term, counts, documents = (
            sums.column(c).to_numpy() for c in ("source", "term", "counts_sum", "documents_sum")
        )
        everywhere, within = np.zeros((2, len(terms.dictionary)), np.int64)
        np.add.at(everywhere, term, counts)
        np.add.at(within, term, documents)
        kept = within[term] >= min_documents
        source, term, counts = source[kept], term[kept], counts[kept]
        at = _starts(source)
        lists = _lists(at, term.astype(np.int64), terms.dictionary.take(pa.array(term)), counts, everywhere[term])
        lang, block = (pa.repeat(parts.column(c)[0], len(at)) for c in ("lang", "block"))
        n_kept = pa.repeat(pa.scalar(int((within >= min_documents).sum()), pa.int64()), len(at))
        columns = [lang, sources.dictionary.take(pa.array(source[at])), block, n_kept, *lists]
        return pa.table(columns, ["lang", "source", "block", "kept", "ids", "terms", "counts", "everywhere"])

    return merge


def write_counts(documents: DataFrame, path: str, n_blocks: int, min_documents: int = MIN_DOCUMENTS) -> None:
    """Write the counts of each language's kept terms: a row per language, source and block with parallel arrays."""
    parts = documents.select("lang", "source", F.col("text").cast("binary")).mapInArrow(_count_terms(n_blocks), PARTIAL)
    parts.groupBy("lang", "block").applyInArrow(_merge_counts(min_documents), COUNTS).write.parquet(path)


def share(count: Column, total: Column) -> Column:
    """1 + the whole billionths that `count` is of `total`; exact for any counts."""
    return F.call_function("div", count.cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)"), total.cast("decimal(20,0)")) + 1


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """`share` of arrays, by long division in steps of a thousand so that nothing overflows."""
    whole, rest = np.divmod(count * 1000, total)
    for _ in range(2):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return whole + 1


def divergence(p: str, q: str) -> Column:
    """The squared difference of two shares in terms of the second, rounded down."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def _shared_terms(counts: pa.Table) -> pa.Table:
    """(lang, source, item, part) of the terms that two sources both have: what they add, less what `pair_values` assumes.

    `counts` has the sources' counts of one block of a language's terms.
    """
    lists = counts.column("ids").combine_chunks()
    term = lists.flatten().to_numpy()
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    order = np.argsort(term, kind="stable")
    row = row[order]
    total, lacking = (counts.column(c).to_numpy() for c in ("total", "p0"))
    p = shares(counts.column("counts").combine_chunks().flatten().to_numpy()[order] + 1, total[row])
    p0 = lacking[row]
    # Every count is paired with all counts of its term, which start at `first`.
    first = _starts(term[order])
    size = np.diff(np.append(first, len(term)))
    first, size = np.repeat(first, size), np.repeat(size, size)
    ends = np.cumsum(size)
    found, at = [], 0
    while at < len(p):
        done = ends[at] - size[at]
        stop = max(at + 1, int(np.searchsorted(ends, done + BLOCK_PAIRS, "right")))
        a = np.repeat(np.arange(at, stop), size[at:stop])
        b = np.arange(len(a)) - (ends - size - done - first)[a]
        other = a != b
        a, b = a[other], b[other]
        x, y, x0, y0 = p[a], p[b], p0[a], p0[b]
        part = (x - y) ** 2 // y - (x - y0) ** 2 // y0 - (x0 - y) ** 2 // y + (x0 - y0) ** 2 // y0
        pairs = pa.table({"source": row[a], "item": row[b], "part": part})
        found.append(pairs.group_by(["source", "item"], use_threads=False).aggregate([("part", "sum")]))
        at = stop
    sums = pa.concat_tables(found).group_by(["source", "item"], use_threads=False).aggregate([("part_sum", "sum")])
    names = [counts.column("source").take(sums.column(c)) for c in ("source", "item")]
    lang = pa.repeat(counts.column("lang")[0], len(sums))
    return pa.table([lang, *names, sums.column("part_sum_sum")], ["lang", "source", "item", "part"])


def _typical_terms(term_ranks: int) -> Callable[[Batches], Batches]:
    """(lang, source, item, value) of terms above the language's share that can be among a source's first `term_ranks`."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                lang, source, total, all_total = (batch.column(c)[row] for c in ("lang", "source", "total", "all_total"))
                terms, counts, everywhere = (batch.column(c)[row].values for c in ("terms", "counts", "everywhere"))
                p = shares(counts.to_numpy() + 1, np.int64(total.as_py()))
                q = shares(everywhere.to_numpy() + 1, np.int64(all_total.as_py()))
                above = np.flatnonzero(p > q)
                value = (p[above] - q[above]) ** 2 // q[above]
                if len(value) > term_ranks:
                    # Equal values all stay: names decide between them.
                    first = value >= np.partition(value, -term_ranks)[-term_ranks]
                    above, value = above[first], value[first]
                names = [pa.repeat(name, len(value)) for name in (lang, source)]
                columns = [*names, terms.take(pa.array(above)), pa.array(value)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])

    return run


def pair_values(counts: DataFrame, histogram: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): divergence of each source from each other one, summed over all kept terms.

    `counts` has the blocks of counts with the source's total and p0, the share of a term that it lacks, and
    `histogram` how many of its terms have each share p; `groups` has lang, source, p0 and v, the language's
    number of terms.
    """
    a = groups.select("lang", "source", "v", F.col("p0").alias("a0"))
    b = groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("b0"))
    pairs = a.join(b, "lang").where("source != item")
    none = divergence("a0", "b0")
    base = pairs.select("lang", "source", "item", (F.col("v") * none).alias("part"))
    # As if the other source had none of the terms.
    first = pairs.join(histogram, ["lang", "source"]).select(
        "lang", "source", "item", (F.col("terms") * (divergence("p", "b0") - none)).alias("part")
    )
    second = pairs.join(histogram.withColumnRenamed("source", "item"), ["lang", "item"]).select(
        "lang", "source", "item", (F.col("terms") * (divergence("a0", "p") - none)).alias("part")
    )
    known = counts.select("lang", "block", "source", "ids", "counts", "total", "p0")
    both = known.groupBy("lang", "block").applyInArrow(_shared_terms, "lang string, source string, item string, part long")
    parts = base.unionByName(first).unionByName(second).unionByName(both)
    return parts.groupBy("lang", "source", "item").agg(F.sum("part").alias("value"))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def audit_sources(
    documents: DataFrame, path: str, min_documents: int = MIN_DOCUMENTS, term_ranks: int = TERM_RANKS
) -> DataFrame:
    """Per language and source: every other source by divergence (part "pair") and the `term_ranks` terms that the
    source uses most beyond the language's share (part "term").

    Terms in fewer than `min_documents` of the language's documents don't count.  Null text, lang and source read as
    empty; repeated rows count each time; a source without terms has pairs only, and its language's only source has
    none.  Term counts are written under `path`.  Returns lang, source, part, item, value and rank.
    """
    spark = documents.sparkSession
    filled = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    sources = filled.groupBy("lang", "source").agg(F.sum(F.octet_length("text")).alias("bytes")).checkpoint()
    # More text makes more blocks, not larger ones.
    n_blocks = 1 + (sources.agg(F.sum("bytes")).first()[0] or 0) // BLOCK_TEXT_BYTES
    write_counts(filled, f"{path}/counts", n_blocks, min_documents)
    counts = spark.read.schema(COUNTS).parquet(f"{path}/counts")

    one = F.lit(1)
    # How many terms of a source have each count.
    each = counts.select("lang", "source", F.explode("counts").alias("count"))
    histogram = each.groupBy("lang", "source", "count").agg(F.count(one).alias("terms")).checkpoint()
    v = counts.select("lang", "block", "kept").distinct().groupBy("lang").agg(F.sum("kept").alias("v"))
    n = histogram.groupBy("lang", "source").agg(F.sum(F.col("count") * F.col("terms")).alias("n"))
    groups = sources.join(v, "lang", "left").join(n, ["lang", "source"], "left").na.fill(0, ["v", "n"])
    total, all_n = F.col("n") + F.col("v"), F.sum("n").over(Window.partitionBy("lang"))
    groups = groups.select(
        "lang", "source", "v", total.alias("total"), (all_n + F.col("v")).alias("all_total"),
        F.when(F.col("v") > 0, share(one, total)).otherwise(1).alias("p0"),
    ).checkpoint()
    small = bounded_broadcast(groups)
    histogram = histogram.join(small, ["lang", "source"]).select(
        "lang", "source", "terms", share(F.col("count") + 1, F.col("total")).alias("p")
    )
    counts = counts.join(small, ["lang", "source"])
    typical = counts.select("lang", "source", "terms", "counts", "everywhere", "total", "all_total").mapInArrow(
        _typical_terms(term_ranks), "lang string, source string, item string, value long"
    )
    top = _ranked(typical, "term").where(F.col("rank") <= term_ranks)
    return _ranked(pair_values(counts, histogram, groups), "pair").unionByName(top)
