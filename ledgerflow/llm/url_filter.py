"""Allow and block rules for URLs, matched by one sorted sweep.

Reversing a host (www.example.com -> com/example/www/) turns "this host and
its subdomains" into an interval of keys, and the intervals of nested hosts
nest.  URLs and rules are sorted together by key; a sweep keeps the stack of
rules whose interval is open and tests their paths.  A rule is copied to each
range of keys that its interval touches, and a host that fills several ranges
is spread over them, so no task holds a popular host alone.
"""

from __future__ import annotations

import string
import sys
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Action, host and path prefix.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Keys sampled for each range, to cut the ranges evenly.
SAMPLED_KEYS = 100

RESULT = "page_id long, host string, path string, rule string, verdict string"


def url_host(url: str = "url") -> Column:
    """What lies between the first :// and the next /, ? or #, A-Z lower-cased; empty without ://."""
    return F.translate(
        F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: str = "url") -> Column:
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str) -> Column:
    at = F.locate("://", F.col(url))
    return F.coalesce(F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse order, each followed by a slash, which no host contains."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/"))


def _cuts(keys: DataFrame, ranges: int) -> list[str]:
    """At most `ranges` - 1 keys that cut the rows into ranges of about equal size."""
    total = keys.count()
    share = min(1.0, SAMPLED_KEYS * ranges / max(1, total))
    sample = sorted(r[0] for r in keys.sample(share, seed=7).collect())
    return [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by key, rules before URLs; `open_rules` holds (end, path, length, rule, action)."""
    open_rules: list[tuple[str, str, int, str, str]] = []
    for batch in batches:
        verdicts, rules, is_page = [], [], []
        for key, host, path, action in zip(*(batch[c].to_pylist() for c in ("key", "host", "path", "action")), strict=True):
            while open_rules and key >= open_rules[-1][0]:
                open_rules.pop()
            is_page.append(action is None)
            if action is not None:
                # "0" follows "/", so the interval ends where the prefix does.
                open_rules.append((key[:-1] + "0", path, len(host) + len(path), host + path, action))
                continue
            fitting = [r for r in open_rules if path.startswith(r[1])]
            best = max(fitting, key=lambda r: r[2]) if fitting else None
            rules.append(best and best[3])
            verdicts.append(best[4] if best else "allow")
        pages = batch.filter(pa.array(is_page, pa.bool_()))
        yield pa.RecordBatch.from_arrays(
            [pages["page_id"], pages["host"], pages["path"], pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
            names=["page_id", "host", "path", "rule", "verdict"],
        )


def filter_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """The verdict on every row of `pages` (page_id, url): page_id, host, path, rule and verdict.

    A rule fits its host and all subdomains when the URL's path starts with
    the rule's.  The longest fitting rule wins; URLs without one are allowed
    and have a null rule.  A null URL, or one without ://, has an empty host and path.
    Repeated rows are each judged; other columns are ignored.
    """
    spark = pages.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = url_host(), url_path()
    # The hash after the host's key spreads one host's rows over several ranges.
    spread = F.concat(F.lit("\0"), F.hex(F.xxhash64("page_id", "url")))
    urls = pages.select(
        "page_id", host.alias("host"), path.alias("path"), F.concat(host_key(host), spread).alias("key")
    )
    cuts = _cuts(urls.select("key"), ranges)

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array([bisect_right(cuts, key) for key in keys.to_pylist()], pa.int32())

    listed = spark.createDataFrame(list(rules), "action string, host string, path string").withColumn(
        "key", host_key(F.col("host"))
    )
    end = F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("0"))
    placed = listed.select("*", range_of("key").alias("first"), range_of(end).alias("last")).select(
        F.lit(None).cast("long").alias("page_id"), "host", "path", "key", "action",
        F.explode(F.sequence("first", "last")).alias("range"),
    )
    events = urls.select("*", F.lit(None).cast("string").alias("action"), range_of("key").alias("range"))
    return (
        events.unionByName(placed)
        .repartitionById(ranges, F.col("range"))
        .sortWithinPartitions("key", F.col("action").isNull(), F.length("path"))
        .mapInArrow(_sweep, RESULT)
    )
