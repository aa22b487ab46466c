"""Address balances kept up to date with delivered batches.

The balances of all addresses are a stored table.  New batches change it by
signed amounts: only outputs that were delivered again or newly, and outputs
that a new input spends, are looked at, once as they were and once as they are
now.  Sums of such changes don't depend on how deliveries are cut into batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.ledger import Ledger
from ledgerflow.operators import ledger as ops
from ledgerflow.operators.merge import unapplied
from ledgerflow.operators.numbers import with_packed_ids, with_unpacked_ids
from ledgerflow.plans import upserts
from ledgerflow.plans.sql_prelude import TABLES
from ledgerflow.sources.commits import commit, committed
from ledgerflow.sources.sinks import output_dir, write_result

FIGURES = ["outputs", "received_sat", "spent_sat", "unspent_outputs"]


def _figures(outputs: DataFrame, inputs: DataFrame, sign: int = 1) -> DataFrame:
    """What these outputs add to each address's figures, times `sign`."""
    flagged = ops.with_spent_flag(outputs, inputs)
    value = F.coalesce("amount_sat", F.lit(0).cast("bigint"))
    return flagged.select(
        "address",
        F.lit(sign).cast("bigint").alias("outputs"),
        (value * sign).alias("received_sat"),
        (F.when(F.col("spent"), value).otherwise(0) * sign).alias("spent_sat"),
        F.when(F.col("spent"), 0).otherwise(sign).cast("bigint").alias("unspent_outputs"),
    )


def _summed(figures: DataFrame) -> DataFrame:
    """One row per address that has any output."""
    return figures.groupBy("address").agg(*[F.sum(c).alias(c) for c in FIGURES]).where("outputs > 0")


def _latest(spark: SparkSession, work: str) -> str | None:
    """Folder of the version committed last."""
    versions = [name.split("-") for name in committed(spark, f"{work}/commits")]
    newest = max(((int(number), attempt) for number, attempt in versions), default=None)
    return f"{work}/versions/{newest[0]}-{newest[1]}" if newest else None


def _table(spark: SparkSession, version: str, name: str) -> DataFrame:
    """A version's outputs or inputs, with packed transaction ids: figures only match them."""
    return with_packed_ids(spark.read.parquet(f"{version}/{name}/table"))


def _next(spark: SparkSession, work: str, current: str | None) -> str:
    number = int(current.rsplit("/", 1)[1].split("-")[0]) + 1 if current else 0
    return f"{work}/versions/{number}-{uuid.uuid4().hex}"


def apply_batches(spark: SparkSession, ledger: Ledger, work: str) -> None:
    """Bring the balances under `work` up to date with the ledger's delivered batches.

    The first call starts from the export.  Every call writes a new version
    (the merged outputs and inputs, the applied batches and the balances) and
    commits it as its last step, so a stop leaves the version before in force.
    Batches already applied are skipped.  Later batches must be applied after earlier ones.
    """
    current = _latest(spark, work)
    if current is None:
        current = _next(spark, work, None)
        for name, clean, column in (("outputs", ledger.packed.clean_outputs, "last_batch_id"), ("inputs", ledger.packed.clean_inputs, "first_batch_id")):
            write_result(with_unpacked_ids(clean).withColumn(column, F.lit(None).cast("bigint")), f"{current}/{name}/table")
            write_result(spark.createDataFrame([], "batch_id long"), f"{current}/{name}/applied_batches")
        outputs, inputs = (_table(spark, current, name) for name in ("outputs", "inputs"))
        write_result(_summed(_figures(outputs, inputs)), f"{current}/balances")
        commit(spark, f"{work}/commits", current.rsplit("/", 1)[1])
    applied = spark.read.parquet(f"{current}/outputs/applied_batches")
    fresh = unapplied(ledger.parsed_lines, applied).checkpoint()
    if fresh.isEmpty():
        return
    target = _next(spark, work, current)
    for name in ("outputs", "inputs"):
        upserts.write_merge(spark, ledger, fresh, name, f"{target}/{name}", f"{current}/{name}")

    lines = with_packed_ids(fresh)
    delivered = upserts.delivered_outputs(lines).select("txid", "n")
    touched = delivered.unionByName(ops.spent_outpoints(upserts.delivered_inputs(lines))).distinct().checkpoint()
    changes = None
    for version, sign in ((current, -1), (target, 1)):
        outputs = _table(spark, version, "outputs").join(touched, ["txid", "n"], "left_semi")
        spends = _table(spark, version, "inputs")
        part = _figures(outputs, spends, sign)
        changes = part if changes is None else changes.unionByName(part)
    balances = spark.read.parquet(f"{current}/balances").select("address", *FIGURES)
    write_result(_summed(balances.unionByName(changes)), f"{target}/balances")
    commit(spark, f"{work}/commits", target.rsplit("/", 1)[1])


def refreshed_balances(spark: SparkSession, work: str, first: bool = False) -> DataFrame:
    """(address, received_sat, spent_sat, balance_sat, unspent_outputs) of every address in the version committed
    last, or in the first one, which holds the export alone."""
    folder = _latest(spark, work)
    if folder is None:
        raise ValueError(f"no balances were committed under {work}")
    if first:
        name = next(n for n in committed(spark, f"{work}/commits") if n.startswith("0-"))
        folder = f"{work}/versions/{name}"
    return spark.read.parquet(f"{folder}/balances").select(
        "address", "received_sat", "spent_sat", (F.col("received_sat") - F.col("spent_sat")).alias("balance_sat"), "unspent_outputs"
    )


def refresh_address_balances(spark: SparkSession, root: str | Ledger, work: str | None = None) -> DataFrame:
    """Apply the delivered batches to every address's balance; returns the addresses whose figures they changed.

    `work` holds the refreshed table (see `refreshed_balances`); pass it again to go on with later batches or after
    a stop.  The comparison is always with the export, however many calls the batches took.
    """
    folder = work or output_dir(spark, "address_balances")
    apply_batches(spark, Ledger.of(spark, root), folder)
    compared = ["received_sat", "spent_sat", "unspent_outputs"]
    figures = [*compared, "balance_sat"]
    old = refreshed_balances(spark, folder, first=True).select("address", *[F.col(c).alias(f"old_{c}") for c in figures])
    both = refreshed_balances(spark, folder).join(old, "address", "full").na.fill(0)
    changed = " or ".join(f"{c} != old_{c}" for c in compared)
    return both.where(changed).select("address", "old_balance_sat", "received_sat", "spent_sat", "balance_sat", "unspent_outputs")


# DuckDB statement of the changed addresses, used by the tests.
_MERGED = (upserts.UPSERT_OUTPUTS_FROM_BATCHES_SQL.removeprefix(TABLES), upserts.UPSERT_INPUTS_FROM_BATCHES_SQL.removeprefix(TABLES))
_BALANCES = """
  SELECT o.address, coalesce(sum(o.amount_sat), 0) AS received_sat,
         coalesce(sum(o.amount_sat) FILTER (WHERE s.txid IS NOT NULL), 0) AS spent_sat,
         count(*) FILTER (WHERE s.txid IS NULL) AS unspent_outputs
  FROM {outputs} o LEFT JOIN (SELECT DISTINCT prev_txid AS txid, prev_n AS n FROM {inputs}) s ON s.txid = o.txid AND s.n = o.n
  GROUP BY o.address"""
REFRESH_ADDRESS_BALANCES_SQL = (
    TABLES
    + f", after_outputs AS (WITH {_MERGED[0].lstrip().removeprefix(',')}), after_inputs AS (WITH {_MERGED[1].lstrip().removeprefix(',')})"
    + f", b AS ({_BALANCES.format(outputs='clean_outputs', inputs='clean_inputs')})"
    + f", a AS ({_BALANCES.format(outputs='after_outputs', inputs='after_inputs')})"
    + """
SELECT * FROM (
  SELECT coalesce(a.address, b.address) AS address,
         CAST(coalesce(b.received_sat, 0) - coalesce(b.spent_sat, 0) AS BIGINT) AS old_balance_sat,
         CAST(coalesce(a.received_sat, 0) AS BIGINT) AS received_sat, CAST(coalesce(a.spent_sat, 0) AS BIGINT) AS spent_sat,
         CAST(coalesce(a.received_sat, 0) - coalesce(a.spent_sat, 0) AS BIGINT) AS balance_sat,
         coalesce(a.unspent_outputs, 0) AS unspent_outputs
  FROM a FULL JOIN b ON a.address = b.address
  WHERE coalesce(a.received_sat, 0) <> coalesce(b.received_sat, 0) OR coalesce(a.spent_sat, 0) <> coalesce(b.spent_sat, 0)
     OR coalesce(a.unspent_outputs, 0) <> coalesce(b.unspent_outputs, 0))
""")
