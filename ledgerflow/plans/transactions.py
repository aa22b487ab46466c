"""Transaction-level views: fees, value conservation, declared versus present counts, shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.ledger import Ledger
from ledgerflow.operators import ledger as ops
from ledgerflow.operators.sample import stratified_sample
from ledgerflow.functions import utc_month
from ledgerflow.plans.sql_prelude import TABLES


def fees(clean_transactions: DataFrame, clean_outputs: DataFrame, clean_inputs: DataFrame) -> DataFrame:
    """(txid, inputs, resolved, input_sat, output_sat, complete, fee_sat) of non-coinbase transactions."""
    ins = ops.inputs_per_tx(clean_inputs, clean_outputs).where(~F.col("coinbase"))
    outs = ops.outputs_per_tx(clean_outputs)
    zero = F.lit(0).cast("bigint")
    joined = clean_transactions.select("txid").join(ins, "txid").join(outs, "txid", "left")
    complete = (
        (F.col("resolved") == F.col("inputs"))
        & (F.col("input_nulls") == 0)
        & (F.coalesce(F.col("output_nulls"), zero) == 0)
    )
    output_sat = F.coalesce(F.col("output_sat"), zero)
    return joined.select(
        "txid", "inputs", "resolved", "input_sat",
        output_sat.alias("output_sat"),
        complete.alias("complete"),
        F.when(complete, F.col("input_sat") - output_sat).alias("fee_sat"),
    )


def tx_fees(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Fee of every non-coinbase transaction: value spent minus value created (NULL unless complete)."""
    lg = Ledger.of(spark, root)
    return fees(lg.clean_transactions, lg.clean_outputs, lg.clean_inputs)


def value_conservation_violations(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Complete non-coinbase transactions that create more value than they spend."""
    lg = Ledger.of(spark, root)
    f = fees(lg.clean_transactions, lg.clean_outputs, lg.clean_inputs)
    return f.where(F.col("complete") & (F.col("fee_sat") < 0)).select("txid", "input_sat", "output_sat", "fee_sat")


def _shapes(lg: Ledger) -> DataFrame:
    ins = lg.clean_inputs.groupBy("txid").agg(F.count(F.lit(1)).alias("actual_in"))
    outs = lg.clean_outputs.groupBy("txid").agg(F.count(F.lit(1)).alias("actual_out"))
    zero = F.lit(0).cast("bigint")
    return (
        lg.clean_transactions.join(ins, "txid", "left")
        .join(outs, "txid", "left")
        .withColumn("actual_in", F.coalesce("actual_in", zero))
        .withColumn("actual_out", F.coalesce("actual_out", zero))
    )


def count_mismatches(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Transactions whose exported input or output counts are missing or disagree with the rows present."""
    shapes = _shapes(Ledger.of(spark, root))
    differs = (
        F.col("in_count").isNull()
        | F.col("out_count").isNull()
        | (F.col("in_count") != F.col("actual_in"))
        | (F.col("out_count") != F.col("actual_out"))
    )
    return shapes.where(differs).select("txid", "in_count", "actual_in", "out_count", "actual_out")


def tx_shape_histogram(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """How many transactions have each (inputs, outputs) combination present in the clean rows."""
    shapes = _shapes(Ledger.of(spark, root))
    return shapes.groupBy(F.col("actual_in").alias("inputs"), F.col("actual_out").alias("outputs")).agg(
        F.count(F.lit(1)).alias("txs")
    )


def sample_transactions(spark: SparkSession, root: str | Ledger, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible sample of exactly ceil(fraction x t) transactions from each UTC month of t."""
    tx = Ledger.of(spark, root).clean_transactions.select("txid", utc_month("time_s").alias("month"))
    return stratified_sample(tx, "month", "txid", fraction, seed).select("txid", "month")


# DuckDB statements of what the jobs above return, used by the tests.
_FEES = """
, ins AS (
  SELECT i.txid, count(*) AS inputs, count(o.txid) AS resolved, sum(o.amount_sat) AS input_sat,
         count(*) FILTER (WHERE o.txid IS NOT NULL AND o.amount_sat IS NULL) AS input_nulls,
         bool_or(i.prev_txid = repeat('0', 64)) AS coinbase
  FROM clean_inputs i LEFT JOIN clean_outputs o ON o.txid = i.prev_txid AND o.n = i.prev_n
  GROUP BY i.txid),
outs AS (
  SELECT txid, sum(amount_sat) AS output_sat, count(*) FILTER (WHERE amount_sat IS NULL) AS output_nulls
  FROM clean_outputs GROUP BY txid),
fees AS (
  SELECT t.txid, ins.inputs, ins.resolved, CAST(ins.input_sat AS BIGINT) AS input_sat,
         CAST(coalesce(outs.output_sat, 0) AS BIGINT) AS output_sat,
         ins.resolved = ins.inputs AND ins.input_nulls = 0 AND coalesce(outs.output_nulls, 0) = 0 AS complete
  FROM clean_tx t JOIN ins ON ins.txid = t.txid LEFT JOIN outs ON outs.txid = t.txid
  WHERE NOT ins.coinbase)
"""
TX_FEES_SQL = TABLES + _FEES + """
SELECT *, CASE WHEN complete THEN input_sat - output_sat END AS fee_sat FROM fees
"""
VALUE_CONSERVATION_VIOLATIONS_SQL = TABLES + _FEES + """
SELECT txid, input_sat, output_sat, input_sat - output_sat AS fee_sat
FROM fees WHERE complete AND input_sat - output_sat < 0
"""
_SHAPES = """
, shapes AS (
  SELECT t.*, coalesce(i.c, 0) AS actual_in, coalesce(o.c, 0) AS actual_out
  FROM clean_tx t
  LEFT JOIN (SELECT txid, count(*) AS c FROM clean_inputs GROUP BY txid) i ON i.txid = t.txid
  LEFT JOIN (SELECT txid, count(*) AS c FROM clean_outputs GROUP BY txid) o ON o.txid = t.txid)
"""
COUNT_MISMATCHES_SQL = TABLES + _SHAPES + """
SELECT txid, in_count, actual_in, out_count, actual_out FROM shapes
WHERE in_count IS NULL OR out_count IS NULL OR in_count <> actual_in OR out_count <> actual_out
"""
TX_SHAPE_HISTOGRAM_SQL = TABLES + _SHAPES + """
SELECT actual_in AS inputs, actual_out AS outputs, count(*) AS txs FROM shapes GROUP BY 1, 2
"""
