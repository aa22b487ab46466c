"""Address behaviour: activity features, a category classifier, behaviour segments,
peel chains and change outputs.

Features are distributed aggregations over the clean tables.  Models use
Spark ML (fit with distributed aggregations, applied row by row in the JVM).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.ledger import Ledger
from ledgerflow.operators import ledger as ops
from ledgerflow.operators.graph import connected_components
from ledgerflow.operators.numbers import packed_id, unpacked_id, with_packed_ids
from ledgerflow.operators.trace import OUTPOINT, spendable
from ledgerflow.operators.watch import bounded_broadcast

FEATURES = [
    "log_outputs",
    "log_received",
    "log_avg_amount",
    "spent_share",
    "log_active_days",
    "log_hold_days",
    "log_senders",
    "log_recipients",
]


def _log1p(c):
    """log(1 + x) of a non-negative quantity; NULL counts as 0."""
    return F.log1p(F.greatest(F.coalesce(c, F.lit(0)).cast("double"), F.lit(0.0)))


def address_features(clean_transactions: DataFrame, clean_outputs: DataFrame, clean_inputs: DataFrame) -> DataFrame:
    """Per address: volume, reuse, activity span, holding time and counterparties, log-scaled."""
    times = ops.tx_times(clean_transactions)
    # Each output gets its earliest spend first, so it moves only once more, to its own transaction's time.
    spent = ops.spent_at(clean_inputs, times).select("txid", "n", "spent_s")
    dated = clean_outputs.join(spent, ["txid", "n"], "left").join(times, "txid", "left")
    held_s = F.col("spent_s") - F.col("time_s")
    figures = dated.groupBy("address").agg(
        F.count(F.lit(1)).alias("outputs"),
        F.coalesce(F.sum("amount_sat"), F.lit(0)).alias("received"),
        F.min("time_s").alias("first_s"),
        F.max("time_s").alias("last_s"),
        F.count(held_s).alias("spent"),
        F.avg(held_s).alias("hold_s"),
    )
    f = figures.join(ops.counterparties(clean_inputs, clean_outputs), "address", "left")
    return f.select(
        "address",
        _log1p(F.col("outputs")).alias("log_outputs"),
        _log1p(F.col("received") / 1e8).alias("log_received"),
        _log1p(F.col("received") / F.col("outputs") / 1e8).alias("log_avg_amount"),
        (F.col("spent") / F.col("outputs")).alias("spent_share"),
        _log1p((F.col("last_s") - F.col("first_s")) / 86400.0).alias("log_active_days"),
        _log1p(F.col("hold_s") / 86400.0).alias("log_hold_days"),
        _log1p(F.col("senders")).alias("log_senders"),
        _log1p(F.col("recipients")).alias("log_recipients"),
    )


def fit_category_model(labelled: DataFrame, features: list[str] = FEATURES, label: str = "category") -> PipelineModel:
    """Multinomial logistic regression on standardised features, predicting `label`.

    The fitted pipeline needs only the feature columns, so it applies to unlabelled rows.
    """
    labels = StringIndexer(inputCol=label, outputCol="label", handleInvalid="skip").fit(labelled)
    stages = [
        VectorAssembler(inputCols=features, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(family="multinomial", regParam=0.05, maxIter=200),
        IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels.labels),
    ]
    return Pipeline(stages=stages).fit(labels.transform(labelled))


def predict_categories(model: PipelineModel, df: DataFrame) -> DataFrame:
    """(address, predicted_category, confidence) for each row of `df`."""
    return model.transform(df).select(
        "address", "predicted_category", F.array_max(vector_to_array("probability")).alias("confidence")
    )


def _filled(features: DataFrame) -> DataFrame:
    """Features with gaps as 0, checkpointed once: model fitting passes over them many times."""
    return features.na.fill(0.0, FEATURES).checkpoint()


def address_category_classifier(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Predict a watchlist category for every unlisted address from its activity.

    The model learns from the watched addresses that have a category.
    """
    lg = Ledger.of(spark, root).packed
    features = _filled(address_features(lg.clean_transactions, lg.clean_outputs, lg.clean_inputs))
    watched = lg.watched.where(F.col("category").isNotNull()).select("address", "category")
    labelled = features.join(bounded_broadcast(watched), "address")
    model = fit_category_model(labelled)
    unlabelled = features.join(bounded_broadcast(lg.watched.select("address")), "address", "left_anti")
    return predict_categories(model, unlabelled)


def segment_addresses(features: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """k-means segments of standardised features: (address, segment, features...)."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(features)
    return model.transform(features).select("address", F.col("segment").cast("int").alias("segment"), *FEATURES)


def address_behaviour_segments(spark: SparkSession, root: str | Ledger, k: int = 6) -> DataFrame:
    """Behaviour segments of all addresses from volume, reuse, holding time and counterparties."""
    lg = Ledger.of(spark, root).packed
    return segment_addresses(_filled(address_features(lg.clean_transactions, lg.clean_outputs, lg.clean_inputs)), k)


def peel_steps(clean_outputs: DataFrame, clean_inputs: DataFrame, max_payment_share: float = 0.25) -> DataFrame:
    """Transactions that split one spent output into a small payment and a larger remainder
    sent to an address used only for that output.

    Returns (txid, remainder_n, payment_sat, remainder_sat).
    """
    ins = ops.inputs_per_tx(clean_inputs, clean_outputs).where(
        (F.col("inputs") == 1) & (F.col("resolved") == 1) & ~F.col("coinbase")
    )
    # Addresses used once, with the transaction using them: the join key (txid, address) is never hot.
    once = (
        clean_outputs.groupBy("address")
        .agg(F.count(F.lit(1)).alias("uses"), F.min("txid").alias("txid"))
        .where(F.col("uses") == 1)
        .select("txid", F.col("address").alias("big_address"))
    )
    two = (
        clean_outputs.groupBy("txid")
        .agg(
            F.count(F.lit(1)).alias("k"),
            F.count("amount_sat").alias("known"),
            F.max(F.struct("amount_sat", "n", "address")).alias("big"),
            F.min(F.struct("amount_sat", "n", "address")).alias("small"),
        )
        .where((F.col("k") == 2) & (F.col("known") == 2))
        .withColumn("big_address", F.col("big.address"))
    )
    steps = two.join(ins.select("txid"), "txid").join(once, ["txid", "big_address"])
    return steps.where(
        F.col("small.amount_sat") <= max_payment_share * (F.col("small.amount_sat") + F.col("big.amount_sat"))
    ).select(
        "txid",
        F.col("big.n").alias("remainder_n"),
        F.col("small.amount_sat").alias("payment_sat"),
        F.col("big.amount_sat").alias("remainder_sat"),
    )


def peel_chains(
    clean_transactions: DataFrame,
    clean_outputs: DataFrame,
    clean_inputs: DataFrame,
    min_steps: int = 3,
    max_payment_share: float = 0.25,
) -> DataFrame:
    """Chains of peel steps, each spending the previous step's remainder.

    Returns (chain_id, steps, peeled_sat, first_txid, last_txid, first_time_s, last_time_s),
    chain_id being the smallest txid of the chain.  The first step spends no other step's remainder and the
    last step's remainder is not passed on, whatever their times.
    """
    steps = peel_steps(clean_outputs, clean_inputs, max_payment_share).checkpoint()
    links = (
        steps.select(F.col("txid").alias("prev_txid"), F.col("remainder_n").alias("prev_idx"))
        .join(spendable(clean_inputs), OUTPOINT)
        .join(steps.select(F.col("txid").alias("next_txid")), F.col("txid") == F.col("next_txid"))
        .select(F.col("prev_txid").alias("a"), F.col("next_txid").alias("b"))
        .checkpoint()
    )
    nodes = steps.select(F.col("txid").alias("node"))
    chains = connected_components(links, nodes)
    passed_on = links.select(F.col("a").alias("txid"), F.lit(True).alias("has_next")).distinct()
    received = links.select(F.col("b").alias("txid"), F.lit(True).alias("has_previous")).distinct()
    timed = (
        steps.join(chains.withColumnRenamed("node", "txid"), "txid")
        .join(ops.tx_times(clean_transactions), "txid", "left")
        .join(passed_on, "txid", "left")
        .join(received, "txid", "left")
    )
    first = F.min(F.when(F.col("has_previous").isNull(), F.struct("txid", "time_s")))
    last = F.max(F.when(F.col("has_next").isNull(), F.struct("txid", "time_s")))
    return (
        timed.groupBy(F.col("component").alias("chain_id"))
        .agg(
            F.count(F.lit(1)).alias("steps"),
            F.sum("payment_sat").alias("peeled_sat"),
            first.getField("txid").alias("first_txid"),
            last.getField("txid").alias("last_txid"),
            first.getField("time_s").alias("first_time_s"),
            last.getField("time_s").alias("last_time_s"),
        )
        .where(F.col("steps") >= min_steps)
    )


def peel_chain_detection(spark: SparkSession, root: str | Ledger, min_steps: int = 3) -> DataFrame:
    """Chains where coins repeatedly split off a small payment and pass the remainder to a fresh address."""
    lg = Ledger.of(spark, root)
    return peel_chains(lg.clean_transactions, lg.clean_outputs, lg.clean_inputs, min_steps)


def change_outputs(clean_transactions: DataFrame, clean_outputs: DataFrame, clean_inputs: DataFrame) -> DataFrame:
    """Mark the output of each transaction that returns change to the sender.

    Rules, in order: an output paying one of the transaction's own input
    addresses ('input_address'); otherwise the only output whose address
    appears for the first time in this transaction while the others were seen
    before ('fresh_address').  Considers transactions with at least one
    resolved input and at least two outputs; returns (txid, n, address,
    amount_sat, is_change, rule).
    """
    tables = (clean_transactions, clean_outputs, clean_inputs)
    return _packed_change_outputs(*map(with_packed_ids, tables))


def _packed_change_outputs(clean_transactions: DataFrame, clean_outputs: DataFrame, clean_inputs: DataFrame) -> DataFrame:
    """change_outputs of tables whose transaction ids are packed (Ledger.packed)."""
    # Only the choice among several first ones compares the ids themselves.
    times = ops.tx_times(clean_transactions)
    first = F.min(F.struct("time_s", unpacked_id("txid").alias("id"))).getField("id")
    first_tx = clean_outputs.join(times, "txid").groupBy("address").agg(first.alias("id"))
    # Outputs, the transaction's own senders and the addresses new in it meet by transaction, moved once. A
    # transaction fits in one block of the chain, so its rows fit in one task.
    no_output = [F.lit(None).cast("int").alias("n"), F.lit(None).cast("bigint").alias("amount_sat")]
    rows = (
        clean_outputs.select("txid", "address", "n", "amount_sat", F.lit("output").alias("kind"))
        .unionByName(ops.tx_senders(clean_inputs, clean_outputs).select(
            "txid", F.col("sender").alias("address"), *no_output, F.lit("own").alias("kind")))
        .unionByName(first_tx.select(packed_id("id").alias("txid"), "address", *no_output, F.lit("fresh").alias("kind")))
        .repartition("txid")
    )
    tx, paid = Window.partitionBy("txid"), Window.partitionBy("txid", "address")
    is_output = F.col("kind") == "output"
    candidates = (
        rows.withColumn("own", F.max(F.col("kind") == "own").over(paid))
        .withColumn("fresh", F.max(F.col("kind") == "fresh").over(paid))
        .withColumn("k", F.count(F.when(is_output, 1)).over(tx))
        .withColumn("resolved", F.max(F.col("kind") == "own").over(tx))
        .withColumn("any_own", F.max(is_output & F.col("own")).over(tx))
        .withColumn("fresh_count", F.count(F.when(is_output & F.col("fresh"), 1)).over(tx))
        .where(is_output & (F.col("k") >= 2) & F.col("resolved"))
    )
    rule = F.when(F.col("own"), "input_address").when(
        ~F.col("any_own") & F.col("fresh") & (F.col("fresh_count") == 1), "fresh_address"
    )
    return candidates.select(
        unpacked_id("txid").alias("txid"), "n", "address", "amount_sat", rule.isNotNull().alias("is_change"), rule.alias("rule")
    )


def change_output_detection(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Which output of each transaction returns change to its sender, and by which rule."""
    lg = Ledger.of(spark, root).packed
    return _packed_change_outputs(lg.clean_transactions, lg.clean_outputs, lg.clean_inputs)
