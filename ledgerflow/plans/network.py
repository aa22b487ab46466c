"""The ledger as a graph of addresses: common-input clusters, cluster balances and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import utc_month
from ledgerflow.ledger import Ledger
from ledgerflow.operators import ledger as ops
from ledgerflow.operators.graph import connected_components, pagerank
from ledgerflow.operators.numbers import numbered, stored, with_number
from ledgerflow.plans.addresses import balances


def clusters(clean_outputs: DataFrame, clean_inputs: DataFrame) -> DataFrame:
    """(address, cluster_id) by common-input clustering; the empty address is not an address and has none."""
    linked = _linked_addresses(_hubs(clean_outputs, clean_inputs))
    everyone = clean_outputs.where("address <> ''").select("address").distinct()
    return everyone.join(linked, "address", "left").select("address", F.coalesce("cluster_id", "address").alias("cluster_id"))


def _hubs(clean_outputs: DataFrame, clean_inputs: DataFrame) -> DataFrame:
    """(txid, sender, hub): the senders of each transaction, saved, with the smallest of them that is an address.

    A transaction fits in one block of the chain, so its senders fit in one task.
    """
    hub = F.min(F.when(F.col("sender") != "", F.col("sender"))).over(Window.partitionBy("txid"))
    return stored(ops.tx_senders(clean_inputs, clean_outputs).withColumn("hub", hub))


def _linked_addresses(hubs: DataFrame) -> DataFrame:
    """(address, cluster_id) of the addresses that were spent together with others; any other is a cluster of its own.

    Addresses spent together as inputs of one transaction are linked.  Each
    transaction links its senders to its smallest sender (a star, never all
    pairs), which gives the same components.  They are found on numbers and then
    named after their smallest address.  The empty address links nothing.
    """
    edges = stored(hubs.where("sender <> '' and sender <> hub").select("sender", "hub").distinct())
    linked = numbered(edges.select("sender").unionByName(edges.select(F.col("hub").alias("sender"))), "sender")
    coded = with_number(with_number(edges, linked, "sender", "a"), linked, "hub", "b").select("a", "b")
    found = connected_components(coded, linked.select(F.col("id").alias("node")))
    members = stored(found.join(linked, found["node"] == linked["id"]).select(F.col("value").alias("address"), "component"))
    # Written out, the names get a shuffle of their own, so a giant cluster's members can be split over tasks.
    names = stored(members.groupBy("component").agg(F.min("address").alias("cluster_id")))
    return members.join(names, "component").select("address", "cluster_id")


def address_clusters(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Common-input clustering: addresses co-spent in a transaction, transitively, with each cluster's size."""
    lg = Ledger.of(spark, root)
    members = clusters(lg.clean_outputs, lg.clean_inputs).checkpoint()
    # Written out, the sizes get a shuffle of their own, so a giant cluster's members can be split over tasks.
    sizes = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")).checkpoint()
    return members.join(sizes, "cluster_id").select("address", "cluster_id", "cluster_size")


def cluster_balances(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Received value and remaining balance of each address cluster."""
    lg = Ledger.of(spark, root)
    c = clusters(lg.clean_outputs, lg.clean_inputs)
    b = balances(lg.clean_outputs, lg.clean_inputs)
    return (
        c.join(b, "address")
        .groupBy("cluster_id")
        .agg(
            F.count(F.lit(1)).alias("addresses"),
            F.sum("received_sat").alias("received_sat"),
            F.sum("spent_sat").alias("spent_sat"),
            F.sum("balance_sat").alias("balance_sat"),
        )
    )


def _in_clusters(rows: DataFrame, linked: DataFrame, name: str) -> DataFrame:
    """`rows` with `name`, the cluster of their address."""
    return rows.join(linked, "address", "left").withColumn(name, F.coalesce("cluster_id", "address"))


def _cluster_flow_parts(lg: Ledger) -> tuple[DataFrame, DataFrame]:
    """(txid, sender cluster) and (txid, recipient cluster, amount_sat) of every transaction."""
    # Resolving the inputs is most of the work: the clusters and the flows share it.
    hubs = _hubs(lg.clean_outputs, lg.clean_inputs)
    linked = stored(_linked_addresses(hubs))
    # All senders of a transaction are in one cluster, its hub's.
    senders = hubs.where("hub is not null").select("txid", F.col("hub").alias("address")).distinct()
    senders = _in_clusters(senders, linked, "sender").select("txid", "sender")
    recipients = (
        _in_clusters(lg.clean_outputs.where("address <> ''"), linked, "recipient")
        .groupBy("txid", "recipient")
        .agg(F.sum("amount_sat").alias("amount_sat"))
    )
    return senders, recipients


def cluster_pair_flows(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """Value flowing between common-input clusters, counted once per transaction: the entity-level flow graph.

    For each transaction, its sender clusters are the clusters of the
    addresses its clean inputs resolve to; each recipient cluster receives the
    sum of the transaction's clean outputs to its addresses (NULL skipped).
    Rows are (from_cluster, to_cluster, tx_count, total_sat).
    """
    senders, recipients = _cluster_flow_parts(Ledger.of(spark, root).packed)
    return ops.pair_flows(senders, recipients).select(
        F.col("sender").alias("from_cluster"), F.col("recipient").alias("to_cluster"), "tx_count", "total_sat"
    )


def cluster_pair_flows_monthly(spark: SparkSession, root: str | Ledger) -> DataFrame:
    """cluster_pair_flows per UTC month of the transaction (transactions without a time left out).

    Rows are (month, from_cluster, to_cluster, tx_count, total_sat).
    """
    lg = Ledger.of(spark, root).packed
    senders, recipients = _cluster_flow_parts(lg)
    months = ops.tx_times(lg.clean_transactions).select("txid", utc_month("time_s").alias("month"))
    return (
        senders.join(recipients, "txid")
        .join(months, "txid")
        .groupBy("month", F.col("sender").alias("from_cluster"), F.col("recipient").alias("to_cluster"))
        .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount_sat").alias("total_sat"))
    )


def address_pagerank(spark: SparkSession, root: str | Ledger, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Importance of each address in the value-flow graph (PageRank over flows weighted by value)."""
    lg = Ledger.of(spark, root).packed
    # The flows feed both the node set and the edges; compute them once.
    flows = stored(
        ops.pair_flows(ops.tx_senders(lg.clean_inputs, lg.clean_outputs), ops.tx_recipients(lg.clean_outputs)).drop("tx_count")
    )
    # Rank moves along the flows many times, so addresses are numbered.
    ids = numbered(flows.select("sender").unionByName(flows.select(F.col("recipient").alias("sender"))), "sender")
    paid = flows.where((F.col("sender") != F.col("recipient")) & (F.col("total_sat") > 0))
    edges = with_number(with_number(paid, ids, "sender", "src"), ids, "recipient", "dst").select(
        "src", "dst", F.col("total_sat").cast("double").alias("weight")
    )
    ranks = pagerank(stored(edges), nodes=ids.select(F.col("id").alias("node")), damping=damping, tol=tol)
    return ranks.join(ids, ranks["node"] == ids["id"]).select(F.col("value").alias("address"), "rank")
