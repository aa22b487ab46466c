"""Following coins through the ledger: payments, the inputs that fund them and the spends after them.

An input names the outpoint (prev_txid, prev_n) it spends; joining it to the
output with that (txid, n) gives the spent address and amount.  Where a trace
keeps multiplicities (repeated rows, payments made twice in one transaction),
the filtered side is first reduced to one row per join key carrying a weight
or a summed credit, so the fan-out is never materialised.  That side is written
out and counted after each step: a small one is broadcast, and the full inputs
and outputs are then only scanned; a larger one is joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import INT_MAX, INT_MIN
from ledgerflow.operators.watch import bounded_broadcast


def payments_to(outputs: DataFrame, address: str | None) -> DataFrame:
    """Outputs paid to exactly `address` (case, braces and spaces matter)."""
    return outputs.where(F.col("address") == F.lit(address).cast("string"))


# Join keys of an outpoint on the input side: the spent transaction and the
# spent index as a 32-bit int, the type of an output's own index.  Keeping
# both sides' key types equal lets a join reuse the (txid, n) hash
# partitioning the clean outputs already have.
OUTPOINT = ["prev_txid", "prev_idx"]


def spendable(inputs: DataFrame) -> DataFrame:
    """Inputs whose spent index can name an output, with that index as int `prev_idx`.

    Output indexes are 32-bit, so coinbase inputs (index 4294967295) can never
    resolve; dropping them before a join loses nothing and removes their
    single hot join key.
    """
    return inputs.where(F.col("prev_n").between(INT_MIN, INT_MAX)).withColumn(
        "prev_idx", F.col("prev_n").cast("int")
    )


def outpoint_side(outputs: DataFrame, *cols: str) -> DataFrame:
    """Outputs keyed for resolving inputs: (prev_txid, prev_idx) plus the chosen columns."""
    return outputs.select(F.col("txid").alias("prev_txid"), F.col("n").alias("prev_idx"), *cols)


def resolve_inputs(inputs: DataFrame, outputs: DataFrame, *cols: str, how: str = "inner") -> DataFrame:
    """Each input joined to the output it spends, adding the output's `cols`."""
    return spendable(inputs).join(outpoint_side(outputs, *cols), OUTPOINT, how).drop("prev_idx")


def spending_inputs(spent: DataFrame, inputs: DataFrame) -> DataFrame:
    """Outputs (txid, n, ...) joined to the inputs that spend them; adds `spent_by`."""
    spends = spendable(inputs).select(
        F.col("prev_txid").alias("txid"),
        F.col("prev_idx").alias("n"),
        F.col("txid").alias("spent_by"),
    )
    return spent.join(spends, ["txid", "n"])


def payment_inputs(payments: DataFrame, inputs: DataFrame) -> DataFrame:
    """Every payment paired with every input of its transaction (the plain many-to-many join).

    Jobs use the pre-aggregated forms in this module instead; this form is for
    inspection and for checking them.
    """
    return payments.join(inputs.select("txid", "prev_txid", "prev_n"), "txid")


def previous_tx_outputs(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Every input paired with every output of the transaction it spends from, whatever the index."""
    return inputs.join(
        outputs.select(F.col("txid").alias("prev_txid"), F.col("n").alias("source_n"),
                       F.col("address").alias("source_address"), F.col("amount_sat").alias("source_sat")),
        "prev_txid",
    )


def spend_outputs(spends: DataFrame, outputs: DataFrame) -> DataFrame:
    """Spends (with `spent_by`) paired with every output of the spending transaction."""
    return spends.join(
        outputs.select(F.col("txid").alias("spent_by"), F.col("n").alias("dest_n"),
                       F.col("address").alias("dest_address"), F.col("amount_sat").alias("dest_sat")),
        "spent_by",
    )


def _traced(rows: DataFrame) -> DataFrame:
    """The rows a trace has reached so far, computed once and broadcast when few."""
    return bounded_broadcast(rows.checkpoint())


def weighted_sum(amount: Column | str, weight: Column | str) -> Column:
    """Sum of amount x weight, NULL amounts skipped (NULL when all are NULL)."""
    a = F.col(amount) if isinstance(amount, str) else amount
    w = F.col(weight) if isinstance(weight, str) else weight
    return F.sum(a * w)


def sender_credits(outputs: DataFrame, inputs: DataFrame, address: str | None, credit: str) -> DataFrame:
    """Credits to the addresses whose spent outputs funded payments to `address`.

    For every payment P, input I of P's transaction and output S spent by I,
    S.address is credited with S.amount_sat (credit="input") or with
    P.amount_sat (credit="payment").  Returns (address, total_sat), NULL
    amounts skipped.
    """
    pays = _traced(payments_to(outputs, address).groupBy("txid").agg(
        F.count(F.lit(1)).alias("pay_rows"), F.sum("amount_sat").alias("pay_sat")
    ))
    funding = spendable(inputs).join(pays, "txid")
    per_outpoint = _traced(funding.groupBy(*OUTPOINT).agg(
        F.sum("pay_rows").alias("w"), F.sum("pay_sat").alias("pay_credit")
    ))
    resolved = per_outpoint.join(outpoint_side(outputs, "address", "amount_sat"), OUTPOINT)
    if credit == "input":
        total = weighted_sum("amount_sat", "w")
    elif credit == "payment":
        total = F.sum("pay_credit")
    else:
        raise ValueError(f"credit must be 'input' or 'payment', not {credit!r}")
    return resolved.groupBy("address").agg(total.alias("total_sat"))


def payment_sender_lists(
    outputs: DataFrame, inputs: DataFrame, address: str | None, match: str = "transaction"
) -> DataFrame:
    """Per transaction paying `address`: the addresses of the outputs its inputs draw on.

    match="transaction" lists every output of each spent-from transaction,
    whatever its index; match="outpoint" lists only the outputs actually spent.
    The list keeps repeats (payments x inputs x outputs) and is sorted by code
    point.  amount_sat is the amount of the payment with the highest index.
    Returns (txid, senders, amount_sat).

    Repeats are counted per (transaction, address) first and expanded only at
    the end, so the aggregation carries one entry per distinct sender.
    """
    pays = _traced(payments_to(outputs, address).groupBy("txid").agg(
        F.count(F.lit(1)).alias("pay_rows"),
        F.max(F.struct(F.col("n"), F.col("amount_sat"))).getField("amount_sat").alias("amount_sat"),
    ))
    if match == "transaction":
        funding = inputs.join(pays.select("txid", "pay_rows"), "txid").groupBy("txid", "prev_txid").agg(
            F.sum("pay_rows").alias("w")
        )
        source = outputs.select(F.col("txid").alias("prev_txid"), "address")
        linked = _traced(funding).join(source, "prev_txid")
    elif match == "outpoint":
        funding = spendable(inputs).join(pays.select("txid", "pay_rows"), "txid").groupBy(
            "txid", *OUTPOINT
        ).agg(F.sum("pay_rows").alias("w"))
        linked = _traced(funding).join(outpoint_side(outputs, "address"), OUTPOINT)
    else:
        raise ValueError(f"match must be 'transaction' or 'outpoint', not {match!r}")
    per_sender = linked.groupBy("txid", "address").agg(F.sum("w").alias("m"))
    lists = per_sender.groupBy("txid").agg(
        F.sort_array(F.collect_list(F.struct("address", "m"))).alias("s")
    )
    senders = F.flatten(F.transform("s", lambda x: F.array_repeat(x["address"], x["m"].cast("int"))))
    return lists.join(pays.select("txid", "amount_sat"), "txid").select(
        "txid", senders.alias("senders"), "amount_sat"
    )


def onward_credits(outputs: DataFrame, inputs: DataFrame, address: str | None) -> DataFrame:
    """Recipients of transactions that spent `address`'s outputs, credited with the spent amount.

    For every payment P, input I spending P and output D of I's transaction,
    D.address is credited with P.amount_sat (D's own amount is ignored).
    Returns (address, total_sat), NULL amounts skipped.
    """
    pays = _traced(payments_to(outputs, address).groupBy("txid", "n").agg(F.sum("amount_sat").alias("pay_sat")))
    spends = _traced(spending_inputs(pays, inputs).groupBy("spent_by").agg(F.sum("pay_sat").alias("credit")))
    dest = spends.join(outputs.select(F.col("txid").alias("spent_by"), "address"), "spent_by")
    return dest.groupBy("address").agg(F.sum("credit").alias("total_sat"))


def coins_in_order(clean_outputs: DataFrame, clean_inputs: DataFrame, address: str | None) -> DataFrame:
    """(txid, address, value_sat): what each recipient got of `address`'s coins in every transaction spending them.

    A transaction's spent outputs lie end to end, ordered by outpoint, and so do
    its own outputs, ordered by index; a satoshi goes to the output at its place.
    Each output's end looks up how many of `address`'s coins lie before it, in
    one ordered pass over both lines, and gets what its predecessor didn't.
    Amounts that are NULL or not positive take no room.  A transaction fits in
    one block of the chain, so its rows fit in one task.
    """
    known = clean_outputs.where("amount_sat > 0")
    own = _traced(payments_to(known, address).select(F.col("txid").alias("prev_txid"), F.col("n").alias("prev_idx")))
    txs = _traced(spendable(clean_inputs).join(own, OUTPOINT, "left_semi").select("txid").distinct())
    spent = _traced(spendable(clean_inputs).join(txs, "txid", "left_semi").select("txid", *OUTPOINT))
    coins = outpoint_side(known, "address", "amount_sat").join(spent, OUTPOINT)
    line = Window.partitionBy("txid").orderBy(*OUTPOINT).rowsBetween(Window.unboundedPreceding, 0)
    own_sat = F.when(F.col("address") == F.lit(address).cast("string"), F.col("amount_sat")).otherwise(0)
    stop, own_stop = F.sum("amount_sat").over(line), F.sum(own_sat).over(line)
    coins = coins.select(
        "txid",
        (stop - F.col("amount_sat")).alias("place"),
        F.struct(stop.alias("stop"), own_stop.alias("own_stop"), (own_sat > 0).alias("own")).alias("coin"),
        F.lit(None).cast("string").alias("address"),
    )
    places = known.join(txs, "txid", "left_semi").select(
        "txid",
        F.sum("amount_sat").over(
            Window.partitionBy("txid").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
        ).alias("place"),
        F.lit(None).cast(coins.schema["coin"].dataType).alias("coin"),
        "address",
    )
    both = Window.partitionBy("txid").orderBy("place", F.col("coin").isNull())
    so_far = both.rowsBetween(Window.unboundedPreceding, 0)
    at = coins.unionByName(places).withColumn("at", F.last("coin", ignorenulls=True).over(so_far))
    # Of the coin that an output ends in, the part behind that end isn't counted yet.
    behind = F.when(F.col("at.own"), F.greatest(F.col("at.stop") - F.col("place"), F.lit(0))).otherwise(0)
    before = at.where("coin is null").select("txid", "address", "place", (F.col("at.own_stop") - behind).alias("before"))
    got = F.col("before") - F.lag("before", 1, 0).over(Window.partitionBy("txid").orderBy("place"))
    return before.withColumn("got", got).where("got > 0").groupBy("txid", "address").agg(F.sum("got").alias("value_sat"))
