"""A small hand-worked ledger read from raw comma-separated text, with known results.

Every id and address here is made up for the test.  {W} is the address whose
senders are ranked and {R} the address traced forward.  Lines that are short,
carry extra fields, bad numbers or a header are included on purpose.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.ledger import Ledger
from ledgerflow.operators.trace import onward_credits, payment_sender_lists, payments_to, sender_credits
from ledgerflow.plans.activity import monthly_counts
from ledgerflow.sources import read_export_text, write_key_counts, write_result

BTC = 100_000_000

TRANSACTIONS = """tx_hash,blockhash,time,tx_in_count,tx_out_count
p1,b0,1231006505,0,3
p2,b1,1233446399,0,2
d1,b2,1233446400,3,2
d2,b3,1262304000,2,2
z0,b4,0,0,0
z1,b5,1262304001
z2,b6,12.5,1,1
z3,b7
z4,b8,1231006505000,1,1
"""

OUTPUTS = """hash,value,n,publicKey
p1,10,0,{A}
p1,4,1,{A}
p1,7,2,{C}
p2,6,0,{B}
p2,3,1,{B}
d1,15,0,{W}
d1,5,1,{A}
d2,2,0,{W}
d2,1,1,{W}
r1,2,0,{R}
r1,0.5,1,{R}
r2,1,0,{R}
r3,0.25,0,{R}
s1,2.4,0,{X}
s1,0.1,1,{Y}
s2,0.6,0,{X}
s2,0.4,1,{X}
q1,oops,0,{Q}
m1,9,0,{R,B}
m2,9,0,"{R,B}"
m3,1,0
"""

INPUTS = """txid,tx_hash,vout
d1,p1,0
d1,p1,1
d1,p2,0
d2,p2,1
d2,gone,0
s1,r1,0
s1,r1,1
s2,r2,0
s2,r2
"""


@pytest.fixture()
def ledger(spark, scratch):
    paths = {}
    for name, text in (("btc_tx", TRANSACTIONS), ("btc_vout", OUTPUTS), ("btc_vin", INPUTS)):
        paths[name] = os.path.join(scratch, f"{name}.csv")
        with open(paths[name], "w") as fh:
            fh.write(text)
    return Ledger.from_frames(
        spark,
        raw_transactions=read_export_text(spark, paths["btc_tx"], "btc_tx"),
        raw_outputs=read_export_text(spark, paths["btc_vout"], "btc_vout"),
        raw_inputs=read_export_text(spark, paths["btc_vin"], "btc_vin"),
    )


def _pairs(df, key="address", value="total_sat"):
    return {r[key]: r[value] for r in df.collect()}


def test_loads_keep_the_right_rows(ledger):
    assert ledger.transactions.count() == 6
    assert ledger.outputs.count() == 19
    assert ledger.inputs.count() == 9
    nulls = ledger.outputs.where(F.col("amount_sat").isNull()).count()
    assert nulls == 2  # the header row and 'oops'


def test_monthly_counts_utc_and_tokyo(ledger):
    utc = _pairs(monthly_counts(ledger.transactions), "month", "tx_count")
    assert utc == {"1970-01": 1, "2009-01": 2, "2009-02": 1, "2010-01": 2}
    tokyo = _pairs(monthly_counts(ledger.transactions, tz="Asia/Tokyo"), "month", "tx_count")
    assert tokyo == {"1970-01": 1, "2009-01": 1, "2009-02": 2, "2010-01": 2}
    named = _pairs(monthly_counts(ledger.transactions, style="named"), "month", "tx_count")
    assert named == {"1970 Jan": 1, "2009 Jan": 2, "2009 Feb": 1, "2010 Jan": 2}


def test_senders_by_input_and_by_payment(ledger):
    by_input = _pairs(sender_credits(ledger.outputs, ledger.inputs, "{W}", "input"))
    assert by_input == {"{A}": 14 * BTC, "{B}": 12 * BTC}
    by_payment = _pairs(sender_credits(ledger.outputs, ledger.inputs, "{W}", "payment"))
    assert by_payment == {"{A}": 30 * BTC, "{B}": 18 * BTC}


def test_payment_sender_lists(ledger):
    loose = {r["txid"]: (r["senders"], r["amount_sat"])
             for r in payment_sender_lists(ledger.outputs, ledger.inputs, "{W}").collect()}
    assert loose == {
        "d1": (["{A}", "{A}", "{A}", "{A}", "{B}", "{B}", "{C}", "{C}"], 15 * BTC),
        "d2": (["{B}", "{B}", "{B}", "{B}"], 1 * BTC),
    }
    exact = {r["txid"]: (r["senders"], r["amount_sat"])
             for r in payment_sender_lists(ledger.outputs, ledger.inputs, "{W}", match="outpoint").collect()}
    assert exact == {"d1": (["{A}", "{A}", "{B}"], 15 * BTC), "d2": (["{B}", "{B}"], 1 * BTC)}


def test_forward_trace(ledger):
    pays = payments_to(ledger.outputs, "{R}")
    assert pays.count() == 4
    assert pays.agg(F.sum("amount_sat")).first()[0] == 375_000_000
    onward = _pairs(onward_credits(ledger.outputs, ledger.inputs, "{R}"))
    assert onward == {"{X}": 450_000_000, "{Y}": 250_000_000}


def test_unknown_address_gives_nothing(ledger):
    assert payments_to(ledger.outputs, "{nobody}").count() == 0
    assert sender_credits(ledger.outputs, ledger.inputs, "{nobody}", "input").count() == 0
    assert onward_credits(ledger.outputs, ledger.inputs, "{nobody}").count() == 0


def test_key_count_text_round_trip(spark, ledger, scratch):
    target = os.path.join(scratch, "counts")
    write_key_counts(monthly_counts(ledger.transactions), "month", "tx_count", target, quote_keys=True)
    lines = [r["value"] for r in spark.read.text(target).collect()]
    assert sorted(lines) == ['"1970-01"\t1', '"2009-01"\t2', '"2009-02"\t1', '"2010-01"\t2']
    with pytest.raises(Exception):
        write_key_counts(monthly_counts(ledger.transactions), "month", "tx_count", target)


def test_result_round_trip_keeps_arrays(spark, ledger, scratch):
    lists = payment_sender_lists(ledger.outputs, ledger.inputs, "{W}")
    for fmt in ("parquet", "json"):
        target = os.path.join(scratch, fmt)
        write_result(lists, target, fmt)
        back = spark.read.format(fmt).schema(lists.schema).load(target)
        assert sorted(back.collect()) == sorted(lists.collect())


def test_outpoint_matches_are_a_subset_of_transaction_matches(ledger):
    from ledgerflow.operators.trace import payment_inputs, previous_tx_outputs

    pays = payments_to(ledger.outputs, "{W}")
    loose = previous_tx_outputs(payment_inputs(pays, ledger.inputs).drop("address", "amount_sat", "n"), ledger.outputs)
    exact = loose.where(F.col("source_n") == F.col("prev_n"))
    assert exact.count() == 5 and loose.count() == 12
    assert exact.exceptAll(loose).count() == 0


def test_line_filters_partition_the_raw_rows(ledger):
    from ledgerflow.sources import valid_input_rows, valid_output_rows, valid_transaction_rows

    assert valid_transaction_rows(ledger.raw_transactions).count() == 6
    assert valid_output_rows(ledger.raw_outputs).count() == 19
    assert valid_input_rows(ledger.raw_inputs).count() == 9


def test_typed_readers_and_sorted_results(spark, scratch):
    from ledgerflow.operators.rank import sort_by_amount
    from ledgerflow.sources import read_inputs, read_outputs, read_transactions

    paths = {}
    for name, text in (("tx", TRANSACTIONS), ("vout", OUTPUTS), ("vin", INPUTS)):
        paths[name] = os.path.join(scratch, f"{name}.csv")
        with open(paths[name], "w") as fh:
            fh.write(text)
    assert read_transactions(spark, paths["tx"]).count() == 6
    outputs = read_outputs(spark, paths["vout"])
    inputs = read_inputs(spark, paths["vin"])
    ranked = [r["address"] for r in sort_by_amount(onward_credits(outputs, inputs, "{R}")).collect()]
    assert ranked == ["{X}", "{Y}"]


def test_jobs_run_on_a_text_ledger(spark, scratch):
    for name, text in (("transactions.csv", TRANSACTIONS), ("vout.csv", OUTPUTS), ("vin.csv", INPUTS)):
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(text)
    from ledgerflow.plans import trace

    ledger = Ledger.from_text(spark, scratch)
    top = [(r["address"], r["total_sat"]) for r in trace.top_senders_by_input(spark, ledger, address="{W}").collect()]
    assert top == [("{A}", 14 * BTC), ("{B}", 12 * BTC)]
    assert trace.receipt_count(spark, ledger, address="{R}").first()["receipts"] == 4


def test_command_line_on_text_exports(spark, scratch):
    from ledgerflow.__main__ import main

    for name, text in (("transactions.csv", TRANSACTIONS), ("vout.csv", OUTPUTS), ("vin.csv", INPUTS)):
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(text)
    out = os.path.join(scratch, "result")
    main(["monthly_tx_counts", scratch, "--text", "--out", out])
    got = {r["month"]: r["tx_count"] for r in spark.read.parquet(out).collect()}
    assert got == {"1970-01": 1, "2009-01": 2, "2009-02": 1, "2010-01": 2}


def test_clean_tables_written_once_are_reused(spark, scratch):
    from ledgerflow.plans import addresses, ingest
    from tests.conftest import table_dir

    root = table_dir("sf0.001")
    reused = ingest.write_clean_tables(spark, root, os.path.join(scratch, "clean"))
    direct = addresses.address_balances(spark, root)
    again = addresses.address_balances(spark, reused)
    assert sorted(again.collect()) == sorted(direct.collect())


def test_written_tables_serve_the_traces_with_pushdown(spark, scratch):
    from ledgerflow.plans import ingest, trace
    from tests.conftest import table_dir

    root = table_dir("sf0.01")
    reused = ingest.write_clean_tables(spark, root, os.path.join(scratch, "tables"))
    for job in (trace.top_senders_by_input, trace.onward_destinations, trace.receipt_count):
        assert sorted(job(spark, reused).collect()) == sorted(job(spark, root).collect())
    plan = trace.receipt_count(spark, reused)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(address), EqualTo(address," in plan
