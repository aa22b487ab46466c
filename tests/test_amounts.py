"""Exact conversion of BTC text to satoshis, against values worked out by hand."""

from __future__ import annotations

import pytest

from ledgerflow.functions import btc_to_satoshi

AMOUNTS = {
    "0.0000000049999999999": 0,
    "0.00000000500000000000000": 1,
    "4.99999999999999999999999999999e-9": 0,
    "0.5E-8": 1,
    "-0.000000015000000000000": -2,
    "2.876e-02": 2_876_000,
    "00000000000000000000001.5": 150_000_000,
    "92233720368.547758074999999": 9_223_372_036_854_775_807,
    "92233720368.54775808": None,
    "1e99999999999": None,
    "0e99999999999": 0,
    " 21. ": 2_100_000_000,
    "oops": None,
    "": None,
    "1.2.3": None,
}


@pytest.fixture(scope="module")
def converted(spark):
    rows = spark.createDataFrame([(text,) for text in AMOUNTS], "text string")
    return {r["text"]: r["sat"] for r in rows.select("text", btc_to_satoshi("text").alias("sat")).collect()}


@pytest.mark.parametrize("text", AMOUNTS)
def test_amount_is_rounded_once(converted, text):
    assert converted[text] == AMOUNTS[text]
