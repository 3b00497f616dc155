"""VAT split, round-then-sum and invoice rounding on stated vectors."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerfeed.functions.money import invoice_tax_code, round_half_up, split_net, vat_label
from ledgerfeed.operators import income

D = Decimal

SPLITS = [
    ("120.00", "STANDARD", "100.00", "20.00"),
    ("60.00", "STANDARD", "50.00", "10.00"),
    ("1.00", "STANDARD", "0.83", "0.17"),
    ("11.11", "STANDARD", "9.26", "1.85"),
    ("0.01", "STANDARD", "0.01", "0.00"),
    ("0.06", "STANDARD", "0.05", "0.01"),
    ("100.00", "ZERO", "100.00", "0.00"),
    ("100.00", "EXEMPT", "100.00", "0.00"),
    ("100.00", "OUT OF SCOPE", "100.00", "0.00"),
    # half pennies decided by the double's binary value
    ("9.99", "STANDARD", "8.33", "1.66"),
    ("5.55", "STANDARD", "4.62", "0.93"),
    ("0.03", "STANDARD", "0.03", "0.00"),
    ("0.09", "STANDARD", "0.07", "0.02"),
    ("0.15", "STANDARD", "0.12", "0.03"),
    ("0.75", "STANDARD", "0.62", "0.13"),
]


def test_split_vectors(spark):
    df = spark.createDataFrame([(D(g), c) for g, c, _, _ in SPLITS], "gross decimal(28,6), code string")
    got = df.select(split_net(F.col("gross"), F.col("code")).alias("net"), "gross").collect()
    for (gross, code, net, vat), row in zip(SPLITS, got):
        assert row["net"] == D(net), (gross, code)
        assert D(gross) - row["net"] == D(vat), (gross, code)


def test_net_plus_vat_is_gross(spark):
    amounts = ["6.00", "0.10", "10.01", "5.55", "12.34", "0.12", "0.19", "0.24", "999.99", "1.67", "3.33", "7.77", "99.99"]
    df = spark.createDataFrame([(D(a),) for a in amounts], "gross decimal(28,6)")
    rows = df.select("gross", split_net(F.col("gross"), F.lit("STANDARD")).alias("net")).collect()
    for r in rows:
        vat = r["gross"] - r["net"]
        assert vat >= 0 and r["net"] + vat == r["gross"]


def _split_frame(spark, grosses, code="STANDARD"):
    rows = [(1, "income", "B", "B", "PAYMENT", "PRINT", "CASH", "INCOME", D(g)) for g in grosses]
    df = spark.createDataFrame(
        rows,
        "cashup_id bigint, source string, credit_branch string, debit_branch string, credit_type string, "
        "debit_type string, payment_type string, direction string, gross decimal(28,6)",
    )
    gross = F.col("gross")
    net = split_net(gross, F.lit(code))
    return df.withColumns({"vat_code": F.lit(code), "net": net, "vat": (gross - net).cast("decimal(18,2)")})


@pytest.mark.parametrize(
    "grosses, net, vat, net_once, vat_once",
    [
        (["9.99"] * 3, "24.99", "4.98", "24.98", "4.99"),
        (["1.43"] * 7, "8.33", "1.68", "8.34", "1.67"),
        (["0.99"] * 100, "83.00", "16.00", "82.50", "16.50"),
    ],
)
def test_round_then_sum(spark, grosses, net, vat, net_once, vat_once):
    split = _split_frame(spark, grosses)
    summary = income.summarize_income(split).collect()
    assert len(summary) == 1
    assert summary[0]["net"] == D(net) and summary[0]["vat"] == D(vat)
    drift = income.vat_rounding_drift(split).collect()[0]
    assert drift["net_once"] == D(net_once) and drift["vat_once"] == D(vat_once)


def test_invoice_rounding_and_codes(spark):
    df = spark.createDataFrame(
        [(D("10.004"), D("0.2")), (D("49.335"), D("0")), (D("5.005"), D("0.05")), (D("1.00"), D("0.175")), (None, None)],
        "price decimal(28,6), rate decimal(10,6)",
    )
    rows = df.select(
        round_half_up(F.coalesce("price", F.lit(0))).alias("line"),
        invoice_tax_code(F.coalesce("rate", F.lit(0).cast("decimal(10,6)"))).alias("code"),
    ).collect()
    assert [r["line"] for r in rows] == [D("10.00"), D("49.34"), D("5.01"), D("1.00"), D("0.00")]
    assert [r["code"] for r in rows] == ["STANDARD", "ZERO", "*UNMAPPED*", "*UNMAPPED*", "ZERO"]


def test_vat_labels_are_case_sensitive(spark):
    df = spark.createDataFrame([("S",), ("Z",), ("E",), ("s",), ("X",), (None,)], "l string")
    assert [r[0] for r in df.select(vat_label(F.col("l"))).collect()] == [
        "STANDARD", "ZERO", "EXEMPT", "OUT OF SCOPE", "OUT OF SCOPE", "OUT OF SCOPE",
    ]
