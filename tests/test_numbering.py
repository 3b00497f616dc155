"""Two-level numbering against a brute-force running sum, with a hot group."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerfeed.operators.income import number_journal_rows
from ledgerfeed.operators.invoices import feed_blocks
from ledgerfeed.operators.numbering import ordered_index, running_total_before
from ledgerfeed.operators.submissions import submission_history


def _brute_force(rows):
    """Sum of sizes before each row of its group, in (k1, k2) order (NULL k1 first)."""
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for members in groups.values():
        members.sort(key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[2]))
        before = 0
        for r in members:
            out[r[3]] = before
            before += r[4]
    return out


def test_running_total_before_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    row_id = 0
    # group 1 holds most rows, spread over many id ranges
    for k1 in rnd.sample(range(0, 5000), 900):
        for k2 in range(rnd.randint(1, 2)):
            rows.append((1, k1, k2, row_id, rnd.choice([0, 1, 1, 3, 40])))
            row_id += 1
    # odd rows: NULL sort keys, zero sizes, negative ids and a single-row group
    rows += [(1, None, 0, row_id, 2), (1, None, 1, row_id + 1, 0), (2, -5, 0, row_id + 2, 1), (3, 7, 0, row_id + 3, 5)]
    rows += [(2, k, 0, row_id + 4 + k, 1) for k in range(0, 60, 3)]
    df = spark.createDataFrame(rows, "g long, k1 long, k2 long, row_id long, size long")
    bucket = F.coalesce(F.shiftright(F.col("k1"), 4), F.lit(-(2**62)).cast("bigint"))
    got = running_total_before(df, "before", "size", by=["g"], buckets=[bucket], row_order=["k1", "k2"])
    assert got.count() == len(rows)
    assert {r["row_id"]: r["before"] for r in got.collect()} == _brute_force(rows)


def test_feed_blocks_number_a_large_invoice_in_feed_order(spark):
    # one invoice with many orders across id ranges, a linked and a general adjustment
    orders = [(10, oid, 2) for oid in range(1, 20000, 7)] + [(11, 5, 1)]
    adjustments = [(10, 900001, "general", None), (10, 900002, "linked", 8), (10, 900003, "orphan", None)]
    o = spark.createDataFrame(orders, "invoice_id long, order_id long, units long")
    a = spark.createDataFrame(adjustments, "invoice_id long, adjustment_id long, placement string, linked_order_id long")
    blocks = {(r["order_id"], r["adjustment_id"]): r["first_lin"] for r in feed_blocks(o, a).collect()}
    # brute force: general adjustment, then each order's units with its linked adjustment, then the orphan
    expected, lin = {}, 1
    expected[(None, 900001)] = lin
    lin += 1
    for _, oid, units in sorted(r for r in orders if r[0] == 10):
        expected[(oid, None)] = lin
        lin += units
        if oid == 8:
            expected[(None, 900002)] = lin
            lin += 1
    expected[(None, 900003)] = lin
    expected[(5, None)] = 1
    assert blocks == expected


def test_submission_history_numbers_one_large_run(spark):
    run = dt.datetime(2026, 3, 2, 2, 0)
    rows = [(i, "cashup", str(i), run, "cron", "a.csv") for i in range(1, 9000, 2)]
    rows += [(i, "cashup", str(i), run - dt.timedelta(days=i % 5, seconds=i), "cron", "b.csv") for i in range(9001, 9100)]
    rows += [(i, "invoice", f"INV{i}", run + dt.timedelta(hours=i % 3), "user", "c.csv") for i in range(20000, 20050)]
    ledger = spark.createDataFrame(
        rows, "entry_id long, kind string, record_key string, submitted_at timestamp_ntz, submitted_by string, "
              "filename string"
    )
    got = {r["entry_id"]: r["position"] for r in submission_history(ledger).collect()}
    expected = {}
    for kind in ("cashup", "invoice"):
        mine = sorted((r for r in rows if r[1] == kind), key=lambda r: (r[3], r[0]), reverse=True)
        expected.update({r[0]: pos for pos, r in enumerate(mine, start=1)})
    assert got == expected


def test_journal_numbering_spans_days_in_closing_order(spark):
    base = dt.datetime(2025, 6, 1, 18, 0)
    # cashups over several days, two closing at the same instant, one day with many
    cashups = [(c, 1 + c % 4, base + dt.timedelta(days=c // 50, minutes=(c * 7) % 40)) for c in range(1, 400)]
    cashups.append((400, 9, cashups[10][2]))
    keys = ["credit_branch", "debit_branch", "credit_type", "debit_type", "payment_type", "direction"]
    summary = []
    for cid, _, _ in cashups:
        for j in range(cid % 3 + 1):
            summary.append((cid, f"B{j}", None if j == 1 else "X", "PAYMENT", f"T{j}", "CASH", "INCOME"))
    s = spark.createDataFrame(summary, "cashup_id long, " + ", ".join(f"{k} string" for k in keys))
    c = spark.createDataFrame(cashups, "cashup_id long, register_id long, closed_at timestamp_ntz")
    got = {(r["cashup_id"], r["credit_branch"]): r["seq"] for r in number_journal_rows(s, c).collect()}
    closing = {cid: at for cid, _, at in cashups}
    ordered = sorted(summary, key=lambda r: (closing[r[0]], r[0], r[1], (r[2] is not None, r[2] or "")))
    assert got == {(r[0], r[1]): i for i, r in enumerate(ordered, start=1)}


def test_ordered_index_is_gap_free_in_order(spark):
    rnd = random.Random(3)
    # many rows over several sorted partitions, with NULL keys and ties
    keys = [rnd.choice([None, *[f"K{n:05d}" for n in range(3000)]]) for _ in range(6000)]
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "row_id long, k string").repartition(5)
    got = ordered_index(df, "n", ["k"], start=41).collect()
    assert sorted(r["n"] for r in got) == list(range(41, 41 + len(keys)))
    in_order = [r["k"] for r in sorted(got, key=lambda r: r["n"])]
    assert in_order == sorted(keys, key=lambda k: (k is not None, k or ""))
    assert ordered_index(df.limit(0), "n", ["k"]).count() == 0
