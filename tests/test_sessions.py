"""Cashup sessions against a brute-force as-of search, with ties and boundaries."""

from __future__ import annotations

import datetime as dt
import random

from ledgerfeed.operators.repair import repair_branches
from ledgerfeed.operators.sessions import assign_cashup_session
from tests.conftest import ts


def brute_force(lines, cashups):
    out = {}
    for line_id, register, posted in lines:
        best = None
        if register is not None:
            for cashup_id, reg, closed in cashups:
                if reg == register and closed >= posted:
                    if best is None or (closed, cashup_id) < (best[1], best[0]):
                        best = (cashup_id, closed)
        out[line_id] = best[0] if best else None
    return out


def run(spark, lines, cashups):
    ldf = spark.createDataFrame(lines, "line_id bigint, register_id bigint, posted_at timestamp_ntz")
    cdf = spark.createDataFrame(cashups, "cashup_id bigint, register_id bigint, closed_at timestamp_ntz")
    return {r["line_id"]: r["cashup_id"] for r in assign_cashup_session(ldf, cdf).collect()}


def test_boundaries_ties_and_gaps(spark):
    cashups = [
        (10, 1, ts("2026-02-11 18:00:00")),
        (11, 1, ts("2026-02-12 18:00:00")),
        (12, 1, ts("2026-02-12 18:00:00")),  # same time as 11: the lower id wins
        (13, 1, ts("2026-02-15 18:00:00")),  # days skipped before it
        (20, 2, ts("2026-02-11 09:00:00")),
    ]
    lines = [
        (1, 1, ts("2026-02-11 18:00:00")),  # exactly at the closing: this session
        (2, 1, ts("2026-02-11 18:00:01")),  # one second later: the next
        (3, 1, ts("2026-02-13 10:00:00")),  # skipped days: the next closing after
        (4, 1, ts("2026-02-16 10:00:00")),  # after the last closing: none
        (5, None, ts("2026-02-11 10:00:00")),  # off the till: none
        (6, 2, ts("2026-02-10 23:59:59")),  # before the register's first closing
        (7, 3, ts("2026-02-11 10:00:00")),  # register without cashups
        (8, 1, ts("2025-01-01 00:00:00")),  # long before any closing
    ]
    got = run(spark, lines, cashups)
    assert got == {1: 10, 2: 11, 3: 13, 4: None, 5: None, 6: 20, 7: None, 8: 10}
    assert got == brute_force(lines, cashups)


def test_random_against_brute_force(spark):
    rng = random.Random(7)
    base = ts("2026-01-01 00:00:00")
    cashups, lines = [], []
    cid = 1
    for register in (1, 2, 3):
        for day in range(30):
            if rng.random() < 0.3:
                continue  # skipped day
            for _ in range(rng.choice([1, 1, 2])):
                minute = rng.choice([18 * 60, 18 * 60 + rng.randint(0, 30)])
                cashups.append((cid, register, base + dt.timedelta(days=day, minutes=minute)))
                cid += 1
    for lid in range(1, 800):
        register = rng.choice([1, 2, 3, None])
        offset = dt.timedelta(minutes=rng.randint(-2000, 32 * 1440))
        posted = base + offset
        if rng.random() < 0.05 and cashups:
            posted = rng.choice(cashups)[2]  # stamped exactly at a closing
        lines.append((lid, register, posted))
    assert run(spark, lines, cashups) == brute_force(lines, cashups)


def test_odd_extract_matches_brute_force(spark, data_dir):
    location = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(f"{location}/account_lines.parquet").select("line_id", "register_id", "posted_at").distinct()
    cashups = spark.read.parquet(f"{location}/cashups.parquet").select("cashup_id", "register_id", "closed_at")
    got = {r["line_id"]: r["cashup_id"] for r in assign_cashup_session(lines, cashups).collect()}
    want = brute_force([tuple(r) for r in lines.collect()], [tuple(r) for r in cashups.collect()])
    assert got == want


def test_no_window_over_lines(spark):
    ldf = spark.createDataFrame([(1, 1, ts("2026-02-11 10:00:00"))], "line_id bigint, register_id bigint, posted_at timestamp_ntz")
    cdf = spark.createDataFrame([(1, 1, ts("2026-02-11 18:00:00"))], "cashup_id bigint, register_id bigint, closed_at timestamp_ntz")
    plan = assign_cashup_session(ldf, cdf)._jdf.queryExecution().optimizedPlan().toString()
    # the only window runs over the register-day table, never over line rows
    assert plan.count("Window [") <= 1


def test_lines_take_carried_columns_of_their_cashup(spark):
    at = dt.datetime(2026, 2, 9, 12)
    lines = spark.createDataFrame([(1, 1, at), (2, None, at), (3, 2, at)], "line_id bigint, register_id bigint, posted_at timestamp_ntz")
    cashups = spark.createDataFrame(
        [(7, 1, at + dt.timedelta(hours=6), "early"), (8, 1, at + dt.timedelta(days=1), "late")],
        "cashup_id bigint, register_id bigint, closed_at timestamp_ntz, note string",
    )
    assigned = assign_cashup_session(lines, cashups, carry=["note"]).select("line_id", "cashup_id", "note")
    assert sorted(map(tuple, assigned.collect())) == [(1, 7, "early"), (2, None, None), (3, None, None)]


def test_branch_repair_shuffles_lines_once_to_drop_copies(spark):
    line = "line_id bigint, debit_type string, payment_type string, branch string, manager_id bigint"
    lines = spark.createDataFrame([(1, None, "CASH", "CEN", 5), (1, None, "CASH", "CEN", 5), (2, "FINE", None, None, 5)], line)
    staff = spark.createDataFrame([(5, "CEN")], "staff_id bigint, branch string")
    offsets = spark.createDataFrame([(1, 1, 2)], "offset_id bigint, credit_id bigint, debit_id bigint")
    repaired = repair_branches(lines, staff, offsets)
    assert sorted(map(tuple, repaired.select("line_id", "branch").collect())) == [(1, "CEN"), (2, "CEN")]
    assert repaired._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [line_id") == 1
