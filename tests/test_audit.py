"""Audit and follow-up jobs on small ledgers made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal as D


from ledgerfeed.jobs import audit
from ledgerfeed.operators.names import NEAR, nearest_names
from ledgerfeed.plans.income_journal import correction_journal, income_journal, late_lines_of_sent_cashups
from ledgerfeed.sources.ledger import read_ledger
from ledgerfeed.sources.schemas import ACCOUNT_LINES, CASHUPS
from ledgerfeed.sources.settings import load_defaults
from ledgerfeed.streaming.takings import uncashed_takings
from tests.conftest import money, ts
from tests.test_income_journal import Till


def test_traced_postings_add_up_to_the_journal(builder):
    till = Till(builder)
    for price in (9.99, 5.55, 0.99):
        till.sale("PRINT", price)
    debit, _ = till.sale("FINE", 4)
    till.refund(debit, 4)
    till.line(-1, credit="CASHUP_SURPLUS")
    till.line(2, debit="CASHUP_DEFICIT", register=2)
    till.cashup(42)
    till.cashup(43, register=2)
    location = builder.write()
    traced = audit.trace_journal_job(builder.spark, location).collect()
    journal = {r["document_number"]: r for r in income_journal(read_ledger(builder.spark, location)).collect()}
    totals = defaultdict(D)
    for r in traced:
        totals[r["document_number"]] += r["gross"]
    assert totals == {number: r["line_amount"] + r["vat_amount"] for number, r in journal.items()}
    assert sorted((r["source"], r["direction"], r["gross"]) for r in traced) == [
        ("line", "DEFICIT", D(-2)), ("line", "INCOME", D(1)), ("offset", "INCOME", D("0.99")), ("offset", "INCOME", D(4)),
        ("offset", "INCOME", D("5.55")), ("offset", "INCOME", D("9.99")), ("offset", "PAYOUT", D(-4)),
    ]


def test_late_money_alone_is_journalled(builder, spark):
    till = Till(builder)
    till.sale("PRINT", 12)
    late_debit, late_credit = till.sale("PRINT", 6)
    till.sale("FINE", 3, register=2)
    till.cashup(42)
    till.cashup(43, register=2)
    # the second sale reached the extract two days after its cashup was sent
    lines = builder.tables["account_lines"]
    lines[:] = [(*r[:3], ts("2026-02-14 09:00:00"), *r[4:]) if r[0] in (late_debit, late_credit) else r for r in lines]
    builder.add("export_ledger", (1, "cashup", "42", ts("2026-02-12 02:00:00"), "cron", "a.csv"),
                (2, "cashup", "42", ts("2026-02-13 02:00:00"), "cron", "b.csv"))
    location = builder.write()
    found = audit.correct_sent_cashups_job(spark, location).collect()
    assert [tuple(r) for r in found] == [(42, ts("2026-02-12 02:00:00"), 1, D(6))]
    ledger = read_ledger(spark, location)
    rows = correction_journal(ledger, load_defaults(ledger.plugin_settings), late_lines_of_sent_cashups(ledger)).collect()
    assert [(r["document_number"], r["line_amount"], r["vat_amount"], r["subjective"]) for r in rows] == [
        ("AGG000001", D("5.00"), D("1.00"), "841800")]


def test_income_on_default_codes(builder, spark):
    till = Till(builder)
    till.sale("PRINT", 2, branch="OWN")
    till.sale("FINE", 3, branch="BARE")
    till.sale("CODED", 4, branch="BARE")
    builder.add("attribute_values",
                (11, 1, "branches", "Income Cost Centre", "OWN", ""), (12, 2, "branches", "Income Objective", "OWN", "O1"),
                (13, 6, "account_debit_types", "Cost Centre", "CODED", "C1"), (14, 7, "account_debit_types", "Objective", "CODED", "0"))
    found = {tuple(r) for r in audit.income_on_default_codes_job(spark, builder.write()).collect()}
    # a stored '' of a branch is its own value, a '0' of a charge type is none
    assert found == {("BARE", "FINE", True, True, D(3)), ("BARE", "CODED", False, True, D(4))}


def test_shadowed_invoices(builder, spark):
    day = dt.date(2025, 3, 10)
    builder.add("export_ledger", (1, "invoice", "si7 ", ts("2025-03-02 02:00:00"), "cron", "x.csv"))
    builder.add("invoices", *[(i, n, 5, d, None, None) for i, n, d in
                              [(1, "SI7", day), (2, "SI7", dt.date(2025, 3, 2)), (3, "si7", None), (4, "SI8", day)]])
    found = audit.shadowed_invoices_job(spark, builder.write()).collect()
    assert [tuple(r) for r in found] == [(1, "SI7", 5, day, ts("2025-03-02 02:00:00"), "x.csv")]


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_nearest_names_equal_brute_force(spark):
    listed = ["BEACON MEDIA", "BEACON MEDLA", "BEACON", "", "AB", "ÉDITIONS DU LAC", "NORTHERN BOOK SUPPLY LIMITED", "BEACON MEDIA",
              "HARBOUR PRESS", "HARBOR PRESS", "QUILL & CO", "Z" * 60]
    wanted = ["BEACON MEDYA", "BEACONS", "A", "", "EDITIONS DU LAC", "NOTHING LIKE ANY OTHER NAME", "HARBOUR PRES", "QUILL AND CO",
              "BOOK SUPPLY NORTHERN LIMITED", "Z" * 57]
    names = spark.createDataFrame([(n, i) for i, n in enumerate(listed)], "name string, order bigint")
    found = nearest_names(spark.createDataFrame([(w,) for w in wanted], "wanted string"), names).collect()
    expected = {w: min((_distance(w, n), i) for i, n in enumerate(listed)) for w in wanted}
    assert {r["wanted"]: (r["distance"], r["order"]) for r in found} == expected
    assert {d > NEAR for d, _ in expected.values()} == {True, False}


def test_takings_do_not_depend_on_batches_or_restarts(spark, tmp_path):
    at = lambda day, hour: dt.datetime(2026, 2, day, hour)
    rows = [
        (1, 1, at(1, 10), at(1, 10), money(-5), "PAYMENT", None, "CASH", None, "B", 7),  # closed on the first
        (2, 1, at(2, 10), at(2, 10), money(-3), "PAYMENT", None, "CASH", None, "B", 7),
        (3, 1, at(2, 11), at(2, 11), money(1), None, "PAYOUT", "CASH", None, "B", 7),
        (4, 2, at(1, 10), at(1, 10), money(-2), "PAYMENT", None, "CARD", None, "B", 7),  # a till never closed
        (5, None, at(2, 9), at(2, 9), money(-9), "PAYMENT", None, "CARD", None, "B", 7),
        (6, 1, at(1, 12), at(3, 12), money(-4), "PAYMENT", None, "CASH", None, "B", 7),  # late, and closed long ago
        (7, 1, at(2, 8), at(4, 12), money(-6), "PAYMENT", None, "CASH", None, "B", 7),  # late, still in the till
    ]
    location, source = str(tmp_path / "extract"), str(tmp_path / "arrivals")
    closings = lambda *days: spark.createDataFrame([(d, 1, at(d, 18), None, "B") for d in days], CASHUPS)
    closings(1).write.parquet(os.path.join(location, "cashups.parquet"))

    def arrive(*ids):
        chosen = spark.createDataFrame([r for r in rows if r[0] in ids], ACCOUNT_LINES)
        chosen.coalesce(1).write.mode("append").parquet(source)
        return {tuple(r)[:4] for r in uncashed_takings(spark, location, str(tmp_path / "work"), source).collect()}

    assert arrive(1, 2, 4) == {(1, "CASH", 1, D(3)), (2, "CARD", 1, D(2))}
    # copies come again with new lines
    assert arrive(2, 3, 4, 5, 6, 7) == {(1, "CASH", 3, D(8)), (2, "CARD", 1, D(2))}
    # the next cashup empties the first till, and a copy of an old line does not fill it again
    closings(1, 2).write.mode("overwrite").parquet(os.path.join(location, "cashups.parquet"))
    assert arrive(2) == {(2, "CARD", 1, D(2))}
