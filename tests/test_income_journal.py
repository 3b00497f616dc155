"""Income journal scenarios on small ledgers built here (made-up till activity)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerfeed.plans import export
from ledgerfeed.plans.income_journal import income_journal
from ledgerfeed.sources.ledger import read_ledger
from tests.conftest import feed_text, money, ts

CLOSE = "2026-02-11 18:00:00"


class Till:
    """Builds till activity: sales, refunds, surpluses and deficits (invented for the tests)."""

    def __init__(self, builder):
        self.b = builder
        self.next_id = 100
        self.next_offset = 1
        self.b.add("attribute_values",
                   (1, 3, "account_debit_types", "VAT Code", "PRINT", "S"),
                   (2, 3, "account_debit_types", "VAT Code", "FINE", "O"))
        self.b.add("charge_types",
                   ("PRINT", "Print", None, True, False, False, False, False),
                   ("FINE", "Fine", None, True, False, False, False, True))

    def _id(self):
        self.next_id += 1
        return self.next_id

    def line(self, amount, credit=None, debit=None, payment="CASH", register=1, at="2026-02-11 10:00:00",
             branch="B1", description=None, manager=7):
        lid = self._id()
        self.b.add("account_lines", (lid, register, ts(at), ts(at), money(amount), credit, debit, payment,
                                     description, branch, manager))
        return lid

    def offset(self, credit_id, debit_id, amount):
        self.b.add("account_offsets", (self.next_offset, credit_id, debit_id, money(amount), ts("2026-02-11 10:00:00")))
        self.next_offset += 1

    def sale(self, code, amount, **kw):
        debit = self.line(amount, debit=code, payment=None, register=None, **{k: v for k, v in kw.items() if k in ("branch", "at")})
        credit = self.line(-amount, credit="PAYMENT", **kw)
        self.offset(credit, debit, -amount)
        return debit, credit

    def refund(self, debit, amount, **kw):
        credit = self.line(-amount, credit="REFUND", payment=None, register=None, branch=kw.get("branch", "B1"))
        if debit is not None:
            self.offset(credit, debit, -amount)
        payout = self.line(amount, debit="PAYOUT", **kw)
        self.offset(credit, payout, -amount)
        return credit, payout

    def cashup(self, cashup_id, register=1, at=CLOSE):
        self.b.add("cashups", (cashup_id, register, ts(at), None, "B1"))


def journal_rows(builder, **kw):
    ledger = read_ledger(builder.spark, builder.write())
    rows = income_journal(ledger, **kw).orderBy("seq").collect()
    return [(r["line_description"], r["line_amount"], r["vat_amount"]) for r in rows], rows


def test_sale_and_file_bytes(builder, spark, tmp_path):
    till = Till(builder)
    till.sale("PRINT", 12)
    till.cashup(42)
    got, rows = journal_rows(builder)
    assert got == [("CASH PRINT", D("10.00"), D("2.00"))]
    ledger = read_ledger(spark, builder.location)
    path = export.write_feed(income_journal(ledger), export.INCOME, str(tmp_path), dt.datetime(2026, 2, 12, 2, 0))
    assert path.endswith("LIB_INC_20260212020000.csv")
    text = feed_text(spark, path)
    assert text == (
        '"AGG000001"|"Feb11/26:1(42)-B1"|"2026/02/11"|"1"|"10.00"|"RN03"|"CUL074"|"841800"|"8089"'
        '|"RZ00"|"CUL074"|"810400"|"8201"|"CASH PRINT"|"STANDARD"|"2.00"\r\n'
    )


def test_full_and_partial_refunds(builder):
    till = Till(builder)
    debit, _ = till.sale("PRINT", 12)
    till.refund(debit, 12)
    fine, _ = till.sale("FINE", 20)
    till.refund(fine, 5)
    till.cashup(42)
    got, _ = journal_rows(builder)
    assert sorted(got) == sorted([
        ("CASH PRINT", D("10.00"), D("2.00")),
        ("REFUND CASH PRINT", D("-10.00"), D("-2.00")),
        ("CASH FINE", D("20.00"), D("0.00")),
        ("REFUND CASH FINE", D("-5.00"), D("0.00")),
    ])


def test_refund_without_origin_and_split_payment(builder):
    till = Till(builder)
    till.refund(None, 12)
    a = till.line(12, debit="PRINT", payment=None, register=None)
    b = till.line(3, debit="FINE", payment=None, register=None)
    credit = till.line(-15, credit="PAYMENT")
    till.offset(credit, a, -12)
    till.offset(credit, b, -3)
    till.cashup(42)
    got, _ = journal_rows(builder)
    assert sorted(got) == sorted([
        ("REFUND CASH UNKNOWN", D("-12.00"), D("0.00")),
        ("CASH FINE", D("3.00"), D("0.00")),
        ("CASH PRINT", D("10.00"), D("2.00")),
    ])


def test_half_pennies_in_separate_sessions(builder):
    till = Till(builder)
    amounts = ["0.03", "0.09", "0.15", "0.75", "5.55", "9.99"]
    for day, amount in enumerate(amounts, start=1):
        at = f"2026-02-{day:02d}"
        till.sale("PRINT", D(amount), at=f"{at} 10:00:00")
        till.cashup(day, at=f"{at} 18:00:00")
    got, _ = journal_rows(builder)
    assert [g[1] for g in got] == [D(x) for x in ("0.03", "0.07", "0.12", "0.62", "4.62", "8.33")]


def test_surplus_deficit_online_and_unapplied(builder):
    till = Till(builder)
    till.line(-1.5, credit="CASHUP_SURPLUS", payment=None)
    till.line(2, debit="CASHUP_DEFICIT", payment=None)
    debit = till.line(4, debit="PRINT", payment=None, register=None)
    online = till.line(-4, credit="PAYMENT", description="paid via PAY360 portal")
    till.offset(online, debit, -4)
    till.line(-10, credit="PAYMENT")  # unapplied credit: posts nothing
    till.cashup(42)
    got, _ = journal_rows(builder)
    assert sorted(got) == sorted([
        ("CASHUP SURPLUS CASH", D("1.50"), D("0.00")),
        ("CASHUP DEFICIT CASH", D("-2.00"), D("0.00")),
    ])


def test_branch_repair_boundary_and_already_sent(builder):
    till = Till(builder)
    builder.add("staff_members", (7, "B7", "KIOSK"))
    debit = till.line(6, debit="FINE", payment=None, register=None, branch=None, at="2026-02-10 09:00:00")
    credit = till.line(-6, credit="PAYMENT", payment="SIP00", branch=None, at="2026-02-10 10:00:00")
    till.offset(credit, debit, -6)
    till.cashup(41, at="2026-02-10 18:00:00")
    till.sale("FINE", 1, at="2026-02-11 18:00:00")   # exactly at cashup 42's time
    till.sale("FINE", 2, at="2026-02-11 18:00:01")   # one second later: cashup 43
    till.cashup(42)
    till.cashup(43, at="2026-02-12 18:00:00")
    till.sale("FINE", 9, at="2026-02-12 10:00:00")   # in cashup 43 too
    builder.add("export_ledger", (1, "cashup", "43", ts("2026-02-13 02:00:00"), "cron", "LIB_INC_x.csv"))
    _, rows = journal_rows(builder)
    by_doc = {(r["document_description"], r["line_description"]): r["line_amount"] for r in rows}
    # the kiosk payment (session 41) takes its manager's branch; so does the charge it pays
    assert by_doc[("Feb10/26:1(41)-B7", "SIP00 FINE")] == D("6.00")
    assert by_doc[("Feb11/26:1(42)-B1", "CASH FINE")] == D("1.00")
    assert all("(43)" not in doc for doc, _ in by_doc)  # already sent
    assert [r["document_number"] for r in rows] == ["AGG000001", "AGG000002"]


def test_hidden_key_and_empty_attribute(builder):
    till = Till(builder)
    builder.add("attribute_values", (9, 1, "branches", "Income Cost Centre", "B1", ""))
    till.sale("FINE", 2, branch="B1")
    d = till.line(3, debit="FINE", payment=None, register=None, branch="B2")
    c = till.line(-3, credit="PAYMENT")
    till.offset(c, d, -3)
    till.cashup(42)
    _, rows = journal_rows(builder)
    assert len(rows) == 2  # same printed fields, different debit branch: two rows
    assert all(r["cost_centre"] == "" for r in rows)  # stored '' wins over the default
    assert [r["document_number"] for r in rows] == ["AGG000001", "AGG000002"]


def test_subset_plan_equals_whole_ledger_plan(spark, data_dir):
    """The journal restricted to a window equals the whole-history journal's rows for that window."""
    from ledgerfeed.plans.income_journal import run_income

    ledger = read_ledger(spark, f"{data_dir}/sf0.001")
    window = run_income(ledger, start=dt.date(2025, 6, 1), end=dt.date(2025, 7, 1), exclude=False).summary
    whole = run_income(ledger, exclude=False).summary
    ids = [r[0] for r in window.select("cashup_id").distinct().collect()]
    a = sorted(tuple(r) for r in window.collect())
    b = sorted(tuple(r) for r in whole.where(whole.cashup_id.isin(ids)).collect())
    assert a == b and len(a) > 0
