"""Settlement, recoding and list-load jobs on small ledgers made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerfeed.jobs import audit
from ledgerfeed.jobs.lists import CHARGE_FIELD_IDS, INCOME_COST_CENTRE_ID
from ledgerfeed.operators.attributes import moved_cost_centres
from ledgerfeed.operators.settlements import linked_groups
from ledgerfeed.plans import income_journal as plan
from ledgerfeed.plans.list_load import load_lists
from ledgerfeed.sources import schemas
from ledgerfeed.sources.ledger import read_ledger
from ledgerfeed.sources.settings import load_defaults
from tests.conftest import money, ts
from tests.test_income_journal import Till

FEBRUARY = dt.date(2026, 2, 1)


def test_debts_and_excess_refunds(builder, spark):
    till = Till(builder)
    fine = till.line(5, debit="FINE", payment=None)
    paid = till.line(-2, credit="PAYMENT")
    till.offset(paid, fine, -2)
    till.offset(till.line(-3, credit="WRITEOFF", payment=None), fine, -3)
    till.refund(fine, 1, manager=8)
    last, _ = till.refund(fine, 4)
    till.line(7, debit="FINE", payment=None)  # nothing paid
    over = till.line(1, debit="PRINT", payment=None)
    till.offset(till.line(-4, credit="PAYMENT"), over, -4)
    till.line(9, debit="FINE", payment=None, at="2026-07-01 00:00:00")  # too late to count
    builder.tables["account_lines"].append(builder.tables["account_lines"][0])  # delivered twice
    location = builder.write()
    assert {tuple(r) for r in audit.debt_recovery_job(spark, location).collect()} == {
        (FEBRUARY, "FINE", D(12), D(2), D(3), D(7), D(0)), (FEBRUARY, "PRINT", D(1), D(4), D(0), D(0), D(3))}
    assert [tuple(r) for r in audit.excess_refunds_job(spark, location).collect()] == [
        (fine, "FINE", D(2), D(5), D(3), ts("2026-02-11 10:00:00"), 7)]
    assert last > fine


def test_cases_join_lines_through_others(builder, spark):
    till = Till(builder)
    first, payment = till.sale("PRINT", 3)
    second = till.line(2, debit="FINE", payment=None, at="2026-02-12 10:00:00")
    till.offset(payment, second, -2)
    till.refund(first, 3)
    alone = till.line(8, debit="FINE", payment=None)
    other = till.line(1, debit="FINE", payment=None)
    till.offset(9999, alone, -1)  # a missing line links nothing
    till.offset(9999, other, -1)
    found = {r["case_id"]: tuple(r)[1:] for r in audit.settlement_cases_job(spark, builder.write()).collect()}
    at = ts("2026-02-11 10:00:00")
    assert found == {first: (5, D(2), at, ts("2026-02-12 10:00:00")), alone: (1, D(8), at, at), other: (1, D(1), at, at)}


def test_long_chains_and_hubs_are_one_group(spark):
    chain = [(i, i + 1) for i in range(300)]
    hub = [(1000, 1000 + i) for i in range(1, 200)]
    links = spark.createDataFrame([*chain, *hub, (5, 4), (7, 7), (2000, 2001)], "a bigint, b bigint")
    groups: dict[int, set[int]] = {}
    for line, group in linked_groups(links).collect():
        groups.setdefault(group, set()).add(line)
    assert sorted(map(sorted, groups.values())) == [list(range(301)), list(range(1000, 1200)), [2000, 2001]]


def test_accruals_count_delivered_goods_of_open_invoices(builder, spark):
    delivered, late = dt.date(2026, 3, 31), dt.date(2026, 4, 1)
    builder.add("plugin_settings", ("fund_field_mappings", '{"BOOKS": {"costcenter": "C1", "objective": "0"}}'))
    builder.add("invoices", (1, "A", 5, None, None, delivered), (2, "B", 5, late, None, delivered), (3, "C", 5, delivered, None, delivered),
                (4, "D", 5, None, None, late), (5, "E", 5, None, None, None))
    order = lambda i, invoice, fund, quantity, price: (i, invoice, 1, "T", 1, fund, quantity, money(price), None, "complete")
    builder.add("invoice_orders", order(1, 1, "BOOKS", 3, 1.005), order(2, 2, "BOOKS", None, 2), order(3, 1, "OTHER", 0, None),
                order(4, 1, "BOOKS", -1, 50), *[order(i + 2, i, "BOOKS", 1, 9) for i in (3, 4, 5)])
    found = {tuple(r) for r in audit.year_end_accruals_job(spark, builder.write()).collect()}
    assert found == {("C1", "ZZZ999", "503000", "5460", 4, D("5.03")), ("RN05", "ZZZ999", "503000", "5460", 1, D("0.00"))}


def test_recoding_entries_add_up_to_zero(builder, spark):
    till = Till(builder)
    till.sale("PRINT", 12, branch="B1")
    till.sale("OWN", 5, branch="B1")
    till.sale("FINE", 3, branch="B2")
    till.cashup(42)
    till.sale("FINE", 50, branch="B1", register=2)
    till.cashup(43, register=2)  # never sent
    builder.add("attribute_values", (11, 6, "account_debit_types", "Cost Centre", "OWN", "X1"), (12, 1, "branches", "Income Cost Centre", "B1", "OLD"))
    builder.add("export_ledger", (1, "cashup", "42", ts("2026-02-12 02:00:00"), "cron", "a.csv"))
    ledger = read_ledger(spark, builder.write())
    defaults = load_defaults(ledger.plugin_settings)
    branches = spark.createDataFrame([("B1", "High Street"), ("B2", "Dock"), ("B3", "Mill")], "branch_code string, branch_name string")
    listed = spark.createDataFrame([(3, "high street", "LATER"), (2, " HIGH STREET", "NEW"), (4, "Mill", "M1")],
                                   "line_no bigint, branch_name string, cost_centre string")
    moved = moved_cost_centres(branches, listed, ledger.attribute_values, defaults)
    assert {tuple(r) for r in moved.collect()} == {("B1", "OLD", "NEW"), ("B3", "RN03", "M1")}
    entries = plan.recoding_journal(plan.income_by_moved_branch(ledger, defaults, moved)).collect()
    assert {(r["branch_code"], r["cost_centre"], r["net"], r["vat"]) for r in entries} == {
        ("B1", "OLD", D("-10.00"), D("-2.00")), ("B1", "NEW", D("10.00"), D("2.00"))}


def test_lists_load_in_order_and_only_once(builder, spark):
    lists = {
        "prices": ["head", ",8700,NEW,Merchandise: mug,£ 2.50,S", "C9,8701, new ,Again,1.00,Z", ",8702,print,Known,1.00,Z"],
        "branch accounts": ["head", "dock,A1", "Nowhere,A2", "Dock ,A1", "DOCK,A3"],
        "suppliers": ["head", '"Quill, Ink",77', "acme,5"],
        "tills": ["head", "Till 1,Desk,B1,5.00", "till 1,,b1,", "Till 1,,B2,"],
    }
    rows = [(name, line) for name, lines in lists.items() for line in lines]
    lines = spark.createDataFrame([(i, *row) for i, row in enumerate(rows, 1)], "line_no bigint, list string, line string")
    branches = spark.createDataFrame([("B1", "Dock"), ("B2", "Mill")], "branch_code string, branch_name string")
    registers = spark.createDataFrame(
        [(1, "TILL 1", None, "B2", True, money(0), False)],
        "register_id bigint, name string, description string, branch string, branch_default boolean, starting_float decimal(28,6), archived boolean")
    table = lambda name, rows: spark.createDataFrame(rows, schemas.TABLES[name])
    vendors = table("booksellers", [(5, "ACME", True), (6, "Acme ", True), (7, "quill, ink", False)])
    first = (
        table("charge_types", [("PRINT", "Print", None, True, False, False, False, False)]),
        table("attribute_values", [(1, 1, "branches", "Income Cost Centre", "B2", "GONE")]),
        table("plugin_settings", [("vendor_supplier_mappings", '{"5": "5", "7": "70", "99": "9"}')]),
        registers,
    )

    def load(charge_types, values, settings, tills):
        return load_lists(lines, charge_types, values, branches, vendors, settings, tills, CHARGE_FIELD_IDS, INCOME_COST_CENTRE_ID)

    tables = lambda loaded: (loaded.charge_types, loaded.attribute_values, loaded.plugin_settings, loaded.cash_registers)
    once = load(*first)
    assert sorted(((r["line_no"], r["target"] or "", r["outcome"]) for r in once.outcomes.collect())) == [
        (2, "", "added"), (3, "", "repeated"), (4, "", "known"),
        (6, "B1", "added"), (7, "", "unknown"), (8, "B1", "same"), (9, "B1", "changed"),
        (11, "7", "changed"), (12, "5", "same"), (12, "6", "added"),
        (14, "", "added"), (15, "", "repeated"), (16, "", "known")]
    rows_of = lambda loaded: [sorted(map(str, t.collect())) for t in tables(loaded)]
    values = {(r["record_id"], r["field_name"], r["value"]) for r in once.attribute_values.collect()}
    assert values == {("B1", "Income Cost Centre", "A3"), ("NEW", "Subanalysis", "8700"), ("NEW", "VAT Code", "S")}
    assert [r["setting_value"] for r in once.plugin_settings.collect()] == ['{"5":"5","6":"5","7":"77","99":"9"}']
    assert {(r["code"], r["default_amount"], r["can_be_sold"]) for r in once.charge_types.collect()} == {
        ("PRINT", None, False), ("NEW", D("2.5"), True)}
    assert {(r["branch"], r["name"], r["starting_float"]) for r in once.cash_registers.collect()} == {
        ("B2", "TILL 1", D(0)), ("B1", "Till 1", D(5))}
    assert rows_of(load(*tables(once))) == rows_of(once)
