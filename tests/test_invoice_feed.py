"""The invoice feed on a small invoice built here (made-up purchasing data)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerfeed.plans import export
from ledgerfeed.plans.invoice_feed import invoice_feed
from ledgerfeed.sources.ledger import read_ledger
from tests.conftest import money


def build(builder):
    day = dt.date(2026, 2, 11)
    builder.add(
        "invoices",
        (1, "INV-1", 1, day, dt.date(2026, 2, 8), None),
        (2, "INV-2", 99, day, None, None),          # no lines, unmapped vendor
        (3, "inv-sent ", 1, day, day, day),         # sent under another case and spacing
        (4, "INV-OPEN", 1, None, day, day),         # still open
    )
    builder.add(
        "invoice_orders",
        (7, 1, 70, 'Pipe | and "quote"\nnewline', 3, "FND1", 2, money("10.004"), money("0.2"), "complete"),
        (8, 1, 80, None, None, None, 0, money("5.00"), money("0"), "complete"),
        (9, 1, 90, "Negative", 3, "FND1", -1, money("3.00"), money("0.2"), "cancelled"),
    )
    builder.add(
        "invoice_adjustments",
        (1, 1, money("6.00"), "Carriage Tax Rate: 20%", None),
        (2, 1, money("-3.00"), "Order #7", 3),
        (3, 1, money("21.00"), "Order #99 Tax Rate: 5%", None),
    )
    builder.add("export_ledger", (1, "invoice", "INV-SENT", dt.datetime(2026, 2, 12, 2, 0), "cron", "LIB_AP_x.csv"))
    builder.tables["plugin_settings"] += [
        ("fund_field_mappings", '{"FND1":{"costcenter":"RN78","objective":"","subjective":"500015"}}'),
        ("vendor_supplier_mappings", '{"1":"V12345"}'),
        ("vendor_contract_mappings", '{"1":"C67890",}'),
    ]
    return builder.write()


def test_invoice_records(builder, spark, tmp_path):
    ledger = read_ledger(spark, build(builder))
    rows = invoice_feed(ledger).orderBy("invoice_id", "record_no").collect()
    assert [r["invoice_id"] for r in rows if r["record_no"] == 0] == [1, 2]
    head = rows[0]
    assert (head["INVOICE_TOTAL"], head["INVOICE_DATE"], head["SUPPLIER_NUMBER"], head["CONTRACT_NUMBER"],
            head["SHIPMENT_DATE"]) == ("53.00", "2026/02/08", "V12345", None, "")
    lines = [r for r in rows if r["invoice_id"] == 1 and r["record_no"] > 0]
    got = [(r["LIN_NUM"], r["LINE_AMOUNT"], r["TAX_AMOUNT"], r["TAX_CODE"]) for r in lines]
    assert got == [
        ("1", "5.00", "1.00", "STANDARD"),
        ("2", "10.00", "2.00", "STANDARD"),
        ("3", "10.00", "2.00", "STANDARD"),
        ("4", "-3.00", "0.00", "ZERO"),
        ("5", "5.00", "0.00", "ZERO"),
        ("6", "20.00", "1.00", "*UNMAPPED*"),
    ]
    assert lines[4]["DESCRIPTION"] == "Library Materials"
    # fund FND1: mapped cost centre, blank objective falls back, missing subanalysis falls back
    assert (lines[1]["COST_CENTRE"], lines[1]["OBJECTIVE"], lines[1]["SUBJECTIVE"], lines[1]["SUBANALYSIS"]) == (
        "RN78", "ZZZ999", "500015", "5460")
    empty = rows[-1]
    assert empty["invoice_id"] == 2 and empty["INVOICE_TOTAL"] == "0.00" and empty["SUPPLIER_NUMBER"] is None
    path = export.write_feed(invoice_feed(ledger), export.INVOICES, str(tmp_path), dt.datetime(2026, 2, 12, 2, 0, 5))
    assert path.endswith("LIB_AP_12022026020005.csv")
    with open(path, newline="") as file:
        text = file.read()
    first, second = text.split("\r\n")[:2]
    assert first.startswith('"INVOICE_NUMBER"|"INVOICE_TOTAL"|')
    assert second == '"INV-1"|"53.00"|"2026/02/08"|"V12345"||""|""|""|""|""|""|""|""|""|""'
    assert '"Pipe | and ""quote""\nnewline"' in text


def test_audit_flags_missing_contract(builder, spark):
    from ledgerfeed.jobs.invoices import audit_invoice_feed

    ledger = read_ledger(spark, build(builder))
    audit = {r["invoice_id"]: r for r in audit_invoice_feed(invoice_feed(ledger)).collect()}
    assert audit[1]["total_ok"] and audit[1]["numbering_ok"] and audit[1]["lines"] == 6
    assert audit[1]["unmapped_lines"] == 1 and not audit[1]["has_contract"] and not audit[1]["passed"]
    assert audit[2]["header_total"] == D("0.00") and audit[2]["lines"] == 0
