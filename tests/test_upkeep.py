"""Upkeep steps: applying twice equals applying once; the JSON setting round trip."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerfeed.operators import upkeep
from ledgerfeed.operators.attributes import effective_attributes
from ledgerfeed.operators.submissions import latest_runs, recent_unsubmitted, submission_gaps
from ledgerfeed.sources.price_list import read_price_list
from ledgerfeed.sources.settings import Defaults, vendor_rows

VALUES_SCHEMA = "value_id bigint, field_id bigint, tablename string, field_name string, record_id string, value string"


def _values(spark):
    return spark.createDataFrame(
        [
            (1, 2, "branches", "Income Objective", "B1", "OLD"),
            (2, 2, "branches", "Income Objective", "B1", "DUP"),
            (3, 2, "branches", "Income Objective", "GONE", "KEEP"),
            (4, 8, "account_debit_types", "Income Code", "PRINT", "8633"),
            (5, 8, "account_debit_types", "Income Code", "FINE", "8610"),
            (6, 5, "account_debit_types", "Subanalysis", "FINE", ""),
        ],
        VALUES_SCHEMA,
    )


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def _same(a, b):
    return _rows(a) == _rows(b)


def test_fill_attribute_twice_equals_once(spark):
    values = _values(spark)
    branches = spark.createDataFrame([("B1",), ("B2",)], "record_id string")
    once = upkeep.fill_attribute(values, branches, "branches", "Income Objective", 2, "CUL074")
    twice = upkeep.fill_attribute(once, branches, "branches", "Income Objective", 2, "CUL074")
    assert _same(once, twice)
    rows = {(r["record_id"], r["value"]) for r in once.where("field_name = 'Income Objective'").collect()}
    assert rows == {("B1", "CUL074"), ("B2", "CUL074"), ("GONE", "KEEP")}


def test_migrate_attribute(spark):
    out = upkeep.migrate_attribute(_values(spark), "Income Code", "Subanalysis", 5)
    subs = {(r["record_id"], r["value"]) for r in out.where("field_name = 'Subanalysis'").collect()}
    assert subs == {("PRINT", "8633"), ("FINE", "")}  # an existing '' still wins
    assert out.where("field_name = 'Income Code'").count() == 0
    assert out.select("value_id").distinct().count() == out.count()


def test_upsert_twice_equals_once(spark):
    target = spark.createDataFrame([("a", "1"), ("b", None)], "setting_key string, setting_value string")
    updates = spark.createDataFrame([("a", "2"), ("c", "3")], "setting_key string, setting_value string")
    once = upkeep.upsert_by_key(target, updates, ["setting_key"])
    assert _same(once, upkeep.upsert_by_key(once, updates, ["setting_key"]))
    assert {tuple(r) for r in once.collect()} == {("a", "2"), ("b", None), ("c", "3")}


def test_vendor_merge_round_trips_through_json(spark):
    settings = spark.createDataFrame(
        [("vendor_supplier_mappings", '{"2":"V1","3":"V2"}')], "setting_key string, setting_value string"
    )
    existing = vendor_rows(settings, "vendor_supplier_mappings", "supplier_number")
    matched = spark.createDataFrame([(3, "X", "V9"), (4, "Y", "V8")], "vendor_id bigint, name string, supplier_number string")
    merged = upkeep.merge_vendor_mappings(existing, matched)
    setting = upkeep.mapping_setting(merged, "vendor_supplier_mappings")
    back = {(r["vendor_key"], r["supplier_number"]) for r in vendor_rows(setting, "vendor_supplier_mappings", "s").withColumnRenamed("s", "supplier_number").collect()}
    assert back == {("2", "V1"), ("3", "V9"), ("4", "V8")}


def test_match_vendors_on_trimmed_upper_name(spark):
    vendors = spark.createDataFrame([(1, "  River Books ", True), (2, "Other", True)], "vendor_id bigint, name string, active boolean")
    sheet = spark.createDataFrame([("RIVER BOOKS", "S1"), ("Rivers Books", "S2")], "vendor_name string, supplier_number string")
    assert [tuple(r) for r in upkeep.match_vendors(vendors, sheet).collect()] == [(1, "  River Books ", "S1")]


def test_price_list_cleaning(spark):
    # a hand-kept price list, made up for the test
    text = (
        "centre,income,charge,text,price,vat\r\n"
        ",7001,PLOTTER,Poster plots by the metre, £ -   ,S\r\n"
        "XA1,7003,TOTE,\"Merchandise: tote, printed\", £ 15.50 ,S\r\n"
        ",7002,MUGS,Reading room mugs,,Z\r\n"
        ",7002,MUGS,Reading room mugs in blue, £ 1.00 ,Z\r\n"
    )
    folder = tempfile.mkdtemp(prefix="prices-")
    path = os.path.join(folder, "prices.csv")
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)
    rows = {(r["code"], r["description"]): r for r in read_price_list(spark, path).collect()}
    assert rows[("PLOTTER", "Poster plots by the metre")]["cost_amount"] is None
    assert str(rows[("TOTE", "Merchandise: tote, printed")]["cost_amount"]) == "15.500000"
    assert rows[("MUGS", "Reading room mugs")]["repeated"] and not rows[("TOTE", "Merchandise: tote, printed")]["repeated"]
    existing = spark.createDataFrame([], "code string, description string, default_amount decimal(28,6), can_be_invoiced boolean, "
                                     "can_be_sold boolean, is_system boolean, archived boolean, restricts_checkouts boolean")
    loaded = upkeep.load_charge_types(existing, read_price_list(spark, path))
    again = upkeep.load_charge_types(loaded, read_price_list(spark, path))
    assert loaded.count() == again.count() == 3
    assert loaded.where(F.col("code") == "TOTE").first()["can_be_sold"]


def test_load_charge_attributes_adds_only_missing_values(spark):
    values = _values(spark).unionByName(
        spark.createDataFrame([(7, 3, "account_debit_types", "VAT Code", "print", "S")], VALUES_SCHEMA)
    )
    staged = spark.createDataFrame(
        [
            ("PRINT", "CC1", "9999", "Z"),  # VAT letter already stored (other case): kept
            ("FINE", "", "8610", None),  # empty cost centre and no letter: nothing; subanalysis stored
            ("NEW", None, "1", "E"),
            ("NEW", None, "1", "E"),  # a repeated staged row
            ("new", None, "2", "E"),  # the same code again with another value: the first value wins
            (None, "CC9", "7", "S"),  # no code: skipped
        ],
        "code string, cost_centre string, income_code string, vat_code string",
    )
    field_ids = {"Cost Centre": 4, "Subanalysis": 5, "VAT Code": 3}
    out = upkeep.load_charge_attributes(values, staged, field_ids)
    added = spark.createDataFrame(
        [
            (8, 4, "account_debit_types", "Cost Centre", "PRINT", "CC1"),
            (9, 5, "account_debit_types", "Subanalysis", "NEW", "1"),
            (10, 5, "account_debit_types", "Subanalysis", "PRINT", "9999"),
            (11, 3, "account_debit_types", "VAT Code", "NEW", "E"),
        ],
        VALUES_SCHEMA,
    )
    assert _same(out, values.unionByName(added))
    assert _same(upkeep.load_charge_attributes(out, staged, field_ids), out)


def test_sync_branch_attribute_upserts_mapped_and_clears_unmapped(spark):
    values = _values(spark).unionByName(
        spark.createDataFrame([(7, 2, "branches", "Income Objective", "B3", "STALE")], VALUES_SCHEMA)
    )
    branches = spark.createDataFrame([("B1", "Central"), ("B2", "North"), ("B3", "South")], "branch string, branch_name string")
    by_name = spark.createDataFrame([("Central", "RC1"), ("North", "RC2")], "branch_name string, value string")
    out = upkeep.sync_branch_attribute(values, branches, by_name, "Income Objective", 2)
    expected = spark.createDataFrame(
        [
            (1, 2, "branches", "Income Objective", "B1", "RC1"),  # first stored row updated, the copy gone
            (3, 2, "branches", "Income Objective", "GONE", "KEEP"),  # not a known branch: untouched
            (4, 8, "account_debit_types", "Income Code", "PRINT", "8633"),
            (5, 8, "account_debit_types", "Income Code", "FINE", "8610"),
            (6, 5, "account_debit_types", "Subanalysis", "FINE", ""),
            (8, 2, "branches", "Income Objective", "B2", "RC2"),  # mapped, had no row: inserted
        ],
        VALUES_SCHEMA,
    )
    assert _same(out, expected)


def test_load_registers_inserts_new_tills_once(spark):
    schema = "branch string, name string, float_amount int"
    existing = spark.createDataFrame([("CEN", "Till 1", 10), (None, "Kiosk", 0)], schema)
    staged = spark.createDataFrame(
        [("CEN", "Till 1", 99), ("CEN", "Till 2", 5), ("CEN", "Till 2", 5), ("NOR", "Till 1", 0), (None, "Kiosk", 7),
         (None, "Spare", 1), (None, "Spare", 4)],
        schema,
    )
    once = upkeep.load_registers(existing, staged)
    expected = spark.createDataFrame(
        [("CEN", "Till 1", 10), (None, "Kiosk", 0), ("CEN", "Till 2", 5), ("NOR", "Till 1", 0), (None, "Spare", 1)],
        schema,
    )
    assert _same(once, expected)
    assert _same(upkeep.load_registers(once, staged), once)


def test_latest_runs_labels_the_latest_and_latest_found(spark):
    t = dt.datetime(2026, 2, 9, 2, 0)
    runs = spark.createDataFrame(
        [
            ("r0", t, True, True, "success"),
            ("r1", t + dt.timedelta(days=1), True, False, "success"),
            ("r2", t + dt.timedelta(days=2), False, False, "success"),
            ("r3", t + dt.timedelta(days=3), False, False, "failed"),
        ],
        "run_id string, run_at timestamp_ntz, income_found boolean, invoices_found boolean, status string",
    )
    got = {r["which"]: (r["run_id"], r["outcome"]) for r in latest_runs(runs).collect()}
    assert got == {"latest": ("r3", "failed"), "latest with results": ("r1", "processed")}
    nothing = latest_runs(runs.where("run_id = 'r2'")).collect()
    assert [(r["which"], r["outcome"]) for r in nothing] == [("latest", "nothing to process")]


def test_load_charge_types_adds_each_new_code_once(spark):
    existing = spark.createDataFrame(
        [("FINE", "Overdue fine", None, True, False, False, False, True)],
        "code string, description string, default_amount decimal(28,6), can_be_invoiced boolean, "
        "can_be_sold boolean, is_system boolean, archived boolean, restricts_checkouts boolean",
    )
    staged = spark.createDataFrame(
        [
            ("fine", "Overdue fine again", 1.0),  # known code in other case: skipped
            ("CARD", "Merchandise: card", 2.5),
            ("card", "Greetings Cards", 3.0),  # the same code staged twice: first description wins
            ("LOSSADMIN", "Lost item fee", None),
            (None, "No code", 1.0),  # no code: skipped
        ],
        "code string, description string, cost_amount double",
    )
    out = upkeep.load_charge_types(existing, staged)
    got = {r["code"]: (r["description"], r["can_be_sold"], r["restricts_checkouts"]) for r in out.collect()}
    assert got == {
        "FINE": ("Overdue fine", False, True),
        "card": ("Greetings Cards", True, False),
        "LOSSADMIN": ("Lost item fee", False, True),
    }
    assert _same(upkeep.load_charge_types(out, staged), out)


def test_vendor_coverage_lists_mapped_and_active_vendors(spark):
    vendors = spark.createDataFrame(
        [(1, "Mapped", True), (2, "Closed, mapped", False), (3, "Open", True), (4, "Closed", False), (5, "Unclear", None)],
        "vendor_id bigint, name string, active boolean",
    )
    keys = spark.createDataFrame([("1",), ("1",), ("2",), ("99",), (None,)], "vendor_key string")
    assert _rows(upkeep.vendor_coverage(vendors, keys)) == [
        (1, "Mapped", True, 1), (2, "Closed, mapped", True, 1), (3, "Open", False, 0),
    ]


def test_catalog_reports_leave_out_system_types(spark):
    types = spark.createDataFrame(
        [("PRINT", "Printing", False), ("LOST", "Lost item", True), ("CARD", None, False), ("FINE", "Fine", False)],
        "code string, description string, is_system boolean",
    )
    # three values of two definitions belong to charge types
    assert _rows(upkeep.catalog_summary(types, _values(spark))) == [(3, 2, 3)]
    assert _rows(upkeep.catalog_summary(types.limit(0), _values(spark).limit(0))) == [(0, 0, 0)]
    stored = spark.createDataFrame(
        [("FINE", "S", "C1", "8610"), ("LOST", "Z", "C2", "1"), ("PRINT", "S", "C3", "2")],
        "code string, vat_letter string, cost_centre string, subanalysis string",
    )
    assert _rows(upkeep.catalog_listing(types, stored, k=2)) == [
        (1, "CARD", None, None, None, None), (2, "FINE", "Fine", "S", "C1", "8610"),
    ]


def test_unsent_records_of_the_last_days(spark):
    day = dt.date(2025, 6, 30)
    invoices = spark.createDataFrame(
        [
            (1, "SI1", day), (2, "SI2", day), (3, "SI3", dt.date(2025, 6, 20)),
            (4, "SI4", dt.date(2025, 6, 19)), (5, "SI5", None), (6, "SI6", dt.date(2025, 7, 2)),
        ],
        "invoice_id bigint, invoice_number string, close_date date",
    )
    cashups = spark.createDataFrame([(7, dt.datetime(2025, 6, 25, 18))], "cashup_id bigint, closed_at timestamp_ntz")
    sent = spark.createDataFrame([("invoice", "si2 "), ("cashup", "7"), ("cashup", "SI1")], "kind string, record_key string")
    assert _rows(submission_gaps(invoices, cashups, sent, day, days=10)) == [("cashup", 0), ("invoice", 3)]
    assert _rows(recent_unsubmitted(invoices, cashups, sent, day, days=10, k=2)) == [
        ("invoice", 1, 6, dt.date(2025, 7, 2)), ("invoice", 2, 1, day),
    ]


def test_effective_attributes_default_only_what_is_not_stored(spark):
    branches = spark.createDataFrame([("B1",), ("B2",), ("B3",)], "branch string")
    values = spark.createDataFrame(
        [
            (1, 1, "branches", "Income Cost Centre", "B1", "C1"), (2, 2, "branches", "Income Objective", "B1", ""),
            (3, 2, "branches", "Income Objective", "B2", "O2"), (4, 1, "branches", "Income Cost Centre", "GONE", "C9"),
        ],
        VALUES_SCHEMA,
    )
    assert _rows(effective_attributes(branches, values, Defaults(cost_centre="C0", objective="O0"))) == [
        ("B1", "C1", "C1", "", "", False), ("B2", None, "C0", "O2", "O2", True), ("B3", None, "C0", None, "O0", True),
    ]
