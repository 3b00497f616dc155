"""Declared schemas of the ledger extract.  Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(28, 6)
RATE = T.DecimalType(10, 6)
AMOUNT = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ACCOUNT_LINES = _schema(
    ("line_id", T.LongType()),
    ("register_id", T.LongType()),
    ("posted_at", TS),
    ("recorded_at", TS),
    ("amount", MONEY),
    ("credit_type", T.StringType()),
    ("debit_type", T.StringType()),
    ("payment_type", T.StringType()),
    ("description", T.StringType()),
    ("branch", T.StringType()),
    ("manager_id", T.LongType()),
)

ACCOUNT_OFFSETS = _schema(
    ("offset_id", T.LongType()),
    ("credit_id", T.LongType()),
    ("debit_id", T.LongType()),
    ("amount", MONEY),
    ("created_at", TS),
)

CASHUPS = _schema(
    ("cashup_id", T.LongType()),
    ("register_id", T.LongType()),
    ("closed_at", TS),
    ("amount", MONEY),
    ("register_branch", T.StringType()),
)

STAFF_MEMBERS = _schema(
    ("staff_id", T.LongType()),
    ("branch", T.StringType()),
    ("category", T.StringType()),
)

CHARGE_TYPES = _schema(
    ("code", T.StringType()),
    ("description", T.StringType()),
    ("default_amount", MONEY),
    ("can_be_invoiced", T.BooleanType()),
    ("can_be_sold", T.BooleanType()),
    ("is_system", T.BooleanType()),
    ("archived", T.BooleanType()),
    ("restricts_checkouts", T.BooleanType()),
)

ATTRIBUTE_VALUES = _schema(
    ("value_id", T.LongType()),
    ("field_id", T.LongType()),
    ("tablename", T.StringType()),
    ("field_name", T.StringType()),
    ("record_id", T.StringType()),
    ("value", T.StringType()),
)

INVOICES = _schema(
    ("invoice_id", T.LongType()),
    ("invoice_number", T.StringType()),
    ("vendor_id", T.LongType()),
    ("close_date", T.DateType()),
    ("billing_date", T.DateType()),
    ("shipment_date", T.DateType()),
)

INVOICE_ORDERS = _schema(
    ("order_id", T.LongType()),
    ("invoice_id", T.LongType()),
    ("title_id", T.LongType()),
    ("title", T.StringType()),
    ("fund_id", T.LongType()),
    ("fund_code", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
    ("tax_rate", RATE),
    ("status", T.StringType()),
)

INVOICE_ADJUSTMENTS = _schema(
    ("adjustment_id", T.LongType()),
    ("invoice_id", T.LongType()),
    ("amount", MONEY),
    ("note", T.StringType()),
    ("fund_id", T.LongType()),
)

BOOKSELLERS = _schema(
    ("vendor_id", T.LongType()),
    ("name", T.StringType()),
    ("active", T.BooleanType()),
)

PLUGIN_SETTINGS = _schema(
    ("setting_key", T.StringType()),
    ("setting_value", T.StringType()),
)

EXPORT_LEDGER = _schema(
    ("entry_id", T.LongType()),
    ("kind", T.StringType()),
    ("record_key", T.StringType()),
    ("submitted_at", TS),
    ("submitted_by", T.StringType()),
    ("filename", T.StringType()),
)

# Run log written by the incremental export.
RUNS = _schema(
    ("run_id", T.StringType()),
    ("run_at", TS),
    ("income_found", T.BooleanType()),
    ("invoices_found", T.BooleanType()),
    ("status", T.StringType()),
)

# Till registers, keyed by branch and name.
REGISTERS = _schema(
    ("branch", T.StringType()),
    ("name", T.StringType()),
    ("description", T.StringType()),
    ("branch_default", T.BooleanType()),
    ("starting_float", MONEY),
    ("archived", T.BooleanType()),
)

TABLES: dict[str, T.StructType] = {
    "account_lines": ACCOUNT_LINES,
    "account_offsets": ACCOUNT_OFFSETS,
    "cashups": CASHUPS,
    "staff_members": STAFF_MEMBERS,
    "charge_types": CHARGE_TYPES,
    "attribute_values": ATTRIBUTE_VALUES,
    "invoices": INVOICES,
    "invoice_orders": INVOICE_ORDERS,
    "invoice_adjustments": INVOICE_ADJUSTMENTS,
    "booksellers": BOOKSELLERS,
    "plugin_settings": PLUGIN_SETTINGS,
    "export_ledger": EXPORT_LEDGER,
}
