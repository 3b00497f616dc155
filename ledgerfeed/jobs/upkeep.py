"""Reference-data upkeep jobs over the extract's own tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfeed.jobs.common import known_branches, open_ledger
from ledgerfeed.operators import attributes, upkeep
from ledgerfeed.sources.settings import vendor_rows

# Settings written by an upgrade: the VAT letter, the run marker, the export
# weekdays and the online-payment marker.
SETTING_UPDATES = [
    ("default_vat_code", "O"),
    ("last_run", "2026-07-01"),
    ("transport_days", "1,4"),
    ("income_online_marker", "Pay360"),
]


def upsert_settings_job(spark: SparkSession, location: str, updates=tuple(SETTING_UPDATES)) -> DataFrame:
    """Idempotent update-or-insert of settings by key."""
    ledger, _ = open_ledger(spark, location)
    rows = spark.createDataFrame(list(updates), "setting_key string, setting_value string")
    return upkeep.upsert_by_key(ledger.plugin_settings, rows, ["setting_key"])


UPSERT_SETTINGS_SQL = """
WITH u(setting_key, setting_value) AS (VALUES ('default_vat_code', 'O'), ('last_run', '2026-07-01'),
                                              ('transport_days', '1,4'), ('income_online_marker', 'Pay360'))
SELECT * FROM plugin_settings WHERE setting_key NOT IN (SELECT setting_key FROM u)
UNION ALL SELECT * FROM u
"""


def vendor_coverage_job(spark: SparkSession, location: str) -> DataFrame:
    """Mapped vendors and active unmapped vendors by name, with mapping counts."""
    ledger, _ = open_ledger(spark, location)
    keys = vendor_rows(ledger.plugin_settings, "vendor_supplier_mappings", "supplier_number")
    return upkeep.vendor_coverage(ledger.booksellers, keys).orderBy("name")


VENDOR_COVERAGE_SQL = """
WITH k AS (
    SELECT unnest(json_keys(setting_value::JSON)) AS vendor_key FROM plugin_settings
    WHERE setting_key = 'vendor_supplier_mappings' AND json_valid(setting_value)
)
SELECT b.vendor_id, b.name, (k.vendor_key IS NOT NULL) AS mapped,
       (CASE WHEN k.vendor_key IS NOT NULL THEN 1 ELSE 0 END)::INT AS mappings
FROM booksellers b LEFT JOIN (SELECT DISTINCT vendor_key FROM k) k ON k.vendor_key = b.vendor_id::VARCHAR
WHERE k.vendor_key IS NOT NULL OR b.active = TRUE
"""


def catalog_summary_job(spark: SparkSession, location: str) -> DataFrame:
    """Counts of non-system charge types and charge-type attribute definitions and values."""
    ledger, _ = open_ledger(spark, location)
    return upkeep.catalog_summary(ledger.charge_types, ledger.attribute_values)


CATALOG_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM charge_types WHERE NOT is_system) AS charge_types,
       (SELECT count(DISTINCT field_id) FROM attribute_values WHERE tablename = 'account_debit_types') AS definitions,
       (SELECT count(*) FROM attribute_values WHERE tablename = 'account_debit_types') AS "values"
"""


def catalog_listing_job(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """The first ``k`` non-system charge types by code, with stored VAT letter, cost centre, subanalysis."""
    ledger, _ = open_ledger(spark, location)
    stored = attributes.stored_charge_attributes(ledger.attribute_values)
    return upkeep.catalog_listing(ledger.charge_types, stored, k)


def _stored_sql(name: str) -> str:
    return (
        f"(SELECT arg_min(value, value_id) FROM attribute_values a WHERE a.tablename = 'account_debit_types' "
        f"AND a.field_name = '{name}' AND a.record_id = t.code)"
    )


CATALOG_LISTING_SQL = f"""
SELECT (row_number() OVER (ORDER BY code))::INT AS rank, code, description,
       {_stored_sql('VAT Code')} AS vat_letter, {_stored_sql('Cost Centre')} AS cost_centre,
       {_stored_sql('Subanalysis')} AS subanalysis
FROM (SELECT * FROM charge_types WHERE NOT is_system ORDER BY code LIMIT 10) t
"""

# The shipped default income objective, written to every branch.
FILL_OBJECTIVE = ("branches", "Income Objective", 2, "CUL074")


def fill_attribute_job(spark: SparkSession, location: str) -> DataFrame:
    """Upsert one income objective for every branch named by the ledger or staff."""
    ledger, _ = open_ledger(spark, location)
    branches = known_branches(ledger).select(F.col("branch").alias("record_id"))
    table, field, field_id, value = FILL_OBJECTIVE
    return upkeep.fill_attribute(ledger.attribute_values, branches, table, field, field_id, value)


FILL_ATTRIBUTE_SQL = """
WITH br AS (
    SELECT branch AS record_id FROM account_lines WHERE branch IS NOT NULL
    UNION SELECT branch FROM staff_members WHERE branch IS NOT NULL
),
f AS (SELECT * FROM attribute_values WHERE tablename = 'branches' AND field_name = 'Income Objective'),
firsts AS (SELECT record_id, min(value_id) AS value_id FROM f WHERE record_id IN (SELECT record_id FROM br) GROUP BY record_id),
missing AS (SELECT record_id FROM br WHERE record_id NOT IN (SELECT record_id FROM firsts))
SELECT * FROM attribute_values WHERE NOT (tablename = 'branches' AND field_name = 'Income Objective')
UNION ALL SELECT * FROM f WHERE record_id NOT IN (SELECT record_id FROM br)
UNION ALL SELECT value_id, 2, 'branches', 'Income Objective', record_id, 'CUL074' FROM firsts
UNION ALL SELECT ((SELECT max(value_id) FROM attribute_values) + row_number() OVER (ORDER BY record_id))::BIGINT,
                 2, 'branches', 'Income Objective', record_id, 'CUL074' FROM missing
"""

# Charge types' income codes move to the Subanalysis field (field id 5).
MIGRATION = ("Income Code", "Subanalysis", 5)


def migrate_attribute_job(spark: SparkSession, location: str) -> DataFrame:
    """Move charge-type Income Code values to Subanalysis where none exists, then drop Income Code."""
    ledger, _ = open_ledger(spark, location)
    old, new, field_id = MIGRATION
    return upkeep.migrate_attribute(ledger.attribute_values, old, new, field_id)


MIGRATE_ATTRIBUTE_SQL = """
WITH c AS (
    SELECT * FROM attribute_values o
    WHERE o.tablename = 'account_debit_types' AND o.field_name = 'Income Code'
      AND o.record_id NOT IN (SELECT record_id FROM attribute_values
                              WHERE tablename = 'account_debit_types' AND field_name = 'Subanalysis')
)
SELECT * FROM attribute_values WHERE NOT (tablename = 'account_debit_types' AND field_name = 'Income Code')
UNION ALL
SELECT ((SELECT max(value_id) FROM attribute_values) + row_number() OVER (ORDER BY record_id, value))::BIGINT,
       5, 'account_debit_types', 'Subanalysis', record_id, value FROM c
"""
