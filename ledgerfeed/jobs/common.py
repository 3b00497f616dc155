"""Shared helpers for the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfeed.operators.selection import posting_lines
from ledgerfeed.sources.ledger import Ledger, read_ledger
from ledgerfeed.sources.settings import Defaults, load_defaults


def open_ledger(spark: SparkSession, location: str) -> tuple[Ledger, Defaults]:
    ledger = read_ledger(spark, location)
    return ledger, load_defaults(ledger.plugin_settings)


def lines_of(ledger: Ledger, *more: str) -> DataFrame:
    return posting_lines(ledger.account_lines, *more)


def known_branches(ledger: Ledger) -> DataFrame:
    """Distinct non-NULL branches named by ledger lines or staff."""
    return (
        ledger.account_lines.select("branch")
        .unionByName(ledger.staff_members.select("branch"))
        .where(F.col("branch").isNotNull())
        .distinct()
    )


# SQL building blocks shared by the statements that state the jobs' results (DuckDB dialect).
DISTINCT_LINES_SQL = "SELECT DISTINCT * FROM account_lines"

INCOME_CONDITION_SQL = """
    debit_type IS NULL AND credit_type IS NOT NULL AND credit_type <> 'CASHUP_SURPLUS'
    AND payment_type IS NOT NULL AND amount < 0
    AND (description IS NULL OR NOT contains(lower(description), 'pay360'))
"""

SESSION_SQL = """
    SELECT l.*, c.cashup_id, c.closed_at AS cashup_closed_at
    FROM (SELECT DISTINCT * FROM account_lines) l
    LEFT JOIN (
        SELECT line_id, cashup_id, closed_at FROM (
            SELECT l2.line_id, c2.cashup_id, c2.closed_at,
                   row_number() OVER (PARTITION BY l2.line_id ORDER BY c2.closed_at, c2.cashup_id) AS rn
            FROM (SELECT DISTINCT line_id, register_id, posted_at FROM account_lines) l2
            JOIN cashups c2 ON c2.register_id = l2.register_id AND c2.closed_at >= l2.posted_at
        ) WHERE rn = 1
    ) c USING (line_id)
"""

VAT_LABEL_SQL = """
    CASE {letter} WHEN 'S' THEN 'STANDARD' WHEN 'Z' THEN 'ZERO' WHEN 'E' THEN 'EXEMPT'
         ELSE 'OUT OF SCOPE' END
"""

STORED_CHARGE_VAT_SQL = """
    SELECT record_id AS debit_type, arg_min(value, value_id) AS vat_letter
    FROM attribute_values
    WHERE tablename = 'account_debit_types' AND field_name = 'VAT Code'
    GROUP BY record_id
"""


def setting_sql(key: str) -> str:
    return f"(SELECT setting_value FROM plugin_settings WHERE setting_key = '{key}')"
