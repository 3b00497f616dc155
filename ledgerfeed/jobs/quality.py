"""Data-quality jobs and validated batch loads of the extract."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerfeed.jobs.common import open_ledger
from ledgerfeed.operators import quality
from ledgerfeed.session import scratch_path
from ledgerfeed.sources.ledger import read_table


def dangling_offsets_job(spark: SparkSession, location: str) -> DataFrame:
    """Offsets that point at a missing credit or debit line."""
    ledger, _ = open_ledger(spark, location)
    return quality.dangling_offsets(ledger.account_offsets, ledger.account_lines)


DANGLING_OFFSETS_SQL = """
SELECT offset_id, credit_id, debit_id,
       CASE WHEN c.line_id IS NULL AND d.line_id IS NULL THEN 'both'
            WHEN c.line_id IS NULL THEN 'credit' ELSE 'debit' END AS missing
FROM account_offsets o
LEFT JOIN (SELECT DISTINCT line_id FROM account_lines) c ON c.line_id = o.credit_id
LEFT JOIN (SELECT DISTINCT line_id FROM account_lines) d ON d.line_id = o.debit_id
WHERE c.line_id IS NULL OR d.line_id IS NULL
"""


def duplicate_lines_job(spark: SparkSession, location: str) -> DataFrame:
    """Line ids the extract delivered more than once."""
    ledger, _ = open_ledger(spark, location)
    return quality.duplicate_lines(ledger.account_lines)


DUPLICATE_LINES_SQL = """
SELECT line_id, count(*) AS copies FROM account_lines GROUP BY line_id HAVING count(*) > 1
"""


def _run_dir(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def ingest_account_lines_job(spark: SparkSession, location: str) -> DataFrame:
    """Load the ledger extract under its schema: quarantine invalid rows, keep one row per line.

    Writes the clean table and the quarantine under a fresh run folder and
    returns the clean table as written.
    """
    lines = read_table(spark, location, "account_lines")
    valid, rejected = quality.split_valid_lines(lines)
    out = _run_dir(spark, "ingest-lines")
    rejected.write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    valid.write.mode("errorifexists").parquet(os.path.join(out, "account_lines"))
    return spark.read.parquet(os.path.join(out, "account_lines"))


INGEST_ACCOUNT_LINES_SQL = """
SELECT DISTINCT *, TRUE AS valid FROM account_lines WHERE (credit_type IS NULL) <> (debit_type IS NULL)
"""


def ingest_invoices_job(spark: SparkSession, location: str) -> DataFrame:
    """Load invoices with their order lines and adjustments; quarantine orphan children.

    Returns per invoice the order, unit and adjustment counts.
    """
    invoices = read_table(spark, location, "invoices")
    orders = read_table(spark, location, "invoice_orders")
    adjustments = read_table(spark, location, "invoice_adjustments")
    counts, orphans = quality.invoice_children(invoices, orders, adjustments)
    out = _run_dir(spark, "ingest-invoices")
    orphans.write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    return counts


INGEST_INVOICES_SQL = """
WITH o AS (
    SELECT invoice_id, count(*) AS n_orders,
           sum(CASE WHEN quantity IS NULL OR quantity = 0 THEN 1 WHEN quantity < 0 THEN 0 ELSE quantity END) AS n_units
    FROM invoice_orders GROUP BY invoice_id
),
a AS (SELECT invoice_id, count(*) AS n_adjustments FROM invoice_adjustments GROUP BY invoice_id)
SELECT i.invoice_id, i.invoice_number, coalesce(n_orders, 0)::BIGINT AS n_orders,
       coalesce(n_units, 0)::BIGINT AS n_units, coalesce(n_adjustments, 0)::BIGINT AS n_adjustments
FROM invoices i LEFT JOIN o USING (invoice_id) LEFT JOIN a USING (invoice_id)
"""
