"""Streaming jobs over the extract: the arrival-driven export and the ledger ingest."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerfeed.plans import export
from ledgerfeed.session import scratch_path
from ledgerfeed.streaming.export_stream import export_stream
from ledgerfeed.streaming.ingest import ingest_extract
from ledgerfeed.streaming.takings import uncashed_takings

FIRST_RUN_AT = dt.datetime(2026, 7, 1, 2, 0, 0)


def _run_dir(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def export_stream_job(spark: SparkSession, location: str) -> DataFrame:
    """Export the arriving cashups' journals, then the arriving closed invoices.

    Returns the export ledger after both streams have drained; it equals the
    ledger of a batch export over everything that arrived.
    """
    out = _run_dir(spark, "export-stream")
    for hours, kind in enumerate((export.INCOME, export.INVOICES)):
        run_at = FIRST_RUN_AT + dt.timedelta(hours=hours)
        sent = export_stream(spark, location, kind, os.path.join(out, "exports"), os.path.join(out, kind), first_run_at=run_at)
    return sent


def ledger_stream_ingest_job(spark: SparkSession, location: str) -> DataFrame:
    """Stream the account lines into a clean table with one row per line id."""
    out = _run_dir(spark, "ledger-ingest")
    return ingest_extract(spark, location, os.path.join(out, "account_lines"), os.path.join(out, "checkpoint"))


def uncashed_takings_job(spark: SparkSession, location: str) -> DataFrame:
    """The money in each till since its last cashup, once all account lines have streamed in."""
    return uncashed_takings(spark, location, _run_dir(spark, "takings"))


UNCASHED_TAKINGS_SQL = """
SELECT register_id, payment_type, count(*) AS lines, (-sum(amount))::DECIMAL(28,6) AS takings, max(posted_at) AS last_at
FROM (SELECT DISTINCT * FROM account_lines) l
WHERE register_id IS NOT NULL AND payment_type IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM cashups c WHERE c.register_id = l.register_id AND c.closed_at >= l.posted_at)
GROUP BY register_id, payment_type
"""

LEDGER_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM account_lines"
