"""Export-tracking jobs: windows, unsent records, the ledger, files and runs."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfeed.jobs.common import open_ledger
from ledgerfeed.operators import selection, submissions
from ledgerfeed.plans import export
from ledgerfeed.plans.income_journal import income_journal
from ledgerfeed.plans.invoice_feed import invoice_feed
from ledgerfeed.session import scratch_path
from ledgerfeed.sources.ledger import ledger_versions, read_ledger
from ledgerfeed.sources.versions import publish_version

JUNE_2025 = (dt.date(2025, 6, 1), dt.date(2025, 7, 1))
MARCH_2025 = (dt.date(2025, 3, 1), dt.date(2025, 4, 1))
JUNE_2026 = (dt.date(2026, 6, 1), dt.date(2026, 7, 1))
REJECTED = (dt.date(2026, 5, 1), dt.date(2026, 5, 8))
AS_OF = dt.date(2026, 6, 30)
RUN_AT = dt.datetime(2026, 7, 1, 2, 0, 0)


def _run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the shared checkpoint folder."""
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def cashups_in_window_job(spark: SparkSession, location: str, start=JUNE_2025[0], end=JUNE_2025[1]) -> DataFrame:
    """Cashups closed in a window of whole days (default June 2025)."""
    ledger, _ = open_ledger(spark, location)
    return selection.cashups_in_window(ledger.cashups, start, end).select("cashup_id", "register_id", "closed_at")


CASHUPS_IN_WINDOW_SQL = """
SELECT cashup_id, register_id, closed_at FROM cashups
WHERE closed_at >= TIMESTAMP '2025-06-01 00:00:00' AND closed_at < TIMESTAMP '2025-07-01 00:00:00'
"""


def exclude_submitted_cashups_job(spark: SparkSession, location: str) -> DataFrame:
    """Cashups not yet in the export ledger."""
    ledger, _ = open_ledger(spark, location)
    return submissions.exclude_submitted(ledger.cashups, ledger.export_ledger, submissions.CASHUP).select(
        "cashup_id", "register_id", "closed_at"
    )


EXCLUDE_SUBMITTED_CASHUPS_SQL = """
SELECT cashup_id, register_id, closed_at FROM cashups c
WHERE NOT EXISTS (SELECT 1 FROM export_ledger e WHERE e.kind = 'cashup' AND e.record_key = c.cashup_id::VARCHAR)
"""


def assign_export_window_job(spark: SparkSession, location: str) -> DataFrame:
    """Each cashup's export period and run date under the export weekdays setting."""
    ledger, defaults = open_ledger(spark, location)
    tagged = selection.assign_export_window(ledger.cashups, "closed_at", defaults.weekdays)
    return tagged.select("cashup_id", "record_date", "period_start", "period_end", "run_date")


def assign_export_window_sql(weekdays: list[int]) -> str:
    days = ", ".join(str(d) for d in sorted(set(weekdays)))
    return f"""
WITH d AS (SELECT cashup_id, closed_at::DATE AS record_date, dayofweek(closed_at::DATE) AS dow FROM cashups),
w AS (SELECT unnest([{days}]) AS wd),
b AS (
    SELECT cashup_id, record_date, min((dow - wd + 7) % 7) AS back, min(((wd - dow - 1 + 14) % 7) + 1) AS ahead
    FROM d, w GROUP BY cashup_id, record_date
)
SELECT cashup_id, record_date, (record_date - back::INT) AS period_start,
       (record_date + ahead::INT - 1) AS period_end, (record_date + ahead::INT) AS run_date
FROM b
"""


# The shipped export weekdays are Monday to Friday.
ASSIGN_EXPORT_WINDOW_SQL = assign_export_window_sql([1, 2, 3, 4, 5])


def submission_gaps_job(spark: SparkSession, location: str, as_of: dt.date = AS_OF, days: int = 30) -> DataFrame:
    """Counts of closed invoices and cashups in the look-back that were never sent."""
    ledger, _ = open_ledger(spark, location)
    return submissions.submission_gaps(ledger.invoices, ledger.cashups, ledger.export_ledger, as_of, days)


UNSENT_SINCE_SQL = """
WITH inv AS (
    SELECT 'invoice' AS kind, invoice_id AS record_id, close_date AS record_date, close_date::TIMESTAMP AS sort_ts
    FROM invoices i WHERE close_date >= DATE '2026-05-31' AND NOT EXISTS (
        SELECT 1 FROM export_ledger e WHERE e.kind = 'invoice' AND lower(rtrim(e.record_key)) = lower(rtrim(i.invoice_number)))
),
cash AS (
    SELECT 'cashup' AS kind, cashup_id AS record_id, closed_at::DATE AS record_date, closed_at AS sort_ts
    FROM cashups c WHERE closed_at::DATE >= DATE '2026-05-31' AND NOT EXISTS (
        SELECT 1 FROM export_ledger e WHERE e.kind = 'cashup' AND e.record_key = c.cashup_id::VARCHAR)
)
SELECT * FROM inv UNION ALL SELECT * FROM cash
"""

SUBMISSION_GAPS_SQL = f"""
SELECT k.kind, coalesce(n, 0)::BIGINT AS unsent
FROM (SELECT 'invoice' AS kind UNION ALL SELECT 'cashup') k
LEFT JOIN (SELECT kind, count(*) AS n FROM ({UNSENT_SINCE_SQL}) GROUP BY kind) c USING (kind)
"""


def recent_unsubmitted_job(spark: SparkSession, location: str, as_of: dt.date = AS_OF, days: int = 30, k: int = 10) -> DataFrame:
    """The ``k`` newest unsent invoices and cashups from the look-back."""
    ledger, _ = open_ledger(spark, location)
    return submissions.recent_unsubmitted(ledger.invoices, ledger.cashups, ledger.export_ledger, as_of, days, k)


RECENT_UNSUBMITTED_SQL = f"""
SELECT kind, rank::INT AS rank, record_id, record_date FROM (
    SELECT kind, record_id, record_date,
           row_number() OVER (PARTITION BY kind ORDER BY sort_ts DESC, record_id DESC) AS rank
    FROM ({UNSENT_SINCE_SQL})
) WHERE rank <= 10
"""


def submission_history_job(spark: SparkSession, location: str) -> DataFrame:
    """The export ledger, newest first within each kind."""
    ledger, _ = open_ledger(spark, location)
    return submissions.submission_history(ledger.export_ledger)


SUBMISSION_HISTORY_SQL = """
SELECT *, (row_number() OVER (PARTITION BY kind ORDER BY submitted_at DESC, entry_id DESC))::INT AS position
FROM export_ledger
"""


def _publish_ledger(spark: SparkSession, location: str, new_ledger: DataFrame, export_dir: str) -> DataFrame:
    """Make ``new_ledger`` the current export ledger of ``export_dir``, and read it as the next run will."""
    publish_version(new_ledger, ledger_versions(export_dir))
    return read_ledger(spark, location, export_dir).export_ledger


def mark_submitted_job(spark: SparkSession, location: str, start=JUNE_2025[0], end=JUNE_2025[1],
                       run_at: dt.datetime = RUN_AT, export_dir: str | None = None) -> DataFrame:
    """Record cashups closed in the window as sent; first submissions stay.

    Name the ``export_dir`` of your exports to update their ledger; by default
    the extract's ledger is the start and a fresh folder takes the result.
    """
    export_dir = export_dir or _run_dir(spark, "mark-submitted")
    ledger = read_ledger(spark, location, export_dir)
    keys = selection.cashups_in_window(ledger.cashups, start, end).select(
        F.col("cashup_id").cast("string").alias("record_key")
    )
    filename = export.feed_filename(export.INCOME, run_at)
    marked = submissions.mark_submitted(ledger.export_ledger, keys, submissions.CASHUP, filename, run_at, "cron")
    return _publish_ledger(spark, location, marked, export_dir)


def clear_submitted_job(spark: SparkSession, location: str, start=MARCH_2025[0], end=MARCH_2025[1],
                        export_dir: str | None = None) -> DataFrame:
    """Remove the ledger entries of cashups closed in the window so they can be sent again.

    ``export_dir`` is as for ``mark_submitted_job``.
    """
    export_dir = export_dir or _run_dir(spark, "clear-submitted")
    ledger = read_ledger(spark, location, export_dir)
    keys = selection.cashups_in_window(ledger.cashups, start, end).select(
        F.col("cashup_id").cast("string").alias("record_key")
    )
    cleared = submissions.clear_submitted(ledger.export_ledger, keys, submissions.CASHUP)
    return _publish_ledger(spark, location, cleared, export_dir)


CLEAR_SUBMITTED_SQL = """
SELECT * FROM export_ledger e
WHERE NOT (e.kind = 'cashup' AND e.record_key IN (
    SELECT cashup_id::VARCHAR FROM cashups
    WHERE closed_at >= TIMESTAMP '2025-03-01 00:00:00' AND closed_at < TIMESTAMP '2025-04-01 00:00:00'))
"""


def _written_lines(spark: SparkSession, path: str | None) -> DataFrame:
    schema = "file string, line string"
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.option("lineSep", export.LINE_SEP).text(path).select(
        F.lit(os.path.basename(path)).alias("file"), F.col("value").alias("line")
    )


def write_income_file_job(spark: SparkSession, location: str, run_at: dt.datetime = RUN_AT) -> DataFrame:
    """Write the unsent income journal as the receiver's text file and read its lines back."""
    ledger, defaults = open_ledger(spark, location)
    journal = income_journal(ledger, defaults, exclude=True)
    path = export.write_feed(journal, export.INCOME, _run_dir(spark, "income-file"), run_at, defaults.file_prefix_income)
    return _written_lines(spark, path)


def write_invoice_file_job(spark: SparkSession, location: str, run_at: dt.datetime = RUN_AT) -> DataFrame:
    """Write the unsent invoice feed, header row first, and read its lines back."""
    ledger, defaults = open_ledger(spark, location)
    feed = invoice_feed(ledger, defaults, exclude=True)
    path = export.write_feed(feed, export.INVOICES, _run_dir(spark, "invoice-file"), run_at, defaults.file_prefix_invoices)
    return _written_lines(spark, path)


def _export_job(spark: SparkSession, location: str, kinds: tuple[str, ...], run_at: dt.datetime,
                start=None, end=None) -> DataFrame:
    ledger, defaults = open_ledger(spark, location)
    out_dir = _run_dir(spark, "export")
    export.export_incremental(ledger, out_dir, run_at, kinds, start, end, "cron", defaults)
    return ledger.in_export_dir(out_dir).export_ledger.where(F.col("submitted_at") == F.lit(run_at).cast("timestamp_ntz"))


def export_income_incremental_job(spark: SparkSession, location: str, run_at: dt.datetime = RUN_AT,
                                  start=JUNE_2025[0], end=JUNE_2025[1]) -> DataFrame:
    """Export the journal of the window's unsent cashups, mark the cashups sent, log the run.

    Returns the ledger entries the run added.
    """
    return _export_job(spark, location, (export.INCOME,), run_at, start, end)


def export_invoices_incremental_job(spark: SparkSession, location: str, run_at: dt.datetime = RUN_AT,
                                    start=JUNE_2025[0], end=JUNE_2025[1]) -> DataFrame:
    """Export the window's unsent closed invoices, mark the numbers sent, log the run."""
    return _export_job(spark, location, (export.INVOICES,), run_at, start, end)


def nightly_export_job(spark: SparkSession, location: str, run_at: dt.datetime = RUN_AT) -> DataFrame:
    """The scheduled run: on a selected weekday, both feeds since the previous selected day.

    Returns the one run-log row (no row on a day that is not selected).
    """
    ledger, defaults = open_ledger(spark, location)
    window = export.nightly_window(run_at.date(), defaults.weekdays)
    out_dir = _run_dir(spark, "nightly")
    if window is None:
        return spark.createDataFrame([], export.schemas.RUNS)
    start, end = window
    result = export.export_incremental(ledger, out_dir, run_at, (export.INCOME, export.INVOICES), start, end, "cron", defaults)
    return spark.read.parquet(result.runs_path)


def catch_up_exports_job(spark: SparkSession, location: str, first: dt.date = JUNE_2026[0], last: dt.date = JUNE_2026[1],
                         export_dir: str | None = None) -> DataFrame:
    """Make up the scheduled exports missed from ``first`` to ``last``: what each run sent, and in which files.

    Name the ``export_dir`` of your exports to go on from what they sent; calling the job
    again after a stop resumes there.
    """
    export_dir = export_dir or _run_dir(spark, "catch-up")
    ledger, defaults = open_ledger(spark, location)
    times = export.catch_up(ledger, export_dir, first, last, defaults=defaults)
    result = spark.createDataFrame([(t,) for t in times], "run_at timestamp_ntz")
    for kind, count, name in ((export.INCOME, "cashups", "income_file"), (export.INVOICES, "invoices", "invoice_file")):
        sent = export.sent_records(spark, export_dir, kind).groupBy(F.col("submitted_at").alias("run_at")).agg(
            F.count("*").alias(count), F.first("filename").alias(name)
        )
        result = result.join(sent, "run_at", "left").withColumn(count, F.coalesce(count, F.lit(0)).cast("bigint"))
    return result


def resend_rejected_files_job(spark: SparkSession, location: str, start: dt.date = REJECTED[0], end: dt.date = REJECTED[1],
                              run_at: dt.datetime = RUN_AT, export_dir: str | None = None) -> DataFrame:
    """Send the records of files submitted in ``[start, end)`` again in new files, and return the export ledger."""
    export_dir = export_dir or _run_dir(spark, "resend")
    ledger = read_ledger(spark, location, export_dir)
    rejected = ledger.export_ledger.where(selection.in_day_window(F.col("submitted_at"), start, end)).select("filename")
    export.resend_files(ledger, export_dir, run_at, rejected)
    return ledger.export_ledger


MARK_SUBMITTED_SQL = """
WITH k AS (
    SELECT DISTINCT cashup_id::VARCHAR AS record_key FROM cashups
    WHERE closed_at >= TIMESTAMP '2025-06-01 00:00:00' AND closed_at < TIMESTAMP '2025-07-01 00:00:00'
),
fresh AS (
    SELECT record_key FROM k
    WHERE record_key NOT IN (SELECT record_key FROM export_ledger WHERE kind = 'cashup')
)
SELECT * FROM export_ledger
UNION ALL
SELECT ((SELECT max(entry_id) FROM export_ledger) + row_number() OVER (ORDER BY record_key))::BIGINT AS entry_id,
       'cashup' AS kind, record_key, TIMESTAMP '2026-07-01 02:00:00' AS submitted_at, 'cron' AS submitted_by,
       'LIB_INC_20260701020000.csv' AS filename
FROM fresh
"""
