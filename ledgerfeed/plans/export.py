"""Feed files and the incremental export.

``write_feed`` turns a journal or invoice feed into the receiver's format:
pipe-separated, CRLF-terminated text in which every defined field is quoted
(inner quotes doubled) and an undefined field is left bare; the invoice feed
starts with a header row.  Records are built as column expressions and written
with the text writer, because the CSV writer trims spaces, escapes quotes with
a backslash and writes NULL as "".

``send_feed`` sends chosen records in this order: it saves their keys with the name of
the file that they will go into, writes the file beside the keys, moves it to the sent
files in one step, and records the keys in the export ledger.  Whether a file was sent
can therefore be seen from the keys' own folder, whatever other files are called.  A run
that stopped after the move is completed by the next one.  So each recorded key is
in exactly one file, and no key is sent in two.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfeed.operators import selection, submissions
from ledgerfeed.operators.income import JOURNAL_COLUMNS
from ledgerfeed.operators.invoices import FEED_FIELDS
from ledgerfeed.plans import income_journal as income_plan
from ledgerfeed.plans import invoice_feed as invoice_plan
from ledgerfeed.session import materialize
from ledgerfeed.sources import files, schemas, versions
from ledgerfeed.sources.ledger import Ledger, ledger_versions
from ledgerfeed.sources.settings import Defaults, load_defaults

INCOME = "income"
INVOICES = "invoices"

DEFAULT_PREFIX = {INCOME: "LIB_INC_", INVOICES: "LIB_AP_"}
STAMP_FORMAT = {INCOME: "%Y%m%d%H%M%S", INVOICES: "%d%m%Y%H%M%S"}
RECORD_ID = {INCOME: "cashup_id", INVOICES: "invoice_id"}
LEDGER_KIND = {INCOME: submissions.CASHUP, INVOICES: submissions.INVOICE}
LINE_SEP = "\r\n"

#: The keys that a run selected, with the name and time of the file they go into.
SELECTED = "record_id bigint, record_key string, filename string, submitted_at timestamp_ntz, resent_from string"
#: In the folder of saved keys: the written file until it is sent, a mark that it was
#: written, and one that nothing is left to do.
WAITING, WRITTEN, SETTLED = "_feed.csv", "_WRITTEN", "_SETTLED"

#: Builds the feed of a kind from the ids of its records (column ``record_id``).
FeedBuilder = Callable[[str, DataFrame], DataFrame]


def feed_filename(kind: str, run_at: dt.datetime, prefix: str | None = None) -> str:
    """Prefix, 14-digit stamp and ``.csv``; the invoice stamp is day-first."""
    return f"{prefix or DEFAULT_PREFIX[kind]}{run_at.strftime(STAMP_FORMAT[kind])}.csv"


def quoted(c: Column) -> Column:
    """A field as the receiver reads it: quoted with inner quotes doubled; NULL bare."""
    text = c.cast("string")
    return F.when(text.isNull(), F.lit("")).otherwise(F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')))


def record_line(columns: list[str]) -> Column:
    return F.concat_ws("|", *[quoted(F.col(c)) for c in columns])


def feed_lines(df: DataFrame, kind: str) -> DataFrame:
    """Text lines of a feed with sort keys ``_k1, _k2, _k3``; invoices get a header line."""
    if kind == INCOME:
        return df.select(
            F.lit(1).alias("_k1"), F.col("seq").alias("_k2"), F.lit(0).alias("_k3"),
            record_line(JOURNAL_COLUMNS).alias("value"),
        )
    body = df.select(
        F.lit(1).alias("_k1"), F.col("invoice_id").alias("_k2"), F.col("record_no").alias("_k3"),
        record_line(FEED_FIELDS).alias("value"),
    )
    header_text = "|".join(f'"{name}"' for name in FEED_FIELDS)
    header = df.sparkSession.createDataFrame([(0, 0, 0, header_text)], "_k1 int, _k2 bigint, _k3 int, value string")
    body = body.withColumn("_k2", F.col("_k2").cast("bigint")).withColumn("_k3", F.col("_k3").cast("int"))
    return header.unionByName(body)


def _write_lines(df: DataFrame, kind: str, path: str) -> bool:
    """Write a feed as one file in feed order; none is made for a feed without records."""
    ordered = feed_lines(df, kind).orderBy("_k1", "_k2", "_k3").select("value")
    # a header alone is no feed
    return files.write_text_file(ordered, path, LINE_SEP, 2 if kind == INVOICES else 1)


def write_feed(df: DataFrame, kind: str, directory: str, run_at: dt.datetime, prefix: str | None = None) -> str | None:
    """Write a feed as one text file under ``directory``.

    Returns its path, or None when the feed has no records (no file is made).  A file
    that is there already is an error.
    """
    path = os.path.join(directory, feed_filename(kind, run_at, prefix))
    return path if _write_lines(df, kind, path) else None


@dataclass
class ExportResult:
    run_id: str
    files: dict[str, str | None] = field(default_factory=dict)
    runs_path: str | None = None
    status: str = "success"

    @property
    def found(self) -> dict[str, bool]:
        return {kind: path is not None for kind, path in self.files.items()}


def _select(ledger: Ledger, kind: str, start, end, only: DataFrame | None) -> DataFrame:
    """The unsent records of a run: ``record_id``, and ``record_key`` as the export ledger has it."""
    record_id = RECORD_ID[kind]
    if kind == INCOME:
        chosen, key = income_plan.select_cashups(ledger, start, end), F.col("cashup_id").cast("string")
    else:
        chosen, key = invoice_plan.select_invoices(ledger, start, end), F.col("invoice_number")
    if only is not None:
        chosen = chosen.join(only.select(record_id).distinct(), record_id, "left_semi")
    return chosen.select(F.col(record_id).cast("bigint").alias("record_id"), key.alias("record_key"))


def feeds_of(ledger: Ledger, defaults: Defaults) -> FeedBuilder:
    """Builds feeds from the ledger, reading what the wanted records need."""

    def build(kind: str, selected: DataFrame) -> DataFrame:
        ids = selected.select(F.col("record_id").alias(RECORD_ID[kind]))
        if kind == INCOME:
            return income_plan.run_income(ledger, defaults, exclude=False, only=ids).journal
        return invoice_plan.run_invoices(ledger, defaults, exclude=False, only=ids).records

    return build


def prepared_feeds(ledger: Ledger, defaults: Defaults, start: dt.date, end: dt.date) -> FeedBuilder:
    """Builds the feeds of scheduled runs over ``[start, end)`` from records prepared once.

    For many runs over a period: the ledger is read once, not once a run.  Journals are
    numbered for each run's own cashups.
    """
    run = income_plan.run_income(ledger, defaults, start, end)
    cashups = selection.assign_export_window(run.selected, "closed_at", defaults.weekdays)
    journal = income_plan.journal_of(run.summary, cashups, ledger, defaults, by=["run_date"])
    feeds = {
        INCOME: materialize(journal, "journals"),
        INVOICES: materialize(invoice_plan.run_invoices(ledger, defaults, start, end).records, "invoice-records"),
    }

    def build(kind: str, selected: DataFrame) -> DataFrame:
        return feeds[kind].join(selected.select(F.col("record_id").alias(RECORD_ID[kind])), RECORD_ID[kind], "left_semi")

    return build


def _selections(spark: SparkSession, out_dir: str, kind: str) -> list[str]:
    """The folders of saved keys, oldest first."""
    folder = os.path.join(out_dir, "selected", kind)
    return [os.path.join(folder, name) for name in files.names(spark, folder)]


def _was_sent(spark: SparkSession, saved_path: str) -> bool:
    return files.exists(spark, os.path.join(saved_path, WRITTEN)) and not files.exists(
        spark, os.path.join(saved_path, WAITING)
    )


def _record(ledger: Ledger, out_dir: str, kind: str, saved_path: str, submitted_by: str) -> None:
    """Record the saved keys as sent: new keys are added, keys sent again get their new file."""
    saved = ledger.spark.read.schema(SELECTED).parquet(saved_path)
    sent = saved.select("filename", "submitted_at", "resent_from").first()
    how = LEDGER_KIND[kind], sent["filename"], sent["submitted_at"], submitted_by
    folder, entries = ledger_versions(out_dir), ledger.export_ledger
    if sent["resent_from"] is not None:
        versions.publish_version(submissions.mark_resent(entries, saved, *how), folder)
    else:
        fresh = submissions.new_entries(entries, saved, *how)
        versions.publish_addition(fresh, folder, schemas.EXPORT_LEDGER, ledger.table("export_ledger"))


def complete_interrupted(ledger: Ledger, out_dir: str, submitted_by: str = "cron") -> None:
    """Record the keys of files that an interrupted run sent but did not get to record.

    Keys whose file was never sent stay unsent.
    """
    ledger, spark = ledger.in_export_dir(out_dir), ledger.spark
    for kind in (INCOME, INVOICES):
        for saved_path in reversed(_selections(spark, out_dir, kind)):
            if files.exists(spark, os.path.join(saved_path, SETTLED)):
                break  # each run settles the ones before it first
            if _was_sent(spark, saved_path):
                _record(ledger, out_dir, kind, saved_path, submitted_by)
            files.mark(spark, os.path.join(saved_path, SETTLED))


def sent_records(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """What exports to ``out_dir`` have sent: each record's id and key, its file and the time of the run."""
    sent = [path for path in _selections(spark, out_dir, kind) if _was_sent(spark, path)]
    return spark.read.schema(SELECTED).parquet(*sent) if sent else spark.createDataFrame([], SELECTED)


def send_feed(
    ledger: Ledger,
    out_dir: str,
    kind: str,
    selected: DataFrame,
    build: FeedBuilder,
    run_at: dt.datetime,
    prefix: str | None = None,
    submitted_by: str = "cron",
) -> str | None:
    """Send the ``selected`` records (record_id, record_key) in one file, then record them in the export ledger.

    Returns the file's path, or None for a feed without rows, which sends and records
    nothing.  Every selected record is recorded, even one without rows of its own.
    Records sent again name the file they were in (column ``resent_from``).
    """
    spark, filename = ledger.spark, feed_filename(kind, run_at, prefix)
    path = os.path.join(out_dir, "files", filename)
    number = len(_selections(spark, out_dir, kind)) + 1
    saved_path = os.path.join(out_dir, "selected", kind, f"{number:010d}")
    if files.exists(spark, path):
        if selected.isEmpty():
            return None
        raise FileExistsError(f"{path} was sent before: choose another run time")
    selected.select(
        "record_id",
        "record_key",
        F.lit(filename).alias("filename"),
        F.lit(run_at).cast("timestamp_ntz").alias("submitted_at"),
        F.col("resent_from") if "resent_from" in selected.columns else F.lit(None).cast("string").alias("resent_from"),
    ).write.parquet(saved_path)
    saved = spark.read.schema(SELECTED).parquet(saved_path)
    waiting = os.path.join(saved_path, WAITING)
    written = not saved.isEmpty() and _write_lines(build(kind, saved), kind, waiting)
    if written:
        files.mark(spark, os.path.join(saved_path, WRITTEN))
        files.move(spark, waiting, path)
        _record(ledger.in_export_dir(out_dir), out_dir, kind, saved_path, submitted_by)
    files.mark(spark, os.path.join(saved_path, SETTLED))
    return path if written else None


def _log_run(spark: SparkSession, path: str, run: tuple) -> None:
    """Append a run to the log, unless a repeated one is there already."""
    row = spark.createDataFrame([run], schemas.RUNS)
    if files.exists(spark, path):
        row = row.join(spark.read.schema(schemas.RUNS).parquet(path), ["run_id", "status"], "left_anti").select(*row.columns)
        if row.isEmpty():
            return
    row.write.mode("append").parquet(path)


def _run(ledger: Ledger, out_dir: str, run_at: dt.datetime, kinds: tuple[str, ...], send: Callable) -> ExportResult:
    """Send each kind's feed with ``send(kind)`` and log the run; a feed that fails does not stop the other."""
    result = ExportResult(run_at.strftime("%Y%m%d%H%M%S"), runs_path=os.path.join(out_dir, "runs"))
    failures = []
    for kind in kinds:
        try:
            result.files[kind] = send(kind)
        except Exception as failure:
            failures.append(failure)
    result.status = "failed" if failures else "success"
    found = result.found.get(INCOME, False), result.found.get(INVOICES, False)
    _log_run(ledger.spark, result.runs_path, (result.run_id, run_at, *found, result.status))
    if failures:
        raise failures[0]
    return result


def _prefix(defaults: Defaults, kind: str) -> str | None:
    return defaults.file_prefix_income if kind == INCOME else defaults.file_prefix_invoices


def export_incremental(
    ledger: Ledger,
    out_dir: str,
    run_at: dt.datetime,
    kinds: tuple[str, ...] = (INCOME, INVOICES),
    start=None,
    end=None,
    submitted_by: str = "cron",
    defaults: Defaults | None = None,
    only: dict[str, DataFrame] | None = None,
    build: FeedBuilder | None = None,
) -> ExportResult:
    """Export the unsent records of each kind, record them as sent and log the run.

    Files go to ``out_dir/files``, the selected keys to ``out_dir/selected``, what
    they add to the export ledger to ``out_dir/ledger`` and the run's row to
    ``out_dir/runs``.  What is unsent is judged by the export ledger as it is there, so
    repeating the call another day sends only what is new.  ``only`` maps a kind to
    the ids (cashup_id or invoice_id) it may export, ``build`` replaces building each
    feed from the ledger.  A feed that fails does not stop the other; its error is
    raised at the end.
    """
    ledger = ledger.in_export_dir(out_dir)
    defaults = defaults or load_defaults(ledger.plugin_settings)
    build = build or feeds_of(ledger, defaults)
    complete_interrupted(ledger, out_dir, submitted_by)

    def send(kind: str) -> str | None:
        selected = _select(ledger, kind, start, end, (only or {}).get(kind))
        return send_feed(ledger, out_dir, kind, selected, build, run_at, _prefix(defaults, kind), submitted_by)

    return _run(ledger, out_dir, run_at, kinds, send)


def resend_files(
    ledger: Ledger, out_dir: str, run_at: dt.datetime, rejected: DataFrame, defaults: Defaults | None = None
) -> ExportResult:
    """Send the records of ``rejected`` files (column ``filename``) again, in one new file a feed.

    The feeds are built from today's tables.  Entries of records that are sent again get
    the new file, others stay, such as those whose cashup or closed invoice is gone.
    """
    ledger = ledger.in_export_dir(out_dir)
    defaults = defaults or load_defaults(ledger.plugin_settings)
    complete_interrupted(ledger, out_dir)
    listed = materialize(ledger.export_ledger.join(rejected.distinct(), "filename", "left_semi"), "rejected")

    def send(kind: str) -> str | None:
        records = ledger.cashups if kind == INCOME else ledger.invoices.where("close_date is not null")
        again = submissions.records_of(records, listed, LEDGER_KIND[kind]).select(
            F.col(RECORD_ID[kind]).alias("record_id"), "record_key", F.col("filename").alias("resent_from")
        )
        return send_feed(ledger, out_dir, kind, again, feeds_of(ledger, defaults), run_at, _prefix(defaults, kind))

    return _run(ledger, out_dir, run_at, (INCOME, INVOICES), send)


def catch_up(
    ledger: Ledger, out_dir: str, first: dt.date, last: dt.date, at: dt.time = dt.time(2), defaults: Defaults | None = None
) -> list[dt.datetime]:
    """Make up the scheduled runs dated ``first`` to ``last``, in order, and return their times.

    Each run covers what its own night would have covered and reads what the runs before
    it sent.  After a stop, the same call goes on where it stopped: runs that the log
    has as finished are passed over, and of an unfinished one, feeds that were sent.
    """
    ledger, spark = ledger.in_export_dir(out_dir), ledger.spark
    defaults = defaults or load_defaults(ledger.plugin_settings)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    runs = [(day, window) for day in days if (window := nightly_window(day, defaults.weekdays))]
    complete_interrupted(ledger, out_dir)
    log = os.path.join(out_dir, "runs")
    finished = set()
    if files.exists(spark, log):
        wanted = [dt.datetime.combine(day, at).strftime("%Y%m%d%H%M%S") for day, _ in runs]
        logged = spark.read.schema(schemas.RUNS).parquet(log).where(F.col("run_id").isin(wanted) & (F.col("status") == "success"))
        finished = {r["run_at"] for r in logged.select("run_at").collect()}
    left = [(dt.datetime.combine(day, at), *window) for day, window in runs]
    left = [run for run in left if run[0] not in finished]
    if left:
        period = min(run[1] for run in left), max(run[2] for run in left)
        build = prepared_feeds(ledger, defaults, *period)
        # runs choose among the period's records, not among all there ever were
        cashups = selection.cashups_in_window(ledger.cashups, *period)
        invoices = selection.invoices_in_window(ledger.invoices, *period)
        ledger = ledger.with_table("cashups", materialize(cashups, "cashups")).with_table("invoices", materialize(invoices, "invoices"))
    for run_at, start, end in left:
        sent = [k for k in (INCOME, INVOICES)
                if files.exists(spark, os.path.join(out_dir, "files", feed_filename(k, run_at, _prefix(defaults, k))))]
        kinds = tuple(k for k in (INCOME, INVOICES) if k not in sent)
        export_incremental(ledger, out_dir, run_at, kinds, start, end, defaults=defaults, build=build)
    return [dt.datetime.combine(day, at) for day, _ in runs]


def nightly_window(run_date: dt.date, weekdays: list[int]) -> tuple[dt.date | None, dt.date] | None:
    """The window a scheduled run on ``run_date`` covers, or None on an unselected day.

    The window ends before ``run_date`` and starts on the previous selected
    weekday (0 = Sunday).  With one weekday it spans a week.
    """
    dow = (run_date.isoweekday()) % 7
    if dow not in weekdays:
        return None
    back = min(((dow - w - 1) % 7) + 1 for w in weekdays)
    return run_date - dt.timedelta(days=back), run_date
