"""The export ledger: what was sent, what is missing, and its upkeep.

The ledger holds one row per sent key and kind (``cashup`` keys are cashup ids
as text, ``invoice`` keys are invoice numbers).  Invoice numbers compare under
the host's collation, ignoring letter case and trailing spaces.  Updates return
the new ledger as a DataFrame; writing it is the caller's step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerfeed.functions.columns import normalised_number
from ledgerfeed.operators.numbering import ordered_index, sequence

CASHUP = "cashup"
INVOICE = "invoice"
# history rows are numbered within ranges of 2**HISTORY_ID_BITS entry ids
HISTORY_ID_BITS = 12


def ledger_keys(ledger: DataFrame, kind: str) -> DataFrame:
    """Sent keys of one kind, normalised for comparison (column ``_key``)."""
    rows = ledger.where(F.col("kind") == F.lit(kind))
    key = normalised_number("record_key") if kind == INVOICE else F.col("record_key")
    return rows.select(key.alias("_key")).distinct()


def record_key(df: DataFrame, kind: str):
    if kind == CASHUP:
        return F.col("cashup_id").cast("string")
    return normalised_number("invoice_number")


def exclude_submitted(df: DataFrame, ledger: DataFrame, kind: str) -> DataFrame:
    """Rows of ``df`` whose key was never sent (anti join, keys never collected)."""
    keyed = df.withColumn("_key", record_key(df, kind))
    return keyed.join(_sent_of(keyed, ledger, kind), "_key", "left_anti").drop("_key")


def _sent_of(keyed: DataFrame, ledger: DataFrame, kind: str) -> DataFrame:
    """Sent keys of one kind that ``keyed`` (column ``_key``) has: for few rows, the ledger is scanned but not shuffled."""
    key = normalised_number("record_key") if kind == INVOICE else F.col("record_key")
    sent = ledger.where(F.col("kind") == F.lit(kind)).select(key.alias("_key"))
    return sent.join(keyed.select("_key"), "_key", "left_semi")


def only_submitted(df: DataFrame, ledger: DataFrame, kind: str) -> DataFrame:
    keyed = df.withColumn("_key", record_key(df, kind))
    return keyed.join(ledger_keys(ledger, kind), "_key", "left_semi").drop("_key")


def records_of(df: DataFrame, entries: DataFrame, kind: str) -> DataFrame:
    """The rows of ``df`` that ledger ``entries`` of one kind name, each with the entry's record_key and filename."""
    norm = normalised_number if kind == INVOICE else F.col
    named = entries.where(F.col("kind") == F.lit(kind)).select(norm("record_key").alias("_key"), "record_key", "filename")
    return df.withColumn("_key", record_key(df, kind)).join(named, "_key").drop("_key")


def new_entries(
    ledger: DataFrame,
    keys: DataFrame,
    kind: str,
    filename: str,
    submitted_at: dt.datetime,
    submitted_by: str = "cron",
) -> DataFrame:
    """Entries for the ``keys`` (column ``record_key``) that are not yet in the ledger.

    New ``entry_id`` values continue after the ledger's largest id, numbered in key
    order; keys that the ledger has get none.
    """
    keyed = (
        keys.select("record_key")
        .where(F.col("record_key").isNotNull())
        .withColumn("_key", normalised_number("record_key") if kind == INVOICE else F.col("record_key"))
    )
    fresh = (
        # spellings of one invoice number that differ in case or trailing
        # space are one key; the first spelling is recorded
        keyed.groupBy("_key")
        .agg(F.min("record_key").alias("record_key"))
        .join(_sent_of(keyed, ledger, kind), "_key", "left_anti")
    )
    # the largest id so far is one number; fetching it keeps the new ids dense
    base = ledger.agg(F.max("entry_id").alias("m")).first()["m"] or 0
    # numbered in key order without gathering the keys in one task, since a
    # first run may mark a whole history
    ordered = ordered_index(fresh, "_rn", ["_key", "record_key"])
    return ordered.select(
        (F.lit(base) + F.col("_rn")).cast("bigint").alias("entry_id"),
        F.lit(kind).alias("kind"),
        "record_key",
        F.lit(submitted_at).cast("timestamp_ntz").alias("submitted_at"),
        F.lit(submitted_by).alias("submitted_by"),
        F.lit(filename).alias("filename"),
    )


def mark_submitted(
    ledger: DataFrame,
    keys: DataFrame,
    kind: str,
    filename: str,
    submitted_at: dt.datetime,
    submitted_by: str = "cron",
) -> DataFrame:
    """The ledger with ``keys`` recorded as sent; the first submission's details stay.

    Applying the same keys twice gives the same ledger.
    """
    return ledger.unionByName(new_entries(ledger, keys, kind, filename, submitted_at, submitted_by))


def mark_resent(
    ledger: DataFrame, keys: DataFrame, kind: str, filename: str, submitted_at: dt.datetime, submitted_by: str = "cron"
) -> DataFrame:
    """The ledger with the entries of ``keys`` (record_key, resent_from) moved to a new file; others stay as they are."""
    norm = normalised_number if kind == INVOICE else F.col
    again = keys.select(norm("record_key").alias("_key"), F.col("resent_from").alias("_from"), F.lit(True).alias("_again"))
    moved = {
        "submitted_at": F.lit(submitted_at).cast("timestamp_ntz"),
        "submitted_by": F.lit(submitted_by),
        "filename": F.lit(filename),
    }
    keyed = ledger.withColumns({"_key": F.when(F.col("kind") == F.lit(kind), norm("record_key")), "_from": F.col("filename")})
    joined = keyed.join(again.distinct(), ["_key", "_from"], "left")
    changed = {c: F.when(F.col("_again"), value).otherwise(F.col(c)) for c, value in moved.items()}
    return joined.withColumns(changed).select(*ledger.columns)


def clear_submitted(ledger: DataFrame, keys: DataFrame, kind: str) -> DataFrame:
    """Remove entries of ``kind`` whose key is in ``keys`` (column ``record_key``)."""
    norm = normalised_number if kind == INVOICE else F.col
    drop = keys.select(norm("record_key").alias("_key")).distinct()
    other = ledger.where(F.col("kind") != F.lit(kind))
    same = (
        ledger.where(F.col("kind") == F.lit(kind))
        .withColumn("_key", norm("record_key"))
        .join(drop, "_key", "left_anti")
        .drop("_key")
    )
    return other.unionByName(same)


def unsent_since(invoices: DataFrame, cashups: DataFrame, ledger: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Unsent closed invoices and cashups dated on or after ``as_of - days``.

    Columns: kind, record_id, record_date, sort_ts (no upper bound on dates).
    """
    since = as_of - dt.timedelta(days=days)
    inv = exclude_submitted(
        invoices.where(F.col("close_date") >= F.lit(since)), ledger, INVOICE
    ).select(
        F.lit(INVOICE).alias("kind"),
        F.col("invoice_id").alias("record_id"),
        F.col("close_date").alias("record_date"),
        F.col("close_date").cast("timestamp_ntz").alias("sort_ts"),
    )
    cash = exclude_submitted(
        cashups.where(F.to_date("closed_at") >= F.lit(since)), ledger, CASHUP
    ).select(
        F.lit(CASHUP).alias("kind"),
        F.col("cashup_id").alias("record_id"),
        F.to_date("closed_at").alias("record_date"),
        F.col("closed_at").alias("sort_ts"),
    )
    return inv.unionByName(cash)


def submission_gaps(invoices: DataFrame, cashups: DataFrame, ledger: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Counts of unsent invoices and cashups in the look-back, both kinds always present."""
    spark = invoices.sparkSession
    kinds = spark.createDataFrame([(INVOICE,), (CASHUP,)], "kind string")
    counts = unsent_since(invoices, cashups, ledger, as_of, days).groupBy("kind").agg(F.count(F.lit(1)).alias("unsent"))
    return kinds.join(counts, "kind", "left").select("kind", F.coalesce("unsent", F.lit(0)).cast("bigint").alias("unsent"))


def recent_unsubmitted(invoices: DataFrame, cashups: DataFrame, ledger: DataFrame, as_of: dt.date, days: int = 30, k: int = 10) -> DataFrame:
    """The ``k`` newest unsent records of each kind, ties broken by id."""
    rows = unsent_since(invoices, cashups, ledger, as_of, days)
    order = Window.partitionBy("kind").orderBy(F.col("sort_ts").desc(), F.col("record_id").desc())
    # the ranking is per kind over a look-back window: top-k keeps only k rows per task
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("kind", F.col("rank").cast("int"), "record_id", "record_date")


def submission_history(ledger: DataFrame) -> DataFrame:
    """Ledger rows with ``position`` 1.. per kind, newest first (ties by entry id).

    One export run stamps all its keys with one time, so rows are numbered
    within buckets of (submission time, range of entry ids); bucket offsets
    are summed per day and then across days.  No task holds a whole kind, a
    whole day or a whole run.
    """
    dated = ledger.withColumns(
        {"_day": F.to_date("submitted_at"), "_ids": F.shiftright(F.col("entry_id"), HISTORY_ID_BITS)}
    )
    # newest day first, and a day without a time last
    newest_first = F.coalesce(-F.unix_date(F.col("_day")), F.lit(2**31 - 1))
    numbered = sequence(
        dated,
        "position",
        by=["kind"],
        buckets=["_day", "submitted_at", "_ids"],
        bucket_order=[
            F.col("_day").desc_nulls_last(), F.col("submitted_at").desc_nulls_last(), F.col("_ids").desc()
        ],
        row_order=[F.col("submitted_at").desc_nulls_last(), F.col("entry_id").desc()],
        coarse=[newest_first],
    )
    return numbered.select(*ledger.columns, F.col("position").cast("int").alias("position"))


def runs_status(runs: DataFrame) -> DataFrame:
    """Label a run: failed, processed (something found) or nothing to process."""
    return runs.withColumn(
        "outcome",
        F.when(~F.col("status").eqNullSafe(F.lit("success")), F.lit("failed"))
        .when(F.col("income_found") | F.col("invoices_found"), F.lit("processed"))
        .otherwise(F.lit("nothing to process")),
    )


def latest_runs(runs: DataFrame) -> DataFrame:
    """The latest run, and the latest run that found income or invoices."""
    labelled = runs_status(runs)
    order = Window.partitionBy("which").orderBy(F.col("run_at").desc(), F.col("run_id").desc())
    latest = labelled.withColumn("which", F.lit("latest"))
    found = labelled.where(F.col("income_found") | F.col("invoices_found")).withColumn("which", F.lit("latest with results"))
    both = latest.unionByName(found)
    return (
        both.withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") == 1)
        .select("which", "run_id", "run_at", "income_found", "invoices_found", "outcome")
    )
