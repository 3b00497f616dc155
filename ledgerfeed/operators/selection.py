"""Selections over the ledger: which lines are income, payouts, surpluses and
deficits, and which cashups and invoices fall in a reporting window.

Filters run before de-duplication so that they reach the Parquet scan; the
extract repeats some rows exactly, and since copies are identical, filtering
first and then keeping one row per ``line_id`` gives the same rows as the
other order at a fraction of the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfeed.functions.columns import ilike_contains, is_blank, or_default

#: In the description of payments made online, in any letter case.
ONLINE_MARKER = "Pay360"
#: What postings need of a ledger line, apart from whether it was paid online.
LINE_COLUMNS = [
    "line_id", "register_id", "posted_at", "amount", "credit_type", "debit_type", "payment_type", "branch", "manager_id",
]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``; the extract's repeated rows are exact copies."""
    return lines.dropDuplicates(["line_id"])


def paid_online() -> Column:
    return F.coalesce(ilike_contains("description", ONLINE_MARKER), F.lit(False))


def posting_columns(lines: DataFrame, *more: str) -> DataFrame:
    """The lines, copies included, with LINE_COLUMNS, ``online`` and any ``more`` columns.

    The flag stands for the description, which can be long, so no text is shuffled or written.
    """
    return lines.select(*LINE_COLUMNS, *more, paid_online().alias("online"))


def posting_lines(lines: DataFrame, *more: str) -> DataFrame:
    """Distinct lines with the columns of ``posting_columns``."""
    return distinct_lines(posting_columns(lines, *more))


def income_condition(online: Column | None = None) -> Column:
    """Till payments that count as income.

    A credit (debit type NULL, credit type set but not a surplus) with a payment
    type and a negative amount that was not paid ``online`` (by default judged by
    the description).
    """
    return (
        F.col("debit_type").isNull()
        & F.col("credit_type").isNotNull()
        & (F.col("credit_type") != F.lit("CASHUP_SURPLUS"))
        & F.col("payment_type").isNotNull()
        & (F.col("amount") < 0)
        & ~(paid_online() if online is None else online)
    )


def income_lines(lines: DataFrame) -> DataFrame:
    """Distinct income payment lines (see ``income_condition``)."""
    return distinct_lines(lines.where(income_condition()))


def payout_condition() -> Column:
    return (F.col("debit_type") == F.lit("PAYOUT")) & F.col("credit_type").isNull() & (F.col("amount") > 0)


def payout_lines(lines: DataFrame) -> DataFrame:
    """Distinct payout debits: cash handed back to a patron at the till."""
    return distinct_lines(lines.where(payout_condition()))


def surplus_condition() -> Column:
    return (F.col("credit_type") == F.lit("CASHUP_SURPLUS")) & F.col("debit_type").isNull() & (F.col("amount") < 0)


def deficit_condition() -> Column:
    return (F.col("debit_type") == F.lit("CASHUP_DEFICIT")) & F.col("credit_type").isNull() & (F.col("amount") > 0)


def _till_difference_postings(lines: DataFrame, kind: str, direction: str) -> DataFrame:
    branch = or_default("branch", "UNKNOWN")
    return lines.select(
        "line_id",
        "register_id",
        "posted_at",
        branch.alias("credit_branch"),
        branch.alias("debit_branch"),
        F.lit(kind).alias("credit_type"),
        F.lit(kind).alias("debit_type"),
        or_default("payment_type", "CASH").alias("payment_type"),
        F.lit(direction).alias("direction"),
        F.abs("amount").alias("gross"),
    )


def surplus_postings(lines: DataFrame) -> DataFrame:
    """Till surpluses as income postings; they use no offsets."""
    return _till_difference_postings(distinct_lines(lines.where(surplus_condition())), "CASHUP_SURPLUS", "INCOME")


def deficit_postings(lines: DataFrame) -> DataFrame:
    """Till deficits as postings with direction DEFICIT (negated by the journal)."""
    return _till_difference_postings(distinct_lines(lines.where(deficit_condition())), "CASHUP_DEFICIT", "DEFICIT")


def _as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def in_day_window(ts: Column, start: dt.date | str | None, end: dt.date | str | None) -> Column:
    """Half-open whole-day window on a timestamp: start 00:00 <= ts < end 00:00."""
    cond = F.lit(True)
    start, end = _as_date(start), _as_date(end)
    if start is not None:
        cond = cond & (ts >= F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (ts < F.lit(dt.datetime.combine(end, dt.time())).cast("timestamp_ntz"))
    return cond


def cashups_in_window(cashups: DataFrame, start=None, end=None) -> DataFrame:
    """Cashups closed in the whole-day window; the lines' own dates play no part."""
    return cashups.where(in_day_window(F.col("closed_at"), start, end))


def invoices_in_window(invoices: DataFrame, start=None, end=None) -> DataFrame:
    """Closed invoices with ``start <= close_date < end``; open ones never match."""
    cond = F.col("close_date").isNotNull()
    start, end = _as_date(start), _as_date(end)
    if start is not None:
        cond = cond & (F.col("close_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("close_date") < F.lit(end))
    return invoices.where(cond)


def assign_export_window(df: DataFrame, date_col: str, weekdays: list[int]) -> DataFrame:
    """Tag each record with the export period its date falls in.

    Weekdays run 0 (Sunday) to 6.  An export on a selected day covers the
    previous selected day through yesterday, so a record dated ``d`` belongs to
    the period that starts on the latest selected day on or before ``d`` and is
    sent on ``run_date``, the first selected day strictly after ``d``.
    Adds record_date, period_start, period_end, run_date.
    """
    d = F.to_date(F.col(date_col))
    if not weekdays:
        empty = F.lit(None).cast("date")
        return df.withColumns(
            {"record_date": d, "period_start": empty, "period_end": empty, "run_date": empty}
        )
    dow = F.dayofweek(d) - 1
    days = F.array(*[F.lit(int(w)) for w in sorted(set(weekdays))])
    back = F.array_min(F.transform(days, lambda w: F.pmod(dow - w, F.lit(7))))
    ahead = F.array_min(F.transform(days, lambda w: F.pmod(w - dow - 1, F.lit(7)) + 1))
    run_date = F.date_add(d, ahead)
    return df.withColumns(
        {
            "record_date": d,
            "period_start": F.date_sub(d, back),
            "period_end": F.date_sub(run_date, 1),
            "run_date": run_date,
        }
    )


__all__ = [
    "assign_export_window",
    "cashups_in_window",
    "deficit_postings",
    "distinct_lines",
    "income_condition",
    "income_lines",
    "invoices_in_window",
    "is_blank",
    "payout_lines",
    "surplus_postings",
]
