"""Cashup sessions: which till closing each ledger line belongs to.

A line belongs to the first cashup of its register closing at or after it
(a line stamped exactly at the closing time belongs to that cashup; equal
closing times go to the lower cashup id).  Every cashup is a boundary, whether
or not it was already exported, so selection by window or ledger happens after
assignment.

This is a forward as-of join.  Windowing lines by register would put every
line of a busy register into one task, so instead the join is bucketed by
(register, day):

* the cashups of each register-day are gathered into a small sorted array
  (a till closes a handful of times a day at most);
* for each register-day that has lines, the first cashup of a strictly later
  day is found by a window over the register-day table, whose size is
  registers x days and does not grow with the number of lines;
* each line then makes a single equi-join to its own register-day row and
  picks the first same-day slot at or after its time, else the later-day one.

No pairs are emitted and no line group is gathered anywhere; a hot register
or day only makes that join key heavy, which adaptive execution splits.
Lines without a register belong to no cashup and skip the join entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_buckets(line_days: DataFrame, cashups: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Per (register_id, day): the day's cashup slots and the first later one.

    ``line_days`` holds distinct (register_id, day) pairs that have lines.  Slots hold the
    cashup's closing time, its id and the ``carry`` columns.
    """
    slot = F.struct("closed_at", "cashup_id", *(carry or []))
    cash_days = (
        cashups.withColumn("day", F.to_date("closed_at"))
        .groupBy("register_id", "day")
        .agg(F.collect_list(slot).alias("slots"), F.min(slot).alias("first_slot"))
    )
    days = line_days.select("register_id", "day", F.lit(True).alias("has_lines"))
    both = days.join(cash_days, ["register_id", "day"], "full_outer")
    later = (
        Window.partitionBy("register_id")
        .orderBy(F.col("day").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        both.withColumn("later_slot", F.last("first_slot", ignorenulls=True).over(later))
        .where(F.col("has_lines"))
        .select("register_id", "day", "slots", "later_slot")
    )


def assign_cashup_session(
    lines: DataFrame, cashups: DataFrame, carry: list[str] | None = None, dated: DataFrame | None = None
) -> DataFrame:
    """Add ``cashup_id``, ``cashup_closed_at`` and the cashup's ``carry`` columns to lines.

    ``lines`` needs register_id and posted_at.  Lines with no register, or
    with no cashup at or after them, get NULL.  The days that have lines are read from
    ``dated``: name the table that ``lines`` came from if they took work to prepare.
    """
    carry = carry or []
    on_till = lines.where(F.col("register_id").isNotNull())
    off_till = lines.where(F.col("register_id").isNull())

    keyed = on_till.withColumn("_day", F.to_date("posted_at"))
    days = (lines if dated is None else dated).where(F.col("register_id").isNotNull())
    line_days = days.select("register_id", F.to_date("posted_at").alias("day")).distinct()
    buckets = session_buckets(line_days, cashups, carry).withColumnRenamed("day", "_day")

    joined = keyed.join(buckets, ["register_id", "_day"], "left")
    same_day = F.array_min(F.filter("slots", lambda s: s["closed_at"] >= F.col("posted_at")))
    slot = F.coalesce(same_day, F.col("later_slot"))
    assigned = joined.withColumns(
        {"cashup_id": slot["cashup_id"], "cashup_closed_at": slot["closed_at"], **{c: slot[c] for c in carry}}
    ).drop("_day", "slots", "later_slot")

    unassigned = off_till.withColumns(
        {
            "cashup_id": F.lit(None).cast("bigint"),
            "cashup_closed_at": F.lit(None).cast("timestamp_ntz"),
            **{c: F.lit(None).cast(cashups.schema[c].dataType) for c in carry},
        }
    )
    return assigned.unionByName(unassigned)


def session_lines(lines: DataFrame, cashups: DataFrame, selected: DataFrame) -> DataFrame:
    """Lines of the ``selected`` cashups (a subset of ``cashups``), with cashup_id.

    All cashups are boundaries; only then is the selection applied.
    """
    assigned = assign_cashup_session(lines, cashups).where(F.col("cashup_id").isNotNull())
    return assigned.join(selected.select("cashup_id"), "cashup_id", "left_semi")
