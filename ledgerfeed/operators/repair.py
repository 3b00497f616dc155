"""Branch repairs applied to the ledger before posting.

Both are pure: they return repaired lines and never rewrite the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfeed.operators.selection import distinct_lines, posting_lines


def kiosk_repair_needed():
    return F.col("branch").isNull() & F.col("payment_type").startswith("SIP")


def backfill_kiosk_branch(lines: DataFrame, staff: DataFrame) -> DataFrame:
    """Self-service (``SIP..``) lines without a branch take their manager's branch.

    Adds ``repaired``: true exactly when a NULL branch became non-NULL.  Only NULL
    counts as missing, so a stored '' is kept.  The staff table is a dimension,
    small enough that the planner broadcasts it.
    """
    managers = staff.select(F.col("staff_id").alias("_staff_id"), F.col("branch").alias("_staff_branch"))
    joined = lines.join(managers, lines["manager_id"] == managers["_staff_id"], "left")
    fixed = F.when(kiosk_repair_needed(), F.col("_staff_branch")).otherwise(F.col("branch"))
    return (
        joined.withColumn("repaired", F.col("branch").isNull() & fixed.isNotNull())
        .withColumn("branch", fixed)
        .drop("_staff_id", "_staff_branch")
    )


def debit_branch_candidates(lines: DataFrame, offsets: DataFrame, credit_lines: DataFrame | None = None) -> DataFrame:
    """Per debit without a branch, the branch of the credit on its lowest offset.

    Only offsets of debits that need a branch take part, and only credits that
    have one; the choice is a partial aggregation by debit, so a debit with many
    payments is combined map-side.  ``credit_lines`` (default ``lines``) are the
    kiosk-repaired lines that may sit on the credit side.
    """
    needing = lines.where(F.col("debit_type").isNotNull() & F.col("branch").isNull()).select(
        F.col("line_id").alias("debit_id")
    )
    credit_lines = lines if credit_lines is None else credit_lines
    credits = credit_lines.where(F.col("branch").isNotNull()).select(
        F.col("line_id").alias("credit_id"), F.col("branch").alias("credit_branch")
    )
    links = offsets.select("offset_id", "credit_id", "debit_id").join(needing, "debit_id", "left_semi")
    return (
        links.join(credits, "credit_id")
        .groupBy("debit_id")
        .agg(F.min_by("credit_branch", "offset_id").alias("backfill_branch"))
    )


def backfill_debit_branch(lines: DataFrame, offsets: DataFrame, credit_lines: DataFrame | None = None) -> DataFrame:
    """Debits without a branch take the branch of a credit that pays them.

    ``lines`` are distinct and already kiosk-repaired.  Among several credits the
    one on the lowest offset id wins; with none the branch stays NULL.
    """
    return _take_backfill(lines, debit_branch_candidates(lines, offsets, credit_lines))


def _take_backfill(lines: DataFrame, best: DataFrame) -> DataFrame:
    joined = lines.join(best, lines["line_id"] == best["debit_id"], "left")
    branch = F.when(
        F.col("debit_type").isNotNull() & F.col("branch").isNull(), F.col("backfill_branch")
    ).otherwise(F.col("branch"))
    return joined.withColumn("branch", branch).drop("debit_id", "backfill_branch")


def repair_branches(lines: DataFrame, staff: DataFrame, offsets: DataFrame) -> DataFrame:
    """Kiosk repair, then debit repair; ``lines`` may hold copies, the result has none.

    Copies don't change which credit pays a debit, so the candidates are filtered at the
    scan, and lines are shuffled only once, to keep one of each.
    """
    kiosk = backfill_kiosk_branch(lines, staff).drop("repaired")
    return _take_backfill(distinct_lines(kiosk), debit_branch_candidates(kiosk, offsets))


def repair_subset(chosen: DataFrame, ledger_lines: DataFrame, staff: DataFrame, offsets: DataFrame) -> DataFrame:
    """Repaired branches for the ``chosen`` distinct lines only.

    Gives the same branches as repairing the whole ledger, but reads from
    ``ledger_lines`` only the credits on the offsets of those debits that lack a branch.  Their
    ids are a semi-join, so the full ledger is scanned but never shuffled.
    """
    chosen = backfill_kiosk_branch(chosen, staff).drop("repaired")
    needing = chosen.where(F.col("debit_type").isNotNull() & F.col("branch").isNull()).select(
        F.col("line_id").alias("debit_id")
    )
    links = offsets.join(needing, "debit_id", "left_semi")
    credit_ids = links.select(F.col("credit_id").alias("line_id")).distinct()
    credits = backfill_kiosk_branch(posting_lines(ledger_lines.join(credit_ids, "line_id", "left_semi")), staff)
    return backfill_debit_branch(chosen, links, credits.drop("repaired"))
