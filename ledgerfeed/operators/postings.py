"""Postings: one money movement each, before VAT split and aggregation.

A posting carries ``credit_branch, debit_branch, credit_type, debit_type,
payment_type, direction, gross`` with ``gross > 0``, plus ``source`` (which
rule made it), ``source_id`` (offset or line id) and ``posted_at``.  Columns
named in ``carry`` (such as ``cashup_id``) are copied from the till line that
the posting belongs to: the payment for income, the payout for refunds, the
line itself for surpluses and deficits.

Payments and payouts come from the session's lines, but the charge or credit on
the other side of an offset can be much older, so those are looked up in the
full, distinct ``lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfeed.functions.columns import or_default, unknown_if_blank
from ledgerfeed.operators.selection import (
    deficit_condition,
    income_condition,
    payout_condition,
    surplus_condition,
)

POSTING_KEYS = ["credit_branch", "debit_branch", "credit_type", "debit_type", "payment_type", "direction"]


def _carried(carry: list[str]) -> list[str]:
    return list(carry or [])


def income_postings(credits: DataFrame, offsets: DataFrame, lines: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One posting per offset applying an income credit to an existing debit.

    ``credits`` are distinct income lines; gross is minus the offset amount and
    only positive values post, so zero and reversing offsets give nothing.
    """
    carry = _carried(carry)
    pay = credits.select(
        F.col("line_id").alias("credit_id"),
        F.col("branch").alias("_credit_branch"),
        "credit_type",
        F.col("payment_type").alias("_payment_type"),
        "posted_at",
        *carry,
    )
    charge = lines.select(
        F.col("line_id").alias("debit_id"), F.col("branch").alias("_debit_branch"), "debit_type"
    )
    links = offsets.where(F.col("amount") < 0).select("offset_id", "credit_id", "debit_id", "amount")
    joined = links.join(pay, "credit_id").join(charge, "debit_id")
    return joined.select(
        F.lit("income").alias("source"),
        F.col("offset_id").alias("source_id"),
        "offset_id",
        "credit_id",
        "debit_id",
        "posted_at",
        *carry,
        unknown_if_blank("_credit_branch").alias("credit_branch"),
        unknown_if_blank("_debit_branch").alias("debit_branch"),
        "credit_type",
        "debit_type",
        unknown_if_blank("_payment_type").alias("payment_type"),
        F.lit("INCOME").alias("direction"),
        (-F.col("amount")).alias("gross"),
    )


def debit_origin(offsets: DataFrame, lines: DataFrame) -> DataFrame:
    """Per credit, the charge type of its lowest-offset debit that is not a payout.

    Columns: credit_id, origin_type.  Credits with no such debit are absent.
    """
    charges = lines.where(F.col("debit_type").isNotNull() & (F.col("debit_type") != F.lit("PAYOUT"))).select(
        F.col("line_id").alias("debit_id"), "debit_type"
    )
    return (
        offsets.select("offset_id", "credit_id", "debit_id")
        .join(charges, "debit_id")
        .groupBy("credit_id")
        .agg(F.min_by("debit_type", "offset_id").alias("origin_type"))
    )


def refund_origin(refunds: DataFrame, offsets: DataFrame, lines: DataFrame) -> DataFrame:
    """Per refund credit, the original charge type, or ``UNKNOWN``."""
    ids = refunds.select(F.col("line_id").alias("credit_id"))
    relevant = offsets.join(ids, "credit_id", "left_semi")
    origin = debit_origin(relevant, lines)
    return ids.join(origin, "credit_id", "left").select(
        "credit_id", F.coalesce("origin_type", F.lit("UNKNOWN")).alias("origin_type")
    )


def payout_postings(payouts: DataFrame, offsets: DataFrame, lines: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One posting per non-zero offset from an existing credit to a payout.

    Main branch and payment type come from the payout (where the money left the
    till), the balancing branch from the credit.  The charge type is the
    refunded charge behind the credit, ``UNKNOWN`` if none.
    """
    carry = _carried(carry)
    pay = payouts.select(
        F.col("line_id").alias("debit_id"),
        F.col("branch").alias("_payout_branch"),
        F.col("payment_type").alias("_payment_type"),
        "posted_at",
        *carry,
    )
    credit = lines.select(F.col("line_id").alias("credit_id"), F.col("branch").alias("_credit_branch"))
    links = offsets.where(F.col("amount") != 0).select("offset_id", "credit_id", "debit_id", "amount")
    joined = links.join(pay, "debit_id").join(credit, "credit_id")
    refund_credits = joined.select("credit_id").distinct()
    origin = debit_origin(offsets.join(refund_credits, "credit_id", "left_semi"), lines)
    with_origin = joined.join(origin, "credit_id", "left")
    return with_origin.select(
        F.lit("payout").alias("source"),
        F.col("offset_id").alias("source_id"),
        "offset_id",
        "credit_id",
        "debit_id",
        "posted_at",
        *carry,
        unknown_if_blank("_payout_branch").alias("credit_branch"),
        unknown_if_blank("_credit_branch").alias("debit_branch"),
        F.lit("REFUND").alias("credit_type"),
        F.coalesce("origin_type", F.lit("UNKNOWN")).alias("debit_type"),
        unknown_if_blank("_payment_type").alias("payment_type"),
        F.lit("PAYOUT").alias("direction"),
        F.abs("amount").alias("gross"),
    )


def till_difference_postings(till_lines: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Surpluses (income) and deficits (direction DEFICIT) from distinct lines."""
    carry = _carried(carry)
    kind = F.when(surplus_condition(), F.lit("CASHUP_SURPLUS")).otherwise(F.lit("CASHUP_DEFICIT"))
    branch = or_default("branch", "UNKNOWN")
    rows = till_lines.where(surplus_condition() | deficit_condition())
    return rows.select(
        F.when(surplus_condition(), F.lit("surplus")).otherwise(F.lit("deficit")).alias("source"),
        F.col("line_id").alias("source_id"),
        F.lit(None).cast("bigint").alias("offset_id"),
        F.lit(None).cast("bigint").alias("credit_id"),
        F.lit(None).cast("bigint").alias("debit_id"),
        "posted_at",
        *carry,
        branch.alias("credit_branch"),
        branch.alias("debit_branch"),
        kind.alias("credit_type"),
        kind.alias("debit_type"),
        or_default("payment_type", "CASH").alias("payment_type"),
        F.when(surplus_condition(), F.lit("INCOME")).otherwise(F.lit("DEFICIT")).alias("direction"),
        F.abs("amount").alias("gross"),
    )


def all_postings(
    session_lines: DataFrame,
    offsets: DataFrame,
    lines: DataFrame,
    carry: list[str] | None = None,
) -> DataFrame:
    """Bag union of surplus, deficit, income and payout postings.

    ``session_lines`` are the distinct till lines to post (one session, a
    window, or all lines), as ``posting_lines`` makes them; ``lines`` is the full distinct ledger for lookups.
    No ``distinct``: equal-looking postings are separate money movements.
    """
    carry = _carried(carry)
    credits = session_lines.where(income_condition(F.col("online")))
    payouts = session_lines.where(payout_condition())
    return (
        till_difference_postings(session_lines, carry)
        .unionByName(income_postings(credits, offsets, lines, carry))
        .unionByName(payout_postings(payouts, offsets, lines, carry))
    )
