"""The income journal: one run of the 16-field journal for a window of cashups.

Steps: choose the cashups closed in the window and not yet sent; assign till
lines to sessions using *every* cashup as a boundary; repair branches (kiosk
payments take the staff branch, unbranched charges the branch of a credit that
pays them); post surpluses, deficits, income offsets and refund payouts; split
VAT per posting; sum per cashup and posting key; code accounts; number and
describe the rows.

The session membership, the offsets the run touches and the repaired lines
it needs are written to the shared checkpoint folder once each, since every
later step reads them.

Only the lines a run needs are read in full: the session lines (pruned by the
window's time bounds at the scan), the charges their payments apply to, and the
credits behind refunds.  Those sets are semi-joins, so the ledger history is
scanned but not shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerfeed.functions.columns import is_blank
from ledgerfeed.session import materialize
from ledgerfeed.operators import attributes, income, postings, repair, selection, sessions, submissions
from ledgerfeed.sources.ledger import Ledger
from ledgerfeed.sources.schemas import AMOUNT, MONEY
from ledgerfeed.sources.settings import Defaults, load_defaults


@dataclass
class IncomeRun:
    """The intermediate tables of one income run."""

    selected: DataFrame
    session_lines: DataFrame
    postings: DataFrame
    split: DataFrame
    summary: DataFrame
    journal: DataFrame


def select_cashups(ledger: Ledger, start=None, end=None, exclude: bool = True) -> DataFrame:
    chosen = selection.cashups_in_window(ledger.cashups, start, end)
    if exclude:
        chosen = submissions.exclude_submitted(chosen, ledger.export_ledger, submissions.CASHUP)
    return chosen


def lines_in_sessions(lines: DataFrame, cashups: DataFrame, selected: DataFrame) -> DataFrame:
    """Till lines that can belong to ``selected`` cashups, judged by their times.

    On each register these are the lines after the closing before its first selected
    cashup, up to its last selected one.  The bounds are one small row a register; the
    widest of them also go into the scan as literals, so that it skips other times.
    """
    order = Window.partitionBy("register_id").orderBy("closed_at", "cashup_id")
    before = cashups.select("cashup_id", "register_id", "closed_at", F.lag("closed_at").over(order).alias("before"))
    bounds = materialize(
        before.join(selected.select("cashup_id"), "cashup_id", "left_semi")
        .groupBy("register_id")
        .agg(F.max("closed_at").alias("_until"), F.min_by("before", F.struct("closed_at", "cashup_id")).alias("_after")),
        "session-bounds",
    )
    widest = bounds.agg(F.max("_until").alias("until"), F.min("_after").alias("after")).first()
    if widest["until"] is None:
        return lines.where(F.lit(False))  # without a chosen cashup there is nothing to read
    # registers whose first cashup of all is selected have no earlier bound
    open_ended = [r["register_id"] for r in bounds.where("_after is null").select("register_id").collect()]
    posted = F.col("posted_at")
    scanned = lines.where(F.col("register_id").isNotNull() & (posted <= F.lit(widest["until"]).cast("timestamp_ntz")))
    if widest["after"] is not None:
        late_enough = posted > F.lit(widest["after"]).cast("timestamp_ntz")
        scanned = scanned.where(late_enough | F.col("register_id").isin(open_ended) if open_ended else late_enough)
    within = (posted <= F.col("_until")) & (F.col("_after").isNull() | (posted > F.col("_after")))
    return scanned.join(bounds, "register_id").where(within).drop("_until", "_after")


def run_income(
    ledger: Ledger,
    defaults: Defaults | None = None,
    start=None,
    end=None,
    exclude: bool = True,
    only: DataFrame | None = None,
) -> IncomeRun:
    """Build every table of one income run (lazy, apart from shared tables).

    ``only`` (column ``cashup_id``) further restricts the cashups, as when a
    stream of closings drives the export.
    """
    defaults = defaults or load_defaults(ledger.plugin_settings)
    selected = select_cashups(ledger, start, end, exclude)
    if only is not None:
        selected = selected.join(only.select("cashup_id").distinct(), "cashup_id", "left_semi")

    if start is None and end is None and only is None:
        session, posted = _whole_history_postings(ledger, selected)
    else:
        session, posted = _window_postings(ledger, selected)
    split = income.split_vat(posted, ledger.attribute_values, defaults)
    # the summary is small (one row per cashup and posting key) and read twice
    # by the numbering, so it is written once
    summary = materialize(income.summarize_income(split), "journal-summary")
    return IncomeRun(selected, session, posted, split, summary, journal_of(summary, selected, ledger, defaults))


def journal_of(
    summary: DataFrame, cashups: DataFrame, ledger: Ledger, defaults: Defaults, by: list[str] | None = None
) -> DataFrame:
    """The journal rows of summed postings: numbered (anew for each ``by``), described and coded to accounts."""
    described = income.describe_journal_rows(income.number_journal_rows(summary, cashups, by))
    coded = attributes.resolve_income_accounts(described, ledger.attribute_values, defaults)
    return income.journal_fields(coded)


def _window_postings(ledger: Ledger, selected: DataFrame):
    """Postings of a window's cashups, reading only the lines the window needs."""
    raw, offsets = ledger.account_lines, ledger.account_offsets
    till = lines_in_sessions(raw, ledger.cashups, selected)
    assigned = materialize(
        sessions.session_lines(selection.posting_lines(till), ledger.cashups, selected).drop("cashup_closed_at"),
        "session-lines",
    )
    # besides its own lines the run needs the charges its payments apply to, and the
    # credits behind payouts with those credits' charges
    credit_ids = assigned.where(selection.income_condition(F.col("online"))).select(F.col("line_id").alias("credit_id"))
    payout_ids = assigned.where(selection.payout_condition()).select(F.col("line_id").alias("debit_id"))
    income_links = offsets.join(credit_ids, "credit_id", "left_semi")
    payout_links = offsets.join(payout_ids, "debit_id", "left_semi")
    refund_credits = payout_links.select("credit_id").distinct()
    origin_links = offsets.join(refund_credits, "credit_id", "left_semi")
    links = materialize(
        income_links.unionByName(payout_links).unionByName(origin_links).dropDuplicates(["offset_id"]), "links"
    )
    others = (
        links.select(F.explode(F.array("credit_id", "debit_id")).alias("line_id"))
        .distinct()
        .join(assigned.select("line_id"), "line_id", "left_anti")
    )
    linked = selection.posting_lines(raw.join(others, "line_id", "left_semi"))
    chosen = linked.withColumn("cashup_id", F.lit(None).cast("bigint")).unionByName(assigned)
    repaired = materialize(repair.repair_subset(chosen, raw, ledger.staff_members, offsets), "repaired-lines")
    session = repaired.where("cashup_id is not null")
    return session, postings.all_postings(session, links, repaired, carry=["cashup_id"])


def _repaired_lines(ledger: Ledger) -> DataFrame:
    """All distinct lines with repaired branches."""
    # only lines of a till are posted; of others, postings take just the type and branch
    till_only = {c: F.when(F.col("register_id").isNotNull(), F.col(c)) for c in ("posted_at", "amount")}
    lines = selection.posting_columns(ledger.account_lines).withColumns(till_only)
    return repair.repair_branches(lines, ledger.staff_members, ledger.account_offsets).drop("manager_id")


def _whole_history_postings(ledger: Ledger, selected: DataFrame):
    """Postings of every selected cashup when no window bounds the run.

    The whole ledger is needed anyway, so it is de-duplicated, repaired and
    assigned to sessions once, written, and read by every later step.
    """
    assigned = sessions.assign_cashup_session(_repaired_lines(ledger), ledger.cashups, dated=ledger.account_lines)
    prepared = materialize(assigned.drop("cashup_closed_at"), "journal-lines")
    session = prepared.where(F.col("cashup_id").isNotNull()).join(selected.select("cashup_id"), "cashup_id", "left_semi")
    return session, postings.all_postings(session, ledger.account_offsets, prepared, carry=["cashup_id"])


def income_journal(ledger: Ledger, defaults: Defaults | None = None, start=None, end=None, exclude: bool = True) -> DataFrame:
    """The 16-field income journal for cashups closed in ``[start, end)``.

    With ``exclude`` (the default) cashups already in the export ledger are left
    out.  Columns: the 16 journal fields, ``seq`` (file order) and ``cashup_id``.
    """
    return run_income(ledger, defaults, start, end, exclude).journal


def trace_journal(ledger: Ledger, defaults: Defaults | None = None) -> DataFrame:
    """Every posting of all cashups, with the ``document_number`` of the journal row that it was summed into.

    ``source`` says whether ``source_id`` is an offset or a line; ``gross`` is negative where money
    was paid out or missing.  The postings of one document add up to its amount and VAT,
    to the rounding of each posting.  Where they cancel out there is no journal row, and no number.
    """
    defaults = defaults or load_defaults(ledger.plugin_settings)
    keys = ["cashup_id", *postings.POSTING_KEYS]
    _, posted = _whole_history_postings(ledger, ledger.cashups)
    posted = materialize(posted.select(*keys, "source", "source_id", "gross"), "postings")
    summary = materialize(income.summarize_income(income.split_vat(posted, ledger.attribute_values, defaults)), "journal-summary")
    rows = income.number_journal_rows(summary, ledger.cashups).select(*[F.col(k).alias(f"_{k}") for k in keys], "document_number")
    # a charge type can be missing, and is a key all the same
    same = reduce(and_, [posted[k].eqNullSafe(rows[f"_{k}"]) for k in keys])
    negated = F.col("direction").isin(*income.NEGATED_DIRECTIONS)
    return posted.join(rows, same, "left").select(
        F.when(F.col("source").isin("income", "payout"), "offset").otherwise("line").alias("source"),
        "source_id",
        "direction",
        "cashup_id",
        F.when(negated, -F.col("gross")).otherwise(F.col("gross")).cast(MONEY).alias("gross"),
        "document_number",
    )


def late_lines_of_sent_cashups(ledger: Ledger) -> DataFrame:
    """Lines for the journal that were recorded after their cashup was first sent, with ``sent_at``."""
    sent = (
        ledger.export_ledger.where(F.col("kind") == submissions.CASHUP)
        .groupBy(F.col("record_key").try_cast("bigint").alias("cashup_id"), "record_key")
        .agg(F.min("submitted_at").alias("sent_at"))
        .where("record_key = cast(cashup_id as string)")
        .drop("record_key")
    )
    journal_line = (
        selection.income_condition(F.col("online"))
        | selection.surplus_condition()
        | selection.payout_condition()
        | selection.deficit_condition()
    )
    lines = selection.posting_columns(ledger.account_lines, "recorded_at").where(journal_line & F.col("register_id").isNotNull())
    cashups = ledger.cashups.join(sent, "cashup_id", "left")
    assigned = sessions.assign_cashup_session(lines, cashups, carry=["sent_at"]).drop("cashup_closed_at")
    # few lines are late, so copies are dropped last
    return materialize(selection.distinct_lines(assigned.where("recorded_at > sent_at")), "late-lines")


def correction_journal(ledger: Ledger, defaults: Defaults, late: DataFrame) -> DataFrame:
    """The income journal of the ``late`` lines alone, split, coded and numbered like any other."""
    # of lines on the other side of an offset, postings take only the type and branch
    lines = materialize(_repaired_lines(ledger).select("line_id", "debit_type", "branch"), "repaired-branches")
    session = late.drop("branch").join(lines.select("line_id", "branch"), "line_id")
    posted = postings.all_postings(session, ledger.account_offsets, lines, carry=["cashup_id"])
    summary = materialize(
        income.summarize_income(income.split_vat(posted, ledger.attribute_values, defaults)), "correction-summary"
    )
    return journal_of(summary, ledger.cashups, ledger, defaults)


def income_by_moved_branch(ledger: Ledger, defaults: Defaults, moved: DataFrame) -> DataFrame:
    """Journal rows of sent cashups that are coded to the cost centre of a branch in ``moved``, summed by branch and account.

    ``moved`` has branch_code, old_cost_centre and new_cost_centre.  Rows coded to a charge type's own cost centre don't move.
    """
    sent = submissions.only_submitted(ledger.cashups, ledger.export_ledger, submissions.CASHUP)
    _, posted = _whole_history_postings(ledger, sent)
    summary = income.summarize_income(income.split_vat(posted, ledger.attribute_values, defaults))
    own = attributes.stored_charge_attributes(ledger.attribute_values).where(~is_blank("cost_centre"))
    staying = own.select(F.col("code").alias("debit_type"))
    rows = summary.join(staying, "debit_type", "left_anti").join(moved, F.col("credit_branch") == F.col("branch_code"))
    # few rows are left a branch and charge type; only those are coded
    by_type = rows.groupBy("branch_code", "old_cost_centre", "new_cost_centre", "credit_branch", "debit_type").agg(
        F.sum("net").alias("net"), F.sum("vat").alias("vat")
    )
    coded = attributes.resolve_income_accounts(by_type, ledger.attribute_values, defaults)
    account = ["objective", "subjective", "subanalysis", "vat_code"]
    summed = coded.groupBy("branch_code", "old_cost_centre", "new_cost_centre", *account)
    return materialize(summed.agg(F.sum("net").cast(AMOUNT).alias("net"), F.sum("vat").cast(AMOUNT).alias("vat")), "moved-income")


def recoding_journal(moved_income: DataFrame) -> DataFrame:
    """Two entries for each row of ``income_by_moved_branch``: out of the old cost centre, into the new one."""
    entries = F.array(
        F.struct(F.col("old_cost_centre").alias("cost_centre"), (-F.col("net")).alias("net"), (-F.col("vat")).alias("vat")),
        F.struct(F.col("new_cost_centre").alias("cost_centre"), "net", "vat"),
    )
    return moved_income.select("branch_code", "objective", "subjective", "subanalysis", "vat_code", F.explode(entries).alias("e")).select(
        "branch_code", "e.cost_centre", "objective", "subjective", "subanalysis", "vat_code", "e.net", "e.vat"
    )
