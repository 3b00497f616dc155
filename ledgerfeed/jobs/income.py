"""Income-side jobs: line selections, repairs, sessions, postings, VAT and the journal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfeed.functions.columns import first_of_month, or_default
from ledgerfeed.jobs.common import (
    DISTINCT_LINES_SQL,
    INCOME_CONDITION_SQL,
    SESSION_SQL,
    STORED_CHARGE_VAT_SQL,
    VAT_LABEL_SQL,
    known_branches,
    lines_of,
    open_ledger,
    setting_sql,
)
from ledgerfeed.operators import attributes, income, postings, repair, selection, sessions
from ledgerfeed.plans.income_journal import income_journal, run_income
from ledgerfeed.session import materialize
from ledgerfeed.sources.schemas import MONEY

# --------------------------------------------------------------------------
# selections


def income_lines_job(spark: SparkSession, location: str) -> DataFrame:
    """Till payments that count as income (one row per distinct line)."""
    ledger, _ = open_ledger(spark, location)
    return selection.income_lines(ledger.account_lines).select(
        "line_id", "register_id", "posted_at", "amount", "credit_type", "payment_type", "branch"
    )


INCOME_LINES_SQL = f"""
SELECT DISTINCT line_id, register_id, posted_at, amount, credit_type, payment_type, branch
FROM account_lines WHERE {INCOME_CONDITION_SQL}
"""


def payout_lines_job(spark: SparkSession, location: str) -> DataFrame:
    """Cash paid back to patrons at the till."""
    ledger, _ = open_ledger(spark, location)
    return selection.payout_lines(ledger.account_lines).select(
        "line_id", "register_id", "posted_at", "amount", "payment_type", "branch"
    )


PAYOUT_LINES_SQL = """
SELECT DISTINCT line_id, register_id, posted_at, amount, payment_type, branch
FROM account_lines WHERE debit_type = 'PAYOUT' AND credit_type IS NULL AND amount > 0
"""

POSTING_COLUMNS = [
    "credit_branch", "debit_branch", "credit_type", "debit_type", "payment_type", "direction", "gross",
]


def surplus_postings_job(spark: SparkSession, location: str) -> DataFrame:
    """Till surpluses as income postings."""
    ledger, _ = open_ledger(spark, location)
    return selection.surplus_postings(ledger.account_lines).select("line_id", "register_id", "posted_at", *POSTING_COLUMNS)


def deficit_postings_job(spark: SparkSession, location: str) -> DataFrame:
    """Till deficits as postings to be negated by the journal."""
    ledger, _ = open_ledger(spark, location)
    return selection.deficit_postings(ledger.account_lines).select("line_id", "register_id", "posted_at", *POSTING_COLUMNS)


def _till_difference_sql(kind: str, direction: str, cond: str) -> str:
    branch = "CASE WHEN branch IS NULL OR branch IN ('', '0') THEN 'UNKNOWN' ELSE branch END"
    payment = "CASE WHEN payment_type IS NULL OR payment_type IN ('', '0') THEN 'CASH' ELSE payment_type END"
    return f"""
SELECT line_id, register_id, posted_at, {branch} AS credit_branch, {branch} AS debit_branch,
       '{kind}' AS credit_type, '{kind}' AS debit_type, {payment} AS payment_type,
       '{direction}' AS direction, abs(amount) AS gross
FROM ({DISTINCT_LINES_SQL}) WHERE {cond}
"""


SURPLUS_POSTINGS_SQL = _till_difference_sql(
    "CASHUP_SURPLUS", "INCOME", "credit_type = 'CASHUP_SURPLUS' AND debit_type IS NULL AND amount < 0"
)
DEFICIT_POSTINGS_SQL = _till_difference_sql(
    "CASHUP_DEFICIT", "DEFICIT", "debit_type = 'CASHUP_DEFICIT' AND credit_type IS NULL AND amount > 0"
)

# --------------------------------------------------------------------------
# branch repairs


def backfill_kiosk_branch_job(spark: SparkSession, location: str) -> DataFrame:
    """Self-service payments without a branch take their staff account's branch."""
    ledger, _ = open_ledger(spark, location)
    return repair.backfill_kiosk_branch(lines_of(ledger), ledger.staff_members).select("line_id", "branch", "repaired")


KIOSK_REPAIR_SQL = f"""
SELECT l.line_id,
       CASE WHEN l.branch IS NULL AND starts_with(l.payment_type, 'SIP') THEN s.branch ELSE l.branch END AS branch,
       (l.branch IS NULL AND (CASE WHEN starts_with(l.payment_type, 'SIP') THEN s.branch END) IS NOT NULL) AS repaired
FROM ({DISTINCT_LINES_SQL}) l LEFT JOIN staff_members s ON s.staff_id = l.manager_id
"""


def backfill_debit_branch_job(spark: SparkSession, location: str) -> DataFrame:
    """After the kiosk repair, debits without a branch take a paying credit's branch."""
    ledger, _ = open_ledger(spark, location)
    return repair.repair_branches(lines_of(ledger), ledger.staff_members, ledger.account_offsets).select(
        "line_id", "branch"
    )


DEBIT_REPAIR_SQL = f"""
WITH k AS ({KIOSK_REPAIR_SQL}),
kl AS (SELECT l.line_id, l.debit_type, k.branch FROM ({DISTINCT_LINES_SQL}) l JOIN k USING (line_id)),
best AS (
    SELECT o.debit_id, arg_min(c.branch, o.offset_id) AS fill
    FROM account_offsets o JOIN kl c ON c.line_id = o.credit_id
    WHERE c.branch IS NOT NULL
    GROUP BY o.debit_id
)
SELECT kl.line_id,
       CASE WHEN kl.debit_type IS NOT NULL AND kl.branch IS NULL THEN best.fill ELSE kl.branch END AS branch
FROM kl LEFT JOIN best ON best.debit_id = kl.line_id
"""


def kiosk_repair_counts_job(spark: SparkSession, location: str) -> DataFrame:
    """Per branch, how many self-service lines the kiosk repair fills in."""
    ledger, _ = open_ledger(spark, location)
    fixed = repair.backfill_kiosk_branch(
        selection.distinct_lines(ledger.account_lines.where(repair.kiosk_repair_needed())), ledger.staff_members
    )
    return fixed.where("repaired").groupBy("branch").agg(F.count(F.lit(1)).alias("lines"))


KIOSK_REPAIR_COUNTS_SQL = f"""
SELECT s.branch, count(*) AS lines
FROM ({DISTINCT_LINES_SQL}) l JOIN staff_members s ON s.staff_id = l.manager_id
WHERE l.branch IS NULL AND starts_with(l.payment_type, 'SIP') AND s.branch IS NOT NULL
GROUP BY s.branch
"""

# --------------------------------------------------------------------------
# sessions


def assign_cashup_session_job(spark: SparkSession, location: str) -> DataFrame:
    """Each line with the cashup session that closes it (NULL if none)."""
    ledger, _ = open_ledger(spark, location)
    lines = lines_of(ledger).select("line_id", "register_id", "posted_at")
    return sessions.assign_cashup_session(lines, ledger.cashups).select("line_id", "register_id", "posted_at", "cashup_id")


ASSIGN_CASHUP_SESSION_SQL = f"""
SELECT line_id, register_id, posted_at, cashup_id FROM ({SESSION_SQL})
"""


def cashup_session_totals_job(spark: SparkSession, location: str) -> DataFrame:
    """Per cashup, the number and net amount of ledger lines in its session."""
    ledger, _ = open_ledger(spark, location)
    lines = lines_of(ledger).select("line_id", "register_id", "posted_at", "amount")
    assigned = sessions.assign_cashup_session(lines, ledger.cashups).where(F.col("cashup_id").isNotNull())
    sums = assigned.groupBy("cashup_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("net")
    )
    return ledger.cashups.select("cashup_id", "register_id").join(sums, "cashup_id", "left").select(
        "cashup_id",
        "register_id",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("net", F.lit(0)).cast(MONEY).alias("net"),
    )


CASHUP_SESSION_TOTALS_SQL = f"""
SELECT c.cashup_id, c.register_id, coalesce(s.lines, 0)::BIGINT AS lines,
       coalesce(s.net, 0)::DECIMAL(28,6) AS net
FROM cashups c LEFT JOIN (
    SELECT cashup_id, count(*) AS lines, sum(amount) AS net FROM ({SESSION_SQL})
    WHERE cashup_id IS NOT NULL GROUP BY cashup_id
) s USING (cashup_id)
"""


def late_lines_job(spark: SparkSession, location: str) -> DataFrame:
    """Lines recorded after their cashup closed, which an export of it missed."""
    ledger, _ = open_ledger(spark, location)
    lines = lines_of(ledger, "recorded_at").select("line_id", "register_id", "posted_at", "recorded_at")
    assigned = sessions.assign_cashup_session(lines, ledger.cashups)
    late = assigned.where(F.col("cashup_id").isNotNull() & (F.col("recorded_at") > F.col("cashup_closed_at")))
    return late.select(
        "line_id",
        "cashup_id",
        "posted_at",
        "recorded_at",
        (F.unix_timestamp("recorded_at") - F.unix_timestamp("cashup_closed_at")).cast("bigint").alias("delay_seconds"),
    )


LATE_LINES_SQL = f"""
SELECT line_id, cashup_id, posted_at, recorded_at,
       (epoch(recorded_at) - epoch(cashup_closed_at))::BIGINT AS delay_seconds
FROM ({SESSION_SQL}) WHERE cashup_id IS NOT NULL AND recorded_at > cashup_closed_at
"""

# --------------------------------------------------------------------------
# postings

OFFSET_POSTING_COLUMNS = ["offset_id", "credit_id", "debit_id", *POSTING_COLUMNS]


def income_postings_job(spark: SparkSession, location: str) -> DataFrame:
    """One income posting per offset applying an income payment to a charge."""
    ledger, _ = open_ledger(spark, location)
    lines = lines_of(ledger)
    credits = selection.income_lines(ledger.account_lines)
    return postings.income_postings(credits, ledger.account_offsets, lines).select(*OFFSET_POSTING_COLUMNS)


def _unknown_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN ('', '0') THEN 'UNKNOWN' ELSE {c} END"


INCOME_POSTINGS_SQL = f"""
SELECT o.offset_id, o.credit_id, o.debit_id,
       {_unknown_sql('c.branch')} AS credit_branch, {_unknown_sql('d.branch')} AS debit_branch,
       c.credit_type, d.debit_type, {_unknown_sql('c.payment_type')} AS payment_type,
       'INCOME' AS direction, -o.amount AS gross
FROM account_offsets o
JOIN (SELECT DISTINCT * FROM account_lines WHERE {INCOME_CONDITION_SQL}) c ON c.line_id = o.credit_id
JOIN ({DISTINCT_LINES_SQL}) d ON d.line_id = o.debit_id
WHERE -o.amount > 0
"""


def refund_origin_job(spark: SparkSession, location: str) -> DataFrame:
    """The original charge type behind each refund credit."""
    ledger, _ = open_ledger(spark, location)
    lines = lines_of(ledger)
    refunds = selection.distinct_lines(ledger.account_lines.where(F.col("credit_type") == "REFUND"))
    return postings.refund_origin(refunds, ledger.account_offsets, lines)


ORIGIN_SQL = f"""
SELECT o.credit_id, arg_min(d.debit_type, o.offset_id) AS origin_type
FROM account_offsets o JOIN ({DISTINCT_LINES_SQL}) d ON d.line_id = o.debit_id
WHERE d.debit_type IS NOT NULL AND d.debit_type <> 'PAYOUT'
GROUP BY o.credit_id
"""

REFUND_ORIGIN_SQL = f"""
SELECT r.line_id AS credit_id, coalesce(g.origin_type, 'UNKNOWN') AS origin_type
FROM (SELECT DISTINCT line_id FROM account_lines WHERE credit_type = 'REFUND') r
LEFT JOIN ({ORIGIN_SQL}) g ON g.credit_id = r.line_id
"""


def payout_postings_job(spark: SparkSession, location: str) -> DataFrame:
    """One posting per refund paid out at the till, with the refunded charge type."""
    ledger, _ = open_ledger(spark, location)
    lines = lines_of(ledger)
    payouts = selection.payout_lines(ledger.account_lines)
    return postings.payout_postings(payouts, ledger.account_offsets, lines).select(*OFFSET_POSTING_COLUMNS)


PAYOUT_POSTINGS_SQL = f"""
SELECT o.offset_id, o.credit_id, o.debit_id,
       {_unknown_sql('p.branch')} AS credit_branch, {_unknown_sql('c.branch')} AS debit_branch,
       'REFUND' AS credit_type, coalesce(g.origin_type, 'UNKNOWN') AS debit_type,
       {_unknown_sql('p.payment_type')} AS payment_type, 'PAYOUT' AS direction, abs(o.amount) AS gross
FROM account_offsets o
JOIN (SELECT DISTINCT * FROM account_lines WHERE debit_type = 'PAYOUT' AND credit_type IS NULL AND amount > 0) p
  ON p.line_id = o.debit_id
JOIN ({DISTINCT_LINES_SQL}) c ON c.line_id = o.credit_id
LEFT JOIN ({ORIGIN_SQL}) g ON g.credit_id = o.credit_id
WHERE o.amount <> 0
"""


def unknown_refund_origins_job(spark: SparkSession, location: str) -> DataFrame:
    """Till refunds whose refunded charge cannot be traced, per month and branch.

    A payout posts with the charge type of the charge its credit originally
    paid; when no such charge is linked it posts as ``UNKNOWN`` and takes the
    default account codes.  This lists those postings by the month of the
    payout and the branch it was paid at (``UNKNOWN`` when blank), so they can
    be followed up before the journal is sent: the number of payout postings,
    of distinct refund credits behind them, and the amount paid out.
    """
    ledger, _ = open_ledger(spark, location)
    lines = lines_of(ledger)
    payouts = selection.payout_lines(ledger.account_lines)
    posted = postings.payout_postings(payouts, ledger.account_offsets, lines)
    untraced = posted.where(F.col("debit_type") == F.lit("UNKNOWN"))
    return untraced.groupBy(
        first_of_month(F.to_date("posted_at")).alias("month"), F.col("credit_branch").alias("branch")
    ).agg(
        F.count(F.lit(1)).alias("payouts"),
        F.countDistinct("credit_id").alias("refunds"),
        F.sum("gross").alias("refunded"),
    )


UNKNOWN_REFUND_ORIGINS_SQL = f"""
SELECT date_trunc('month', p.posted_at)::DATE AS month, {_unknown_sql('p.branch')} AS branch,
       count(*) AS payouts, count(DISTINCT o.credit_id) AS refunds, sum(abs(o.amount)) AS refunded
FROM account_offsets o
JOIN (SELECT DISTINCT * FROM account_lines WHERE debit_type = 'PAYOUT' AND credit_type IS NULL AND amount > 0) p
  ON p.line_id = o.debit_id
JOIN ({DISTINCT_LINES_SQL}) c ON c.line_id = o.credit_id
LEFT JOIN ({ORIGIN_SQL}) g ON g.credit_id = o.credit_id
WHERE o.amount <> 0 AND coalesce(g.origin_type, 'UNKNOWN') = 'UNKNOWN'
GROUP BY ALL
"""


def all_postings_job(spark: SparkSession, location: str) -> DataFrame:
    """Bag union of surplus, deficit, income and payout postings over all lines."""
    ledger, _ = open_ledger(spark, location)
    lines = lines_of(ledger)
    return postings.all_postings(lines, ledger.account_offsets, lines).select(
        "source", "source_id", "posted_at", *POSTING_COLUMNS
    )


# --------------------------------------------------------------------------
# VAT split and sums


def sessioned_lines(ledger) -> DataFrame:
    """Distinct lines with their cashup (NULL off the till), written once.

    Every posting rule and lookup reads this one table, so the ledger is
    de-duplicated and assigned to sessions a single time per job.
    """
    return materialize(sessions.assign_cashup_session(lines_of(ledger), ledger.cashups), "sessioned-lines")


def _split_postings(ledger, defaults, lines: DataFrame | None = None) -> DataFrame:
    """Income postings of every session (stored branches), VAT split."""
    lines = sessioned_lines(ledger) if lines is None else lines
    assigned = lines.where(F.col("cashup_id").isNotNull())
    posted = postings.all_postings(assigned, ledger.account_offsets, lines, carry=["cashup_id"])
    return income.split_vat(posted, ledger.attribute_values, defaults)


def split_vat_job(spark: SparkSession, location: str) -> DataFrame:
    """Each income posting's gross split into net and VAT to the penny."""
    ledger, defaults = open_ledger(spark, location)
    lines = lines_of(ledger)
    credits = selection.income_lines(ledger.account_lines)
    posted = postings.income_postings(credits, ledger.account_offsets, lines).withColumn("source", F.lit("income"))
    return income.split_vat(posted, ledger.attribute_values, defaults).select(
        "offset_id", "debit_type", "vat_code", "gross", "net", "vat"
    )


VAT_CODE_OF_DEBIT_SQL = f"""
SELECT p.*, {VAT_LABEL_SQL.format(letter=f"coalesce(v.vat_letter, {setting_sql('default_vat_code')})")} AS vat_code
FROM postings p LEFT JOIN ({STORED_CHARGE_VAT_SQL}) v USING (debit_type)
"""

SPLIT_VAT_SQL = f"""
WITH postings AS ({INCOME_POSTINGS_SQL}),
coded AS ({VAT_CODE_OF_DEBIT_SQL}),
split AS (
    SELECT offset_id, debit_type, vat_code, gross::DECIMAL(18,2) AS gross,
           CASE WHEN vat_code = 'STANDARD' THEN printf('%.2f', gross::DOUBLE / 1.2)::DECIMAL(18,2)
                ELSE gross::DECIMAL(18,2) END AS net
    FROM coded
)
SELECT offset_id, debit_type, vat_code, gross, net, (gross - net)::DECIMAL(18,2) AS vat FROM split
"""


def income_summary_job(spark: SparkSession, location: str) -> DataFrame:
    """Per cashup and posting key, summed net and VAT, each posting rounded first."""
    ledger, defaults = open_ledger(spark, location)
    return income.summarize_income(_split_postings(ledger, defaults))


def vat_rounding_drift_job(spark: SparkSession, location: str) -> DataFrame:
    """Round-then-sum against sum-then-round VAT per cashup and charge type."""
    ledger, defaults = open_ledger(spark, location)
    return income.vat_rounding_drift(_split_postings(ledger, defaults))


def vat_totals_by_month_job(spark: SparkSession, location: str) -> DataFrame:
    """Monthly gross, net and VAT of split income postings per VAT label."""
    ledger, defaults = open_ledger(spark, location)
    lines = lines_of(ledger)
    credits = selection.income_lines(ledger.account_lines)
    posted = postings.income_postings(credits, ledger.account_offsets, lines).withColumn("source", F.lit("income"))
    split = income.split_vat(posted, ledger.attribute_values, defaults)
    return (
        split.groupBy(F.trunc("posted_at", "month").alias("month"), "vat_code")
        .agg(*[F.sum(c).cast("decimal(18,2)").alias(c) for c in ("gross", "net", "vat")])
    )


VAT_TOTALS_BY_MONTH_SQL = f"""
WITH postings AS (
    SELECT o.offset_id, d.debit_type, c.posted_at, -o.amount AS gross
    FROM account_offsets o
    JOIN (SELECT DISTINCT * FROM account_lines WHERE {INCOME_CONDITION_SQL}) c ON c.line_id = o.credit_id
    JOIN ({DISTINCT_LINES_SQL}) d ON d.line_id = o.debit_id
    WHERE -o.amount > 0
),
coded AS ({VAT_CODE_OF_DEBIT_SQL}),
split AS (
    SELECT date_trunc('month', posted_at)::DATE AS month, vat_code, gross::DECIMAL(18,2) AS gross,
           CASE WHEN vat_code = 'STANDARD' THEN printf('%.2f', gross::DOUBLE / 1.2)::DECIMAL(18,2)
                ELSE gross::DECIMAL(18,2) END AS net
    FROM coded
)
SELECT month, vat_code, sum(gross)::DECIMAL(18,2) AS gross, sum(net)::DECIMAL(18,2) AS net,
       sum(gross - net)::DECIMAL(18,2) AS vat
FROM split GROUP BY month, vat_code
"""


def reconcile_cashups_job(spark: SparkSession, location: str) -> DataFrame:
    """Per cashup, journal net plus VAT against the session's selected line amounts.

    The expected total is minus the summed amount of the session lines that
    post (income payments, payouts, surpluses, deficits); unapplied credit thus
    shows up as a difference.  Differences over a penny are flagged.
    """
    ledger, defaults = open_ledger(spark, location)
    lines = sessioned_lines(ledger)
    split = _split_postings(ledger, defaults, lines)
    journal = income.summarize_income(split).groupBy("cashup_id").agg(
        F.sum(F.col("net") + F.col("vat")).cast("decimal(18,2)").alias("journal_total")
    )
    assigned = lines.where(F.col("cashup_id").isNotNull())
    posting_lines = assigned.where(
        selection.income_condition(F.col("online"))
        | selection.payout_condition()
        | selection.surplus_condition()
        | selection.deficit_condition()
    )
    expected = posting_lines.groupBy("cashup_id").agg((-F.sum("amount")).cast("decimal(18,2)").alias("expected_total"))
    both = journal.join(expected, "cashup_id", "full_outer")
    zero = F.lit(0).cast("decimal(18,2)")
    diff = (F.coalesce("expected_total", zero) - F.coalesce("journal_total", zero)).cast("decimal(18,2)")
    return both.select(
        "cashup_id",
        F.coalesce("journal_total", zero).alias("journal_total"),
        F.coalesce("expected_total", zero).alias("expected_total"),
        diff.alias("difference"),
        (F.abs(diff) > F.lit(0.01)).alias("flagged"),
    )


# --------------------------------------------------------------------------
# journal


def _numbered_summary(ledger, defaults) -> DataFrame:
    summary = income.summarize_income(_split_postings(ledger, defaults))
    return income.number_journal_rows(summary, ledger.cashups)


def number_journal_rows_job(spark: SparkSession, location: str) -> DataFrame:
    """Gap-free document numbers over a journal of every cashup's rows."""
    ledger, defaults = open_ledger(spark, location)
    return _numbered_summary(ledger, defaults).select(
        "seq", "document_number", "cashup_id", "closed_at", *postings.POSTING_KEYS, "net", "vat"
    )


def describe_journal_rows_job(spark: SparkSession, location: str) -> DataFrame:
    """Document and line descriptions of every cashup's journal rows."""
    ledger, defaults = open_ledger(spark, location)
    described = income.describe_journal_rows(_numbered_summary(ledger, defaults))
    return described.select(
        "seq", "cashup_id", *postings.POSTING_KEYS, "document_description", "document_date", "line_description"
    )


def income_journal_job(spark: SparkSession, location: str) -> DataFrame:
    """The whole unsent income journal: every cashup not yet in the export ledger."""
    ledger, defaults = open_ledger(spark, location)
    return income_journal(ledger, defaults, start=None, end=None, exclude=True)


# the reporting window the windowed journal covers by default: June 2025
JUNE_2025 = (dt.date(2025, 6, 1), dt.date(2025, 7, 1))


def journal_for_window_job(
    spark: SparkSession, location: str, start: dt.date = JUNE_2025[0], end: dt.date = JUNE_2025[1]
) -> DataFrame:
    """The unsent income journal for cashups closed in ``[start, end)``.

    This is what a daily or weekly run produces.  The plan reads only the lines
    the window needs: the till scan is pruned to the window's session time
    bounds, and the charges and refund credits those lines touch are fetched by
    semi-joins, so the cost follows the window rather than the ledger history.
    """
    ledger, defaults = open_ledger(spark, location)
    return income_journal(ledger, defaults, start=start, end=end, exclude=True)


def cashup_variance_job(spark: SparkSession, location: str) -> DataFrame:
    """Per cashup with a declared till amount: that amount against the journal total.

    The journal total is the summed net plus VAT of the cashup's journal rows
    (whether or not the cashup was already sent); a cashup with no journal rows
    totals 0.00.  ``variance`` is declared minus journal, so a positive value
    means the till declared more than its postings account for.
    """
    ledger, defaults = open_ledger(spark, location)
    summary = run_income(ledger, defaults, exclude=False).summary
    journal = summary.groupBy("cashup_id").agg(
        F.sum(F.col("net") + F.col("vat")).cast("decimal(18,2)").alias("journal_total")
    )
    declared = ledger.cashups.where(F.col("amount").isNotNull()).select(
        "cashup_id", "register_id", "closed_at", F.col("amount").cast("decimal(18,2)").alias("declared_amount")
    )
    zero = F.lit(0).cast("decimal(18,2)")
    total = F.coalesce("journal_total", zero)
    return declared.join(journal, "cashup_id", "left").select(
        "cashup_id",
        "register_id",
        "closed_at",
        "declared_amount",
        total.alias("journal_total"),
        (F.col("declared_amount") - total).cast("decimal(18,2)").alias("variance"),
    )


def journal_totals_by_account_job(spark: SparkSession, location: str) -> DataFrame:
    """Monthly journal totals per general-ledger account combination.

    Every cashup's journal (sent or not) grouped by the month of its closing
    day and the account segments and VAT label the rows are coded to: the sums
    an accountant reconciles against what the ledger received.  ``rows`` is the
    number of journal rows behind each total.
    """
    ledger, defaults = open_ledger(spark, location)
    journal = run_income(ledger, defaults, exclude=False).journal
    month = first_of_month(F.to_date("document_date", "yyyy/MM/dd")).alias("month")
    return journal.groupBy(month, *ACCOUNT_SEGMENTS, "vat_code").agg(
        F.sum("line_amount").cast("decimal(18,2)").alias("net"),
        F.sum("vat_amount").cast("decimal(18,2)").alias("vat"),
        F.count(F.lit(1)).alias("rows"),
    )


ACCOUNT_SEGMENTS = ["cost_centre", "objective", "subjective", "subanalysis"]


# --------------------------------------------------------------------------
# attributes


def branch_attributes_job(spark: SparkSession, location: str) -> DataFrame:
    """Per branch with custom fields: income cost centre and objective."""
    ledger, defaults = open_ledger(spark, location)
    return attributes.branch_attributes(ledger.attribute_values, defaults)


BRANCH_ATTRIBUTES_SQL = f"""
SELECT record_id AS branch,
       coalesce(arg_min(value, value_id) FILTER (WHERE field_name = 'Income Cost Centre'), {setting_sql('cost_centre')}) AS cost_centre,
       coalesce(arg_min(value, value_id) FILTER (WHERE field_name = 'Income Objective'), {setting_sql('objective')}) AS objective
FROM attribute_values WHERE tablename = 'branches'
GROUP BY record_id
"""


def charge_type_attributes_job(spark: SparkSession, location: str) -> DataFrame:
    """Per charge code: VAT label and account fields."""
    ledger, defaults = open_ledger(spark, location)
    return attributes.charge_type_attributes(ledger.attribute_values, ledger.charge_types, defaults)


def _charge_field_sql(name: str) -> str:
    return f"arg_min(value, value_id) FILTER (WHERE field_name = '{name}')"


STORED_CHARGE_SQL = f"""
SELECT record_id AS code, {_charge_field_sql('VAT Code')} AS vat_letter,
       {_charge_field_sql('Subjective')} AS subjective, {_charge_field_sql('Subanalysis')} AS subanalysis,
       {_charge_field_sql('Cost Centre')} AS cost_centre, {_charge_field_sql('Objective')} AS objective
FROM attribute_values WHERE tablename = 'account_debit_types' GROUP BY record_id
"""

CHARGE_TYPE_ATTRIBUTES_SQL = f"""
WITH s AS ({STORED_CHARGE_SQL}),
j AS (
    SELECT t.code, coalesce(s.vat_letter, {setting_sql('default_vat_code')}) AS vat_letter,
           coalesce(s.subjective, {setting_sql('subjective')}) AS subjective,
           coalesce(s.subanalysis, {setting_sql('subanalysis')}) AS subanalysis,
           s.cost_centre, s.objective
    FROM charge_types t LEFT JOIN s USING (code)
)
SELECT code, vat_letter, {VAT_LABEL_SQL.format(letter='vat_letter')} AS vat_code,
       subjective, subanalysis, cost_centre, objective
FROM j
"""


def resolve_income_accounts_job(spark: SparkSession, location: str) -> DataFrame:
    """Account segments and VAT label for each crediting branch and charge type.

    The pairs are the product of two small dimension lists: the branches named
    on ledger lines (plus ``UNKNOWN``) and the charge catalogue's codes.
    """
    ledger, defaults = open_ledger(spark, location)
    branches = (
        ledger.account_lines.select(F.col("branch").alias("credit_branch"))
        .where(F.col("credit_branch").isNotNull())
        .unionByName(spark.createDataFrame([("UNKNOWN",)], "credit_branch string"))
        .distinct()
    )
    codes = ledger.charge_types.select(F.col("code").alias("debit_type")).distinct()
    pairs = branches.crossJoin(codes)
    resolved = attributes.resolve_income_accounts(pairs, ledger.attribute_values, defaults)
    return resolved.select(
        F.col("credit_branch").alias("branch"),
        "debit_type",
        "cost_centre",
        "objective",
        "subjective",
        "subanalysis",
        "cost_centre_offset",
        "objective_offset",
        "subjective_offset",
        "subanalysis_offset",
        "vat_code",
    )


def _blank_sql(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ('', '0'))"


RESOLVE_INCOME_ACCOUNTS_SQL = f"""
WITH b AS (
    SELECT record_id AS branch,
           arg_min(value, value_id) FILTER (WHERE field_name = 'Income Cost Centre') AS cc,
           arg_min(value, value_id) FILTER (WHERE field_name = 'Income Objective') AS obj
    FROM attribute_values WHERE tablename = 'branches' GROUP BY record_id
),
s AS ({STORED_CHARGE_SQL}),
pairs AS (
    SELECT br.branch, t.code AS debit_type FROM
    (SELECT DISTINCT branch FROM account_lines WHERE branch IS NOT NULL UNION SELECT 'UNKNOWN') br,
    (SELECT DISTINCT code FROM charge_types) t
),
r AS (
    SELECT p.branch, p.debit_type,
           CASE WHEN NOT {_blank_sql('s.cost_centre')} THEN s.cost_centre
                ELSE coalesce(b.cc, {setting_sql('cost_centre')}) END AS cost_centre,
           CASE WHEN NOT {_blank_sql('s.objective')} THEN s.objective
                ELSE coalesce(b.obj, {setting_sql('objective')}) END AS objective,
           coalesce(s.subjective, {setting_sql('subjective')}) AS subjective,
           coalesce(s.subanalysis, {setting_sql('subanalysis')}) AS subanalysis,
           coalesce(s.vat_letter, {setting_sql('default_vat_code')}) AS vat_letter
    FROM pairs p LEFT JOIN b ON b.branch = p.branch LEFT JOIN s ON s.code = p.debit_type
)
SELECT branch, debit_type, cost_centre, objective, subjective, subanalysis,
       {setting_sql('cost_centre_offset')} AS cost_centre_offset, objective AS objective_offset,
       {setting_sql('subjective_offset')} AS subjective_offset,
       {setting_sql('subanalysis_offset')} AS subanalysis_offset,
       {VAT_LABEL_SQL.format(letter='vat_letter')} AS vat_code
FROM r
"""


def effective_attributes_job(spark: SparkSession, location: str) -> DataFrame:
    """Each known branch's stored income codes beside the effective ones."""
    ledger, defaults = open_ledger(spark, location)
    return attributes.effective_attributes(known_branches(ledger), ledger.attribute_values, defaults)


EFFECTIVE_ATTRIBUTES_SQL = f"""
WITH br AS (
    SELECT branch FROM account_lines WHERE branch IS NOT NULL
    UNION SELECT branch FROM staff_members WHERE branch IS NOT NULL
),
b AS (
    SELECT record_id AS branch,
           arg_min(value, value_id) FILTER (WHERE field_name = 'Income Cost Centre') AS cc,
           arg_min(value, value_id) FILTER (WHERE field_name = 'Income Objective') AS obj
    FROM attribute_values WHERE tablename = 'branches' GROUP BY record_id
)
SELECT br.branch, b.cc AS stored_cost_centre, coalesce(b.cc, {setting_sql('cost_centre')}) AS effective_cost_centre,
       b.obj AS stored_objective, coalesce(b.obj, {setting_sql('objective')}) AS effective_objective,
       (b.cc IS NULL OR b.obj IS NULL) AS uses_default
FROM br LEFT JOIN b USING (branch)
"""

# --------------------------------------------------------------------------
# till reports


def daily_takings_by_branch_job(spark: SparkSession, location: str) -> DataFrame:
    """Daily income taken per branch from till and kiosk payments."""
    ledger, _ = open_ledger(spark, location)
    pays = selection.income_lines(ledger.account_lines)
    return pays.groupBy(F.to_date("posted_at").alias("day"), or_default("branch", "UNKNOWN").alias("branch")).agg(
        (-F.sum("amount")).cast(MONEY).alias("taken"), F.count(F.lit(1)).alias("payments")
    )


DAILY_TAKINGS_BY_BRANCH_SQL = f"""
SELECT posted_at::DATE AS day, CASE WHEN branch IS NULL OR branch IN ('', '0') THEN 'UNKNOWN' ELSE branch END AS branch,
       (-sum(amount))::DECIMAL(28,6) AS taken, count(*) AS payments
FROM (SELECT DISTINCT * FROM account_lines WHERE {INCOME_CONDITION_SQL})
GROUP BY ALL
"""


def top_takers_job(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """The ``k`` staff accounts that took the most till income."""
    ledger, _ = open_ledger(spark, location)
    pays = selection.income_lines(ledger.account_lines)
    taken = pays.groupBy("manager_id").agg((-F.sum("amount")).cast(MONEY).alias("taken"))
    top = taken.orderBy(F.col("taken").desc(), F.col("manager_id").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("taken").desc(), F.col("manager_id"))).cast("int").alias("rank"),
        "manager_id",
        "taken",
    )


TOP_TAKERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY taken DESC, manager_id))::INT AS rank, manager_id, taken FROM (
    SELECT manager_id, (-sum(amount))::DECIMAL(28,6) AS taken
    FROM (SELECT DISTINCT * FROM account_lines WHERE {INCOME_CONDITION_SQL}) GROUP BY manager_id
) ORDER BY taken DESC, manager_id LIMIT 10
"""


def unapplied_credit_job(spark: SparkSession, location: str) -> DataFrame:
    """Income payments not fully applied to charges through offsets."""
    ledger, _ = open_ledger(spark, location)
    pays = selection.income_lines(ledger.account_lines).select("line_id", (-F.col("amount")).alias("paid"))
    existing = lines_of(ledger).select(F.col("line_id").alias("debit_id"))
    applied = (
        ledger.account_offsets.where(F.col("amount") < 0)
        .join(existing, "debit_id", "left_semi")
        .join(pays.select(F.col("line_id").alias("credit_id")), "credit_id", "left_semi")
        .groupBy("credit_id")
        .agg((-F.sum("amount")).alias("applied"))
    )
    joined = pays.join(applied, pays["line_id"] == applied["credit_id"], "left")
    applied_col = F.coalesce("applied", F.lit(0)).cast(MONEY)
    out = joined.select(
        "line_id",
        F.col("paid").cast(MONEY).alias("paid"),
        applied_col.alias("applied"),
        (F.col("paid") - applied_col).cast(MONEY).alias("unapplied"),
    )
    return out.where(F.col("unapplied") > 0)


UNAPPLIED_CREDIT_SQL = f"""
WITH p AS (SELECT DISTINCT line_id, -amount AS paid FROM account_lines WHERE {INCOME_CONDITION_SQL}),
a AS (
    SELECT o.credit_id, -sum(o.amount) AS applied FROM account_offsets o
    WHERE o.amount < 0 AND o.debit_id IN (SELECT line_id FROM account_lines)
    GROUP BY o.credit_id
)
SELECT line_id, paid::DECIMAL(28,6) AS paid, coalesce(applied, 0)::DECIMAL(28,6) AS applied,
       (paid - coalesce(applied, 0))::DECIMAL(28,6) AS unapplied
FROM p LEFT JOIN a ON a.credit_id = p.line_id
WHERE paid - coalesce(applied, 0) > 0
"""


# --------------------------------------------------------------------------
# statements for the per-session income jobs (stored branches, every cashup)


def _blank_default_sql(c: str, default: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN ('', '0') THEN '{default}' ELSE {c} END"


def split_postings_sql(sessions_sql: str, lines_sql: str) -> str:
    """Split postings of the session lines ``sessions_sql`` with lookups in ``lines_sql``."""
    return f"""
WITH s AS ({sessions_sql}),
l AS ({lines_sql}),
origin AS ({ORIGIN_SQL}),
postings AS (
    SELECT cashup_id, 'surplus' AS source, {_blank_default_sql('branch', 'UNKNOWN')} AS credit_branch,
           {_blank_default_sql('branch', 'UNKNOWN')} AS debit_branch, 'CASHUP_SURPLUS' AS credit_type,
           'CASHUP_SURPLUS' AS debit_type, {_blank_default_sql('payment_type', 'CASH')} AS payment_type,
           'INCOME' AS direction, abs(amount) AS gross
    FROM s WHERE cashup_id IS NOT NULL AND credit_type = 'CASHUP_SURPLUS' AND debit_type IS NULL AND amount < 0
    UNION ALL
    SELECT cashup_id, 'deficit', {_blank_default_sql('branch', 'UNKNOWN')}, {_blank_default_sql('branch', 'UNKNOWN')},
           'CASHUP_DEFICIT', 'CASHUP_DEFICIT', {_blank_default_sql('payment_type', 'CASH')}, 'DEFICIT', abs(amount)
    FROM s WHERE cashup_id IS NOT NULL AND debit_type = 'CASHUP_DEFICIT' AND credit_type IS NULL AND amount > 0
    UNION ALL
    SELECT c.cashup_id, 'income', {_unknown_sql('c.branch')}, {_unknown_sql('d.branch')}, c.credit_type, d.debit_type,
           {_unknown_sql('c.payment_type')}, 'INCOME', -o.amount
    FROM account_offsets o JOIN s c ON c.line_id = o.credit_id JOIN l d ON d.line_id = o.debit_id
    WHERE c.cashup_id IS NOT NULL AND o.amount < 0 AND c.debit_type IS NULL AND c.credit_type IS NOT NULL
      AND c.credit_type <> 'CASHUP_SURPLUS' AND c.payment_type IS NOT NULL AND c.amount < 0
      AND (c.description IS NULL OR NOT contains(lower(c.description), 'pay360'))
    UNION ALL
    SELECT p.cashup_id, 'payout', {_unknown_sql('p.branch')}, {_unknown_sql('c.branch')}, 'REFUND',
           coalesce(g.origin_type, 'UNKNOWN'), {_unknown_sql('p.payment_type')}, 'PAYOUT', abs(o.amount)
    FROM account_offsets o JOIN s p ON p.line_id = o.debit_id JOIN l c ON c.line_id = o.credit_id
    LEFT JOIN origin g ON g.credit_id = o.credit_id
    WHERE p.cashup_id IS NOT NULL AND p.debit_type = 'PAYOUT' AND p.credit_type IS NULL AND p.amount > 0 AND o.amount <> 0
),
coded AS ({VAT_CODE_OF_DEBIT_SQL}),
parts AS (
    SELECT *, printf('%.2f', gross::DOUBLE)::DECIMAL(18,2) AS gross2,
           CASE WHEN source IN ('surplus', 'deficit') OR vat_code <> 'STANDARD'
                THEN printf('%.2f', gross::DOUBLE)::DECIMAL(18,2)
                ELSE printf('%.2f', gross::DOUBLE / 1.2)::DECIMAL(18,2) END AS net_pos,
           CASE WHEN direction IN ('PAYOUT', 'DEFICIT') THEN -1 ELSE 1 END AS sign
    FROM coded
)
SELECT cashup_id, source, credit_branch, debit_branch, credit_type, debit_type, payment_type, direction, vat_code,
       gross2 AS gross, (net_pos * sign)::DECIMAL(18,2) AS net, ((gross2 - net_pos) * sign)::DECIMAL(18,2) AS vat
FROM parts
"""


SPLIT_POSTINGS_SQL = split_postings_sql(SESSION_SQL, DISTINCT_LINES_SQL)

SUMMARY_KEYS_SQL = "cashup_id, credit_branch, debit_branch, credit_type, debit_type, payment_type, direction"

INCOME_SUMMARY_SQL = f"""
SELECT {SUMMARY_KEYS_SQL}, sum(net)::DECIMAL(18,2) AS net, sum(vat)::DECIMAL(18,2) AS vat, count(*) AS postings
FROM ({SPLIT_POSTINGS_SQL}) GROUP BY {SUMMARY_KEYS_SQL} HAVING sum(net) <> 0
"""

VAT_ROUNDING_DRIFT_SQL = f"""
WITH g AS (
    SELECT cashup_id, debit_type, count(*) AS postings, sum(gross)::DECIMAL(18,2) AS gross,
           sum(net)::DECIMAL(18,2) AS net_each, sum(vat)::DECIMAL(18,2) AS vat_each
    FROM ({SPLIT_POSTINGS_SQL}) WHERE vat_code = 'STANDARD' AND source = 'income'
    GROUP BY cashup_id, debit_type
),
o AS (SELECT *, printf('%.2f', gross::DOUBLE / 1.2)::DECIMAL(18,2) AS net_once FROM g)
SELECT cashup_id, debit_type, postings, gross, net_each, vat_each, net_once, (gross - net_once)::DECIMAL(18,2) AS vat_once,
       (vat_each - (gross - net_once))::DECIMAL(18,2) AS drift
FROM o
"""

NUMBER_JOURNAL_ROWS_SQL = f"""
WITH s AS ({INCOME_SUMMARY_SQL})
SELECT row_number() OVER (ORDER BY c.closed_at, s.cashup_id, credit_branch NULLS FIRST, debit_branch NULLS FIRST,
                                   credit_type NULLS FIRST, debit_type NULLS FIRST, payment_type NULLS FIRST,
                                   direction NULLS FIRST) AS seq,
       printf('AGG%06d', seq) AS document_number, s.cashup_id, c.closed_at,
       credit_branch, debit_branch, credit_type, debit_type, payment_type, direction, net, vat
FROM s JOIN cashups c USING (cashup_id)
"""

RECONCILE_CASHUPS_SQL = f"""
WITH j AS (SELECT cashup_id, sum(net + vat)::DECIMAL(18,2) AS journal_total FROM ({INCOME_SUMMARY_SQL}) GROUP BY cashup_id),
sess AS ({SESSION_SQL}),
e AS (
    SELECT cashup_id, (-sum(amount))::DECIMAL(18,2) AS expected_total FROM sess
    WHERE cashup_id IS NOT NULL AND (
        ({INCOME_CONDITION_SQL})
        OR (debit_type = 'PAYOUT' AND credit_type IS NULL AND amount > 0)
        OR (credit_type = 'CASHUP_SURPLUS' AND debit_type IS NULL AND amount < 0)
        OR (debit_type = 'CASHUP_DEFICIT' AND credit_type IS NULL AND amount > 0))
    GROUP BY cashup_id
),
b AS (
    SELECT coalesce(j.cashup_id, e.cashup_id) AS cashup_id, coalesce(journal_total, 0)::DECIMAL(18,2) AS journal_total,
           coalesce(expected_total, 0)::DECIMAL(18,2) AS expected_total
    FROM j FULL OUTER JOIN e ON j.cashup_id = e.cashup_id
)
SELECT cashup_id, journal_total, expected_total, (expected_total - journal_total)::DECIMAL(18,2) AS difference,
       abs(expected_total - journal_total) > 0.01 AS flagged
FROM b
"""


def _journal_sql(exclude: bool = True, start: dt.date | None = None, end: dt.date | None = None) -> str:
    """The income journal with repaired branches.

    ``exclude`` keeps unsent cashups only; ``start`` and ``end`` bound the
    cashups' closing day (half-open).
    """
    repaired = f"SELECT l.* REPLACE (r.branch AS branch) FROM ({DISTINCT_LINES_SQL}) l JOIN ({DEBIT_REPAIR_SQL}) r USING (line_id)"
    conditions = ["TRUE"]
    if exclude:
        conditions.append(
            "NOT EXISTS (SELECT 1 FROM export_ledger e "
            "WHERE e.kind = 'cashup' AND e.record_key = c.cashup_id::VARCHAR)"
        )
    if start is not None:
        conditions.append(f"c.closed_at >= TIMESTAMP '{start.isoformat()}'")
    if end is not None:
        conditions.append(f"c.closed_at < TIMESTAMP '{end.isoformat()}'")
    unsent = f"SELECT * FROM cashups c WHERE {' AND '.join(conditions)}"
    sessions_sql = (
        f"SELECT r.*, a.cashup_id FROM ({repaired}) r JOIN ({SESSION_SQL}) a USING (line_id) "
        f"WHERE a.cashup_id IN (SELECT cashup_id FROM ({unsent}))"
    )
    split = split_postings_sql(sessions_sql, repaired)
    return f"""
WITH summary AS (
    SELECT {SUMMARY_KEYS_SQL}, sum(net)::DECIMAL(18,2) AS net, sum(vat)::DECIMAL(18,2) AS vat
    FROM ({split}) GROUP BY {SUMMARY_KEYS_SQL} HAVING sum(net) <> 0
),
numbered AS (
    SELECT s.*, c.closed_at, c.register_id,
           row_number() OVER (ORDER BY c.closed_at, s.cashup_id, credit_branch NULLS FIRST, debit_branch NULLS FIRST,
                                       credit_type NULLS FIRST, debit_type NULLS FIRST, payment_type NULLS FIRST,
                                       direction NULLS FIRST) AS seq
    FROM summary s JOIN cashups c USING (cashup_id)
),
b AS (
    SELECT record_id AS branch,
           arg_min(value, value_id) FILTER (WHERE field_name = 'Income Cost Centre') AS cc,
           arg_min(value, value_id) FILTER (WHERE field_name = 'Income Objective') AS obj
    FROM attribute_values WHERE tablename = 'branches' GROUP BY record_id
),
ct AS ({STORED_CHARGE_SQL}),
coded AS (
    SELECT n.*,
           CASE WHEN NOT {_blank_sql('ct.cost_centre')} THEN ct.cost_centre
                ELSE coalesce(b.cc, {setting_sql('cost_centre')}) END AS cost_centre,
           CASE WHEN NOT {_blank_sql('ct.objective')} THEN ct.objective
                ELSE coalesce(b.obj, {setting_sql('objective')}) END AS objective,
           coalesce(ct.subjective, {setting_sql('subjective')}) AS subjective,
           coalesce(ct.subanalysis, {setting_sql('subanalysis')}) AS subanalysis,
           {VAT_LABEL_SQL.format(letter=f"coalesce(ct.vat_letter, {setting_sql('default_vat_code')})")} AS vat_code,
           replace(replace(CASE WHEN direction = 'PAYOUT' THEN 'REFUND ' || coalesce(payment_type, '') || ' ' || coalesce(n.debit_type, '')
                WHEN direction = 'DEFICIT' THEN 'CASHUP DEFICIT ' || coalesce(payment_type, '')
                WHEN n.debit_type = 'CASHUP_SURPLUS' THEN 'CASHUP SURPLUS ' || coalesce(payment_type, '')
                ELSE coalesce(payment_type, '') || ' ' || coalesce(n.debit_type, '') END, '|', ''), '"', '') AS line_description
    FROM numbered n LEFT JOIN b ON b.branch = n.credit_branch LEFT JOIN ct ON ct.code = n.debit_type
)
SELECT printf('AGG%06d', seq) AS document_number,
       strftime(closed_at, '%b%d/%y') || ':' || register_id::VARCHAR || '(' || cashup_id::VARCHAR || ')-' || credit_branch
           AS document_description,
       strftime(closed_at, '%Y/%m/%d') AS document_date, 1 AS line_number, net AS line_amount,
       cost_centre, objective, subjective, subanalysis, {setting_sql('cost_centre_offset')} AS cost_centre_offset,
       objective AS objective_offset, {setting_sql('subjective_offset')} AS subjective_offset,
       {setting_sql('subanalysis_offset')} AS subanalysis_offset, line_description, vat_code, vat AS vat_amount,
       seq, cashup_id
FROM coded
"""


INCOME_JOURNAL_SQL = _journal_sql()
JOURNAL_FOR_WINDOW_SQL = _journal_sql(start=JUNE_2025[0], end=JUNE_2025[1])

JOURNAL_TOTALS_BY_ACCOUNT_SQL = f"""
SELECT date_trunc('month', strptime(document_date, '%Y/%m/%d'))::DATE AS month,
       cost_centre, objective, subjective, subanalysis, vat_code,
       sum(line_amount)::DECIMAL(18,2) AS net, sum(vat_amount)::DECIMAL(18,2) AS vat, count(*) AS rows
FROM ({_journal_sql(exclude=False)})
GROUP BY ALL
"""

CASHUP_VARIANCE_SQL = f"""
WITH j AS (
    SELECT cashup_id, sum(line_amount + vat_amount)::DECIMAL(18,2) AS journal_total
    FROM ({_journal_sql(exclude=False)}) GROUP BY cashup_id
)
SELECT c.cashup_id, c.register_id, c.closed_at, c.amount::DECIMAL(18,2) AS declared_amount,
       coalesce(j.journal_total, 0)::DECIMAL(18,2) AS journal_total,
       (c.amount::DECIMAL(18,2) - coalesce(j.journal_total, 0))::DECIMAL(18,2) AS variance
FROM cashups c LEFT JOIN j USING (cashup_id)
WHERE c.amount IS NOT NULL
"""


ALL_POSTINGS_SQL = f"""
WITH l AS ({DISTINCT_LINES_SQL}),
origin AS ({ORIGIN_SQL})
SELECT 'surplus' AS source, line_id AS source_id, posted_at, {_blank_default_sql('branch', 'UNKNOWN')} AS credit_branch,
       {_blank_default_sql('branch', 'UNKNOWN')} AS debit_branch, 'CASHUP_SURPLUS' AS credit_type,
       'CASHUP_SURPLUS' AS debit_type, {_blank_default_sql('payment_type', 'CASH')} AS payment_type,
       'INCOME' AS direction, abs(amount) AS gross
FROM l WHERE credit_type = 'CASHUP_SURPLUS' AND debit_type IS NULL AND amount < 0
UNION ALL
SELECT 'deficit', line_id, posted_at, {_blank_default_sql('branch', 'UNKNOWN')}, {_blank_default_sql('branch', 'UNKNOWN')},
       'CASHUP_DEFICIT', 'CASHUP_DEFICIT', {_blank_default_sql('payment_type', 'CASH')}, 'DEFICIT', abs(amount)
FROM l WHERE debit_type = 'CASHUP_DEFICIT' AND credit_type IS NULL AND amount > 0
UNION ALL
SELECT 'income', o.offset_id, c.posted_at, {_unknown_sql('c.branch')}, {_unknown_sql('d.branch')}, c.credit_type,
       d.debit_type, {_unknown_sql('c.payment_type')}, 'INCOME', -o.amount
FROM account_offsets o JOIN l c ON c.line_id = o.credit_id JOIN l d ON d.line_id = o.debit_id
WHERE o.amount < 0 AND c.debit_type IS NULL AND c.credit_type IS NOT NULL AND c.credit_type <> 'CASHUP_SURPLUS'
  AND c.payment_type IS NOT NULL AND c.amount < 0
  AND (c.description IS NULL OR NOT contains(lower(c.description), 'pay360'))
UNION ALL
SELECT 'payout', o.offset_id, p.posted_at, {_unknown_sql('p.branch')}, {_unknown_sql('c.branch')}, 'REFUND',
       coalesce(g.origin_type, 'UNKNOWN'), {_unknown_sql('p.payment_type')}, 'PAYOUT', abs(o.amount)
FROM account_offsets o JOIN l p ON p.line_id = o.debit_id JOIN l c ON c.line_id = o.credit_id
LEFT JOIN origin g ON g.credit_id = o.credit_id
WHERE p.debit_type = 'PAYOUT' AND p.credit_type IS NULL AND p.amount > 0 AND o.amount <> 0
"""

DESCRIBE_JOURNAL_ROWS_SQL = f"""
SELECT n.seq, n.cashup_id, credit_branch, debit_branch, credit_type, debit_type, payment_type, direction,
       strftime(n.closed_at, '%b%d/%y') || ':' || c.register_id::VARCHAR || '(' || n.cashup_id::VARCHAR || ')-' || credit_branch
           AS document_description,
       strftime(n.closed_at, '%Y/%m/%d') AS document_date,
       replace(replace(CASE WHEN direction = 'PAYOUT' THEN 'REFUND ' || coalesce(payment_type, '') || ' ' || coalesce(debit_type, '')
            WHEN direction = 'DEFICIT' THEN 'CASHUP DEFICIT ' || coalesce(payment_type, '')
            WHEN debit_type = 'CASHUP_SURPLUS' THEN 'CASHUP SURPLUS ' || coalesce(payment_type, '')
            ELSE coalesce(payment_type, '') || ' ' || coalesce(debit_type, '') END, '|', ''), '"', '') AS line_description
FROM ({NUMBER_JOURNAL_ROWS_SQL}) n JOIN cashups c USING (cashup_id)
"""
