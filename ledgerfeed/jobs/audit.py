"""Jobs for auditors and finance: what lies behind the feeds, and what they missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfeed.functions.columns import is_blank, normalised_number
from ledgerfeed.jobs.common import DISTINCT_LINES_SQL, INCOME_CONDITION_SQL, SESSION_SQL, lines_of, open_ledger, setting_sql
from ledgerfeed.jobs.income import DEBIT_REPAIR_SQL, SUMMARY_KEYS_SQL, split_postings_sql
from ledgerfeed.operators import attributes, invoices, postings, repair, selection, settlements
from ledgerfeed.plans import income_journal as plan
from ledgerfeed.session import materialize
from ledgerfeed.sources.lists import list_records
from ledgerfeed.sources.schemas import AMOUNT, MONEY


def trace_journal_job(spark: SparkSession, location: str) -> DataFrame:
    """Every posting behind the income journal of all cashups, with the journal row that it went into."""
    ledger, defaults = open_ledger(spark, location)
    return plan.trace_journal(ledger, defaults)


def correct_sent_cashups_job(spark: SparkSession, location: str) -> DataFrame:
    """What each sent cashup was short because lines reached the extract later.

    The journal that makes up for it is written beside the job's other tables.
    """
    ledger, defaults = open_ledger(spark, location)
    late = plan.late_lines_of_sent_cashups(ledger)
    materialize(plan.correction_journal(ledger, defaults, late), "correction-journal")
    return late.groupBy("cashup_id", "sent_at").agg(
        F.count("*").alias("late_lines"), (-F.sum("amount")).cast(MONEY).alias("short")
    )


CORRECT_SENT_CASHUPS_SQL = f"""
SELECT s.cashup_id, e.sent_at, count(*) AS late_lines, (-sum(s.amount))::DECIMAL(28,6) AS short
FROM ({SESSION_SQL}) s
JOIN (SELECT record_key, min(submitted_at) AS sent_at FROM export_ledger WHERE kind = 'cashup' GROUP BY record_key) e
  ON e.record_key = s.cashup_id::VARCHAR
WHERE s.recorded_at > e.sent_at AND (({INCOME_CONDITION_SQL})
    OR (credit_type = 'CASHUP_SURPLUS' AND debit_type IS NULL AND amount < 0)
    OR (debit_type IN ('PAYOUT', 'CASHUP_DEFICIT') AND credit_type IS NULL AND amount > 0))
GROUP BY s.cashup_id, e.sent_at
"""


def income_on_default_codes_job(spark: SparkSession, location: str) -> DataFrame:
    """Income booked to the default cost centre or objective, because neither charge type nor branch has its own."""
    ledger, _ = open_ledger(spark, location)
    lines = repair.backfill_kiosk_branch(lines_of(ledger), ledger.staff_members)
    paid = lines.where(selection.income_condition(F.col("online")))
    posted = postings.income_postings(paid, ledger.account_offsets, lines)
    sums = posted.groupBy(F.col("credit_branch").alias("branch"), "debit_type").agg(F.sum("gross").cast(MONEY).alias("gross"))
    branches = attributes.stored_branch_attributes(ledger.attribute_values).toDF("branch", "_branch_centre", "_branch_objective")
    charges = attributes.stored_charge_attributes(ledger.attribute_values).select(
        F.col("code").alias("debit_type"), F.col("cost_centre").alias("_centre"), F.col("objective").alias("_objective")
    )
    return (
        sums.join(branches, "branch", "left")
        .join(charges, "debit_type", "left")
        .select(
            "branch",
            "debit_type",
            (is_blank("_centre") & F.col("_branch_centre").isNull()).alias("default_cost_centre"),
            (is_blank("_objective") & F.col("_branch_objective").isNull()).alias("default_objective"),
            "gross",
        )
        .where("default_cost_centre or default_objective")
    )


INCOME_ON_DEFAULT_CODES_SQL = f"""
WITH stored AS (
    SELECT tablename, record_id, field_name, arg_min(value, value_id) AS value
    FROM attribute_values GROUP BY ALL
),
credits AS (
    SELECT c.line_id, CASE WHEN c.branch IS NULL AND starts_with(c.payment_type, 'SIP') THEN s.branch ELSE c.branch END AS branch
    FROM (SELECT DISTINCT * FROM account_lines WHERE {INCOME_CONDITION_SQL}) c
    LEFT JOIN staff_members s ON s.staff_id = c.manager_id
),
income AS (
    SELECT CASE WHEN c.branch IS NULL OR c.branch IN ('', '0') THEN 'UNKNOWN' ELSE c.branch END AS branch,
           d.debit_type, (-sum(o.amount))::DECIMAL(28,6) AS gross
    FROM account_offsets o JOIN credits c ON c.line_id = o.credit_id JOIN ({DISTINCT_LINES_SQL}) d ON d.line_id = o.debit_id
    WHERE o.amount < 0 GROUP BY ALL
),
flagged AS (
    SELECT i.branch, i.debit_type,
        NOT EXISTS (SELECT 1 FROM stored s WHERE s.tablename = 'account_debit_types' AND s.field_name = 'Cost Centre'
                    AND s.record_id = i.debit_type AND s.value NOT IN ('', '0'))
        AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.tablename = 'branches' AND s.field_name = 'Income Cost Centre'
                        AND s.record_id = i.branch) AS default_cost_centre,
        NOT EXISTS (SELECT 1 FROM stored s WHERE s.tablename = 'account_debit_types' AND s.field_name = 'Objective'
                    AND s.record_id = i.debit_type AND s.value NOT IN ('', '0'))
        AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.tablename = 'branches' AND s.field_name = 'Income Objective'
                        AND s.record_id = i.branch) AS default_objective, i.gross
    FROM income i
)
SELECT * FROM flagged WHERE default_cost_centre OR default_objective
"""


def shadowed_invoices_job(spark: SparkSession, location: str) -> DataFrame:
    """Closed invoices that no export will send, because an invoice of that number was sent before they closed."""
    ledger, _ = open_ledger(spark, location)
    latest = F.max(F.struct("submitted_at", "entry_id", "filename")).alias("latest")
    sent = ledger.export_ledger.where("kind = 'invoice'").groupBy(normalised_number("record_key").alias("_key")).agg(latest)
    closed = ledger.invoices.where("close_date is not null").withColumn("_key", normalised_number("invoice_number"))
    shadowed = closed.join(sent, "_key").where(F.col("close_date") > F.to_date("latest.submitted_at"))
    return shadowed.select(
        "invoice_id", "invoice_number", "vendor_id", "close_date",
        F.col("latest.submitted_at").alias("sent_at"), F.col("latest.filename").alias("filename"),
    )


SHADOWED_INVOICES_SQL = """
SELECT i.invoice_id, i.invoice_number, i.vendor_id, i.close_date, e.submitted_at AS sent_at, e.filename
FROM invoices i JOIN export_ledger e ON e.kind = 'invoice' AND lower(rtrim(e.record_key)) = lower(rtrim(i.invoice_number))
QUALIFY row_number() OVER (PARTITION BY i.invoice_id ORDER BY e.submitted_at DESC, e.entry_id DESC) = 1
    AND i.close_date > max(e.submitted_at) OVER (PARTITION BY i.invoice_id)::DATE
"""


DEBT_DAY = "2026-07-01"


def debt_recovery_job(spark: SparkSession, location: str) -> DataFrame:
    """What patrons owed at the end of June 2026, per month and type of charge."""
    ledger, _ = open_ledger(spark, location)
    before = lambda df, at: df.where(F.col(at) < F.lit(DEBT_DAY).cast("timestamp_ntz"))
    return settlements.outstanding_charges(before(ledger.account_lines, "posted_at"), before(ledger.account_offsets, "created_at"))


DEBT_RECOVERY_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM account_lines WHERE posted_at < '{DEBT_DAY}'),
settled AS (
    SELECT o.debit_id, sum(CASE WHEN c.credit_type = 'PAYMENT' THEN -o.amount ELSE 0 END) AS paid,
           sum(CASE WHEN c.credit_type = 'PAYMENT' THEN 0 ELSE -o.amount END) AS written_off
    FROM account_offsets o JOIN lines c ON c.line_id = o.credit_id AND c.credit_type <> 'REFUND'
    WHERE o.created_at < '{DEBT_DAY}' GROUP BY o.debit_id
),
charges AS (
    SELECT date_trunc('month', d.posted_at)::DATE AS month, d.debit_type, d.amount, coalesce(s.paid, 0) AS paid,
           coalesce(s.written_off, 0) AS written_off, d.amount - coalesce(s.paid, 0) - coalesce(s.written_off, 0) AS balance
    FROM lines d LEFT JOIN settled s ON s.debit_id = d.line_id
    WHERE d.credit_type IS NULL AND d.debit_type NOT IN ('PAYOUT', 'CASHUP_DEFICIT')
)
SELECT month, debit_type, sum(amount)::DECIMAL(28,6) AS charged, sum(paid)::DECIMAL(28,6) AS paid,
       sum(written_off)::DECIMAL(28,6) AS written_off, sum(greatest(balance, 0))::DECIMAL(28,6) AS owed,
       sum(greatest(-balance, 0))::DECIMAL(28,6) AS overpaid
FROM charges GROUP BY month, debit_type
"""


def excess_refunds_job(spark: SparkSession, location: str) -> DataFrame:
    """Charges for which more money was refunded than was ever paid, with the staff account behind the latest refund."""
    ledger, _ = open_ledger(spark, location)
    return settlements.excess_refunds(ledger.account_lines, ledger.account_offsets)


EXCESS_REFUNDS_SQL = f"""
WITH lines AS ({DISTINCT_LINES_SQL}),
linked AS (
    SELECT d.line_id, d.debit_type, c.credit_type, -o.amount AS settled, c.posted_at, c.manager_id, c.line_id AS credit_id
    FROM account_offsets o JOIN lines d ON d.line_id = o.debit_id JOIN lines c ON c.line_id = o.credit_id
    WHERE d.credit_type IS NULL AND d.debit_type <> 'PAYOUT' AND c.credit_type IN ('PAYMENT', 'REFUND')
),
sums AS (
    SELECT line_id, debit_type, coalesce(sum(settled) FILTER (credit_type = 'PAYMENT'), 0)::DECIMAL(28,6) AS paid,
           coalesce(sum(settled) FILTER (credit_type = 'REFUND'), 0)::DECIMAL(28,6) AS refunded
    FROM linked GROUP BY line_id, debit_type
),
latest AS (
    SELECT line_id, posted_at AS refunded_at, manager_id FROM linked WHERE credit_type = 'REFUND'
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY posted_at DESC, credit_id DESC) = 1
)
SELECT line_id, debit_type, paid, refunded, (refunded - paid)::DECIMAL(28,6) AS excess, refunded_at, manager_id
FROM sums JOIN latest USING (line_id) WHERE refunded > 0 AND refunded > paid
"""


def settlement_cases_job(spark: SparkSession, location: str) -> DataFrame:
    """Charges, payments, refunds and payouts gathered into cases by the offsets between them, with each case's balance."""
    ledger, _ = open_ledger(spark, location)
    return settlements.settlement_cases(ledger.account_lines, ledger.account_offsets)


YEAR_END = "2026-03-31"


def year_end_accruals_job(spark: SparkSession, location: str) -> DataFrame:
    """Goods delivered by the end of March 2026 whose invoice was still open then, per account."""
    ledger, defaults = open_ledger(spark, location)
    return invoices.accruals(ledger.invoices, ledger.invoice_orders, ledger.plugin_settings, defaults, YEAR_END)


YEAR_END_ACCRUALS_SQL = f"""
WITH mapped AS (
    SELECT key AS fund_code, value AS m
    FROM json_each((SELECT CASE WHEN json_valid(setting_value) THEN setting_value ELSE '{{}}' END
                    FROM plugin_settings WHERE setting_key = 'fund_field_mappings'))
),
goods AS (
    SELECT o.fund_code, CASE WHEN coalesce(o.quantity, 0) = 0 THEN 1 ELSE greatest(o.quantity, 0) END AS units,
           round(coalesce(o.unit_price, 0), 2) AS price
    FROM invoice_orders o JOIN invoices i USING (invoice_id)
    WHERE i.shipment_date <= '{YEAR_END}' AND (i.close_date IS NULL OR i.close_date > '{YEAR_END}')
)
SELECT {", ".join(
    f"coalesce(CASE WHEN m->>'{key}' NOT IN ('', '0') THEN m->>'{key}' END, {setting_sql(default)}) AS {column}"
    for key, (column, default) in invoices.FUND_SEGMENTS.items())},
    sum(units)::BIGINT AS units, sum(units * price)::DECIMAL(18,2) AS net
FROM goods LEFT JOIN mapped USING (fund_code) WHERE units > 0 GROUP BY 1, 2, 3, 4
"""


def recode_sent_income_job(spark: SparkSession, location: str) -> DataFrame:
    """Income already sent that moves from each branch's old cost centre to the one finance lists now.

    The correcting journal, with an entry out of the old and one into the new account, is written beside the job's other tables.
    """
    ledger, defaults = open_ledger(spark, location)
    lines = spark.read.parquet(f"{location}/list_lines.parquet")
    listed = list_records(lines, "branch accounts", ["branch_name", "cost_centre"], "line_no")
    branches = spark.read.parquet(f"{location}/branches.parquet")
    moved = materialize(attributes.moved_cost_centres(branches, listed, ledger.attribute_values, defaults), "moved-branches")
    sums = plan.income_by_moved_branch(ledger, defaults, moved)
    materialize(plan.recoding_journal(sums), "recoding-journal")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(AMOUNT).alias(c)
    by_branch = sums.groupBy("branch_code").agg(total("net"), total("vat"))
    return moved.join(by_branch, "branch_code", "left").na.fill(0, ["net", "vat"])


_REPAIRED_SQL = f"SELECT l.* REPLACE (r.branch AS branch) FROM ({DISTINCT_LINES_SQL}) l JOIN ({DEBIT_REPAIR_SQL}) r USING (line_id)"
_SENT_LINES_SQL = f"""
SELECT r.*, a.cashup_id FROM ({_REPAIRED_SQL}) r JOIN ({SESSION_SQL}) a USING (line_id)
WHERE a.cashup_id::VARCHAR IN (SELECT record_key FROM export_ledger WHERE kind = 'cashup')
"""

RECODE_SENT_INCOME_SQL = f"""
WITH listed AS (
    SELECT upper(trim(regexp_replace(line, ',[^,]*$', ''), ' "')) AS name, arg_min(regexp_extract(line, '([^,]*)$', 1), line_no) AS centre
    FROM (SELECT * FROM list_lines WHERE list = 'branch accounts' QUALIFY line_no > min(line_no) OVER ()) GROUP BY 1
),
stored AS (SELECT tablename, field_name, record_id, arg_min(value, value_id) AS value FROM attribute_values GROUP BY ALL),
moved AS (
    SELECT b.branch_code, coalesce(s.value, {setting_sql("cost_centre")}) AS old_cost_centre,
           coalesce(l.centre, {setting_sql("cost_centre")}) AS new_cost_centre
    FROM branches b LEFT JOIN listed l ON l.name = upper(trim(b.branch_name))
    LEFT JOIN stored s ON s.tablename = 'branches' AND s.field_name = 'Income Cost Centre' AND s.record_id = b.branch_code
),
rows AS (
    SELECT credit_branch, sum(net) AS net, sum(vat) AS vat FROM ({split_postings_sql(_SENT_LINES_SQL, _REPAIRED_SQL)}) j
    WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.tablename = 'account_debit_types' AND s.field_name = 'Cost Centre'
                      AND s.record_id = j.debit_type AND s.value NOT IN ('', '0'))
    GROUP BY {SUMMARY_KEYS_SQL} HAVING sum(net) <> 0
)
SELECT branch_code, old_cost_centre, new_cost_centre, coalesce(sum(net), 0)::DECIMAL(18,2) AS net, coalesce(sum(vat), 0)::DECIMAL(18,2) AS vat
FROM moved LEFT JOIN rows ON credit_branch = branch_code
WHERE old_cost_centre IS DISTINCT FROM new_cost_centre GROUP BY ALL
"""
