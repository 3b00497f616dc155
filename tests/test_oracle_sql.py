"""Each job against its reference SQL, run by DuckDB over the same Parquet files."""

from __future__ import annotations

import decimal

import duckdb
import pytest

from ledgerfeed.jobs import audit, income, invoices, lists, quality, streams, submissions, upkeep
from ledgerfeed.sources.schemas import TABLES

PAIRS = {
    "income_lines": (income.income_lines_job, income.INCOME_LINES_SQL),
    "payout_lines": (income.payout_lines_job, income.PAYOUT_LINES_SQL),
    "surplus_postings": (income.surplus_postings_job, income.SURPLUS_POSTINGS_SQL),
    "deficit_postings": (income.deficit_postings_job, income.DEFICIT_POSTINGS_SQL),
    "backfill_kiosk_branch": (income.backfill_kiosk_branch_job, income.KIOSK_REPAIR_SQL),
    "backfill_debit_branch": (income.backfill_debit_branch_job, income.DEBIT_REPAIR_SQL),
    "kiosk_repair_counts": (income.kiosk_repair_counts_job, income.KIOSK_REPAIR_COUNTS_SQL),
    "assign_cashup_session": (income.assign_cashup_session_job, income.ASSIGN_CASHUP_SESSION_SQL),
    "cashup_session_totals": (income.cashup_session_totals_job, income.CASHUP_SESSION_TOTALS_SQL),
    "late_lines": (income.late_lines_job, income.LATE_LINES_SQL),
    "income_postings": (income.income_postings_job, income.INCOME_POSTINGS_SQL),
    "refund_origin": (income.refund_origin_job, income.REFUND_ORIGIN_SQL),
    "payout_postings": (income.payout_postings_job, income.PAYOUT_POSTINGS_SQL),
    "unknown_refund_origins": (income.unknown_refund_origins_job, income.UNKNOWN_REFUND_ORIGINS_SQL),
    "split_vat": (income.split_vat_job, income.SPLIT_VAT_SQL),
    "vat_totals_by_month": (income.vat_totals_by_month_job, income.VAT_TOTALS_BY_MONTH_SQL),
    "income_summary": (income.income_summary_job, income.INCOME_SUMMARY_SQL),
    "vat_rounding_drift": (income.vat_rounding_drift_job, income.VAT_ROUNDING_DRIFT_SQL),
    "number_journal_rows": (income.number_journal_rows_job, income.NUMBER_JOURNAL_ROWS_SQL),
    "reconcile_cashups": (income.reconcile_cashups_job, income.RECONCILE_CASHUPS_SQL),
    "income_journal": (income.income_journal_job, income.INCOME_JOURNAL_SQL),
    "journal_for_window": (income.journal_for_window_job, income.JOURNAL_FOR_WINDOW_SQL),
    "cashup_variance": (income.cashup_variance_job, income.CASHUP_VARIANCE_SQL),
    "journal_totals_by_account": (income.journal_totals_by_account_job, income.JOURNAL_TOTALS_BY_ACCOUNT_SQL),
    "all_postings": (income.all_postings_job, income.ALL_POSTINGS_SQL),
    "describe_journal_rows": (income.describe_journal_rows_job, income.DESCRIBE_JOURNAL_ROWS_SQL),
    "branch_attributes": (income.branch_attributes_job, income.BRANCH_ATTRIBUTES_SQL),
    "charge_type_attributes": (income.charge_type_attributes_job, income.CHARGE_TYPE_ATTRIBUTES_SQL),
    "resolve_income_accounts": (income.resolve_income_accounts_job, income.RESOLVE_INCOME_ACCOUNTS_SQL),
    "effective_attributes": (income.effective_attributes_job, income.EFFECTIVE_ATTRIBUTES_SQL),
    "daily_takings_by_branch": (income.daily_takings_by_branch_job, income.DAILY_TAKINGS_BY_BRANCH_SQL),
    "top_takers": (income.top_takers_job, income.TOP_TAKERS_SQL),
    "unapplied_credit": (income.unapplied_credit_job, income.UNAPPLIED_CREDIT_SQL),
    "invoices_in_window": (invoices.invoices_in_window_job, invoices.INVOICES_IN_WINDOW_SQL),
    "exclude_submitted_invoices": (invoices.exclude_submitted_invoices_job, invoices.EXCLUDE_SUBMITTED_INVOICES_SQL),
    "expand_units": (invoices.expand_units_job, invoices.EXPAND_UNITS_SQL),
    "price_order_lines": (invoices.price_order_lines_job, invoices.PRICE_ORDER_LINES_SQL),
    "place_adjustments": (invoices.place_adjustments_job, invoices.PLACE_ADJUSTMENTS_SQL),
    "price_adjustments": (invoices.price_adjustments_job, invoices.PRICE_ADJUSTMENTS_SQL),
    "number_invoice_lines": (invoices.number_invoice_lines_job, invoices.NUMBER_INVOICE_LINES_SQL),
    "invoice_totals": (invoices.invoice_totals_job, invoices.INVOICE_TOTALS_SQL),
    "resolve_fund_accounts": (invoices.resolve_fund_accounts_job, invoices.RESOLVE_FUND_ACCOUNTS_SQL),
    "distribution_accounts": (invoices.distribution_accounts_job, invoices.DISTRIBUTION_ACCOUNTS_SQL),
    "resolve_vendor_refs": (invoices.resolve_vendor_refs_job, invoices.RESOLVE_VENDOR_REFS_SQL),
    "fund_mapping_rows": (invoices.fund_mapping_rows_job, invoices.FUND_MAPPING_ROWS_SQL),
    "vendor_mapping_rows": (invoices.vendor_mapping_rows_job, invoices.VENDOR_MAPPING_ROWS_SQL),
    "fund_spend_by_month": (invoices.fund_spend_by_month_job, invoices.FUND_SPEND_BY_MONTH_SQL),
    "invoice_feed": (invoices.invoice_feed_job, invoices.INVOICE_FEED_SQL),
    "invoice_feed_for_window": (invoices.invoice_feed_for_window_job, invoices.INVOICE_FEED_FOR_WINDOW_SQL),
    "invoice_records": (invoices.invoice_records_job, invoices.INVOICE_RECORDS_SQL),
    "cashups_in_window": (submissions.cashups_in_window_job, submissions.CASHUPS_IN_WINDOW_SQL),
    "exclude_submitted_cashups": (submissions.exclude_submitted_cashups_job, submissions.EXCLUDE_SUBMITTED_CASHUPS_SQL),
    "assign_export_window": (submissions.assign_export_window_job, submissions.ASSIGN_EXPORT_WINDOW_SQL),
    "submission_gaps": (submissions.submission_gaps_job, submissions.SUBMISSION_GAPS_SQL),
    "recent_unsubmitted": (submissions.recent_unsubmitted_job, submissions.RECENT_UNSUBMITTED_SQL),
    "submission_history": (submissions.submission_history_job, submissions.SUBMISSION_HISTORY_SQL),
    "mark_submitted": (submissions.mark_submitted_job, submissions.MARK_SUBMITTED_SQL),
    "clear_submitted": (submissions.clear_submitted_job, submissions.CLEAR_SUBMITTED_SQL),
    "upsert_settings": (upkeep.upsert_settings_job, upkeep.UPSERT_SETTINGS_SQL),
    "vendor_coverage": (upkeep.vendor_coverage_job, upkeep.VENDOR_COVERAGE_SQL),
    "catalog_summary": (upkeep.catalog_summary_job, upkeep.CATALOG_SUMMARY_SQL),
    "catalog_listing": (upkeep.catalog_listing_job, upkeep.CATALOG_LISTING_SQL),
    "fill_attribute": (upkeep.fill_attribute_job, upkeep.FILL_ATTRIBUTE_SQL),
    "migrate_attribute": (upkeep.migrate_attribute_job, upkeep.MIGRATE_ATTRIBUTE_SQL),
    "dangling_offsets": (quality.dangling_offsets_job, quality.DANGLING_OFFSETS_SQL),
    "duplicate_lines": (quality.duplicate_lines_job, quality.DUPLICATE_LINES_SQL),
    "ingest_account_lines": (quality.ingest_account_lines_job, quality.INGEST_ACCOUNT_LINES_SQL),
    "ingest_invoices": (quality.ingest_invoices_job, quality.INGEST_INVOICES_SQL),
    "uncashed_takings": (streams.uncashed_takings_job, streams.UNCASHED_TAKINGS_SQL),
    "correct_sent_cashups": (audit.correct_sent_cashups_job, audit.CORRECT_SENT_CASHUPS_SQL),
    "income_on_default_codes": (audit.income_on_default_codes_job, audit.INCOME_ON_DEFAULT_CODES_SQL),
    "shadowed_invoices": (audit.shadowed_invoices_job, audit.SHADOWED_INVOICES_SQL),
    "debt_recovery": (audit.debt_recovery_job, audit.DEBT_RECOVERY_SQL),
    "excess_refunds": (audit.excess_refunds_job, audit.EXCESS_REFUNDS_SQL),
    "year_end_accruals": (audit.year_end_accruals_job, audit.YEAR_END_ACCRUALS_SQL),
    "recode_sent_income": (audit.recode_sent_income_job, audit.RECODE_SENT_INCOME_SQL),
    "load_upkeep_lists": (lists.load_upkeep_lists_job, lists.LOAD_UPKEEP_LISTS_SQL),
    "ledger_stream_ingest": (streams.ledger_stream_ingest_job, streams.LEDGER_STREAM_INGEST_SQL),
}


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.000001"))
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def extract(request, data_dir):
    location = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for name in [*TABLES, "list_lines", "branches", "cash_registers"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    yield location, con
    con.close()


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, extract, name):
    location, con = extract
    job, sql = PAIRS[name]
    df = job(spark, location)
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert _rows(df.collect()) == _rows(rel.fetchall())
