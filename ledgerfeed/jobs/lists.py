"""Loads from the hand-kept lists: the price list, branch accounts, suppliers and tills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfeed.operators import submissions, upkeep
from ledgerfeed.plans.list_load import load_lists
from ledgerfeed.session import materialize
from ledgerfeed.sources.ledger import read_table
from ledgerfeed.sources.lists import list_records
from ledgerfeed.sources.price_list import PRICE_LIST_COLUMNS, clean_price_list
from ledgerfeed.sources.schemas import MONEY
from ledgerfeed.sources.settings import vendor_rows

# Fields that a price list fills, with the ids the host system gives them.
CHARGE_FIELD_IDS = {"Cost Centre": 6, "Subanalysis": 5, "VAT Code": 3}
INCOME_COST_CENTRE_ID = 1


def _list(spark: SparkSession, location: str, name: str, columns: list[str], *keep: str) -> DataFrame:
    return list_records(spark.read.parquet(f"{location}/list_lines.parquet"), name, columns, *keep)


def price_list_job(spark: SparkSession, location: str) -> DataFrame:
    """The price list with amounts read from its price text and repeated codes flagged."""
    return clean_price_list(_list(spark, location, "prices", PRICE_LIST_COLUMNS))


def load_charge_types_job(spark: SparkSession, location: str) -> DataFrame:
    """The charge catalogue with the price list's new codes added."""
    return upkeep.load_charge_types(read_table(spark, location, "charge_types"), price_list_job(spark, location))


def load_charge_attributes_job(spark: SparkSession, location: str) -> DataFrame:
    """The custom fields with the price list's cost centres, income codes and VAT letters where none is stored."""
    staged = price_list_job(spark, location).select("code", "cost_centre", "income_code", "vat_code")
    return upkeep.load_charge_attributes(read_table(spark, location, "attribute_values"), staged, CHARGE_FIELD_IDS)


def match_vendors_job(spark: SparkSession, location: str) -> DataFrame:
    """Vendors with their numbers in finance's supplier sheet."""
    sheet = _list(spark, location, "suppliers", ["vendor_name", "supplier_number"])
    return upkeep.match_vendors(read_table(spark, location, "booksellers"), sheet)


def suggest_vendor_matches_job(spark: SparkSession, location: str) -> DataFrame:
    """The closest name in finance's supplier sheet for each active vendor that has no supplier number."""
    sheet = _list(spark, location, "suppliers", ["vendor_name", "supplier_number"], "line_no")
    mapped = vendor_rows(read_table(spark, location, "plugin_settings"), "vendor_supplier_mappings", "supplier_number")
    return upkeep.suggest_vendor_matches(read_table(spark, location, "booksellers"), sheet, mapped)


def merge_vendor_mappings_job(spark: SparkSession, location: str) -> DataFrame:
    """The stored supplier numbers with those of the supplier sheet merged in."""
    settings = read_table(spark, location, "plugin_settings")
    existing = vendor_rows(settings, "vendor_supplier_mappings", "supplier_number")
    return upkeep.merge_vendor_mappings(existing, match_vendors_job(spark, location))


def sync_branch_accounts_job(spark: SparkSession, location: str) -> DataFrame:
    """The custom fields with each branch's income cost centre as finance lists it, by branch name."""
    branches = spark.read.parquet(f"{location}/branches.parquet").select(
        F.col("branch_code").alias("branch"), upkeep.normalised_name("branch_name").alias("branch_name")
    )
    # a branch that is listed twice has its first account
    accounts = (
        _list(spark, location, "branch accounts", ["branch_name", "value"])
        .groupBy(upkeep.normalised_name("branch_name").alias("branch_name"))
        .agg(F.min("value").alias("value"))
        .where("value is not null")
    )
    values = read_table(spark, location, "attribute_values")
    return upkeep.sync_branch_attribute(values, branches, accounts, "Income Cost Centre", INCOME_COST_CENTRE_ID)


def load_registers_job(spark: SparkSession, location: str) -> DataFrame:
    """The tills with the listed new ones added; the host system numbers those when it opens them."""
    existing = spark.read.parquet(f"{location}/cash_registers.parquet")
    listed = _list(spark, location, "tills", ["name", "description", "branch", "starting_float"])
    staged = listed.withColumns(
        {
            "register_id": F.lit(None).cast("bigint"),
            "branch_default": F.lit(False),
            "starting_float": F.col("starting_float").try_cast(MONEY),
            "archived": F.lit(False),
        }
    )
    return upkeep.load_registers(existing, staged)


def load_upkeep_lists_job(spark: SparkSession, location: str) -> DataFrame:
    """What each record of finance's four lists did when all are loaded in one run.

    The tables as they are after the load are written beside the job's other tables.
    """
    table = lambda name: spark.read.parquet(f"{location}/{name}.parquet")
    loaded = load_lists(
        table("list_lines"), read_table(spark, location, "charge_types"), read_table(spark, location, "attribute_values"),
        table("branches"), read_table(spark, location, "booksellers"), read_table(spark, location, "plugin_settings"),
        table("cash_registers"), CHARGE_FIELD_IDS, INCOME_COST_CENTRE_ID,
    )
    for name in ("charge_types", "attribute_values", "plugin_settings", "cash_registers"):
        materialize(getattr(loaded, name), f"loaded-{name}")
    return loaded.outcomes


def latest_runs_job(spark: SparkSession, location: str) -> DataFrame:
    """The latest export run, and the latest one that found something to send."""
    return submissions.latest_runs(spark.read.parquet(f"{location}/run_log.parquet"))


_UPKEEP_NAME = "upper(trim(coalesce({}, '')))"

LOAD_UPKEEP_LISTS_SQL = f"""
WITH records AS (
    SELECT line_no, list, list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS f
    FROM list_lines QUALIFY line_no > min(line_no) OVER (PARTITION BY list)
),
keyed AS (
    SELECT line_no, list, CASE list WHEN 'prices' THEN {_UPKEEP_NAME.format("f[3]")}
           ELSE {_UPKEEP_NAME.format("f[3]")} || chr(10) || {_UPKEEP_NAME.format("f[1]")} END AS k
    FROM records WHERE list IN ('prices', 'tills')
),
known AS (
    SELECT 'prices' AS list, {_UPKEEP_NAME.format("code")} AS k FROM charge_types
    UNION SELECT 'tills', {_UPKEEP_NAME.format("branch")} || chr(10) || {_UPKEEP_NAME.format("name")} FROM cash_registers
),
entities AS (
    SELECT 'suppliers' AS list, vendor_id::VARCHAR AS target, {_UPKEEP_NAME.format("name")} AS k, (
        SELECT json_extract_string(CASE WHEN json_valid(setting_value) THEN setting_value ELSE '{{}}' END, '$."' || vendor_id || '"')
        FROM plugin_settings WHERE setting_key = 'vendor_supplier_mappings') AS stored
    FROM booksellers
    UNION ALL
    SELECT 'branch accounts', branch_code, {_UPKEEP_NAME.format("branch_name")}, (
        SELECT arg_min(value, value_id) FROM attribute_values
        WHERE tablename = 'branches' AND field_name = 'Income Cost Centre' AND record_id = branch_code)
    FROM branches
),
stored AS (
    SELECT r.line_no, r.list, e.target, r.f[2] AS value,
           coalesce(lag(r.f[2]) OVER (PARTITION BY r.list, e.target ORDER BY r.line_no), e.stored) AS before
    FROM records r LEFT JOIN entities e ON e.list = r.list AND e.k = {_UPKEEP_NAME.format("r.f[1]")}
    WHERE r.list IN ('suppliers', 'branch accounts')
)
SELECT line_no, list, NULL::VARCHAR AS target, CASE WHEN (list, k) IN (SELECT (list, k) FROM known) THEN 'known'
       WHEN row_number() OVER (PARTITION BY list, k ORDER BY line_no) > 1 THEN 'repeated' ELSE 'added' END AS outcome
FROM keyed
UNION ALL
SELECT line_no, list, target, CASE WHEN target IS NULL THEN 'unknown' WHEN before IS NULL THEN 'added'
                                   WHEN before = value THEN 'same' ELSE 'changed' END
FROM stored
"""

LATEST_RUNS_SQL = """
WITH labelled AS (
    SELECT *, CASE WHEN status IS DISTINCT FROM 'success' THEN 'failed' WHEN income_found OR invoices_found THEN 'processed'
                   ELSE 'nothing to process' END AS outcome
    FROM run_log
)
SELECT which, run_id, run_at, income_found, invoices_found, outcome FROM (
    SELECT 'latest' AS which, *, row_number() OVER (ORDER BY run_at DESC, run_id DESC) AS rn FROM labelled
    UNION ALL
    SELECT 'latest with results', *, row_number() OVER (ORDER BY run_at DESC, run_id DESC)
    FROM labelled WHERE income_found OR invoices_found
) WHERE rn = 1
"""
