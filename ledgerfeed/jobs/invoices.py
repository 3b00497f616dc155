"""Invoice-side jobs: windows, units, prices, adjustments, numbering, accounts and the feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfeed.functions.columns import first_of_month
from ledgerfeed.jobs.common import open_ledger, setting_sql
from ledgerfeed.operators import invoices as inv
from ledgerfeed.operators import selection, submissions
from ledgerfeed.plans.invoice_feed import invoice_feed, run_invoices
from ledgerfeed.sources.settings import fund_mapping_rows, vendor_mapping_rows

JUNE_2025 = (dt.date(2025, 6, 1), dt.date(2025, 7, 1))


def invoices_in_window_job(spark: SparkSession, location: str, start=JUNE_2025[0], end=JUNE_2025[1]) -> DataFrame:
    """Closed invoices with start <= close_date < end (default June 2025)."""
    ledger, _ = open_ledger(spark, location)
    return selection.invoices_in_window(ledger.invoices, start, end)


INVOICES_IN_WINDOW_SQL = """
SELECT * FROM invoices WHERE close_date >= DATE '2025-06-01' AND close_date < DATE '2025-07-01'
"""


def exclude_submitted_invoices_job(spark: SparkSession, location: str) -> DataFrame:
    """Closed invoices whose number was never sent (case and trailing spaces ignored)."""
    ledger, _ = open_ledger(spark, location)
    closed = ledger.invoices.where(F.col("close_date").isNotNull())
    return submissions.exclude_submitted(closed, ledger.export_ledger, submissions.INVOICE).select(
        "invoice_id", "invoice_number", "vendor_id", "close_date"
    )


EXCLUDE_SUBMITTED_INVOICES_SQL = """
SELECT invoice_id, invoice_number, vendor_id, close_date FROM invoices i
WHERE close_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM export_ledger e WHERE e.kind = 'invoice' AND lower(rtrim(e.record_key)) = lower(rtrim(i.invoice_number))
)
"""


def expand_units_job(spark: SparkSession, location: str) -> DataFrame:
    """One row per unit received on each order line."""
    ledger, _ = open_ledger(spark, location)
    return inv.expand_units(ledger.invoice_orders).select("order_id", "invoice_id", F.col("unit_no").cast("int"))


EXPAND_UNITS_SQL = """
SELECT order_id, invoice_id, u::INT AS unit_no
FROM invoice_orders, range(1, CASE WHEN quantity IS NULL OR quantity = 0 THEN 1
                                    WHEN quantity < 0 THEN 0 ELSE quantity END + 1) t(u)
"""


def price_order_lines_job(spark: SparkSession, location: str) -> DataFrame:
    """Per order line, the unit's line amount, tax and tax code."""
    ledger, _ = open_ledger(spark, location)
    return inv.price_order_lines(ledger.invoice_orders).select("order_id", "line_amount", "tax_amount", "tax_code")


def _half_up_sql(expr: str) -> str:
    # DuckDB rounds decimals half away from zero
    return f"round({expr}, 2)::DECIMAL(18,2)"


PRICE_ORDER_LINES_SQL = f"""
WITH p AS (
    SELECT order_id, {_half_up_sql('coalesce(unit_price, 0)')} AS line_amount, coalesce(tax_rate, 0) AS rate
    FROM invoice_orders
)
SELECT order_id, line_amount, {_half_up_sql('line_amount * rate')} AS tax_amount,
       CASE WHEN rate = 0.2 THEN 'STANDARD' WHEN rate = 0 THEN 'ZERO' ELSE '*UNMAPPED*' END AS tax_code
FROM p
"""


def place_adjustments_job(spark: SparkSession, location: str) -> DataFrame:
    """Each adjustment classified as general, linked to an order, or orphan."""
    ledger, _ = open_ledger(spark, location)
    return inv.place_adjustments(ledger.invoice_adjustments, ledger.invoice_orders).select(
        "adjustment_id", "invoice_id", "ref", "placement", "linked_order_id"
    )


PLACE_ADJUSTMENTS_SQL = """
WITH a AS (
    SELECT adjustment_id, invoice_id, nullif(regexp_extract(coalesce(note, ''), 'Order #([0-9]+)', 1), '') AS ref
    FROM invoice_adjustments
)
SELECT a.adjustment_id, a.invoice_id, a.ref,
       CASE WHEN a.ref IS NULL THEN 'general' WHEN o.order_id IS NOT NULL THEN 'linked' ELSE 'orphan' END AS placement,
       o.order_id AS linked_order_id
FROM a LEFT JOIN invoice_orders o ON o.invoice_id = a.invoice_id AND o.order_id::VARCHAR = a.ref
"""


def price_adjustments_job(spark: SparkSession, location: str) -> DataFrame:
    """Per adjustment: net line amount, tax, tax code, description and fund code."""
    ledger, defaults = open_ledger(spark, location)
    return inv.price_adjustments(
        ledger.invoice_adjustments, ledger.invoice_orders, defaults.amounts_include_tax
    ).select("adjustment_id", "rate_pct", "line_amount", "tax_amount", "tax_code", "description", "fund_code")


def _round_ratio_sql(num: str, den: str) -> str:
    """Half-away-from-zero rounding of num/den (integers, den > 0) in scaled integers."""
    return f"(sign({num}) * ((2 * abs({num}) + {den}) // (2 * {den})))"


# amounts in micro-pounds and rates in millionths of a percent, as HUGEINT
PRICE_ADJUSTMENTS_SQL = f"""
WITH a AS (
    SELECT adjustment_id, note, fund_id, (amount * 1000000)::HUGEINT AS amount_u,
           coalesce(try_cast(nullif(regexp_extract(coalesce(note, ''), 'Tax Rate:\\s*([0-9]+(\\.[0-9]+)?)\\s*%', 1), '')
                             AS DECIMAL(10,6)), 0) AS rate_pct
    FROM invoice_adjustments
),
s AS (
    SELECT *, (rate_pct * 1000000)::HUGEINT AS rate_u,
           (({setting_sql('adjustments_include_tax')}) NOT IN ('', '0')) AS incl
    FROM a
),
l AS (
    SELECT *,
        CASE WHEN incl AND rate_u > 0
             THEN {_round_ratio_sql('amount_u * 100000000', '10000 * (100000000 + rate_u)')}
             ELSE {_round_ratio_sql('amount_u', '10000')} END AS line_c
    FROM s
),
f AS (SELECT fund_id, min(fund_code) AS fund_code FROM invoice_orders WHERE fund_id IS NOT NULL GROUP BY fund_id)
SELECT adjustment_id, rate_pct::DECIMAL(10,6) AS rate_pct, (line_c / 100)::DECIMAL(18,2) AS line_amount,
       ({_round_ratio_sql('line_c * rate_u', '100000000')} / 100)::DECIMAL(18,2) AS tax_amount,
       CASE WHEN rate_pct = 20 THEN 'STANDARD' WHEN rate_pct = 0 THEN 'ZERO' ELSE '*UNMAPPED*' END AS tax_code,
       CASE WHEN note IS NULL OR note IN ('', '0') THEN 'Invoice adjustment' ELSE note END AS description,
       coalesce(f.fund_code, '') AS fund_code
FROM l LEFT JOIN f USING (fund_id)
"""


def number_invoice_lines_job(spark: SparkSession, location: str) -> DataFrame:
    """Every unit and adjustment of each invoice numbered 1..N in feed order."""
    ledger, _ = open_ledger(spark, location)
    placed = inv.place_adjustments(ledger.invoice_adjustments, ledger.invoice_orders)
    return inv.number_invoice_lines(ledger.invoice_orders, placed)


NUMBER_INVOICE_LINES_SQL = f"""
WITH a AS ({PLACE_ADJUSTMENTS_SQL}),
rows AS (
    SELECT o.invoice_id, 1 AS section, o.order_id AS k1, 0 AS k2, u AS k3, o.order_id, u::INT AS unit_no,
           NULL::BIGINT AS adjustment_id
    FROM invoice_orders o, range(1, CASE WHEN quantity IS NULL OR quantity = 0 THEN 1
                                         WHEN quantity < 0 THEN 0 ELSE quantity END + 1) t(u)
    UNION ALL
    SELECT invoice_id, CASE placement WHEN 'general' THEN 0 WHEN 'linked' THEN 1 ELSE 2 END,
           CASE WHEN placement = 'linked' THEN linked_order_id ELSE adjustment_id END, 1, adjustment_id,
           NULL, NULL, adjustment_id
    FROM a
)
SELECT invoice_id, (row_number() OVER (PARTITION BY invoice_id ORDER BY section, k1, k2, k3))::INT AS lin_num,
       order_id, unit_no, adjustment_id
FROM rows
"""


def invoice_totals_job(spark: SparkSession, location: str) -> DataFrame:
    """Header total of every invoice from its rounded units and adjustments."""
    ledger, defaults = open_ledger(spark, location)
    priced_orders = inv.price_order_lines(ledger.invoice_orders)
    priced_adj = inv.price_adjustments(ledger.invoice_adjustments, ledger.invoice_orders, defaults.amounts_include_tax)
    return inv.invoice_totals(ledger.invoices, priced_orders, priced_adj)


INVOICE_TOTALS_SQL = f"""
WITH o AS ({PRICE_ORDER_LINES_SQL}),
ou AS (
    SELECT q.invoice_id, (o.line_amount + o.tax_amount) *
           CASE WHEN q.quantity IS NULL OR q.quantity = 0 THEN 1 WHEN q.quantity < 0 THEN 0 ELSE q.quantity END AS v
    FROM o JOIN invoice_orders q USING (order_id)
),
a AS ({PRICE_ADJUSTMENTS_SQL}),
au AS (SELECT j.invoice_id, a.line_amount + a.tax_amount AS v FROM a JOIN invoice_adjustments j USING (adjustment_id)),
t AS (SELECT invoice_id, sum(v) AS total FROM (SELECT * FROM ou UNION ALL SELECT * FROM au) GROUP BY invoice_id)
SELECT i.invoice_id, coalesce(t.total, 0)::DECIMAL(18,2) AS total FROM invoices i LEFT JOIN t USING (invoice_id)
"""


def resolve_fund_accounts_job(spark: SparkSession, location: str) -> DataFrame:
    """Per fund code on order lines (and NULL), the four resolved account segments."""
    ledger, defaults = open_ledger(spark, location)
    funds = ledger.invoice_orders.select("fund_code").distinct()
    return inv.resolve_fund_accounts(funds, ledger.plugin_settings, defaults).select(
        "fund_code", "cost_centre", "objective", "subjective", "subanalysis"
    )


def _fund_segment_sql(key: str, setting: str) -> str:
    v = f"json_extract_string(m.map, '$.\"' || f.fund_code || '\".{key}')"
    return f"CASE WHEN {v} IS NULL OR {v} IN ('', '0') THEN {setting_sql(setting)} ELSE {v} END"


RESOLVE_FUND_ACCOUNTS_SQL = f"""
WITH m AS (
    SELECT CASE WHEN json_valid(setting_value) THEN setting_value END AS map
    FROM plugin_settings WHERE setting_key = 'fund_field_mappings'
),
f AS (SELECT DISTINCT fund_code FROM invoice_orders)
SELECT f.fund_code, {_fund_segment_sql('costcenter', 'acq_cost_centre')} AS cost_centre,
       {_fund_segment_sql('objective', 'acq_objective')} AS objective,
       {_fund_segment_sql('subjective', 'acq_subjective')} AS subjective,
       {_fund_segment_sql('subanalysis', 'acq_subanalysis')} AS subanalysis
FROM f LEFT JOIN m ON TRUE
"""


def distribution_accounts_job(spark: SparkSession, location: str) -> DataFrame:
    """Per fund code, the seven-part hyphenated distribution account."""
    ledger, defaults = open_ledger(spark, location)
    funds = ledger.invoice_orders.where(F.col("fund_code").isNotNull()).select("fund_code").distinct()
    resolved = inv.resolve_fund_accounts(funds, ledger.plugin_settings, defaults)
    return resolved.select("fund_code", inv.distribution_account().alias("distribution"))


DISTRIBUTION_ACCOUNTS_SQL = f"""
SELECT fund_code, concat_ws('-', '1000', coalesce(cost_centre, ''), coalesce(objective, ''),
       coalesce(subjective, ''), coalesce(subanalysis, ''), '000000', '000000') AS distribution
FROM ({RESOLVE_FUND_ACCOUNTS_SQL}) WHERE fund_code IS NOT NULL
"""


def resolve_vendor_refs_job(spark: SparkSession, location: str) -> DataFrame:
    """Per invoice, its vendor's supplier and contract numbers (NULL if unmapped)."""
    ledger, _ = open_ledger(spark, location)
    refs = inv.resolve_vendor_refs(ledger.invoices, vendor_mapping_rows(ledger.plugin_settings))
    return refs.select("invoice_id", "vendor_id", "supplier_number", "contract_number")


# DuckDB's reader accepts a trailing comma; strict JSON does not
STRICT_JSON_SQL = "(json_valid({v}) AND NOT regexp_matches({v}, ',\\s*[\\]}}]'))"


def _strict(v: str) -> str:
    return STRICT_JSON_SQL.format(v=v)


def _vendor_value_sql(key: str) -> str:
    s = (
        f"(SELECT CASE WHEN {_strict('setting_value')} THEN setting_value END "
        f"FROM plugin_settings WHERE setting_key = '{key}')"
    )
    return f"json_extract_string({s}, '$.\"' || i.vendor_id::VARCHAR || '\"')"


RESOLVE_VENDOR_REFS_SQL = f"""
SELECT i.invoice_id, i.vendor_id, {_vendor_value_sql('vendor_supplier_mappings')} AS supplier_number,
       {_vendor_value_sql('vendor_contract_mappings')} AS contract_number
FROM invoices i
"""


def fund_mapping_rows_job(spark: SparkSession, location: str) -> DataFrame:
    """The fund mapping setting unpacked to one row per fund and segment."""
    ledger, _ = open_ledger(spark, location)
    return fund_mapping_rows(ledger.plugin_settings)


FUND_MAPPING_ROWS_SQL = """
WITH m AS (SELECT setting_value::JSON AS j FROM plugin_settings
           WHERE setting_key = 'fund_field_mappings' AND json_valid(setting_value)),
f AS (SELECT unnest(json_keys(j)) AS fund_code, j FROM m)
SELECT fund_code, seg AS segment, json_extract_string(j, '$."' || fund_code || '"."' || seg || '"') AS value
FROM (SELECT fund_code, j, unnest(json_keys(json_extract(j, '$."' || fund_code || '"'))) AS seg FROM f)
"""


def vendor_mapping_rows_job(spark: SparkSession, location: str) -> DataFrame:
    """The vendor supplier and contract mappings unpacked to one row per vendor."""
    ledger, _ = open_ledger(spark, location)
    return vendor_mapping_rows(ledger.plugin_settings).select("vendor_id", "supplier_number", "contract_number")


VENDOR_MAPPING_ROWS_SQL = """
WITH s AS (SELECT setting_value::JSON AS j FROM plugin_settings
           WHERE setting_key = 'vendor_supplier_mappings' AND {strict}),
c AS (SELECT setting_value::JSON AS j FROM plugin_settings
           WHERE setting_key = 'vendor_contract_mappings' AND {strict}),
sk AS (SELECT unnest(json_keys(j)) AS k, j FROM s),
ck AS (SELECT unnest(json_keys(j)) AS k, j FROM c),
sv AS (SELECT k, json_extract_string(j, '$."' || k || '"') AS supplier_number FROM sk),
cv AS (SELECT k, json_extract_string(j, '$."' || k || '"') AS contract_number FROM ck)
SELECT try_cast(coalesce(sv.k, cv.k) AS BIGINT) AS vendor_id, supplier_number, contract_number
FROM sv FULL OUTER JOIN cv ON sv.k = cv.k
""".format(strict=_strict("setting_value"))


def invoice_records_job(spark: SparkSession, location: str) -> DataFrame:
    """Every invoice's header and lines in the 15-field record shape."""
    ledger, defaults = open_ledger(spark, location)
    return run_invoices(ledger, defaults, start=None, end=None, exclude=False).records


def invoice_feed_job(spark: SparkSession, location: str) -> DataFrame:
    """The whole unsent invoice feed: every closed invoice not yet sent."""
    ledger, defaults = open_ledger(spark, location)
    return invoice_feed(ledger, defaults, start=None, end=None, exclude=True)


def invoice_feed_for_window_job(
    spark: SparkSession, location: str, start: dt.date = JUNE_2025[0], end: dt.date = JUNE_2025[1]
) -> DataFrame:
    """The unsent invoice feed for invoices closed in ``[start, end)``.

    The close-date bounds are a filter on the invoice scan, and order lines and
    adjustments are fetched for the chosen invoices only (semi-joins), so a
    daily run reads its own day's children rather than the purchasing history.
    """
    ledger, defaults = open_ledger(spark, location)
    return invoice_feed(ledger, defaults, start=start, end=end, exclude=True)


def audit_invoice_feed(records: DataFrame) -> DataFrame:
    """Per invoice in a feed: header total against lines, numbering 1..N,
    unmapped tax codes, and supplier and contract presence."""
    is_header = F.col("record_no") == 0
    amount = F.col("LINE_AMOUNT").try_cast("decimal(18,2)") + F.col("TAX_AMOUNT").try_cast("decimal(18,2)")
    per = records.groupBy("invoice_id").agg(
        F.max(F.when(is_header, F.col("INVOICE_NUMBER"))).alias("invoice_number"),
        F.max(F.when(is_header, F.col("INVOICE_TOTAL").try_cast("decimal(18,2)"))).alias("header_total"),
        F.coalesce(F.sum(F.when(~is_header, amount)), F.lit(0)).cast("decimal(18,2)").alias("lines_total"),
        F.count_if(~is_header).alias("lines"),
        F.coalesce(F.max(F.when(~is_header, F.col("record_no"))), F.lit(0)).alias("_max_lin"),
        F.count_distinct(F.when(~is_header, F.col("record_no"))).alias("_distinct_lin"),
        F.count_if(~is_header & (F.col("TAX_CODE") == "*UNMAPPED*")).alias("unmapped_lines"),
        F.max(F.when(is_header, F.col("SUPPLIER_NUMBER").isNotNull() & (F.col("SUPPLIER_NUMBER") != ""))).alias(
            "has_supplier"
        ),
        F.max(F.when(is_header, F.col("CONTRACT_NUMBER").isNotNull() & (F.col("CONTRACT_NUMBER") != ""))).alias(
            "has_contract"
        ),
    )
    numbering_ok = (F.col("_max_lin") == F.col("lines")) & (F.col("_distinct_lin") == F.col("lines"))
    total_ok = F.col("header_total") == F.col("lines_total")
    return per.select(
        "invoice_id",
        "invoice_number",
        "header_total",
        "lines_total",
        total_ok.alias("total_ok"),
        "lines",
        numbering_ok.alias("numbering_ok"),
        "unmapped_lines",
        "has_supplier",
        "has_contract",
        (total_ok & numbering_ok & (F.col("unmapped_lines") == 0) & F.col("has_supplier") & F.col("has_contract")).alias(
            "passed"
        ),
    )


def audit_invoice_feed_job(spark: SparkSession, location: str) -> DataFrame:
    """Audit of the whole invoice feed (every invoice, sent or not)."""
    ledger, defaults = open_ledger(spark, location)
    records = run_invoices(ledger, defaults, start=None, end=None, exclude=False).records
    return audit_invoice_feed(records)


def fund_spend_by_month_job(spark: SparkSession, location: str) -> DataFrame:
    """Monthly spend per fund on closed invoices, from rounded unit amounts and tax."""
    ledger, _ = open_ledger(spark, location)
    closed = ledger.invoices.where(F.col("close_date").isNotNull()).select("invoice_id", "close_date")
    priced = inv.price_order_lines(ledger.invoice_orders).join(closed, "invoice_id")
    units = inv.unit_count(F.col("quantity"))
    return priced.groupBy("fund_code", first_of_month("close_date").alias("month")).agg(
        F.sum(units).cast("bigint").alias("units"),
        F.sum(F.col("line_amount") * units).cast("decimal(18,2)").alias("net"),
        F.sum(F.col("tax_amount") * units).cast("decimal(18,2)").alias("tax"),
    )


FUND_SPEND_BY_MONTH_SQL = f"""
WITH o AS ({PRICE_ORDER_LINES_SQL}),
u AS (
    SELECT q.fund_code, date_trunc('month', i.close_date)::DATE AS month, o.line_amount, o.tax_amount,
           CASE WHEN q.quantity IS NULL OR q.quantity = 0 THEN 1 WHEN q.quantity < 0 THEN 0 ELSE q.quantity END AS n
    FROM o JOIN invoice_orders q USING (order_id) JOIN invoices i ON i.invoice_id = q.invoice_id
    WHERE i.close_date IS NOT NULL
)
SELECT fund_code, month, sum(n)::BIGINT AS units, sum(line_amount * n)::DECIMAL(18,2) AS net,
       sum(tax_amount * n)::DECIMAL(18,2) AS tax
FROM u GROUP BY fund_code, month
"""


def _fund_field_sql(key: str, setting: str) -> str:
    v = (
        f"(CASE WHEN coalesce(x.fund_code, '') <> '' "
        f"THEN json_extract_string(m.map, '$.\"' || x.fund_code || '\".{key}') END)"
    )
    return f"CASE WHEN {v} IS NULL OR {v} IN ('', '0') THEN {setting_sql(setting)} ELSE {v} END"


def invoice_records_sql(exclude: bool, start: dt.date | None = None, end: dt.date | None = None) -> str:
    """Headers and lines of closed invoices (unsent ones only with ``exclude``),
    closed in ``[start, end)`` when bounds are given."""
    unsent = (
        "AND NOT EXISTS (SELECT 1 FROM export_ledger e WHERE e.kind = 'invoice' "
        "AND lower(rtrim(e.record_key)) = lower(rtrim(i.invoice_number)))"
        if exclude else ""
    )
    if start is not None:
        unsent += f" AND close_date >= DATE '{start.isoformat()}'"
    if end is not None:
        unsent += f" AND close_date < DATE '{end.isoformat()}'"
    return f"""
WITH chosen AS (SELECT * FROM invoices i WHERE close_date IS NOT NULL {unsent}),
o AS ({PRICE_ORDER_LINES_SQL}),
a AS ({PRICE_ADJUSTMENTS_SQL}),
placed AS ({PLACE_ADJUSTMENTS_SQL}),
items AS (
    SELECT q.invoice_id, 1 AS section, q.order_id AS k1, 0 AS k2, u AS k3, o.line_amount, o.tax_amount, o.tax_code,
           CASE WHEN q.title IS NULL OR q.title IN ('', '0') THEN 'Library Materials' ELSE q.title END AS description,
           q.fund_code
    FROM invoice_orders q JOIN o USING (order_id),
         range(1, CASE WHEN q.quantity IS NULL OR q.quantity = 0 THEN 1 WHEN q.quantity < 0 THEN 0 ELSE q.quantity END + 1) t(u)
    WHERE q.invoice_id IN (SELECT invoice_id FROM chosen)
    UNION ALL
    SELECT p.invoice_id, CASE p.placement WHEN 'general' THEN 0 WHEN 'linked' THEN 1 ELSE 2 END,
           CASE WHEN p.placement = 'linked' THEN p.linked_order_id ELSE p.adjustment_id END, 1, p.adjustment_id,
           a.line_amount, a.tax_amount, a.tax_code, a.description, a.fund_code
    FROM placed p JOIN a USING (adjustment_id) WHERE p.invoice_id IN (SELECT invoice_id FROM chosen)
),
m AS (
    SELECT CASE WHEN {STRICT_JSON_SQL.format(v='setting_value')} THEN setting_value END AS map
    FROM plugin_settings WHERE setting_key = 'fund_field_mappings'
),
lines AS (
    SELECT x.*, row_number() OVER (PARTITION BY x.invoice_id ORDER BY section, k1, k2, k3) AS lin_num,
           {_fund_field_sql('costcenter', 'acq_cost_centre')} AS cost_centre,
           {_fund_field_sql('objective', 'acq_objective')} AS objective,
           {_fund_field_sql('subjective', 'acq_subjective')} AS subjective,
           {_fund_field_sql('subanalysis', 'acq_subanalysis')} AS subanalysis
    FROM items x LEFT JOIN m ON TRUE
),
totals AS (SELECT invoice_id, sum(line_amount + tax_amount) AS total FROM items GROUP BY invoice_id),
refs AS ({RESOLVE_VENDOR_REFS_SQL})
SELECT c.invoice_id, 0 AS record_no, c.invoice_number AS INVOICE_NUMBER,
       coalesce(t.total, 0)::DECIMAL(18,2)::VARCHAR AS INVOICE_TOTAL,
       coalesce(strftime(c.billing_date, '%Y/%m/%d'), '') AS INVOICE_DATE,
       r.supplier_number AS SUPPLIER_NUMBER, r.contract_number AS CONTRACT_NUMBER,
       coalesce(strftime(c.shipment_date, '%Y/%m/%d'), '') AS SHIPMENT_DATE,
       '' AS LINE_AMOUNT, '' AS TAX_AMOUNT, '' AS TAX_CODE, '' AS DESCRIPTION, '' AS COST_CENTRE, '' AS OBJECTIVE,
       '' AS SUBJECTIVE, '' AS SUBANALYSIS, '' AS LIN_NUM
FROM chosen c LEFT JOIN totals t USING (invoice_id) LEFT JOIN refs r USING (invoice_id)
UNION ALL
SELECT l.invoice_id, l.lin_num, c.invoice_number, '', '', '', '', '',
       l.line_amount::DECIMAL(18,2)::VARCHAR, l.tax_amount::DECIMAL(18,2)::VARCHAR, l.tax_code, l.description,
       l.cost_centre, l.objective, l.subjective, l.subanalysis, l.lin_num::VARCHAR
FROM lines l JOIN chosen c USING (invoice_id)
"""


INVOICE_FEED_SQL = invoice_records_sql(exclude=True)
INVOICE_FEED_FOR_WINDOW_SQL = invoice_records_sql(exclude=True, start=JUNE_2025[0], end=JUNE_2025[1])
INVOICE_RECORDS_SQL = invoice_records_sql(exclude=False)
