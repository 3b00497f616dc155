"""Invoice feed steps: units, prices, adjustments, numbering, accounts, records.

Invoice amounts are decimals rounded to two places with halves away from zero.
An order line is priced once per unit; the feed repeats it per unit, so totals
multiply by the unit count and the expansion into rows happens last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfeed.functions.columns import or_default
from ledgerfeed.functions.money import amount_text, invoice_tax_code, round_half_up
from ledgerfeed.operators.numbering import running_total_before
from ledgerfeed.sources.schemas import AMOUNT, RATE
from ledgerfeed.sources.settings import Defaults, fund_mapping_wide

DEFAULT_TITLE = "Library Materials"
DEFAULT_ADJUSTMENT_TEXT = "Invoice adjustment"
ORDER_REF_PATTERN = r"Order #(\d+)"
TAX_RATE_PATTERN = r"Tax Rate:\s*(\d+(?:\.\d+)?)\s*%"
# feed-order blocks are numbered within ranges of 2**BLOCK_KEY_BITS ids
BLOCK_KEY_BITS = 12

FEED_FIELDS = [
    "INVOICE_NUMBER",
    "INVOICE_TOTAL",
    "INVOICE_DATE",
    "SUPPLIER_NUMBER",
    "CONTRACT_NUMBER",
    "SHIPMENT_DATE",
    "LINE_AMOUNT",
    "TAX_AMOUNT",
    "TAX_CODE",
    "DESCRIPTION",
    "COST_CENTRE",
    "OBJECTIVE",
    "SUBJECTIVE",
    "SUBANALYSIS",
    "LIN_NUM",
]


def unit_count(quantity: Column) -> Column:
    """Units an order line emits: its quantity, one if NULL or 0, none if negative."""
    return F.when(quantity.isNull() | (quantity == 0), F.lit(1)).when(quantity < 0, F.lit(0)).otherwise(quantity)


def expand_units(order_lines: DataFrame) -> DataFrame:
    """One row per unit of each order line, numbered ``unit_no`` from 1."""
    counted = order_lines.withColumn("_units", unit_count(F.col("quantity")))
    return (
        counted.where(F.col("_units") >= 1)
        .withColumn("unit_no", F.explode(F.sequence(F.lit(1), F.col("_units"))))
        .drop("_units")
    )


def price_order_lines(order_lines: DataFrame) -> DataFrame:
    """Add line_amount, tax_amount and tax_code per unit of each order line.

    The unit price is rounded first and the tax is the rounded price times the
    rate, rounded; a NULL price is 0.00 and a NULL rate counts as 0.
    """
    rate = F.coalesce(F.col("tax_rate"), F.lit(0).cast(RATE))
    line = round_half_up(F.coalesce(F.col("unit_price"), F.lit(0)))
    return order_lines.withColumn("line_amount", line).withColumns(
        {
            "tax_amount": round_half_up(F.col("line_amount") * rate),
            "tax_code": invoice_tax_code(rate),
        }
    )


def order_descriptions(order_lines: DataFrame) -> DataFrame:
    """Title of the ordered item, or ``Library Materials`` when blank."""
    return order_lines.withColumn("description", or_default("title", DEFAULT_TITLE))


def order_ref(note: Column) -> Column:
    """Digits of the first case-sensitive ``Order #<digits>`` in a note, else NULL."""
    found = F.regexp_extract(F.coalesce(note, F.lit("")), ORDER_REF_PATTERN, 1)
    return F.when(found != "", found)


def place_adjustments(adjustments: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Classify adjustments as general, linked (to an order on its invoice) or orphan.

    The match is on text, so ``Order #007`` is not order 7.
    """
    refs = adjustments.withColumn("ref", order_ref(F.col("note")))
    orders = order_lines.select(
        F.col("invoice_id").alias("_inv"),
        F.col("order_id").cast("string").alias("_ref"),
        F.col("order_id").alias("linked_order_id"),
    )
    joined = refs.join(
        orders, (refs["invoice_id"] == orders["_inv"]) & (refs["ref"] == orders["_ref"]), "left"
    ).drop("_inv", "_ref")
    placement = (
        F.when(F.col("ref").isNull(), F.lit("general"))
        .when(F.col("linked_order_id").isNotNull(), F.lit("linked"))
        .otherwise(F.lit("orphan"))
    )
    return joined.withColumn("placement", placement)


def adjustment_rate(note: Column) -> Column:
    """Percent rate of the first ``Tax Rate: p %`` in a note, else 0."""
    found = F.regexp_extract(F.coalesce(note, F.lit("")), TAX_RATE_PATTERN, 1)
    return F.coalesce(F.when(found != "", found).try_cast(RATE), F.lit(0).cast(RATE))


def fund_codes(order_lines: DataFrame) -> DataFrame:
    """Fund id to fund code, as named on order lines (one code per id)."""
    return (
        order_lines.where(F.col("fund_id").isNotNull())
        .groupBy("fund_id")
        .agg(F.min("fund_code").alias("_fund_code"))
    )


def price_adjustments(adjustments: DataFrame, order_lines: DataFrame, amounts_include_tax: bool) -> DataFrame:
    """Add rate_pct, line_amount, tax_amount, tax_code, description and fund_code.

    When amounts include tax and the rate is positive, the base is
    amount / (1 + rate/100); the line is the base rounded and the tax the line
    times the rate, rounded.  Zero and negative amounts stay.
    """
    rate = adjustment_rate(F.col("note"))
    priced = adjustments.withColumn("rate_pct", rate)
    amount = F.col("amount").cast("decimal(20,6)")
    divisor = (F.lit(1) + F.col("rate_pct") / F.lit(100)).cast("decimal(14,8)")
    if amounts_include_tax:
        base = F.when(F.col("rate_pct") > 0, amount / divisor).otherwise(amount)
    else:
        base = amount
    funds = fund_codes(order_lines)
    joined = priced.join(funds, "fund_id", "left")
    return (
        joined.withColumn("line_amount", round_half_up(base))
        .withColumns(
            {
                "tax_amount": round_half_up(F.col("line_amount") * F.col("rate_pct") / F.lit(100)),
                "tax_code": F.when(F.col("rate_pct") == 20, F.lit("STANDARD"))
                .when(F.col("rate_pct") == 0, F.lit("ZERO"))
                .otherwise(F.lit("*UNMAPPED*")),
                "description": or_default("note", DEFAULT_ADJUSTMENT_TEXT),
                "fund_code": F.coalesce(F.col("_fund_code"), F.lit("")),
            }
        )
        .drop("_fund_code")
    )


def feed_blocks(orders: DataFrame, adjustments: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Feed-order blocks per invoice: each general adjustment, each order's units
    with its linked adjustments after it, then each orphan adjustment.

    ``orders`` carry invoice_id, order_id and ``units``; ``adjustments`` carry
    invoice_id, adjustment_id, placement and linked_order_id.  Both carry the
    ``carry`` columns.  Each block gets ``first_lin``, the line number of its
    first row, and ``_size``, its row count.
    """
    carry = list(carry or [])
    order_blocks = orders.select(
        "invoice_id",
        F.lit(1).alias("_section"),
        F.col("order_id").alias("_k1"),
        F.lit(0).alias("_k2"),
        F.lit(0).cast("bigint").alias("_k3"),
        F.col("units").cast("bigint").alias("_size"),
        "order_id",
        F.lit(None).cast("bigint").alias("adjustment_id"),
        *carry,
    )
    section = F.when(F.col("placement") == "general", F.lit(0)).when(
        F.col("placement") == "linked", F.lit(1)
    ).otherwise(F.lit(2))
    adj_blocks = adjustments.select(
        "invoice_id",
        section.alias("_section"),
        F.when(F.col("placement") == "linked", F.col("linked_order_id")).otherwise(F.col("adjustment_id")).alias("_k1"),
        F.lit(1).alias("_k2"),
        F.col("adjustment_id").alias("_k3"),
        F.lit(1).cast("bigint").alias("_size"),
        F.lit(None).cast("bigint").alias("order_id"),
        "adjustment_id",
        *carry,
    )
    blocks = order_blocks.unionByName(adj_blocks)
    # blocks are summed within ranges of BLOCK_KEY_RANGE order or adjustment
    # ids, then across ranges, so even an invoice with a very large share of
    # all orders is numbered by many tasks
    # a NULL key sorts first, and so does its range
    key_range = F.coalesce(F.shiftright(F.col("_k1"), BLOCK_KEY_BITS), F.lit(-(2**62)).cast("bigint"))
    numbered = running_total_before(
        blocks,
        "_lines_before",
        "_size",
        by=["invoice_id"],
        buckets=[F.col("_section"), key_range],
        row_order=["_k1", "_k2", "_k3"],
    )
    return numbered.withColumn("first_lin", (F.col("_lines_before") + 1).cast("bigint")).drop(
        "_lines_before", "_section", "_k1", "_k2", "_k3"
    )


def feed_lines(orders: DataFrame, adjustments: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Every unit and adjustment of each invoice, numbered ``lin_num`` 1..N.

    ``orders`` need invoice_id, order_id and quantity.  Units are expanded from
    their block only at the end, after the per-order columns are attached.
    Columns: invoice_id, lin_num, order_id, unit_no, adjustment_id, and ``carry``.
    """
    carry = list(carry or [])
    counted = orders.withColumn("units", unit_count(F.col("quantity")))
    blocks = feed_blocks(counted, adjustments, carry)
    # one pass over the blocks: an order block expands to its units, an
    # adjustment block is one row; an order with no units emits nothing
    is_order = F.col("order_id").isNotNull()
    expanded = blocks.where(~is_order | (F.col("_size") >= 1)).withColumn(
        "_unit", F.explode(F.sequence(F.lit(1), F.col("_size").cast("int")))
    )
    return expanded.select(
        "invoice_id",
        (F.col("first_lin") + F.col("_unit") - 1).cast("int").alias("lin_num"),
        "order_id",
        F.when(is_order, F.col("_unit")).alias("unit_no"),
        "adjustment_id",
        *carry,
    )


def number_invoice_lines(orders: DataFrame, placed_adjustments: DataFrame) -> DataFrame:
    """Number every unit and adjustment of each invoice 1..N in feed order."""
    return feed_lines(
        orders.select("invoice_id", "order_id", "quantity"),
        placed_adjustments.select("invoice_id", "adjustment_id", "placement", "linked_order_id"),
    )


def invoice_totals(invoices: DataFrame, priced_orders: DataFrame, priced_adjustments: DataFrame) -> DataFrame:
    """Header total per invoice: sum of line + tax over emitted units and adjustments.

    Orders count once per unit (without expanding them); an invoice with no
    lines totals 0.00.
    """
    per_order = priced_orders.select(
        "invoice_id",
        ((F.col("line_amount") + F.col("tax_amount")) * unit_count(F.col("quantity"))).alias("_v"),
    )
    per_adj = priced_adjustments.select(
        "invoice_id",
        (F.coalesce("line_amount", F.lit(0)) + F.coalesce("tax_amount", F.lit(0))).alias("_v"),
    )
    sums = per_order.unionByName(per_adj).groupBy("invoice_id").agg(F.sum("_v").alias("_total"))
    return invoices.select("invoice_id").join(sums, "invoice_id", "left").select(
        "invoice_id", F.coalesce(F.col("_total"), F.lit(0)).cast(AMOUNT).alias("total")
    )


FUND_SEGMENTS = {
    "costcenter": ("cost_centre", "acq_cost_centre"),
    "objective": ("objective", "acq_objective"),
    "subjective": ("subjective", "acq_subjective"),
    "subanalysis": ("subanalysis", "acq_subanalysis"),
}


def resolve_fund_accounts(rows: DataFrame, settings: DataFrame, defaults: Defaults, fund_col: str = "fund_code") -> DataFrame:
    """Add the four fund segments: the mapping's value unless blank, else the default."""
    mapped = fund_mapping_wide(settings).withColumnRenamed("fund_code", "_map_fund")
    joined = rows.join(mapped, rows[fund_col] == mapped["_map_fund"], "left").drop("_map_fund")
    return joined.withColumns(
        {
            column: or_default(F.col(f"map_{key}"), getattr(defaults, setting))
            for key, (column, setting) in FUND_SEGMENTS.items()
        }
    ).drop(*[f"map_{k}" for k in FUND_SEGMENTS])


def accruals(invoices: DataFrame, order_lines: DataFrame, settings: DataFrame, defaults: Defaults, day: str) -> DataFrame:
    """Units delivered by ``day`` on invoices still open at its end, and their cost without tax, per account."""
    last = F.lit(day).cast("date")
    still_open = invoices.where((F.col("shipment_date") <= last) & (F.col("close_date").isNull() | (F.col("close_date") > last)))
    goods = order_lines.join(still_open.select("invoice_id"), "invoice_id", "left_semi").select(
        "fund_code",
        unit_count(F.col("quantity")).cast("bigint").alias("units"),
        round_half_up(F.coalesce(F.col("unit_price"), F.lit(0))).alias("price"),
    )
    cost = F.sum(F.col("units") * F.col("price")).cast(AMOUNT)
    by_fund = goods.where("units > 0").groupBy("fund_code").agg(F.sum("units").alias("units"), cost.alias("net"))
    accounts = [column for column, _ in FUND_SEGMENTS.values()]
    return resolve_fund_accounts(by_fund, settings, defaults).groupBy(*accounts).agg(
        F.sum("units").alias("units"), F.sum("net").cast(AMOUNT).alias("net")
    )


def distribution_account() -> Column:
    """Seven-part account: 1000, the four fund segments, 000000, 000000."""
    parts = [F.lit("1000")] + [F.coalesce(F.col(c), F.lit("")) for c, _ in FUND_SEGMENTS.values()]
    return F.concat_ws("-", *parts, F.lit("000000"), F.lit("000000"))


def resolve_vendor_refs(invoices: DataFrame, vendor_map: DataFrame) -> DataFrame:
    """Add supplier and contract numbers by vendor id; unmapped gives NULL."""
    refs = vendor_map.select("vendor_key", "supplier_number", "contract_number")
    return invoices.join(refs, invoices["vendor_id"].cast("string") == refs["vendor_key"], "left").drop("vendor_key")


def feed_date(c: Column) -> Column:
    """``yyyy/MM/dd``, or '' when the date is NULL."""
    return F.coalesce(F.date_format(c, "yyyy/MM/dd"), F.lit(""))


def header_records(headers: DataFrame) -> DataFrame:
    """Invoice headers in the 15-field shape (fields 1-6 filled, record_no 0)."""
    empty = F.lit("")
    return headers.select(
        "invoice_id",
        F.lit(0).alias("record_no"),
        F.col("invoice_number").alias("INVOICE_NUMBER"),
        amount_text(F.col("total")).alias("INVOICE_TOTAL"),
        feed_date(F.col("billing_date")).alias("INVOICE_DATE"),
        F.col("supplier_number").alias("SUPPLIER_NUMBER"),
        F.col("contract_number").alias("CONTRACT_NUMBER"),
        feed_date(F.col("shipment_date")).alias("SHIPMENT_DATE"),
        *[empty.alias(f) for f in FEED_FIELDS[6:]],
    )


def line_records(lines: DataFrame) -> DataFrame:
    """Invoice lines in the 15-field shape (fields 1 and 7-15 filled)."""
    empty = F.lit("")
    return lines.select(
        "invoice_id",
        F.col("lin_num").alias("record_no"),
        F.col("invoice_number").alias("INVOICE_NUMBER"),
        *[empty.alias(f) for f in FEED_FIELDS[1:6]],
        amount_text(F.col("line_amount")).alias("LINE_AMOUNT"),
        amount_text(F.col("tax_amount")).alias("TAX_AMOUNT"),
        F.col("tax_code").alias("TAX_CODE"),
        F.col("description").alias("DESCRIPTION"),
        F.col("cost_centre").alias("COST_CENTRE"),
        F.col("objective").alias("OBJECTIVE"),
        F.col("subjective").alias("SUBJECTIVE"),
        F.col("subanalysis").alias("SUBANALYSIS"),
        F.col("lin_num").cast("string").alias("LIN_NUM"),
    )


def invoice_records(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Headers and lines padded to one shape; sort by (invoice_id, record_no)."""
    return header_records(headers).unionByName(line_records(lines))


def is_unmapped(c: Column) -> Column:
    return c == F.lit("*UNMAPPED*")

