"""The invoice feed: a header per closed, unsent supplier invoice, then its lines.

Steps: choose invoices closed in the window and not yet sent (by invoice
number); price order lines per unit and adjustments from their notes; place
each adjustment (general, after its order, or orphan); number the lines 1..N
in that order; code fund segments and vendor numbers; total each header from
its rounded lines; pad headers and lines to the 15-field record shape.

Order lines and adjustments are joined to the chosen invoices first, so only
their children are priced.  Units are expanded last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfeed.operators import invoices as inv
from ledgerfeed.operators import selection, submissions
from ledgerfeed.sources.ledger import Ledger
from ledgerfeed.sources.settings import Defaults, load_defaults, vendor_mapping_rows

LINE_COLUMNS = [
    "invoice_number", "line_amount", "tax_amount", "tax_code", "description", *(c for c, _ in inv.FUND_SEGMENTS.values()),
]


@dataclass
class InvoiceRun:
    invoices: DataFrame
    lines: DataFrame
    headers: DataFrame
    records: DataFrame


def select_invoices(ledger: Ledger, start=None, end=None, exclude: bool = True) -> DataFrame:
    chosen = selection.invoices_in_window(ledger.invoices, start, end)
    if exclude:
        chosen = submissions.exclude_submitted(chosen, ledger.export_ledger, submissions.INVOICE)
    return chosen


def priced_children(ledger: Ledger, chosen: DataFrame, defaults: Defaults) -> tuple[DataFrame, DataFrame]:
    """Priced order lines and priced, placed adjustments of ``chosen`` invoices, with number and fund accounts."""
    own = chosen.select("invoice_id", "invoice_number")
    orders = ledger.invoice_orders.join(own, "invoice_id")
    adjustments = ledger.invoice_adjustments.join(own, "invoice_id")
    priced_orders = inv.order_descriptions(inv.price_order_lines(orders))
    placed = inv.place_adjustments(adjustments, orders)
    priced_adj = inv.price_adjustments(placed, ledger.invoice_orders, defaults.amounts_include_tax)
    return tuple(inv.resolve_fund_accounts(x, ledger.plugin_settings, defaults) for x in (priced_orders, priced_adj))


def run_invoices(ledger: Ledger, defaults: Defaults | None = None, start=None, end=None, exclude: bool = True,
                 only: DataFrame | None = None) -> InvoiceRun:
    """Build every table of one invoice run; ``only`` (invoice_id) restricts the invoices."""
    defaults = defaults or load_defaults(ledger.plugin_settings)
    chosen = select_invoices(ledger, start, end, exclude)
    if only is not None:
        chosen = chosen.join(only.select("invoice_id").distinct(), "invoice_id", "left_semi")
    orders, adjustments = priced_children(ledger, chosen, defaults)
    # units are expanded last: no join meets the rows of a large order one by one
    lines = inv.feed_lines(
        orders.select("invoice_id", "order_id", "quantity", *LINE_COLUMNS),
        adjustments.select("invoice_id", "adjustment_id", "placement", "linked_order_id", *LINE_COLUMNS),
        carry=LINE_COLUMNS,
    )
    totals = inv.invoice_totals(chosen, orders, adjustments)
    headers = inv.resolve_vendor_refs(chosen.join(totals, "invoice_id"), vendor_mapping_rows(ledger.plugin_settings))
    return InvoiceRun(chosen, lines, headers, inv.invoice_records(headers, lines))


def invoice_feed(ledger: Ledger, defaults: Defaults | None = None, start=None, end=None, exclude: bool = True) -> DataFrame:
    """The 15-field invoice feed for invoices closed in ``[start, end)``.

    Columns: invoice_id and record_no (0 for the header, then LIN_NUM), which
    give the file order, followed by the 15 feed fields as text.
    """
    return run_invoices(ledger, defaults, start, end, exclude).records


def feed_order(records: DataFrame) -> DataFrame:
    return records.orderBy(F.col("invoice_id"), F.col("record_no"))
