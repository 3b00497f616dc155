"""Data-quality checks and validated loads of the extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfeed.operators.invoices import unit_count
from ledgerfeed.operators.selection import distinct_lines


def dangling_offsets(offsets: DataFrame, lines: DataFrame) -> DataFrame:
    """Offsets whose credit or debit id matches no line; ``missing`` says which."""
    ids = lines.select("line_id").distinct()
    credit_ok = ids.select(F.col("line_id").alias("credit_id"), F.lit(True).alias("_c"))
    debit_ok = ids.select(F.col("line_id").alias("debit_id"), F.lit(True).alias("_d"))
    checked = offsets.select("offset_id", "credit_id", "debit_id").join(credit_ok, "credit_id", "left").join(
        debit_ok, "debit_id", "left"
    )
    missing = (
        F.when(F.col("_c").isNull() & F.col("_d").isNull(), F.lit("both"))
        .when(F.col("_c").isNull(), F.lit("credit"))
        .when(F.col("_d").isNull(), F.lit("debit"))
    )
    return checked.withColumn("missing", missing).where(F.col("missing").isNotNull()).select(
        "offset_id", "credit_id", "debit_id", "missing"
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line ids delivered more than once, with the number of copies."""
    return lines.groupBy("line_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def line_validity() -> F.Column:
    """A line is a charge or a credit: exactly one of the two type columns is set."""
    return F.col("credit_type").isNull() != F.col("debit_type").isNull()


def split_valid_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid distinct lines with valid = true, quarantined rows with a reason)."""
    valid = distinct_lines(lines.where(line_validity())).withColumn("valid", F.lit(True))
    rejected = lines.where(~line_validity()).withColumn(
        "reason",
        F.when(F.col("credit_type").isNull(), F.lit("neither credit nor debit type")).otherwise(
            F.lit("both credit and debit type")
        ),
    )
    return valid, rejected


def invoice_children(invoices: DataFrame, orders: DataFrame, adjustments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per invoice: order, unit and adjustment counts; and the orphan child rows.

    Orphans are order lines and adjustments whose invoice id matches no invoice.
    """
    ids = invoices.select("invoice_id")
    kept_orders = orders.join(ids, "invoice_id", "left_semi")
    kept_adj = adjustments.join(ids, "invoice_id", "left_semi")
    per_order = kept_orders.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum(unit_count(F.col("quantity"))).alias("n_units")
    )
    per_adj = kept_adj.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("n_adjustments"))
    counts = invoices.select("invoice_id", "invoice_number").join(per_order, "invoice_id", "left").join(
        per_adj, "invoice_id", "left"
    )
    counts = counts.select(
        "invoice_id",
        "invoice_number",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_orders", "n_units", "n_adjustments")],
    )
    orphans = (
        orders.join(ids, "invoice_id", "left_anti")
        .select(F.lit("order").alias("child"), F.col("order_id").alias("child_id"), "invoice_id")
        .unionByName(
            adjustments.join(ids, "invoice_id", "left_anti").select(
                F.lit("adjustment").alias("child"), F.col("adjustment_id").alias("child_id"), "invoice_id"
            )
        )
    )
    return counts, orphans
