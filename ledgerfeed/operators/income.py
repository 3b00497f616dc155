"""Income journal steps: VAT split, per-cashup sums, numbering and descriptions.

Each posting is split and rounded on its own, then the parts are summed; the
other order is pennies out on every busy till.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfeed.functions.money import STANDARD_RATE, printf_2dp, split_net
from ledgerfeed.operators.attributes import attach_vat_code
from ledgerfeed.operators.numbering import sequence
from ledgerfeed.operators.postings import POSTING_KEYS
from ledgerfeed.sources.schemas import AMOUNT
from ledgerfeed.sources.settings import Defaults

NEGATED_DIRECTIONS = ("PAYOUT", "DEFICIT")
UNSPLIT_SOURCES = ("surplus", "deficit")


def split_vat(postings: DataFrame, values: DataFrame, defaults: Defaults, rate: float = STANDARD_RATE) -> DataFrame:
    """Add vat_code, net and vat (decimal(18,2)) to each posting.

    STANDARD postings split gross into gross/(1+rate) printed to the penny and
    the remainder; others are all net.  Surpluses and deficits are never split
    (their VAT label is still looked up).  Payouts and deficits are negated
    after the split.  ``gross`` becomes the two-place amount, so net + vat = gross.
    """
    labelled = attach_vat_code(postings, values, defaults)
    code = F.when(F.col("source").isin(*UNSPLIT_SOURCES), F.lit("OUT OF SCOPE")).otherwise(F.col("vat_code"))
    gross = printf_2dp(F.col("gross"))
    net = split_net(F.col("gross"), code, rate)
    sign = F.when(F.col("direction").isin(*NEGATED_DIRECTIONS), F.lit(-1)).otherwise(F.lit(1))
    return labelled.withColumns(
        {
            "gross": gross,
            "net": (net * sign).cast(AMOUNT),
            "vat": ((gross - net) * sign).cast(AMOUNT),
        }
    )


def summarize_income(split: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Sum net and VAT per cashup and posting key; drop groups whose net is 0.00.

    Direction is a key, so refunds never net against income, and two groups
    that print alike stay separate rows.
    """
    keys = (group or ["cashup_id"]) + POSTING_KEYS
    return (
        split.groupBy(*keys)
        .agg(
            F.sum("net").cast(AMOUNT).alias("net"),
            F.sum("vat").cast(AMOUNT).alias("vat"),
            F.count(F.lit(1)).alias("postings"),
        )
        .where(F.col("net") != 0)
    )


def vat_rounding_drift(split: DataFrame, rate: float = STANDARD_RATE) -> DataFrame:
    """Per cashup and charge type, VAT of standard income rounded per posting
    against VAT of the summed gross rounded once."""
    standard = split.where((F.col("vat_code") == "STANDARD") & (F.col("source") == "income"))
    sums = standard.groupBy("cashup_id", "debit_type").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum("gross").cast(AMOUNT).alias("gross"),
        F.sum("net").cast(AMOUNT).alias("net_each"),
        F.sum("vat").cast(AMOUNT).alias("vat_each"),
    )
    net_once = split_net(F.col("gross"), F.lit("STANDARD"), rate)
    return sums.withColumns(
        {"net_once": net_once, "vat_once": (F.col("gross") - net_once).cast(AMOUNT)}
    ).withColumn("drift", (F.col("vat_each") - F.col("vat_once")).cast(AMOUNT))


def number_journal_rows(summary: DataFrame, cashups: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Gap-free sequence ``seq`` and ``document_number`` (AGG000001 onward), anew for each value of ``by``.

    Rows are ordered by cashup time, cashup id, then the posting keys.  Rows are
    numbered within their cashup; each cashup's offset is a running sum of
    cashup row counts within its closing day plus the rows of earlier days, so
    no window holds the rows of more than one cashup, and the only window
    without a partition sees one row per day.
    """
    by = by or []
    meta = cashups.select("cashup_id", "closed_at", "register_id", *by)
    rows = summary.join(meta, "cashup_id")
    numbered = sequence(
        rows,
        "seq",
        by=by,
        buckets=["closed_at", "cashup_id"],
        bucket_order=[F.col("closed_at"), F.col("cashup_id")],
        row_order=[F.col(k).asc_nulls_first() for k in POSTING_KEYS],
        # cashup offsets are summed within each closing day, then across days
        coarse=[F.to_date("closed_at")],
    )
    return numbered.withColumn("document_number", F.format_string("AGG%06d", F.col("seq")))


def line_description():
    """Line text by direction; a missing part prints as empty text."""
    payment = F.coalesce(F.col("payment_type"), F.lit(""))
    debit = F.coalesce(F.col("debit_type"), F.lit(""))
    text = (
        F.when(F.col("direction") == "PAYOUT", F.concat(F.lit("REFUND "), payment, F.lit(" "), debit))
        .when(F.col("direction") == "DEFICIT", F.concat(F.lit("CASHUP DEFICIT "), payment))
        .when(F.col("debit_type") == "CASHUP_SURPLUS", F.concat(F.lit("CASHUP SURPLUS "), payment))
        .otherwise(F.concat(payment, F.lit(" "), debit))
    )
    return F.translate(text, '|"', "")


def describe_journal_rows(rows: DataFrame) -> DataFrame:
    """Add document_description, document_date and line_description.

    ``rows`` carry closed_at, register_id and cashup_id of their cashup.  The
    document description reads like ``Feb11/26:1(42)-CEN``.
    """
    return rows.withColumns(
        {
            "document_description": F.format_string(
                "%s:%d(%d)-%s",
                F.date_format("closed_at", "MMMdd/yy"),
                F.col("register_id"),
                F.col("cashup_id"),
                F.col("credit_branch"),
            ),
            "document_date": F.date_format("closed_at", "yyyy/MM/dd"),
            "line_description": line_description(),
        }
    )


JOURNAL_COLUMNS = [
    "document_number",
    "document_description",
    "document_date",
    "line_number",
    "line_amount",
    "cost_centre",
    "objective",
    "subjective",
    "subanalysis",
    "cost_centre_offset",
    "objective_offset",
    "subjective_offset",
    "subanalysis_offset",
    "line_description",
    "vat_code",
    "vat_amount",
]


def journal_fields(rows: DataFrame) -> DataFrame:
    """The 16 journal fields, plus ``seq`` (the file order) and ``cashup_id``."""
    return rows.select(
        "document_number",
        "document_description",
        "document_date",
        F.lit(1).alias("line_number"),
        F.col("net").alias("line_amount"),
        "cost_centre",
        "objective",
        "subjective",
        "subanalysis",
        "cost_centre_offset",
        "objective_offset",
        "subjective_offset",
        "subanalysis_offset",
        "line_description",
        "vat_code",
        F.col("vat").alias("vat_amount"),
        "seq",
        "cashup_id",
    )
