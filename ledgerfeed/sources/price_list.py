"""The hand-kept charge catalogue (price list) as a CSV source.

The file is UTF-8 with CRLF line ends and a header row whose names may carry
stray spaces.  Columns: extra code (a cost centre), income code, finance code,
description (may hold quoted commas), cost and VAT letter.  A cost reads like
``£ 15.50``; ``£ -`` and an empty cost mean no default price.  Some codes are
listed more than once; those rows are flagged rather than renamed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerfeed.sources.schemas import MONEY

# Columns of the price list, in file order.
PRICE_LIST_COLUMNS = ["cost_centre", "income_code", "code", "description", "cost_text", "vat_code"]

PRICE_LIST_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in PRICE_LIST_COLUMNS])


def clean_price(text) -> F.Column:
    """``£ 15.50`` to 15.50; a dash, empty text or anything unreadable to NULL."""
    digits = F.regexp_replace(F.coalesce(text, F.lit("")), r"[£,\s]", "")
    return F.when(digits.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), digits).try_cast(MONEY)


def read_price_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the price list with a declared schema and clean it.

    The header row is skipped by position, so stray spaces in its names do not matter.
    """
    raw = (
        spark.read.schema(PRICE_LIST_SCHEMA)
        .option("header", True)
        .option("enforceSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return clean_price_list(raw)


def clean_price_list(raw: DataFrame) -> DataFrame:
    """Add cost_amount and repeated, which is true for every row of a code listed more than once."""
    cleaned = raw.select(
        *[F.col(c) for c in PRICE_LIST_COLUMNS[:3]],
        "description",
        "cost_text",
        F.trim("vat_code").alias("vat_code"),
        clean_price(F.col("cost_text")).alias("cost_amount"),
    ).withColumn("code", F.trim("code"))
    counts = cleaned.groupBy("code").agg(F.count(F.lit(1)).alias("_n"))
    return cleaned.join(counts, "code").withColumn("repeated", F.col("_n") > 1).drop("_n").select(
        "cost_centre", "income_code", "code", "description", "cost_text", "vat_code", "cost_amount", "repeated"
    )
