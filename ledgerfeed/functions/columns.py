"""Column expressions shared by the jobs.  All are native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for NULL, '' and '0': the values a logical-or default replaces."""
    c = col(c)
    return c.isNull() | c.isin("", "0")


def or_default(c: Column | str, default: Column | str | None) -> Column:
    """``c`` unless it is blank (NULL, '' or '0'), else ``default``."""
    c = col(c)
    d = default if isinstance(default, Column) else F.lit(default).cast("string")
    return F.when(~is_blank(c), c).otherwise(d)


def unknown_if_blank(c: Column | str) -> Column:
    return or_default(c, "UNKNOWN")


def ilike_contains(c: Column | str, needle: str) -> Column:
    """Case-insensitive substring test (the host's collation for LIKE)."""
    return F.lower(col(c)).contains(needle.lower())


def first_of_month(c: Column | str) -> Column:
    return F.trunc(col(c), "month")


def normalised_number(c: Column | str) -> Column:
    """Invoice-number key under the host collation: case and trailing spaces ignored."""
    return F.lower(F.rtrim(col(c)))
