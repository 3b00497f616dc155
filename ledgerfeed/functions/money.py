"""Money arithmetic for the two feeds.

The income journal and the invoice feed round differently, so they share no
helper:

* Income VAT (``split_net``) reproduces a float division printed with C's
  ``%.2f``: the gross is turned into an IEEE double, divided by 1 + rate, and the
  double's exact binary value is rounded half-to-even.  ``format_number`` with a
  ``'0.00'`` pattern does exactly that, whereas ``round``/``bround`` on decimals
  disagree on about one amount in twenty (the half-penny cases such as 5.55).
* Invoice amounts (``round_half_up``) are decimal values rounded to two places
  with halves away from zero.

Every sum is kept in decimals; only the per-posting division touches a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerfeed.sources.schemas import AMOUNT

# Standard VAT rate in the income journal.
STANDARD_RATE = 0.20


def printf_2dp(value: Column) -> Column:
    """A double printed as '%.2f' and read back as decimal(18,2)."""
    return F.call_function("format_number", value.cast("double"), F.lit("0.00")).cast(AMOUNT)


def split_net(gross: Column, vat_code: Column, rate: float = STANDARD_RATE) -> Column:
    """Net part of a positive gross: gross/(1+rate) as '%.2f' when STANDARD, else gross."""
    standard = printf_2dp(gross.cast("double") / F.lit(1.0 + rate))
    return F.when(vat_code == F.lit("STANDARD"), standard).otherwise(printf_2dp(gross))


def to_amount(value: Column) -> Column:
    return value.cast(AMOUNT)


def round_half_up(value: Column) -> Column:
    """Decimal rounding to 2 places, halves away from zero, as decimal(18,2)."""
    return F.round(value, 2).cast(AMOUNT)


def invoice_tax_code(rate_fraction: Column) -> Column:
    """Tax code of a rate given as a fraction: 0.2 STANDARD, 0 ZERO, else *UNMAPPED*."""
    return (
        F.when(rate_fraction == F.lit(0.2).cast("decimal(10,6)"), F.lit("STANDARD"))
        .when(rate_fraction == F.lit(0).cast("decimal(10,6)"), F.lit("ZERO"))
        .otherwise(F.lit("*UNMAPPED*"))
    )


def vat_label(letter: Column) -> Column:
    """VAT label of a charge type's letter; case matters ('s' is out of scope)."""
    return (
        F.when(letter == "S", F.lit("STANDARD"))
        .when(letter == "Z", F.lit("ZERO"))
        .when(letter == "E", F.lit("EXEMPT"))
        .otherwise(F.lit("OUT OF SCOPE"))
    )


def amount_text(value: Column) -> Column:
    """Two-place text of a decimal amount, without grouping separators."""
    return value.cast(AMOUNT).cast("string")
