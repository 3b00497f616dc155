"""Plugin settings: scalar defaults and the JSON mapping tables.

Settings are a key/value table.  The scalar values (account segment defaults,
VAT letter, export weekdays, file prefixes) become a frozen ``Defaults`` object
whose values enter plans as literals, so Catalyst folds them.  Only the known
scalar keys are fetched; keys are unique, so that fetch is a bounded handful of
rows.  The JSON mappings, which grow with funds and vendors, stay in Spark:
``fund_mapping_rows`` and ``vendor_mapping_rows`` unpack them into dimension
tables that jobs join.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Defaults:
    """Site settings used by the feeds.  Each is a setting key of the same name."""

    # income journal: main segments and the balancing (offset) segments
    cost_centre: str | None = None
    objective: str | None = None
    subjective: str | None = None
    subanalysis: str | None = None
    cost_centre_offset: str | None = None
    subjective_offset: str | None = None
    subanalysis_offset: str | None = None
    default_vat_code: str | None = None
    # invoice feed: fund segment defaults
    acq_cost_centre: str | None = None
    acq_objective: str | None = None
    acq_subjective: str | None = None
    acq_subanalysis: str | None = None
    # export
    transport_days: str | None = None
    adjustments_include_tax: str | None = None
    file_prefix_income: str | None = None
    file_prefix_invoices: str | None = None

    @property
    def weekdays(self) -> list[int]:
        """Export weekdays, 0 = Sunday to 6 = Saturday, sorted and unique."""
        text = self.transport_days or ""
        days = {int(part) for part in (p.strip() for p in text.split(",")) if part.isdigit()}
        return sorted(d for d in days if 0 <= d <= 6)

    @property
    def amounts_include_tax(self) -> bool:
        """Truth of the setting as the host reads it: NULL, '' and '0' are false."""
        return self.adjustments_include_tax not in (None, "", "0")

    def replace(self, **changes) -> "Defaults":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(changes)
        return Defaults(**values)


SCALAR_KEYS = tuple(f.name for f in fields(Defaults))


def load_defaults(settings: DataFrame) -> Defaults:
    """Fetch the scalar settings (a bounded set of unique keys) into ``Defaults``."""
    rows = (
        settings.where(F.col("setting_key").isin(list(SCALAR_KEYS)))
        .select("setting_key", "setting_value")
        .collect()
    )
    found = {r["setting_key"]: r["setting_value"] for r in rows}
    return Defaults(**{k: found.get(k) for k in SCALAR_KEYS})


def setting_value(settings: DataFrame, key: str) -> DataFrame:
    """One-column frame ``value`` holding the setting ``key`` (no row if absent)."""
    return settings.where(F.col("setting_key") == F.lit(key)).select(F.col("setting_value").alias("value"))


FUND_MAP_TYPE = T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))
VENDOR_MAP_TYPE = T.MapType(T.StringType(), T.StringType())

# Inner keys of the fund mapping and the segment each one fills.
FUND_SEGMENT_KEYS = ("costcenter", "objective", "subjective", "subanalysis")


def _parsed(settings: DataFrame, key: str, dtype: T.DataType) -> DataFrame:
    # from_json yields NULL on malformed text, so a broken setting gives no rows
    return setting_value(settings, key).select(F.from_json("value", dtype).alias("m")).where(F.col("m").isNotNull())


def fund_mapping_rows(settings: DataFrame) -> DataFrame:
    """One row per fund code and segment key of ``fund_field_mappings``.

    Columns: fund_code, segment, value (stored text, '' kept).
    """
    funds = _parsed(settings, "fund_field_mappings", FUND_MAP_TYPE).select(
        F.explode("m").alias("fund_code", "segments")
    )
    return funds.where(F.col("segments").isNotNull()).select(
        "fund_code", F.explode("segments").alias("segment", "value")
    )


def fund_mapping_wide(settings: DataFrame) -> DataFrame:
    """One row per mapped fund code with its four stored segment values."""
    funds = _parsed(settings, "fund_field_mappings", FUND_MAP_TYPE).select(
        F.explode("m").alias("fund_code", "segments")
    )
    return funds.select(
        "fund_code",
        *[F.col("segments").getItem(k).alias(f"map_{k}") for k in FUND_SEGMENT_KEYS],
    )


def vendor_rows(settings: DataFrame, key: str, column: str) -> DataFrame:
    return _parsed(settings, key, VENDOR_MAP_TYPE).select(F.explode("m").alias("vendor_key", column))


def vendor_mapping_rows(settings: DataFrame) -> DataFrame:
    """One row per vendor id in either vendor mapping, with both numbers.

    Columns: vendor_id (key text read as an integer), vendor_key, supplier_number,
    contract_number.  A malformed mapping contributes nothing.
    """
    suppliers = vendor_rows(settings, "vendor_supplier_mappings", "supplier_number")
    contracts = vendor_rows(settings, "vendor_contract_mappings", "contract_number")
    both = suppliers.join(contracts, "vendor_key", "full_outer")
    return both.select(
        F.expr("try_cast(vendor_key AS BIGINT)").alias("vendor_id"),
        "vendor_key",
        "supplier_number",
        "contract_number",
    )


def lit_or_null(value: str | None) -> Column:
    return F.lit(value).cast("string")
