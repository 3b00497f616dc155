"""One load of finance's hand-kept lists into the tables they keep up to date.

Records apply in line order, as if typed in one after the other.  Codes and names match ignoring
letter case and outer spaces.  The lists are typed by hand, so the windows below run over small tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfeed.operators import upkeep
from ledgerfeed.operators.attributes import stored_branch_attributes
from ledgerfeed.session import materialize
from ledgerfeed.sources.lists import list_records
from ledgerfeed.sources.price_list import PRICE_LIST_COLUMNS, clean_price_list
from ledgerfeed.sources.schemas import MONEY
from ledgerfeed.sources.settings import vendor_rows

PRICES, ACCOUNTS, SUPPLIERS, TILLS = "prices", "branch accounts", "suppliers", "tills"
SUPPLIER_SETTING = "vendor_supplier_mappings"
COST_CENTRE = "Income Cost Centre"


@dataclass
class ListLoad:
    """What each record did, and the tables as they are after the last one."""

    outcomes: DataFrame
    charge_types: DataFrame
    attribute_values: DataFrame
    plugin_settings: DataFrame
    cash_registers: DataFrame


def _name(column: str) -> Column:
    return upkeep.normalised_name(F.coalesce(F.col(column), F.lit("")))


def _added_records(records: DataFrame, existing: DataFrame, keys: list[str], existing_keys: list[str]) -> DataFrame:
    """``records`` with ``outcome``: known if ``existing`` has the keys, repeated after the first record with them, or added."""
    wanted = [f"_k{i}" for i in range(len(keys))]
    known = existing.select(*[_name(c).alias(w) for c, w in zip(existing_keys, wanted)]).distinct().withColumn("_known", F.lit(True))
    keyed = records.withColumns({w: _name(c) for c, w in zip(keys, wanted)}).join(known, wanted, "left")
    earlier = F.row_number().over(Window.partitionBy(*wanted).orderBy("line_no")) > 1
    outcome = F.when(F.col("_known"), "known").when(earlier, "repeated").otherwise("added")
    return keyed.withColumn("outcome", outcome).drop("_known", *wanted)


def _stored_records(records: DataFrame, entities: DataFrame, stored: DataFrame) -> DataFrame:
    """A row for each of ``entities`` (target, name) that a record (line_no, name, value) names, or one without target.

    ``outcome`` compares the value with what the target had just before: that of the record
    before, or of ``stored`` (target, stored).
    """
    named = entities.select("target", _name("name").alias("_name"))
    found = records.select("line_no", _name("name").alias("_name"), F.coalesce("value", F.lit("")).alias("value"))
    found = found.join(named, "_name", "left").join(stored, "target", "left")
    before = F.coalesce(F.lag("value").over(Window.partitionBy("target").orderBy("line_no")), F.col("stored"))
    outcome = (
        F.when(F.col("target").isNull(), "unknown")
        .when(before.isNull(), "added")
        .when(before == F.col("value"), "same")
        .otherwise("changed")
    )
    return found.select("line_no", "target", "value", outcome.alias("outcome"))


def _last_values(found: DataFrame) -> DataFrame:
    return found.where("target is not null").groupBy("target").agg(F.max_by("value", "line_no").alias("value"))


def load_lists(
    lines: DataFrame, charge_types: DataFrame, values: DataFrame, branches: DataFrame, vendors: DataFrame, settings: DataFrame,
    registers: DataFrame, charge_field_ids: dict[str, int], cost_centre_id: int,
) -> ListLoad:
    """Apply the list ``lines`` (line_no, list, line) to the tables; loading twice leaves the same tables as loading once.

    New charge types get their cost centre, subanalysis and VAT letter; what charge types have stays.  Listed
    branches get their cost centre, others lose it.  Vendors of a listed name get its number.
    """
    prices = _added_records(
        list_records(lines, PRICES, PRICE_LIST_COLUMNS, "line_no"), charge_types, ["code"], ["code"]
    )
    tills = _added_records(
        list_records(lines, TILLS, ["name", "description", "branch", "starting_float"], "line_no"),
        registers, ["branch", "name"], ["branch", "name"],
    )
    numbers = vendor_rows(settings, SUPPLIER_SETTING, "stored").withColumnRenamed("vendor_key", "target")
    suppliers = _stored_records(
        list_records(lines, SUPPLIERS, ["name", "value"], "line_no"),
        vendors.select(F.col("vendor_id").cast("string").alias("target"), "name"), numbers,
    )
    accounts = _stored_records(
        list_records(lines, ACCOUNTS, ["name", "value"], "line_no"),
        branches.select(F.col("branch_code").alias("target"), F.col("branch_name").alias("name")),
        stored_branch_attributes(values).select(F.col("branch").alias("target"), F.col("cost_centre").alias("stored")),
    )
    untargeted = lambda df: df.select("line_no", F.lit(None).cast("string").alias("target"), "outcome")
    parts = {PRICES: untargeted(prices), TILLS: untargeted(tills), SUPPLIERS: suppliers, ACCOUNTS: accounts}
    outcomes = None
    for name, part in parts.items():
        rows = part.select("line_no", F.lit(name).alias("list"), "target", "outcome")
        outcomes = rows if outcomes is None else outcomes.unionByName(rows)

    new_types = materialize(clean_price_list(prices.where("outcome = 'added'").drop("line_no", "outcome")), "new-charge-types")
    coded = upkeep.load_charge_attributes(values, new_types.select("code", "cost_centre", "income_code", "vat_code"), charge_field_ids)
    # each branch is its own name here: records have found their branches already
    known = branches.select(F.col("branch_code").alias("branch"), F.col("branch_code").alias("branch_name"))
    centres = _last_values(accounts).withColumnRenamed("target", "branch_name")
    matched = _last_values(suppliers).select(F.col("target").alias("vendor_id"), F.col("value").alias("supplier_number"))
    mapping = upkeep.merge_vendor_mappings(numbers.toDF("vendor_key", "supplier_number"), matched)
    new_tills = tills.where("outcome = 'added'").select(
        F.lit(None).cast("bigint").alias("register_id"), F.trim("name").alias("name"), "description", F.trim("branch").alias("branch"),
        F.lit(False).alias("branch_default"), F.coalesce(F.col("starting_float").try_cast(MONEY), F.lit(0).cast(MONEY)).alias("starting_float"),
        F.lit(False).alias("archived"),
    )
    return ListLoad(
        outcomes,
        upkeep.load_charge_types(charge_types, new_types),
        upkeep.sync_branch_attribute(materialize(coded, "coded"), known, centres, COST_CENTRE, cost_centre_id),
        upkeep.upsert_by_key(settings, upkeep.mapping_setting(mapping, SUPPLIER_SETTING), ["setting_key"]),
        upkeep.load_registers(registers, new_tills),
    )
