"""Upkeep of the lookup tables: settings, attributes, charge types, tills, vendors.

Parquet tables cannot be updated in place, so every step returns the new table
as a DataFrame, and applying a step twice gives the same table as applying it
once.  New surrogate ids continue after the table's largest id (one number,
fetched once) and are numbered in key order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfeed.functions.columns import is_blank
from ledgerfeed.operators.attributes import BRANCH_TABLE, CHARGE_TABLE
from ledgerfeed.operators.names import nearest_names
from ledgerfeed.operators.numbering import ordered_index
from ledgerfeed.sources.schemas import MONEY

# Price-list descriptions that mark a sellable item (prefix match).
SELLABLE_PREFIXES = ("Merchandise:", "Greetings Cards")

# Fine and loss charge codes that restrict checkouts.
CHECKOUT_RESTRICTING_CODES = ("FINES", "COURT", "FINESFALLBACK", "LOSSADMIN", "LOSSREPLACE")


def upsert_by_key(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Update-or-insert: rows of ``updates`` replace target rows with the same keys.

    ``updates`` is expected to hold one row per key (a list of settings or
    definitions); exact copies count once.
    """
    latest = updates.dropDuplicates(keys)
    kept = target.join(latest.select(*keys), keys, "left_anti")
    return kept.unionByName(latest.select(*target.columns))


def next_ids(df: DataFrame, existing: DataFrame, id_col: str, order: list[Column | str]) -> DataFrame:
    """Give ``df`` new ids after the largest ``id_col`` of ``existing``, in ``order``.

    The largest existing id is one number fetched to the driver; the new rows
    are numbered gap-free in ``order`` without gathering them in one task.
    """
    base = existing.agg(F.max(id_col).alias("m")).first()["m"] or 0
    return ordered_index(df, id_col, order, start=base + 1)


def fill_attribute(values: DataFrame, entities: DataFrame, tablename: str, field_name: str, field_id: int,
                   value: str) -> DataFrame:
    """Set one attribute to a constant for every entity in ``entities`` (column ``record_id``).

    Each entity ends with exactly one row for the field: its existing row with
    the lowest value_id, updated, or a new row.  Rows of other entities and
    fields are unchanged.
    """
    is_field = (F.col("tablename") == tablename) & (F.col("field_name") == field_name)
    targets = entities.select("record_id").distinct()
    others = values.where(~is_field)
    field_rows = values.where(is_field)
    untouched = field_rows.join(targets, "record_id", "left_anti")
    first_rows = (
        field_rows.join(targets, "record_id", "left_semi")
        .groupBy("record_id")
        .agg(F.min("value_id").alias("value_id"))
    )
    updated = first_rows.select(
        "value_id", F.lit(field_id).cast("bigint").alias("field_id"), F.lit(tablename).alias("tablename"),
        F.lit(field_name).alias("field_name"), "record_id", F.lit(value).alias("value"),
    )
    missing = targets.join(first_rows, "record_id", "left_anti")
    created = next_ids(missing, values, "value_id", ["record_id"]).select(
        "value_id", F.lit(field_id).cast("bigint").alias("field_id"), F.lit(tablename).alias("tablename"),
        F.lit(field_name).alias("field_name"), "record_id", F.lit(value).alias("value"),
    )
    return others.unionByName(untouched).unionByName(updated).unionByName(created)


def migrate_attribute(values: DataFrame, old: str, new: str, new_field_id: int, tablename: str = CHARGE_TABLE) -> DataFrame:
    """Copy ``old`` values to ``new`` where the record has no ``new`` row, then drop ``old``.

    An existing ``new`` row wins even when its value is ''.
    """
    in_table = F.col("tablename") == tablename
    old_rows = values.where(in_table & (F.col("field_name") == old))
    has_new = values.where(in_table & (F.col("field_name") == new)).select("record_id").distinct()
    to_copy = old_rows.join(has_new, "record_id", "left_anti")
    copied = next_ids(to_copy.drop("value_id"), values, "value_id", ["record_id", "value"]).select(
        "value_id", F.lit(new_field_id).cast("bigint").alias("field_id"), F.lit(tablename).alias("tablename"),
        F.lit(new).alias("field_name"), "record_id", "value",
    )
    remaining = values.where(~(in_table & (F.col("field_name") == old)))
    return remaining.unionByName(copied)


def load_charge_types(existing: DataFrame, staged: DataFrame,
                      sellable_prefixes=SELLABLE_PREFIXES, restricting_codes=CHECKOUT_RESTRICTING_CODES) -> DataFrame:
    """Add staged charge codes that are not yet in the catalogue.

    Codes compare ignoring case (the host collation).  New codes are
    invoiceable, non-system and unarchived; sellable when the description starts
    with one of ``sellable_prefixes`` (any case); checkout-restricting when the
    code is listed.  A code staged twice (in any letter case) is added once,
    from its row with the first description; staged rows without a code are
    skipped.
    """
    known = existing.select(F.lower("code").alias("_k"))
    others = [c for c in staged.columns if c not in ("description", "code")]
    first = F.min(F.struct("description", "code", *others)).alias("_first")
    fresh = (
        staged.where(F.col("code").isNotNull() & (F.trim("code") != ""))
        .withColumn("_k", F.lower("code"))
        .join(known, "_k", "left_anti")
        .groupBy("_k")
        .agg(first)
        .select("_k", "_first.*")
    )
    sellable = F.lit(False)
    for prefix in sellable_prefixes:
        sellable = sellable | F.lower("description").startswith(prefix.lower())
    added = fresh.select(
        "code",
        "description",
        F.col("cost_amount").cast(MONEY).alias("default_amount"),
        F.lit(True).alias("can_be_invoiced"),
        sellable.alias("can_be_sold"),
        F.lit(False).alias("is_system"),
        F.lit(False).alias("archived"),
        F.col("code").isin(*restricting_codes).alias("restricts_checkouts"),
    )
    return existing.unionByName(added)


# Staged price-list columns unpacked into charge-type attributes.
STAGED_ATTRIBUTES = {"cost_centre": "Cost Centre", "income_code": "Subanalysis", "vat_code": "VAT Code"}


def load_charge_attributes(values: DataFrame, staged: DataFrame, field_ids: dict[str, int]) -> DataFrame:
    """Unpivot staged cost centre, income code (as Subanalysis) and VAT letter.

    A cost centre is loaded only when non-empty.  A (code, field) that already
    has a value keeps it (codes compare ignoring case); new rows get new value
    ids.  A code staged twice with different values gets the first value.
    """
    long = staged.unpivot(
        ["code"], list(STAGED_ATTRIBUTES), "column", "value"
    ).withColumn("field_name", F.create_map(*[x for k, v in STAGED_ATTRIBUTES.items() for x in (F.lit(k), F.lit(v))])[F.col("column")])
    long = long.where(~((F.col("column") == "cost_centre") & (F.col("value").isNull() | (F.col("value") == ""))))
    long = (
        long.where(F.col("value").isNotNull() & F.col("code").isNotNull())
        .groupBy(F.lower("code").alias("_k"), "field_name")
        .agg(F.min(F.struct("value", F.col("code").alias("record_id"))).alias("_first"))
        .select("_k", "field_name", "_first.*")
    )
    existing = values.where(F.col("tablename") == CHARGE_TABLE).select(
        F.lower("record_id").alias("_k"), "field_name"
    ).distinct()
    fresh = long.join(existing, ["_k", "field_name"], "left_anti").drop("_k")
    ids = F.create_map(*[x for k, v in field_ids.items() for x in (F.lit(k), F.lit(v))])
    added = next_ids(fresh, values, "value_id", ["field_name", "record_id"]).select(
        "value_id", ids[F.col("field_name")].cast("bigint").alias("field_id"), F.lit(CHARGE_TABLE).alias("tablename"),
        "field_name", "record_id", "value",
    )
    return values.unionByName(added)


def sync_branch_attribute(values: DataFrame, branches: DataFrame, by_name: DataFrame, field_name: str,
                          field_id: int) -> DataFrame:
    """Sync one branch attribute from a table keyed by branch name.

    ``branches`` maps branch codes to names; ``by_name`` holds (branch_name,
    value).  Known branches whose name is mapped get that value (updated in
    place or inserted); known branches without a mapping lose their value.
    Values of records that are not known branches stay.
    """
    is_field = (F.col("tablename") == BRANCH_TABLE) & (F.col("field_name") == field_name)
    mapped = branches.join(by_name, "branch_name").select(F.col("branch").alias("record_id"), "value")
    known = branches.select(F.col("branch").alias("record_id")).distinct()
    others = values.where(~is_field)
    field_rows = values.where(is_field)
    foreign = field_rows.join(known, "record_id", "left_anti")
    current = field_rows.join(mapped.select("record_id"), "record_id", "left_semi").groupBy("record_id").agg(
        F.min("value_id").alias("value_id")
    )
    updated = current.join(mapped, "record_id").select(
        "value_id", F.lit(field_id).cast("bigint").alias("field_id"), F.lit(BRANCH_TABLE).alias("tablename"),
        F.lit(field_name).alias("field_name"), "record_id", "value",
    )
    missing = mapped.join(current, "record_id", "left_anti")
    created = next_ids(missing, values, "value_id", ["record_id"]).select(
        "value_id", F.lit(field_id).cast("bigint").alias("field_id"), F.lit(BRANCH_TABLE).alias("tablename"),
        F.lit(field_name).alias("field_name"), "record_id", "value",
    )
    return others.unionByName(foreign).unionByName(updated).unionByName(created)


def load_registers(existing: DataFrame, staged: DataFrame) -> DataFrame:
    """Insert staged tills that are not yet present, keyed by branch and name in any letter case.

    Keys compare null-safely, so a till without a branch is still found on a
    second load and the load stays idempotent.
    """
    present = existing.select(F.col("branch").alias("_branch"), F.lower("name").alias("_name"))
    same = F.col("branch").eqNullSafe(F.col("_branch")) & F.lower("name").eqNullSafe(F.col("_name"))
    # a till staged twice is added once, from its first row
    others = [c for c in existing.columns if c not in ("branch", "name")]
    first = staged.groupBy("branch", F.lower("name").alias("_k")).agg(F.min(F.struct("name", *others)).alias("_first"))
    fresh = first.select("branch", "_first.*").join(present, same, "left_anti")
    return existing.unionByName(fresh.select(*existing.columns))


def normalised_name(c: Column | str) -> Column:
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def match_vendors(vendors: DataFrame, supplier_list: DataFrame) -> DataFrame:
    """Vendors linked to supplier numbers on the trimmed, upper-cased name (exact)."""
    suppliers = supplier_list.select(normalised_name("vendor_name").alias("_name"), "supplier_number")
    named = vendors.withColumn("_name", normalised_name("name"))
    return named.join(suppliers, "_name").select("vendor_id", "name", "supplier_number")


def suggest_vendor_matches(vendors: DataFrame, supplier_list: DataFrame, mapped: DataFrame) -> DataFrame:
    """For active vendors without a supplier number, the supplier list's closest name, to be confirmed by hand.

    ``supplier_list`` has line_no, vendor_name and supplier_number, ``mapped`` the vendor_key of vendors
    that have a number.  Vendors whose name the list has need no suggestion.  Names are compared
    trimmed and in upper case; of equally close ones the first in the list is taken.
    """
    listed = supplier_list.withColumn("name", F.coalesce(normalised_name("vendor_name"), F.lit("")))
    open_vendors = vendors.where("active").withColumn("wanted", normalised_name("name"))
    open_vendors = open_vendors.join(mapped, F.col("vendor_id").cast("string") == mapped["vendor_key"], "left_anti")
    open_vendors = open_vendors.join(listed.select(F.col("name").alias("wanted")), "wanted", "left_anti")
    nearest = nearest_names(open_vendors, listed.select("name", F.col("line_no").alias("order")))
    records = supplier_list.select(F.col("line_no").alias("order"), F.col("vendor_name").alias("suggested_name"), "supplier_number")
    return open_vendors.join(nearest.drop("name"), "wanted").join(records, "order").select(
        "vendor_id", "name", "suggested_name", "supplier_number", "distance"
    )


def merge_vendor_mappings(existing: DataFrame, matched: DataFrame) -> DataFrame:
    """JSON merge patch as rows: matched vendors' numbers win, other keys stay.

    ``existing`` holds (vendor_key, supplier_number); ``matched`` holds
    (vendor_id, supplier_number).  Returns (vendor_key, supplier_number, source).
    """
    # a vendor whose name matches two supplier rows takes the first number
    new = matched.groupBy(F.col("vendor_id").cast("string").alias("vendor_key")).agg(
        F.min("supplier_number").alias("_new")
    )
    old = existing.select("vendor_key", F.col("supplier_number").alias("_old"))
    both = old.join(new, "vendor_key", "full_outer")
    return both.select(
        "vendor_key",
        F.coalesce("_new", "_old").alias("supplier_number"),
        F.when(F.col("_new").isNotNull(), F.lit("matched")).otherwise(F.lit("kept")).alias("source"),
    )


def mapping_setting(rows: DataFrame, key: str, key_col: str = "vendor_key", value_col: str = "supplier_number") -> DataFrame:
    """Encode mapping rows as one settings row whose value is a JSON object.

    The setting is a single value by nature; its size is that of the mapping.
    """
    entries = F.sort_array(F.collect_list(F.struct(F.col(key_col), F.col(value_col))))
    return rows.where(F.col(key_col).isNotNull()).agg(
        F.to_json(F.map_from_entries(entries)).alias("setting_value")
    ).select(F.lit(key).alias("setting_key"), "setting_value")


def vendor_coverage(vendors: DataFrame, supplier_keys: DataFrame) -> DataFrame:
    """Mapped vendors and active unmapped vendors, with their number of mappings."""
    keys = supplier_keys.select("vendor_key").distinct().withColumn("_mapped", F.lit(True))
    joined = vendors.join(keys, vendors["vendor_id"].cast("string") == keys["vendor_key"], "left")
    mapped = F.coalesce(F.col("_mapped"), F.lit(False))
    return joined.where(mapped | (F.col("active") == F.lit(True))).select(
        "vendor_id", "name", mapped.alias("mapped"), F.when(mapped, F.lit(1)).otherwise(F.lit(0)).alias("mappings")
    )


def catalog_summary(charge_types: DataFrame, values: DataFrame) -> DataFrame:
    """One row: non-system charge types, charge-type attribute definitions and values."""
    types = charge_types.where(~F.col("is_system")).select(F.lit("type").alias("_kind"), F.lit(None).cast("bigint").alias("field_id"))
    attrs = values.where(F.col("tablename") == CHARGE_TABLE).select(F.lit("value").alias("_kind"), "field_id")
    both = types.unionByName(attrs)
    return both.agg(
        F.count_if(F.col("_kind") == "type").alias("charge_types"),
        F.count_distinct(F.when(F.col("_kind") == "value", F.col("field_id"))).alias("definitions"),
        F.count_if(F.col("_kind") == "value").alias("values"),
    )


def catalog_listing(charge_types: DataFrame, stored: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` non-system charge types by code, with stored attributes (no defaults)."""
    top = charge_types.where(~F.col("is_system")).orderBy("code").limit(k)
    joined = top.select("code", "description").join(stored, "code", "left")
    ranked = joined.withColumn("rank", F.row_number().over(Window.orderBy("code")).cast("int"))
    return ranked.select("rank", "code", "description", "vat_letter", "cost_centre", "subanalysis")


def blank_to_null(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~is_blank(col), col)
