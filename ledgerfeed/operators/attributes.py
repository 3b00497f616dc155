"""Custom attributes (entity-attribute-value) of branches and charge types.

Each (record, field) may hold several rows; the one with the lowest
``value_id`` is the stored value.  The pivots below return stored values only;
defaults are applied after the join that uses them, because keys missing from
the attribute table (such as ``UNKNOWN``) must take the defaults too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfeed.functions.columns import or_default
from ledgerfeed.functions.money import vat_label
from ledgerfeed.sources.settings import Defaults

BRANCH_TABLE = "branches"
CHARGE_TABLE = "account_debit_types"

# Attribute names on branches, and the column each becomes.
BRANCH_FIELDS = {"Income Cost Centre": "cost_centre", "Income Objective": "objective"}

# Attribute names on charge types, and the column each becomes.
CHARGE_FIELDS = {
    "VAT Code": "vat_letter",
    "Subjective": "subjective",
    "Subanalysis": "subanalysis",
    "Cost Centre": "cost_centre",
    "Objective": "objective",
}


def stored_attributes(values: DataFrame, tablename: str, field_columns: dict[str, str]) -> DataFrame:
    """Pivot one entity's attributes: record_id plus one column per field.

    The first value (lowest value_id) of each field wins; absent fields are NULL.
    """
    names = list(field_columns)
    rows = values.where((F.col("tablename") == F.lit(tablename)) & F.col("field_name").isin(names))
    pivoted = (
        rows.groupBy("record_id")
        .pivot("field_name", names)
        .agg(F.min_by("value", "value_id"))
    )
    return pivoted.select("record_id", *[F.col(f"`{n}`").alias(c) for n, c in field_columns.items()])


def stored_branch_attributes(values: DataFrame) -> DataFrame:
    return stored_attributes(values, BRANCH_TABLE, BRANCH_FIELDS).withColumnRenamed("record_id", "branch")


def stored_charge_attributes(values: DataFrame) -> DataFrame:
    return stored_attributes(values, CHARGE_TABLE, CHARGE_FIELDS).withColumnRenamed("record_id", "code")


def branch_attributes(values: DataFrame, defaults: Defaults) -> DataFrame:
    """Per branch with attribute rows: income cost centre and objective.

    Defaults replace absence only, so a stored '' or ' ' is kept.
    """
    branches = values.where(F.col("tablename") == F.lit(BRANCH_TABLE)).select(F.col("record_id").alias("branch")).distinct()
    stored = branches.join(stored_branch_attributes(values), "branch", "left")
    return stored.select(
        "branch",
        F.coalesce("cost_centre", F.lit(defaults.cost_centre)).alias("cost_centre"),
        F.coalesce("objective", F.lit(defaults.objective)).alias("objective"),
    )


def with_charge_defaults(df: DataFrame, defaults: Defaults) -> DataFrame:
    """Apply charge-type defaults to stored columns joined onto ``df``."""
    letter = F.coalesce("vat_letter", F.lit(defaults.default_vat_code))
    return df.withColumns(
        {
            "vat_letter": letter,
            "vat_code": vat_label(letter),
            "subjective": F.coalesce("subjective", F.lit(defaults.subjective)),
            "subanalysis": F.coalesce("subanalysis", F.lit(defaults.subanalysis)),
        }
    )


def charge_type_attributes(values: DataFrame, charge_types: DataFrame, defaults: Defaults) -> DataFrame:
    """Per charge code: VAT letter and label, subjective, subanalysis (with
    defaults), and cost centre and objective (NULL when absent)."""
    stored = stored_charge_attributes(values)
    joined = charge_types.select("code").join(stored, "code", "left")
    return with_charge_defaults(joined, defaults).select(
        "code", "vat_letter", "vat_code", "subjective", "subanalysis", "cost_centre", "objective"
    )


def vat_codes(values: DataFrame, defaults: Defaults) -> DataFrame:
    """Stored VAT letters per charge code, for a left join on debit type."""
    return stored_attributes(values, CHARGE_TABLE, {"VAT Code": "vat_letter"}).withColumnRenamed(
        "record_id", "debit_type"
    )


def attach_vat_code(df: DataFrame, values: DataFrame, defaults: Defaults) -> DataFrame:
    """Add ``vat_code`` for ``df.debit_type``; unknown types take the default letter."""
    letters = vat_codes(values, defaults)
    joined = df.join(letters, "debit_type", "left")
    return joined.withColumn(
        "vat_code", vat_label(F.coalesce("vat_letter", F.lit(defaults.default_vat_code)))
    ).drop("vat_letter")


def resolve_income_accounts(
    rows: DataFrame, values: DataFrame, defaults: Defaults, branch_col: str = "credit_branch", type_col: str = "debit_type"
) -> DataFrame:
    """Account segments and VAT label for rows keyed by crediting branch and charge type.

    Cost centre and objective: the charge type's unless blank, else the branch's
    stored value ('' kept), else the default.  Subjective, subanalysis and VAT
    label come from the charge type with defaults.  The objective offset equals
    the objective; the other offsets are settings.
    """
    branch = stored_branch_attributes(values).select(
        F.col("branch").alias(branch_col),
        F.col("cost_centre").alias("_branch_cost_centre"),
        F.col("objective").alias("_branch_objective"),
    )
    charge = stored_charge_attributes(values).select(
        F.col("code").alias(type_col),
        F.col("cost_centre").alias("_charge_cost_centre"),
        F.col("objective").alias("_charge_objective"),
        "subjective",
        "subanalysis",
        "vat_letter",
    )
    joined = rows.join(branch, branch_col, "left").join(charge, type_col, "left")
    joined = with_charge_defaults(joined, defaults)
    objective = or_default("_charge_objective", F.coalesce("_branch_objective", F.lit(defaults.objective)))
    return joined.withColumns(
        {
            "cost_centre": or_default(
                "_charge_cost_centre", F.coalesce("_branch_cost_centre", F.lit(defaults.cost_centre))
            ),
            "objective": objective,
            "cost_centre_offset": F.lit(defaults.cost_centre_offset).cast("string"),
            "objective_offset": objective,
            "subjective_offset": F.lit(defaults.subjective_offset).cast("string"),
            "subanalysis_offset": F.lit(defaults.subanalysis_offset).cast("string"),
        }
    ).drop("_branch_cost_centre", "_branch_objective", "_charge_cost_centre", "_charge_objective", "vat_letter")


def effective_attributes(branches: DataFrame, values: DataFrame, defaults: Defaults) -> DataFrame:
    """Each branch's stored income cost centre and objective beside the effective ones."""
    stored = stored_branch_attributes(values)
    joined = branches.select("branch").join(stored, "branch", "left")
    return joined.select(
        "branch",
        F.col("cost_centre").alias("stored_cost_centre"),
        F.coalesce("cost_centre", F.lit(defaults.cost_centre)).alias("effective_cost_centre"),
        F.col("objective").alias("stored_objective"),
        F.coalesce("objective", F.lit(defaults.objective)).alias("effective_objective"),
        (F.col("cost_centre").isNull() | F.col("objective").isNull()).alias("uses_default"),
    )


def moved_cost_centres(branches: DataFrame, listed: DataFrame, values: DataFrame, defaults: Defaults) -> DataFrame:
    """Branches whose income cost centre is another one in finance's list.

    ``branches`` has branch_code and branch_name, ``listed`` line_no, branch_name and cost_centre.  Names match
    ignoring letter case and outer spaces, and the first record of a name counts.  Branches without a stored or listed
    cost centre have the default.
    """
    name = F.upper(F.trim("branch_name")).alias("_name")
    first = listed.groupBy(name).agg(F.min_by(F.coalesce("cost_centre", F.lit("")), "line_no").alias("_listed"))
    stored = stored_branch_attributes(values).select(F.col("branch").alias("branch_code"), F.col("cost_centre").alias("_stored"))
    default = F.lit(defaults.cost_centre).cast("string")
    both = branches.select("branch_code", name).join(stored, "branch_code", "left").join(first, "_name", "left")
    return both.select(
        "branch_code",
        F.coalesce("_stored", default).alias("old_cost_centre"),
        F.coalesce("_listed", default).alias("new_cost_centre"),
    ).where(~F.col("old_cost_centre").eqNullSafe(F.col("new_cost_centre")))
