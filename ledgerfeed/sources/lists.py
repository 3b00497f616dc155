"""Hand-kept lists, delivered line by line as the CSV text they were saved as."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def list_records(lines: DataFrame, name: str, columns: list[str], *keep: str) -> DataFrame:
    """The records of list ``name`` as text ``columns``, without its header; an empty field is NULL.

    ``lines`` holds line_no, list and line; ``keep`` names any of them to keep.
    """
    own = lines.where(F.col("list") == F.lit(name))
    header = own.agg(F.min("line_no").alias("_header"))
    schema = ", ".join(f"{c} string" for c in columns)
    record = F.from_csv("line", schema, {"quote": '"', "escape": '"'})
    return own.join(header, F.col("line_no") > F.col("_header")).select(*keep, record.alias("r")).select(*keep, "r.*")
