"""A table kept as whole versions and additions to them, each in a folder of its own.

Folders are numbered in the order they were published: ``v`` for a whole version, ``a``
for rows added to what was there.  The table is the newest version with the
additions after it, so adding rows costs what those rows cost.  A folder counts once
Spark has put its ``_SUCCESS`` file in place, which is the last step of a write: a write
that stopped half-way is never read.  One writer at a time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerfeed.sources import files

#: After this many additions the next one makes a whole version, so that readers open few folders.
COMPACT_AFTER = 100


def _parts(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders that make up the table: at most one version, first, and its additions."""
    parts: list[str] = []
    for name in sorted(files.names(spark, folder), key=lambda n: n[1:]):
        if files.exists(spark, os.path.join(folder, name, "_SUCCESS")):
            parts = [name] if name.startswith("v") else [*parts, name]
    return parts


def current_table(spark: SparkSession, folder: str, schema: StructType, first: DataFrame) -> DataFrame:
    """The table as last published; ``first`` is what it was before any whole version."""
    parts = _parts(spark, folder)
    if not parts:
        return first
    kept = spark.read.schema(schema).parquet(*[os.path.join(folder, name) for name in parts])
    return kept if parts[0].startswith("v") else first.unionByName(kept)


def _publish(df: DataFrame, folder: str, letter: str) -> str:
    taken = [int(name[1:]) for name in files.names(df.sparkSession, folder)]
    path = os.path.join(folder, f"{letter}{max(taken, default=0) + 1:010d}")
    df.write.mode("errorifexists").parquet(path)
    return path


def publish_version(df: DataFrame, folder: str) -> str:
    """Write ``df`` as the whole table and return its path; earlier versions stay as they are."""
    return _publish(df, folder, "v")


def publish_addition(df: DataFrame, folder: str, schema: StructType, first: DataFrame) -> str:
    """Add the rows of ``df`` to the table and return the path of what was written."""
    if len(_parts(df.sparkSession, folder)) > COMPACT_AFTER:
        return publish_version(current_table(df.sparkSession, folder, schema, first).unionByName(df), folder)
    return _publish(df, folder, "a")
