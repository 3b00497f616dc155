"""Typed scans of the ledger extract.

``read_table`` reads one table with its declared schema; ``Ledger`` bundles the
tables of one extract location and reads each lazily, so that a job scans only
the tables and columns its plan touches (Catalyst prunes the rest).
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerfeed.sources import schemas, versions


def table_path(location: str, name: str) -> str:
    return os.path.join(location, f"{name}.parquet")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one extract table with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(location, name))


def read_jdbc_table(spark: SparkSession, url: str, name: str, id_column: str,
                    lower: int, upper: int, partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a host database table in parallel, partitioned on its id column.

    Columns are cast to the declared schema so that jobs see the same types as
    from a Parquet extract.
    """
    raw = spark.read.jdbc(url, name, column=id_column, lowerBound=lower, upperBound=upper,
                          numPartitions=partitions, properties=properties or {})
    schema = schemas.TABLES[name]
    return raw.select([raw[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def ledger_versions(export_dir: str) -> str:
    """Where exports to ``export_dir`` keep the versions of the export ledger."""
    return os.path.join(export_dir, "ledger")


@dataclass
class Ledger:
    """The tables of one extract, read on first use.

    With ``export_dir``, the export ledger is the extract's own with what exports
    to that folder have added or changed since.
    """

    spark: SparkSession
    location: str
    export_dir: str | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    def with_table(self, name: str, df: DataFrame) -> "Ledger":
        """A copy of this ledger that reads ``name`` from ``df`` instead."""
        copy = Ledger(self.spark, self.location, self.export_dir, dict(self._cache))
        copy._cache[name] = df
        return copy

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.location, name)
        return self._cache[name]

    @property
    def account_lines(self) -> DataFrame:
        return self.table("account_lines")

    @property
    def account_offsets(self) -> DataFrame:
        return self.table("account_offsets")

    @property
    def cashups(self) -> DataFrame:
        return self.table("cashups")

    @property
    def staff_members(self) -> DataFrame:
        return self.table("staff_members")

    @property
    def charge_types(self) -> DataFrame:
        return self.table("charge_types")

    @property
    def attribute_values(self) -> DataFrame:
        return self.table("attribute_values")

    @property
    def invoices(self) -> DataFrame:
        return self.table("invoices")

    @property
    def invoice_orders(self) -> DataFrame:
        return self.table("invoice_orders")

    @property
    def invoice_adjustments(self) -> DataFrame:
        return self.table("invoice_adjustments")

    @property
    def booksellers(self) -> DataFrame:
        return self.table("booksellers")

    @property
    def plugin_settings(self) -> DataFrame:
        return self.table("plugin_settings")

    @property
    def export_ledger(self) -> DataFrame:
        first = self.table("export_ledger")
        if self.export_dir is None:
            return first
        # looked up at every use, as each export adds to it
        return versions.current_table(self.spark, ledger_versions(self.export_dir), schemas.EXPORT_LEDGER, first)

    def in_export_dir(self, export_dir: str) -> "Ledger":
        """A copy of this ledger that knows what exports to ``export_dir`` have sent."""
        return replace(self, export_dir=export_dir, _cache=dict(self._cache))


#: How much of a table ``stream_table`` puts into a micro-batch, as bytes of its files.
BATCH_BYTES = 2**30


def stream_table(spark: SparkSession, location: str, table: str, schema: StructType) -> DataFrame:
    """A stream of the files of one extract table, whether the table is one file or a folder of them.

    A batch takes files by their size, not their number: it has a fixed cost, which many
    small files would otherwise each pay.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    name = f"{table}.parquet"
    single = spark.read.format("binaryFile").option("pathGlobFilter", name).load(location).select("path")
    if single.isEmpty():
        return reader.parquet(f"{location}/{name}")
    return reader.option("pathGlobFilter", name).parquet(location)


def read_ledger(spark: SparkSession, location: str, export_dir: str | None = None) -> Ledger:
    """All extract tables at ``location``; each is scanned only when used.

    Name the ``export_dir`` of your exports to read what they have sent so far.
    """
    return Ledger(spark, location, export_dir)
