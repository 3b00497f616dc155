"""Shared fixtures: one local Spark session and small ledgers built per test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerfeed.session import local_session
from ledgerfeed.sources import schemas


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session(cores=4, shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 extracts (no default on purpose)."""
    return os.environ["TEST_DATA_DIR"]


# Site settings as shipped: segment defaults, offsets, VAT letter, fund defaults,
# export weekdays, online marker, adjustment flag and file prefixes.
SHIPPED_SETTINGS = [
    ("cost_centre", "RN03"),
    ("objective", "CUL074"),
    ("subjective", "841800"),
    ("subanalysis", "8089"),
    ("cost_centre_offset", "RZ00"),
    ("subjective_offset", "810400"),
    ("subanalysis_offset", "8201"),
    ("default_vat_code", "O"),
    ("acq_cost_centre", "RN05"),
    ("acq_objective", "ZZZ999"),
    ("acq_subjective", "503000"),
    ("acq_subanalysis", "5460"),
    ("transport_days", "1,2,3,4,5"),
    ("income_online_marker", "Pay360"),
    ("adjustments_include_tax", "1"),
    ("file_prefix_income", "LIB_INC_"),
    ("file_prefix_invoices", "LIB_AP_"),
]


def feed_text(spark: SparkSession, path: str) -> str:
    """A small written feed's whole text, part files joined in name (feed) order."""
    files = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("f"), "value")
    return "".join(r["value"] for r in files.orderBy("f").collect())


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


class LedgerBuilder:
    """Writes small extract tables under a fresh folder, one Parquet table each."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.location = tempfile.mkdtemp(prefix="ledger-")
        self.tables: dict[str, list] = {name: [] for name in schemas.TABLES}
        self.tables["plugin_settings"] = list(SHIPPED_SETTINGS)

    def add(self, table: str, *rows) -> "LedgerBuilder":
        self.tables[table].extend(rows)
        return self

    def write(self) -> str:
        for name, rows in self.tables.items():
            df = self.spark.createDataFrame(rows, schemas.TABLES[name])
            df.coalesce(1).write.mode("overwrite").parquet(os.path.join(self.location, f"{name}.parquet"))
        return self.location


@pytest.fixture
def builder(spark) -> LedgerBuilder:
    return LedgerBuilder(spark)
