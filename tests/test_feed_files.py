"""Feed files: names by kind and no file at all for an empty feed."""

from __future__ import annotations

import datetime as dt

from ledgerfeed.operators.income import JOURNAL_COLUMNS
from ledgerfeed.plans import export
from ledgerfeed.sources import files


def test_file_names_stamp_income_year_first_and_invoices_day_first():
    at = dt.datetime(2026, 2, 12, 2, 3, 4)
    assert export.feed_filename(export.INCOME, at, "INC_") == "INC_20260212020304.csv"
    assert export.feed_filename(export.INVOICES, at, "INV_") == "INV_12022026020304.csv"


def test_empty_feed_writes_no_file(spark, tmp_path):
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in [*JOURNAL_COLUMNS, "seq"]))
    folder = tmp_path / "files"
    assert export.write_feed(empty, export.INCOME, str(folder), dt.datetime(2026, 2, 12, 2, 0)) is None
    assert not folder.exists()


def test_many_partitions_become_one_file_in_order(spark, tmp_path):
    lines = spark.range(0, 1000, numPartitions=7).selectExpr("cast(id as string) as value")
    target = tmp_path / "files" / "feed.csv"
    assert files.write_text_file(lines, str(target), "\r\n")
    assert target.read_bytes() == b"".join(b"%d\r\n" % i for i in range(1000))
