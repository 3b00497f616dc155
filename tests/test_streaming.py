"""Streaming ingest and export: restarts add nothing, and the result equals the batch run."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerfeed.plans import export
from ledgerfeed.session import settings
from ledgerfeed.sources.ledger import read_ledger
from ledgerfeed.sources.schemas import ACCOUNT_LINES, CASHUPS
from ledgerfeed.streaming.export_stream import export_stream
from ledgerfeed.streaming.ingest import ingest_extract, ledger_stream_ingest


def _split_by_month(spark, df, ts_col, folder, months):
    """Write ``df`` as one Parquet file per month of ``ts_col`` (oldest first)."""
    for i, month in enumerate(months):
        part = df.where(F.date_format(ts_col, "yyyy-MM") == month)
        part.coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))
        # move the single data file up so the stream sees plain files in the folder
        inner = os.path.join(folder, f"part-{i:03d}")
        for name in os.listdir(inner):
            if name.endswith(".parquet"):
                os.replace(os.path.join(inner, name), os.path.join(folder, f"{i:03d}.parquet"))


def test_ingest_restart_keeps_one_row_per_line(spark, data_dir):
    lines = spark.read.schema(ACCOUNT_LINES).parquet(f"{data_dir}/sf0.001/account_lines.parquet")
    months = sorted(r[0] for r in lines.select(F.date_format("recorded_at", "yyyy-MM")).distinct().collect())
    work = tempfile.mkdtemp(prefix="ingest-")
    source, target, ckpt = (os.path.join(work, n) for n in ("source", "target", "ckpt"))
    os.makedirs(source)
    half = len(months) // 2
    _split_by_month(spark, lines, "recorded_at", source, months[:half])
    ledger_stream_ingest(spark, source, target, ckpt, file_glob="*.parquet")
    # the extract delivers the rest later; the stream restarts from its checkpoint
    staging = os.path.join(work, "later")
    os.makedirs(staging)
    _split_by_month(spark, lines, "recorded_at", staging, months[half:])
    for name in sorted(os.listdir(staging)):
        if name.endswith(".parquet"):
            os.replace(os.path.join(staging, name), os.path.join(source, f"late-{name}"))
    ledger_stream_ingest(spark, source, target, ckpt, file_glob="*.parquet")
    # the extract re-delivers its first month under a new name: every line is a copy
    again = os.path.join(work, "again")
    os.makedirs(again)
    _split_by_month(spark, lines, "recorded_at", again, months[:1])
    for name in sorted(os.listdir(again)):
        if name.endswith(".parquet"):
            os.replace(os.path.join(again, name), os.path.join(source, f"again-{name}"))
    ledger_stream_ingest(spark, source, target, ckpt, file_glob="*.parquet")
    # a restart with nothing new adds nothing
    ledger_stream_ingest(spark, source, target, ckpt, file_glob="*.parquet")
    clean = spark.read.parquet(target)
    assert clean.count() == clean.select("line_id").distinct().count() == lines.select("line_id").distinct().count()
    assert sorted(map(tuple, clean.collect())) == sorted(map(tuple, lines.distinct().collect()))


def test_export_stream_equals_batch_export(spark, data_dir):
    location = f"{data_dir}/sf0.001"
    cashups = spark.read.schema(CASHUPS).parquet(f"{location}/cashups.parquet")
    months = sorted(r[0] for r in cashups.select(F.date_format("closed_at", "yyyy-MM")).distinct().collect())
    work = tempfile.mkdtemp(prefix="export-stream-")
    source = os.path.join(work, "arrivals")
    os.makedirs(source)
    # the last three months arrive as three files
    _split_by_month(spark, cashups, "closed_at", source, months[-3:])
    arrived = spark.read.schema(CASHUPS).parquet(source)
    streamed = export_stream(spark, location, export.INCOME, os.path.join(work, "out"), os.path.join(work, "ckpt"),
                             source=source)
    export.export_incremental(read_ledger(spark, location), os.path.join(work, "batch"),
                              dt.datetime(2026, 7, 1, 2, 0), kinds=("income",),
                              only={"income": arrived.select("cashup_id")})
    batch_keys = {r[0] for r in read_ledger(spark, location, os.path.join(work, "batch")).export_ledger.where("kind = 'cashup'").select("record_key").collect()}
    stream_keys = {r[0] for r in streamed.where("kind = 'cashup'").select("record_key").collect()}
    assert stream_keys == batch_keys
    assert streamed.count() == streamed.select("kind", "record_key").distinct().count()
    before = sorted(map(tuple, streamed.collect()))
    # a new checkpoint brings every batch again: the ledger is unchanged
    replayed = export_stream(spark, location, export.INCOME, os.path.join(work, "out"), os.path.join(work, "ckpt2"),
                             source=source)
    assert sorted(map(tuple, replayed.collect())) == before
    # one file for each batch that sent something
    assert len([n for n in os.listdir(os.path.join(work, "out", "files")) if n.endswith(".csv")]) == 3
    assert spark.read.parquet(os.path.join(work, "out", "runs")).where("income_found").count() == 3


def test_folder_tables_stream_like_single_files(spark, data_dir):
    whole = spark.read.schema(ACCOUNT_LINES).parquet(f"{data_dir}/sf0.001/account_lines.parquet")
    counts = []
    for parts in (None, 3):
        work = tempfile.mkdtemp(prefix="table-kind-")
        location = f"{data_dir}/sf0.001"
        if parts:
            location = os.path.join(work, "extract")
            whole.repartition(parts).write.parquet(os.path.join(location, "account_lines.parquet"))
        clean = ingest_extract(spark, location, os.path.join(work, "clean"), os.path.join(work, "ckpt"))
        counts.append(clean.count())
    assert counts == [whole.distinct().count()] * 2


def test_small_files_of_a_table_share_a_batch(spark, data_dir):
    work = tempfile.mkdtemp(prefix="small-files-")
    location = os.path.join(work, "extract")
    lines = spark.read.schema(ACCOUNT_LINES).parquet(f"{data_dir}/sf0.001/account_lines.parquet")
    lines.repartition(6).write.parquet(os.path.join(location, "account_lines.parquet"))
    store = "spark.sql.streaming.stateStore.providerClass"
    with settings(spark, {store: "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"}):
        clean = ingest_extract(spark, location, os.path.join(work, "clean"), os.path.join(work, "ckpt"))
    assert clean.count() == lines.distinct().count()
    assert [n for n in os.listdir(os.path.join(work, "ckpt", "commits")) if n.isdigit()] == ["0"]
    # the id set is kept off the heap, whatever the session is set to
    with open(os.path.join(work, "ckpt", "offsets", "0")) as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()


def test_a_backlog_in_many_files_goes_into_one_feed(spark, data_dir):
    work = tempfile.mkdtemp(prefix="backlog-")
    location = os.path.join(work, "extract")
    os.makedirs(location)
    for name in os.listdir(f"{data_dir}/sf0.001"):
        if name != "invoices.parquet":
            os.symlink(f"{data_dir}/sf0.001/{name}", os.path.join(location, name))
    spark.read.parquet(f"{data_dir}/sf0.001/invoices.parquet").repartition(4).write.parquet(os.path.join(location, "invoices.parquet"))
    out = os.path.join(work, "out")
    sent = export_stream(spark, location, export.INVOICES, out, os.path.join(work, "ckpt"))
    assert len([n for n in os.listdir(os.path.join(out, "files")) if n.endswith(".csv")]) == 1
    export.export_incremental(read_ledger(spark, location), os.path.join(work, "batch"), dt.datetime(2026, 7, 1, 2, 0), kinds=("invoices",))
    key = ["kind", "record_key"]
    whole = read_ledger(spark, location, os.path.join(work, "batch")).export_ledger
    assert sorted(map(tuple, sent.select(key).collect())) == sorted(map(tuple, whole.select(key).collect()))
