"""Streaming ingest of the ledger extract into a clean table with one row per line.

Files arrive in the order the extract records them.  The stream drops repeated
``line_id`` values with Structured Streaming's stateful de-duplication: the
state is the set of ids seen so far, kept per shuffle partition in RocksDB,
whatever store the session is set to, and saved with every checkpoint.  Each micro-batch therefore looks up only its own ids instead of
re-reading the clean table, so a batch costs what its own rows cost however
long the ledger history grows.

The clean table is the stream's file sink, which commits each batch's files in
its metadata log together with the checkpoint: a batch replayed after a stop
rewrites nothing twice, and readers of the table see committed files only.
Copies re-delivered later (even under another file name) meet their id in the
state and are dropped.  No watermark is used, so a line recorded days late is
still kept; the price is that the id set is never pruned.

The number of state partitions is fixed by ``spark.sql.shuffle.partitions``
when the checkpoint is first created, so size it for the expected ledger
before the first start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerfeed.session import STATE_STORE_CONF, settings
from ledgerfeed.sources import schemas
from ledgerfeed.sources.ledger import stream_table

COLUMNS = [f.name for f in schemas.ACCOUNT_LINES.fields]


def clean_lines_stream(stream: DataFrame) -> DataFrame:
    """One row per ``line_id`` of a stream of account lines (copies are identical)."""
    return stream.dropDuplicates(["line_id"]).select(*COLUMNS)


def ledger_stream_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    file_glob: str | None = None,
    arriving: DataFrame | None = None,
):
    """Start (and, with ``available_now``, drain) the ingest stream over folder ``source``.

    ``target`` is the clean Parquet table, ``checkpoint`` the stream's
    checkpoint folder (both on shared storage).  ``file_glob`` limits the
    stream to matching file names; ``arriving`` replaces it by another stream of
    account lines.  Returns the query.
    """
    reader = spark.readStream.schema(schemas.ACCOUNT_LINES).option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    clean = clean_lines_stream(reader.parquet(source) if arriving is None else arriving)
    writer = (
        clean.writeStream.format("parquet")
        .outputMode("append")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # a query keeps the settings that it started with; by default the id set would have to fit the heap
    with settings(spark, STATE_STORE_CONF):
        query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_clean_lines(spark: SparkSession, target: str) -> DataFrame:
    """The clean table as committed by the stream."""
    return spark.read.schema(schemas.ACCOUNT_LINES).parquet(target)


def ingest_extract(spark: SparkSession, location: str, target: str, checkpoint: str) -> DataFrame:
    """Stream the extract's account lines into ``target`` and return the clean table."""
    arriving = stream_table(spark, location, "account_lines", schemas.ACCOUNT_LINES)
    ledger_stream_ingest(spark, location, target, checkpoint, arriving=arriving)
    return read_clean_lines(spark, target)
