"""The incremental export driven by a stream of closed cashups or invoices.

Each micro-batch holds the records that arrived; the batch runs the ordinary
export restricted to them.  That export completes what an interrupted one left, skips
what the export ledger has, and adds only its own entries, so a batch that is repeated
after a stop, or met again by a stream with a new checkpoint, sends nothing twice.
There is no watermark, because late money must never be dropped; a line that arrives
after its cashup was sent waits until that cashup is cleared from the ledger.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfeed.plans import export
from ledgerfeed.sources import files, schemas
from ledgerfeed.sources.ledger import read_ledger, stream_table
from ledgerfeed.sources.settings import load_defaults

SOURCE = {export.INCOME: ("cashups", schemas.CASHUPS, "cashup_id"), export.INVOICES: ("invoices", schemas.INVOICES, "invoice_id")}


def _free_run_time(spark: SparkSession, out_dir: str, kind: str, prefix: str | None, run_at: dt.datetime) -> dt.datetime:
    """``run_at``, or the next second whose file name no earlier file has."""
    while files.exists(spark, os.path.join(out_dir, "files", export.feed_filename(kind, run_at, prefix))):
        run_at += dt.timedelta(seconds=1)
    return run_at


def export_stream(
    spark: SparkSession,
    location: str,
    kind: str,
    out_dir: str,
    checkpoint: str,
    source: str | None = None,
    first_run_at: dt.datetime | None = None,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Export the records arriving in folder ``source`` (default: the extract's own table).

    Each ``max_files_per_trigger`` files of ``source`` make a batch, and so a feed file.  The
    extract's own table comes in large batches, because each reads the ledger anew.
    Runs until the source is drained (``availableNow``), then returns the export
    ledger of ``out_dir``.  Batch ``n`` is stamped ``first_run_at + n`` minutes, by
    default with the time at which it runs; a stamp that an earlier file has moves on by seconds.
    """
    table, schema, id_col = SOURCE[kind]
    ledger = read_ledger(spark, location, out_dir)
    defaults = load_defaults(ledger.plugin_settings)
    prefix = defaults.file_prefix_income if kind == export.INCOME else defaults.file_prefix_invoices
    if source is None:
        arriving = stream_table(spark, location, table, schema)
    else:
        arriving = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    if kind == export.INVOICES:
        arriving = arriving.where(F.col("close_date").isNotNull())

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        due = dt.datetime.now().replace(microsecond=0) if first_run_at is None else first_run_at + dt.timedelta(minutes=batch_id)
        run_at = _free_run_time(spark, out_dir, kind, prefix, due)
        ids = {kind: batch.select(id_col).distinct()}
        export.export_incremental(ledger, out_dir, run_at, (kind,), defaults=defaults, only=ids)

    query = (
        arriving.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return ledger.export_ledger
