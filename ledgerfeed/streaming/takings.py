"""Live totals of the money in each till since its last cashup.

What has to be remembered is only the lines that no cashup has closed yet.  Each
micro-batch joins the lines it brings to those of the batch before, takes each line once,
drops the ones that a cashup has closed by now, and writes the rest as the state after
that batch.  A repeated batch starts from the same earlier state and writes the same
again, so totals do not depend on how lines were cut into batches, on restarts, or on
when a line arrives.  The state shrinks with every cashup, however long the stream runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfeed.sources import files
from ledgerfeed.sources.ledger import read_table, stream_table
from ledgerfeed.sources.schemas import ACCOUNT_LINES, MONEY

OPEN_LINES = "line_id bigint, register_id bigint, payment_type string, amount decimal(28,6), posted_at timestamp_ntz"


def uncashed_lines(lines: DataFrame, cashups: DataFrame) -> DataFrame:
    """Distinct till lines with a payment type that no cashup of their register has closed."""
    last = cashups.groupBy("register_id").agg(F.max("closed_at").alias("_last"))
    till = lines.where("register_id is not null and payment_type is not null").join(last, "register_id", "left")
    still = till.where("_last is null or posted_at > _last")
    return still.select("line_id", "register_id", "payment_type", "amount", "posted_at").dropDuplicates(["line_id"])


def till_totals(open_lines: DataFrame) -> DataFrame:
    """Per register and payment type: how many lines, the money taken, and when the last line was posted."""
    return open_lines.groupBy("register_id", "payment_type").agg(
        F.count("*").alias("lines"),
        (-F.sum("amount")).cast(MONEY).alias("takings"),
        F.max("posted_at").alias("last_at"),
    )


def _state(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """The open lines after the newest batch, or after the newest one below number ``before``."""
    done = [int(n) for n in files.names(spark, folder) if files.exists(spark, os.path.join(folder, n, "_SUCCESS"))]
    done = [n for n in done if before is None or n < before]
    if not done:
        return spark.createDataFrame([], OPEN_LINES)
    return spark.read.schema(OPEN_LINES).parquet(os.path.join(folder, f"{max(done):010d}"))


def uncashed_takings(
    spark: SparkSession, location: str, work_dir: str, source: str | None = None, max_files_per_trigger: int = 1
) -> DataFrame:
    """Read the account lines that have arrived since the last call, and return the tills' totals.

    ``work_dir`` keeps the stream's checkpoint and state between calls.  Lines come from
    folder ``source``, ``max_files_per_trigger`` files at a time (default: the extract's own table, in
    large batches); the cashups are read anew for each batch.
    """
    state = os.path.join(work_dir, "open_lines")
    if source is None:
        arriving = stream_table(spark, location, "account_lines", ACCOUNT_LINES)
    else:
        arriving = spark.readStream.schema(ACCOUNT_LINES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    columns = [part.split()[0] for part in OPEN_LINES.split(", ")]

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        lines = _state(spark, state, before=batch_id).unionByName(batch.select(*columns))
        left = uncashed_lines(lines, read_table(spark, location, "cashups"))
        left.write.mode("overwrite").parquet(os.path.join(state, f"{batch_id:010d}"))

    query = (
        arriving.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # cashups that closed since the last batch count too
    return till_totals(uncashed_lines(_state(spark, state), read_table(spark, location, "cashups")))
