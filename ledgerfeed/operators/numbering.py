"""Gap-free numbering without a single-partition window over the rows.

``row_number`` over an unpartitioned window sends every row to one task, and
``monotonically_increasing_id`` leaves gaps.  Instead rows are numbered within
buckets (a cashup, a day) whose order agrees with the row order, and each
bucket's offset is a running sum over a table with one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfeed.session import materialize


def sequence(
    df: DataFrame,
    name: str,
    by: list[str],
    buckets: list[str],
    bucket_order: list[Column],
    row_order: list[Column],
    coarse: list[Column] | None = None,
) -> DataFrame:
    """Add ``name`` = 1..N within each ``by`` group, in bucket then row order.

    ``bucket_order`` sorts the bucket columns and must agree with the leading
    part of the total order; ``row_order`` sorts rows within a bucket.
    ``coarse`` (expressions over the bucket columns, ascending in bucket
    order) groups the buckets once more, so that the running sum of bucket
    sizes is itself taken in two levels and never sees every bucket in one
    task.
    """
    keys = by + buckets
    within = Window.partitionBy(*keys).orderBy(*row_order)
    ranked = df.withColumn("_rn", F.row_number().over(within))
    counts = ranked.groupBy(*keys).agg(F.max("_rn").alias("_n"))
    if coarse:
        offsets = running_total_before(
            counts, "_bucket_start", "_n", by=by, buckets=coarse, row_order=bucket_order
        ).select(*keys, F.col("_bucket_start").alias("_offset"))
    else:
        running = (Window.partitionBy(*by) if by else Window).orderBy(*bucket_order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    return (
        ranked.join(offsets, keys)
        .withColumn(name, (F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_rn", "_offset")
    )


def running_total_before(
    df: DataFrame,
    name: str,
    size: str,
    by: list[str],
    buckets: list[Column],
    row_order: list[str],
) -> DataFrame:
    """Add ``name``: the sum of ``size`` over the rows before each row of its ``by`` group.

    Rows are ordered by ``row_order`` within a group.  ``buckets`` are columns
    derived from the leading sort keys such that bucket order agrees with row
    order (for example an id range).  Sizes are summed within each bucket by a
    window, and across buckets by a running sum over one row per bucket, so a
    group holding a large share of all rows is spread over many buckets and
    never sorted in one task.
    """
    bucket_names = [f"_bucket{i}" for i in range(len(buckets))]
    keyed = df.withColumns({n: b for n, b in zip(bucket_names, buckets)})
    keys = by + bucket_names
    within = Window.partitionBy(*keys).orderBy(*row_order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = keyed.withColumn("_before", F.coalesce(F.sum(size).over(within), F.lit(0)))
    # summed from the windowed rows, which are already partitioned by bucket,
    # so the totals need no shuffle of their own and share the rows' exchange
    totals = ranked.groupBy(*keys).agg(F.sum(size).alias("_n"))
    across = Window.partitionBy(*by).orderBy(*bucket_names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, F.coalesce(F.sum("_n").over(across), F.lit(0)).alias("_offset"))
    return (
        ranked.join(offsets, keys)
        .withColumn(name, (F.col("_offset") + F.col("_before")).cast("bigint"))
        .drop("_before", "_offset", *bucket_names)
    )


def ordered_index(df: DataFrame, name: str, order: list[Column | str], start: int = 1) -> DataFrame:
    """Add ``name`` = start, start + 1, ... over the whole DataFrame in ``order``, gap-free.

    The rows are range-partitioned and sorted by ``order`` and written once to
    the checkpoint folder, tagged with ``monotonically_increasing_id`` (the
    partition index in its upper bits, the position within the sorted
    partition in its lower bits).  Each partition's offset is a running sum
    over one row per partition, so no task holds more than its own partition.
    """
    tagged = materialize(df.orderBy(*order).withColumn("_tag", F.monotonically_increasing_id()), "ordered")
    located = tagged.withColumns(
        {
            "_part": F.shiftright(F.col("_tag"), 33),
            "_local": F.col("_tag").bitwiseAND(F.lit((1 << 33) - 1)),
        }
    )
    sizes = located.groupBy("_part").agg((F.max("_local") + 1).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    return (
        located.join(offsets, "_part")
        .withColumn(name, (F.lit(start) + F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_tag", "_part", "_local", "_offset")
    )
