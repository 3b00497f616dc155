"""Steps on whole files in whatever store Spark writes to: names, moves and markers."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def _store(spark: SparkSession, path: str):
    """The store that holds ``path``, and the path as that store takes it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    store, target = _store(spark, path)
    return store.exists(target)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, sorted; none if there is no such folder."""
    store, target = _store(spark, folder)
    return sorted(x.getPath().getName() for x in store.listStatus(target)) if store.exists(target) else []


def mark(spark: SparkSession, path: str) -> None:
    """Make an empty file; one that is there already stays."""
    store, target = _store(spark, path)
    store.createNewFile(target)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a file its final name in one step; the folder is made, an existing file is an error."""
    store, destination = _store(spark, target)
    if store.exists(destination):
        raise FileExistsError(target)
    store.mkdirs(destination.getParent())
    if not store.rename(_store(spark, source)[1], destination):
        raise OSError(f"could not move {source} to {target}")


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that this run made."""
    store, target = _store(spark, path)
    store.delete(target, True)


def _parts(spark: SparkSession, folder: str) -> list[str]:
    return [os.path.join(folder, name) for name in names(spark, folder) if name.startswith("part-")]


def write_text_file(lines: DataFrame, target: str, line_sep: str, least: int = 1) -> bool:
    """Write ``lines`` (column ``value``), partition after partition, as one file named ``target``.

    The file appears whole or not at all, and not with fewer than ``least`` lines.  Partitions
    are written side by side; then one task copies them line by line, holding none of them.
    """
    spark = lines.sparkSession
    folder, work = os.path.dirname(target), f"{target}.writing-{uuid.uuid4().hex}"
    made_folder = not exists(spark, folder)
    try:
        lines.write.option("lineSep", line_sep).text(work)
        reader = spark.read.option("lineSep", line_sep)
        enough = len(reader.text(work).take(least)) == least
        if enough:
            parts = _parts(spark, work)
            if len(parts) > 1:
                # a scan for each part keeps their order, which a scan of the folder does not
                whole = reduce(DataFrame.union, [reader.text(part) for part in parts]).coalesce(1)
                whole.write.option("lineSep", line_sep).text(os.path.join(work, "whole"))
                parts = _parts(spark, os.path.join(work, "whole"))
            move(spark, parts[0], target)
    finally:
        delete(spark, work)
        if made_folder and not names(spark, folder):
            delete(spark, folder)
    return enough
