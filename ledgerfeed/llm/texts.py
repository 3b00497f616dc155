"""Running vectorised functions over document texts in blocks of bounded size."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 512 << 10


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/documents.parquet")


class Block:
    """Consecutive documents: their UTF-8 bytes end to end, and where each begins and ends."""

    def __init__(self, values: pa.Array, data: np.ndarray, offsets: np.ndarray):
        self.values, self.data, self.offsets = values, data, offsets

    def __len__(self) -> int:
        return len(self.values)

    def texts(self) -> list[str]:
        return [v.decode("utf-8", "replace") for v in self.values.to_pylist()]


#: The large table that this worker keeps between tasks, by its name.
_kept_table: dict[str, object] = {}


def worker_table(name: str, make: Callable[[], object]):
    """A large table that takes long to make, kept in this worker while tasks that name it follow each other."""
    if name not in _kept_table:
        _kept_table[name] = make()
    return _kept_table[name]


def _drop_other_tables(name: str | None) -> None:
    """Give back the memory of tables that the task at hand does not need: workers serve many operators in turn."""
    if others := [n for n in _kept_table if n != name]:
        for other in others:
            del _kept_table[other]
        gc.collect()
        # freed memory would stay with the process otherwise
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim is not None:
            trim(0)
    if name in _kept_table:
        # each task has its own copy of the name: a long one would be compared letter by letter at every look-up
        _kept_table[name] = _kept_table.pop(name)


def text_blocks(
    column: pa.Array, block_bytes: int = BLOCK_BYTES, table: str | None = None
) -> Iterator[tuple[int, Block]]:
    """Cut a column of texts into blocks of about ``block_bytes``; a longer text is a block of its own.

    Missing texts count as empty.  ``table`` names the ``worker_table`` that the caller uses; others are dropped.
    """
    _drop_other_tables(table)
    values = column.cast(pa.large_binary()).fill_null(b"")
    n = len(values)
    if not n:
        return
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + n + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, Block(
            values.slice(first, last - first),
            data[offsets[first] : offsets[last]],
            offsets[first : last + 1] - offsets[first],
        )
        first = last


def with_text_results(
    docs: DataFrame, function: Callable[[Block], dict], schema: str, keep: list[str], table: str | None = None
) -> DataFrame:
    """The ``keep`` columns of ``docs`` and, for each text, what ``function`` makes of it.

    ``function`` gets a block of texts and returns one value per text for each
    column of ``schema``.  A kept column whose name is in ``schema`` is replaced,
    unless it is the text itself, which ``schema`` may name to change it.  ``table`` names
    the ``worker_table`` that the function uses, if any.
    """
    added = StructType.fromDDL(schema)
    kept = [c for c in keep if c not in added.fieldNames()]
    chosen = docs.select(*kept, F.col("text").cast("string").alias("__text"))
    result = StructType([*chosen.schema.fields[:-1], *added.fields])
    kinds = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch.column(len(kept)), table=table):
                made = function(block)
                columns = [batch.column(i).slice(first, len(block)) for i in range(len(kept))]
                columns += [pa.array(made[f.name], f.type) for f in kinds]
                yield pa.RecordBatch.from_arrays(columns, result.fieldNames())

    return chosen.mapInArrow(run, result)


def beside_own_columns(docs: DataFrame, added: set[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``step`` makes of ``docs``, with the columns that they had.

    ``added`` names the columns that the step adds: own columns of these names are kept out of its way.
    """
    own = {c: f"__own_{c}" for c in docs.columns if c in added}
    made = step(docs.withColumnsRenamed(own)).select(*[own.get(c, c) for c in docs.columns])
    return made.withColumnsRenamed({new: old for old, new in own.items()})
