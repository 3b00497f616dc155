"""The nearest of many names by edit distance, without comparing every two.

Names within ``k`` edits of each other have a part in common: of ``k + 1`` equal parts
of one, at least one is untouched and stands in the other, moved by ``k`` places at most.
So a name only meets those that share a part with it.  The few names that have none near
are compared with all others, block by block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfeed.session import materialize

#: Edits up to which names are found by their parts.
NEAR = 3
#: Names that one block holds, about.
BLOCK_NAMES = 5_000


def _part(size: Column, i: Column) -> tuple[Column, Column]:
    """Start (from 1) and length of part ``i`` of ``NEAR + 1`` equal parts of a name of ``size`` characters."""
    start = F.floor(size * i / (NEAR + 1)).cast("int")
    return start + 1, F.floor(size * (i + 1) / (NEAR + 1)).cast("int") - start


def _parts(names: DataFrame) -> DataFrame:
    """Each name with its parts: (size, part, text)."""
    part = F.explode(F.sequence(F.lit(0), F.lit(NEAR)))
    cut = names.withColumn("size", F.length("name")).withColumn("part", part)
    start, length = _part(F.col("size"), F.col("part"))
    return cut.select("name", "order", "size", "part", F.substring("name", start, length).alias("text"))


def _places(wanted: DataFrame) -> DataFrame:
    """What parts a name within NEAR edits of each wanted name may have."""
    near = lambda: F.explode(F.sequence(F.lit(-NEAR), F.lit(NEAR)))
    sized = wanted.select("wanted", near().alias("_d")).withColumn("size", F.length("wanted") + F.col("_d")).where("size >= 0")
    placed = sized.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(NEAR)))).withColumn("_moved", near())
    start, length = _part(F.col("size"), F.col("part"))
    at = start + F.col("_moved")
    fits = placed.where((at >= 1) & (at + length - 1 <= F.length("wanted")))
    return fits.select("wanted", "size", "part", F.substring("wanted", at, length).alias("text")).distinct()


def _nearest(pairs: DataFrame) -> DataFrame:
    best = F.min(F.struct(F.levenshtein("wanted", "name").alias("distance"), "order", "name"))
    return pairs.groupBy("wanted").agg(best.alias("best")).select("wanted", "best.*")


def nearest_names(wanted: DataFrame, names: DataFrame) -> DataFrame:
    """For each distinct ``wanted`` name the nearest of ``names`` (name, order), ties going to the lowest order.

    Returns wanted, distance (Levenshtein), order and name.  However far the nearest
    one is, it is found; without names there are no rows.
    """
    wanted = materialize(wanted.select("wanted").distinct(), "wanted-names")
    names = materialize(names.groupBy("name").agg(F.min("order").alias("order")), "names")
    shared = _places(wanted).join(_parts(names), ["size", "part", "text"]).select("wanted", "name", "order").distinct()
    near = materialize(_nearest(shared).where(F.col("distance") <= NEAR), "near-names")
    blocks = names.count() // BLOCK_NAMES + 1
    far = wanted.join(near, "wanted", "left_anti").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = names.withColumn("block", F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int"))
    return near.unionByName(_nearest(far.join(dealt, "block").select("wanted", "name", "order")))
