"""Near-duplicate documents by MinHash signatures, confirmed on their full shingle sets.

Documents with equal shingle sets are handled as one.  The others are grouped by
bands of their signatures.  Within a band's group each document is first compared
with the group's most connected document only, so a group of any size costs as
many comparisons as it has members.  What that leaves apart is compared once more:
where a group still holds several components, the members outside its largest
one are compared with all the group's members in other components, by signature
and then on full sets, and only links that join two components become rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfeed.llm.components import connected_components
from ledgerfeed.llm.shingles import mix, shingle_sets
from ledgerfeed.llm.texts import Block, read_documents, with_text_results
from ledgerfeed.session import discard, materialize

#: Two sets with a similarity of 0.85 share no band in one of four million cases.
BANDS, ROWS = 26, 5
#: A signature's estimate may fall this far below the threshold (six standard deviations).
SLACK = 0.19
_STEP = 4096
#: Shingles in a block when the members of a large group are compared.
BLOCK_SHINGLES = 1 << 17
#: Pairs of blocks handed to a Python worker at once: each may hold megabytes.
PAIRED_BLOCKS = 16
#: Values that stand for the wanted documents when texts are first sifted: the bound of what is broadcast.
SIEVE_PLACES = 1 << 20


@cache
def _universal() -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
    return seeds[::2] | np.uint64(1), seeds[1::2]


def minima(items: np.ndarray) -> np.ndarray:
    """The least value of a set under each universal hash function, its upper 32 bits."""
    a, b = _universal()
    least = np.full(len(a), ~np.uint64(0))
    for i in range(0, len(items), _STEP):
        least = np.minimum(least, (items[i : i + _STEP, None] * a + b).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


def _signatures(block: Block) -> dict:
    """Set size, a digest of the set, the signature, and a key for each of its bands."""
    sets = shingle_sets(block)
    signed = np.array([minima(s) for s in sets], np.uint64).reshape(len(sets), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS))
    for i in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signed[:, :, i])
    return {
        "n_shingles": [len(s) for s in sets],
        "set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
        "signature": [x.astype(np.uint32).tobytes() for x in signed],
        "bands": list(keys.view(np.int64)),
    }


def _alike(pairs: DataFrame, representatives: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose signatures agree in a share of at least ``least``."""
    side = representatives.select("rep", "signature")
    signed = pairs.join(side.toDF("a", "sa"), "a").join(side.toDF("b", "sb"), "b").select("a", "b", "sa", "sb")

    def estimate(batches):
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint32).reshape(-1, BANDS * ROWS) for i in (2, 3))
            close = pa.array((x == y).mean(axis=1) >= least)
            yield batch.select(["a", "b"]).filter(close)

    return signed.mapInArrow(estimate, pairs.select("a", "b").schema)


def _confirmed(pairs: DataFrame, sets: DataFrame, per_cent: int) -> DataFrame:
    """The pairs with 100 * shared shingles >= ``per_cent`` * all their shingles."""
    both = pairs.join(sets.toDF("a", "xa"), "a").join(sets.toDF("b", "xb"), "b").select("a", "b", "xa", "xb")

    def compare(batches):
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                shared = len(x) + len(y) - len(np.unique(np.concatenate((x, y))))
                linked.append(100 * shared >= per_cent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return both.mapInArrow(compare, pairs.select("a", "b").schema)


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id and packed shingles of the documents whose ids are in ``wanted`` (rep).

    A sieve of bounded size goes first: it lets all wanted documents through and,
    while they are few, hardly any others, so few texts are shuffled.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(SIEVE_PLACES))
    sieve = wanted.select(place("rep").alias("place")).distinct()
    texts = (
        docs.select("doc_id", "text", place("doc_id").alias("place"))
        .join(F.broadcast(sieve), "place", "left_semi")
        .join(wanted.withColumnRenamed("rep", "doc_id"), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
    )
    pack = lambda block: {"shingles": [s.tobytes() for s in shingle_sets(block)]}
    return materialize(with_text_results(texts, pack, "shingles binary", ["doc_id"]), "sets")


def _blocks_compared(groups: DataFrame, value: str, compare: Callable, schema: str, name: str) -> DataFrame:
    """What ``compare`` makes of each group's members outside its main component and of all its members.

    ``groups`` has ``band``, ``rep``, ``component``, ``main``, the group's number of
    ``parts`` and the binary column ``value``.  Each side is packed into as many
    blocks as the group has parts, and every two blocks meet in a row of their own,
    so a group of any size is spread over many tasks.  The distinct rows are
    written as a table.
    """
    part = F.pmod(F.xxhash64("rep"), F.col("parts"))

    def packed(side: DataFrame, name: str) -> DataFrame:
        rows = F.collect_list(F.struct("rep", "component", F.col(value).alias("value")))
        return side.groupBy("band", "parts", part.alias("part")).agg(rows.alias(name))

    outside = packed(groups.where("component != main"), "outside").select(
        "band", "outside", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part")
    )
    together = outside.join(packed(groups, "others"), ["band", "part"]).select("band", "outside", "others")

    def members(column: pa.Array, i: int):
        rows = column.slice(i, 1).flatten()
        return rows.field("rep").to_numpy(), rows.field("component").to_numpy().copy(), rows.field("value").to_pylist()

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                band = batch.column("band")[i].as_py()
                yield compare(band, members(batch.column("outside"), i), members(batch.column("others"), i))

    conf, key = groups.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(key)
    conf.set(key, str(PAIRED_BLOCKS))
    try:
        return materialize(together.mapInArrow(run, schema).distinct(), name)
    finally:
        conf.set(key, before)


def _promising(least: float) -> Callable:
    """Finds the members whose signature agrees in ``least`` at least with one of another component."""

    def compare(band, outside, others):
        signed = [np.frombuffer(b"".join(side[2]), np.uint32).reshape(-1, BANDS * ROWS) for side in (outside, others)]
        found, partners = np.zeros(len(outside[0]), bool), np.zeros(len(others[0]), bool)
        for i, own in enumerate(signed[0]):
            agree = ((signed[1] == own).mean(axis=1) >= least) & (others[1] != outside[1][i])
            found[i] = agree.any()
            partners |= agree
        reps = np.union1d(outside[0][found], others[0][partners])
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(reps), band, np.int64)), pa.array(reps)], ["band", "rep"])

    return compare


def _joining(per_cent: int) -> Callable:
    """Finds links between components on full sets, one for each two components that they join."""

    def compare(band, outside, others):
        sets = [np.frombuffer(x, np.uint64) for x in others[2]]
        sizes = np.array([len(x) for x in sets])
        known, places = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        links = []
        for i, value in enumerate(outside[2]):
            own = np.frombuffer(value, np.uint64)
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            held = np.zeros(len(known), np.int64)
            held[at[known[at] == own]] = 1
            shared = np.add.reduceat(held[places], starts)
            linked = 100 * shared >= per_cent * (len(own) + sizes - shared)
            component = outside[1][i]
            for other in np.unique(others[1][linked & (others[1] != component)]):
                partner = others[0][linked & (others[1] == other)][0]
                links.append((min(outside[0][i], partner), max(outside[0][i], partner)))
            # what a link joins is one component from here on
            joined = np.append(others[1][linked], component)
            for side in (outside[1], others[1]):
                side[np.isin(side, joined)] = component
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return compare


def _mixed_groups(members: DataFrame, found: DataFrame, unit: int) -> DataFrame:
    """The members of the bands' groups that still hold several components, with ``parts`` of about ``unit`` shingles.

    Groups of two are left out, as their members have been compared, and of
    groups with the same members all but one.
    """
    labelled = members.join(found.withColumnRenamed("node", "rep"), "rep", "left").withColumn(
        "component", F.coalesce("component", "rep")
    )
    sizes = labelled.groupBy("band", "component").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), F.bit_xor(F.xxhash64("rep")).alias("key")
    )
    split = (
        sizes.groupBy("band")
        .agg(
            F.max_by("component", F.struct("n", "component")).alias("main"),
            F.count("*").alias("components"),
            F.sum("n").alias("n"),
            F.ceil(F.sum("shingles") / unit).alias("parts"),
            F.bit_xor("key").alias("key"),
        )
        .where("components > 1 and n > 2")
        .groupBy("key", "n")
        .agg(F.min(F.struct("band", "main", "parts")).alias("group"))
        .select("group.*")
    )
    return labelled.select("band", "rep", "component").join(split, "band")


def near_duplicate_groups(docs: DataFrame, per_cent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Two documents are linked if their sets of five-word shingles have a Jaccard
    similarity of at least ``per_cent`` / 100; ``component_id`` is the smallest
    doc_id that links lead to, and that document is ``kept``.  Missing and empty
    texts, and rows without a doc_id, are linked with nothing and kept.  Rows that
    repeat a doc_id and text get the same answer each.
    """
    signed = materialize(
        with_text_results(
            docs, _signatures, "n_shingles bigint, set_key binary, signature binary, bands array<bigint>", ["doc_id"]
        ),
        "signatures",
    )
    # equal sets have equal signatures and bands, so any copy's will do
    representatives = materialize(
        signed.where("set_key is not null and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "n_shingles", "signature", "bands")).alias("first"))
        .select("set_key", F.col("first.doc_id").alias("rep"), "first.n_shingles", "first.signature", "first.bands"),
        "representatives",
    )
    banded = representatives.select("rep", "n_shingles", F.explode("bands").alias("band"))
    groups = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = materialize(banded.join(groups, "band").select("band", "rep", "n_shingles", "members"), "members")

    # the document that most copies derive from shares the most groups with others
    ranks = members.groupBy("rep").agg(F.sum("members").alias("rank"))
    pivots = members.join(ranks, "rep").groupBy("band").agg(F.max_by("rep", F.struct("rank", "rep")).alias("pivot"))
    least = per_cent / 100 - SLACK
    starred = (
        members.join(pivots, "band")
        .where("rep != pivot")
        .select(F.least("pivot", "rep").alias("a"), F.greatest("pivot", "rep").alias("b"))
        .distinct()
    )
    starred = materialize(_alike(starred, representatives, least), "pairs")

    wanted = starred.select(F.explode(F.array("a", "b")).alias("rep")).distinct()
    sets = _full_sets(docs, wanted)
    links = materialize(_confirmed(starred, sets, per_cent), "links")
    discard(starred, sets)
    found = connected_components(links)

    mixed = materialize(_mixed_groups(members, found, BLOCK_SHINGLES), "mixed")
    signatures = representatives.select("rep", "signature")
    promising = _blocks_compared(
        mixed.join(signatures, "rep"), "signature", _promising(least), "band bigint, rep bigint", "promising"
    )
    if not promising.isEmpty():
        sets = _full_sets(docs, promising.select("rep").distinct())
        close = mixed.join(promising, ["band", "rep"]).join(sets.withColumnRenamed("doc_id", "rep"), "rep")
        joining = _blocks_compared(close, "shingles", _joining(per_cent), "a bigint, b bigint", "joining")
        discard(sets)
        found = connected_components(links.unionByName(joining))

    classes = representatives.join(found.withColumnRenamed("node", "rep"), "rep", "left").select(
        "set_key", F.coalesce("component", "rep").alias("component")
    )
    answers = signed.join(classes, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
    answers = materialize(answers, "near_duplicates")
    discard(signed, representatives, members, mixed, promising)
    return answers


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents that share 85 % of their shingles."""
    return near_duplicate_groups(read_documents(spark, location), 85)


def drop_near_duplicates(docs: DataFrame, per_cent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id.

    Rows that repeat a doc_id are copies of one document, of which one stays.
    """
    dropped = near_duplicate_groups(docs, per_cent).where("not kept").select("doc_id").distinct()
    named = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    return named.join(dropped, "doc_id", "left_anti").select(*docs.columns).unionByName(docs.where("doc_id is null"))
