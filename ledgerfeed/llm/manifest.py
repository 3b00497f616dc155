"""A Merkle manifest of a document table: one root digest, and a proof for each document that it is part of it.

Within a source, documents are leaves in the order of their ids.  Each 16 consecutive
nodes make one node of the next level, up to the source's subroot; subroots, in the order
of the sources, make the root in the same way.

Documents are never sorted.  Their ids are merged into bitmaps, one word for each 64 ids
that a source has any of, so thinly spread ids take little room.  A directory tells how
many ids come before each word, and a leaf's place is that number plus the bits before its
own.  From there on, each node finds its parent and its slot there by arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfeed.llm.texts import read_documents
from ledgerfeed.operators.numbering import ordered_index, running_total_before
from ledgerfeed.session import discard, materialize

#: Nodes that one parent has, and its binary logarithm.
FAN, FAN_BITS = 16, 4
#: Words of 64 ids that are counted together, as a binary logarithm.
CONTAINER_BITS = 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(**changed: Column) -> Column:
    """The digest of a document's FIELDS, each with its length in front; ``changed`` replaces fields."""
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        known = F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        parts.append(F.when(value.isNull(), F.lit("-")).otherwise(known))
    return digest(*parts)


def _source_key(source: Column) -> Column:
    """A source's name as a key that is never missing, and orders a missing name first."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _word(doc_id: Column) -> Column:
    return F.shiftright(doc_id.cast("bigint"), 6)


def _bit(doc_id: Column) -> Column:
    return doc_id.cast("bigint").bitwiseAND(F.lit(63)).cast("int")


def id_bitmaps(leaves: DataFrame) -> DataFrame:
    """The ids of each source as words of 64 bits, and how many ids of the source come ``before`` each word."""
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), _bit(F.col("doc_id")))
    words = leaves.groupBy("key", _word(F.col("doc_id")).alias("word")).agg(F.bit_or(one).alias("bits"))
    counted = words.withColumn("n", F.bit_count("bits").cast("bigint"))
    container = F.shiftright(F.col("word"), CONTAINER_BITS)
    return running_total_before(counted, "before", "n", by=["key"], buckets=[container], row_order=["word"])


def with_places(leaves: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add ``pos``, each leaf's place among its source's ids."""
    up_to_own = F.bit_count(F.call_function("shiftleft", F.col("bits"), F.lit(63) - _bit(F.col("doc_id"))))
    placed = leaves.withColumn("word", _word(F.col("doc_id"))).join(bitmaps.select("key", "word", "bits", "before"), ["key", "word"])
    return placed.withColumn("pos", F.col("before") + up_to_own - 1).drop("word", "bits", "before")


def _levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The parents of each level, lowest first, and the last node of each key.

    ``nodes`` has key, pos, n (the key's number of nodes) and hash.  Each parent keeps the
    digests of its nodes in an array by slot.
    """
    levels, last = [], []
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        last.append(nodes.where("n = 1"))
        slots = F.array_sort(F.collect_list(F.struct((F.col("pos") % FAN).alias("slot"), "hash")))
        parents = (
            nodes.where("n > 1")
            .groupBy("key", F.shiftright("pos", FAN_BITS).alias("pos"), F.ceil(F.col("n") / FAN).alias("n"))
            .agg(slots["hash"].alias("slots"))
            .withColumn("hash", digest(F.array_join("slots", "")))
        )
        levels.append(materialize(parents, "manifest-level"))
        nodes, most = levels[-1].select("key", "pos", "n", "hash"), -(-most // FAN)
    for level in last:
        nodes = nodes.unionByName(level)
    return levels, nodes.select("key", "hash")


def _siblings(slots: Column, slot: Column) -> Column:
    """The digests beside a slot, those before it and those after it."""
    before = F.array_join(F.slice(slots, F.lit(1), slot), "")
    return F.struct(before.alias("before"), F.array_join(F.slice(slots, slot + 2, F.lit(FAN)), "").alias("after"))


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest parents with ``path``: the siblings met from there to the root.

    ``tops`` has the path of each key's last node, and columns to hand down.
    """
    handed = [c for c in tops.columns if c not in ("key", "path")]
    above = None
    for parents in reversed(levels):
        placed = parents.where("n = 1").join(tops, "key")
        if above is not None:
            placed = placed.unionByName(parents.where("n > 1").join(above, ["key", "pos"]))
        slot = F.explode(F.sequence(F.lit(0), F.size("slots") - 1)).alias("slot")
        above = placed.select("key", "pos", "slots", "path", *handed, slot).select(
            "key",
            (F.col("pos") * FAN + F.col("slot")).alias("pos"),
            F.concat(F.array(_siblings(F.col("slots"), F.col("slot"))), "path").alias("path"),
            *handed,
        )
    return placed.select("key", "pos", "slots", "path", *handed)


_PATH = "array<struct<before:string,after:string>>"


@dataclass
class Manifest:
    """The root digest, the sources' subroots with their paths, and the id bitmaps and lowest parents to find a leaf by."""

    root: str | None
    sources: DataFrame
    bitmaps: DataFrame
    parents: DataFrame


def build_manifest(leaves: DataFrame) -> Manifest:
    """The manifest of ``leaves``: source, doc_id and leaf (the document's digest).

    Rows without a doc_id are left out.  Rows that repeat one within a source share its
    place, and the least of their digests stands for them.  An empty table has no root.
    """
    keyed = leaves.where("doc_id is not null").select(_source_key(F.col("source")).alias("key"), "doc_id", "leaf")
    bitmaps = materialize(id_bitmaps(keyed), "id-bitmaps")
    sizes = bitmaps.groupBy("key").agg(F.sum("n").alias("n"))
    nodes = with_places(keyed, bitmaps).groupBy("key", "pos").agg(F.min("leaf").alias("hash")).join(sizes, "key")
    nodes = materialize(nodes, "manifest-leaves")
    levels, subroots = _levels(nodes)

    ordered = materialize(ordered_index(subroots, "pos", ["key"], start=0), "subroots")
    sources = ordered.select(F.lit("").alias("key"), "pos", F.lit(ordered.count()).cast("bigint").alias("n"), "hash")
    top_levels, top = _levels(sources)
    root = top.first()
    none = F.array().cast(_PATH)
    tops = ordered.select("key", F.col("hash").alias("subroot"), none.alias("path"))
    if top_levels:
        # one parent a source's 16th, so the whole tree above the sources is small
        met = _with_paths(top_levels, top.select("key", none.alias("path")))
        parent, slot = F.shiftright("pos", FAN_BITS), (F.col("pos") % FAN).cast("int")
        placed = ordered.select("key", F.col("hash").alias("subroot"), parent.alias("pos"), slot.alias("slot"))
        own = F.concat(F.array(_siblings(F.col("slots"), F.col("slot"))), "path")
        tops = placed.join(met.select("pos", "slots", "path"), "pos").select("key", "subroot", own.alias("path"))
    tops = materialize(tops, "sources")
    # a source with one document has no parent: its leaf is the subroot
    lone = sizes.where("n = 1").join(tops, "key").select(
        "key", F.lit(0).cast("bigint").alias("pos"), F.lit(None).cast("array<string>").alias("slots"), "path", "subroot"
    )
    parents = lone.unionByName(_with_paths(levels, tops)) if levels else lone
    parents = materialize(parents, "manifest-parents")
    discard(nodes, ordered, *levels, *top_levels)
    return Manifest(root["hash"] if root else None, tops, bitmaps, parents)


def prove(leaves: DataFrame, manifest: Manifest, now: str = "leaf") -> DataFrame:
    """Fold each document's digest with its siblings up to a root, to see whether the manifest holds it.

    ``leaves`` has source, doc_id, the digest column ``now`` and any others, which are
    kept.  Adds subroot, root, proof_sha256 (a digest of the siblings, from the leaf up),
    folded_root and ``verified``.  Rows that are not in the manifest's bitmaps, such as those
    without a doc_id, have no proof and are not verified.
    """
    keyed = leaves.withColumn("key", _source_key(F.col("source")))
    placed = with_places(keyed, manifest.bitmaps)
    slot = (F.col("pos") % FAN).cast("int")
    placed = placed.withColumns({"_slot": slot, "pos": F.shiftright("pos", FAN_BITS)})
    path = F.when(F.col("slots").isNull(), F.col("path")).otherwise(
        F.concat(F.array(_siblings(F.col("slots"), F.col("_slot"))), "path")
    )
    joined = placed.join(manifest.parents, ["key", "pos"]).withColumn("path", path)
    siblings = F.array_join(F.transform("path", lambda x: F.concat(x["before"], x["after"])), "")
    folded = F.aggregate("path", F.col(now), lambda node, x: digest(x["before"], node, x["after"]))
    proven = joined.select(
        *leaves.columns,
        "subroot",
        F.lit(manifest.root).alias("root"),
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
    known = manifest.bitmaps.select("key", "word", F.col("bits").alias("_bits"))
    strange = (
        keyed.withColumn("word", _word(F.col("doc_id")))
        .join(known, ["key", "word"], "left")
        .where(F.coalesce(F.call_function("getbit", "_bits", _bit(F.col("doc_id"))), F.lit(0)) == 0)
        .select(*leaves.columns, F.lit(False).alias("verified"))
    )
    return proven.unionByName(strange, allowMissingColumns=True)


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def manifest_proofs(spark: SparkSession, location: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which each fifth text was changed to lower case."""
    docs = read_documents(spark, location).select(*FIELDS)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    text = F.when(changed, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    digests = docs.select("source", "doc_id", leaf_digest().alias("leaf"), F.when(changed, leaf_digest(text=text)).alias("_now"))
    digests = materialize(digests.withColumn("now", F.coalesce("_now", "leaf")).drop("_now"), "leaves")
    manifest = build_manifest(digests.select("source", "doc_id", "leaf"))
    return prove(digests, manifest, "now").drop("source", "now")
