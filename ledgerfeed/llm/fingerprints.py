"""Document fingerprints by consistent weighted sampling.

A document is the bag of its words.  Each sample picks one word with a chance in
proportion to its count, and similar documents tend to pick the same: two
fingerprints agree in a share of their samples that equals the documents'
generalised Jaccard similarity on average.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfeed.llm.texts import read_documents
from ledgerfeed.operators.numbering import ordered_index
from ledgerfeed.session import materialize

#: Samples are drawn in rounds of ROUND, one row for each word and round.
ROUNDS, ROUND = 4, 8
_FIRST = -(1 << 63)


def _uniform(bits: Column, shift: int) -> Column:
    """A number between 0 and 1 from 24 bits."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit(0xFFFFFF)) + 0.5) / float(1 << 24)


def _sample(term: Column, number: Column, log_weight: Column) -> Column:
    """The logarithm of a term's race time in a sample; the least one of a document wins.

    Two gamma-distributed numbers and a shift belong to each term and sample.  The
    weight counts in steps of the first, so a term keeps its time while its weight
    changes little; equal times mean the same term and step.
    """
    one, two = F.xxhash64(term, number), F.xxhash64(number, term)
    scale = -F.log(_uniform(one, 0) * _uniform(one, 24))
    time = F.log(-F.log(_uniform(two, 0) * _uniform(two, 24)))
    shift = F.shiftrightunsigned(one, 48) / 65536.0
    return time - scale * (F.floor(log_weight / scale + shift) - shift + 1)


def fingerprint_texts(texts: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``key`` and, for each of the text ``columns``, an array of ROUNDS * ROUND samples under its name.

    Words are separated by white space, in lower case.  A text without words has
    one empty word, and so is like other such texts only.  ``key`` is unique.
    """
    words = lambda c: F.split(F.trim(F.regexp_replace(F.lower(c), r"\s+", " ")), " ")
    numbered = F.array(*(F.struct(F.lit(i).alias("which"), F.col(c).alias("text")) for i, c in enumerate(columns)))
    each = texts.select(key, F.explode(numbered).alias("v")).select(key, "v.which", F.explode(words(F.col("v.text"))).alias("word"))
    weight = [F.log(F.nullif(F.count_if(F.col("which") == i), F.lit(0)).cast("double")).alias(f"w{i}") for i in range(len(columns))]
    weighted = each.groupBy(key, F.xxhash64("word").alias("term")).agg(*weight)
    rounds = weighted.select("*", F.explode(F.array(*map(F.lit, range(ROUNDS)))).alias("round"))
    names = {(i, j): f"s{i}_{j}" for i in range(len(columns)) for j in range(ROUND)}
    least = [
        F.min(_sample(F.col("term"), F.col("round") * ROUND + j, F.col(f"w{i}"))).alias(name) for (i, j), name in names.items()
    ]
    drawn = rounds.groupBy(key, "round").agg(*least)
    # a sample's identity is a hash of its time
    mark = lambda c: F.xxhash64(c).bitwiseAND(F.lit(0xFFFFFFFF))
    sampled = [F.array(*(mark(F.col(names[i, j])) for j in range(ROUND))).alias(f"a{i}") for i in range(len(columns))]
    listed = drawn.select(key, F.struct("round", *sampled).alias("part")).groupBy(key).agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return listed.select(key, *(F.flatten(F.col(f"parts.a{i}")).alias(c) for i, c in enumerate(columns)))


def likeness(a: Column, b: Column) -> Column:
    """The share of samples that agree."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / float(ROUNDS * ROUND)


def as_text(samples: Column) -> Column:
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def with_next(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each document's text and as much of the next one as a third of it is long; and who is next.

    Documents follow each other by falling doc_id, the first after the last.  Rows
    that repeat a doc_id count once, with the greatest text; rows without one are
    one document, the last.
    """
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_FIRST)).alias("id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    sizes = texts.select("id", F.length("text").alias("size")).groupBy("id").agg(F.max("size").alias("size"))
    placed = ordered_index(sizes, "place", [F.desc("id")], start=0)
    n = placed.count()
    follower = placed.select(F.col("id").alias("next_id"), F.pmod(F.col("place") - 1, F.lit(max(n, 1))).alias("place"))
    order = placed.join(follower, "place").select("id", "size", "next_id")
    whole = texts.groupBy("id").agg(F.max("text").alias("text"))
    heads = whole.join(order.withColumnsRenamed({"id": "before", "next_id": "id"}), "id").select(
        F.col("before").alias("id"), F.substring("text", F.lit(1), F.floor(F.col("size") / 3).cast("int")).alias("head")
    )
    return whole.join(heads, "id"), order.select("id", "next_id")


def edited_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Each document's fingerprint, and how like it is to that of an edited copy and of the next document.

    In the edited copy, the last third is replaced by the beginning of the next document.
    """
    pairs, order = with_next(read_documents(spark, location))
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("head", F.lit(1), third))
    texts = pairs.select("id", "text", edited.alias("edited"))
    facts = texts.select("id", F.length("text").cast("bigint").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    marked = materialize(facts.join(fingerprint_texts(texts, "id", ["text", "edited"]), "id"), "fingerprints")
    following = marked.select(F.col("id").alias("next_id"), F.col("text").alias("next"))
    return (
        marked.join(order, "id")
        .join(following, "next_id")
        .select(
            F.nullif("id", F.lit(_FIRST)).alias("doc_id"),
            "n_chars",
            "edited_sha256",
            as_text(F.col("text")).alias("fingerprint"),
            as_text(F.col("edited")).alias("edited_fingerprint"),
            likeness(F.col("text"), F.col("edited")).alias("near_edited"),
            likeness(F.col("text"), F.col("next")).alias("near_next"),
        )
    )
