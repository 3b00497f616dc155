"""Groups of spelling variants: rare words beside frequent ones that differ by a single letter.

All words make a trie, held as a table of edges.  A frontier of states walks down it level
by level: each state is a word, the node it has reached, and the edit it has made, if any.
A state without an edit may still take another letter than its word has, or leave one of
its letters out; one with an edit has to follow its word to the end.  States that arrive at a
word are neighbours.  An inserted letter is a left-out one seen from the other word, and of
two words that differ in one letter only the one with the lesser letter walks, so each pair is
found once.

A node knows the lengths and endings of the words below it, by which most states are
dropped early, and the word itself where there is only one, which ends the walk.  So the number of
levels is that of the letters that two different words begin with in common.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from functools import reduce
from math import ceil, log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfeed.llm.texts import read_documents, text_blocks
from ledgerfeed.session import discard, materialize

LEAST_LETTERS, LEAST_COUNT = 6, 5
#: A form is this many times as frequent as its variant, at least.
FORM_FACTOR = 5
#: One run of letters in this many loses a letter before it is counted.
DAMAGED = 199
#: Distinct words that are summed up in a Python worker at once.
COUNTED_WORDS = 200_000
#: Letters at the end of a word that a node remembers.
TAIL = 3
#: Levels whose edges are few whatever the words: 90 letters at most, and 90 times 90.
SHALLOW = 2
_RUN = re.compile(f"[a-zÀ-ÿ]{{{LEAST_LETTERS},}}")


def damaged(word: str, seed: int) -> str:
    """``word`` without one of its letters, if the checksum of the document's prefix and the word says so."""
    h = zlib.crc32(word.encode(), seed)
    if h % DAMAGED:
        return word
    i = h % len(word)
    return word[:i] + word[i + 1 :]


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for each run of at least LEAST_LETTERS letters that occurs LEAST_COUNT times in all texts.

    Letters are A to Z, taken as small ones, and those from U+00C0 to U+00FF as they are.
    A few runs are counted with a letter missing, as misspelt ones to look for; which
    ones depends on doc_id and word alone.  Missing texts count as empty.
    """

    def rows(total: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

    def count(batches):
        total: Counter = Counter()
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, block in text_blocks(batch.column(1)):
                for doc_id, text in zip(ids[first : first + len(block)], block.values.to_pylist()):
                    # lower() of bytes changes A to Z only
                    found = Counter(_RUN.findall(text.lower().decode("utf-8", "replace")))
                    seed = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                    for word, n in found.items():
                        total[damaged(word, seed)] += n
                if len(total) > COUNTED_WORDS:
                    yield rows(total)
                    total = Counter()
        yield rows(total)

    counted = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(count, "word string, n bigint")
    return counted.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _node(word: Column, depth: Column) -> Column:
    """The node that the first ``depth`` letters of a word lead to."""
    return F.xxhash64(F.substring(word, F.lit(1), depth))


def _letter(word: Column, place: Column | int) -> Column:
    """The letter at a place from 0 on; nothing beyond the end."""
    return F.substring(word, F.lit(place) + 1 if isinstance(place, int) else place + 1, F.lit(1))


def _mark(length: Column, word: Column) -> Column:
    """A bit for a word's length and last letters."""
    place = F.pmod(F.xxhash64(length, F.substring(word, F.lit(-TAIL), F.lit(TAIL))), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)


def trie_edges(words: DataFrame) -> DataFrame:
    """The edges from each level's nodes: depth, parent, letter and child.

    ``marks`` tells lengths and endings of the words below the child, ``only`` the word if it is a single one,
    and ``ends`` whether a word ends there.
    """
    depth = F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("depth")
    steps = words.select("word", _mark(F.length("word"), F.col("word")).alias("mark"), depth)
    word, below = F.col("word"), F.col("depth") + 1
    return (
        steps.groupBy("depth", _node(word, F.col("depth")).alias("parent"), _letter(word, F.col("depth")).alias("letter"), _node(word, below).alias("child"))
        .agg(
            F.bit_or("mark").alias("marks"),
            F.when(F.count("*") == 1, F.min("word")).alias("only"),
            F.max(F.length("word") == below).alias("ends"),
        )
        .sortWithinPartitions("depth")
    )


#: What a state has done so far.
NOTHING, REPLACED, LEFT_OUT = 0, 1, 2


def _walked(states: DataFrame, edges: DataFrame, depth: int) -> DataFrame:
    """The states one level further down: word, edit, node, and ``near`` where a neighbour is found.

    States end where no word can follow.
    """
    here = edges.where(F.col("depth") == depth).drop("depth")
    if depth < SHALLOW:
        here = F.broadcast(here)
    word, size, letter = F.col("word"), F.length("word"), F.col("letter")
    own, following = _letter(word, depth), _letter(word, depth + 1)

    # without an edit so far: go on, take another letter, or leave one out (of equal ones, the last)
    free = states.where(F.col("edit") == NOTHING).join(here, F.col("node") == F.col("parent"))
    choices = F.array_compact(F.array(
        F.when(letter == own, F.lit(NOTHING)),
        F.when((letter > own) & (own != ""), F.lit(REPLACED)),
        F.when((letter == following) & (own != following), F.lit(LEFT_OUT)),
    ))
    free = free.where((letter >= own) | (letter == following)).withColumn("edit", F.explode(choices))
    # with one: follow the word
    bound = states.where(F.col("edit") != NOTHING).withColumn("_next", _letter(word, F.col("at")))
    bound = bound.join(here, (F.col("node") == F.col("parent")) & (F.col("_next") == letter)).drop("_next")
    moved = free.unionByName(bound).withColumn("at", depth + 1 + (F.col("edit") == LEFT_OUT).cast("int"))

    edited, at = F.col("edit") != NOTHING, F.col("at")
    # the last letters stand where they stood, unless the edit was among them
    wanted = _mark(size - (F.col("edit") == LEFT_OUT).cast("int"), word)
    possible = ~edited | (at > size - TAIL) | (F.col("marks").bitwiseAND(wanted) != 0)
    rest, beyond = F.substring(word, at + 1, size), F.substring("only", F.lit(depth + 2), F.length("only"))
    near = (
        F.when(edited & F.col("only").isNotNull(), F.when(beyond == rest, F.col("only")))
        .when(edited & F.col("ends") & (at == size), F.lit(""))
        # all letters but the last lead to a word
        .when(~edited & F.col("ends") & (size == depth + 2), F.substring(word, F.lit(1), F.lit(depth + 1)))
    )
    return (
        moved.where(possible)
        .withColumn("near", near)
        .withColumn("open", F.col("only").isNull() & ~(edited & (at == size)))
        .where("near is not null or open")
        .select("word", "edit", "at", F.col("child").alias("node"), "near", "open")
    )


def near_words(words: DataFrame) -> DataFrame:
    """Each pair (a, b) of distinct ``words`` that differ by one inserted, deleted or replaced letter, once."""
    edges = materialize(trie_edges(words), "trie")
    nodes = words.select("word", _node(F.col("word"), F.lit(0)).alias("node"), F.lit(NOTHING).alias("edit"), F.lit(0).alias("at"))
    states, depth, walked = nodes, 0, []
    while True:
        walked.append(materialize(_walked(states, edges, depth), "frontier"))
        states, depth = walked[-1].where("open").select("word", "node", "edit", "at"), depth + 1
        if states.isEmpty():
            break
    # a node stands for its letters by their hash: the word that ends there is looked up by it
    found = reduce(DataFrame.unionByName, walked).where("near is not null")
    ends = words.select(F.col("word").alias("b"), F.xxhash64("word").alias("node"))
    named = found.where("near != ''").select(F.col("word").alias("a"), F.col("near").alias("b"))
    pairs = named.unionByName(found.where("near = ''").join(ends, "node").select(F.col("word").alias("a"), "b"))
    pairs = materialize(pairs, "near-words")
    discard(edges, *walked)
    return pairs


def spelling_variants(words: DataFrame) -> DataFrame:
    """For each of the distinct ``words`` (word, n): its near words' number, its form and the root.

    The form is the most frequent near word (of equally frequent ones the first in code-point
    order), if it is FORM_FACTOR times as frequent; the root is where the forms lead to.
    """
    pairs = near_words(words)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    counted = both.join(words.select(F.col("word").alias("b"), F.col("n").alias("m")), "b")
    best = F.min(F.struct((-F.col("m")).alias("m"), "b")).alias("best")
    near = counted.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.m") >= FORM_FACTOR * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.b")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, -F.col("best.m")).alias("form_n"),
    )
    formed = materialize(formed, "forms")
    discard(pairs)

    # each form is so much more frequent that few can follow each other; every round doubles the reach
    most = formed.agg(F.max("n")).first()[0] or 1
    links = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(log2(most) / log2(FORM_FACTOR), 1))) + 1):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        links = materialize(links.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "roots")
    return formed.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spellings(spark: SparkSession, location: str) -> DataFrame:
    """The spelling variants among the words of all documents."""
    return spelling_variants(materialize(count_words(read_documents(spark, location)), "words"))
