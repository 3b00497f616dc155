"""Finding and removing benchmark items in training text.

All items go into one suffix automaton over words.  A document's words are fed
to it one by one; it keeps the longest run of words up to the current one that
some item has.  Runs of WINDOW_WORDS or more, and whole items that are shorter,
are contamination.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerfeed.llm.texts import Block, beside_own_columns, read_documents, with_text_results
from ledgerfeed.session import discard, materialize

WINDOW_WORDS = 13
#: A document is contaminated if at least one word in so many is in a benchmark item.
MIN_SHARE = 20
#: Words of items in one automaton; more items take more automata and passes.
AUTOMATON_WORDS = 1_000_000

#: Spans of words: the first one and the one after the last.
SPANS = T.ArrayType(T.StructType().add("first", T.IntegerType()).add("end", T.IntegerType()))

#: Digits, letters and bytes beyond ASCII make words; A to Z count as lower case.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def normalized_words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


class ItemAutomaton:
    """A suffix automaton of several word sequences that knows which items have each long run of words."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW_WORDS):
        self.window = window
        self.length, self.link, self.next = [0], [-1], [{}]
        self.names = [name for name, _ in items]
        ends: dict[int, set[int]] = {}
        whole: dict[int, list[tuple[int, int]]] = {}
        for item, (_, words) in enumerate(items):
            state = 0
            for word in words:
                state = self._extend(state, word)
        for item, (_, words) in enumerate(items):
            state = 0
            for n, word in enumerate(words, 1):
                state = self.next[state][word]
                if n >= window:
                    ends.setdefault(state, set()).add(item)
            if 0 < len(words) < window:
                whole.setdefault(state, []).append((len(words), item))
        # a state stands for every occurrence of the states that link to it
        longest_first = sorted(range(1, len(self.length)), key=lambda s: -self.length[s])
        for state in longest_first:
            up = self.link[state]
            if state in ends and self.length[up] >= window:
                ends.setdefault(up, set()).update(ends[state])
        self.items = ends
        #: short items that end wherever a state's words end
        self.whole: dict[int, list[tuple[int, int]]] = {}
        for state in reversed(longest_first):
            found = whole.get(state, []) + self.whole.get(self.link[state], [])
            if found:
                self.whole[state] = found

    def _add(self, length: int, link: int, following: dict) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Part the strings of ``target`` that follow ``state`` from its longer ones."""
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        target = self.next[last].get(word)
        if target is not None:
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            fits = self.length[target] == self.length[last] + 1
            self.link[new] = target if fits else self._split(last, word, target)
        return new

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, set[int]]]:
        """(first word, end, items) of each longest run up to a word that is contamination."""
        following, link, length = self.next, self.link, self.length
        known, whole, window = following[0], self.whole, self.window
        state = size = 0
        for i, word in enumerate(words):
            if not size and word not in known:
                continue
            while state and word not in following[state]:
                state = link[state]
                size = length[state]
            if word not in following[state]:
                size = 0
                continue
            state = following[state][word]
            size += 1
            if size >= window:
                # the state that has the last ``window`` words among its strings has all their items
                at = state
                while length[link[at]] >= window:
                    at = link[at]
                yield i + 1 - size, i + 1, self.items[at]
            if state in whole:
                for n, item in whole[state]:
                    if n <= size:
                        yield i + 1 - n, i + 1, {item}


def _item_words(benchmark: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The benchmark's items, in lots that fit an automaton."""
    lot, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        words = normalized_words((row[1] or "").encode())
        if lot and size + len(words) > AUTOMATON_WORDS:
            yield lot
            lot, size = [], 0
        lot.append((row[0] or "", words))
        size += len(words)
    yield lot


def _search(automaton: Broadcast):
    def search(block: Block) -> dict:
        counts, spans, items = [], [], []
        text, offsets = block.data.tobytes(), block.offsets.tolist()
        for a, b in zip(offsets, offsets[1:]):
            words = normalized_words(text[a:b])
            found = list(automaton.value.matches(words))
            counts.append(len(words))
            spans.append(merged([(first, end) for first, end, _ in found]))
            items.append([automaton.value.names[i] for i in set().union(*(who for *_, who in found))])
        return {"n_words": counts, "__spans": spans, "__items": items}

    return search


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns with the number of words, the spans of words in benchmark items and those items' ids.

    ``spans`` holds (first, end) by word, in order and without overlaps, ``items`` is sorted.  Missing texts have
    no words.  Items that repeat an id count as one; items without words match nothing.
    Each automaton is bounded by AUTOMATON_WORDS.  Every lot of items takes one pass, whose result is written
    before the next one, so no more than one automaton is in memory.
    """
    schema = "n_words bigint, __spans array<struct<first:int,end:int>>, __items array<string>"
    columns = [c for c in dict.fromkeys(keep) if c not in ("n_words", "spans", "items")]
    found, before = docs, []
    lots = _item_words(benchmark)
    lot = next(lots)
    while True:
        following = next(lots, None)
        automaton = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(lot))
        # only a further pass needs the texts again
        passed = [*columns, *before] if following is None else list(dict.fromkeys([*columns, "text", *before]))
        found = with_text_results(found, _search(automaton), schema, passed)
        together = lambda kind: F.concat(f"__all_{kind}", f"__{kind}") if before else F.col(f"__{kind}")
        found = found.withColumns({f"__all_{kind}": together(kind) for kind in ("spans", "items")}).drop("__spans", "__items")
        if following is None:
            break
        written = materialize(found, "benchmark-items")
        automaton.destroy()
        if before:
            discard(earlier)
        found = earlier = written
        before, lot = ["__all_spans", "__all_items"], following
    spans = _merged_spans(F.col("__all_spans")) if before else F.col("__all_spans")
    return found.select(
        *columns, "n_words", spans.alias("spans"), F.array_sort(F.array_distinct("__all_items")).alias("items")
    )


@F.pandas_udf(SPANS)
def _merged_spans(spans: pd.Series) -> pd.Series:
    return spans.map(lambda own: merged([(s["first"], s["end"]) for s in own]))


def merged(spans: list) -> list[dict]:
    """Spans without overlaps, in order."""
    joined: list[list[int]] = []
    for first, end in sorted(spans):
        if joined and first <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([first, end])
    return [{"first": a, "end": b} for a, b in joined]


def _contaminated(n_hit, n_words):
    return (n_hit > 0) & (MIN_SHARE * n_hit >= n_words)


def _hit_words(spans):
    """Number of words in any of the spans."""
    words = F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["end"] - 1)))
    return F.size(F.array_distinct(words)).cast("bigint")


def benchmark_overlap(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document is in benchmark items, and in which."""
    benchmark = spark.read.parquet(f"{location}/benchmark.parquet")
    found = find_benchmark_items(read_documents(spark, location), benchmark, ["doc_id"])
    n_hit = _hit_words(F.col("spans"))
    return found.withColumn("n_hit", n_hit).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        _contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents of which benchmark items make up less than the contaminated share, unchanged."""

    def clean(own: DataFrame) -> DataFrame:
        found = find_benchmark_items(own, benchmark, own.columns)
        return found.where(~_contaminated(_hit_words(F.col("spans")), F.col("n_words")))

    return beside_own_columns(docs, {"n_words", "spans", "items"}, clean)


def _without_words(text: str, spans: list) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    data = text.encode()
    words = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(_FOLD))]
    kept, at = [], 0
    for span in spans:
        kept.append(data[at : words[span["first"]][0]])
        at = words[span["end"] - 1][1]
    return b"".join([*kept, data[at:]]).decode()


@F.pandas_udf(T.StringType())
def _cut(text: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([_without_words(t, s) if t is not None and len(s) else t for t, s in zip(text, spans)], dtype=object)


def cut_benchmark_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, without the spans of text that benchmark items have.

    For corpora where no item may stay, however small its share of a document.  A span is cut from its
    first word to its last one; texts without a span and missing ones stay as they are.
    """

    def clean(own: DataFrame) -> DataFrame:
        return find_benchmark_items(own, benchmark, own.columns).withColumn("text", _cut("text", "spans"))

    return beside_own_columns(docs, {"n_words", "spans", "items"}, clean)
