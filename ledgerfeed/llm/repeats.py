"""Removing passages that an earlier document already has, found with suffix arrays.

A suffix array of the whole corpus would fit no machine, so equal strings are
first brought together.  Of the short byte sequences (grams) in a string of
MATCH_BYTES bytes, the one with the least hash stands for it: equal strings have
the same one, wherever they are.  Neighbouring strings that share it form a
segment.  Equal segments are known by their hashes: those after the first document
are copies from end to end, and need no bytes.  Where one gram has different
segments, the first copy of each goes into a suffix array with the others.  Its intervals of common prefixes, read off with a stack, are the repeated
strings with all their occurrences; those that can be extended to the left by the
same byte everywhere are part of a longer one.

A phrase that very many documents have, each with other words around it, would
bring all of them into one suffix array.  The strings of such a crowded gram are
dealt again by a longer gram, and in the end by all their bytes, so that equal
ones still meet while the others spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerfeed.llm.shingles import mix, span_hashes
from ledgerfeed.llm.texts import Block, beside_own_columns, read_documents, text_blocks
from ledgerfeed.session import discard, materialize

MATCH_BYTES = 50
#: Bytes of the grams that strings are dealt by; the next size is for the crowded grams of the one before.
GRAM_BYTES = (16, 32, MATCH_BYTES)
#: Strings in a segment at most, so that its bytes are at most this and MATCH_BYTES.
SEGMENT_STRINGS = 64
#: Segments in one suffix array, about; a gram with more first copies than this is crowded.
ARRAY_SEGMENTS = 30_000
_WIDTH = SEGMENT_STRINGS + MATCH_BYTES - 1
_LAST = (1 << 63) - 1


def _sliding(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` over each run of ``width`` values, from runs of half the length."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = join(values[: len(values) - step], values[step:])
        done += step
    return values


def segments(
    block: Block, gram_bytes: int = GRAM_BYTES[0], inside: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Gram, document (its place in the block), start byte in the document and number of strings of each segment.

    With ``inside``, only of the strings that begin at a byte marked there.
    """
    data, offsets = block.data, block.offsets
    if len(data) < MATCH_BYTES:
        return (np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3)))
    hashes, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < gram_bytes:
        step = min(size, gram_bytes - size)
        hashes = mix(hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:])
        size += step
    least = _sliding(hashes, MATCH_BYTES - gram_bytes + 1, np.minimum)
    doc = np.repeat(np.arange(len(block)), np.diff(offsets))[: len(least)]
    whole = np.arange(len(least)) + MATCH_BYTES <= offsets[doc + 1]
    at = np.flatnonzero(whole if inside is None else whole & inside[: len(least)])
    if not len(at):
        return (np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3)))
    least, doc = least[at], doc[at]
    # between two documents no string begins, so a new one is a gap too
    new = np.concatenate(([True], (least[1:] != least[:-1]) | (np.diff(at) != 1)))
    first = np.flatnonzero(new)
    new |= (np.arange(len(new)) - np.repeat(first, np.diff(np.append(first, len(new))))) % SEGMENT_STRINGS == 0
    first = np.flatnonzero(new)
    return least[first], doc[first], at[first] - offsets[doc[first]], np.diff(np.append(first, len(new)))


def _content(block: Block, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    return span_hashes(mix(block.data.astype(np.uint64) + np.uint64(1)), begin, begin + length).view(np.int64)


_PLACE = "gram bigint, content bigint, doc bigint, start int, length int"


def _with_places(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The documents that have any of the segments ``places``, each with a list of its own."""
    listed = places.groupBy("doc").agg(F.collect_list(F.struct("gram", "content", "start", "length")).alias("places"))
    return docs.join(listed, docs["__doc"] == listed["doc"]).select("__doc", "__text", "places")


def _placed_blocks(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Blocks of documents with places: first row, block, and each place's document in the block, gram, first byte in the block and length."""
    for first, block in text_blocks(batch.column(1)):
        places = batch.column(2).slice(first, len(block))
        doc = np.repeat(np.arange(len(block)), np.diff(places.offsets.to_numpy()))
        gram, content, start, length = (x.to_numpy() for x in places.flatten().flatten())
        begin, length = block.offsets[doc] + start, length.astype(np.int64)
        # rows that repeat a doc_id have each other's places too
        own = np.flatnonzero(begin + length <= block.offsets[doc + 1])
        own = own[_content(block, begin[own], length[own]) == content[own]]
        yield first, block, doc[own], gram[own], begin[own], length[own]


def _segments(docs: DataFrame, gram_bytes: int, crowded: DataFrame | None, result: str, rows: Callable) -> DataFrame:
    """``rows`` of all segments, or of the strings in the segments ``crowded``.

    ``rows`` gets a block, its documents' ids and the segments, and returns the columns ``result``.
    """
    names = StructType.fromDDL(result).fieldNames()

    def made(batch: pa.RecordBatch, first: int, block: Block, inside: np.ndarray | None) -> pa.RecordBatch:
        columns = rows(block, batch.column(0).to_numpy()[first : first + len(block)], *segments(block, gram_bytes, inside))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    def find(batches):
        for batch in batches:
            for first, block in text_blocks(batch.column(1)):
                yield made(batch, first, block, None)

    def find_again(batches):
        for batch in batches:
            for first, block, _, _, begin, length in _placed_blocks(batch):
                change = np.zeros(len(block.data) + 1, np.int64)
                np.add.at(change, begin, 1)
                np.add.at(change, begin + length - MATCH_BYTES + 1, -1)
                yield made(batch, first, block, np.cumsum(change) > 0)

    if crowded is None:
        return docs.select("__doc", "__text").mapInArrow(find, result)
    return _with_places(docs, crowded).mapInArrow(find_again, result)


def _gram_counts(block: Block, ids: np.ndarray, gram: np.ndarray, doc: np.ndarray, *_) -> list[np.ndarray]:
    """Each gram of the block, and whether several of its documents have it."""
    order = np.lexsort((doc, gram))
    gram, doc = gram[order], doc[order]
    first = np.flatnonzero(np.concatenate(([True], gram[1:] != gram[:-1]))[: len(gram)])
    last = np.append(first[1:], len(gram)) - 1
    return [gram[first].view(np.int64), doc[first] != doc[last[: len(first)]]]


def _gram_places(block: Block, ids: np.ndarray, gram, doc, start, strings) -> list[np.ndarray]:
    length = strings + MATCH_BYTES - 1
    content = _content(block, block.offsets[doc] + start, length)
    return [gram.view(np.int64), content, ids[doc], start.astype(np.int32), length.astype(np.int32)]


def _with_first_copies(docs: DataFrame, gram_bytes: int, crowded: DataFrame | None) -> DataFrame:
    """The segments whose gram several documents have, with ``first_doc``, the earliest document with an equal one.

    Most grams are in one document only.  A first pass over the texts sends
    nothing but grams and finds the others; a second one finds the segments again
    and writes those with a shared gram.
    """
    grams = _segments(docs, gram_bytes, crowded, "gram bigint, several boolean", _gram_counts)
    several = grams.groupBy("gram").agg(F.count("*").alias("n"), F.max("several").alias("several"))
    several = materialize(several.where("n > 1 or several").select("gram"), "shared_grams")
    # each side of a join is a table of its own, so that a common gram or segment can be split over tasks
    found = _segments(docs, gram_bytes, crowded, _PLACE, _gram_places)
    shared = materialize(found.join(several.hint("shuffle_hash"), "gram", "left_semi"), "shared_segments")
    discard(several)
    first = materialize(shared.groupBy("gram", "content").agg(F.min("doc").alias("first_doc")), "first_copies")
    copies = materialize(shared.join(first, ["gram", "content"]), "copies")
    discard(shared, first)
    return copies


def _gathered(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A row of _WIDTH bytes for each string, with zeros after its end."""
    padded = np.concatenate((data, np.zeros(_WIDTH, np.uint8)))
    rows = np.lib.stride_tricks.sliding_window_view(padded, _WIDTH)[starts]
    return np.where(np.arange(_WIDTH) < lengths[:, None], rows, 0).astype(np.uint8)


def _distinct(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The number of each row's first equal; rows that come first have their own."""
    keys = np.zeros(len(rows), np.uint64)
    packed = np.pad(rows, ((0, 0), (0, -_WIDTH % 8))).view(np.uint64)
    twice = np.zeros(len(rows), np.uint64)
    for i in range(packed.shape[1]):
        keys = mix(keys * np.uint64(3) + packed[:, i])
        twice = twice * np.uint64(0x9E3779B97F4A7C15) + keys
    keys = np.stack((keys, twice + lengths.astype(np.uint64)), axis=1).view("u8,u8").ravel()
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    return first[which]


def _intervals(common: np.ndarray, changes: np.ndarray) -> list[tuple[int, int, int]]:
    """(length, first, last) of each maximal repeat in a suffix array.

    ``common`` has the length of the common prefix of each suffix and the one
    before it, ``changes`` how often neighbours up to there differ in the byte
    to the left.
    """
    found: list[tuple[int, int, int]] = []
    stack: list[tuple[int, int]] = []
    long = np.flatnonzero(common >= MATCH_BYTES)
    before = -1
    for i, length in zip([*long.tolist(), len(common)], [*common[long].tolist(), 0]):
        if i != before + 1:
            for height, first in reversed(stack):
                if changes[before] > changes[first]:
                    found.append((height, first, before))
            stack = []
        first = i - 1
        while stack and stack[-1][0] >= length:
            height, first = stack.pop()
            if height > length and changes[i - 1] > changes[first]:
                found.append((height, first, i - 1))
        stack.append((length, first))
        before = i
    return found


def maximal_repeats(rows: np.ndarray, lengths: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segment, offset in it, length and first document of each occurrence that an earlier document has too.

    Of several repeats that begin at one place, the longest one.
    """
    strings = lengths - MATCH_BYTES + 1
    owner = np.repeat(np.arange(len(rows)), strings)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    left = np.where(offset > 0, rows[owner, np.maximum(offset - 1, 0)].astype(np.int64), -1 - owner)
    suffixes = _gathered(rows.ravel(), owner * _WIDTH + offset, lengths[owner] - offset)
    order = np.argsort(suffixes.view(f"S{_WIDTH}").ravel(), kind="stable")
    suffixes, owner, offset, left = suffixes[order], owner[order], offset[order], left[order]
    rest = lengths[owner] - offset
    differ = suffixes[1:] != suffixes[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), _WIDTH)
    common = np.concatenate(([0], np.minimum(common, np.minimum(rest[1:], rest[:-1]))))
    changes = np.concatenate(([0], np.cumsum(left[1:] != left[:-1])))
    found = np.array(_intervals(common, changes), np.int64).reshape(-1, 3)
    found = found[np.argsort(-found[:, 0], kind="stable")]
    size = found[:, 2] - found[:, 1] + 1
    each = np.repeat(np.arange(len(found)), size)
    member = np.arange(len(each)) - np.repeat(np.cumsum(size) - size, size) + found[each, 1]
    own = docs[owner[member]]
    earliest = np.minimum.reduceat(own, np.cumsum(size) - size)[each] if len(each) else own
    later = own > earliest
    member, each, earliest = member[later], each[later], earliest[later]
    member, longest = np.unique(member, return_index=True)
    by_segment = np.argsort(owner[member], kind="stable")
    member, longest = member[by_segment], longest[by_segment]
    return owner[member], offset[member], found[each[longest], 0], earliest[longest]


_SEGMENT = "gram bigint, doc bigint, start int, length int, bytes binary"


def _contents(docs: DataFrame, first_copies: DataFrame) -> DataFrame:
    """The segments with their grams and bytes."""
    names = StructType.fromDDL(_SEGMENT).fieldNames()

    def cut(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, block, doc, gram, begin, length in _placed_blocks(batch):
                text, start = block.data.tobytes(), begin - block.offsets[doc]
                pieces = [text[b : b + n] for b, n in zip(begin.tolist(), length.tolist())]
                columns = [gram, ids[first + doc], start.astype(np.int32), length.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(pieces, pa.binary())], names)

    return _with_places(docs, first_copies).mapInArrow(cut, _SEGMENT)


def _repeats_of(table: pa.Table, known: int) -> tuple[pa.RecordBatch, pa.Table]:
    """Occurrences in segments sorted by gram and document, and the distinct segments.

    The first ``known`` rows were in an earlier call and are only compared with.
    """
    table = table.combine_chunks()
    docs, start = table["doc"].to_numpy(), table["start"].to_numpy().astype(np.int64)
    length = table["length"].to_numpy().astype(np.int64)
    data = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8)
    rows = _gathered(data, np.cumsum(length) - length, length)
    first = _distinct(rows, length)
    # copies in later documents are repeats from end to end
    copies = np.flatnonzero(docs > docs[first])
    single = np.flatnonzero(first == np.arange(len(first)))
    segment, offset, size, earliest = maximal_repeats(rows[single], length[single], docs[single])
    # what holds for a segment holds for its other places in the same document
    again = np.flatnonzero((first != np.arange(len(first))) & (docs == docs[first]))
    place = np.searchsorted(single[segment], first[again], "left")
    until = np.searchsorted(single[segment], first[again], "right")
    found = np.concatenate([np.arange(a, b) for a, b in zip(place, until)] or [np.empty(0, np.int64)]).astype(np.int64)
    owner = np.concatenate((copies, single[segment], np.repeat(again, until - place)))
    columns = [
        docs[owner],
        start[owner] + np.concatenate((np.zeros(len(copies), np.int64), offset, offset[found])),
        np.concatenate((length[copies], size, size[found])),
        np.concatenate((docs[first[copies]], earliest, earliest[found])),
    ]
    new = owner >= known
    return pa.RecordBatch.from_arrays([pa.array(c[new]) for c in columns], _REPEAT_NAMES), table.take(single)


_REPEAT_NAMES = ["doc", "start", "length", "first_doc"]


def _repeats(docs: DataFrame) -> DataFrame:
    """doc, start, length and first_doc of each repeated string."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, known = None, 0
        for batch in batches:
            open_rows = pa.Table.from_batches([batch])
            pending = open_rows if pending is None else pa.concat_tables([pending, open_rows])
            if len(pending) - known < ARRAY_SEGMENTS:
                continue
            grams = pending["gram"].to_numpy()
            last = int(np.searchsorted(grams == grams[-1], True))  # where the last gram begins
            if last:
                found, _ = _repeats_of(pending.slice(0, last), known)
                pending, known = pending.slice(last), 0
            else:
                # one gram fills the array: later documents need its distinct segments only
                found, pending = _repeats_of(pending, known)
                known = len(pending)
            yield found
        if pending is not None and len(pending):
            yield _repeats_of(pending, known)[0]

    parts, crowded, used = [], None, []
    for gram_bytes in GRAM_BYTES:
        marked = _with_first_copies(docs, gram_bytes, crowded)
        parts.append(marked.where("doc > first_doc").select(*_REPEAT_NAMES))
        firsts = marked.where("doc = first_doc")
        sizes = firsts.groupBy("gram").agg(F.count("*").alias("n"), F.min("doc").alias("a"), F.max("doc").alias("b"))
        sizes = materialize(sizes.where("a < b").select("gram", "n"), "gram_sizes")
        used += [marked, sizes]
        # segments of one whole string differ only where it is one byte over and over, so few share an array
        large = F.col("n") > ARRAY_SEGMENTS if gram_bytes < MATCH_BYTES else F.lit(False)
        dealt = _contents(docs, firsts.join(sizes.where(~large), "gram", "left_semi"))
        dealt = dealt.repartition("gram").sortWithinPartitions("gram", "doc")
        parts.append(dealt.mapInArrow(scan, "doc bigint, start bigint, length bigint, first_doc bigint"))
        if sizes.where(large).isEmpty():
            break
        crowded = firsts.join(sizes.where(large), "gram", "left_semi")
    repeats = materialize(reduce(DataFrame.unionByName, parts), "repeats")
    discard(*used)
    return repeats


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {"__doc": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST)), "__text": F.col("text").cast("string")}
    )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, start and length in bytes of each maximal repeat of MATCH_BYTES or more that an earlier document has.

    ``first_doc`` is the earliest document with that string; equal (first_doc,
    string) make a group.  A repeat that is longer than a segment, or has a
    crowded gram, comes in overlapping parts.  Documents are ordered by doc_id; rows without one count as
    one document after all others, rows that repeat one as one document.
    """
    keyed = _keyed(docs)
    return _repeats(keyed).withColumnRenamed("doc", "doc_id")


def remove_repeats(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Cut every repeated passage from the texts; the ``keep`` columns and what the cut leaves and takes.

    ``text`` is what is left (a character cut in two goes whole), ``n_bytes``
    the length before, ``n_removed`` the bytes removed, ``n_spans`` the number of
    runs removed and ``kept_sha256`` a digest of the bytes left.
    """
    keyed = _keyed(docs)
    spans = _repeats(keyed)
    spans = spans.groupBy("doc").agg(
        F.collect_list("start").alias("__starts"), F.collect_list(F.col("start") + F.col("length")).alias("__ends")
    )
    kept = [c for c in keep if c not in ("text", "n_bytes", "n_removed", "n_spans", "kept_sha256")]
    joined = keyed.join(spans, keyed["__doc"] == spans["doc"], "left").select(*kept, "__text", "__starts", "__ends")
    added = StructType.fromDDL("text string, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    result = StructType([*joined.schema.fields[: len(kept)], *added.fields])
    kinds = [f.type for f in to_arrow_schema(added)]

    def cut(batches):
        for batch in batches:
            for first, block in text_blocks(batch.column(len(kept))):
                begin, size = block.offsets[:-1], np.diff(block.offsets)
                change = np.zeros(len(block.data) + 1, np.int64)
                for column, sign in ((batch.column(len(kept) + 1), 1), (batch.column(len(kept) + 2), -1)):
                    places = column.slice(first, len(block)).fill_null([])
                    n = np.diff(places.offsets.to_numpy())
                    within = np.minimum(places.flatten().to_numpy(), np.repeat(size, n))
                    np.add.at(change, np.repeat(begin, n) + within, sign)
                gone = np.cumsum(change)[:-1] > 0
                left = [block.data[a:b][~gone[a:b]].tobytes() for a, b in zip(begin, begin + size)]
                starts = gone & ~np.concatenate(([False], gone[:-1]))
                starts[begin[size > 0]] = gone[begin[size > 0]]
                total, runs = (np.concatenate(([0], np.cumsum(x)))[block.offsets] for x in (gone, starts))
                made = [
                    [x.decode("utf-8", "ignore") for x in left],
                    size,
                    np.diff(total),
                    np.diff(runs),
                    [hashlib.sha256(x).hexdigest() for x in left],
                ]
                columns = [batch.column(i).slice(first, len(block)) for i in range(len(kept))]
                columns += [pa.array(x, kind) for x, kind in zip(made, kinds)]
                yield pa.RecordBatch.from_arrays(columns, result.fieldNames())

    return joined.mapInArrow(cut, result)


def repeats_removed(spark: SparkSession, location: str) -> DataFrame:
    """What is left of each document without the passages that earlier ones have."""
    docs = read_documents(spark, location).select("doc_id", "text")
    return remove_repeats(docs, ["doc_id"]).drop("text")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents without passages that earlier ones have; those of which nothing is left go.

    A column ``n_chars`` is brought up to date.
    """

    def kept(own: DataFrame) -> DataFrame:
        cut = remove_repeats(own, own.columns)
        if "n_chars" in own.columns:
            cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")))
        return cut.where("n_removed = 0 or trim(text) != ''")

    return beside_own_columns(docs, {"n_bytes", "n_removed", "n_spans", "kept_sha256"}, kept)
