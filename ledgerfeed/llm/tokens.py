"""Byte-pair encoding by dynamic programming over prefixes.

The encoding of a word's prefix ends in exactly one token.  An automaton finds
all tokens that end at a place, and the one that is compatible with the last
token of what stands before it is stored; following these back from the end of
the word gives its ids.  Two tokens are compatible if the merges of the vocabulary
leave the border between them alone.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerfeed.llm.texts import Block, read_documents, with_text_results, worker_table

TOKENIZER = "word_bpe_49k.json"
_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
#: White space for ``str.split``, but not for the tokenizer.
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: What the normalizer may change by more than lower case: combining marks and all after them, and the dotted capital I.
_COMPOSED = re.compile("[\u0130\u0300-\U0010ffff]")
#: Encoded words that a worker remembers.
REMEMBERED = 500_000
_NEVER = 1 << 60


class _Remembered(dict):
    """What ``make`` gives for a key, made when it is first asked for.  Too many are forgotten, and made again."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        value = self.make(key)
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value
        return value


class WordCodec:
    """Encodes and decodes with a byte-pair vocabulary that marks word ends, as its own library does."""

    def __init__(self, definition: str):
        described = json.loads(definition)
        model = described["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.numbers = self.ids | self.special
        self.names = {i: t for t, i in self.numbers.items()}
        self.codes = {t: i.to_bytes(4, "little") for t, i in self.numbers.items()}
        self.normalize = Tokenizer.from_str(definition).normalizer.normalize_str
        self.pattern = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.bytes = _byte_letters()
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in merges}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.sizes = {t: len(t.removesuffix(self.end)) or len(t) for t in self.ids}
        self.automaton = ahocorasick.Automaton()
        for token, size in self.sizes.items():
            if token not in self.parts or self._reachable(token):
                closing = size < len(token)
                self.automaton.add_word(token[:size] + " " * closing, (token, size, closing))
        self.automaton.make_automaton()
        self.words = _Remembered(self._encode_word)
        self.pieces = _Remembered(self._encode_piece)

    def _border(self, token: str, side: int) -> list[tuple[str, int]]:
        """The tokens that stand at an end of ``token`` while it is put together, each with the merge that ends it."""
        found, until = [(token, _NEVER)], _NEVER
        while token in self.parts:
            until = self.ranks[self.parts[token]]
            token = self.parts[token][side]
            found.append((token, until))
        return found

    def _undisturbed(self, left: str, right: str, before: int) -> bool:
        """Whether no merge earlier than ``before`` joins parts of both tokens; of equal merges, the left one is first."""
        for a, until_a in self._border(left, 1):
            for b, until_b in self._border(right, 0):
                rank = self.ranks.get((a, b), _NEVER)
                if rank < min(until_a, before) and rank <= until_b:
                    return False
        return True

    def _reachable(self, token: str) -> bool:
        return self._undisturbed(*self.parts[token], self.ranks[self.parts[token]])

    def compatible(self, left: str, right: str) -> bool:
        pair = (left, right)
        if pair not in self.pairs:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            self.pairs[pair] = self._undisturbed(left, right, _NEVER)
        return self.pairs[pair]

    def _encode_word(self, word: str) -> bytes:
        """Ids of one word."""
        if not (word.isascii() and word.isalpha()):
            word = "".join(map(self.bytes.__getitem__, word.encode()))
        n, pairs = len(word), self.pairs
        last: list[str | None] = [None] * (n + 1)
        # a blank marks the word's end, and tokens that close a word end in it
        for place, (token, size, closing) in self.automaton.iter(word + " "):
            end = place if closing else place + 1
            if last[end] is not None or end == n and not closing:
                continue
            if size == end:
                last[end] = token
                continue
            before = last[end - size]
            if before is not None:
                fits = pairs.get((before, token))
                if self.compatible(before, token) if fits is None else fits:
                    last[end] = token
        tokens = []
        while n:
            tokens.append(self.codes[last[n]])
            n -= self.sizes[last[n]]
        return b"".join(tokens[::-1])

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of a text without white space and special tokens."""
        piece = self.normalize(piece) if _COMPOSED.search(piece) else piece.lower()
        if piece.isalpha():
            return self.words[piece]
        return b"".join(map(self.words.__getitem__, self.pattern.findall(piece)))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers."""
        found: list[bytes] = []
        # special tokens stand for themselves wherever they are
        for part in self.specials.split(text):
            if part in self.special:
                found.append(self.codes[part])
                continue
            if not _COMPOSED.search(part):
                part = part.lower()
            pieces = filter(None, _SPACE.split(part)) if _SEPARATORS.search(part) else part.split()
            found.extend(map(self.pieces.__getitem__, pieces))
        return b"".join(found)

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.names.__getitem__, ids))


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


def codec(definition: str) -> WordCodec:
    return worker_table(definition, lambda: WordCodec(definition))


def _encoded(definition: str, results):
    def run(block: Block) -> dict:
        encode = codec(definition).encode
        made: dict = {}
        for text in block.texts():
            for name, value in results(encode(text)).items():
                made.setdefault(name, []).append(value)
        return made

    return run


def read_definition(folder: str | None = None, name: str = TOKENIZER) -> str:
    """A tokenizer's definition; ``folder`` is TOKENIZER_DIR unless given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, definition: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and the token ids of each whole text; missing and empty texts have none."""
    results = lambda ids: {"ids": np.frombuffer(ids, "<u4").astype(np.int32)}
    return with_text_results(docs, _encoded(definition, results), "ids array<int>", keep, definition)


def decode_documents(encoded: DataFrame, definition: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and ``text``: the tokens of ``ids`` with blanks between, as the tokenizer decodes them."""
    chosen = encoded.select(*[c for c in keep if c != "text"], "ids")
    result = StructType([*[f for f in chosen.schema.fields[:-1]], StructField("text", StringType())])

    def run(batches):
        for batch in batches:
            decode = codec(definition).decode
            texts = [decode(x or []) for x in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], result.fieldNames())

    return chosen.mapInArrow(run, result)


def _digests(definition: str, ids: bytes) -> dict:
    decoded = codec(definition).decode(np.frombuffer(ids, "<u4").tolist())
    return {
        "n_tokens": len(ids) // 4,
        "ids_sha256": hashlib.sha256(ids).hexdigest(),
        "decoded_sha256": hashlib.sha256(decoded.encode()).hexdigest(),
    }


def token_digests(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text they decode to."""
    definition = read_definition(folder)
    return with_text_results(
        read_documents(spark, location),
        _encoded(definition, lambda ids: _digests(definition, ids)),
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
        ["doc_id"],
        definition,
    )
