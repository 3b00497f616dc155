"""Language identification by rank-order n-gram profiles.

Each language is described by its most frequent letter n-grams in order of
frequency.  A document's own most frequent n-grams are ranked the same way, and
the language whose ranks are least out of place is the prediction.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfeed.llm.texts import Block, beside_own_columns, read_documents, text_blocks, with_text_results

#: n-grams in a language's profile and, at most, in a document's.
PROFILE_SIZE = 400
UNDETERMINED = "und"
#: Documents whose best profile fits worse than this are not prose in a known language.  Labelled
#: texts of 20 letters to whole documents reach 0.51 or more, those in a language left out 0.40 at most.
MIN_SCORE = 0.45
_LETTER_BITS = 21


@cache
def _letters() -> np.ndarray:
    """For each code point: itself if it is a letter, else a blank."""
    points = np.full(0x110000, ord(" "), np.int64)
    letters = [i for i in range(0x110000) if chr(i).isalpha()]
    points[letters] = letters
    return points


def letter_ngrams(text: str) -> np.ndarray:
    """Codes of the one- to three-letter sequences of a text, in lower case, blanks marking word ends.

    Runs of other characters count as one blank; a text without letters has none.
    """
    points = _letters()[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
    points = np.concatenate(([32], points, [32]))
    blank = points == 32
    points = points[~(blank & np.roll(blank, 1)) | (np.arange(len(points)) == 0)]
    if len(points) < 3:
        return np.empty(0, np.int64)
    pairs = points[:-1] << _LETTER_BITS | points[1:]
    triples = pairs[:-1] << _LETTER_BITS | points[2:]
    return np.concatenate((points[points != 32], pairs, triples))


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Each language's ``size`` most frequent n-grams: lang, gram, place (from 0; ties by code).

    Counts every text of ``labelled`` (text, lang); rows without a language are skipped.
    """

    def count(batches):
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for first, block in text_blocks(batch.column(0)):
                own, texts = langs[first : first + len(block)], block.texts()
                for lang in sorted(set(own)):
                    grams = [letter_ngrams(t) for t, x in zip(texts, own) if x == lang]
                    codes, n = np.unique(np.concatenate(grams), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(n, pa.int64())],
                        ["lang", "gram", "n"],
                    )

    rows = labelled.where(F.col("lang").isNotNull()).select(
        F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")
    )
    counts = rows.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (
        counts.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < size).select("lang", "gram", "place")
    )


class _Profiles:
    """The places of all languages' n-grams as one table; an n-gram outside a profile is at its end."""

    def __init__(self, rows: list, size: int):
        self.size = size
        self.langs = sorted({r["lang"] for r in rows})
        self.grams = np.unique(np.array([r["gram"] for r in rows], np.int64))
        # one more column, for n-grams that are in no profile
        self.places = np.full((len(self.langs), len(self.grams) + 1), size, np.int64)
        for r in rows:
            self.places[self.langs.index(r["lang"]), np.searchsorted(self.grams, r["gram"])] = r["place"]

    def closest(self, text: str) -> tuple[str, float]:
        codes, n = np.unique(letter_ngrams(text), return_counts=True)
        if not len(codes) or not self.langs:
            return UNDETERMINED, 0.0
        own = codes[np.argsort(-n, kind="stable")[: self.size]]
        at = np.searchsorted(self.grams, own)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != own] = len(self.grams)
        distance = np.abs(self.places[:, at] - np.arange(len(own))).sum(axis=1)
        best = int(distance.argmin())
        unmatched = (self.size - np.arange(len(own))).sum()
        return self.langs[best], max(0.0, 1 - float(distance[best] / unmatched))


def identify_language(
    docs: DataFrame, profiles: DataFrame, keep: list[str], size: int = PROFILE_SIZE
) -> DataFrame:
    """The ``keep`` columns with ``lang_pred`` and ``score`` for every whole text.

    A text that is missing or has no letter is ``und`` with score 0, as is every
    text where there are no profiles.  Equally close languages: the first by name.
    The score is 1 less the distance's share of what as many n-grams have that are
    in no profile, so it is 0 for a text without any match, however long.
    """
    # one row per language and place: languages x size rows, whatever the corpus holds
    known = _Profiles(profiles.collect(), size)

    def predict(block: Block) -> dict:
        found = [known.closest(t) for t in block.texts()]
        return {"lang_pred": [x[0] for x in found], "score": [x[1] for x in found]}

    return with_text_results(docs, predict, "lang_pred string, score double", keep)


def _held_out():
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1


def language_predictions(spark: SparkSession, location: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = read_documents(spark, location)
    found = identify_language(docs, learn_profiles(docs.where(~_held_out())), ["doc_id"])
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Drop documents that are no prose in any language the labelled ones teach."""
    profiles = learn_profiles(docs)

    def known(own: DataFrame) -> DataFrame:
        found = identify_language(own, profiles, own.columns)
        return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_SCORE))

    return beside_own_columns(docs, {"lang_pred", "score"}, known)
