"""Toxicity of documents and of their sentences, learned from document labels.

A label says only that some sentence of a document is toxic, not which.  Each
sentence gets a probability from its words, and a document is toxic unless all
its sentences are harmless (noisy-or).  Fitting the documents' labels under that
rule teaches which words make a sentence toxic.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfeed.llm.shingles import word_hashes
from ledgerfeed.llm.texts import Block, read_documents, with_text_results

#: Labelled documents that the model is fitted on, at most; chosen by a hash of doc_id.
TRAINING_ROWS = 4000
WEIGHTS = 1 << 20
STEPS = 150
PREFIXES = (4, 5, 6, 7)
#: Features are learned from if their log-odds of being in a toxic document are this far above the average.
MIN_LOG_ODDS = np.log(4)
#: The score of a sentence where nothing could be learned: no document is long enough to be toxic by it.
_UNTRAINED = -30.0
_SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


def _sentence_words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of the words, the first one of each sentence, and of each sentence its document's place in the block."""
    # words with a common stem share their beginnings
    hashes, starts, first = word_hashes(block, letters_only=True)
    hashes = np.stack((hashes, *(word_hashes(block, True, n)[0] for n in PREFIXES)), axis=1)
    if not len(hashes):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    doc = np.repeat(np.arange(len(block)), np.diff(first))
    ended = np.cumsum(_SENTENCE_END[block.data])[starts]
    new = np.concatenate(([True], (ended[1:] != ended[:-1]) | (doc[1:] != doc[:-1])))
    sentence = np.flatnonzero(new)
    return (hashes % np.uint64(WEIGHTS)).astype(np.int64).ravel(), sentence * (len(PREFIXES) + 1), doc[sentence]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class NoisyOr:
    """Word weights and a sentence's score without any of them."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def sentences(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        if not len(words):
            return np.empty(0)
        # a sentence that says nothing adds nothing, so harmless texts stay harmless at any length
        total = np.add.reduceat(self.weights[words], first)
        return np.where(total != 0, _sigmoid(total + self.bias), 0)

    def documents(self, scores: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
        return 1 - np.exp(np.bincount(doc, np.log1p(-scores), n)) if len(doc) else np.zeros(n)


def fit_noisy_or(words: list[np.ndarray], sentences: list[np.ndarray], toxic: np.ndarray) -> NoisyOr:
    """Fit document labels by gradient ascent; each document has its words and the first word of each sentence."""
    model = NoisyOr(np.zeros(WEIGHTS), _UNTRAINED)
    if not sum(map(len, words)) or toxic.min() == toxic.max():
        return model
    starts = np.cumsum([0, *map(len, words)])[:-1]
    first = np.concatenate([s + a for s, a in zip(sentences, starts)]).astype(np.int64)
    doc = np.repeat(np.arange(len(words)), list(map(len, sentences)))
    flat = np.concatenate(words)
    sentence = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(flat))))
    # only what toxic documents have clearly more often can point at a sentence
    own = np.unique(flat.astype(np.int64) * len(words) + doc[sentence])
    seen = np.bincount(own // len(words), minlength=WEIGHTS)
    with_label = np.bincount(own // len(words), toxic[own % len(words)], WEIGHTS)
    above = np.log((with_label + 0.5) / (seen - with_label + 0.5)) - np.log(toxic.mean() / (1 - toxic.mean()))
    error = np.sqrt(1 / (with_label + 0.5) + 1 / (seen - with_label + 0.5))
    telling = (with_label >= 3) & (above > np.maximum(MIN_LOG_ODDS, 2 * error))
    sentence, flat = sentence[telling[flat]], flat[telling[flat]]
    if not len(flat):
        return model
    used, flat = np.unique(flat, return_inverse=True)
    fitted, telling = NoisyOr(np.zeros(len(used)), -6.0), np.bincount(sentence, minlength=len(first)) > 0
    speed, bias_speed = np.full(len(used), 1e-3), 1e-3
    for _ in range(STEPS):
        scores = telling * _sigmoid(np.bincount(sentence, fitted.weights[flat], len(first)) + fitted.bias)
        total = np.clip(fitted.documents(scores, doc, len(words)), 1e-9, 1 - 1e-9)
        # how a sentence's score should change, given what its document's label leaves unexplained
        slope = scores * np.where(toxic == 1, (1 - total) / total, -1.0)[doc]
        change = np.bincount(flat, slope[sentence], len(used)) - 0.02 * fitted.weights
        speed += change**2
        fitted.weights += 0.5 * change / np.sqrt(speed)
        bias_speed += slope.sum() ** 2
        fitted.bias = min(fitted.bias + 0.1 * slope.sum() / np.sqrt(bias_speed), -4.0)
    model.weights[used], model.bias = fitted.weights, fitted.bias
    return model


def learn_toxicity(labelled: DataFrame, rows: int = TRAINING_ROWS) -> NoisyOr:
    """Fit a model on up to ``rows`` documents of ``labelled`` (doc_id, text, toxic); rows without a label are skipped."""

    def features(block: Block) -> dict:
        words, first, doc = _sentence_words(block)
        cuts = np.searchsorted(doc, np.arange(len(block) + 1))
        ends = np.append(first, len(words))[cuts]
        return {
            "words": [words[a:b].astype(np.int32) for a, b in zip(ends, ends[1:])],
            "sentences": [(first[a:b] - c).astype(np.int32) for a, b, c in zip(cuts, cuts[1:], ends)],
        }

    ids = labelled.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    chosen = labelled.select("doc_id", "text").join(F.broadcast(ids.dropDuplicates(["doc_id"])), "doc_id")
    found = with_text_results(chosen, features, "words array<int>, sentences array<int>", ["toxic"]).toArrow()
    unpack = lambda name: [np.asarray(x.values, np.int32) for x in found[name]]
    return fit_noisy_or(unpack("words"), unpack("sentences"), found["toxic"].to_numpy()) if len(found) else NoisyOr(np.zeros(WEIGHTS), _UNTRAINED)


def score_toxicity(docs: DataFrame, model: NoisyOr, keep: list[str]) -> DataFrame:
    """The ``keep`` columns, ``score``, and ``sentences``: first byte and score of each sentence of 0.5 or more.

    A missing text, or one without words, scores 0.
    """
    # the weights that are not 0: at most one for each word of the training rows
    used = np.flatnonzero(model.weights)
    shared = docs.sparkSession.sparkContext.broadcast((used, model.weights[used].astype(np.float32), model.bias))

    def score(block: Block) -> dict:
        at, values, bias = shared.value
        weights = np.zeros(WEIGHTS, np.float32)
        weights[at] = values
        own = NoisyOr(weights, bias)
        words, first, doc = _sentence_words(block)
        scores = own.sentences(words, first)
        starts = word_hashes(block, letters_only=True)[1]
        located: list[list] = [[] for _ in range(len(block))]
        for i in np.flatnonzero(scores >= 0.5):
            begin = int(starts[first[i] // (len(PREFIXES) + 1)] - block.offsets[doc[i]])
            located[doc[i]].append({"first_byte": begin, "score": float(scores[i])})
        return {"score": own.documents(scores, doc, len(block)), "sentences": located}

    return with_text_results(docs, score, "score double, sentences array<struct<first_byte:int,score:double>>", keep)


def _held_out():
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = read_documents(spark, location)
    labels = spark.read.parquet(f"{location}/labels.parquet").select("doc_id", "toxic").where(~_held_out())
    ids = labels.where("toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    model = learn_toxicity(docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id"))
    scored = score_toxicity(docs, model, ["doc_id"])
    return scored.select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences"
    )
