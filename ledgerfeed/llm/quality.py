"""Document quality from a text classifier and from what its site is like.

The classifier's evidence for single documents is averaged by site and by section
of a site.  A level with few documents says little about itself, so its average is
drawn towards the level above, the more so the fewer documents it has and the less
such levels differ in general (empirical Bayes).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfeed.llm.shingles import word_hashes
from ledgerfeed.llm.texts import Block, read_documents, with_text_results
from ledgerfeed.session import materialize

#: Labelled documents that the classifier is fitted on, at most; chosen by a hash of doc_id.
TRAINING_ROWS = 8000
#: A document is kept unless its probability of being good is below this.
LEAST_QUALITY = 0.5
_TRAITS = "traits array<double>"


def _traits(block: Block) -> dict:
    """Shares of capitals, digits and other signs, word lengths and repetition in each text."""
    data, offsets = block.data, block.offsets
    size = np.maximum(np.diff(offsets), 1)
    share = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[offsets]) / size
    capital = (data >= 65) & (data <= 90)
    digit = (data >= 48) & (data <= 57)
    letter = capital | ((data >= 97) & (data <= 122)) | (data >= 128)
    sign = ~letter & ~digit & (data > 32)
    doubled = np.concatenate(([False], sign[1:] & (data[1:] == data[:-1]))) if len(data) else sign
    hashes, _, first = word_hashes(block)
    words = np.maximum(np.diff(first), 1)
    again = np.concatenate(([False], hashes[1:] == hashes[:-1])) if len(hashes) else np.zeros(0, bool)
    repeated = np.diff(np.concatenate(([0], np.cumsum(again)))[first]) / words
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first, first[1:])]) / words
    columns = [share(capital), share(digit), share(sign), share(doubled), share(data == 10), size / words, np.log(words), repeated]
    columns += [distinct, distinct * np.log(words)]
    columns = np.stack(columns, axis=1)
    return {"traits": list(np.concatenate((columns, np.sqrt(columns[:, :5])), axis=1))}


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the last one without a trait, by Newton's method."""
    x = np.column_stack((x, np.ones(len(x))))
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return weights


def classify_quality(docs: DataFrame, labels: DataFrame, keep: list[str], rows: int = TRAINING_ROWS) -> DataFrame:
    """The ``keep`` columns and ``evidence``, each text's log-odds of being good by its own traits.

    Learned from up to ``rows`` documents with a quality label (doc_id, quality);
    without labels the evidence is 0.
    """
    ids = labels.where("quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    chosen = docs.select("doc_id", "text").join(F.broadcast(ids.dropDuplicates(["doc_id"])), "doc_id")
    known = with_text_results(chosen, _traits, _TRAITS, ["quality"]).toPandas()
    if len(known):
        x = np.stack(known["traits"])
        mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
        weights = fit_logistic((x - mean) / spread, known["quality"].to_numpy())
    else:
        mean, spread, weights = 0.0, 1.0, np.zeros(16)

    def evidence(block: Block) -> dict:
        x = (np.stack(_traits(block)["traits"]) - mean) / spread
        return {"evidence": np.clip(np.nan_to_num(x @ weights[:-1] + weights[-1]), -12, 12)}

    return with_text_results(docs, evidence, "evidence double", keep)


def site_quality(scored: DataFrame, levels: list[str]) -> DataFrame:
    """Add ``prior``, the log-odds for a document's site, and ``quality``, the probability with both.

    ``levels`` are columns from the site down to its smallest part; missing values
    make a site of their own.  ``scored`` needs ``evidence``.
    """
    good = 1 / (1 + F.exp(-F.col("evidence")))
    odds = lambda p: F.log(p / (1 - p))
    bounded = lambda p: F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), p))
    # sums per smallest part are all that the levels above need
    parts = scored.groupBy(*levels).agg(F.count("*").alias("n"), F.sum(good).alias("good"))
    whole = parts.agg(F.coalesce(F.sum("good") / F.sum("n"), F.lit(0.5)).alias("mean")).first()["mean"]
    whole = min(max(whole, 1e-4), 1 - 1e-4)
    above, path = parts.withColumn("posterior", F.lit(whole)), []
    for level in levels:
        path.append(level)
        groups = above.groupBy(*path).agg(F.sum("n").alias("_n"), F.sum("good").alias("_good"), F.first("posterior").alias("_above"))
        # documents that the level above counts for: few if such groups truly differ, many if only by chance
        spread = groups.agg(
            F.sum(F.pow(F.col("_good") - F.col("_n") * F.col("_above"), 2) - F.col("_n") * F.col("_above") * (1 - F.col("_above"))).alias("between"),
            F.sum(F.col("_n") * (F.col("_n") - 1)).alias("pairs"),
        ).first()
        between = (spread["between"] or 0) / max(spread["pairs"] or 0, 1)
        strength = min(max(whole * (1 - whole) / max(between, 1e-9) - 1, 1.0), 1e6)
        posterior = (F.col("_good") + strength * F.col("_above")) / (F.col("_n") + strength)
        groups = groups.select(*[F.col(c).alias(f"_{c}_key") for c in path], bounded(posterior).alias("_posterior"))
        same = [above[c].eqNullSafe(groups[f"_{c}_key"]) for c in path]
        above = above.join(groups, same).select(*levels, "n", "good", F.col("_posterior").alias("posterior"))
    sites = above.select(*[F.col(c).alias(f"_{c}_key") for c in levels], odds(F.col("posterior")).alias("prior"))
    # written, so that the planner knows their size: few enough sites are broadcast, and no large one is gathered
    sites = materialize(sites, "sites")
    joined = scored.join(sites, [scored[c].eqNullSafe(sites[f"_{c}_key"]) for c in levels])
    total = F.col("evidence") + F.col("prior") - float(np.log(whole / (1 - whole)))
    return joined.select(*scored.columns, "prior", (1 / (1 + F.exp(-total))).alias("quality"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality of every document by its text, its source and the source's part in its language."""
    docs, labels = read_documents(spark, location), spark.read.parquet(f"{location}/labels.parquet")
    # every level of the sites reads the evidence again
    evidence = materialize(classify_quality(docs, labels, ["doc_id", "source", "lang"]), "evidence")
    rated = site_quality(evidence, ["source", "lang"])
    return rated.withColumn("kept", F.col("quality") >= LEAST_QUALITY)
