"""Preparing a corpus for training, from raw documents to token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerfeed.llm.decontamination import drop_contaminated
from ledgerfeed.llm.language import keep_known_languages
from ledgerfeed.llm.near_duplicates import drop_near_duplicates
from ledgerfeed.llm.repeats import drop_repeated_passages
from ledgerfeed.llm.texts import read_documents
from ledgerfeed.llm.tokens import encode_documents, read_definition
from ledgerfeed.session import materialize


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus itself teaches."""
    return keep_known_languages(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that earlier documents have."""
    return drop_repeated_passages(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no notable part of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return encode_documents(docs, read_definition(), ["doc_id", "lang", "source"])


STAGES = [
    ("known_languages", known_languages),
    ("without_near_duplicates", without_near_duplicates),
    ("without_repeats", without_repeats),
    ("without_benchmark", without_benchmark),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents at ``sf_dir``; each stage's result is written and read again."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
