"""Preprocessing pipeline that turns raw documents into tokenized training data.

Each stage consumes the full output of the previous one. Filters return a subset of their input rows with the same
schema, and are fitted on that input and the ``labels`` and ``benchmark`` tables in ``sf_dir``. Null and empty
texts are dropped in the first stage and duplicate rows in the third. Every stage accepts an empty DataFrame and
processes very long texts without truncation. Filters preserve extra columns regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm.corpus import read_corpus_table
from shelfmark.llm.decontamination import decontaminate
from shelfmark.llm.jaccard_join import drop_near_duplicates
from shelfmark.llm.jobs import (
    fit_quality_model,
    tokenize_with_digests,
    fit_toxicity_model,
)
from shelfmark.llm.quality import drop_low_quality
from shelfmark.llm.toxicity import drop_toxic
from shelfmark.sources.storage import materialize_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or classified as low quality. Null text counts as short."""
    return drop_low_quality(docs, fit_quality_model(docs, sf_dir))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null text is scored as an empty string."""
    return drop_toxic(docs, fit_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group. Texts without words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts without words are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. Null text yields no tokens."""
    return tokenize_with_digests(docs)


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
