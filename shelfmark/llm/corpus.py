"""Shared helpers for reading and selecting from corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from shelfmark.errors import MissingDataError
from shelfmark.functions.columns import empty_if_null
from shelfmark.sources.tables import has_table


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    if not has_table(spark, corpus_dir, name):
        raise MissingDataError(f"{corpus_dir} lacks {name}.parquet")
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return empty_if_null(col(column).cast("string"))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` (empty if null), so extra columns cannot collide with an operator's own."""
    return documents.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``n``; tied rows are all kept or all dropped.

    The cutoff comes from the histogram of ``n``, which has fewer than sqrt(2 * sum(n)) entries, so no global sort
    is needed. ``counts`` is read twice and should be materialized.
    """
    cumulative_rows = 0
    for n, n_rows in sorted(counts.groupBy("n").count().collect(), reverse=True):
        cumulative_rows += n_rows
        if cumulative_rows > limit:
            return counts.filter(col("n") > n)
    return counts
