"""Catalogue word statistics for selecting a vocabulary and monitoring vocabulary drift."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_values,
    posexplode_outer,
    try_divide,
    zeroifnull,
)

from shelfmark.functions.arrow import Batches, map_batches
from shelfmark.functions.columns import SKETCH_BITS, utc_date
from shelfmark.functions.text import combined_text, stem, words
from shelfmark.operators.skew import with_group_aggregates
from shelfmark.operators.tfidf import Vocabulary, with_terms
from shelfmark.sources.storage import materialize


def stem_dictionary(listings: DataFrame) -> DataFrame:
    """Return each distinct ``word`` with its ``stem``, ``n_uses`` and ``n_forms`` (number of words with that stem)."""
    tokens = listings.select(explode(words(combined_text())).alias("word"))
    word_counts = tokens.groupBy("word").agg(F.count("*").alias("n_uses"))
    stemmed = materialize(
        word_counts.select("word", stem(col("word")).alias("stem"), "n_uses")
    )
    return with_group_aggregates(
        stemmed, ["stem"], F.count("*").alias("n_forms"), salt_by="word"
    )


def vocabulary_sizes(labelled: DataFrame) -> DataFrame:
    """Count listings, tokens and approximate distinct words per ``prdtypecode``. A null code marks the grand total.

    Only one small HyperLogLog sketch per task and code is shuffled, rather than the words themselves.
    """
    tokens = labelled.select(
        "prdtypecode", posexplode_outer(words(combined_text())).alias("place", "word")
    )
    by_code = tokens.groupBy("prdtypecode").agg(
        count_if(zeroifnull("place") == 0).alias("n_listings"),
        F.count("word").alias("n_uses"),
        hll_sketch_agg("word", SKETCH_BITS).alias("sketch"),
    )
    overall = by_code.agg(
        zeroifnull(F.sum("n_listings")).alias("n_listings"),
        zeroifnull(F.sum("n_uses")).alias("n_uses"),
        hll_union_agg("sketch").alias("sketch"),
    )
    combined = by_code.unionByName(overall, allowMissingColumns=True)
    return combined.withColumn("approx_words", hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def frequent_words(listings: DataFrame, min_share: float, error: float) -> DataFrame:
    """Return every ``word`` found in at least ``min_share`` of the listings, and none below ``min_share - error``.

    Each batch emits only words that occur in more than an ``error`` fraction of its listings. This avoids
    shuffling the long tail of rare words, and ``approx_listings`` undercounts by at most ``error`` times the
    total number of listings.
    """
    if not 0 <= error < min_share:
        raise ValueError("error must be at least 0 and below min_share")

    def count_frequent_words(batches: Batches) -> Batches:
        for batch in batches:
            counts = pa.RecordBatch.from_struct_array(
                batch["words"].flatten().value_counts()
            )
            yield counts.filter(pc.greater(counts["counts"], error * batch.num_rows))

    distinct_words = listings.select(
        array_distinct(words(combined_text())).alias("words")
    )
    partial_counts = map_batches(
        distinct_words, count_frequent_words, "values string, counts bigint"
    )
    totals = partial_counts.groupBy(col("values").alias("word")).agg(
        F.sum("counts").alias("approx_listings")
    )
    return totals.filter(
        col("approx_listings") >= (min_share - error) * listings.count()
    )


def daily_coverage(requests: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count out-of-vocabulary terms and requests with no known terms per UTC day. Requests must be distinct."""

    def sum_array(counts: Column) -> Column:
        return aggregate(counts, lit(0).cast("bigint"), lambda acc, count: acc + count)

    day = utc_date(col("sent_at")).alias("sent_day")
    n_terms = sum_array(map_values("terms")).alias("n_terms")
    documents = with_terms(requests).select("request_id", day, n_terms, "terms")
    known_counts = vocabulary.with_known(documents, "request_id", "n_uses")
    by_request = known_counts.withColumn(
        "n_unknown", col("n_terms") - sum_array(col("known.n_uses"))
    )
    return by_request.groupBy("sent_day").agg(
        F.count("*").alias("n_requests"),
        F.sum("n_terms").alias("n_terms"),
        F.sum("n_unknown").alias("n_unknown"),
        try_divide(F.sum("n_unknown"), F.sum("n_terms")).alias("unknown_share"),
        count_if(col("n_unknown") == col("n_terms")).alias("n_blind"),
    )
