"""Jobs that clean product text, compute word counts and vectorize it.

Markup is treated as plain text, matching the production models, unless ``strip_markup`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmark.functions.text import combined_text, remove_numbers, strip_html
from shelfmark.operators import listings, word_stats
from shelfmark.operators.requests import distinct_requests
from shelfmark.operators.tfidf import (
    Vocabulary,
    fit_idf,
    fit_vocabulary,
    count_terms,
    with_terms,
)
from shelfmark.sources.datasets import Dataset
from shelfmark.sources.saved_models import (
    load_vocabulary,
    read_vocabulary,
    write_vocabulary,
)
from shelfmark.sources.storage import Output, materialize
from shelfmark.sources.tables import read_table, spread


def clean_product_text(
    spark: SparkSession, input_dir: str, strip_markup: bool = False
) -> DataFrame:
    """Concatenate each listing's title and description, and remove numbers."""
    combined = _read_listings(spark, input_dir, strip_markup).select(
        "row_id", combined_text().alias("combined")
    )
    return combined.withColumn("cleaned", remove_numbers(col("combined")))


def strip_product_html(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each listing's description as plain text, with HTML tags stripped and entities decoded."""
    return _read_listings(spark, input_dir).select(
        "row_id", strip_html(col("description")).alias("plain_text")
    )


def product_word_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the occurrences of each lowercased word per listing."""
    term_counts = count_terms(
        with_terms(_read_listings(spark, input_dir), stemmed=False)
    ).filter("term IS NOT NULL")
    return term_counts.selectExpr("row_id", "term AS word", "bigint(n_uses) AS n_uses")


def stem_dictionary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map every word in the catalogue to its French stem."""
    return word_stats.stem_dictionary(_read_listings(spark, input_dir))


def stemmed_count_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert each listing to a sparse vector of stem counts over the full catalogue vocabulary."""
    documents = materialize(_read_documents(spark, input_dir))
    return Vocabulary(fit_vocabulary(documents)).count_vectors(documents, "row_id")


def tfidf_fit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strip_markup: bool = False,
) -> DataFrame:
    """Fit the catalogue's stem vocabulary and IDF, save them as JSON under ``vocabulary`` and read them back."""
    output = Output.at(spark, output_dir)
    with output.commit() as folder:
        write_vocabulary(
            fit_vocabulary(_read_documents(spark, input_dir, strip_markup)),
            f"{folder}/vocabulary",
        )
    return read_vocabulary(spark, f"{output.latest()}/vocabulary")


def tfidf_vectors(
    spark: SparkSession, input_dir: str, strip_markup: bool = False
) -> DataFrame:
    """Fit TF-IDF on the catalogue, and return the weight of each stem in each listing."""
    documents = materialize(_read_documents(spark, input_dir, strip_markup))
    vocabulary = Vocabulary(materialize(fit_idf(documents)))
    return vocabulary.weigh(documents, "row_id").select("row_id", "term", "weight")


def tfidf_restored(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Vectorize each request with a saved model's vocabulary and IDF, without refitting."""
    documents = with_terms(_read_request_texts(spark, input_dir)).select(
        "request_id", "terms"
    )
    vectors = load_vocabulary(spark, model_dir or input_dir).vectorize(
        documents, "request_id"
    )
    return vectors.selectExpr(
        "request_id",
        "CAST(vector.indices AS array<int>) AS term_indices",
        "vector.weights AS term_weights",
    )


def tfidf_unstemmed_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit TF-IDF on the catalogue's unstemmed words, and return the word weights for each request."""
    vocabulary = Vocabulary(
        materialize(
            fit_idf(with_terms(_read_listings(spark, input_dir), stemmed=False))
        )
    )
    weighted = vocabulary.weigh(
        with_terms(_read_request_texts(spark, input_dir), stemmed=False), "request_id"
    )
    return weighted.selectExpr("request_id", "term AS word", "weight")


def vocabulary_coverage(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure how much of each day's request text is out of vocabulary for a saved model."""
    vocabulary = load_vocabulary(spark, model_dir or input_dir)
    return word_stats.daily_coverage(
        _read_request_texts(spark, input_dir, "sent_at"), vocabulary
    )


def approx_vocabulary_size(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct word count per category and overall, to size the text model before fitting it."""
    dataset = Dataset.open(spark, input_dir)
    labelled = listings.labelled(dataset.features, dataset.targets, dataset.categories)
    return word_stats.vocabulary_sizes(spread(labelled))


def approx_frequent_words(
    spark: SparkSession, input_dir: str, min_share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Find words with a high approximate document frequency across listings, to select a smaller vocabulary."""
    return word_stats.frequent_words(_read_listings(spark, input_dir), min_share, error)


def _read_listings(
    spark: SparkSession, input_dir: str, strip_markup: bool = False
) -> DataFrame:
    df = spread(Dataset.open(spark, input_dir).features, "row_id")
    if not strip_markup:
        return df
    return df.withColumns(
        {name: strip_html(col(name)) for name in ("designation", "description")}
    )


def _read_documents(
    spark: SparkSession, input_dir: str, strip_markup: bool = False
) -> DataFrame:
    return with_terms(_read_listings(spark, input_dir, strip_markup)).select(
        "row_id", "terms"
    )


def _read_request_texts(
    spark: SparkSession, input_dir: str, *columns: str
) -> DataFrame:
    requests = read_table(spark, input_dir, "predict_requests")
    return spread(
        distinct_requests(requests, "designation", "description", *columns),
        "request_id",
    )
