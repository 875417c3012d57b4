"""Jobs that evaluate each model version's logged scores against the targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmark.categories import Categories
from shelfmark.functions.columns import safe_folder_name
from shelfmark.operators import evaluation, scoring
from shelfmark.sources.csv import csv_writer
from shelfmark.sources.storage import Output, materialize
from shelfmark.sources.tables import read_categories, read_table, spread


def model_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model version's accuracy and the number of scores that could not be evaluated."""
    return evaluation.accuracy(
        evaluation.count_scored_cases(*_read_inputs(spark, input_dir))
    )


def classification_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute per-category and overall precision, recall and F1, and write one report per version to ``reports``."""
    report = materialize(
        evaluation.classification_report(_load_confusion_cells(spark, input_dir))
    )
    versioned_report = report.withColumn(
        "version", safe_folder_name(col("model_version"))
    )
    Output.at(spark, output_dir).publish(
        {"reports": csv_writer(versioned_report, "version")}
    )
    return report


def confusion_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model version's confusion matrix, as raw counts and normalized by true category."""
    return evaluation.confusion_matrix(_load_confusion_cells(spark, input_dir))


def top_k_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute top-k accuracy for every value of k that a caller can request."""
    scores, targets, categories = _read_inputs(spark, input_dir)
    return evaluation.top_k_accuracy(spread(scores, "score_id"), targets, categories)


def compare_model_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare model versions pairwise on the listings scored by both."""
    scores, targets, categories = _read_inputs(spark, input_dir)
    return evaluation.compare_versions(
        scoring.latest_predictions(scores, categories), targets, categories
    )


def approx_confidence_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate quantiles of confidence (the highest predicted probability) per model version."""
    return evaluation.confidence_quantiles(read_table(spark, input_dir, "model_scores"))


def _read_inputs(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame, Categories]:
    scores, targets = (
        read_table(spark, input_dir, name)
        for name in ("model_scores", "product_targets")
    )
    return scores, targets, read_categories(spark, input_dir)


def _load_confusion_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    return evaluation.count_confusion_cells(
        evaluation.count_scored_cases(*_read_inputs(spark, input_dir)), "n_scores"
    )
