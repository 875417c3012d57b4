"""Evaluate predictions against ground-truth categories.

Reports are built from confusion matrix cells: ``model_version``, ``real_category_id``, ``pred_category_id`` and
``n_cases``. Computing the cells is the only step that scans every row, and it uses map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    array_union,
    avg,
    bround,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    percentile_approx,
    rint,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from shelfmark.categories import N_CATEGORIES, Categories
from shelfmark.functions import scores
from shelfmark.functions.columns import ratio_or_zero
from shelfmark.operators.skew import join_salted

_CATEGORY_COLUMNS = ("real_category_id", "pred_category_id")
_METRICS = ("precision", "recall", "f1")


def count_scored_cases(
    score_log: DataFrame, targets: DataFrame, categories: Categories
) -> DataFrame:
    """Count scores (``n_scores``) by model version, listing, ``pred_category_id`` and ``real_category_id``.

    The predicted category is null for invalid scores, and the true category is null without a known target.
    Scores are aggregated before the join so that frequently scored listings do not skew it.
    """
    probabilities = col("probabilities")
    predicted = when(
        scores.is_valid(probabilities),
        categories.code_at(scores.best_ordinal(probabilities)),
    )
    grouped = score_log.groupBy(
        "model_version", "row_id", predicted.alias("pred_category_id")
    )
    return grouped.agg(count("*").alias("n_scores")).join(
        _known_targets(targets, categories), "row_id", "left"
    )


def count_confusion_cells(cases: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Count cases per confusion matrix cell, skipping null categories and optionally weighting by ``weight_col``."""
    n_cases = F.sum(weight_col) if weight_col else count("*")
    return (
        cases.dropna(subset=_CATEGORY_COLUMNS)
        .groupBy("model_version", *_CATEGORY_COLUMNS)
        .agg(n_cases.alias("n_cases"))
    )


def accuracy(scored_cases: DataFrame) -> DataFrame:
    """Return evaluated, skipped and correct counts per model version, plus accuracy (null if there are no cases)."""
    is_correct = col("real_category_id") == col("pred_category_id")
    n_cases = _sum_if("n_scores", is_correct.isNotNull())
    n_correct = _sum_if("n_scores", is_correct)
    return scored_cases.groupBy("model_version").agg(
        n_cases.alias("n_cases"),
        _sum_if("n_scores", is_correct.isNull()).alias("n_skipped"),
        n_correct.alias("n_correct"),
        try_divide(n_correct, n_cases).alias("accuracy"),
    )


def per_class_metrics(cells: DataFrame) -> DataFrame:
    """Return counts, metrics and the top misclassification per model version and true or predicted ``category_id``."""
    class_cells = cells.withColumn(
        "category_id", explode(array_distinct(array(*_CATEGORY_COLUMNS)))
    )
    is_actual, is_predicted = (
        col("category_id") == col(name) for name in _CATEGORY_COLUMNS
    )
    support = _sum_if("n_cases", is_actual)
    n_predicted = _sum_if("n_cases", is_predicted)
    true_positives = _sum_if("n_cases", is_actual & is_predicted)
    misclassification = when(~is_predicted, struct(-col("n_cases"), "pred_category_id"))
    return class_cells.groupBy("model_version", "category_id").agg(
        support.alias("support"),
        n_predicted.alias("n_predicted"),
        ratio_or_zero(true_positives, n_predicted).alias("precision"),
        ratio_or_zero(true_positives, support).alias("recall"),
        (2 * true_positives / (support + n_predicted)).alias("f1"),
        F.min(misclassification)["pred_category_id"].alias("mistaken_for"),
    )


def classification_report(cells: DataFrame) -> DataFrame:
    """Return a ``report_line`` per category, then 'macro avg', 'weighted avg' and 'accuracy', for each model version.

    ``cells`` must contain only known categories, which limits the collected list to 27 rows per version.
    """
    total_support = F.sum("support")

    def build_report_row(
        label: Column, metric_values: list[Column], n_cases: Column
    ) -> Column:
        metric_cols = (
            value.cast("double").alias(metric)
            for metric, value in zip(_METRICS, metric_values)
        )
        return struct(
            label.alias("report_line"), *metric_cols, n_cases.alias("support")
        )

    weighted_averages = [
        F.sum(col(name) * col("support")) / total_support for name in _METRICS
    ]
    overall_accuracy = F.sum(rint(col("recall") * col("support"))) / total_support
    class_row = build_report_row(
        col("category_id").cast("string"),
        [col(name) for name in _METRICS],
        col("support"),
    )
    summary_rows = array(
        build_report_row(
            lit("macro avg"), [avg(name) for name in _METRICS], total_support
        ),
        build_report_row(lit("weighted avg"), weighted_averages, total_support),
        build_report_row(
            lit("accuracy"), [lit(None), lit(None), overall_accuracy], total_support
        ),
    )
    report_rows = concat(collect_list(class_row), summary_rows).alias("lines")
    return (
        per_class_metrics(cells)
        .groupBy("model_version")
        .agg(report_rows)
        .select("model_version", inline("lines"))
    )


def confusion_matrix(cells: DataFrame) -> DataFrame:
    """Return the dense confusion matrix per model version, with each cell's ``share`` of its true category.

    ``cells`` must contain only known categories, which limits the collected list to 27 x 27 cells per version.
    """
    cell = expr(
        "named_struct('real', real_category_id, 'pred', pred_category_id, 'n', n_cases)"
    )
    return (
        cells.groupBy("model_version")
        .agg(collect_list(cell).alias("cells"))
        .withColumn("codes", array_union("cells.real", "cells.pred"))
        .withColumn("real_category_id", explode("codes"))
        .withColumn(
            "cells", expr("filter(cells, cell -> cell.real = real_category_id)")
        )
        .withColumn("n_real", expr("aggregate(cells.n, 0L, (total, n) -> total + n)"))
        .withColumn("pred_category_id", explode("codes"))
        .withColumn(
            "n_cases",
            expr("zeroifnull(map_from_arrays(cells.pred, cells.n)[pred_category_id])"),
        )
        .withColumn("share", _rounded_ratio(col("n_cases"), greatest("n_real", lit(1))))
        .select(
            "model_version", "real_category_id", "pred_category_id", "n_cases", "share"
        )
    )


def top_k_accuracy(
    score_log: DataFrame, targets: DataFrame, categories: Categories
) -> DataFrame:
    """Return how often the target is in the top ``k`` predictions, per model version and ``k`` from 1 to 27."""
    labelled_scores = join_salted(
        score_log,
        _known_targets(targets, categories),
        "row_id",
        "inner",
        salt_by="score_id",
    )
    valid_scores = labelled_scores.filter(scores.is_valid(col("probabilities")))
    ranked_ordinals = scores.ranking(transform("probabilities", scores.percentage))
    target_rank = array_position(
        ranked_ordinals, categories.ordinal_of(col("real_category_id"))
    )
    rank_counts = valid_scores.groupBy(
        "model_version", target_rank.alias("rank_no")
    ).count()
    n_hits = _sum_if("count", col("rank_no") <= col("k"))
    return (
        rank_counts.withColumn("k", explode(sequence(lit(1), lit(N_CATEGORIES))))
        .groupBy("model_version", "k")
        .agg(
            F.sum("count").alias("n_cases"),
            n_hits.alias("n_hits"),
            (n_hits / F.sum("count")).alias("hit_rate"),
        )
    )


def compare_versions(
    predictions: DataFrame, targets: DataFrame, categories: Categories
) -> DataFrame:
    """Compare agreement and accuracy for each pair of model versions on the listings that both predicted.

    ``predictions`` must have one row per version and listing. Each listing is reduced to an error pattern that
    records which versions were correct and which made the same error. Listings are aggregated by pattern, so
    only distinct patterns are exploded into version pairs.
    """
    prediction = expr(
        "named_struct('version', model_version, 'guess', pred_category_id)"
    )
    by_listing = predictions.groupBy("row_id").agg(
        sort_array(collect_list(prediction)).alias("verdicts")
    )
    predicted = col("verdicts.guess")
    actual = col("real_category_id")
    # Encode a correct prediction as 0 and an error as the 1-based position of the first version that made it.
    errors = transform(
        predicted,
        lambda pred: when(pred == actual, 0).otherwise(array_position(predicted, pred)),
    )
    pattern_counts = (
        by_listing.join(_known_targets(targets, categories), "row_id")
        .groupBy(col("verdicts.version").alias("versions"), errors.alias("mistakes"))
        .count()
    )
    version_pairs = (
        pattern_counts.selectExpr("*", "posexplode(versions) AS (place_b, version_b)")
        .selectExpr(
            "*", "posexplode(slice(versions, 1, place_b)) AS (place_a, version_a)"
        )
        .selectExpr(
            "version_a",
            "version_b",
            "mistakes[place_a] AS a",
            "mistakes[place_b] AS b",
            "count",
        )
    )
    conditions = {
        "n_shared": "true",
        "n_agree": "a = b",
        "n_both_right": "a = 0 AND b = 0",
        "n_only_a": "a = 0 AND b != 0",
        "n_only_b": "a != 0 AND b = 0",
    }
    totals = (
        _sum_if("count", expr(condition)).alias(name)
        for name, condition in conditions.items()
    )
    comparison = version_pairs.groupBy("version_a", "version_b").agg(*totals)
    return comparison.withColumn(
        "accuracy_gain", expr("(n_only_b - n_only_a) / n_shared")
    )


def confidence_quantiles(score_log: DataFrame) -> DataFrame:
    """Return the valid score count and approximate p10, p50 and p90 of the top probability per model version."""
    confidence = array_max("probabilities").cast("double")
    return (
        score_log.filter(scores.is_valid(col("probabilities")))
        .groupBy("model_version")
        .agg(
            count("*").alias("n_scores"),
            percentile_approx(confidence, [0.1, 0.5, 0.9], 2000).alias("at"),
        )
        .selectExpr(
            "model_version", "n_scores", "at[0] AS p10", "at[1] AS p50", "at[2] AS p90"
        )
    )


def _known_targets(targets: DataFrame, categories: Categories) -> DataFrame:
    known_targets = targets.filter(categories.contains(col("prdtypecode")))
    return known_targets.select("row_id", col("prdtypecode").alias("real_category_id"))


def _sum_if(count_col: str, condition: Column) -> Column:
    return F.sum(when(condition, col(count_col)).otherwise(0))


def _rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio rounded half to even to two places, using decimal arithmetic so that ties are exact."""
    return bround(
        numerator.cast("decimal(18,0)") / denominator.cast("decimal(18,0)"), 2
    ).cast("double")
