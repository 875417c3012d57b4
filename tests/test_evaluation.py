"""Tests for rounding, approximate quantiles and report output in the model evaluation jobs."""

from collections import defaultdict

import numpy as np
import pandas as pd

from shelfmark.plans import evaluation
from tests.support.awkward import CATEGORY_CODES
from tests.support.compare import assert_rows, index_by_key
from tests.support.tables import list_commits, load, write_tables, read_output_table


def test_confusion_matrix_shares_use_exact_half_even_rounding(spark, tmp_path):
    predictions = [0] * 1 + [1] * 3 + [2] * 29 + [3] * 167
    scores = [
        {"model_version": "1.0", "row_id": 1, "probabilities": np.eye(27)[label]}
        for label in predictions
    ]
    input_dir = write_tables(
        tmp_path,
        model_scores=scores,
        product_targets=[{"row_id": 1, "prdtypecode": 10}],
    )
    matrix_df = (
        evaluation.confusion_matrix(spark, input_dir)
        .where("real_category_id = 10")
        .select("n_cases", "share")
    )
    assert_rows(matrix_df, [(1, 0.0), (3, 0.02), (29, 0.14), (167, 0.84)])


def test_confidence_quantiles_are_within_rank_error_bound(spark, input_dir):
    confidences = defaultdict(list)
    for row in load(input_dir, "model_scores"):
        probabilities = row["probabilities"] or []
        if len(probabilities) == 27 and all(
            value is not None and 0 <= value <= 1 for value in probabilities
        ):
            confidences[row["model_version"]].append(max(probabilities))
    estimates = index_by_key(
        evaluation.approx_confidence_quantiles(spark, input_dir), "model_version"
    )
    assert estimates.keys() == confidences.keys()
    for version, row in estimates.items():
        scores = np.array(confidences[version])
        assert row["n_scores"] == len(scores)
        for quantile, value in (
            (0.1, row["p10"]),
            (0.5, row["p50"]),
            (0.9, row["p90"]),
        ):
            assert (
                value in scores
                and np.mean(scores < value) - 0.01
                <= quantile
                <= np.mean(scores <= value) + 0.01
            )


def test_writes_one_report_per_model_version(spark, supplied_dir, output_dir):
    report = evaluation.classification_report(
        spark, supplied_dir, output_dir
    ).toPandas()
    for version, version_report in report.groupby("model_version"):
        (part_file,) = list_commits(output_dir)[0].glob(
            f"reports/version={version}/*.csv"
        )
        assert sorted(pd.read_csv(part_file)["report_line"]) == sorted(
            version_report["report_line"]
        )
