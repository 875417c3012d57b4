"""Tests for listing scores and prediction responses against row-by-row reference inference."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from shelfmark.operators import scoring as operators
from shelfmark.sources.datasets import Dataset
from shelfmark.sources.saved_models import load_model, save_model
from shelfmark.streaming.requests import stream_answer_requests
from tests.support import awkward, plain
from tests.support.compare import assert_rows, records
from tests.support.files import read_channel_count
from tests.support.tables import load

UUID_PATTERN = "[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def get_expected_outcome(request):
    if request["upload"] is not None:
        if request["upload_name"] is None or request["upload_name"].split(".")[
            -1
        ] not in ("jpg", "jpeg"):
            return "bad_extension"
        if read_channel_count(request["upload"]) is None:
            return "unreadable"
        if read_channel_count(request["upload"]) != 3:
            return "not_rgb"
    if request["result_limit"] is not None and request["result_limit"] <= 0:
        return "bad_limit"
    return (
        "ok"
        if request["upload"] or request["designation"] or request["description"]
        else "no_data"
    )


def answers(folder, apply_limit=True):
    model = plain.StoredModel(folder)
    for request in plain.distinct(load(folder, "predict_requests"), "request_id"):
        outcome = get_expected_outcome(request)
        if (
            outcome == "ok"
            and request["upload"]
            and not plain.is_usable(request["backbone"])
        ):
            outcome = "no_features"
        if outcome != "ok":
            yield request["request_id"], outcome, None, None, None
            continue
        has_text = request["designation"] or request["description"]
        route = "text" if not request["upload"] else "fusion" if has_text else "image"
        scores = zip(
            awkward.CATEGORY_CODES, model.percents(route, request, request["backbone"])
        )
        top_scores = sorted(scores, key=lambda pair: -pair[1])[
            : request["result_limit"] if apply_limit else None
        ]
        yield request["request_id"], "ok", route, *zip(*top_scores)


def compute_expected_scores(folder):
    model = plain.StoredModel(folder)
    backbones = plain.load_valid_backbones(folder)
    for row in load(folder, "product_features"):
        backbone = backbones.get(plain.file_name(row))
        text_fields = [row["designation"], row["description"]]
        route_conditions = {
            "text": any(text_fields) and not backbone,
            "image": backbone and not any(text_fields),
            "fusion": backbone and any(text_fields),
            "error": not backbone and not all(text_fields),
        }
        for order, route in enumerate(route_conditions, 1):
            if route_conditions[route]:
                percents = (
                    None if route == "error" else model.percents(route, row, backbone)
                )
                yield row["row_id"], route, order, row["productid"], percents


def test_model_too_large_to_broadcast_matches_reference_after_save_and_load(
    spark, awkward_dir, output_dir
):
    save_model(spark, output_dir, load_model(spark, awkward_dir, max_weights=0))
    model = load_model(spark, output_dir, max_weights=0)
    dataset = Dataset.open(spark, awkward_dir)
    assert len(model.layers["text_hidden"]) == 1
    assert_rows(
        operators.score_listings(dataset.features, dataset.images, model),
        compute_expected_scores(awkward_dir),
    )


def test_stream_answers_each_request_once_and_matches_batch(spark, input_dir):
    assert_rows(stream_answer_requests(spark, input_dir), answers(input_dir))
