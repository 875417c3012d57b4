"""Score listings with a model and reshape the scores for downstream consumers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    max_by,
    posexplode,
    transform,
    when,
)

from shelfmark.categories import Categories
from shelfmark.functions import scores
from shelfmark.functions.images import is_usable
from shelfmark.functions.text import has_text, is_non_empty
from shelfmark.models.architectures import IMAGE, PIXEL, TEXT
from shelfmark.models.backbones import network_inputs
from shelfmark.models.model import Model
from shelfmark.operators.listings import usable_backbones, with_image

# Routes in the order they appear in a response.
ROUTES = ("text", "image", "fusion", "error")


def route(text_present: Column, image_present: Column) -> Column:
    """Select the network for a product's available inputs, or 'error' if it has neither text nor an image."""
    return (
        when(text_present & image_present, "fusion")
        .when(text_present, "text")
        .when(image_present, "image")
        .otherwise("error")
    )


def score_text(listings: DataFrame, model: Model) -> DataFrame:
    """Return ``row_id``, ``productid`` and the text network's ``percents``, even for listings with no known terms."""
    documents = model.with_terms(listings).select("row_id", "productid", "terms")
    featurized = model.with_text_features(documents, "row_id")
    percents = model.output_percents(TEXT, col("text_features"))
    return featurized.select("row_id", "productid", percents.alias("percents"))


def score_images(images: DataFrame, model: Model) -> DataFrame:
    """Return ``file_name`` and the image network's ``percents``, which is null if the backbone vector is invalid."""
    backbone = when(is_usable(col("backbone"), model.backbone_width), col("backbone"))
    return images.select(
        "file_name", model.output_percents(IMAGE, backbone).alias("percents")
    )


def score_pixels(images: DataFrame, model: Model, *, prepared: bool) -> DataFrame:
    """Return ``file_name`` and the pixel network's ``percents`` for each valid image."""
    percents = model.output_percents(PIXEL, model.features(PIXEL, col("inputs")))
    return network_inputs(images, prepared=prepared).select(
        "file_name", percents.alias("percents")
    )


def with_fusion_features(documents: DataFrame, model: Model) -> DataFrame:
    """Replace ``terms`` and ``backbone`` with ``features``: hidden text activations followed by image features."""
    fusion_features = concat("text_features", col("backbone").cast("array<double>"))
    featurized = model.with_text_features(documents, "row_id")
    return featurized.withColumn("features", fusion_features).drop(
        "text_features", "backbone"
    )


def score_listings(
    listings: DataFrame, images: DataFrame, model: Model, *, exclusive: bool = False
) -> DataFrame:
    """Score each listing with the network for its ``route``, handling all routes in one pass.

    To match the service, a listing with no image and only one text field gets both a 'text' row and an 'error' row.
    With ``exclusive``, only listings that cannot be scored get an 'error' row.
    """
    has_one_field = is_non_empty(col("designation")) != is_non_empty(col("description"))
    documents = model.with_terms(listings).select(
        "row_id",
        "productid",
        "imageid",
        "terms",
        has_text().alias("has_text"),
        has_one_field.alias("one_field"),
    )
    with_backbones = with_image(
        documents, usable_backbones(images, model.backbone_width), "left"
    )
    routed = with_backbones.withColumn(
        "route", route(col("has_text"), isnotnull("backbone"))
    )
    scored = model.with_routed_percents(
        routed, "row_id", col("has_text"), col("backbone")
    )
    if not exclusive:
        routes = expr(
            "IF(route = 'text' AND one_field, array(route, 'error'), array(route))"
        )
        scored = scored.withColumn("route", explode(routes))
    return scored.select(
        "row_id",
        "route",
        array_position(lit(list(ROUTES)), col("route"))
        .cast("int")
        .alias("route_order"),
        "productid",
        when(col("route") != "error", col("percents")).alias("percents"),
    )


def to_wide(scored: DataFrame, categories: Categories, prefix: str = "") -> DataFrame:
    """Expand ``percents`` into one column per category, named by category code."""
    columns = (
        f"get(percents, {ordinal}) AS `{prefix}{code}`"
        for ordinal, code in enumerate(categories.codes)
    )
    return scored.selectExpr("*", *columns).drop("percents")


def from_wide(wide_scores: DataFrame, categories: Categories) -> DataFrame:
    """Combine the category columns produced by ``to_wide`` back into a ``percents`` array."""
    columns = [f"`{code}`" for code in categories.codes]
    percents = expr(f"nvl2({columns[0]}, array({', '.join(columns)}), NULL)")
    return wide_scores.withColumn("percents", percents).drop(
        *map(str, categories.codes)
    )


def with_percents(score_log: DataFrame) -> DataFrame:
    """Replace raw ``probabilities`` with ``is_valid`` and ``percents``, which is null for invalid scores."""
    is_valid = scores.is_valid(col("probabilities"))
    percents = when(is_valid, transform("probabilities", scores.percentage))
    return score_log.withColumns({"is_valid": is_valid, "percents": percents}).drop(
        "probabilities"
    )


def top_categories(
    score_log: DataFrame, categories: Categories, limit: int
) -> DataFrame:
    """Return the top ``limit`` categories for each valid score, ranking within the row to avoid a shuffle."""
    if limit <= 0:
        raise ValueError("limit must be positive")
    top_ordinals = F.slice(
        scores.ranking(transform("probabilities", scores.percentage)), 1, limit
    )
    valid_scores = score_log.filter(scores.is_valid(col("probabilities")))
    return valid_scores.select(
        "*", posexplode(top_ordinals).alias("place", "ordinal")
    ).select(
        "score_id",
        (col("place") + 1).alias("rank_no"),
        "row_id",
        categories.code_at(col("ordinal")).alias("category_id"),
        categories.name_at(col("ordinal")).alias("category_name"),
        scores.percentage(get("probabilities", "ordinal")).alias("percentage"),
    )


def latest_predictions(score_log: DataFrame, categories: Categories) -> DataFrame:
    """Return the top category from the latest valid score for each model version and listing."""
    probabilities = col("probabilities")
    return (
        score_log.filter(scores.is_valid(probabilities))
        .groupBy("model_version", "row_id")
        .agg(
            F.max("score_id").alias("score_id"),
            categories.code_at(
                max_by(scores.best_ordinal(probabilities), "score_id")
            ).alias("pred_category_id"),
            max_by(array_max(probabilities), "score_id")
            .cast("double")
            .alias("probability"),
        )
    )
