"""Join listings to their targets and images, and check consistency across the three tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_insert,
    array_repeat,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    when,
)

from shelfmark.categories import N_CATEGORIES, Categories
from shelfmark.functions.columns import ratio_or_zero
from shelfmark.functions.images import image_file_name, is_sound, is_usable
from shelfmark.models.network import LABEL_SMOOTHING
from shelfmark.operators.skew import join_salted, look_up
from shelfmark.sources.storage import materialize


def labelled(
    features: DataFrame, targets: DataFrame, categories: Categories
) -> DataFrame:
    """Return the listings whose target is a known category, with their ``prdtypecode``."""
    known_targets = targets.filter(categories.contains(col("prdtypecode")))
    return features.drop("split_name").join(known_targets, "row_id")


def unlabelled(
    features: DataFrame, targets: DataFrame, categories: Categories
) -> DataFrame:
    """Return ``row_id`` and ``prdtypecode`` for listings whose target is missing or not a known category."""
    listing_codes = features.select("row_id").join(
        targets.select("row_id", "prdtypecode"), "row_id", "left"
    )
    return listing_codes.filter(~categories.contains(col("prdtypecode")))


def with_file_name(listings: DataFrame) -> DataFrame:
    """Add each listing's image ``file_name``, which is null if the image id or product id is missing."""
    return listings.withColumn(
        "file_name", image_file_name(col("imageid"), col("productid"))
    )


def with_image(listings: DataFrame, images: DataFrame, how: str = "inner") -> DataFrame:
    """Join listings to their images. The join is salted because many listings may share an image or have none."""
    return join_salted(
        with_file_name(listings), images, "file_name", how, salt_by="row_id"
    ).drop("file_name")


def select_pictures_by_name(images: DataFrame, files: DataFrame) -> DataFrame:
    """Return the images listed in ``files``, with the columns of ``files`` added.

    ``files`` is first semi-joined on file name alone. The few rows that match a chunk of images are then
    broadcast to avoid shuffling pixel data.
    """
    matched_files = materialize(
        files.join(images.select("file_name"), "file_name", "semi")
    )
    return look_up(images, matched_files, "file_name", salt_by="file_name")


def usable_backbones(images: DataFrame, feature_dim: int) -> DataFrame:
    """Return ``file_name`` and ``backbone`` for images whose backbone features are valid model input."""
    return images.select("file_name", "backbone").filter(
        is_usable(col("backbone"), feature_dim)
    )


def distinct_file_names(listings: DataFrame) -> DataFrame:
    """Return the distinct ``file_name`` values referenced by the listings."""
    return with_file_name(listings).select("file_name").distinct()


def first_listing_per_file(listings: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``file_name``, keeping ``columns`` from the listing with the lowest row id."""
    listing_files = with_file_name(listings).filter("file_name IS NOT NULL")
    return listing_files.groupBy("file_name").agg(
        *(min_by(name, "row_id").alias(name) for name in columns)
    )


def apply_target_corrections(
    features: DataFrame, targets: DataFrame, feedback: DataFrame, categories: Categories
) -> DataFrame:
    """Override manually labelled targets with each product's latest known category from seller feedback."""
    latest_feedback = (
        feedback.filter(categories.contains(col("real_category_id")))
        .groupBy(col("product_id").alias("productid"))
        .agg(max_by("real_category_id", "feedback_id").alias("corrected"))
    )
    corrections = join_salted(
        features.select("row_id", "productid"),
        latest_feedback,
        "productid",
        "inner",
        salt_by="row_id",
    )
    manual_labels = labelled(features.select("row_id"), targets, categories)
    return corrections.join(manual_labels, "row_id", "full").select(
        "row_id",
        coalesce("corrected", "prdtypecode").alias("prdtypecode"),
        when(isnull("corrected"), "target").otherwise("feedback").alias("label_source"),
    )


def class_distribution(targets: DataFrame, categories: Categories) -> DataFrame:
    """Return the row count and share per category code, including unused categories and unknown or null codes."""
    zero_counts = categories.table(targets.sparkSession).selectExpr(
        "category_id AS prdtypecode", "0 AS n_rows"
    )
    grouped = (
        targets.selectExpr("prdtypecode", "1 AS n_rows")
        .union(zero_counts)
        .groupBy("prdtypecode")
    )
    ordinal = categories.ordinal_of(col("prdtypecode"))
    return grouped.agg(
        ordinal.alias("ordinal"),
        categories.name_at(ordinal).alias("category_name"),
        F.sum("n_rows").alias("n_rows"),
        ratio_or_zero(F.sum("n_rows"), lit(targets.count())).alias("share"),
    )


def encode_targets(targets: DataFrame, categories: Categories) -> DataFrame:
    """Encode known targets as ``ordinal``, ``one_hot`` and ``smoothed``, and decode the ordinal to ``category_id``."""
    ordinal = col("ordinal")

    def build_label_vector(off_value: float, on_value: float) -> Column:
        return array_insert(
            array_repeat(lit(off_value), N_CATEGORIES - 1), ordinal + 1, on_value
        )

    smoothing_per_class = LABEL_SMOOTHING / N_CATEGORIES
    known_targets = targets.withColumn(
        "ordinal", categories.ordinal_of(col("prdtypecode"))
    ).filter(ordinal.isNotNull())
    return known_targets.select(
        "row_id",
        "ordinal",
        build_label_vector(0.0, 1.0).alias("one_hot"),
        build_label_vector(
            smoothing_per_class, 1 - LABEL_SMOOTHING + smoothing_per_class
        ).alias("smoothed"),
        categories.code_at(ordinal).alias("category_id"),
    )


def find_data_quality_issues(
    features: DataFrame, targets: DataFrame, images: DataFrame, categories: Categories
) -> DataFrame:
    """Return one row per ``problem`` and ``subject`` (a row id, or the file name of an orphaned image)."""
    listing_ids = features.select("row_id", "productid", "imageid")
    image_status = with_image(
        listing_ids, images.select("file_name", is_sound().alias("is_sound")), "left"
    )
    product_listings = listing_ids.filter("productid IS NOT NULL")
    first_listings = product_listings.groupBy("productid").agg(
        F.min("row_id").alias("row_id")
    )
    checks = [
        (listing_ids.join(targets, "row_id", "anti"), lit("no_target"), "row_id"),
        (targets.join(listing_ids, "row_id", "anti"), lit("no_features"), "row_id"),
        (
            targets.filter(~categories.contains(col("prdtypecode"))),
            lit("bad_code"),
            "row_id",
        ),
        (
            image_status.filter("is_sound IS NOT TRUE"),
            expr("nvl2(is_sound, 'bad_image', 'no_image')"),
            "row_id",
        ),
        (
            product_listings.join(first_listings, "row_id", "anti"),
            lit("relisted"),
            "row_id",
        ),
        (
            images.join(distinct_file_names(listing_ids), "file_name", "anti"),
            lit("stray_image"),
            "file_name",
        ),
    ]
    issue_dfs = (
        failed_rows.select(
            problem.alias("problem"), col(subject_col).cast("string").alias("subject")
        )
        for failed_rows, problem, subject_col in checks
    )
    return reduce(DataFrame.union, issue_dfs)
