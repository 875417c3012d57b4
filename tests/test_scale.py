"""Tests for the query plan properties that jobs rely on at scale."""

import re
import resource

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    spark_partition_id,
    timestamp_seconds,
    zeroifnull,
)
from shelfmark.jobs import get_all_jobs
from shelfmark.operators import listings, pictures
from shelfmark.operators.as_of import with_next_event
from shelfmark.operators.numbering import number_rows
from shelfmark.operators.skew import join_salted, with_group_aggregates
from shelfmark.session import session_defaults
from shelfmark.sources.datasets import Dataset
from shelfmark.sources.storage import materialize
from shelfmark.sources.tables import read_table
from tests.support.failures import inject_task_failures

# Shuffle small tables as if they were large, and disable Spark's adaptive skew handling.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}
N_ROWS = 120_000


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(df):
    partition_sizes_df = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    return partition_sizes_df.agg(F.max("count")).first()[0] / N_ROWS


@pytest.fixture
def hot_rows(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0 and a third have a null key."""
    with session_defaults(spark, LARGE_SCALE_SETTINGS):
        yield spark.range(N_ROWS, numPartitions=16).selectExpr(
            "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
        )


def test_group_aggregates_avoid_partition_skew(hot_rows):
    counts_df = with_group_aggregates(
        hot_rows, ["key"], count("*").alias("n"), salt_by="id"
    )
    assert dict(counts_df.groupBy("n").count().collect()) == {
        1: N_ROWS // 3,
        N_ROWS // 3: 2 * N_ROWS // 3,
    }
    assert get_max_partition_fraction(counts_df) < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_join_matches_unsalted_join_and_avoids_skew(spark, hot_rows, how):
    lookup_df = spark.range(0, N_ROWS, 2).selectExpr("id AS key", "-id AS value")
    salted_df = join_salted(hot_rows, lookup_df, "key", how, salt_by="id")
    unsalted_df = hot_rows.join(lookup_df, "key", how)
    assert salted_df.toArrow().sort_by("id").equals(unsalted_df.toArrow().sort_by("id"))
    assert (
        get_max_partition_fraction(salted_df)
        < 0.25
        < 1 / 3
        <= get_max_partition_fraction(unsalted_df)
    )


def test_key_with_half_a_percent_of_rows_is_salted(spark, hot_rows):
    df = spark.range(2_000_000, numPartitions=8).selectExpr(
        "id", "IF(id % 200 = 0, -1, id) AS key"
    )
    joined_df = join_salted(
        df, spark.range(-1, 0).toDF("key"), "key", "inner", salt_by="id"
    )
    assert joined_df.select(spark_partition_id()).distinct().count() >= 6


def test_selecting_images_by_name_does_not_shuffle_pixels(spark, awkward_dir, hot_rows):
    dataset = Dataset.open(spark, awkward_dir)
    plan = get_physical_plan(
        listings.select_pictures_by_name(
            dataset.images, listings.distinct_file_names(dataset.features)
        )
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_as_of_join_matches_hot_key_across_time_buckets_and_partitions(spark, hot_rows):
    df = hot_rows.withColumn("at", timestamp_seconds("id"))
    events_df = spark.range(0, 100_001, 5_000).selectExpr(
        "0L AS key", "timestamp_seconds(id) AS at", "id AS number"
    )
    joined_df = with_next_event(
        df, events_df.union(events_df.withColumn("number", lit(10**6))), "key", "at"
    )
    expected = "IF(key = 0 AND id <= 100000, ceil(id / 5000) * 5000, NULL)"
    assert joined_df.where(f"event.number <=> {expected}").count() == N_ROWS
    assert get_max_partition_fraction(materialize(joined_df)) < 0.25


def test_map_pictures_does_not_accumulate_output_in_memory(spark):
    def enlarge(image):
        peak_mb = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss >> 10
        return {
            **pictures.picture_to_fields(image.repeat(1 << 20, axis=0)),
            "peak_mb": peak_mb,
        }

    single_pixel_df = spark.range(400, numPartitions=1).selectExpr(
        "1 AS height", "1 AS width", "3 AS channels", "X'010203' AS pixels"
    )
    enlarged_df = pictures.map_pictures(
        single_pixel_df, enlarge, f"{pictures.PICTURE_FIELDS}, peak_mb int"
    )
    output_mb, growth_mb = enlarged_df.selectExpr(
        "sum(length(pixels)) >> 20", "max(peak_mb) - min(peak_mb)"
    ).first()
    assert output_mb == 1200 and growth_mb < 200


def test_row_numbering_is_consecutive_and_distributed_despite_task_failures(hot_rows):
    df = inject_task_failures(hot_rows.withColumn("key", zeroifnull("key") > 0))
    numbered_df = number_rows(df, ["key", "id"], "number", first=5)
    sorted_pdf = numbered_df.toPandas().sort_values(["key", "id"])
    assert sorted_pdf["number"].tolist() == list(range(5, N_ROWS + 5))
    assert get_max_partition_fraction(numbered_df) < 0.25


@pytest.mark.parametrize(
    "name",
    [
        "clean_product_text",
        "strip_product_html",
        "product_word_counts",
        "stemmed_count_vectors",
        "tfidf_vectors",
        "model_input_tensors",
        "augment_images",
        "page_dates",
        "page_descriptions",
        "search_excerpts",
    ],
)
def test_row_wise_jobs_need_no_shuffle_and_at_most_one_udf_pass(
    spark, awkward_dir, name
):
    plan = get_physical_plan(get_all_jobs()[name](spark, awkward_dir))
    assert "ENSURE_REQUIREMENTS" not in plan
    assert len(re.findall("ArrowEvalPython|MapInArrow", plan)) <= 1


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("audit_dataset", "description"),
        ("tfidf_restored", "upload"),
        ("audit_call_rights", "payload"),
        ("tag_index", "html"),
    ],
)
def test_unused_large_columns_are_pruned(spark, awkward_dir, name, unread):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(get_all_jobs()[name](spark, awkward_dir)),
    )
    assert scans and not any(f"{unread}#" in scan for scan in scans)


def test_version_filter_is_pushed_down(spark, awkward_dir):
    assert "EqualTo(model_version,1.0)" in get_physical_plan(
        get_all_jobs()["feedback_page"](spark, awkward_dir)
    )
