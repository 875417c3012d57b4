"""Jobs that load, validate, split and build datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull

from shelfmark.errors import SchemaError
from shelfmark.operators import listings, pictures
from shelfmark.operators.pictures import PreprocessingConfig
from shelfmark.operators.split import (
    DEFAULT_SEED,
    REMAINING,
    TEST,
    TRAIN,
    build_stratified_split,
)
from shelfmark.sources.csv_spans import POSITION_COLUMNS, STRETCH_BYTES, CsvSpans
from shelfmark.sources.datasets import (
    CHUNK_BYTES,
    Dataset,
    read_feature_records,
    find_first_complete,
    build_product_files,
)
from shelfmark.sources.pictures import write_pictures
from shelfmark.sources.storage import Output, materialize, run_concurrently, write_all
from shelfmark.sources.tables import TABLE_SCHEMAS, spread


def create_datasets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    train_size: float = 0.8,
    test_size: float | None = None,
    by_category: bool = False,
    images_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    preparation: PreprocessingConfig = PreprocessingConfig(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a training dataset: split the labelled listings, write them as CSV and preprocess their images.

    Float sizes are fractions and integer sizes are row counts. The test set defaults to all rows not in train.
    ``images_dir`` points to another dataset directory to read images from. Images are read in chunks of
    ``chunk_bytes``.

    Each build is a new commit that supersedes earlier ones for all readers. It contains four CSV files, ``images``
    (partitioned by split and category code if ``by_category`` is set), and lists of ``unlabelled`` rows and
    ``failed`` images. Returns split sizes and image preprocessing counts per category.
    """
    dataset = find_first_complete(Dataset.open(spark, input_dir, images_dir))
    output = Output.at(spark, output_dir)
    labelled = listings.labelled(dataset.features, dataset.targets, dataset.categories)
    split = build_stratified_split(
        labelled, dataset.categories, train_size, test_size, seed
    )
    sampled = materialize(split.assign(labelled).filter(col("split_name") != REMAINING))
    partition_by = ("split_name", "prdtypecode") if by_category else ()
    files = (
        listings.first_listing_per_file(sampled, *partition_by)
        if partition_by
        else listings.distinct_file_names(sampled)
    )
    chunks = (
        listings.select_pictures_by_name(spread(chunk), files)
        for chunk in dataset.image_chunks(chunk_bytes)
    )
    images = (pictures.prepare(chunk, preparation) for chunk in chunks)
    train, test = (sampled.filter(col("split_name") == name) for name in (TRAIN, TEST))
    tables = {
        **build_product_files(train, train, "_train"),
        **build_product_files(test, test, "_test"),
        "unlabelled": listings.unlabelled(
            dataset.features, dataset.targets, dataset.categories
        ),
        "categories.parquet": dataset.categories.table(spark),
    }
    with output.commit() as commit:
        run_concurrently(
            spark,
            lambda: write_pictures(images, commit, partition_by),
            lambda: write_all(spark, commit, tables),
        )
    outcomes = output.read_latest("images", "file_name string, outcome string").select(
        "file_name", "outcome"
    )
    return (
        listings.with_image(sampled, outcomes, "left")
        .groupBy("prdtypecode")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("split_name") == TRAIN).alias("n_train"),
            count_if(col("split_name") == TEST).alias("n_test"),
            count_if(col("outcome") == "ok").alias("n_prepared"),
            count_if(col("outcome") != "ok").alias("n_failed"),
            count_if(isnull("outcome")).alias("n_missing"),
        )
    )


def load_products_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a dataset as ``X.csv`` and ``y.csv``, then reload and join them, filling null text with empty strings."""
    dataset = Dataset.open(spark, input_dir)
    output = Output.at(spark, output_dir)
    output.publish(
        build_product_files(spread(dataset.features, "row_id"), dataset.targets)
    )
    exported = Dataset.open(spark, output.folder)
    return exported.features.join(exported.targets, "row_id", "full").fillna("")


def locate_records(
    spark: SparkSession,
    csv_file: str,
    spans_dir: str | None = None,
    stretch_bytes: int = STRETCH_BYTES,
) -> DataFrame:
    """Scan a multiline features CSV file in parallel to locate each record.

    Returns each record's ``row_id``, 0-based byte offset, byte length, 1-based start line and line count. If
    ``spans_dir`` is set, the span index is cached there and reused until the file changes.
    """
    return read_feature_records(
        CsvSpans.find(spark, csv_file, stretch_bytes, spans_dir)
    ).select("row_id", *POSITION_COLUMNS)


def read_byte_range(
    spark: SparkSession,
    csv_file: str,
    start: int = 0,
    stop: int | None = None,
    spans_dir: str | None = None,
    stretch_bytes: int = STRETCH_BYTES,
) -> DataFrame:
    """Read the complete feature records that begin in the byte range ``[start, stop)``, with their positions.

    Ranges that partition the file return each record exactly once, wherever the boundaries fall. With
    ``spans_dir``, only the first call scans the full file. Later calls read little more than the requested range.
    """
    return read_feature_records(
        CsvSpans.find(spark, csv_file, stretch_bytes, spans_dir), start, stop
    )


def audit_dataset(
    spark: SparkSession, input_dir: str, remaining_dir: str | None = None
) -> DataFrame:
    """Report data quality issues: unmatched rows, unknown codes, invalid or orphaned images and duplicate listings.

    Uses the dataset in ``remaining_dir`` if it is complete, otherwise falls back to ``input_dir``. If neither is
    complete, the error lists what is missing from each.
    """
    dataset = find_first_complete(
        *(Dataset.open(spark, path) for path in (remaining_dir, input_dir) if path)
    )
    return listings.find_data_quality_issues(
        dataset.features, dataset.targets, dataset.images, dataset.categories
    )


def class_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the class distribution of the targets, including unused categories and unknown codes."""
    dataset = Dataset.open(spark, input_dir)
    return listings.class_distribution(dataset.targets, dataset.categories)


def stratified_split(
    spark: SparkSession,
    input_dir: str,
    train_size: float = 0.8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly assign each labelled listing to train or test, with exact row counts per category."""
    dataset = Dataset.open(spark, input_dir)
    labelled = listings.labelled(dataset.features, dataset.targets, dataset.categories)
    ids = materialize(labelled.select("row_id", "prdtypecode"))
    split = build_stratified_split(ids, dataset.categories, train_size, seed=seed)
    return split.with_places(split.assign(ids))


def stratified_subset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    train_size: float = 0.1,
    test_size: float = 0.05,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample small stratified train and test sets, keeping the remaining listings for later datasets.

    ``train``, ``test`` and ``remaining`` are written as separate dataset directories, without images.
    """
    dataset = Dataset.open(spark, input_dir)
    labelled = materialize(
        listings.labelled(dataset.features, dataset.targets, dataset.categories)
    )
    split = build_stratified_split(
        labelled, dataset.categories, train_size, test_size, seed
    )
    assigned = split.assign(labelled)
    Output.at(spark, output_dir).publish(
        {
            f"{name}/{table}.parquet": assigned.filter(
                col("split_name") == name
            ).select(*TABLE_SCHEMAS[table])
            for name in (TRAIN, TEST, REMAINING)
            for table in ("product_features", "product_targets")
        }
    )
    return split.with_places(assigned.select("row_id", "prdtypecode", "split_name"))


def encode_targets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Encode category codes as ordinals and target vectors.

    Targets with a null or unknown code are written to ``bad_codes``. If there are any and ``strict`` is set, the
    job fails after writing them.
    """
    dataset = Dataset.open(spark, input_dir)
    invalid_targets = dataset.targets.filter(
        ~dataset.categories.contains(col("prdtypecode"))
    )
    Output.at(spark, output_dir).publish({"bad_codes": invalid_targets})
    if strict and not invalid_targets.isEmpty():
        raise SchemaError(f"{input_dir} has targets whose code is no category")
    return listings.encode_targets(dataset.targets, dataset.categories)
