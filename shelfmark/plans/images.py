"""Jobs that preprocess product images.

Jobs that write output store it under ``images`` and return lightweight per-image metadata read back from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, sha2

from shelfmark.functions.pixels import MODEL_INPUT_SIZE
from shelfmark.operators import listings, pictures, requests
from shelfmark.operators.numbering import next_id
from shelfmark.operators.pictures import PICTURE_COLUMNS, PreprocessingConfig
from shelfmark.operators.split import DEFAULT_SEED
from shelfmark.sources.datasets import CHUNK_BYTES, Dataset
from shelfmark.sources.pictures import write_pictures
from shelfmark.sources.storage import Output, materialize
from shelfmark.sources.tables import read_table, spread

_NEW_SIZE_AND_HASH = ("height AS new_height", "width AS new_width", "pixels_sha256")
_PROGRESS_SCHEMA = (
    "file_name string, written_in_run int, outcome string, prdtypecode bigint"
)


def decode_uploads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode each uploaded file and return its format, size, channels and brightness, or flag it as unreadable."""
    return requests.describe_uploads(
        spread(read_table(spark, input_dir, "predict_requests"))
    )


def trim_white_stripes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Crop the white margins from each image."""
    written = _write_images(
        _with_hash(pictures.trim(_read_pictures(spark, input_dir))), output_dir
    )
    return written.selectExpr(
        "file_name", "outcome", "first_row", "first_column", *_NEW_SIZE_AND_HASH
    )


def pad_images(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trim each image and pad it with white towards a square, so that resizing preserves its aspect ratio."""
    written = _write_images(
        _with_hash(pictures.trim_and_pad(_read_pictures(spark, input_dir))), output_dir
    )
    return written.selectExpr("file_name", "padding", *_NEW_SIZE_AND_HASH)


def prepare_images(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    preparation: PreprocessingConfig = PreprocessingConfig(),
) -> DataFrame:
    """Trim, pad and resize each image for the image model; record ``failed`` files with the failure reason."""
    written = _write_images(
        pictures.prepare(_read_pictures(spark, input_dir), preparation), output_dir
    )
    return written.select(
        "file_name", "outcome", "height", "width", *preparation.mean_names, "diagonal"
    )


def stretch_gray_images(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trim each image, stretch it to the model's input size without padding and convert it to grayscale."""
    prepared = pictures.prepare(
        _read_pictures(spark, input_dir),
        PreprocessingConfig(keep_ratio=False, grayscale=True),
    )
    return _write_images(
        prepared.filter("outcome = 'ok'").drop("outcome"), output_dir
    ).drop("pixels")


def grayscale_images(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert each color image to grayscale without resizing it."""
    grayscale_df = _with_hash(pictures.grayscale(_read_pictures(spark, input_dir)))
    return _write_images(grayscale_df, output_dir).drop("channels", "pixels")


def model_input_tensors(
    spark: SparkSession,
    input_dir: str,
    side: int = MODEL_INPUT_SIZE,
    keep_values: bool = False,
) -> DataFrame:
    """Convert each image to a model input tensor and summarize it; ``keep_values`` includes the full ``tensor``."""
    return pictures.to_tensors(
        _read_pictures(spark, input_dir), side, keep_values=keep_values
    )


def pixel_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten each labelled listing's image into a feature vector, paired with its label."""
    dataset = Dataset.open(spark, input_dir)
    labelled = listings.labelled(dataset.features, dataset.targets, dataset.categories)
    labelled_images = listings.with_image(labelled, dataset.images).select(
        "row_id", "prdtypecode", *PICTURE_COLUMNS
    )
    return pictures.flatten(spread(labelled_images))


def augment_images(
    spark: SparkSession, input_dir: str, epochs: int = 2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Augment each image once per epoch with random flips, rotation and translation."""
    return pictures.augment(_read_pictures(spark, input_dir), epochs, seed).drop(
        "channels"
    )


def resume_image_preparation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_categories: int = 13,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Preprocess the labelled listings' images in two runs, and return each file's run and category partition.

    The first run stops after ``first_categories`` categories. The second resumes from the progress saved in the output.
    """
    dataset = Dataset.open(spark, input_dir)
    output = Output.at(spark, output_dir)
    codes = dataset.categories.codes
    first_run = next_id(_read_progress(output), "written_in_run")
    prepare_missing_images(
        dataset, output, first_run, codes[:first_categories], chunk_bytes=chunk_bytes
    )
    prepare_missing_images(
        dataset, output, first_run + 1, codes, chunk_bytes=chunk_bytes
    )
    return (
        _read_progress(output)
        .filter("outcome = 'ok'")
        .groupBy("file_name")
        .agg(
            *(F.min(name).alias(name) for name in ("prdtypecode", "written_in_run")),
            count("*").alias("n_copies"),
        )
    )


def prepare_missing_images(
    dataset: Dataset,
    output: Output,
    run_id: int,
    codes: Sequence[int],
    preparation: PreprocessingConfig = PreprocessingConfig(),
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Preprocess and append the images of the given categories that are not yet in any output partition.

    Each input chunk is committed separately, so an interrupted run keeps its completed chunks.
    A failed file is recorded with its reason and retried by every later run, but is written again only on success.
    Nothing is written if there are no new results.
    """
    labelled = listings.labelled(dataset.features, dataset.targets, dataset.categories)
    requested = listings.first_listing_per_file(labelled, "prdtypecode").filter(
        col("prdtypecode").isin(*codes)
    )
    attempted = (
        _read_progress(output)
        .groupBy("file_name")
        .agg(bool_or(col("outcome") == "ok").alias("is_done"))
    )
    missing = materialize(
        requested.join(attempted, "file_name", "left").filter("is_done IS NOT TRUE")
    )
    for chunk in dataset.image_chunks(chunk_bytes):
        source_images = listings.select_pictures_by_name(
            spread(chunk.drop("backbone")), missing
        )
        prepared = pictures.prepare(source_images, preparation).filter(
            "is_done IS NULL OR outcome = 'ok'"
        )
        if not prepared.isEmpty():
            with output.commit() as folder:
                output_df = prepared.drop("is_done").withColumn(
                    "written_in_run", lit(run_id)
                )
                write_pictures([output_df], folder, by=["prdtypecode"])


def _read_progress(output: Output) -> DataFrame:
    return output.read_all("images", _PROGRESS_SCHEMA)


def _read_pictures(spark: SparkSession, input_dir: str) -> DataFrame:
    return spread(
        Dataset.open(spark, input_dir).images.select("file_name", *PICTURE_COLUMNS),
        "file_name",
    )


def _with_hash(rows: DataFrame) -> DataFrame:
    return rows.withColumn("pixels_sha256", sha2("pixels", 256))


def _write_images(rows: DataFrame, output_dir: str | None) -> DataFrame:
    output = Output.at(rows.sparkSession, output_dir)
    with output.commit() as folder:
        write_pictures([rows], folder)
    return output.read_latest("images", rows.schema)
