"""Read and write images.

Images are written as Parquet rows keyed by ``file_name``, since billions of small files would overwhelm
a shared file system. Folders of JPEG files are also supported as input.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import nullcontext

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfmark.categories import N_CATEGORIES
from shelfmark.operators.pictures import (
    PICTURE_FIELDS,
    Fields,
    picture_to_fields,
    map_pictures,
)
from shelfmark.session import session_defaults

# Pixel buffers are unique and have no useful sort order, so skip dictionary encoding and statistics for them.
# Small row groups keep read batches small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary#pixels": "false",
    "parquet.column.statistics.enabled#pixels": "false",
    "parquet.page.size.row.check.min": "4",
    "parquet.block.row.count.limit": "128",
}
# Each task keeps one writer open per category and split; otherwise Spark would sort the task's images by partition
# and spill them. Small pages and row groups limit the memory used by these writers.
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(2 * N_CATEGORIES + 1)
}
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": str(1 << 20),
    "parquet.page.size": str(128 << 10),
    "parquet.page.size.row.check.min": "1",
}


def write_pictures(
    parts: Iterable[DataFrame], folder: str, by: Sequence[str] = ()
) -> StructType:
    """Write one or more DataFrames sequentially to ``images`` in a new folder and return their schema.

    The output is partitioned by the columns in ``by``. Failed images are retained as rows without pixels, and are
    also written to ``failed`` afterwards with their ``outcome``.
    """
    for images_df in parts:
        writer = images_df.write.options(
            **_PARQUET_OPTIONS | (_SMALL_BUFFER_OPTIONS if by else {})
        ).partitionBy(*by)
        with (
            session_defaults(images_df.sparkSession, _CONCURRENT_WRITER_SETTINGS)
            if by
            else nullcontext()
        ):
            writer.parquet(f"{folder}/images", mode="append")
    if "outcome" in images_df.columns:
        written_df = images_df.sparkSession.read.schema(images_df.schema).parquet(
            f"{folder}/images"
        )
        written_df.filter("height IS NULL").select(
            "file_name", "outcome"
        ).write.parquet(f"{folder}/failed")
    return images_df.schema


def read_images(spark: SparkSession, *paths: str) -> DataFrame:
    """Read ``write_pictures`` Parquet output or JPEG files from the given paths, searching folders recursively."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    parquet_df = reader.schema(
        f"file_name string, {PICTURE_FIELDS}, backbone array<float>"
    ).parquet(*paths)
    if parquet_df.inputFiles():
        return parquet_df
    return _decode_files(spark, list(paths)).withColumn(
        "backbone", lit(None).cast("array<float>")
    )


def _decode_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Decode image files with Spark's image data source and convert color images to RGB order.

    The data source decodes to BGR in the JVM and reports a height of -1 for corrupt files.
    """

    def convert_to_rgb(image: np.ndarray | None) -> Fields:
        if image is None:
            return {}
        return picture_to_fields(
            image if image.shape[2] == 1 else image[..., [2, 1, 0, 3][: image.shape[2]]]
        )

    files_df = (
        spark.read.format("image").option("recursiveFileLookup", True).load(paths)
    )
    decoded_df = files_df.selectExpr(
        "url_decode(replace(substring_index(image.origin, '/', -1), '+', '%2B')) AS file_name",
        "image.height",
        "image.width",
        "image.nChannels AS channels",
        "image.data AS pixels",
    )
    return map_pictures(decoded_df, convert_to_rgb, PICTURE_FIELDS, col("height") > 0)
