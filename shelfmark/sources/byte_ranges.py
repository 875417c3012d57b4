"""Read byte ranges of files on the executors, from any file system that Spark supports."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
)

from shelfmark.session import register_java_udf


def list_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Return the ``path`` and ``length`` of each non-empty file without opening it."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .filter("length > 0")
    )


def split_into_byte_ranges(files_df: DataFrame, range_bytes: int) -> DataFrame:
    """Split each file into ``[start, stop)`` byte ranges, which are consecutive within a partition."""
    start = explode(
        sequence(
            lit(0).cast("bigint"), col("length") - 1, lit(range_bytes).cast("bigint")
        )
    )
    return files_df.withColumn("start", start).withColumn(
        "stop", least(col("start") + range_bytes, "length")
    )


def read_file_range(
    spark: SparkSession, path: Column, start: Column, stop: Column
) -> Column:
    """Read the byte range ``[start, stop)`` of a file. The range must lie within the file."""
    source = (files("shelfmark.sources") / "RangeReader.java").read_text(
        encoding="utf-8"
    )
    udf_name = register_java_udf(
        spark,
        source,
        "shelfmark.RangeReader",
        spark._jsc.hadoopConfiguration(),
        "content binary",
    )
    return call_function(
        udf_name, struct(path, start.cast("bigint"), (stop - start).cast("bigint"))
    )["content"]
