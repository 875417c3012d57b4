"""Bucketed, sorted Parquet, which Spark can join and group on the bucket key without a shuffle.

Spark tracks bucketing metadata only in its catalog. Only the files are persisted: they are registered as an external
table in the session catalog just for the duration of a read or write.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfmark.sources import storage


def bucketed_writer(df: DataFrame, key: str, n_buckets: int) -> Callable[[str], None]:
    """Return a writer that creates one file per non-empty bucket. One task writes each bucket, so avoid hot keys."""

    def write(path: str) -> None:
        writer = (
            df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
        )
        with _temp_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=storage.absolute(df.sparkSession, path)
            )

    return write


@contextmanager
def reading_buckets(
    spark: SparkSession, paths: Sequence[str], schema: str, key: str, n_buckets: int
) -> Iterator[DataFrame]:
    """Yield ``bucketed_writer`` output from one or more paths as a single DataFrame, valid only within the block."""
    locations = [
        storage.absolute(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        for path in paths
    ]
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema}, part_no int) USING parquet PARTITIONED BY (part_no)
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS LOCATION '{locations[0]}'"""
        )
        partition_specs = (
            f"PARTITION (part_no = {part_no}) LOCATION '{location}'"
            for part_no, location in enumerate(locations)
        )
        spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
        yield spark.table(table_name).drop("part_no")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit. Its data files are preserved."""
    table_name = f"shelfmark_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
