"""The project's CSV dialect: UTF-8, a header row, and quotes escaped by doubling inside quoted fields."""

from __future__ import annotations

from collections.abc import Callable
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    raise_error,
    size,
    when,
)
from pyspark.sql.types import StructField, StructType

from shelfmark.errors import SchemaError
from shelfmark.sources import csv_spans
from shelfmark.sources.byte_ranges import list_files
from shelfmark.sources.csv_spans import CsvSpans

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_writer(df: DataFrame, *partition_cols: str) -> Callable[[str], None]:
    """Return a CSV writer partitioned by ``partition_cols``, with per-task part files and empty fields for nulls."""
    return df.write.options(**_CSV_OPTIONS).partitionBy(*partition_cols).csv


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    *,
    spans_lines: bool = True,
) -> DataFrame:
    """Read CSV files or folders of part files, failing if a header or value does not match the declared schema.

    In multiline mode, Spark reads each file in a single task, so oversized files are first split on record
    boundaries. Files with malformed quoting cannot be split and fall back to a single task.
    """
    if spans_lines and _has_oversized_file(spark, path):
        spans = CsvSpans.find(spark, path, csv_spans.STRETCH_BYTES)
        if spans.are_regular():
            return read_typed_records(spans, schema).drop(*csv_spans.POSITION_COLUMNS)
    # charToEscapeQuoteEscaping defaults to NUL, which would drop NUL characters from quoted fields.
    reader = spark.read.options(**_CSV_OPTIONS, charToEscapeQuoteEscaping='"')
    return reader.csv(
        path, schema, multiLine=spans_lines, enforceSchema=False, mode="FAILFAST"
    )


def read_typed_records(
    spans: CsvSpans, schema: StructType | str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Return ``spans.records`` with ``cells`` cast to the schema's columns. Empty values become null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    for header in spans.headers():
        if [name.lower() for name in header] != [
            name.lower() for name in struct_type.names
        ]:
            raise SchemaError(
                f"the header {','.join(header)!r} is not {','.join(struct_type.names)!r}"
            )

    def raise_parse_error(reason: str) -> Column:
        return raise_error(
            concat(lit("the record at byte "), col("start_byte"), lit(f" {reason}"))
        )

    def cast_field(index: int, field: StructField) -> Column:
        cell = get("cells", index)
        value = coalesce(
            cell.try_cast(field.dataType),
            raise_parse_error(f"has no {field.simpleString()} in cell {index + 1}"),
        )
        field_count_check = when(
            size("cells") != len(struct_type),
            raise_parse_error(f"does not have {len(struct_type)} cells"),
        )
        return field_count_check.when(cell != "", value).alias(field.name)

    return spans.records(start, stop).select(
        *starmap(cast_field, enumerate(struct_type)), *csv_spans.POSITION_COLUMNS
    )


def _has_oversized_file(spark: SparkSession, path: str | list[str]) -> bool:
    """Return whether any file is large enough to cause a straggler task."""
    max_file_bytes, total_bytes = (
        list_files(spark, path)
        .selectExpr("zeroifnull(max(length))", "zeroifnull(sum(length))")
        .first()
    )
    bytes_per_task = min(
        total_bytes / spark.sparkContext.defaultParallelism, csv_spans.TASK_BYTES
    )
    return max_file_bytes > 2 * max(bytes_per_task, csv_spans.STRETCH_BYTES)
