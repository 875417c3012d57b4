"""General-purpose column helpers, independent of the session time zone and ANSI mode."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    coalesce,
    date_from_unix_date,
    floor,
    from_json,
    get,
    inline,
    lit,
    nanvl,
    nullif,
    sha2,
    size,
    struct,
    transform,
    try_divide,
    unix_seconds,
    when,
)

# Distinct-count sketches have 2^14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14

_SECONDS_PER_DAY = 86_400


def typed_literal(value: object, data_type: str) -> Column:
    """Build an array or struct from a single literal; ``lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def create_single_row_df(
    spark: SparkSession, record: dict[str, object], schema: str
) -> DataFrame:
    """Create a single-row DataFrame without the Python task that ``createDataFrame`` requires."""
    return spark.range(1, numPartitions=1).select(
        inline(array(typed_literal(record, schema)))
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is used inside a higher-order function."""
    return get(transform(array(value), lambda x: func(x)), 0)


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def empty_if_null(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null."""
    return nanvl(number, lit(None))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def all_between(values: Column, length: int, low: float, high: float) -> Column:
    """Check whether an array has exactly ``length`` values in ``[low, high]``, none null or NaN; never null.

    Avoids ``forall``, which does not support codegen. Spark orders NaN above all other numbers, so the upper bound
    check rejects it. Searching for NaN then returns false, or null if the array contains a null.
    """
    has_no_nulls = ~array_contains(values, lit("NaN").cast("float"))
    in_range = (array_min(values) >= low) & (array_max(values) <= high)
    return coalesce((size(values) == length) & in_range & has_no_nulls, lit(False))


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap columns for a ``select`` so that downstream filters are not pushed through it.

    Predicate pushdown would inline a column's full expression into each filter on it, repeating expensive parsing.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def safe_folder_name(text: Column) -> Column:
    """Return the text if it is a portable, unambiguous directory name, otherwise its SHA-256 hash."""
    return when(text.rlike(r"\A[a-z0-9][a-z0-9._-]{0,63}\z"), text).otherwise(
        sha2(text, 256)
    )
