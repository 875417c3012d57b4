"""Shared helpers for the service's keyed tables: pagination and partial updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
    zeroifnull,
)

from shelfmark.functions.payloads import parse_object
from shelfmark.operators.numbering import number_rows

# Pages up to this depth use a top-k query: each task keeps its first rows and a single task merges them.
_SHALLOW_ROWS = 10_000


def page(df: DataFrame, key: str, skip: int, limit: int) -> DataFrame:
    """Return ``limit`` rows starting at offset ``skip``, ordered by a unique key. Supports deep pagination."""
    if skip < 0 or limit < 0:
        raise ValueError("skip and limit must not be negative")
    if skip + limit <= _SHALLOW_ROWS:
        return df.orderBy(key).offset(skip).limit(limit)
    numbered = number_rows(df, [key], "_place")
    return (
        numbered.filter(col("_place").between(skip, skip + limit - 1))
        .drop("_place")
        .orderBy(key)
    )


def calls_with_body(
    calls: DataFrame, operations: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Filter calls by operation and parse the given payload keys into ``body``, which is null if malformed."""
    return calls.filter(col("operation").isin(*operations)).withColumn(
        "body", parse_object(col("payload"), *keys)
    )


def field_update(key: str, value: Column) -> Column:
    """Wrap a field's new value in a struct so that it can be set to null. Return null if the body omits the key."""
    return when(col(f"body.{key}").isNotNull(), struct(value.alias("value")))


def sets_null(field: str) -> Column:
    """Check whether a ``field_update`` is present but has no value because the input was null or the wrong type."""
    return isnotnull(field) & isnull(f"{field}.value")


def flaw(has_invalid_field: Column) -> Column:
    """Return the validation error for a call's ``body``: 'bad_json', 'bad_field', or null if it is valid."""
    return when(isnull("body"), "bad_json").when(has_invalid_field, "bad_field")


def apply_updates(
    target: DataFrame, updates: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Apply partial updates with last-write-wins semantics per field, and add each row's ``n_updates``.

    ``updates`` must have ``call_id``, the key, and a ``field_update`` column for each field. It is aggregated to
    one row per key before the join, so hot keys do not skew it.
    """
    latest = (
        max_by(name, when(isnotnull(name), col("call_id"))).alias(f"new_{name}")
        for name in fields
    )
    net_changes = updates.groupBy(key).agg(count("*").alias("n_updates"), *latest)
    merged_cols = {
        name: expr(f"nvl2(new_{name}, new_{name}.value, {name})") for name in fields
    }
    updated = target.join(net_changes, key, "left").withColumns(merged_cols)
    return updated.select(*target.columns, zeroifnull("n_updates").alias("n_updates"))


def get_rejected_calls(validated_calls: DataFrame, key: str) -> DataFrame:
    """Return the validated calls that have a rejection ``reason``."""
    return validated_calls.filter("reason IS NOT NULL").select("call_id", key, "reason")
