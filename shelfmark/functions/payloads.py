"""Strict parsing of JSON request bodies in the JVM.

Values are parsed as variants to preserve their JSON types. This distinguishes 7, "7" and 7.0, as well as an
explicit null from a missing key.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    parse_json,
    regexp_extract,
    regexp_substr,
    schema_of_variant,
    struct,
    when,
)

from shelfmark.functions.text import SPACE

# Spark's parser stops after the first value and ignores trailing content. To detect it, parse the payload as the
# first element of an array that ends with a sentinel object whose key clients cannot guess.
_WRAPPER_KEY = f"k{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_object(payload: Column, *keys: str) -> Column:
    """Parse the given keys into a struct; null unless the payload is exactly one well-formed JSON object.

    Variants cannot represent objects with duplicate keys. Since no field accepts an object anyway, a payload
    containing such a value yields an empty object for every key.
    """
    placeholder = struct(
        *(parse_json(lit("{}")).alias(key) for key in (*keys, _WRAPPER_KEY))
    )
    return coalesce(
        _parse(payload, keys), when(_parse(payload, ()).isNotNull(), placeholder)
    )


def is_present(value: Column) -> Column:
    """Check whether the key exists and its value is not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def as_text(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_flag(value: Column) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_id(value: Column) -> Column:
    """Cast a JSON integer or digit string to bigint; null on overflow or for any other value."""
    digits = regexp_extract(as_text(value), r"\A[0-9]++\z", 0)
    return when(
        schema_of_variant(value) == "BIGINT", value.try_cast("bigint")
    ).otherwise(digits.try_cast("bigint"))


def as_email(value: Column) -> Column:
    """Return a JSON string if it has no whitespace and exactly one '@' with text on both sides, otherwise null."""
    return regexp_substr(as_text(value), lit(rf"\A[^@{SPACE}]++@[^@{SPACE}]++\z"))


def _parse(payload: Column, keys: tuple[str, ...]) -> Column:
    fields = ", ".join(f"{key} variant" for key in (*keys, _WRAPPER_KEY))
    wrapped = concat(
        lit(f'{{"{_WRAPPER_KEY}":['), payload, lit(f',{{"{_WRAPPER_KEY}":0}}]}}')
    )
    parsed = from_json(
        wrapped,
        f"{_WRAPPER_KEY} array<struct<{fields}>>, broken string",
        _STRICT_JSON_OPTIONS,
    )
    is_well_formed = (
        parsed["broken"].isNull()
        & get(parsed[_WRAPPER_KEY], 1)[_WRAPPER_KEY].isNotNull()
    )
    return when(is_well_formed, get(parsed[_WRAPPER_KEY], 0))
