"""Order-independent assertions for query results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def index_by_key(result: DataFrame | list[dict], key: str) -> dict:
    """Index rows by a key column, asserting that the key is unique."""
    rows = records(result) if isinstance(result, DataFrame) else result
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def assert_rows(result: DataFrame | list[dict], expected: Iterable[tuple]) -> None:
    """Assert that the result has exactly the expected rows, in any order and within floating-point tolerance."""
    rows = records(result) if isinstance(result, DataFrame) else result
    actual = sorted((tuple(row.values()) for row in rows), key=_sort_key)
    wanted = sorted(expected, key=_sort_key)
    for got, want in zip(actual, wanted):
        assert _values_match(got, want), f"\n got {got!r:.2000}\nwant {want!r:.2000}"
    assert len(actual) == len(wanted)


def assert_matches_sql(result: pa.Table, query: str, input_dir: str) -> None:
    """Assert that the result's columns and rows match a DuckDB query over the tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = connection.sql(query).to_arrow_table()
    assert result.column_names == expected.column_names
    assert_rows(
        result.to_pylist(), (tuple(row.values()) for row in expected.to_pylist())
    )


def _sort_key(value: object) -> str:
    if isinstance(value, tuple | list):
        return "|".join(map(_sort_key, value))
    if isinstance(value, datetime):
        return str(value.timestamp())
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, tuple | list) and isinstance(want, tuple | list):
        return len(got) == len(want) and all(map(_values_match, got, want))
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want
