"""Look up user accounts and feedback records by id."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

# Maps each record kind to its id column, which has the same name in the record's table and in the call log.
ID_COLUMNS = {"user": "user_id", "feedback": "feedback_id"}


def count_requested_ids(calls: DataFrame) -> DataFrame:
    """Count the distinct calls (``n_calls``) that reference each ``kind`` and ``record_id``."""
    stack_args = ", ".join(f"'{kind}', {id_col}" for kind, id_col in ID_COLUMNS.items())
    unpivoted = calls.selectExpr(
        "call_id", f"stack({len(ID_COLUMNS)}, {stack_args}) AS (kind, record_id)"
    )
    grouped = unpivoted.filter("record_id IS NOT NULL").groupBy("kind", "record_id")
    return grouped.agg(count_distinct("call_id").alias("n_calls"))


def select_ids_by_kind(requested_ids: DataFrame, kind: str) -> DataFrame:
    """Return the requested ids of one ``kind``, aliased to the id column of that kind's table."""
    return requested_ids.filter(col("kind") == kind).select(
        col("record_id").alias(ID_COLUMNS[kind])
    )


def fetch_records(
    requested_ids: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Left-join distinct ids to their kind's table and add ``is_found``. Columns of the other kinds are null."""

    def fetch_by_kind(kind: str) -> DataFrame:
        records = (
            tables[kind]
            .selectExpr("true AS is_found", "*")
            .withColumnRenamed(ID_COLUMNS[kind], "record_id")
        )
        joined = (
            requested_ids.filter(col("kind") == kind)
            .join(records, "record_id", "left")
            .fillna({"is_found": False})
        )
        return joined.select(*requested_ids.columns, *records.drop("record_id").columns)

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(fetch_by_kind, ID_COLUMNS),
    )
