"""Skew-resistant aggregations and joins for data with hot keys."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from shelfmark.functions.arrow import Batches, map_batches

ROWS_PER_SALT = 2_000
BROADCAST_BYTES = 32 << 20

_SALTS_PER_TASK = 4
_HOT_KEY_COUNT_RANGE = range(256, 8193)
_TRACKED_PER_HOT_KEY = 16
_ROW_OVERHEAD_BYTES = 48


def task_count(spark: SparkSession) -> int:
    """Return the post-shuffle task count: the larger of the shuffle partition count and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def salt(spark: SparkSession, salt_by: str) -> Column:
    """Return a salt that distributes a group's rows across all tasks. ``salt_by`` must vary within the group."""
    return pmod(xxhash64(salt_by), lit(_SALTS_PER_TASK * task_count(spark)))


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *agg_exprs: Column, salt_by: str
) -> DataFrame:
    """Add group aggregates to each row, like a window over ``keys``, without moving a group to one partition.

    Aggregates are computed first and replicated only to the salts present in each group, so replicas never
    outnumber input rows. Both sides of the join are reshuffled, which lets adaptive query execution split a
    salted partition that is still too large. Null keys form their own group. ``salt_by`` must name a column
    that varies within a group.
    """
    salted = rows.withColumn("_salt", salt(rows.sparkSession, salt_by))
    aggregated = salted.groupBy(*keys).agg(
        *agg_exprs, collect_set("_salt").alias("_salt")
    )
    replicated = aggregated.withColumn("_salt", explode("_salt"))
    aliases = {key: f"_group_{key}" for key in [*keys, "_salt"]}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return salted.join(
        replicated.withColumnsRenamed(aliases), join_condition, "left"
    ).drop("_salt", *aliases.values())


def join_salted(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str, *, salt_by: str
) -> DataFrame:
    """Join potentially skewed ``rows`` to an unskewed ``lookup_df`` with an inner, left, semi or anti join.

    A sketch of the join key detects hot keys, including null, without shuffling the column. Each hot key is
    salted according to its row count, and the matching lookup rows are replicated to those salts. All other
    keys are joined without replication. ``salt_by`` must name a column that varies within a key.
    """
    hot_keys = _find_hot_keys(rows, key)
    if not hot_keys:
        return rows.join(lookup_df, key, how)
    n_salts = coalesce(
        *(when(_null_safe_isin(key, values), n) for n, values in hot_keys.items()),
        lit(1),
    )
    salted = rows.withColumn("_salt", pmod(F.hash(salt_by), n_salts))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def look_up(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner", *, salt_by: str
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small enough, otherwise fall back to ``join_salted``.

    Checking its size means ``lookup_df`` is read twice, so it should be materialized.
    """
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), key, how)
    return join_salted(rows, lookup_df, key, how, salt_by=salt_by)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame of numeric, string and binary columns is small enough to broadcast."""
    byte_lengths = (
        zeroifnull(octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    row_bytes = sum(
        byte_lengths, lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("bigint")
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key.

    In batch queries, Spark deduplicates within each task before the shuffle. Streaming queries skip that step
    and would send every duplicate of a hot key to one task, so their Arrow batches are deduplicated first.
    """

    def deduplicate(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return (
        map_batches(rows, deduplicate, rows.schema) if rows.isStreaming else rows
    ).dropDuplicates([key])


def estimate_broadcast_size(rows: DataFrame, key: str) -> tuple[int, int]:
    """Return the row count and an upper estimate of the size in bytes of a broadcast keyed by ``key``."""
    n_rows, key_bytes = rows.agg(
        count("*"), F.sum(octet_length(col(key).cast("string")))
    ).first()
    return n_rows, (key_bytes or 0) + n_rows * _ROW_OVERHEAD_BYTES


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, estimated_bytes: int, *, salt_by: str
) -> DataFrame:
    """Semi join ``rows`` to a single-column DataFrame of distinct keys, sized by ``estimate_broadcast_size``.

    Small key sets are broadcast to avoid shuffling ``rows``.
    """
    (key,) = keys_df.columns
    if estimated_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(keys_df), key, "semi")
    return join_salted(rows, keys_df, key, "semi", salt_by=salt_by)


def _find_hot_keys(rows: DataFrame, key: str) -> dict[int, list[object]]:
    """Return hot keys grouped by salt count: a power of two, capped at ``_SALTS_PER_TASK`` per task.

    With more tasks, a smaller fraction of the rows can overload one, so the sketch size scales with the task count.
    """
    n_tasks = task_count(rows.sparkSession)
    n_keys = min(max(2 * n_tasks, _HOT_KEY_COUNT_RANGE[0]), _HOT_KEY_COUNT_RANGE[-1])
    (top_keys,) = rows.selectExpr(
        f"approx_top_k({key}, {n_keys}, {_TRACKED_PER_HOT_KEY * n_keys})"
    ).first()
    hot_keys = defaultdict(list)
    for value, n_rows in top_keys:
        if n_rows > ROWS_PER_SALT:
            hot_keys[
                min(
                    1 << math.ceil(math.log2(n_rows / ROWS_PER_SALT)),
                    _SALTS_PER_TASK * n_tasks,
                )
            ].append(value)
    return hot_keys


def _null_safe_isin(key: str, values: list[object]) -> Column:
    matches_non_null = col(key).isin([value for value in values if value is not None])
    return col(key).isNull() | matches_non_null if None in values else matches_non_null
