"""Replay feedback posts, updates and removals with sequential semantics, without looping over the calls.

A row with the configured model version *blocks* new posts for its product. Updates and removals never depend on posts,
so they are resolved first. Each change to a row's blocking state adds a delta of 1 or -1 to its product's count of
blocking rows. A running sum then determines whether the product was blocked at the time of each post.

Both steps aggregate earlier events by key: first ``feedback_id``, then ``product_id``. Either key may be skewed, so
both steps bucket the calls by period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from shelfmark.operators import feedback
from shelfmark.operators.feedback import PAIR, version_or_default
from shelfmark.operators.ranges import fold_earlier
from shelfmark.sources.storage import materialize


def get_blocking_deltas(
    existing_rows: DataFrame, accepted_changes: DataFrame, version: str, period: Column
) -> DataFrame:
    """Return ``call_id``, ``product_id`` and ``shift`` (1 or -1) for changes that flip a row's blocking state."""
    initial_states = existing_rows.select(
        "feedback_id", "product_id", _matches_version(version).alias("closes")
    )
    is_blocking = when(col("operation") == "remove_feedback", False).otherwise(
        col("model_version.value") == version
    )
    changes = accepted_changes.select(
        "feedback_id", "call_id", is_blocking.alias("closes")
    ).filter("closes IS NOT NULL")
    states = _in_order(initial_states, changes, period)
    lookback_columns = {
        "last": struct("moment", "closes"),
        "product_id": col("product_id"),
    }
    with_previous = fold_earlier(
        states, "feedback_id", "moment", col("period"), F.max, **lookback_columns
    )
    return with_previous.filter("closes != last.closes").selectExpr(
        "call_id", "product_id", "IF(closes, 1, -1) AS shift"
    )


def ingest_between_changes(
    posts: DataFrame,
    existing_pairs: DataFrame,
    deltas: DataFrame,
    first_id: int,
    version: str,
    period: Column,
) -> tuple[DataFrame, DataFrame]:
    """Run ``feedback.ingest`` starting from ``existing_pairs``, applying the materialized ``deltas`` in call order."""
    initial_counts = existing_pairs.filter(_matches_version(version)).selectExpr(
        "product_id", "n_rows AS shift"
    )
    events = _in_order(
        initial_counts,
        posts.filter("outcome = 'ok'").unionByName(deltas, allowMissingColumns=True),
        period,
    )
    running_counts = fold_earlier(
        events, "product_id", "moment", col("period"), F.sum, n_closing=col("shift")
    )
    flagged = materialize(
        running_counts.filter("outcome = 'ok'").selectExpr(
            *posts.columns, "n_closing > 0 AS is_shut_out"
        )
    )
    unblocked = (
        flagged.filter("is_shut_out IS NOT TRUE")
        .drop("is_shut_out")
        .union(posts.filter("outcome != 'ok'"))
    )
    created, rejected = feedback.ingest(
        unblocked, existing_pairs.limit(0), first_id, version
    )
    blocked = flagged.filter("is_shut_out").selectExpr(
        "call_id", "'duplicate' AS reason", *PAIR
    )
    return created, rejected.unionByName(blocked, allowMissingColumns=True)


def _matches_version(version: str) -> Column:
    return version_or_default(col("model_version"), version) == version


def _in_order(initial_rows: DataFrame, calls: DataFrame, period: Column) -> DataFrame:
    """Union initial rows with calls, adding ``period`` and the sort key ``moment``. Initial rows sort first."""
    events = initial_rows.withColumn("period", lit(0)).unionByName(
        calls.withColumn("period", period), True
    )
    return events.withColumn("moment", struct("call_id"))
