"""A skew-tolerant forward as-of join that matches each row to the next event with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, isnull, struct, unix_seconds

from shelfmark.sources.storage import materialize


def with_next_event(
    df: DataFrame, events: DataFrame, key: str, time_col: str, period_seconds: int = 600
) -> DataFrame:
    """Add an ``event`` struct with the key's earliest event at or after the row's time, or null if there is none.

    Ties are broken by the other event columns in ascending order, and null keys never match. Each key is bucketed
    into time periods that are searched independently. Each period also receives the first event that follows it.
    """
    value_cols = [name for name in events.columns if name not in (key, time_col)]
    deduplicated = (
        events.dropna(subset=[key, time_col])
        .groupBy(key, time_col)
        .agg(F.min(struct(time_col, *value_cols)).alias("event"))
    )
    combined = df.select(key, time_col, struct("*").alias("row")).unionByName(
        deduplicated, allowMissingColumns=True
    )
    bucketed = materialize(
        combined.withColumn("period", floor(unix_seconds(time_col) / period_seconds))
    )

    later_periods = (
        Window.partitionBy(key)
        .orderBy(desc("period"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_per_period = bucketed.groupBy(key, "period").agg(
        F.min("event").alias("event")
    )
    lookahead = first_per_period.withColumn(
        "event", F.min("event").over(later_periods)
    ).filter("event IS NOT NULL")
    timeline = bucketed.unionByName(
        lookahead.withColumn(time_col, col("event")[time_col]), allowMissingColumns=True
    )
    descending_window = Window.partitionBy(key, "period").orderBy(
        desc(time_col), isnull("event")
    )
    next_event = F.min("event").over(
        descending_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.select("row", next_event.alias("event"))
        .filter("row IS NOT NULL")
        .select("row.*", "event")
    )
