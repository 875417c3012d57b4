"""Fault injection for testing Spark task retries."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import DataFrame


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it has emitted all its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    return df.mapInArrow(fail_first_attempt, df.schema)
