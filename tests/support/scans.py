"""Helpers for inspecting Spark scan metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a shuffle-free plan and count the rows its Parquet scans output after data skipping."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (scans.apply(index).metrics() for index in range(scans.size()))
    return sum(scan_metrics.apply("numOutputRows").value() for scan_metrics in metrics)
