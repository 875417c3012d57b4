"""Tests that distributed sums match local results regardless of aggregation tree depth or per-task buffer size."""

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.operators import sums
from tests.support.failures import inject_task_failures


def test_mixed_length_vectors_sum_to_one_row_per_key_with_small_buffer(monkeypatch):
    monkeypatch.setattr(sums, "_HELD_BYTES", 100)
    batches = [
        sums.as_partials([key], np.full((1, 1 + key % 3), key))
        for key in range(40)
        for _ in range(7)
    ]
    rows = pa.Table.from_batches(sums.summed(batches)).to_pylist()
    assert rows == [
        {"key": key, "values": [7 * key] * (1 + key % 3)} for key in range(40)
    ]


@pytest.mark.parametrize("collect_bytes", [0, sums.COLLECT_BYTES])
def test_distributed_sum_is_exact_despite_task_failures(
    spark, monkeypatch, collect_bytes
):
    monkeypatch.setattr(sums, "COLLECT_BYTES", collect_bytes)
    monkeypatch.setattr(sums, "FAN_IN", 3)

    def sum_powers(batch):
        return (
            (batch["id"].to_numpy()[:, None] ** np.arange(4)).sum(axis=0).reshape(2, 2)
        )

    total = sums.sum_over_batches(
        inject_task_failures(spark.range(30_000, numPartitions=10)),
        sum_powers,
        (2, 2),
        np.int64,
    )
    assert total.ravel().tolist() == [
        sum(number**power for number in range(30_000)) for power in range(4)
    ]


def test_tree_sum_uses_one_shuffle_per_level(spark, monkeypatch):
    monkeypatch.setattr(sums, "FAN_IN", 3)
    total_df = sums.tree_sum(
        spark.range(10, numPartitions=10).selectExpr(
            "0L AS key", "array(id) AS values"
        ),
        10,
    )
    assert (
        total_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 3
    )
    assert total_df.collect() == [(0, [45])]
