"""Element-wise array sums using tree aggregation, so no single task or the driver receives every array.

A *partial* is a partial sum: a row with a ``key`` and a ``values`` array. Arrays with the same key must have
the same length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from shelfmark.functions.arrow import Batches, map_batches, to_list_array, to_matrix

# Number of partials per key merged by one task, and maximum bytes of partials to merge on the driver.
FAN_IN = 256
COLLECT_BYTES = 32 << 20

_HELD_BYTES = 32 << 20


def as_partials(keys: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
    """Convert a matrix to a batch of partials, pairing each row with its key."""
    return pa.record_batch(
        {"key": np.asarray(keys, np.int64), "values": to_list_array(matrix)}
    )


def summed(partials: Iterable[pa.RecordBatch]) -> Batches:
    """Sum partials by key in bounded memory. If the input is sorted by key, each key is emitted once."""
    buffer, buffered_bytes = [], 0
    for batch in partials:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes > 2 * _HELD_BYTES:
            totals = sum_by_key(pa.Table.from_batches(buffer))
            if totals.nbytes > _HELD_BYTES:
                yield from totals[:-1].to_batches()
                totals = totals.take([len(totals) - 1])
            buffer = totals.to_batches()
            buffered_bytes = totals.nbytes
    if buffer:
        yield from sum_by_key(pa.Table.from_batches(buffer)).to_batches()


def sum_by_key(partials: pa.Table) -> pa.Table:
    """Sum an in-memory table of partials into one row per key, sorted by key."""
    if pc.count_distinct(partials["key"]).as_py() == len(partials):
        return partials.sort_by("key")
    widths = pc.list_value_length(partials["values"]).to_numpy()
    totals = []
    for width in np.unique(widths):
        width_group = partials.filter(widths == width)
        keys, key_indices = np.unique(
            width_group["key"].to_numpy(), return_inverse=True
        )
        values = to_matrix(width_group["values"].combine_chunks())
        sums = np.zeros(len(keys) * width, values.dtype)
        np.add.at(
            sums,
            (key_indices[:, None] * width + np.arange(width)).ravel(),
            values.ravel(),
        )
        totals.append(
            as_partials(keys, sums.reshape(len(keys), width)).cast(partials.schema)
        )
    return pa.Table.from_batches(totals, partials.schema).sort_by("key")


def tree_sum(partials: DataFrame, n_partials: int) -> DataFrame:
    """Sum up to ``n_partials`` partials per key into one row, reducing by a factor of ``FAN_IN`` per tree level."""
    while True:
        n_partials = max(math.ceil(n_partials / FAN_IN), 1)
        repartitioned = partials.repartition("key", spark_partition_id() % n_partials)
        partials = map_batches(
            repartitioned.sortWithinPartitions("key"), summed, partials.schema
        )
        if n_partials == 1:
            return partials


def sum_over_batches(
    rows: DataFrame,
    batch_to_matrix: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
    dtype: type,
) -> np.ndarray:
    """Sum ``batch_to_matrix(batch)`` over all batches of a materialized table, as ``np.int64`` or ``np.float64``."""

    def sum_batches(batches: Batches) -> Batches:
        total = np.zeros(shape, dtype)
        for batch in batches:
            total += batch_to_matrix(batch)
        yield as_partials(np.arange(shape[0]), total)

    total = np.zeros(shape, dtype)
    n_tasks = rows.rdd.getNumPartitions()
    if not total.size:
        return total
    partials = map_batches(
        rows,
        sum_batches,
        f"key bigint, values array<{'bigint' if dtype is np.int64 else 'double'}>",
    )
    sums = sum_by_key(
        (
            partials
            if n_tasks * total.nbytes <= COLLECT_BYTES
            else tree_sum(partials, n_tasks)
        ).toArrow()
    )
    return total + to_matrix(sums["values"].combine_chunks()) if len(sums) else total
