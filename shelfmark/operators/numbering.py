"""Assign consecutive row numbers across a table without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelfmark.functions.columns import typed_literal
from shelfmark.sources.storage import materialize

# The lower 33 bits of monotonically_increasing_id hold the row index within the partition.
_ROW_MASK = (1 << 33) - 1


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 0
) -> DataFrame:
    """Add ``output_col`` with consecutive numbers starting at ``first``, ordered by the unique key ``order_by``.

    Each task sorts and numbers one range partition. Partitions are materialized before they are counted, so
    executor loss cannot change their boundaries. Only one count per partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_index = monotonically_increasing_id().bitwiseAND(_ROW_MASK)
    indexed_df = materialize(
        sorted_df.withColumns({"_range": spark_partition_id(), output_col: local_index})
    )
    partition_sizes = dict(indexed_df.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
            initial=first,
        )
    )
    offset = get(typed_literal(offsets, "array<bigint>"), col("_range"))
    return indexed_df.withColumn(output_col, offset + col(output_col)).drop("_range")


def next_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum id plus one, or 1 if the table is empty."""
    max_id = df.agg(F.max(id_col)).first()[0]
    return 1 if max_id is None else max_id + 1
