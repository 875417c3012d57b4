"""Running numpy on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from shelfmark.session import ship_package

Batches = Iterator[pa.RecordBatch]


def apply_arrow_udf(
    function: Callable[..., pa.Array], data_type: str, *arguments: Column
) -> Column:
    """The column that ``function`` computes from whole Arrow arrays of the arguments."""

    def on_arrays(*arrays: pa.Array) -> pa.Array:
        return function(*arrays)

    on_arrays.__name__ = function.__name__
    ship_package(SparkSession.active())
    return arrow_udf(on_arrays, data_type)(*arguments)


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """The rows that ``function`` makes from each partition's stream of Arrow batches."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Where each list starts and ends in ``lists.flatten()``; a null list is empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Lists of equally many numbers as the rows of a matrix."""
    return (
        lists.flatten().to_numpy().reshape(len(lists), -1)
        if len(lists)
        else np.empty((0, 0))
    )


def to_list_array(
    matrix: np.ndarray, present: np.ndarray | None = None
) -> pa.ListArray:
    """The rows of a matrix as lists; with ``present``, at its true places and with nulls between them."""
    if present is None:
        present = np.ones(len(matrix), dtype=bool)
    offsets = np.concatenate([[0], np.cumsum(present) * matrix.shape[1]]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(~present))
