"""Represent embeddings as fixed-point integers so that sums are exact and results are independent of row order."""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, count, desc, greatest, size

from shelfmark.errors import SchemaError
from shelfmark.functions.arrow import Batches, to_matrix
from shelfmark.functions.columns import all_between

_MAX_BATCH_VALUES = 1 << 20


@dataclass(frozen=True)
class FixedPointSpec:
    """Fixed-point encoding of an ``embedding`` column: each of ``n_dims`` components becomes ``floor(scale * x)``.

    A vector is *valid* unless it is null or empty, contains a null or non-finite component, or differs from the most
    common length (ties go to the longest). ``largest`` is an upper bound on the magnitude of the encoded integers.
    """

    scale: int
    n_dims: int
    largest: int

    @classmethod
    def measure(cls, embeddings: DataFrame, scale: int) -> FixedPointSpec:
        """Infer the spec in one table scan. Raise ``SchemaError`` if sums or squared distances could overflow int64."""
        vector = col("embedding")
        row_max_abs = greatest(array_max(vector), -array_min(vector)).cast("double")
        by_length = embeddings.filter(_is_finite(size(vector))).groupBy(
            size(vector).alias("n_dims")
        )
        stats_df = by_length.agg(count("*").alias("n_rows"), F.max(row_max_abs))
        n_dims, n_rows, max_abs = stats_df.orderBy(
            desc("n_rows"), desc("n_dims")
        ).first() or (0, 0, 0.0)
        upper_bound = min(max_abs * scale, 2.0**63) + 1
        if max(n_dims * (2 * upper_bound) ** 2, 2 * n_rows * upper_bound) >= 2**63:
            raise SchemaError(
                f"components up to {max_abs:g} are too large for exact sums at a scale of {scale}"
            )
        return cls(scale, n_dims, math.ceil(upper_bound))

    @property
    def narrowest_type(self) -> np.dtype:
        """The smallest integer dtype that holds every encoded value."""
        return np.min_scalar_type(-self.largest - 1).newbyteorder("<")

    def is_usable(self) -> Column:
        """Return a non-null boolean column indicating whether each row's vector is valid."""
        return _is_finite(self.n_dims)

    def integers(self, vectors: pa.ListArray) -> np.ndarray:
        """Convert valid vectors to a fixed-point matrix with one row per vector."""
        return np.floor(to_matrix(vectors).astype(np.float64) * self.scale).astype(
            np.int64
        )

    def in_pieces(
        self, batches: Batches, max_values: int = _MAX_BATCH_VALUES
    ) -> Batches:
        """Split each batch into evenly sized slices of at most roughly ``max_values`` components."""
        for batch in batches:
            n_slices = min(math.ceil(len(batch) * self.n_dims / max_values), len(batch))
            for i in range(n_slices):
                yield batch[
                    len(batch) * i // n_slices : len(batch) * (i + 1) // n_slices
                ]


def _is_finite(length: Column | int) -> Column:
    return all_between(
        col("embedding"), length, -sys.float_info.max, sys.float_info.max
    )
