"""PCA whitening: center embeddings and scale their leading principal components to unit variance.

The model is fitted on deduplicated vectors so that a heavily duplicated vector cannot bias the components.
Deduplication is the only shuffle, and duplicates are reduced map-side before it. One pass then computes exact sums,
and a second computes the covariance, centering before multiplying to avoid precision loss when the mean is large.
Only the aggregates are collected to the driver. The projection is broadcast, so rows are whitened without a shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import ArrayType, DoubleType, StructType

from shelfmark.functions.arrow import Batches, map_batches, to_list_array
from shelfmark.llm.eigen import leading_eigenpairs
from shelfmark.llm.vectors import FixedPointSpec
from shelfmark.operators.sums import sum_over_batches
from shelfmark.sources.storage import materialize_as_parquet, write_file

# Eigenvalues below this fraction of the largest are rounding noise, which dividing by their square root would amplify.
_MIN_VARIANCE = 1e-11
_MODEL_SCHEMA = (
    "grid struct<scale:bigint,n_dims:int,largest:bigint>, n_vectors bigint, sums array<bigint>, "
    "total_variance double, variances array<double>, components array<array<double>>"
)


@dataclass(frozen=True)
class DistinctVectors:
    """A materialized table of deduplicated valid vectors, each stored as packed fixed-point integers."""

    rows: DataFrame
    grid: FixedPointSpec

    @classmethod
    def of(cls, embeddings: DataFrame, scale: int = 256) -> DistinctVectors:
        """Deduplicate the valid vectors in ``embedding`` by their fixed-point values, ``floor(scale * component)``."""
        spec = FixedPointSpec.measure(embeddings, scale)

        def pack_vectors(batches: Batches) -> Batches:
            for batch in spec.in_pieces(batches):
                vectors = spec.integers(batch["embedding"]).astype(spec.narrowest_type)
                packed = pa.Array.from_buffers(
                    pa.binary(vectors[0].nbytes),
                    len(batch),
                    [None, pa.py_buffer(vectors)],
                )
                yield pa.record_batch({"vector": packed.cast(pa.binary())})

        packed_df = map_batches(
            embeddings.filter(spec.is_usable()).select("embedding"),
            pack_vectors,
            "vector binary",
        )
        return cls(
            materialize_as_parquet(packed_df.distinct(), "distinct-vectors"), spec
        )

    def total(
        self,
        aggregate_fn: Callable[[np.ndarray], np.ndarray],
        shape: tuple[int, int],
        dtype: type,
    ) -> np.ndarray:
        """Sum ``aggregate_fn(vectors)`` over bounded-size batches of the table."""
        spec = self.grid

        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            buffers = (
                b"".join(batch_slice["vector"].to_pylist())
                for batch_slice in spec.in_pieces([batch])
            )
            matrices = (
                np.frombuffer(buffer, spec.narrowest_type).reshape(-1, spec.n_dims)
                for buffer in buffers
            )
            return sum(aggregate_fn(vectors.astype(np.int64)) for vectors in matrices)

        return sum_over_batches(self.rows, aggregate_batch, shape, dtype)


@dataclass(frozen=True, eq=False)
class Whitening:
    """A PCA whitening model fitted on ``n_vectors`` vectors with per-dimension ``sums``.

    The columns of ``components`` are unit-length principal components, in descending order of variance.
    """

    grid: FixedPointSpec
    n_vectors: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(cls, vectors: DistinctVectors, n_components: int) -> Whitening:
        """Fit up to ``n_components`` principal components using the population covariance (divided by n).

        Zero-variance directions are dropped, so n vectors yield at most n - 1 components and an empty table yields
        none. Components with equal variance form an arbitrary orthogonal basis of their eigenspace.
        """
        n_dims = vectors.grid.n_dims
        (totals,) = vectors.total(
            lambda batch: np.append(batch.sum(axis=0), len(batch)),
            (1, n_dims + 1),
            np.int64,
        )
        sums, n_vectors = totals[:-1], int(totals[-1])

        def compute_scatter_matrix(batch: np.ndarray) -> np.ndarray:
            centered = _subtract_mean(batch, sums, n_vectors)
            return centered.T @ centered

        covariance = vectors.total(
            compute_scatter_matrix, (n_dims, n_dims), np.float64
        ) / max(n_vectors, 1)
        variances, components = leading_eigenpairs(covariance, n_components)
        has_variance = variances > _MIN_VARIANCE * variances.max(initial=0)
        return cls(
            vectors.grid,
            n_vectors,
            sums,
            float(covariance.trace()),
            variances[has_variance],
            components[:, has_variance],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        """Load a model from a JSON file written by ``save``."""
        spec, n_vectors, sums, total_variance, variances, components = spark.read.json(
            path, _MODEL_SCHEMA
        ).first()
        matrix = np.reshape(components, (len(sums), len(variances)))
        return cls(
            FixedPointSpec(*spec),
            n_vectors,
            np.array(sums, np.int64),
            total_variance,
            np.array(variances),
            matrix,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new JSON file."""
        write_file(
            spark, path, json.dumps(asdict(self), default=np.ndarray.tolist).encode()
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Project fixed-point vectors into the whitened space."""
        return _subtract_mean(vectors, self.sums, self.n_vectors) @ (
            self.components / np.sqrt(self.variances)
        )

    def identity_error(self, vectors: DistinctVectors) -> float:
        """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix."""
        broadcast_model = vectors.rows.sparkSession.sparkContext.broadcast(self)
        n_components = len(self.variances)

        def compute_moments(batch: np.ndarray) -> np.ndarray:
            whitened = np.column_stack(
                [broadcast_model.value.project(batch), np.ones(len(batch))]
            )
            return whitened.T @ whitened

        totals = vectors.total(
            compute_moments, (n_components + 1, n_components + 1), np.float64
        )
        means = totals / max(totals[-1, -1], 1)
        covariance = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
        return float(np.abs(covariance - np.eye(n_components)).max(initial=0))

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Return each vector's exact squared distance from the mean times ``n_vectors**2``; null on int64 overflow."""
        # Integer arithmetic wraps, so the sum is exact whenever it fits in int64. The float estimate detects large
        # overflows, and the sign bit detects those near the limit.
        exact = np.square(self.n_vectors * vectors - self.sums).sum(axis=1)
        estimate = np.square(
            _subtract_mean(vectors, self.sums, self.n_vectors) * self.n_vectors
        ).sum(axis=1)
        return pa.array(exact, mask=(estimate > 1.5 * 2**63) | (exact < 0))


def whiten(
    embeddings: DataFrame, model: Whitening, keep: Sequence[str] = ("vec_id",)
) -> DataFrame:
    """Return the ``keep`` columns, the ``whitened`` vector and the ``deviation`` outlier score for each embedding.

    Vectors that are null or empty, contain a null or non-finite component, or do not match the model's input dimension
    are dropped. An empty table yields no rows. Duplicate rows and rows with a null id are preserved. High-dimensional
    vectors are processed in small batches. Other columns are ignored regardless of their names.
    """
    broadcast_model = embeddings.sparkSession.sparkContext.broadcast(model)
    spec = model.grid

    def whiten_batches(batches: Batches) -> Batches:
        for batch in spec.in_pieces(batches):
            vectors = spec.integers(batch["embedding"])
            whitened = to_list_array(broadcast_model.value.project(vectors))
            deviations = broadcast_model.value.deviations(vectors)
            yield pa.record_batch(
                {"row": batch["row"], "whitened": whitened, "deviation": deviations}
            )

    valid_df = embeddings.filter(spec.is_usable()).select(
        struct(*keep).alias("row"), "embedding"
    )
    schema = (
        StructType([valid_df.schema["row"]])
        .add("whitened", ArrayType(DoubleType()))
        .add("deviation", "long")
    )
    return map_batches(valid_df, whiten_batches, schema).select(
        "row.*", "whitened", "deviation"
    )


def _subtract_mean(vectors: np.ndarray, sums: np.ndarray, n_vectors: int) -> np.ndarray:
    """Center vectors, subtracting the integer part of the mean exactly to preserve precision."""
    quotient, remainder = np.divmod(sums, n_vectors)
    return (vectors - quotient) - remainder / n_vectors
