"""Compress embeddings to a few bytes each with product quantization.

Each vector is split into contiguous subvectors, and each subvector is replaced by the index of the nearest centroid in
its subspace's codebook. The codebooks are trained on all vectors with Lloyd's algorithm (k-means). Each task builds
ball trees over its own subvectors once and persists them to shared storage. Each iteration traverses those trees with
the current codebooks and aggregates a sum and count per centroid. Vectors are never shuffled.

All distances and sums that affect the result are exact integers, so the codes are independent of both the tree
structure and the partitioning.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, struct
from pyspark.sql.types import ArrayType, StructType

from shelfmark.errors import SchemaError
from shelfmark.functions.arrow import (
    Batches,
    apply_arrow_udf,
    map_batches,
    to_list_array,
)
from shelfmark.llm.anchors import LEAF_SIZE, BallTrees
from shelfmark.llm.vectors import FixedPointSpec
from shelfmark.llm.words import as_lists
from shelfmark.operators.sums import sum_over_batches
from shelfmark.sources.storage import materialize_as_parquet, write_file


@dataclass(frozen=True)
class Quantization:
    """Product quantization settings: ``n_parts`` codebooks of ``n_entries`` centroids each.

    Training runs for ``rounds`` iterations on the fixed-point components ``floor(scale * x)``. ``block_values``
    (components per block of trees) and ``leaf_points`` (points per leaf) bound memory use and do not affect results.
    """

    n_parts: int = 8
    n_entries: int = 16
    rounds: int = 6
    scale: int = 4096
    block_values: int = 1 << 18
    leaf_points: int = LEAF_SIZE

    def __post_init__(self) -> None:
        if (
            min(self.n_parts, self.scale, self.block_values, self.leaf_points) < 1
            or not 0 < self.n_entries <= 256
        ):
            raise ValueError(
                "n_entries must be from 1 to 256, and the other sizes at least 1"
            )


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Codebooks for ``n_dims``-dimensional vectors at a fixed-point ``scale``.

    ``entries`` holds the integer centroids, indexed by (subspace, centroid, component).
    """

    scale: int
    n_dims: int
    entries: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        """Load codebooks from a JSON file written by ``save``."""
        record = spark.read.json(
            path, "scale bigint, n_dims int, shape array<int>, entries array<bigint>"
        ).first()
        return cls(
            record.scale,
            record.n_dims,
            np.array(record.entries, np.int64).reshape(record.shape),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the codebooks to a new JSON file."""
        record = {
            **vars(self),
            "shape": self.entries.shape,
            "entries": self.entries.ravel().tolist(),
        }
        write_file(spark, path, json.dumps(record).encode())

    def sha256(self) -> str:
        """Hash the centroid components as comma-separated decimals, to check that two sets of codes are comparable."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its code, using the midpoint of each fixed-point interval. Nulls stay null."""
        broadcast_codebooks = SparkSession.active().sparkContext.broadcast(self)
        n_parts = len(self.entries)

        def decode_batch(codes: pa.Array) -> pa.Array:
            codebooks = broadcast_codebooks.value
            indices = np.frombuffer(
                b"".join(codes.drop_null().to_pylist()), np.uint8
            ).reshape(-1, n_parts)
            padded = np.hstack(
                [
                    centroids[selected]
                    for centroids, selected in zip(codebooks.entries, indices.T)
                ]
            )
            vectors = ((padded[:, : codebooks.n_dims] + 0.5) / codebooks.scale).astype(
                np.float32
            )
            return to_list_array(
                vectors, codes.is_valid().to_numpy(zero_copy_only=False)
            )

        return apply_arrow_udf(decode_batch, "array<float>", code)


@dataclass(frozen=True)
class PartTrees:
    """Materialized ball trees. Each row of ``blocks`` holds input ``rows`` and the ``trees`` over their subvectors."""

    blocks: DataFrame
    grid: FixedPointSpec
    n_parts: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        quantization: Quantization = Quantization(),
        keep: Sequence[str] = ("vec_id",),
    ) -> PartTrees:
        """Build trees over every valid ``embedding`` (see ``FixedPointSpec``), retaining the ``keep`` columns."""
        spec = FixedPointSpec.measure(embeddings, quantization.scale)
        n_parts = quantization.n_parts

        def build_trees(batches: Batches) -> Batches:
            for batch in spec.in_pieces(batches, quantization.block_values):
                trees = BallTrees.build(
                    _split_subvectors(spec.integers(batch["embedding"]), n_parts),
                    quantization.leaf_points,
                )
                rows = as_lists(np.array([0, len(batch)]), batch["row"])
                yield pa.record_batch({"rows": rows, "trees": [trees.to_bytes()]})

        valid_df = embeddings.filter(spec.is_usable()).select(
            struct(*keep).alias("row"), "embedding"
        )
        schema = (
            StructType()
            .add("rows", ArrayType(valid_df.schema["row"].dataType))
            .add("trees", "binary")
        )
        return cls(
            materialize_as_parquet(
                map_batches(valid_df, build_trees, schema), "part-trees"
            ),
            spec,
            n_parts,
        )

    def refine(self, codebooks: Codebooks) -> Codebooks:
        """Run one Lloyd iteration, moving each centroid to the floored mean of its assigned subvectors.

        Centroids of empty clusters are left unchanged.
        """
        self._check(codebooks)
        centroids = codebooks.entries
        if not centroids.size:
            return codebooks
        broadcast_centroids = self.blocks.sparkSession.sparkContext.broadcast(centroids)
        sub_dim = centroids.shape[2]

        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            return sum(
                BallTrees.from_bytes(trees.as_py()).totals(broadcast_centroids.value)
                for trees in batch["trees"]
            )

        totals = sum_over_batches(
            self.blocks.select("trees"),
            aggregate_batch,
            (centroids.size // sub_dim, sub_dim + 1),
            np.int64,
        )
        sums, counts = np.split(
            totals.reshape(*centroids.shape[:2], -1), [sub_dim], axis=2
        )
        return replace(
            codebooks,
            entries=np.where(counts > 0, sums // np.maximum(counts, 1), centroids),
        )

    def encode(self, codebooks: Codebooks) -> DataFrame:
        """Return the retained columns, the ``code`` (one byte per subvector) and its squared quantization ``error``."""
        self._check(codebooks)
        broadcast_centroids = self.blocks.sparkSession.sparkContext.broadcast(
            codebooks.entries
        )

        def assign_codes(batches: Batches) -> Batches:
            for rows, trees in (
                block for batch in batches for block in zip(*batch.columns)
            ):
                indices, squared_distances = BallTrees.from_bytes(
                    trees.as_py()
                ).nearest(broadcast_centroids.value)
                buffers = [None, pa.py_buffer(indices.T.astype(np.uint8).tobytes())]
                codes = pa.Array.from_buffers(
                    pa.binary(len(indices)), indices.shape[1], buffers
                ).cast(pa.binary())
                yield pa.record_batch(
                    {
                        "row": rows.values,
                        "code": codes,
                        "error": squared_distances.sum(axis=0),
                    }
                )

        row_type = self.blocks.schema["rows"].dataType.elementType
        schema = (
            StructType().add("row", row_type).add("code", "binary").add("error", "long")
        )
        return map_batches(self.blocks, assign_codes, schema).select(
            "row.*", "code", "error"
        )

    def _check(self, codebooks: Codebooks) -> None:
        codebook_params = codebooks.scale, codebooks.n_dims, len(codebooks.entries)
        if self.grid.n_dims and codebook_params != (
            self.grid.scale,
            self.grid.n_dims,
            self.n_parts,
        ):
            raise SchemaError(
                "the codebooks were learnt for another scale, length of vector or number of parts"
            )


def compress(
    embeddings: DataFrame,
    quantization: Quantization = Quantization(),
    keep: Sequence[str] = ("vec_id",),
) -> tuple[Codebooks, DataFrame]:
    """Train codebooks on all ``embeddings`` (vec_id, embedding) and return them with the output of ``encode``.

    Centroids are initialized from the vectors with the smallest ids, with null ids last and ties broken by vector.
    With fewer than ``n_entries`` vectors, each codebook has one centroid per vector. Vectors that are null or empty,
    contain a null or non-finite component, or differ from the most common length are dropped. An empty table yields
    no rows and empty codebooks.

    Vectors are zero-padded to a multiple of ``n_parts``. Duplicate rows are each counted and encoded, and distance
    ties go to the lower centroid index. Other columns not in ``keep`` are ignored regardless of their names.
    """
    trees = PartTrees.build(embeddings, quantization, keep)
    spec = trees.grid
    valid_df = embeddings.filter(trees.grid.is_usable())
    seed_df = (
        valid_df.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(quantization.n_entries)
        .select("embedding")
    )
    seeds = spec.integers(seed_df.toArrow()["embedding"].combine_chunks())
    codebooks = Codebooks(
        spec.scale, spec.n_dims, _split_subvectors(seeds, quantization.n_parts)
    )
    for _ in range(quantization.rounds):
        codebooks = trees.refine(codebooks)
    return codebooks, trees.encode(codebooks)


def _split_subvectors(vectors: np.ndarray, n_parts: int) -> np.ndarray:
    """Zero-pad and split vectors into an array indexed by (subspace, vector, component)."""
    n_vectors, n_dims = vectors.shape
    sub_dim = math.ceil(n_dims / n_parts)
    padded = np.pad(vectors, ((0, 0), (0, n_parts * sub_dim - n_dims)))
    return np.ascontiguousarray(
        padded.reshape(n_vectors, n_parts, sub_dim).swapaxes(0, 1)
    )
