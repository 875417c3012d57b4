"""Model weights stored as a table of ``layer``, ``input_index`` and ``weights``, with the bias at input index -1."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from shelfmark.errors import SchemaError
from shelfmark.functions.arrow import Batches, map_batches, to_list_array, to_matrix
from shelfmark.models.architectures import TERM_LAYER, TEXT
from shelfmark.models.network import Layers, init_layers
from shelfmark.sources import storage

# Above this many weights (16 MB), the term rows stay in a DataFrame. In-memory weights pass through the driver in
# every training round, and it holds several copies of them.
MAX_WEIGHTS = 1 << 22

IS_TERM_ROW = f"layer = '{TERM_LAYER}' AND input_index >= 0"

_SCHEMA = "layer string, input_index int, weights array<float>"
_INIT_BLOCK_ROWS = 1 << 12
# Hard limit on the number of weights collected to the driver and broadcast (128 MB).
_MAX_COLLECTED_WEIGHTS = 1 << 25


@dataclass(frozen=True, eq=False)
class Weights:
    """In-memory layer weights. If the text network's first layer is too large, ``layers`` holds only its bias and
    ``term_rows`` holds the remaining rows as a DataFrame of ``input_index`` and ``weights``.
    """

    layers: Layers
    term_rows: DataFrame | None = None

    @classmethod
    def for_text(
        cls,
        spark: SparkSession,
        n_terms: int,
        seed: int,
        max_weights: int = MAX_WEIGHTS,
    ) -> Weights:
        """Initialize a text network. The weights are identical whether or not they fit within ``max_weights``."""
        layers = init_layers(0, TEXT.units, seed)
        n_units = TEXT.units[TERM_LAYER]

        def init_block(offset: int) -> np.ndarray:
            limit = math.sqrt(6 / (n_terms + n_units))
            shape = (min(_INIT_BLOCK_ROWS, n_terms - offset), n_units)
            return (
                np.random.default_rng([seed, offset + 1])
                .uniform(-limit, limit, shape)
                .astype(np.float32)
            )

        def init_rows(batches: Batches) -> Batches:
            for offset in (
                offset for batch in batches for offset in batch["id"].to_pylist()
            ):
                rows = to_list_array(init_block(offset))
                yield pa.record_batch(
                    {
                        "input_index": np.arange(len(rows), dtype=np.int32) + offset,
                        "weights": rows,
                    }
                )

        if (
            n_terms * n_units + sum(matrix.size for matrix in layers.values())
            <= max_weights
        ):
            blocks = map(init_block, range(0, n_terms, _INIT_BLOCK_ROWS))
            return cls(layers | {TERM_LAYER: np.vstack([*blocks, layers[TERM_LAYER]])})
        offsets = spark.range(0, n_terms, _INIT_BLOCK_ROWS)
        return cls(
            layers,
            storage.materialize(
                map_batches(offsets, init_rows, "input_index int, weights array<float>")
            ),
        )

    @classmethod
    def load(cls, weights_df: DataFrame, max_weights: int = MAX_WEIGHTS) -> Weights:
        """Load weights from a DataFrame. Above ``max_weights``, the term rows stay distributed."""
        n_weights = _count_weights(weights_df)
        if n_weights <= max_weights:
            return cls(_collect_layers(weights_df, n_weights))
        dense_df = weights_df.filter(f"NOT ({IS_TERM_ROW})")
        layers = _collect_layers(dense_df, _count_weights(dense_df))
        return cls(
            layers,
            (
                weights_df.filter(IS_TERM_ROW).select("input_index", "weights")
                if TERM_LAYER in layers
                else None
            ),
        )

    def shapes(self) -> dict[str, object]:
        """Return the term row count and layer shapes, used to distinguish one model's weights from another's."""
        n_term_rows = 0 if self.term_rows is None else self.term_rows.count()
        return {
            "term rows": n_term_rows,
            **{name: matrix.shape for name, matrix in self.layers.items()},
        }

    def write(self, spark: SparkSession, path: str) -> None:
        """Atomically write the weights as a new table. In-memory layers are written without a Spark job."""
        with storage.publishing(spark, path) as staging_dir:
            if self.term_rows is not None:
                self.term_rows.withColumn("layer", lit(TERM_LAYER)).write.parquet(
                    staging_dir
                )
            storage.write_file(
                spark, f"{staging_dir}/dense.parquet", _to_parquet_bytes(self.layers)
            )


def read_weights(spark: SparkSession, path: str) -> DataFrame:
    """Read a weights table written by ``Weights.write``."""
    return spark.read.schema(_SCHEMA).parquet(path)


def _to_parquet_bytes(layers: Layers) -> bytes:
    table = pa.concat_tables(
        pa.table(
            {
                "layer": pa.repeat(name, len(matrix)),
                "input_index": np.append(np.arange(len(matrix) - 1), -1).astype(
                    np.int32
                ),
                "weights": to_list_array(matrix),
            }
        )
        for name, matrix in layers.items()
    )
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer, use_dictionary=["layer"])
    return buffer.getvalue().to_pybytes()


def _count_weights(weights_df: DataFrame) -> int:
    """Count the scalar weights across all rows."""
    return weights_df.agg(F.sum(size("weights"))).first()[0] or 0


def _collect_layers(weights_df: DataFrame, n_weights: int) -> Layers:
    """Collect one matrix per layer to the driver, raising if ``n_weights`` exceeds the broadcast limit."""
    if n_weights > _MAX_COLLECTED_WEIGHTS:
        raise SchemaError(
            f"{n_weights} weights are more than the {_MAX_COLLECTED_WEIGHTS} that can be broadcast"
        )
    rows = (
        weights_df.select("layer", "input_index", "weights")
        .toArrow()
        .sort_by("input_index")
    )
    layers = {}
    for name in rows["layer"].unique().to_pylist():
        layer_rows = rows.filter(pc.field("layer") == name)
        if not np.array_equal(
            layer_rows["input_index"], np.arange(-1, len(layer_rows) - 1)
        ):
            raise SchemaError(
                f"layer {name} must have a bias row and one row for each input from 0"
            )
        layers[name] = np.roll(
            to_matrix(layer_rows["weights"].combine_chunks()), -1, axis=0
        )
    return layers
