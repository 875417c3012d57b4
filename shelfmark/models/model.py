"""Trained models and distributed inference on DataFrames."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, size, when
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from shelfmark.categories import N_CATEGORIES
from shelfmark.errors import MissingDataError
from shelfmark.functions.arrow import Batches, apply_arrow_udf, to_list_array, to_matrix
from shelfmark.models.architectures import (
    BACKBONE_LAYERS,
    FUSION,
    IMAGE,
    TERM_LAYER,
    TEXT,
    Architecture,
)
from shelfmark.models.inputs import TermInputs, UploadInputs
from shelfmark.models.network import Layers, hidden_values, log_probabilities
from shelfmark.models.term_rows import map_shards, renumbered, with_shards
from shelfmark.operators.tfidf import Vocabulary, with_terms
from shelfmark.sources.storage import materialize

if TYPE_CHECKING:
    from pyspark.ml import PipelineModel

# Target number of TF-IDF entries per shard, which limits the weight rows sent to one task.
_ENTRIES_PER_SHARD = 1 << 20
# Maximum rows whose hidden activations are in memory at once, regardless of the Arrow batch size.
_SCORING_BATCH_SIZE = 512
# The layers used for scoring, keyed by (has_text, has_image).
_ROUTES = {
    (True, False): TEXT.layer_names[-1:],
    (False, True): IMAGE.layer_names,
    (True, True): FUSION.layer_names,
}


@dataclass(frozen=True, eq=False)
class Model:
    """The layers of one or more networks, plus the vocabulary if one of them takes text input.

    Only the text network's first layer grows with the training data. If it is too large to broadcast, ``layers``
    holds only its bias and ``term_weights`` holds its weight rows as a DataFrame. A model trained with a text
    preprocessing pipeline (``chain``) applies that pipeline to all input text.
    """

    layers: Layers
    vocabulary: Vocabulary | None = None
    term_weights: DataFrame | None = None
    chain: PipelineModel | None = None

    def with_layers(self, layers: Layers) -> Model:
        """Return a copy of this model with the given layers added or replaced."""
        return replace(self, layers={**self.layers, **layers})

    def has(self, architecture: Architecture) -> bool:
        """Return whether the model contains every layer of the architecture."""
        return all(name in self.layers for name in architecture.layer_names)

    def require(self, names: Sequence[str]) -> Layers:
        """Return the named layers, raising ``MissingDataError`` if any are missing."""
        missing = [name for name in names if name not in self.layers]
        if missing:
            raise MissingDataError(f"the model lacks the layer(s) {', '.join(missing)}")
        return {name: self.layers[name] for name in names}

    @property
    def backbone_width(self) -> int:
        """The number of backbone features the image layer expects."""
        (matrix,) = self.require(IMAGE.layer_names).values()
        return len(matrix) - 1

    @property
    def backbone_layers(self) -> Layers:
        """The image backbone's layers, or an empty dict if the model has no backbone of its own."""
        return {
            name: self.layers[name] for name in BACKBONE_LAYERS if name in self.layers
        }

    def upload_features(self, image: Column) -> Column:
        """Extract features from an uploaded image using the model's own backbone. Null inputs return null."""
        get_matrices = self._for_tasks(BACKBONE_LAYERS)

        def extract_features(column: pa.Array) -> pa.Array:
            features = (
                UploadInputs(column.drop_null())
                .through(hidden_values, get_matrices())
                .astype(np.float32)
            )
            return to_list_array(
                features, column.is_valid().to_numpy(zero_copy_only=False)
            )

        return apply_arrow_udf(extract_features, "array<float>", image)

    def features(self, architecture: Architecture, inputs: Column) -> Column:
        """Compute the activations that feed the network's output layer."""
        get_matrices = self._for_tasks(architecture.layer_names[:-1])
        return apply_arrow_udf(
            lambda column: to_list_array(
                architecture.inputs(column).through(hidden_values, get_matrices())
            ),
            "array<double>",
            inputs,
        )

    def best_guess(self, architecture: Architecture, inputs: Column) -> Column:
        """Return the network's top prediction as a struct of ``ordinal`` and ``probability``."""
        get_matrices = self._for_tasks(architecture.layer_names)

        def predict(column: pa.Array) -> pa.Array:
            # Round to float32 so that the result does not depend on how rows are batched.
            scores = np.exp(
                architecture.inputs(column).through(log_probabilities, get_matrices())
            ).astype(np.float32)
            predictions = [
                scores.argmax(axis=1).astype(np.int32),
                scores.max(axis=1).astype(np.float64),
            ]
            return pa.StructArray.from_arrays(predictions, ["ordinal", "probability"])

        return apply_arrow_udf(
            predict, "struct<ordinal:int,probability:double>", inputs
        )

    def with_terms(self, df: DataFrame) -> DataFrame:
        """Add ``terms``, counted from the raw text with the same preprocessing as in training."""
        if self.chain is None:
            return with_terms(df)
        (*stages, weighting_stage), transformed = self.chain.stages, df
        for stage in stages:
            transformed = stage.transform(transformed)
        return transformed.select(
            *df.columns, col(weighting_stage.getInputCol()).alias("terms")
        )

    def with_text_features(self, documents: DataFrame, key: str) -> DataFrame:
        """Replace ``terms`` with ``text_features``, the text network's hidden activations."""
        bias = self.require([TERM_LAYER])[TERM_LAYER][-1].astype(np.float64)
        vectors = self.vocabulary.vectorize(documents, key)
        if self.term_weights is None:
            return vectors.withColumn(
                "text_features", self.features(TEXT, col("vector"))
            ).drop("vector")

        def featurize(
            batches: Batches, terms: np.ndarray, matrix: np.ndarray
        ) -> Batches:
            for batch in batches:
                features = TermInputs(renumbered(batch["vector"], terms)).through(
                    hidden_values, [matrix]
                )
                yield batch.drop_columns("vector").append_column(
                    "text_features", to_list_array(features)
                )

        vectors, parallelism = (
            materialize(vectors),
            documents.sparkSession.sparkContext.defaultParallelism,
        )
        n_entries = vectors.agg(F.sum(size("vector.indices"))).first()[0] or 0
        shards = range(max(math.ceil(n_entries / _ENTRIES_PER_SHARD), parallelism))
        texts = vectors.withColumn("lane", pmod(F.hash(key), lit(len(shards))))
        fields = [
            StructField(f.name, f.dataType, True, f.metadata)
            for f in vectors.drop("vector").schema
        ]
        schema = StructType(fields).add("text_features", ArrayType(DoubleType()))
        return map_shards(
            texts,
            with_shards(self.term_weights, texts, "vector.indices"),
            shards,
            bias,
            featurize,
            schema,
        )

    def output_percents(self, architecture: Architecture, features: Column) -> Column:
        """Apply the output layer to get the 27 class percentages by ordinal, to two decimals. Nulls stay null."""
        routes = {(True,): self._for_tasks(architecture.layer_names[-1:])}
        return apply_arrow_udf(
            lambda column: _route_and_score([column], routes), "array<double>", features
        )

    def with_routed_percents(
        self, documents: DataFrame, key: str, has_text: Column, backbone: Column
    ) -> DataFrame:
        """Replace ``terms`` with class ``percents`` from the text or image network, or from fusion if both apply.

        If the model can be broadcast, vectorization, feature extraction and scoring run in a single Python worker.
        """
        routes = {
            modalities: self._for_tasks(names) for modalities, names in _ROUTES.items()
        }
        if self.term_weights is not None or not self.vocabulary.fits_broadcast:
            inputs = when(has_text, col("text_features")), backbone
            percents = apply_arrow_udf(
                lambda *columns: _route_and_score(columns, routes),
                "array<double>",
                *inputs,
            )
            return (
                self.with_text_features(documents, key)
                .withColumn("percents", percents)
                .drop("text_features")
            )
        vectorize = self.vocabulary.vectorizer()
        get_first_layer = self._for_tasks([TERM_LAYER])

        def score(
            terms: pa.Array, text_flags: pa.Array, image_features: pa.Array
        ) -> pa.Array:
            text_mask = text_flags.fill_null(False).to_numpy(zero_copy_only=False)
            text_features = TermInputs(vectorize(terms).filter(text_mask)).through(
                hidden_values, get_first_layer()
            )
            return _route_and_score(
                [to_list_array(text_features, text_mask), image_features], routes
            )

        percents = apply_arrow_udf(
            score, "array<double>", col("terms"), has_text, backbone
        )
        return documents.withColumn("percents", percents).drop("terms")

    @cached_property
    def _shared(self) -> Broadcast[Layers]:
        return SparkSession.active().sparkContext.broadcast(self.layers)

    def _for_tasks(self, names: Sequence[str]) -> Callable[[], list[np.ndarray]]:
        """Return a function that tasks call to read the named layers from the broadcast as float64."""
        self.require(names)
        broadcast_layers = self._shared
        return lambda: [
            broadcast_layers.value[name].astype(np.float64) for name in names
        ]


def _route_and_score(
    columns: Sequence[pa.Array],
    routes: dict[tuple[bool, ...], Callable[[], list[np.ndarray]]],
) -> pa.Array:
    valid_mask = np.column_stack(
        [column.is_valid().to_numpy(zero_copy_only=False) for column in columns]
    )
    percents = np.zeros((len(valid_mask), N_CATEGORIES))
    for modalities, get_matrices in routes.items():
        rows = np.flatnonzero((valid_mask == modalities).all(axis=1))
        matrices = get_matrices()
        for start in range(0, len(rows), _SCORING_BATCH_SIZE):
            indices = rows[start : start + _SCORING_BATCH_SIZE]
            values = np.hstack(
                [
                    to_matrix(column.take(indices))
                    for column, used in zip(columns, modalities)
                    if used
                ]
            )
            percents[indices] = np.round(
                100 * np.exp(log_probabilities(matrices, values)), 2
            )
    scored_mask = valid_mask.any(axis=1)
    return to_list_array(percents[scored_mask], scored_mask)
