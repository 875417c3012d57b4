"""Save and load vocabularies and models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from shelfmark.errors import MissingDataError
from shelfmark.models.model import Model
from shelfmark.operators.tfidf import Vocabulary
from shelfmark.sources import storage
from shelfmark.sources.tables import has_table, read_table
from shelfmark.sources.tracking import TrackingStore
from shelfmark.sources.weights import IS_TERM_ROW, MAX_WEIGHTS, Weights, read_weights

_VOCABULARY_SCHEMA = "term string, term_index bigint, doc_count bigint, idf double"


@dataclass(frozen=True)
class ServingConfig:
    """The name and stage of the model to serve from the registry in ``tracking_dir``."""

    tracking_dir: str | None = None
    model_name: str = "fusion"
    stage: str = "Production"

    def load(self, spark: SparkSession, fallback_folder: str | None = None) -> Model:
        """Load the registered model, or the model in ``fallback_folder`` if no registry is configured."""
        if self.tracking_dir is None:
            return load_model(spark, fallback_folder)
        return load_model(
            spark,
            TrackingStore(spark, self.tracking_dir).source_of(
                self.model_name, self.stage
            ),
        )


def write_vocabulary(vocabulary_df: DataFrame, path: str) -> None:
    """Write terms with their index and IDF as JSON lines."""
    vocabulary_df.write.json(path)


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read a vocabulary table exactly as written by ``write_vocabulary``."""
    return spark.read.json(path, _VOCABULARY_SCHEMA, mode="FAILFAST")


def save_model(spark: SparkSession, folder: str, model: Model) -> None:
    """Save a model's layers, vocabulary, IDF values and text preprocessing pipeline to ``{folder}/model``."""
    Weights(model.layers, model.term_weights).write(spark, f"{folder}/model/layers")
    if model.vocabulary is not None:
        write_vocabulary(model.vocabulary.table, f"{folder}/model/vocabulary")
    if model.chain is not None:
        model.chain.save(f"{folder}/model/chain")


def has_model(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder, or its latest commit, contains a model written by ``save_model``."""
    return storage.exists(
        spark, f"{storage.resolve_current_folder(spark, folder)}/model"
    )


def load_model(
    spark: SparkSession, folder: str, max_weights: int = MAX_WEIGHTS
) -> Model:
    """Load a model from a folder with a ``model_weights`` table, a training output, or one of its commits.

    Above ``max_weights``, the text network's first layer stays in a DataFrame and is accessed with a join.
    """
    weights_df, terms_df = _read_model_tables(spark, folder)
    weights = Weights.load(weights_df, max_weights)
    pipeline_path = f"{storage.resolve_current_folder(spark, folder)}/model/chain"
    pipeline = (
        PipelineModel.load(pipeline_path)
        if storage.exists(spark, pipeline_path)
        else None
    )
    return Model(
        weights.layers,
        None if terms_df is None else Vocabulary(terms_df),
        weights.term_rows,
        pipeline,
    )


def load_vocabulary(spark: SparkSession, folder: str) -> Vocabulary:
    """Load a model's vocabulary without loading its weights."""
    _, terms_df = _read_model_tables(spark, folder)
    if terms_df is None:
        raise MissingDataError(f"the model in {folder} has no vocabulary")
    return Vocabulary(terms_df)


def _read_model_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame | None]:
    if has_table(spark, folder, "model_weights"):
        weights_df = read_table(spark, folder, "model_weights")
        return weights_df, weights_df.filter(IS_TERM_ROW).selectExpr(
            "term", "bigint(input_index) AS term_index", "idf"
        )
    model_path = f"{storage.resolve_current_folder(spark, folder)}/model"
    if not has_model(spark, folder):
        raise MissingDataError(
            f"{folder} holds neither model_weights.parquet nor a saved model"
        )
    has_vocabulary = storage.exists(spark, f"{model_path}/vocabulary")
    terms_df = (
        read_vocabulary(spark, f"{model_path}/vocabulary") if has_vocabulary else None
    )
    return read_weights(spark, f"{model_path}/layers"), terms_df
