"""Persistent tracking of training runs: a run log, lineage records and a model registry in one directory."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from shelfmark.errors import MissingDataError
from shelfmark.operators import registry
from shelfmark.operators.lineage import ENTRY_SCHEMA, LineageEntry
from shelfmark.sources.storage import Output, materialize, write_file

_LOG_SCHEMA = "run_id string, kind string, entry_name string, text_value string, number_value double"
_VERSION_SCHEMA = (
    "run_id string, model_name string, registry_version bigint, registry_stage string, source string, "
    "is_new boolean"
)


@dataclass(frozen=True)
class TrackingStore:
    """Store for run metadata. ``run_log`` and ``lineage`` are append-only; ``registry`` gets a snapshot per change."""

    spark: SparkSession
    folder: str

    def log(self, entries: DataFrame) -> None:
        """Append entries to the run log, skipping runs that are already logged."""
        if self._log.numbers():
            entries = entries.join(
                self.logged().filter("kind = 'tag'"), "run_id", "anti"
            )
        self._log.publish({"entries": entries})

    def logged(self) -> DataFrame:
        """Return the full run log."""
        return self._log.read_all("entries", _LOG_SCHEMA)

    def record_lineage(self, entries: Sequence[LineageEntry]) -> None:
        """Append lineage entries for a run's input datasets and output artifacts."""
        with self._lineage.commit() as commit_dir:
            write_file(
                self.spark,
                f"{commit_dir}/entries.json",
                "\n".join(map(json.dumps, entries)).encode(),
            )

    def lineage(self) -> DataFrame:
        """Return the datasets and artifacts of all runs."""
        return self.spark.read.schema(ENTRY_SCHEMA).json(
            self._lineage.table_paths("entries.json")
        )

    def model_of(self, model_type: str, run_id: str | None = None) -> str:
        """Return a run's model directory, defaulting to the latest run of ``model_type``."""
        models = self.lineage().filter(
            (col("entry_name") == "model") & (col("model_type") == model_type)
        )
        latest = (
            (models.filter(col("run_id") == run_id) if run_id else models)
            .orderBy(desc("started_at"))
            .first()
        )
        if latest is None:
            raise MissingDataError(
                f"{self.folder} records no such run of type {model_type}"
            )
        return latest.location.removesuffix("/model")

    @property
    def has_registry(self) -> bool:
        """Whether the registry has at least one commit."""
        return bool(self._registry.numbers())

    def start_registry(self, versions: DataFrame) -> None:
        """Initialize the registry from existing model versions, unless it already exists."""
        if not self.has_registry:
            self._replace_registry(versions.withColumn("is_new", lit(False)))

    def stage(self, pending_runs: DataFrame) -> None:
        """Register pending runs in Staging, skipping those that already have a version."""
        self._replace_registry(registry.stage(self.versions(), pending_runs))

    def promote(self) -> DataFrame:
        """Promote each model's latest Staging version to Production; return all versions with their ``new_stage``."""
        return self._restage(registry.promote(self.versions()))

    def move(self, name: str, version: int, stage: str) -> DataFrame:
        """Transition a version, even an older one, to ``stage``; return all versions with their ``new_stage``."""
        matches = self.versions().filter(
            (col("model_name") == name) & (col("registry_version") == version)
        )
        (run_id,) = matches.agg(F.min("run_id")).first()
        if run_id is None:
            raise MissingDataError(f"no model named {name} has a version {version}")
        return self._restage(
            registry.transition_stage(self.versions(), name, run_id, stage)
        )

    def versions(self) -> DataFrame:
        """Return all model versions; ``is_new`` flags those added by the latest commit."""
        if not self.has_registry:
            return self._registry.read_all("versions", _VERSION_SCHEMA)
        return self._registry.read_latest("versions", _VERSION_SCHEMA)

    def served(self, name: str, stage: str) -> Row:
        """Return the version to serve: the model's highest version in ``stage``."""
        stage_versions = self.versions().filter(
            (col("model_name") == name) & (col("registry_stage") == stage)
        )
        latest = stage_versions.orderBy(desc("registry_version"), "run_id").first()
        if latest is None:
            raise MissingDataError(f"no saved model named {name} is in {stage}")
        return latest

    def source_of(self, name: str, stage: str = "Staging") -> str:
        """Return the model directory of the version served from ``stage``."""
        source = self.served(name, stage).source
        if source is None:
            raise MissingDataError(
                f"no saved model named {name} is in {stage}, only the record of one"
            )
        return source

    def _restage(self, transitions: DataFrame) -> DataFrame:
        transitions = materialize(transitions)
        updates = {"registry_stage": col("new_stage"), "is_new": lit(False)}
        self._replace_registry(transitions.withColumns(updates).drop("new_stage"))
        return transitions

    def _replace_registry(self, versions: DataFrame) -> None:
        with self._registry.commit() as commit_dir:
            versions.write.parquet(f"{commit_dir}/versions")
            saved_versions = self.spark.read.schema(_VERSION_SCHEMA).parquet(
                f"{commit_dir}/versions"
            )
            registry.model_names(saved_versions).write.parquet(f"{commit_dir}/models")

    @property
    def _log(self) -> Output:
        return Output(self.spark, f"{self.folder}/run_log")

    @property
    def _lineage(self) -> Output:
        return Output(self.spark, f"{self.folder}/lineage")

    @property
    def _registry(self) -> Output:
        return Output(self.spark, f"{self.folder}/registry")
