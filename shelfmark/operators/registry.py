"""Model registry operations on a table of versions: ``run_id``, ``model_name``, version, stage and ``source`` path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from shelfmark.errors import SchemaError
from shelfmark.operators.numbering import number_rows
from shelfmark.operators.runs import model_name
from shelfmark.operators.skew import with_group_aggregates

DEFAULT_MODELS = ("text", "image", "fusion")
SERVING_STAGES = ("Staging", "Production")
STAGES = ("None", *SERVING_STAGES, "Archived")
VERSION_COLUMNS = (
    "run_id",
    "model_name",
    "registry_version",
    "registry_stage",
    "source",
)


def registered_versions(runs: DataFrame) -> DataFrame:
    """Return the runs that already have a registry version."""
    return (
        _as_versions(runs)
        .filter("registry_version IS NOT NULL")
        .select(*VERSION_COLUMNS)
    )


def pending_runs(runs: DataFrame) -> DataFrame:
    """Return finished runs that are flagged for Staging but not yet registered."""
    pending = _as_versions(runs).filter(
        "run_status = 'FINISHED' AND args.set_staging AND registry_version IS NULL"
    )
    return pending.select("run_id", "model_name", "started_at", "source")


def stage(versions: DataFrame, pending: DataFrame) -> DataFrame:
    """Register pending runs in start order, skipping those already registered, and return all versions.

    Each run gets its model's next version and archives earlier Staging versions, so only the latest stays in Staging.
    Row numbers are assigned globally rather than per model because the queue may be skewed toward one model.
    """
    queue = number_rows(
        pending.join(versions, "run_id", "anti"),
        ["model_name", "started_at", "run_id"],
        "turn",
    )
    combined = with_group_aggregates(
        versions.select(*VERSION_COLUMNS).unionByName(
            queue.drop("started_at"), allowMissingColumns=True
        ),
        ["model_name"],
        zeroifnull(F.max("registry_version")).alias("highest"),
        F.min("turn").alias("first_turn"),
        F.max("turn").alias("last_turn"),
        salt_by="run_id",
    )
    return combined.selectExpr(
        "run_id",
        "model_name",
        "coalesce(registry_version, highest + 1 + (turn - first_turn)) AS registry_version",
        """CASE WHEN turn = last_turn THEN 'Staging'
                WHEN turn < last_turn OR registry_stage = 'Staging' AND last_turn IS NOT NULL THEN 'Archived'
                ELSE registry_stage END AS registry_stage""",
        "source",
        "turn IS NOT NULL AS is_new",
    )


def promote(versions: DataFrame) -> DataFrame:
    """Add ``new_stage``, promoting each model's highest Staging version and archiving its old Production versions.

    Models with an equal or higher version already in Production are unchanged, which makes promotion idempotent.
    """
    latest_per_stage = [
        _highest_version(col("registry_stage") == name).alias(name)
        for name in SERVING_STAGES
    ]
    new_stage = """CASE WHEN Staging IS NULL OR Production.version >= Staging.version THEN registry_stage
                        WHEN run_id = Staging.run_id THEN 'Production'
                        WHEN registry_stage = 'Production' THEN 'Archived'
                        ELSE registry_stage END AS new_stage"""
    with_latest = with_group_aggregates(
        versions, ["model_name"], *latest_per_stage, salt_by="run_id"
    )
    return with_latest.selectExpr(*versions.columns, new_stage)


def transition_stage(
    versions: DataFrame, name: str, run_id: str, stage: str
) -> DataFrame:
    """Add ``new_stage``, moving one run to ``stage``. For a serving stage, archive the model's other runs in it."""
    validate_stage(stage)
    is_superseded = (
        (col("model_name") == name)
        & (col("registry_stage") == stage)
        & lit(stage in SERVING_STAGES)
    )
    new_stage = (
        when(col("run_id") == run_id, stage)
        .when(is_superseded, "Archived")
        .otherwise(col("registry_stage"))
    )
    return versions.withColumn("new_stage", new_stage)


def validate_stage(stage: str | None) -> None:
    """Raise ``SchemaError`` if ``stage`` is not a valid registry stage."""
    if stage not in STAGES:
        raise SchemaError(f"a stage is one of {', '.join(STAGES)}, not {stage}")


def stage_changes(transitions: DataFrame) -> DataFrame:
    """Return each version's old and new stage, flagging the Production version served after the transition."""
    served_version = _highest_version(col("new_stage") == "Production").alias("served")
    return with_group_aggregates(
        transitions, ["model_name"], served_version, salt_by="run_id"
    ).selectExpr(
        *VERSION_COLUMNS[:3],
        "registry_stage AS old_stage",
        "new_stage",
        "run_id <=> served.run_id AS is_served",
    )


def model_names(versions: DataFrame) -> DataFrame:
    """Return the distinct names of all default and registered models."""
    defaults = versions.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(DEFAULT_MODELS)))
    )
    return versions.select("model_name").union(defaults).distinct()


def serving_versions(versions: DataFrame) -> DataFrame:
    """Return each model's highest version per serving stage, with counts of same-stage and newer versions."""

    def max_version_in(stage_name: str) -> Column:
        return expr(
            f"max(registry_version) FILTER (WHERE registry_stage = '{stage_name}')"
        ).alias(stage_name)

    def summarize_stage(stage_name: str) -> Column:
        return expr(f"""named_struct(
                'registry_stage', '{stage_name}',
                'registry_version', max({stage_name}),
                'run_id', min(run_id) FILTER (WHERE registry_stage = '{stage_name}' AND registry_version = {stage_name}),
                'n_in_stage', count_if(registry_stage = '{stage_name}'),
                'n_newer', count_if(registry_version > {stage_name}))""")

    with_latest = with_group_aggregates(
        versions, ["model_name"], *map(max_version_in, SERVING_STAGES), salt_by="run_id"
    )
    by_model = with_latest.groupBy("model_name").agg(
        array(*map(summarize_stage, SERVING_STAGES)).alias("stages")
    )
    return by_model.select("model_name", inline("stages")).filter("n_in_stage > 0")


def release_summary(
    before: DataFrame, after: DataFrame, log_entries: DataFrame
) -> DataFrame:
    """Return the versions added by a release, with their metrics and the number of Staging versions archived."""
    new_versions = after.join(before, "run_id", "anti")
    metrics = (
        log_entries.join(new_versions, "run_id", "semi")
        .groupBy("run_id")
        .pivot("entry_name", ["nb_train", "nb_test", "accuracy_score"])
        .max("number_value")
    )
    archived_counts = (
        before.filter("registry_stage = 'Staging'").groupBy("model_name").count()
    )
    return (
        new_versions.join(metrics, "run_id")
        .join(archived_counts, "model_name", "left")
        .selectExpr(
            "model_name",
            "bigint(nb_train) AS nb_train",
            "bigint(nb_test) AS nb_test",
            "accuracy_score AS accuracy",
            "registry_version",
            "registry_stage",
            "zeroifnull(count) AS n_archived",
        )
    )


def _highest_version(condition: Column) -> Column:
    """Aggregate matching rows to the highest ``version``, breaking ties by lowest ``run_id``; null if none match."""
    version = col("registry_version")
    return F.min(
        when(
            condition, struct(bitwise_not(version), "run_id", version.alias("version"))
        )
    )


def _as_versions(runs: DataFrame) -> DataFrame:
    source = col("source") if "source" in runs.columns else lit(None).cast("string")
    return runs.withColumns({"model_name": model_name(), "source": source})
