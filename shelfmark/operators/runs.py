"""Analyze the histories and arguments of training runs. Each history is scanned as an array within its row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
)

from shelfmark.functions.columns import nan_to_null

METRICS = ("loss", "accuracy", "val_loss", "val_accuracy")
# Defaults for arguments that a run does not specify.
DEFAULT_ARGUMENTS = {
    "batch_size": 96,
    "train_patience": 10,
    "epochs": 100,
    "set_staging": False,
}


def model_name() -> Column:
    """Return a run's registered model name, falling back to its model type."""
    return coalesce("args.registered_model", "model_type")


def history_entries(runs: DataFrame) -> DataFrame:
    """Explode each history into rows with a 1-based ``entry_no``, replacing NaN with null."""
    entries = runs.select("run_id", posexplode("history").alias("place", "entry"))
    metrics = (nan_to_null(col(f"entry.{name}")).alias(name) for name in METRICS)
    return entries.select(
        "run_id", (col("place") + 1).alias("entry_no"), "entry.epoch", *metrics
    )


def with_progress(entries: DataFrame) -> DataFrame:
    """Add each run's non-null count (``n_validated``) and running maximum (``best_so_far``) of ``val_accuracy``."""
    running_window = Window.partitionBy("run_id").orderBy("entry_no")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return entries.withColumns(
        {
            "n_validated": count("val_accuracy").over(full_window),
            "best_so_far": F.max("val_accuracy").over(running_window),
        }
    )


def early_stops(runs: DataFrame) -> DataFrame:
    """Find where each run would stop after ``patience`` entries without improvement, and count the entries skipped."""
    patience = greatest(
        coalesce("args.train_patience", lit(DEFAULT_ARGUMENTS["train_patience"])),
        lit(1),
    )
    with_improvements = runs.withColumns(
        {
            "patience": patience,
            "n_entries": zeroifnull(array_size("history")),
            "gains": _improvement_positions(lit(None)),
        }
    )
    last_improvement_sql = (
        "aggregate(gains, 0L, (last, gain) -> IF(gain - last <= patience, gain, last))"
    )
    with_stop_position = with_improvements.withColumn(
        "due", F.expr(last_improvement_sql) + col("patience")
    )
    return with_stop_position.withColumn(
        "stop_entry", F.expr("IF(due <= n_entries, int(due), NULL)")
    ).selectExpr(
        "run_id",
        "patience",
        "n_entries",
        "stop_entry",
        "get(history, stop_entry - 1).epoch AS stop_epoch",
        "zeroifnull(n_entries - stop_entry) AS n_spared",
    )


def best_checkpoints(runs: DataFrame) -> DataFrame:
    """Return each run's checkpoint count and best checkpoint.

    A checkpoint is an entry whose validation accuracy exceeds the initial value and all earlier entries.
    """
    with_improvements = runs.withColumn(
        "gains", _improvement_positions(nan_to_null(col("initial_val_accuracy")))
    )
    best_entry = F.expr("get(history, try_element_at(gains, -1) - 1)")
    return with_improvements.select(
        "run_id",
        array_size("gains").alias("n_saved"),
        F.expr("try_element_at(gains, -1)").alias("best_entry"),
        best_entry["epoch"].alias("best_epoch"),
        best_entry["val_accuracy"].alias("val_accuracy"),
        nan_to_null(best_entry["val_loss"]).alias("val_loss"),
    )


def log_entries(runs: DataFrame, extra_metrics: Sequence[str] = ()) -> DataFrame:
    """Unpivot tags, parameters and metrics into ``kind``, ``entry_name`` and ``text_value`` or ``number_value``."""

    def build_stack_rows(kind: str, expressions: dict[str, str]) -> list[str]:
        template = (
            "string(NULL), nanvl(double({}), NULL)"
            if kind == "metric"
            else "string({}), double(NULL)"
        )
        return [
            f"'{kind}', '{name}', {template.format(expr)}"
            for name, expr in expressions.items()
        ]

    parameters = {
        name: f"coalesce(args.{name}, {default})"
        for name, default in DEFAULT_ARGUMENTS.items()
    }
    rows = [
        *build_stack_rows("tag", {"type": "model_type"}),
        *build_stack_rows("param", {**parameters, "registered_model": "model_name"}),
        *build_stack_rows(
            "metric", {name: name for name in ("nb_train", "nb_test", *extra_metrics)}
        ),
        *build_stack_rows(
            "metric", {name: f"try_element_at(history, -1).{name}" for name in METRICS}
        ),
    ]
    stack_sql = f"stack({len(rows)}, {', '.join(rows)}) AS (kind, entry_name, text_value, number_value)"
    unpivoted = runs.withColumn("model_name", model_name()).selectExpr(
        "run_id", stack_sql
    )
    return unpivoted.filter("text_value IS NOT NULL OR number_value IS NOT NULL")


def _improvement_positions(baseline: Column) -> Column:
    """Return the 1-based positions where validation accuracy exceeds ``baseline`` and all earlier entries."""

    def make_state(position: Column, best: Column, improvements: Column) -> Column:
        return struct(
            position.alias("position"), best.alias("best"), improvements.alias("gains")
        )

    def update_state(state: Column, accuracy: Column) -> Column:
        position = state["position"] + 1
        best = state["best"]
        improvements = state["gains"]
        is_improvement = coalesce(accuracy > best, accuracy.isNotNull())
        improvements = when(
            is_improvement, concat(improvements, array(position))
        ).otherwise(improvements)
        return make_state(position, greatest(best, accuracy), improvements)

    initial_state = make_state(
        lit(0), baseline.cast("double"), array().cast("array<int>")
    )
    accuracies = transform(coalesce("history.val_accuracy", array()), nan_to_null)
    return aggregate(accuracies, initial_state, update_state)["gains"]
