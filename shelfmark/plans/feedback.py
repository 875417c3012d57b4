"""Jobs that ingest, update, export and aggregate seller feedback.

The ingest and update jobs maintain a persistent table in their output folder, initialized as a copy of the input
table. Jobs that read only the feedback also accept such a folder as ``input_dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfmark.errors import SchemaError
from shelfmark.operators import changes, evaluation, feedback, replay
from shelfmark.operators.feedback import CHANGES, DEFAULT_VERSION, PAIR, POST
from shelfmark.operators.ranges import even_borders, range_number
from shelfmark.operators.skew import task_count
from shelfmark.sources.feedback_store import read_feedback, read_json, write_json
from shelfmark.sources.feedback_table import RANGE_ROWS, FeedbackTable
from shelfmark.sources.storage import Output, materialize, run_concurrently
from shelfmark.sources.tables import read_categories, read_table, spread

_PERIODS_PER_TASK = 4


def parse_feedback_posts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each post body against its schema, and write invalid posts to ``refused`` with their payload."""
    posts = materialize(feedback.distinct_posts(_read_calls(spark, input_dir, POST)))
    Output.at(spark, output_dir).publish({"refused": feedback.bad_posts(posts)})
    return posts.drop("payload")


def ingest_feedback(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_version: str = DEFAULT_VERSION,
    by_posted_version: bool = False,
) -> DataFrame:
    """Insert posts into a copy of the feedback table using the service's rules, and return each post's outcome.

    A post is a duplicate if its product already has feedback for the configured ``model_version``, regardless of the
    posted version. With ``by_posted_version``, the posted version is checked instead. Calls already processed into
    the output are skipped.
    """
    all_posts = feedback.distinct_posts(
        _read_calls(spark, input_dir, POST), model_version
    )
    table, posts = _load_table_and_pending_calls(all_posts, input_dir, output_dir)
    inserted, rejected = feedback.ingest(
        posts,
        table.pairs_of(posts),
        table.layout.next_id,
        model_version,
        by_posted_version=by_posted_version,
    )
    table = table.changed(
        None,
        _to_feedback_rows(inserted),
        added=inserted,
        refused=rejected.withColumn("operation", lit(POST)),
    )
    return _get_call_outcomes(table)


def merge_feedback_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge logged updates and deletes into a copy of the feedback table, and record rejected calls in ``refused``.

    Only id ranges that contain a changed row are rewritten. Calls already processed into the output are skipped.
    """
    all_changes = feedback.distinct_changes(_read_calls(spark, input_dir, *CHANGES))
    table, pending_changes = _load_table_and_pending_calls(
        all_changes, input_dir, output_dir
    )
    before, accepted, rejected = _resolve_changes(
        pending_changes, table.with_ids(pending_changes)
    )
    after = materialize(feedback.apply_changes(before, accepted))
    applied = accepted.select("call_id", "feedback_id")
    return (
        table.changed(before, after, applied=applied, refused=rejected)
        .rows()
        .drop("last_call_id")
    )


def replay_feedback_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_version: str = DEFAULT_VERSION,
    batches: int = 3,
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Replay all posts, updates and deletes in call order against a copy of the feedback table.

    A post is rejected while its product has a row for the configured ``model_version``, so deleting or updating that
    row can unblock later posts. Updates and deletes target only rows from the initial table. Returns the final rows,
    each with the call that created or last updated it.

    Calls are committed in approximately ``batches`` batches; batch boundaries do not affect the result. An interrupted
    or repeated run resumes with the uncommitted calls. ``range_rows`` sets the id range size for a new table.
    """
    table = FeedbackTable.starting_from(
        read_feedback(spark, input_dir), Output.at(spark, output_dir), range_rows
    )
    calls = table.unhandled(_read_calls(spark, input_dir, POST, *CHANGES))
    if not calls.isEmpty():
        boundaries = even_borders(calls, "call_id", batches)
        for first_id, last_id in zip(
            [-(2**63), *boundaries],
            [*(boundary - 1 for boundary in boundaries), 2**63 - 1],
        ):
            batch = calls.filter(f"call_id BETWEEN {first_id} AND {last_id}")
            period = range_number(
                "call_id",
                even_borders(batch, "call_id", _PERIODS_PER_TASK * task_count(spark)),
            )
            table = _replay_batch(table, batch, model_version, period)
    return table.rows().drop("n_updates")


def find_feedback(
    spark: SparkSession,
    table_dir: str,
    feedback_id: int | None = None,
    product_id: int | None = None,
    model_version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Look up rows in a persisted feedback table by id, or by product and version, without a full scan."""
    if (feedback_id is None) == (product_id is None):
        raise SchemaError("name either a feedback_id or a product_id")
    table = FeedbackTable.open(Output(spark, table_dir))
    return (
        table.with_pair(product_id, model_version)
        if feedback_id is None
        else table.with_id(feedback_id)
    )


def export_feedback_json(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the feedback as JSON Lines partitioned by model version, and read it back."""
    output = Output.at(spark, output_dir)
    with output.commit() as folder:
        write_json(
            feedback.with_default_version(read_feedback(spark, input_dir)),
            f"{folder}/feedback",
        )
    return read_json(spark, f"{output.latest()}/feedback")


def feedback_page(
    spark: SparkSession,
    input_dir: str,
    model_version: str | None = DEFAULT_VERSION,
    skip: int = 50,
    limit: int = 100,
) -> DataFrame:
    """Return one page of feedback ordered by id, filtered by ``model_version`` if it is set."""
    feedback_df = read_feedback(spark, input_dir)
    filtered = (
        feedback_df.filter(col("model_version") == model_version)
        if model_version
        else feedback_df
    )
    return changes.page(filtered, "feedback_id", skip, limit)


def feedback_first_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first feedback row and the row count for each product and model version."""
    return feedback.first_matches(read_feedback(spark, input_dir))


def feedback_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model version's accuracy in production."""
    return feedback.accuracy_by_version(
        read_feedback(spark, input_dir), read_categories(spark, input_dir)
    )


def feedback_class_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report per-category metrics and misclassifications for each model version, counting each product once."""
    categories = read_categories(spark, input_dir)
    metrics = evaluation.per_class_metrics(
        evaluation.count_confusion_cells(
            feedback.first_matches(read_feedback(spark, input_dir))
        )
    )
    category_name = categories.name_at(categories.ordinal_of(col("category_id"))).alias(
        "category_name"
    )
    return metrics.select(*metrics.columns[:2], category_name, *metrics.columns[2:])


def approx_feedback_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct products and callers in the feedback posted for each model version."""
    return feedback.reach(_read_calls(spark, input_dir, POST))


def _read_calls(spark: SparkSession, input_dir: str, *operations: str) -> DataFrame:
    return spread(
        read_table(spark, input_dir, "api_calls").filter(
            col("operation").isin(*operations)
        )
    )


def _load_table_and_pending_calls(
    parsed_calls: DataFrame, input_dir: str, output_dir: str | None
) -> tuple[FeedbackTable, DataFrame]:
    """Return the output table and its unprocessed calls. A new table is initialized concurrently with call parsing."""
    spark = parsed_calls.sparkSession
    feedback_df = read_feedback(spark, input_dir)
    output = Output.at(spark, output_dir)
    table, calls = run_concurrently(
        spark,
        lambda: FeedbackTable.starting_from(feedback_df, output),
        lambda: materialize(parsed_calls),
    )
    return table, table.unhandled(calls)


def _resolve_changes(
    parsed_changes: DataFrame, target_rows: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the pre-change state of the affected rows, the accepted changes and the rejected changes."""
    target_rows = materialize(target_rows)
    validated = materialize(feedback.decide_changes(parsed_changes, target_rows))
    accepted = validated.filter("reason IS NULL")
    rejected = validated.filter("reason IS NOT NULL")
    before = materialize(
        target_rows.join(
            accepted.select("feedback_id").distinct(), "feedback_id", "semi"
        )
    )
    return (
        before,
        accepted,
        rejected.select("call_id", "operation", "reason", "feedback_id"),
    )


def _replay_batch(
    table: FeedbackTable, calls: DataFrame, version: str, period: Column
) -> FeedbackTable:
    def read_posts() -> tuple[DataFrame, DataFrame]:
        posts = materialize(feedback.distinct_posts(calls, version))
        return posts, table.pairs_of(posts)

    def resolve_batch_changes() -> tuple[DataFrame, DataFrame, DataFrame]:
        parsed_changes = materialize(feedback.distinct_changes(calls, version))
        return _resolve_changes(
            parsed_changes,
            table.with_ids(
                parsed_changes.filter(col("feedback_id") < table.layout.first_created)
            ),
        )

    def resolve_batch_posts() -> tuple[DataFrame, DataFrame]:
        blocking_deltas = materialize(
            replay.get_blocking_deltas(before, accepted, version, period)
        )
        return replay.ingest_between_changes(
            posts,
            existing_pairs,
            blocking_deltas,
            table.layout.next_id,
            version,
            period,
        )

    spark = calls.sparkSession
    (posts, existing_pairs), (before, accepted, rejected_changes) = run_concurrently(
        spark, read_posts, resolve_batch_changes
    )
    (inserted, rejected_posts), after = run_concurrently(
        spark,
        resolve_batch_posts,
        lambda: materialize(feedback.apply_changes(before, accepted)),
    )
    # Deletes leave no tombstone for later batches, so report a deleted row as unknown within the same batch too.
    rejected = rejected_changes.replace(
        "removed_row", "unknown_row", "reason"
    ).unionByName(
        rejected_posts.withColumn("operation", lit(POST)), allowMissingColumns=True
    )
    applied = accepted.select("call_id", "feedback_id")
    return table.changed(
        before,
        after.unionByName(_to_feedback_rows(inserted)),
        added=inserted,
        applied=applied,
        refused=rejected,
    )


def _to_feedback_rows(inserted: DataFrame) -> DataFrame:
    return inserted.withColumnRenamed("call_id", "last_call_id").withColumn(
        "n_updates", lit(0).cast("bigint")
    )


def _get_call_outcomes(table: FeedbackTable) -> DataFrame:
    created = table.logged("added").selectExpr(
        "call_id", "'created' AS outcome", "feedback_id", *PAIR
    )
    rejected = table.logged("refused").filter(col("operation") == POST)
    rejected_outcomes = rejected.selectExpr(
        "call_id", "IF(reason = 'duplicate', reason, 'invalid') AS outcome", *PAIR
    )
    return created.unionByName(rejected_outcomes, allowMissingColumns=True)
