"""Streaming jobs that ingest feedback posts and compute accuracy from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shelfmark.operators import feedback
from shelfmark.operators.feedback import CODES, PAIR
from shelfmark.sources.feedback_store import FeedbackStore
from shelfmark.sources.storage import OutputContents, Output, materialize
from shelfmark.sources.tables import read_table
from shelfmark.streaming.micro_batches import StreamConfig, FileStreamSource

_COUNT_SCHEMA = "sent_day date, model_version string, n_posts bigint, n_correct bigint"


def start_ingest_stream(
    source: FileStreamSource, store: FeedbackStore
) -> StreamingQuery:
    """Start a stream that keeps the earliest post for each product and version not already in the table.

    The stream's keyed state tracks every pair, so redelivered posts have no effect. Only the first micro-batch
    reads the existing table; later ones read only new data.
    """

    def ingest_batch(batch_df: DataFrame) -> OutputContents:
        updates_df = materialize(batch_df)
        first_id = store.next_id()
        return store.contents(
            feedback.rows_for(updates_df, first_id),
            feedback.bad_posts(updates_df),
            first_id,
        )

    posts = feedback.parse_posts(source.read(store.output.spark, "api_calls"))
    return source.start(
        feedback.news_in(posts, store.stored_as_stream()),
        store.output,
        ingest_batch,
        store.merged,
        "update",
    )


def start_accuracy_stream(source: FileStreamSource, output: Output) -> StreamingQuery:
    """Start a stream that appends updated totals to ``counts`` for each day and model version in a micro-batch."""
    totals = feedback.daily_counts(source.read(output.spark, "api_calls"))
    return source.start(
        totals,
        output,
        lambda batch_df: {"counts": batch_df},
        lambda: {"counts": read_current_accuracy(output)},
        "update",
    )


def read_current_accuracy(output: Output) -> DataFrame:
    """Read the current metrics from ``start_accuracy_stream``. Totals never decrease, so the maximum is the latest."""
    max_counts = (F.max(name).alias(name) for name in ("n_posts", "n_correct"))
    totals = (
        output.read_all("counts", _COUNT_SCHEMA)
        .groupBy("sent_day", "model_version")
        .agg(*max_counts)
    )
    return totals.withColumn("accuracy", col("n_correct") / col("n_posts"))


def stream_ingest_feedback(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feed: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Ingest streaming feedback, deduplicated by product and version, and return the inserted rows.

    Commits are compacted when the stream ends, so each feedback id appears only once in the files that are read.
    """
    output = Output.at(spark, output_dir)
    store = FeedbackStore.starting_from(
        read_table(spark, input_dir, "prediction_feedback"), output
    )
    feed.run(
        lambda source: start_ingest_stream(source, store),
        output,
        input_dir,
        "api_calls",
    )
    if output.unmerged():
        output.merge(store.merged())
    return store.added().select(*PAIR, "call_id", *CODES)


def stream_daily_accuracy(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feed: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Update each model version's daily accuracy as posts arrive, and return the current metrics."""
    output = Output.at(spark, output_dir)
    feed.run(
        lambda source: start_accuracy_stream(source, output),
        output,
        input_dir,
        "api_calls",
    )
    return read_current_accuracy(output)
