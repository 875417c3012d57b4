"""Streaming jobs that answer and count prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.categories import Categories
from shelfmark.models.model import Model
from shelfmark.operators import requests
from shelfmark.sources.saved_models import ServingConfig
from shelfmark.sources.storage import Output
from shelfmark.sources.tables import read_categories
from shelfmark.streaming.micro_batches import StreamConfig, FileStreamSource

_ANSWER_SCHEMA = "request_id bigint, outcome string, route string, category_ids array<bigint>, percents array<double>"
_REQUEST_MIX_SCHEMA = (
    "sent_day date, route string, n_requests bigint, upload_bytes bigint"
)


def start_answer_stream(
    source: FileStreamSource, output: Output, model: Model, categories: Categories
) -> StreamingQuery:
    """Start a stream that appends one prediction or rejection per request to ``answers``, ignoring redeliveries."""
    screened_df = requests.screen(source.read(output.spark, "predict_requests"), model)
    return source.start(
        screened_df,
        output,
        lambda batch_df: {"answers": requests.answer(batch_df, model, categories)},
        lambda: {"answers": read_answers(output)},
    )


def read_answers(output: Output) -> DataFrame:
    """Read all answers written by ``start_answer_stream``."""
    return output.read_all("answers", _ANSWER_SCHEMA)


def start_request_count_stream(
    source: FileStreamSource, output: Output
) -> StreamingQuery:
    """Start a stream that appends updated totals to ``counts`` for each day and route in a micro-batch."""
    totals = requests.daily_mix(source.read(output.spark, "predict_requests"))
    return source.start(
        totals,
        output,
        lambda batch_df: {"counts": batch_df},
        lambda: {"counts": read_current_counts(output)},
        "update",
    )


def read_current_counts(output: Output) -> DataFrame:
    """Read current totals from ``start_request_count_stream``. They never decrease, so the maximum is the latest."""
    max_counts = (F.max(name).alias(name) for name in ("n_requests", "upload_bytes"))
    return (
        output.read_all("counts", _REQUEST_MIX_SCHEMA)
        .groupBy("sent_day", "route")
        .agg(*max_counts)
    )


def stream_answer_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    feed: StreamConfig = StreamConfig(),
    serving: ServingConfig = ServingConfig(),
) -> DataFrame:
    """Answer each incoming request exactly once using the batch job's logic, and return all answers so far."""
    model = serving.load(spark, model_dir or input_dir)
    categories = read_categories(spark, input_dir)
    output = Output.at(spark, output_dir)
    feed.run(
        lambda source: start_answer_stream(source, output, model, categories),
        output,
        input_dir,
        "predict_requests",
    )
    return read_answers(output)


def stream_request_mix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feed: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Count incoming requests by day and model route, and return the current totals."""
    output = Output.at(spark, output_dir)
    feed.run(
        lambda source: start_request_count_stream(source, output),
        output,
        input_dir,
        "predict_requests",
    )
    return read_current_counts(output)
