"""Schemas and readers for the service's tables, each stored as a Parquet file or folder named ``NAME.parquet``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from statistics import mean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfmark.categories import DEFAULT_CATEGORIES, N_CATEGORIES, Categories
from shelfmark.errors import MissingDataError, SchemaError
from shelfmark.sources import storage

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "categories": {
        "category_id": "bigint",
        "ordinal": "int",
        "category_name": "string",
    },
    "product_features": {
        "row_id": "bigint",
        "designation": "string",
        "description": "string",
        "productid": "bigint",
        "imageid": "bigint",
    },
    "product_targets": {"row_id": "bigint", "prdtypecode": "bigint"},
    "product_images": {
        "file_name": "string",
        "height": "int",
        "width": "int",
        "channels": "int",
        "pixels": "binary",
        "backbone": "array<float>",
    },
    "image_backbones": {"file_name": "string", "backbone": "array<float>"},
    "model_weights": {
        "layer": "string",
        "input_index": "int",
        "term": "string",
        "idf": "double",
        "weights": "array<float>",
    },
    "predict_requests": {
        "request_id": "bigint",
        "sent_at": "timestamp",
        "caller_id": "bigint",
        "product_id": "bigint",
        "designation": "string",
        "description": "string",
        "upload_name": "string",
        "upload": "binary",
        "backbone": "array<float>",
        "result_limit": "int",
    },
    "model_scores": {
        "score_id": "bigint",
        "model_version": "string",
        "row_id": "bigint",
        "probabilities": "array<float>",
    },
    "prediction_feedback": {
        "feedback_id": "bigint",
        "product_id": "bigint",
        "model_version": "string",
        "real_category_id": "bigint",
        "pred_category_id": "bigint",
    },
    "api_users": {
        "user_id": "bigint",
        "email": "string",
        "is_active": "boolean",
        "is_admin": "boolean",
    },
    "api_calls": {
        "call_id": "bigint",
        "sent_at": "timestamp",
        "caller_id": "bigint",
        "operation": "string",
        "feedback_id": "bigint",
        "user_id": "bigint",
        "payload": "string",
    },
    "training_runs": {
        "run_id": "string",
        "model_type": "string",
        "started_at": "timestamp",
        "run_status": "string",
        "args": "struct<batch_size:int,train_patience:int,epochs:int,set_staging:boolean,"
        "registered_model:string>",
        "nb_train": "bigint",
        "nb_test": "bigint",
        "initial_val_accuracy": "double",
        "history": "array<struct<epoch:int,loss:double,accuracy:double,val_loss:double,val_accuracy:double>>",
        "registry_version": "bigint",
        "registry_stage": "string",
    },
    "doc_pages": {
        "file_path": "string",
        "front": "struct<title:string,description:string,tags:array<string>,tag:string,aliases:array<string>,"
        "permalink:string,draft:boolean,publish:boolean,created:string,lastmod:string,updated:string,"
        "published:string>",
        "html": "string",
        "file_created": "timestamp",
        "file_modified": "timestamp",
    },
}

# Above this many input bytes per core, the file scan already uses every core without repartitioning.
_SCAN_BYTES_PER_CORE = 128 << 20
_MAX_SAMPLED_FILES = 16
# With at least this many tasks per core, partition skew has little impact.
_TASKS_PER_CORE = 4


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def conform_to_schema(
    df: DataFrame, columns: Mapping[str, str], source_name: str
) -> DataFrame:
    """Select the declared columns and cast them to their declared types. Raise ``SchemaError`` if any are missing."""
    actual_types = dict(df.dtypes)
    missing = [name for name in columns if name not in actual_types]
    if missing:
        raise SchemaError(f"{source_name} lacks the column(s) {', '.join(missing)}")
    return (
        df
        if list(actual_types.items()) == list(columns.items())
        else df.to(StructType.fromDDL(to_ddl(columns)))
    )


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the named table exists in the folder."""
    return storage.exists(spark, f"{folder}/{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table declared in ``TABLE_SCHEMAS``, using the latest commit if ``folder`` is a versioned output."""
    folder = storage.resolve_current_folder(spark, folder)
    if not has_table(spark, folder, name):
        raise MissingDataError(f"{folder} lacks {name}.parquet")
    return conform_to_schema(
        spark.read.parquet(f"{folder}/{name}.parquet"), TABLE_SCHEMAS[name], name
    )


def read_categories(spark: SparkSession, folder: str) -> Categories:
    """Read the folder's category table, falling back to the default categories if it has none."""
    if not has_table(spark, folder, "categories"):
        return DEFAULT_CATEGORIES
    categories_df = spark.read.schema(to_ddl(TABLE_SCHEMAS["categories"])).parquet(
        f"{folder}/categories.parquet"
    )
    rows = categories_df.orderBy("ordinal").take(N_CATEGORIES + 1)
    if [row.ordinal for row in rows] != list(range(N_CATEGORIES)):
        raise SchemaError(
            f"categories must hold each ordinal from 0 to {N_CATEGORIES - 1} once"
        )
    return Categories(
        tuple(row.category_id for row in rows), tuple(row.category_name for row in rows)
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    Scanning a few small files produces only a few tasks. Larger inputs are returned unchanged, so this never
    shuffles more than one scan task's worth of data per core. Partitioning by ``keys``, which should be unique,
    avoids a second shuffle when grouping by them later.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if not 0 < len(files) < cores:
        return df
    return (
        df.repartition(cores, *keys)
        if estimate_total_bytes(spark, files) < cores * _SCAN_BYTES_PER_CORE
        else df
    )


def rebalance_partitions(materialized_df: DataFrame) -> DataFrame:
    """Repartition a materialized DataFrame evenly across all cores, unless it already has enough partitions.

    Spark partitions by data size, or to match the other side of a join. When rows are expensive to process relative
    to their size, this leaves most cores idle.
    """
    cores = materialized_df.sparkSession.sparkContext.defaultParallelism
    if materialized_df.rdd.getNumPartitions() >= _TASKS_PER_CORE * cores:
        return materialized_df
    return storage.materialize(materialized_df.repartition(cores))


def estimate_total_bytes(spark: SparkSession, files: Sequence[str]) -> float:
    """Estimate the total size of files from ``DataFrame.inputFiles`` by sampling the first few."""
    return (
        len(files)
        * mean(
            storage.get_file_size(spark, file) for file in files[:_MAX_SAMPLED_FILES]
        )
        if files
        else 0
    )
