"""Track the data lineage of a training run without an extra scan.

While the examples still have their raw columns, each source's columns are hashed into a per-row lineage column whose
metadata describes the source. These columns are carried through the pipeline and summed as observed metrics on a
write that the run already performs. The sums are independent of row order, file layout and partitioning.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql.functions import col, expr, isnull, lag, xxhash64

from shelfmark.functions.columns import empty_if_null
from shelfmark.operators.split import TEST, TRAIN

ENTRY_SCHEMA = (
    "run_id string, model_type string, started_at timestamp, entry_name string, context string, location string, "
    "n_rows bigint, column_names array<string>, column_types array<string>, digest string"
)

_CONTEXTS = {TRAIN: "training", TEST: "testing"}
_SOURCE_METADATA_KEY = "shelfmark.source"

LineageEntry = dict[str, object]


def with_lineage(
    examples: DataFrame,
    source_name: str,
    columns: Sequence[str],
    locations: Mapping[str, str],
) -> DataFrame:
    """Add a lineage hash column for the source of ``columns``. ``locations`` maps each split to its source path.

    The hash covers ``row_id`` and every value. Null strings are hashed as empty, since CSV cannot distinguish the two.
    """
    dtypes = dict(examples.select(*columns).dtypes)
    values = [
        empty_if_null(col(column)) if dtype == "string" else col(column)
        for column, dtype in dtypes.items()
    ]
    source = {"name": source_name, "types": dtypes, "locations": locations}
    row_hash = xxhash64("row_id", *values, *map(isnull, values))
    return examples.select(
        "*",
        row_hash.alias(
            f"trace_of_{source_name}",
            metadata={_SOURCE_METADATA_KEY: json.dumps(source)},
        ),
    )


def get_lineage_columns(df: DataFrame) -> dict[str, dict]:
    """Return a mapping from lineage column name to source metadata."""
    return {
        field.name: json.loads(field.metadata[_SOURCE_METADATA_KEY])
        for field in df.schema
        if _SOURCE_METADATA_KEY in field.metadata
    }


def write_and_collect_lineage(df: DataFrame, path: str) -> list[LineageEntry]:
    """Write ``df`` to Parquet without its lineage columns and return an entry per source and ``split_name``.

    Metrics are observed in the write tasks, which Spark counts exactly once even if executors are lost.
    """
    sources = get_lineage_columns(df)
    observation = Observation()
    metric_exprs = []
    for split in _CONTEXTS:
        split_filter = f"split_name = '{split}'"
        metric_exprs.append(f"count_if({split_filter}) AS {split}")
        metric_exprs += (
            f"sum(CAST(IF({split_filter}, {hash_col}, 0) AS decimal(28))) AS {hash_col}_{split}"
            for hash_col in sources
        )
    df.observe(observation, *map(expr, metric_exprs)).drop(*sources).write.parquet(path)
    metrics, entries = observation.get, []
    for hash_col, source in sources.items():
        for split, context in _CONTEXTS.items():
            digest_input = json.dumps(
                [
                    source["types"],
                    metrics[split],
                    int(metrics[f"{hash_col}_{split}"] or 0),
                ]
            )
            entries.append(
                {
                    "entry_name": f"{source['name']}_{split}",
                    "context": context,
                    "location": source["locations"][split],
                    "n_rows": metrics[split],
                    "column_names": list(source["types"]),
                    "column_types": list(source["types"].values()),
                    "digest": hashlib.sha256(digest_input.encode()).hexdigest()[:16],
                }
            )
    return entries


def with_change_flag(entries: DataFrame) -> DataFrame:
    """Add ``has_changed``: whether the digest differs from the model type's previous run (null for the first run)."""
    prev_digest = lag("digest").over(
        Window.partitionBy("model_type", "entry_name").orderBy("started_at", "run_id")
    )
    return entries.withColumn("has_changed", col("digest") != prev_digest)
