"""Detect and remove training documents that contain benchmark passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from shelfmark.llm.corpus import text_or_empty
from shelfmark.llm.phrase_index import PhraseIndex
from shelfmark.operators.skew import look_up
from shelfmark.sources.storage import materialize


def measure_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    threshold_pct: int = 5,
) -> DataFrame:
    """Measure each indexed document's overlap with ``benchmark`` (item_id, text).

    A word is a *hit* if it falls within a phrase match from ``PhraseIndex.search``. For each corpus row, returns
    ``doc_id``, ``n_words``, ``n_hit``, ``n_items`` (distinct matched items), ``items_sha256`` (hash of their ids,
    sorted as strings and comma-separated), ``contaminated`` (there is at least one hit, and hits make up at least
    ``threshold_pct`` percent of the words) and ``item_ids``. Null or empty text has no words and is clean, as is
    every document if the benchmark is empty. Items with a null id produce hits but are neither listed nor counted.

    Duplicate rows are each scored, and long texts are scored in full. An empty corpus returns no rows, and extra
    columns in either table are ignored regardless of their names.
    """
    spans = sort_array(collect_set(struct("start", "stop")))
    hits = (
        index.search(benchmark, window, slop)
        .groupBy("segment", "doc_no")
        .agg(
            _count_covered_words(spans).alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    n_hit = zeroifnull("n_hit").cast("bigint")
    item_ids = coalesce("item_ids", array())
    return (
        index.documents()
        .join(hits, ["segment", "doc_no"], "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            size(item_ids).cast("bigint").alias("n_items"),
            sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
            ((n_hit > 0) & (100 * n_hit >= threshold_pct * col("n_words"))).alias(
                "contaminated"
            ),
            item_ids.alias("item_ids"),
        )
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    threshold_pct: int = 5,
) -> DataFrame:
    """Filter out contaminated documents, preserving all columns.

    The join key is a hash of id and text, so a clean row is kept even if it shares its id with a contaminated row.
    """
    keyed = documents.select(
        xxhash64("doc_id", text_or_empty()).alias("doc_id"), struct("*").alias("row")
    )
    scores = measure_contamination(
        PhraseIndex.build(keyed.select("doc_id", "row.text")),
        benchmark,
        window,
        slop,
        threshold_pct,
    )
    contaminated = materialize(
        scores.filter("contaminated").select("doc_id").distinct()
    )
    return look_up(keyed, contaminated, "doc_id", "anti", salt_by="doc_id").select(
        "row.*"
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of ``spans``, which must be sorted by start position."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_stop = greatest(acc["reach"], span["stop"])
        n_new = max_stop - greatest(acc["reach"], span["start"])
        return struct((acc["n"] + n_new).alias("n"), max_stop.alias("reach"))

    return aggregate(
        spans, struct(lit(0).alias("n"), lit(0).alias("reach")), merge_span
    )["n"]
