"""Full-text search over the pages of the documentation site."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    col,
    exists,
    expr,
    inline,
    lit,
    lower,
    min_by,
    row_number,
    split,
    struct,
    transform,
    when,
)

from shelfmark.functions import pages as page
from shelfmark.functions.columns import with_pushdown_barrier
from shelfmark.functions.text import SPACE

CONTEXT_TOKENS = 30


def search(
    published: DataFrame, queries: Sequence[str], limit_per_field: int
) -> DataFrame:
    """Return up to ``limit_per_field`` pages per query and field, ranking title matches before content matches.

    Queries starting with '#' search tags instead. All queries share one scan, and each task emits at most
    ``limit_per_field`` hits per query and field.
    """

    def build_hit(query: str, field: str, is_match: Column) -> Column:
        return when(
            is_match,
            struct(lit(query).alias("search_text"), lit(field).alias("matched_in")),
        )

    def build_query_hits(query: str) -> list[Column]:
        if query.startswith("#"):
            return [
                build_hit(
                    query,
                    "tags",
                    exists("tags", lambda tag: tag.contains(query[1:].lower())),
                )
            ]
        return [
            build_hit(query, field, col(f"lower_{field}").contains(query.lower()))
            for field in ("title", "content")
        ]

    searchable = published.withColumns(
        {
            "lower_title": lower("title"),
            "lower_content": lower(page.extract_page_text()),
            "tags": page.extract_page_tags(),
        }
    )
    all_hits = array(
        *(hit for query in dict.fromkeys(queries) for hit in build_query_hits(query))
    )
    hits = searchable.select("file_path", "title", inline(array_compact(all_hits)))
    return ranked_hits(hits, limit_per_field, "file_path", "title")


def top_hits_per_field(
    hits: DataFrame, limit_per_field: int, order_by: str
) -> DataFrame:
    """Keep the top rows per ``search_text`` and ``matched_in``. Spark pushes the limit down before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("search_text", "matched_in").orderBy(order_by)
    )
    return (
        hits.withColumn("place", rank)
        .filter(col("place") <= limit_per_field)
        .drop("place")
    )


def ranked_hits(
    hits: DataFrame, limit_per_field: int, order_by: str, *extra_columns: str
) -> DataFrame:
    """Deduplicate each query's top hits by page and add ``rank_no``. ``order_by`` must uniquely identify a page."""
    is_content_match = col("matched_in") == "content"
    by_page = top_hits_per_field(hits, limit_per_field, order_by).groupBy(
        "search_text", order_by, *extra_columns
    )
    deduplicated = by_page.agg(
        min_by("matched_in", is_content_match).alias("matched_in")
    )
    rank = row_number().over(
        Window.partitionBy("search_text").orderBy(is_content_match, order_by)
    )
    return deduplicated.select(
        "search_text", rank.alias("rank_no"), order_by, *extra_columns, "matched_in"
    )


def excerpts(published: DataFrame, search_text: str) -> DataFrame:
    """Return an excerpt around the token window with the most prefix matches on each matching page.

    Ties go to the last window, so the best window starts either at a hit or at the last possible position. Only
    those positions are evaluated, using array functions within the page's row.
    """
    window_size = CONTEXT_TOKENS
    tokens = array_remove(split(page.extract_page_text(), f"{SPACE}+"), "")
    hit_positions = transform(
        "tokens", lambda token, i: when(lower(token).startswith(search_text.lower()), i)
    )
    best_start_sql = f"""array_max(array_append(
        transform(filter(hits, hit -> hit < last_start), (start, nth) -> named_struct(
            'n', size(filter(slice(hits, nth + 1, {window_size}), hit -> hit < start + {window_size})), 'start', start)),
        named_struct(
            'n', size(filter(hits, hit -> hit - last_start BETWEEN 0 AND {window_size - 1})), 'start', last_start))).start"""
    return (
        published.select("file_path", tokens.alias("tokens"))
        .select("*", with_pushdown_barrier(hits=array_compact(hit_positions)))
        .filter("size(hits) > 0")
        .withColumn(
            "last_start", expr(f"greatest(size(tokens) - {window_size + 1}, 0)")
        )
        .withColumn("best_start", expr(best_start_sql))
        .withColumn("first", expr(f"greatest(best_start - {window_size}, 0)"))
        .selectExpr(
            "file_path",
            "size(hits) AS n_hits",
            "best_start",
            f"array_join(slice(tokens, first + 1, least({2 * window_size}, size(tokens) - 1 - first)), ' ') AS excerpt",
        )
    )
