"""Resolve links between pages of the documentation site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from shelfmark.functions import pages as page
from shelfmark.operators.site import with_names
from shelfmark.operators.skew import join_salted
from shelfmark.sources.storage import materialize

STRATEGIES = ("shortest", "absolute", "relative")


def resolve_links(pages: DataFrame, strategy: str = "shortest") -> DataFrame:
    """Return each published page's distinct ``target_slug`` values, with ``is_valid`` set for published targets.

    'absolute' resolves links from the site root and 'relative' from the linking page's folder. 'shortest' resolves
    by page name if exactly one page (including drafts) has that name, and otherwise falls back to the site root.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {', '.join(STRATEGIES)}")
    named_pages = with_names(pages).withColumn("is_published", page.is_published())
    path = page.parse_link_path(col("href"))
    path = (
        page.resolve_relative_path(page.parent(col("slug")), path)
        if strategy == "relative"
        else page.normalize_path(path)
    )
    links = materialize(
        named_pages.filter("is_published")
        .select("file_path", "slug", explode(page.extract_hrefs()).alias("href"))
        .filter(page.is_internal(col("href")))
        .select("file_path", "slug", page.slug(path).alias("address"))
    )
    address_lookup = _build_address_lookup(named_pages, by_name=strategy == "shortest")
    resolved_links = join_salted(
        links, address_lookup, "address", "left", salt_by="file_path"
    )
    return resolved_links.selectExpr(
        "file_path",
        "coalesce(target, address) AS target_slug",
        "slug AS source_slug",
        "is_valid IS TRUE AS is_valid",
    ).distinct()


def backlinks(published_pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return the sorted ``source_paths`` of the pages that link to each published slug.

    Links are range-partitioned, then collected and sorted per partition, which spreads heavily linked pages across
    tasks. The final aggregation only concatenates the sorted lists. Lists are never truncated, so each must fit in
    a single row. For larger sites, use the valid rows of ``resolve_links``, which hold the same information.
    """
    incoming_links = links.filter("is_valid").selectExpr(
        "target_slug AS slug", "file_path"
    )
    slug_links = materialize(
        incoming_links.unionByName(
            published_pages.select("slug"), allowMissingColumns=True
        )
    )
    partitioned = slug_links.repartitionByRange("slug", "file_path").withColumn(
        "range", spark_partition_id()
    )
    partial_lists = partitioned.groupBy("slug", "range").agg(
        sort_array(collect_list("file_path")).alias("paths")
    )
    sorted_lists = sort_array(collect_list(struct("range", "paths")))["paths"]
    n_backlinks = F.sum(size("paths")).alias("n_backlinks")
    return partial_lists.groupBy("slug").agg(
        n_backlinks, flatten(sorted_lists).alias("source_paths")
    )


def _build_address_lookup(named_pages: DataFrame, *, by_name: bool) -> DataFrame:
    """Build a lookup table keyed by ``address``, so that a single join resolves short names and validates links."""
    candidates = named_pages.selectExpr(
        "slug AS address", "false AS is_name", "slug", "is_published"
    )
    if by_name:
        candidates = candidates.union(
            named_pages.select(
                page.last_segment(col("slug")), lit(True), "slug", "is_published"
            )
        )
    return candidates.groupBy("address").agg(
        expr(
            "IF(count_if(is_name) = 1, max(slug) FILTER (WHERE is_name), NULL) AS target"
        ),
        expr(
            """IF(count_if(is_name) = 1, bool_or(is_published AND is_name), bool_or(is_published AND NOT is_name))
               AS is_valid"""
        ),
    )
