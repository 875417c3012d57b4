"""Build the documentation site's listings: tags, folders, latest pages, redirects and the content index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    substr,
    transform,
    unix_micros,
    when,
)

from shelfmark.functions import pages as page
from shelfmark.operators.skew import with_group_aggregates

TAG_PREFIX = "tags/"


def with_names(pages: DataFrame) -> DataFrame:
    """Add each page's ``slug`` and ``title``."""
    return pages.withColumns(
        {"slug": page.slug(col("file_path")), "title": page.title()}
    )


def published_pages(pages: DataFrame) -> DataFrame:
    """Return non-draft pages with ``slug`` and ``title``."""
    return with_names(pages.filter(page.is_published()))


def publishing_rules(pages: DataFrame) -> DataFrame:
    """Evaluate the draft and explicit-publish rules for each page, and count the pages that share its slug."""
    rule_results = with_names(pages).select(
        "file_path",
        "slug",
        "title",
        page.is_published().alias("passes_draft_rule"),
        expr("front.publish IS TRUE").alias("passes_explicit_rule"),
    )
    return with_group_aggregates(
        rule_results, ["slug"], count("*").alias("n_same_slug"), salt_by="file_path"
    )


def tag_index(
    published: DataFrame, build_time: Column, limit_per_tag: int
) -> DataFrame:
    """Return ``n_pages`` and ``newest_paths`` for each tag. Nested tags also count toward their parents.

    Spark limits each task to ``limit_per_tag`` pages per tag before the shuffle.
    """
    page_tags = published.select(
        "file_path",
        page.created(build_time).alias("created"),
        explode(page.with_parent_tags(page.extract_page_tags())).alias("tag"),
    )
    rank = row_number().over(
        Window.partitionBy("tag").orderBy(desc("created"), "file_path")
    )
    latest_per_tag = (
        page_tags.withColumn("rank_no", rank)
        .filter(col("rank_no") <= limit_per_tag)
        .groupBy("tag")
        .agg(
            sort_array(collect_list(struct("rank_no", "file_path")))["file_path"].alias(
                "newest_paths"
            )
        )
    )
    return (
        page_tags.groupBy("tag")
        .agg(count("*").alias("n_pages"))
        .join(latest_per_tag, "tag")
    )


def folder_listing(published: DataFrame) -> DataFrame:
    """List the direct children of each folder containing a page. An index page represents its folder in the parent."""
    entry_path = regexp_replace("slug", r"/index\z", "")
    is_folder = col("slug").endswith("/index").alias("is_folder")
    children = published.select(
        "file_path", page.parent(entry_path).alias("folder"), "slug", "title", is_folder
    )
    folders = published.select(page.parent(col("slug")).alias("folder"))
    entries = with_group_aggregates(
        children.unionByName(folders, allowMissingColumns=True).filter(
            "folder != 'tags'"
        ),
        ["folder"],
        count("file_path").alias("n_children"),
        bool_or(isnull("file_path")).alias("holds_a_page"),
        salt_by="file_path",
    )
    return entries.filter("file_path IS NOT NULL AND holds_a_page").drop("holds_a_page")


def get_latest_pages(pages: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` pages by ``created``, newest first, with a 1-based ``rank_no``."""
    sort_keys = [desc("created"), "file_path"]
    entry = struct(
        -unix_micros("created"), "file_path", struct(*pages.columns).alias("page")
    )
    top_entries = (
        pages.orderBy(*sort_keys)
        .limit(limit)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    ranked = top_entries.select(posexplode("entries.page").alias("place", "page"))
    return ranked.selectExpr("place + 1 AS rank_no", "page.*")


def redirects(published: DataFrame) -> DataFrame:
    """Return each page's aliases and permalink as ``address`` rows. ``n_claims`` counts the pages using each address."""

    def append_index(path: Column) -> Column:
        return regexp_replace(path, r"/\z", "/index")

    aliases = array_compact(coalesce("front.aliases", array()))
    resolved = transform(
        aliases,
        lambda alias: page.resolve_relative_path(
            page.parent(col("file_path")), append_index(alias)
        ),
    )
    addresses = array_compact(
        array_union(resolved, array(append_index(col("front.permalink"))))
    )
    page_redirects = published.select(
        "file_path",
        explode(addresses).alias("address"),
        col("slug").alias("target_slug"),
    )
    return with_group_aggregates(
        page_redirects, ["address"], count("*").alias("n_claims"), salt_by="file_path"
    )


def tag_edges(published: DataFrame, excluded_tags: Sequence[str] = ()) -> DataFrame:
    """Return an edge from each page's slug to each of its direct tags, skipping ``excluded_tags``."""
    page_tags = published.select(
        "slug", explode(page.extract_page_tags()).alias("tag")
    ).filter(~col("tag").isin(*excluded_tags))
    return page_tags.select(
        col("slug").alias("source"), concat(lit(TAG_PREFIX), "tag").alias("target")
    )


def graph_nodes(published: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct slug or edge target, with ``is_tag`` and a display ``label``."""
    page_nodes = published.select(
        col("slug").alias("node"), struct("file_path", "title").alias("page")
    )
    nodes = page_nodes.unionByName(
        edges.selectExpr("target AS node"), allowMissingColumns=True
    )
    is_tag = col("node").startswith(TAG_PREFIX)
    tag_label = concat(lit("#"), substr("node", lit(len(TAG_PREFIX) + 1)))
    label = when(is_tag, tag_label).otherwise(F.max("page")["title"])
    return nodes.groupBy("node").agg(is_tag.alias("is_tag"), label.alias("label"))


def content_index(
    published: DataFrame, links: DataFrame, build_time: Column
) -> DataFrame:
    """Build one index entry per slug, resolving duplicates by keeping the last page in ``file_path`` order."""
    path_per_slug = published.groupBy("slug").agg(F.max("file_path").alias("file_path"))
    outgoing_links = links.groupBy("file_path").agg(
        sort_array(collect_list("target_slug")).alias("links")
    )
    entries = published.join(
        path_per_slug.select("file_path"), "file_path", "semi"
    ).join(outgoing_links, "file_path", "left")
    return entries.select(
        "slug",
        "file_path",
        "title",
        sort_array(page.extract_page_tags()).alias("tags"),
        coalesce("links", array()).alias("links"),
        page.extract_page_text().alias("content"),
        page.created(build_time).alias("created"),
        page.description(page.extract_page_text()).alias("description"),
    )
