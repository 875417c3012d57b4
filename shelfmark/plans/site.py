"""Jobs that process the pages of the documentation site.

``build_time`` is an ISO timestamp used as the fallback for missing or invalid dates. It is passed in rather than
read from the system clock, so that builds are reproducible.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from shelfmark.functions import pages as page
from shelfmark.functions.columns import create_single_row_df
from shelfmark.operators import graph, links, navigation, search, site
from shelfmark.operators.search_index import SearchIndex
from shelfmark.sources.storage import Output, materialize
from shelfmark.sources.tables import read_table, spread

BUILD_TIME = "2024-04-01T00:00:00Z"
SEARCHES = ("image", "modèle", "#guide")


def build_content_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    build_time: str = BUILD_TIME,
    skip_empty: bool = False,
    feed_size: int = 10,
) -> DataFrame:
    """Build the site index keyed by slug, and write ``content_index``, ``sitemap`` and ``feed`` as JSON Lines."""
    pages = _read_repartitioned_pages(spark, input_dir)
    published = site.published_pages(
        pages.filter(page.extract_page_text() != "") if skip_empty else pages
    )
    index = materialize(
        site.content_index(
            published, links.resolve_links(pages), _timestamp_literal(build_time)
        )
    )
    outputs = {
        "content_index": index.select("slug", "title", "links", "tags", "content"),
        "sitemap": index.selectExpr("slug", "created AS date"),
        "feed": site.get_latest_pages(
            index.select("file_path", "slug", "title", "description", "created"),
            feed_size,
        ),
    }
    json_writers = {
        name: df.write.option("timeZone", "UTC").json for name, df in outputs.items()
    }
    Output.at(spark, output_dir).publish(json_writers)
    return index.drop("description")


def publish_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each page's slug and title, and whether it passes each of the two publishing rules."""
    return site.publishing_rules(_read_pages(spark, input_dir))


def page_dates(
    spark: SparkSession, input_dir: str, build_time: str = BUILD_TIME
) -> DataFrame:
    """Resolve each page's created, modified and published timestamps."""
    build_timestamp = _timestamp_literal(build_time)
    return _read_pages(spark, input_dir).select(
        "file_path",
        page.created(build_timestamp).alias("created"),
        page.modified(build_timestamp).alias("modified"),
        page.published(build_timestamp).alias("published"),
    )


def page_descriptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each page's description from its first complete sentences."""
    return _read_repartitioned_pages(spark, input_dir).select(
        "file_path", page.description(page.extract_page_text()).alias("description")
    )


def tag_index(
    spark: SparkSession,
    input_dir: str,
    build_time: str = BUILD_TIME,
    n_newest: int = 10,
) -> DataFrame:
    """List each tag with its page count and latest pages; nested tags roll up to their parents."""
    return site.tag_index(
        _read_published_pages(spark, input_dir),
        _timestamp_literal(build_time),
        n_newest,
    )


def folder_listing(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the direct children of every folder."""
    return site.folder_listing(_read_published_pages(spark, input_dir))


def build_navigation_tree(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    hidden: tuple[str, ...] = ("tags",),
) -> DataFrame:
    """Build the sidebar navigation ``tree`` of folders and pages, and the list of its ``folders``.

    Pages whose title is in ``hidden`` are excluded, as are folders with such a name and all their descendants.
    """
    tree = navigation.navigation_tree(_read_published_pages(spark, input_dir), hidden)
    folders = tree.filter("is_folder").select("node_path", "line_no")
    Output.at(spark, output_dir).publish({"tree": tree, "folders": folders})
    return tree


def recent_pages(
    spark: SparkSession, input_dir: str, build_time: str = BUILD_TIME, limit: int = 10
) -> DataFrame:
    """Return the latest published pages by creation time."""
    created = page.created(_timestamp_literal(build_time)).alias("created")
    return site.get_latest_pages(
        _read_published_pages(spark, input_dir).select(
            "file_path", "slug", "title", created
        ),
        limit,
    )


def alias_redirects(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the redirects from aliases and permalinks to their pages, and flag conflicts."""
    return site.redirects(_read_published_pages(spark, input_dir))


def resolve_page_links(
    spark: SparkSession, input_dir: str, strategy: str = "shortest"
) -> DataFrame:
    """Resolve every page's internal links to slugs and flag broken links.

    ``strategy`` is 'shortest', 'absolute' or 'relative'.
    """
    return links.resolve_links(_read_repartitioned_pages(spark, input_dir), strategy)


def backlinks(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the pages that link to each page."""
    pages = _read_repartitioned_pages(spark, input_dir)
    return links.backlinks(site.published_pages(pages), links.resolve_links(pages))


def local_graphs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the pages and tags adjacent to each page, and the edges among them."""
    pages = _read_repartitioned_pages(spark, input_dir)
    published = site.published_pages(pages)
    sizes = graph.local_graph_sizes(
        published.selectExpr("slug AS node"), _build_edges(pages, tags=True)
    )
    return sizes.withColumnRenamed("node", "slug")


def site_graph(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tags: bool = True,
    hidden_tags: tuple[str, ...] = (),
    start: str | None = None,
    max_depth: int = 1,
) -> DataFrame:
    """Build the graph view's data: write the labelled page and tag ``nodes``, and the ``edges`` between them.

    If ``start`` is set, only nodes within ``max_depth`` hops of that page are kept, treating edges as undirected and
    traversing tag nodes too. Returns the nodes with their out-degree, in-degree and degree in the resulting graph.
    """
    pages = _read_repartitioned_pages(spark, input_dir)
    edges = materialize(_build_edges(pages, tags, hidden_tags).distinct())
    nodes = site.graph_nodes(_read_published_pages(spark, input_dir), edges)
    if start is not None:
        reachable = materialize(
            graph.bfs_distances(_find_page_node(pages, start), edges, max_depth).select(
                "node"
            )
        )
        nodes = nodes.join(reachable, "node")
        edges = materialize(graph.induced_edges(reachable, edges))
    node_degrees = graph.with_degrees(nodes, edges)
    return (
        Output.at(spark, output_dir)
        .publish({"nodes": node_degrees, "edges": edges})
        .read_latest("nodes", node_degrees.schema)
    )


def page_neighbourhood(
    spark: SparkSession,
    input_dir: str,
    start: str = "index",
    max_depth: int | None = None,
) -> DataFrame:
    """Return the pages connected to the ``start`` page by links, with their distance in hops."""
    pages = _read_repartitioned_pages(spark, input_dir)
    return graph.bfs_distances(
        _find_page_node(pages, start), _build_edges(pages), max_depth
    ).withColumnRenamed("node", "slug")


def neighbourhood_links(
    spark: SparkSession,
    input_dir: str,
    start: str = "index",
    max_depth: int = 1,
    tags: bool = False,
) -> DataFrame:
    """List the links among the pages within ``max_depth`` hops of ``start``; set ``tags`` to include tag nodes."""
    pages = _read_repartitioned_pages(spark, input_dir)
    edges = materialize(_build_edges(pages, tags).distinct())
    subgraph_edges = graph.induced_edges(
        graph.bfs_distances(_find_page_node(pages, start), edges, max_depth), edges
    )
    return subgraph_edges.selectExpr("source AS source_slug", "target AS target_slug")


def search_pages(
    spark: SparkSession,
    input_dir: str,
    searches: tuple[str, ...] = SEARCHES,
    per_field: int = 5,
) -> DataFrame:
    """Search published pages by title and text, ranking title matches first. A '#' prefix searches by tag."""
    return search.search(
        site.published_pages(_read_repartitioned_pages(spark, input_dir)),
        searches,
        per_field,
    )


def build_search_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    per_field: int = 5,
) -> DataFrame:
    """Index the published pages, then query the index for every title word and every tag.

    Returns each query with its match counts and the paths of the selected pages.
    Use ``search_indexed_pages`` to run other queries against the output folder.
    """
    index = SearchIndex.build(
        site.published_pages(_read_repartitioned_pages(spark, input_dir)),
        Output.at(spark, output_dir),
    )
    return index.summary(index.suggested_searches(), per_field)


def search_indexed_pages(
    spark: SparkSession,
    input_dir: str,
    searches: tuple[str, ...] = SEARCHES,
    per_field: int = 5,
) -> DataFrame:
    """Return the same rows as ``search_pages`` from an index, reading only the parts that the queries need.

    ``input_dir`` is the output of ``build_search_index``. A folder of tables is first indexed into a scratch folder.
    """
    if SearchIndex.is_in(spark, input_dir):
        index = SearchIndex.open(spark, input_dir)
    else:
        index = SearchIndex.build(
            site.published_pages(_read_repartitioned_pages(spark, input_dir)),
            Output.at(spark, None),
        )
    queries_df = create_single_row_df(spark, {"texts": searches}, "texts array<string>")
    return index.search(
        queries_df.select(explode("texts").alias("search_text")), per_field
    )


def search_excerpts(
    spark: SparkSession, input_dir: str, search_text: str = "image"
) -> DataFrame:
    """Extract the excerpt with the highest match density from each matching page."""
    return search.excerpts(
        site.published_pages(_read_repartitioned_pages(spark, input_dir)), search_text
    )


def _read_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "doc_pages")


def _read_repartitioned_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    return spread(_read_pages(spark, input_dir), "file_path")


def _read_published_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    return site.published_pages(_read_pages(spark, input_dir))


def _find_page_node(pages: DataFrame, slug: str) -> DataFrame:
    return (
        site.published_pages(pages)
        .filter(col("slug") == slug)
        .selectExpr("slug AS node")
    )


def _build_edges(
    pages: DataFrame, tags: bool = False, hidden_tags: tuple[str, ...] = ()
) -> DataFrame:
    link_edges = (
        links.resolve_links(pages)
        .filter("is_valid")
        .selectExpr("source_slug AS source", "target_slug AS target")
    )
    return (
        link_edges.union(site.tag_edges(site.published_pages(pages), hidden_tags))
        if tags
        else link_edges
    )


def _timestamp_literal(iso_string: str) -> Column:
    timestamp = datetime.fromisoformat(iso_string)
    return lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))
