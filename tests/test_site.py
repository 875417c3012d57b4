"""Tests for the documentation site's options and output files, and for its graph operators on other topologies."""

from collections import defaultdict
from datetime import UTC, datetime
from random import Random

import pytest

from shelfmark.operators import graph, skew
from shelfmark.plans import site
from tests.support.compare import assert_rows, index_by_key, records
from tests.support.tables import read_output_json_lines, write_tables


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for source, target in edges:
        if source != target:
            neighbours[source].add(target)
            neighbours[target].add(source)
    return neighbours


def create_edges_df(spark, edges):
    return spark.createDataFrame(edges, "source string, target string")


def test_writes_content_index_sitemap_and_feed(spark, awkward_dir, output_dir):
    index = index_by_key(
        site.build_content_index(spark, awkward_dir, output_dir, "2030-05-06T07:08:09"),
        "slug",
    )
    descriptions = dict(site.page_descriptions(spark, awkward_dir).collect())
    fields = ("slug", "title", "links", "tags", "content")
    assert_rows(
        read_output_json_lines(output_dir, "content_index"),
        [tuple(row[name] for name in fields) for row in index.values()],
    )
    dates = {
        line["slug"]: datetime.fromisoformat(line["date"])
        for line in read_output_json_lines(output_dir, "sitemap")
    }
    assert {slug: date.replace(microsecond=0) for slug, date in dates.items()} == {
        slug: row["created"].replace(microsecond=0) for slug, row in index.items()
    }
    assert max(dates.values()) == datetime(2030, 5, 6, 7, 8, 9, tzinfo=UTC)
    latest_pages = sorted(
        index.values(), key=lambda row: (-row["created"].timestamp(), row["file_path"])
    )[:10]
    feed = [
        (line["rank_no"], line["slug"], line["description"])
        for line in read_output_json_lines(output_dir, "feed")
    ]
    assert feed == [
        (rank, row["slug"], descriptions[row["file_path"]])
        for rank, row in enumerate(latest_pages, 1)
    ]


def test_skip_empty_excludes_pages_without_text(spark, awkward_dir):
    all_pages = records(site.build_content_index(spark, awkward_dir))
    non_empty_pages = records(
        site.build_content_index(spark, awkward_dir, skip_empty=True)
    )
    assert all(row["content"] for row in non_empty_pages) and not all(
        row["content"] for row in all_pages
    )
    assert {row["file_path"] for row in all_pages if row["content"]} <= {
        row["file_path"] for row in non_empty_pages
    }


@pytest.mark.parametrize(
    ("strategy", "expected"),
    [
        ("shortest", {"b/only": True, "faq": True, "top": False}),
        ("absolute", {"only": False, "faq": True, "top": False}),
        ("relative", {"a/only": False, "a/faq": True, "top": False}),
    ],
)
def test_link_resolution_strategies(spark, tmp_path, strategy, expected):
    pages = [
        {
            "file_path": "a/page.md",
            "html": '<a href="only"><a title="x > href=" href="faq#x"><a\nhref="../top.md">',
        },
        *({"file_path": path} for path in ("b/only.md", "a/faq.md", "faq.md")),
        {"file_path": "top.md", "front": {"draft": True}},
    ]
    links_df = site.resolve_page_links(
        spark, write_tables(tmp_path, doc_pages=pages), strategy
    )
    assert dict(links_df.select("target_slug", "is_valid").collect()) == expected


def test_neighbourhood_respects_start_page_and_depth(spark, tmp_path):
    pages = [
        {"file_path": f"p{i}.md", "html": f'<a href="p{i + 1}">'} for i in range(6)
    ] + [{"file_path": "alone.md"}]
    folder = write_tables(tmp_path, doc_pages=pages)
    assert_rows(
        site.page_neighbourhood(spark, folder, "p4", 2),
        [("p4", 0, 2), ("p5", 1, 1), ("p3", 1, 2), ("p2", 2, 2)],
    )
    assert_rows(site.page_neighbourhood(spark, folder, "p4", 0), [("p4", 0, 2)])
    assert_rows(site.page_neighbourhood(spark, folder, "alone"), [("alone", 0, 0)])
    assert_rows(site.page_neighbourhood(spark, folder), [])


def test_bfs_traverses_long_cycle_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    edges_df = create_edges_df(spark, [(str(i), str((i + 1) % 69)) for i in range(69)])
    distances_df = graph.bfs_distances(
        spark.createDataFrame([("0",)], "node string"), edges_df
    )
    assert_rows(distances_df, [(str(i), min(i, 69 - i), 2) for i in range(69)])


def test_local_graph_sizes_on_dense_graph_with_hub(spark):
    rng = Random(3)
    nodes = [f"n{i}" for i in range(40)]
    edges = [
        (rng.choice(nodes[1:]), rng.choice([*nodes[1:], *["n1"] * 20]))
        for _ in range(700)
    ]
    neighbours, expected = build_adjacency(edges), []
    for node in nodes[:30]:
        members = neighbours[node] | {node}
        expected.append(
            (node, len(members), sum(members.issuperset(edge) for edge in set(edges)))
        )
    centres_df = spark.createDataFrame(
        [(node,) for node in nodes[:30] * 2], "node string"
    )
    assert_rows(
        graph.local_graph_sizes(centres_df, create_edges_df(spark, edges)), expected
    )
