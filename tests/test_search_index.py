"""Tests for the stored search index using synthetic pages. Lookups should match a full scan but read little data."""

from pathlib import Path
from random import Random

import pytest

from shelfmark.operators import skew
from shelfmark.operators.search_index import SearchIndex
from shelfmark.plans import site
from tests.support.compare import assert_rows
from tests.support.tables import write_tables

RARE_TERM = "zyzzyva"


@pytest.fixture(scope="module")
def pages():
    rng = Random(0)

    def generate_text(n_fragments):
        return "".join(
            rng.choices(
                ["a", "b", "Ab", "É", "é", "𝒜", " ", " ", "\n", "-", "7", "#"],
                k=n_fragments,
            )
        )

    def generate_word(n_letters):
        return "".join(rng.choices("cd", k=n_letters))

    def generate_tags():
        return [
            "".join(rng.choices("ab/-", k=rng.choice([1, 4, 90])))
            for _ in range(rng.randrange(3))
        ]

    rows = [
        (
            f"{n}.md",
            generate_text(rng.randrange(6)),
            generate_text(rng.randrange(40)) + generate_word(n),
            generate_tags(),
        )
        for n in range(200)
    ]
    return sorted([*rows, ("rare.md", "", f"one {RARE_TERM}s", [])])


@pytest.fixture(scope="module")
def index_dir(spark, pages, tmp_path_factory):
    rows = [
        {"file_path": path, "front": {"title": title, "tags": tags}, "html": text}
        for path, title, text, tags in pages
    ]
    folder = str(tmp_path_factory.mktemp("index"))
    site.build_search_index(
        spark, write_tables(tmp_path_factory.mktemp("pages"), doc_pages=rows), folder
    )
    return folder


def search_brute_force(pages, query):
    if query.startswith("#"):
        tag_hits = [
            path
            for path, _, _, tags in pages
            if any(query[1:].lower() in tag for tag in tags)
        ]
        return query, 0, 0, len(tag_hits), tag_hits[:5]
    title_hits, text_hits = (
        [page[0] for page in pages if query.lower() in page[field].lower()]
        for field in (1, 2)
    )
    top_hits = list(dict.fromkeys(title_hits[:5] + text_hits[:5]))
    return (
        query,
        len(title_hits),
        len(text_hits),
        len({*title_hits, *text_hits}),
        top_hits,
    )


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_substring_search_matches_brute_force_for_all_fields(
    spark, pages, index_dir, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rng, queries = Random(1), {"", "#", "##", "# ", "nowhere", "a nowhere"}
    for _, title, text, tags in pages:
        for prefix, field in (
            ("", title),
            ("", text),
            ("", text[::-1]),
            ("#", "".join(tags)),
        ):
            start = rng.randint(0, len(field) // 2)
            queries.add(
                prefix + field[start : start + rng.choice([1, 2, 3, 5, 9, 32, 33, 70])]
            )
    queries_df = spark.createDataFrame(
        [(query,) for query in [*queries, ""]], "search_text string"
    )
    expected = [
        result for query in queries if (result := search_brute_force(pages, query))[3]
    ]
    assert 300 < len(expected) < len(queries)
    assert_rows(SearchIndex.open(spark, index_dir).summary(queries_df, 5), expected)


def test_indexed_search_matches_full_scan_in_new_session(
    spark, awkward_dir, output_dir
):
    queries = (
        "MOT",
        "mot mot",
        "l'image",
        "s, ",
        "&lt;",
        "🙂",
        "",
        "#",
        "#a/b",
        "#GUIDE",
        "absent",
        "MOT",
    )
    site.build_search_index(spark, awkward_dir, output_dir)
    expected = site.search_pages(spark, awkward_dir, queries, 3).collect()
    assert_rows(
        site.search_indexed_pages(spark.newSession(), output_dir, queries, 3), expected
    )
