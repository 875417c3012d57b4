"""Tests for the navigation tree against a recursive reference implementation."""

import re
import unicodedata

from shelfmark.operators import skew
from shelfmark.plans import site
from tests.support.compare import assert_rows
from tests.support.tables import load, write_tables, read_output_table


def label_sort_key(label):
    normalized = "".join(
        c
        for c in unicodedata.normalize("NFD", label.lower())
        if unicodedata.category(c)[0] != "M"
    )
    return [
        ("0", int(digits)) if digits else (char, 0)
        for digits, char in re.findall("([0-9]+)|([^0-9])", normalized)
    ]


def walk(titles, folder="", depth=1):
    children = []
    for name in {
        re.match("[^/]*/?", path[len(folder) :])[0]
        for path in titles
        if path.startswith(folder)
    }:
        path = folder + name
        if name.endswith("/") and name != "tags/":
            title = titles.get(f"{path}index.md", "")
            children.append(
                (path, True, name[:-1] if title in ("", "index") else title)
            )
        elif not name.endswith("/") and name != "index.md" and titles[path] != "tags":
            children.append((path, False, titles[path]))
    for path, is_folder, label in sorted(
        children, key=lambda child: (not child[1], label_sort_key(child[2]), child[0])
    ):
        yield path, is_folder, label, folder or None, depth
        if is_folder:
            yield from walk(titles, path, depth + 1)


def build_expected_tree(folder):
    front_matter_by_path = {
        page["file_path"]: page["front"] or {} for page in load(folder, "doc_pages")
    }
    titles = {
        path: (
            path.rpartition("/")[2].removesuffix(".md")
            if front_matter.get("title") is None
            else front_matter["title"]
        )
        for path, front_matter in front_matter_by_path.items()
        if not front_matter.get("draft")
    }
    return [(*node, line_no) for line_no, node in enumerate(walk(titles), 1)]


def test_tree_and_folder_tables_match_reference(spark, input_dir, output_dir):
    expected = build_expected_tree(input_dir)
    assert_rows(site.build_navigation_tree(spark, input_dir, output_dir), expected)
    assert_rows(read_output_table(output_dir, "tree"), expected)
    assert_rows(
        read_output_table(output_dir, "folders"),
        [(node[0], node[-1]) for node in expected if node[1]],
    )


def test_labels_use_natural_sort_ignoring_case_and_accents(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    labels = [
        "",
        "\0",
        "-",
        "2",
        "010 a",
        "10 b",
        "9" * 30,
        "a",
        "Ä 2",
        "a 10",
        "éa",
        "Éb",
        "z",
    ]
    titles = {f"x/{99 - i}.md": label for i, label in enumerate(labels)}
    titles |= {
        "b/index.md": "tags",
        "a/index.md": "Z",
        "a//c.md": None,
        "/d.md": None,
        "c/tags/e.md": None,
    }
    titles |= {
        "c/f.md": "tags",
        "a/p/index.md": "same",
        "a/p-q/index.md": "Same",
        "a/p/g.md": None,
    }
    folder = write_tables(
        tmp_path,
        doc_pages=[
            {"file_path": path, "front": {"title": titles[path]}} for path in titles
        ],
    )
    tree_df = site.build_navigation_tree(spark, folder)
    assert [
        row.label
        for row in tree_df.filter("parent_path = 'x/'").orderBy("line_no").collect()
    ] == labels
    assert_rows(tree_df, build_expected_tree(folder))
