"""Small test cases with hand-computed expected results."""

import hashlib
import math
from datetime import UTC, datetime

import numpy as np
import pytest

from shelfmark.errors import SchemaError
from shelfmark.plans import accounts, evaluation, feedback, images, site, text
from tests.support.awkward import CATEGORY_CODES
from tests.support.compare import assert_rows
from tests.support.tables import write_tables, read_output_table

FIRST, SECOND = CATEGORY_CODES[:2]


def sha256(image):
    return hashlib.sha256(np.asarray(image, np.uint8).tobytes()).hexdigest()


def make_image_row(product_id, image):
    dims = dict(zip(("height", "width", "channels"), image.shape))
    return {
        "file_name": f"image_1_product_{product_id}.jpg",
        **dims,
        "pixels": image.astype(np.uint8).tobytes(),
    }


def score(score_id, version, row_id, *leading_probs):
    probabilities = [*leading_probs, *[0.0] * (27 - len(leading_probs))]
    return {
        "score_id": score_id,
        "model_version": version,
        "row_id": row_id,
        "probabilities": probabilities,
    }


def page(path, day, *targets, **front_matter):
    html = "".join(f'<a href="{target}">' for target in targets)
    created = datetime(2024, 1, day, tzinfo=UTC)
    return {
        "file_path": path,
        "html": html,
        "front": front_matter,
        "file_created": created,
    }


def rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    bordered_image = np.full((6, 8, 3), 255)
    bordered_image[1:5, 1:7] = (255, 0, 0)
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        product_features=rows(
            "row_id designation productid imageid",
            (1, "livres jeu", 1, 1),
            (2, "jeu", 2, 1),
            (3, None, None, None),
        ),
        product_targets=rows(
            "row_id prdtypecode", (1, FIRST), (2, SECOND), (3, SECOND)
        ),
        product_images=[
            make_image_row(9, bordered_image),
            make_image_row(2, np.array([[[0, 255, 0], [0, 0, 255]]])),
        ],
        predict_requests=rows(
            "request_id designation", *[(7, "Livres livre jeu jeu")] * 2
        ),
        model_scores=[
            score(1, "a", 1, 0.25, 0.75),
            score(2, "a", 1, 0.5, 0.5),
            score(3, "a", 2, 0.5, 0.125, 0.25),
            score(4, "a", 2, 2.0),
            score(5, "b", 1, 0.25, 0.5),
            score(6, "b", 2, 0.25, 0.5),
            score(7, "b", 3, 0.0, 1.0),
        ],
        prediction_feedback=rows(
            "feedback_id product_id model_version real_category_id pred_category_id",
            (5, 1, "1.0", FIRST, SECOND),
            (3, 1, "", FIRST, FIRST),
            (8, 2, "1.0", SECOND, FIRST),
        ),
        api_users=rows("user_id email is_active", (3, "someone@example.org", True)),
        api_calls=rows(
            "call_id user_id feedback_id",
            (1, 3, 3),
            (1, 3, 3),
            (2, 3, None),
            (4, None, 4),
        ),
        training_runs=rows(
            "run_id model_type registry_version registry_stage",
            ("a", "text", 1, "Production"),
            ("b", "text", 2, "Staging"),
            ("c", "text", 3, "Staging"),
            ("d", "image", 1, "Staging"),
            ("e", "image", 1, "Production"),
            ("f", "image", None, "Staging"),
        ),
        doc_pages=[
            page("index.md", 1, "guide/a-b", title="Home", publish=True),
            page(
                "guide/a b.md",
                3,
                "index",
                "index",
                "guide/a-b",
                "gone",
                tags=["X"],
                aliases=["old"],
            ),
            page("guide/index.md", 2, tags=["x"], permalink="guide/old"),
            page("draft.md", 4, "index", draft=True),
        ],
    )


def test_request_tfidf_uses_unstemmed_tokens(spark, folder):
    livres_weight = math.log(4 / 2) + 1
    jeu_weight = 2 * (math.log(4 / 3) + 1)
    norm = math.hypot(livres_weight, jeu_weight)
    expected = [(7, "livres", livres_weight / norm), (7, "jeu", jeu_weight / norm)]
    assert_rows(text.tfidf_unstemmed_requests(spark, folder), expected)


def test_images_are_trimmed_padded_and_converted_to_grayscale(spark, folder):
    block = "image_1_product_9.jpg"
    pair = "image_1_product_2.jpg"
    red = [(255, 0, 0)] * 4
    white = [(255,) * 3] * 4
    trimmed = [
        (block, "trimmed", 2, 2, 2, 4, sha256([red, red])),
        (pair, "empty", *[None] * 5),
    ]
    assert_rows(images.trim_white_stripes(spark, folder), trimmed)
    assert_rows(
        images.pad_images(spark, folder),
        [(block, 1, 4, 4, sha256([white, red, red, white]))],
    )
    grayscale_df = images.grayscale_images(spark, folder).select(
        "file_name", "height", "width", "gray_sum"
    )
    assert_rows(
        grayscale_df, [(block, 6, 8, 24 * 76 + 24 * 255), (pair, 1, 2, 150 + 29)]
    )
    assert_rows(
        images.pixel_vectors(spark, folder), [(2, SECOND, 1, 2, [0, 255, 0, 0, 0, 255])]
    )


def test_every_valid_score_counts_towards_accuracy(spark, folder):
    assert_rows(
        evaluation.model_accuracy(spark, folder),
        [("a", 3, 1, 1, 1 / 3), ("b", 3, 0, 2, 2 / 3)],
    )
    hits = {"a": [1, 2, *[3] * 25], "b": [2, *[3] * 26]}
    expected = [
        (version, k, 3, n, n / 3)
        for version in hits
        for k, n in enumerate(hits[version], 1)
    ]
    assert_rows(evaluation.top_k_accuracy(spark, folder), expected)


def test_uses_first_feedback_per_product(spark, folder):
    expected = [(1, "1.0", 3, FIRST, FIRST, 2), (2, "1.0", 8, SECOND, FIRST, 1)]
    assert_rows(feedback.feedback_first_match(spark, folder), expected)
    report_df = feedback.feedback_class_report(spark, folder).drop("category_name")
    assert_rows(
        report_df,
        [
            ("1.0", FIRST, 1, 2, 0.5, 1.0, 2 / 3, None),
            ("1.0", SECOND, 1, 0, 0.0, 0.0, 0.0, FIRST),
        ],
    )


def test_looks_up_records_by_type_and_id(spark, folder):
    user_row = ("user", 3, 2, True, "someone@example.org", True, *[None] * 5)
    feedback_row = ("feedback", 3, 1, True, None, None, None, 1, "", FIRST, FIRST)
    assert_rows(
        accounts.lookup_by_id(spark, folder),
        [user_row, feedback_row, ("feedback", 4, 1, False, *[None] * 7)],
    )
    assert_rows(accounts.lookup_by_id(spark, folder, "user", 3), [user_row])
    assert_rows(
        accounts.lookup_by_id(spark, folder, "user", 8),
        [("user", 8, 0, False, *[None] * 7)],
    )
    with pytest.raises(SchemaError, match="user or feedback"):
        accounts.lookup_by_id(spark, folder, "page", 3)


def test_four_page_site_listings(spark, folder):
    rules_df = site.publish_filter(spark, folder).select(
        "slug", "title", "passes_draft_rule", "passes_explicit_rule"
    )
    assert_rows(
        rules_df,
        [
            ("index", "Home", True, True),
            ("guide/a-b", "a b", True, False),
            ("guide/index", "index", True, False),
            ("draft", "draft", False, False),
        ],
    )
    children_df = site.folder_listing(spark, folder).select(
        "folder", "slug", "is_folder", "n_children"
    )
    assert_rows(children_df, [("guide", "guide/a-b", False, 1)])
    recent_df = site.recent_pages(spark, folder, limit=2).select("rank_no", "slug")
    assert_rows(recent_df, [(1, "guide/a-b"), (2, "guide/index")])
    redirects_df = site.alias_redirects(spark, folder).select(
        "address", "target_slug", "n_claims"
    )
    assert_rows(
        redirects_df, [("guide/old", "guide/a-b", 2), ("guide/old", "guide/index", 2)]
    )


def test_four_page_site_links(spark, folder):
    backlinks = [
        ("index", 1, ["guide/a b.md"]),
        ("guide/a-b", 2, ["guide/a b.md", "index.md"]),
        ("guide/index", 0, []),
    ]
    assert_rows(site.backlinks(spark, folder), backlinks)
    assert_rows(
        site.local_graphs(spark, folder),
        [("index", 2, 3), ("guide/a-b", 3, 4), ("guide/index", 2, 1)],
    )
    links = [("index", "guide/a-b"), ("guide/a-b", "index"), ("guide/a-b", "guide/a-b")]
    assert_rows(site.neighbourhood_links(spark, folder), links)
    assert_rows(
        site.neighbourhood_links(spark, folder, max_depth=2, tags=True),
        [*links, ("guide/a-b", "tags/x")],
    )


def test_four_page_site_graph(spark, folder, output_dir):
    home = ("index", False, "Home", 1, 1, 2)
    guides = [
        ("guide/a-b", False, "a b", 3, 2, 4),
        ("guide/index", False, "index", 1, 0, 1),
    ]
    other_nodes = [*guides, ("tags/x", True, "#x", 0, 2, 2)]
    assert_rows(site.site_graph(spark, folder), [home, *other_nodes])
    page_nodes = [
        home,
        ("guide/a-b", False, "a b", 2, 2, 3),
        ("guide/index", False, "index", 0, 0, 0),
    ]
    assert_rows(site.site_graph(spark, folder, tags=False), page_nodes)
    assert_rows(site.site_graph(spark, folder, hidden_tags=("x",)), page_nodes)
    subgraph_df = site.site_graph(
        spark, folder, output_dir, start="guide/index", max_depth=2
    )
    assert_rows(
        subgraph_df.select("node", "n_links"),
        [("guide/index", 1), ("tags/x", 2), ("guide/a-b", 2)],
    )
    edges = [
        ("guide/index", "tags/x"),
        ("guide/a-b", "tags/x"),
        ("guide/a-b", "guide/a-b"),
    ]
    assert_rows(read_output_table(output_dir, "edges"), edges)
