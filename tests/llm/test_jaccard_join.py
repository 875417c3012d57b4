"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm import jaccard_join, jobs, shingles
from shelfmark.llm.components import connected_components
from shelfmark.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from shelfmark.llm.sql_versions import GROUP_NEAR_DUPLICATES, GROUPS_WITH_LINK_COUNTS
from shelfmark.operators import skew
from tests.llm import plain
from tests.llm.rows import make_edge_case_documents, generate_text, table
from tests.support.compare import assert_matches_sql, assert_rows


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 2)] = [f"new{rng.randrange(10**6)}"]
    return " ".join(words)


def make_near_duplicate_groups():
    """Build a large cluster, exact duplicates, a chain across size bands, boilerplate, and a pair at the threshold."""
    rng = Random(0)
    words = [f"w{n}" for n in range(400)]
    texts = [
        apply_random_edits(generate_text(10, 90), rng.randrange(5), rng)
        for _ in range(120)
    ]
    texts += [generate_text(11, 40)] * 60 + [generate_text(11, 40).upper()]
    texts += [" ".join(words[: int(30 * 1.15**step)]) for step in range(18)]
    texts += [
        f"{generate_text(12, 60)} {generate_text(n, n % 25)}" for n in range(100, 160)
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "k l m n o p q",
        "k l m n o p q r",
    ]
    return (
        list(zip(rng.sample(range(800), len(texts)), texts))
        + make_edge_case_documents()
    )


def promising_partners(shingle_sets, percent):
    bitmaps = list(map(shingles.bitmap, shingle_sets))
    sizes = np.array(list(map(len, shingle_sets)))
    return dict(
        shingles.find_candidate_pairs(bitmaps, sizes, len(shingle_sets), percent)
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab ", max_size=200), min_size=2, max_size=8),
    st.integers(1, 5),
    st.integers(1, 100),
)
def test_bitmap_filter_has_no_false_negatives(texts, width, percent):
    texts = [f"{text} c" for text in texts]
    shingle_sets = shingles.compute_shingle_sets(pa.array(texts), width)
    exact_sets, similar_pairs = plain.links(list(enumerate(texts)), width, percent)
    candidates = promising_partners(shingle_sets, percent)
    assert all(right in candidates[left] for left, right in similar_pairs)
    assert shingles.intersection_sizes(shingle_sets[0], shingle_sets).tolist() == [
        len(exact_sets[0] & other) for other in exact_sets
    ]


def test_bitmap_filter_prunes_unrelated_texts_of_any_length():
    for n_words in (40, 400, 8000):
        shingle_sets = shingles.compute_shingle_sets(
            pa.array([generate_text(seed, n_words) for seed in range(10)]), 5
        )
        assert not promising_partners(shingle_sets, 80)


@pytest.mark.parametrize("count_links", [False, True])
def test_groups_match_sql_on_supplied_documents(spark, supplied_dir, count_links):
    actual = jobs.group_near_duplicates(
        spark, supplied_dir, count_links=count_links
    ).toArrow()
    assert_matches_sql(
        actual,
        GROUPS_WITH_LINK_COUNTS if count_links else GROUP_NEAR_DUPLICATES,
        supplied_dir,
    )


def test_groups_with_tiny_tiles_no_common_shingles_and_no_broadcasts(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    groups_df = find_near_duplicate_groups(
        table(spark, "documents", make_near_duplicate_groups()),
        Similarity(block_texts=16, common_shingles=0),
    )
    assert_rows(groups_df, plain.group_near_duplicates(make_near_duplicate_groups()))


def test_groups_are_unchanged_when_clusters_are_connected_first(spark):
    documents_df = table(spark, "documents", make_near_duplicate_groups())
    config = Similarity(block_texts=4)
    groups_df = find_near_duplicate_groups(documents_df, config, count_links=False)
    assert_rows(
        groups_df,
        [row[:3] for row in plain.group_near_duplicates(make_near_duplicate_groups())],
    )


def test_tile_assignments_stay_linear_for_cluster_spanning_many_blocks(
    spark, monkeypatch
):
    rng = Random(2)
    map_tiles = jaccard_join._map_tiles
    assignment_counts = []

    def map_tiles_spy(documents, texts, assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return map_tiles(documents, texts, assignments_df, *args)

    monkeypatch.setattr(jaccard_join, "_map_tiles", map_tiles_spy)
    original = generate_text(10, 200)
    documents_df = table(
        spark,
        "documents",
        [(n, apply_random_edits(original, 2, rng)) for n in range(3000)],
    )
    groups_df = find_near_duplicate_groups(
        documents_df, Similarity(block_texts=32), count_links=False
    )
    assert_rows(groups_df.groupBy("component_id").count(), [(0, 3000)])
    assert 3000 <= sum(assignment_counts) <= 2 * 3000


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_each_similar_pair_of_distinct_texts_is_found_once(spark, width, percent):
    documents = list(enumerate({text for _, text in make_near_duplicate_groups()}))
    pairs_df = find_similar_pairs(
        table(spark, "documents", documents), Similarity(width, percent, block_texts=25)
    )
    assert_rows(
        pairs_df,
        [
            (*pair, *sizes)
            for pair, sizes in plain.links(documents, width, percent)[1].items()
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    documents = sorted(
        make_near_duplicate_groups(), key=lambda row: (row[0] is None, row[0])
    )
    documents_df = table(spark, "documents", documents)
    deduplicated_df = drop_near_duplicates(documents_df, Similarity(block_texts=25))
    representatives = set(
        plain.find_connected_components(
            range(len(documents)), plain.links(documents)[1]
        ).values()
    )
    assert deduplicated_df.columns == documents_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [documents[index] for index in representatives],
    )


def test_connected_components_of_long_paths_and_star_graph(spark):
    shuffled = np.random.default_rng(0).permutation(range(1000, 1040)).tolist()
    paths = [*zip(range(1, 60), range(59)), *zip(shuffled, shuffled[1:])]
    edges = [*paths, *((900, n) for n in range(100, 400)), (7000, 7000)]
    components_df = connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint")
    )
    assert_rows(
        components_df,
        plain.find_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )


@given(st.lists(st.integers(-300, 300), unique=True), st.lists(st.integers(-400, 400)))
def test_shingle_rank_is_index_in_common_shingle_list(common, queries):
    ranks = shingles.ShingleOrder(np.array(common, np.int64)).of(
        np.array(queries, np.int64)
    )
    assert ranks.tolist() == [
        common.index(shingle) if shingle in common else len(common)
        for shingle in queries
    ]


def test_shingle_sets_are_independent_of_hash_batch_size(monkeypatch):
    texts = pa.array([text for _, text in make_near_duplicate_groups()], pa.string())
    expected = shingles.compute_shingle_sets(texts, 5)
    monkeypatch.setattr(shingles, "_HASHED_BYTES", 700)
    actual = shingles.compute_shingle_sets(texts, 5)
    assert len(actual) == len(texts) and all(map(np.array_equal, expected, actual))
