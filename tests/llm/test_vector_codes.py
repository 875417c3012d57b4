"""Tests for product quantization against brute-force k-means, and for ball tree invariants. The vectors are synthetic."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, when

from shelfmark.errors import SchemaError
from shelfmark.llm import jobs
from shelfmark.llm.anchors import BallTrees
from shelfmark.llm.vector_codes import Codebooks, PartTrees, Quantization, compress
from tests.llm.rows import (
    load,
    get_physical_plan,
    table,
    make_invalid_embeddings,
    write,
)
from tests.support.compare import assert_rows
from tests.support.failures import inject_task_failures
from tests.support.tables import list_commits


def quantize_brute_force(rows, quantization=Quantization()):
    """Compute the expected quantization output by comparing every subvector with every centroid."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    int_vectors = [
        [math.floor(quantization.scale * float(np.float32(x))) for x in vector]
        for _, vector, _ in rows
    ]
    padded_vectors = [
        vector + [0] * (-len(vector) % quantization.n_parts) for vector in int_vectors
    ]
    codes, errors, codebook_values = [""] * len(rows), np.zeros(len(rows), int), []
    for subvectors in np.split(np.array(padded_vectors), quantization.n_parts, axis=1):
        centroids = subvectors[: quantization.n_entries].copy()
        for _ in range(quantization.rounds):
            assignments = (
                np.square(subvectors[:, None] - centroids).sum(axis=2).argmin(axis=1)
            )
            for index in set(assignments):
                centroids[index] = (
                    subvectors[assignments == index].sum(axis=0)
                    // (assignments == index).sum()
                )
        squared_distances = np.square(subvectors[:, None] - centroids).sum(axis=2)
        codes = [
            f"{code}{index:02x}"
            for code, index in zip(codes, squared_distances.argmin(axis=1))
        ]
        errors += squared_distances.min(axis=1)
        codebook_values += centroids.ravel().tolist()
    error_by_label = Counter()
    digest = hashlib.sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    for (_, _, label), error in zip(rows, errors.tolist()):
        error_by_label[label] += error
    return [
        (row[0], code, error, error_by_label[row[2]], digest)
        for row, code, error in zip(rows, codes, errors.tolist())
    ]


def make_clustered_points(n_points, n_dims, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-3000, 3000, (12, n_dims))
    return centres[np.arange(n_points) % 12] + rng.integers(-40, 40, (n_points, n_dims))


def test_supplied_embeddings_match_brute_force(spark, supplied_dir):
    assert_rows(
        jobs.compress_embeddings(spark, supplied_dir),
        quantize_brute_force(load(supplied_dir, "embeddings")),
    )


def test_handles_ties_duplicates_null_ids_and_invalid_vectors(spark, tmp_path):
    lattice = (np.random.default_rng(1).integers(-2, 3, (400, 16)) / 4096).tolist()
    rows = [(n // 2, vector, n % 3 or None) for n, vector in enumerate(lattice)]
    rows += [rows[0]] * 200 + [(None, lattice[7], 5), (-1, [-900.25] * 16, None)]
    small_tree_config = Quantization(block_values=2000, leaf_points=2)
    input_dir = write(tmp_path, embeddings=rows + make_invalid_embeddings(16))
    assert_rows(
        jobs.compress_embeddings(spark, input_dir, quantization=small_tree_config),
        quantize_brute_force(rows),
    )


def test_handles_few_long_vectors_with_dimension_not_divisible_by_n_parts(
    spark, tmp_path
):
    rows = [
        (n, vector, None)
        for n, vector in enumerate(
            np.random.default_rng(2).normal(size=(3, 50_001)).tolist()
        )
    ]
    assert_rows(
        jobs.compress_embeddings(spark, write(tmp_path, embeddings=rows)),
        quantize_brute_force(rows),
    )


def test_compression_tolerates_task_failures_avoids_shuffle_and_decodes_within_tolerance(
    spark,
):
    rows = [
        (n, vector, 0)
        for n, vector in enumerate((make_clustered_points(600, 10) / 4096).tolist())
    ]
    quantization = Quantization(n_parts=3, rounds=2)
    codebooks, codes_df = compress(
        inject_task_failures(table(spark, "embeddings", rows)), quantization
    )
    assert "Exchange" not in get_physical_plan(codes_df)
    hex_codes_df = codes_df.select("vec_id", lower(F.hex("code")), "error")
    assert_rows(
        hex_codes_df, [row[:3] for row in quantize_brute_force(rows, quantization)]
    )
    decoded = dict(
        codes_df.select(
            "vec_id", codebooks.decode(when(col("vec_id") > 0, col("code")))
        ).collect()
    )
    assert decoded[0] is None and all(
        decoded[n] == pytest.approx(vector, abs=0.02) for n, vector, _ in rows[1:]
    )


def test_saved_codebooks_encode_other_vectors(spark, supplied_dir, output_dir):
    codes = dict(
        jobs.compress_embeddings(spark, supplied_dir, output_dir)
        .select("vec_id", "code")
        .collect()
    )
    codebooks = Codebooks.load(
        spark, str(list_commits(output_dir)[-1] / "codebooks.json")
    )
    subset_df = table(spark, "embeddings", load(supplied_dir, "embeddings")[::7])
    assert all(
        row.code.hex() == codes[row.vec_id]
        for row in PartTrees.build(subset_df).encode(codebooks).collect()
    )
    with pytest.raises(SchemaError, match="another scale"):
        PartTrees.build(subset_df, Quantization(n_parts=4)).encode(codebooks)


def test_rejects_components_too_large_for_exact_arithmetic(spark):
    with pytest.raises(SchemaError, match="too large"):
        compress(table(spark, "embeddings", [(1, [1e30] * 8, 0)]))


@pytest.mark.parametrize("spread", [1, 3, 2000, 1 << 29])
def test_ball_trees_bound_their_points_and_find_nearest_centroids(spread):
    point_sets = np.random.default_rng(spread).integers(-spread, spread, (3, 700, 4))
    trees = BallTrees.from_bytes(BallTrees.build(point_sets, 3).to_bytes())
    codebooks = point_sets[:, :20]
    assert (trees.points == point_sets.reshape(-1, 4)[trees.order]).all()
    for start, count, child, total, radius in zip(*list(vars(trees).values())[2:]):
        node_points = trees.points[start : start + count]
        assert (node_points.sum(axis=0) == total).all()
        assert np.linalg.norm(
            node_points - total / count, axis=1
        ).max() == pytest.approx(radius)
        if child < 0:
            assert count <= 3 or radius == 0
        else:
            assert (
                trees.starts[child] == start
                and trees.counts[child : child + 2].sum() == count
            )
    squared_distances = np.square(point_sets[:, :, None] - codebooks[:, None]).sum(
        axis=3
    )
    assert np.array_equal(
        trees.nearest(codebooks),
        [squared_distances.argmin(axis=2), squared_distances.min(axis=2)],
    )


def test_assigns_whole_clusters_without_per_point_comparisons():
    points = make_clustered_points(6000, 8)[None]
    assignments = BallTrees.build(points).ownership(points[:, :12])
    assert len(assignments.points) == 0 and len(assignments.balls) < 30
