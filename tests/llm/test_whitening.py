"""Tests for whitening against exact integer arithmetic and LAPACK eigenvectors. The vectors are synthetic."""

import math
from dataclasses import replace

import numpy as np
import pytest

from shelfmark.llm import eigen, jobs
from shelfmark.llm.whitening import DistinctVectors, Whitening, whiten
from shelfmark.operators import sums
from tests.llm.rows import (
    load,
    get_physical_plan,
    table,
    make_invalid_embeddings,
    write,
)
from tests.support.compare import records
from tests.support.failures import inject_task_failures


def assert_matches_brute_force(result_df, rows, n_components=4):
    vectors = [
        tuple(math.floor(256 * float(np.float32(c))) for c in vector)
        for _, vector, _ in rows
    ]
    distinct_vectors = sorted(set(vectors))
    n = len(distinct_vectors)
    totals = [sum(column) for column in zip(*distinct_vectors)]

    def centre_and_scale(vector):
        return [n * x - total for x, total in zip(vector, totals)]

    matrix = np.array(list(map(centre_and_scale, distinct_vectors))) / n
    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(matrix.T @ matrix / n)
    )
    axes = (
        eigenvectors
        * np.sign(
            eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(len(eigenvalues))]
        )
    ).T
    expected = [
        (
            row[0],
            k + 1,
            n,
            sum(x * x for x in centre_and_scale(vector)),
            centre_and_scale(vector) @ axes[k] / n / eigenvalues[k] ** 0.5,
        )
        for row, vector in zip(rows, vectors)
        for k in range(n_components)
    ]
    actual = [tuple(row.values()) for row in records(result_df)]
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        *(sorted(side, key=lambda row: repr(row[:4])) for side in (actual, expected))
    ):
        assert actual_row[:4] == expected_row[:4] and actual_row[4] == pytest.approx(
            expected_row[4], abs=1e-9
        )
        assert (
            actual_row[5]
            == pytest.approx(eigenvalues[actual_row[1] - 1] / eigenvalues.sum())
            and actual_row[6] < 1e-10
        )


def make_anisotropic_embeddings(n_rows, n_dims, offset=0.0):
    vectors = (
        np.random.default_rng(n_rows).normal(size=(n_rows, n_dims))
        * np.linspace(3, 0.5, n_dims)
        + offset
    )
    return [(n, vector, None) for n, vector in enumerate(vectors.tolist())]


def test_supplied_embeddings_are_projected_without_a_shuffle(spark, supplied_dir):
    whitened_df = jobs.whiten_embeddings(spark, supplied_dir)
    assert "Exchange" not in get_physical_plan(whitened_df)
    assert_matches_brute_force(whitened_df, load(supplied_dir, "embeddings"))


def test_handles_large_mean_duplicates_null_ids_and_invalid_vectors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sums, "COLLECT_BYTES", 0)
    rows = make_anisotropic_embeddings(200, 7, offset=30_000)
    rows += [rows[0]] * 100 + [(None, rows[1][1], 3), (2, rows[3][1], 3)]
    input_dir = write(tmp_path, embeddings=rows + make_invalid_embeddings(7))
    assert_matches_brute_force(jobs.whiten_embeddings(spark, input_dir), rows)


@pytest.mark.parametrize(
    ("n_rows", "n_dims", "n_components"), [(1, 5, 0), (3, 300, 2), (20, 1, 1)]
)
def test_drops_zero_variance_components(spark, tmp_path, n_rows, n_dims, n_components):
    rows = make_anisotropic_embeddings(n_rows, n_dims) * 2
    assert_matches_brute_force(
        jobs.whiten_embeddings(spark, write(tmp_path, embeddings=rows)),
        rows,
        n_components,
    )


def test_fit_tolerates_task_failures_and_saved_model_whitens_all_components(
    spark, tmp_path
):
    embeddings_df = table(spark, "embeddings", make_anisotropic_embeddings(300, 12))
    Whitening.fit(DistinctVectors.of(inject_task_failures(embeddings_df)), 12).save(
        spark, str(tmp_path / "whitening.json")
    )
    model = Whitening.load(spark, str(tmp_path / "whitening.json"))
    whitened = np.array(
        [row["whitened"] for row in records(whiten(embeddings_df, model))]
    )
    assert np.allclose(whitened.mean(axis=0), 0) and np.allclose(
        whitened.T @ whitened / 300, np.eye(12)
    )

    large_corpus_model = replace(model, n_vectors=3 * 10**9, sums=np.array([7]))
    assert large_corpus_model.deviations(
        np.array([[1], [2], [10**6]])
    ).to_pylist() == [(3 * 10**9 - 7) ** 2, None, None]


def make_matrix_with_spectrum(*eigenvalues):
    basis, _ = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(eigenvalues), len(eigenvalues)))
    )
    return basis * eigenvalues @ basis.T


MATRICES = {
    "distinct": make_matrix_with_spectrum(*range(40)),
    "equal": make_matrix_with_spectrum(5, 5, 5, 5, 5, 1, 1, 0, 0),
    "nearly equal": make_matrix_with_spectrum(*(1 + 1e-13 * n for n in range(10))),
    "graded": make_matrix_with_spectrum(*(10.0**n for n in range(-8, 9, 2))),
    "Wilkinson's close pairs": np.diag(np.abs(np.arange(-10.0, 11)))
    + np.eye(21, k=1)
    + np.eye(21, k=-1),
    "blocks": np.kron(np.eye(3), [[2.0, 1], [1, 2]]),
    "identity": np.eye(7),
    "zero": np.zeros((3, 3)),
    "one number": np.array([[4.0]]),
}


@pytest.mark.parametrize("name", MATRICES)
def test_leading_eigenpairs(name):
    matrix = MATRICES[name]
    (eigenvalues, eigenvectors), tolerance = (
        eigen.leading_eigenpairs(matrix, 6),
        1e-12 * np.abs(matrix).max(),
    )
    assert np.abs(eigenvalues - np.linalg.eigvalsh(matrix)[::-1][:6]).max() <= tolerance
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-12
    )


def test_sturm_sequence_counts_eigenvalues_below_threshold():
    diagonal, off_diagonal, _ = eigen.tridiagonalize(MATRICES["distinct"])
    assert eigen.count_eigenvalues_below(
        diagonal, off_diagonal, np.arange(41) - 0.5
    ).tolist() == list(range(41))
