"""Leading eigenpairs of a covariance matrix, whose size depends only on the vector dimension.

Householder reflections reduce the matrix to tridiagonal form. Bisection on Sturm counts then finds only the requested
eigenvalues, and inverse iteration finds their eigenvectors (Golub and Van Loan, Matrix Computations, chapter 8).
"""

from __future__ import annotations

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_BISECTION_STEPS = 96
_INVERSE_ITERATIONS = 4
# Eigenvalues closer than this, relative to the matrix scale, form a cluster whose eigenvectors are reorthogonalized.
_CLUSTER_GAP = 1e-3


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues of a symmetric matrix, descending, and their unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude component is positive.
    """
    k = min(k, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not scale or not k:
        return np.zeros(k), np.eye(len(matrix), k)
    diagonal, off_diagonal, reflectors = tridiagonalize(matrix / scale)
    eigenvalues = largest_eigenvalues(diagonal, off_diagonal, k)
    vectors = inverse_iteration(diagonal, off_diagonal, eigenvalues)
    for reflector in reversed(reflectors):
        vectors[-len(reflector) :] -= 2 * np.outer(
            reflector, reflector @ vectors[-len(reflector) :]
        )
    return eigenvalues * scale, vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(k)]
    )


def tridiagonalize(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the diagonal and off-diagonal of a similar tridiagonal matrix, and the unit Householder vectors.

    A Householder vector of length m acts on the last m coordinates.
    """
    work = matrix.astype(np.float64)
    off_diagonal = np.zeros(len(matrix) - 1)
    reflectors = []
    for column in range(len(off_diagonal)):
        subcolumn = work[column + 1 :, column]
        submatrix = work[column + 1 :, column + 1 :]
        off_diagonal[column] = subcolumn[0]
        if np.abs(subcolumn[1:]).max(initial=0) > _EPSILON**2:
            off_diagonal[column] = -np.copysign(np.linalg.norm(subcolumn), subcolumn[0])
            reflector = np.append(subcolumn[0] - off_diagonal[column], subcolumn[1:])
            reflector /= np.linalg.norm(reflector)
            update = 2 * (submatrix @ reflector)
            update -= (reflector @ update) * reflector
            submatrix -= np.column_stack([reflector, update]) @ np.vstack(
                [update, reflector]
            )
            reflectors.append(reflector)
    return work.diagonal().copy(), off_diagonal, reflectors


def count_eigenvalues_below(
    diagonal: np.ndarray, off_diagonal: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Count the eigenvalues below each shift as the number of negative pivots of the shifted matrix (Sturm count)."""
    counts = np.zeros(len(shifts), int)
    pivots = np.ones(len(shifts))
    for entry, off_diagonal_sq in zip(diagonal, np.append(0, off_diagonal**2)):
        pivots = entry - shifts - off_diagonal_sq / pivots
        pivots[np.abs(pivots) < _EPSILON**3] = -(_EPSILON**3)
        counts += pivots < 0
    return counts


def largest_eigenvalues(
    diagonal: np.ndarray, off_diagonal: np.ndarray, k: int
) -> np.ndarray:
    """Find the ``k`` largest eigenvalues, descending, by vectorized bisection with one interval per eigenvalue."""
    bound = np.abs(diagonal).max() + 2 * np.abs(off_diagonal).max(initial=0)
    low = np.full(k, -2 * bound)
    high = np.full(k, 2 * bound)
    n_lower = len(diagonal) - 1 - np.arange(k)
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        is_above = count_eigenvalues_below(diagonal, off_diagonal, middle) <= n_lower
        low = np.where(is_above, middle, low)
        high = np.where(is_above, high, middle)
    return (low + high) / 2


def inverse_iteration(
    diagonal: np.ndarray, off_diagonal: np.ndarray, eigenvalues: np.ndarray
) -> np.ndarray:
    """Compute unit eigenvectors, as columns, for eigenvalues given in descending order.

    Clustered eigenvalues would converge to the same vector, so each iteration reorthogonalizes against the
    cluster's previous eigenvectors.
    """
    scale = max(np.abs(diagonal).max(), np.abs(off_diagonal).max(initial=0))
    vectors = np.random.default_rng(0).uniform(-1, 1, (len(eigenvalues), len(diagonal)))
    cluster_start = 0
    shift = np.inf
    for i, eigenvalue in enumerate(eigenvalues):
        if shift - eigenvalue > _CLUSTER_GAP * scale:
            cluster_start = i
        shift = min(eigenvalue, shift - 10 * _EPSILON * scale)
        cluster_basis = vectors[cluster_start:i]
        for _ in range(_INVERSE_ITERATIONS):
            vector = _solve_tridiagonal(
                diagonal - shift, off_diagonal, vectors[i], _EPSILON * scale
            )
            for _ in range(2):
                vector -= (cluster_basis @ vector) @ cluster_basis
            vectors[i] = vector / np.linalg.norm(vector)
    return vectors.T.copy()


def _solve_tridiagonal(
    diagonal: np.ndarray, off_diagonal: np.ndarray, rhs: np.ndarray, min_pivot: float
) -> np.ndarray:
    """Solve a nearly singular tridiagonal system by Gaussian elimination with partial pivoting."""

    def clamp_pivot(row: tuple[float, ...]) -> tuple[float, ...]:
        return row if abs(row[0]) >= min_pivot else (min_pivot, *row[1:])

    # Each row holds three coefficients, starting at the current column, followed by its right-hand side.
    superdiagonal = [*off_diagonal.tolist(), 0.0]
    upper, row = [], (diagonal[0], superdiagonal[0], 0.0, rhs[0])
    for next_row in zip(
        superdiagonal, diagonal[1:].tolist(), superdiagonal[1:], rhs[1:].tolist()
    ):
        pivot, other = (
            (row, next_row) if abs(row[0]) >= abs(next_row[0]) else (next_row, row)
        )
        upper.append(pivot := clamp_pivot(pivot))
        second, third, row_rhs = (
            entry - other[0] / pivot[0] * above
            for entry, above in zip(other[1:], pivot[1:])
        )
        row = (second, third, 0.0, row_rhs)
    solution = [0.0, 0.0]
    for first, second, third, row_rhs in reversed([*upper, clamp_pivot(row)]):
        solution.append(
            (row_rhs - second * solution[-1] - third * solution[-2]) / first
        )
    return np.array(solution[:1:-1])
