"""Non-negative least squares (NNLS) for sparse count matrices, using the Lawson-Hanson active-set method.

An active-set solution uses no more columns than there are rows, so rounding it introduces little error. The active
columns are maintained as an orthonormal basis, so adding or removing a column takes quadratic time.
"""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-9


def solve_non_negative(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the non-negative column coefficients that minimize the squared error against ``target``.

    ``columns[:, j]`` lists the row indices to which column ``j`` adds one, and may contain repeats. Row 0 is padding.
    """
    active = _ActiveSet(np.append(0.0, target[1:]))
    coefficients = np.zeros(0)
    min_gain = _TOLERANCE * max(active.target.max(), 1)
    loss = np.inf
    while columns.size:
        active_columns = columns[:, active.members]
        residual = active.target - np.bincount(
            active_columns.ravel(),
            np.tile(coefficients, len(active_columns)),
            len(target),
        )
        residual[0] = 0
        gains = sum(residual.take(rows) for rows in columns)
        previous_loss = loss
        loss = np.square(residual).sum()
        best_column = int(gains.argmax())
        if (
            gains[best_column] <= min_gain
            or loss >= previous_loss
            or not active.add(best_column, columns[:, best_column])
        ):
            break
        coefficients = np.append(coefficients, 0)
        while len(infeasible := np.flatnonzero(active.solution <= 0)):
            # Step toward the unconstrained solution until the first coefficient reaches 0, then remove that column.
            step_sizes = coefficients[infeasible] / np.maximum(
                coefficients[infeasible] - active.solution[infeasible], _TOLERANCE
            )
            coefficients += step_sizes.min() * (active.solution - coefficients)
            leaving_position = infeasible[step_sizes.argmin()]
            active.remove(leaving_position)
            coefficients[leaving_position] = coefficients[-1]
            coefficients = np.maximum(coefficients[:-1], 0)
        coefficients = active.solution.copy()
    return np.bincount(np.array(active.members, int), coefficients, columns.shape[1])


class _ActiveSet:
    """A set of linearly independent columns and the unconstrained least-squares solution over them.

    Each table row holds an orthonormal basis vector, followed by its coefficients in terms of the active columns.
    """

    def __init__(self, target: np.ndarray) -> None:
        self.target, self.members = target, []
        self._size = len(target)
        self._solution = np.zeros(len(target))
        self._table = np.zeros((len(target), 2 * len(target)))

    @property
    def solution(self) -> np.ndarray:
        return self._solution[: len(self.members)]

    def add(self, column_index: int, rows: np.ndarray) -> bool:
        """Add a column unless it is linearly dependent on the active columns. Return whether it was added."""
        n_active, rows = len(self.members), rows[rows > 0]
        table = self._table[:n_active, : self._size + n_active + 1]
        new_row = self._table[n_active, : self._size + n_active + 1]
        new_row[:] = np.bincount(np.append(rows, self._size + n_active)) - np.einsum(
            "i,ij", table[:, rows].sum(axis=1), table
        )
        norm = np.linalg.norm(new_row[: self._size])
        if norm**2 <= _TOLERANCE:
            return False
        new_row /= norm
        self.members.append(column_index)
        self._solution[: n_active + 1] += (
            new_row[: self._size] @ self.target
        ) * new_row[self._size :]
        return True

    def remove(self, position: int) -> None:
        """Remove the active column at ``position`` and move the last active column into its slot.

        A Householder reflection first zeroes the removed column's coefficient in every table row but the last.
        """
        n_active = len(self.members)
        table = self._table[:n_active, : self._size + n_active]
        reflector = table[:, self._size + position].copy()
        reflector[-1] += np.copysign(np.linalg.norm(reflector), reflector[-1])
        nonzero_indices = np.flatnonzero(reflector)
        rows = table[nonzero_indices]
        reflector = reflector[nonzero_indices] * np.sqrt(2 / (reflector @ reflector))
        rows -= np.outer(reflector, np.einsum("i,ij", reflector, rows))
        table[nonzero_indices] = rows
        self._solution[:n_active] -= (table[-1, : self._size] @ self.target) * table[
            -1, self._size :
        ]
        table[:, self._size + position], self._solution[position] = (
            table[:, -1],
            self._solution[n_active - 1],
        )
        table[:, -1] = table[-1] = self._solution[n_active - 1] = 0
        self.members[position] = self.members[-1]
        self.members.pop()
