"""Ball trees built with the anchors hierarchy (Moore, 2000) over the points of a single task.

Trees are built *middle-out*. A ball of n points gets about sqrt(n) anchors, chosen by farthest-first traversal.
The anchors are merged bottom-up, always taking the pair with the smallest enclosing ball, and each anchor is then
split recursively in the same way. Every ball caches the count and the sum of its points.

To find the nearest codebook entries, each ball inherits its parent's candidates and prunes those that cannot be
nearest to any point inside it. Once a single candidate remains, it *owns* the ball and the points are not scanned.

Each step is vectorized across all balls of a level, so Python never loops over balls or points.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfmark.llm.words import lengths_to_offsets, concat_ranges

LEAF_SIZE = 16

# Prune a candidate only if it is farther by more than rounding error, so ties always reach the exact comparison.
_TOLERANCE = 1e-9
_VALUES_PER_BATCH = 1 << 16


class NearestAssignments(NamedTuple):
    """Nearest entries for balls assigned as a whole and for all other points. Entry indices are global across trees."""

    balls: np.ndarray
    ball_entries: np.ndarray
    points: np.ndarray
    point_entries: np.ndarray


@dataclass(frozen=True)
class BallTrees:
    """Ball trees over integer points; ball ``t`` is the root of tree ``t``.

    Points are ordered so that ball ``b`` covers ``counts[b]`` consecutive points from offset ``starts[b]``, all
    within ``radii[b]`` of their centroid. ``order`` maps each point to its original index. A ball's children are
    ``first_child`` and ``first_child + 1``; ``first_child`` is -1 for a leaf.
    """

    points: np.ndarray
    order: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    first_child: np.ndarray
    sums: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, point_sets: np.ndarray, leaf_size: int = LEAF_SIZE) -> BallTrees:
        """Build one tree per set from an array of shape (sets, points, dims). Duplicate points share a leaf."""
        n_trees, n_points, n_dims = point_sets.shape
        points = point_sets.reshape(-1, n_dims).astype(np.float64)
        order = np.arange(n_trees * n_points)
        starts, counts, first_child = (np.full(2 * len(points), -1) for _ in range(3))
        to_split, n_balls = np.arange(n_trees), n_trees
        starts[to_split], counts[to_split] = to_split * n_points, n_points
        while len(to_split := to_split[counts[to_split] > leaf_size]):
            members = concat_ranges(starts[to_split], counts[to_split])
            sizes = counts[to_split]
            anchor_ids, pivots, radii, anchor_sizes = _build_anchors(
                points[members], sizes
            )
            anchor_balls = np.full(anchor_sizes.shape, -1)
            anchor_balls[:, 0] = to_split
            for groups, target, source, n_left in reversed(
                list(_merges(pivots, radii, anchor_sizes))
            ):
                parent = anchor_balls[groups, target]
                left = n_balls + 2 * np.arange(len(groups))
                starts[left], starts[left + 1] = starts[parent], starts[parent] + n_left
                counts[left], counts[left + 1] = n_left, counts[parent] - n_left
                (
                    first_child[parent],
                    anchor_balls[groups, target],
                    anchor_balls[groups, source],
                ) = (left, left, left + 1)
                n_balls += 2 * len(groups)
            reordered = members[
                np.argsort(starts[anchor_balls.ravel()[anchor_ids]], kind="stable")
            ]
            points[members], order[members] = points[reordered], order[reordered]
            anchors = anchor_balls[(anchor_sizes > 0) & (anchor_sizes < sizes[:, None])]
            to_split = anchors[np.argsort(starts[anchors])]
        starts = starts[:n_balls]
        counts = counts[:n_balls]
        first_child = first_child[:n_balls]
        int_points = points.astype(np.int64)
        prefix_sums = np.vstack([np.zeros(n_dims, np.int64), int_points.cumsum(axis=0)])
        sums = prefix_sums[starts + counts] - prefix_sums[starts]
        ball_ids = np.repeat(np.arange(n_balls), counts)
        sq_dists = _squared_distances(
            points, concat_ranges(starts, counts), sums / counts[:, None], ball_ids
        )
        radii = np.sqrt(np.maximum.reduceat(sq_dists, lengths_to_offsets(counts)[:-1]))
        return cls(int_points, order, starts, counts, first_child, sums, radii)

    def to_bytes(self) -> bytes:
        """Serialize all arrays, downcasting integer arrays to the smallest dtype that fits."""
        buffer = io.BytesIO()
        for array in vars(self).values():
            is_integer = array.dtype.kind == "i"
            np.save(
                buffer,
                (
                    array.astype(np.min_scalar_type(-np.abs(array).max() - 1))
                    if is_integer
                    else array
                ),
            )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> BallTrees:
        """Deserialize trees written by ``to_bytes``."""
        stream = io.BytesIO(data)
        arrays = (np.load(stream) for _ in cls.__dataclass_fields__)
        return cls(
            *(
                array.astype(np.int64) if array.dtype.kind == "i" else array
                for array in arrays
            )
        )

    def ownership(self, codebooks: np.ndarray) -> NearestAssignments:
        """Find the nearest entries in ``codebooks``, of shape (trees, entries, dims). Ties go to the lowest index."""
        n_trees, n_entries, n_dims = codebooks.shape
        entries = codebooks.reshape(-1, n_dims)
        centres = self.sums / self.counts[:, None]
        i, j = np.divmod(np.arange(len(entries) * n_entries), n_entries)
        entry_dists = np.sqrt(
            _squared_distances(entries, i, entries, i - i % n_entries + j)
        ).reshape(-1, n_entries)
        candidates = np.flatnonzero(
            entry_dists.argmin(axis=1) == np.arange(len(entries)) % n_entries
        )
        balls = np.arange(n_trees)
        lengths = np.bincount(candidates // n_entries)
        results = []
        while len(balls):
            ball_ids = np.repeat(balls, lengths)
            sq_dists = _squared_distances(centres, ball_ids, entries, candidates)
            best = np.repeat(_segmented_argmin(sq_dists, lengths), lengths)
            # Keep a candidate if the ball crosses the bisector between it and the entry nearest the ball's centre.
            margin = (
                2
                * self.radii[ball_ids]
                * entry_dists[candidates[best], candidates % n_entries]
            )
            keep = sq_dists <= (sq_dists[best] + margin) * (1 + _TOLERANCE)
            candidates = candidates[keep]
            lengths = np.diff(lengths_to_offsets(keep)[lengths_to_offsets(lengths)])
            offsets = lengths_to_offsets(lengths)[:-1]
            is_owned = lengths == 1
            is_leaf = self.first_child[balls] < 0
            to_scan = is_leaf & ~is_owned
            to_expand = ~is_leaf & ~is_owned
            points, nearest = self._search(
                balls[to_scan], offsets[to_scan], lengths[to_scan], entries[candidates]
            )
            results.append(
                (
                    balls[is_owned],
                    candidates[offsets[is_owned]],
                    points,
                    candidates[nearest],
                )
            )
            balls = (self.first_child[balls[to_expand], None] + [0, 1]).ravel()
            lengths = np.repeat(lengths[to_expand], 2)
            candidates = candidates[
                concat_ranges(np.repeat(offsets[to_expand], 2), lengths)
            ]
        return NearestAssignments(*map(np.concatenate, zip(*results)))

    def totals(self, codebooks: np.ndarray) -> np.ndarray:
        """Return one row per entry: the sum of the points assigned to it, followed by their count."""
        assigned = self.ownership(codebooks)
        n_cols = self.points.shape[1] + 1
        ball_stats = np.column_stack(
            [self.sums[assigned.balls], self.counts[assigned.balls]]
        )
        point_stats = np.column_stack(
            [self.points[assigned.points], np.ones_like(assigned.points)]
        )
        totals = np.zeros(codebooks[..., 0].size * n_cols, np.int64)
        for entries, values in (
            (assigned.ball_entries, ball_stats),
            (assigned.point_entries, point_stats),
        ):
            np.add.at(
                totals,
                (entries[:, None] * n_cols + np.arange(n_cols)).ravel(),
                values.ravel(),
            )
        return totals.reshape(-1, n_cols)

    def nearest(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest entry indices and squared distances, each of shape (sets, points) in input order."""
        assigned, (n_trees, n_entries, n_dims) = (
            self.ownership(codebooks),
            codebooks.shape,
        )
        sizes = self.counts[assigned.balls]
        points = np.concatenate(
            [concat_ranges(self.starts[assigned.balls], sizes), assigned.points]
        )
        entries = np.concatenate(
            [np.repeat(assigned.ball_entries, sizes), assigned.point_entries]
        )
        result = np.empty((2, len(points)), np.int64)
        sq_dists = _squared_distances(
            self.points, points, codebooks.reshape(-1, n_dims), entries
        )
        result[:, self.order[points]] = entries % n_entries, sq_dists
        return tuple(result.reshape(2, n_trees, -1))

    def _search(
        self,
        leaves: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
        candidates: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the points in ``leaves`` and, for each, the index of the nearest of its leaf's ``candidates``."""
        sizes = self.counts[leaves]
        points = concat_ranges(self.starts[leaves], sizes)
        lengths = np.repeat(lengths, sizes)
        candidate_idx = concat_ranges(np.repeat(offsets, sizes), lengths)
        sq_dists = _squared_distances(
            self.points, np.repeat(points, lengths), candidates, candidate_idx
        )
        return points, candidate_idx[_segmented_argmin(sq_dists, lengths)]


def _build_anchors(
    points: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Partition each contiguous group of points among anchors.

    Returns each point's anchor id (global across groups), plus the pivots, radii and point counts indexed by group
    and anchor. By the triangle inequality, a point can move to a new anchor only if its distance to its current
    anchor exceeds half the distance between the two anchors.
    """
    anchors_per_group = np.ceil(np.sqrt(sizes))
    groups = np.arange(len(sizes))
    point_ids = np.arange(len(points))
    n_anchors = int(anchors_per_group.max())
    group_ids = np.repeat(groups, sizes)
    pivots = np.zeros((len(sizes), n_anchors, points.shape[1]))
    pivots[:, 0], anchor_ids = (
        points[lengths_to_offsets(sizes)[:-1]],
        group_ids * n_anchors,
    )
    sq_dists = _squared_distances(points, point_ids, pivots[:, 0], group_ids)
    for anchor in range(1, n_anchors):
        pivots[:, anchor] = new_pivots = points[_segmented_argmin(-sq_dists, sizes)]
        bounds = np.where(
            anchor < anchors_per_group[:, None],
            np.square(pivots - new_pivots[:, None]).sum(axis=2) / 4,
            np.inf,
        )
        candidates = np.flatnonzero(sq_dists > bounds.ravel()[anchor_ids])
        new_sq_dists = _squared_distances(
            points, candidates, new_pivots, group_ids[candidates]
        )
        is_nearer = new_sq_dists < sq_dists[candidates]
        moved = candidates[is_nearer]
        anchor_ids[moved], sq_dists[moved] = (
            group_ids[moved] * n_anchors + anchor,
            new_sq_dists[is_nearer],
        )
    radii = np.zeros(len(sizes) * n_anchors)
    np.maximum.at(radii, anchor_ids, np.sqrt(sq_dists))
    counts = np.bincount(anchor_ids, minlength=len(radii))
    return (
        anchor_ids,
        pivots,
        radii.reshape(-1, n_anchors),
        counts.reshape(-1, n_anchors),
    )


def _merges(
    centres: np.ndarray, radii: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Agglomeratively merge each group's anchors into its first anchor, smallest enclosing ball first.

    Each step yields the groups that still have at least two balls, the target ball, the source ball merged into it,
    and the target's point count before the merge.
    """
    centres, radii, counts = centres.copy(), radii.copy(), counts.copy()
    n_groups, n_anchors = radii.shape
    merged_radii = np.full((n_groups, n_anchors, n_anchors), np.inf)

    def update_merged_radii(groups: np.ndarray, balls: np.ndarray) -> None:
        radius = radii[groups, balls, None]
        other_radii = radii[groups]
        dists = np.sqrt(
            np.square(centres[groups] - centres[groups, balls, None]).sum(axis=2)
        )
        valid = (
            (counts[groups] > 0)
            & (counts[groups, balls, None] > 0)
            & (np.arange(n_anchors) != balls[:, None])
        )
        enclosing = np.where(
            valid,
            np.maximum(
                (dists + radius + other_radii) / 2, np.maximum(radius, other_radii)
            ),
            np.inf,
        )
        merged_radii[groups, balls], merged_radii[groups, :, balls] = (
            enclosing,
            enclosing,
        )

    for anchor in range(1, n_anchors):
        groups = np.flatnonzero(counts[:, anchor])
        update_merged_radii(groups, np.full_like(groups, anchor))
    while len(groups := np.flatnonzero(counts[:, 1:].any(axis=1))):
        target, source = np.divmod(
            merged_radii[groups].reshape(len(groups), -1).argmin(axis=1), n_anchors
        )
        yield groups, target, source, counts[groups, target]
        new_radius = merged_radii[groups, target, source]
        direction = centres[groups, source] - centres[groups, target]
        fraction = (new_radius - radii[groups, target]) / np.maximum(
            np.linalg.norm(direction, axis=1), _TOLERANCE
        )
        centres[groups, target] += np.minimum(fraction, 1)[:, None] * direction
        radii[groups, target] = new_radius
        counts[groups, target] += counts[groups, source]
        (
            counts[groups, source],
            merged_radii[groups, source],
            merged_radii[groups, :, source],
        ) = (0, np.inf, np.inf)
        update_merged_radii(groups, target)


def _squared_distances(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute squared distances from ``left[left_idx[i]]`` to ``right[right_idx[i]]``; exact for integer inputs."""
    sq_dists = np.empty(len(left_idx), left.dtype)
    batch_size = max(_VALUES_PER_BATCH // left.shape[1], 1)
    for start in range(0, len(left_idx), batch_size):
        differences = left.take(left_idx[start : start + batch_size], axis=0)
        differences -= right.take(right_idx[start : start + batch_size], axis=0)
        np.einsum(
            "ij,ij->i",
            differences,
            differences,
            out=sq_dists[start : start + batch_size],
        )
    return sq_dists


def _segmented_argmin(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the index in ``values`` of the first minimum of each contiguous, non-empty segment."""
    starts = lengths_to_offsets(lengths)[:-1]
    min_idx = np.flatnonzero(
        values == np.repeat(np.minimum.reduceat(values, starts), lengths)
    )
    return min_idx[np.searchsorted(min_idx, starts)]
