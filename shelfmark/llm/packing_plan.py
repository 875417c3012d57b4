"""Plan which piece lengths share a sequence, and how often, using only the length histogram (Krell et al., 2021).

All combinations of a few lengths that fill the window exactly are enumerated. Non-negative least squares (NNLS) finds
the repeat counts that best match the histogram, and those counts are rounded. The remaining pieces are packed with
best-fit decreasing. The plan's size and cost depend on the window size, not on the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfmark.llm.nnls import solve_non_negative
from shelfmark.llm.words import concat_ranges

# The solver stores two values per pair of lengths, and there are about window^2 / 12 combinations of three lengths.
MAX_WINDOW = 4096
MAX_DEPTH = 3


@dataclass(frozen=True)
class Packing:
    """Settings for packing documents, each terminated by ``end_id``, into sequences of ``window`` tokens.

    NNLS combines up to ``depth`` pieces per sequence. If the padding fraction would exceed ``max_padding``, as it can
    with many duplicates of one text, the least-filled sequences are compacted: their pieces are concatenated and split
    again at sequence boundaries. With ``max_padding=1``, only documents longer than the window are split.
    """

    window: int = 1024
    depth: int = 3
    max_padding: float = 0.002
    end_id: int = 0
    padding_id: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.window <= MAX_WINDOW
            or not 0 < self.depth <= MAX_DEPTH
            or not 0 <= self.max_padding <= 1
        ):
            raise ValueError(
                f"window goes from 1 to {MAX_WINDOW}, depth to {MAX_DEPTH}, max_padding from 0 to 1"
            )


class PackingPattern(NamedTuple):
    """A sequence layout used ``repeats`` times. ``runs`` holds its (length, piece count) pairs in order."""

    repeats: int
    runs: tuple[tuple[int, int], ...] = ()

    @property
    def fill(self) -> int:
        return sum(length * n_pieces for length, n_pieces in self.runs)


class PlacementRange(NamedTuple):
    """The positions assigned to pieces of one length with ranks in [``first_rank``, ``stop_rank``).

    A position is a global token offset across all sequences, including padding. The i-th piece in the range starts at
    ``position + i % repeats * stride + i // repeats * length``.
    """

    length: int
    first_rank: int
    stop_rank: int
    position: int
    repeats: int
    stride: int


def plan_placements(histogram: np.ndarray, config: Packing) -> list[PlacementRange]:
    """Return placement ranges covering every piece, given the piece count for each length from 0 to the window size."""
    full_patterns, remaining = solve_patterns(histogram, config)
    patterns = sorted(
        _pack_best_fit(full_patterns, remaining, config.window),
        key=lambda pattern: -pattern.fill,
    )
    placements = []
    next_ranks = [0] * len(histogram)
    position = 0
    for (repeats, runs), stride in _with_strides(patterns, config):
        offset = 0
        for length, n_pieces in runs:
            stop_rank = next_ranks[length] + repeats * n_pieces
            placements.append(
                PlacementRange(
                    length,
                    next_ranks[length],
                    stop_rank,
                    position + offset,
                    repeats,
                    stride,
                )
            )
            next_ranks[length], offset = stop_rank, offset + length * n_pieces
        position += repeats * stride
    return placements


def find_exact_fit_combinations(is_present: np.ndarray, depth: int) -> np.ndarray:
    """Enumerate all combinations of up to ``depth`` present lengths that fill the window exactly.

    Each column of the result is one combination, in descending order and padded with zeros.
    """
    window = len(is_present) - 1
    is_allowed = np.append(True, is_present[1:])
    combinations = np.zeros((0, 1), np.int64)
    for remaining_depth in range(depth, 0, -1):
        capacity = window - combinations.sum(axis=0)
        min_length = -(-capacity // remaining_depth)
        max_length = np.minimum(capacity, combinations.min(axis=0, initial=window))
        combinations = np.vstack(
            [
                np.repeat(combinations, max_length - min_length + 1, axis=1),
                concat_ranges(min_length, max_length - min_length + 1),
            ]
        )
        combinations = combinations[:, is_allowed[combinations[-1]]]
    return np.ascontiguousarray(combinations)


def solve_patterns(
    histogram: np.ndarray, config: Packing
) -> tuple[list[PackingPattern], list[int]]:
    """Return the exact-fit patterns from NNLS, capped by the available pieces, and a histogram of the remainder."""
    combinations = find_exact_fit_combinations(histogram > 0, config.depth)
    remaining = histogram.tolist()
    # Exclude full-window pieces: they combine with nothing, and their count would cost the others numerical precision.
    repeat_counts = solve_non_negative(combinations, np.append(histogram[:-1], 0))
    repeat_counts[combinations[0] == config.window] = histogram[-1]
    patterns = []
    for column in np.argsort(-repeat_counts, kind="stable")[
        : np.count_nonzero(repeat_counts >= 0.5)
    ]:
        lengths = [length for length in combinations[:, column].tolist() if length]
        runs = tuple(
            (length, lengths.count(length)) for length in dict.fromkeys(lengths)
        )
        if repeats := min(
            int(repeat_counts[column] + 0.5),
            *(remaining[length] // n_pieces for length, n_pieces in runs),
        ):
            patterns.append(PackingPattern(repeats, runs))
            for length in lengths:
                remaining[length] -= repeats
    return patterns, remaining


def _pack_best_fit(
    full_patterns: list[PackingPattern], histogram: list[int], window: int
) -> list[PackingPattern]:
    """Pack pieces with best-fit decreasing: longest first, each into the fullest sequence it fits or else a new one.

    Sequences with the same pattern are filled in bulk, so the cost does not grow with the piece counts.
    """
    by_capacity = [list(full_patterns), *([] for _ in range(window))]
    for length in range(window, 0, -1):
        remaining = histogram[length]
        while remaining:
            capacity = next(
                (
                    capacity
                    for capacity in range(length, window)
                    if by_capacity[capacity]
                ),
                window,
            )
            repeats, runs = (
                by_capacity[capacity].pop()
                if capacity < window
                else PackingPattern(remaining)
            )
            n_pieces = min(capacity // length, remaining)
            n_filled = min(repeats, remaining // n_pieces)
            by_capacity[capacity - n_pieces * length].append(
                PackingPattern(n_filled, (*runs, (length, n_pieces)))
            )
            if runs and n_filled < repeats:
                by_capacity[capacity].append(PackingPattern(repeats - n_filled, runs))
            remaining -= n_filled * n_pieces
    return [pattern for patterns in by_capacity for pattern in patterns]


def _with_strides(
    patterns: list[PackingPattern], config: Packing
) -> Iterator[tuple[PackingPattern, int]]:
    """Pair each pattern, given fullest first, with its stride: the number of tokens from one repeat to the next.

    The stride is the window size while the padding budget allows, and the pattern's unpadded length after that.
    """
    n_tokens = sum(pattern.repeats * pattern.fill for pattern in patterns)
    total_capacity = sum(pattern.repeats for pattern in patterns) * config.window
    padding_budget = (
        total_capacity
        if config.max_padding == 1
        else int(n_tokens * config.max_padding / (1 - config.max_padding))
    )
    for pattern in patterns:
        padding = config.window - pattern.fill
        n_padded = (
            min(pattern.repeats, padding_budget // padding)
            if padding
            else pattern.repeats
        )
        padding_budget -= n_padded * padding
        for repeats, stride in (
            (n_padded, config.window),
            (pattern.repeats - n_padded, pattern.fill),
        ):
            if repeats:
                yield pattern._replace(repeats=repeats), stride
