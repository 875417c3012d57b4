"""Numerical core of a hashed maximum-entropy model with a class-factored softmax.

The model predicts one of ``N_CELLS`` cells (token buckets): first its class, then its index within the class, each with
a softmax over ``WIDTH`` outcomes. A hierarchical softmax over a ``WordTree`` then selects a word within the cell. Each
history feature is hashed to a row with one weight per outcome, so a prediction reads only a few short rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import count
from typing import NamedTuple

import numpy as np

from shelfmark.llm.words import lengths_to_offsets, concat_ranges, mix64

WIDTH = 32
N_CELLS = WIDTH * WIDTH

# Each feature combines the tokens (not their cells) at these lags: a bigram, a trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))
CONTEXT_LENGTH = max(map(max, FEATURES))

_START_PADDING = N_CELLS
_TOKENS_PER_BATCH = 1 << 14
_TOKENS_PER_CACHE_BLOCK = 1 << 10
_CUMSUM_MATRIX = np.triu(np.ones((WIDTH, WIDTH), np.float32))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# A cell's first tree level has a leaf for each of its most frequent words, then increasingly large groups of the rest.
_FIRST_LEVEL_BOUNDARIES = lengths_to_offsets(
    WIDTH ** np.array([*[0] * 16, *[1] * 8, 2, 2, 2, 2, 3, 4, 6, 12])
)


class TreeDecisions(NamedTuple):
    """One softmax decision for each token indexed by ``at``, with its tree node and observed outcome."""

    at: slice | np.ndarray
    nodes: np.ndarray
    outcomes: np.ndarray
    biases: np.ndarray
    bias_rows: np.ndarray


@dataclass(frozen=True)
class WordTree:
    """Hierarchical softmax tree that splits each cell down to one word per leaf, for any vocabulary size.

    Words are ranked by cell and then by descending count, and a node is a range of ranks. Its smoothed count is
    derived from run-length encoded word counts, so the tree stores no per-word data.
    """

    cell_borders: np.ndarray
    run_borders: np.ndarray
    counts_before: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray, counts: np.ndarray, n_words: np.ndarray) -> WordTree:
        """Build the tree from the number of words for each (cell, count) pair."""
        order = np.lexsort((-counts, cells))
        run_offsets = lengths_to_offsets(n_words[order])
        cumulative_counts = lengths_to_offsets((n_words * (counts + 1))[order])
        cell_offsets = run_offsets[
            np.searchsorted(cells[order], np.arange(N_CELLS + 1))
        ]
        return cls(
            cell_offsets, run_offsets.astype(float), cumulative_counts.astype(float)
        )

    def choices(
        self, cells: np.ndarray, cell_ranks: np.ndarray
    ) -> Iterator[TreeDecisions]:
        """Yield the decisions on the path from each cell to the word at the given rank. Negative ranks are skipped."""
        indices = np.flatnonzero(cell_ranks >= 0)
        low = self.cell_borders[cells[indices]]
        high = self.cell_borders[cells[indices] + 1]
        ranks = low + cell_ranks[indices]
        for depth in count():
            is_internal = high - low > 1
            if not is_internal.any():
                return
            indices = indices[is_internal]
            low = low[is_internal]
            high = high[is_internal]
            ranks = ranks[is_internal]
            starts, node_indices = np.unique(low, return_inverse=True)
            sizes = np.empty_like(starts)
            sizes[node_indices] = high - low
            if depth:
                widths = -(-sizes // WIDTH)
                child_offsets = widths[:, None] * np.arange(WIDTH + 1)
                outcomes = (ranks - low) // widths[node_indices]
            else:
                child_offsets = _FIRST_LEVEL_BOUNDARIES
                outcomes = (
                    np.searchsorted(_FIRST_LEVEL_BOUNDARIES, ranks - low, "right") - 1
                )
            boundaries = starts[:, None] + np.minimum(child_offsets, sizes[:, None])
            counts = (
                np.diff(np.interp(boundaries, self.run_borders, self.counts_before))
                + 1e-12
            )
            biases = np.log(
                counts / counts.sum(axis=1, keepdims=True), dtype=np.float32
            )
            # Node ids up to WIDTH are reserved for predicting the cell.
            yield TreeDecisions(
                indices, (low + 2) * WIDTH + depth, outcomes, biases, node_indices
            )
            low = boundaries[node_indices, outcomes]
            high = boundaries[node_indices, outcomes + 1]


@dataclass(frozen=True)
class MaxEnt:
    """Maximum-entropy model with hashed features.

    ``biases`` has one row per class for the cells in that class, plus a final row for the classes themselves.
    ``weights`` has one row per hash bucket.
    """

    biases: np.ndarray
    weights: np.ndarray

    @classmethod
    def without_history(cls, cell_counts: np.ndarray, hash_bits: int) -> MaxEnt:
        """Create a unigram model that predicts each cell in proportion to its count. Counts must be positive."""
        by_class = cell_counts.reshape(WIDTH, WIDTH)
        counts = np.vstack([by_class, by_class.sum(axis=1)])
        biases = np.log(counts / counts.sum(axis=1, keepdims=True))
        return cls(
            biases.astype(np.float32), np.zeros((1 << hash_bits, WIDTH), np.float32)
        )

    def log_probabilities(
        self, cells: np.ndarray, lengths: np.ndarray, history: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the natural log probability of each cell given its history, for sequences of the given lengths.

        If ``history`` is omitted, it is built by treating the cells as tokens.
        """
        history = build_token_history(cells, lengths) if history is None else history
        log_probs = np.zeros(len(cells))
        for decisions in self._cell_choices(cells):
            log_probs[decisions.at] += self._logs(decisions, history)
        return log_probs

    def log_lifts(
        self, path: Iterable[TreeDecisions], history: np.ndarray
    ) -> np.ndarray:
        """Return each word's log lift over its count-based probability: ln(P(word | cell, history) / P(word | cell))."""
        log_ratios = np.zeros(history.shape[1])
        for decisions in path:
            log_ratios[decisions.at] += (
                self._logs(decisions, history)
                - decisions.biases[decisions.bias_rows, decisions.outcomes]
            )
        return log_ratios

    def add_gradient_terms(
        self,
        terms: np.ndarray,
        cells: np.ndarray,
        lengths: np.ndarray,
        seeds: np.ndarray,
        history: np.ndarray | None = None,
    ) -> None:
        """Accumulate observed (0) and model-sampled (1) outcome counts in ``terms[0 or 1, hash, outcome]``.

        Observed minus sampled counts give an unbiased estimate of the log-likelihood gradient. One sample is drawn
        per token, determined by its position and the seed of its sequence.
        """
        history = build_token_history(cells, lengths) if history is None else history
        self.add_choice_terms(
            terms, self._cell_choices(cells), history, concat_ranges(seeds, lengths)
        )

    def add_choice_terms(
        self,
        terms: np.ndarray,
        path: Iterable[TreeDecisions],
        history: np.ndarray,
        token_seeds: np.ndarray,
    ) -> None:
        """Accumulate terms as in ``add_gradient_terms`` for arbitrary decisions, sampling with ``token_seeds``."""
        observed, sampled = terms.reshape(2, -1)
        one = terms.dtype.type(1)
        token_seeds = mix64(token_seeds.view(np.uint64))
        for decisions in path:
            random_values = (
                mix64(token_seeds[decisions.at] + decisions.nodes.astype(np.uint64))
                >> 41
            ).astype(np.float32)
            feature_hashes = self._hashed(decisions, history)
            samples = np.empty_like(decisions.outcomes)
            for block, exp_logits in self._odds(decisions, feature_hashes):
                cumulative = exp_logits @ _CUMSUM_MATRIX
                samples[block] = (
                    cumulative
                    > (random_values[block] / (1 << 23) * cumulative[:, -1])[:, None]
                ).argmax(axis=1)
            for hashes in feature_hashes:
                np.add.at(observed, hashes * WIDTH + decisions.outcomes, one)
                np.add.at(sampled, hashes * WIDTH + samples, one)

    def updated(self, terms: np.ndarray, learning_rate: float, prior: float) -> MaxEnt:
        """Return the model after one gradient ascent step, with each weight's update scaled by its expected count.

        This is the iterative scaling update: frequent and rare features learn at the same rate, and ``prior`` damps
        updates for features with few observations.
        """
        observed, expected = terms
        step = learning_rate * np.log1p((observed - expected) / (expected + prior))
        return replace(self, weights=(self.weights + step).astype(np.float32))

    def _cell_choices(self, cells: np.ndarray) -> Iterator[TreeDecisions]:
        """Yield the class decisions and then the within-class decisions for each batch of tokens."""
        for start in range(0, len(cells), _TOKENS_PER_BATCH):
            batch_slice = slice(start, start + _TOKENS_PER_BATCH)
            classes, members = np.divmod(cells[batch_slice].astype(np.intp), WIDTH)
            for outcomes, nodes in (
                (classes, np.full_like(classes, WIDTH)),
                (members, classes),
            ):
                yield TreeDecisions(batch_slice, nodes, outcomes, self.biases, nodes)

    def _hashed(
        self, decisions: TreeDecisions, history: np.ndarray
    ) -> list[np.ndarray]:
        """Hash each feature to a weight row index for each decision."""
        node_hashes = decisions.nodes.astype(np.uint32) * _HASH_MULTIPLIER
        context = [lagged[decisions.at] for lagged in history]
        feature_hashes = []
        for feature_index, feature in enumerate(FEATURES):
            hashes = node_hashes + np.uint32(feature_index)
            for distance in feature:
                hashes = (hashes ^ hashes >> 15) * _HASH_MULTIPLIER + context[
                    distance - 1
                ]
            hashes = (hashes ^ hashes >> 15) * _HASH_MULTIPLIER
            feature_hashes.append(
                (hashes >> 33 - len(self.weights).bit_length()).astype(np.intp)
            )
        return feature_hashes

    def _logs(self, decisions: TreeDecisions, history: np.ndarray) -> np.ndarray:
        log_probs = np.empty(len(decisions.outcomes))
        for block, exp_logits in self._odds(
            decisions, self._hashed(decisions, history)
        ):
            numerators = exp_logits[
                np.arange(len(exp_logits)), decisions.outcomes[block]
            ]
            log_probs[block] = np.log(
                numerators / np.einsum("ij->i", exp_logits), dtype=np.float64
            )
        return log_probs

    def _odds(
        self, decisions: TreeDecisions, feature_hashes: list[np.ndarray]
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the unnormalized probabilities of all outcomes, in blocks that fit in the CPU cache."""
        for start in range(0, len(decisions.outcomes), _TOKENS_PER_CACHE_BLOCK):
            block = slice(start, start + _TOKENS_PER_CACHE_BLOCK)
            logits = decisions.biases.take(decisions.bias_rows[block], axis=0)
            for hashes in feature_hashes:
                logits += self.weights.take(hashes[block], axis=0)
            yield block, np.exp(np.clip(logits, -40, 40, out=logits), out=logits)


def build_token_history(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return lagged token hashes, one row per lag up to ``CONTEXT_LENGTH``, for sequences of the given lengths."""
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    hashes = (tokens ^ tokens >> 32).astype(np.uint32)
    return np.stack(
        [
            np.where(positions >= lag, np.roll(hashes, lag), _START_PADDING)
            for lag in range(1, CONTEXT_LENGTH + 1)
        ]
    )
