"""Generative label model for weak supervision, which combines noisy votes into the probability of a latent label.

Given the label, each voter (labelling function) fires at its own rate, which may also depend on one other voter.
These dependencies form a forest over the pairs that agree most beyond what the label explains, so that correlated
voters are not double-counted. The model is fitted to vote pattern counts by expectation maximisation (EM).
Known labels, if any, are held fixed during fitting.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EM_ITERATIONS = 50
_PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model. ``rates[label, parent vote, voter]`` is a firing rate. Parent -1 (none) always votes 0."""

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        vote_masks: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        n_voters: int,
    ) -> LabelModel:
        """Fit the model to ``counts`` of vote bitmasks (one bit per voter), with labels 0, 1 or NaN for unknown.

        ``accuracies`` holds each voter's precision, and ``correlations`` holds the pairwise voter correlations
        conditional on the label.
        """
        votes = _unpack_votes(vote_masks, n_voters)
        soft_labels = np.where(np.isnan(labels), 1 - 0.5 ** votes.sum(axis=1), labels)
        parents = np.full(n_voters, -1)
        for step in range(2 * _EM_ITERATIONS):
            weights = np.stack([1 - soft_labels, soft_labels]) * counts
            if step == _EM_ITERATIONS:
                parents = _learn_dependency_forest(
                    _build_contingency_tables(votes, weights)
                )
            prior = (weights[1].sum() + _PSEUDO_COUNT) / (
                counts.sum() + 2 * _PSEUDO_COUNT
            )
            rates = _estimate_rates(votes, weights, parents)
            soft_labels = np.where(
                np.isnan(labels),
                _compute_posterior(votes, prior, parents, rates),
                labels,
            )
        accuracies = (counts * soft_labels @ votes + _PSEUDO_COUNT) / (
            counts @ votes + 2 * _PSEUDO_COUNT
        )
        return cls(
            prior,
            parents,
            rates,
            accuracies,
            _compute_correlations(_build_contingency_tables(votes, weights)),
        )

    def posterior(self, vote_masks: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote bitmask."""
        return _compute_posterior(
            _unpack_votes(vote_masks, len(self.parents)),
            self.prior,
            self.parents,
            self.rates,
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _unpack_votes(vote_masks: np.ndarray, n_voters: int) -> np.ndarray:
    return (vote_masks[:, None] >> np.arange(n_voters) & 1).astype(np.int8)


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _estimate_rates(
    votes: np.ndarray, weights: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    """Estimate firing rates, smoothed towards the pooled rate so that a voter that never fires adds no evidence.

    A vote is never evidence for label 0: a voter that fires more often for label 0 uses the pooled rate for both.
    """
    parent_masks = [_get_parent_votes(votes, parents) == vote for vote in (0, 1)]
    totals = np.stack([weights @ mask for mask in parent_masks], axis=1)
    fire_counts = np.stack([weights @ (mask * votes) for mask in parent_masks], axis=1)
    pooled_rates = (fire_counts.sum(axis=0) + _PSEUDO_COUNT) / (
        totals.sum(axis=0) + 2 * _PSEUDO_COUNT
    )
    rates = (fire_counts + pooled_rates) / (totals + 1)
    return np.where(rates[0] > rates[1], pooled_rates, rates)


def _compute_posterior(
    votes: np.ndarray, prior: float, parents: np.ndarray, rates: np.ndarray
) -> np.ndarray:
    firing_rates = rates[:, _get_parent_votes(votes, parents), np.arange(len(parents))]
    clean_log_likelihood, toxic_log_likelihood = np.log(
        np.where(votes, firing_rates, 1 - firing_rates)
    ).sum(axis=2)
    return sigmoid(
        np.log(prior / (1 - prior)) + toxic_log_likelihood - clean_log_likelihood
    )


def _build_contingency_tables(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return weighted document counts indexed by ``[label, vote of i, vote of j, voter i, voter j]``."""
    one_hot = [1 - votes, votes]
    return (
        np.array(
            [
                [[(left.T * weight) @ right for right in one_hot] for left in one_hot]
                for weight in weights
            ]
        )
        + 1e-9
    )


def _compute_expected_counts(tables: np.ndarray) -> np.ndarray:
    return (
        tables.sum(1, keepdims=True)
        * tables.sum(2, keepdims=True)
        / tables.sum((1, 2), keepdims=True)
    )


def _compute_correlations(tables: np.ndarray) -> np.ndarray:
    covariances = (tables - _compute_expected_counts(tables))[:, 1, 1].sum(axis=0)
    std_devs = np.sqrt(np.maximum(np.diag(covariances), 1e-6))
    return covariances / np.outer(std_devs, std_devs)


def _learn_dependency_forest(tables: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the spanning forest that maximises log-likelihood gain.

    Each edge incurs a BIC penalty for its two extra rate parameters.
    """
    n_documents = max(tables[..., 0, 0].sum(), 2)
    gains = (tables * np.log(tables / _compute_expected_counts(tables))).sum(
        axis=(0, 1, 2)
    ) - np.log(n_documents)
    gains[_compute_correlations(tables) <= 0] = 0
    parents = np.full(len(gains), -1)
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        voter = np.flatnonzero(unvisited)[best_gains[unvisited].argmax()]
        unvisited[voter] = False
        improved = unvisited & (gains[voter] > best_gains)
        parents[improved], best_gains[improved] = voter, gains[voter, improved]
    return parents
