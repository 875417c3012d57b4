"""Pure-Python reference for per-token language model probabilities. Reuses only the model's weights and token hashes."""

import math
from collections import Counter
from itertools import accumulate, count, pairwise

import pyarrow as pa

from shelfmark.llm import language_model
from tests.llm import plain

END_TOKEN = 0
CONTEXT_OFFSETS = ((1,), (1, 2), (2,), (3,))
FIRST_GROUPS = [32**power for power in (*[0] * 16, *[1] * 8, 2, 2, 2, 2, 3, 4, 6, 12)]


def tokenize(text):
    words = plain.words(plain.lower(text))
    return [
        *(language_model._tokens(pa.array(words))[0][::2].tolist() if words else []),
        END_TOKEN,
    ]


class ReferenceModel:
    def __init__(self, training_texts, n_top_tokens, weights):
        self.counts = Counter(
            token for text in training_texts for token in tokenize(text)
        )
        self.weights = weights
        tokens_by_count = sorted(
            self.counts, key=lambda token: (-self.counts[token], token)
        )
        self.own = {
            token: cell for cell, token in enumerate(tokens_by_count[:n_top_tokens])
        }
        self.ranked = sorted(tokens_by_count[n_top_tokens:], key=self.cell)
        self.masses = [0] * 512 + [1] * 512
        for token, n in self.counts.items():
            self.masses[self.cell(token)] += n + 1

    def cell(self, token):
        return self.own.get(token, 512 + token % 512)

    def score(self, text):
        history, log_prob = [1024] * 3, 0.0
        for token in tokenize(text):
            log_prob += sum(map(math.log10, self.factors(token, history)))
            history = [(token ^ token >> 32) % 2**32, *history[:2]]
        return log_prob

    def factors(self, token, history):
        cell = self.cell(token)
        class_masses = [self.masses[start : start + 32] for start in range(0, 1024, 32)]
        yield self.chance(32, map(sum, class_masses), cell // 32, history)
        yield self.chance(cell // 32, class_masses[cell // 32], cell % 32, history)
        if token not in self.counts:
            yield 1 / self.masses[cell]
        elif token not in self.own:
            yield 1 - 1 / self.masses[cell]
            yield from self.within_cell(token, history)

    def within_cell(self, token, history):
        candidates = [
            other for other in self.ranked if self.cell(other) == self.cell(token)
        ]
        for depth in count():
            if len(candidates) == 1:
                return
            sizes = [math.ceil(len(candidates) / 32)] * 32 if depth else FIRST_GROUPS
            groups = [
                candidates[start:stop]
                for start, stop in pairwise(accumulate(sizes, initial=0))
            ]
            group_index = next(i for i, group in enumerate(groups) if token in group)
            masses = [
                sum(self.counts[candidate] + 1 for candidate in group)
                for group in groups
            ]
            yield self.chance(
                (self.ranked.index(candidates[0]) + 2) * 32 + depth,
                masses,
                group_index,
                history,
            )
            candidates = groups[group_index]

    def chance(self, node, masses, outcome, history):
        weight_rows = []
        for feature_index, offsets in enumerate(CONTEXT_OFFSETS):
            feature_hash = (node * 0x9E3779B1 + feature_index) % 2**32
            for context_token in (*(history[offset - 1] for offset in offsets), 0):
                feature_hash = (
                    (feature_hash ^ feature_hash >> 15) * 0x9E3779B1 + context_token
                ) % 2**32
            weight_rows.append(
                self.weights[feature_hash * len(self.weights) >> 32].tolist()
            )
        unnormalized_probs = [
            mass * math.exp(sum(weights))
            for mass, *weights in zip(masses, *weight_rows)
        ]
        return unnormalized_probs[outcome] / sum(unnormalized_probs)
