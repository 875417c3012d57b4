"""Toxicity scoring with weak supervision.

Lexicon and pattern labeling functions (voters) vote on every document. A generative label model estimates their
accuracies and correlations from the vote patterns (ballots) and assigns each document a posterior label. A linear
bag-of-words classifier is trained on those labels and produces the final scores from the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelfmark.functions.arrow import (
    Batches,
    apply_arrow_udf,
    list_offsets,
    map_batches,
    to_list_array,
)
from shelfmark.llm.corpus import select_id_and_text, text_or_empty
from shelfmark.llm.label_model import LabelModel, sigmoid
from shelfmark.llm.voters import (
    ENTRIES_COLUMN,
    TokenizedBatch,
    LabelingFunctions,
    mine_lexicons,
    with_lexicon_entries,
)
from shelfmark.llm.words import (
    as_lists,
    bounded_slices,
    in_pieces,
    lengths_to_offsets,
    text_slices,
)
from shelfmark.operators.skew import look_up
from shelfmark.sources.storage import materialize

THRESHOLD = 0.5

_MAX_BALLOTS = 1 << 22
_WORDS_PER_BATCH = 1 << 17
_HIT_SCALE = 4.0
_NEWTON_STEPS, _CONJUGATE_STEPS = 12, 12


@dataclass(frozen=True)
class Supervision:
    """Classifier training settings. Lexicons, votes and the label model always cover all documents.

    The classifier is trained on a sample of up to roughly ``sample_words`` words, half of them from likely toxic
    documents. The sample is selected by text hash and deduplicated. The fit is corrected for the per-class
    sampling rates, so that scores are comparable across corpus sizes.

    Up to ``broadcast_entries`` mined lexicon entries are broadcast and the rest are joined. This limit does not
    affect scores.
    """

    sample_words: int = 4_000_000
    hash_bits: int = 18
    penalty: float = 0.1
    broadcast_entries: int = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """The labeling functions, the fitted label model and the classifier weights.

    ``rare_entries`` holds the mined lexicon entries, if any, that exceed the broadcast limit and are not in ``voters``.
    """

    voters: LabelingFunctions
    label_model: LabelModel
    hash_bits: int
    weights: np.ndarray
    rare_entries: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame | None = None,
        voters: LabelingFunctions = LabelingFunctions(),
        supervision: Supervision = Supervision(),
    ) -> ToxicityModel:
        """Fit the model on ``documents`` (doc_id, text), with optional ``labels`` (doc_id, toxic) for a subset.

        Labels are used to mine additional lexicons and to anchor the label model. Null labels and null ids are
        ignored, and an id with conflicting labels is toxic. If ``documents`` is empty, every text scores near 0.
        """
        rows = select_id_and_text(documents).withColumn("key", xxhash64("text"))
        rare_entries = None
        if labels is not None:
            labels = _deduplicate_labels(labels)
            labeled_df = look_up(rows, labels, "doc_id", salt_by="key")
            mined_lexicons, rare_entries = mine_lexicons(
                labeled_df, supervision.broadcast_entries
            )
            voters = LabelingFunctions(
                {**voters.lexicons, **mined_lexicons}, voters.patterns
            )
        if 3 ** len(voters.lexicons) * 2 ** len(voters.patterns) > _MAX_BALLOTS:
            raise ValueError(
                f"the voters could cast more than {_MAX_BALLOTS} different ballots; merge some lexicons"
            )
        rows = with_lexicon_entries(rows, rare_entries)
        votes_df = _with_labels(materialize(_apply_voters(rows, voters)), labels)
        ballot_counts = (
            votes_df.groupBy("ballot", "toxic").agg(count("*").alias("n")).toArrow()
        )
        ballots = ballot_counts["ballot"].to_numpy()
        counts = ballot_counts["n"].to_numpy()
        label_model = LabelModel.fit(
            ballots, counts, _known(ballot_counts), len(voters.names)
        )
        sample_df, sampling_rates = _draw_balanced_sample(
            rows, votes_df, label_model, supervision.sample_words
        )
        features, targets = _collect_features(sample_df, voters, supervision.hash_bits)
        pa.default_memory_pool().release_unused()
        weights = _fit_classifier(
            features, targets, sampling_rates, supervision.penalty
        )
        return cls(voters, label_model, supervision.hash_bits, weights, rare_entries)

    def score(self, text: Column) -> Column:
        """Return the probability (0 to 1) that the full text is toxic. Null is scored as an empty string.

        If the model has ``rare_entries``, the input rows must come from ``with_lexicon_entries``.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(
            replace(self, rare_entries=None)
        )

        def toxicity(texts: pa.Array, entries: pa.Array) -> pa.Array:
            model = broadcast_model.value
            feature_chunks = (
                _FeatureMatrix.of(
                    texts[chunk], model.voters.knowing(entries[chunk]), model.hash_bits
                )
                for chunk in text_slices(texts)
            )
            return pa.array(
                sigmoid(
                    np.concatenate(
                        [
                            [],
                            *(
                                features.times(model.weights)
                                for features in feature_chunks
                            ),
                        ]
                    )
                )
            )

        return apply_arrow_udf(
            toxicity,
            "double",
            text,
            lit("") if self.rare_entries is None else col(ENTRIES_COLUMN),
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 at or above the threshold, otherwise 0) for each row.

    Duplicate rows and rows with a null id are all scored, and long texts are not truncated. Other columns are ignored
    regardless of their names. No shuffle is needed unless the model has ``rare_entries``.
    """
    rows = with_lexicon_entries(documents.select("doc_id", "text"), model.rare_entries)
    scored_df = rows.select("doc_id", model.score(text_or_empty()).alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold, preserving all columns."""
    rows = with_lexicon_entries(
        documents.select("doc_id", "text", struct("*").alias("row")), model.rare_entries
    )
    return rows.filter(model.score(text_or_empty()) < threshold).select("row.*")


@dataclass(frozen=True)
class _FeatureMatrix:
    """A sparse feature matrix with one row per text.

    Hashed word counts and lexicon hits are divided by the square root of the text length, so that neither a single
    word in a long text nor length alone dominates. The last columns are the log hit counts and an intercept.
    """

    buckets: np.ndarray
    n_words: np.ndarray
    hits: np.ndarray
    hash_bits: int

    @classmethod
    def of(
        cls, texts: pa.Array, voters: LabelingFunctions, hash_bits: int
    ) -> _FeatureMatrix:
        tokenized = TokenizedBatch(texts)
        buckets = (tokenized.term_hashes() >> (64 - hash_bits)).astype(np.int32)[
            tokenized.term_nos
        ]
        return cls(buckets, tokenized.n_words, voters.hits(tokenized), hash_bits)

    @property
    def n_weights(self) -> int:
        return (1 << self.hash_bits) + self._dense().shape[1]

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.n_words))
        for chunk, buckets in self._in_slices():
            sums[chunk] = np.add.reduceat(
                np.append(weights.take(buckets), 0),
                lengths_to_offsets(self.n_words[chunk])[:-1],
            )
        return sums * self._scale() + self._dense() @ weights[1 << self.hash_bits :]

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        bucket_sums = np.zeros(1 << self.hash_bits)
        scaled = values * self._scale()
        for chunk, buckets in self._in_slices():
            np.add.at(
                bucket_sums, buckets, np.repeat(scaled[chunk], self.n_words[chunk])
            )
        return np.concatenate([bucket_sums, values @ self._dense()])

    def _in_slices(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield row slices with their hash buckets, so that per-word temporary arrays never span the whole sample."""
        offsets = lengths_to_offsets(self.n_words)
        for chunk in bounded_slices(self.n_words, _WORDS_PER_BATCH):
            yield chunk, self.buckets[offsets[chunk.start] : offsets[chunk.stop]]

    def _scale(self) -> np.ndarray:
        return (self.n_words > 0) / np.sqrt(np.maximum(self.n_words, 1))

    def _dense(self) -> np.ndarray:
        hit_rates = _HIT_SCALE * self.hits * self._scale()[:, None]
        return np.column_stack(
            [hit_rates, np.log1p(self.hits), np.ones(len(self.n_words))]
        )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col("toxic").cast("boolean")
    ).dropna()
    return materialize(
        valid_labels.groupBy("doc_id").agg(bool_or("toxic").alias("toxic"))
    )


def _with_labels(votes_df: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Add the ``toxic`` label where known. Joining after voting avoids shuffling text if labels can't be broadcast."""
    if labels is None:
        return votes_df.withColumn("toxic", lit(None).cast("boolean"))
    return materialize(look_up(votes_df, labels, "doc_id", "left", salt_by="key"))


def _apply_voters(rows: DataFrame, voters: LabelingFunctions) -> DataFrame:
    def compute_votes(batches: Batches) -> Batches:
        for batch in in_pieces(batches):
            tokenized = TokenizedBatch(batch["text"])
            hits = voters.knowing(batch[ENTRIES_COLUMN]).hits(tokenized)
            columns = {
                "ballot": voters.ballots(hits, tokenized.n_words),
                "size": tokenized.n_words + hits.shape[1],
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "key": batch["key"], **columns}
            )

    return map_batches(
        rows, compute_votes, "doc_id bigint, key bigint, ballot bigint, size bigint"
    )


def _known(votes: pa.Table | pa.RecordBatch) -> np.ndarray:
    return votes["toxic"].cast(pa.float64()).fill_null(np.nan).to_numpy()


def _compute_posterior_labels(
    votes: pa.Table | pa.RecordBatch, label_model: LabelModel
) -> np.ndarray:
    known_labels = _known(votes)
    return np.where(
        np.isnan(known_labels),
        label_model.posterior(votes["ballot"].to_numpy()),
        known_labels,
    )


def _draw_balanced_sample(
    rows: DataFrame, votes_df: DataFrame, label_model: LabelModel, n_words: int
) -> tuple[DataFrame, list[float]]:
    """Draw a stratified sample of distinct texts, with a budget of half of ``n_words`` per class.

    Return the sample, with posterior labels in ``target``, and the sampling rates of the clean and toxic classes.
    """

    def add_targets(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.select(["key", "size"]).append_column(
                "target", pa.array(_compute_posterior_labels(batch, label_model))
            )

    labeled_df = map_batches(
        votes_df, add_targets, "key bigint, size bigint, target double"
    )
    distinct_texts = materialize(
        labeled_df.groupBy("key").agg(
            F.max("size").alias("size"), avg("target").alias("target")
        )
    )
    is_toxic = col("target") >= THRESHOLD
    class_sizes = dict(distinct_texts.groupBy(is_toxic).sum("size").collect())
    sampling_rates = [
        min(n_words / 2 / (class_sizes.get(label) or 1), 1.0) for label in (False, True)
    ]
    sample_df = distinct_texts.filter(
        pmod(col("key") / 2.0**64, lit(1.0))
        <= when(is_toxic, sampling_rates[1]).otherwise(sampling_rates[0])
    )
    return (
        look_up(rows, sample_df.drop("size"), "key", salt_by="doc_id").dropDuplicates(
            ["key"]
        ),
        sampling_rates,
    )


def _collect_features(
    sample_df: DataFrame, voters: LabelingFunctions, hash_bits: int
) -> tuple[_FeatureMatrix, np.ndarray]:
    def extract_features(batches: Batches) -> Batches:
        for batch in in_pieces(batches):
            features = _FeatureMatrix.of(
                batch["text"], voters.knowing(batch[ENTRIES_COLUMN]), hash_bits
            )
            buckets = as_lists(lengths_to_offsets(features.n_words), features.buckets)
            columns = {"key": batch["key"], "target": batch["target"]}
            yield pa.record_batch(
                columns | {"buckets": buckets, "hits": to_list_array(features.hits)}
            )

    schema = "key bigint, target double, buckets array<int>, hits array<double>"
    table = (
        map_batches(
            sample_df.select("key", "target", "text", ENTRIES_COLUMN),
            extract_features,
            schema,
        )
        .toArrow()
        .sort_by("key")
    )
    buckets = table["buckets"].combine_chunks()
    hits = table["hits"].combine_chunks().flatten().to_numpy()
    hits = hits.reshape(-1, len(voters.lexicons) + len(voters.patterns))
    features = _FeatureMatrix(
        buckets.flatten().to_numpy(), np.diff(list_offsets(buckets)), hits, hash_bits
    )
    return features, table["target"].to_numpy()


def _fit_classifier(
    features: _FeatureMatrix,
    targets: np.ndarray,
    sampling_rates: list[float],
    penalty: float,
) -> np.ndarray:
    """Fit classifier weights for the full corpus from a sample drawn at the given clean and toxic rates.

    Sampling inflates the odds of toxicity by the ratio of the rates, so its log is subtracted from the intercept. A
    soft label belongs partly to each class but was sampled at one rate, so each part is first reweighted to its own.
    """
    clean_rate, toxic_rate = sampling_rates
    clean_mass = clean_rate * (1 - targets)
    toxic_mass = toxic_rate * targets
    sample_weights = (clean_mass + toxic_mass) / np.where(
        targets >= THRESHOLD, toxic_rate, clean_rate
    )
    weights = _fit_logistic(
        features, toxic_mass / (clean_mass + toxic_mass), sample_weights, penalty
    )
    weights[-1] -= np.log(toxic_rate / clean_rate)
    return weights


def _fit_logistic(
    features: _FeatureMatrix, targets: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression on soft labels using the Newton conjugate gradient method.

    The penalty shrinks towards a prior that predicts every text as non-toxic. ``counts`` holds the sample weights.
    """
    prior_weights = np.zeros(features.n_weights)
    prior_weights[-1] = -5.0

    def loss(weights: np.ndarray) -> float:
        log_odds = features.times(weights)
        log_loss = counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
        return log_loss + penalty / 2 * ((weights - prior_weights) ** 2).sum()

    weights = prior_weights
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features.times(weights))
        errors = counts * (targets - predicted)
        curvature = counts * predicted * (1 - predicted)
        direction = residual = features.transposed_times(errors) - penalty * (
            weights - prior_weights
        )
        step = np.zeros_like(weights)
        tolerance = max(residual @ residual / 100, 1e-6)
        for _ in range(_CONJUGATE_STEPS):
            if (residual_norm_sq := residual @ residual) <= tolerance:
                break
            hessian_product = features.transposed_times(
                curvature * features.times(direction)
            )
            hessian_product += penalty * direction
            step_size = residual_norm_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + residual @ residual / residual_norm_sq * direction
        current_loss = loss(weights)
        while loss(weights + step) > current_loss:
            step /= 2
        weights = weights + step
    return weights
