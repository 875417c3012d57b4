"""Tests for the labeling functions, label model and toxicity classifier. The toxic texts are synthetic."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.llm import jobs, toxicity
from shelfmark.llm.label_model import LabelModel
from shelfmark.llm.toxicity import (
    Supervision,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
)
from shelfmark.llm.voters import TokenizedBatch, LabelingFunctions
from tests.llm.rows import (
    load,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    table,
    write,
)
from tests.support.compare import assert_rows, index_by_key, records

INVENTED_INSULTS = ["grubwick", "grubnoz", "grubdal", "snarf", "plonk"]


def add_insults(text, insults, seed):
    rng, words = Random(seed), text.split()
    for position in rng.sample(range(len(words)), 3):
        words[position] = rng.choice(insults)
    return " ".join(words)


def make_corpus(insults, seeds):
    """Generate one document per seed, adding insults to every sixth document."""
    return [
        (
            n,
            (
                add_insults(generate_text(n, 90), insults, n)
                if n % 6 == 0
                else generate_text(n, 90)
            ),
        )
        for n in seeds
    ]


def mistakes(spark, model, insults):
    scored = records(
        score_toxicity(
            table(spark, "documents", make_corpus(insults, range(5000, 5300))), model
        )
    )
    return sum(row["predicted"] != (row["doc_id"] % 6 == 0) for row in scored)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a sample of a corpus with edge-case rows and labels, a third of which duplicates one toxic text."""
    duplicates = [
        (n, add_insults(generate_text(6, 90), INVENTED_INSULTS, 6))
        for n in range(1200, 3000, 6)
    ]
    documents = [*make_corpus(INVENTED_INSULTS, range(10, 610)), *duplicates]
    labels = [(n, None, int(n % 6 == 0)) for n, _ in documents if n % 5 < 3]
    labels += [(None, 1, 1), (801, 1, None), (12, 1, 0)]
    documents_df = table(spark, "documents", [*documents, *make_edge_case_documents()])
    return ToxicityModel.fit(
        documents_df,
        table(spark, "labels", labels),
        supervision=Supervision(sample_words=60_000),
    )


def test_labeling_functions_match_words_stems_and_patterns():
    labeling_functions = LabelingFunctions(
        {"rude": ["jerk", "idiot*"]}, {"order": r"\bshut up\b"}
    )
    batch = TokenizedBatch(
        pa.array(
            [
                "A «JERK».",
                "idiots, idiotic jerky",
                "Shut up",
                None,
                "jerk jerk " + "fine " * 500,
            ]
        )
    )
    hits = labeling_functions.hits(batch)
    assert labeling_functions.names == ["mentions rude", "order", "dwells on rude"]
    assert hits.tolist() == [[1, 0], [2, 0], [0, 1], [0, 0], [2, 0]]
    assert labeling_functions.ballots(hits, batch.n_words).tolist() == [
        0b001,
        0b101,
        0b010,
        0,
        0b001,
    ]


def test_label_model_learns_accuracies_and_dependency_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(200_000) < 0.2
    rates = np.array(
        [[0.02, 0.05, 0.01, 0.03, 0.3, 0.04], [0.7, 0.8, 0.5, 0.6, 0.3, 0.5]]
    )
    votes = rng.random((len(true_labels), 6)) < rates[true_labels.astype(int)]
    votes = np.column_stack([votes, votes[:, 5] & (rng.random(len(true_labels)) < 0.9)])
    vote_masks, counts = np.unique(votes @ (1 << np.arange(7)), return_counts=True)
    label_model = LabelModel.fit(
        vote_masks, counts, np.full(len(vote_masks), np.nan), 7
    )
    assert label_model.prior == pytest.approx(0.2, abs=0.01)
    assert label_model.accuracies == pytest.approx(
        [true_labels[fired].mean() for fired in votes.T], abs=0.02
    )
    assert label_model.parents[6] == 5 and label_model.correlations[
        5, 6
    ] > 0.8 > 0.05 > abs(label_model.correlations[0, 1])
    parent_only, with_dependent = label_model.posterior(
        np.array([0b0100000, 0b1100000])
    )
    assert with_dependent == pytest.approx(parent_only, abs=0.02)


def test_scores_match_dense_logistic_regression_on_reference_posteriors(spark):
    rng = Random(0)
    lexicons = {"rude": ["snarf", "plonk"], "mean": ["grubnoz"]}
    vocabulary = [*INVENTED_INSULTS, *(f"word{n}" for n in range(25))]
    texts = [
        rng.choices(vocabulary[5 if n % 4 else 0 :], k=rng.randrange(30))
        for n in range(160)
    ]
    texts += texts[:20]

    def count_hits(words):
        return [
            *(sum(word in lexicon for word in words) for lexicon in lexicons.values()),
            int("grubwick" in words),
        ]

    def encode_votes(words):
        votes = [
            *(n > 0 for n in count_hits(words)),
            *(n > 1 for n in count_hits(words)[:2]),
        ]
        return sum(vote << bit for bit, vote in enumerate(votes))

    def featurize(words):
        counts = np.array(
            [*map(words.count, vocabulary), *(4 * n for n in count_hits(words))]
        )
        return [*counts / max(len(words), 1) ** 0.5, *np.log1p(count_hits(words)), 1]

    vote_masks, counts = np.unique(list(map(encode_votes, texts)), return_counts=True)
    label_model = LabelModel.fit(
        vote_masks, counts, np.full(len(vote_masks), np.nan), 5
    )
    distinct_texts = {*map(tuple, texts)}
    features = np.array(list(map(featurize, distinct_texts)))
    targets = label_model.posterior(np.array([*map(encode_votes, distinct_texts)]))
    weights = prior_weights = np.append(np.zeros(features.shape[1] - 1), -5)
    # Use an upper bound on the Hessian so that every step decreases the loss.
    inverse_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + 0.1 * np.eye(len(weights))
    )
    for _ in range(5000):
        residuals = targets - 1 / (1 + np.exp(-features @ weights))
        weights = weights + inverse_hessian_bound @ (
            residuals @ features - 0.1 * (weights - prior_weights)
        )
    expected = {
        n: 1 / (1 + np.exp(-weights @ featurize(words)))
        for n, words in enumerate(texts)
    }

    documents_df = table(
        spark, "documents", [(n, " ".join(words)) for n, words in enumerate(texts)]
    )
    scored_df = score_toxicity(
        documents_df,
        ToxicityModel.fit(
            documents_df, voters=LabelingFunctions(lexicons, {"name": r"\bgrubwick\b"})
        ),
    )
    assert dict(scored_df.select("doc_id", "score").collect()) == pytest.approx(
        expected, abs=0.005
    )
    assert min(expected.values()) < 0.1 and max(expected.values()) > 0.9


def test_held_out_accuracy_is_high_without_label_leakage(spark, supplied_dir, tmp_path):
    scored = index_by_key(jobs.rate_toxicity(spark, supplied_dir), "doc_id")
    labels = load(supplied_dir, "labels")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    assert (
        np.mean(
            [
                scored[n]["predicted"] == toxic
                for n, _, toxic in labels
                if scored[n]["held_out"]
            ]
        )
        >= 0.97
    )
    flipped_labels = [
        (n, quality, toxic ^ scored[n]["held_out"]) for n, quality, toxic in labels
    ]
    rescored_df = jobs.rate_toxicity(
        spark,
        write(
            tmp_path, documents=load(supplied_dir, "documents"), labels=flipped_labels
        ),
    )
    assert_rows(rescored_df, (tuple(row.values()) for row in scored.values()))


def test_mines_unknown_insults_without_false_positives_from_duplicates(spark, model):
    assert set(model.voters.lexicons["sure words"]) == set(INVENTED_INSULTS)
    assert "grub*" in model.voters.lexicons["sure stems"]
    assert mistakes(spark, model, INVENTED_INSULTS) == 0


def test_default_labeling_functions_suffice_without_labels(spark):
    insults = [
        "idiot",
        "moron",
        "loser",
        "scum",
        "trash",
        "filthy",
        "bastard",
        "you are stupid",
    ]
    assert (
        mistakes(
            spark,
            ToxicityModel.fit(
                table(spark, "documents", make_corpus(insults, range(900)))
            ),
            insults,
        )
        <= 3
    )


def test_scores_edge_case_rows_by_text_only_without_shuffle(spark, model):
    toxic_document = (900, add_insults(generate_text(7, 60), INVENTED_INSULTS, 7))
    documents_df = table(
        spark, "documents", [*make_edge_case_documents(), toxic_document]
    )
    scored_df = score_toxicity(documents_df, model)
    scores = {row["doc_id"]: row["score"] for row in records(scored_df)}
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[800] == scores[802] < 0.5
    )
    assert "ENSURE_REQUIREMENTS" not in get_physical_plan(scored_df)
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert_rows(filtered_df.select("doc_id", "text"), make_edge_case_documents())


def test_entries_over_broadcast_limit_give_same_weights_and_scores(spark):
    documents = make_corpus(INVENTED_INSULTS, range(400))
    documents_df = table(spark, "documents", [*documents, *make_edge_case_documents()])
    labels_df = table(spark, "labels", [(n, None, int(n % 6 == 0)) for n in range(300)])
    broadcast_model, join_model = (
        ToxicityModel.fit(
            documents_df, labels_df, supervision=Supervision(broadcast_entries=n)
        )
        for n in (1000, 2)
    )
    assert (
        broadcast_model.rare_entries is None
        and join_model.rare_entries.count() > len(INVENTED_INSULTS)
    )
    assert join_model.weights == pytest.approx(broadcast_model.weights)
    assert_rows(
        score_toxicity(documents_df, join_model),
        (
            tuple(row.values())
            for row in records(score_toxicity(documents_df, broadcast_model))
        ),
    )
    filtered_df = drop_toxic(documents_df, join_model)
    assert filtered_df.columns == documents_df.columns
    assert_rows(
        filtered_df.select("doc_id", "text"),
        [*(row for row in documents if row[0] % 6), *make_edge_case_documents()],
    )


def test_downsampling_preserves_class_prior_and_duplicates_do_not_shrink_sample(
    spark, monkeypatch
):
    # No word separates the classes, so an unseen text should score near the toxic base rate of 1 in 20.
    documents = [
        *((n, f"{n:03x}") for n in range(4000)),
        *((n, "000") for n in range(4000, 44_000, 20)),
    ]
    labels_df = table(
        spark, "labels", [(n, None, int(n % 20 == 0)) for n, _ in documents]
    )
    fit_logistic = toxicity._fit_logistic
    sampled_targets = []

    def fit_logistic_spy(features, targets, *args):
        sampled_targets.extend(targets)
        return fit_logistic(features, targets, *args)

    monkeypatch.setattr(toxicity, "_fit_logistic", fit_logistic_spy)
    documents_df = table(spark, "documents", documents)
    unseen_df = table(spark, "documents", [(0, "unseen")])
    downsampled_model = ToxicityModel.fit(
        documents_df, labels_df, supervision=Supervision(sample_words=6000)
    )
    n_toxic_sampled = sum(sampled_targets)
    scores = [
        records(score_toxicity(unseen_df, model))[0]["score"]
        for model in (downsampled_model, ToxicityModel.fit(documents_df, labels_df))
    ]
    assert (n_toxic_sampled, scores[0]) == (200, pytest.approx(scores[1], abs=0.03))
