"""Test token counts against a Python reference, and the model's gradient, normalization and held-out scores."""

import zlib
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.llm import jobs, language_model
from shelfmark.llm.language_model import LanguageModel, Training
from shelfmark.llm.maxent import N_CELLS, WIDTH, MaxEnt, build_token_history
from tests.llm import plain
from tests.llm.plain_language_model import ReferenceModel, tokenize
from tests.llm.rows import load, make_edge_case_documents, generate_text, table
from tests.support.compare import assert_rows, index_by_key, records
from tests.support.failures import inject_task_failures

BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score")
SMALL_TRAINING_CONFIG = Training(n_batches=3, hash_bits=14, broadcast_tokens=600)


def pairs(seed):
    """Generate open/close word pairs separated by a filler word, so only a skip-gram feature can learn them."""
    rng = Random(seed)
    return " ".join(
        f"open{kind} fill{rng.randrange(200)} close{kind}"
        for kind in rng.choices("abcd", k=20)
    )


TRAINING_ROWS = [*((n, pairs(n)) for n in range(200)), *make_edge_case_documents()]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        table(spark, "documents", TRAINING_ROWS), SMALL_TRAINING_CONFIG
    )


@pytest.fixture(scope="module")
def random_maxent():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.5, (64, WIDTH)).astype(np.float32)
    return replace(
        MaxEnt.without_history(rng.random(N_CELLS) + 0.1, 6), weights=weights
    )


def test_cell_probabilities_sum_to_one_and_history_resets_between_texts(random_maxent):
    sequences = np.column_stack(
        [np.tile([5, 700, 33], (N_CELLS, 1)), np.arange(N_CELLS)]
    )
    log_probs = random_maxent.log_probabilities(
        sequences.ravel(), np.full(N_CELLS, 4)
    ).reshape(-1, 4)
    assert np.exp(log_probs[:, 3]).sum() == pytest.approx(1, abs=1e-5)
    assert np.ptp(log_probs[:, :3], axis=0) == pytest.approx(0, abs=1e-5)


def test_mean_gradient_matches_finite_differences(random_maxent):
    cells = np.random.default_rng(1).integers(0, N_CELLS, 60)
    lengths = np.array([25, 1, 34])
    n_repeats = 40_000
    terms = np.zeros((2, 64, WIDTH), np.int64)
    seeds = np.random.default_rng(3).integers(1 << 62, size=3 * n_repeats)
    random_maxent.add_gradient_terms(
        terms, np.tile(cells, n_repeats), np.tile(lengths, n_repeats), seeds
    )
    direction = np.random.default_rng(2).normal(0, 0.01, (64, WIDTH)).astype(np.float32)
    model_plus, model_minus = (
        replace(random_maxent, weights=random_maxent.weights + sign * direction)
        for sign in (1, -1)
    )
    finite_diff = (
        model_plus.log_probabilities(cells, lengths)
        - model_minus.log_probabilities(cells, lengths)
    ).sum() / 2
    assert ((terms[0] - terms[1]) * direction).sum() / n_repeats == pytest.approx(
        finite_diff, abs=4e-3
    )
    assert abs(finite_diff) > 0.04


def test_supplied_counts_are_exact_and_model_beats_baseline_on_held_out_text(
    spark, supplied_dir
):
    documents = load(supplied_dir, "documents")
    scored = records(jobs.rate_fluency(spark, supplied_dir))
    training_rows = [
        row for row in documents if zlib.crc32(str(row[0]).encode()) % 7 != 2
    ]
    assert_rows(
        [{name: row[name] for name in BASE_COLUMNS} for row in scored],
        plain.compute_base_scores(training_rows, documents),
    )
    assert {row["train_tokens"] for row in scored} == {
        sum(row["n_tokens"] for row in scored if not row["held_out"])
    }
    assert (
        np.mean(
            [row["base_score"] < row["score"] < 0 for row in scored if row["held_out"]]
        )
        > 0.95
    )


def test_scores_edge_case_rows_and_non_broadcast_tokens(spark, model):
    documents = [
        *make_edge_case_documents(),
        (1, "never seen"),
        (2, generate_text(99, 500)),
    ]
    assert len(model.common.tokens) <= 600 < model.n_types
    scored_df = model.score(table(spark, "documents", documents))
    assert_rows(
        scored_df.select(*BASE_COLUMNS),
        plain.compute_base_scores(TRAINING_ROWS, documents),
    )
    assert all(-np.inf < row["score"] < 0 for row in records(scored_df))


def test_scores_match_reference_model(spark, model):
    reference = ReferenceModel(
        [text for _, text in TRAINING_ROWS], model.common.n_own, model.maxent.weights
    )
    texts = [pairs(3), pairs(999), generate_text(99, 300), "Never seen OPENA", "", None]
    used_tokens = {token for text in texts for token in tokenize(text)}
    assert used_tokens & {*reference.counts} - {
        *model.common.tokens.tolist()
    } and used_tokens - {*reference.counts}
    scores = dict(
        model.score(table(spark, "documents", enumerate(texts)))
        .select("doc_id", "score")
        .collect()
    )
    assert scores == pytest.approx(
        dict(enumerate(map(reference.score, texts))), abs=1e-3
    )


def test_first_token_probabilities_sum_to_one_over_known_and_unseen_words(spark, model):
    words = sorted(
        {word for _, text in TRAINING_ROWS for word in plain.words(plain.lower(text))}
    )
    scored = index_by_key(
        model.score(table(spark, "documents", enumerate([*words, ""]))), "doc_id"
    )
    tokens, lengths = language_model._tokens(pa.array(words))
    eos_log_probs = model.maxent.log_probabilities(
        model.common.locate(tokens)[1], lengths, build_token_history(tokens, lengths)
    )[1::2]
    known_mass = sum(
        10 ** scored[n]["score"] / np.exp(log_prob)
        for n, log_prob in enumerate([*eos_log_probs, 0])
    )
    shared_cells = np.arange(N_CELLS // 2, N_CELLS)
    start_probs = np.exp(
        model.maxent.log_probabilities(shared_cells, np.ones_like(shared_cells))
    )
    assert known_mass + (
        start_probs / model.cell_counts[shared_cells]
    ).sum() == pytest.approx(1, abs=1e-4)


def test_learns_skip_gram_dependency(spark, model):
    documents_df = table(
        spark, "documents", [(0, "opena new closea"), (1, "opena new closeb")]
    )
    scored = index_by_key(model.score(documents_df), "doc_id")
    assert scored[0]["score"] > scored[1]["score"] + 0.5


def test_training_is_deterministic_across_partitioning_and_task_failures(
    spark, model, monkeypatch
):
    monkeypatch.setattr(language_model, "_TOKENS_PER_TASK", 100)
    retrained = LanguageModel.fit(
        inject_task_failures(table(spark, "documents", TRAINING_ROWS, 5)),
        SMALL_TRAINING_CONFIG,
    )
    assert np.array_equal(retrained.maxent.weights, model.maxent.weights)


def test_learns_bigrams_of_rare_words_with_shared_prefix_with_or_without_broadcast(
    spark,
):
    common_text = " ".join(f"w{n}" for n in range(512))
    texts = [
        *[common_text] * 61,
        *(f"aa{n} bb{n}" for n in range(40) for _ in range(60)),
    ]
    training_df = table(spark, "documents", enumerate(texts))
    eval_df = table(
        spark,
        "documents",
        enumerate(
            f"aa{n} bb{(n + offset) % 40}" for offset in (0, 1) for n in range(40)
        ),
    )
    join_model, broadcast_model = (
        LanguageModel.fit(
            training_df, replace(SMALL_TRAINING_CONFIG, broadcast_tokens=n)
        )
        for n in (513, 600)
    )
    scored = index_by_key(join_model.score(eval_df), "doc_id")
    assert all(scored[n]["score"] > scored[n + 40]["score"] + 0.3 for n in range(40))
    assert (
        len(join_model.common.tokens)
        < len(broadcast_model.common.tokens)
        == broadcast_model.n_types
    )
    assert np.array_equal(join_model.maxent.weights, broadcast_model.maxent.weights)
    assert all(
        row["score"] == pytest.approx(scored[row["doc_id"]]["score"])
        for row in records(broadcast_model.score(eval_df))
    )


def test_tokens_are_ranked_by_count_within_each_cell_under_skew(spark):
    rng, n_shared = Random(0), N_CELLS // 2
    tokens = {
        rng.randrange(-(10**9), 10**9) * n_shared + rng.choice([3, 3, 3, 4, 90])
        for _ in range(4000)
    }
    counts = [(token, rng.randrange(1, 300)) for token in tokens]
    ranked = language_model._with_cell_ranks(
        spark.createDataFrame(counts, "token bigint, n bigint")
    ).collect()
    assert sorted((row.token, row.n) for row in ranked) == sorted(counts)
    shared = sorted(
        (row for row in ranked if row.place >= 0), key=lambda row: (-row.n, row.token)
    )
    assert shared[0].n < min(row.n for row in ranked if row.place < 0)
    for cell in (3, 4, 90):
        ranks = [row.place for row in shared if row.cell == n_shared + cell]
        assert ranks and ranks == list(range(len(ranks)))
