"""Test that packed sequences preserve every document's tokens and that the packing plan meets its guarantees."""

import itertools
import os
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfmark.llm import jobs, packing
from shelfmark.llm.bpe import Vocabulary
from shelfmark.llm.nnls import solve_non_negative
from shelfmark.llm.packing_plan import (
    Packing,
    find_exact_fit_combinations,
    plan_placements,
    solve_patterns,
)
from shelfmark.operators import skew
from tests.llm.rows import load, make_edge_case_documents, table
from tests.support.compare import records
from tests.support.failures import inject_task_failures


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary(tokenizer_file):
    return Vocabulary.load(tokenizer_file)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def assert_contiguous(pieces, offset_key):
    pieces = sorted(pieces, key=lambda piece: piece[offset_key])
    boundaries = list(
        itertools.accumulate((piece["length"] for piece in pieces), initial=0)
    )
    assert [piece[offset_key] for piece in pieces] == boundaries[:-1] and len(
        set(boundaries)
    ) == len(boundaries)
    return boundaries[-1]


def test_supplied_documents_are_packed_exactly_once_with_little_padding(
    spark, supplied_dir, ids_of
):
    token_ids_by_doc = {
        doc_id: ids_of(text) for doc_id, text in load(supplied_dir, "documents")
    }
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in records(jobs.pack_documents(spark, supplied_dir)):
        token_ids = token_ids_by_doc[piece["doc_id"]]
        assert piece["doc_tokens"] == len(token_ids)
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
        by_document[piece["doc_id"]].append(piece)
        by_sequence[piece["sequence_id"]].append(piece)
    assert all(
        assert_contiguous(by_document[doc_id], "start") == len(token_ids)
        for doc_id, token_ids in token_ids_by_doc.items()
    )
    token_counts = [
        assert_contiguous(by_sequence[sequence_id], "offset")
        for sequence_id in range(len(by_sequence))
    ]
    assert (
        0 < min(token_counts)
        and max(token_counts) <= 1024
        and np.mean(token_counts) > 0.995 * 1024
    )


@pytest.mark.parametrize(
    ("max_padding", "broadcast_bytes"), [(0.0, 0), (1.0, skew.BROADCAST_BYTES)]
)
def test_edge_case_rows_and_heavily_duplicated_text_round_trip(
    spark, vocabulary, ids_of, monkeypatch, max_padding, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    documents = [
        *make_edge_case_documents(),
        (1, "a<|endoftext|>b"),
        *((n, " a" * 63) for n in range(2, 500)),
        (500, " a" * 99),
    ]
    documents_df = inject_task_failures(table(spark, "documents", documents))
    config = Packing(100, 3, max_padding, padding_id=7)
    sequences = records(
        packing.pack_sequences(documents_df, vocabulary, config).orderBy("sequence_id")
    )
    actual_tokens = Counter()
    for sequence_id, sequence in enumerate(sequences):
        token_ids = np.frombuffer(sequence["token_ids"], "<u4").tolist()
        n_tokens = assert_contiguous(sequence["pieces"], "offset")
        assert (sequence["sequence_id"], sequence["n_tokens"]) == (
            sequence_id,
            n_tokens,
        )
        assert token_ids[n_tokens:] == [7] * (
            0 if n_tokens.bit_count() == 1 else 100 - n_tokens
        )
        for offset, doc_id, start, length, _ in (
            piece.values() for piece in sequence["pieces"]
        ):
            actual_tokens.update(
                (doc_id, *token)
                for token in enumerate(token_ids[offset : offset + length], start)
            )
            assert max_padding == 0 or start % 100 == 0
    expected_tokens = (
        (doc_id, *token)
        for doc_id, text in documents
        for token in enumerate(ids_of(text).tolist())
    )
    assert actual_tokens == Counter(expected_tokens)
    assert max_padding == 1 or all(
        sequence["n_tokens"] == 100 for sequence in sequences[:-1]
    )


def test_encoder_matches_tokenizers_library_on_unicode_and_long_whitespace(
    vocabulary, ids_of
):
    encode = packing._build_encoder(vocabulary)
    characters = (
        chr(code) for code in (*range(0xD800), *range(0xE000, 0x40000), sys.maxunicode)
    )
    for text in (
        "".join(f"{character}'s" for character in characters),
        " " * 1_200_000 + "a",
    ):
        assert encode(text) == ids_of(text)[:-1].tobytes()


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_all_exact_fit_combinations_are_listed_once(depth):
    length_mask = np.arange(31) % 7 != 3
    lengths = [length for length in range(30, -1, -1) if length_mask[length]]
    expected = (
        combo
        for combo in itertools.combinations_with_replacement(lengths, depth)
        if sum(combo) == 30
    )
    assert sorted(
        map(tuple, find_exact_fit_combinations(length_mask, depth).T.tolist())
    ) == sorted(expected)


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    target = (
        np.random.default_rng(seed).integers(0, 10 ** (1 + 2 * seed), 61).astype(float)
    )
    columns = find_exact_fit_combinations(np.ones(61, bool), 3)
    matrix = np.stack(
        [np.bincount(column, minlength=61)[1:] for column in columns.T], axis=1
    )
    solution = solve_non_negative(columns, target)
    neg_gradient = (target[1:] - matrix @ solution) @ matrix / target.max()
    assert solution.min() >= 0 and np.count_nonzero(solution) <= 60
    assert neg_gradient.max() < 1e-8 and np.abs(neg_gradient[solution > 0]).max() < 1e-8


def test_nnls_leaves_small_residual_on_large_exactly_packable_histogram():
    columns = find_exact_fit_combinations(np.ones(129, bool), 3)
    repeats = np.random.default_rng(0).integers(0, 10**8, columns.shape[1])
    histogram = np.bincount(columns.ravel(), np.tile(repeats, 3)).astype(np.int64)
    histogram[0] = 0
    patterns, residual = solve_patterns(histogram, Packing(128))
    assert (
        all(pattern.fill == 128 for pattern in patterns)
        and min(residual) >= 0
        and sum(residual) < 1000
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 90]), min_size=1, max_size=24),
    st.sampled_from([0, 0.05, 1]),
)
def test_placements_cover_every_piece_and_pad_only_at_sequence_ends(
    counts, max_padding
):
    window = len(counts)
    ranks = defaultdict(list)
    spans = []
    for placement in plan_placements(
        np.array([0, *counts]), Packing(window, 3, max_padding)
    ):
        for i, rank in enumerate(range(placement.first_rank, placement.stop_rank)):
            ranks[placement.length].append(rank)
            position = (
                placement.position
                + i % placement.repeats * placement.stride
                + i // placement.repeats * placement.length
            )
            spans.append((position, position + placement.length))
    assert all(
        sorted(ranks[length]) == list(range(count))
        for length, count in enumerate(counts, 1)
    )
    end = padding = 0
    for start, stop in sorted(spans):
        assert (
            start == end
            and stop - start < window
            or start % window == 0
            and 0 <= start - end < window
        )
        end, padding = stop, padding + start - end
    assert padding <= max_padding * end
