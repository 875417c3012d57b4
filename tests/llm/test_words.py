"""Tests for batch text tokenization."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm.words import (
    PUNCTUATION_DELIMITERS,
    WHITESPACE_DELIMITERS,
    TokenizedTexts,
    bounded_slices,
)
from tests.llm import plain

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "é", " ", "\n", "\0", "_", "7", "abcdefgh", "z" * 60, "\x1c", "😀"]
)
TEXTS = st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join), max_size=6)


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_tokens_match_reference_and_map_one_to_one_to_hashes(
    texts, split_on_punctuation
):
    expected = [
        plain.terms(text) if split_on_punctuation else plain.words(plain.lower(text))
        for text in texts
    ]
    sliced = pa.array(["not this one", *texts], pa.string())[1:]
    tokenized = TokenizedTexts.of(
        sliced,
        PUNCTUATION_DELIMITERS if split_on_punctuation else WHITESPACE_DELIMITERS,
    )
    vocabulary, indices = tokenized.encoded()
    expected_tokens = sum(expected, [])
    hashes = tokenized.hashes().tolist()
    assert (vocabulary.take(indices).to_pylist(), tokenized.counts.tolist()) == (
        expected_tokens,
        list(map(len, expected)),
    )
    assert (
        len(set(zip(expected_tokens, hashes)))
        == len(set(expected_tokens))
        == len(set(hashes))
    )


def test_slices_are_bounded_and_cover_all_items():
    slices = bounded_slices(np.array([3, 2, 9, 0, 1, 4, 1]), 5)
    assert [(span.start, span.stop) for span in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]
