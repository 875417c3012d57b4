"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import json
import os
import sys
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfmark.errors import SchemaError
from shelfmark.llm import bpe, jobs
from tests.llm import plain
from tests.llm.rows import load, make_edge_case_documents, get_physical_plan, table
from tests.support.compare import assert_rows

TEXT_FRAGMENTS = [
    *"a aa e 's ' T the ing 0 00 = - . é 日 😀".split(),
    " ",
    "\n",
    "\t",
    "\xa0",
]
EDGE_CASE_FRAGMENTS = ["\x1c", "\x85", "<|endoftext|>", "<|end"]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS + EDGE_CASE_FRAGMENTS) | st.text(max_size=2)
).map("".join)


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(file):
    return Tokenizer.from_file(file)


@pytest.fixture(scope="module")
def vocabulary(file):
    return bpe.Vocabulary.load(file)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.TrieEncoder(vocabulary)


def assert_same_ids(encoder, tokenizer, texts):
    for text, packed in zip(texts, encoder.encode_texts(texts), strict=True):
        assert (
            np.frombuffer(packed, "<u4").tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        ), text


def test_trie_shares_nodes_for_common_prefixes():
    trie = bpe.WordTrie.of([b"a", b"tea", b"team", b"ten", b"to"])
    assert (trie.labels, trie.depths) == (b"ateamno", [1, 1, 2, 3, 4, 3, 2])
    assert trie.ends_word == [True, False, False, True, True, True, True]


@settings(deadline=None, max_examples=500)
@given(st.lists(TEXTS, max_size=4))
def test_encode_matches_reference_for_arbitrary_text(encoder, tokenizer, texts):
    assert_same_ids(encoder, tokenizer, texts)


def test_encode_matches_reference_for_all_tokens_and_repeated_fragments(
    encoder, tokenizer, vocabulary
):
    token_texts = [
        token_bytes.decode(errors="ignore") for token_bytes in vocabulary.spellings
    ]
    assert_same_ids(
        encoder,
        tokenizer,
        [
            *token_texts,
            *(fragment * n for fragment in TEXT_FRAGMENTS for n in (*range(70), 5000)),
        ],
    )


def test_pre_tokenization_matches_reference_across_unicode(encoder, tokenizer):
    characters = list(
        map(
            chr,
            (
                *range(0xD800),
                *range(0xE000, 0x40000),
                *range(0xE0000, 0xE0200),
                sys.maxunicode,
            ),
        )
    )
    for offset in range(0, len(characters), 2000):
        text = "".join(
            f"a{character}1{character}!{character}"
            for character in characters[offset : offset + 2000]
        )
        expected = [
            text[start:end]
            for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert encoder.split_texts([text]) == [expected]


def test_word_cache_eviction_does_not_change_ids(vocabulary, tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED", 2)
    encoder = bpe.TrieEncoder(vocabulary)
    for text in ("one two three", "two three<|endoftext|> four"):
        assert_same_ids(encoder, tokenizer, [text])


def test_tokenizes_supplied_documents_without_shuffle(spark, supplied_dir, tokenizer):
    result = jobs.tokenize_and_verify(spark, supplied_dir)
    assert "Exchange" not in get_physical_plan(result)
    assert_rows(
        result, plain.tokenize_documents(load(supplied_dir, "documents"), tokenizer)
    )


def test_tokenizes_edge_case_documents(spark, tokenizer):
    result = jobs.tokenize_with_digests(
        table(spark, "documents", make_edge_case_documents())
    ).drop("token_ids")
    assert_rows(result, plain.tokenize_documents(make_edge_case_documents(), tokenizer))


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trip(spark, vocabulary, packed):
    encoded = bpe.encode(
        table(spark, "documents", make_edge_case_documents()), vocabulary, packed
    )
    assert_rows(
        bpe.decode(encoded, vocabulary),
        [(doc_id, text or "") for doc_id, text in make_edge_case_documents()],
    )


def test_decode_handles_partial_utf8_and_invalid_ids(spark, vocabulary, tokenizer):
    rng = Random(0)
    id_lists = [
        [50256],
        [],
        *([rng.randrange(400) for _ in range(6)] for _ in range(300)),
    ]
    rows = [*enumerate(id_lists), (-1, None), (-2, [64, None, -5, 10**6, 65])]
    expected = [
        (doc_id, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in enumerate(id_lists)
    ]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "doc_id bigint, token_ids array<int>"), vocabulary
    )
    assert_rows(decoded, [*expected, (-1, ""), (-2, "ab")])


def test_rejects_unsupported_tokenizer(file, tmp_path):
    with open(file, encoding="utf-8") as source:
        (tmp_path / "other.json").write_text(
            json.dumps({**json.load(source), "normalizer": {"type": "NFC"}})
        )
    with pytest.raises(SchemaError, match="byte-level"):
        bpe.Vocabulary.load(str(tmp_path / "other.json"))
