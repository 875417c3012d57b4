"""Byte-level BPE encoding by trie traversal, and decoding.

Removing the last token from a word's encoding leaves the encoding of the remaining prefix, so encoding a prefix
only requires finding its last token: the unique token ending there that BPE would not merge with the preceding
token. Each task inserts a batch's distinct words into a trie and traverses it depth-first, propagating these last
tokens, so a prefix shared by many words is encoded once. No text is shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfmark.errors import SchemaError
from shelfmark.functions.arrow import Batches, list_offsets, map_batches
from shelfmark.llm.corpus import select_id_and_text
from shelfmark.llm.words import (
    as_lists,
    bounded_slices,
    in_pieces,
    lengths_to_offsets,
    concat_ranges,
)

# Byte-level pre-tokenization pattern, with placeholders for the letter and number character classes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"

# Letters and numbers added after Unicode 16, which the tokenizers library treats as symbols.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_NEWER_UNICODE_CLASS = regex.sub(
    r"\s*(\w+)", lambda match: chr(int(match[1], 16)), f"[{_NEWER_UNICODE_RANGES}]"
)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNK_BYTES = 2 << 20
_IDS_PER_BATCH = 1 << 20
_REMEMBERED = 500_000


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. Its size depends only on the tokenizer file, not on the corpus."""

    spellings: list[bytes]
    added: dict[str, int]
    ranks: dict[tuple[int, int], int]
    # Maps each token that encoding can produce to (merge rank, left token, right token). Single bytes have rank -1.
    origins: dict[int, tuple[int, int, int]]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a ``tokenizer.json``. Truncation and padding settings are ignored; other model types are rejected."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        ids = config["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        id_to_bytes = {
            ids[text]: text.translate(char_to_byte).encode("latin-1")
            for text in ids
            if text not in added
        }
        origins = {
            token_id: (-1, token_id, token_id)
            for token_id, data in id_to_bytes.items()
            if len(data) == 1
        }
        if len(origins) != 256:
            raise SchemaError("the tokenizer must have a token for each byte")
        id_to_bytes |= {token_id: text.encode() for text, token_id in added.items()}
        vocabulary = cls(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
            added,
            {},
            origins,
        )
        defined_tokens = set(origins)
        for rank, merge in enumerate(config["model"]["merges"]):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = ids[pair[0]], ids[pair[1]], ids["".join(pair)]
            if left not in defined_tokens or right not in defined_tokens:
                raise SchemaError(
                    "each merge must come after those that make its halves"
                )
            defined_tokens.add(token)
            if (
                left in origins
                and right in origins
                and vocabulary.stay_apart(left, right)
            ):
                vocabulary.ranks[left, right] = rank
                origins[token] = (rank, left, right)
        return vocabulary

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to exactly those two tokens.

        Undoes the merges that produced them, highest rank first. At no step may the pair at the boundary have a
        merge that applies before the one just undone. Merges of equal rank apply left to right.
        """
        undone_rank = math.inf
        while self.ranks.get((left, right), math.inf) >= undone_rank:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self.origins[left],
                self.origins[right],
            )
            if left_rank > right_rank:
                undone_rank, left = left_rank, left_suffix
            elif right_rank >= 0:
                undone_rank, right = right_rank + 1, right_prefix
            else:
                return True
        return False


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each row of ``documents`` (doc_id, text), returning ``doc_id``, ``n_tokens`` and ``token_ids``.

    Null text is treated as empty and yields no tokens. Special tokens are not inserted, but any that appear in the
    text are mapped to their ids. The ids are returned as an array, or as little-endian uint32 bytes if ``packed``
    is set. If ``decoded`` is set, a column of that name contains the text decoded from the ids.

    Duplicate rows are each encoded, and long texts are not truncated. Empty input returns no rows, and extra
    columns are ignored regardless of their names.
    """
    vocab_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batches(batches: Batches) -> Batches:
        encoder = TrieEncoder(vocab_bc.value)
        id_to_bytes = pa.array(vocab_bc.value.spellings, pa.large_binary())
        for batch in in_pieces(batches, _CHUNK_BYTES):
            encodings = pa.array(
                encoder.encode_texts(batch["text"].to_pylist()), pa.binary()
            )
            id_lists = _unpack_token_ids(encodings)
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": id_lists.value_lengths().cast(pa.int64()),
            }
            columns["token_ids"] = encodings if packed else id_lists
            yield pa.record_batch(
                columns
                | (
                    {"decoded": _decode_token_ids(id_lists, id_to_bytes)}
                    if decoded
                    else {}
                )
            )

    schema = f"doc_id bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return map_batches(
        select_id_and_text(documents),
        encode_batches,
        f"{schema}, decoded string" if decoded else schema,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row of ``encoded`` (doc_id, token_ids), packed or not, into ``doc_id`` and ``text``.

    Special tokens are kept in the output. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    vocab_bc = encoded.sparkSession.sparkContext.broadcast(
        pa.array(vocabulary.spellings, pa.large_binary())
    )
    packed = dict(encoded.dtypes)["token_ids"] == "binary"

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            id_lists = (
                _unpack_token_ids(batch["token_ids"]) if packed else batch["token_ids"]
            )
            for chunk in bounded_slices(
                np.diff(list_offsets(id_lists)), _IDS_PER_BATCH
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "text": _decode_token_ids(id_lists[chunk], vocab_bc.value),
                    }
                )

    df = encoded.select(col("doc_id").cast("bigint"), "token_ids")
    return map_batches(df, decode_batches, "doc_id bigint, text string")


@dataclass(frozen=True)
class WordTrie:
    """A trie flattened in depth-first order, storing each node's depth, byte label and end-of-word flag."""

    depths: list[int]
    labels: bytes
    ends_word: list[bool]

    @classmethod
    def of(cls, words: Sequence[bytes]) -> WordTrie:
        """Build a trie from sorted, distinct, non-empty words.

        Each word adds nodes for the bytes after its common prefix with the previous word.
        """
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        depths = concat_ranges(np.ones_like(lengths), lengths)
        prev_lengths = np.repeat(np.append(0, lengths[:-1]), lengths)
        n_mismatches = lengths_to_offsets(
            (depths > prev_lengths)
            | (data != data[np.arange(len(data)) - prev_lengths])
        )
        is_new = n_mismatches[1:] > np.repeat(
            n_mismatches[lengths_to_offsets(lengths)[:-1]], lengths
        )
        ends_word = depths == np.repeat(lengths, lengths)
        return cls(
            depths[is_new].tolist(), data[is_new].tobytes(), ends_word[is_new].tolist()
        )


class TrieEncoder:
    """Per-task encoder with a bounded cache of word encodings from earlier batches."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._tokens = {
            vocabulary.spellings[token]: token for token in vocabulary.origins
        }
        self._beginnings = {
            token_bytes[:n]
            for token_bytes in self._tokens
            for n in range(1, len(token_bytes) + 1)
        }
        self._packed = [
            token.to_bytes(_TOKEN_ID_DTYPE.itemsize, "little")
            for token in range(len(vocabulary.spellings))
        ]
        self._usual_words = regex.compile(WORD_PATTERN.format(L=r"\p{L}", N=r"\p{N}"))
        unicode16_classes = {
            category: rf"[\p{{{category}}}--{_NEWER_UNICODE_CLASS}]"
            for category in "LN"
        }
        self._words_among_newer = regex.compile(
            WORD_PATTERN.format(**unicode16_classes), regex.VERSION1
        )
        added_pattern = "|".join(
            map(regex.escape, sorted(vocabulary.added, key=len, reverse=True))
        )
        self._split_at_added = (
            regex.compile(f"({added_pattern})").split
            if added_pattern
            else lambda text: [text]
        )
        self._forget()

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """Encode each text as packed token ids."""
        if len(self._known) + self._n_long_nodes > _REMEMBERED:
            self._forget()
        pretokenized = self.split_texts(texts)
        # Code point order matches UTF-8 byte order.
        uncached = sorted(set().union(*pretokenized).difference(self._known))
        if uncached:
            self._known.update(
                zip(
                    uncached,
                    self._walk(WordTrie.of([word.encode() for word in uncached])),
                )
            )
        return [b"".join(map(self._known.__getitem__, words)) for words in pretokenized]

    def split_texts(self, texts: list[str]) -> list[list[str]]:
        """Pre-tokenize each text into words and added tokens."""
        has_newer_chars = pc.match_substring_regex(
            pa.array(texts, pa.large_string()), _NEWER_UNICODE_CLASS
        ).to_pylist()
        patterns = (
            self._words_among_newer if has_newer else self._usual_words
            for has_newer in has_newer_chars
        )
        return list(map(self._split, texts, patterns))

    def _split(self, text: str, pattern: regex.Pattern) -> list[str]:
        parts = self._split_at_added(text)
        if len(parts) == 1:
            return pattern.findall(text, concurrent=False)
        return list(
            chain.from_iterable(
                [part] if i % 2 else pattern.findall(part)
                for i, part in enumerate(parts)
            )
        )

    def _walk(self, trie: WordTrie) -> Iterator[bytes]:
        """Yield each word's encoding in order. State for each prefix on the current path is indexed by depth."""
        height = max(trie.depths) + 1
        self._n_long_nodes += height
        states = [self._states[b""]] * height
        last_tokens = [None] * height
        encodings = [None] * height
        for depth, byte, ends_word in zip(trie.depths, trie.labels, trie.ends_word):
            _, candidates = states[depth] = states[depth - 1][0][byte]
            for length, can_follow, token, packed in candidates:
                if can_follow[last_tokens[depth - length]]:
                    last_tokens[depth] = token
                    link = encodings[depth] = (packed, encodings[depth - length])
                    break
            if ends_word:
                reversed_ids = []
                while link:
                    packed, link = link
                    reversed_ids.append(packed)
                yield b"".join(reversed_ids[::-1])

    def _forget(self) -> None:
        self._known = {
            text: self._packed[token] for text, token in self._vocabulary.added.items()
        }
        self._states, self._endings, self._n_long_nodes = (
            _MemoDict(self._state),
            _MemoDict(self._ending),
            0,
        )

    def _state(self, suffix: bytes) -> tuple[_MemoDict, list[tuple]]:
        """Build an automaton state: its transitions by byte, and the tokens that end at it.

        ``suffix`` is the longest suffix of the current path that is a prefix of some token.
        """

        def get_next_state(byte: int) -> tuple:
            next_suffix = suffix + bytes([byte])
            while next_suffix not in self._beginnings:
                next_suffix = next_suffix[1:]
            return self._states[next_suffix]

        suffixes = (suffix[start:] for start in range(len(suffix)))
        return _MemoDict(get_next_state), [
            self._endings[s] for s in suffixes if s in self._tokens
        ]

    def _ending(self, token_bytes: bytes) -> tuple[int, _MemoDict, int, bytes]:
        token = self._tokens[token_bytes]
        is_valid_pair = self._vocabulary.stay_apart
        return (
            len(token_bytes),
            _MemoDict(lambda prev: prev is None or is_valid_pair(prev, token)),
            token,
            self._packed[token],
        )


class _MemoDict(dict):
    """A dictionary that computes and caches values for missing keys."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: object) -> object:
        value = self[key] = self._compute(key)
        return value


def _unpack_token_ids(encodings: pa.BinaryArray) -> pa.ListArray:
    encodings = encodings.fill_null(b"")
    ids = np.frombuffer(b"".join(encodings.to_pylist()), _TOKEN_ID_DTYPE).astype(
        np.int32
    )
    return as_lists(
        lengths_to_offsets(pc.binary_length(encodings).to_numpy())
        // _TOKEN_ID_DTYPE.itemsize,
        ids,
    )


def _decode_token_ids(
    id_lists: pa.ListArray, id_to_bytes: pa.LargeBinaryArray
) -> pa.StringArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    empty = pa.scalar(b"", pa.large_binary())
    tokens = id_to_bytes.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(id_to_bytes)))
    ).fill_null(empty)
    joined = pc.binary_join(as_lists(list_offsets(id_lists), tokens), empty)
    return pa.array(
        [content.decode(errors="replace") for content in joined.to_pylist()],
        pa.string(),
    )


def _byte_alphabet() -> dict[int, int]:
    """Map the placeholder code points used in vocabulary files back to bytes.

    Visible Latin-1 bytes represent themselves; the rest are assigned consecutive code points from U+0100.
    """
    remapped_bytes = (
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    )
    return dict(enumerate(remapped_bytes, start=0x100))


def _validate_byte_level_bpe(file: dict) -> None:
    model = file["model"]
    pre_tokenizer = file.get("pre_tokenizer") or {}
    options = [
        file.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += map(
        model.get,
        ["dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"],
    )
    options += (
        token.get(name)
        for token in file["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    )
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(options)
    ):
        raise SchemaError("only plain byte-level BPE tokenizers are supported")
