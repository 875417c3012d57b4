"""Tokenize batches of texts into flat NumPy arrays so that tasks avoid per-word Python loops."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfmark.functions.arrow import Batches

MAX_SLICE_BYTES = 4 << 20

_SPACE = ord(" ")
_MAX_UNROLLED_LENGTH = 64
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
# The odd multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64
)


def _build_delimiter_table(pattern: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps an ASCII character class to spaces."""
    return re.sub(pattern, b" ", bytes(range(256)).lower())


WHITESPACE_DELIMITERS = _build_delimiter_table(rb"[\x20\x09-\x0D]")
PUNCTUATION_DELIMITERS = _build_delimiter_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens of a batch of texts, in order. Text ``i`` spans tokens ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, delimiters: bytes) -> TokenizedTexts:
        """Lowercase A-Z and split on ``WHITESPACE_DELIMITERS`` or ``PUNCTUATION_DELIMITERS``. Nulls have no tokens."""
        empty = pa.scalar(b"", pa.large_binary())
        space = pa.scalar(b" ", pa.large_binary())
        padded = pc.binary_join_element_wise(
            empty, texts.cast(pa.large_binary()).fill_null(empty), space
        )
        byte_offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
        content = (
            padded.buffers()[2][: byte_offsets[-1]].to_pybytes() if len(texts) else b""
        )
        data = np.frombuffer(content.translate(delimiters) + b" " * 8, np.uint8)
        in_token = data != _SPACE
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1])
        starts = boundaries[::2] + 1
        return cls(
            data,
            starts,
            boundaries[1::2] - boundaries[::2],
            np.searchsorted(starts, byte_offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each token."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def encoded(self) -> tuple[pa.StringArray, np.ndarray]:
        """Dictionary-encode the tokens, returning the dictionary and each token's index into it."""
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.lengths)),
            pa.py_buffer(self.data[self.data != _SPACE]),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_string(), len(self), buffers
        ).dictionary_encode()
        return encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each token, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        first_chunks = (
            uint64_view[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(self.lengths, 8)]
        )
        hashes = mix64(first_chunks + self.lengths.astype(np.uint64) * _GOLDEN)
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _MAX_UNROLLED_LENGTH, 8):
            if not len(pending):
                break
            remaining_bytes = self.lengths[pending] - offset
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining_bytes > 8]
        for token_index, start in zip(pending, self.starts[pending]):
            hashes[token_index] = xxhash.xxh64_intdigest(
                self.data[start : start + self.lengths[token_index]]
            )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:n_windows].copy()
    for offset in range(1, width):
        windows *= _GOLDEN
        windows += hashes[offset : offset + n_windows]
    return mix64(windows)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def as_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from flat values, with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lookup_indices(
    values: np.ndarray | pa.Array, table: np.ndarray | pa.Array
) -> np.ndarray:
    """Return each value's index in a lookup table of distinct values, or ``len(table)`` if it is missing."""
    return pc.index_in(values, pa.array(table)).fill_null(len(table)).to_numpy()


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of at most ``max_bytes`` to bound memory usage per slice."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def in_pieces(batches: Batches, max_bytes: int = MAX_SLICE_BYTES) -> Batches:
    """Split batches into smaller ones with at most ``max_bytes`` of ``text`` each."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]
