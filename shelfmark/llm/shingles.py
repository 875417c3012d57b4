"""Build shingle sets as sorted hash arrays and compare blocks of them by Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from shelfmark.llm.words import (
    WHITESPACE_DELIMITERS,
    TokenizedTexts,
    lengths_to_offsets,
    text_slices,
    window_hashes,
)

_BITS_PER_SHINGLE = 2
_SIEVE_PER_SHINGLE = 8
# Hashing words uses about 20x the memory of the input text.
_HASHED_BYTES = 1 << 19


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    A text with fewer than ``width`` words yields a single shingle of all its words. A text with no words yields none.
    """
    return [
        shingles
        for chunk in text_slices(texts, _HASHED_BYTES)
        for shingles in _compute_shingle_sets(texts[chunk], width)
    ]


def _compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = TokenizedTexts.of(texts, WHITESPACE_DELIMITERS)
    # Zero-pad each text so that short texts still fill one window.
    padding = width - 1
    padded = np.zeros(len(words) + padding * len(texts), np.uint64)
    padded[np.arange(len(words)) + padding * words.owners()] = words.hashes()
    windows = window_hashes(padded, width).view(np.int64)
    starts = words.offsets[:-1] + padding * np.arange(len(texts))
    stops = starts + np.maximum(words.counts - padding, words.counts > 0)
    return [
        _sorted_unique(windows[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


class ShingleOrder:
    """A global shingle ordering: the given distinct common shingles in list order, then all others tied for last."""

    def __init__(self, common_shingles: np.ndarray) -> None:
        self.rarest = len(common_shingles)
        self._places = np.argsort(common_shingles)
        self._sorted = common_shingles[self._places]
        self._sieve = np.zeros(
            1 << (_SIEVE_PER_SHINGLE * len(common_shingles)).bit_length(), bool
        )
        self._sieve[common_shingles & (len(self._sieve) - 1)] = True

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Return each shingle's rank, or ``rarest`` if unlisted. A bitmap prefilter avoids needless binary searches."""
        (candidates,) = self._sieve[shingles & (len(self._sieve) - 1)].nonzero()
        positions = np.minimum(
            self._sorted.searchsorted(shingles[candidates]), self.rarest - 1
        )
        is_common = self._sorted[positions] == shingles[candidates]
        ranks = np.full(len(shingles), self.rarest)
        ranks[candidates[is_common]] = self._places[positions[is_common]]
        return ranks


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap signature in which each shingle sets one bit. The width is a power of two sized to the set."""
    bits = np.zeros(
        max(64, 1 << (_BITS_PER_SHINGLE * len(shingles)).bit_length()), bool
    )
    bits[shingles & (len(bits) - 1)] = True
    return np.packbits(bits).tobytes()


def find_candidate_pairs(
    bitmaps: Sequence[bytes], sizes: np.ndarray, n_left: int, threshold_pct: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each of the first ``n_left`` sets with the indices of later sets that pass the bitmap filter.

    If there are more than ``n_left`` sets, only the remaining sets are candidates. Each differing bit implies a shingle
    found in only one set, so the overlap is at most (sum of set sizes - Hamming distance) / 2.
    """
    width = min(map(len, bitmaps))
    signatures = np.frombuffer(
        b"".join(_fold_bitmap(bits, width) for bits in bitmaps), np.uint64
    ).reshape(len(sizes), -1)
    for left in range(min(n_left, len(sizes) - 1)):
        right_start = n_left if n_left < len(sizes) else left + 1
        sum_of_sizes = sizes[left] + sizes[right_start:]
        hamming_distances = np.bitwise_count(
            signatures[left] ^ signatures[right_start:]
        ).sum(axis=1, dtype=np.int64)
        max_overlap = np.minimum(
            (sum_of_sizes - hamming_distances) // 2,
            np.minimum(sizes[left], sizes[right_start:]),
        )
        (candidates,) = are_similar(max_overlap, sum_of_sizes, threshold_pct).nonzero()
        if len(candidates):
            yield left, right_start + candidates


def intersection_sizes(
    shingles: np.ndarray, other_sets: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the exact intersection size of a sorted set with each of ``other_sets``. All sets must be non-empty."""
    flat = np.concatenate(other_sets)
    is_shared = shingles.take(shingles.searchsorted(flat), mode="clip") == flat
    return np.add.reduceat(
        is_shared,
        lengths_to_offsets([len(other) for other in other_sets])[:-1],
        dtype=np.int64,
    )


def are_similar(
    overlap: np.ndarray, sum_of_sizes: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return whether the Jaccard similarity is at least ``threshold_pct`` percent."""
    return 100 * overlap >= threshold_pct * (sum_of_sizes - overlap)


def _fold_bitmap(bits: bytes, width: int) -> bytes:
    """OR-fold a bitmap down to ``width`` bytes, giving the signature the same set would have at that width."""
    if len(bits) == width:
        return bits
    return np.bitwise_or.reduce(
        np.frombuffer(bits, np.uint8).reshape(-1, width)
    ).tobytes()


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
