"""Cleaning, tokenization and stemming of product text."""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    when,
)

from shelfmark.functions import french
from shelfmark.functions.arrow import apply_arrow_udf, list_offsets
from shelfmark.functions.columns import bind, empty_if_null

SPACE = r"\p{IsWhite_Space}"

# The separators U+001C to U+001F also count as whitespace when adjacent to a number.
_NUMBER = rf"[{SPACE}\x1c-\x1f]?[0-9]+[{SPACE}\x1c-\x1f]?"
# Two or more letters, underscores or numeric characters other than 0-9: the tokens left after removing numbers.
_WORD = r"[\p{L}_[\p{N}&&[^0-9]]]{2,}+"
_MARKUP = r"(?s)<!--.*?-->|<[A-Za-z/][^>]*+>"
_OUTER_SPACE = rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z"
_LONG_DECIMAL_ENTITY = re.compile(r"&#([0-9]{9,})")


def combined_text() -> Column:
    """Concatenate ``designation`` and ``description`` with a space, treating nulls as empty strings."""
    return concat(
        empty_if_null(col("designation")), lit(" "), empty_if_null(col("description"))
    )


def is_non_empty(text: Column) -> Column:
    """Check whether the text is neither null nor empty. Whitespace counts as non-empty."""
    return empty_if_null(text) != ""


def has_text() -> Column:
    """Check whether ``designation`` or ``description`` is non-empty."""
    return is_non_empty(col("designation")) | is_non_empty(col("description"))


def strip_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return regexp_replace(text, _OUTER_SPACE, "")


def remove_numbers(text: Column) -> Column:
    """Replace each run of digits, and up to one whitespace character on each side, with a single space."""
    return regexp_replace(text, _NUMBER, " ")


def strip_html(text: Column) -> Column:
    """Strip HTML tags and comments, join the remaining text with spaces and decode entities once."""
    joined = array_join(array_remove(split(empty_if_null(text), _MARKUP), ""), " ")
    may_contain_entities = text.contains("&")
    decoded = apply_arrow_udf(
        _decode_entities, "string", when(may_contain_entities, joined)
    )
    return strip_space(when(may_contain_entities, decoded).otherwise(joined))


def unescape(text: str) -> str:
    """Decode the HTML entities in a string."""

    def truncate_entity(match: re.Match[str]) -> str:
        """Avoid Python's digit limit for integer parsing; eight digits already exceed the Unicode range."""
        return "&#0" + match[1].lstrip("0")[:8]

    return (
        html.unescape(_LONG_DECIMAL_ENTITY.sub(truncate_entity, text))
        if "&" in text
        else text
    )


def words(text: Column) -> Column:
    """Tokenize text into lowercase words, preserving order. Markup is treated as plain text."""
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def stem(word: Column) -> Column:
    """Return the French stem of a lowercase word."""
    return apply_arrow_udf(_stem_all, "string", word)


def term_counts(text: Column, *, stemmed: bool = True) -> Column:
    """Return a map from each term in the text to its count, computed without a shuffle."""
    if stemmed:
        return apply_arrow_udf(_count_stems, "map<string,int>", words(text))
    return bind(sort_array(words(text)), _count_runs)


def _count_runs(ordered: Column) -> Column:
    def build_count_map(starts: Column) -> Column:
        return map_from_arrays(
            transform(starts, lambda start: get(ordered, start)),
            transform(
                starts,
                lambda start, i: coalesce(get(starts, i + 1), size(ordered)) - start,
            ),
        )

    run_boundaries = transform(
        ordered, lambda word, i: when(~word.eqNullSafe(get(ordered, i - 1)), i)
    )
    return bind(array_compact(run_boundaries), build_count_map)


def _stem_all(lower_case_words: pa.Array) -> pa.Array:
    return pa.array(
        [word and french.stem(word) for word in lower_case_words.to_pylist()],
        pa.string(),
    )


def _count_stems(word_lists: pa.Array) -> pa.Array:
    """Count stems per row, stemming each distinct word in the batch only once."""
    encoded_words = word_lists.flatten().dictionary_encode()
    stems = _stem_all(encoded_words.dictionary).dictionary_encode()
    n_stems = max(len(stems.dictionary), 1)
    row_indices = np.repeat(
        np.arange(len(word_lists)), np.diff(list_offsets(word_lists))
    )
    stem_indices = stems.indices.to_numpy()[encoded_words.indices.to_numpy()]
    pair_keys, counts = np.unique(
        row_indices * n_stems + stem_indices, return_counts=True
    )
    offsets = np.searchsorted(
        pair_keys, np.arange(len(word_lists) + 1) * n_stems
    ).astype(np.int32)
    return pa.MapArray.from_arrays(
        offsets, stems.dictionary.take(pair_keys % n_stems), counts.astype(np.int32)
    )


def _decode_entities(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and unescape(text) for text in texts.to_pylist()], pa.string()
    )
