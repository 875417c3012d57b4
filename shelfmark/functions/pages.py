"""Column expressions for documentation pages, based on ``file_path``, ``front`` (front matter) and ``html``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rpad,
    size,
    split,
    substring_index,
    transform,
    translate,
    try_element_at,
    unix_seconds,
    url_decode,
    when,
)

from shelfmark.functions.columns import null_if_empty, empty_if_null
from shelfmark.functions.text import SPACE, strip_space

DESCRIPTION_LENGTH = 150

_OPENING_SENTENCES = (
    rf"(?s)\A(?!\.)(?>{SPACE}+|.){{0,{DESCRIPTION_LENGTH - 1}}}[^.]*+\."
)
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)?\z"
_ATTRIBUTE = r"""[^\s=>]++(?:\s*+=\s*+(?>"[^"]*+"|'[^']*+'|[^\s>]*+))?+\s*+"""
_HREF = rf'(?i)<a\s++(?:{_ATTRIBUTE})*?href\s*+=\s*+"([^"]*+)"'
_ANCHOR_OR_EXTERNAL_LINK = r"\A(#|[A-Za-z][A-Za-z0-9+.-]*+:)"
# Match one percent-encoded character in well-formed UTF-8 (RFC 3629).
_CONTINUATION_BYTE = "(?:%[89AB][0-9A-F])"
_ESCAPED_CHARACTER = (
    f"%[0-7][0-9A-F]|%(?:C[2-9A-F]|D[0-9A-F]){_CONTINUATION_BYTE}"
    f"|%(?!E0%[89]|ED%[AB])E[0-9A-F]{_CONTINUATION_BYTE}{{2}}|%(?!F0%8|F4%[9AB])F[0-4]{_CONTINUATION_BYTE}{{3}}"
)
_UP_TO_STRAY_PERCENT = rf"(?i)\G((?:[^%]|{_ESCAPED_CHARACTER})*+)%"


def is_published() -> Column:
    """Return true unless the page is marked as a draft."""
    return expr("front.draft IS NOT TRUE")


def slug(path: Column) -> Column:
    """Convert a path to a URL slug: strip '.md', replace whitespace, '%' and '?', and map '_index' to 'index'."""
    slug_path = regexp_replace(_strip_md_extension(path), r"(?<![^/])_index\z", "index")
    for char, replacement in (("%", "-percent"), ("?", "-q")):
        slug_path = replace(slug_path, lit(char), lit(replacement))
    return regexp_replace(slug_path, SPACE, "-")


def last_segment(path: Column) -> Column:
    """Return the last path segment, or the whole path if it has no '/'."""
    return substring_index(path, "/", -1)


def parent(path: Column) -> Column:
    """Return the parent path, or null if the path has no '/'."""
    return when(path.contains("/"), regexp_replace(path, r"/[^/]*+\z", ""))


def resolve_relative_path(base_dir: Column, path: Column) -> Column:
    """Resolve a path relative to ``base_dir`` (null for the root). Any '..' that escapes the root is preserved."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        should_pop = (segment == "..") & (try_element_at(acc, lit(-1)) != "..")
        return (
            when(segment.isin("", "."), acc)
            .when(should_pop, F.slice(acc, 1, size(acc) - 1))
            .otherwise(concat(acc, array(segment)))
        )

    segments = split(concat_ws("/", base_dir, path), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )


def title() -> Column:
    """Return the front matter title, falling back to the file name without '.md'."""
    return coalesce("front.title", _strip_md_extension(last_segment(col("file_path"))))


def extract_page_text() -> Column:
    """Strip HTML tags from the page body without decoding entities."""
    return regexp_replace(empty_if_null(col("html")), "<[^>]*+>", "")


def description(text: Column) -> Column:
    """Extract complete leading sentences until they reach 150 characters, stopping early at an empty sentence.

    Uses ``front.description``, falling back to the page ``text``. Consecutive whitespace is collapsed to a single
    space and counts as one character.
    """
    source = concat(coalesce("front.description", text), lit(".."))
    sentences = concat(substring_index(source, "..", 1), lit("."))
    return regexp_replace(
        regexp_extract(sentences, _OPENING_SENTENCES, 0), f"{SPACE}+", " "
    )


def created(build_time: Column) -> Column:
    """Return the creation timestamp from the front matter, falling back to the file's creation time."""
    return _resolve_timestamp(["front.created"], col("file_created"), build_time)


def modified(build_time: Column) -> Column:
    """Return the last-modified timestamp from the front matter, falling back to the file's modification time."""
    return _resolve_timestamp(
        ["front.lastmod", "front.updated"], col("file_modified"), build_time
    )


def published(build_time: Column) -> Column:
    """Return the publication timestamp from the front matter, falling back to the build time."""
    return _resolve_timestamp(["front.published"], build_time, build_time)


def extract_page_tags() -> Column:
    """Return distinct, normalized tags from ``front.tag`` if it is non-empty, otherwise from ``front.tags``."""

    def clean_tag(tag: Column) -> Column:
        return translate(
            regexp_replace(lower(empty_if_null(tag)), r"[^\p{L}\p{M}\p{Nd} _/-]", ""),
            " ",
            "-",
        )

    tags = transform(split(null_if_empty(col("front.tag")), ","), strip_space)
    return array_distinct(
        array_remove(transform(coalesce(tags, "front.tags", array()), clean_tag), "")
    )


def with_parent_tags(tags: Column) -> Column:
    """Add the ancestors of each hierarchical tag, such as 'a' for 'a/b', and deduplicate the result."""

    def expand_hierarchy(tag: Column) -> Column:
        parts = split(tag, "/")
        return transform(
            parts, lambda _, depth: array_join(F.slice(parts, 1, depth + 1), "/")
        )

    return array_distinct(array_remove(flatten(transform(tags, expand_hierarchy)), ""))


def extract_hrefs() -> Column:
    """Extract double-quoted ``href`` values from the ``a`` tags in the page body."""
    return regexp_extract_all("html", lit(_HREF), 1)


def is_internal(href: Column) -> Column:
    """Check whether a link targets a page on this site rather than an anchor or an external URL."""
    return ~href.rlike(_ANCHOR_OR_EXTERNAL_LINK)


def parse_link_path(href: Column) -> Column:
    """Return a link's URL-decoded path without the fragment, appending 'index' for directory links."""
    escaped = replace(
        regexp_replace(href, _UP_TO_STRAY_PERCENT, "$1%25"), lit("+"), lit("%2B")
    )
    return regexp_replace(
        substring_index(url_decode(escaped), "#", 1), r"(?<![^/])\z", "index"
    )


def normalize_path(path: Column) -> Column:
    """Remove empty, '.' and '..' segments from a path."""
    return array_join(
        array_remove(array_remove(array_remove(split(path, "/"), ""), "."), ".."), "/"
    )


def _strip_md_extension(path: Column) -> Column:
    return regexp_replace(path, r"\.md\z", "")


def _resolve_timestamp(
    fields: list[str], fallback: Column, build_time: Column
) -> Column:
    """Parse the first non-empty field, or use ``fallback``. Invalid dates and the Unix epoch yield ``build_time``."""
    raw_value = coalesce(*(null_if_empty(col(field)) for field in fields))
    timestamp = when(
        raw_value.rlike(_ISO_DATE),
        rpad(raw_value, 20, "T00:00:00Z").try_cast("timestamp"),
    )
    return (
        when(raw_value.isNull(), fallback)
        .when(unix_seconds(timestamp) != 0, timestamp)
        .otherwise(build_time)
    )
