"""Extract the main text of web pages using line-block text density.

Stripping the markup leaves one line per text block, and empty lines at layout boundaries. Text lengths are summed
over a sliding window of lines. The main text starts where that sum reaches a threshold (the *surge*) and ends where it
drops to zero (the *dive*), and the lines between those points are kept.

Markup contributes only through the line lengths: link text is not counted, and lines in a marked article are weighted
higher. Boilerplate tags such as ``nav`` are removed with their content. So are forms and elements whose class suggests
ads, comments and the like, unless they contain the page's densest window even after down-weighting, in which case they
are treated as content wrappers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from shelfmark.functions.arrow import Batches, map_batches
from shelfmark.functions.text import unescape
from shelfmark.llm.corpus import text_or_empty
from shelfmark.llm.words import in_pieces

# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
_LAYOUT_TAGS = set(
    "article aside body center div footer form header hr main nav section".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | set(
    """address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup li menu ol p
    pre summary table tbody td tfoot th thead tr ul""".split()
)
_CLOSED_BY_SIBLING = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Keywords in a class, id or role that mark an element as boilerplate or as the article.
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related share sidebar social sponsor sponsored subscribe""".split()
)
_ARTICLE_NAMES = {
    "article",
    "articlebody",
    "article-body",
    "article-content",
    "entry-content",
    "post-content",
}
_WRAPPER_WORDS = set(
    "article body container content entry layout main page post site wrap wrapper".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

# Per-character weights for marked articles, possible content wrappers, and elements with only boilerplate keywords.
_ARTICLE_WEIGHT = 8
_WRAPPER_WEIGHT = 1 / 4
_FURNITURE_WEIGHT = 1 / 64
_BORDER_LINES = 2

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<unparsed>{"|".join(_RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTES}
             (?:(?<=/)>|.*?(?:</(?P=unparsed)(?=[\s/>])[^>]*+>?|\Z))
           | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(frozen=True)
class LineBlocks:
    """Sliding window size and text density thresholds.

    A window qualifies as main text when it reaches both ``surge_chars`` and ``surge_share`` of the page's densest
    window. The densest window always qualifies.
    """

    window: int = 3
    surge_chars: int = 120
    surge_share: float = 0.25


@dataclass(eq=False, repr=False)
class BoilerplateCandidate:
    """An element that may be boilerplate, with its text weight and its enclosing candidate."""

    weight: float
    outer: BoilerplateCandidate | None


class Line(NamedTuple):
    """A text block with its weighted character count. Empty text marks a layout boundary."""

    text: str
    n_chars: int
    in_article: bool
    suspect: BoilerplateCandidate | None


def extract_main_text(pages: DataFrame, config: LineBlocks = LineBlocks()) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages`` (page_id, url, html).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Null pages and pages without main text produce an empty string. Malformed HTML is parsed on a best-effort basis
    in linear time. Duplicate rows are preserved, empty input returns no rows, and extra columns are ignored
    regardless of their names. No shuffle is required.
    """

    def extract(batches: Batches) -> Batches:
        for batch in in_pieces(batches):
            texts = [main_text(html, config) for html in batch["text"].to_pylist()]
            yield batch.set_column(2, "text", pa.array(texts, pa.string()))

    normalized_pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        text_or_empty("html").alias("text"),
    )
    return map_batches(normalized_pages, extract, normalized_pages.schema).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def main_text(html: str, config: LineBlocks = LineBlocks()) -> str:
    """Extract the main text of one page, from its first dense region through its last."""
    lines = _LineExtractor().lines(html)
    allowed_candidates = {None, *_find_content_wrappers(lines, config)}
    lines = [
        line
        for line in lines
        if line.suspect in allowed_candidates or not (line.text or line.in_article)
    ]
    start, end = surge_and_dive([line.n_chars for line in lines], config)
    return "\n".join(line.text for line in lines[start:end] if line.n_chars)


def surge_and_dive(lengths: list[int], config: LineBlocks) -> tuple[int, int]:
    """Return the half-open line range spanning all runs of non-empty windows that reach the density threshold."""
    sums = _window_sums(lengths, config.window)
    peak = max(sums, default=0)
    threshold = max(min(config.surge_chars, peak), config.surge_share * peak)
    runs = (
        list(run)
        for has_text, run in groupby(range(len(sums)), lambda i: sums[i] > 0)
        if has_text
    )
    dense_runs = [run for run in runs if max(sums[run[0] : run[-1] + 1]) >= threshold]
    return (dense_runs[0][0], dense_runs[-1][-1] + 1) if dense_runs else (0, 0)


def _window_sums(lengths: list[float], window_size: int) -> list[float]:
    prefix_sums = list(accumulate([*lengths, *[0] * window_size], initial=0))
    return [prefix_sums[i + window_size] - prefix_sums[i] for i in range(len(lengths))]


def _find_content_wrappers(
    lines: list[Line], config: LineBlocks
) -> Iterator[BoilerplateCandidate]:
    """Yield the boilerplate candidates that enclose the longest line of the densest window.

    A single ad on an otherwise empty page does not qualify.
    """
    lengths = [
        line.n_chars * line.suspect.weight if line.suspect else line.n_chars
        for line in lines
    ]
    sums = _window_sums(lengths, config.window)
    if peak := max(sums, default=0):
        start = sums.index(peak)
        candidate = lines[
            lengths.index(max(lengths[start : start + config.window]), start)
        ].suspect
        if candidate and (
            candidate.weight > _FURNITURE_WEIGHT
            or peak >= config.surge_share * config.surge_chars
        ):
            while candidate:
                yield candidate
                candidate = candidate.outer


class _Element(NamedTuple):
    """Parser state for an open element, including state inherited from its ancestors."""

    tag: str = ""
    block: str = ""
    in_furniture: bool = False
    in_article: bool = False
    in_link: bool = False
    suspect: BoilerplateCandidate | None = None


class _LineExtractor:
    """Parses a single HTML page into lines."""

    def __init__(self) -> None:
        self._lines: list[Line] = []
        self._open = [_Element()]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._n_linked = 0
        self._after_heading = False

    def lines(self, html: str) -> list[Line]:
        offset = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > offset:
                self._add_text(html[offset : markup.start()])
            offset = markup.end()
            if markup["closing"]:
                self._close(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
        self._add_text(html[offset:])
        self._end_line()
        return self._lines

    def _add_text(self, raw_text: str) -> None:
        if not self._open[-1].in_furniture:
            self._pieces.append(unescape(raw_text))
            if self._open[-1].in_link:
                self._n_linked += len(" ".join(self._pieces[-1].split()))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            if tag != "br" and self._open[-1].block == "p":
                self._close("p")
            if self._open[-1].block in _CLOSED_BY_SIBLING.get(tag, ()):
                self._close(self._open[-1].block)
            self._end_line(tag in _LAYOUT_TAGS)
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            return
        parent = self._open[-1]
        weight, is_article, is_link = _classify_element(
            tag, attributes, parent.in_article
        )
        # Reset the boilerplate state: an ancestor of <main> is either not boilerplate or was left unclosed by mistake.
        if tag == "main":
            parent = parent._replace(in_furniture=False, suspect=None)
        parent_candidate = parent.suspect
        self._open.append(
            _Element(
                tag,
                tag if tag in _BLOCK_TAGS else parent.block,
                weight == 0 or parent.in_furniture,
                is_article or parent.in_article,
                is_link or parent.in_link,
                (
                    BoilerplateCandidate(
                        weight * (parent_candidate.weight if parent_candidate else 1),
                        parent_candidate,
                    )
                    if weight < 1
                    else parent_candidate
                ),
            )
        )
        self._n_open[tag] += 1
        if is_article and not parent.in_article:
            self._mark_border()

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._n_open[tag]:
            was_in_article = self._open[-1].in_article
            while (closed_tag := self._open.pop().tag) != tag:
                self._n_open[closed_tag] -= 1
            self._n_open[tag] -= 1
            if tag in _LAYOUT_TAGS:
                self._end_line(layout_changes=True)
            if was_in_article and not self._open[-1].in_article:
                self._mark_border()

    def _mark_border(self) -> None:
        """The border of a marked article counts as several changes of layout."""
        self._lines += [Line("", 0, False, None)] * _BORDER_LINES

    def _end_line(self, layout_changes: bool = False) -> None:
        _, block, _, in_article, _, candidate = self._open[-1]
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            # Treat a line with high link density as navigation, unless it is an article heading or paragraph.
            n_plain = (
                len(text)
                if in_article and (block == "p" or block in _HEADING_TAGS)
                else len(text) - self._n_linked
            )
            if text:
                n_chars = (
                    n_plain * (_ARTICLE_WEIGHT if in_article else 1)
                    if 3 * n_plain > len(text)
                    else 0
                )
                self._lines.append(Line(text, n_chars, in_article, candidate))
                self._after_heading = in_article and block in _HEADING_TAGS
            self._pieces, self._n_linked = [], 0
        # Keep an article heading with the content that follows it, regardless of nesting.
        self._after_heading &= in_article
        if layout_changes and not self._after_heading:
            self._lines.append(Line("", 0, in_article, candidate))


@lru_cache(maxsize=1024)
def _classify_element(
    tag: str, attributes: str, in_article: bool
) -> tuple[float, bool, bool]:
    """Return ``(weight, is_article, is_link)`` for an element. A weight of 0 means definite boilerplate.

    A header inside an article is kept because it contains the title.
    """
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    is_article = (
        tag in ("article", "main")
        or tag in _LAYOUT_TAGS
        and (attrs.get("role") == "main" or not _ARTICLE_NAMES.isdisjoint(names))
    )
    # Ignore names on these tags: heading ids derive from the heading text, and page classes describe the whole page.
    relevant_names = [] if re.fullmatch("html|body|main|h[1-6]", tag) else names
    words = {
        word
        for name in relevant_names
        if not name.startswith(_MODIFIER_PREFIXES)
        for word in re.split("[^a-z]", name)
    }
    boilerplate_markers = (words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS) - (
        {"header"} if in_article else set()
    )
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    if (
        is_hidden
        or boilerplate_markers
        and (tag not in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS - {"form"})
    ):
        weight = 0
    elif boilerplate_markers:
        weight = (
            _WRAPPER_WEIGHT
            if is_article or boilerplate_markers == {"form"} or words & _WRAPPER_WORDS
            else _FURNITURE_WEIGHT
        )
    else:
        weight = 1
    return weight, is_article, tag == "a" and "href" in attrs
