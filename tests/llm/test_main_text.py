"""Test article extraction on synthetic and supplied HTML pages."""

import html
import re
import time

import pytest

from shelfmark.llm import jobs
from shelfmark.llm.main_text import (
    LineBlocks,
    extract_main_text,
    main_text,
    surge_and_dive,
)
from tests.llm.rows import load, get_physical_plan, generate_text, table
from tests.support.compare import assert_rows

FIRST = generate_text(1, 70)
SECOND = generate_text(2, 50)
OTHER = generate_text(3, 90)
MENU = "".join(f'<li><a href="/{n}">{generate_text(n, 3)}</a>' for n in range(30))

PAGES = {
    "marked article": (
        f"""<title>{OTHER}</title><header>{OTHER}</header><nav>{MENU}</nav><p>{OTHER}</p>
        <article><header><h1>Title</h1></header><p>{FIRST}<div class="ad-slot"><div>Buy</div> now</div><p>End.
        <section id="comments"><article>{OTHER}</article></section></article><aside>{OTHER}</aside><footer>c""",
        f"Title\n{FIRST}\nEnd.",
    ),
    "nothing but lengths to go by": (
        f"""<div>Welcome</div><div><ul>{MENU}</ul></div><div><h2>Title</h2><p>{FIRST}</p><div><div>Between</div></div>
        <p>{SECOND}</p><p>End.</p></div><div><div>All rights reserved</div></div>""",
        f"Title\n{FIRST}\nBetween\n{SECOND}\nEnd.",
    ),
    "classes": (
        f"""<body class="sidebar"><div class="cookie_notice">{OTHER}</div><div class="page has-sidebar"><p>{FIRST}
        <p class=promo>{OTHER}<p>{SECOND}<p hidden>{OTHER}</div><div id='sidebar'>{OTHER}</div>""",
        f"{FIRST}\n{SECOND}",
    ),
    "teasers": (
        f"<article><h1>Title</h1><p>{FIRST}</article><div><article><h3>Read also</h3></article></div>",
        f"Title\n{FIRST}",
    ),
    "form around the page": (
        f"<form>Search<main><p>{FIRST}<form>Name</form></main></form>",
        FIRST,
    ),
    "wrapper named after its sidebar": (
        f"""<div class="content-sidebar-wrap"><article><p>{FIRST}<p>{SECOND}</article>
        <div class="sidebar">{OTHER}</div></div>""",
        f"{FIRST}\n{SECOND}",
    ),
    "article that allows comments": (
        f"""<article class="post comments-open"><p>{SECOND}<div id="comments"><div class="comment-body">{OTHER * 20}""",
        SECOND,
    ),
    "unmarked page in a form": (
        f"<form><div><ul>{MENU}</ul></div><div><p>{FIRST}<p>{SECOND}</div></form>",
        f"{FIRST}\n{SECOND}",
    ),
    "only the teaser is marked": (
        f'<div id="content"><p>{FIRST}<p>{SECOND}</div><article><h3>Read also</h3></article>',
        f"{FIRST}\n{SECOND}",
    ),
    "menu and notice in the main part": (
        f"""<main><ul>{MENU}</ul><div><div><h1><a href="/">Title</a></h1></div></div><div><p>{FIRST}<p>{SECOND}</div>
        <div><div>All rights reserved</div></div></main>""",
        f"Title\n{FIRST}\n{SECOND}",
    ),
    "an advert beside an empty article": (
        f'<div class="ad">{SECOND}</div><article></article>',
        "",
    ),
    "inline markup and white space": (
        "<P>a<B>b</B> <a href='x>y'>c</a>\n\t d&nbsp;&amp;lt; &#233;&#x1F600; 1 < 2<br>next <!-- <p>no --> line",
        "ab c d &lt; é😀 1 < 2\nnext line",
    ),
    "scripts": (
        '<p>a<script>if (1<2) t="</p>"</SCRIPT >b<style>p{}</style><svg><text>no</text></svg>',
        "ab",
    ),
    "lists and tables": (
        "<main><ul><li>a<li class=share>no<li>b</ul><table><tr><td>c<td>d</table>",
        "a\nb\nc\nd",
    ),
    "no markup": ("  just text ", "just text"),
    "only furniture": (f"<nav>{MENU}</nav><ul>{MENU}</ul><footer>{OTHER}</footer>", ""),
    "cut off": (f'<p>{FIRST}<a href="x', FIRST),
    "endless number": (f"a&#{'9' * 5000};b", "a�b"),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(name):
    page, expected = PAGES[name]
    assert main_text(page) == expected


def test_line_block_filter_also_applies_to_pages_with_semantic_markup(monkeypatch):
    monkeypatch.setattr(
        "shelfmark.llm.main_text.surge_and_dive", lambda lengths, _: (0, len(lengths))
    )
    for name in (
        "marked article",
        "only the teaser is marked",
        "menu and notice in the main part",
    ):
        page, expected = PAGES[name]
        assert len(main_text(page)) > len(expected)


def test_content_spans_first_density_rise_to_last_drop():
    lengths = [30, 0, 0, 0, 10, 200, 0, 0, 0, 5, 0, 0, 0, 90, 90, 4, 0, 0, 0, 40]
    start, end = surge_and_dive(lengths, LineBlocks())
    assert [n for n in lengths[start:end] if n] == [10, 200, 5, 90, 90, 4]
    assert (
        surge_and_dive([], LineBlocks())
        == surge_and_dive([0, 0], LineBlocks())
        == (0, 0)
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<div>",
        "</b>",
        "<b><p>",
        "<script ",
        "&",
        "<a b= ",
    ],
)
def test_pathological_markup_parses_in_linear_time(piece):
    start = time.process_time()
    main_text(piece * 50_000)
    assert time.process_time() - start < 5


def test_extracts_articles_from_supplied_pages_without_shuffle(spark, supplied_dir):
    expected = []
    for page_id, url, page in load(supplied_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            page.split("<article>")[1].split("</article>")[0].replace("<b>", ""),
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    articles_df = jobs.extract_articles(spark, supplied_dir)
    assert "Exchange" not in get_physical_plan(articles_df)
    assert_rows(articles_df, expected)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(4, 200_000)
    pages = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<p>😀"),
        (2, "u", "<p>😀"),
        (3, "u", f"<p>{long_text}"),
    ]
    expected = [
        (1, None, "", 0),
        (None, "u", "", 0),
        (2, "u", "😀", 1),
        (2, "u", "😀", 1),
        (3, "u", long_text, len(long_text)),
    ]
    assert_rows(extract_main_text(table(spark, "pages", pages)), expected)
