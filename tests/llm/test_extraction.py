"""Tests for article extraction and boilerplate removal across page layouts. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from issuetrail.llm.extraction import extract_main_text, extract_page_text
from issuetrail.llm.queries import page_articles
from tests.llm.corpora import random_text, sort_rows, with_conflicting_columns

TITLE = "A title"
FIRST = random_text(1, 90)
SHORT = "Yes."
LAST = random_text(2, 50)
H1 = f"<h1>{TITLE}</h1>"
PARAGRAPHS = f"<p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"
ARTICLE_HTML = H1 + PARAGRAPHS
LINKS_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{i}'>{random_text(i, 3)}</a>" for i in range(8))
    + "</ul>"
)
NOTE = random_text(3, 20)
LONG_COMMENTS_HTML = "".join(
    f"<div><a href='/u'>someone</a><p>{random_text(i, 150)}</p></div>" for i in range(9)
)
SHORT_COMMENTS_HTML = "".join(
    f"<div><a href='/u'>someone</a><p>{random_text(i, 25)}</p></div>" for i in range(3)
)
HTML_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <li> <![ <!-- <h1> x &# <".split()

LAYOUTS = {
    "bare": ARTICLE_HTML,
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section id='comments'>{LONG_COMMENTS_HTML}</section></main><aside><p>{NOTE}</aside><footer>{NOTE}",
    "named divisions": f"<div class='top-menu'>{LINKS_HTML}</div><div id='cookieNotice'>{NOTE}</div>"
    f"<div class='page has-sidebar'><div class='post'>{ARTICLE_HTML}</div>"
    f"<div class='comment-list'>{LONG_COMMENTS_HTML}</div><div class='sidebar'>{NOTE}</div></div>",
    "nameless divisions": f"<div>{LINKS_HTML}</div><div>{NOTE}</div><div><div>{ARTICLE_HTML}</div>"
    f"<div>{SHORT_COMMENTS_HTML}</div><div><p>{NOTE}</p>{LINKS_HTML}</div></div><div>{NOTE}</div>",
    "title apart": f"<div>{LINKS_HTML}</div><div>{H1}<div>{PARAGRAPHS}</div></div><div>{NOTE}</div>",
    "title in a header": f"<article><header>{H1}</header><div>{PARAGRAPHS}</div>"
    f"<footer>{NOTE}</footer></article>",
    "sections": f"<nav>{LINKS_HTML}</nav><div>{H1}<section><p>{FIRST}</section>"
    f"<section><p>{SHORT}</section><div class='ad'>{NOTE}</div><section><p>{LAST}</section></div>",
    "split in parts": f"<div>{LINKS_HTML}</div><div><div class='x1'>{H1}<p>{FIRST}</p></div>"
    f"<div class='x2'><a href='/buy'>{NOTE}</a></div>"
    f"<div class='x1'><p>{SHORT}<p>{LAST}</div></div>",
    "interrupted": f"<article>{H1}<p>{FIRST}<div class='advert'>{NOTE}</div><p>{SHORT}</p>"
    f"<form><p>{NOTE}<input><button>Go</button></form><p>{LAST}</p><div><h3>More</h3>{LINKS_HTML}</div>"
    f"<div hidden>{NOTE}</div><script>let a = '</p>'</script><!-- {NOTE} --></article>",
    "table": f"<table><tr><td colspan=2>{LINKS_HTML}<tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>{NOTE}</table>",
    "within a form": f"<form><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "within a layout": f"<div class='content-sidebar-wrap'><div class='entry-header'>{H1}</div>"
    f"<div>{PARAGRAPHS}</div></div><div class='comments'>{LONG_COMMENTS_HTML}</div>",
    "outweighed": f"<nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><div>{LONG_COMMENTS_HTML}</div>",
    "line breaks": f"<div>{LINKS_HTML}</div><div>{H1}{FIRST}<br><br>{SHORT}<br>\n<br>{LAST}</div>",
    "divisions for paragraphs": f"<nav>{LINKS_HTML}</nav><div>{H1}<div>{FIRST}</div><div>{SHORT}</div>"
    f"<div>{LAST}</div></div><div>{NOTE}</div>",
    "unclosed": f"<title>x</title><DIV>{LINKS_HTML}</DIV><div>{H1}<p><b>{FIRST}<br><p>{SHORT}<p>{LAST}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n\n") == [
        TITLE,
        FIRST,
        SHORT,
        LAST,
    ]


def test_handles_inline_markup_entities_lists_and_tables():
    page = (
        "<article><p> Fish\n&amp; <i>chi</i>ps&#33; See <a href='/'>this</a><br>&lt;now&gt;</p>"
        "<ul><li>one<li>two</ul><table><tr><td>a<td>b</table><blockquote><p>said</blockquote>"
    )
    assert (
        extract_page_text(page)
        == "Fish & chips! See this <now>\n\none\n\ntwo\n\na\n\nb\n\nsaid"
    )


def test_boilerplate_only_page_yields_empty_text():
    assert (
        extract_page_text(
            f"<nav>{LINKS_HTML}</nav><form><p>{NOTE}</form><footer>{NOTE}</footer>"
        )
        == ""
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_returns_string(fragments):
    assert isinstance(extract_page_text("".join(fragments)), str)


def test_handles_edge_case_rows(spark):
    long_html = "<p>word</p>" * 20_000
    nested_html = "<div>" * 20_000 + "deep"
    rows = [(1, None, None), (2, "u", ""), (None, "u", "x"), (None, "u", "x")]
    rows += [(3, "", long_html), (3, "", nested_html)]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, ["page_id", "url", "html"])
    )
    texts = ["", "", "x", "x", "\n\n".join(["word"] * 20_000), "deep"]
    expected = [(*row[:2], text) for row, text in zip(rows, texts)]
    assert sort_rows(extract_main_text(pages).collect()) == sort_rows(expected)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracted_text_matches_article_elements_on_sample(spark, sample):
    expected = []
    for page in pq.read_table(f"{sample}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            html.unescape(re.sub("<.*?>", "", part)) for part in article.split("<p>")
        ]
        text = "\n\n".join(" ".join(block.split()) for block in blocks if block.strip())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sort_rows(page_articles(spark, sample).collect()) == sort_rows(expected)
