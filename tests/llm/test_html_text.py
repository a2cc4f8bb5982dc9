"""Tests that HTML text extraction matches browser rendering on synthetic pages, many deliberately malformed."""

from __future__ import annotations

import html
import random
import re

import pytest

from footfall.llm.html_text import extract_text, render
from footfall.llm.queries import page_texts
from tests import by_hand
from tests.compare import sort_nulls_first, rows
from tests.llm.corpus import documents, make_edge_case_rows

PAGES = {
    "<h1>Title</h1><p>One\n  two<p>Three<div>Four</div><div>Five</div>": "Title\n\nOne two\n\nThree\n\nFour\nFive",
    "un<b>bro</b>ken <i> and </i> apart": "unbroken and apart",
    "a<br>b<br><br>c</br>d": "a\nb\n\nc\nd",
    "a</p>b": "a\n\nb",
    "&lt;b&gt; &amp;amp; &copy &#x41; a&nbsp;b 1 < 2": "<b> &amp; © A a b 1 < 2",
    "<pre>\n  a\n\n b</pre>c": "  a\n\n b\n\nc",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li><p>e</ol><li>f</ul>": "* a\n* b\n  9. c\n     d\n\n  10. e\n\n* f",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>quote</blockquote>": "term\n  meaning\nnext\n\n  quote",
    "<table><tr><th>Name<th>N<tr><td>Al<td>1<tr><td><td>22</table>": "Name  N\nAl    1\n      22",
    "<table><td rowspan=2>a<td>b<br>bb<td>c<tr><td colspan=2>dddddddd</table>": "a  b   c\n   bb\n   dddddddd",
    "<table>stray<caption>Cap<tbody><tr><td><table><td>x<td>y</table><td>z</table>": "stray\nCap\nx  y  z",
    "<title>T</title><style>p{}</style><script>'</p><!--'</script><!-- <p>no --><template>no</template>yes": "yes",
    "<p hidden>no<p style='DISPLAY: none'>no<p aria-hidden=true>yes<input type=hidden value=no>": "yes",
    "<ul><li hidden><b>no<li>yes</ul>": "* yes",
    "<div style='visibility:hidden'>no <b style='visibility:visible'>yes</b></div>": "yes",
    "<details><summary>yes</summary>no</details><details open>too</details><dialog>no</dialog>": "yes\ntoo",
    "<style>.x,i{display:none} #y{display:block} @media print{b{display:none}}</style>"
    "<a class='w x'>no</a><i>no</i><a class=x id=y>yes</a><b>too</b>": "yes\ntoo",
    "<a title='a > b' href=x/>link</a><svg><title/><text>!</text></svg>": "link!",
    "<b><p>one</b> two</p>three": "one two\n\nthree",
    "shown<a href='never closed>lost": "shown",
    "<style media=print>p{display:none}</style><p>text": "text",
    "<style media='print, screen'>p{display:none}</style><p>no": "",
    "<template><style>p{display:none}</style></template><p>text": "text",
    "<style>.w{display:none} @media only screen and (min-width: 48em){.w{display:block}}</style><p class=w>yes": "yes",
    "<style>@media (max-width:600px){p{display:none}} @media not print{b{display:none}}</style><p>yes<b>no": "yes",
    "<style>.m .s{display:none}</style><div class=m><p><b class=s>no</b></div><b class=s>yes</b>": "yes",
    "<style>body>.m > B{display:none}</style><div class=m><b>no</b><i><b>yes</b></i></div>": "yes",
    "<style>.a.b,[data-x='1'],:is(i,u,s),a:hover{display:none}</style><u class='b a'>no</u><u data-x=1>no</u>"
    "<u class=a>yes</u> <a>too</a>": "yes too",
    "<body hidden>no": "",
    "": "",
}


@pytest.mark.parametrize("page", PAGES)
def test_rendered_text_matches_browser(page):
    assert render(page)[1] == PAGES[page]


def test_malformed_html_does_not_drop_or_duplicate_visible_words():
    rng = random.Random(1)
    tags = "p div b a ul ol li dl dd table tbody tr td th caption colgroup form h1 pre br select option button".split()
    for _ in range(500):
        page = "".join(
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}> w{n} " for n in range(60)
        )
        assert sorted(map(int, re.findall(r"w(\d+)", render(page)[1]))) == list(
            range(60)
        ), page


@pytest.mark.parametrize(
    "markup",
    ["<div>", "<table><td>", "<ul><li>", "<td>", "<tr><td colspan=999999999>", "</b>"],
)
def test_deep_nesting_preserves_text(markup):
    assert render("<table>" + f"{markup}x " * 5000)[1].count("x") == 5000


@pytest.mark.parametrize("unclosed", ["<font>", "<div>", "<x-{}>"])
def test_rendered_text_is_independent_of_unclosed_tag_depth(unclosed):
    page = "<style>.m .s{display:none}</style><p hidden>no<div class=m><b class=s>no</b></div>"
    page += "<table><tr><td>a<td>b<tr><td>c<td>d</table><ol><li>one<li>two</ol>"
    for depth in (10, 5000):
        assert (
            render("".join(map(unclosed.format, range(depth))) + page)[1]
            == "a  b\nc  d\n\n1. one\n2. two"
        )


def test_svg_title_is_not_used_as_page_title():
    assert render("<svg><title>Icon</title></svg>")[0] is None
    assert render("<svg><title>Icon</title></svg><title>Page</title>")[0] == "Page"


@pytest.mark.parametrize(("columns", "page_width"), [(12, 2000), (200, None)])
def test_wide_table_cells_are_padded_to_column_width(columns, page_width):
    rng = random.Random(columns)
    grid = [["x" * rng.randint(1, 150) for _ in range(columns)] for _ in range(5)]
    widths = [max(map(len, column)) for column in zip(*grid, strict=True)]
    page = "<table>" + "".join("<tr><td>" + "<td>".join(row) for row in grid)
    assert render(page, page_width)[1] == "\n".join(
        "  ".join(map(str.ljust, row, widths)).rstrip() for row in grid
    )
    assert render(page, 40)[1].split() == [cell for row in grid for cell in row]


@pytest.mark.parametrize(
    "fragment", ["<", "<a ", "<!--", "<a b='", "&#9", "9", "<style>{", "<script>"]
)
def test_long_malformed_markup_parses_without_error(fragment):
    assert render("start &#" + fragment * 50_000)[1].startswith("start")


def test_sample_pages_preserve_visible_words_in_order(spark, tiny_dir):
    pages = {row["page_id"]: row["html"] for row in by_hand.table(tiny_dir, "pages")}
    extracted = rows(page_texts(spark, tiny_dir), "page_id", "text")
    assert len(extracted) == len(pages)
    for page_id, text in extracted:
        visible_text = re.sub(
            r"(?s)<head>.*?</head>|<!--.*?-->|<[^>]*>",
            " ",
            pages[page_id].replace("<li>", " * "),
        )
        assert text.split() == html.unescape(visible_text).split()


@pytest.mark.parametrize("pages", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_extracts_text_for_every_input_row(spark, pages):
    df = documents(spark, pages).selectExpr(
        "*", "concat('<title> T </title>', text) AS html"
    )
    expected = [
        (
            (n, None, None)
            if t is None
            else (n, "T", " ".join(t.replace("\0", "").split()))
        )
        for n, t in pages
    ]
    assert rows(extract_text(df), "doc_id", "title", "text") == sort_nulls_first(
        expected
    )
