"""Test visible-text extraction and layout on synthetic HTML, much of it deliberately malformed."""

import re
import time
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.html_text import render_page, with_visible_text

CASES = {
    "white space": (" a \n\t<b>b</b> <i> c</i>d&nbsp;&nbsp;e ", "a b cd  e"),
    "references": ("&lt;&amp;&eacute;&#x41;&#66;&copy 1 < 2", "<&éAB© 1 < 2"),
    "overlong reference": ("&#" + "9" * 5000, "\ufffd"),
    "blocks": (
        "<h1>T</h1><p>a</p><div>b</div><div><div>c</div></div>d",
        "T\n\na\n\nb\nc\nd",
    ),
    "breaks": ("<br>a<br>b<br><br>c</br>d<hr>e", "a\nb\n\nc\nd\n\ne"),
    "implied paragraphs": ("<p><b>a<br><p>b<div>c</div></p>d", "a\n\nb\n\nc\n\nd"),
    "implied headings": ("<h1 hidden>a<h2>b</h3>c", "b\n\nc"),
    "stray end tags": ("<span><div>a</span>b</div></li></table></body>c", "ab\nc"),
    "nested lists": (
        "<ul><li>a<ol><li>b<li>c<br>d</ol><li>e</ul>f",
        "- a\n  1. b\n  2. c\n     d\n- e\n\nf",
    ),
    "numbering": (
        "<ol start=9><li>a<li hidden>x<li>b<li value=20>c<li>d",
        "9. a\n10. b\n20. c\n21. d",
    ),
    "counting down": ("<ol reversed><li>a<li hidden>x<li>b<li>c", "3. a\n2. b\n1. c"),
    "letters": ("<ol type=a start=26><li>x<li>y<li value=0>z", "z. x\naa. y\n0. z"),
    "roman numerals": ("<ol type=I start=4><li>a<li value=1994>b", "IV. a\nMCMXCIV. b"),
    "empty items": ("<ul><li><li><ul><li>a</ul></ul>b", "- - a\n\nb"),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>q<br>r",
        "a\n  b\nc\n\n  q\n  r",
    ),
    "preformatted": (
        "a<pre>\n b  <i>c  d</i>\n\ne</pre>f  g",
        "a\n\n b  c  d\n\ne\n\nf g",
    ),
    "raw text": (
        "<script>s='</p>x<!--'</SCRIPT >a<style>p{}</style><textarea><b>&amp;",
        "a\n<b>&",
    ),
    "comments": ("<!DOCTYPE html>a<!-- <p>x -->b<!-->c<?x y?>d<!-- open", "abcd"),
    "quoted brackets": ("<a title='x>y' b=\"hidden>\">a</a><img alt=x><b c='", "a"),
    "hidden": (
        "<p hidden>x<p>a<span style='color:red; DISPLAY: none'>x<b>y</b></span>b",
        "ab",
    ),
    "unseen tags": (
        "<template><p>x</template><noscript>x</noscript><dialog>x</dialog>a",
        "a",
    ),
    "visibility": (
        "<p style='visibility:hidden'>x<b style='visibility:visible'>a</b>y</p>",
        "a",
    ),
    "display": (
        "<div style='display:inline'>a</div>b<i style='display:block'>c</i>",
        "ab\nc",
    ),
    "drawings": ("<svg><title/><path hidden/><text>a</text></svg>b", "ab"),
    "table": (
        "<table><th>Name<th>N<tr><td>a<td>100<td>z</table>",
        "Name  N\na     100  z",
    ),
    "wide letters": (
        "<table><tr><td>漢字<td>a<tr><td>e\u0301<td>b",
        "漢字  a\ne\u0301     b",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>dd<td>e<tr><td colspan=2>f<td>g",
        "a  b   c\n   dd  e\nf      g",
    ),
    "tall cells": (
        "<table><tr><td>a<br>bbb<td><table><td>c<td>d<tr><td>e</table><tr><td><td>f",
        "a    c  d\nbbb  e\n     f",
    ),
    "strays": (
        "<table>s<caption>c</caption><tr hidden><td>x<tr><td>a</table>",
        "s\nc\na",
    ),
    "overlong cell": (
        f"<table><td>{'w' * 70}<td>a<tr><td>b<td>c",
        f"{'w' * 70}  a\nb{' ' * 61}c",
    ),
}
STYLED_HTML = (
    "<p id=top class='note wide:show'>a <b>b</b></p><div class=note>c</div><i>d</i>"
)
STYLESHEET_CASES = {
    "class": ("<style>.note { color: red; DISPLAY: none }</style>", "d"),
    "tag and id": ("<style>@import 'x'; I, #top{display:none}</style>", "c"),
    "tag with class": (
        "<style>div.note{display:none} .Note{display:none}</style>",
        "abd",
    ),
    "later rule": (
        "<style>i{display:none}</style><style>i{display:inline}</style>",
        "abcd",
    ),
    "specificity": ("<style>#top{display:block} .note{display:none}</style>", "abd"),
    "important": (
        "<style>p{display:none !important} #top{display:block}</style>",
        "cd",
    ),
    "inherited": ("<style>p{visibility:hidden} b{visibility:visible}</style>", "bcd"),
    "comment": (
        "<style>/* p{display:none} */ i{display:/**/none} /* b{</style>",
        "abc",
    ),
    "other media": ("<style media=print>p{display:none}</style>", "abcd"),
    "conditions": (
        "<style>@media print{p{display:none}} i{display:none}</style>",
        "abc",
    ),
    "complex selectors": (
        "<style>div b, :is(a, p, :not(i)), []{display:none}</style>",
        "abcd",
    ),
    "might be shown": (
        "<style>.note{display:none} main > p:hover{display:block}</style>",
        "abd",
    ),
    "escapes": (
        r"<style>.note{display:none} @media x{.wide\:show{display:flex}}</style>",
        "abd",
    ),
    "inert": ("<template><style>p{display:none}</style></template>", "abcd"),
    "broken": ("<style>}} {display:none} p{display:</style>", "abcd"),
}
TAGS = (
    "p div b a li ul ol dd table tr td th tbody caption h1 pre br button option".split()
)


class ReferenceTextParser(HTMLParser):
    """Collect all words after the head element using the standard library's HTML parser."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.words = []
        self.feed(html.partition("</head>")[2])
        self.close()

    def handle_data(self, data: str) -> None:
        self.words += data.split()


@pytest.mark.parametrize("html, expected", CASES.values(), ids=CASES)
def test_rendering(html, expected):
    assert render_page(html)[1] == expected


@pytest.mark.parametrize(
    "sheet, visible", STYLESHEET_CASES.values(), ids=STYLESHEET_CASES
)
def test_stylesheets_remove_only_unambiguously_hidden_text(sheet, visible):
    assert "".join(render_page(sheet + STYLED_HTML)[1].split()) == visible


def test_inline_styles_and_hidden_attribute_override_stylesheets():
    sheet = "<style>b{display:none} p{display:block}</style>"
    assert render_page(f"{sheet}<b style='display:inline'>a</b><p hidden>x")[1] == "a"


def test_many_rules_and_elements_take_linear_time():
    rules = "".join(
        f"p.c{n}{{display:none}} .a.c{n}{{display:none}}" for n in range(1, 20_000)
    )
    elements = "".join(f"<p class='a c{n}'>{n}" for n in range(20_000))
    start_time = time.process_time()
    assert render_page(f"<style>{rules}</style>{elements}")[1] == "0"
    assert time.process_time() - start_time < 20


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.sampled_from(["", "/"]), st.sampled_from(TAGS)), max_size=40)
)
def test_malformed_html_does_not_lose_or_duplicate_text(tags):
    html = "".join(f"<{slash}{tag}>w{n};" for n, (slash, tag) in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+);", render_page(html)[1]))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "tags", ["<div>", "<b>", "<table><td>", "<ul><li>", "<b></i>", "<p><b>"]
)
def test_deep_nesting_preserves_all_text_in_linear_time(tags):
    start_time = time.process_time()
    assert render_page(f"{tags}x " * 20_000 + "<i hidden>x")[1].count("x") == 20_000
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize("unclosed", ["<font size=2>", "<b>", "<div>", "<div><span>"])
def test_unclosed_wrapper_tags_do_not_affect_layout(unclosed):
    html = (
        "<ol><li>a<ul><li>b</ul></ol><table><tr><td>c<td>d</table><pre>e   f\n  g</pre>"
    )
    assert (
        render_page(unclosed * 5000 + html)[1] == "1. a\n   - b\n\nc  d\n\ne   f\n  g"
    )


def test_preformatted_text_preserves_whitespace_in_deeply_nested_lists():
    assert render_page("<ul><li>" * 500 + "<pre>a   b</pre>")[1].endswith("a   b")


@pytest.mark.parametrize(
    "cell, below", [("<td rowspan=0 colspan=64>x", "<tr><td>y"), ("<td>x", "y<br>")]
)
def test_large_sparse_table_preserves_all_text_in_linear_time_and_space(cell, below):
    html = f"<table><tr>{cell * 5000}{below * 5000}"
    start_time = time.process_time()
    rendered = render_page(html)[1]
    assert rendered.count("x") == rendered.count("y") == 5000
    assert len(rendered) < 30 * len(html) and time.process_time() - start_time < 20


def test_dense_table_is_aligned_regardless_of_width():
    first, second = render_page(f"<table><tr>{'<td>xab' * 1000}<tr>{'<td>x' * 1000}")[
        1
    ].split("\n")
    assert first.replace("ab", "  ").rstrip() == second


def test_handles_edge_case_rows_and_column_name_collisions(table, plan_of):
    page = "<title> A\n&amp; B </title>a"
    long_page = "<p>word " * 50_000
    rows = [
        (1, None, 0, 0),
        (2, "", 0, 0),
        (None, page, 0, 0),
        (None, page, 0, 0),
        (3, long_page, 0, 0),
    ]
    schema = "page_id long, html string, text int, title int"
    rendered = with_visible_text(table(rows, schema))
    assert [(row.title, row.text) for row in rendered.collect()] == [
        *[(None, "")] * 2,
        *[("A & B", "a")] * 2,
        (None, "\n\n".join(["word"] * 50_000)),
    ]
    plan = plan_of(rendered)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert with_visible_text(table([], schema)).isEmpty()


def test_sample_pages_preserve_all_words_in_order(spark, sample_dir):
    text_by_page_id = {
        row.page_id: row.text for row in queries.page_texts(spark, sample_dir).collect()
    }
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        without_bullets = re.sub("(?m)^- ", "", text_by_page_id[page["page_id"]])
        assert without_bullets.split() == ReferenceTextParser(page["html"]).words
