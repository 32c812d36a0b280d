from __future__ import annotations

import html
import random
import re
from itertools import chain, repeat, zip_longest

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bracketloom.llm.html_text import extract_text, render
from bracketloom.llm.html_tree import Page
from bracketloom.llm.queries import visible_page_text
from tests.llm.corpora import make_corpus, assert_rows_equal

# All markup here is synthetic test data, and much of it is intentionally malformed.
LAYOUT_CASES = {
    "<h1>Title</h1><p>one<p>two</p><div>a</div><div><div>b</div></div>": "Title\n\none\n\ntwo\n\na\nb",
    "  a \n <b>b</b><i> c </i> d<span>e</span>": "a b c de",
    "a<br>b<br><br>c<br><p>d": "a\nb\n\nc\n\nd",
    "x<pre>\n a  b\n\n  c</pre>y": "x\n\n a  b\n\n  c\n\ny",
    "<p style='white-space: pre-line'>a   b\nc": "a b\nc",
    "&lt;a&gt; &amp;amp; &#233;&#xE9; &copy x&nbsp;&nbsp;y 1 < 2": "<a> &amp; éé © x  y 1 < 2",
    "<ul><li>a<li>b<ul><li>c<br>d</ul><li>e</ul>f": "* a\n* b\n  * c\n    d\n* e\n\nf",
    "<ol start=9><li>a<li hidden>x<li>b<br>c<li value=20>d<li>e</ol>": "9. a\n10. b\n    c\n20. d\n21. e",
    "<ol reversed><li>a<li>b</ol>": "2. a\n1. b",
    "<ol type=a start=26><li>x<li>y<ol type=I start=1994><li>z</ol></ol>": "z. x\naa. y\n    MCMXCIV. z",
    "<ol type=i start=0><li>w<li>x<li type=A>y<li value=4000>z</ol>": "0. w\ni. x\nB. y\n4000. z",
    "<ul style='list-style: inside decimal-leading-zero'><li>a<ul><li>b</ul></ul>": "01. a\n    * b",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>quote</blockquote>": "term\n  meaning\nnext\n\n  quote",
    "<table><tr><th>Name<th>N<tr><td>Jo<td>12<tr><td>Alexandra<td>3": "Name       N\nJo         12\nAlexandra  3",
    "<table><td colspan=2>wide cell<td>z<tr><td>a<td>b<td>c</table>": "wide cell  z\na  b       c",
    "<table><td rowspan=2>tall<td>a<tr><td>b<tr><td>c<td>d</table>": "tall  a\n      b\nc     d",
    "<table><td>a<br>bb<td><table><td>1<td>2<tr><td>3</table></table>": "a   1  2\nbb  3",
    "<table><td>中文<td>x<tr><td>ab<td>y</table>": "中文  x\nab    y",
    "<table><caption>c</caption><tfoot><td>f<tbody><td>b<thead><td>h</table>": "c\nh\nb\nf",
    "<table>stray<tr><td>a</td><b> too</b></tr></table>": "stray too\n\na",
    f"<table><td>{'x' * 90}<td>a<tr><td>y<td>b": f"{'x' * 90}  a\ny{' ' * 91}b",
    "x<i style=display:table-cell>a</i> <i style=display:table-cell>b</i> y": "x\na  b\ny",
    "<div style=display:table><p style=display:table-row>cc<b style=display:table-cell>a</b></p>b</div>": "cc  a\nb",
    "<table style=display:block><td style=display:block>a<td style=display:block>b<td>c": "a  c\nb",
    "<span style='display:block'>a</span>b<div style='display:inline'>c</div>": "a\nbc",
    "<b>a<p>b</b>c</p>d": "a\n\nbc\n\nd",
    "<a title='1 > 0' href=x/y>link</a><img alt=no> <unfinished attribute='": "link",
}
VISIBILITY_CASES = {
    "<title>t</title><style>p{}</style><script>a='</p><!--'</script>seen<!-- <p>no -->": "seen",
    "<p hidden>no<p>seen<template><p>no</template><noscript><div>no</div></noscript>": "seen",
    "<div style='color:red; DISPLAY : none !important'><p style='display:block'>no</div>seen": "seen",
    "<div style='visibility:hidden'>no <b style='visibility:visible'>seen</b></div>": "seen",
    "<details><summary>seen</summary>no</details><dialog>no</dialog>": "seen",
    "<details open><summary>a</summary>b</details><span aria-hidden=true>c</span>": "a\nb\nc",
    "<input type=hidden value=no><input type=submit value=seen>": "seen",
    "<table><tr hidden><td>no<tr><td hidden>no<td>seen</table>": "seen",
    "<svg><defs/><title>no</title><text>seen</text></svg>": "seen",
    "<svg><title/><style/><script/></svg><p>seen": "seen",
    "<svg><title>no</svg>seen": "seen",
    "<svg hidden><path d=x><p>seen": "seen",
    "<svg><text><![CDATA[a>b]]></text></svg><![CDATA[no]]>": "a>b",
    "<svg><style><![CDATA[svg>text{display:none}]]><g/></style><text>no</text></svg>seen": "seen",
    "<svg><foreignObject><script>'<p>no'</script><p>seen</p></foreignObject></svg>": "seen",
    "<body hidden>no": "",
    "seen<script>never closed": "seen",
}
STYLESHEET_CASES = [
    (
        ".ad, #top, ASIDE {color: red; display: none}",
        "<p class='x ad'>no<p id=top>no<aside>no</aside>seen",
        "seen",
    ),
    (
        "p.a.b{display:none}",
        "<p class='b a'>no<p class=a>one<div class='a b'>two</div>",
        "one\n\ntwo",
    ),
    (".Ad{display:none}", "<p class=ad>seen", "seen"),
    ("html body nav b{display:none}", "<nav><i><b>no</b></i></nav><b>seen</b>", "seen"),
    ("nav > b{display:none}", "<nav><b>no</b><i><b>seen</b></i></nav>", "seen"),
    ("div div{display:none}", "<div>seen<div>no</div></div>", "seen"),
    (
        "#a{display:block} .b{display:block} .b{display:none}",
        "<p id=a class=b>seen<p class=b>no",
        "seen",
    ),
    (
        "p{display:none} .b{display:none!important}",
        "<p style=display:block>a<p class=b style=display:block>no",
        "a",
    ),
    (
        "div{visibility:hidden} b{visibility:visible}",
        "<div>no <b>seen</b></div>",
        "seen",
    ),
    (
        "span{display:block} code{white-space:pre}",
        "<span>a</span><code>b  c</code>",
        "a\nb  c",
    ),
    (
        "ul{list-style:none} ol{list-style-type:upper-latin}",
        "<ul><li>a<ol type=i><li>b</ol></ul>",
        "  a\n  A. b",
    ),
    (
        "@media print{p{display:none}} @media screen{b{display:none}}",
        "<p>seen<b>no",
        "seen",
    ),
    ("p{display:none} @media (min-width:48em){p{display:block}}", "<p>seen", "seen"),
    ("@media screen and (max-width: 600px){p{display:none}}", "<p>seen", "seen"),
    (
        "@import 'x'; b{content:'}';display:none} /* p{display:none} */",
        "<p>seen<b>no",
        "seen",
    ),
    (
        "b{display:none} p:hover b{display:inline} p::before{display:none}",
        "<p>seen<b>no",
        "seen",
    ),
    ("p:empty, p[lang], h1 + p, p:not(.a, p){display:none}", "<p>seen", "seen"),
    (".tab:first-child{display:block} .tab{display:none}", "<p class=tab>seen", "seen"),
    ("body{display:none}", "seen", "seen"),
    (
        "",
        "<style media=print>p{display:none}</style><template><style>p{display:none}</style></template><p>a",
        "a",
    ),
    ("}} b{display:none", "seen<b>no", "seen"),
]


def outline(node):
    return (
        node
        if isinstance(node, str)
        else f"{node.tag}({' '.join(map(outline, node.children))})"
    )


@pytest.mark.parametrize(
    ("page", "text"), [*LAYOUT_CASES.items(), *VISIBILITY_CASES.items()]
)
def test_rendering(page, text):
    assert render(page)[1] == text


@pytest.mark.parametrize(("sheet", "body", "text"), STYLESHEET_CASES)
def test_stylesheets_apply_regardless_of_position(sheet, body, text):
    assert (
        render(f"<style>{sheet}</style>{body}")[1]
        == render(f"{body}<style>{sheet}</style>")[1]
        == text
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"{};:,>+*.#()[]'! p", "@media", "/*", "*/", "display:", "block"]
        ),
        max_size=30,
    )
)
def test_tolerates_malformed_css(fragments):
    assert render(f"<style>{''.join(fragments)}</style><p>seen")[1] == "seen"


def test_parser_infers_omitted_tags():
    tree = Page(
        "<p><b>a<p>b<ul><li>c<li>d</ul><table><td>e<td>f<tr><th>g</table></p>"
    ).body
    assert (
        outline(tree)
        == "body(p(b(a)) p(b) ul(li(c) li(d)) table(tbody(tr(td(e) td(f)) tr(th(g)))) p())"
    )


TAGS = "p div b a ul ol li dl dd table tbody caption tr td h1 pre br button select option form body svg".split()


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [""] * 15
        ),
        max_size=40,
    )
)
def test_preserves_all_words_in_tag_soup(fragments):
    page = "".join(fragment or f" w{i} " for i, fragment in enumerate(fragments))
    assert sorted(re.findall(r"w\d+", render(page)[1])) == sorted(
        re.findall(r"w\d+", page)
    )


@settings(deadline=None, max_examples=500)
@given(st.text("<>/!-=\"' &#;abtdx1\n", max_size=40))
def test_tolerates_malformed_html(page):
    assert isinstance(render(page)[1], str)


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "<table><div>", "<p><span></i>"],
)
def test_deep_nesting(opening):
    assert render(f"{opening}w " * 3000)[1].count("w") == 3000


@pytest.mark.parametrize(
    "opening", ["<font>", "<div>", "<table><td>", "<p><button><div>"]
)
def test_deep_nesting_preserves_visibility_and_table_layout(opening):
    inner_html = "<div style=display:none><p>no</div><div class=ad><b>no</b></div><table><td>a<td>b<tr><td>cc<td>d</table>"
    assert (
        render(f"<style>body .ad{{display:none}}</style>{opening * 3000}{inner_html}")[
            1
        ]
        == "a   b\ncc  d"
    )


def generate_random_html(rng, depth, in_list=False):
    """Recursively generate random HTML and its expected text lines, with a blank line for each margin."""
    markup, lines, follows_word = "", [], False
    for _ in range(rng.randint(0, 3)):
        kind = (
            rng.choice(["word", "hidden", "div", "blockquote", "ul", "table"])
            if depth
            else "word"
        )
        if kind == "word":
            word = "w" * rng.choice([1, 2, 5, 100])
            markup += f" <b>{word}</b> "
            lines.append(f"{lines.pop()} {word}" if follows_word else word)
        elif kind == "hidden":
            markup += f"<div {rng.choice(['hidden', 'style=display:none'])}>{generate_random_html(rng, depth - 1)[0]}</div>"
            continue
        elif kind == "table":
            rows = [
                [generate_random_html(rng, depth - 1) for _ in range(2)]
                for _ in range(2)
            ]
            markup += (
                "<table>"
                + "".join(f"<tr><td>{left[0]}<td>{right[0]}" for left, right in rows)
                + "</table>"
            )
            line_pairs = [
                pair
                for row in rows
                for pair in zip_longest(
                    *(normalize_blank_lines(cell[1]) for cell in row), fillvalue=""
                )
            ]
            width = max((len(left) + 2 for left, _ in line_pairs if left), default=0)
            lines += [
                "",
                *((left.ljust(width) + right).rstrip() for left, right in line_pairs),
                "",
            ]
        else:
            inner_html, inner_lines = generate_random_html(
                rng, depth - 1, in_list or kind == "ul"
            )
            markup += f"<{kind}>{'<li>' * (kind == 'ul')}{inner_html}</{kind}>"
            prefixes = chain(
                ["* "] * (kind == "ul"), repeat("" if kind == "div" else "  ")
            )
            margin = [""] * (kind == "blockquote" or (kind == "ul" and not in_list))
            lines += [
                *margin,
                *(line and next(prefixes) + line for line in inner_lines),
                *margin,
            ]
        follows_word = kind == "word"
    return markup, lines


def normalize_blank_lines(lines):
    return re.sub(r"\n{3,}", "\n\n", "\n".join(lines).strip("\n")).splitlines()


def test_random_nested_pages_match_reference_layout():
    for seed in range(400):
        markup, lines = generate_random_html(random.Random(seed), depth=4)
        assert render(markup)[1].splitlines() == normalize_blank_lines(lines), markup


def test_deep_nesting_with_misnested_end_tags():
    assert render(("<b>" * 60 + "<div>w" + "</b>" * 60) * 60)[1].count("w") == 60


def test_oversized_numeric_character_reference_renders_replacement_character():
    assert render("&#" + "9" * 5000 + ";")[1] == "\N{REPLACEMENT CHARACTER}"


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<title> A &amp;\nB </title>"),
        (4, "x"),
        (4, "x"),
        (None, "<p>word" * 200_000),
    ]
    pages_df = make_corpus(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "word": "text"}
    )
    expected = [
        (1, None, ""),
        (2, None, ""),
        (3, "A & B", ""),
        (4, None, "x"),
        (4, None, "x"),
    ]
    assert_rows_equal(
        extract_text(pages_df).collect(),
        [*expected, (None, None, "\n\n".join(["word"] * 200_000))],
    )
    assert extract_text(pages_df.where("false")).collect() == []


def test_sample_report_preserves_all_visible_characters_in_order(spark, sample_dir):
    def strip_formatting(text):
        return re.sub(r"[\s*]", "", text)

    non_visible_pattern = re.compile(
        r"<(title|style|script)>.*?</\1>|<!--.*?-->|<[!/a-zA-Z][^>]*>", re.DOTALL
    )
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = [
        (
            page["page_id"],
            strip_formatting(html.unescape(non_visible_pattern.sub("", page["html"]))),
        )
        for page in pages
    ]
    assert_rows_equal(
        [
            (row.page_id, strip_formatting(row.text))
            for row in visible_page_text(spark, sample_dir).collect()
        ],
        expected,
    )
