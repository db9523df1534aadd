"""Tests for main text extraction. All pages are synthetic, many with deliberately malformed HTML."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm.main_text import extract_main_text, extract_page_text
from barloom.runtime.frames import create_small_dataframe
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns

FIRST_PARAGRAPH = "The river rose in spring, and the mill stood still. Nobody expected it; few complained."
SECOND_PARAGRAPH = (
    "By June, however, the wheel turned again. The miller, relieved, went back to work."
)
BODY = f"<h1>The mill</h1><p>{FIRST_PARAGRAPH}</p><h2>Later</h2><p>{SECOND_PARAGRAPH}<p>Yes<ul><li>One<li>Two</ul>"
ARTICLE = f"The mill {FIRST_PARAGRAPH} Later {SECOND_PARAGRAPH} Yes One Two"
BOILERPLATE = (
    "I liked this a lot, really, and I will tell my friends. Thanks, and keep it up! "
    * 3
)
LINKS = "<ul>" + '<li><a href="/x">Another story, just as good.</a></li>' * 9 + "</ul>"

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1><p>{BOILERPLATE}</p></header><nav>{LINKS}</nav><main><article>{BODY}"
        f"<footer>Filed under mills.</footer></article><section id=comments><article><p>{BOILERPLATE}"
        f"</article></section></main><aside><p>{BOILERPLATE}</aside><form><p>{BOILERPLATE}</form>"
    ),
    "named": (
        f"<div class='cookieBanner'>{BOILERPLATE}</div><div class='page has-sidebar'>"
        f"<div class=post>{BODY}<div class=ad>Buy it, now.</div></div>"
        f"<div id=sidebar><p>{BOILERPLATE}</div></div><div role=contentinfo>{BOILERPLATE}</div>"
    ),
    "unnamed": (
        f"<div>{LINKS}</div><div>We use biscuits, sorry.</div><div><div>{BODY}</div>"
        f"<div><p>{BOILERPLATE[:80]}</p></div></div><div><p>All rights reserved.</p></div>"
    ),
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>Buy it, now.<tr><td>Rights reserved.</table>",
    "wrapped in a form": f"<form><nav>{LINKS}</nav><div id=content>{BODY}</div></form>",
    "bare": BODY,
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_without_boilerplate(name):
    head = "<head><title>Site</title><style>p{}</style><script>let a='</p>'</script></head>"
    assert (
        extract_page_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[name]}")
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a<b>b</b>c <a href='>'>d</a>e, f<br>g</p>", "abc de, f g"),
        (
            "<p> 1 &lt; 2\n&amp;&amp;\t3 < 4 &#233;&#x41; &amp;lt;",
            "1 < 2 && 3 < 4 éA &lt;",
        ),
        (
            "<p>a<!-- <p>b -->c<span hidden>d</span><svg><text>e</text></svg></i></p>",
            "ac",
        ),
        (
            "<div class=ad>A long advert, far longer.</div><article><p><b>Hi<p>there",
            "Hi there",
        ),
        (
            "<article><header><h1>Title</h1></header><div><p>Some text.</div>",
            "Title Some text.",
        ),
        ("plain text<p>cut <a hre", "plain text cut"),
        ("<nav>Only a menu</nav><script>never closed", ""),
        (f"&#{'9' * 5000};", "�"),
    ],
    ids=range(8),
)
def test_handles_markup_edge_cases(html, text):
    assert extract_page_text(html) == text


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.sampled_from([*"<>/='x &", "<!--", *LAYOUTS["semantic"].split("><")]))
)
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = extract_page_text("><".join(fragments))
    assert text == " ".join(text.split())


def test_extract_main_text_handles_edge_case_rows(spark):
    text_by_html = {None: "", "": "", "<p>😀": "😀", "<div>" * 30_000 + "deep": "deep"}
    text_by_html[f"<p>{FIRST_PARAGRAPH}" * 20_000] = " ".join(
        [FIRST_PARAGRAPH] * 20_000
    )
    rows = [(page_id, None, html) for page_id, html in enumerate(text_by_html)] + [
        (None, "u", "")
    ] * 2
    pages_df = create_small_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    ).coalesce(2)
    actual = collect_sorted_rows(
        extract_main_text(with_conflicting_columns(pages_df, "text", "n_chars"))
    )
    assert_same_rows(
        actual,
        [
            (n, url, text_by_html[html], len(text_by_html[html]))
            for n, url, html in rows
        ],
    )
