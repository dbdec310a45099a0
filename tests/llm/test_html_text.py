"""Tests for article extraction on synthetic HTML pages with varied layouts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmill.llm.html_text import extract_main_text, extract_page_text
from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows

ONE, TWO, THREE, NOISE = (
    f"{generate_text(n, 12)}, {generate_text(-n, 12)}." for n in range(1, 5)
)
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>Short</p><p>{THREE}</p>"
ARTICLE_HTML = f"<h1>Title</h1>{BODY}"
LINKS = "".join(
    f'<li><a href="/{n}">{generate_text(n, 20)}, more, and more</a></li>'
    for n in range(9)
)
BOILERPLATE_HTML = f"<p>{NOISE}</p>" * 12
MARKUP_FRAGMENTS = "< > </ <! <![ <!-- <? &# &#x ; p a li td article nav script svg html / = ' 9 ,".split()

LAYOUTS = {
    "semantic": f"<header>{NOISE}</header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article><aside>{BOILERPLATE_HTML}</aside><footer>c",
    "named": f'<div id="topMenu">{NOISE}</div><div class="post">{ARTICLE_HTML}</div><div class="comment-list">{BOILERPLATE_HTML}</div>',
    "nameless": f"<div><ul>{LINKS}</ul></div><div><div>{ARTICLE_HTML}</div></div><div>All rights reserved.</div>",
    "bare": f"<head><title>{NOISE}</title><style>p{{}}</style><script>a='<p>{NOISE}</p>'</script></head>{ARTICLE_HTML}",
    "flat": f'<div class="sidebar-layout"><main><ul>{LINKS}</ul>{ARTICLE_HTML}<div><a href="/2">Next page</a></div></main>',
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td>Page 1</table>",
    "split": f"<h1>Title</h1><div><p>{ONE}<p>{TWO}<p>Short</div><div class=ad>{NOISE}</div><div><p>{THREE}</div>",
    "sections": f"<article><header><h1>Title</h1></header><section><p>{ONE}<p>{TWO}</section>Short<div>{THREE}</div>",
    "interrupted": (
        f'<main class="has-sidebar"><h1>Title</h1><p>{ONE}<span class="ad"><span>a</span>d</span></p><!-- {NOISE} -->'
        f"<form><p>{NOISE}<button>Go</button></form><p>{TWO}</p><p hidden>{NOISE}</p><ul><li>Short</ul>"
        f'<div role="alert">{NOISE}</div><blockquote>{THREE}</blockquote><section id="comments">{BOILERPLATE_HTML}</section></main>'
    ),
    "unclosed": f"<article><h1>Title<p><b>{ONE}<br><p>{TWO}</i></div><p>Short<p>{THREE}<a href='/cut",
    "in a form": f"<form><div class=menu>{NOISE}</div><div>{ARTICLE_HTML}</div><div class=comments>{BOILERPLATE_HTML}</div></form>",
    "misnamed wrapper": f"<div class=content-sidebar-wrap><div>{ARTICLE_HTML}</div><div class=sidebar>{BOILERPLATE_HTML}</div></div>",
    "misnamed article": f"<header><h1>Site</h1></header><article class='post comments-open'>{ARTICLE_HTML}</article>Thanks",
    "behind a dialog": f"<div aria-hidden=true><article>{ARTICLE_HTML}</article></div><dialog><h1>Hello</h1>{BOILERPLATE_HTML}</dialog>",
    "header in main": f"<main><header><h1>Title</h1></header>{BODY}</main>",
    "named header": f"<div class=main-header>Site</div><div class=entry-header><h1>Title</h1></div><div>{BODY}</div>",
    "nameless site title": f"<div><h1>Site</h1></div><div>{ARTICLE_HTML}</div>",
    "nameless comments": f"<div>{ARTICLE_HTML}</div><div><h3>Comments</h3><div>{BOILERPLATE_HTML}</div></div>",
    "inner comments": f"<article>{ARTICLE_HTML}<section><h2>12 responses</h2><article>{BOILERPLATE_HTML}</article></section></article>",
    "unclosed link": f"<div><a href=/>Home</div><div>{ARTICLE_HTML}</div>",
    "unclosed anchor": f"<div><a name=top>{ARTICLE_HTML}</div>",
    "unclosed advert": f"<article><h1>Title</h1><p>{ONE}<span class=ad>Buy<p>{TWO}<p>Short<p>{THREE}</article>",
    "blocks in an advert": f"<article>{ARTICLE_HTML}<ins class=ad><div>Buy</div>{NOISE}</ins></article>",
    "template": f"<template><main>{BOILERPLATE_HTML}</main></template><div>{ARTICLE_HTML}</div>",
    "heading with an id": f"<article><h1 id=social-media>Title</h1>{BODY}</article>",
    "listing": f"<h1>Title</h1><p>{ONE}<p>{TWO}<pre><span class=code-comment>Short</span></pre><p>{THREE}",
}

WITHOUT_ARTICLE = {
    "site header": f"<header><h1>Site</h1>{BOILERPLATE_HTML}</header>",
    "notice": f"<div class=cookie-notice>{BOILERPLATE_HTML}</div>",
    "comments": f"<div id=comments><article>{BOILERPLATE_HTML}</article></div>",
    "sidebar": f"<aside><article>{ARTICLE_HTML}</article></aside>",
    "empty article": f"<article></article><div class=promo>{ARTICLE_HTML}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}"
    assert extract_page_text(page) == "\n\n".join(["Title", ONE, TWO, "Short", THREE])


@pytest.mark.parametrize("layout", WITHOUT_ARTICLE)
def test_boilerplate_only_page_returns_empty_text(layout):
    assert extract_page_text(WITHOUT_ARTICLE[layout]) == ""


def test_drops_notice_even_if_it_contains_the_only_heading():
    page = f"<div class=notice><h1>Hello</h1><p>{NOISE}</div><div>{BODY}</div>"
    assert extract_page_text(page) == "\n\n".join([ONE, TWO, "Short", THREE])


def test_keeps_article_section_titled_comments():
    page = f"<div><h1>Title</h1><p>{ONE}<h2>Comments</h2><p>{TWO}</div>"
    assert extract_page_text(page) == "\n\n".join(["Title", ONE, "Comments", TWO])


def test_handles_html_entities_inline_markup_and_whitespace():
    html = "<p> Fish &amp;amp;\n ch<b>ip</b>s &lt;p&gt; &#233;&#x20AC;&nbsp;5,<br>see <a href=x>this</a> &amp"
    assert extract_page_text(html) == "Fish &amp; chips <p> é€ 5, see this &"


def test_selects_container_by_comma_count_and_link_density():
    plain, with_commas, with_links = (
        f"<div><div><p>{text * 9}</p></div>x</div>"
        for text in ("a b ", "c,d ", "<a>e,f,</a>")
    )
    assert extract_page_text(plain + with_links + with_commas) == ("c,d " * 9).strip()


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_page_text(f"<p>{ONE}" * 20_000) == "\n\n".join([ONE] * 20_000)
    assert (
        extract_page_text("<div><blockquote>" * 20_000 + ONE + "</span>" * 20_000)
        == ONE
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_malformed_markup_does_not_raise(fragments):
    text = extract_page_text("".join(fragments))
    assert text == text.strip()


def test_extracts_text_for_every_row(spark):
    rows = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<ul>{LINKS}</ul>", ""),
        (None, "plain", "plain"),
        *[(4, "<p>a", "a")] * 2,
    ]
    pages_df = with_conflicting_columns(
        table(spark, rows, "page_id bigint, html string, text string")
    ).replace("", "old", "text")
    assert_rows_equal(
        extract_main_text(pages_df).select("page_id", "html", "text"), rows
    )
    assert collect_rows(extract_main_text(pages_df.limit(0))) == []
