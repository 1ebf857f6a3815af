"""Tests for exact article extraction across page layouts. All pages are synthetic, some malformed."""

import html
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm.main_text import extract_main_text, extract_article_text
from tests.llm.support import create_df_with_extra_columns, generate_words
from tests.support import to_multiset

PAGES_SCHEMA = {
    "page_id": "bigint",
    "url": "string",
    "html": "string",
    "text": "string",
}

RNG = random.Random(1)
BLOCKS = [
    ", ".join(" ".join(generate_words(RNG, 9)) for _ in range(size))
    for size in (4, 2, 5, 3)
]
BLOCKS.insert(2, "Short & <sweet>.")
PARAGRAPHS = [f"<p>{html.escape(block)}</p>" for block in BLOCKS]
BODY = "\n".join(PARAGRAPHS)
OTHER = "<p>" + ", ".join(generate_words(RNG, 60)) + "</p>"
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{w}'>{w}, {w} {w}</a>" for w in generate_words(RNG, 40))
    + "</ul>"
)

LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}
        <footer>Tags</footer></article><aside>{OTHER}</aside></main><footer>{OTHER}</footer>""",
    "classes": f"""<div class=cookie-notice>{OTHER}</div><div id="siteHeader">Site</div>
        <div class="post">{BODY}</div><div class="side sidebar">{OTHER}</div>""",
    "no hints": f"<div>{LINKS}</div><div><div>{BODY}</div></div><div>All rights reserved.</div>",
    "long comments": f"""<div class=entry>{BODY}</div>
        <section id=comments>{f"<article class=comment>{OTHER}</article>" * 20}</section>""",
    "furniture inside": f"""<article>{PARAGRAPHS[0]}<div class="ad-slot">{OTHER}</div>{PARAGRAPHS[1]}{LINKS}{PARAGRAPHS[2]}
        <form><p>Sign up, today</p><input></form>{PARAGRAPHS[3]}<p hidden>No</p>
        <div style="display: none">No</div>{PARAGRAPHS[4]}<button>Share</button></article>""",
    "siblings": f"""<div><div class=part>{PARAGRAPHS[0]}{PARAGRAPHS[1]}</div><div class=promo>{OTHER}</div>
        <div class=part>{PARAGRAPHS[2]}</div><div>{LINKS}</div><div class=other>{PARAGRAPHS[3]}</div>{PARAGRAPHS[4]}</div>""",
    "sections": f"<article><section>{PARAGRAPHS[0]}{PARAGRAPHS[1]}</section>{PARAGRAPHS[2]}<section>{PARAGRAPHS[3]}{PARAGRAPHS[4]}</section>",
    "lists": f"<div><ul><li>{PARAGRAPHS[0]}<li>{PARAGRAPHS[1]}</ul>{PARAGRAPHS[2]}<blockquote>{PARAGRAPHS[3]}</blockquote>{PARAGRAPHS[4]}",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Last changed in May</table>",
    "line breaks": "<div>"
    + "<br>\n<BR/>".join(map(html.escape, BLOCKS))
    + f"</div>{LINKS}",
    "unclosed": "<div class=ad>Buy</div><div>"
    + BODY.replace("</p>", "").replace("<p>", "<P><b>"),
    "scripts": f"""<title>A < B</title><style>p>a{{}}</style>
        <script>x="</p><p>{"a, " * 99}"</SCRIPT >
        <!-- <p>old, old</p> --><div title="a > b" data-x='<p>'>{BODY}</div><script>cut off""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = (
        f"<!DOCTYPE html><html><head><meta charset=utf-8></head><body>{LAYOUTS[layout]}"
    )
    assert extract_article_text(page).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    "page",
    [
        f"<article><header><h1>Title</h1><p>By me</p></header>{BODY}</article><div>{OTHER}</div>",
        f"<form><div class='page has-sidebar'><main><h1>Title</h1>{BODY}</main></div></form>",
        f"<div><h1>Title</h1><div class=story>{BODY}</div></div>",
        f"<h1>Title</h1><div class='post-content with-ads'>{BODY}</div><p class=ad-content>Buy",
        f"<div class=a><h1>Title</h1>{BODY}</div><div class=b>{f'<div>{PARAGRAPHS[0]}</div>' * 3}</div>",
    ],
)
def test_article_includes_headline(page):
    assert extract_article_text(page).split("\n\n") == ["Title", *BLOCKS]


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = "<p> a&amp;lt;b &#233;&#x1F3B5;\n\t<i>it</i>alic<br>next&nbsp; 1 < 2 <a href=x>link</a> "
    assert extract_article_text(page) == "a&lt;b é🎵 italic next 1 < 2 link"
    assert extract_article_text(f"<p>&#{'0' * 5_000}65; &#{'9' * 5_000};") == "A �"


def test_selects_first_container_when_scores_tie():
    containers = (
        f"<div>x<div class={name}><p>{name}{'a, ' * 30}z</p></div></div>"
        for name in "ab"
    )
    assert extract_article_text("".join(containers)).startswith("aa, ")


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            '<|</|>|p|a|li|td|div|article|h1|br|<!--|=|"|&|,|x| '.split("|")
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = extract_article_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_extracts_full_text_for_every_row(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{OTHER}</nav>", ""),
        (LINKS, ""),
        ("just 🎵", "just 🎵"),
    ]
    cases += [("<div>" * 20_000 + PARAGRAPHS[0], BLOCKS[0])]
    cases += [(PARAGRAPHS[1] * 10_000, "\n\n".join([BLOCKS[1]] * 10_000))]
    rows = [(n or None, None, page, "extra") for n, (page, _) in enumerate(cases)] * 2
    expected = [
        (n or None, None, text, len(text)) for n, (_, text) in enumerate(cases)
    ] * 2
    assert to_multiset(
        extract_main_text(create_df_with_extra_columns(spark, PAGES_SCHEMA, rows))
    ) == to_multiset(expected)
    assert (
        extract_main_text(
            create_df_with_extra_columns(spark, PAGES_SCHEMA, [])
        ).collect()
        == []
    )
