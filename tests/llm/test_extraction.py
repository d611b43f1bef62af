"""Tests for extracting article text from HTML. All pages are synthetic, and some are intentionally malformed."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyline.llm.extraction import (
    cluster_threshold,
    extract_content_blocks,
    gaussian_smooth,
    extract_main_text,
)
from tests.llm.corpus import random_text
from tests.support import make_df, rows

RNG = random.Random(6)
BLOCKS = [
    "The title",
    "Short start.",
    random_text(RNG, 60),
    random_text(RNG, 25),
    "Yes.",
    random_text(RNG, 90),
    "The end.",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = [f"<p>{text}</p>" for text in BLOCKS[1:]]
BODY = "".join(PARAGRAPHS)
FIRST = "".join(PARAGRAPHS[:3])
SECOND = "".join(PARAGRAPHS[3:])
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENT_TEXTS = [random_text(RNG, 70) for _ in range(4)]
COMMENTS = "".join(f"<div><b>reader</b><p>{text}</p></div>" for text in COMMENT_TEXTS)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{TITLE}{BODY}</article></main>"
    f"<aside><p>{COMMENT_TEXTS[0]}</p></aside><footer>{COMMENT_TEXTS[1]}</footer>",
    "furniture inside the article": f"<article><header>{TITLE}<p>By someone</p></header>{FIRST}"
    f'<div class="adSlot">{COMMENT_TEXTS[0]}</div>{LINKS}{SECOND}<form><label>Your name</label></form>'
    f'<section id="comments"><article>{COMMENTS}</article></section></article>',
    "named boxes": f'<body class="sidebar"><div class="cookie-bar"><p>{COMMENT_TEXTS[0]}</p></div>'
    f'<div class="post has-comments">{TITLE}{BODY}</div><div id="comments">{COMMENTS}</div>',
    "unnamed boxes": f"<div>We use biscuits.</div><div>{LINKS}</div><div><div>{TITLE}{BODY}</div>"
    f"<div><h3>More</h3>{LINKS}</div></div><div><h3>4 opinions</h3>{COMMENTS}</div><div><p>All rights kept.</p></div>",
    "title outside the body": f'<div class="a">{LINKS}</div>{TITLE}<div class="b">{BODY}</div><div>Imprint</div>',
    "sections": f'{LINKS}<div>{TITLE}<div class="s">{FIRST}</div><div class="s">{SECOND}</div></div><p>Imprint</p>',
    "flat": f"{LINKS}<div>Buy now!</div>{TITLE}{BODY}{LINKS}<div>Imprint</div>",
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{BODY}<td>Buy now!<tr><td>Imprint</table>",
    "only divs": f"{LINKS}<div>{TITLE}{BODY.replace('p>', 'div>')}</div><div>Imprint</div>",
    "site name first": f'<div><h1>Site</h1></div><div class="q"><p>{COMMENT_TEXTS[0]}</p></div>{LINKS}'
    f'<div class="r">{TITLE}{FIRST}<div class="s">Buy now!</div>{SECOND}</div>',
    "flat with remarks": f"{LINKS}{TITLE}{BODY}{COMMENTS}{LINKS}<p>Imprint</p>",
    "more remarks than article": f"<div>{TITLE}{BODY}</div><div>{''.join(f'<p>{text}' for text in COMMENT_TEXTS * 3)}</div>",
    "all in a form": f"<form>{LINKS}<div>{TITLE}{BODY}</div><button>Send</button></form>",
    "unclosed tags": f"<nav>{LINKS}</nav><article>{TITLE}{BODY.replace('</p>', '<b><br>')}</article><footer>Imprint",
    "hidden": f'<article>{TITLE}{FIRST}<p hidden>no<div style="display: none">no</div><!-- <p>no</p> -->'
    f'<script>"</p>no"</script><style>p {{}}</style><noscript><p>no</noscript>{SECOND}</article>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        extract_content_blocks(
            f"<!DOCTYPE html><html><head><title>Tab</title></head>{LAYOUTS[layout]}"
        )
        == BLOCKS
    )


def test_selects_short_article_matching_page_title():
    article = f"<div><h2>News</h2><p>{BLOCKS[3]}</div>"
    page = f"<title>News - Site</title>{LINKS}{article}{LINKS}<div><h3>Opinions</h3>{COMMENTS}"
    assert extract_content_blocks(page) == ["News", BLOCKS[3]]


def test_handles_inline_markup_entities_lists_and_tables():
    page = (
        "<article><p> a<b>b</b>\n&amp;lt; &#233;&#x1F600;<br>c <a href=x>link</a></p><ul><li>one<li>two</ul>"
        "<table><tr><td>1<td>2</table><pre>x\n  y</pre></article>"
    )
    assert extract_content_blocks(page) == [
        "ab &lt; é😀 c link",
        "one",
        "two",
        "1",
        "2",
        "x y",
    ]


def test_smoothing_preserves_constant_signal_and_threshold_separates_clusters():
    assert gaussian_smooth(np.full(2, 4.0), 1.0) == pytest.approx([4, 4])
    assert gaussian_smooth(np.eye(9)[4], 1.0)[3:6] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert cluster_threshold(np.array([0.0, 9, 1, 7, 0.5, 8])) == 7


TAGS = "<p> </p> <div> </div> <article> </article> <main> <h1> </h1> <nav> <header> <li> <td> <tr> <svg> </b>".split()
HTML_FRAGMENTS = [
    *TAGS,
    '<div class="s">',
    "<a href>",
    "<p hidden>",
    "<!--",
    "<![",
    "<",
    "word ",
    "text " * 30,
]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_html_yields_non_empty_trimmed_blocks(fragments):
    assert all(
        block and block == " ".join(block.split())
        for block in extract_content_blocks("".join(fragments))
    )


def test_extracts_text_from_edge_case_pages(spark):
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><footer>Imprint</footer>": "",
        "plain text": "plain text",
        "<p>cut off <a href": "cut off",
        '<p>cut off <a href="/ho': "cut off",
        "<p>never closed" + "<!-- x" * 100_000: "never closed",
        "<p>a&#" + "9" * 5000 + ";": "a\N{REPLACEMENT CHARACTER}",
        "<div>" * 20_000 + "deep": "deep",
        "<article>" + "<p>long page</p>" * 50_000: " ".join(["long page"] * 50_000),
        "<article><p>first</p></article><article><p>other</p></article>": "first",
    }
    pages_df = make_df(spark, [(html,) for html in expected_by_html], "html string")
    assert rows(pages_df.select(extract_main_text(col("html")))) == [
        (text,) for text in expected_by_html.values()
    ]
