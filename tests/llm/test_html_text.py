"""Tests for HTML main text extraction. All inline pages and their comments are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import generate_text, read_stored_rows
from tests.support import assert_same_rows
from tillbook.llm import queries
from tillbook.llm.html_text import cluster_threshold, gaussian_smooth, html_to_main_text

BLOCKS = [
    "A title",
    *(
        " ".join(generate_text(n, num_words).split())
        for n, num_words in enumerate((70, 1, 40, 2))
    ),
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
BODY = TITLE + PARAGRAPHS
LINKS = "<ul>" + '<li><a href="/x">Some other page</a></li>' * 8 + "</ul>"
FILLER_HTML = f"<p>{generate_text(9, 400)}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{LINKS}</header><main><article>{BODY}</article>
        <section id="comments"><article>{FILLER_HTML}</article></section></main>
        <aside>{FILLER_HTML}</aside><footer>{FILLER_HTML}</footer>""",
    "named": f"""<div class="cookie-notice">{FILLER_HTML}</div><div id="mainNav">{LINKS}</div>
        <div class="story tag-social">{BODY}</div><div class="reader_comments">{FILLER_HTML}</div>""",
    "article named like furniture": f"""<article class="post social-media">{BODY}</article>
        <div class="comments">{FILLER_HTML}</div>""",
    "unnamed": f"""<div>{LINKS}</div><div>Buy now and save</div><div class="a1">{BODY}</div>
        <div class="b2"><b>Ann</b> <i>today</i><p>Nice one</p><b>Bo</b><p>Thanks</p></div>
        <div>Imprint</div>""",
    "bare": f"{LINKS}{BODY}{LINKS}<div>Imprint</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>Offer<br>of the day<tr><td>Imprint</table>",
    "wrapped in a form": f'<form><div class="sidebar-left">{LINKS}<div>{BODY}</div></div></form>',
    "named body": f'<body class="nav-open">{LINKS}<h2>{BLOCKS[0]}</h2>{PARAGRAPHS}</body>',
    "title outside": f'{LINKS}{TITLE}<div class="share">Share</div><div>{PARAGRAPHS}</div>',
    "interrupted": f"""<article><header>{TITLE}</header><div class="ad">{FILLER_HTML}</div>
        <script>document.write("<p>no</p>")</script><style>p {{}}</style><!-- <p>no</p> -->
        <p hidden>no</p><form><p>Sign up</p><input></form>{PARAGRAPHS}{LINKS}</article>""",
    "teasers": f"<article><p>Teaser</p></article><div>{BODY}</div><article><p>More</p></article>",
    "one teaser": f"<article><p>Teaser</p></article><div>{BODY}</div>",
    "titled teaser": f"<div>{BODY}</div><article><h1>Next</h1><p>Teaser</p></article>",
    "teaser in main": f"<main><p>Teaser</p></main><div>{BODY}</div>",
    "in sections": f"<div>{TITLE}<section>{PARAGRAPHS}</section></div><div>{LINKS}</div>",
    "unclosed": f"<head><title>No</title><nav>{LINKS}</nav><article>{BODY.replace('</p>', '<b>')}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert html_to_main_text(LAYOUTS[layout]).split("\n") == BLOCKS


def test_article_element_breaks_text_density_ties():
    page = (
        "<div><p>plain one<p>plain two</div><article><p>story one<p>story two</article>"
    )
    assert html_to_main_text(page) == "story one\nstory two"


def test_keeps_titled_article_and_longer_following_text():
    page = f"<article>{BODY}</article><div>{PARAGRAPHS * 2}</div>{LINKS}"
    assert html_to_main_text(page).split("\n") == BLOCKS + BLOCKS[1:] * 2


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<p> caf&eacute;&#x21;\n\t&amp;lt; <b>bo</b>ld<br>and&nbsp;<a href=x>linked</a> </p>"
    assert html_to_main_text(page) == "café! &lt; bold and linked"


def test_extracts_lists_blockquotes_and_code_as_blocks():
    page = """<article><h2 id="related-work">Related</h2><ul><li>one<li>two<ul><li>2a</ul></ul>
        <blockquote>said</blockquote><pre>x = 1 <span class="comment"># one</span></pre>end"""
    assert html_to_main_text(page) == "Related\none\ntwo\n2a\nsaid\nx = 1 # one\nend"


@pytest.mark.parametrize(
    "page", ["", " ", "<html></html>", f"<nav>{FILLER_HTML}</nav>", LINKS]
)
def test_page_without_article_returns_empty_text(page):
    assert html_to_main_text(page) == ""


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert (
        html_to_main_text(f"<div>{PARAGRAPHS * 5000}</div>").split("\n")
        == BLOCKS[1:] * 5000
    )
    assert (
        html_to_main_text("<div><span>" * 20_000 + BODY + "</i>" * 20_000).split("\n")
        == BLOCKS
    )


@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>", "".join(LAYOUTS.values())) + list("a<&![")
        )
    )
)
def test_extraction_handles_arbitrary_markup(fragments):
    assert "\n\n" not in html_to_main_text("".join(fragments))


def test_smoothing_spreads_peak_and_threshold_separates_clusters():
    smoothed = gaussian_smooth(np.array([0, 0, 0, 1.0, 0, 0, 0]), 1.0)
    assert smoothed.sum() == pytest.approx(1)
    assert smoothed[2] / smoothed[3] == pytest.approx(np.exp(-0.5))
    assert 2 < cluster_threshold(np.array([0, 1, 2, 9, 10, 16.0])) < 9
    assert cluster_threshold(np.array([9, 10, 16.0])) < 9


def test_query_extracts_article_from_every_sample_page(spark, sample_dir):
    def extract_article(page):
        blocks = page.partition("<article>")[2].partition("</article>")[0].split("<p>")
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = [
        (p["page_id"], p["url"], extract_article(p["html"]))
        for p in read_stored_rows(sample_dir, "pages")
    ]
    assert_same_rows(
        queries.html_extraction(spark, sample_dir), [(*p, len(p[2])) for p in pages]
    )
