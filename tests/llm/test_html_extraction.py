"""Test main content extraction on synthetic pages and sample pages stripped of semantic markup."""

from __future__ import annotations

import re
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm import html_extraction
from hearthline.llm.html_extraction import TokenWeights, find_best_region, extract
from hearthline.llm.queries import read_table
from tests.llm.support import random_text, table
from tests.support import collect_sorted

ONE = random_text(1, 60)
TWO = random_text(2, 40)
OTHER = random_text(3, 25)
MENU = "<ul>" + '<li><a href="/x">a link</a>' * 8 + "</ul>"
BODY = f"""<h1>A &amp; B</h1><p title="a > b">{ONE}<div class="ad-slot"><p>{OTHER}</p>{MENU}</div>
    <p>In<b>line</b> <a href=x>link</a>,<br>1 < 2&nbsp;&#x263a;<script>x("</p>")</script><p>{TWO}"""
FULL_PAGE_HTML = f"""<!doctype html><title>Title</title><style>p{{}}</style><body class="has-sidebar">
    <header><h1>Site</h1>{MENU}</header><div id=cookieNotice>{OTHER}</div><!-- <p>{OTHER}</p> -->
    %s<section class="comments"><article><p>{ONE} {ONE} {TWO}</article></section>
    <aside><p>{OTHER}</aside><form><label>{OTHER}</label></form><footer>{OTHER}"""
EXPECTED_ARTICLE = f"A & B\n\n{ONE}\n\nInline link, 1 < 2 ☺\n\n{TWO}"


@pytest.fixture(scope="module")
def weights(spark, sample_data) -> TokenWeights:
    return html_extraction.learn_token_weights(
        read_table(spark, sample_data / "sf0.01", "pages")
    )


def extract_article_text(html: str) -> str:
    blocks = re.split("<p>", re.search("<article>(.*)</article>", html, re.DOTALL)[1])
    texts = (
        " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
    )
    return "\n\n".join(filter(None, texts))


@settings(max_examples=200)
@given(st.lists(st.integers(-5, 5), max_size=15))
def test_best_region_is_maximum_sum_subarray(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[find_best_region(scores)]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


def test_learned_weights_are_negative_only_for_tags(weights):
    assert all(
        (weights.score(*key) < 0) == key[1].startswith("<") for key in weights.counts
    )
    assert weights.score("plain", "link") < TokenWeights().score("plain", "link")


@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_removes_boilerplate(weights, element):
    page = FULL_PAGE_HTML % f"<{element}>{BODY}</{element}>"
    assert extract(page, weights) == extract(page, TokenWeights()) == EXPECTED_ARTICLE


def test_extracts_content_by_score_without_semantic_markup(weights):
    parts = (MENU, OTHER, f"{ONE}<br> <br>{TWO}", OTHER + MENU)
    page = "".join(f"<div>{part}</div>" for part in parts)
    assert extract(page, weights) == f"{ONE}\n\n{TWO}"


@pytest.mark.parametrize(
    "content",
    [
        '<form><div class="sidebar-left"><article><h1>%s</h1><p>%s<p>%s</article></div></form>',
        '<div class="x1"><h1>%s</h1><div class="x2">%s</div><div class="x2">%s</div></div>',
        "<div><h1>%s</h1><section><p>%s</section><section><p>%s</section></div>",
        '<div class="row"><div class="col">a teaser</div></div>'
        '<div class="row"><div class="col"><h1>%s</h1><p>%s<p>%s</div></div>',
        "<table><tr><td><a href=/>home</a><td><h1>%s</h1><p>%s<p>%s</table>",
    ],
)
def test_extracts_content_without_descriptive_class_names(weights, content):
    blocks = [random_text("headline", 8), ONE, TWO]
    comments = f'<div class="x3"><b>someone</b><p>{OTHER}</p></div>' * 6
    page = f"<div>{MENU}</div>{content % tuple(blocks)}<div>{comments}</div><div>{OTHER}</div>"
    assert extract(page, weights) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "page",
    [
        "{others}<article>{content}</article><div>{others}</div>",
        "<main><article>{content}<section>{others}</section></article></main>",
        "<article><article>{content}</article>{others}</article>",
        "<div>{content}</div><div>{others}</div>",
    ],
)
def test_excludes_teasers_and_comments_in_article_tags(weights, page):
    blocks = [random_text("headline", 8), ONE, TWO]
    content = "<h1>{}</h1><p>{}<p>{}".format(*blocks)
    comments = f"<article><h3>someone</h3><p>{OTHER}</article>" * 9
    assert extract(
        page.format(content=content, others=comments), weights
    ) == "\n\n".join(blocks)


def test_extracts_held_out_pages_with_and_without_semantic_markup(weights, sample_data):
    pages = pq.read_table(sample_data / "sf0.1" / "pages.parquet")["html"].to_pylist()
    assert all(extract(page, weights) == extract_article_text(page) for page in pages)
    stripped = (
        re.sub(r"<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", page)
        for page in pages
    )
    num_correct = sum(
        extract(html, weights) == extract_article_text(page)
        for html, page in zip(stripped, pages)
    )
    assert num_correct > 0.95 * len(pages)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        pytest.param(f"&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA", id="references"),
        pytest.param(f'<p class="{"a-" * 100_000}">x', "x", id="class"),
        pytest.param("x" + "<a " * 100_000, "x", id="tags"),
        pytest.param("x" + "<!--<script>" * 100_000, "x", id="comments"),
    ],
)
def test_pathological_markup_does_not_crash_or_hang(page, text):
    assert extract(page, TokenWeights()) == text


def test_extract_page_texts_handles_edge_cases(spark):
    long_text = random_text("long", 300_000)
    pages = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<nav>menu"),
        (None, "u", "just text"),
    ]
    pages += [
        (4, "u", "<div>" * 20_000 + long_text + "</i>" * 20_000 + '<a x="'),
        *[(5, "u", "<p>a")] * 2,
    ]
    result_df = html_extraction.extract_page_texts(
        table(spark, "pages", pages).selectExpr("*", "0 AS text")
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, long_text),
        (5, "a"),
        (5, "a"),
        (None, "just text"),
    ]
    assert collect_sorted(result_df, "page_id", "text") == expected
