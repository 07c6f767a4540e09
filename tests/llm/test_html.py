"""Tests for main-text extraction. The inline HTML pages are synthetic."""

import re
import time
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tableproof.llm.html.extraction import (
    find_best_region,
    extract_main_text,
    extract_page_text,
)
from tableproof.llm.html.weights import FeatureWeights, label_by_markup, learn_weights
from tableproof.llm.plans.sources import extract_page_texts
from tests.llm.corpus import (
    collect_and_check_passthrough,
    create_documents_df,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 60)
NOISE = generate_text(3, 200)


def extract_with_default_weights(html):
    return extract_page_text(html, FeatureWeights().score)


@given(st.lists(st.integers(-5, 5)))
def test_best_region_is_maximum_sum_subarray(scores):
    boundaries = range(len(scores) + 1)
    assert sum(scores[find_best_region(scores)]) == max(
        sum(scores[a:b]) for a in boundaries for b in boundaries
    )


@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_removes_boilerplate_around_and_inside_article(element):
    page = f"""<html><head><title>Site</title><style>p {{}}</style></head><body class="sidebar">
        <header><h1>Site name</h1></header><nav><a href="/a>b">Home</a></nav>
        <div id="cookie-notice">{NOISE}</div><div class="layout has-sidebar">
        <{element}><h1>Title</h1><p>{FIRST}<div class='ad'>Buy now</div><!-- <p>old</p> -->
        <script>write("</p>")</script><p>{SECOND}</p><p>End.</p></{element}>
        <aside>{NOISE}</aside><form><label>Name</label></form><p hidden>{NOISE}</p>
        <section class="comments"><article><p>{NOISE}</p></article></section></div>
        <footer>&copy; Site</footer>"""
    assert extract_with_default_weights(page) == f"Title {FIRST} {SECOND} End."


def test_inline_ads_do_not_truncate_article():
    ad = '<div class="ad"><a href="/buy"><img src="x"><b>Buy</b></a></div>'
    page = f"<article><h1>Title</h1>{ad}<p>{FIRST}</p>{ad}<p>End.</p></article>"
    assert extract_with_default_weights(page) == f"Title {FIRST} End."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<P>un<B>bro</B>ken &amp;amp; &lt;p&gt; &#233;&#x41;</P>",
            "unbroken &amp; <p> éA",
        ),
        ("<p> one\n\t two<br>three<p>four five", "one two three four five"),
        ("no markup, and 1 < 2", "no markup, and 1 < 2"),
        ("</div></b>stray end tags", "stray end tags"),
        ('<p>cut inside a tag <a href="x', "cut inside a tag"),
        ("<p>cut inside a script<script>let a", "cut inside a script"),
        ('<p class="notice">Old news<p>The next paragraph', "The next paragraph"),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_handles_markup_and_character_references(html, text):
    assert extract_with_default_weights(html) == text


@pytest.mark.parametrize(
    "unit", ["<", "<a ", '<a b="', "<!--", "<b>", "</b>", "<script ", "&"]
)
def test_pathological_html_parses_in_linear_time(unit):
    start_time = time.process_time()
    extract_with_default_weights(unit * 50_000)
    assert time.process_time() - start_time < 5


def test_learns_weights_for_layout_without_semantic_names(table):
    def make_labelled_page(seed):
        prefix = (
            f'<div class="x1"><p>{generate_text(seed, 90)}</p></div><div class="y2">'
        )
        content = f"<h2>Hi</h2><div>{generate_text(seed + 1, 30)}</div><div>Bye</div>"
        html = f'{prefix}{content}</div><div class="z3"><p>{generate_text(seed + 2, 90)}</p></div>'
        return html, len(prefix), len(prefix + content)

    schema = "html string, content_start int, content_end int"
    weights = learn_weights(
        table(
            schema, *map(make_labelled_page, range(40)), (None, 0, 1), ("<p>a", None, 1)
        )
    )
    held_out_html = make_labelled_page(100)[0]
    expected = f"Hi {generate_text(101, 30)} Bye"
    assert (
        extract_page_text(held_out_html, weights.score)
        == expected
        != extract_with_default_weights(held_out_html)
    )


def test_labels_single_article_pages_with_code_point_offsets(table):
    ineligible_pages = ["<article></article>" * 2, "<article>", None]
    pages_df = table("html string", "🙂<ARTICLE>é</article>", *ineligible_pages)
    assert [row[1:] for row in label_by_markup(pages_df).collect()] == [(2, 11)]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_text(4, 100_000)
    expected_by_html = {
        None: "",
        "": "",
        "<p> </p>": "",
        f"\ufeff<article><p>{long_text}</p></article>": long_text,
    }
    rows = [(None, html) for html in expected_by_html] * 2
    pages_df = create_documents_df(spark, rows).selectExpr("*", "text AS html")
    weights = learn_weights(label_by_markup(pages_df))
    actual = collect_and_check_passthrough(extract_main_text(pages_df, weights))
    assert (
        len(actual) == 8 and {row.html: row.text for row in actual} == expected_by_html
    )
    empty_df = pages_df.limit(0)
    assert (
        extract_main_text(empty_df, learn_weights(label_by_markup(empty_df))).collect()
        == []
    )


def test_sample_pages_match_reference(spark, sample_folder):
    expected = []
    for page_id, url, html in read_stored_rows(
        sample_folder, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(extract_page_texts(spark, sample_folder).collect(), expected)
