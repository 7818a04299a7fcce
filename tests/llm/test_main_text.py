"""Tests for main-text extraction on synthetic pages: exact marginals, unseen layouts, supervised training and edge cases."""

from __future__ import annotations

import html
import itertools
import re

import numpy as np
import pytest

from tapledger.llm.main_text import (
    ContentModel,
    _Forest,
    extract_main_text,
    fit_content_model,
)
from tapledger.llm.page_tree import PageTree
from tapledger.llm.queries import page_texts
from tests.llm.corpus import generate_text, table

FIRST = generate_text(1, 40) + "."
SECOND = generate_text(2, 30) + "."
NOISE = generate_text(3, 35) + "."
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><p>Yes.</p><h2>Next</h2><ul><li>one<li>two</ul><p>{SECOND}</p>"
ARTICLE_TEXT = f"A title\n{FIRST}\nYes.\nNext\none\ntwo\n{SECOND}"
NAV_LINKS_HTML = (
    "<a href=/>Home</a> | <a href=/news>World news</a> | <a href=/about>About us</a>"
)
COMMENTS_HTML = (
    f"<article class=comment><div class=content><p>{NOISE}</p></div></article>" * 9
)
LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main>{ARTICLE_HTML}</main><aside><p>{NOISE}</aside>",
    "comments": f"<main><article>{ARTICLE_HTML}<section id=comments><h3>9 replies</h3>{COMMENTS_HTML}</section></article></main>",
    "classes": f"<div class=cookieNotice><p>{NOISE}</div><div class=post-body>{ARTICLE_HTML}</div><div id=footer>{NOISE}",
    "insets": f"<article><div class=ad>{NOISE}</div>{ARTICLE_HTML}<form><p>Sign up<input></form><p hidden>No</p></article>",
    "wrappers": f"<form><div class=with-sidebar><div>{ARTICLE_HTML}</div><div class=sidebar><p>{NOISE}</div></div></form>",
    "no marks": f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div><p>Buy now</div></div><div>&copy; 2020 Site</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>All rights reserved</table>",
    "bare": ARTICLE_HTML,
    "teasers": f"<main><article>{ARTICLE_HTML}</article><div><h3>Read on</h3><p>{NOISE}</p></div></main>",
    "long replies": f"<main><article class=has-comments>{ARTICLE_HTML}</article>{f'<article><p>{NOISE * 4}</article>' * 5}",
    "unmarked replies": f"<div><div>{ARTICLE_HTML}</div><div>{f'<div><b>Al</b><p>{NOISE}</div>' * 4}</div></div>",
    "split title": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML.replace('</h1>', '</h1><div>')}</div></div><div>Terms apply.</div>",
    "sections": f"<div>{NAV_LINKS_HTML}</div><div><section>{ARTICLE_HTML.replace('<h2>', '</section><section><h2>')}</div><p>Imprint",
    "only divisions": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>We use cookies.</div>",
    "outer main": f"<div id=main><div class=k1><p>{NOISE}</p></div><div class=k2>{ARTICLE_HTML}</div></div>",
}


@pytest.fixture(scope="module")
def model(spark, medium_data):
    return fit_content_model(spark.read.parquet(f"{medium_data}/pages.parquet"))


def test_marginals_match_brute_force():
    forest = _Forest([PageTree("<div><p>a<p>b</div><p>c"), PageTree(""), PageTree("d")])
    rng = np.random.default_rng(0)
    num_nodes = len(forest.parents)
    unary_scores = rng.normal(size=num_nodes)
    pairwise_scores = rng.normal(size=(2, 2))
    states = np.array(list(itertools.product(range(2), repeat=num_nodes)))
    edge_states = (
        2 * states[:, forest.parents[forest.children]] + states[:, forest.children]
    )
    weights = np.exp(
        states @ unary_scores + pairwise_scores.ravel()[edge_states].sum(1)
    )
    weights /= weights.sum()
    marginals, pair_counts = forest.sum_product(unary_scores, pairwise_scores)
    assert marginals == pytest.approx(weights @ states)
    assert pair_counts.ravel() == pytest.approx(
        [weights @ (edge_states == edge_state).sum(1) for edge_state in range(4)]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(model, layout):
    assert model.extract(
        [f"<html><head><title>Site</title></head><body>{LAYOUTS[layout]}"]
    )[0] == [ARTICLE_TEXT]


def test_handles_entities_whitespace_and_malformed_html(model):
    page = (
        "<article><header><h1>T &amp; t</h1></header><script>x='</p>'</script><![odd]><!-- no -->"
        "<p> a\n\t<b>b</b><i>c</i> <a href=x>d</a>&nbsp;&#233;&lt;p&gt; <button>Share</button><br>e</span></p></p><p>f"
    )
    assert model.extract([page])[0] == ["T & t\na bc d é<p>\ne\nf"]


def test_training_labels_change_extracted_text(spark):
    pages = [
        f"<div><h1>Site {seed}</h1></div><div><p>{generate_text(seed, 30)}</p></div>"
        for seed in range(40)
    ]
    labelled = table(
        spark,
        [(page, generate_text(seed, 30)) for seed, page in enumerate(pages)],
        "html string, body string",
    )
    assert ContentModel().extract(pages[:1])[0] != [generate_text(0, 30)]
    assert fit_content_model(labelled, labels="body", prior_strength=0.01).extract(
        pages[:1]
    )[0] == [generate_text(0, 30)]


def test_handles_edge_cases_and_column_name_collisions(spark, model):
    cases = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS_HTML}</nav><article></article><footer>{NOISE}</footer>": "",
        "<article><h1>Only a title</h1></article><div>Other words</div>": "Only a title",
        "<p>Cut off" + "<a " * 100_000: "Cut off",
        "<p title='>'>a < b &#" + "9" * 5_000 + ";" + "<!--" * 100_000: "a < b \ufffd",
        "<div>" * 5_000 + FIRST: FIRST,
        "<article>" + f"<p>{FIRST}" * 4_000: "\n".join([FIRST] * 4_000),
    }
    pages = table(
        spark,
        [(None, page, 1) for page in cases] * 2,
        "page_id bigint, html string, text int",
    )
    assert [row.text for row in extract_main_text(pages, model).collect()] == [
        *cases.values()
    ] * 2


def test_handles_empty_table(spark):
    empty_df = table(spark, [], "html string")
    assert extract_main_text(empty_df, fit_content_model(empty_df)).collect() == []


def test_extracts_article_text_from_full_crawl(spark, large_data):
    pages = spark.read.parquet(f"{large_data}/pages.parquet")
    for row in page_texts(spark, large_data).join(pages, "page_id").collect():
        blocks = re.split(
            "</?(?:h1|p|br)>",
            row.html.split("<article>")[1].split("</article>")[0].replace("<b>", ""),
        )
        assert row.text == "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert row.n_chars == len(row.text)
