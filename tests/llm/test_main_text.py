"""Test HTML main text extraction on hand-written pages, held-out layouts and the sample data."""

import html
import itertools
import re

import numpy as np
import pytest

from reeltally.llm.boosting import fit_trees
from reeltally.llm.main_text import (
    select_content_nodes,
    extract_main_text,
    fit_extractor,
    extract_texts_locally,
)
from reeltally.llm.page_features import Forest
from reeltally.llm.page_layouts import generate_synthetic_pages
from reeltally.llm.page_tree import PageTree
from reeltally.llm.queries import page_main_text
from reeltally.llm.tables import read_table
from tests.helpers import assert_same_rows
from tests.llm.helpers import read_sample_rows, table

HEADLINE = "Ferry returns to the lake"
ONE = (
    "The old ferry sailed again on Monday, after two winters in the yard. Its crew, most of them "
    "volunteers, had replaced every plank of the deck and rebuilt the engine by hand."
)
SECOND_PARAGRAPH = (
    "Tickets for the first week sold out within an hour. The council says that it will add an "
    "evening crossing in summer, if the weather and the budget allow it."
)
READER_COMMENT = (
    "I remember riding it as a child, and I am very glad to see it back. Thanks to everyone who "
    "gave their weekends for this, it means a great deal to the whole town."
)
LINKS = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'
LAYOUTS = {
    "semantic": f"""<title>{HEADLINE} - Lake News</title><header><h1>Lake News</h1><nav>{LINKS}</nav>
        </header><div class="cookie-banner"><p>We use cookies to improve this site.</p></div>
        <main><article><header><h1>{HEADLINE}</h1></header><p>{ONE}</p>
        <div class="ad-slot">Buy two boats, get one free.</div><p>{SECOND_PARAGRAPH}</p>
        <footer>Filed under boats</footer></article><section id="comments"><h2>Comments</h2>
        <article><p>{READER_COMMENT}</p></article><article><p>{READER_COMMENT} {READER_COMMENT}</p></article></section>
        </main><aside><p>{READER_COMMENT}</p></aside><form><label>Your address</label><input></form>
        <footer><p>&copy; Lake News. All rights reserved.</p></footer>""",
    "classes": f"""<title>{HEADLINE}</title><body><div class="page has-sidebar">
        <div id="topMenu">{LINKS}</div>
        <div class="post"><h2>{HEADLINE}</h2><div class="post-body"><p>{ONE}<p>{SECOND_PARAGRAPH}</div>
        <div class="share">Share this story</div></div><div class="commentList"><div>Sam</div>
        <p>{READER_COMMENT}</p></div><div class="sidebar"><h3>About</h3><p>{READER_COMMENT}</p></div></div>
        <div class="site-footer">Contact us at the harbour office.</div>""",
    "unnamed": f"""<title>{HEADLINE}</title><div class="x1">{LINKS}</div><div class="x2">
        <div class="x3"><h1>{HEADLINE}</h1><p>{ONE}</p><p>{SECOND_PARAGRAPH}</p></div>
        <div class="x4"><h3>More</h3>{LINKS}</div></div>
        <div class="x5">&copy; 2020 Lake News</div>""",
    "table": f"<table><tr><td>{LINKS}<td><h1>{HEADLINE}</h1>{ONE}<br><br>{SECOND_PARAGRAPH}</table>",
    "divs": f"<nav>{LINKS}</nav><div><h1>{HEADLINE}</h1><div>{ONE}</div><div>{SECOND_PARAGRAPH}</div></div>",
    "bare": f"<h1>{HEADLINE}</h1><p>{ONE}<p>{SECOND_PARAGRAPH}",
}


@pytest.fixture(scope="module")
def model(spark, sample):
    return fit_extractor(read_table(spark, sample, "pages"))


def pages(spark, rows):
    return table(spark, rows, "page_id bigint, url string, html string")


def test_parses_visible_text_blocks():
    page = """<head><style>p{}</style><script>let t = "</p>";</script><p> A&amp;B
        <b>bo</b>ld<br>&#x41;&nbsp;&lt;i&gt;<!-- no --><span hidden>no<br></span><p>two<div>in</div>
        after</b></i><svg><text>no</text></svg><p style="display: none">no<p>end &copy"""
    blocks = [text for text in PageTree(page).texts if text]
    assert blocks == ["A&B bold A <i>", "two", "in", "after", "end ©"]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(3, 3_000)).astype(np.float32)
    labels = (features[0] > 0) != (features[1] > 0.5)
    trees = fit_trees(features[:, :2_000], labels[:2_000], 30, depth=3, feature_share=1)
    assert ((trees.log_odds(features[:, 2_000:]) > 0) == labels[2_000:]).mean() > 0.95


def test_content_node_selection_matches_brute_force():
    forest = Forest([PageTree("<div><p>a</p><div>b<p>c</p></div></div><p>d</p>")])
    all_masks = np.array(
        list(itertools.product([False, True], repeat=len(forest.parents)))
    )
    valid_masks = all_masks[(all_masks <= all_masks[:, forest.parents]).all(axis=1)]
    for log_odds in np.random.default_rng(0).normal(size=(100, len(forest.parents))):
        best_mask = valid_masks[(valid_masks @ log_odds).argmax()]
        assert select_content_nodes(forest, log_odds).tolist() == best_mask.tolist()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_hand_written_layouts(model, layout):
    assert extract_texts_locally(model, [LAYOUTS[layout]]) == [
        f"{HEADLINE}\n{ONE}\n{SECOND_PARAGRAPH}"
    ]


def test_f1_score_on_held_out_layouts(model):
    held_out = generate_synthetic_pages(300, seed=1)
    n_matched = n_total = 0
    for tree, text in zip(
        map(PageTree, held_out), extract_texts_locally(model, held_out)
    ):
        expected = set(itertools.compress(tree.texts, tree.labels))
        actual = set(text.split("\n"))
        n_matched = n_matched + 2 * len(expected & actual)
        n_total = n_total + len(expected) + len(actual)
    assert n_matched / n_total > 0.97


def test_edge_case_pages(spark, model):
    expected_by_html = {
        None: "",
        "": "",
        "<<<>>> </p></div><![x <!-- &#" + "9" * 5_000: None,
        f"<nav>{LINKS}</nav>": "",
        f"<nav>{LINKS}</nav><article></article><footer>{READER_COMMENT}</footer>": "",
        f"<nav>{LINKS}</nav><article><p>Sold out</article><footer>{READER_COMMENT}</footer>": "Sold out",
        "<div>" * 20_000 + f"<article><p>{ONE}": ONE,
        "<article>" + f"<p>{ONE}" * 15_000: "\n".join([ONE] * 15_000),
    }
    rows = [(n, None, page) for n, page in enumerate(expected_by_html)] + [
        (None, "u", LAYOUTS["bare"])
    ] * 2
    extracted_rows = extract_main_text(pages(spark, rows), model).collect()
    assert len(extracted_rows) == len(rows)
    texts = {row.page_id: row.text for row in extracted_rows}
    assert all(
        expected in (None, texts[n])
        for n, expected in enumerate(expected_by_html.values())
    )


def test_empty_table(spark):
    empty_df = pages(spark, [])
    assert extract_main_text(empty_df, fit_extractor(empty_df, n_composed=5)).isEmpty()


def test_query_extracts_article_from_every_sample_page(spark, sample):
    expected = []
    for page_id, url, page in read_sample_rows(
        sample, "pages", "page_id", "url", "html"
    ):
        fragments = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", page)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_main_text(spark, sample), expected)
