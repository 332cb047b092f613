"""Extract the main text of web pages with gradient-boosted trees and hierarchical decoding.

For each node of a page, the model predicts the log-odds that its subtree contains article text.
Independent predictions can be inconsistent, for example when a well-written comment is accepted
inside a rejected comment section. Nodes are therefore selected jointly, maximising the sum of
log-odds under the constraint that every selected node's parent is also selected.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.boosting import BoostedTrees, fit_trees
from reeltally.llm.page_features import Forest
from reeltally.llm.page_layouts import generate_synthetic_pages
from reeltally.llm.page_tree import TRAIT_FLAGS, PageTree
from reeltally.llm.workers import map_slices, text_or_empty
from reeltally.sources.scratch import materialized


def fit_extractor(
    pages: DataFrame,
    max_pages: int = 100,
    max_page_bytes: int = 200_000,
    n_composed: int = 900,
) -> BoostedTrees:
    """Train a main-text extractor on the ``html`` of sampled pages and on synthetic pages.

    Up to ``max_pages`` pages of at most ``max_page_bytes`` each are sampled by content hash.
    ``data-main="yes"`` annotations are used as ground truth where present. Any other page with a
    single dominant ``<article>`` is weakly labelled: plain paragraphs directly under the article are
    positive, and non-heading blocks outside it are negative. ``n_composed`` synthetic pages from
    ``page_layouts`` are added, so a model can be fitted even on an empty table.
    """
    eligible = pages.select(text_or_empty("html")).filter(
        F.octet_length("html") <= max_page_bytes
    )
    sampled = (
        eligible.withColumn("lot", F.xxhash64("html"))
        .orderBy("lot", "html")
        .limit(max_pages)
    )
    with materialized(pages.sparkSession, sampled) as sample_df:
        sample_html = sorted(row.html for row in sample_df.collect())
    forest = Forest(
        [
            PageTree(html)
            for html in [*generate_synthetic_pages(n_composed), *sample_html]
        ]
    )
    is_main, is_unknown = _block_labels(forest)
    contains_main = forest.below(is_main) > 0
    train_mask = contains_main | (
        (forest.below(is_unknown) == 0) & (forest.below(forest.chars) > 0)
    )
    return fit_trees(forest.features()[:, train_mask], contains_main[train_mask])


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Extract the article from each page's full ``html``, returning ``page_id``, ``url`` and ``text``.

    Menus, headers, footers, sidebars, notices, adverts, forms, reader comments, markup and hidden
    content are removed. Character references are decoded, whitespace within a block is collapsed
    to a single space, and the trimmed blocks are joined with newlines in document order.

    The output has one row per input row, including those with null or duplicate ids. The text is
    empty if the page is null, empty or has no article. Other columns are not read.
    """
    input_df = pages.select(
        "page_id", F.col("url").cast("string"), text_or_empty("html")
    )
    schema = f"page_id {input_df.dtypes[0][1]}, url string, text string"
    return map_slices(input_df, partial(_extract_batch, model), schema)


def extract_texts_locally(model: BoostedTrees, pages: Sequence[str]) -> list[str]:
    """Extract the main text from a small in-memory batch of HTML pages."""
    forest = Forest([PageTree(html) for html in pages])
    log_odds = np.where(
        forest.below(forest.chars) > 0, model.log_odds(forest.features()), 0
    )
    content_nodes = np.flatnonzero(
        select_content_nodes(forest, log_odds) & (forest.chars > 0)
    )
    blocks = [forest.texts[node] for node in content_nodes]
    offsets = np.searchsorted(content_nodes, forest.offsets)
    return ["\n".join(blocks[start:end]) for start, end in zip(offsets, offsets[1:])]


def select_content_nodes(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the highest-scoring node set that includes every selected node's parent."""
    subtree_scores = log_odds.tolist()
    parents = forest.parents.tolist()
    for node in reversed(range(len(subtree_scores))):
        if subtree_scores[node] > 0 and parents[node] != node:
            subtree_scores[parents[node]] += subtree_scores[node]
    return forest.above(np.array(subtree_scores) <= 0) == 0


def _extract_batch(
    model: BoostedTrees, pages: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    texts = pa.array(
        extract_texts_locally(model, pages["html"].to_pylist()), pa.string()
    )
    yield pages.select(["page_id", "url"]).append_column("text", texts)


def _block_labels(forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the blocks labelled as main text and the blocks whose label is unknown."""

    def sum_over_page(values: np.ndarray) -> np.ndarray:
        return forest.below(values)[forest.roots]

    is_block = forest.chars > 0
    is_article = forest.has("article")
    in_article = forest.above(is_article) > 0
    is_dominant = 2 * sum_over_page(forest.chars * in_article) > sum_over_page(
        forest.chars
    )
    is_annotated = sum_over_page(forest.labels) > 0
    has_weak_labels = ~is_annotated & (sum_over_page(is_article) == 1) & is_dominant
    is_plain_paragraph = (forest.traits == TRAIT_FLAGS["paragraph"]) & is_article[
        forest.parents
    ]
    is_weak_positive = (
        has_weak_labels & is_plain_paragraph[forest.parents] & (forest.link_chars == 0)
    )
    is_weak_negative = (
        has_weak_labels & ~in_article & ~forest.has("heading")[forest.parents]
    )
    is_main = is_block & ((forest.labels > 0) | is_weak_positive)
    return is_main, is_block & ~(is_annotated | is_weak_positive | is_weak_negative)
