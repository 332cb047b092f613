"""Extract language-independent numeric features for the nodes in a batch of page trees."""

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.llm.arrays import lengths_to_offsets, owners
from reeltally.llm.page_tree import HINT_WORDS, STRUCTURE_TAGS, TRAIT_FLAGS, PageTree

_BOILERPLATE_HINTS = [hint for hint in HINT_WORDS if hint not in ("article", "content")]
_SENTENCE_ENDS = tuple('.!?。"”')
_LONG_BLOCK_CHARS = 120


class Forest:
    """The nodes of several pages in document order, so each subtree is a contiguous index range.

    The subtree of node ``i`` spans the indices ``[i, ends[i])``. A page's root node is its own
    parent.
    """

    def __init__(self, trees: Sequence[PageTree]):
        def concat_field(name: str) -> np.ndarray:
            values = itertools.chain.from_iterable(
                getattr(tree, name) for tree in trees
            )
            return np.fromiter(values, np.int64)

        sizes = np.array([len(tree.parents) for tree in trees])
        self.offsets = lengths_to_offsets(sizes)
        self.pages = owners(sizes)
        self.numbers, self.roots = np.arange(len(self.pages)), self.offsets[self.pages]
        self.parents = np.maximum(concat_field("parents"), 0) + self.roots
        self.depths = concat_field("depths")
        self.traits = concat_field("traits")
        self.link_chars = concat_field("link_chars")
        self.labels = concat_field("labels")
        self.texts = [text for tree in trees for text in tree.texts]
        self.chars = np.fromiter(map(len, self.texts), np.int64)
        self._titles = [tree.title for tree in trees]

        ends = list(range(1, len(self.pages) + 1))
        for node, parent in zip(
            reversed(range(len(ends))), reversed(self.parents.tolist())
        ):
            if ends[node] > ends[parent]:
                ends[parent] = ends[node]
        self.ends = np.array(ends)

    def has(self, *traits: str) -> np.ndarray:
        """Return a mask of the nodes that have any of the given traits."""
        return self.traits & sum(TRAIT_FLAGS[trait] for trait in traits) > 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count the nodes selected by ``mask`` among each node and its ancestors."""
        end_counts = np.bincount(self.ends[mask], minlength=len(mask) + 1)
        return np.cumsum(mask - end_counts[:-1])

    def features(self) -> np.ndarray:
        """Return the feature matrix, with shape ``(n_features, n_nodes)``."""
        anchors = self._anchors()
        contains_anchor = (self.numbers <= anchors) & (anchors < self.ends)
        feature_arrays = [
            *self._densities(),
            *self._sibling_statistics(),
            *self._placement(anchors, contains_anchor),
            *self._names(contains_anchor),
        ]
        return np.array(feature_arrays, np.float32)

    def _anchors(self) -> np.ndarray:
        """Return each node's anchor: the block where its page's article most likely begins.

        Prefers a heading that appears in the title, then an ``h1``, then the first long block.
        """
        title_overlap = np.zeros(len(self.texts))
        for node in np.flatnonzero(
            self.has("heading")[self.parents] & (self.chars > 0)
        ).tolist():
            if self.texts[node] in (title := self._titles[self.pages[node]]):
                title_overlap[node] = len(self.texts[node]) / len(title)
        is_headline = self.has("headline")[self.parents] & (self.chars > 0)
        is_long = self.chars - self.link_chars >= _LONG_BLOCK_CHARS
        is_content = (self.above(self.has(*_BOILERPLATE_HINTS)) == 0) & (
            self.chars > self.link_chars
        )
        in_article = self.above(self.has("article")) > 0
        score = (
            6 * (title_overlap > 0.5)
            + is_headline * (2 + 3 * in_article)
            + 3 * is_content
            + is_long
        )
        return np.lexsort([-score, self.pages])[self.roots]

    def _densities(self) -> list[np.ndarray]:
        """Compute text length and text, sentence and link density features for each subtree."""
        texts = pa.array(self.texts, pa.large_string())
        punctuation_counts = sum(
            pc.count_substring(texts, mark).to_numpy() for mark in ".,"
        )
        is_sentence = np.array([text.endswith(_SENTENCE_ENDS) for text in self.texts])
        has_copyright = np.array(["©" in text for text in self.texts])
        chars = self.below(self.chars)
        n_blocks = self.below(self.chars > 0)
        link_density = _ratio(self.below(self.link_chars), chars)
        page_fraction = _ratio(chars, chars[self.roots])
        mean_block_chars = _ratio(chars, n_blocks)
        grandparents = self.parents[self.parents]
        return [
            chars,
            self.chars > 0,
            chars / (self.ends - self.numbers),
            _ratio(self.below(punctuation_counts), chars),
            _ratio(self.below(is_sentence), n_blocks),
            _ratio(self.below(has_copyright), n_blocks),
            _ratio(self.below(self.chars * self.has("paragraph")[self.parents]), chars),
            *(
                values[nodes]
                for values in (n_blocks, link_density, page_fraction, mean_block_chars)
                for nodes in (self.numbers, self.parents, grandparents)
            ),
        ]

    def _sibling_statistics(self) -> list[np.ndarray]:
        def sum_children(values: np.ndarray) -> np.ndarray:
            return np.bincount(self.parents, values * (self.depths > 0), len(values))

        chars = self.below(self.chars)
        char_offsets = lengths_to_offsets(self.chars)[:-1]
        n_children = sum_children(chars > 0)
        n_paragraphs = sum_children(self.has("paragraph"))
        max_child_chars = np.zeros_like(chars)
        np.maximum.at(max_child_chars, self.parents, chars * (self.depths > 0))
        return [
            n_children,
            n_children[self.parents],
            n_paragraphs,
            n_paragraphs[self.parents],
            n_paragraphs[self.parents[self.parents]],
            _ratio(chars, max_child_chars[self.parents]),
            _ratio(char_offsets - char_offsets[self.parents], chars[self.parents]),
        ]

    def _placement(
        self, anchors: np.ndarray, contains_anchor: np.ndarray
    ) -> list[np.ndarray]:
        """Compute each node's content length and its position relative to the page and anchor."""
        char_offsets = lengths_to_offsets(self.chars)
        common_ancestor_depths = self.above(contains_anchor) - 1
        # Find the innermost element containing both the anchor and a non-boilerplate paragraph.
        is_boilerplate = (
            self.above(self.has(*_BOILERPLATE_HINTS) & ~contains_anchor) > 0
        )
        content_chars = (self.chars - self.link_chars) * ~is_boilerplate
        subtree_content_chars = self.below(content_chars)
        is_prose = content_chars >= _LONG_BLOCK_CHARS
        contains_anchor_and_prose = contains_anchor & (
            self.below(is_prose & (self.numbers >= anchors)) > 0
        )
        return [
            subtree_content_chars,
            _ratio(subtree_content_chars, subtree_content_chars[self.roots]),
            _ratio(subtree_content_chars, self.below(self.chars)),
            self.depths,
            _ratio(
                char_offsets[:-1] - char_offsets[self.roots],
                self.below(self.chars)[self.roots],
            ),
            contains_anchor,
            self.numbers > anchors,
            self.has("heading")[self.parents[anchors]],
            self.depths - common_ancestor_depths,
            self.depths[anchors] - common_ancestor_depths,
            self.below(contains_anchor_and_prose)[self.roots]
            - self.above(contains_anchor_and_prose),
        ]

    def _names(self, contains_anchor: np.ndarray) -> list[np.ndarray]:
        """Compute tag and attribute hint features for each node, its ancestors and descendants.

        A wrapper around the whole article is often named after adjacent boilerplate, as in
        'has-sidebar', so such hints are inherited only from elements that do not contain the anchor.
        """
        is_leaf = self.chars > 0
        is_article = self.has("article")
        is_main_article = is_article & contains_anchor
        return [
            self.has(*_BOILERPLATE_HINTS),
            self.above(self.has(*_BOILERPLATE_HINTS)),
            self.above(self.has(*_BOILERPLATE_HINTS) & ~contains_anchor),
            *(self.above(self.has(hint) & ~contains_anchor) for hint in HINT_WORDS),
            self.above(is_main_article),
            self.above(self.has("content") & contains_anchor),
            self.below(is_article),
            self.below(is_main_article)[self.roots] - self.above(is_main_article),
            *(
                self.has(trait) | (self.has(trait)[self.parents] & is_leaf)
                for trait in STRUCTURE_TAGS
            ),
        ]


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
