"""Parse an HTML page into a tree of block elements, with visible text blocks as leaves."""

import functools
import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Keywords that hint at an element's purpose, matched against its tag, class, id, role or label.
HINT_WORDS = {
    "article": "article main",
    "content": "body content entry post prose story text",
    "menu": "breadcrumb crumb menu menubar nav navbar navigation pager pagination skip tag toolbar",
    "header": "banner brand header logo masthead topbar",
    "footer": "bottom colophon contentinfo copyright foot footer imprint legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad adv advert advertisement advertising promo promotion sponsor sponsored",
    "form": "fieldset form login newsletter search share sharing signup social subscribe",
    "comments": "comment commentlist discussion feedback replies reply respond response thread",
}
# Element types that contain body text, identified by tag only.
STRUCTURE_TAGS = {
    "headline": "h1",
    "heading": "h1 h2 h3 h4 h5 h6 hgroup",
    "paragraph": "p",
    "list": "dd dl dt li ol ul",
    "table": "caption table tbody td tfoot th thead tr",
    "inset": "blockquote figcaption figure pre",
}
TRAIT_FLAGS = {
    name: 1 << bit for bit, name in enumerate([*HINT_WORDS, *STRUCTURE_TAGS])
}

# Marks main content in labelled pages. The value ("yes" or "no") is inherited by descendants.
LABEL_ATTRIBUTE = "data-main"

_BLOCK_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header legend main menu "
    "nav search section summary".split()
).union(*map(str.split, STRUCTURE_TAGS.values()))
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# End-tag patterns for invisible elements whose content is raw text rather than markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*)?>|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Open elements that each block start tag implicitly closes, in addition to <p>.
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "aria-label", "itemprop")
_WORD_TO_HINT = {
    word: TRAIT_FLAGS[hint]
    for hint, words in HINT_WORDS.items()
    for word in words.split()
}

# Matches a comment, tag or declaration. If unclosed, it runs to the end of input, as in a browser.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(/?)([a-zA-Z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >?
    | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class PageTree:
    """The nodes of a page in document order, stored as parallel tuples. Node 0 is the root.

    Each node has an entry in ``parents`` (-1 for the root), ``depths`` and ``traits``, a bitmask of
    ``TRAIT_FLAGS``. Leaves also have ``texts``, ``link_chars`` and ``labels``. A single ``<br>`` is
    whitespace, and two in a row end a text block. Missing and unmatched end tags are tolerated.
    """

    def __init__(self, html: str):
        self._nodes = [(-1, 0, 0, "", 0, False)]
        self._open = [("", 0, False)]
        self._n_open = Counter()
        self._hidden_from = self._link_from = None
        self._run = []
        self._run_link_chars = 0
        self._after_break = False
        self.title = ""
        self._read(html.removeprefix("\ufeff"))
        columns = zip(*self._nodes)
        (
            self.parents,
            self.depths,
            self.traits,
            self.texts,
            self.link_chars,
            self.labels,
        ) = columns

    def _read(self, html: str) -> None:
        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position, (slash, name, attributes) = match.end(), match.groups("")
            tag = name.lower()
            if slash:
                self._end(tag)
            elif tag in _RAW_TEXT_ENDS and not attributes.endswith("/"):
                end_tag = _RAW_TEXT_ENDS[tag].search(html, position)
                if tag == "title" and not self.title:
                    self.title = " ".join(
                        _unescape_html(html[position : end_tag.start()]).split()
                    )
                position = end_tag.end()
            elif tag in ("br", "hr"):
                self._add_break(tag)
            elif tag and tag not in _VOID_TAGS and not attributes.endswith("/"):
                self._start(tag, _classify_element(tag, attributes))
        self._add_text(html[position:])
        self._end_block()

    def _start(self, tag: str, element: "_Element") -> None:
        while element.is_block and self._open[-1][0] in ("p", *_CLOSED_BY.get(tag, ())):
            self._close_innermost()
        _, node, label = self._open[-1]
        if self._hidden_from is None:
            if element.is_hidden:
                self._hidden_from = len(self._open)
            elif element.is_block:
                self._end_block()
                self._nodes.append(
                    (node, len(self._open), element.traits, "", 0, False)
                )
                node = len(self._nodes) - 1
            else:
                if tag == "a":
                    self._link_from = len(self._open)
                return
        self._open.append(
            (tag, node, label if element.label is None else element.label)
        )
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if self._n_open.get(tag):
            while self._close_innermost() != tag:
                pass
        elif tag == "a":
            self._link_from = None
        elif tag == "p" and self._hidden_from is None:
            self._end_block()

    def _add_text(self, raw_text: str) -> None:
        if self._hidden_from is None:
            self._run.append(text := _unescape_html(raw_text))
            self._after_break = self._after_break and text.isspace()
            if self._link_from is not None:
                self._run_link_chars += len(text)

    def _add_break(self, tag: str) -> None:
        if self._hidden_from is None:
            if tag == "hr" or self._after_break:
                self._end_block()
            self._run.append(" ")
            self._after_break = True

    def _close_innermost(self) -> str:
        if self._hidden_from is None:
            self._end_block()
        tag, _, _ = self._open.pop()
        self._n_open[tag] -= 1
        if self._hidden_from == len(self._open):
            self._hidden_from = None
        if self._link_from is not None and self._link_from > len(self._open):
            self._link_from = None
        return tag

    def _end_block(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                _, parent, label = self._open[-1]
                link_chars = min(self._run_link_chars, len(text))
                self._nodes.append(
                    (parent, len(self._open), 0, text, link_chars, label)
                )
            self._run, self._run_link_chars, self._after_break = [], 0, False


class _Element(NamedTuple):
    is_block: bool
    is_hidden: bool
    traits: int
    label: bool | None


@functools.lru_cache(maxsize=1_024)
def _classify_element(tag: str, attributes: str) -> _Element:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    hidden_by_attr = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    is_hidden = tag in _INVISIBLE_TAGS or (
        hidden_by_attr and tag not in ("html", "body")
    )
    if tag not in _BLOCK_TAGS:
        return _Element(False, is_hidden, 0, None)
    names = " ".join([tag, *(attrs.get(name, "") for name in _NAMING_ATTRIBUTES)])
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(names)]
    hint_flags = {
        _WORD_TO_HINT.get(variant, 0)
        for w in words
        for variant in (w, w.removesuffix("s"))
    }
    structure_flags = {
        TRAIT_FLAGS[trait]
        for trait, tags in STRUCTURE_TAGS.items()
        if tag in tags.split()
    }
    label = attrs[LABEL_ATTRIBUTE] == "yes" if LABEL_ATTRIBUTE in attrs else None
    return _Element(True, is_hidden, sum(hint_flags | structure_flags), label)


def _unescape_html(text: str) -> str:
    """Decode HTML character references.

    Very long numeric references are replaced first, as they can exceed Python's integer digit limit.
    """
    return unescape(re.sub(r"&#[0-9]{100,};?", "�", text)) if "&" in text else text
