"""Generate labelled synthetic training pages by randomly combining common web layouts.

Crawled pages are unlabelled, and training on those with clear markup does not generalize to those
without it. Synthetic pages cover both cases. Their text is filler; what varies is the structure,
and whether sections are identified by semantic tags, by class names, or not at all.
"""

import random
import string
from collections.abc import Callable

from reeltally.llm.page_tree import HINT_WORDS, LABEL_ATTRIBUTE

# The semantic HTML tag for each page section type that has one.
_SEMANTIC_TAGS = {
    "article": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


def generate_synthetic_pages(n_pages: int, seed: int = 0) -> list[str]:
    """Generate pages with main content labelled by ``LABEL_ATTRIBUTE``. Deterministic per seed."""
    rng = random.Random(seed)
    return [_PageGenerator(rng).page() for _ in range(n_pages)]


class _PageGenerator:
    """Generates one page in a randomly chosen markup style."""

    def __init__(self, rng: random.Random):
        self._draws = rng
        self._style = rng.choices(["semantic", "classes", "unnamed"], [4, 4, 2])[0]
        self._is_terse = self._chance(0.15)
        self._share_of_divs = 1.0 if self._chance(0.15) else 0.03

    def page(self) -> str:
        headline = self._words(3, 12)
        site = self._words(1, 2)
        main_parts = [self._article(headline), self._maybe(0.4, self._comments)]
        main_parts.insert(self._draws.randint(0, 2), self._maybe(0.3, self._advert))
        main_parts.insert(self._draws.randint(2, 3), self._maybe(0.25, self._sidebar))
        main_column = "".join(main_parts)
        if self._style == "semantic" and self._chance(0.5):
            main_column = f"<main>{main_column}</main>"
        columns = [self._wrapped(main_column), self._maybe(0.5, self._sidebar)]
        top = [self._maybe(0.6, self._header, site), self._maybe(0.7, self._menu)]
        top += [self._maybe(0.3, self._notice), self._maybe(0.3, self._advert)]
        bottom = [self._maybe(0.2, self._form), self._maybe(0.9, self._footer, site)]
        self._draws.shuffle(columns)
        self._draws.shuffle(top)
        if self._style == "unnamed" and self._chance(0.25):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        parts = [
            *top,
            self._wrapped("".join(columns)),
            *bottom,
            self._maybe(0.2, self._notice),
        ]
        body = (
            self._article(headline)
            if self._chance(0.08)
            else self._wrapped("".join(parts))
        )
        if self._chance(0.04):
            body = f"<form>{body}</form>"
        title = self._draws.choice(
            [headline, headline, f"{headline} | {site}", site, ""]
        )
        return f"<html><head><title>{title}</title></head><body>{body}</body></html>"

    def _article(self, headline: str) -> str:
        heading = self._main(self._draws.choice(["h1", "h1", "h1", "h2"]), headline)
        if self._chance(0.2):
            heading = self._part("header", heading)
        if self._chance(0.12):
            stubs = ["", heading, self._main("p", self._prose(1, 8))]
            return self._part("article", self._draws.choice(stubs))
        n_extra_blocks = self._draws.choice([0, 1, 2, 3, 4, 6, 9, 16])
        blocks = [
            self._paragraph(),
            *(self._body_block() for _ in range(n_extra_blocks)),
        ]
        for factory in (self._advert, self._sidebar, self._form, self._notice):
            blocks.insert(
                self._draws.randint(1, len(blocks)), self._maybe(0.12, factory)
            )
        if self._chance(0.15):
            tag = self._draws.choice(["section", "div"])
            groups = ["".join(blocks[i : i + 3]) for i in range(0, len(blocks), 3)]
            blocks = [f"<{tag}>{group}</{tag}>" for group in groups]
        body = "".join(blocks)
        if self._chance(0.3):
            body = self._part("content", body)
        footer = self._maybe(0.15, self._menu) + self._maybe(0.12, self._comments)
        if self._style != "unnamed":
            footer += self._maybe(0.1, self._part, "footer", self._prose(4, 20))
        layouts = [
            self._part("article", heading + body + footer),
            self._part("content", heading + body + footer),
            heading + self._part("article", body + footer),
            self._part("article", body + footer),
            heading + body,
            body,
        ]
        return self._draws.choices(layouts, [10, 3, 1, 2, 1, 0.5])[0]

    def _body_block(self) -> str:
        kind = self._draws.choices(
            ["p", "h", "list", "quote", "pre", "table"], [20, 4, 2, 2, 1, 1]
        )
        match kind[0]:
            case "h":
                tag = self._draws.choice(["h2", "h3"])
                return self._main(tag, self._words(1, 8)) + self._paragraph()
            case "list":
                return self._main(
                    "ul", self._several(2, 5, lambda: f"<li>{self._prose(1, 20)}")
                )
            case "quote":
                return self._main(
                    "blockquote", self._perhaps_in("p", self._prose(5, 50))
                )
            case "pre":
                return self._main(
                    self._draws.choice(["pre", "figcaption"]), self._words(3, 30)
                )
            case "table":
                row = "<tr>" + self._several(
                    2, 3, lambda: f"<td>{self._words(1, 5)}</td>"
                )
                return self._main("table", row * self._draws.randint(1, 3))
        return self._paragraph()

    def _paragraph(self) -> str:
        max_words = (
            12
            if self._is_terse or self._chance(0.15)
            else self._draws.choice([40, 90, 250])
        )
        text = self._prose(max(1, max_words // 8), max_words)
        if self._chance(0.2):
            text += f" {self._link(1, 4)} {self._prose(4, 25)}"
        return self._main("div" if self._chance(self._share_of_divs) else "p", text)

    def _header(self, site: str) -> str:
        tag = self._draws.choice(["h1", "h2", "div", "div"])
        name = f'<a href="/">{site}</a>' if self._chance(0.6) else site
        tagline = self._perhaps_in("p", self._prose(3, 14)) if self._chance(0.4) else ""
        return self._part(
            "header", f"<{tag}>{name}</{tag}>{tagline}{self._maybe(0.4, self._menu)}"
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(1, 2))

    def _sidebar(self) -> str:
        def build_widget() -> str:
            heading = f"<h3>{self._words(1, 3)}</h3>" if self._chance(0.7) else ""
            teaser = self._part(
                "article", f"<h4>{self._link(3, 9)}</h4><p>{self._prose(8, 30)}"
            )
            blurb = self._perhaps_in("p", self._prose(5, 70))
            n_choices = 2 if self._style == "unnamed" else 3
            return heading + self._draws.choice(
                [self._links(2, 9), teaser, blurb][:n_choices]
            )

        return self._part(
            "sidebar",
            self._several(1, 2, lambda: self._perhaps_in("div", build_widget())),
        )

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._link(1, 2) if self._chance(0.5) else self._words(1, 3)
            byline = self._perhaps_in("div", author) if has_byline else ""
            body = byline + self._several(
                1, 2, lambda: f"<p>{self._prose(4, max_words)}</p>"
            )
            return self._part(kind, body) if kind else f"<div>{body}</div>"

        has_byline = self._style == "unnamed" or self._chance(0.6)
        kind = self._draws.choice(["comments", "article", ""])
        max_words = self._draws.randint(20, 150)
        heading = f"<h3>{self._words(1, 3)}</h3>" if self._chance(0.7) else ""
        thread = self._several(1, 5, build_comment) + self._maybe(0.3, self._form)
        return self._part("comments", heading + thread)

    def _advert(self) -> str:
        is_linked = self._style == "unnamed" or self._chance(0.4)
        ad_content = self._link(2, 12) if is_linked else self._prose(1, 40)
        return self._part("advert", self._perhaps_in("p", ad_content))

    def _notice(self) -> str:
        link = self._link(2, 5) if self._style == "unnamed" or self._chance(0.5) else ""
        return self._part("notice", self._perhaps_in("p", self._prose(6, 45)) + link)

    def _form(self) -> str:
        fields = self._several(
            1, 3, lambda: self._perhaps_in("div", f"{self._words(1, 3)} ")
        )
        intro = f"<p>{self._prose(4, 30)}</p>" if self._chance(0.5) else ""
        return self._part("form", f"<form>{intro}{fields}</form>")

    def _footer(self, site: str) -> str:
        copyright_sign = "&copy; " if self._chance(0.7) else ""
        legal_notice = self._perhaps_in(
            "p", f"{copyright_sign}{site} {self._prose(2, 40)}"
        )
        return self._part("footer", self._maybe(0.5, self._links, 1, 3) + legal_notice)

    def _part(self, kind: str, content: str) -> str:
        """Wrap ``content`` in an element for the given section type, in the page's markup style."""
        if self._style == "semantic" and kind in _SEMANTIC_TAGS and self._chance(0.85):
            return f"<{_SEMANTIC_TAGS[kind]}>{content}</{_SEMANTIC_TAGS[kind]}>"
        if self._style == "unnamed" or self._chance(0.07):
            return f"<div>{content}</div>"
        tag = "p" if "<" not in content and self._chance(0.3) else "div"
        return f'<{tag} class="{self._draws.choice(HINT_WORDS[kind].split())}">{content}</{tag}>'

    def _wrapped(self, content: str) -> str:
        """Add up to two layout wrappers, some with misleading class names."""
        for _ in range(self._draws.choice([0, 0, 1, 1, 2])):
            classes = [
                "row",
                "page",
                "content",
                "main",
                "has-sidebar",
                "below-header",
                "with-ads",
            ]
            class_name = "" if self._style == "unnamed" else self._draws.choice(classes)
            content = f'<div class="{class_name}">{content}</div>'
        return content

    def _main(self, tag: str, content: str) -> str:
        return f'<{tag} {LABEL_ATTRIBUTE}="yes">{content}</{tag}>'

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            self._link(min_words, max_words) for _ in range(self._draws.randint(2, 6))
        ]
        return (
            " | ".join(links)
            if self._chance(0.35)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _prose(self, min_words: int, max_words: int) -> str:
        words = self._words(min_words, max_words).split()
        if self._chance(0.12):
            return " ".join(words)
        punctuation = self._draws.choices(["", ",", "."], [20, 1, 2], k=len(words) - 1)
        return " ".join(word + mark for word, mark in zip(words, [*punctuation, "."]))

    def _words(self, min_words: int, max_words: int) -> str:
        lengths = self._draws.choices(
            range(2, 10), k=self._draws.randint(min_words, max_words)
        )
        return " ".join(self._draws.choice(string.ascii_lowercase) * n for n in lengths)

    def _several(
        self, min_count: int, max_count: int, factory: Callable[[], str]
    ) -> str:
        return "".join(
            factory() for _ in range(self._draws.randint(min_count, max_count))
        )

    def _perhaps_in(self, tag: str, content: str) -> str:
        return f"<{tag}>{content}</{tag}>" if self._chance(0.5) else content

    def _maybe(
        self, probability: float, factory: Callable[..., str], *args: object
    ) -> str:
        return factory(*args) if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self._draws.random() < probability
