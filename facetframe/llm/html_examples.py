"""Synthetic training data for the content classifier, for teams that have no labelled pages yet.

Pages are generated from rules in one of six markup styles: semantic tags, descriptive classes, descriptive ids, custom
tags, opaque classes, or no names at all. Many pages include misleading names: some article content is named like
boilerplate, and some boilerplate has an ambiguous name or none.
"""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame, SparkSession

_FILLER_WORDS = tuple(
    string.ascii_lowercase[start : start + length]
    for start in range(18)
    for length in range(2, 9)
)
_SEMANTIC_STYLES = ("tags", "class", "id", "custom")
_STYLES = (*_SEMANTIC_STYLES, "codes", "bare")
# Page section -> (semantic HTML tag if there is one, space-separated common names).
_PAGE_SECTIONS = {
    "header": ("header", "header masthead"),
    "menu": ("nav", "menu main-nav mega-menu"),
    "post": ("article", "post story"),
    "sidebar": ("aside", "sidebar side related-posts trending-now"),
    "footer": ("footer", "footer legal"),
    "notice": (None, "cookie-notice alert consent-layer"),
    "advert": ("aside", "advert ad-slot promo"),
    "comments": (None, "comments comment-list"),
    "section": ("section", "section"),
    "wrapper": (None, "wrapper"),
}
_AMBIGUOUS_CLASSES = ("social", "alert", "teaser", "ad-leaderboard", "newsletter-offer")
_MISLEADING_IDS = (
    "responses",
    "sharing",
    "social-history",
    "search-space",
    "menu-planning",
    "market-share",
    "form",
)
_MISLEADING_CLASSES = (
    "social-history",
    "search-space",
    "market-share",
    "side-note",
    "legal-text",
)


def generate_synthetic_pages(
    spark: SparkSession, count: int = 1_000, seed: int = 0
) -> DataFrame:
    """Return a DataFrame of ``count`` synthetic pages with their ``html`` and ground-truth article ``text``."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        [_PageGenerator(rng).page() for _ in range(count)], "html string, text string"
    )


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._random = rng
        self._style = rng.choice(_STYLES)
        self._lines = []
        self._share_of_short_lines = rng.choice([0.25, 0.25, 0.25, 1])

    def page(self) -> tuple[str, str]:
        site_name = self._random.choice(
            ["<h1><a href=/>{}</a></h1>", "<p>{}</p>"]
        ).format(self._words(1, 4))
        legal_text = self._random.choice(["&copy; ", "Copyright ", ""]) + self._words(
            2, 14
        )
        before_article = self._maybe(
            "notice", f"<p>We use cookies {self._words(5, 25)}.</p>"
        )
        before_article += self._maybe("header", site_name) + self._around(
            "menu", self._links()
        )
        before_article += self._maybe("advert", self._words(4, 20) + ".")
        after_article = self._maybe("comments", self._comments()) + self._maybe(
            "sidebar", self._links() + self._aside(5, 30)
        )
        after_article += self._around(
            "footer", self._random.choice(["{}", "<p>{}.</p>"]).format(legal_text)
        )
        body = before_article + self._article() + after_article
        return (
            f"<html><body>{self._maybe('wrapper', body) or body}</body></html>",
            "\n".join(self._lines),
        )

    def _article(self) -> str:
        headline = self._content("h1", self._words(2, 10))
        has_sections = self._chance(0.4)
        body = "".join(
            self._section(has_sections) + self._interruption() for _ in self._few(3)
        )
        if self._chance(0.2):
            # Q&A content has the same markup structure as comments.
            body += "".join(
                f"<div>{self._content('b', self._words(1, 5))}{self._paragraph()}</div>"
                for _ in range(3)
            )
        read_more = "".join(
            f"<p><a href=x>{self._words(1, 8)}</a></p>"
            for _ in range(self._random.randint(2, 5))
        )
        body += self._random.choice(["", read_more, self._links()])
        if self._chance(0.15):
            body += self._random.choice(["{}", "<section>{}</section>"]).format(
                f"<h3>Comments</h3>{self._comments()}"
            )
        elif self._chance(0.25) and self._style in _SEMANTIC_STYLES:
            body += self._part("comments", self._comments())
        return (
            headline + self._part("post", body)
            if self._chance(0.2)
            else self._part("post", headline + body)
        )

    def _section(self, wrap_in_element: bool) -> str:
        paragraphs = "".join(self._paragraph() for _ in self._few(6))
        if wrap_in_element and self._chance(0.6):
            tag = self._random.choice(["section", "div"])
            return f"<{tag} {self._misleading_name()}>{paragraphs}</{tag}>"
        return self._part("section", paragraphs) if wrap_in_element else paragraphs

    def _interruption(self) -> str:
        if self._chance(0.5):
            return ""
        if self._style not in _SEMANTIC_STYLES:
            return self._part("advert", f"<a href=x>{self._words(3, 12)}</a>")
        text = self._random.choice([self._aside(4, 40), self._words(2, 25)])
        ambiguous_class = self._random.choice(_AMBIGUOUS_CLASSES)
        variants = [
            f"<div class={ambiguous_class}>{text}</div>",
            f"<form>{text}</form>",
            f"<div aria-hidden=true>{text}</div>",
        ]
        variants += [
            f"<span class=promo>{self._words(1, 12)}</span>",
            "<p>Advertisement</p>",
        ]
        return self._random.choice([*variants, *[self._part("advert", text)] * 3])

    def _paragraph(self) -> str:
        if self._chance(self._share_of_short_lines):
            return self._content(
                self._random.choice(["h2", "p"]),
                self._words(1, 6) + self._random.choice(["", "."]),
            )
        return self._content(
            "p", self._words(8, 90) + self._random.choice(["", *"....?"])
        )

    def _content(self, tag: str, text: str) -> str:
        self._lines.append(text)
        # A short line may be a single link, distinguishable from a menu item only by its neighbouring blocks.
        is_link = tag != "h1" and len(text) < 40 and self._chance(0.1)
        link_chars = (
            len(text)
            if is_link
            else int(
                len(text) * self._random.choice([0, 0, 0, self._random.random() / 2])
            )
        )
        attribute = (
            self._random.choice([self._misleading_name(), "class=responses"])
            if self._chance(0.01)
            else ""
        )
        inline_ad = (
            f"<span class=sponsor>{self._words(1, 6)}</span>"
            if self._chance(0.03)
            else ""
        )
        return f"<{tag} {attribute}><a href=x>{text[:link_chars]}</a>{text[link_chars:]}{inline_ad}</{tag}>"

    def _misleading_name(self) -> str:
        if self._chance(0.7):
            return f"id={self._random.choice(_MISLEADING_IDS)}"
        return f"class={self._random.choice(_MISLEADING_CLASSES)}"

    def _comments(self) -> str:
        template = self._random.choice(["<div><b>{}</b>{}</div>", "{1}"])
        return "".join(
            template.format(self._words(1, 2), self._aside(5, 50)) for _ in self._few(5)
        )

    def _aside(self, min_words: int, max_words: int) -> str:
        return f"<p>{self._words(min_words, max_words)}.</p>"

    def _links(self) -> str:
        items = (
            f"<li><a href=x>{self._words(1, 8)}</a></li>"
            for _ in range(self._random.randint(3, 7))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _part(self, section: str, content: str) -> str:
        tag, names = _PAGE_SECTIONS[section]
        name = self._random.choice(names.split())
        if self._style == "custom" or (self._style == "tags" and tag):
            tag = tag if self._style == "tags" else f"app-{name}"
            return f"<{tag}>{content}</{tag}>"
        attribute_by_style = {
            "id": f"id={name}",
            "codes": f"class=c{list(_PAGE_SECTIONS).index(section)}",
            "bare": "",
        }
        return f"<div {attribute_by_style.get(self._style, f'class={name}')}>{content}</div>"

    def _around(self, section: str, content: str) -> str:
        """Wrap a section, sometimes in a plain ``div``, since even well-structured pages leave some unnamed."""
        return (
            f"<div>{content}</div>"
            if self._chance(0.25)
            else self._part(section, content)
        )

    def _maybe(self, section: str, content: str) -> str:
        return self._around(section, content) if self._chance(0.5) else ""

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _few(self, max_count: int) -> range:
        return range(self._random.randint(1, max_count))

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                _FILLER_WORDS, k=self._random.randint(min_words, max_words)
            )
        )
