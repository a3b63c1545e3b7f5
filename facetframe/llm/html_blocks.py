"""Parse HTML, including malformed markup, into visible text blocks and their containing elements."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from facetframe.llm.element_names import score_boilerplate_names

_TAG_BODY = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style|title|textarea|noscript|noframes|iframe)(?=[\s>]){_TAG_BODY}(?<!/)>.*?(?:</\1\b[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+)({_TAG_BODY})(?:>|\Z)
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | !\[CDATA\[.*?(?:]]>|\Z)
        | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_HINT_PATTERN = re.compile("hidden|none", re.IGNORECASE)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Block-level elements, void elements, and elements whose content is excluded from the extracted text.
_BLOCK_TAGS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul
    """.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
TEXT_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split()
)
"""Elements that contain a single passage of text."""
# Inside code, a class such as "comment" is for syntax highlighting and does not indicate boilerplate.
_CODE_TAGS = ("code", "pre")

# Start tag -> (open tags it implicitly closes, scope tags that prevent this if opened in between).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}


@dataclass(eq=False)
class Element:
    """A block-level element, or an inline element with a boilerplate-like name. The root has no tag or parent."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    is_inline: bool = False

    @property
    def classes(self) -> str:
        """The element's classes, role and custom tag name (if any), separated by spaces."""
        names = [
            self.attributes.get("class"),
            self.attributes.get("role"),
            "-" in self.tag and self.tag,
        ]
        return " ".join(filter(None, names))


class Block(NamedTuple):
    """A run of whitespace-normalised text, with its link density and location in the page.

    A block is usually a whole ``line``. An inline :class:`Element` splits a line into several blocks so that its text
    can be classified separately.
    """

    text: str
    link_share: float
    element: Element
    line: int
    as_written: str


def join_blocks(blocks: Iterable[Block]) -> str:
    """Join the text of blocks given in document order, merging blocks that belong to the same line."""
    lines = (
        "".join(block.as_written for block in line)
        for _, line in groupby(blocks, attrgetter("line"))
    )
    return "\n".join(" ".join(line.split()) for line in lines)


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's blocks and elements, both in document order. Runs in time linear in the page length."""
    parser = _BlockParser()
    tokens = _MARKUP.split(html)
    parser.add_text(tokens[0])
    for is_end_tag, tag, tag_body, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), tag_body)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks, parser.elements


class _BlockParser:
    """Tracks the stack of open elements and repairs invalid nesting much as a browser does."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("", {}, None)]
        # Stack of open elements, as (tag, nearest block-level element, whether its text is hidden).
        self._open: list[tuple[str, Element, bool]] = [("", self.elements[0], False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._texts: list[str] = []
        self._link_chars = self._line = 0
        self._has_text = False

    def add_text(self, text: str) -> None:
        if not self._open[-1][2]:
            self._texts.append(decoded := _decode_entities(text))
            self._has_text = self._has_text or not decoded.isspace()
            if self._depths["a"]:
                self._link_chars += len(decoded.strip())

    def start(self, tag: str, tag_body: str) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._open[-1][2]:
                self.end_block()
            return
        # Treat a custom element as block-level unless it appears within inline text.
        is_block = tag in _BLOCK_TAGS or (
            "-" in tag and not self._has_text and self._open[-1][1].tag not in TEXT_TAGS
        )
        if is_block and self._open[-1][1].tag == "p":
            self.end("p")
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self.end(self._open[close_depth][0])
        _, element, is_hidden = self._open[-1]
        if tag_body.endswith("/") and tag != "a" and tag not in _BLOCK_TAGS:
            return
        if is_block:
            self.end_block()
            self.elements.append(
                element := Element(tag, _parse_attributes(tag_body), element)
            )
        elif ("-" in tag or "class" in tag_body) and not (
            is_hidden or tag in _SKIPPED_TAGS or self._innermost(_CODE_TAGS)
        ):
            if score_boilerplate_names(
                (
                    inline_element := Element(
                        tag, _parse_attributes(tag_body), element, is_inline=True
                    )
                ).classes
            ):
                self._end_run()
                self.elements.append(element := inline_element)
        self._depths[tag].append(len(self._open))
        self._open.append(
            (
                tag,
                element,
                is_hidden
                or tag in _SKIPPED_TAGS
                or _has_hidden_attribute(tag_body, is_block),
            )
        )

    def end(self, tag: str) -> None:
        if not self._depths[tag]:
            if tag in ("p", "br"):
                self.end_block()
            return
        depth = self._depths[tag][-1]
        parent, element, innermost = (
            self._open[level][1] for level in (depth - 1, depth, -1)
        )
        if element is innermost and element is not parent and element.is_inline:
            self._end_run()
        elif element is not parent or tag in _SKIPPED_TAGS:
            if parent is not innermost:
                self.end_block()
        elif element is not innermost:
            # Closing an inline element from inside a block opened after it leaves that block open.
            self._depths[tag].pop()
            self._open[depth] = ("", *self._open[depth - 1][1:])
            return
        while len(self._open) > depth:
            if closed_tag := self._open.pop()[0]:
                self._depths[closed_tag].pop()

    def end_block(self) -> None:
        self._end_run()
        self._texts, self._line, self._has_text = [], self._line + 1, False

    def _end_run(self) -> None:
        """Flush buffered text as a block. Whitespace alone emits no block but still separates adjacent runs."""
        raw_text = "".join(self._texts)
        if text := " ".join(raw_text.split()):
            link_density = min(self._link_chars / len(text), 1.0)
            self.blocks.append(
                Block(text, link_density, self._open[-1][1], self._line, raw_text)
            )
        self._texts, self._link_chars = [" "] if raw_text[-1:].isspace() else [], 0

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. Such a character reference is invalid anyway.
        return unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))


def _parse_attributes(tag_body: str) -> dict[str, str]:
    return (
        {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(tag_body)
        }
        if tag_body
        else {}
    )


def _has_hidden_attribute(tag_body: str, is_block: bool) -> bool:
    """Inline text that screen readers skip is an icon. A block that they skip may be a whole page behind a dialog."""
    if not tag_body or not _HIDDEN_HINT_PATTERN.search(tag_body):
        return False
    attributes = _parse_attributes(tag_body)
    is_hidden_by_style = bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    return (
        is_hidden_by_style
        or "hidden" in attributes
        or (attributes.get("aria-hidden") == "true" and not is_block)
    )
