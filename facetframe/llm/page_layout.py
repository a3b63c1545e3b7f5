"""Derive per-block features for the content classifier from a page's structure."""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

from facetframe.llm.element_names import (
    HINTS,
    SAYS,
    SUGGESTS,
    find_boilerplate_words,
    name_words,
    score_boilerplate_names,
)
from facetframe.llm.html_blocks import TEXT_TAGS, Block, Element

_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_HEADER_WORDS = frozenset(("head", "header"))
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
# Boilerplate elements that may enclose the content, either as layout wrappers or because of an unclosed tag.
_LAYOUT_WORDS = frozenset("form nav side sidebar".split())
# Elements that hold a single piece of text, or only group such pieces within an article.
_STRUCTURAL_TAGS = TEXT_TAGS | frozenset("dl figure header hgroup ol ul".split())
_SUBHEADINGS = ("h2", "h3", "h4", "h5", "h6")

# "Comments" in English, French, German, Spanish, Portuguese, Italian and Dutch.
_COMMENT_WORDS_PATTERN = (
    "comments?|commentaires?|(?:leser)?kommentare?|coment[aá]rios?|commenti|reacties"
)
_COMMENTS_HEADING = re.compile(
    rf"(?:\d+ |reader |user )?(?:{_COMMENT_WORDS_PATTERN})(?: \(\d+\))?:?"
    r"|\d+ (?:repl(?:y|ies)|responses?)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_ADVERT_LABEL = re.compile(
    "advertisement|anzeige|publicidad|publicité|sponsored(?: content| links)?",
    re.IGNORECASE,
)
_NOTICE = re.compile(
    r"©|copyright|rights reserved|cookies|privacy policy|newsletter|^advertisement|^sponsored"
)
_MAX_NOTICE_CHARS = 300
_PARAGRAPH_CHARS = 150
_LABEL_CHARS = 50
_MAX_HEADLINE_DISTANCE = 3
_ARTICLE_FACTOR = 12
_CONTENT_FACTOR = 3
_HEADLINE_FACTOR = 4
_OPENING_FACTOR = 2
_RECORD_FACTOR = 0.25


class Features(NamedTuple):
    """One number per feature: either its value for a block or its weight in the classifier."""

    constant: float
    # Text features of the block, and the text density of its container.
    log_length: float
    link_share: float
    link_share_in_list: float
    ends_sentence: float
    sounds_like_notice: float
    container_log_length: float
    container_link_share: float
    # Position in the page.
    is_headline: float
    in_main_container: float
    placed_like_main_text: float
    outside_declared_article: float
    in_prose_section: float
    # Boilerplate signals from enclosing tags, classes and ids, comment headings, ad labels and aria-hidden.
    in_furniture_tag: float
    class_hints: float
    class_suggests: float
    class_says: float
    id_hints: float
    id_suggests: float
    id_says: float
    is_announced_furniture: float
    is_hidden_from_screen_readers: float


NAME_FEATURES = tuple(
    name for name in Features._fields if name.startswith(("class_", "id_"))
)
"""Features whose weights must not be positive: a boilerplate-like class or id is never evidence of content."""


class _ElementContext(NamedTuple):
    """State inherited from an element's ancestors. Elements with the same tag and class chain share a ``path``."""

    container: Element
    article: Element | None = None
    is_content: bool = False
    path: int = -1
    by_tag: bool = False
    by_class: int = 0
    by_id: int = 0
    is_announced: bool = False
    is_muted: bool = False

    @property
    def seems_furniture(self) -> bool:
        """Whether the element is likely boilerplate and should be skipped when searching for the main container."""
        by_name = max(self.by_class, self.by_id - self.is_content) >= SUGGESTS
        return self.by_tag or self.is_announced or by_name


class PageLayout:
    """Identifies a page's boilerplate regions, main content container and headline."""

    def __init__(self, blocks: list[Block], elements: list[Element]):
        wrappers, (comment_sections, self._remarks) = _find_content_wrappers(
            blocks, elements
        ), _find_comment_sections(blocks)
        contexts = _settings(elements, wrappers, comment_sections)
        if not _has_content_outside_boilerplate(blocks, contexts):
            contexts = _settings(
                elements, wrappers | _find_layout_containers(elements), comment_sections
            )
        self._settings = contexts
        self._openers = _openers(blocks)
        self._records = self._signed_records(blocks)
        scores = self._container_scores(blocks)
        main = max(scores, key=scores.get, default=None)
        self._has_article = main is not None and contexts[main].article is not None
        self._inside = (
            {contexts[main].article or self._under_its_headline(main)}
            if main
            else set()
        )
        if main and main.attributes.get("class"):
            # An article split by ads continues in other containers with the same tag and class path.
            same_path = (
                other for other in scores if contexts[other].path == contexts[main].path
            )
            self._inside.update(
                other
                for other in same_path
                if scores[other] >= max(scores[main] / 8, _PARAGRAPH_CHARS)
            )
        for element in elements:
            if element.parent in self._inside:
                self._inside.add(element)

        main_indices = [
            index for index, block in enumerate(blocks) if block.element in self._inside
        ]
        self._main_paths = {
            contexts[blocks[index].element].path for index in main_indices
        }
        preceding_indices = (
            range(max(main_indices[0] - _MAX_HEADLINE_DISTANCE, 0), main_indices[0])
            if main_indices
            else ()
        )
        candidates = (
            blocks[index].element
            for index in (*main_indices, *reversed(preceding_indices))
        )
        self._headline = next(
            (element for element in candidates if element.tag == "h1"), None
        )

        self._blocks, self._chars, self._linked, self._prose = (
            Counter() for _ in range(4)
        )
        for block in blocks:
            container = self.container(block)
            self._blocks[container] += 1
            self._chars[container] += len(block.text)
            self._linked[container] += len(block.text) * block.link_share
            self._prose[container] += (
                len(block.text)
                * (1 - block.link_share)
                * (block.element.tag in TEXT_TAGS)
            )

    def container(self, block: Block) -> Element:
        """Return the block's nearest enclosing element that is not inline or structural (paragraph, heading, list)."""
        return self._settings[block.element].container

    def features(self, block: Block) -> Features:
        text = block.text
        context = self._settings[block.element]
        in_main = block.element in self._inside
        container = context.container
        container_chars = self._chars[context.container]
        is_comment = context.is_announced or block in self._remarks
        return Features(
            constant=1,
            log_length=_log_length(len(text)),
            link_share=block.link_share,
            link_share_in_list=block.link_share * (block.element.tag == "li"),
            ends_sentence=text[-1] in '.!?…。"”»',
            sounds_like_notice=not in_main
            and len(text) < _MAX_NOTICE_CHARS
            and bool(_NOTICE.search(text.lower())),
            container_log_length=_log_length(container_chars / self._blocks[container]),
            container_link_share=self._linked[container] / container_chars,
            is_headline=block.element is self._headline,
            in_main_container=in_main,
            placed_like_main_text=not in_main and context.path in self._main_paths,
            outside_declared_article=self._has_article and not context.article,
            in_prose_section=in_main
            and container.tag == "section"
            and 2 * self._prose[container] > container_chars,
            in_furniture_tag=context.by_tag,
            class_hints=context.by_class == HINTS,
            class_suggests=context.by_class == SUGGESTS,
            class_says=context.by_class == SAYS,
            id_hints=context.by_id == HINTS,
            id_suggests=context.by_id == SUGGESTS,
            id_says=context.by_id == SAYS,
            is_announced_furniture=is_comment or bool(_ADVERT_LABEL.fullmatch(text)),
            is_hidden_from_screen_readers=context.is_muted,
        )

    def _under_its_headline(self, main: Element) -> Element:
        """Return the parent if it starts with its own headline (so ``main`` is only a section), otherwise ``main``."""
        return main.parent if self._opens_with_headline(main.parent) else main

    def _opens_with_headline(self, element: Element | None) -> bool:
        if element is None or element.tag in ("", "html", "body"):
            return False
        first_block = self._openers[element]
        return (
            first_block.element.tag == "h1"
            and first_block.link_share < 0.9
            and self.container(first_block) is element
        )

    def _signed_records(self, blocks: list[Block]) -> set[Element]:
        """Find sibling containers that look like user comments: a short label followed by paragraphs."""
        labelled = {
            container
            for container in {
                self.container(block) for block in blocks if block.element.tag == "p"
            }
            if (first_block := self._openers[container]).element.tag not in TEXT_TAGS
            and len(first_block.text) < _LABEL_CHARS
        }
        sibling_counts = Counter((record.parent, record.tag) for record in labelled)
        return {
            record
            for record in labelled
            if sibling_counts[record.parent, record.tag] > 1
        }

    def _container_scores(self, blocks: list[Block]) -> Counter[Element]:
        """Score containers by the length of their non-link text, with half of each score also added to the parent.

        Scores are boosted for elements marked up as content and for containers at or directly after a headline. They
        are reduced for containers that look like entries in a comment list.
        """
        scores = Counter()
        headline_containers = set()
        follows_headline = False
        for block in blocks:
            context = self._settings[block.element]
            if context.seems_furniture or block in self._remarks:
                continue
            factor = (
                _ARTICLE_FACTOR
                if context.article
                else _CONTENT_FACTOR if context.is_content else 1
            )
            factor *= _RECORD_FACTOR if context.container in self._records else 1
            block_score = len(block.text) * (1 - block.link_share) * factor
            contributions = {context.container: block_score}
            if (parent := context.container.parent) and parent.tag not in (
                "",
                "html",
                "body",
                "tr",
            ):
                contributions[parent] = block_score / 2
            for container, contribution in contributions.items():
                scores[container] += contribution
            is_headline = block.element.tag == "h1" and block.link_share < 0.9
            if is_headline or follows_headline:
                headline_containers.update(contributions)
            follows_headline = is_headline
        for container in headline_containers:
            scores[container] *= _HEADLINE_FACTOR * (
                _OPENING_FACTOR if self._opens_with_headline(container) else 1
            )
        return scores


def _log_length(num_chars: float) -> float:
    return max(-2.0, min(math.log(num_chars / _PARAGRAPH_CHARS), 1.0))


def _openers(blocks: list[Block]) -> dict[Element, Block]:
    """Map each element that contains blocks to its first block."""
    first_blocks = {}
    for block in blocks:
        element = block.element
        while element and element not in first_blocks:
            first_blocks[element], element = block, element.parent
    return first_blocks


def _find_content_wrappers(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Find the elements that wrap the page's content regardless of their names, e.g. ``<div class="sidebar-left">``."""
    char_counts = Counter()
    for block in blocks:
        char_counts[block.element] += len(block.text)
    with_main, with_article, with_headline = (
        {element for element in elements if element.tag == tag}
        for tag in ("main", "article", "h1")
    )
    for element in reversed(elements[1:]):
        char_counts[element.parent] += char_counts[element]
        for ancestors in (with_main, with_article, with_headline):
            if element in ancestors:
                ancestors.add(element.parent)
    total_chars = char_counts[elements[0]]
    full_page_forms = {
        element
        for element in elements
        if element.tag == "form" and char_counts[element] == total_chars
    }
    headline_wrappers = {
        element
        for element in with_headline
        if element.tag == "article" or 2 * char_counts[element] > total_chars
    }
    # When a modal dialog is open, the entire page behind it is marked aria-hidden.
    behind_dialog = {
        node
        for node in filter(_is_aria_hidden, elements)
        if node in with_article or 2 * char_counts[node] > total_chars
    }
    return (
        with_main
        | full_page_forms
        | {
            node
            for node in headline_wrappers | behind_dialog
            if node.tag not in _BOILERPLATE_TAGS
        }
    )


def _find_comment_sections(blocks: list[Block]) -> tuple[set[Element], set[Block]]:
    """Find the comment sections and comment blocks introduced by a heading such as "3 Comments".

    Sections are the elements that start with the heading. Blocks run from the heading to the next sibling heading of
    the same or a higher level, or to the end of the heading's parent.
    """
    sections = set()
    comment_blocks = set()
    visit_order = {}
    opened_by_heading = []
    heading = None
    for index, block in enumerate(blocks):
        opened, element = [], block.element
        while element and element not in visit_order:
            opened.append(element)
            element = element.parent
        # `element` is now the lowest common ancestor of this block and the previous one.
        if element in opened_by_heading and element.tag != "article":
            sections.add(element)
        tag = block.element.tag
        if heading:
            is_next_section = element is heading.parent and "h1" <= tag <= heading.tag
            heading = (
                None
                if is_next_section or visit_order[element] < visit_order[heading.parent]
                else heading
            )
        is_comments_heading = (
            index and tag in _SUBHEADINGS and _COMMENTS_HEADING.fullmatch(block.text)
        )
        opened_by_heading, heading = (
            (opened, block.element) if is_comments_heading else ([], heading)
        )
        if heading:
            comment_blocks.add(block)
        visit_order.update((node, len(visit_order)) for node in reversed(opened))
    return sections, comment_blocks


def _has_content_outside_boilerplate(
    blocks: list[Block], contexts: dict[Element, _ElementContext]
) -> bool:
    """Check for a headline, marked-up content or at least a paragraph of non-link text outside the boilerplate."""
    candidates = [
        block for block in blocks if not contexts[block.element].seems_furniture
    ]
    if any(
        block.element.tag == "h1" or contexts[block.element].is_content
        for block in candidates
    ):
        return True
    return (
        sum(len(block.text) * (1 - block.link_share) for block in candidates)
        >= _PARAGRAPH_CHARS
    )


def _find_layout_containers(elements: list[Element]) -> set[Element]:
    """Find ancestors of marked-up content with no boilerplate other than :data:`_LAYOUT_WORDS` on the path to it."""
    containers = set()
    for element in reversed(elements[1:]):
        words = _get_element_words(element)
        boilerplate_words = find_boilerplate_words(words) | words & _BOILERPLATE_TAGS
        if not boilerplate_words <= _LAYOUT_WORDS:
            containers.discard(element)
        elif element in containers or (
            words & _CONTENT_WORDS
            and not boilerplate_words
            and not words & _HEADER_WORDS
        ):
            containers.add(element.parent)
    return containers


def _settings(
    elements: list[Element], wrappers: set[Element], comment_sections: set[Element]
) -> dict[Element, _ElementContext]:
    root, path_ids = elements[0], {}
    contexts = {root: _ElementContext(root)}
    for element in elements[1:]:
        tag = element.tag
        inherited = contexts[element.parent]
        words = _get_element_words(element)
        can_be_boilerplate = element not in wrappers
        classes, element_id = (
            _get_class_and_id(element) if can_be_boilerplate else ("", "")
        )
        is_site_header = (
            not words.isdisjoint(_HEADER_WORDS)
            and not inherited.article
            and words.isdisjoint(_ARTICLE_WORDS)
        )
        contexts[element] = _ElementContext(
            container=(
                inherited.container
                if tag in _STRUCTURAL_TAGS or element.is_inline
                else element
            ),
            article=inherited.article or (element if tag == "article" else None),
            is_content=inherited.is_content or not words.isdisjoint(_CONTENT_WORDS),
            path=path_ids.setdefault(
                (inherited.path, tag, element.attributes.get("class")), len(path_ids)
            ),
            by_tag=inherited.by_tag
            or (
                can_be_boilerplate
                and (is_site_header or tag in _BOILERPLATE_TAGS or tag == "form")
            ),
            by_class=max(inherited.by_class, score_boilerplate_names(classes)),
            by_id=max(inherited.by_id, score_boilerplate_names(element_id)),
            is_announced=inherited.is_announced
            or (can_be_boilerplate and element in comment_sections),
            is_muted=inherited.is_muted
            or (can_be_boilerplate and _is_aria_hidden(element)),
        )
    return contexts


def _is_aria_hidden(element: Element) -> bool:
    return element.attributes.get("aria-hidden") == "true"


def _get_class_and_id(element: Element) -> tuple[str, str]:
    """Return an element's classes and id, ignoring uninformative ones: those on html or body, and heading anchors."""
    if element.tag in ("html", "body"):
        return "", ""
    is_anchor = element.tag in TEXT_TAGS and element.tag != "p"
    return element.classes, "" if is_anchor else element.attributes.get("id", "")


def _get_element_words(element: Element) -> set[str]:
    classes, element_id = _get_class_and_id(element)
    return (
        {element.tag, *name_words(f"{classes} {element_id}")}
        if classes or element_id
        else {element.tag}
    )
