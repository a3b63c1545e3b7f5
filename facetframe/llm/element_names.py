"""Score how strongly an element's class, id or custom tag indicates boilerplate. The score is only a heuristic."""

from __future__ import annotations

import re

HINTS, SUGGESTS, SAYS = 1, 2, 3

# Words that almost always indicate boilerplate.
_STRONG_BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs byline comment commentlist
    comments complementary consent contentinfo cookie cookies copyright disqus footer gdpr login masthead menu menubar
    modal nav navbar navigation newsletter notice pager pagination popup promo sidebar signup sponsor sponsored
    subscribe toolbar topbar widget
    """.split())
# Ambiguous words, used for article content as often as for boilerplate.
_WEAK_BOILERPLATE_WORDS = frozenset("""
    alert dialog disclaimer discussion foot form legal meta recommended related replies reply respond responses
    search share sharing side social tags teaser trending
    """.split())
# Words that only describe layout or position.
_NEUTRAL_WORDS = frozenset("""
    app area articles bar block bottom box button buttons container content entry global icons inline inner item items
    left link links list main outer page panel post posts primary right row secondary section site slot stories thread
    top unit user wrap wrapper
    """.split())

_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Ignore modifier names such as "has-sidebar" and auto-generated fragments such as "9ad3".
_IGNORED_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*|(?<![^\W_])[^\W_]*?\d[a-zA-Z][^\W_]*"
)


def name_words(names: str) -> set[str]:
    """Tokenize space-separated names into a set of lower-case words."""
    return set(map(str.lower, _WORD.findall(_IGNORED_NAME_PATTERN.sub("", names))))


def find_boilerplate_words(words: set[str]) -> set[str]:
    return (words & _STRONG_BOILERPLATE_WORDS) | (words & _WEAK_BOILERPLATE_WORDS)


def score_boilerplate_names(names: str) -> int:
    """Return a score from 0 to ``SAYS``. A single weak word scores lower, as does a name like "cookie-recipe"."""
    if not (matched_words := names and find_boilerplate_words(name_words(names))):
        return 0
    matching_word_sets = [
        words for words in map(name_words, names.split()) if words & matched_words
    ]
    is_strong_match = (
        len(matched_words) > 1 or matched_words <= _STRONG_BOILERPLATE_WORDS
    )
    return (
        HINTS
        + is_strong_match
        + any(words - matched_words <= _NEUTRAL_WORDS for words in matching_word_sets)
    )
