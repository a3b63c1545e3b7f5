"""Text analysis.

A token is a maximal run of Unicode letters and numbers in the lowercased text. There is no stemming,
stop word removal or accent folding. Term, phrase and wildcard predicates run as a single regex over the text
and never build the token array, which is several times more expensive.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    size,
    when,
)

WORD_CHAR = r"[\p{L}\p{N}]"
NON_WORD_CHAR = r"[^\p{L}\p{N}]"

# Java lookbehind steps by whole code points only if the pattern contains one above U+FFFF. U+20000 is a letter,
# so adding it does not change the character class.
_LOOKBEHIND_WORD_CHAR = "[\\p{L}\\p{N}\U00020000]"
_TOKEN = re.compile(r"[^\W_]+")
_WILDCARD = re.compile(r"[*?]")


def tokens(text: Column) -> Column:
    """Return the tokens of ``text`` in order. Null input yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(f"{WORD_CHAR}+"), 0)


def tokenize(value: str) -> tuple[str, ...]:
    """Tokenize a query value using the same rules as :func:`tokens`."""
    return tuple(_TOKEN.findall(value.lower()))


def occurrences(token_list: Column, token: Column | str) -> Column:
    """Count the occurrences of ``token`` in ``token_list``."""
    other_tokens = array_remove(token_list, token)
    return when(
        array_contains(token_list, token), size(token_list) - size(other_tokens)
    ).otherwise(0)


def has_phrase(text: Column, words: Sequence[str]) -> Column:
    """Check whether ``text`` contains ``words`` (one or more) as consecutive tokens, in order."""
    return _matches_whole_tokens(
        text, words[0], "".join(f"{NON_WORD_CHAR}+{word}" for word in words[1:])
    )


def has_wildcard(value: str) -> bool:
    """Check whether ``value`` contains ``*`` (zero or more characters) or ``?`` (exactly one)."""
    return _WILDCARD.search(value) is not None


def has_token_like(text: Column, pattern: str) -> Column:
    """Check whether any token of ``text`` fully matches the lowercased wildcard ``pattern``."""
    pattern = pattern.lower()
    if not _TOKEN.fullmatch(_WILDCARD.sub("x", pattern)):
        return lit(False)
    prefix, suffix_regex = _split_pattern(pattern, WORD_CHAR)
    return _matches_whole_tokens(
        text, prefix, suffix_regex if prefix else f"(?={WORD_CHAR}){suffix_regex}"
    )


def is_like(keyword: Column, pattern: str) -> Column:
    """Check whether ``keyword`` fully matches the wildcard ``pattern``. Its prefix is pushed down to the file scan."""
    prefix, suffix_regex = _split_pattern(pattern, ".")
    has_prefix = keyword.startswith(prefix)
    return (
        has_prefix
        if suffix_regex == ".*"
        else has_prefix & keyword.rlike(rf"(?s)\A{re.escape(prefix)}{suffix_regex}\z")
    )


def _split_pattern(pattern: str, char_class: str) -> tuple[str, str]:
    """Split a wildcard pattern into its literal prefix and a regex for the remainder."""
    prefix = _WILDCARD.split(pattern, maxsplit=1)[0]
    first, *after_stars = (
        "".join(char_class if char == "?" else re.escape(char) for char in part)
        for part in re.split(r"\*+", pattern[len(prefix) :])
    )
    # Between two ``*`` wildcards the leftmost match is always sufficient, so atomic groups can prevent backtracking.
    middle = "".join(f"(?>{char_class}*?{part})" for part in after_stars[:-1])
    last = f"{char_class}*{after_stars[-1]}" if after_stars else ""
    return prefix, first + middle + last


def _matches_whole_tokens(text: Column, prefix: str, suffix_regex: str) -> Column:
    # The substring check rejects most rows without decoding them. Starting the regex with the literal prefix
    # lets it skip from one occurrence to the next and check token boundaries only there.
    lowered = lower(text)
    return lowered.contains(prefix) & lowered.rlike(
        f"{prefix}(?<!{_LOOKBEHIND_WORD_CHAR}{prefix}){suffix_regex}(?!{WORD_CHAR})"
    )
