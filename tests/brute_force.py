"""Pure Python reference implementation of the search semantics. Favours clarity and shares no code with the library."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable, Sequence
from fnmatch import fnmatchcase
from functools import cache
from itertools import groupby

Test = Callable[[dict], bool]

KEYWORD_FIELDS = ("id", "shard", "device", "message_type", "tags")
INTEGER_FIELDS = ("severity", "duration_ms", "codes")
TEXT_FIELDS = ("title", "body")


@cache
def tokens(text: str | None) -> tuple[str, ...]:
    runs = groupby(
        (text or "").lower(), key=lambda char: unicodedata.category(char)[0] in "LN"
    )
    return tuple("".join(run) for is_word, run in runs if is_word)


def has_phrase(text: str | None, phrase: str) -> bool:
    words, terms = tokens(text), tokens(phrase)
    return bool(terms) and any(
        words[i : i + len(terms)] == terms
        for i, word in enumerate(words)
        if word == terms[0]
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def sort_docs(
    docs: Iterable[dict], sort_keys: Sequence[tuple[str, bool]]
) -> list[dict]:
    """Sort by ``(field, descending)`` pairs, then by id, with nulls and NaNs last."""
    ordered = sorted(docs, key=lambda doc: doc["id"])
    for field, descending in reversed(sort_keys):
        present = [
            doc
            for doc in ordered
            if doc[field] is not None and doc[field] == doc[field]
        ]
        missing = [
            doc for doc in ordered if doc[field] is None or doc[field] != doc[field]
        ]
        ordered = (
            sorted(present, key=lambda doc: doc[field], reverse=descending) + missing
        )
    return ordered


def compile_query(text: str | None) -> Test:
    """Compile a query string into a document predicate. Raises ValueError if the query is invalid."""
    return _query(text) if text else lambda doc: True


def _query(text: str) -> Test:
    if text in ("*", "*:*"):
        return lambda doc: True
    if text.startswith("-"):
        inner = _query(text[1:])
        return lambda doc: not inner(doc)
    if text.startswith("(") and text.endswith(")"):
        for separator, combine in ((" AND ", all), (" OR ", any)):
            if (
                len(clauses := _split_top_level(text[1:-1], separator)) > 1
                or combine is any
            ):
                subqueries = [_query(clause) for clause in clauses]
                return lambda doc: combine(subquery(doc) for subquery in subqueries)
    match = re.fullmatch(r"(\w+):(.*)", text, re.DOTALL)
    predicates = [
        _build_field_predicate(field, match[2] if match else text)
        for field in ([match[1]] if match else TEXT_FIELDS)
    ]
    return lambda doc: any(predicate(doc) for predicate in predicates)


def _split_top_level(text: str, separator: str) -> list[str]:
    """Split on ``separator``, ignoring occurrences inside quotes or parentheses."""
    parts = []
    for part in text.split(separator):
        unquoted = re.sub(r'"[^"]*"', "", parts[-1]) if parts else ""
        if '"' in unquoted or unquoted.count("(") != unquoted.count(")"):
            parts[-1] += separator + part
        else:
            parts.append(part)
    return parts


def _build_field_predicate(field: str, text: str) -> Test:
    if field not in (*KEYWORD_FIELDS, *INTEGER_FIELDS, *TEXT_FIELDS):
        raise ValueError(field)
    if text.startswith("[") and text.endswith("]"):
        low, high = text[1:-1].split(" TO ")
        checks = [_build_range_predicate(field, low, high)]
    else:
        terms = (
            _split_top_level(text[1:-1], " OR ")
            if text.startswith("(") and text.endswith(")")
            else [text]
        )
        checks = [
            (
                _build_range_predicate(field, "*", "*")
                if term == "*"
                else _build_value_predicate(field, term)
            )
            for term in terms
        ]

    def predicate(doc: dict) -> bool:
        values = (
            doc.get(field) if isinstance(doc.get(field), list) else [doc.get(field)]
        )
        return any(
            check(value) for value in values if value is not None for check in checks
        )

    return predicate


def _build_range_predicate(field: str, *bounds: str) -> Callable:
    low, high = (
        None if bound == "*" else _parse_field_value(field, _parse_bare_term(bound))
        for bound in bounds
    )

    def in_range(value) -> bool:
        return (low is None or value >= low) and (high is None or value <= high)

    return (
        (lambda text: any(map(in_range, tokens(text))))
        if field in TEXT_FIELDS
        else in_range
    )


def _build_value_predicate(field: str, text: str) -> Callable:
    is_quoted = re.fullmatch(r'"[^"]*"', text)
    term = _parse_field_value(
        field, text[1:-1] if is_quoted else _parse_bare_term(text)
    )
    if not is_quoted and set(text) & set("*?"):
        return lambda value: any(
            fnmatchcase(word, term)
            for word in (tokens(value) if field in TEXT_FIELDS else [value])
        )
    return (
        (lambda value: has_phrase(value, term)) if field in TEXT_FIELDS else term.__eq__
    )


def _parse_bare_term(text: str) -> str:
    if (
        not text
        or text[0] == "-"
        or any(char.isspace() or char in '()[]":' for char in text)
    ):
        raise ValueError(text)
    return text


def _parse_field_value(field: str, text: str) -> int | str:
    if field not in INTEGER_FIELDS:
        return text.lower() if field in TEXT_FIELDS else text
    if not (text.isascii() and text.isdigit() and len(text) <= 18):
        raise ValueError(text)
    return int(text)
