"""Evaluate queries against postings instead of the original texts.

The postings relevant to a query are aggregated per document into a sparse term vector for each text field. A
collection over those rows evaluates every text predicate against the term vectors, so any query and its scores use
the same expressions, and return the same results, as a search without an index.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    map_keys,
    size,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType

from facetframe.collection import Collection, quoted
from facetframe.fields import Field
from facetframe.functions.text import is_like, tokenize
from facetframe.functions.values import reduce_balanced, holds, is_in_list
from facetframe.operators.terms import ALL_TEXTS_TERM
from facetframe.plans.predicates import AllOf, AnyOf, Between, FieldTest, Match, Query

FieldTerm = tuple[str, str]
"""A ``(text field name, term)`` pair."""


@dataclass(frozen=True, eq=False)
class IndexedField(Field):
    """A text field backed by the term vector ``gathered``: a struct of the text ``length`` and a sparse ``terms`` map."""

    gathered: Column

    def exists(self) -> Column:
        return holds(self.gathered["length"] > 0)

    def has_phrase(self, words: Iterable[str]) -> Column:
        entries = [try_element_at(self.gathered["terms"], lit(word)) for word in words]
        if len(entries) < 2:
            return entries[0].isNotNull() if entries else lit(False)
        start_positions = [
            _shift_positions(entry["positions"], -offset)
            for offset, entry in enumerate(entries)
        ]
        return size(reduce_balanced(array_intersect, start_positions)) > 0

    def fits(self, pattern: str) -> Column:
        return (
            self.exists()
            if pattern == "*"
            else self._any_token(lambda term: is_like(term, pattern.lower()))
        )

    def words(self) -> Column:
        return self.gathered

    def frequency(self, words: Column, word: str) -> Column:
        return coalesce(try_element_at(words["terms"], lit(word))["frequency"], lit(0))

    def length(self, words: Column) -> Column:
        return coalesce(words["length"], lit(0))

    def _any_token(self, predicate: Callable[[Column], Column]) -> Column:
        return F.exists(map_keys(self.gathered["terms"]), predicate)


class IndexedCollection(Collection):
    """A collection with the term vector columns from :func:`aggregate_postings`. The text columns are optional."""

    def _resolve(self, name: str) -> Field:
        if name not in self.text_fields:
            return super()._resolve(name)
        has_text = self._path(name)[0] in self.docs.columns
        base_field = (
            super()._resolve(name)
            if has_text
            else Field(name, quoted(name), StringType(), False, True)
        )
        return IndexedField(
            **vars(base_field),
            gathered=col(_indexed_column_name(list(self.text_fields).index(name))),
        )


@dataclass
class QueryTerms:
    """The terms needed to evaluate a query: exact ``words``, plus terms that match ``patterns`` or ``ranges``."""

    words: set[FieldTerm] = field(default_factory=set)
    patterns: set[FieldTerm] = field(default_factory=set)
    ranges: set[tuple[str, Any, Any]] = field(default_factory=set)
    has_phrases: bool = False

    @classmethod
    def of(cls, query: Query, collection: Collection) -> QueryTerms:
        query_terms = cls()
        for predicate in query.tests():
            for name in (
                target.name for target in predicate.fields(collection) if target.is_text
            ):
                query_terms._add(predicate, name)
        return query_terms

    def condition(self, expansions: Mapping[str, list[str]] | None = None) -> Column:
        """Build the filter on ``term`` and ``field_name``. Patterns in ``expansions`` are matched by their term lists."""
        term = col("term")
        expansions = expansions or {}
        filters = []
        for name in sorted({name for name, _ in self.words}):
            filters.append(
                (
                    name,
                    is_in_list(
                        term,
                        sorted(
                            word
                            for word_field, word in self.words
                            if word_field == name
                        ),
                    ),
                )
            )
        for name, pattern in sorted(self.patterns):
            filters.append(
                (
                    name,
                    (
                        is_in_list(term, expansions[pattern])
                        if pattern in expansions
                        else is_like(term, pattern)
                    ),
                )
            )
        for name, low, high in self.ranges:
            lower_filter = term >= ("" if low is None else str(low).lower())
            filters.append(
                (
                    name,
                    (
                        lower_filter
                        if high is None
                        else lower_filter & (term <= str(high).lower())
                    ),
                )
            )
        return reduce_balanced(
            operator.or_,
            [cond & (col("field_name") == name) for name, cond in filters]
            or [lit(False)],
        )

    def _add(self, predicate: Query, field_name: str) -> None:
        if _matches_any_token(predicate):
            self.words.add((field_name, ALL_TEXTS_TERM))
        if isinstance(predicate, Match):
            phrases = [tokenize(str(value)) for value in predicate.values]
            self.words.update(
                (field_name, word) for phrase in phrases for word in phrase
            )
            self.patterns.update(
                (field_name, pattern.lower())
                for pattern in predicate.patterns
                if pattern != "*"
            )
            self.has_phrases |= any(len(phrase) > 1 for phrase in phrases)
        elif not _matches_any_token(predicate):
            self.ranges.add((field_name, predicate.low, predicate.high))


def requires_term_match(query: Query, collection: Collection) -> bool:
    """Return whether every match of ``query`` must contain one of its :class:`QueryTerms`. False for a negation."""
    if isinstance(query, FieldTest):
        return all(target.is_text for target in query.fields(collection))
    if isinstance(query, (AllOf, AnyOf)) and not query.is_deep:
        return (any if isinstance(query, AllOf) else all)(
            requires_term_match(part, collection) for part in query.parts
        )
    return False


def aggregate_postings(
    postings: DataFrame, text_fields: Iterable[str], with_positions: bool
) -> DataFrame:
    """Return one row per ``key`` with a term vector for each text field. Positions are read only if requested."""
    entry = struct(
        "term", struct("frequency", *(["positions"] if with_positions else []))
    )
    term_vectors = []
    for i, name in enumerate(text_fields):
        in_field = col("field_name") == name
        terms = map_from_entries(
            collect_list(when(in_field & (col("term") != ALL_TEXTS_TERM), entry))
        )
        length = F.max(when(in_field, col("field_length")))
        term_vectors.append(
            struct(terms.alias("terms"), length.alias("length")).alias(
                _indexed_column_name(i)
            )
        )
    return postings.groupBy("key").agg(*term_vectors)


def _matches_any_token(predicate: Query) -> bool:
    return (
        (predicate.low, predicate.high) == (None, None)
        if isinstance(predicate, Between)
        else "*" in predicate.patterns
    )


def _shift_positions(positions: Column, offset: int) -> Column:
    return transform(positions, lambda position: position + offset)


def _indexed_column_name(field_index: int) -> str:
    return f"_indexed{field_index}"
