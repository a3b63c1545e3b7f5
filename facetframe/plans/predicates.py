"""Queries: composable tests on documents that become boolean columns.

Logic has two values. A missing field fails every test and so passes its negation, at any depth. An
absent clause (``None``), an empty value list and a blank SQL condition are *empty*: they drop out of the
AND, OR or NOT around them, and a wholly empty query matches every document.

>>> query = field("body").matches("link down") & ~field("tags").any_of(["planned", "test*"])
"""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, coalesce, expr, lit, struct, when

from facetframe.collection import Collection
from facetframe.errors import InvalidQuery
from facetframe.fields import Field
from facetframe.functions.text import has_wildcard, tokenize
from facetframe.functions.values import reduce_balanced, holds

_MANY_WORDS_THRESHOLD = 6
_MAX_SHALLOW_DEPTH = 16


@dataclass(frozen=True, eq=False)
class Clause:
    """A positive test that adds to the score where it holds: the scores of its ``words``, or else 1.

    ``gates`` are further conditions without which it earns nothing.
    """

    condition: Column
    field: str | None = None
    words: tuple[str, ...] = ()
    gates: tuple[Column, ...] = ()


class Query(ABC):
    """A test on documents. Combine queries with ``&``, ``|`` and ``~``."""

    depth = 0
    """How many levels of AND, OR and NOT lie above the deepest test."""
    size = 1
    """How many tests and operators the query has."""

    @property
    def is_deep(self) -> bool:
        """Whether the query is nested so deeply that it is evaluated by :func:`earnings` instead of recursively."""
        return self.depth > _MAX_SHALLOW_DEPTH

    @abstractmethod
    def condition(self, collection: Collection) -> Column:
        """True for the documents that match; false or null for the others."""

    def clauses(self, collection: Collection) -> list[Clause]:
        """The parts of the query that count towards relevance."""
        return [Clause(self.condition(collection))]

    def tests(self) -> Iterator[Query]:
        """The single tests that the query is made of."""
        yield self

    def fields(self, collection: Collection) -> Iterator[Field]:
        """The fields that the query is known to read."""
        return iter(())

    def flag(self, collection: Collection) -> Column:
        """Whether each document matches. Never null."""
        return holds(self.condition(collection))

    def __and__(self, other: Query | None) -> Query:
        return all_of(self, other)

    def __or__(self, other: Query | None) -> Query:
        return any_of(self, other)

    def __invert__(self) -> Query:
        return negate(self)


@dataclass(frozen=True)
class MatchAll(Query):
    """Matches every document, also inside an OR; its negation matches none."""

    def condition(self, collection: Collection) -> Column:
        return lit(True)


@dataclass(frozen=True)
class Empty(Query):
    """No constraint at all."""

    def condition(self, collection: Collection) -> Column:
        return lit(True)


EVERYTHING = MatchAll()
EMPTY = Empty()


@dataclass(frozen=True, eq=False)
class Sql(Query):
    """A free-form boolean column or Spark SQL condition."""

    expression: Column | str

    def condition(self, collection: Collection) -> Column:
        return (
            expr(self.expression)
            if isinstance(self.expression, str)
            else self.expression
        )


@dataclass(frozen=True)
class FieldTest(Query):
    """A test on one field, or on any of the default fields if ``name`` is ``None``."""

    name: str | None

    @abstractmethod
    def clauses_on(self, target: Field) -> list[Clause]:
        """The ways in which ``target`` can pass the test."""

    def fields(self, collection: Collection) -> Iterator[Field]:
        if self.name is None and not collection.default_fields:
            raise InvalidQuery(
                "a test names no field, and the collection has no default fields"
            )
        return map(
            collection.field,
            collection.default_fields if self.name is None else [self.name],
        )

    def clauses(self, collection: Collection) -> list[Clause]:
        return [
            clause
            for target in self.fields(collection)
            for clause in self.clauses_on(target)
        ]

    def applies(self, target: Field, *values: Any) -> bool:
        """Default fields may differ in type, so each is tested only with the values that it could hold."""
        return self.name is not None or all(map(target.could_hold, values))

    def condition(self, collection: Collection) -> Column:
        return reduce_balanced(
            operator.or_,
            [clause.condition for clause in self.clauses(collection)] or [lit(False)],
        )


@dataclass(frozen=True)
class Match(FieldTest):
    """The field matches one of the plain ``values`` or one of the wildcard ``patterns``."""

    values: tuple[Any, ...] = ()
    patterns: tuple[str, ...] = ()

    def condition(self, collection: Collection) -> Column:
        targets = list(self.fields(collection))
        if len(self.values) < _MANY_WORDS_THRESHOLD or not all(
            target.is_text for target in targets
        ):
            return super().condition(collection)
        # One pass over the tokens is cheaper than searching the text for each of many words.
        phrases = {value: tokenize(str(value)) for value in self.values}
        words = [found[0] for found in phrases.values() if len(found) == 1]
        rest = replace(
            self,
            values=tuple(value for value, found in phrases.items() if len(found) != 1),
        )
        others = [
            clause.condition for target in targets for clause in rest.clauses_on(target)
        ]
        return reduce_balanced(
            operator.or_, [*(target.has_any_word(words) for target in targets), *others]
        )

    def clauses_on(self, target: Field) -> list[Clause]:
        values = [
            value for value in dict.fromkeys(self.values) if self.applies(target, value)
        ]
        patterns = [
            pattern
            for pattern in dict.fromkeys(self.patterns)
            if self.applies(target, pattern)
        ]
        found = [Clause(target.fits(pattern), target.name) for pattern in patterns]
        if target.is_text:
            phrases = dict.fromkeys(tokenize(str(value)) for value in values)
            found += [
                Clause(target.has_phrase(words), target.name, words)
                for words in phrases
            ]
        elif values:
            found.append(Clause(target.equals_any(values), target.name))
        return found


@dataclass(frozen=True)
class Between(FieldTest):
    """The field lies in an inclusive range. A bound of ``None`` is open."""

    low: Any = None
    high: Any = None

    def clauses_on(self, target: Field) -> list[Clause]:
        bounds = [bound for bound in (self.low, self.high) if bound is not None]
        return (
            [Clause(target.within(self.low, self.high), target.name)]
            if self.applies(target, *bounds)
            else []
        )


@dataclass(frozen=True)
class Compound(Query):
    """A query made of other queries."""

    parts: tuple[Query, ...]

    def __post_init__(self) -> None:
        object.__setattr__(self, "depth", 1 + max(part.depth for part in self.parts))
        object.__setattr__(self, "size", 1 + sum(part.size for part in self.parts))

    @abstractmethod
    def combined(self, conditions: list[Column]) -> Column:
        """The query's condition, given those of its parts."""

    def condition(self, collection: Collection) -> Column:
        if self.is_deep:
            return build_score_column(
                self, lambda test: when(test.condition(collection), 0.0)
            ).isNotNull()
        return self.combined([part.condition(collection) for part in self.parts])

    def clauses(self, collection: Collection) -> list[Clause]:
        return [clause for part in self.parts for clause in part.clauses(collection)]

    def tests(self) -> Iterator[Query]:
        waiting = [self]
        while waiting:
            if isinstance(query := waiting.pop(), Compound):
                waiting += reversed(query.parts)
            else:
                yield query

    def fields(self, collection: Collection) -> Iterator[Field]:
        return (target for test in self.tests() for target in test.fields(collection))


class Complement(Compound):
    """Exactly the documents that its one part does not match. It adds nothing to the score."""

    def combined(self, conditions: list[Column]) -> Column:
        return ~holds(*conditions)

    def clauses(self, collection: Collection) -> list[Clause]:
        return []


class AllOf(Compound):
    """The AND of two or more queries, whose scores add up."""

    def combined(self, conditions: list[Column]) -> Column:
        return reduce_balanced(operator.and_, conditions)


class AnyOf(Compound):
    """The OR of two or more queries, of which the matching ones' scores add up."""

    def combined(self, conditions: list[Column]) -> Column:
        return reduce_balanced(operator.or_, conditions)

    def clauses(self, collection: Collection) -> list[Clause]:
        found = []
        for part in self.parts:
            clauses = part.clauses(collection)
            if isinstance(part, AllOf):
                # A hit may meet only some tests of this alternative, and then earns nothing for them.
                whole = part.condition(collection)
                clauses = [
                    replace(clause, gates=(whole, *clause.gates)) for clause in clauses
                ]
            found += clauses
        return found


def all_of(*queries: Query | None) -> Query:
    """AND. Empty and absent queries drop out."""
    return _combine_queries(AllOf, queries)


def any_of(*queries: Query | None) -> Query:
    """OR. Empty and absent queries drop out."""
    return _combine_queries(AnyOf, queries)


def negate(query: Query | None) -> Query:
    """NOT. The negation of an empty or absent query is empty."""
    if isinstance(query, Complement):
        return query.parts[0]
    return EMPTY if is_empty(query) else Complement((query,))


def sql(condition: Column | str | None) -> Query:
    """A Spark SQL condition or boolean column as a query. Null counts as false, and blank text is empty."""
    blank = condition is None or (isinstance(condition, str) and not condition.strip())
    return EMPTY if blank else Sql(condition)


def is_empty(query: Query | None) -> bool:
    return query is None or isinstance(query, Empty)


def build_score_column(query: Query, worth: Callable[[Query], Column]) -> Column:
    """What a document earns from ``query``, given the ``worth`` of each single test. Null means that it does not match.

    Spark analyses expressions recursively, so a query of any depth must become a shallow expression. The path that
    always takes the largest part is folded as a list. The parts beside it have at most half the size of their parent,
    so only a logarithmic number of folds are ever nested.
    """
    if isinstance(query, Complement):
        return when(build_score_column(query.parts[0], worth).isNull(), 0.0)
    steps = []
    while isinstance(query, Compound):
        operation = lit(type(query).__name__).alias("operation")
        *others, query = sorted(query.parts, key=lambda part: part.size)
        beside = [build_score_column(other, worth) for other in others] or [lit(0.0)]
        steps += [struct(operation, earned.alias("earned")) for earned in beside]

    def climb(below: Column, step: Column) -> Column:
        return (
            when(step.operation == AllOf.__name__, below + step.earned)
            .when(
                step.operation == AnyOf.__name__,
                coalesce(below + step.earned, below, step.earned),
            )
            .when(below.isNull(), step.earned)
        )

    return (
        aggregate(array(*reversed(steps)), worth(query), climb)
        if steps
        else worth(query)
    )


def _combine_queries(
    junction: type[Compound], queries: Iterable[Query | None]
) -> Query:
    present = [query for query in queries if not is_empty(query)]
    parts = tuple(
        part
        for query in present
        for part in (query.parts if isinstance(query, junction) else [query])
    )
    if len(parts) < 2:
        return parts[0] if parts else EMPTY
    return junction(parts)


@dataclass(frozen=True)
class FieldTests:
    """Builds the tests on one field. Get one from :func:`field` or :func:`default_field`."""

    name: str | None

    def matches(self, value: Any, *, literal: bool = False) -> Query:
        """The field equals ``value``; a text holds its tokens side by side.

        A string with ``*`` or ``?`` and without a space is a wildcard pattern, unless ``literal`` is set.
        """
        return self.any_of([value], literal=literal)

    def differs_from(self, value: Any, *, literal: bool = False) -> Query:
        """The opposite of :meth:`matches`, so documents that lack the field pass."""
        return ~self.matches(value, literal=literal)

    def any_of(self, values: Iterable[Any], *, literal: bool = False) -> Query:
        """The field :meth:`matches` one of ``values``. No values are no constraint."""
        if isinstance(values, str):
            raise InvalidQuery(f"expected a list of values, not the string {values!r}")
        plain, patterns = [], []
        for value in values:
            if value is None:
                raise InvalidQuery(
                    "None is no value to match; test for it with is_missing()"
                )
            wild = (
                not literal
                and isinstance(value, str)
                and " " not in value
                and has_wildcard(value)
            )
            (patterns if wild else plain).append(value)
        if self.name is None and "*" in patterns:
            return EVERYTHING
        return (
            Match(self.name, tuple(plain), tuple(patterns))
            if plain or patterns
            else EMPTY
        )

    def none_of(self, values: Iterable[Any], *, literal: bool = False) -> Query:
        """The opposite of :meth:`any_of`. No values are no constraint here either."""
        return ~self.any_of(values, literal=literal)

    def between(self, low: Any, high: Any) -> Query:
        """The field lies from ``low`` to ``high``, both included. ``None`` or ``"*"`` leaves an end open."""
        return Between(
            self.name, *(None if bound == "*" else bound for bound in (low, high))
        )

    def at_least(self, low: Any) -> Query:
        return self.between(low, None)

    def at_most(self, high: Any) -> Query:
        return self.between(None, high)

    def exists(self) -> Query:
        return self.between(None, None)

    def is_missing(self) -> Query:
        return ~self.exists()


def field(name: str) -> FieldTests:
    """The tests on the field ``name``."""
    return FieldTests(name)


def default_field() -> FieldTests:
    """Tests that hold if they hold on any default field of the collection."""
    return FieldTests(None)
