"""Collection fields and their search predicates: existence, equality, phrase, wildcard and range."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    isnan,
    lit,
    size,
    transform,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
)

from facetframe.errors import InvalidQuery
from facetframe.functions import text
from facetframe.functions.values import (
    FLOAT_TYPES,
    TIME_TYPES,
    as_text,
    reduce_balanced,
    holds,
    is_in_list,
)

_TYPE_PARSERS: tuple[tuple[Any, Callable[[str], Any]], ...] = (
    (IntegralType, int),
    (FLOAT_TYPES, float),
    (DecimalType, Decimal),
    (BooleanType, {"true": True, "false": False}.__getitem__),
    (TIME_TYPES, datetime.fromisoformat),
    (DateType, date.fromisoformat),
)


@dataclass(frozen=True, eq=False)
class Field:
    """A column with its search semantics.

    *Text* fields are matched by token; all other fields are matched on the whole value. A *list* field matches
    if any element does. Predicates may evaluate to null, which is treated as false: not coalescing them lets
    Spark push them down to the file scan.
    """

    name: str
    column: Column
    value_type: DataType
    is_list: bool
    is_text: bool

    @property
    def is_numeric(self) -> bool:
        return isinstance(self.value_type, NumericType)

    @property
    def is_float(self) -> bool:
        return isinstance(self.value_type, FLOAT_TYPES)

    def exists(self) -> Column:
        """Check whether the field has a value: a token for text, a non-null element for a list. Never null."""
        if self.is_text:
            return holds(self._any(lambda value: value.rlike(text.WORD_CHAR)))
        return (
            array_max(self.column).isNotNull()
            if self.is_list
            else self.column.isNotNull()
        )

    def equals_any(self, values: Sequence[Any]) -> Column:
        """Check whether the field exactly equals any of ``values``."""
        if self.is_list and len(values) == 1:
            return array_contains(self.column, self.literal(values[0]))
        if isinstance(self.value_type, StringType):
            return self._any(
                lambda value: is_in_list(value, list(map(_to_keyword_string, values)))
            )
        return self._any(lambda value: value.isin(list(map(self.literal, values))))

    def has_phrase(self, terms: Sequence[str]) -> Column:
        """Check whether the text contains ``terms`` as consecutive tokens. An empty phrase matches nothing."""
        if not terms:
            return lit(False)
        return self._any(lambda value: text.has_phrase(value, terms))

    def has_any_word(self, terms: Sequence[str]) -> Column:
        """Check whether the text contains any of ``terms``. The cost is independent of the number of terms."""
        return self._any_token(lambda token: is_in_list(token, terms))

    def fits(self, pattern: str) -> Column:
        """Match a wildcard pattern against any token of a text field, or the whole value of any other field."""
        if pattern == "*":
            return self.exists()
        if not isinstance(self.value_type, StringType):
            raise InvalidQuery(
                f"field {self.name} holds no strings to match with {pattern!r}"
            )
        matcher = text.has_token_like if self.is_text else text.is_like
        return self._any(lambda value: matcher(value, pattern))

    def within(self, low: Any, high: Any) -> Column:
        """Check whether any value or token is in the inclusive range. ``None`` is unbounded; NaN is out of range."""
        if low is None and high is None:
            return self.exists()
        bounds = [
            (compare, self.literal(str(bound).lower() if self.is_text else bound))
            for compare, bound in ((operator.ge, low), (operator.le, high))
            if bound is not None
        ]

        def in_range(value: Column) -> Column:
            within_bounds = reduce_balanced(
                operator.and_, (compare(value, bound) for compare, bound in bounds)
            )
            return within_bounds & ~isnan(value) if self.is_float else within_bounds

        return self._any_token(in_range) if self.is_text else self._any(in_range)

    def tokens(self) -> Column:
        """Return all tokens of a text field, including one that is a list."""
        return text.tokens(
            array_join(self.column, " ") if self.is_list else self.column
        )

    def words(self) -> Column:
        """Return the analyzed text that :meth:`frequency` and :meth:`length` take as input. Compute it only once."""
        return self.tokens()

    def frequency(self, tokens: Column, term: str) -> Column:
        return text.occurrences(tokens, term)

    def length(self, tokens: Column) -> Column:
        return size(tokens)

    def values_as_text(self) -> Column:
        """The values in order as ``array<string>``. The array or its elements may be null."""
        if not self.is_list:
            return array(as_text(self.column, self.value_type))
        if isinstance(self.value_type, TIME_TYPES):
            return transform(
                self.column, lambda timestamp: as_text(timestamp, self.value_type)
            )
        return self.column.cast("array<string>")

    def facet_values(self) -> Column:
        """Return a document's facet values: distinct tokens for a text field, otherwise distinct values as strings."""
        if self.is_text:
            return array_distinct(self.tokens())
        return (
            array_distinct(self.values_as_text())
            if self.is_list
            else self.values_as_text()
        )

    def literal(self, value: Any) -> Column:
        """Convert a query value to a literal of this field's type. Strings are parsed; naive datetimes are UTC."""
        if isinstance(self.value_type, StringType):
            return lit(_to_keyword_string(value))
        if isinstance(value, (str, date)):
            value = self._read(str(value))
        if isinstance(value, datetime):
            instant = (
                value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
            )
            return lit(instant.isoformat()).cast(self.value_type)
        return lit(value)

    def could_hold(self, value: Any) -> bool:
        """Check whether ``value`` can be parsed as this field's type."""
        try:
            self._read(_to_keyword_string(value))
        except InvalidQuery:
            return False
        return True

    def _read(self, value: str) -> Any:
        parse = next(
            (
                parser
                for types, parser in _TYPE_PARSERS
                if isinstance(self.value_type, types)
            ),
            str,
        )
        try:
            return parse(value)
        except (ValueError, KeyError, ArithmeticError):
            type_name = self.value_type.simpleString()
            raise InvalidQuery(
                f"{value!r} is no value for the {type_name} field {self.name}"
            ) from None

    def _any(self, predicate: Callable[[Column], Column]) -> Column:
        return (
            F.exists(self.column, predicate) if self.is_list else predicate(self.column)
        )

    def _any_token(self, predicate: Callable[[Column], Column]) -> Column:
        return F.exists(self.tokens(), predicate)


def _to_keyword_string(value: Any) -> str:
    return str(value).lower() if isinstance(value, bool) else str(value)
