"""Sort orders and pagination cursors.

The collection's key is the final tiebreaker, so pages never overlap. Documents with duplicate keys can still tie; in
that case the cursor also records how many of the tied documents have been returned. Missing values (null and NaN)
sort last in both directions, and strings sort by code point.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    concat,
    format_string,
    isnan,
    length,
    lit,
    overlay,
    struct,
    to_json,
    translate,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    TimestampType,
)

from facetframe.collection import Collection
from facetframe.errors import InvalidRequest
from facetframe.fields import Field
from facetframe.functions.values import TIME_TYPES, as_utc, epoch

BEGIN = "*"
"""The initial cursor, positioned before the first document."""


@dataclass(frozen=True)
class Sort:
    """A sort field and its direction."""

    field: str
    descending: bool = False


def asc(field: str) -> Sort:
    return Sort(field)


def desc(field: str) -> Sort:
    return Sort(field, descending=True)


def cursor_after(*values: Any) -> str:
    """Build a cursor that resumes after the given sort values (key last), which need not match a stored document."""
    return json.dumps([None if value is None else str(value) for value in values])


class Order:
    """A sort order bound to a collection, with its identity fields appended as tiebreakers."""

    def __init__(self, collection: Collection, sort: Iterable[Sort]):
        self._spark = collection.docs.sparkSession
        self._is_total = collection.unique_key
        self._cursors: dict[str, tuple[list[str | None], int]] = {BEGIN: ([], 0)}
        directions: dict[str, bool] = {}
        for term in (*sort, *map(asc, collection.identity)):
            directions.setdefault(term.field, term.descending)
        self.terms = [
            (collection.field(name), descending)
            for name, descending in directions.items()
        ]
        for field, _ in self.terms:
            if field.is_list or not isinstance(field.value_type, AtomicType):
                raise InvalidRequest(
                    f"cannot sort by {field.name}, which holds more than one value"
                )

    def columns(self) -> list[Column]:
        """Return the sort expressions to pass to ``orderBy``."""
        return [
            apply_sort_direction(sort_value(field), descending)
            for field, descending in self.terms
        ]

    def key(self) -> Column:
        """Return an ascending composite sort key, so that ``min`` and ``min_by`` select the first document."""
        parts = []
        for field, descending in self.terms:
            value = sort_value(field)
            parts += [
                value.isNull(),
                _invert_sort_value(value, field.value_type) if descending else value,
            ]
        return struct(*(part.alias(f"k{index}") for index, part in enumerate(parts)))

    def cursor(self) -> Column:
        """Return the cursor that resumes after each document and all of its ties."""
        return to_json(
            array(*(_sort_value_as_string(field) for field, _ in self.terms))
        )

    def with_cursors(
        self,
        page_ends_df: DataFrame,
        hits_df: DataFrame,
        position_col: str,
        start_cursor: str,
        output_col: str,
    ) -> DataFrame:
        """Add the cursor that resumes after each row of ``page_ends_df`` as ``output_col``.

        The rows must be a subset of ``hits_df``, the hits that follow ``start_cursor``.
        """
        if self._is_total:
            return page_ends_df.withColumn(output_col, self.cursor())
        values, ties_seen = self._read_cursor(start_cursor)
        position = when(self._beyond(values, False), col(position_col)).otherwise(
            1 - ties_seen
        )
        tie_groups_df = hits_df.groupBy(self.cursor().alias(output_col)).agg(
            F.min(position).alias("_first_tied")
        )
        count_suffix = format_string(",%d]", col(position_col) - col("_first_tied") + 1)
        joined_df = page_ends_df.withColumn(output_col, self.cursor()).join(
            tie_groups_df, output_col
        )
        return joined_df.withColumn(
            output_col, overlay(output_col, count_suffix, length(output_col))
        ).drop("_first_tied")

    def after(self, cursor: str) -> Column:
        """Return a predicate for documents after ``cursor``, including its ties if :meth:`ties_seen` is nonzero.

        The predicate can be pushed down to the scan.
        """
        values, ties_seen = self._read_cursor(cursor)
        return self._beyond(values, ties_seen > 0)

    def ties_seen(self, cursor: str) -> int:
        """Return how many documents matching :meth:`after` were already returned and must be skipped."""
        return self._read_cursor(cursor)[1]

    def _beyond(self, values: list[str | None], include_ties: bool) -> Column:
        is_after = lit(include_ties or not values)
        for (field, descending), text in reversed(list(zip(self.terms, values))):
            value = sort_value(field)
            if text is None:
                is_after = value.isNull() & is_after
            else:
                bound = lit(text).cast(field.value_type)
                is_past_bound = value < bound if descending else value > bound
                is_after = (
                    is_past_bound | value.isNull() | ((value == bound) & is_after)
                )
        return is_after

    def _read_cursor(self, cursor: str) -> tuple[list[str | None], int]:
        if cursor not in self._cursors:
            try:
                entries = json.loads(cursor)
            except ValueError:
                entries = None
            entries = entries if isinstance(entries, list) else []
            values, (ties_seen, *extra) = entries[: len(self.terms)], entries[
                len(self.terms) :
            ] or [0]
            if (
                extra
                or type(ties_seen) is not int
                or ties_seen < 0
                or not self._could_have(values)
            ):
                raise InvalidRequest(f"{cursor!r} is not a cursor of this sort")
            self._cursors[cursor] = values, ties_seen
        return self._cursors[cursor]

    def _could_have(self, values: list) -> bool:
        if len(values) != len(self.terms) or not all(
            isinstance(text, str | None) for text in values
        ):
            return False
        null_checks = [
            lit(text).try_cast(field.value_type).isNull()
            for (field, _), text in zip(self.terms, values)
        ]
        return list(self._spark.sql("VALUES (0)").select(*null_checks).first()) == [
            text is None for text in values
        ]


def sort_value(field: Field) -> Column:
    """Return the column to sort ``field`` by, with NaN normalized to null."""
    return when(~isnan(field.column), field.column) if field.is_float else field.column


def apply_sort_direction(value: Column, descending: bool) -> Column:
    return value.desc_nulls_last() if descending else value.asc_nulls_last()


def _sort_value_as_string(field: Field) -> Column:
    if isinstance(field.value_type, TimestampType):
        return concat(as_utc(field.column, field.value_type).cast("string"), lit("Z"))
    return sort_value(field).cast("string")


def _invert_sort_value(value: Column, data_type: DataType) -> Column:
    """Return an expression whose ascending order is the descending order of ``value``."""
    if isinstance(data_type, IntegralType):
        return bitwise_not(value)
    if isinstance(data_type, NumericType):
        return -value
    if isinstance(data_type, BooleanType):
        return ~value
    if isinstance(data_type, (*TIME_TYPES, DateType)):
        return epoch() - as_utc(value, data_type)
    # Complement every byte. The "G" terminator sorts a string after all longer strings that have it as a prefix.
    return concat(
        translate(F.hex(value), "0123456789ABCDEF", "FEDCBA9876543210"), lit("G")
    )
