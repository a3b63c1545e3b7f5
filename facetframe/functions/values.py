"""Value parsing and formatting, and small helpers for combining column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    from_json,
    lit,
    replace,
    substring,
    substring_index,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    TimestampNTZType,
    TimestampType,
)

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_FLOAT_PATTERN = r"\A[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
_UTC_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
)
_LARGE_IN_LIST_THRESHOLD = 50

TIME_TYPES = (TimestampType, TimestampNTZType)
FLOAT_TYPES = (FloatType, DoubleType)


def as_utc(value: Column, data_type: DataType) -> Column:
    """Convert a date or timestamp to a ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    if isinstance(data_type, TimestampType):
        return epoch() + unix_micros(value) * expr("INTERVAL 1 MICROSECOND")
    return value.cast("timestamp_ntz")


def epoch() -> Column:
    """Return the Unix epoch as a ``timestamp_ntz``."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def as_text(value: Column, data_type: DataType) -> Column:
    """A value as text. Times are written like ``2024-07-01T08:30:00Z``, without their fraction."""
    if not isinstance(data_type, TIME_TYPES):
        return value.cast("string")
    whole_seconds = substring_index(as_utc(value, data_type).cast("string"), ".", 1)
    return concat(replace(whole_seconds, lit(" "), lit("T")), lit("Z"))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional minus sign as ``data_type``. Return null on invalid input or overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_real(text: Column) -> Column:
    """Parse decimal or scientific notation as a double. Return null on invalid input."""
    return when(text.rlike(_FLOAT_PATTERN), text.try_cast("double"))


def parse_time(text: Column) -> Column:
    """A real time written exactly like ``2024-07-01T08:30:00Z``; null for anything else."""
    return when(
        text.rlike(_UTC_TIMESTAMP_PATTERN),
        substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def holds(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return coalesce(condition, lit(False))


def reduce_balanced(
    operator: Callable[[Column, Column], Column], columns: Iterable[Column]
) -> Column:
    """Reduce one or more columns to a balanced expression tree, which stays shallow for thousands of operands."""
    columns = list(columns)
    if len(columns) < 2:
        return columns[0]
    middle = len(columns) // 2
    return operator(
        reduce_balanced(operator, columns[:middle]),
        reduce_balanced(operator, columns[middle:]),
    )


def is_in_list(column: Column, values: Sequence[str | int]) -> Column:
    """Like ``column.isin(values)``, but pass long lists to the JVM as one argument, which is much faster to build."""
    return (
        column.isin(values)
        if len(values) < _LARGE_IN_LIST_THRESHOLD
        else Column(column._jc.isInCollection(list(values)))
    )


def long_array(numbers: Iterable[int | None]) -> Column:
    """Build a constant ``array<bigint>`` from a single literal instead of one literal per element."""
    return from_json(lit(json.dumps(list(numbers))), "array<bigint>")
