"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from facetframe.collection import quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""Matches a run of characters other than ASCII whitespace. ``bytes.split`` uses the same delimiters."""


def text_of(name: str) -> Column:
    """Return the column ``name`` as a string, treating null as empty."""
    return coalesce(quoted(name).cast("string"), lit(""))


def bytes_of(name: str) -> Column:
    """Return the column ``name`` as UTF-8 bytes, treating null as empty."""
    return text_of(name).cast("binary")


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, clamping the denominator to at least 1 so that 0 / 0 gives 0."""
    return numerator / greatest(denominator, lit(1))


def deterministic_uniform(*values: Column, seed: int) -> Column:
    """Hash ``values`` and ``seed`` to a uniform sample in (0, 1), so that task retries give the same result."""
    return (shiftrightunsigned(xxhash64(lit(seed), *values), 12) + 0.5) / float(1 << 52)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column, replacing any column of the same name."""
    temp_col = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            name: col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
