"""Summary statistics for fields, over all hits or per facet value.

List fields contribute all their non-null elements, including duplicates. NaN and infinite values count as
missing. Integers are summed as decimals, so totals stay exact beyond 64 bits.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    posexplode_outer,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType, StructType

from facetframe.collection import Collection, quoted
from facetframe.fields import Field
from facetframe.functions.values import as_text
from facetframe.operators.facets import explode_facet_values

_FACET_COLUMNS = ["facet_field", "facet_value"]
_NUMERIC_STATS = ("total", "sum_of_squares", "mean", "stddev")


def summarise(
    hits: Collection,
    fields: Sequence[str],
    by: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute one struct column of statistics per field in a single aggregation, preserving each field's type.

    Every field has ``min_value``, ``max_value``, ``value_count`` and ``missing`` (the number of hits without a value).
    Numeric fields add ``total``, ``sum_of_squares``, ``mean`` and the sample ``stddev``, which is 0 for a single
    value. The result has one row or, if ``by`` is given, one row per ``facet_field`` and non-null ``facet_value``.
    ``within`` lists additional columns to group by.
    """
    targets = [hits.field(name) for name in dict.fromkeys(fields)]
    exploded_df = _zip_and_explode(hits, targets)
    if by:
        passthrough_cols = [
            *within,
            "_first",
            *(f"_value{index}" for index in range(len(targets))),
        ]
        exploded_df = explode_facet_values(
            hits.with_docs(exploded_df), by, *passthrough_cols
        ).withColumnRenamed("field_name", "facet_field")
    agg_exprs = [
        _figures(target, col(f"_value{index}")) for index, target in enumerate(targets)
    ]
    return exploded_df.groupBy(*within, *(_FACET_COLUMNS if by else [])).agg(*agg_exprs)


def unpivot_stats(summary: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`summarise` to one row per ``field_name``.

    Statistics other than counts are cast to double. If any field is non-numeric, all minimum and maximum values are
    returned as strings.
    """
    struct_fields = [
        column for column in summary.schema if isinstance(column.dataType, StructType)
    ]
    group_keys = [
        column.name for column in summary.schema if column not in struct_fields
    ]
    numeric_flags = ["total" in column.dataType.names for column in struct_fields]
    rows = []
    for column, is_numeric in zip(struct_fields, numeric_flags):
        stats, row = quoted(column.name), {"field_name": lit(column.name)}
        for name in ("min_value", "max_value"):
            value, value_type = stats[name], column.dataType[name].dataType
            row[name] = (
                value.cast("double")
                if all(numeric_flags)
                else as_text(value, value_type)
            )
        row |= {name: stats[name] for name in ("value_count", "missing")}
        if any(numeric_flags):
            row |= {
                name: (stats[name] if is_numeric else lit(None)).cast("double")
                for name in _NUMERIC_STATS
            }
        rows.append(struct(*(value.alias(name) for name, value in row.items())))
    unpivoted_df = summary.select(*group_keys, inline(array(*rows)))
    return unpivoted_df.select(
        "field_name", *(name for name in unpivoted_df.columns if name != "field_name")
    )


def _zip_and_explode(hits: Collection, targets: Sequence[Field]) -> DataFrame:
    """Zip each document's list fields and explode them into one row per element of the longest list.

    Scalar values appear only on the document's first row, which is flagged by ``_first``.
    """
    array_cols = [
        coalesce(
            F.filter(target.column, partial(_is_valid_value, target)), array()
        ).alias(f"of{index}")
        for index, target in enumerate(targets)
        if target.is_list
    ]
    df, is_first_row = hits.docs, lit(True)
    if array_cols:
        df = df.select(
            "*", posexplode_outer(arrays_zip(*array_cols)).alias("_at", "_elements")
        )
        is_first_row = coalesce("_at", lit(0)) == 0
    columns = {"_first": is_first_row}
    for index, target in enumerate(targets):
        if target.is_list:
            columns[f"_value{index}"] = col(f"_elements.of{index}")
        else:
            columns[f"_value{index}"] = when(
                is_first_row & _is_valid_value(target, target.column), target.column
            )
    return df.withColumns(columns)


def _is_valid_value(target: Field, value: Column) -> Column:
    return F.abs(value) < float("inf") if target.is_float else value.isNotNull()


def _figures(target: Field, value: Column) -> Column:
    count = F.count(value)
    stats = {
        "min_value": F.min(value),
        "max_value": F.max(value),
        "value_count": count,
        "missing": count_if(col("_first") & value.isNull()),
    }
    if target.is_numeric:
        double_value = value.cast("double")
        total = F.sum(
            value.cast("decimal(38,0)")
            if isinstance(target.value_type, IntegralType)
            else value
        )
        stats |= {
            "total": total,
            "sum_of_squares": F.sum(double_value * double_value),
            "mean": try_divide(total.cast("double"), count),
            "stddev": when(count == 1, 0.0).otherwise(stddev_samp(double_value)),
        }
    return struct(*(stat.alias(name) for name, stat in stats.items())).alias(
        target.name
    )
