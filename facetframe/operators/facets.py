"""Facets: hit counts for each value of a field.

A document counts once per distinct value or token, and nulls are excluded. All fields of a request
share one scan and one aggregation, which Spark partially computes before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    call_function,
    coalesce,
    col,
    desc,
    explode_outer,
    floor,
    inline,
    least,
    lit,
    stack,
    struct,
    when,
)

from facetframe.collection import Collection
from facetframe.errors import InvalidRequest
from facetframe.functions.values import as_utc
from facetframe.operators.ranking import top_n_per_group
from facetframe.plans.ordering import sort_value
from facetframe.plans.predicates import EVERYTHING, Query, all_of, any_of
from facetframe.plans.request import FacetOptions


def facet_counts(
    hits: Collection,
    fields: Sequence[str],
    options: FacetOptions = FacetOptions(),
    collection: Collection | None = None,
) -> DataFrame:
    """Count ``hits`` per value, returning ``field_name, facet_value, doc_count``, and ``pos`` if there is a limit.

    ``collection`` is the source of the hits. It supplies the values that have no hits, and is
    read only when ``min_count`` is 0.
    """
    values = explode_facet_values(hits, fields).withColumn("_weight", lit(1))
    if options.min_count == 0 and collection is not None:
        values = values.unionByName(
            explode_facet_values(collection, fields).withColumn("_weight", lit(0))
        )
    return _rank_facet_values(values, options)


def facet_counts_with_zeros(
    collection: Collection, query: Query, fields: Sequence[str], options: FacetOptions
) -> DataFrame:
    """Compute :func:`facet_counts` for the hits of ``query`` in a single scan when ``min_count`` is 0."""
    flagged = collection.with_docs(
        collection.docs.withColumn("_weight", query.flag(collection).cast("int"))
    )
    return _rank_facet_values(explode_facet_values(flagged, fields, "_weight"), options)


def multi_select_counts(
    collection: Collection,
    query: Query,
    filters: Mapping[str, Query],
    options: FacetOptions = FacetOptions(),
) -> DataFrame:
    """Compute multi-select facets: each field counts the hits of ``query`` under all the *other* fields' filters.

    This shows how many hits the user would get by selecting another value of the same field.
    """
    other_filters = {
        name: all_of(
            EVERYTHING, *(filters[other] for other in filters if other != name)
        )
        for name in filters
    }
    prefilter = any_of(*other_filters.values()) if options.min_count else EVERYTHING
    facet_structs = [
        struct(
            lit(name).alias("field_name"),
            collection.field(name).facet_values().alias("_values"),
            other_filters[name].flag(collection).cast("int").alias("_weight"),
        )
        for name in filters
    ]
    docs = collection.where(prefilter, query).docs
    values = docs.select(inline(array(*facet_structs))).withColumn(
        "facet_value", explode_outer("_values")
    )
    return _rank_facet_values(values.dropna(subset="facet_value"), options)


def range_counts(
    hits: Collection,
    field: str,
    start: float | datetime,
    end: float | datetime,
    gap: float | timedelta,
) -> DataFrame:
    """Count ``hits`` per bucket of width ``gap`` from ``start`` (inclusive) to ``end`` (exclusive), including empty buckets.

    The columns are ``kind``, ``lower`` and ``doc_count``. Buckets have the kind ``range`` and their lower
    bound; three extra rows hold the ``before``, ``after`` and ``missing`` counts. Times are UTC.
    """
    if not start < end or not start < start + gap:
        raise InvalidRequest(
            "a range facet needs a start below its end and a positive gap"
        )
    range_field = hits.field(field)
    if range_field.is_list:
        raise InvalidRequest(f"cannot count ranges of the list field {field}")
    num_buckets = math.ceil((end - start) / gap)
    value = sort_value(range_field)
    low = lit(start)
    high = lit(end)
    if isinstance(gap, timedelta):
        times = (value, range_field.literal(start), range_field.literal(end))
        value, low, high = (as_utc(time, range_field.value_type) for time in times)
    is_float = range_field.is_float or any(
        isinstance(number, float) for number in (start, gap)
    )
    bucket_index = (
        floor((value - low) / gap)
        if is_float
        else call_function("div", value - low, lit(gap))
    )
    before = -1
    after = num_buckets
    missing = num_buckets + 1
    bucket = (
        when(value.isNull(), missing)
        .when(value < low, before)
        .when(value >= high, after)
        .otherwise(least(bucket_index, lit(num_buckets - 1)))
    )
    bucketed = hits.docs.select(bucket.alias("_step"), lit(1).alias("_weight"))
    all_buckets = (
        hits.docs.sparkSession.range(before, missing + 1)
        .toDF("_step")
        .withColumn("_weight", lit(0))
    )
    counts = (
        bucketed.unionByName(all_buckets)
        .groupBy("_step")
        .agg(F.sum("_weight").alias("doc_count"))
    )
    bucket_id = col("_step")
    kind = (
        when(bucket_id == before, "before")
        .when(bucket_id == after, "after")
        .when(bucket_id == missing, "missing")
    )
    lower = when(kind.isNull(), low + bucket_id * lit(gap))
    return counts.select(
        coalesce(kind, lit("range")).alias("kind"), lower.alias("lower"), "doc_count"
    )


def explode_facet_values(
    collection: Collection, fields: Sequence[str], *extra_columns: Column | str
) -> DataFrame:
    """Return one ``field_name, facet_value`` row per document and distinct value, along with ``extra_columns``."""
    stack_args = [
        arg
        for name in dict.fromkeys(fields)
        for arg in (lit(name), collection.field(name).facet_values())
    ]
    stacked = stack(lit(len(stack_args) // 2), *stack_args).alias(
        "field_name", "_values"
    )
    per_field = collection.docs.select(*extra_columns, stacked)
    per_value = per_field.withColumn("facet_value", explode_outer("_values")).drop(
        "_values"
    )
    return per_value.where(col("facet_value").isNotNull())


def facet_sort_order() -> list[Column]:
    """Return the sort order for facet values: count descending, then value ascending."""
    return [desc("doc_count"), asc("facet_value")]


def _rank_facet_values(values: DataFrame, options: FacetOptions) -> DataFrame:
    if options.prefix:
        values = values.where(col("facet_value").startswith(options.prefix))
    counts = values.groupBy("field_name", "facet_value").agg(
        F.sum("_weight").alias("doc_count")
    )
    counts = counts.where(col("doc_count") >= options.min_count)
    if options.limit is None:
        return counts
    top_values = top_n_per_group(
        counts, ["field_name"], facet_sort_order(), options.limit
    )
    return top_values.select("field_name", "pos", "facet_value", "doc_count")
