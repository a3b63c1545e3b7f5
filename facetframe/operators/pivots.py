"""Pivot facets: hierarchical facet counts over a sequence of fields."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_union,
    col,
    count,
    desc,
    element_at,
    explode_outer,
    lit,
    size,
    stack,
    when,
)

from facetframe.collection import Collection
from facetframe.errors import InvalidRequest
from facetframe.operators.joins import BROADCAST_BYTES_CONF, LookupTable, get_join_conf
from facetframe.operators.ranking import top_n_per_group
from facetframe.scratch import checkpoint

PARENT = "_parent"


def pivot_counts(
    hits: Collection,
    pivots: Sequence[Sequence[str]],
    limit: int | None = 100,
    min_count: int = 1,
) -> DataFrame:
    """Count ``hits`` at every level of each pivot, returning ``pivot_name, depth, path, doc_count``.

    A document counts once in each bucket it belongs to, including for list fields, and still counts at the
    levels above a missing field. ``limit`` applies per parent, ordered by count descending and then by
    value; pruning a parent also prunes its children. Empty buckets and the grand total are omitted.

    When buckets can be pruned, levels are counted top-down, each only under the retained parents
    (Beyer and Ramakrishnan, *Bottom-up computation of sparse and iceberg cubes*, 1999). If the nested fields are
    single-valued and the table is small enough to broadcast, all levels are counted in one pass instead.
    """
    if not pivots or any(isinstance(path, str) or not path for path in pivots):
        raise InvalidRequest("every pivot is a list of one or more field names")
    paths = list(dict.fromkeys(map(tuple, pivots)))
    max_depth = max(map(len, paths))
    prunes_buckets = limit is not None or min_count > 1
    has_fan_out = any(
        hits.field(name).is_list or hits.field(name).is_text
        for path in paths
        for name in path[1:]
    )
    if prunes_buckets and (
        has_fan_out
        or hits.estimated_bytes() > get_join_conf(hits.docs, BROADCAST_BYTES_CONF)
    ):
        buckets = _count_pivots_top_down(hits, paths, limit, min_count)
    else:
        rows = _values_per_level(hits, paths, max_depth)
        buckets = count_paths(rows, ["pivot_name"], list(map(col, rows.columns[1:])))
        buckets = _kept(with_parent_path(buckets), limit, min_count)
        buckets = (
            buckets
            if limit is None
            else drop_orphan_buckets(checkpoint(buckets), ["pivot_name"], max_depth)
        )
    return buckets.select(
        "pivot_name", size("path").alias("depth"), "path", "doc_count"
    )


def count_paths(
    rows: DataFrame,
    keys: Sequence[str],
    levels: Sequence[Column],
    prefix: Column | str = "",
) -> DataFrame:
    """Count rows per ``keys`` and ``path`` as ``doc_count``. Each of ``levels`` must be an array of distinct values.

    A path takes one value per level and may end at any level. Its first value must start with ``prefix``, if given.
    """
    level_names = [f"_level{index}" for index in range(len(levels))]
    rows = rows.select(*keys, lit(prefix), *levels).toDF(*keys, "_prefix", *level_names)
    rows = rows.withColumn(level_names[0], explode_outer(level_names[0])).where(
        col(level_names[0]).startswith(col("_prefix"))
    )
    null_sentinel = array(lit(None).cast("string"))
    for parent, child in pairwise(level_names):
        # The null sentinel ends the path, so the row also counts toward the parent's own bucket.
        child_values = when(col(parent).isNotNull(), array_union(null_sentinel, child))
        rows = rows.withColumn(child, explode_outer(child_values))
    counts = rows.groupBy(*keys, *level_names).agg(count("*").alias("doc_count"))
    return counts.select(
        *keys, array_compact(array(*level_names)).alias("path"), "doc_count"
    )


def with_parent_path(buckets: DataFrame) -> DataFrame:
    return buckets.withColumn(PARENT, F.slice("path", 1, size("path") - 1))


def bucket_sort_order() -> list[Column]:
    """Return the sort order for ranking sibling buckets: count descending, then value ascending."""
    return [desc("doc_count"), element_at("path", -1).asc()]


def drop_orphan_buckets(
    buckets: DataFrame, keys: Sequence[str], max_depth: int
) -> DataFrame:
    """Keep only the buckets whose ancestors are all present in ``buckets``."""
    result_df = level_df = buckets.where(size("path") == 1)
    for depth in range(2, max_depth + 1):
        parents = level_df.select(*keys, col("path").alias(PARENT))
        level_df = buckets.where(size("path") == depth).join(
            parents, [*keys, PARENT], "left_semi"
        )
        result_df = result_df.unionByName(level_df)
    return result_df


def _count_pivots_top_down(
    hits: Collection, paths: list[tuple[str, ...]], limit: int | None, min_count: int
) -> DataFrame:
    """Count buckets with one scan per depth, exploding values only for rows whose ancestor buckets were retained."""
    level_lookups: list[LookupTable] = []
    for depth in range(1, max(map(len, paths)) + 1):
        rows = _values_per_level(
            hits, [path for path in paths if len(path) >= depth], depth
        )
        levels = rows.columns[1:]
        rows = rows.withColumn("path", array().cast("array<string>"))
        for level, parents in zip(levels, [None, *level_lookups]):
            rows = parents.screened_join(rows, "left_semi") if parents else rows
            rows = rows.withColumn(level, explode_outer(level)).dropna(subset=level)
            rows = rows.withColumn("path", array_append("path", col(level))).drop(level)
        counts = rows.groupBy("pivot_name", "path").agg(count("*").alias("doc_count"))
        level_lookups.append(
            LookupTable(
                _kept(with_parent_path(counts), limit, min_count),
                ["pivot_name", "path"],
            )
        )
    return reduce(DataFrame.union, (lookup.table for lookup in level_lookups))


def _values_per_level(
    hits: Collection, paths: list[tuple[str, ...]], depth: int
) -> DataFrame:
    """Return one row per document and pivot, with ``pivot_name`` and an array of values per level up to ``depth``."""
    levels = [f"_values{index}" for index in range(depth)]
    null_array = lit(None).cast("array<string>")
    stack_args = []
    for path in paths:
        values = [hits.field(name).facet_values() for name in path[:depth]]
        stack_args += [
            lit(",".join(path)),
            *values,
            *[null_array] * (depth - len(values)),
        ]
    return hits.docs.select(
        stack(lit(len(paths)), *stack_args).alias("pivot_name", *levels)
    )


def _kept(buckets: DataFrame, limit: int | None, min_count: int) -> DataFrame:
    frequent = buckets.where(col("doc_count") >= min_count)
    return (
        frequent
        if limit is None
        else top_n_per_group(
            frequent, ["pivot_name", PARENT], bucket_sort_order(), limit
        )
    )
