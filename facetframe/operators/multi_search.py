"""Run multiple searches in a single scan, evaluating shared predicates once per document."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    explode_outer,
    from_json,
    get,
    isnotnull,
    lit,
    when,
)

from facetframe.collection import Collection
from facetframe.functions.values import long_array
from facetframe.operators.ranking import ANY_DEPTH, get_depth_ranges, top_to_depths
from facetframe.plans.ordering import Order, Sort, apply_sort_direction, sort_value
from facetframe.plans.predicates import Query
from facetframe.plans.request import SearchRequest
from facetframe.scratch import checkpoint

SEARCH_COLUMN = "_search"
"""The column that identifies each search in a scan by its zero-based index."""


def matches(
    collection: Collection, queries: Mapping[Any, Query], label: str = "search_id"
) -> DataFrame:
    """Return one row per document and matching query, with the query's key in the ``label`` column."""
    match_exprs = [
        when(query.condition(collection), name) for name, query in queries.items()
    ]
    labels = array(*match_exprs).cast(
        "array<string>" if any(isinstance(n, str) for n in queries) else "array<bigint>"
    )
    # A separate projection gives the predicates code generation and common subexpression elimination.
    labeled_df = collection.docs.withColumn(label, labels)
    return labeled_df.withColumn(label, explode_outer(label)).where(isnotnull(label))


def count_matches(collection: Collection, queries: Mapping[int, Query]) -> DataFrame:
    """Return ``search_id, num_found`` for every query, including those with no hits."""
    hits = matches(collection.spread(), queries).select(
        "search_id", lit(1).alias("_weight")
    )
    zero_counts = collection.docs.sparkSession.range(1).select(
        explode(long_array(list(queries))), lit(0)
    )
    return (
        hits.union(zero_counts)
        .groupBy("search_id")
        .agg(F.sum("_weight").alias("num_found"))
    )


def get_result_pages(
    collection: Collection, requests: Mapping[int, SearchRequest]
) -> DataFrame:
    """Return ``search_id, pos`` and the key of each hit on the requested pages. Only field sorts are supported.

    Pages share one column-pruned set of hits and are ranked by depth range, so deep pages do not slow shallow ones.
    """
    active_requests = {
        search_id: request
        for search_id, request in requests.items()
        if request.page_size != 0
    }
    sorts = [request.sort for request in active_requests.values()]
    depths = [
        min(request.offset + (request.page_size or ANY_DEPTH), ANY_DEPTH)
        for request in active_requests.values()
    ]
    tagged = with_matching_searches(
        collection,
        [request.selection(collection) for request in active_requests.values()],
    )
    pruned = tagged.keeping(
        [SEARCH_COLUMN, *(term.field for sort in sorts for term in sort)]
    )
    docs = checkpoint(pruned.docs) if len(get_depth_ranges(depths)) > 1 else pruned.docs

    hits = docs.withColumn(SEARCH_COLUMN, explode_outer(SEARCH_COLUMN)).dropna(
        subset=SEARCH_COLUMN
    )
    ranked = top_to_depths(
        hits,
        [SEARCH_COLUMN],
        build_combined_order(pruned, sorts),
        lookup_by_search(depths),
        depths,
        "_pos",
    )
    page_hits = ranked.where(
        col("_pos")
        > lookup_by_search(request.offset for request in active_requests.values())
    )
    return page_hits.select(
        lookup_by_search(active_requests).alias("search_id"),
        col("_pos").alias("pos"),
        collection.key,
    )


def with_matching_searches(
    collection: Collection, queries: Sequence[Query]
) -> Collection:
    """Add ``SEARCH_COLUMN`` to every document as an array of the indices of the queries it matches."""
    match_exprs = [
        when(query.condition(collection), index).otherwise(-1)
        for index, query in enumerate(queries)
    ]
    matched_indices = array_remove(array(*match_exprs).cast("array<int>"), -1)
    return collection.with_docs(
        collection.spread().docs.withColumn(SEARCH_COLUMN, matched_indices)
    )


def lookup_by_search(values: Iterable[Any], data_type: str = "bigint") -> Column:
    """Return the element of ``values`` at each hit's search index. Pass structs as dictionaries."""
    parsed = from_json(
        lit(json.dumps({"values": list(values)})), f"`values` array<{data_type}>"
    )
    return get(parsed["values"], SEARCH_COLUMN)


def build_combined_order(
    collection: Collection, sorts: Sequence[Sequence[Sort]]
) -> list[Column]:
    """Build a single ordering that applies each search's own sort to its hits.

    Searches with the same sort term at the same position share a sort column, which is null for all other searches.
    """
    searches_by_term = defaultdict(list)
    for search_index, sort in enumerate(sorts):
        for position, term in enumerate(sort):
            searches_by_term[position, term.field, term.descending].append(search_index)
    order = [
        apply_sort_direction(
            when(col(SEARCH_COLUMN).isin(searches), sort_value(collection.field(name))),
            descending,
        )
        for (_, name, descending), searches in sorted(searches_by_term.items())
    ]
    return [*order, *Order(collection, ()).columns()]
