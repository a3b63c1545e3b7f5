"""Compute facets, pivots, statistics and groups for a batch of searches.

A single scan evaluates all queries and keeps one column-pruned row per document. Per-search options are then passed
as data to a fixed number of aggregations, so the work does not multiply with the number of searches.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from facetframe.collection import Collection, quoted
from facetframe.operators import pivots
from facetframe.operators.facets import explode_facet_values
from facetframe.operators.joins import ROWS_PER_TASK_CONF, LookupTable, get_join_conf
from facetframe.operators.multi_search import (
    SEARCH_COLUMN,
    lookup_by_search,
    build_combined_order,
    with_matching_searches,
)
from facetframe.operators.ranking import top_to_depths
from facetframe.operators.stats import unpivot_stats, summarise
from facetframe.plans.ordering import Sort
from facetframe.plans.predicates import Query
from facetframe.plans.request import FacetOptions
from facetframe.scratch import checkpoint, checkpoint_with_metrics
from facetframe.sources.schemas import conform_to_schema
from facetframe.sources.summaries import FACET, GROUP, PIVOT, STATS

_SUMMARY_SCHEMA = """
    search_id bigint, section string, field_name string, path array<string>, doc_count bigint, missing bigint,
    min_value double, max_value double, total double, sum_of_squares double, mean double, stddev double,
    ids array<string>
"""
_COUNT_KEY_COLUMNS = [SEARCH_COLUMN, "section", "field_name"]


@dataclass(frozen=True)
class SummaryRequest:
    """The aggregations that one search requests over the hits of its ``selection``.

    Attributes:
        selection: The query that every hit must match.
        shards: The shards whose values are listed by facets with a minimum count of 0; all shards if empty.
        facets, facet_options, pivots, stats, stats_by: As in a :class:`~facetframe.plans.request.SearchRequest`.
        group_field: The single-valued field to group by, if any.
        group_limit: The number of hits to keep per group, ordered by ``group_sort``. If 0, groups are only counted.
        truncate: Whether facets, pivots and statistics count only the top hit of each group.
        fields: The columns to return for each group's top hits; all columns if empty.
    """

    selection: Query
    shards: Sequence[str | None] = ()
    facets: Sequence[str] = ()
    facet_options: FacetOptions = FacetOptions()
    pivots: Sequence[Sequence[str]] = ()
    stats: Sequence[str] = ()
    stats_by: Sequence[str] = ()
    group_field: str | None = None
    group_limit: int = 1
    group_sort: Sequence[Sort] = ()
    truncate: bool = False
    fields: Sequence[str] = ()

    @property
    def counted_fields(self) -> list[str]:
        """The fields whose values are needed as strings for grouping."""
        return [
            *self.facets,
            *chain(*self.pivots),
            *self.stats_by,
            *filter(None, [self.group_field]),
        ]

    @property
    def facets_with_zeros(self) -> Sequence[str]:
        """The facets that include zero-count values."""
        return () if self.facet_options.min_count else self.facets


class SearchSummaries:
    """Summary results for ``requests``, which are keyed by search ID. The collection must have unique keys."""

    def __init__(self, collection: Collection, requests: Mapping[int, SummaryRequest]):
        self._collection = collection
        self._ids = list(requests)
        self._requests = list(requests.values())
        self._slots = {
            name: slot
            for slot, name in enumerate(
                self._all(lambda request: request.counted_fields)
            )
        }
        self._stats_fields = self._all(lambda request: request.stats)
        sort_fields = self._all(
            lambda request: (term.field for term in request.group_sort)
        )

        tagged = with_matching_searches(
            collection, [request.selection for request in self._requests]
        )
        values = array(*map(self._needed_values, self._slots)).cast(
            "array<array<string>>"
        )
        with_values = tagged.with_docs(tagged.docs.withColumn("_values", values))
        pruned_df = with_values.keeping(
            [SEARCH_COLUMN, "_values", *self._stats_fields, *sort_fields]
        ).docs
        grouped_searches = lit(
            [
                index
                for index, request in enumerate(self._requests)
                if request.group_field
            ]
        )
        grouped_count = size(
            array_intersect(SEARCH_COLUMN, grouped_searches.cast("array<int>"))
        )
        pruned_df, (self._grouped_count,) = checkpoint_with_metrics(
            pruned_df, coalesce(F.sum(grouped_count), lit(0))
        )
        self._scan_tasks = pruned_df.rdd.getNumPartitions()
        self._hits = pruned_df.withColumn(SEARCH_COLUMN, explode(SEARCH_COLUMN))

    def table(self) -> DataFrame:
        """Return one row per ``search_id``, ``section``, ``field_name`` and ``path``, with the applicable metrics."""
        sections = [
            self._buckets(),
            self._groups(),
            *([self._statistics()] if self._stats_fields else []),
        ]
        df = reduce(
            lambda acc, section: acc.unionByName(section, allowMissingColumns=True),
            sections,
        )
        return conform_to_schema(
            df.withColumn("search_id", lookup_by_search(self._ids)),
            StructType.fromDDL(_SUMMARY_SCHEMA),
        )

    def kept_hits(self) -> DataFrame:
        """Return ``search_id, path, pos, doc`` for each group's top hits, with unrequested fields set to null."""
        collection = self._collection
        requested = self._option(
            lambda request: request.fields or collection.docs.columns, "array<string>"
        )
        fields = [
            when(array_contains(requested, name), quoted(name)).alias(name)
            for name in collection.docs.columns
        ]
        top_hits = LookupTable(
            self._kept().select(collection.key, SEARCH_COLUMN, "_group", "_pos"),
            [collection.key],
        )
        return top_hits.screened_join(collection.docs, "inner").select(
            lookup_by_search(self._ids).alias("search_id"),
            col("_group").alias("path"),
            col("_pos").alias("pos"),
            struct(*fields).alias("doc"),
        )

    def _all(self, names: Callable[[SummaryRequest], Iterable[str]]) -> list[str]:
        return list(
            dict.fromkeys(name for request in self._requests for name in names(request))
        )

    def _option(
        self, getter: Callable[[SummaryRequest], Any], data_type: str = "bigint"
    ) -> Column:
        return lookup_by_search(map(getter, self._requests), data_type)

    def _needed_values(self, name: str) -> Column:
        """Return a field's values as strings, or null unless the document matches a search that needs them."""
        search_indices = [
            index
            for index, request in enumerate(self._requests)
            if name in request.counted_fields
        ]
        return when(
            arrays_overlap(SEARCH_COLUMN, lit(search_indices)),
            self._collection.field(name).facet_values(),
        )

    def _own_values(self) -> Column:
        """Null out the values that only other searches need, since these can include every token of a text field."""
        used_slots = self._option(
            lambda request: [self._slots[name] for name in request.counted_fields],
            "array<int>",
        )
        return transform(
            "_values",
            lambda values, slot: when(array_contains(used_slots, slot), values),
        )

    def _truncates(self) -> Column:
        return self._option(
            lambda request: bool(request.truncate and request.group_field), "boolean"
        )

    def _grouped_hits(self) -> DataFrame:
        slot = self._option(lambda request: self._slots.get(request.group_field), "int")
        value = get(get("_values", slot), 0)
        return self._hits.where(slot.isNotNull()).withColumn(
            "_group", _build_path(value)
        )

    @cached_property
    def _leaders(self) -> DataFrame:
        """The top ``group_limit`` hits of each group, and always at least the first one."""
        depths = [
            max(request.group_limit, 1) if request.group_field else 0
            for request in self._requests
        ]
        order = build_combined_order(
            self._collection, [request.group_sort for request in self._requests]
        )
        hits = self._grouped_hits().withColumn(
            "_values", when(self._truncates(), self._own_values())
        )
        # Each task sorts all its hits before applying the group limit, and one document can match every search.
        num_tasks = math.ceil(
            self._grouped_count / get_join_conf(hits, ROWS_PER_TASK_CONF)
        )
        if num_tasks > self._scan_tasks:
            hits = hits.repartition(
                num_tasks, self._collection.field(self._collection.key).column
            )
        return checkpoint(
            top_to_depths(
                hits,
                [SEARCH_COLUMN, "_group"],
                order,
                lookup_by_search(depths),
                depths,
                "_pos",
            )
        )

    def _kept(self) -> DataFrame:
        return self._leaders.where(
            col("_pos") <= self._option(lambda request: request.group_limit)
        )

    def _summarised(self) -> DataFrame:
        first_hits = self._leaders.where(self._truncates() & (col("_pos") == 1)).drop(
            "_group", "_pos"
        )
        return self._hits.where(~self._truncates()).unionByName(first_hits)

    def _groups(self) -> DataFrame:
        group_keys = [SEARCH_COLUMN, "_group"]
        doc_key = quoted(self._collection.key).cast("string")
        sorted_hits = sort_array(collect_list(struct("_pos", doc_key.alias("id"))))
        ids = self._kept().groupBy(group_keys).agg(sorted_hits["id"].alias("ids"))
        sizes = (
            self._grouped_hits().groupBy(group_keys).agg(count("*").alias("doc_count"))
        )
        return sizes.join(ids, group_keys, "left").select(
            SEARCH_COLUMN,
            lit(GROUP).alias("section"),
            self._option(lambda request: request.group_field, "string").alias(
                "field_name"
            ),
            col("_group").alias("path"),
            "doc_count",
            coalesce("ids", array()).alias("ids"),
        )

    def _buckets(self) -> DataFrame:
        """Return facet and pivot buckets. A facet is counted and limited as a single-field pivot."""
        max_depth = max(
            (len(path) for request in self._requests for path in request.pivots),
            default=1,
        )
        counts = self._bucket_counts(max_depth)
        if zero_fields := self._all(lambda request: request.facets_with_zeros):
            with_zeros = counts.unionByName(self._all_values(zero_fields)).groupBy(
                *_COUNT_KEY_COLUMNS, "path"
            )
            counts = with_zeros.agg(F.max("doc_count").alias("doc_count"))
        meets_min_count = col("doc_count") >= self._option(
            lambda request: request.facet_options.min_count
        )
        buckets = pivots.with_parent_path(checkpoint(counts.where(meets_min_count)))

        limits = [request.facet_options.limit for request in self._requests]
        limit = lookup_by_search(limits)
        parent_keys = [*_COUNT_KEY_COLUMNS, pivots.PARENT]
        limited = top_to_depths(
            buckets,
            parent_keys,
            pivots.bucket_sort_order(),
            limit,
            filter(None, limits),
        ).drop("pos")
        top_buckets = pivots.drop_orphan_buckets(
            checkpoint(limited), _COUNT_KEY_COLUMNS, max_depth
        )
        return top_buckets.unionByName(buckets.where(limit.isNull())).drop(
            pivots.PARENT
        )

    def _bucket_counts(self, max_depth: int) -> DataFrame:
        def build_spec(
            section: str, path: Sequence[str], prefix: str | None = None
        ) -> dict:
            slots = [self._slots[name] for name in path]
            return {
                "section": section,
                "field_name": ",".join(path),
                "slots": slots,
                "prefix": prefix or "",
            }

        def build_request_specs(request: SummaryRequest) -> list[dict]:
            facet_specs = [
                build_spec(FACET, [name], request.facet_options.prefix)
                for name in request.facets
            ]
            return [*facet_specs, *(build_spec(PIVOT, path) for path in request.pivots)]

        specs_type = "array<struct<section: string, field_name: string, slots: array<int>, prefix: string>>"
        df = self._summarised().select(
            SEARCH_COLUMN,
            "_values",
            inline(self._option(build_request_specs, specs_type)),
        )
        levels = [get("_values", get("slots", depth)) for depth in range(max_depth)]
        return pivots.count_paths(df, _COUNT_KEY_COLUMNS, levels, col("prefix"))

    def _all_values(self, fields: Sequence[str]) -> DataFrame:
        """Return a zero-count row for every value in the searched shards, for facets that include zero counts."""
        shard = (
            self._collection.field(self._collection.shard_field).column
            if self._all(lambda r: r.shards)
            else None
        )
        values = explode_facet_values(
            self._collection, fields, lit(shard).cast("string").alias("_shard")
        )
        distinct_values = values.groupBy("field_name", "facet_value").agg(
            collect_set("_shard").alias("_shards")
        )

        def get_search_indices(name: str) -> Column:
            return lit(
                [
                    index
                    for index, request in enumerate(self._requests)
                    if name in request.facets_with_zeros
                ]
            )

        searches = coalesce(
            *(
                when(col("field_name") == name, get_search_indices(name))
                for name in fields
            )
        )
        shards = self._option(lambda request: request.shards or None, "array<string>")
        prefix = self._option(
            lambda request: request.facet_options.prefix or "", "string"
        )
        is_included = (shards.isNull() | arrays_overlap(shards, "_shards")) & col(
            "facet_value"
        ).startswith(prefix)
        included_df = distinct_values.withColumn(
            SEARCH_COLUMN, explode(searches)
        ).where(is_included)
        zero_count_columns = {
            "section": lit(FACET),
            "path": array("facet_value"),
            "doc_count": lit(0),
        }
        return included_df.withColumns(zero_count_columns).select(
            *_COUNT_KEY_COLUMNS, "path", "doc_count"
        )

    def _statistics(self) -> DataFrame:
        def build_breakdowns(request: SummaryRequest) -> list[dict]:
            names = [None, *request.stats_by] if request.stats else []
            return [{"_by": name, "_slot": self._slots.get(name)} for name in names]

        breakdown_columns = inline(
            self._option(build_breakdowns, "array<struct<_by: string, _slot: int>>")
        )
        df = self._summarised().select("*", breakdown_columns)
        df = df.withColumn("_by_value", get(get("_values", "_slot"), 0)).drop("_values")
        df = df.where(col("_by").isNull() | col("_by_value").isNotNull())
        wide_df = summarise(
            self._collection.with_docs(df),
            self._stats_fields,
            within=[SEARCH_COLUMN, "_by", "_by_value"],
        )

        requested_fields = self._option(lambda request: request.stats, "array<string>")
        stats_df = unpivot_stats(wide_df).where(
            array_contains(requested_fields, col("field_name"))
        )
        stats_df = stats_df.withColumn(
            "path", _build_path(col("_by"), col("_by_value"))
        )
        # Emit totals rows even for searches with no hits.
        searches = df.sparkSession.range(len(self._ids)).select(
            col("id").cast("int").alias(SEARCH_COLUMN)
        )
        totals = searches.select(
            SEARCH_COLUMN, explode(requested_fields).alias("field_name")
        )
        totals = totals.withColumn("path", array().cast("array<string>"))
        result_df = stats_df.join(totals, totals.columns, "full").fillna(
            0, ["value_count", "missing"]
        )
        return result_df.withColumnRenamed("value_count", "doc_count").withColumn(
            "section", lit(STATS)
        )


def _build_path(*segments: Column) -> Column:
    """Return the path segments as an array, or an empty array if the last segment is null."""
    return when(segments[-1].isNotNull(), array(*segments)).otherwise(array())
