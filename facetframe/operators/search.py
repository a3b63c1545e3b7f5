"""Search request execution. Each response component is a DataFrame derived from the same hits."""

from __future__ import annotations

import time
from collections.abc import Sequence
from datetime import timedelta
from functools import cached_property
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from facetframe.collection import Collection
from facetframe.operators import grouping, ranking
from facetframe.operators.deadline import run_with_timeout
from facetframe.operators.facets import facet_counts_with_zeros, facet_counts
from facetframe.operators.pivots import pivot_counts
from facetframe.operators.relevance import (
    SCORE_COLUMN,
    get_query_statistics,
    score_hits,
)
from facetframe.operators.stats import summarise
from facetframe.plans.ordering import Order, desc
from facetframe.plans.request import SearchRequest
from facetframe.scratch import checkpoint

_POSITION_COLUMN = "_pos"


def search(
    collection: Collection, request: SearchRequest, statistics: DataFrame | None = None
) -> SearchResponse:
    """Validate ``request`` against ``collection`` and return a response whose components are computed lazily.

    Pass the collection's precomputed :func:`~facetframe.operators.terms.word_statistics` as ``statistics`` to
    avoid scanning additional documents for scoring.
    """
    return SearchResponse(collection, request, statistics)


class SearchResponse:
    """The result of a search. Components that were not requested are ``None``.

    Counts, facets and statistics cover all ``hits``, regardless of pagination. ``complete`` is false if the search
    timed out. All components then reflect only the hits found before the timeout and, without precomputed
    statistics, inverse document frequencies are derived from those hits alone.

    ``score_name`` is the relevance column: ``score``, or ``_score`` if the collection already has a ``score`` field.
    Scores are computed only if the request selects or sorts by that column, as indicated by ``is_scored``.
    """

    def __init__(
        self,
        collection: Collection,
        request: SearchRequest,
        statistics: DataFrame | None = None,
    ):
        self.request = request
        self.complete = True
        self._collection = collection
        self.score_name = (
            f"_{SCORE_COLUMN}"
            if SCORE_COLUMN in map(str.lower, collection.docs.columns)
            else SCORE_COLUMN
        )
        self._sort = tuple(request.sort) or (desc(self.score_name),)
        self._page_fields = list(request.fields or collection.docs.columns)
        self._summary_fields = [
            *request.facets,
            *chain(*request.pivots),
            *request.stats,
            *request.stats_by,
        ]
        self._ranking_fields = [term.field for term in self._sort]
        if request.grouping:
            self._ranking_fields += [
                request.grouping.field,
                *(term.field for term in request.grouping.sort),
            ]

        self._named = [*self._page_fields, *self._summary_fields, *self._ranking_fields]
        if request.grouping:
            ranking.require_no_column_conflicts(
                self._named, "group_size", "group_pos", "pos_in_group"
            )
        self.is_scored = self.score_name in self._named
        self.hits = self._hits_in(collection, statistics)
        self._order = Order(self.hits, self._sort)
        if request.time_allowed is not None:
            self.hits, self.complete = self._hits_in_time(statistics)

    @cached_property
    def info(self) -> DataFrame:
        """A single row with ``num_found``, ``page_start``, ``max_score`` (null if unscored) and ``num_groups``."""
        docs = self._shared_hits.docs
        group_spec = self.request.grouping
        row_count = count("*")
        max_score = (
            F.max(self.score_name) if self.is_scored else lit(None).cast("double")
        )
        if group_spec and group_spec.count:
            groups = docs.groupBy(self.hits.field(group_spec.field).column).agg(
                row_count.alias("_size"), max_score.alias("_best")
            )
            totals = groups.agg(
                coalesce(F.sum("_size"), lit(0)), F.max("_best"), row_count
            )
        else:
            totals = docs.agg(row_count, max_score, lit(None).cast("bigint"))
        page_start = lit(self.request.offset).cast("bigint").alias("page_start")
        return totals.toDF("num_found", "max_score", "num_groups").select(
            "num_found", page_start, "max_score", "num_groups"
        )

    @cached_property
    def page(self) -> DataFrame:
        """The current page of hits, with ``pos`` and the requested fields. Grouped hits are ordered by group.

        ``pos`` is the position among all hits, or the position within the page when using a cursor.
        """
        group_cols = ["group_size"] if self.request.grouping else []
        ranking.require_no_column_conflicts(self._page_fields, "pos")
        return self._ranked.select(
            col(_POSITION_COLUMN).alias("pos"),
            *self.hits.columns(self._page_fields),
            *group_cols,
        )

    @cached_property
    def next_cursor(self) -> str | None:
        """The cursor after the last hit on the page, or the request's cursor if the page is empty."""
        if self.request.cursor is None:
            return None
        cursors_df = self._order.with_cursors(
            self._ranked, self._ranked, _POSITION_COLUMN, self.request.cursor, "_cursor"
        )
        return (
            cursors_df.agg(max_by("_cursor", _POSITION_COLUMN)).first()[0]
            or self.request.cursor
        )

    @cached_property
    def groups(self) -> DataFrame | None:
        """The current page nested by group. The offset and page size apply to groups rather than hits."""
        request = self.request
        if request.grouping is None or request.cursor is not None:
            return None
        hits = self._hits_with(self._page_fields)
        fields = self._page_fields
        return grouping.nested_page(
            hits,
            request.grouping,
            self._sort,
            request.offset,
            request.page_size,
            fields,
        )

    @cached_property
    def facets(self) -> DataFrame | None:
        """See :func:`~facetframe.operators.facets.facet_counts`."""
        request = self.request
        if not request.facets:
            return None
        search_scope = self._collection.in_shards(request.shards)
        counts_all_hits = request.time_allowed is None and not (
            request.grouping and request.grouping.truncate
        )
        if request.facet_options.min_count == 0 and counts_all_hits:
            return facet_counts_with_zeros(
                search_scope,
                request.selection(search_scope),
                request.facets,
                request.facet_options,
            )
        return facet_counts(
            self._summarised, request.facets, request.facet_options, search_scope
        )

    @cached_property
    def pivots(self) -> DataFrame | None:
        """See :func:`~facetframe.operators.pivots.pivot_counts`."""
        paths = self.request.pivots
        options = self.request.facet_options
        return (
            pivot_counts(self._summarised, paths, options.limit, options.min_count)
            if paths
            else None
        )

    @cached_property
    def stats(self) -> DataFrame | None:
        """See :func:`~facetframe.operators.stats.summarise`."""
        return (
            summarise(self._summarised, self.request.stats)
            if self.request.stats
            else None
        )

    @cached_property
    def stats_by_facet(self) -> DataFrame | None:
        """Summary statistics for each value of each field in ``stats_by``."""
        fields = self.request.stats
        by = self.request.stats_by
        return summarise(self._summarised, fields, by) if fields and by else None

    def _hits_in(
        self, collection: Collection, statistics: DataFrame | None
    ) -> Collection:
        request = self.request
        if not self.is_scored:
            return collection.where(request.selection(collection)).keeping(self._named)
        filters = [request.restrictions(collection)]
        hits = score_hits(
            collection,
            request.query,
            filters,
            request.field_weights,
            statistics,
            self.score_name,
        )
        return hits.keeping(self._named)

    def _hits_in_time(self, statistics: DataFrame | None) -> tuple[Collection, bool]:
        """Find the hits within the timeout, then compute term statistics only in the remaining time."""
        collection = self._collection
        timeout = self.request.time_allowed
        start_time = time.monotonic()
        if not self.is_scored:
            hits_result = run_with_timeout(self.hits.docs, timeout)
            return self.hits.with_docs(hits_result.rows), hits_result.complete
        hits_result = last_result = run_with_timeout(
            collection.where(self.request.selection(collection)).docs, timeout
        )
        stats_df = (
            get_query_statistics(collection, self.request.query)
            if statistics is None and hits_result.complete
            else None
        )
        if stats_df is not None:
            last_result = run_with_timeout(
                stats_df, timeout - timedelta(seconds=time.monotonic() - start_time)
            )
            statistics = last_result.rows if last_result.complete else None
        return (
            self._hits_in(collection.with_docs(hits_result.rows), statistics),
            last_result.complete,
        )

    @cached_property
    def _shared_hits(self) -> Collection:
        """The hits shared by multiple response components.

        Text matching is the expensive step, so its result is checkpointed for all components to reuse. Wide
        columns that only the page needs are excluded from the checkpoint.
        """
        collection = self._collection
        request = self.request
        has_multiple_components = self._summary_fields or (
            request.grouping and not request.collapses
        )
        has_text_predicate = any(
            field.is_text for field in request.selection(collection).fields(collection)
        )
        if (
            not (has_multiple_components and has_text_predicate)
            or request.time_allowed is not None
        ):
            return self.hits
        non_text_fields = [
            name for name in request.fields if not self.hits.field(name).is_text
        ]
        projected = self.hits.keeping(
            [*self._summary_fields, *self._ranking_fields, *non_text_fields]
        )
        return projected.with_docs(checkpoint(projected.docs))

    def _hits_with(self, names: Sequence[str]) -> Collection:
        projected = self.hits.keeping([*names, *self._ranking_fields])
        shared = self._shared_hits
        return (
            shared.keeping(projected.docs.columns)
            if set(projected.docs.columns) <= set(shared.docs.columns)
            else projected
        )

    @cached_property
    def _summarised(self) -> Collection:
        """The input to facets and statistics: all hits, or the top hit per group if groups are truncated."""
        group_spec = self.request.grouping
        if not (group_spec and group_spec.truncate):
            return self._shared_hits
        top_hits = grouping.collapse(
            self._hits_with(self._summary_fields),
            group_spec.field,
            group_spec.sort or self._sort,
        )
        return top_hits.with_docs(
            checkpoint(top_hits.keeping(self._summary_fields).docs)
        )

    @cached_property
    def _ranked(self) -> DataFrame:
        request = self.request
        hits = self._hits_with(self._page_fields)
        if request.collapses:
            hits = grouping.collapse(hits, request.grouping.field, self._sort)
        elif request.grouping:
            return grouping.flat_page(
                hits,
                request.grouping,
                self._sort,
                request.offset,
                request.page_size,
                _POSITION_COLUMN,
            )
        sort_cols = self._order.columns()
        sort_key = self._order.key()
        non_sort_fields = sorted(
            set(self._page_fields) - {field.name for field, _ in self._order.terms}
        )
        if non_sort_fields and not hits.unique_key:
            # Break ties deterministically with a content hash, or a cursor between tied documents would skip some.
            sort_cols.append(
                xxhash64(
                    to_json(struct(*hits.columns(non_sort_fields)), {"timeZone": "UTC"})
                )
            )
            sort_key = struct(sort_key.alias("sorted"), sort_cols[-1].alias("content"))
        if request.cursor is None:
            return ranking.page(
                hits.docs,
                sort_cols,
                request.offset,
                request.page_size,
                _POSITION_COLUMN,
                sort_key,
            )
        docs = hits.docs.where(self._order.after(request.cursor))
        tie_offset = self._order.ties_seen(request.cursor)
        ranked = ranking.page(
            docs, sort_cols, tie_offset, request.page_size, _POSITION_COLUMN
        ).withColumn(_POSITION_COLUMN, col(_POSITION_COLUMN) - tie_offset)
        # Checkpoint so that the page and its next cursor share one scan.
        return ranked if request.page_size is None else checkpoint(ranked)
