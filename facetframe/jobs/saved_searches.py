"""Run a table of saved searches against a collection.

The table has the columns ``search_id``, the query strings ``q`` and ``fq``, ``shards``, ``sort_spec``, ``page_start``,
``page_rows`` and ``cursor_mark``. Searches are compiled into column expressions in batches rather than processed
as data, and each batch shares one scan. A search that fails to compile is rejected with a reason
and does not affect the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain, islice
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from facetframe.collection import Collection
from facetframe.errors import InvalidRequest
from facetframe.operators.multi_search import count_matches, get_result_pages
from facetframe.operators.multi_summary import SearchSummaries, SummaryRequest
from facetframe.plans.ordering import BEGIN, Order
from facetframe.plans.predicates import EVERYTHING
from facetframe.plans.request import FacetOptions, SearchRequest
from facetframe.plans.syntax import parse_query, parse_sort
from facetframe.scratch import checkpoint

SEARCHES_PER_SCAN = 200
_REFUSALS = pa.schema({"search_id": pa.int64(), "reason": pa.string()})

Compiled = TypeVar("Compiled")


@dataclass(frozen=True, eq=False)
class SearchBatch(Generic[Compiled]):
    """Compiled searches that share one scan, keyed by ID, plus ``search_id, reason`` rows for rejected searches."""

    accepted: dict[int, Compiled]
    refused: DataFrame
    is_last: bool

    def settled(self, result_df: DataFrame) -> DataFrame:
        """Checkpoint the result unless this is the last batch, so the plan does not grow with the search count."""
        return result_df if self.is_last else checkpoint(result_df)


@dataclass(frozen=True)
class AllowedFields:
    """Field allowlists for saved searches: sorting, grouping and breakdowns, additional facets, and statistics."""

    sortable: Sequence[str]
    single: Sequence[str]
    countable: Sequence[str]
    measurable: Sequence[str]


def compile_searches(
    searches_df: DataFrame, compile_row: Callable[[Row], Compiled]
) -> Iterator[SearchBatch[Compiled]]:
    """Compile ``searches_df`` in batches. Always yields at least one batch."""
    rows = searches_df.toLocalIterator()
    is_last = False
    while not is_last:
        accepted, rejected = {}, []
        for row in islice(rows, SEARCHES_PER_SCAN):
            try:
                accepted[row["search_id"]] = compile_row(row)
            except InvalidRequest as error:
                rejected.append({"search_id": row["search_id"], "reason": str(error)})
        is_last = len(accepted) + len(rejected) < SEARCHES_PER_SCAN
        rejected_df = searches_df.sparkSession.createDataFrame(
            pa.Table.from_pylist(rejected, _REFUSALS)
        )
        yield SearchBatch(accepted, rejected_df, is_last)


def count_hits(collection: Collection, searches_df: DataFrame) -> DataFrame:
    """Return ``search_id, status, num_found`` per search. The status is ``ok``, or ``invalid`` with a null count."""
    result_dfs = []
    for batch in compile_searches(
        searches_df,
        lambda row: _parse_search_request(row, collection).selection(collection),
    ):
        counts_df = batch.settled(count_matches(collection, batch.accepted))
        result_dfs.append(
            counts_df.select("search_id", lit("ok").alias("status"), "num_found")
        )
        result_dfs.append(batch.refused.select("search_id", lit("invalid"), lit(None)))
    return reduce(DataFrame.union, result_dfs)


def fetch_pages(
    collection: Collection, searches_df: DataFrame, sortable: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return each search's page as ``search_id, pos`` and key, and the rejected searches as ``search_id, reason``."""

    def compile_row(row: Row) -> SearchRequest:
        if row["cursor_mark"] not in (None, BEGIN):
            raise InvalidRequest("a stored search can only begin a cursor")
        sort = parse_sort(row["sort_spec"], sortable)
        # Constructing the Order rejects unknown and array fields early, so an error only fails this search.
        Order(collection, sort)
        paging = {
            "start": row["page_start"],
            "rows": row["page_rows"],
            "cursor": row["cursor_mark"],
        }
        return _parse_search_request(row, collection).change(
            sort=sort, **{k: v for k, v in paging.items() if v is not None}
        )

    page_dfs, rejected_dfs = [], []
    for batch in compile_searches(searches_df, compile_row):
        page_dfs.append(batch.settled(get_result_pages(collection, batch.accepted)))
        rejected_dfs.append(batch.refused)
    return reduce(DataFrame.union, page_dfs), reduce(DataFrame.union, rejected_dfs)


def summarise_saved_searches(
    collection: Collection, searches_df: DataFrame, allowed_fields: AllowedFields
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each search's facets, pivots, statistics and groups; the top hits per group; and the rejected searches.

    Additional input columns are ``field_list``, ``facet_fields``, ``facet_prefix``, ``facet_min_count`` (default 0),
    ``facet_limit`` (default 100; negative for no limit), ``facet_pivots``, ``stats_fields``, ``stats_facets``,
    ``group_field``, ``group_sort`` (defaults to the main sort), ``group_limit`` (default 1) and ``group_truncate``.
    Options are validated even if unused.
    """

    def compile_row(row: Row) -> SummaryRequest:
        facetable_fields = [*allowed_fields.single, *allowed_fields.countable]
        facet_limit = row["facet_limit"]
        group_limit = 1 if row["group_limit"] is None else row["group_limit"]
        if group_limit < 0:
            raise InvalidRequest("the group limit cannot be negative")
        sort, group_sort = (
            parse_sort(row[name], allowed_fields.sortable)
            for name in ("sort_spec", "group_sort")
        )
        pivots = [
            (pivot or "").split(",")
            for pivot in dict.fromkeys(row["facet_pivots"] or ())
        ]
        _checked(chain(*pivots), facetable_fields, "pivot on")
        _checked(filter(None, [row["group_field"]]), allowed_fields.single, "group on")
        options = FacetOptions(
            min_count=max(row["facet_min_count"] or 0, 0), prefix=row["facet_prefix"]
        )
        return SummaryRequest(
            _parse_search_request(row, collection).selection(collection),
            shards=row["shards"] or (),
            facets=_checked(row["facet_fields"], facetable_fields, "facet on"),
            facet_options=(
                options
                if facet_limit is None
                else replace(options, limit=None if facet_limit < 0 else facet_limit)
            ),
            pivots=pivots,
            stats=_checked(
                row["stats_fields"], allowed_fields.measurable, "take statistics of"
            ),
            stats_by=_checked(
                row["stats_facets"], allowed_fields.single, "break statistics down by"
            ),
            group_field=row["group_field"] or None,
            group_limit=group_limit,
            group_sort=group_sort or sort,
            truncate=bool(row["group_truncate"]),
            fields=_checked(row["field_list"], collection.docs.columns, "deliver"),
        )

    batch_results = []
    for batch in compile_searches(searches_df, compile_row):
        summaries = SearchSummaries(collection, batch.accepted)
        batch_results.append(
            (
                batch.settled(summaries.table()),
                batch.settled(summaries.kept_hits()),
                batch.refused,
            )
        )
    return tuple(reduce(DataFrame.union, dfs) for dfs in zip(*batch_results))


def _checked(
    names: Iterable[str | None] | None, allowed_names: Sequence[str], operation: str
) -> list[str]:
    unique_names = list(dict.fromkeys(names or ()))
    for name in unique_names:
        if name not in allowed_names:
            raise InvalidRequest(f"cannot {operation} {name!r}")
    return unique_names


def _parse_search_request(row: Row, collection: Collection) -> SearchRequest:
    shards = [name for name in row["shards"] or () if name is not None]
    filters = [
        parse_query(query_string, collection) for query_string in row["fq"] or ()
    ]
    if row["shards"] and not shards:
        # Unlike an empty list, a list containing only nulls matches no shards.
        filters.append(~EVERYTHING)
    return SearchRequest(parse_query(row["q"], collection), filters, shards)
