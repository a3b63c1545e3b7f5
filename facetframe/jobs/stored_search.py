"""Search a stored collection using any available sidecar indexes and statistics."""

from __future__ import annotations

from facetframe.collection import Collection
from facetframe.index.maintenance import get_index_table
from facetframe.index.reader import TextIndex
from facetframe.index.searching import IndexedResponse, search_index
from facetframe.jobs.clustering import open_pruned_collection
from facetframe.jobs.filter_bitmaps import StoredFilter
from facetframe.jobs.word_statistics import get_word_statistics
from facetframe.operators.relevance import get_query_statistics
from facetframe.operators.search import SearchResponse, search
from facetframe.plans.predicates import is_empty
from facetframe.plans.request import SearchRequest
from facetframe.sources.store import FILE, ROW, Snapshot, StoredTable


def search_stored(
    store: StoredTable, request: SearchRequest, *, keep_statistics: bool = True
) -> SearchResponse | IndexedResponse:
    """Search the latest commit. Equivalent to :func:`~facetframe.operators.search.search`, with these optimizations:

    - If the collection is clustered, blocks that cannot match are pruned.
    - Filters with stored bitmaps are not re-evaluated.
    - If a text index exists, no text is scanned. Otherwise, with ``keep_statistics``, the first scored search on a
      commit persists its term statistics for reuse by later searches.

    Indexes and bitmaps built for a different commit are ignored. Searches with a time limit skip all of these
    optimizations, because the lookups cannot be cancelled.
    """
    snapshot = store.snapshot()
    if request.time_allowed is not None:
        return search(store.open(snapshot), request)
    collection, request = _prune_and_prefilter(store, snapshot, request)
    if not any(
        field.is_text for field in request.selection(collection).fields(collection)
    ):
        return search(collection, request)
    if (
        get_index_table(store).exists()
        and (index := TextIndex(get_index_table(store))).of_commit == snapshot.number
    ):
        return search_index(index, request, collection)
    if not (response := search(collection, request)).is_scored:
        return response
    # IDF must be computed over all documents, including those that were pruned or filtered out.
    if keep_statistics:
        return search(collection, request, get_word_statistics(store, snapshot))
    return search(
        collection, request, get_query_statistics(store.open(snapshot), request.query)
    )


def _prune_and_prefilter(
    store: StoredTable, snapshot: Snapshot, request: SearchRequest
) -> tuple[Collection, SearchRequest]:
    """Apply block pruning and filter bitmaps. Return the remaining documents and the request with residual filters."""
    if request.lists_values_without_hits:
        return store.open(snapshot), request
    bitmap_filters, residual_filters = [], []
    for query in request.filters:
        is_storable = not is_empty(query) and StoredFilter.can_store(query)
        if is_storable and (stored_filter := StoredFilter(store, query)).describes(
            snapshot
        ):
            bitmap_filters.append(stored_filter)
        else:
            residual_filters.append(query)
    collection = open_pruned_collection(
        store,
        request.selection(store.open(snapshot, [])),
        snapshot,
        located=bool(bitmap_filters),
    )
    docs = collection.docs
    for stored_filter in bitmap_filters:
        docs = stored_filter.passing(docs, snapshot)
    return collection.with_docs(docs.drop(FILE, ROW)), request.change(
        filters=tuple(residual_filters)
    )
