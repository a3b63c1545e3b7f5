"""Execute a search request using a text index. The response is identical to that of a full scan of the texts."""

from __future__ import annotations

from functools import cached_property
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame

from facetframe.collection import Collection
from facetframe.errors import InvalidRequest
from facetframe.index.matching import IndexedCollection, QueryTerms, requires_term_match
from facetframe.index.max_score import ScoreBounds
from facetframe.index.reader import TextIndex
from facetframe.operators.joins import LookupTable
from facetframe.operators.relevance import SCORE_COLUMN
from facetframe.operators.search import SearchResponse, search
from facetframe.operators.terms import ALL_TEXTS_TERM
from facetframe.plans.ordering import desc
from facetframe.plans.predicates import Sql
from facetframe.plans.request import SearchRequest


def search_index(
    index: TextIndex, request: SearchRequest, stored: Collection | None = None
) -> IndexedResponse:
    """Like :func:`~facetframe.operators.search.search`, but evaluate all text predicates and scores using ``index``.

    The index provides only the key and the score. To use any other field, pass the indexed documents as ``stored``;
    only the columns that the request references are read.
    """
    return IndexedResponse(index, request, stored)


class IndexedResponse:
    """A lazily evaluated response with the same attributes as :class:`~facetframe.operators.search.SearchResponse`.

    A page sorted by score ranks only the candidate keys in :attr:`contenders`. The other attributes need all hits.
    """

    def __init__(
        self, index: TextIndex, request: SearchRequest, stored: Collection | None
    ):
        if request.time_allowed is not None:
            raise InvalidRequest(
                "a search through an index has no partial result to give when its time runs out"
            )
        self.request = request.change(
            fields=request.fields or (stored.docs.columns if stored else [index.key])
        )
        self._index = index
        self._stored = (
            stored if stored and _reads_stored_fields(self.request, stored) else None
        )

        # Validate the request against an empty collection with the expected schema.
        empty_df = self._stand_ins(QueryTerms(has_phrases=True))
        self._shape = self._as_collection(
            self._stored.docs.join(empty_df, index.key) if self._stored else empty_df
        )
        self._checked = search(self._shape, self.request, index.statistics(()))
        selection = request.selection(self._shape)
        self._wanted = QueryTerms.of(selection, self._shape)
        self._needs_all_docs = (
            request.lists_values_without_hits
            or not requires_term_match(selection, self._shape)
        )
        if self._needs_all_docs and not self._stored:
            self._wanted.words.add((index.text_fields[0], ALL_TEXTS_TERM))

    def __getattr__(self, part: str) -> Any:
        if part.startswith("_"):
            raise AttributeError(part)
        return getattr(self._among_all, part)

    @cached_property
    def page(self) -> DataFrame:
        return (
            self._among_all if self.contenders is None else self._among(self.contenders)
        ).page

    @cached_property
    def contenders(self) -> LookupTable | None:
        """Candidate keys for the requested page, or ``None`` if all hits must be ranked."""
        request = self.request
        score_col = self._checked.score_name
        is_sorted_by_score = tuple(request.sort[:1]) in ((), (desc(score_col),))
        if (
            not is_sorted_by_score
            or request.grouping
            or request.cursor
            or not request.page_size
        ):
            return None
        bounds = ScoreBounds(
            self._index, self._shape, request.query, request.field_weights
        )
        top_k = request.offset + request.page_size
        return bounds.contenders(
            top_k, lambda keys: self._among(keys).hits.docs.select(score_col)
        )

    @cached_property
    def _among_all(self) -> SearchResponse:
        return self._among(None)

    def _among(self, keys: LookupTable | None) -> SearchResponse:
        docs = self._stand_ins(self._wanted, keys)
        if self._stored:
            term_vectors = LookupTable(docs, [self._index.key])
            stored_df = self._stored.docs
            if self._needs_all_docs and keys is None:
                docs = term_vectors.screened_join(stored_df, "left")
            else:
                docs = term_vectors.screened_join(
                    term_vectors.narrowed(stored_df), "inner"
                )
        scored_words = (
            QueryTerms.of(self.request.query, self._shape).words
            if self._checked.is_scored
            else ()
        )
        return search(
            self._as_collection(docs),
            self.request,
            self._index.statistics(scored_words),
        )

    def _stand_ins(
        self, query_terms: QueryTerms, keys: LookupTable | None = None
    ) -> DataFrame:
        return self._index.gathered(query_terms, keys).withColumnRenamed(
            "key", self._index.key
        )

    def _as_collection(self, docs: DataFrame) -> IndexedCollection:
        return IndexedCollection(docs, **self._index.main.roles)


def _reads_stored_fields(request: SearchRequest, stored: Collection) -> bool:
    selection = request.selection(stored)
    grouping = request.grouping
    sort_keys = chain(request.sort, grouping.sort if grouping else ())
    referenced = {
        *request.fields,
        *request.facets,
        *chain(*request.pivots),
        *request.stats,
        *request.stats_by,
    }
    referenced |= {key.field for key in sort_keys} | {
        field.name for field in selection.fields(stored) if not field.is_text
    }
    index_fields = {stored.key} | (
        {SCORE_COLUMN} - set(map(str.lower, stored.docs.columns))
    )
    has_raw_sql = any(isinstance(predicate, Sql) for predicate in selection.tests())
    return has_raw_sql or grouping is not None or not referenced <= index_fields
