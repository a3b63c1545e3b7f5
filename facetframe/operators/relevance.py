"""Relevance scoring for query hits.

Terms are scored with BM25, using term frequency and per-field inverse document frequency. A matching
phrase scores the sum of its terms, any other positive predicate scores 1, and a negation scores 0. Term
statistics cover the whole collection, so filters never affect a score. They are computed in one aggregation for
all query terms, or looked up if the output of :func:`~facetframe.operators.terms.word_statistics` was precomputed.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    log,
    size,
    struct,
    when,
)

from facetframe.collection import Collection, quoted
from facetframe.functions.bm25 import idf, saturation
from facetframe.functions.values import reduce_balanced
from facetframe.operators.ranking import require_no_column_conflicts
from facetframe.operators.terms import ALL_TEXTS_TERM
from facetframe.plans.predicates import Query, build_score_column

SCORE_COLUMN = "score"
SCORE_DECIMALS = 6
"""Scores are rounded before comparison so that floating-point summation order cannot break a tie."""


def score_hits(
    collection: Collection,
    query: Query,
    filters: Sequence[Query] = (),
    weights: Mapping[str, float] | None = None,
    statistics: DataFrame | None = None,
    score_col: str = SCORE_COLUMN,
) -> Collection:
    """Return the documents matching ``query`` and all ``filters``, with the relevance score in ``score_col``.

    Only ``query`` contributes to the score. ``weights`` maps field names to score multipliers, which default to 1.
    With precomputed ``statistics``, only the hits are tokenized.
    """
    require_no_column_conflicts(collection.docs.columns, score_col)
    weights = {
        collection.field(field).name: weight
        for field, weight in (weights or {}).items()
    }
    scorer = _Scorer(collection, [query], statistics)
    hits = scorer.prepare(collection.where(*filters, query).docs)
    score = F.round(scorer.score(query, weights), SCORE_DECIMALS).alias(score_col)
    return collection.with_docs(
        hits.select(*map(quoted, collection.docs.columns), score)
    )


def get_query_statistics(collection: Collection, query: Query) -> DataFrame | None:
    """Return only the term statistics required to score ``query``, or ``None`` if it requires none."""
    return _Scorer(collection, [query], None).statistics_rows()


def summarise_matches(
    collection: Collection,
    queries: Mapping[str, Query],
    statistics: DataFrame | None = None,
) -> DataFrame:
    """Return ``num_found`` and ``max_score`` for each ``query_name``. Scans are shared across all queries."""
    conditions = {
        f"_hit{index}": query.condition(collection)
        for index, query in enumerate(queries.values())
    }
    scorer = _Scorer(collection, queries.values(), statistics)
    hits = scorer.prepare(
        collection.docs.where(reduce_balanced(operator.or_, conditions.values()))
    ).withColumns(conditions)
    summaries = []
    for (name, query), is_hit in zip(queries.items(), map(col, conditions)):
        max_score = F.round(
            F.max(when(is_hit, scorer.score(query, {}))), SCORE_DECIMALS
        ).alias("max_score")
        summaries.append(
            struct(
                lit(name).alias("query_name"),
                count_if(is_hit).alias("num_found"),
                max_score,
            )
        )
    return hits.agg(array(*summaries).alias("_summaries")).select(inline("_summaries"))


class _Scorer:
    """Builds score expressions for queries from helper columns: tokens, term frequencies and term statistics."""

    def __init__(
        self,
        collection: Collection,
        queries: Iterable[Query],
        statistics: DataFrame | None,
    ):
        self._collection = collection
        self._statistics = statistics
        subqueries = [
            subquery
            for query in queries
            for subquery in (query.tests() if query.is_deep else [query])
        ]
        self._clauses = {
            id(subquery): subquery.clauses(collection) for subquery in subqueries
        }
        clauses = chain.from_iterable(self._clauses.values())
        field_terms = dict.fromkeys(
            (clause.field, term) for clause in clauses for term in clause.words
        )
        self._slots = {pair: index for index, pair in enumerate(field_terms)}
        fields = dict.fromkeys(name for name, _ in field_terms)
        self._tokens = {name: f"_tokens{index}" for index, name in enumerate(fields)}

    def prepare(self, hits: DataFrame) -> DataFrame:
        """Add the helper columns to ``hits``. Term statistics are attached as a single-row scalar subquery."""
        if not self._slots:
            return hits
        term_freqs = {
            f"_count{index}": self._frequency(*pair)
            for pair, index in self._slots.items()
        }
        stats_df = (
            self._counted_statistics()
            if self._statistics is None
            else self._stored_statistics()
        )
        return self._tokenized(hits).withColumns(
            {**term_freqs, "_words": stats_df.scalar()}
        )

    def score(self, query: Query, weights: Mapping[str, float]) -> Column:
        """Build the score expression for one of this scorer's queries. It is only valid for matching documents."""
        if query.is_deep:
            return build_score_column(
                query,
                lambda leaf: when(
                    leaf.condition(self._collection), self.score(leaf, weights)
                ),
            )
        clause_scores = []
        for clause in self._clauses[id(query)]:
            score = reduce_balanced(
                operator.add,
                [self._word_score(clause.field, t) for t in clause.words] or [lit(1.0)],
            )
            score = score * weights[clause.field] if clause.field in weights else score
            # A single-term clause needs no match condition because an absent term already scores 0.
            guards = (
                clause.gates
                if len(clause.words) == 1
                else (*clause.gates, clause.condition)
            )
            clause_scores.append(
                when(reduce_balanced(operator.and_, guards), score).otherwise(0.0)
                if guards
                else score
            )
        return reduce_balanced(operator.add, clause_scores or [lit(0.0)])

    def statistics_rows(self) -> DataFrame | None:
        def build_stats_row(field_name: str, term: str) -> Column:
            count = (
                self._length(field_name)
                if term == ALL_TEXTS_TERM
                else self._frequency(field_name, term)
            )
            return struct(lit(field_name), lit(term), count_if(count > 0), F.sum(count))

        if not self._slots:
            return None
        rows = [
            build_stats_row(*pair)
            for pair in (
                *self._slots,
                *((name, ALL_TEXTS_TERM) for name in self._tokens),
            )
        ]
        stats_df = self._tokenized(self._collection.docs).agg(
            array(*rows).alias("_rows")
        )
        return stats_df.select(inline("_rows")).toDF(
            "field_name", "term", "doc_count", "occurrences"
        )

    def _word_score(self, field_name: str, term: str) -> Column:
        index = self._slots[field_name, term]
        statistics = col("_words")[index]
        return statistics["idf"] * saturation(
            col(f"_count{index}"), self._length(field_name), statistics["length"]
        )

    def _frequency(self, field_name: str, term: str) -> Column:
        return self._collection.field(field_name).frequency(
            col(self._tokens[field_name]), term
        )

    def _length(self, field_name: str) -> Column:
        return self._collection.field(field_name).length(col(self._tokens[field_name]))

    def _tokenized(self, docs: DataFrame) -> DataFrame:
        return docs.withColumns(
            {
                tokens_col: self._collection.field(name).words()
                for name, tokens_col in self._tokens.items()
            }
        )

    def _counted_statistics(self) -> DataFrame:
        term_stats = []
        for name, term in self._slots:
            length = size(self._tokens[name])
            contains_term = array_contains(self._tokens[name], term)
            term_stats.append(
                _term_stats_struct(
                    count_if(length > 0), F.sum(length), count_if(contains_term)
                )
            )
        return self._tokenized(self._collection.docs).agg(
            array(*term_stats).alias("_words")
        )

    def _stored_statistics(self) -> DataFrame:
        def lookup_stat(stat_col: str, field_name: str, term: str) -> Column:
            is_match = (col("field_name") == field_name) & (col("term") == term)
            return coalesce(F.max(when(is_match, col(stat_col))), lit(0))

        term_stats = []
        for name, term in self._slots:
            num_docs = lookup_stat("doc_count", name, ALL_TEXTS_TERM)
            num_tokens = lookup_stat("occurrences", name, ALL_TEXTS_TERM)
            term_stats.append(
                _term_stats_struct(
                    num_docs, num_tokens, lookup_stat("doc_count", name, term)
                )
            )
        term_filter = col("term").isin(
            ALL_TEXTS_TERM, *(term for _, term in self._slots)
        )
        return self._statistics.where(term_filter).agg(
            array(*term_stats).alias("_words")
        )


def _term_stats_struct(
    num_docs: Column, num_tokens: Column, doc_freq: Column
) -> Column:
    mean_length = when(num_docs > 0, num_tokens / num_docs).otherwise(1.0)
    return struct(
        idf(num_docs, doc_freq, log).alias("idf"), mean_length.alias("length")
    )
