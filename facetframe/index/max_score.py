"""Exact, set-at-a-time top-k pruning using score bounds (MaxScore; Turtle and Flood, *Query evaluation*, 1995).

1. Compute an upper bound on the score of each query word or phrase from the stored term statistics.
2. Fully score the top documents for the phrases with the highest bounds. Their k-th score is a threshold: a lower
   bound on the true k-th score.
3. Mark the phrases with the lowest bounds as *non-essential*, as long as their bounds sum to less than the threshold.
   A document is a candidate only if its score from the essential phrases plus those bounds reaches the threshold.

Non-essential words are mostly frequent ones. Their postings are filtered against the candidates during the scan and
are never shuffled. A document that could tie with the k-th result remains a candidate.
"""

from __future__ import annotations

import math
import operator
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, when

from facetframe.collection import Collection
from facetframe.functions.bm25 import Numbers, idf, saturation
from facetframe.functions.values import reduce_balanced
from facetframe.index.matching import IndexedCollection, QueryTerms
from facetframe.index.reader import TextIndex
from facetframe.operators.joins import LookupTable
from facetframe.operators.ranking import SHALLOW_PAGE_DEPTH, page
from facetframe.operators.relevance import SCORE_DECIMALS
from facetframe.operators.terms import ALL_TEXTS_TERM
from facetframe.plans.predicates import Query

Phrase = tuple[str, tuple[str, ...]]
"""A text field name and one or more words that must appear consecutively in that field."""

# Filters can reject some of the top documents, so score more than the page needs.
_CANDIDATES_PER_RESULT = 4
# Scores are compared after rounding, so a score within this tolerance of the threshold may still tie.
_SCORE_TOLERANCE = 10.0**-SCORE_DECIMALS


class ScoreBounds:
    """Score upper bounds for each word or phrase in ``query``, and for all its other predicates combined."""

    def __init__(
        self,
        index: TextIndex,
        collection: Collection,
        query: Query,
        weights: Mapping[str, float] | None,
    ):
        self._index = index
        self._constant = 0.0
        self._weights = Counter()
        for subquery in query.tests() if query.is_deep else [query]:
            for clause in subquery.clauses(collection):
                weight = max((weights or {}).get(clause.field, 1.0), 0.0)
                if clause.words:
                    self._weights[clause.field, clause.words] += weight
                else:
                    self._constant += weight
        self._figures = index.figures(
            (name, word) for name, words in self._weights for word in words
        )
        self.bounds = {
            phrase: self._bound(phrase)
            for phrase in self._weights
            if self._most_holders(phrase)
        }

    def contenders(
        self, k: int, score_fn: Callable[[LookupTable], DataFrame]
    ) -> LookupTable | None:
        """Return candidate keys guaranteed to include the top ``k`` hits, or ``None`` if nothing can be pruned.

        ``score_fn`` returns a single-column DataFrame with the exact scores of the hits among the given keys.
        """
        num_seeds = k * _CANDIDATES_PER_RESULT
        by_bound = sorted(self.bounds, key=self.bounds.get, reverse=True)
        # Pruning saves nothing for a single word or phrase: finding its top documents is the entire query.
        if len(by_bound) < 2 or not 0 < num_seeds <= min(
            SHALLOW_PAGE_DEPTH, sum(map(self._most_holders, by_bound))
        ):
            return None
        # Document counts are exact only for single words; a multi-word phrase may match nothing.
        cumulative_counts = accumulate(
            self._most_holders(phrase) * (len(phrase[1]) == 1) for phrase in by_bound
        )
        seed_phrases = by_bound[
            : sum(count < num_seeds for count in cumulative_counts) + 1
        ]
        seeds = page(
            self._partial_scores(seed_phrases),
            [desc("partial"), asc("key")],
            0,
            num_seeds,
        )
        scores = score_fn(LookupTable(seeds.select("key"), ["key"])).toDF("score")
        kth_row = page(scores, [desc("score")], k - 1, 1).first()
        if (
            kth_row is None
            or (threshold := kth_row["score"] - _SCORE_TOLERANCE - self._constant) <= 0
        ):
            return None

        essential, non_essential = list(by_bound), []
        while (
            len(essential) > 1
            and sum(map(self.bounds.get, [*non_essential, essential[-1]])) < threshold
        ):
            non_essential.append(essential.pop())
        # A rare phrase is cheap to score exactly, which prunes far more documents than using its upper bound.
        max_doc_count = max(map(self._most_holders, essential))
        essential += [
            phrase
            for phrase in non_essential
            if self._most_holders(phrase) < max_doc_count
        ]
        threshold -= sum(
            self.bounds[phrase] for phrase in non_essential if phrase not in essential
        )
        return LookupTable(
            self._partial_scores(essential)
            .where(col("partial") >= threshold)
            .select("key"),
            ["key"],
        )

    def _most_holders(self, phrase: Phrase) -> int:
        name, words = phrase
        return min(self._figures[name, word].doc_count for word in words)

    def _bound(self, phrase: Phrase) -> float:
        """Return the score upper bound for ``phrase``.

        A word's score increases with its frequency and decreases with the text length per occurrence.
        """
        name, words = phrase
        word_stats = [(word, self._figures[name, word]) for word in words]
        max_scores = (
            self._score(
                name, w, stats.top_frequency, stats.top_frequency * stats.least_spacing
            )
            for w, stats in word_stats
        )
        return self._weights[phrase] * sum(max_scores)

    def _score(
        self, field_name: str, word: str, frequency: Numbers, length: Numbers
    ) -> Numbers:
        field_stats = self._figures[field_name, ALL_TEXTS_TERM]
        word_idf = idf(
            field_stats.doc_count, self._figures[field_name, word].doc_count, math.log
        )
        return word_idf * saturation(
            frequency, length, field_stats.occurrences / field_stats.doc_count
        )

    def _partial_scores(self, phrases: Sequence[Phrase]) -> DataFrame:
        """Return the maximum score from ``phrases``, as ``partial``, for each ``key`` containing any of their words."""
        terms = {(name, word) for name, words in phrases for word in words}
        vectors_df = self._index.gathered(
            QueryTerms(terms, has_phrases=any(len(words) > 1 for _, words in phrases))
        )
        collection = IndexedCollection(vectors_df, "key", self._index.text_fields)

        def score_phrase(phrase: Phrase) -> Column:
            field = collection.field(phrase[0])
            words = phrase[1]
            term_vector = field.words()
            length = field.length(field.words())
            scores = [
                self._score(
                    field.name, word, field.frequency(term_vector, word), length
                )
                for word in words
            ]
            return when(
                field.has_phrase(words),
                self._weights[phrase] * reduce_balanced(operator.add, scores),
            ).otherwise(0.0)

        return vectors_df.select(
            "key",
            reduce_balanced(operator.add, map(score_phrase, phrases)).alias("partial"),
        )
