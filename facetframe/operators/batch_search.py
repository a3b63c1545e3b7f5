"""Top-k BM25 search for each row of a table of free-text queries.

A join on terms would shuffle one row for every query and document that share a term, and a common term
matches a large part of both tables. Instead, the queries are sent to the tasks: each task scores its
documents one Arrow batch at a time and emits only its top hits per query, which Spark then merges. Each batch
evaluates only the queries whose terms it contains, and reads only the postings of those terms.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc,
    col,
    desc,
    lit,
    pmod,
    size,
    sort_array,
    split,
)
from pyspark.sql.types import StructType

from facetframe.collection import Collection
from facetframe.functions.bm25 import idf, saturation
from facetframe.functions.shipping import ship_with_tasks
from facetframe.functions.text import tokens
from facetframe.functions.values import is_in_list
from facetframe.operators.joins import LookupTable
from facetframe.operators.ranking import top_n_per_group
from facetframe.operators.relevance import SCORE_COLUMN, SCORE_DECIMALS
from facetframe.operators.terms import ALL_TEXTS_TERM
from facetframe.scratch import checkpoint

QUERY_WORDS_PER_SCAN = 100_000
"""Target number of query terms sent to the tasks per scan. Larger query sets are split into chunks."""


def top_hits_per_query(
    collection: Collection,
    field: str,
    queries: DataFrame,
    text: str,
    limit: int = 10,
    statistics: DataFrame | None = None,
) -> DataFrame:
    """Return ``queries`` with one row for each of their top ``limit`` hits: ``pos``, the document key and ``score``.

    A query is the OR of the distinct terms in its ``text`` column, scored with exact BM25 on ``field``.
    Queries with the same terms are evaluated once. If the collection's stored ``statistics`` are given, the
    texts are tokenized once instead of twice.
    """
    ship_with_tasks(_build_postings, _merge_top_hits, saturation)
    texts = collection.docs.select(
        collection.key, collection.field(field).tokens().alias("_tokens")
    )
    normalized = queries.withColumn(
        "_query", array_join(sort_array(array_distinct(tokens(col(text)))), " ")
    )
    distinct_queries = checkpoint(
        normalized.select("_query").where(col("_query") != "").distinct()
    )
    num_chunks = (
        distinct_queries.agg(F.sum(size(split("_query", " ")))).first()[0] or 0
    ) // QUERY_WORDS_PER_SCAN + 1

    field_stats = (
        None if statistics is None else statistics.where(col("field_name") == field)
    )
    results = []
    for chunk_id in range(num_chunks):
        query_rows = distinct_queries.where(
            pmod(F.hash("_query"), lit(num_chunks)) == chunk_id
        ).collect()
        candidates = _top_hits_per_partition(
            texts, [row["_query"].split(" ") for row in query_rows], limit, field_stats
        )
        top_hits = top_n_per_group(
            candidates, ["_query"], [desc(SCORE_COLUMN), asc(collection.key)], limit
        )
        results.append(top_hits if num_chunks == 1 else checkpoint(top_hits))
    hits_lookup = LookupTable(reduce(DataFrame.union, results), ["_query"])
    return hits_lookup.join(normalized).select(
        *queries.columns, "pos", collection.key, SCORE_COLUMN
    )


def _top_hits_per_partition(
    texts: DataFrame,
    queries: Sequence[Sequence[str]],
    limit: int,
    field_stats: DataFrame | None,
) -> DataFrame:
    """Return ``_query``, key and ``score`` for the top ``limit`` documents per query in each partition."""
    term_to_id = {
        term: term_id
        for term_id, term in enumerate(
            sorted({term for terms in queries for term in terms})
        )
    }
    vocabulary = pa.array(list(term_to_id), pa.string())
    idfs, mean_length = (
        _compute_term_statistics(texts, vocabulary)
        if field_stats is None
        else _looked_up(field_stats, list(term_to_id))
    )
    terms_by_query = {
        " ".join(terms): [term_to_id[term] for term in terms] for terms in queries
    }
    queries_by_term = [[] for _ in term_to_id]
    for query, query_term_ids in terms_by_query.items():
        for term_id in query_term_ids:
            queries_by_term[term_id].append(query)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_hits = {}
        for batch in batches:
            keys = batch.column(0)
            lengths = batch.column(1).value_lengths().to_numpy()
            term_ids, docs, frequencies = _build_postings(batch.column(1), vocabulary)
            term_scores = idfs[term_ids] * saturation(
                frequencies, lengths[docs], mean_length
            )
            batch_terms, starts = np.unique(term_ids, return_index=True)
            postings = dict(
                zip(
                    batch_terms.tolist(),
                    zip(np.split(docs, starts[1:]), np.split(term_scores, starts[1:])),
                )
            )
            score_buffer = np.zeros(batch.num_rows)
            for query in {
                query for term in postings for query in queries_by_term[term]
            }:
                hits, scores = _accumulate_scores(
                    [
                        postings[term]
                        for term in terms_by_query[query]
                        if term in postings
                    ],
                    score_buffer,
                )
                top_hits[query] = _merge_top_hits(
                    top_hits.get(query, []),
                    hits,
                    scores.round(SCORE_DECIMALS),
                    keys,
                    limit,
                )
        rows = [
            (query, key, -negated_score)
            for query, best in top_hits.items()
            for negated_score, key in best
        ]
        if rows:
            query_texts, hits, scores = zip(*rows)
            yield pa.record_batch(
                {
                    "query": query_texts,
                    "key": pa.array(hits, keys.type),
                    "score": scores,
                }
            )

    return texts.mapInArrow(
        score_partition,
        StructType()
        .add("_query", "string")
        .add(texts.schema[0])
        .add(SCORE_COLUMN, "double"),
    )


def _compute_term_statistics(
    texts: DataFrame, vocabulary: pa.Array
) -> tuple[np.ndarray, float]:
    """Compute the IDF of each vocabulary term and the mean length of the non-empty texts."""
    doc_count_slot = len(vocabulary)
    token_count_slot = len(vocabulary) + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(token_count_slot + 1, np.int64)
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy()
            counts[:doc_count_slot] += np.bincount(
                _build_postings(batch.column(0), vocabulary)[0],
                minlength=doc_count_slot,
            )
            counts[doc_count_slot:] += np.count_nonzero(lengths), lengths.sum()
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = texts.select("_tokens").mapInArrow(
        count_partition, "slot bigint, count bigint"
    )
    totals = np.zeros(token_count_slot + 1)
    for slot, total in partial_counts.groupBy("slot").sum("count").collect():
        totals[slot] = total
    return idf(totals[doc_count_slot], totals[:doc_count_slot], np.log), totals[
        token_count_slot
    ] / max(totals[doc_count_slot], 1)


def _looked_up(
    statistics: DataFrame, vocabulary: list[str]
) -> tuple[np.ndarray, float]:
    """Return the IDF of each vocabulary term and the mean text length from a field's stored statistics."""
    rows = statistics.where(is_in_list(col("term"), [ALL_TEXTS_TERM, *vocabulary]))
    counts = {
        term: term_stats
        for term, *term_stats in rows.select(
            "term", "doc_count", "occurrences"
        ).collect()
    }
    num_docs, num_tokens = counts.get(ALL_TEXTS_TERM, (0, 0))
    return idf(
        num_docs, np.array([counts.get(term, [0])[0] for term in vocabulary]), np.log
    ), num_tokens / max(num_docs, 1)


def _build_postings(
    token_lists: pa.ListArray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's postings for the vocabulary as term IDs, row indices and frequencies, sorted by term ID."""
    term_ids = (
        pc.index_in(token_lists.flatten(), vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    rows = np.repeat(
        np.arange(len(token_lists)), token_lists.value_lengths().to_numpy()
    )
    pairs, frequencies = np.unique(
        (term_ids * len(token_lists) + rows)[term_ids >= 0], return_counts=True
    )
    return *np.divmod(pairs, len(token_lists)), frequencies


def _accumulate_scores(
    postings: list[tuple[np.ndarray, np.ndarray]], score_buffer: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows in ``postings`` and their summed scores. ``score_buffer`` is all zeros on entry and exit."""
    if len(postings) == 1:
        return postings[0]
    new_rows = []
    for rows, term_scores in postings:
        new_rows.append(rows[score_buffer[rows] == 0])
        score_buffer[rows] += term_scores
    hits = np.concatenate(new_rows)
    scores, score_buffer[hits] = score_buffer[hits], 0
    return hits, scores


def _merge_top_hits(
    best: list[tuple], hits: np.ndarray, scores: np.ndarray, keys: pa.Array, limit: int
) -> list[tuple]:
    """Merge a batch's ``hits`` and ``scores`` with ``best``, a sorted list of (negated score, key), keeping the top ``limit``."""
    cutoff = -best[-1][0] if len(best) == limit else 0.0
    if np.count_nonzero(scores >= cutoff) > limit:
        cutoff = np.partition(scores, -limit)[-limit]
    is_candidate = scores >= cutoff
    if not is_candidate.any():
        return best
    return sorted(
        [
            *best,
            *zip(
                (-scores[is_candidate]).tolist(),
                keys.take(hits[is_candidate]).to_pylist(),
            ),
        ]
    )[:limit]
