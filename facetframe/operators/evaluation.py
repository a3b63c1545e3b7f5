"""Ranking evaluation against human relevance ratings: recall, average precision and nDCG per query.

Only rated documents are ranked, which keeps the metrics fair when ratings are sparse (Sakai, *Alternatives to
bpref*, 2007), so only rated query-document pairs are scored. Total hits are counted by OR-ing 64-bit bitmaps of the
documents that contain each query term, instead of joining the query to every hit. No queries are collected to the
driver. Regardless of the number of queries, the collection is tokenized once and its rated documents once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    asc,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    struct,
    try_divide,
    when,
)

from facetframe.collection import Collection
from facetframe.functions.bm25 import idf, saturation
from facetframe.functions.text import tokens
from facetframe.operators.joins import LookupTable
from facetframe.operators.ranking import ANY_DEPTH, top_n_per_group
from facetframe.operators.relevance import SCORE_DECIMALS
from facetframe.operators.terms import ALL_TEXTS_TERM
from facetframe.scratch import checkpoint


def ranking_quality(
    collection: Collection, field: str, queries: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute ``num_found``, ``num_relevant``, ``recall``, ``average_precision`` and ``ndcg`` per ``query_id``.

    ``queries`` has a ``query_id`` and a ``query_text``, which is the OR of its terms, scored with BM25 on ``field``.
    ``ratings`` has a ``query_id``, a document key and a boolean ``relevant``. A document is relevant to a query if
    more than half of the pair's ratings are true; null ratings and unknown keys are ignored. All three metrics are
    null for a query with no relevant documents.
    """
    key = collection.field(collection.key).column.alias("key")
    texts = collection.docs.select(
        key, collection.field(field).tokens().alias("tokens")
    )
    terms = explode(array_distinct(tokens(col("query_text")))).alias("word")
    query_terms = checkpoint(queries.select("query_id", terms))
    vocabulary = LookupTable(
        query_terms.select(
            explode(array("word", lit(ALL_TEXTS_TERM))).alias("word")
        ).distinct(),
        ["word"],
    )
    bitmaps = checkpoint(_build_term_bitmaps(texts, vocabulary))

    grouped_ratings = ratings.dropna(subset="relevant").groupBy("query_id", key)
    judgments = grouped_ratings.agg(
        (2 * count_if("relevant") > count("*")).alias("relevant")
    )
    judgments = checkpoint(
        judgments.join(collection.docs.select(key), "key", "left_semi")
    )
    rated_texts = LookupTable(
        judgments.select("key").distinct(), ["key"]
    ).screened_join(texts, "left_semi")
    hits = _score_rated_docs(
        judgments.join(query_terms, "query_id"),
        _compute_term_scores(rated_texts, vocabulary, bitmaps),
    )

    metric_dfs = [
        _count_hits(bitmaps, query_terms),
        _compute_ideal_metrics(judgments.where("relevant")),
        _compute_actual_metrics(hits),
    ]
    report = queries.select("query_id").distinct()
    for metric_df in metric_dfs:
        report = report.join(metric_df, "query_id", "left")
    report = report.fillna(
        0, [name for metric_df in metric_dfs for name in metric_df.columns[1:]]
    )
    return report.select(
        *("query_id", "num_found", "num_relevant"),
        try_divide("relevant_hits", "num_relevant").alias("recall"),
        try_divide("precisions", "num_relevant").alias("average_precision"),
        try_divide("gain", "ideal_gain").alias("ndcg"),
    )


def _build_term_bitmaps(texts: DataFrame, vocabulary: LookupTable) -> DataFrame:
    """Build a bitmap (``mask``) of the matching texts, with their total ``length``, per ``word`` and ``block`` of 64 texts."""
    numbered = texts.select("tokens", monotonically_increasing_id().alias("number"))
    distinct_terms = when(
        size("tokens") > 0, array_append(array_distinct("tokens"), ALL_TEXTS_TERM)
    )
    postings = numbered.select(
        "number",
        size("tokens").alias("length"),
        explode_outer(distinct_terms).alias("word"),
    )
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), (col("number") % 64).cast("int")
    )
    blocks = vocabulary.screened_join(postings, "left_semi").groupBy(
        "word", shiftright("number", 6).alias("block")
    )
    return blocks.agg(bit_or(bit).alias("mask"), F.sum("length").alias("length"))


def _count_hits(bitmaps: DataFrame, query_terms: DataFrame) -> DataFrame:
    per_block = (
        LookupTable(query_terms, ["word"])
        .join(bitmaps.repartition("block"))
        .groupBy("block", "query_id")
    )
    counts = per_block.agg(bit_count(bit_or("mask")).alias("count"))
    return counts.groupBy("query_id").agg(F.sum("count").alias("num_found"))


def _compute_term_scores(
    texts: DataFrame, vocabulary: LookupTable, bitmaps: DataFrame
) -> DataFrame:
    """Compute the BM25 score (``earned``) for each document ``key`` and each vocabulary ``word`` it contains."""
    term_stats = bitmaps.groupBy("word").agg(
        F.sum(bit_count("mask")).alias("holders"), F.sum("length").alias("total")
    )
    term_stats = LookupTable(term_stats, ["word"])
    corpus_stats = (
        term_stats.table.where(col("word") == ALL_TEXTS_TERM)
        .select(struct("holders", "total"))
        .scalar()
    )
    occurrences = texts.select(
        "key", size("tokens").alias("length"), explode_outer("tokens").alias("word")
    )
    term_freqs = term_stats.join(
        vocabulary.screened_join(occurrences, "left_semi")
        .groupBy("key", "word", "length")
        .count()
    )
    term_freqs = term_freqs.withColumn("all", corpus_stats)
    num_docs = col("all.holders")
    tf_weight = saturation(col("count"), col("length"), col("all.total") / num_docs)
    return term_freqs.select(
        "key", "word", (idf(num_docs, col("holders"), log) * tf_weight).alias("earned")
    )


def _score_rated_docs(rated_terms: DataFrame, term_scores: DataFrame) -> DataFrame:
    pairs = (
        LookupTable(term_scores, ["key", "word"])
        .join(rated_terms)
        .groupBy("query_id", "key", "relevant")
    )
    return pairs.agg(F.round(F.sum("earned"), SCORE_DECIMALS).alias("score"))


def _compute_actual_metrics(hits: DataFrame) -> DataFrame:
    ranked = top_n_per_group(
        hits, ["query_id"], [desc("score"), asc("key")], ANY_DEPTH, "rank"
    )
    relevant_hits = top_n_per_group(
        ranked.where("relevant"), ["query_id"], [asc("rank")], ANY_DEPTH, "nth"
    )
    return relevant_hits.groupBy("query_id").agg(
        count("*").alias("relevant_hits"),
        F.sum(col("nth") / col("rank")).alias("precisions"),
        F.sum(_dcg_discount(col("rank"))).alias("gain"),
    )


def _compute_ideal_metrics(relevant_docs: DataFrame) -> DataFrame:
    counts = relevant_docs.groupBy("query_id").agg(count("*").alias("num_relevant"))
    ranks = counts.select(
        "query_id", explode(sequence(lit(1), "num_relevant")).alias("rank")
    )
    aggregates = count("*").alias("num_relevant"), F.sum(
        _dcg_discount(col("rank"))
    ).alias("ideal_gain")
    return ranks.groupBy("query_id").agg(*aggregates)


def _dcg_discount(rank: Column) -> Column:
    return 1 / log2(rank + 1)
