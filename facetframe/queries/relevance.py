"""Relevance ranking, term statistics, highlighting and spellcheck queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from facetframe.jobs.field_weights import fit_field_weights, with_match_counts
from facetframe.jobs.word_statistics import get_word_statistics
from facetframe.operators.batch_search import top_hits_per_query
from facetframe.operators.evaluation import ranking_quality
from facetframe.operators.joins import LookupTable
from facetframe.operators.relevance import summarise_matches, score_hits
from facetframe.operators.search import search
from facetframe.operators.terms import highlight, suggest_spellings, term_counts
from facetframe.plans.predicates import default_field, field
from facetframe.plans.request import Grouping, SearchRequest
from facetframe.queries.sql_fragments import has, holds, tokens, bm25_scores_sql
from facetframe.queries.tables import (
    messages,
    get_output_table,
    get_or_init_messages_table,
    table,
)
from facetframe.scratch import checkpoint


def rank_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most relevant messages for "overheat", "battery" or "power supply"."""
    query = field("body").any_of(["overheat", "battery", "power supply"])
    return search(
        messages(spark, data_dir),
        SearchRequest(query, fields=["id", "score"], rows=100),
    ).page


RANK_RELEVANCE_SQL = f"""
    WITH scored AS (
        SELECT id, round(sum(score), 6) AS score FROM {bm25_scores_sql("body")} JOIN messages USING (id)
        WHERE word IN ('overheat', 'battery', 'power', 'supply')
          AND (word IN ('overheat', 'battery') OR id IN (SELECT id FROM messages WHERE {holds("body", "power supply")}))
        GROUP BY id
    )
    SELECT row_number() OVER (ORDER BY score DESC, id) AS pos, id, score FROM scored QUALIFY pos <= 100
"""


def filter_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hits for "retry" that pass three filter queries. The filters do not affect the scores."""
    filters = [
        field("severity").between(1, 5),
        field("tags").differs_from("planned"),
        field("body").matches("link"),
    ]
    return score_hits(
        messages(spark, data_dir), field("body").matches("retry"), filters
    ).docs.select("id", "score")


FILTER_QUERIES_SQL = f"""
    SELECT id, round(score, 6) AS score FROM {bm25_scores_sql("body")} JOIN messages USING (id)
    WHERE word = 'retry' AND severity BETWEEN 1 AND 5 AND {holds("body", "link")} AND NOT {has("tags", "planned")}
"""


def rank_with_stored_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Persist the latest commit's term statistics and use them to score alarms matching "failure" or "error"."""
    store = get_or_init_messages_table(spark, data_dir, out_dir)
    query = default_field().any_of(["failure", "error"])
    is_alarm = field("message_type").matches("alarm")
    return score_hits(
        store.open(), query, [is_alarm], statistics=get_word_statistics(store)
    ).docs.select("id", "score")


RANK_WITH_STORED_STATISTICS_SQL = f"""
    SELECT id, round(sum(score), 6) AS score
    FROM ({bm25_scores_sql("title")} UNION ALL {bm25_scores_sql("body")}) JOIN messages USING (id)
    WHERE word IN ('failure', 'error') AND message_type = 'alarm' GROUP BY id
"""


def result_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count, offset and maximum score of three searches without fetching any documents."""
    queries = {
        term: field("body").matches(term)
        for term in ("timeout", "humidity", "nowhere0seen")
    }
    summaries_df = summarise_matches(
        messages(spark, data_dir), queries
    ).withColumnRenamed("query_name", "term")
    return summaries_df.select(
        "term", "num_found", lit(7).cast("bigint").alias("page_start"), "max_score"
    )


RESULT_INFO_SQL = f"""
    SELECT term, count(id) AS num_found, 7::BIGINT AS page_start, round(max(score), 6) AS max_score
    FROM (VALUES ('timeout'), ('humidity'), ('nowhere0seen')) terms(term)
    LEFT JOIN {bm25_scores_sql("body")} ON word = term GROUP BY term
"""


def weighted_collapsed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 threads for "fan" or "overheat", each collapsed to its top hit, with titles boosted 3x."""
    request = SearchRequest(
        default_field().any_of(["fan", "overheat"]),
        field_weights={"title": 3.0},
        fields=["thread_id", "id", "score"],
        grouping=Grouping("thread_id"),
        rows=100,
    )
    return search(messages(spark, data_dir), request).page


WEIGHTED_COLLAPSED_SEARCH_SQL = f"""
    WITH earned AS (SELECT id, word, 3 * score AS score FROM {bm25_scores_sql("title")} UNION ALL {bm25_scores_sql("body")}),
         scored AS (SELECT id, round(sum(score), 6) AS score FROM earned WHERE word IN ('fan', 'overheat') GROUP BY id),
         heads AS (
             SELECT thread_id, id, score, count(*) OVER (PARTITION BY thread_id) AS group_size
             FROM scored JOIN messages USING (id)
             QUALIFY row_number() OVER (PARTITION BY thread_id ORDER BY score DESC, id) = 1
         )
    SELECT row_number() OVER (ORDER BY score DESC, id) AS pos, * FROM heads QUALIFY pos <= 100
"""


def batch_relevance_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most relevant messages for each user query."""
    queries_df = table(spark, data_dir, "typed_queries")
    return top_hits_per_query(
        messages(spark, data_dir), "body", queries_df, "query_text", limit=10
    ).drop("query_text")


BATCH_RELEVANCE_SEARCH_SQL = f"""
    WITH asked AS (SELECT DISTINCT query_id, unnest({tokens("query_text")}) AS word FROM typed_queries),
         scored AS (
             SELECT query_id, id, round(sum(score), 6) AS score
             FROM asked JOIN {bm25_scores_sql("body")} USING (word) GROUP BY ALL
         )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id) AS pos, id, score
    FROM scored QUALIFY pos <= 10
"""


def evaluate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ``body`` ranking against relevance judgments: recall, average precision and NDCG per user query."""
    queries_df = table(spark, data_dir, "typed_queries")
    judgments_df = table(spark, data_dir, "judgments")
    return ranking_quality(messages(spark, data_dir), "body", queries_df, judgments_df)


EVALUATE_RANKING_SQL = f"""
    WITH asked AS (SELECT DISTINCT query_id, unnest({tokens("query_text")}) AS word FROM typed_queries),
         hits AS (
             SELECT query_id, id, round(sum(score), 6) AS score
             FROM asked JOIN {bm25_scores_sql("body")} USING (word) GROUP BY ALL
         ),
         rated AS (
             SELECT query_id, id, avg(relevant::INTEGER) > 0.5 AS relevant
             FROM judgments SEMI JOIN messages USING (id) WHERE relevant IS NOT NULL GROUP BY query_id, id
         ),
         ranked AS (
             SELECT query_id, relevant, row_number() OVER best AS rank, sum(relevant::INTEGER) OVER best AS nth
             FROM hits JOIN rated USING (query_id, id) WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, id)
         ),
         achieved AS (
             SELECT query_id, count(*) AS found, sum(nth / rank) AS precisions, sum(1 / log2(rank + 1)) AS gain
             FROM ranked WHERE relevant GROUP BY query_id
         )
    SELECT query_id, coalesce(n_hits, 0) AS num_found, coalesce(n, 0) AS num_relevant,
           coalesce(found, 0) / n AS recall, coalesce(precisions, 0) / n AS average_precision,
           coalesce(gain, 0) / list_sum([1 / log2(rank + 1) FOR rank IN generate_series(1, n)]) AS ndcg
    FROM typed_queries
    LEFT JOIN (SELECT query_id, count(*) AS n_hits FROM hits GROUP BY query_id) USING (query_id)
    LEFT JOIN (SELECT query_id, count(*) AS n FROM rated WHERE relevant GROUP BY query_id) USING (query_id)
    LEFT JOIN achieved USING (query_id)
"""


def learn_field_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the title and body field weights, then use them to score the held-out judgments."""
    query_lookup = LookupTable(table(spark, data_dir, "typed_queries"), ["query_id"])
    pairs_df = query_lookup.join(table(spark, data_dir, "judgments"))
    examples_df = checkpoint(
        with_match_counts(
            pairs_df, "query_text", messages(spark, data_dir), ["title", "body"]
        )
    )
    model = fit_field_weights(examples_df.where(~col("held_out")), "relevant")
    model.save(get_output_table(spark, out_dir, "field_weights"))
    return examples_df.where("held_out").select(
        "judgment_id", "query_id", "id", model.score().alias("score")
    )


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document frequency and total term frequency of each term in ``title`` and ``body``."""
    return term_counts(messages(spark, data_dir), ["title", "body"])


TERM_STATISTICS_SQL = f"""
    SELECT field_name, term, count(DISTINCT id) AS doc_count, count(*) AS occurrences FROM (
        SELECT 'title' AS field_name, id, unnest({tokens("title")}) AS term FROM messages
        UNION ALL SELECT 'body', id, unnest({tokens("body")}) FROM messages
    ) GROUP BY ALL
"""


def highlight_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a highlighted snippet around the first occurrence of "overheat" in each matching message."""
    return highlight(messages(spark, data_dir), "body", "overheat").select(
        "id", "match_count", "snippet"
    )


HIGHLIGHT_HITS_SQL = r"""
    WITH split AS (
        SELECT id,
               len(list_filter(regexp_extract_all(body, '[\p{L}\p{N}]+'), lambda w: lower(w) = 'overheat')) AS found,
               regexp_extract(
                   body, '(?is)^(|.*?[^\p{L}\p{N}])(overheat)($|[^\p{L}\p{N}].*)', ['head', 'word', 'tail']
               ) AS part
        FROM messages
    )
    SELECT id, found AS match_count, concat(part.head[-40:], '<em>', part.word, '</em>', part.tail[:40]) AS snippet
    FROM split WHERE found > 0
"""


def spellcheck_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five corrections from the ``body`` vocabulary for each out-of-vocabulary query term."""
    queries_df = table(spark, data_dir, "typed_queries").select("query_text")
    return suggest_spellings(
        messages(spark, data_dir), "body", queries_df, max_distance=2, limit=5
    )
