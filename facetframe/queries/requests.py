"""End-to-end search requests: multi-part responses, query strings, time limits, exports and saved searches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from facetframe.jobs import exports, saved_searches
from facetframe.operators.search import search
from facetframe.plans.ordering import asc, desc
from facetframe.plans.predicates import default_field, field
from facetframe.plans.request import FacetOptions, Grouping, SearchRequest
from facetframe.plans.syntax import parse_query
from facetframe.queries.sql_fragments import facet, holds, bm25_scores_sql
from facetframe.queries.tables import messages, get_output_table, table

_SORTABLE_FIELDS = (
    "id",
    "device",
    "message_type",
    "severity",
    "duration_ms",
    "sent_at",
)


def select_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for "timeout" and return the hit count, third page, two facets and duration stats in one DataFrame."""
    request = SearchRequest(
        default_field().matches("timeout"),
        filters=[field("severity").between(1, 7)],
        fields=["id", "duration_ms"],
        sort=[desc("duration_ms")],
        start=50,
        rows=25,
        facets=["message_type", "tags"],
        stats=["duration_ms"],
    )
    response = search(messages(spark, data_dir), request)
    stat_fields = {
        "min": "min_value",
        "max": "max_value",
        "sum": "total",
        "missing": "missing",
    }
    stat_structs = [
        struct(
            lit(pos),
            lit(label),
            col("duration_ms")[name].cast("bigint").alias("amount"),
        )
        for pos, (label, name) in enumerate(stat_fields.items(), start=1)
    ]
    return (
        response.info.select(
            lit("info"), lit(1).cast("bigint"), lit("num_found"), "num_found"
        )
        .union(response.page.select(lit("hit"), "pos", "id", "duration_ms"))
        .union(response.facets)
        .union(response.stats.select(lit("stats"), inline(array(*stat_structs))))
        .toDF("section", "pos", "label", "amount")
    )


SELECT_REQUEST_SQL = f"""
    WITH hits AS (
        FROM messages WHERE ({holds("title", "timeout")} OR {holds("body", "timeout")}) AND severity BETWEEN 1 AND 7
    )
    SELECT 'info' AS section, 1::BIGINT AS pos, 'num_found' AS label, count(*) AS amount FROM hits
    UNION ALL (
        SELECT 'hit', row_number() OVER (ORDER BY duration_ms DESC NULLS LAST, id) AS pos, id, duration_ms
        FROM hits QUALIFY pos BETWEEN 51 AND 75
    )
    UNION ALL SELECT field_name, pos, facet_value, doc_count
    FROM {facet("hits", {"message_type": "[message_type]", "tags": "tags"})} WHERE pos <= 100
    UNION ALL SELECT 'stats', 1, 'min', min(duration_ms) FROM hits
    UNION ALL SELECT 'stats', 2, 'max', max(duration_ms) FROM hits
    UNION ALL SELECT 'stats', 3, 'sum', sum(duration_ms)::BIGINT FROM hits
    UNION ALL SELECT 'stats', 4, 'missing', count(*) - count(duration_ms) FROM hits
"""


def select_all_options(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a request that combines all options. Write its facet, pivot and statistics and return its grouped page."""
    request = SearchRequest(
        default_field().matches("link"),
        filters=[field("severity").between(1, 5)],
        shards=["shard1", "shard2"],
        fields=["id", "device", "severity"],
        sort=[desc("sent_at"), asc("device")],
        start=7,
        rows=42,
        grouping=Grouping(
            "device",
            limit=5,
            sort=[asc("severity"), desc("sent_at")],
            count=True,
            truncate=True,
        ),
        facets=["device"],
        facet_options=FacetOptions(limit=10, min_count=1, prefix="re"),
        pivots=[("message_type", "device")],
        stats=["severity", "duration_ms"],
        stats_by=["message_type", "device"],
    )
    response = search(messages(spark, data_dir), request)
    summary_tables = exports.export_summaries(
        response, get_output_table(spark, out_dir, "summaries").path
    )
    info = summary_tables["info"].read().first()
    count_cols = [
        lit(info[name]).cast("bigint").alias(name)
        for name in ("num_found", "num_groups")
    ]
    return response.page.select("pos", *request.fields, *count_cols)


SELECT_ALL_OPTIONS_SQL = f"""
    WITH hits AS (
        SELECT *, row_number() OVER (ORDER BY sent_at DESC NULLS LAST, device NULLS LAST, id) AS place
        FROM messages
        WHERE shard IN ('shard1', 'shard2') AND severity BETWEEN 1 AND 5
          AND ({holds("title", "link")} OR {holds("body", "link")})
    ), kept AS (
        SELECT *, min(place) OVER (PARTITION BY device) AS first_place,
               row_number() OVER (PARTITION BY device ORDER BY severity, sent_at DESC NULLS LAST, id) AS inner_place
        FROM hits QUALIFY inner_place <= 5
    )
    SELECT row_number() OVER (ORDER BY first_place, inner_place) AS pos, id, device, severity,
           (SELECT count(*) FROM hits) AS num_found, (SELECT count(DISTINCT [device]) FROM hits) AS num_groups
    FROM kept QUALIFY pos BETWEEN 8 AND 49
"""


def raw_query_search(
    spark: SparkSession,
    data_dir: str,
    query: str = '(body:timeout AND -message_type:(status OR "config change") AND severity:[3 TO *])',
    rows: int = 10_000,
) -> DataFrame:
    """Return the top hits for a query string. ``facetframe search`` does the same for a collection at any path."""
    collection = messages(spark, data_dir)
    return search(
        collection,
        SearchRequest(
            parse_query(query, collection), fields=["id", "score"], rows=rows
        ),
    ).page


RAW_QUERY_SEARCH_SQL = f"""
    WITH scored AS (
        SELECT id, round(1 + score, 6) AS score FROM {bm25_scores_sql("body")} JOIN messages USING (id)
        WHERE word = 'timeout' AND severity >= 3 AND coalesce(message_type NOT IN ('status', 'config change'), true)
    )
    SELECT row_number() OVER (ORDER BY score DESC, id) AS pos, id, score FROM scored QUALIFY pos <= 10000
"""


def time_limited_search(
    spark: SparkSession, data_dir: str, time_allowed: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Return the hits for "timeout" found within ``time_allowed``; ``complete`` is false for partial results.

    If the time limit expires before any hit is found, return one row in which every column but ``complete`` is null.
    """
    fields = ["id", "device", "severity", "sent_at"]
    request = SearchRequest(
        default_field().matches("timeout"),
        fields=fields,
        sort=[asc("id")],
        time_allowed=time_allowed,
    )
    response = search(messages(spark, data_dir), request)
    hits_df = response.hits.docs
    if not response.complete and hits_df.isEmpty():
        hits_df = hits_df.unionByName(spark.range(1).select(), allowMissingColumns=True)
    return hits_df.withColumn("complete", lit(response.complete))


TIME_LIMITED_SEARCH_SQL = f"""
    SELECT id, device, severity, sent_at, true AS complete
    FROM messages WHERE {holds("title", "timeout")} OR {holds("body", "timeout")}
"""


def export_hits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export non-heartbeat messages with severity >= 2, then read the export back with its recorded hit count."""
    request = SearchRequest(
        field("severity").at_least(2) & field("message_type").differs_from("heartbeat"),
        fields=["id", "doc_version", "device", "sent_at", "title", "body", "tags"],
    )
    target = get_output_table(spark, out_dir, "hits")
    export = exports.export_hits(messages(spark, data_dir), request, target)
    exported_hits = target.open(export)
    num_found = lit(export.notes["num_found"]).cast("bigint")
    return exported_hits.docs.withColumns(
        {"doc_version": exported_hits.version(), "num_found": num_found}
    )


EXPORT_HITS_SQL = """
    SELECT id, coalesce(doc_version, -1) AS doc_version, device, sent_at, title, body, tags,
           count(*) OVER () AS num_found
    FROM messages WHERE severity >= 2 AND message_type IS DISTINCT FROM 'heartbeat'
"""


def saved_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits for each saved search in a single scan."""
    return saved_searches.count_hits(
        messages(spark, data_dir), table(spark, data_dir, "saved_searches")
    )


def saved_search_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the result page of each saved search. Invalid searches are written out with the rejection reason."""
    searches_df = table(spark, data_dir, "saved_searches")
    pages_df, rejected_df = saved_searches.fetch_pages(
        messages(spark, data_dir), searches_df, _SORTABLE_FIELDS
    )
    get_output_table(spark, out_dir, "refused_searches").replace(rejected_df)
    return pages_df


def saved_search_facets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return facets, pivots, statistics and groups per saved search, and write grouped hits and rejected searches."""
    allowed_fields = saved_searches.AllowedFields(
        sortable=_SORTABLE_FIELDS,
        single=(
            "shard",
            "device",
            "thread_id",
            "message_type",
            "severity",
            "acked",
            "origin.region",
            "origin.site",
        ),
        countable=("tags", "codes", "title", "body"),
        measurable=("severity", "duration_ms", "signal_db", "codes"),
    )
    searches_df = table(spark, data_dir, "summary_searches")
    summaries_df, grouped_hits_df, rejected_df = (
        saved_searches.summarise_saved_searches(
            messages(spark, data_dir), searches_df, allowed_fields
        )
    )
    get_output_table(spark, out_dir, "grouped_hits").replace(grouped_hits_df)
    get_output_table(spark, out_dir, "refused_searches").replace(rejected_df)
    return summaries_df
