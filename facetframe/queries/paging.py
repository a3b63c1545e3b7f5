"""Sorting and pagination queries, both offset-based and cursor-based."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from facetframe.jobs.exports import export_pages
from facetframe.operators.search import search
from facetframe.plans.ordering import BEGIN, asc, cursor_after, desc
from facetframe.plans.predicates import field
from facetframe.plans.request import SearchRequest
from facetframe.queries.tables import messages, get_output_table

_SEVERITY_SORT = (desc("severity"), asc("sent_at"))
_SEVERITY_ORDER_BY = "ORDER BY severity DESC NULLS LAST, sent_at NULLS LAST, id"


def sort_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all messages by several ascending and descending fields and return each with its position."""
    fields = ["id", "device", "severity", "sent_at"]
    request = SearchRequest(
        fields=fields, sort=[asc("device"), *_SEVERITY_SORT], rows=None
    )
    return search(messages(spark, data_dir), request).page


SORT_MULTI_SQL = """
    SELECT row_number() OVER (ORDER BY device NULLS LAST, severity DESC NULLS LAST, sent_at NULLS LAST, id) AS pos,
           id, device, severity, sent_at
    FROM messages
"""


def top_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 messages with the longest durations."""
    request = SearchRequest(
        fields=["id", "device", "duration_ms"], sort=[desc("duration_ms")], rows=100
    )
    return search(messages(spark, data_dir), request).page


TOP_ROWS_SQL = """
    SELECT row_number() OVER (ORDER BY duration_ms DESC NULLS LAST, id) AS pos, id, device, duration_ms
    FROM messages QUALIFY pos <= 100
"""


def page_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the third page of alarms, newest first, with a page size of 25."""
    is_alarm = field("message_type").matches("alarm")
    request = SearchRequest(
        is_alarm,
        fields=["id", "sent_at", "title"],
        sort=[desc("sent_at")],
        start=50,
        rows=25,
    )
    return search(messages(spark, data_dir), request).page


PAGE_OFFSET_SQL = """
    SELECT row_number() OVER (ORDER BY sent_at DESC NULLS LAST, id) AS pos, id, sent_at, title
    FROM messages WHERE message_type = 'alarm' QUALIFY pos BETWEEN 51 AND 75
"""


def page_cursor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the page after each of four cursors, two with null sort values, and save each page's next cursor."""
    cursors = {
        "begin": BEGIN,
        "middle": cursor_after(4, datetime(2024, 4, 1), "8"),
        "no_time": cursor_after(4, None, "f"),
        "no_severity": cursor_after(None, datetime(2024, 6, 1), "8"),
    }
    collection = messages(spark, data_dir)
    request = SearchRequest(
        fields=["id", "severity", "sent_at"], sort=_SEVERITY_SORT, rows=42
    )
    responses = {
        name: search(collection, request.change(cursor=cursor))
        for name, cursor in cursors.items()
    }
    get_output_table(spark, out_dir, "next_cursors").note(
        **{name: response.next_cursor for name, response in responses.items()}
    )
    pages = [
        response.page.select(lit(name).alias("cursor_name"), "*")
        for name, response in responses.items()
    ]
    return reduce(DataFrame.unionByName, pages)


PAGE_CURSOR_SQL = f"""
    WITH cursors(cursor_name, severity, sent_at, id) AS (
        VALUES ('begin', 4294967296, NULL, ''), ('middle', 4, TIMESTAMP '2024-04-01', '8'),
               ('no_time', 4, NULL, 'f'), ('no_severity', NULL, TIMESTAMP '2024-06-01', '8')
    ), mixed AS (
        SELECT *, true AS is_cursor FROM cursors
        UNION ALL SELECT cursor_name, m.severity, m.sent_at, m.id, false FROM cursors, messages m
    ), placed AS (
        SELECT *, row_number() OVER (PARTITION BY cursor_name {_SEVERITY_ORDER_BY}, is_cursor) AS place FROM mixed
    )
    SELECT cursor_name, place - max(place) FILTER (is_cursor) OVER (PARTITION BY cursor_name) AS pos,
           id, severity::INTEGER AS severity, sent_at
    FROM placed QUALIFY pos BETWEEN 1 AND 42
"""


def cursor_walk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export unacknowledged messages by descending severity in pages of 1000 and list each page's next cursor."""
    fields = ["id", "device", "message_type", "severity", "sent_at", "title"]
    request = SearchRequest(
        field("acked").differs_from(True), fields=fields, sort=_SEVERITY_SORT, rows=1000
    )
    pages_df = export_pages(
        messages(spark, data_dir), request, get_output_table(spark, out_dir, "pages")
    )
    cursor_cols = [
        col("last")[name].alias(f"last_{name}")
        for name in ("severity", "sent_at", "id")
    ]
    return pages_df.select(
        "page_no", "doc_count", col("first.id").alias("first_id"), *cursor_cols
    )


CURSOR_WALK_SQL = f"""
    WITH hits AS (SELECT *, row_number() OVER ({_SEVERITY_ORDER_BY}) AS place FROM messages WHERE acked IS NOT TRUE)
    SELECT (place - 1) // 1000 + 1 AS page_no, count(*) AS doc_count, first(id ORDER BY place) AS first_id,
           last(severity ORDER BY place) AS last_severity, last(sent_at ORDER BY place) AS last_sent_at,
           last(id ORDER BY place) AS last_id
    FROM hits GROUP BY page_no
"""
