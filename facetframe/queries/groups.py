"""Result grouping queries: messages grouped by incident, device and site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from facetframe.operators.grouping import (
    top_docs_per_group,
    collapse,
    count_groups,
    grouped_docs,
)
from facetframe.operators.search import search
from facetframe.operators.sketches import estimate_group_counts
from facetframe.operators.stats import summarise
from facetframe.plans.ordering import asc, desc
from facetframe.plans.predicates import default_field, field
from facetframe.plans.request import Grouping, SearchRequest
from facetframe.queries.sql_fragments import holds
from facetframe.queries.tables import messages


def group_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group messages of severity 2 or higher by incident and return each group's latest message and size."""
    hits = (
        messages(spark, data_dir)
        .where(field("severity").at_least(2))
        .keeping(["thread_id", "sent_at", "title"])
    )
    latest = collapse(hits, "thread_id", [desc("sent_at")])
    return latest.docs.select("thread_id", "id", "sent_at", "title", "group_size")


GROUP_BY_FIELD_SQL = """
    SELECT thread_id, id, sent_at, title, count(*) OVER (PARTITION BY thread_id) AS group_size
    FROM messages WHERE severity >= 2
    QUALIFY row_number() OVER (PARTITION BY thread_id ORDER BY sent_at DESC NULLS LAST, id) = 1
"""


def group_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message with the weakest signal for each device. Null and NaN readings sort last."""
    top_docs_df = top_docs_per_group(
        messages(spark, data_dir),
        "device",
        [asc("signal_db"), desc("sent_at")],
        limit=1,
    )
    return top_docs_df.select("device", "id", "signal_db", "sent_at")


GROUP_SORT_SQL = """
    SELECT device, id, signal_db, sent_at FROM messages
    QUALIFY row_number() OVER (
        PARTITION BY device ORDER BY nullif(signal_db, 'NaN'::DOUBLE) NULLS LAST, sent_at DESC NULLS LAST, id
    ) = 1
"""


def group_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three earliest messages for each incident."""
    top_docs_df = top_docs_per_group(
        messages(spark, data_dir), "thread_id", [asc("sent_at")], limit=3
    )
    return top_docs_df.select(
        "thread_id", col("pos_in_group").alias("pos"), "id", "sent_at"
    )


GROUP_LIMIT_SQL = """
    SELECT thread_id, row_number() OVER (PARTITION BY thread_id ORDER BY sent_at NULLS LAST, id) AS pos, id, sent_at
    FROM messages QUALIFY pos <= 3
"""


def group_sort_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most severe messages per device, with devices ranked by their latest message."""
    device_grouping = Grouping(
        "device", limit=3, sort=[desc("severity"), desc("duration_ms")]
    )
    top_docs_df = grouped_docs(
        messages(spark, data_dir), device_grouping, [desc("sent_at")]
    )
    pos = col("pos_in_group").alias("pos")
    return top_docs_df.select(
        "group_pos", "device", "group_size", pos, "id", "severity", "duration_ms"
    )


GROUP_SORT_LIMIT_SQL = """
    WITH placed AS (SELECT *, row_number() OVER (ORDER BY sent_at DESC NULLS LAST, id) AS place FROM messages),
         grouped AS (SELECT *, min(place) OVER (PARTITION BY device) AS first_place FROM placed)
    SELECT dense_rank() OVER (ORDER BY first_place) AS group_pos, device,
           count(*) OVER (PARTITION BY device) AS group_size,
           row_number() OVER (
               PARTITION BY device ORDER BY severity DESC NULLS LAST, duration_ms DESC NULLS LAST, id
           ) AS pos,
           id, severity, duration_ms
    FROM grouped QUALIFY pos <= 3
"""


def group_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a page of "power" hits nested by site, with each group's size and top three messages by duration."""
    request = SearchRequest(
        field("body").matches("power"),
        fields=["id", "duration_ms"],
        sort=[desc("duration_ms")],
        start=7,
        rows=42,
        grouping=Grouping("origin.site", limit=3),
    )
    return search(messages(spark, data_dir), request).groups.withColumnRenamed(
        "group_value", "site"
    )


GROUP_FORMAT_SQL = f"""
    WITH hits AS (
        SELECT *, row_number() OVER (ORDER BY duration_ms DESC NULLS LAST, id) AS place
        FROM messages WHERE {holds("body", "power")}
    )
    SELECT row_number() OVER (ORDER BY min(place)) AS group_pos, origin.site AS site, count(*) AS group_size,
           list(struct_pack(id, duration_ms) ORDER BY place)[:3] AS docs
    FROM hits GROUP BY site QUALIFY group_pos BETWEEN 8 AND 49
"""


def group_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a flat list of at most two alarms per device, with devices ranked by their most severe alarm."""
    request = SearchRequest(
        field("message_type").matches("alarm"),
        fields=["id", "device", "severity"],
        sort=[desc("severity"), desc("sent_at")],
        rows=None,
        grouping=Grouping("device", limit=2),
    )
    return search(messages(spark, data_dir), request).page.drop("group_size")


GROUP_MAIN_SQL = """
    WITH hits AS (
        SELECT *, row_number() OVER (ORDER BY severity DESC NULLS LAST, sent_at DESC NULLS LAST, id) AS place
        FROM messages WHERE message_type = 'alarm'
    ), kept AS (
        SELECT *, min(place) OVER (PARTITION BY device) AS first_place
        FROM hits QUALIFY row_number() OVER (PARTITION BY device ORDER BY place) <= 2
    )
    SELECT row_number() OVER (ORDER BY first_place, place) AS pos, id, device, severity FROM kept
"""


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct incidents, devices and types among messages that contain "error"."""
    hits = messages(spark, data_dir).where(default_field().matches("error"))
    return count_groups(hits, ["thread_id", "device", "message_type"])


GROUP_COUNT_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS group_field, count(*) AS num_found, count(DISTINCT [{name}]) AS num_groups
    FROM messages WHERE {holds("title", "error")} OR {holds("body", "error")}
    """ for name in ("thread_id", "device", "message_type"))


def group_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct incident and device counts per message type without shuffling the values."""
    group_fields = {"thread_groups": "thread_id", "device_groups": "device"}
    estimates_df = estimate_group_counts(
        messages(spark, data_dir), "message_type", group_fields
    )
    return estimates_df.withColumnRenamed("facet_value", "message_type")


def group_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each incident to its most severe message, then aggregate counts and durations per message type."""
    hits = messages(spark, data_dir).keeping(
        ["thread_id", "severity", "sent_at", "message_type", "duration_ms"]
    )
    group_heads = collapse(hits, "thread_id", [desc("severity"), desc("sent_at")])
    duration_stats = col("duration_ms")
    return summarise(group_heads, ["duration_ms"], by=["message_type"]).select(
        col("facet_value").alias("message_type"),
        (duration_stats["value_count"] + duration_stats["missing"]).alias("doc_count"),
        duration_stats["value_count"].alias("value_count"),
        duration_stats["max_value"].alias("max_duration"),
        duration_stats["total"].cast("bigint").alias("total_duration"),
    )


GROUP_TRUNCATE_SQL = """
    WITH heads AS (
        FROM messages QUALIFY row_number() OVER (
            PARTITION BY thread_id ORDER BY severity DESC NULLS LAST, sent_at DESC NULLS LAST, id
        ) = 1
    )
    SELECT message_type, count(*) AS doc_count, count(duration_ms) AS value_count, max(duration_ms) AS max_duration,
           sum(duration_ms)::BIGINT AS total_duration
    FROM heads WHERE message_type IS NOT NULL GROUP BY message_type
"""
