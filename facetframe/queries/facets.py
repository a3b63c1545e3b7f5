"""Facet queries: field counts, pivots, range facets and drill-downs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit

from facetframe.collection import Collection
from facetframe.operators.facets import (
    facet_counts_with_zeros,
    facet_counts,
    multi_select_counts,
    range_counts,
)
from facetframe.operators.navigation import drill_down
from facetframe.operators.pivots import pivot_counts
from facetframe.operators.sketches import find_heavy_hitters
from facetframe.plans.predicates import field
from facetframe.plans.request import ALL_VALUES, FacetOptions
from facetframe.queries.sql_fragments import facet, has, holds, tokens
from facetframe.queries.tables import messages, table


def faceted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count medium-length documents that contain the term "en" and are not labelled toxic, per language."""
    labelled_df = table(spark, data_dir, "documents").join(
        table(spark, data_dir, "labels"), "doc_id", "left"
    )
    query = (
        field("n_chars").between(200, 5000)
        & field("text").matches("en")
        & field("toxic").differs_from(1)
    )
    hits = Collection(labelled_df, key="doc_id", text_fields=["text"]).where(query)
    return facet_counts(hits, ["lang"], ALL_VALUES).select(
        col("facet_value").alias("lang"), "doc_count"
    )


FACETED_SEARCH_SQL = f"""
    SELECT lang, count(*) AS doc_count FROM documents LEFT JOIN labels USING (doc_id)
    WHERE {holds("text", "en")} AND n_chars BETWEEN 200 AND 5000 AND toxic IS DISTINCT FROM 1 AND lang IS NOT NULL
    GROUP BY lang
"""


def facet_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute facet counts on five fields of different types for messages whose body contains "signal"."""
    hits = messages(spark, data_dir).where(field("body").matches("signal"))
    return facet_counts(
        hits, ["message_type", "severity", "acked", "origin.region", "tags"], ALL_VALUES
    )


def _as_singleton_lists(*names: str) -> dict[str, str]:
    return {name: f"[{name}]" for name in names}


FACET_FIELDS_SQL = f"""
    WITH hits AS (FROM messages WHERE {holds("body", "signal")})
    SELECT field_name, facet_value, doc_count
    FROM {facet("hits", _as_singleton_lists("message_type", "severity", "acked", "origin.region") | {"tags": "tags"})}
"""


def facet_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 devices, incidents and fault codes by count of messages with severity 3 or higher."""
    hits = messages(spark, data_dir).where(field("severity").at_least(3))
    return facet_counts(hits, ["device", "thread_id", "codes"], FacetOptions(limit=10))


FACET_LIMIT_SQL = f"""
    WITH hits AS (FROM messages WHERE severity >= 3)
    SELECT field_name, pos, facet_value, doc_count
    FROM {facet("hits", _as_singleton_lists("device", "thread_id") | {"codes": "codes"})} WHERE pos <= 10
"""


def facet_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count critical overheat messages per type and site, with ``min_count`` 2 and 0 (which includes empty buckets)."""
    query = field("severity").matches(7) & field("body").matches("overheat")
    fields = ["message_type", "origin.site"]
    counts_df = facet_counts_with_zeros(
        messages(spark, data_dir), query, fields, FacetOptions(limit=None, min_count=0)
    )
    # The min_count=2 result is a subset of the min_count=0 result, so a single aggregation covers both.
    return counts_df.select(explode(lit([0, 2])).alias("min_count"), "*").where(
        "doc_count >= min_count"
    )


FACET_MIN_COUNT_SQL = f"""
    WITH hits AS (FROM messages WHERE severity = 7 AND {holds("body", "overheat")}),
         found AS {facet("hits", _as_singleton_lists("message_type", "origin.site"))},
         known AS {facet("messages", _as_singleton_lists("message_type", "origin.site"))}
    SELECT 0 AS min_count, field_name, facet_value, coalesce(found.doc_count, 0) AS doc_count
    FROM known LEFT JOIN found USING (field_name, facet_value)
    UNION ALL SELECT 2, field_name, facet_value, doc_count FROM found WHERE doc_count >= 2
"""


def facet_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocomplete the prefix "re" from the devices, types and tags of unacknowledged messages."""
    hits = messages(spark, data_dir).where(field("acked").differs_from(True))
    return facet_counts(
        hits, ["device", "message_type", "tags"], FacetOptions(prefix="re")
    )


FACET_PREFIX_SQL = f"""
    WITH hits AS (FROM messages WHERE acked IS NOT TRUE)
    SELECT field_name, row_number() OVER byplace AS pos, facet_value, doc_count
    FROM {facet("hits", _as_singleton_lists("device", "message_type") | {"tags": "tags"})} counts
    WHERE starts_with(facet_value, 're')
    WINDOW byplace AS (PARTITION BY field_name ORDER BY counts.pos) QUALIFY row_number() OVER byplace <= 100
"""


def facet_text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 tokens by document frequency for each of the title and body fields of alarms."""
    return facet_counts(
        messages(spark, data_dir).where(field("message_type").matches("alarm")),
        ["title", "body"],
    )


FACET_TEXT_TOKENS_SQL = f"""
    WITH hits AS (FROM messages WHERE message_type = 'alarm')
    SELECT field_name, pos, facet_value, doc_count
    FROM {facet("hits", {"title": tokens("title"), "body": tokens("body")})} WHERE pos <= 100
"""


def facet_multi_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute multi-select facet counts for a search for "down", where each facet excludes its own filter."""
    filters = {
        "message_type": field("message_type").any_of(["alarm", "link state"]),
        "origin.region": field("origin.region").matches("north"),
        "tags": field("tags").matches("urgent"),
    }
    return multi_select_counts(
        messages(spark, data_dir), field("body").matches("down"), filters, ALL_VALUES
    )


FACET_MULTI_SELECT_SQL = f"""
    WITH hits AS (
        SELECT *, message_type IN ('alarm', 'link state') AS by_type, origin.region = 'north' AS by_region,
               {has("tags", "urgent")} AS by_tag
        FROM messages WHERE {holds("body", "down")}
    )
    SELECT field_name, facet_value, doc_count FROM (
        FROM {facet("(FROM hits WHERE by_region AND by_tag)", _as_singleton_lists("message_type"))}
        UNION ALL FROM {facet("(FROM hits WHERE by_type AND by_tag)", _as_singleton_lists("origin.region"))}
        UNION ALL FROM {facet("(FROM hits WHERE by_type AND by_region)", {"tags": "tags"})}
    )
"""


def facet_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alarms per day in the first half of 2024, including empty days and before/after/missing buckets."""
    hits = messages(spark, data_dir).where(field("message_type").matches("alarm"))
    daily_df = range_counts(
        hits, "sent_at", datetime(2024, 1, 1), datetime(2024, 7, 1), timedelta(days=1)
    )
    return daily_df.select(
        coalesce(col("lower").cast("date").cast("string"), "kind").alias("bucket"),
        "doc_count",
    )


FACET_DATE_RANGE_SQL = """
    WITH buckets AS (
        SELECT strftime(day, '%Y-%m-%d') AS bucket
        FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 DAY) days(day)
        UNION ALL SELECT unnest(['before', 'after', 'missing'])
    ), hits AS (
        SELECT id, CASE WHEN sent_at IS NULL THEN 'missing' WHEN sent_at < TIMESTAMP '2024-01-01' THEN 'before'
                        WHEN sent_at >= TIMESTAMP '2024-07-01' THEN 'after'
                        ELSE strftime(sent_at, '%Y-%m-%d') END AS bucket
        FROM messages WHERE message_type = 'alarm'
    )
    SELECT bucket, count(id) AS doc_count FROM buckets LEFT JOIN hits USING (bucket) GROUP BY bucket
"""


def facet_number_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of signal strength in 5 dB buckets, including before/after/missing buckets."""
    return range_counts(messages(spark, data_dir), "signal_db", -100.0, -30.0, 5.0)


FACET_NUMBER_RANGE_SQL = """
    WITH readings AS (SELECT CASE WHEN NOT isnan(signal_db) THEN signal_db END AS db FROM messages)
    SELECT 'range' AS kind, low::DOUBLE AS lower, count(db) AS doc_count
    FROM range(-100, -30, 5) steps(low) LEFT JOIN readings ON db >= low AND db < low + 5 GROUP BY low
    UNION ALL SELECT 'before', NULL, count(*) FROM readings WHERE db < -100
    UNION ALL SELECT 'after', NULL, count(*) FROM readings WHERE db >= -30
    UNION ALL SELECT 'missing', NULL, count(*) FROM readings WHERE db IS NULL
"""


def facet_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute origin and type pivot facets for severity 2 or higher, keeping the top 5 values per parent."""
    hits = messages(spark, data_dir).where(field("severity").at_least(2))
    return pivot_counts(
        hits,
        [("origin.region", "origin.site", "device"), ("message_type", "severity")],
        limit=5,
    )


FACET_PIVOT_SQL = """
    WITH RECURSIVE paths AS (
        SELECT 'origin.region,origin.site,device' AS pivot_name, [origin.region, origin.site, device] AS whole
        FROM messages WHERE severity >= 2
        UNION ALL SELECT 'message_type,severity', [message_type, severity::VARCHAR] FROM messages WHERE severity >= 2
    ), best AS (
        SELECT pivot_name, depth, whole[:depth] AS path, count(*) AS doc_count
        FROM paths, (VALUES (1), (2), (3)) depths(depth) WHERE list_count(whole[:depth]) = depth
        GROUP BY pivot_name, depth, path
        QUALIFY row_number() OVER (PARTITION BY pivot_name, path[:depth - 1] ORDER BY doc_count DESC, path[-1]) <= 5
    ), kept AS (
        FROM best WHERE depth = 1
        UNION ALL
        SELECT best.* FROM best JOIN kept ON best.pivot_name = kept.pivot_name AND best.path[:-2] = kept.path
    )
    FROM kept
"""


def facet_pivot_multivalued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by tag, then by fault code. Both fields are arrays, and a message counts once per bucket."""
    return pivot_counts(messages(spark, data_dir), [("tags", "codes")]).drop(
        "pivot_name"
    )


FACET_PIVOT_MULTIVALUED_SQL = """
    WITH tagged AS (FROM (SELECT id, codes, unnest(tags) AS tag FROM messages) WHERE tag IS NOT NULL),
         parents AS (
             SELECT tag, count(DISTINCT id) AS doc_count FROM tagged GROUP BY tag ORDER BY doc_count DESC, tag LIMIT 100
         ),
         children AS (
             SELECT tag, code, count(DISTINCT id) AS doc_count
             FROM (SELECT id, tag, unnest(codes)::VARCHAR AS code FROM tagged SEMI JOIN parents USING (tag))
             WHERE code IS NOT NULL GROUP BY tag, code
             QUALIFY row_number() OVER (PARTITION BY tag ORDER BY doc_count DESC, code) <= 100
         )
    SELECT 1 AS depth, [tag] AS path, doc_count FROM parents UNION ALL SELECT 2, [tag, code], doc_count FROM children
"""


def facet_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's greedy drill-down path, filtering on the most frequent facet value at every step."""
    fields = ["device", "message_type", "origin.site", "severity", "tags"]
    steps_df = drill_down(
        messages(spark, data_dir), "origin.region", fields, page_size=10
    )
    return steps_df.withColumnsRenamed({"scope": "region", "step": "round_no"})


_DRILL_STEP_TEMPLATE = """
    choice{step} AS (
        SELECT region, {step} AS round_no, field_name, facet_value, count(*) AS doc_count
        FROM pairs{last} WHERE region IN (SELECT region FROM choice{last} WHERE doc_count > 10)
        GROUP BY region, field_name, facet_value
        QUALIFY row_number() OVER (PARTITION BY region ORDER BY doc_count DESC, field_name, facet_value) = 1
    ),
    pairs{step} AS (
        FROM pairs{last} ANTI JOIN choice{step} USING (region, field_name)
        WHERE id IN (SELECT id FROM pairs{last} JOIN choice{step} USING (region, field_name, facet_value))
    )
"""

FACET_DRILL_DOWN_SQL = f"""
    WITH choice0 AS (SELECT origin.region, count(*) AS doc_count FROM messages GROUP BY ALL),
    pairs0 AS (
        FROM (
            SELECT id, origin.region, 'device' AS field_name, device AS facet_value FROM messages
            UNION SELECT id, origin.region, 'message_type', message_type FROM messages
            UNION SELECT id, origin.region, 'origin.site', origin.site FROM messages
            UNION SELECT id, origin.region, 'severity', severity::VARCHAR FROM messages
            UNION SELECT id, origin.region, 'tags', unnest(tags) FROM messages
        ) WHERE facet_value IS NOT NULL
    ),
    {", ".join(_DRILL_STEP_TEMPLATE.format(step=step, last=step - 1) for step in range(1, 6))}
    {" UNION ALL ".join(f"FROM choice{step}" for step in range(1, 6))}
"""


def facet_top_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices and body tokens that occur in at least 2% of messages, with count error within 0.5% of the total."""
    return find_heavy_hitters(
        messages(spark, data_dir), ["device", "body"], share=0.02, error=0.005
    )
