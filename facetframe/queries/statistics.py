"""Summary statistics of message fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetframe.operators.sketches import estimate_percentiles
from facetframe.operators.stats import unpivot_stats, summarise
from facetframe.plans.predicates import field
from facetframe.queries.sql_fragments import utc_text
from facetframe.queries.tables import messages

_STATS_AGGREGATES = """
    min(value) AS min_value, max(value) AS max_value, count(value) AS value_count,
    count(DISTINCT id) - count(DISTINCT id) FILTER (value IS NOT NULL) AS missing,
    fsum(value) AS total, fsum(value * value) AS sum_of_squares, favg(value) AS mean,
    CASE WHEN count(value) = 1 THEN 0 ELSE stddev_samp(value) END AS stddev
"""


def field_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, count, sum, mean and standard deviation of the numeric fields, excluding heartbeats."""
    hits = messages(spark, data_dir).where(
        field("message_type").differs_from("heartbeat")
    )
    return unpivot_stats(
        summarise(hits, ["severity", "duration_ms", "signal_db", "codes"])
    )


FIELD_STATS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS field_name, {_STATS_AGGREGATES}
    FROM (SELECT id, ({value_expr})::DOUBLE AS value FROM messages WHERE message_type IS DISTINCT FROM 'heartbeat')
    """
    for name, value_expr in {
        "severity": "severity",
        "duration_ms": "duration_ms",
        "signal_db": "CASE WHEN isfinite(signal_db) THEN signal_db END",
        "codes": "unnest(list_append(codes, NULL))",
    }.items()
)


def field_stats_non_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and counts of keyword and timestamp fields for messages with severity >= 4."""
    hits = messages(spark, data_dir).where(field("severity").at_least(4))
    return unpivot_stats(summarise(hits, ["device", "origin.site", "tags", "sent_at"]))


FIELD_STATS_NON_NUMERIC_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS field_name, {formatter("min(value)")} AS min_value, {formatter("max(value)")} AS max_value,
           count(value) AS value_count, count(DISTINCT id) - count(DISTINCT id) FILTER (value IS NOT NULL) AS missing
    FROM (SELECT id, {value_expr} AS value FROM messages WHERE severity >= 4)
    """
    for name, value_expr, formatter in (
        ("device", "device", str),
        ("origin.site", "origin.site", str),
        ("tags", "unnest(list_append(tags, NULL))", str),
        ("sent_at", "sent_at", utc_text),
    )
)


def stats_by_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute severity and duration statistics grouped by message type and, separately, by device."""
    return unpivot_stats(
        summarise(
            messages(spark, data_dir),
            ["severity", "duration_ms"],
            by=["message_type", "device"],
        )
    )


STATS_BY_FACET_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS field_name, '{facet_field}' AS facet_field, {facet_field} AS facet_value, {_STATS_AGGREGATES}
    FROM (SELECT id, {facet_field}, {name}::DOUBLE AS value FROM messages) WHERE {facet_field} IS NOT NULL GROUP BY {facet_field}
    """
    for name in ("severity", "duration_ms")
    for facet_field in ("message_type", "device")
)


def stats_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 duration per message type, since a mean would hide the tail."""
    percentiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates_df = estimate_percentiles(
        messages(spark, data_dir), "duration_ms", "message_type", percentiles
    )
    return estimates_df.withColumnRenamed("facet_value", "message_type")
