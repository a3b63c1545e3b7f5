"""Projection queries: field lists, versions, typed reads of dynamic fields and documents as maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from facetframe.functions.dynamic import JsonObjects
from facetframe.queries.sql_fragments import (
    json_integer,
    json_object,
    json_string,
    utc_text,
)
from facetframe.queries.tables import messages

_EXTRA_JSON_SQL = f"(SELECT id, {json_object('extra')} AS doc FROM messages)"


def select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a subset of message fields. The scan prunes all other columns, including the rest of ``origin``."""
    collection = messages(spark, data_dir)
    projected_df = collection.docs.select(
        *collection.columns(["id", "origin.site", "tags", "id"])
    )
    return projected_df.withColumnRenamed("origin.site", "site")


SELECT_FIELDS_SQL = "SELECT id, origin.site, tags FROM messages"


def doc_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version of each message, or -1 if it has none."""
    collection = messages(spark, data_dir)
    return collection.docs.select("id", collection.version())


DOC_VERSION_SQL = "SELECT id, coalesce(doc_version, -1) AS doc_version FROM messages"


def field_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read dynamic fields by type, without coercion. Missing values and type mismatches become null."""
    extra = JsonObjects(
        messages(spark, data_dir).docs,
        "extra",
        ["retries", "firmware", "muted", "gain"],
    )
    return extra.rows.select(
        "id",
        extra.field("retries").read("integer").alias("retries"),
        extra.field("retries").read("string").alias("retries_text"),
        extra.field("firmware").read("string").alias("firmware"),
        extra.field("muted").read("boolean").alias("muted"),
        extra.field("gain").read("real").alias("gain"),
    )


FIELD_AS_SQL = f"""
    SELECT id, {json_integer("doc", "retries")} AS retries, {json_string("doc", "retries")} AS retries_text,
           {json_string("doc", "firmware")} AS firmware,
           CASE WHEN json_type(doc, '$.muted') = 'BOOLEAN' THEN (doc ->> '$.muted') = 'true' END AS muted,
           CASE WHEN json_type(doc, '$.gain') = 'DOUBLE' AND regexp_matches(doc ->> '$.gain', '[.eE]')
                THEN try_cast(doc ->> '$.gain' AS DOUBLE) END AS gain
    FROM {_EXTRA_JSON_SQL}
"""


def field_as_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dynamic field ``port`` as an integer. The job fails on any type mismatch."""
    extra = JsonObjects(messages(spark, data_dir).docs, "extra", ["port"])
    return extra.rows.select(
        "id", extra.field("port").read_strictly("integer").alias("port")
    )


FIELD_AS_STRICT_SQL = (
    f"SELECT id, {json_integer('doc', 'port')} AS port FROM {_EXTRA_JSON_SQL}"
)


def doc_as_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each message to a map of its non-null fields, one row per entry, for schemaless consumers."""
    collection = messages(spark, data_dir)
    field_map = collection.as_map(
        [
            "device",
            "message_type",
            "severity",
            "duration_ms",
            "acked",
            "sent_at",
            "title",
        ]
    )
    return collection.docs.select(
        "id", explode(field_map).alias("field_name", "field_value")
    )


DOC_AS_MAP_SQL = f"""
    UNPIVOT (
        SELECT id, device, message_type, severity::VARCHAR AS severity, duration_ms::VARCHAR AS duration_ms,
               acked::VARCHAR AS acked, {utc_text("sent_at")} AS sent_at, title
        FROM messages
    ) ON COLUMNS(* EXCLUDE (id)) INTO NAME field_name VALUE field_value
"""
