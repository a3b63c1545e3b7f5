"""Input tables for the built-in queries. Each is a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from facetframe.collection import Collection
from facetframe.scratch import new_scratch_path
from facetframe.sources.store import StoredTable

SCHEMAS = {
    # The main collection, one row per id.
    "messages": """
        id string, doc_version bigint, shard string, device string, thread_id bigint, message_type string,
        severity int, sent_at timestamp_ntz, title string, body string, tags array<string>, codes array<int>,
        duration_ms bigint, signal_db double, acked boolean,
        origin struct<region: string, site: string, rack: int>, caused_by string, extra string
    """,
    # A second collection with an older schema and duplicate ids.
    "archived_messages": """
        id string, doc_version bigint, device string, message_type string, severity smallint,
        sent_at timestamp_ntz, title string, body string, tag_list string, retention string
    """,
    # Add, delete, commit and rollback operations on the messages collection.
    "change_log": """
        seq bigint, op string, id string, logged_at timestamp_ntz, arrived_at timestamp_ntz, device string,
        thread_id bigint, message_type string, severity int, sent_at timestamp_ntz, title string, body string,
        tags array<string>, assignee string
    """,
    "incoming_docs": "seq bigint, arrived_at timestamp_ntz, payload string",
    "update_requests": "seq bigint, arrived_at timestamp_ntz, params string, payload string",
    "response_pages": "response_id bigint, fetched_at timestamp_ntz, payload string",
    "value_lists": "list_name string, list_value string",
    "saved_searches": """
        search_id bigint, q string, fq array<string>, shards array<string>, sort_spec string, page_start int,
        page_rows int, cursor_mark string
    """,
    "summary_pages": "response_id bigint, fetched_at timestamp_ntz, payload string",
    "summary_searches": """
        search_id bigint, q string, fq array<string>, shards array<string>, sort_spec string, field_list array<string>,
        facet_fields array<string>, facet_prefix string, facet_min_count int, facet_limit int,
        facet_pivots array<string>, stats_fields array<string>, stats_facets array<string>, group_field string,
        group_sort string, group_limit int, group_truncate boolean
    """,
    "typed_queries": "query_id bigint, query_text string",
    "judgments": "judgment_id bigint, query_id bigint, id string, relevant boolean, held_out boolean",
    "collection_aliases": "alias_name string, members string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}

MESSAGE_FIELD_ROLES = {
    "text_fields": ("title", "body"),
    "default_fields": ("title", "body"),
    "query_fields": (
        *("id", "shard", "device", "message_type", "tags"),
        *("severity", "duration_ms", "codes"),
        *("title", "body"),
    ),
}


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def messages(spark: SparkSession, data_dir: str) -> Collection:
    return Collection(table(spark, data_dir, "messages"), **MESSAGE_FIELD_ROLES)


def archived_messages(spark: SparkSession, data_dir: str) -> Collection:
    return Collection(
        table(spark, data_dir, "archived_messages"),
        unique_key=False,
        **MESSAGE_FIELD_ROLES,
    )


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change log without its delivery timestamps, which are not document fields."""
    return drop_delivery_timestamps(table(spark, data_dir, "change_log"))


def drop_delivery_timestamps(df: DataFrame) -> DataFrame:
    return df.drop("logged_at", "arrived_at")


def read_value_list(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    return (
        table(spark, data_dir, "value_lists")
        .where(col("list_name") == list_name)
        .select("list_value")
    )


def get_output_table(
    spark: SparkSession, out_dir: str | None, table_name: str
) -> StoredTable:
    """Return the table ``table_name`` in ``out_dir``, or in a new shared scratch directory if that is not set."""
    return StoredTable(
        spark,
        f"{out_dir}/{table_name}" if out_dir else new_scratch_path(spark, table_name),
    )


def get_or_init_messages_table(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> StoredTable:
    """Return the target table for update jobs, seeding it from the ``messages`` input table on the first run."""
    return seed_table_if_new(
        get_output_table(spark, out_dir, "messages"),
        messages(spark, data_dir),
        data_dir,
        "messages",
    )


def seed_table_if_new(
    store: StoredTable, collection: Collection, data_dir: str, table_name: str
) -> StoredTable:
    if not store.exists():
        store.adopt(collection, get_table_path(data_dir, table_name))
    return store
