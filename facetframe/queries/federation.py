"""Federated queries over live and archived messages: search, reconciliation and migration."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, split, transform, trim

from facetframe.collection import Collection
from facetframe.jobs.migration import move_by_query, reindex
from facetframe.operators.federation import Catalog, compare_versions, union
from facetframe.plans.predicates import field
from facetframe.queries.matching import SEVERE_ALARM
from facetframe.queries.sql_fragments import has
from facetframe.queries.tables import (
    archived_messages,
    messages,
    get_output_table,
    seed_table_if_new,
    table,
)


def union_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search both collections for severe unacknowledged messages, filtering on fields present in only one schema."""
    query = (
        field("severity").at_least(5)
        & field("retention").differs_from("short")
        & field("acked").differs_from(True)
    )
    hits = union(_load_collections(spark, data_dir)).where(query)
    return hits.docs.select(
        "collection_name", "id", "doc_version", "severity", "acked", "retention"
    )


_BOTH_COLLECTIONS_SUBQUERY = """(
    SELECT 'messages' AS collection_name, * FROM messages
    UNION ALL BY NAME SELECT 'archived_messages' AS collection_name, * FROM archived_messages
)"""

UNION_COLLECTIONS_SQL = f"""
    SELECT collection_name, id, doc_version, severity, acked, retention FROM {_BOTH_COLLECTIONS_SUBQUERY}
    WHERE severity >= 5 AND retention IS DISTINCT FROM 'short' AND acked IS NOT TRUE
"""


def search_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search each collection alias for severe alarms and report aliases that cannot be resolved."""
    catalog = Catalog(
        _load_collections(spark, data_dir),
        table(spark, data_dir, "collection_aliases"),
        default="messages",
    )
    return catalog.search_every_alias(SEVERE_ALARM, ["id", "doc_version"])


SEARCH_ALIASES_SQL = f"""
    WITH aliases AS (
        SELECT alias_name, string_split(members, ',') AS names,
               coalesce(list_has_all(['messages', 'archived_messages'], names), false) AS is_sound
        FROM collection_aliases
    )
    SELECT alias_name, 'ok' AS status, collection_name, id, doc_version
    FROM aliases JOIN {_BOTH_COLLECTIONS_SUBQUERY} ON list_contains(names, collection_name)
    WHERE is_sound AND message_type = 'alarm' AND severity >= 6
    UNION ALL SELECT alias_name, 'not_found', NULL, NULL, NULL FROM aliases WHERE NOT is_sound
"""


def reconcile_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live and archived versions per id to identify documents that need to be resent or deleted."""
    return compare_versions(
        messages(spark, data_dir), archived_messages(spark, data_dir)
    )


RECONCILE_COLLECTIONS_SQL = """
    SELECT id,
           CASE WHEN archive_version IS NULL THEN 'only_live' WHEN live_version IS NULL THEN 'only_archive'
                WHEN live_version > archive_version THEN 'live_newer'
                WHEN live_version < archive_version THEN 'archive_newer' ELSE 'same' END AS state,
           live_version, archive_version, coalesce(copies, 0) AS archive_copies
    FROM (SELECT id, coalesce(doc_version, -1) AS live_version FROM messages)
    FULL JOIN (SELECT id, max(doc_version) AS archive_version, count(*) AS copies FROM archived_messages GROUP BY id)
    USING (id)
"""


def reindex_collection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate the archive to the current schema, deduplicating by id and parsing tags into an array."""

    def to_current_schema(df: DataFrame) -> DataFrame:
        tags = array_remove(
            transform(split("tag_list", ","), lambda tag: trim(tag)), ""
        )
        return df.withColumns(
            {"severity": col("severity").cast("int"), "tags": tags}
        ).drop("tag_list")

    target = get_output_table(spark, out_dir, "reindexed")
    snapshot = reindex(archived_messages(spark, data_dir), target, to_current_schema)
    return target.read(snapshot).select(
        "id", "doc_version", "device", "severity", "sent_at", "tags"
    )


REINDEX_COLLECTION_SQL = """
    SELECT DISTINCT ON (id) id, doc_version, device, severity::INTEGER AS severity, sent_at,
           [trim(entry, ' ') FOR entry IN string_split(tag_list, ',') IF trim(entry, ' ') <> ''] AS tags
    FROM archived_messages ORDER BY doc_version DESC
"""


def archive_by_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Move non-urgent messages sent up to 2024-02-01 to the archive and return the contents of both collections."""
    stores = {
        name: seed_table_if_new(
            get_output_table(spark, out_dir, name), collection, data_dir, name
        )
        for name, collection in _load_collections(spark, data_dir).items()
    }
    archive_query = field("sent_at").at_most(datetime(2024, 2, 1)) & field(
        "tags"
    ).differs_from("urgent")
    move_by_query(stores["messages"], stores["archived_messages"], archive_query)
    combined = union({name: store.open() for name, store in stores.items()})
    return combined.docs.select(
        "collection_name", "id", combined.version(), "sent_at", "title"
    )


ARCHIVE_BY_QUERY_SQL = f"""
    WITH moved AS (FROM messages WHERE sent_at <= TIMESTAMP '2024-02-01' AND NOT {has("tags", "urgent")})
    SELECT collection_name, id, coalesce(doc_version, -1) AS doc_version, sent_at, title
    FROM {_BOTH_COLLECTIONS_SUBQUERY} ANTI JOIN moved USING (id)
    UNION ALL SELECT 'archived_messages', id, coalesce(doc_version, -1), sent_at, title FROM moved
"""


def _load_collections(spark: SparkSession, data_dir: str) -> dict[str, Collection]:
    return {
        "messages": messages(spark, data_dir),
        "archived_messages": archived_messages(spark, data_dir),
    }
