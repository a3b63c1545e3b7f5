"""Update queries on the messages table. Each commits a new snapshot of the collection and reads it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from facetframe.jobs.shards import update_shards, write_routed
from facetframe.jobs.updates import commit_update, replay_log
from facetframe.operators.changelog import get_added_docs, resolve_change_outcomes
from facetframe.operators.updates import Update, with_copy_numbers
from facetframe.plans.predicates import field
from facetframe.queries.sql_fragments import (
    LATEST_COMMITTED_CHANGES,
    DEDUPED_CHANGES,
    has,
    holds,
)
from facetframe.queries.tables import (
    archived_messages,
    change_log,
    messages,
    get_output_table,
    get_or_init_messages_table,
    get_table_path,
    read_value_list,
)
from facetframe.sources.folders import HadoopDirectory

_BUCKET_BYTES = 1 << 30
_IS_RETIRED_SQL = (
    "EXISTS (FROM value_lists WHERE list_name = 'retired_ids' AND list_value = id)"
)


def upsert_docs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the archive into the messages table, fully replacing matching documents and adding new columns."""
    store = get_or_init_messages_table(spark, data_dir, out_dir)
    commit_update(store, Update(adds=archived_messages(spark, data_dir).docs))
    return store.read().select(
        "id", "doc_version", "severity", "title", "duration_ms", "retention"
    )


UPSERT_DOCS_SQL = """
    SELECT id, doc_version, severity, title, duration_ms, retention FROM (
        FROM messages ANTI JOIN archived_messages USING (id)
        UNION ALL BY NAME (SELECT DISTINCT ON (id) * FROM archived_messages ORDER BY doc_version DESC)
    )
"""


def append_docs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the change log's documents without overwriting, and number the documents that share an id."""
    store = get_or_init_messages_table(spark, data_dir, out_dir)
    base_snapshot = store.snapshot(1)
    base_collection = store.open(base_snapshot)
    adds_df = get_added_docs(
        change_log(spark, data_dir), base_collection
    ).dropDuplicates(["doc_version"])
    existing_versions_df = store.read(store.snapshot().without(base_snapshot)).select(
        "doc_version"
    )
    commit_update(
        store,
        Update(
            adds=adds_df.join(existing_versions_df, "doc_version", "left_anti"),
            overwrite=False,
        ),
    )
    appended_df = with_copy_numbers(
        base_collection, store.read(store.snapshot().without(base_snapshot))
    )
    result_df = base_collection.docs.withColumn("copy_no", lit(1)).unionByName(
        appended_df, allowMissingColumns=True
    )
    return result_df.select("id", "copy_no", "doc_version", "severity", "title")


APPEND_DOCS_SQL = f"""
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY seq NULLS FIRST) AS copy_no,
           coalesce(seq, doc_version) AS doc_version, severity, title
    FROM (FROM messages UNION ALL BY NAME FROM {DEDUPED_CHANGES} WHERE op = 'add')
"""


def delete_by_id(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the messages on the list of retired ids."""
    store = get_or_init_messages_table(spark, data_dir, out_dir)
    commit_update(
        store, Update(delete_ids=read_value_list(spark, data_dir, "retired_ids"))
    )
    return store.read().select("id", "shard", "doc_version", "title")


DELETE_BY_ID_SQL = (
    f"SELECT id, shard, doc_version, title FROM messages WHERE NOT {_IS_RETIRED_SQL}"
)


def delete_by_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete old heartbeats, "signal lost" messages, and unacknowledged messages with severity 0."""
    predicates = [
        field("message_type").matches("heartbeat")
        & field("sent_at").at_most("2024-04-01T00:00:00Z"),
        field("severity").matches(0) & field("acked").differs_from(True),
        field("body").matches("signal lost"),
    ]
    store = get_or_init_messages_table(spark, data_dir, out_dir)
    commit_update(store, Update(delete_queries=predicates))
    return store.read().select("id", "message_type", "severity", "sent_at")


DELETE_BY_QUERY_SQL = f"""
    SELECT id, message_type, severity, sent_at FROM messages
    WHERE ((message_type = 'heartbeat' AND sent_at <= TIMESTAMP '2024-04-01') OR {holds("body", "signal lost")}
           OR (severity = 0 AND acked IS NOT TRUE)) IS NOT TRUE
"""


def update_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply a batch of adds, deletes by id and deletes by query in one atomic commit."""
    store = get_or_init_messages_table(spark, data_dir, out_dir)
    update = Update(
        adds=get_added_docs(change_log(spark, data_dir), store.open()),
        delete_ids=read_value_list(spark, data_dir, "retired_ids"),
        delete_queries=[
            field("message_type").matches("heartbeat"),
            field("severity").between(0, 1) & field("tags").matches("network"),
        ],
    )
    commit_update(store, update)
    return store.read().select("id", "doc_version", "message_type", "severity", "title")


UPDATE_BATCH_SQL = f"""
    WITH adds AS (
        SELECT DISTINCT ON (id) *, seq AS doc_version FROM {DEDUPED_CHANGES} WHERE op = 'add' ORDER BY seq DESC
    )
    SELECT id, doc_version, message_type, severity, title
    FROM (FROM messages ANTI JOIN adds USING (id) UNION ALL BY NAME FROM adds)
    WHERE NOT {_IS_RETIRED_SQL}
      AND (message_type = 'heartbeat' OR (severity BETWEEN 0 AND 1 AND {has("tags", "network")})) IS NOT TRUE
"""


def committed_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the messages as of the change log's last commit. Pending changes are retained for the next run."""
    store = get_or_init_messages_table(spark, data_dir, out_dir)
    state = store.open(replay_log(store, change_log(spark, data_dir)))
    return state.docs.select(
        "id",
        state.version(),
        "message_type",
        "severity",
        "title",
        "duration_ms",
        "assignee",
    )


COMMITTED_STATE_SQL = f"""
    WITH deciding AS {LATEST_COMMITTED_CHANGES}
    SELECT id, coalesce(seq, doc_version, -1) AS doc_version, message_type, severity, title, duration_ms, assignee
    FROM (FROM messages ANTI JOIN deciding USING (id) UNION ALL BY NAME FROM deciding WHERE op = 'add')
"""


def rollback_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged change's outcome (committed, rolled back or pending) and the marker that resolved it."""
    return resolve_change_outcomes(change_log(spark, data_dir), "id")


ROLLBACK_CHANGES_SQL = """
    SELECT c.seq, c.op, c.id, coalesce(m.op, 'pending') AS fate, m.seq AS marker_seq
    FROM (SELECT DISTINCT seq, op, id FROM change_log WHERE op IN ('add', 'delete')) c
    ASOF LEFT JOIN (SELECT DISTINCT seq, op FROM change_log WHERE op IN ('commit', 'rollback')) m ON c.seq < m.seq
"""


def write_sharded(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shard_count: int = 16,
) -> DataFrame:
    """Write the archive sharded and bucketed by id, so that a lookup reads one file and joins avoid a shuffle."""
    store = get_output_table(spark, out_dir, "sharded_archive")
    bucket_count = (
        HadoopDirectory(spark, get_table_path(data_dir, "archived_messages")).size()
        // _BUCKET_BYTES
        + 2
    )
    snapshot = write_routed(
        store, archived_messages(spark, data_dir), shard_count, bucket_count
    )
    return store.read(snapshot).select("id", "doc_version", "title", "shard")


def update_sharded_collection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the change log to the sharded messages table, then delete severity 0 messages from every shard."""
    source = messages(spark, data_dir)
    store = get_output_table(spark, out_dir, "sharded_messages")
    if not store.exists():
        store.create(source, by_shard=True)
    update_shards(store, change_log(spark, data_dir), [field("severity").matches(0)])
    joined_df = store.read().join(
        source.docs.select("id", col("shard").alias("old_shard")), "id", "left"
    )
    return joined_df.select("id", "doc_version", "severity", "old_shard", "shard")
