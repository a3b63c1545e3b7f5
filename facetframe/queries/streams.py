"""Streaming jobs. Each replays a static table as a stream in arrival order and stops once it is fully consumed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from facetframe.index.maintenance import build_index, get_index_table
from facetframe.index.reader import TextIndex
from facetframe.operators.changelog import get_added_docs
from facetframe.queries.exchange import INCOMING_FIELDS
from facetframe.queries.sql_fragments import (
    PARSED_FIELD_MAPS,
    LATEST_CHANGES,
    LATEST_COMMITTED_CHANGES,
    facet,
    postings,
)
from facetframe.queries.tables import (
    change_log,
    messages,
    get_output_table,
    seed_table_if_new,
    table,
    drop_delivery_timestamps,
)
from facetframe.sources.store import StoredTable
from facetframe.streaming.appends import start_alert_stream, start_field_map_stream
from facetframe.streaming.committed import start_commit_stream
from facetframe.streaming.facets import read_current_counts, start_facet_count_stream
from facetframe.streaming.live import LiveCollection, start_change_merge_stream
from facetframe.streaming.runner import Pace, play_back
from facetframe.streaming.text_index import start_text_index_stream

_DRAIN_PACE = Pace(drain=True)
_CURRENT_MESSAGES_SQL = f"(FROM messages ANTI JOIN {LATEST_CHANGES} USING (id) UNION ALL BY NAME FROM {LATEST_CHANGES} WHERE op = 'add')"


def stream_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    visible_within: timedelta = timedelta(seconds=5),
) -> DataFrame:
    """Apply streamed upserts and deletes to the messages, with ``visible_within`` as the target latency."""
    target = get_output_table(spark, out_dir, "live_messages")
    live_collection = LiveCollection(spark, target.path)
    seed_table_if_new(
        live_collection.base, messages(spark, data_dir), data_dir, "messages"
    )
    start_change_merge_stream(
        _replay_as_stream(data_dir, "change_log", target),
        live_collection,
        Pace(visible_within, drain=True),
    ).awaitTermination()
    return live_collection.open().docs.select(
        "id", "doc_version", "device", "severity", "title", "assignee"
    )


STREAM_UPDATES_SQL = f"""
    SELECT id, coalesce(seq, doc_version) AS doc_version, device, severity, title, assignee FROM {_CURRENT_MESSAGES_SQL}
"""


def stream_committed_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the committed state of the streamed change log. Late commits and rollbacks correct earlier output."""
    target = get_output_table(spark, out_dir, "committed_messages")
    live_collection = LiveCollection(spark, target.path)
    template = messages(spark, data_dir)
    if not live_collection.base.exists():
        live_collection.base.create_empty(
            template.with_docs(get_added_docs(change_log(spark, data_dir), template))
        )
    start_commit_stream(
        _replay_as_stream(data_dir, "change_log", target), live_collection, _DRAIN_PACE
    ).awaitTermination()
    return live_collection.open().docs.select(
        "id", "doc_version", "message_type", "severity", "title"
    )


STREAM_COMMITTED_STATE_SQL = f"""
    SELECT id, seq AS doc_version, message_type, severity, title FROM {LATEST_COMMITTED_CHANGES} WHERE op = 'add'
"""


def stream_facet_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the message type and tag facet counts from the change stream."""
    counts_table = get_output_table(spark, out_dir, "facet_counts")
    fields = ["message_type", "tags"]
    changes_df = _replay_as_stream(
        data_dir, "change_log", counts_table, ["seq", "op", "id", *fields]
    )
    start_facet_count_stream(
        changes_df, messages(spark, data_dir), fields, counts_table, _DRAIN_PACE
    ).awaitTermination()
    return read_current_counts(counts_table)


STREAM_FACET_COUNTS_SQL = f"""
    SELECT field_name, facet_value, doc_count
    FROM {facet(_CURRENT_MESSAGES_SQL, {"message_type": "[message_type]", "tags": "tags"})}
"""


def stream_text_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    visible_within: timedelta = timedelta(seconds=10),
) -> DataFrame:
    """Incrementally update the text index from the change stream, without reindexing unchanged messages."""
    store = get_output_table(spark, out_dir, "indexed_messages")
    index_table = get_index_table(
        seed_table_if_new(store, messages(spark, data_dir), data_dir, "messages")
    )
    if not index_table.exists():
        build_index(store)
    changes_df = _replay_as_stream(
        data_dir, "change_log", index_table, ["seq", "op", "id", "title", "body"]
    )
    start_text_index_stream(
        changes_df, index_table, Pace(visible_within, drain=True)
    ).awaitTermination()
    return (
        TextIndex(index_table)
        .listing()
        .select("field_name", "term", "id", "positions", "doc_version")
    )


STREAM_TEXT_INDEX_SQL = f"""
    SELECT field_name, term, id, positions, doc_version
    FROM {postings(f"(SELECT id, title, body, coalesce(seq, doc_version, -1) AS doc_version FROM {_CURRENT_MESSAGES_SQL})")}
"""


def stream_ingest_docs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the streamed field maps and append each valid document exactly once."""
    store = get_output_table(spark, out_dir, "appended_docs")
    incoming_df = _replay_as_stream(data_dir, "incoming_docs", store)
    start_field_map_stream(
        incoming_df, INCOMING_FIELDS, store, _DRAIN_PACE
    ).awaitTermination()
    return store.read().select("seq", "id", "severity", "sent_at", "title")


STREAM_INGEST_DOCS_SQL = f"""
    SELECT seq, id, severity, sent_at, title FROM {PARSED_FIELD_MAPS}
    WHERE id IS NOT NULL AND NOT bad_severity AND NOT bad_time
"""


def stream_search_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each matching pair of streamed ``add`` operation and saved search."""
    alerts_table = get_output_table(spark, out_dir, "alerts")
    searches_df = table(spark, data_dir, "saved_searches")
    changes_df = _replay_as_stream(data_dir, "change_log", alerts_table)
    start_alert_stream(
        changes_df, messages(spark, data_dir), searches_df, alerts_table, _DRAIN_PACE
    ).awaitTermination()
    return alerts_table.read()


def _replay_as_stream(
    data_dir: str, table_name: str, target: StoredTable, columns: Sequence[str] = ()
) -> DataFrame:
    source_df = table(target.spark, data_dir, table_name)
    source_df = source_df.select("arrived_at", *columns) if columns else source_df
    return drop_delivery_timestamps(
        play_back(source_df, "arrived_at", target.beside("inbox"))
    )
