"""Incrementally update a text index from a stream of adds and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from facetframe.collection import Collection
from facetframe.index.maintenance import index_changes
from facetframe.index.reader import TextIndex
from facetframe.operators import changelog
from facetframe.sources.store import StoredTable
from facetframe.streaming.runner import Pace
from facetframe.streaming.winners import start_latest_change_stream


def start_text_index_stream(
    log: DataFrame, table: StoredTable, pace: Pace = Pace()
) -> StreamingQuery:
    """Atomically apply each batch of a change log to the index in ``table``. Markers are ignored.

    The change with the highest ``seq`` wins for each key, and an add's ``seq`` becomes the document version. A batch
    tokenizes and writes postings for only its own documents. Searches slow down as recent postings accumulate, so run
    :func:`~facetframe.index.maintenance.merge_recent_postings` periodically alongside the stream.
    """
    roles = TextIndex(table).main.roles
    missing_fields = [
        name for name in roles["text_fields"] if name.split(".")[0] not in log.columns
    ]

    def process_batch(latest_changes: DataFrame) -> None:
        docs = latest_changes.withColumns(
            {name: lit(None).cast("string") for name in missing_fields}
        )
        changed_docs = Collection(
            docs.withColumn(roles["version_field"], col("seq")), **roles
        )
        index_changes(table, changed_docs, col("op") == changelog.DELETE)

    return start_latest_change_stream(
        log, roles["key"], process_batch, table.path, pace
    )
