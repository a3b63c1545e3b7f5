"""Exactly-once append streams for validated documents and saved search alerts.

Rows are deduplicated using Spark's state store, so a batch never reads the output of earlier batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from facetframe.collection import Collection
from facetframe.jobs.ingest import QUARANTINE
from facetframe.jobs.saved_searches import compile_searches
from facetframe.operators import changelog
from facetframe.operators.multi_search import matches
from facetframe.operators.updates import with_missing_columns
from facetframe.plans.predicates import is_empty
from facetframe.plans.syntax import parse_query
from facetframe.scratch import checkpoint
from facetframe.sources import field_maps
from facetframe.sources.field_maps import FieldSpec
from facetframe.sources.store import StoredTable
from facetframe.streaming.runner import Pace, start
from facetframe.streaming.sink import append_once


def start_field_map_stream(
    rows: DataFrame,
    schema: Sequence[FieldSpec],
    table: StoredTable,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Append valid field maps from a ``seq, payload`` stream to ``table``, and invalid ones to its quarantine table.

    The table is append-only, so keys may repeat. Each ``seq`` is written once, even if it arrives late or repeatedly.
    """
    quarantine = table.beside(QUARANTINE)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = checkpoint(field_maps.parse_field_maps(batch, schema))
        append_once(quarantine, field_maps.rejected(parsed), batch_id)
        append_once(table, field_maps.accepted(parsed), batch_id)

    return start(
        rows.select("seq", "payload").dropDuplicates(["seq"]),
        process_batch,
        table.path,
        pace,
    )


def start_alert_stream(
    log: DataFrame,
    template: Collection,
    searches: DataFrame,
    alerts: StoredTable,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Match each add in a change log against the saved ``searches`` and append ``search_id, seq`` and the key once.

    ``template`` provides the schema and field roles; fields absent from the log are treated as missing in every add.
    Searches are reloaded in bounded chunks for each batch, and those with an empty or invalid ``q`` produce no alerts.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        added_docs = template.with_docs(
            with_missing_columns(template.docs, checkpoint(batch))
        )
        match_dfs = []
        for compiled in compile_searches(
            searches.select("search_id", "q"),
            lambda row: parse_query(row["q"], template),
        ):
            queries = {
                search_id: query
                for search_id, query in compiled.accepted.items()
                if not is_empty(query)
            }
            match_dfs.append(
                compiled.settled(
                    matches(added_docs, queries).select(
                        "search_id", "seq", template.key
                    )
                )
            )
        append_once(alerts, reduce(DataFrame.union, match_dfs), batch_id)

    adds = changelog.changes(log, template.key).where(col("op") == changelog.ADD)
    return start(adds.dropDuplicates(["seq"]), process_batch, alerts.path, pace)
