"""Word statistics cached alongside a collection and kept consistent with the snapshot being searched."""

from __future__ import annotations

from pyspark.sql import DataFrame

from facetframe.operators.terms import word_statistics
from facetframe.sources.store import Snapshot, StoredTable


def get_word_statistics(
    store: StoredTable, snapshot: Snapshot | None = None
) -> DataFrame:
    """Return the word statistics for a snapshot (default: latest), computing and storing them on a cache miss."""
    snapshot = snapshot or store.snapshot()
    stats_table = store.beside("word_statistics")
    stats_snapshot = stats_table.snapshot()
    if stats_snapshot.notes.get("of_commit") != snapshot.number:
        # Sort by term so that lookups can skip nearly all files.
        stats_snapshot = stats_table.replace(
            word_statistics(store.open(snapshot)).orderBy("term"),
            of_commit=snapshot.number,
        )
    return stats_table.read(stats_snapshot)
