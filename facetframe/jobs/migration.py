"""Migrate documents between stored collections."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from facetframe.collection import Collection
from facetframe.errors import UpdateFailed
from facetframe.jobs.writing import stage_change
from facetframe.operators.updates import (
    Update,
    latest_per_key,
    prepare_update,
    prepare_upsert,
)
from facetframe.plans.predicates import Query
from facetframe.sources.store import Snapshot, StoredTable


def reindex(
    source: Collection, target: StoredTable, transform: Callable[[DataFrame], DataFrame]
) -> Snapshot:
    """Apply ``transform`` to the latest version of each document in ``source`` and write the result to ``target``.

    The staged files are validated before the commit: every source key must appear exactly once.
    """
    key = source.key
    transformed = replace(
        source,
        docs=transform(latest_per_key(source.docs, key, source.version_field)),
        unique_key=True,
    )
    staged = target.stage(transformed.docs, target.blank(transformed))

    expected_df = source.docs.select(
        key, lit(1).alias("_wanted"), lit(0).alias("_written")
    )
    written_df = target.read(staged).select(key, lit(0), lit(1))
    validation_df = (
        expected_df.union(written_df)
        .groupBy(key)
        .agg((F.max("_wanted") == F.sum("_written")).alias("_agrees"))
    )
    if mismatch_count := validation_df.where(~col("_agrees")).count():
        raise UpdateFailed(
            f"{mismatch_count} keys are missing from the new collection, repeated in it or foreign to it"
        )
    return target.commit(staged)


def move_by_query(source: StoredTable, target: StoredTable, query: Query) -> None:
    """Upsert the documents that match ``query`` into ``target`` and delete them from ``source``.

    Without key conflicts the target write is append-only. Only source files containing matches are rewritten.
    The target is committed first. If the job fails between the two commits, the documents exist in both
    collections, and a rerun overwrites them in the target and completes the move.
    """
    source_snapshot = source.snapshot()
    target_snapshot = target.snapshot()
    source_collection = source.open(source_snapshot)
    deletion = prepare_update(source_collection, Update(delete_queries=[query]))
    matched_df = source_collection.where(query).docs
    if matched_df.isEmpty():
        return
    upsert = prepare_upsert(
        target.open(target_snapshot),
        matched_df.select(source_collection.key),
        matched_df,
    )
    target.commit(
        stage_change(
            target,
            target_snapshot,
            replace(upsert, keeps_keys_unique=source_collection.unique_key),
        )
    )
    source.commit(stage_change(source, source_snapshot, deletion))
