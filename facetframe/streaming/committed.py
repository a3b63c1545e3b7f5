"""Consume a transactional change log, applying changes only after their commit marker arrives."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    isnull,
    lit,
    min_by,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from facetframe.operators import changelog
from facetframe.operators.joins import LookupTable
from facetframe.scratch import checkpoint
from facetframe.sources.store import StoredTable
from facetframe.streaming.live import LiveCollection
from facetframe.streaming.runner import Pace, start
from facetframe.streaming.sink import append_batch, key_bucket, read_buckets


def start_commit_stream(
    log: DataFrame,
    target: LiveCollection,
    pace: Pace = Pace(),
    rows_per_block: int = 1_000_000,
    key_buckets: int = 16,
) -> StreamingQuery:
    """After each batch, update the initially empty ``target`` with the changes committed in the log so far.

    Changes and markers may arrive out of order: a late rollback retracts published changes, and a late commit
    restores discarded ones. To support this, all rows are stored in a journal partitioned into blocks of about
    ``rows_per_block`` consecutive rows, and change outcomes are bucketed by key into ``key_buckets`` buckets. A batch
    reads the blocks around its rows and the blocks of the documents it publishes; key buckets are read only for late
    rows. Both settings are fixed by the first batch.
    """
    journal, outcomes = (
        StoredTable(log.sparkSession, f"{target.path}/{name}")
        for name in ("journal", "verdicts")
    )
    key = target.key
    is_marker = col("op").isin(changelog.COMMIT, changelog.ROLLBACK)

    def process_batch(batch: DataFrame, _: int) -> None:
        # The target's commit metadata pins both table versions, so a retried batch starts from the same snapshots.
        notes = dict(target.changes.snapshot().notes)
        if "block_width" not in notes:
            min_seq, max_seq, row_count = batch.agg(
                F.min("seq"), F.max("seq"), count("*")
            ).first()
            if not row_count:
                return
            block_width = min(
                max((max_seq - min_seq) // row_count, 1) * rows_per_block, 2**62
            )
            notes |= {
                "block_width": block_width,
                "key_buckets": key_buckets,
                "marked_blocks": [],
            }
        block = call_function("div", col("seq"), lit(notes["block_width"]))
        bucket = key_bucket(key, notes["key_buckets"])

        last_markers = dict(
            batch.groupBy(block).agg(F.max(when(is_marker, col("seq")))).collect()
        )
        batch_blocks = {
            block_id: seq is not None for block_id, seq in last_markers.items()
        }
        marker_blocks = sorted(
            {
                *notes["marked_blocks"],
                *(
                    block_id
                    for block_id, has_marker in batch_blocks.items()
                    if has_marker
                ),
            }
        )
        journal_snapshot = append_batch(
            journal, batch, bucket=block, onto=journal.resumed(notes.get("journal"))
        )
        affected_blocks = _find_affected_blocks(
            batch_blocks, marker_blocks, sorted(map(int, journal_snapshot.shards()))
        )
        new_outcomes = _resolve_change_outcomes(
            batch, journal.read(journal_snapshot.only_shards(affected_blocks)), key
        )

        prior_snapshot = outcomes.resumed(notes.get("verdicts"))
        late_outcomes = new_outcomes.where(col("seq") < lit(notes.get("last_marker")))
        prior_outcomes = (
            read_buckets(outcomes, prior_snapshot, late_outcomes, bucket)
            if prior_snapshot.folders
            else new_outcomes.limit(0)
        )
        changed_keys = LookupTable(
            _find_changed_keys(prior_outcomes, new_outcomes, key), [key, "seq"]
        )
        outcomes_snapshot = append_batch(
            outcomes, new_outcomes, bucket=bucket, onto=prior_snapshot
        )

        entries = changed_keys.join(
            read_buckets(journal, journal_snapshot, changed_keys.table, block),
            "left_semi",
        )
        committed_changes = entries.dropDuplicates(["seq"])
        retractions = changed_keys.table.where(isnull("seq")).withColumn(
            "op", lit(changelog.DELETE)
        )
        notes |= {
            "journal": journal_snapshot.number,
            "verdicts": outcomes_snapshot.number,
            "marked_blocks": marker_blocks,
        }
        notes["last_marker"] = max(
            {notes.get("last_marker"), *last_markers.values()} - {None}, default=None
        )
        target.merge(
            committed_changes.unionByName(retractions, allowMissingColumns=True),
            **notes,
        )

    return start(log, process_batch, target.path, pace)


def _find_affected_blocks(
    batch_blocks: Mapping[int, bool],
    marker_blocks: Sequence[int],
    all_blocks: Sequence[int],
) -> set[str]:
    """Return the journal blocks needed to resolve a batch.

    These are the batch's own blocks, the next block with a marker after each of them, and, for each block with a new
    marker, every block back to the previous one with a marker.
    """
    affected = set(batch_blocks)
    for block, has_new_marker in batch_blocks.items():
        next_index = bisect_right(marker_blocks, block)
        affected.update(marker_blocks[next_index : next_index + 1])
        if has_new_marker:
            start_index = (
                bisect_left(all_blocks, marker_blocks[next_index - 2])
                if next_index > 1
                else 0
            )
            affected.update(all_blocks[start_index : bisect_left(all_blocks, block)])
    return set(map(str, affected))


def _resolve_change_outcomes(
    batch: DataFrame, journal_rows: DataFrame, key: str
) -> DataFrame:
    """Return the commit or rollback outcomes of changes that are in ``batch`` or are closed by one of its markers."""
    outcomes = changelog.resolve_change_outcomes(journal_rows, key).dropna(
        subset=[key, "marker_seq"]
    )
    batch_seqs = LookupTable(
        batch.select(col("seq").alias("_new")).distinct(), ["_new"]
    )
    candidates = outcomes.select(
        key,
        "seq",
        "fate",
        "marker_seq",
        explode(array("seq", "marker_seq")).alias("_new"),
    )
    return checkpoint(batch_seqs.join(candidates, "left_semi").drop("_new").distinct())


def _find_changed_keys(
    prior_outcomes: DataFrame, new_outcomes: DataFrame, key: str
) -> DataFrame:
    """Return the keys whose latest committed change now differs, with its ``seq``, or null if none remains."""
    history = LookupTable(new_outcomes.select(key).distinct(), [key]).join(
        prior_outcomes, "left_semi"
    )
    outcomes = history.withColumn("_was_known", lit(True)).unionByName(
        new_outcomes, allowMissingColumns=True
    )
    # A late marker only takes over if it is closer to the change, so the lowest marker_seq determines the outcome.
    changes = outcomes.groupBy(key, "seq").agg(
        min_by("fate", when(col("_was_known"), col("marker_seq"))).alias("_was"),
        min_by("fate", "marker_seq").alias("_is"),
    )
    old_seq, new_seq = (
        F.max(when(col(column) == changelog.COMMIT, col("seq")))
        for column in ("_was", "_is")
    )
    latest_committed = changes.groupBy(key).agg(
        old_seq.alias("_old"), new_seq.alias("seq")
    )
    return latest_committed.where(~col("seq").eqNullSafe(col("_old"))).drop("_old")
