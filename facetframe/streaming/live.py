"""A merge-on-read collection for streaming upserts and deletes."""

from __future__ import annotations

import math
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, collect_set, explode, lit
from pyspark.sql.streaming import StreamingQuery

from facetframe.collection import Collection, quoted
from facetframe.jobs.writing import (
    leaving_docs,
    stage_change,
    stage_in_files,
    with_change,
)
from facetframe.operators import changelog
from facetframe.operators.updates import (
    ChangeSet,
    latest_per_key,
    prepare_delete,
    prepare_upsert,
)
from facetframe.sources.store import FILE, Snapshot, StoredTable, collect_data_files
from facetframe.streaming.runner import Pace
from facetframe.streaming.sink import FoldPolicy, append_batch
from facetframe.streaming.winners import start_latest_change_stream

_GENERATION = "_generation"
_FOLDED_THROUGH = "folded_through"
_STEP_BYTES_PER_CORE = 64 << 20


class LiveCollection:
    """A ``base`` collection plus a table of later ``changes``. Create or adopt ``base`` before the first merge.

    Rewriting a large collection's files every few seconds is too expensive, so a merge stores only the batch's
    changes, in one commit, and readers apply them on top of the base. Once the changes exceed ``compaction_ratio`` of
    the base's size, they are compacted into it incrementally, one step per merge. A step rewrites about ``step_bytes``
    of the affected files (by default one task's worth per core), or more if compaction would otherwise fall behind.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compaction_ratio: float = 0.1,
        step_bytes: int | None = None,
    ):
        self.path = path
        self.base = StoredTable(spark, f"{path}/base")
        self.changes = StoredTable(spark, f"{path}/changes")
        self._folding = StoredTable(spark, f"{path}/folding")
        self._policy = FoldPolicy(self.base, compaction_ratio)
        self._step_bytes = (
            step_bytes or _STEP_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )

    @property
    def key(self) -> str:
        return self.base.snapshot().roles["key"]

    def open(self) -> Collection:
        """Return the collection with all committed batches applied."""
        # Load the changes snapshot before the base so that no change is missed if a compaction finishes in between.
        changes_snapshot = self.changes.snapshot()
        base_snapshot = self.base.snapshot()
        if not changes_snapshot.folders:
            return self.base.open(base_snapshot)
        return with_change(
            self.base, base_snapshot, self._as_change(changes_snapshot, base_snapshot)
        )

    def merge(self, changes: DataFrame, **notes: Any) -> None:
        """Commit a batch of adds and deletes, one per key. Each supersedes earlier batches' changes to its key."""
        previous = self.changes.snapshot()
        versioned_changes = changes.withColumn(
            _GENERATION, lit(previous.number + 1).cast("bigint")
        )
        merged = append_batch(self.changes, versioned_changes, onto=previous, **notes)
        if self._policy.is_due(self.changes, merged):
            added_bytes = self.changes.size(
                merged.without(previous)
            ) - self.changes.size(previous.without(merged))
            self.fold(max(self._step_bytes, self._policy.bytes_to_keep_up(added_bytes)))

    def fold(self, max_bytes: float = math.inf) -> None:
        """Compact the changes into the base, rewriting up to about ``max_bytes`` of the affected files per call.

        A compaction is not visible in the base until its final step, and is safe to retry after a failure at any point.
        """
        changes_snapshot = self.changes.snapshot()
        base_snapshot = self.base.snapshot()
        if not changes_snapshot.folders:
            return
        if self._policy.base_bytes <= max_bytes:
            self._publish(
                stage_change(
                    self.base,
                    base_snapshot,
                    self._as_change(changes_snapshot, base_snapshot),
                ),
                changes_snapshot.number,
            )
        elif (plan := self._folding.snapshot()).notes.get(
            "onto"
        ) == base_snapshot.number:
            self._take_step(plan, base_snapshot, max_bytes)
        else:
            self._plan(changes_snapshot, base_snapshot)

    def _plan(self, changes_snapshot: Snapshot, base_snapshot: Snapshot) -> None:
        """Start a compaction: record the keys to remove from each file and stage the upserted documents."""
        change_set = self._as_change(changes_snapshot, base_snapshot)
        removed_keys = collect_set(quoted(base_snapshot.roles["key"])).alias("keys")
        removals = (
            leaving_docs(self.base, base_snapshot, change_set)
            .groupBy(FILE)
            .agg(removed_keys)
            .orderBy(FILE)
        )
        plan = self._folding.stage(removals, self._folding.resumed(None))
        avg_file_bytes = (
            self._folding.read(plan).agg(avg(f"{FILE}.size")).first()[0] or 1
        )
        progress = {
            "written": stage_in_files(
                self.base, base_snapshot, change_set, []
            ).as_record(),
            "last_file": "",
        }
        self._folding.commit(
            plan,
            onto=base_snapshot.number,
            through=changes_snapshot.number,
            file_bytes=avg_file_bytes,
            **progress,
        )

    def _take_step(
        self, plan: Snapshot, base_snapshot: Snapshot, max_bytes: float
    ) -> None:
        removals = self._folding.read(plan)
        file_name = col(FILE)["name"]
        max_files = math.ceil(max_bytes / plan.notes["file_bytes"])
        staged = Snapshot.from_record(plan.notes["written"])
        pending = collect_data_files(
            removals.where(file_name > plan.notes["last_file"])
            .orderBy(file_name)
            .limit(max_files + 1)
        )
        if files := pending[:max_files]:
            chunk = self.base.open(base_snapshot, files)
            keys = removals.where(
                file_name.between(files[0].name, files[-1].name)
            ).select(explode("keys"))
            staged = self.base.stage(
                prepare_delete(chunk, [keys]).staying(chunk), staged
            )
        if len(pending) > max_files:
            self._folding.commit(
                plan, written=staged.as_record(), last_file=files[-1].name
            )
        else:
            self._publish(
                self.base.retire(staged, collect_data_files(removals)),
                plan.notes["through"],
            )

    def _publish(self, staged: Snapshot, compacted_version: int) -> None:
        self.base.commit(staged, **{_FOLDED_THROUGH: compacted_version})
        self._policy.folded()
        changes_snapshot = self.changes.snapshot()
        if changes_snapshot.number == compacted_version:
            self.changes.commit(changes_snapshot.emptied())
        else:
            self.changes.replace(
                self.changes.read(changes_snapshot).where(
                    col(_GENERATION) > compacted_version
                )
            )

    def _as_change(
        self, changes_snapshot: Snapshot, base_snapshot: Snapshot
    ) -> ChangeSet:
        base = self.base.open(base_snapshot)
        changes = self.changes.read(changes_snapshot).where(
            col(_GENERATION) > base_snapshot.notes.get(_FOLDED_THROUGH, 0)
        )
        latest = latest_per_key(changes, base.key, _GENERATION).drop(_GENERATION)
        return prepare_upsert(
            base, changes.select(base.key), changelog.get_added_docs(latest, base)
        )


def start_change_merge_stream(
    log: DataFrame, target: LiveCollection, pace: Pace = Pace()
) -> StreamingQuery:
    """Merge a change log stream into ``target``. Changes are auto-committed, so markers are ignored.

    The change with the highest ``seq`` wins for each key, even if it arrives late or repeatedly.
    """
    return start_latest_change_stream(log, target.key, target.merge, target.path, pace)
