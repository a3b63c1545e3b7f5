"""Commit updates and change logs to a stored collection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from facetframe.collection import Collection
from facetframe.functions.values import holds
from facetframe.jobs.writing import stage_change
from facetframe.operators import changelog
from facetframe.operators.joins import any_of_table
from facetframe.operators.updates import (
    ChangeSet,
    Update,
    prepare_update,
    prepare_upsert,
)
from facetframe.plans.predicates import Query
from facetframe.scratch import checkpoint
from facetframe.sources.store import Snapshot, StoredTable

_JOURNAL, _DISPLACED = "journal", "displaced"


def commit_update(store: StoredTable, update: Update) -> Snapshot:
    """Atomically apply ``update`` to the stored collection.

    Only files that contain a deleted or replaced document are rewritten.
    """
    base_snapshot = store.snapshot()
    return store.commit(
        stage_change(
            store, base_snapshot, prepare_update(store.open(base_snapshot), update)
        )
    )


def replay_log(store: StoredTable, log: DataFrame) -> Snapshot:
    """Apply the committed changes in ``log`` to the stored collection and record the ``last_marker`` applied.

    Rows are appended to a journal shared across runs, so pending changes wait for their commit or rollback marker and
    replay is idempotent. Rows may arrive any number of runs late. If a late row rolls back an applied change, the
    document reverts to its previous state, unless another job has written or deleted it since. Changes made by other
    jobs are never reverted.
    """
    base_snapshot = store.snapshot()
    journal = store.beside(_JOURNAL)
    prev_journal = journal.resumed(base_snapshot.notes.get(_JOURNAL))
    new_rows = (
        log.join(journal.read(prev_journal).select("seq"), "seq", "left_anti")
        if prev_journal.folders
        else log
    )
    staged_journal = journal.stage(new_rows, prev_journal)
    marker_seq = when(col("op").isin(changelog.COMMIT, changelog.ROLLBACK), col("seq"))
    min_new_seq, new_marker = (
        journal.read(staged_journal.without(prev_journal))
        .agg(F.min("seq"), F.max(marker_seq))
        .first()
    )
    if min_new_seq is None and prev_journal.folders:
        return base_snapshot

    collection = store.open(base_snapshot)
    full_log = journal.read(staged_journal)
    notes = {
        "last_marker": None,
        "replayed_onto": base_snapshot.number,
        "replayed_as": base_snapshot.number,
        **base_snapshot.notes,
    }
    key = collection.key
    last_marker = notes["last_marker"]
    notes["has_other_writers"] = (
        notes.get("has_other_writers") or notes["replayed_as"] != base_snapshot.number
    )
    if notes["has_other_writers"] or (
        last_marker is not None and min_new_seq < last_marker
    ):
        change = _compute_replay_change(
            store, base_snapshot, journal.read(prev_journal), full_log, notes
        )
    else:
        latest_commits = checkpoint(
            changelog.get_latest_commits(_after(full_log, last_marker), key)
        )
        docs = changelog.get_added_docs(
            changelog.get_entries_by_seq(_after(full_log, last_marker), latest_commits),
            collection,
        )
        change = prepare_upsert(collection, latest_commits.select(key), docs)

    staged = stage_change(store, base_snapshot, change)
    notes["last_marker"] = max(
        (seq for seq in (last_marker, new_marker) if seq is not None), default=None
    )
    # The collection's commit records the snapshot numbers of its side tables, which keeps them consistent with it.
    notes |= {
        _JOURNAL: journal.commit(staged_journal).number,
        "replayed_as": base_snapshot.number + 1,
    }
    return store.commit(staged, **notes)


def get_pending_changes(
    store: StoredTable, snapshot: Snapshot | None = None
) -> DataFrame:
    """Return the changes that :func:`replay_log` has journaled after the last commit or rollback marker."""
    snapshot = snapshot or store.snapshot()
    journal = store.beside(_JOURNAL)
    log = _after(
        journal.read(journal.snapshot(snapshot.notes[_JOURNAL])),
        snapshot.notes["last_marker"],
    )
    return changelog.changes(log, snapshot.roles["key"]).dropDuplicates(["seq"])


def run_add_delete_cycle(
    store: StoredTable, docs: DataFrame, query: Query
) -> DataFrame:
    """Add ``docs`` and commit, then delete by ``query`` and commit, searching the stored collection each time.

    Returns ``num_docs`` and the query's ``num_found`` for each ``stage``: ``before``, ``added`` and ``deleted``.
    """

    def count_docs(stage: str) -> DataFrame:
        collection = store.open()
        counts = [
            count("*").alias("num_docs"),
            count_if(query.condition(collection)).alias("num_found"),
        ]
        return collection.docs.agg(lit(stage).alias("stage"), *counts)

    stage_counts = [count_docs("before")]
    for stage, update in (
        ("added", Update(adds=docs)),
        ("deleted", Update(delete_queries=[query])),
    ):
        commit_update(store, update)
        stage_counts.append(count_docs(stage))
    return reduce(DataFrame.unionByName, stage_counts)


def _compute_replay_change(
    store: StoredTable,
    base_snapshot: Snapshot,
    prev_log: DataFrame,
    log: DataFrame,
    notes: dict,
) -> ChangeSet:
    """Compute the change set between the committed state of ``prev_log`` and that of the full ``log``.

    When the log overwrites another job's write, the ``displaced`` table records the commit that still contains that
    write and the log entry that preceded it. A rollback never reverts past that commit.
    """
    collection = store.open(base_snapshot)
    displaced = store.beside(_DISPLACED)
    key, seq = collection.key, col("seq")
    commit_diff = checkpoint(
        _with_ownership_flag(
            changelog.diff_latest_commits(prev_log, log, key), collection
        )
    )
    is_rollback = col("earlier_seq").isNotNull() & ~holds(seq > col("earlier_seq"))
    overwritten = commit_diff.where(~is_rollback & ~col("_is_own"))
    entries = overwritten.select(
        key,
        lit(base_snapshot.number).alias("commit"),
        col("earlier_seq").alias("followed"),
    )
    displaced_snapshot = displaced.commit(
        displaced.stage(entries, displaced.resumed(notes.get(_DISPLACED)))
    )
    notes[_DISPLACED] = displaced_snapshot.number

    latest_displaced = (
        displaced.read(displaced_snapshot)
        .groupBy(key)
        .agg(F.max(struct("commit", "followed")).alias("_work"))
    )
    is_restored = seq.isNull() | (is_rollback & holds(seq <= col("_work.followed")))
    source_commit = when(
        is_restored, coalesce("_work.commit", lit(notes["replayed_onto"]))
    ).alias("_source")
    to_apply = commit_diff.where(~is_rollback | col("_is_own")).join(
        latest_displaced, key, "left"
    )
    to_apply = checkpoint(to_apply.select(key, seq, source_commit))

    docs = changelog.get_added_docs(
        changelog.get_entries_by_seq(log, to_apply.where(isnull("_source"))), collection
    )
    for (commit_number,) in to_apply.select("_source").dropna().distinct().collect():
        keys = to_apply.where(col("_source") == commit_number).select(key)
        restored = any_of_table(
            store.open(store.snapshot(commit_number)), key, keys
        ).docs
        docs = restored.unionByName(docs, allowMissingColumns=True)
    return prepare_upsert(collection, to_apply.select(key), docs)


def _with_ownership_flag(commit_diff: DataFrame, collection: Collection) -> DataFrame:
    """Add ``_is_own``, which is true if the key's stored state still matches its previously applied log entry."""
    key = collection.key
    commit_diff = checkpoint(commit_diff)
    docs_by_key = any_of_table(collection, key, commit_diff.select(key)).docs.groupBy(
        key
    )
    stored_state = docs_by_key.agg(
        count("*").alias("_copies"), F.max(collection.version()).alias("_version")
    )
    is_own_add = (col("_copies") == 1) & (col("_version") == col("earlier_seq"))
    is_own_delete = isnull("_copies") & (col("earlier_op") == changelog.DELETE)
    return commit_diff.join(stored_state, key, "left").withColumn(
        "_is_own", holds(is_own_add | is_own_delete)
    )


def _after(log: DataFrame, seq: int | None) -> DataFrame:
    return log if seq is None else log.where(col("seq") > seq)
