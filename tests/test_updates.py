"""Tests for stored collection updates, change log replay and migrations, including recovery from interrupted runs."""

import pytest
from pyspark.sql.functions import dayofmonth, lit

from facetframe import (
    EMPTY,
    EVERYTHING,
    Collection,
    InvalidRequest,
    Update,
    UpdateFailed,
    default_field,
    field,
)
from facetframe.jobs.migration import reindex
from facetframe.jobs.updates import (
    commit_update,
    get_pending_changes,
    replay_log,
    run_add_delete_cycle,
)
from facetframe.operators.changelog import resolve_change_outcomes
from facetframe.operators.updates import apply_update
from facetframe.queries import federation, updates
from facetframe.queries.tables import (
    change_log,
    get_or_init_messages_table,
    table,
    drop_delivery_timestamps,
)
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.faults import stopped_at_commit

DOCS_SCHEMA = "id string, doc_version bigint, title string"
LOG_SCHEMA = "seq bigint, op string, id string, title string"


@pytest.fixture
def stored(spark, store):
    docs = spark.createDataFrame([("a", 9, "old"), ("b", None, "old")], DOCS_SCHEMA)
    store.create(Collection(docs, default_fields=["title"]))
    return store


def test_batch_applies_adds_then_id_deletes_then_query_deletes(spark):
    empty_collection = Collection(spark.range(0), default_fields=["id"])
    delete_query = default_field().matches(1) | field("id").matches(2)
    update = Update(
        adds=spark.range(5),
        delete_ids=spark.createDataFrame([("3",), ("4",)]),
        delete_queries=[delete_query],
    )
    assert_rows_equal(apply_update(empty_collection, update).docs.select("id"), [(0,)])


@pytest.mark.parametrize("query", [None, EMPTY, field("id").any_of([]), ~EMPTY])
def test_rejects_empty_delete_query(query):
    with pytest.raises(InvalidRequest, match="delete query is empty"):
        Update(delete_queries=[field("id").matches("a"), query])


def test_delete_all_requires_explicit_query(stored):
    commit_update(stored, Update())
    assert stored.read().count() == 2
    commit_update(stored, Update(delete_queries=[EVERYTHING]))
    assert stored.read().isEmpty()


@pytest.mark.parametrize("overwrite", [True, False])
def test_update_fails_on_null_key(spark, stored, overwrite):
    with pytest.raises(Exception, match="a document has no id"):
        commit_update(
            stored,
            Update(
                spark.createDataFrame([(None, 1, "new")], DOCS_SCHEMA),
                overwrite=overwrite,
            ),
        )
    assert stored.snapshot().number == 1


def test_upsert_replaces_all_appended_duplicates(spark, stored):
    commit_update(
        stored,
        Update(spark.createDataFrame([("a", 1, "copy")], DOCS_SCHEMA), overwrite=False),
    )
    assert stored.read().count() == 3 and not stored.open().unique_key
    commit_update(
        stored,
        Update(
            spark.createDataFrame(
                [("a", None, "unversioned"), ("a", 2, None)], DOCS_SCHEMA
            )
        ),
    )
    assert_rows_equal(stored.read(), [("a", 2, None), ("b", None, "old")])


def test_inserts_and_unmatched_deletes_do_not_rewrite_files(spark, stored):
    old_files = set(stored.read().inputFiles())
    adds = spark.createDataFrame([("c", 1, "new"), ("d", 1, "doomed")], DOCS_SCHEMA)
    commit_update(
        stored,
        Update(adds, spark.sql("SELECT 'unknown'"), [field("title").matches("doomed")]),
    )
    assert old_files < set(stored.read().inputFiles())
    assert_rows_equal(stored.read().select("id"), [("a",), ("b",), ("c",)])


def test_rewrites_only_shards_with_removed_documents(spark, store):
    docs = spark.createDataFrame(
        [("a", "s1"), ("b", "s1"), ("c", "s2"), ("d", "s3")], "id string, shard string"
    )
    unchanged_folders = (
        store.create(Collection(docs), by_shard=True).only_shards(["s2"]).folders
    )
    moved_docs = spark.sql("SELECT 'a' AS id, 's2' AS shard")
    assert (
        commit_update(
            store, Update(moved_docs, delete_queries=[field("id").matches("d")])
        ).folders[:1]
        == unchanged_folders
    )
    assert_rows_equal(
        store.read().select("id", "shard"), [("a", "s2"), ("b", "s1"), ("c", "s2")]
    )


def test_add_delete_cycle_reports_counts_per_step(spark, stored):
    counts = run_add_delete_cycle(
        stored,
        spark.sql("SELECT 'c' AS id, 'probe' AS title"),
        default_field().matches("probe"),
    )
    assert_rows_equal(counts, [("before", 2, 0), ("added", 3, 1), ("deleted", 2, 0)])


def test_pending_changes_carry_over_to_next_run(spark, stored):
    first_batch = [
        (1, "add", "a", "one"),
        (2, "commit", None, None),
        (3, "delete", "b", None),
        (4, "add", "c", "four"),
    ]
    for _ in range(2):
        assert (
            replay_log(stored, spark.createDataFrame(first_batch, LOG_SCHEMA)).notes[
                "last_marker"
            ]
            == 2
        )
        assert_rows_equal(stored.read(), [("a", 1, "one"), ("b", None, "old")])
        assert_rows_equal(get_pending_changes(stored), first_batch[2:])

    second_batch = [
        (5, "commit", None, None),
        (6, "delete", "a", None),
        (7, "rollback", None, None),
    ]
    second_batch_df = spark.createDataFrame(second_batch, LOG_SCHEMA)
    with stopped_at_commit(2):
        replay_log(stored, second_batch_df)
    assert replay_log(stored, second_batch_df).notes["last_marker"] == 7
    assert_rows_equal(stored.read(), [("a", 1, "one"), ("c", 4, "four")])
    assert get_pending_changes(stored).isEmpty()


def test_replay_with_late_arriving_rows_matches_single_run(spark, odd_dir, tmp_path):
    store = get_or_init_messages_table(spark, odd_dir, str(tmp_path))
    replay_log(
        store,
        drop_delivery_timestamps(
            table(spark, odd_dir, "change_log").where(dayofmonth("arrived_at") < 3)
        ),
    )
    assert_matches_sql(
        updates.committed_state(spark, odd_dir, str(tmp_path)),
        updates.COMMITTED_STATE_SQL,
        odd_dir,
    )
    final_snapshot = store.snapshot()
    assert replay_log(store, change_log(spark, odd_dir)) == final_snapshot


def test_late_rollback_restores_stored_documents(spark, stored):
    changes = [
        (1, "add", "a", "one"),
        (2, "delete", "b", None),
        (3, "add", "c", "three"),
        (9, "commit", None, None),
    ]
    replay_log(stored, spark.createDataFrame(changes, LOG_SCHEMA))
    assert (
        replay_log(
            stored, spark.createDataFrame([(5, "rollback", None, None)], LOG_SCHEMA)
        ).notes["last_marker"]
        == 9
    )
    assert_rows_equal(stored.read(), [("a", 9, "old"), ("b", None, "old")])


def replay_changes(store, *rows):
    replay_log(
        store,
        store.spark.createDataFrame(
            [(*row, None, None)[:4] for row in rows], LOG_SCHEMA
        ),
    )


def test_late_rollback_preserves_later_writes_from_other_jobs(spark, stored):
    replay_changes(
        stored,
        (1, "add", "a"),
        (2, "delete", "b"),
        (3, "add", "c"),
        (4, "add", "d"),
        (9, "commit"),
    )
    other_job_docs = spark.createDataFrame(
        [("b", 99, "other"), ("c", 99, "other")], DOCS_SCHEMA
    )
    commit_update(stored, Update(other_job_docs, spark.sql("SELECT 'a'")))
    replay_changes(stored, (5, "rollback"))
    assert_rows_equal(stored.read(), [("b", 99, "other"), ("c", 99, "other")])


def test_late_rollback_restores_earlier_writes_from_other_jobs(spark, stored):
    replay_changes(
        stored, (1, "add", "a", "one"), (2, "add", "c", "two"), (3, "commit")
    )
    commit_update(
        stored,
        Update(
            spark.createDataFrame([("a", 99, "other")], DOCS_SCHEMA),
            spark.sql("SELECT 'b'"),
        ),
    )
    replay_changes(
        stored, (4, "add", "a"), (5, "add", "b"), (6, "delete", "c"), (9, "commit")
    )
    assert_rows_equal(stored.read(), [("a", 4, None), ("b", 5, None)])
    replay_changes(stored, (7, "rollback"))
    assert_rows_equal(stored.read(), [("a", 99, "other"), ("c", 2, "two")])


def test_log_without_markers_only_evolves_schema(spark, stored):
    log = spark.createDataFrame([(1, "add", "a", "one")], LOG_SCHEMA).withColumn(
        "assignee", lit("crew")
    )
    replay_log(stored, log)
    assert_rows_equal(stored.read(), [("a", 9, "old", None), ("b", None, "old", None)])
    assert_rows_equal(
        resolve_change_outcomes(log, "id"), [(1, "add", "a", "pending", None)]
    )
    assert resolve_change_outcomes(log.limit(0), "id").isEmpty()


def test_reindex_does_not_commit_with_missing_or_duplicate_keys(stored):
    target = stored.beside("new")
    for transform in (
        lambda docs: docs.where("id = 'a'"),
        lambda docs: docs.union(docs),
    ):
        with pytest.raises(UpdateFailed, match="keys are missing"):
            reindex(stored.open(), target, transform)
    assert not target.exists()


@pytest.mark.parametrize(
    ("job", "sql", "commit"),
    [
        (updates.update_batch, updates.UPDATE_BATCH_SQL, 2),
        (updates.append_docs, updates.APPEND_DOCS_SQL, 2),
        (federation.reindex_collection, federation.REINDEX_COLLECTION_SQL, 1),
        (federation.archive_by_query, federation.ARCHIVE_BY_QUERY_SQL, 4),
    ],
    ids=["update", "append", "reindex", "archive"],
)
def test_job_rerun_is_idempotent_after_interruption_and_completion(
    spark, odd_dir, tmp_path, job, sql, commit
):
    with stopped_at_commit(commit):
        job(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(job(spark, odd_dir, str(tmp_path)), sql, odd_dir)
