"""Tests that every update job assigns added documents to shards and rewrites only the affected shards and files."""

import pytest
from pyspark.sql.functions import col, concat, lit, when
from pyspark.sql import types as T

from facetframe import EVERYTHING, Collection, StoredTable, Update, field
from facetframe.jobs.migration import move_by_query
from facetframe.jobs.shards import compact, find_by_key, update_shards, write_routed
from facetframe.jobs.updates import commit_update, replay_log
from facetframe.sources.store import collect_data_files
from tests.compare import assert_rows_equal
from tests.faults import unreadable

ADDED_IDS = ["0", "new", "newer"]


def by_update(spark, store):
    commit_update(
        store, Update(spark.createDataFrame([(key,) for key in ADDED_IDS], "id string"))
    )


def by_log(spark, store):
    rows = [
        *((seq, "add", key) for seq, key in enumerate(ADDED_IDS)),
        (9, "commit", None),
    ]
    replay_log(store, spark.createDataFrame(rows, "seq bigint, op string, id string"))


def by_move(spark, store):
    source = store.beside("source")
    source.create(
        Collection(spark.createDataFrame([(key,) for key in ADDED_IDS], "id string"))
    )
    move_by_query(source, store, EVERYTHING)


@pytest.fixture
def docs(spark):
    shard = concat(lit("shard"), col("id") % 4 + 1).alias("shard")
    return Collection(
        spark.range(40).select(
            col("id").cast("string"), shard, lit("old").alias("device")
        )
    )


@pytest.mark.parametrize("is_routed", [False, True])
@pytest.mark.parametrize("add", [by_update, by_log, by_move])
def test_assigns_shard_to_adds_without_shard_column(spark, store, docs, add, is_routed):
    snapshot_before = (
        write_routed(store, docs, 4) if is_routed else store.create(docs, by_shard=True)
    )
    original_shard = find_by_key(store, "0").first()["shard"]

    add(spark, store)

    assert snapshot_before.without(store.snapshot()).shards() == [original_shard]
    lookup_results = [find_by_key(store, key).collect() for key in ADDED_IDS]
    assert [[row["device"] for row in rows] for rows in lookup_results] == [
        [None]
    ] * len(ADDED_IDS)
    assert (
        lookup_results[0][0]["shard"] == original_shard and store.read().count() == 42
    )


def test_routed_collection_overrides_explicit_shard_on_add(spark, store, docs):
    write_routed(store, docs, 4)
    commit_update(store, Update(spark.sql("SELECT 'new' AS id, 'elsewhere' AS shard")))
    store.append(spark.sql("SELECT 'newer' AS id, 'elsewhere' AS shard"))
    assert [find_by_key(store, key).count() for key in ("new", "newer")] == [1, 1]


def test_move_appends_to_target_and_rewrites_only_affected_source_shards(store, docs):
    archive = store.beside("archive")
    archive_snapshot = archive.create(docs.where(field("id").matches("1")))
    source_snapshot = store.create(docs, by_shard=True)

    move_by_query(store, archive, field("id").matches("0"))

    assert (
        source_snapshot.without(store.snapshot()).shards() == ["shard1"]
        and not archive_snapshot.without(archive.snapshot()).folders
    )
    assert_rows_equal(archive.read().select("id"), [("0",), ("1",)])


def list_stored_files(store, snapshot=None):
    return set(collect_data_files(store.read(snapshot, located=True)))


@pytest.fixture(params=["own", "sharded", "adopted", "adopted from a table"])
def many_files(request, spark, tmp_path):
    store = StoredTable(spark, str(tmp_path / "a table %41"))
    shard = when(col("id") % 2 == 0, "a/b=c %41").otherwise("x,{y}*").alias("shard")
    collection = Collection(
        spark.range(0, 40, 1, 4).select(col("id").cast("string"), shard)
    )
    if request.param == "adopted":
        collection.docs.write.parquet(str(tmp_path / "some é files"))
        store.adopt(collection, str(tmp_path / "some é files"))
    elif request.param == "adopted from a table":
        source_table = StoredTable(spark, str(tmp_path / "other"))
        store.adopt(
            collection,
            f"{source_table.path}/{source_table.create(collection).folders[0]}",
        )
    else:
        store.create_empty(collection, by_shard=request.param == "sharded")
        store.append(collection.docs)
    return store


def test_deleting_one_id_rewrites_one_file(spark, many_files):
    store = many_files
    snapshot_before = many_files.snapshot()
    files_before = list_stored_files(many_files)

    snapshot_after = commit_update(store, Update(delete_ids=spark.sql("SELECT '7'")))

    (retired_file,), (new_file,) = (
        files_before - list_stored_files(store),
        list_stored_files(store) - files_before,
    )
    assert (
        len(files_before) >= 4
        and store.size(snapshot_after)
        == store.size(snapshot_before) - retired_file.size + new_file.size
    )
    with unreadable(store.read(snapshot_before, [retired_file]).inputFiles()):
        assert_rows_equal(
            store.read().select("id"), [(str(key),) for key in range(40) if key != 7]
        )
    assert store.read(snapshot_before).count() == 40

    final_snapshot = commit_update(
        store, Update(delete_queries=[field("id").differs_from("8")])
    )
    assert not final_snapshot.retired and not set(final_snapshot.folders) & set(
        snapshot_before.folders
    )
    assert_rows_equal(store.read().select("id"), [("8",)])


@pytest.mark.parametrize("many_files", ["sharded"], indirect=True)
def test_shard_update_rewrites_one_file_and_compaction_excludes_retired_file(
    spark, many_files
):
    files_before = list_stored_files(many_files)
    update_shards(many_files, spark.sql("SELECT 1L AS seq, 'delete' AS op, '7' AS id"))
    assert len(files_before - list_stored_files(many_files)) == 1
    assert set(many_files.file_counts(many_files.snapshot()).values()) == {4}
    assert not compact(many_files).retired and many_files.read().count() == 39
