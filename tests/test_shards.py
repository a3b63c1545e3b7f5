"""Test routing, updates and compaction of sharded collections."""

from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, when

from facetframe import Collection, StoredTable, Update, field
from facetframe.jobs.shards import (
    ShardStatus,
    ShardUpdateError,
    compact,
    find_by_key,
    update_shards,
    write_routed,
)
from facetframe.jobs.updates import commit_update
from facetframe.operators.joins import LookupTable, any_of_table
from facetframe.queries.updates import update_sharded_collection, write_sharded
from tests.compare import (
    assert_rows_equal,
    get_physical_plan,
    read_records,
    collect_sorted_rows,
    measure_shuffle_rows,
)
from tests.faults import stopped_at_commit

LOG_SCHEMA = "seq bigint, op string, id string, n int"


@pytest.fixture
def sharded(spark, store):
    rows = [("a", "s1", 1), ("b", "s1", 2), ("c", "s2", 3), ("d", "s3", 0)]
    store.create(
        Collection(spark.createDataFrame(rows, "id string, shard string, n int")),
        by_shard=True,
    )
    return store


def corrupt_other_shards(store, shard):
    """Corrupt the files of all other shards so that reading them fails."""
    for uri in store.read().inputFiles():
        if f"/shard={shard}/" not in uri:
            Path(unquote(urlparse(uri).path)).write_bytes(b"spoiled by the test")


def test_shard_filter_prunes_other_shards(sharded):
    assert sharded.open().in_shards([]).docs.count() == 4
    corrupt_other_shards(sharded, "s2")
    assert_rows_equal(sharded.open().in_shards(["s2", "s9"]).docs, [("c", "s2", 3)])


def test_routing_is_balanced_and_key_lookup_reads_one_shard(spark, store):
    write_routed(store, Collection(spark.range(5000).toDF("number"), key="number"), 16)
    shard_by_key = dict(store.read().collect())
    shard_sizes = Counter(shard_by_key.values())
    assert set(shard_sizes) == {f"shard{number}" for number in range(1, 17)}
    assert (
        5000 / 32 < min(shard_sizes.values()) and max(shard_sizes.values()) < 5000 / 8
    )

    corrupt_other_shards(store, shard_by_key[77])
    assert_rows_equal(find_by_key(store, 77), [(77, shard_by_key[77])])


def test_routing_preserves_rows_and_depends_only_on_key(spark, data_dir, store):
    written = write_sharded(spark, data_dir)
    archive = read_records(data_dir, "archived_messages")
    assert_rows_equal(
        written.drop("shard"),
        [(row["id"], row["doc_version"], row["title"]) for row in archive],
    )

    write_routed(store, Collection(written.select("id").distinct()), 16)
    assert set(collect_sorted_rows(written.select("id", "shard"))) == set(
        collect_sorted_rows(store.read())
    )


def test_file_count_is_independent_of_input_partitions(spark, store):
    snapshot = write_routed(
        store, Collection(spark.range(0, 5000, numPartitions=20)), 16
    )
    assert set(store.file_counts(snapshot).values()) == {1}


def test_join_on_key_does_not_shuffle_bucketed_collection(
    spark, tmp_path, no_broadcasts
):
    store = StoredTable(spark, str(tmp_path / "it's a table"))
    write_routed(
        store,
        Collection(spark.range(3_000).withColumn("kind", lit("old"))),
        2,
        bucket_count=3,
    )
    commit_update(
        store,
        Update(spark.sql("SELECT 30L AS id, 'new' AS kind"), spark.sql("SELECT 60")),
    )
    join_keys = spark.range(0, 6_000, 30)
    expected = [
        (key, "new" if key == 30 else "old") for key in range(0, 3_000, 30) if key != 60
    ]

    for joined in (
        LookupTable(join_keys, ["id"]).join(store.read()),
        any_of_table(store.open(), "id", join_keys).docs,
    ):
        assert measure_shuffle_rows(joined) == [200]
        assert_rows_equal(joined.select("id", "kind"), expected)

    compacted = compact(store)
    assert (
        store.file_counts(compacted) == {"shard1": 3, "shard2": 3}
        and compact(store) == compacted
    )
    assert "Exchange" not in get_physical_plan(store.read().groupBy("id").count())
    assert_rows_equal(find_by_key(store, 30).select("kind"), [("new",)])


def test_routing_rejects_null_key(spark, store):
    with pytest.raises(Exception, match="a document has no id"):
        write_routed(
            store, Collection(spark.createDataFrame([("a",), (None,)], "id string")), 2
        )
    assert not store.exists()


def test_sharded_update_recovers_from_interrupted_commit(spark, data_dir, tmp_path):
    docs = {
        doc["id"]: (doc["doc_version"], doc["severity"])
        for doc in read_records(data_dir, "messages")
    }
    shard_by_key = {
        doc["id"]: doc["shard"] for doc in read_records(data_dir, "messages")
    }
    for change in sorted(
        read_records(data_dir, "change_log"), key=lambda row: row["seq"]
    ):
        if change["op"] == "add" and change["id"] is not None:
            docs[change["id"]] = (change["seq"], change["severity"])
        elif change["op"] == "delete":
            docs.pop(change["id"], None)

    with stopped_at_commit(2):
        update_sharded_collection(spark, data_dir, str(tmp_path))
    result = update_sharded_collection(spark, data_dir, str(tmp_path))

    assert_rows_equal(
        result.drop("shard"),
        [
            (key, *doc, shard_by_key.get(key))
            for key, doc in docs.items()
            if doc[1] != 0
        ],
    )
    for old_shard, new_shard in (
        result.select("old_shard", "shard").distinct().collect()
    ):
        assert new_shard == old_shard or (
            old_shard is None and new_shard in shard_by_key.values()
        )


def test_update_reports_status_per_shard_and_skips_unchanged_shards(spark, sharded):
    original_folders = sharded.snapshot().only_shards(["s2"]).folders
    change_log = spark.createDataFrame(
        [(1, "delete", "a", None), (2, "add", "a", 5), (3, "delete", "b", None)],
        LOG_SCHEMA,
    )

    report = update_shards(sharded, change_log, [field("n").matches(0)])

    statuses = [
        ("s1", "ok", 2, 1, 1),
        ("s2", "unchanged", 0, 0, 1),
        ("s3", "ok", 1, 0, 0),
    ]
    assert report.shards == tuple(ShardStatus(*status) for status in statuses)
    assert report.status == sharded.snapshot().notes["last_update"]["status"] == "ok"
    assert sharded.snapshot().only_shards(["s2"]).folders == original_folders
    assert_rows_equal(sharded.read(), [("a", "s1", 5, 2), ("c", "s2", 3, None)])


def test_single_shard_failure_aborts_update(spark, sharded, monkeypatch):
    stage = StoredTable.stage
    monkeypatch.setattr(
        StoredTable,
        "stage",
        lambda table, df, base: stage(table, df.where("shard != 's2'"), base),
    )
    with pytest.raises(ShardUpdateError, match="s2") as exc_info:
        update_shards(
            sharded,
            spark.createDataFrame([(1, "add", "a", 5), (2, "add", "c", 5)], LOG_SCHEMA),
        )
    assert [shard.status for shard in exc_info.value.report.shards] == [
        "ok",
        "failed",
        "unchanged",
    ]
    assert sharded.snapshot().number == 1


def test_insert_into_empty_collection_creates_shard(spark, store):
    store.create(
        Collection(spark.createDataFrame([], "id string, shard string")), by_shard=True
    )
    update_shards(
        store,
        spark.createDataFrame([(1, "add", "a", 5)], LOG_SCHEMA),
        [field("n").matches(0)],
    )
    assert_rows_equal(store.read(), [("a", "shard1", 1, 5)])


@pytest.mark.parametrize("max_files", [1, 3])
def test_compaction_preserves_rows_and_previous_snapshot(spark, store, max_files):
    docs = spark.range(0, 400, numPartitions=4).withColumn(
        "shard", when(col("id") < 5, "small").otherwise("large")
    )
    store.create_empty(Collection(docs), by_shard=True)
    store.append(docs)
    fragmented = store.append(docs.where("shard = 'large'"))
    expected = store.read().collect()

    compacted = compact(store, max_files)

    assert store.file_counts(fragmented) == {"large": 8, "small": 1}
    assert store.file_counts(compacted) == {"large": max_files, "small": 1}
    assert_rows_equal(store.read(), expected)
    assert_rows_equal(store.read(fragmented), expected)
    assert compact(store, max_files).number == compacted.number


def test_compaction_to_target_size_splits_only_large_shards_and_sorts(spark, store):
    docs = spark.range(0, 8000, numPartitions=8).select(md5(F.hex("id")).alias("id"))
    docs = docs.withColumn("shard", when(col("id") < "02", "small").otherwise("large"))
    store.create_empty(Collection(docs), by_shard=True)
    large_bytes = store.size(store.append(docs).only_shards(["large"]))

    assert store.file_counts(
        compact(store, file_bytes=large_bytes // 3 + 1, sort=True)
    ) == {"large": 3, "small": 1}
    keys = [row["id"] for row in store.read().where("shard = 'small'").collect()]
    assert keys == sorted(keys) and store.read().count() == 8000


@pytest.mark.parametrize("sort", [False, True])
def test_single_file_compaction_avoids_shuffle_for_any_shard_name(spark, store, sort):
    shard_names = ["", "a/b", "50%2F", "x=y z", "[*]", "réseau", "007"]
    sc = spark.sparkContext
    rows = [
        (key % 50 or None, shard_names[key % len(shard_names)]) for key in range(140)
    ]
    docs = spark.createDataFrame(rows, "id int, shard string")
    store.create_empty(Collection(docs), by_shard=True)
    store.append(docs)

    sc.setLocalProperty("spark.jobGroup.id", store.path)
    try:
        compacted = compact(store, sort=sort)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    assert (
        store.file_counts(compacted) == dict.fromkeys(shard_names, 1)
        and compact(store) == compacted
    )
    assert_rows_equal(store.read(), rows)
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(store.path)
    )
    assert {len(job.stageIds) for job in jobs} == {1}
