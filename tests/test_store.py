"""Test snapshot isolation, commits and schema evolution of stored tables."""

import pytest
from pyspark.sql.functions import lit

from facetframe import (
    Collection,
    CollectionNotFound,
    InvalidRequest,
    StoredTable,
    Update,
    UpdateFailed,
)
from facetframe.jobs.updates import commit_update
from facetframe.scratch import new_scratch_path, get_scratch_dir
from tests.compare import assert_rows_equal


def test_staged_rows_are_invisible_until_committed(spark, store):
    with pytest.raises(CollectionNotFound):
        store.read()
    store.replace(spark.range(1))
    pre_commit_df = store.read()

    staged = store.stage(spark.range(5, 7), store.snapshot().emptied())
    assert_rows_equal(store.read(), [(0,)])
    store.commit(staged)

    assert_rows_equal(store.read(), [(5,), (6,)])
    assert_rows_equal(pre_commit_df, [(0,)])


def test_commit_on_stale_snapshot_fails(spark, store):
    stale_snapshot = store.stage(spark.range(1), store.snapshot())
    store.replace(spark.range(2))
    with pytest.raises(UpdateFailed, match="another job"):
        store.commit(stale_snapshot)
    assert store.read().count() == 2


def test_snapshot_returns_latest_commit_with_inherited_metadata(store):
    store.note(first=True)
    for version in range(2, 20):
        store.note(last=version)
        assert (store.snapshot().number, store.snapshot().notes) == (
            version,
            {"first": True, "last": version},
        )


def test_append_evolves_schema_without_rewriting_files(spark, store):
    old_files = store.read(store.replace(spark.range(1))).inputFiles()
    store.append(spark.sql("SELECT 'x' AS extra, 1S AS id"))
    assert store.read().dtypes == [("id", "bigint"), ("extra", "string")]
    assert_rows_equal(store.read(), [(0, None), (1, "x")])
    assert set(old_files) < set(store.read().inputFiles())


@pytest.mark.parametrize("value", ["3.7D", "3000000000", "'007'", "array(1)"])
def test_append_rejects_lossy_casts(spark, store, value):
    store.replace(spark.sql("SELECT 1 AS n"))
    store.append(spark.sql("SELECT 2.0D AS n"))
    with pytest.raises(Exception, match="field n .*cannot"):
        store.append(spark.sql(f"SELECT {value} AS n"))
    with pytest.raises(InvalidRequest, match="differ only in case"):
        store.append(spark.sql("SELECT 1 AS N"))
    assert_rows_equal(store.read(), [(1,), (2,)])


def test_schema_evolution_merges_nested_fields_by_name(spark, store):
    def make_doc(key, fields):
        return spark.sql(
            f"SELECT {key} AS id, named_struct({fields}) AS origin, array(origin) AS stops"
        )

    store.create(Collection(make_doc(1, "'region', 'north', 'site', 's1'")))
    store.append(make_doc(2, "'site', 's2', 'region', 'south'"))
    commit_update(store, Update(make_doc(3, "'rack', 7, 'site', 's3'")))
    origins = [("north", "s1", None), ("south", "s2", None), (None, "s3", 7)]
    assert_rows_equal(
        store.read().select("origin", "stops"),
        [(origin, [origin]) for origin in origins],
    )


def test_sharded_table_allows_column_named_write(spark, store):
    store.create(
        Collection(spark.sql("SELECT 1 AS id, 's1' AS shard, 'mine' AS write")),
        by_shard=True,
    )
    assert_rows_equal(store.read(), [(1, "s1", "mine")])


def test_shard_names_and_field_metadata_round_trip(spark, tmp_path):
    store = StoredTable(spark, str(tmp_path / "a folder"))
    rows = [(1, ""), (2, "007"), (3, "a/b=c %41"), (4, "障害"), (5, "x,{y}*")]
    store.create(
        Collection(
            spark.createDataFrame(rows, "key int, shard string"), "key", ["text"]
        ),
        by_shard=True,
    )
    assert_rows_equal(store.read(), rows)
    assert store.snapshot().shards() == sorted(shard for _, shard in rows)
    assert (store.open().key, store.open().text_fields) == ("key", ["text"])


def test_create_rejects_null_shard(spark, store):
    with pytest.raises(Exception, match="a document has no shard"):
        store.create(
            Collection(spark.range(1).withColumn("shard", lit(None).cast("string"))),
            by_shard=True,
        )
    assert not store.exists()


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(spark)
