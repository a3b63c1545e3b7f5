"""Test streaming jobs: visibility after each micro-batch, late data and recovery after an interruption."""

import time
from pathlib import Path

import pytest
from pyspark.sql.functions import col, input_file_name, lit

from facetframe import Collection
from facetframe.queries.tables import table
from facetframe.sources.store import collect_data_files
from facetframe.streaming.live import LiveCollection
from tests.compare import assert_rows_equal
from tests.faults import stopped_at_commit

LOG_SCHEMA = "seq bigint, op string, id string, kind string"


class FileStreamSource:
    """A streaming source backed by a Parquet directory that tests append to."""

    def __init__(self, spark, directory):
        directory.mkdir()
        self._spark, self._path = spark, str(directory)
        self.stream = spark.readStream.schema(LOG_SCHEMA).parquet(self._path)

    def deliver(self, *rows):
        padded = [(*row, None, None)[:4] for row in rows]
        self._spark.createDataFrame(padded, LOG_SCHEMA).coalesce(1).write.parquet(
            self._path, mode="append"
        )


def find_files_without_matches(df, condition):
    matching_files = {
        uri for (uri,) in df.where(condition).select(input_file_name()).collect()
    }
    return set(df.inputFiles()) - matching_files


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def initial(spark):
    docs = [("a", 99, "old"), ("b", None, "old")]
    return Collection(
        spark.createDataFrame(docs, "id string, doc_version bigint, kind string")
    )


@pytest.fixture
def live(spark, tmp_path):
    return LiveCollection(spark, str(tmp_path / "live"))


def test_large_base_is_compacted_incrementally_while_changes_arrive(spark, live):
    docs = spark.range(0, 40, 1, 4).select(
        col("id").cast("string"), lit("old").alias("kind")
    )
    initial_snapshot = live.base.create(Collection(docs))
    initial_files = set(collect_data_files(live.base.read(located=True)))
    expected = dict(docs.collect())

    def merge_changes(*rows):
        live.merge(spark.createDataFrame(rows, LOG_SCHEMA))
        expected.update({key: kind for _, _, key, kind in rows})

    def count_base_files():
        return len(list(Path(live.path, "base").rglob("*.parquet")))

    merge_changes(
        (1, "add", "1", "new"),
        (2, "delete", "11", None),
        (3, "add", "21", "new"),
        (4, "add", "99", "new"),
    )
    live.fold(max_bytes=1)
    merge_changes((5, "add", "11", "back"), (6, "delete", "99", None))
    for _ in range(2):
        file_count = count_base_files()
        live.fold(max_bytes=1)
        assert (
            count_base_files() == file_count + 1
            and live.base.snapshot().number == initial_snapshot.number
        )
    with stopped_at_commit(2):
        live.fold(max_bytes=1)

    assert (
        len(initial_files & set(collect_data_files(live.base.read(located=True)))) == 1
    )
    assert_rows_equal(
        live.base.read().where("kind = 'new' OR id = '11'").select("id"),
        [("1",), ("21",), ("99",)],
    )
    assert_rows_equal(
        live.open().docs.select("id", "kind"),
        [doc for doc in expected.items() if doc[1]],
    )
    while live.changes.snapshot().folders:
        live.fold(max_bytes=live.base.size(initial_snapshot) - 1)
    assert_rows_equal(
        live.base.read().select("id", "kind"),
        [doc for doc in expected.items() if doc[1]],
    )
