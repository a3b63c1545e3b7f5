"""Tests for search hit exports and cursor-paginated exports of a full result set."""

import pytest
from pyspark.sql.functions import col, lit, nullif, signum

from facetframe import Collection, InvalidRequest, SearchRequest, desc, field, search
from facetframe.jobs.exports import export_hits, export_pages
from tests.compare import assert_rows_equal
from tests.faults import stopped_at_commit


@pytest.fixture
def numbers(spark):
    return Collection(
        spark.range(25).withColumn("level", nullif(col("id") % 3, lit(0)))
    )


def test_export_is_atomic_and_idempotent(numbers, store):
    request = SearchRequest(field("level").matches(1), fields=["id"], rows=None)
    with stopped_at_commit(1):
        export_hits(numbers, request, store)
    assert not store.exists()

    for _ in range(2):
        assert export_hits(numbers, request, store).notes == {
            "num_found": 8,
            "start": 0,
            "complete": True,
        }
        assert_rows_equal(store.read(), [(key,) for key in range(1, 25, 3)])


@pytest.mark.parametrize(
    ("options", "count"), [({}, 25), ({"sort": [desc("id")]}, 25), ({"rows": 10}, 10)]
)
def test_export_includes_all_hits_unless_page_size_is_set(
    numbers, store, options, count
):
    export_hits(numbers, SearchRequest(**options), store)
    assert store.read().count() == count


def test_exported_page_records_total_hit_count(numbers, store):
    snapshot = export_hits(
        numbers,
        SearchRequest(fields=["id"], sort=[desc("id")], start=23, rows=None),
        store,
    )
    assert (snapshot.notes["num_found"], snapshot.notes["start"]) == (25, 23)
    assert_rows_equal(store.read(), [(24, 1), (25, 0)])


@pytest.mark.parametrize("keys_repeat", [False, True])
def test_paginated_export_resumes_from_each_saved_cursor(numbers, store, keys_repeat):
    if keys_repeat:
        tied_columns = {
            "id": lit(1),
            "doc_version": lit(1),
            "level": signum("id"),
            "other": col("id") % 4,
        }
        numbers = Collection(numbers.docs.withColumns(tied_columns), unique_key=False)
    request = SearchRequest(sort=[desc("level")], rows=10)
    cursors = export_pages(numbers, request, store).orderBy("page_no").collect()
    assert [row["doc_count"] for row in cursors] == [10, 10, 5]

    for page_no, row in enumerate(cursors, start=1):
        resume_request = request.change(cursor=row["cursor"])
        sink = store.beside(f"after{page_no}")
        assert_rows_equal(
            export_pages(numbers, resume_request, sink, first_page=page_no + 1),
            cursors[page_no:],
        )
        assert_rows_equal(
            sink.read().drop("pos"),
            store.read().where(col("page_no") > page_no).drop("pos").collect(),
        )
        next_page_df = store.read().where(col("page_no") == page_no + 1)
        assert_rows_equal(
            search(numbers, resume_request).page.select("id"),
            next_page_df.select("id").collect(),
        )


def test_paginated_export_rejects_start_offset(numbers, store):
    with pytest.raises(InvalidRequest, match="cannot be combined with a cursor"):
        export_pages(numbers, SearchRequest(sort=[desc("level")], start=0), store)
