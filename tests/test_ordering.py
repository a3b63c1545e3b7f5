"""Tests for sorting, cursor pagination and distributed row numbering."""

import json
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    least,
    lit,
    md5,
    spark_partition_id,
    when,
)

from facetframe import (
    BEGIN,
    Collection,
    InvalidRequest,
    SearchRequest,
    StoredTable,
    asc,
    desc,
    search,
)
from facetframe.operators import ranking, selection
from facetframe.operators.federation import union
from facetframe.plans.ordering import Order, Sort
from facetframe.queries.paging import page_cursor
from tests.brute_force import sort_docs
from tests.compare import assert_rows_equal, get_physical_plan

VALUES = {
    "word string": ["", "a", "ab", "a\x00", "Z", "Ａ", "𠀋", '"'],
    "whole bigint": [-(2**63), -1, 0, 2**63 - 1],
    "real double": [float("nan"), float("-inf"), 0.1, 0.1 + 1e-16, 1e300],
    "flag boolean": [True, False],
    "price decimal(5,2)": [Decimal("-1.50"), Decimal("2.25")],
    "day date": [date(1969, 1, 1), date(2024, 2, 29)],
    "plain timestamp_ntz": [
        datetime(1969, 1, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 3, 0, 0, 1),
    ],
    # The last two have the same wall-clock time in the session time zone (DST overlap).
    "zoned timestamp": [
        datetime(2024, 11, 3, hour, 30, 0, 7, tzinfo=UTC) for hour in (1, 8, 9)
    ],
}
COLUMN_NAMES = [column.split()[0] for column in VALUES]


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(1)
    return [
        {"id": key}
        | {
            name: rng.choice([None, *values])
            for name, values in zip(COLUMN_NAMES, VALUES.values())
        }
        for key in range(40)
    ]


@pytest.fixture(scope="module")
def collection(spark, docs):
    return Collection(
        spark.createDataFrame(docs, ", ".join(["id int", *VALUES])).checkpoint()
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("name", COLUMN_NAMES)
def test_sort_columns_sort_key_and_cursors_give_same_order(
    collection, docs, name, descending
):
    expected = [
        doc["id"] for doc in sort_docs(docs, [(name, descending), ("flag", True)])
    ]
    order = Order(collection, [Sort(name, descending), desc("flag")])

    by_columns = (
        collection.docs.orderBy(*order.columns()).select("id", order.cursor()).collect()
    )
    by_key = collection.docs.orderBy(order.key()).select("id").collect()
    remaining_counts = collection.docs.agg(
        *(count_if(order.after(cursor)) for _, cursor in by_columns[::3])
    ).first()

    assert (
        [row["id"] for row in by_columns] == [row["id"] for row in by_key] == expected
    )
    assert list(remaining_counts) == list(range(len(docs) - 1, -1, -3))


def test_cursor_pagination_returns_all_rows_and_ends_with_unchanged_cursor(
    collection, docs
):
    request = SearchRequest(sort=[desc("real"), asc("word")], rows=15, cursor=BEGIN)
    seen_ids = []
    while (response := search(collection, request)).next_cursor != request.cursor:
        seen_ids += [row["id"] for row in response.page.orderBy("pos").collect()]
        request = request.change(cursor=response.next_cursor)
    assert seen_ids == [
        doc["id"] for doc in sort_docs(docs, [("real", True), ("word", False)])
    ]
    assert response.page.isEmpty()


def test_cursor_pagination_over_union_preserves_duplicates(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1)], "id string, doc_version bigint")
    combined = union(
        {"live": Collection(df), "archive": Collection(df.union(df), unique_key=False)}
    )
    request = SearchRequest(sort=[asc("id")], rows=2, cursor=BEGIN)
    seen_rows = []
    while (response := search(combined, request)).next_cursor != request.cursor:
        seen_rows += response.page.drop("pos").collect()
        request = request.change(cursor=response.next_cursor)
    assert_rows_equal(combined.docs, seen_rows)


def test_page_cursor_saves_next_cursor_for_each_page(spark, odd_dir, tmp_path):
    last_hits = {
        row["cursor_name"]: row["id"]
        for row in page_cursor(spark, odd_dir, tmp_path).sort("pos").collect()
    }
    saved_cursors = StoredTable(spark, f"{tmp_path}/next_cursors").snapshot().notes
    assert {
        name: json.loads(cursor)[-1] for name, cursor in saved_cursors.items()
    } == last_hits


def test_version_breaks_ties_between_appended_documents(spark):
    versions_df = spark.createDataFrame(
        [("a", 2), ("a", None), ("a", 1)], "id string, doc_version bigint"
    )
    page_df = search(
        Collection(versions_df, unique_key=False), SearchRequest(sort=[asc("id")])
    ).page
    assert_rows_equal(page_df, [(1, "a", 1), (2, "a", 2), (3, "a", None)])


@pytest.mark.parametrize(
    "cursor", ["abc", "{}", '["1"]', '["1", "2", "3"]', '["x", "2"]', '[1, "2"]']
)
def test_rejects_invalid_cursor(collection, cursor):
    with pytest.raises(InvalidRequest, match="not a cursor"):
        Order(collection, [asc("whole")]).after(cursor)


@pytest.mark.parametrize("value", ["array(1)", "named_struct('a', 1)", "map(1, 1)"])
def test_rejects_sort_on_complex_type(spark, value):
    with pytest.raises(InvalidRequest, match="cannot sort"):
        search(
            Collection(spark.sql(f"SELECT 1 AS id, {value} AS many")),
            SearchRequest(sort=[asc("many")]),
        )


@pytest.mark.parametrize(
    ("start", "size"),
    [(0, 0), (5, 3), (4000, 500), (29_998, 5), (40_000, 1), (29_990, None)],
)
def test_shallow_and_deep_pagination(spark, start, size):
    page_df = ranking.page(spark.range(30_000), [F.desc("id")], start, size)
    assert_rows_equal(
        page_df, [(30_000 - pos, pos) for pos in range(1, 30_001)][start:][:size]
    )


def test_row_numbering_spans_partitions(spark):
    df = spark.range(300_000).withColumn("filler", md5(col("id").cast("string")))
    numbered_df = ranking.number_rows(df, [F.desc("id")])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.where(col("pos") == 300_000 - col("id")).count() == 300_000
    assert ranking.number_rows(df.limit(0), [col("id")]).isEmpty()


def test_duplicate_sort_keys_are_numbered_across_partitions(spark):
    df = spark.range(0, 300_000, numPartitions=8).select(
        lit(1).alias("key"), md5(F.hex("id")).alias("filler")
    )
    numbered_df = ranking.number_rows(df.checkpoint(), [col("key")])
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert_rows_equal(
        numbered_df.agg(F.min("pos"), F.max("pos"), count_distinct("pos")),
        [(1, 300_000, 300_000)],
    )


@pytest.mark.parametrize("limit", [2, 500, 1500, 25_000])
def test_top_n_per_group_with_skewed_groups(spark, limit):
    df = spark.range(0, 9000, numPartitions=3).withColumn(
        "group", when(col("id") < 2, "small")
    )
    top_df = ranking.top_n_per_group(df, ["group"], [F.desc("id")], limit)
    assert_rows_equal(
        top_df,
        [
            (1, "small", 1),
            (0, "small", 2),
            *((9000 - pos, None, pos) for pos in range(1, 8999)[:limit]),
        ],
    )
    assert spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold") == "1000"


def test_large_limit_preserves_scan_parallelism(spark):
    df = spark.range(0, 10**9, numPartitions=100_000).withColumn("group", col("id") % 2)
    assert "Coalesce" not in get_physical_plan(
        ranking.page(df, [F.desc("id")], 0, 10_000)
    )
    assert "Coalesce" not in get_physical_plan(
        ranking.top_n_per_group(df, ["group"], [F.desc("id")], 1000)
    )


def test_row_numbering_within_groups_of_any_size(spark):
    df = spark.range(1000).select(
        (col("id") + 2**62).alias("seq"), least("id", lit(3)).alias("group")
    )
    numbered_df = ranking.with_group_row_number(df, "group", "seq", "no").select(
        "seq", "no"
    )
    assert_rows_equal(
        numbered_df, [(2**62 + index, max(1, index - 2)) for index in range(1000)]
    )


@pytest.mark.parametrize(
    ("start", "deviations"), [(50_000, 5), (199_990, 5), (50_000, -1)]
)
def test_deep_pagination_sorts_only_range_containing_page(
    spark, monkeypatch, start, deviations
):
    """Also check that the page is correct when the estimated bounds are forced to miss it."""
    counts, original = [], ranking.number_rows
    monkeypatch.setattr(
        ranking,
        "number_rows",
        lambda df, *args: counts.append(df.count()) or original(df, *args),
    )
    monkeypatch.setattr(selection, "DEVIATIONS", deviations)
    word = when(col("id") % 10 > 0, (col("id") % 3 * col("id") % 1000).cast("string"))
    request = SearchRequest(fields=["id"], sort=[desc("word")], start=start, rows=25)

    page_df = search(
        Collection(spark.range(200_000).withColumn("word", word)), request
    ).page

    docs = [
        {"id": key, "word": str(key % 3 * key % 1000) if key % 10 else None}
        for key in range(200_000)
    ]
    assert_rows_equal(
        page_df,
        list(enumerate((doc["id"] for doc in sort_docs(docs, [("word", True)])), 1))[
            start:
        ][:25],
    )
    assert sum(counts) < 30_000 if deviations > 0 else counts[-1] == 200_000
