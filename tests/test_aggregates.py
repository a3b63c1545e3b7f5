"""Tests for facets, pivots, statistics and their approximate variants."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import array_join, col, lit, when

from facetframe import Collection, FacetOptions, InvalidRequest, field
from facetframe.operators import pivots
from facetframe.operators.facets import facet_counts, multi_select_counts, range_counts
from facetframe.operators.grouping import collapse, count_groups
from facetframe.operators.pivots import pivot_counts
from facetframe.operators.sketches import find_heavy_hitters, estimate_group_counts
from facetframe.operators.stats import unpivot_stats, summarise
from facetframe.queries.facets import facet_top_approx
from facetframe.queries.groups import group_count_approx
from facetframe.queries.statistics import stats_percentiles_approx
from tests.brute_force import tokens
from tests.compare import assert_rows_equal, read_records

DOCS = [
    (1, "a", ["x", "x", "y"], [1, 1], 2**63 - 1),
    (2, "a", ["x", None], None, 2**63 - 1),
    (3, "b", None, [2, None], 2),
    (4, None, ["y"], [], None),
]


@pytest.fixture(scope="module")
def docs(spark):
    schema = "id int, kind string, tags array<string>, codes array<int>, size bigint"
    return Collection(spark.createDataFrame(DOCS, schema).checkpoint())


def test_pivot_supports_mixed_array_and_scalar_fields(docs):
    buckets = pivot_counts(docs, [("tags", "kind", "codes")], limit=None).select(
        array_join("path", "/"), "doc_count"
    )
    assert dict(buckets.collect()) == {
        "x": 2,
        "x/a": 2,
        "x/a/1": 1,
        "y": 2,
        "y/a": 1,
        "y/a/1": 1,
    }


def test_pivot_applies_limit_and_min_count(docs):
    assert_rows_equal(
        pivot_counts(docs, [("tags", "kind", "codes")], 1, 2).select("path"),
        [(["x"],), (["x", "a"],)],
    )


def test_multi_select_facet_allows_empty_filter(docs):
    filters = {"kind": field("kind").any_of([]), "tags": field("tags").matches("y")}
    counts = multi_select_counts(
        docs, field("id").at_most(3), filters, FacetOptions(limit=None, min_count=0)
    )
    assert_rows_equal(
        counts, [("kind", "a", 1), ("kind", "b", 0), ("tags", "x", 2), ("tags", "y", 1)]
    )


def test_range_facet_allows_partial_last_bucket(docs):
    expected = [
        ("range", 1, 2),
        ("range", 3, 1),
        ("before", None, 0),
        ("after", None, 1),
        ("missing", None, 0),
    ]
    assert_rows_equal(range_counts(docs, "id", 1, 4, 2), expected)


def test_ranges_and_facets_use_utc_for_timezone_aware_timestamps(spark):
    timestamp_docs = Collection(
        spark.sql("SELECT 1 AS id, TIMESTAMP '2024-03-10 02:30:00.5Z' AS at")
    )
    hourly_counts = range_counts(
        timestamp_docs,
        "at",
        datetime(2024, 3, 10),
        datetime(2024, 3, 11),
        timedelta(hours=1),
    )
    assert_rows_equal(
        hourly_counts.where("doc_count > 0"), [("range", datetime(2024, 3, 10, 2), 1)]
    )
    assert_rows_equal(
        facet_counts(timestamp_docs, ["at"]), [("at", 1, "2024-03-10T02:30:00Z", 1)]
    )


def test_integer_totals_are_exact_beyond_64_bits(docs):
    assert summarise(docs, ["size"]).first()["size"]["total"] == 2**64


def test_statistics_for_multiple_array_fields_and_mixed_types(docs):
    stats_df = unpivot_stats(summarise(docs, ["tags", "codes", "id"])).drop(
        "sum_of_squares", "mean", "stddev"
    )
    assert_rows_equal(
        stats_df,
        [
            ("tags", "x", "y", 5, 1, None),
            ("codes", "1", "2", 3, 2, 4.0),
            ("id", "1", "4", 4, 0, 10.0),
        ],
    )


def test_statistics_grouped_by_array_field(docs):
    stats_df = unpivot_stats(summarise(docs, ["codes"], by=["tags"])).select(
        "facet_value", "value_count", "missing"
    )
    assert_rows_equal(stats_df, [("x", 2, 1), ("y", 2, 1)])


def test_totals_with_no_matching_documents(docs):
    empty_docs = docs.where(field("id").matches(0))
    assert_rows_equal(count_groups(empty_docs, ["kind"]), [("kind", 0, 0)])
    assert_rows_equal(
        unpivot_stats(summarise(empty_docs, ["size"])),
        [("size", None, None, 0, 0, None, None, None, None)],
    )


def test_rejects_invalid_aggregation_requests(docs):
    for invalid_call in (
        lambda: FacetOptions(limit=-1),
        lambda: pivot_counts(docs, ["kind,tags"]),
        lambda: range_counts(docs, "id", 5, 1, 1),
        lambda: collapse(docs, "tags", []),
        lambda: find_heavy_hitters(docs, ["kind"], share=0.1, error=0.2),
    ):
        with pytest.raises(InvalidRequest):
            invalid_call()


def test_heavy_hitter_counts_are_within_error_bounds(spark, data_dir):
    docs = read_records(data_dir, "messages")
    exact_counts = Counter(
        ("device", doc["device"]) for doc in docs if doc["device"] is not None
    )
    exact_counts.update(
        ("body", word) for doc in docs for word in set(tokens(doc["body"]))
    )

    approx_counts = {
        (name, value): count
        for name, value, count in facet_top_approx(spark, data_dir).collect()
    }

    assert {
        value for value, count in exact_counts.items() if count >= 0.02 * len(docs)
    } <= set(approx_counts)
    assert all(exact_counts[value] >= 0.015 * len(docs) for value in approx_counts)
    assert all(
        0 <= exact_counts[value] - count <= 0.005 * len(docs)
        for value, count in approx_counts.items()
    )


def test_finds_heavy_hitter_that_is_rare_in_most_batches(spark):
    id_col = col("id")
    value_col = when((id_col < 4100) | (id_col % 100 == 0), "spread").otherwise(
        id_col.cast("string")
    )
    docs = Collection(
        spark.range(0, 100_000, numPartitions=10).withColumn("value", value_col)
    )
    [(_, heavy_hitter, count)] = find_heavy_hitters(
        docs, ["value"], share=0.05, error=0.01
    ).collect()
    assert heavy_hitter == "spread" and 5059 - 1000 <= count < 5059


def by_type(data_dir):
    groups = defaultdict(list)
    for doc in read_records(data_dir, "messages"):
        groups[doc["message_type"]].append(doc)
    del groups[None]
    return groups


def test_estimated_group_counts(spark, data_dir):
    groups = by_type(data_dir)
    rows = group_count_approx(spark, data_dir).collect()
    assert {row["message_type"]: row["doc_count"] for row in rows} == {
        name: len(docs) for name, docs in groups.items()
    }
    for row in rows:
        for estimate, name in (
            (row["thread_groups"], "thread_id"),
            (row["device_groups"], "device"),
        ):
            exact_count = len({doc[name] for doc in groups[row["message_type"]]})
            assert estimate >= 1 and estimate == pytest.approx(
                exact_count, rel=0.05, abs=2
            )


def test_estimated_group_counts_at_high_cardinality(spark):
    docs = Collection(spark.range(1_000_000).withColumn("kind", lit("a")))
    assert estimate_group_counts(docs, "kind", {"groups": "id"}).first()[
        "groups"
    ] == pytest.approx(1_000_000, rel=0.03)


def test_estimated_percentiles(spark, data_dir):
    groups = by_type(data_dir)
    durations = {
        name: sorted(
            doc["duration_ms"] for doc in docs if doc["duration_ms"] is not None
        )
        for name, docs in groups.items()
    }
    rows = stats_percentiles_approx(spark, data_dir).collect()
    assert {row["message_type"] for row in rows} == {
        name for name, values in durations.items() if values
    }
    for name, count, *estimates in rows:
        assert count == len(durations[name])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in durations[name]
            assert (
                bisect_left(durations[name], estimate) <= (quantile + 0.002) * count + 1
            )
            assert (
                bisect_right(durations[name], estimate)
                >= (quantile - 0.002) * count - 1
            )


def test_pivot_skips_children_of_pruned_buckets(spark, monkeypatch, no_broadcasts):
    bucket_counts, original_kept = [], pivots._kept
    monkeypatch.setattr(
        pivots,
        "_kept",
        lambda buckets, *args: bucket_counts.append(buckets.count())
        or original_kept(buckets, *args),
    )
    parent_col = when(col("id") < 20, col("id") % 2).otherwise(col("id"))
    docs = Collection(
        spark.range(1_000).withColumns({"parent": parent_col, "child": col("id") % 4})
    )

    buckets = pivot_counts(docs, [("parent", "child", "id")], limit=1)

    assert_rows_equal(
        buckets.select("path", "doc_count"),
        [(["0"], 10), (["0", "0"], 5), (["0", "0", "0"], 1)],
    )
    assert bucket_counts == [982, 2, 5]
