"""Tests for mixing sources according to target weights."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, log

from facetframe.llm.columns import deterministic_uniform
from facetframe.llm.mixing import mix_sources, explode_copies
from facetframe.llm.queries import source_mix
from tests.compare import assert_rows_equal, read_records
from tests.llm.corpus import frame, words

WEIGHTS_SCHEMA = "source string, weight double"


def reference_allocation(sizes: dict, weights: dict) -> dict:
    targets, remaining = {}, sum(sizes.values())
    while unallocated := [source for source in sizes if source not in targets]:
        scale = remaining / sum(weights[source] for source in unallocated)
        capped = [
            source
            for source in unallocated
            if scale * weights[source] > 3 * sizes[source]
        ]
        targets |= {source: 3 * sizes[source] for source in capped} or {
            s: scale * weights[s] for s in unallocated
        }
        remaining -= sum(3 * sizes[source] for source in capped)
    return targets


def test_sampled_source_sizes_are_close_to_targets(spark, corpus_dir):
    by_source = defaultdict(dict)
    for doc in read_records(corpus_dir, "documents"):
        by_source[doc["source"]][doc["doc_id"]] = len(words(doc["text"]))
    sorted_sources = sorted(by_source, key=lambda source: (source is None, source))
    sizes = {source: sum(doc_sizes.values()) for source, doc_sizes in by_source.items()}
    targets = reference_allocation(
        sizes, {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    )

    rows_by_id = {row.doc_id: row for row in source_mix(spark, corpus_dir).collect()}
    for source, doc_sizes in by_source.items():
        rows, epochs = [rows_by_id[doc_id] for doc_id in doc_sizes], targets[
            source
        ] // sizes[source]
        assert [row["size"] for row in rows] == list(doc_sizes.values())
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in rows
        )
        assert all(
            row.taken in (epochs * row["size"], min(epochs + 1, 3) * row["size"])
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(doc_sizes.values()) / 2
        )


def test_sample_is_prefix_of_weighted_order_across_partitions(spark):
    doc_id = col("doc_id")
    docs = spark.range(3000, numPartitions=7).toDF("doc_id")
    docs = docs.withColumns(
        {"source": lit("web"), "size": doc_id % 9 + 1, "quality": 1 + 4 * (doc_id % 2)}
    )
    mixed_df = mix_sources(
        docs,
        frame(spark, [("web", 1.0)], WEIGHTS_SCHEMA),
        budget=4000,
        quality="quality",
        seed=5,
    )
    sort_key = -log(deterministic_uniform(doc_id, col("size"), seed=5)) / col("quality")
    rows = mixed_df.orderBy(sort_key).collect()
    cumulative_size = 0
    for row in rows:
        assert row.copies == (cumulative_size + row["size"] / 2 <= 4000)
        cumulative_size += row["size"]
    sampled_qualities = [row.quality for row in rows if row.copies]
    assert sampled_qualities.count(5) > 3 * sampled_qualities.count(1)


def test_edge_case_rows(spark):
    schema = "doc_id bigint, source string, size bigint, quality double, TARGET string, _plan int"
    rows = [
        *[(1, None, 10, 1.0, "old", 7)] * 2,
        (None, None, 20, float("nan"), "old", 7),
        (3, None, None, None, "old", 7),
        (4, None, -5, 1.0, "old", 7),
        (5, "unlisted", 50, 1.0, "old", 7),
        (6, "tiny", 1, 0.0, "old", 7),
    ]
    weights = frame(
        spark,
        [(None, 0.5), (None, 0.5), ("tiny", 1.0), ("absent", 9.0), ("unlisted", None)],
        WEIGHTS_SCHEMA,
    )
    mixed_df = mix_sources(
        frame(spark, rows, schema), weights, budget=64, quality="quality"
    )
    expected = [
        (1, 61.0, 2),
        (1, 61.0, 2),
        (None, 61.0, 1),
        (3, 61.0, 0),
        (4, 61.0, 0),
        (5, 0.0, 0),
        (6, 3.0, 3),
    ]
    assert_rows_equal(
        mixed_df.select("doc_id", "target", "copies", "_plan"),
        [(*row, 7) for row in expected],
    )
    expected_copies = [
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 2),
        (None, 1),
        (6, 1),
        (6, 2),
        (6, 3),
    ]
    assert_rows_equal(
        explode_copies(mixed_df).select("doc_id", "epoch"), expected_copies
    )


def test_empty_input(spark):
    docs = frame(spark, [], "doc_id bigint, source string, size bigint")
    assert mix_sources(docs, frame(spark, [], WEIGHTS_SCHEMA)).count() == 0
