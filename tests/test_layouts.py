"""Tests that Z-order clustering and stored filters reduce the data scanned without changing search results."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, col, when

from facetframe import (
    Collection,
    FacetOptions,
    InvalidRequest,
    SearchRequest,
    StaleIndex,
    Update,
    field,
    search,
    sql,
)
from facetframe.jobs.clustering import cluster, open_pruned_collection
from facetframe.jobs.filter_bitmaps import StoredFilter
from facetframe.jobs.stored_search import search_stored
from facetframe.jobs.updates import commit_update
from facetframe.queries.layouts import cluster_collection
from facetframe.queries.tables import messages, get_or_init_messages_table
from facetframe.sources.store import collect_data_files
from tests.compare import assert_rows_equal, get_physical_plan
from tests.faults import stopped_at_commit, unreadable


def mean_read_overhead(rows, column) -> float:
    """Return the fraction of all rows a point lookup scans but discards, averaged over the rows' non-null values."""
    blocks = defaultdict(list)
    for row in rows:
        blocks[row.block_name].append(row[column])
    values = np.array([row[column] for row in rows if row[column] is not None])
    rows_scanned = 0
    for block in blocks.values():
        if non_null := [value for value in block if value is not None]:
            rows_scanned += len(block) * np.count_nonzero(
                (values >= min(non_null)) & (values <= max(non_null))
            )
    return (
        (rows_scanned - (np.unique(values, return_counts=True)[1] ** 2).sum())
        / len(values)
        / len(rows)
    )


def test_range_filter_on_either_clustering_field_prunes_most_blocks(
    spark, sample_dir, tmp_path
):
    rows = cluster_collection(spark, sample_dir, str(tmp_path)).collect()
    store = get_or_init_messages_table(spark, sample_dir, str(tmp_path))
    original = messages(spark, sample_dir)
    block_sizes = np.unique([row.block_name for row in rows], return_counts=True)[1]
    assert block_sizes.mean() >= 50 and block_sizes.max() <= len(rows) / 10
    assert (
        max(
            mean_read_overhead(rows, "sent_at"), mean_read_overhead(rows, "duration_ms")
        )
        < 0.28
    )
    assert_rows_equal(store.read(), original.docs.collect())

    for query in (
        field("sent_at").between("2024-03-01", "2024-03-04"),
        field("duration_ms").at_least(100_000),
    ):
        pruned = open_pruned_collection(store, query)
        assert 0 < len(pruned.docs.inputFiles()) < len(block_sizes) / 3
        assert_rows_equal(
            pruned.where(query).docs, original.where(query).docs.collect()
        )


def test_clustered_shards_stay_consistent_after_failed_commit_and_updates(
    spark, odd_dir, store
):
    fields = ["signal_db", "device", "origin.rack"]
    original = store.create(messages(spark, odd_dir), by_shard=True)
    with stopped_at_commit(2):
        cluster(store, fields, block_docs=400)
    assert store.snapshot().folders == original.folders
    assert_rows_equal(
        store.read(cluster(store, fields, block_docs=30)),
        store.read(original).collect(),
    )

    commit_update(
        store,
        Update(
            spark.sql("SELECT 'm001' AS id, 'relay' AS device"),
            spark.sql("SELECT 'm002'"),
        ),
    )
    query = field("device").any_of(["relay", ""]) | (
        field("signal_db").at_most(0) & ~field("origin.rack").exists()
    )
    for min_count in (0, 1):
        request = SearchRequest(
            query,
            rows=None,
            facets=["device"],
            facet_options=FacetOptions(min_count=min_count),
        )
        pruned_response = search_stored(store, request)
        full_scan_response = search(store.open(), request)
        assert_rows_equal(pruned_response.page, full_scan_response.page.collect())
        assert_rows_equal(pruned_response.facets, full_scan_response.facets.collect())


def test_cluster_accepts_empty_collection_and_rejects_array_field(spark, store):
    store.create(Collection(spark.range(0).withColumn("tags", array("id"))))
    cluster(store, ["id"])
    assert open_pruned_collection(store, field("id").at_least(1)).docs.isEmpty()
    with pytest.raises(InvalidRequest, match="more than one value"):
        cluster(store, ["tags"])


def test_stored_filter_is_evaluated_once_per_file(spark, store):
    body = when(col("id") % 7 == 0, "fan down").otherwise("all well").alias("body")
    initial_snapshot = store.create(
        Collection(
            spark.range(0, 140_000, 1, 2).select("id", body), text_fields=["body"]
        )
    )
    query = field("body").matches("fan")
    initial_files = collect_data_files(store.read(located=True))
    stored_filter = StoredFilter(store, query)
    request = SearchRequest(filters=[query], fields=["id"], rows=None)
    stored_filter.update()

    hits_df = search_stored(store, request).hits.docs.select("id")
    assert "body" not in get_physical_plan(hits_df)
    assert_rows_equal(hits_df, [(key,) for key in range(0, 140_000, 7)])

    new_snapshot = commit_update(
        store,
        Update(spark.sql("SELECT 1L AS id, 'fan' AS body"), spark.sql("SELECT 0")),
    )
    expected = [(1,), *((key,) for key in range(7, 140_000, 7))]
    with pytest.raises(StaleIndex, match="commit 2"):
        stored_filter.passing(store.read(located=True), new_snapshot)
    assert_rows_equal(search_stored(store, request).hits.docs.select("id"), expected)

    with unreadable(
        store.read(initial_snapshot, new_snapshot.holding(initial_files)).inputFiles()
    ):
        stored_filter.update()
    hits_df = search_stored(store, request).hits.docs.select("id")
    assert "body" not in get_physical_plan(hits_df)
    assert_rows_equal(hits_df, expected)
    with pytest.raises(InvalidRequest, match="free-form"):
        StoredFilter(store, sql("rand() < 0.5"))
