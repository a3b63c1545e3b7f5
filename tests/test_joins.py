"""Tests for lookup joins, table membership filters, the interval join, link traversal and aliases."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, struct, when

from facetframe import Catalog, Collection, CollectionNotFound, InvalidRequest, field
from facetframe.operators.bloom import BloomFilter
from facetframe.operators.joins import (
    BLOOM_BYTES_CONF,
    LookupTable,
    any_of_table,
    none_of_table,
)
from facetframe.operators.navigation import follow_links
from tests.compare import assert_rows_equal, get_physical_plan, measure_shuffle_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the join keys are 0 and another third are null."""
    id_col = col("id")
    join_key = when(id_col % 3 == 0, 0).when(id_col % 3 == 1, id_col)
    return spark.range(0, 3000, numPartitions=40).withColumn("key", join_key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, no_broadcasts, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (4, "c"), (None, "d")], "key bigint, label string"
    )
    joined_df = LookupTable(lookup_df, ["key"]).join(skewed, how)
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert_rows_equal(
        joined_df,
        skewed.join(lookup_df, "key", how).select(joined_df.columns).collect(),
    )


def test_salting_distributes_hot_key_and_nulls_across_partitions(
    spark, skewed, no_broadcasts
):
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        joined_df = LookupTable(spark.range(5).toDF("key"), ["key"]).join(
            skewed, "left"
        )
        key_partitions_df = (
            joined_df.select("key", spark_partition_id().alias("task"))
            .checkpoint()
            .distinct()
        )
        assert_rows_equal(
            key_partitions_df.groupBy("key").count().where("count > 1"),
            [(0, 4), (None, 4)],
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", True)


@pytest.mark.parametrize("values", ["(0S), (4S)", "(0.0D), (4.0D), (1.5D)"])
def test_membership_matches_across_numeric_types(spark, skewed, no_broadcasts, values):
    members = any_of_table(Collection(skewed), "key", spark.sql(f"VALUES {values}"))
    assert_rows_equal(members.docs.groupBy("key").count(), [(0, 1000), (4, 1)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filtered_join_matches_plain_join(spark, skewed, no_broadcasts, how):
    lookup_df = spark.sql(
        "VALUES (0S, 'a'), (0S, 'b'), (4S, 'c'), (NULL, 'd') AS listed(key, label)"
    )
    joined_df = LookupTable(lookup_df, ["key"]).screened_join(skewed, how)
    assert "_bloom_word" in get_physical_plan(joined_df)
    assert_rows_equal(
        joined_df,
        skewed.join(lookup_df, "key", how).select(joined_df.columns).collect(),
    )


@pytest.mark.parametrize(
    ("membership", "count"), [(any_of_table, 2_000), (none_of_table, 38_000)]
)
def test_large_lookup_shuffles_only_bloom_filter_candidates(
    spark, no_broadcasts, membership, count
):
    docs = Collection(spark.range(40_000).select(F.hex("id").alias("id")))
    result_df = membership(
        docs, "id", spark.range(0, 80_000, 20).select(F.hex("id"))
    ).docs
    shuffled_docs, shuffled_values = measure_shuffle_rows(result_df)
    assert (shuffled_values, result_df.count()) == (
        4_000,
        count,
    ) and 2_000 <= shuffled_docs < 2_150


def test_bloom_filter_respects_size_limit_and_is_skipped_if_saturated(
    spark, no_broadcasts
):
    bloom_filter = BloomFilter(spark.range(5_000), ["id"], 5_000, max_bytes=4_096)
    assert (
        bloom_filter.block_count == 64
        and bloom_filter.split(spark.range(5_000))[1].isEmpty()
    )
    spark.conf.set(BLOOM_BYTES_CONF, 64)
    try:
        matched_df = any_of_table(
            Collection(spark.range(9_000)), "id", spark.range(5_000)
        ).docs
    finally:
        spark.conf.unset(BLOOM_BYTES_CONF)
    assert (
        "_bloom_word" not in get_physical_plan(matched_df)
        and matched_df.count() == 5_000
    )


def test_lookup_with_few_large_rows_is_not_broadcast(spark):
    lookup_df = spark.range(70).withColumn(
        "payload", struct(repeat(lit("x"), 1 << 20).alias("text"))
    )
    assert LookupTable(lookup_df.select("id"), ["id"]).is_small
    assert not LookupTable(lookup_df, ["id"]).is_small


@pytest.mark.parametrize(("name", "members"), [("n", {1}), ("codes", {1, 2})])
def test_any_of_table_and_none_of_table_are_complementary(spark, name, members):
    rows = [(1, 7, [7, 7, 8]), (2, 9, [None, 8]), (3, None, []), (4, 0, None)]
    docs = Collection(spark.createDataFrame(rows, "id int, n int, codes array<int>"))
    values_df = spark.createDataFrame([("7",), ("7",), ("8",), ("x",), (None,)])
    assert_rows_equal(
        any_of_table(docs, name, values_df).docs,
        [row for row in rows if row[0] in members],
    )
    assert_rows_equal(
        none_of_table(docs, name, values_df).docs,
        [row for row in rows if row[0] not in members],
    )
    assert any_of_table(docs, name, values_df.limit(0)).docs.isEmpty()


@pytest.mark.parametrize("length", [1, 8, 9, 1000])
def test_follow_links_handles_cycles(spark, length):
    cycle = Collection(spark.range(length).withColumn("next", (col("id") + 1) % length))
    reachable_df = follow_links(cycle, field("id").any_of([0, 600]), "next").select(
        "id", "hops"
    )
    assert_rows_equal(reachable_df, [(key, key % 600) for key in range(length)])


def test_catalog_resolves_names_aliases_and_default(spark):
    collections = {
        "one": Collection(spark.range(1)),
        "two": Collection(spark.range(2).withColumn("extra", lit("x"))),
    }
    members = {"both": "two,one,two", "nested": "both", "unset": None}
    aliases_df = spark.createDataFrame(list(members.items()), ["alias_name", "members"])
    catalog = Catalog(collections, aliases_df, default="one")

    assert_rows_equal(catalog.resolve().docs, [(0, "one")])
    assert_rows_equal(
        catalog.resolve("both").docs,
        [(0, "x", "two"), (1, "x", "two"), (0, None, "one")],
    )
    assert catalog.resolve("one,two").docs.count() == 3
    for name in ("nested", "unset", "three"):
        with pytest.raises(CollectionNotFound):
            catalog.resolve(name)
    with pytest.raises(InvalidRequest, match="no default collection"):
        Catalog(collections).resolve()
