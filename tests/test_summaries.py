"""Test saved search summaries (groups, facets, pivots and stats) against a brute-force reference."""

import math
from collections import Counter, defaultdict
from statistics import fmean, stdev

import pytest
from pyspark.sql.functions import col, length, lit, spark_partition_id

from facetframe import Collection, StoredTable, desc, field
from facetframe.operators.multi_summary import SearchSummaries, SummaryRequest
from facetframe.operators.ranking import top_to_depths
from facetframe.queries.requests import saved_search_facets
from facetframe.queries.tables import messages
from tests.brute_force import TEXT_FIELDS, sort_docs, tokens
from tests.compare import assert_rows_equal, read_records, measure_shuffle_rows
from tests.test_saved_searches import SORTABLE_FIELDS, expected_hits

SINGLE_VALUED_FIELDS = {
    "shard",
    "device",
    "thread_id",
    "message_type",
    "severity",
    "acked",
    "origin.region",
    "origin.site",
}
SORT_TERMS = {
    f"{name} {order}": (name, order == "desc")
    for name in SORTABLE_FIELDS
    for order in ("asc", "desc")
}
NULL_STATS = [None] * 7


def get_field_values(doc, name):
    value = (
        (doc["origin"] or {}).get(name.removeprefix("origin."))
        if "." in name
        else doc[name]
    )
    values = (
        tokens(value)
        if name in TEXT_FIELDS
        else value if isinstance(value, list) else [value]
    )
    return [value for value in values if value is not None]


def get_field_strings(doc, name):
    return {
        str(value).lower() if isinstance(value, bool) else str(value)
        for value in get_field_values(doc, name)
    }


def parse_list_option(search, option):
    entries = search[option] or ()
    return list(
        dict.fromkeys(entries.split(",") if isinstance(entries, str) else entries)
    )


def is_valid_search(search, columns):
    pivot_fields = [
        name
        for pivot in parse_list_option(search, "facet_pivots")
        for name in (pivot or "").split(",")
    ]
    return (
        {
            *parse_list_option(search, "sort_spec"),
            *parse_list_option(search, "group_sort"),
        }
        <= set(SORT_TERMS)
        and {*parse_list_option(search, "facet_fields"), *pivot_fields}
        <= {*SINGLE_VALUED_FIELDS, *TEXT_FIELDS, "tags", "codes"}
        and {
            *parse_list_option(search, "stats_facets"),
            search["group_field"] or "shard",
        }
        <= SINGLE_VALUED_FIELDS
        and set(parse_list_option(search, "stats_fields"))
        <= {"severity", "duration_ms", "signal_db", "codes"}
        and set(parse_list_option(search, "field_list")) <= set(columns)
        and (search["group_limit"] or 0) >= 0
    )


def select_top_counts(search, counts):
    limit = 100 if search["facet_limit"] is None else search["facet_limit"]
    eligible = [
        entry
        for entry in counts.items()
        if entry[1] >= (search["facet_min_count"] or 0)
    ]
    return sorted(eligible, key=lambda entry: (-entry[1], entry[0]))[
        : None if limit < 0 else limit
    ]


def buckets(search, hits, names, parent_path=()):
    counts = (
        Counter(value for doc in hits for value in get_field_strings(doc, names[0]))
        if names
        else {}
    )
    for value, count in select_top_counts(search, counts):
        yield (*parent_path, value), count
        bucket_hits = [doc for doc in hits if value in get_field_strings(doc, names[0])]
        yield from buckets(search, bucket_hits, names[1:], (*parent_path, value))


def figures(hits, name):
    values_per_doc = [
        [value for value in get_field_values(doc, name) if math.isfinite(value)]
        for doc in hits
    ]
    values = [value for doc_values in values_per_doc for value in doc_values]
    if not values:
        return 0, len(hits), *[None] * 6
    std_dev = stdev(values) if len(values) > 1 else 0
    stats = (
        min(values),
        max(values),
        sum(values),
        sum(value * value for value in values),
        fmean(values),
        std_dev,
    )
    return len(values), values_per_doc.count([]), *map(float, stats)


def group_hits_by_field(hits, name):
    groups = defaultdict(list)
    for doc in hits:
        groups[tuple(get_field_strings(doc, name))].append(doc)
    return groups


def expected_summary(search, hits, docs):
    if name := search["group_field"]:
        sort = [
            SORT_TERMS[term]
            for term in parse_list_option(search, "group_sort")
            or parse_list_option(search, "sort_spec")
        ]
        groups = group_hits_by_field(sort_docs(hits, sort), name)
        for path, group in groups.items():
            top_hits = group[
                : 1 if search["group_limit"] is None else search["group_limit"]
            ]
            yield "group", name, path, len(group), *NULL_STATS, [
                doc["id"] for doc in top_hits
            ]
        hits = (
            [group[0] for group in groups.values()]
            if search["group_truncate"]
            else hits
        )
    shard_docs = [
        doc for doc in docs if not search["shards"] or doc["shard"] in search["shards"]
    ]
    prefix = search["facet_prefix"] or ""
    for name in parse_list_option(search, "facet_fields"):
        counts = Counter(
            value for doc in hits for value in get_field_strings(doc, name)
        )
        facet_values = {
            value
            for doc in shard_docs
            for value in get_field_strings(doc, name)
            if value.startswith(prefix)
        }
        for value, count in select_top_counts(
            search, {value: counts[value] for value in facet_values}
        ):
            yield "facet", name, [value], count, *NULL_STATS, None
    for pivot in parse_list_option(search, "facet_pivots"):
        for path, count in buckets(search, hits, pivot.split(",")):
            yield "pivot", pivot, path, count, *NULL_STATS, None
    stats_groups = [((), hits)]
    for name in parse_list_option(search, "stats_facets"):
        stats_groups += [
            ((name, *value), group)
            for value, group in group_hits_by_field(hits, name).items()
            if value
        ]
    for name in parse_list_option(search, "stats_fields"):
        for path, group in stats_groups:
            yield "stats", name, path, *figures(group, name), None


def test_saved_search_summaries_match_brute_force(spark, data_dir, tmp_path):
    docs = read_records(data_dir, "messages")
    expected = []
    expected_rejections = []
    expected_grouped_hits = []
    titles = {doc["id"]: doc["title"] for doc in docs}
    for search in read_records(data_dir, "summary_searches"):
        key, hits = search["search_id"], expected_hits(search, docs)
        if hits is None or not is_valid_search(search, docs[0]):
            expected_rejections.append((key, True))
            continue
        selected_titles = (
            titles if "title" in (search["field_list"] or ["title"]) else {}
        )
        for row in expected_summary(search, hits, docs):
            expected.append((key, *row))
            expected_grouped_hits += [
                (key, row[2], pos, selected_titles.get(hit))
                for pos, hit in enumerate(row[-1] or (), 1)
            ]

    assert_rows_equal(saved_search_facets(spark, data_dir, str(tmp_path)), expected)

    rejections = StoredTable(spark, f"{tmp_path}/refused_searches").read()
    grouped_hits = StoredTable(spark, f"{tmp_path}/grouped_hits").read()
    assert_rows_equal(
        rejections.select("search_id", length("reason") > 0), expected_rejections
    )
    assert_rows_equal(
        grouped_hits.select("search_id", "path", "pos", "doc.title"),
        expected_grouped_hits,
    )


def test_empty_requests_produce_empty_summaries(spark, odd_dir):
    summaries = SearchSummaries(messages(spark, odd_dir), {})
    assert summaries.table().collect() == summaries.kept_hits().collect() == []


@pytest.fixture
def ranked(monkeypatch):
    """Capture the DataFrames passed to `top_to_depths`. The first one holds the grouped hits."""
    captured_dfs = []
    monkeypatch.setattr(
        "facetframe.operators.multi_summary.top_to_depths",
        lambda df, *args: captured_dfs.append(df) or top_to_depths(df, *args),
    )
    return captured_dfs


def test_ranked_hits_exclude_tokens_faceted_only_by_other_searches(spark, ranked):
    docs = spark.range(6).withColumns(
        {"kind": col("id") % 2, "tag": lit("red"), "body": lit("fan")}
    )
    grouped = SummaryRequest(
        field("id").at_least(0), facets=["tag"], group_field="kind", truncate=True
    )
    ungrouped = SummaryRequest(field("id").at_least(0), facets=["body"])

    facets = (
        SearchSummaries(
            Collection(docs, text_fields=["body"]), {1: grouped, 2: ungrouped}
        )
        .table()
        .where("section = 'facet'")
    )

    assert_rows_equal(
        facets.select("search_id", "path", "doc_count"),
        [(1, ["red"], 2), (2, ["fan"], 6)],
    )
    assert not any(["fan"] in hit["_values"] for hit in ranked[0].collect())


def test_ranking_bounds_partition_size_for_overlapping_searches(
    spark, no_broadcasts, ranked
):
    docs = spark.range(0, 120, 1, 1).withColumn("kind", col("id") % 2)
    request = SummaryRequest(
        field("id").at_least(0),
        group_field="kind",
        group_limit=2,
        group_sort=[desc("id")],
    )

    top_hits = SearchSummaries(Collection(docs), {7: request, 8: request}).kept_hits()

    expected = [(["0"], 1, 118), (["0"], 2, 116), (["1"], 1, 119), (["1"], 2, 117)]
    assert_rows_equal(
        top_hits.select("search_id", "path", "pos", "doc.id"),
        [(key, *hit) for key in (7, 8) for hit in expected],
    )
    sizes = [
        size
        for _, size in ranked[0]
        .select(spark_partition_id().alias("id"))
        .groupBy("id")
        .count()
        .collect()
    ]
    assert sum(sizes) == 240 and max(sizes) <= 30


def test_shuffles_only_top_documents_per_group(spark, no_broadcasts):
    docs = spark.range(0, 2_000, 1, 4).withColumn("kind", col("id") % 2)
    top_hits = SearchSummaries(
        Collection(docs),
        {1: SummaryRequest(field("id").at_least(1_980), group_field="kind")},
    ).kept_hits()
    assert max(measure_shuffle_rows(top_hits)) < 20
    assert_rows_equal(top_hits.select("doc.id"), [(1_980,), (1_981,)])
