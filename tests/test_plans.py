"""Tests for physical plan properties that affect performance on large tables."""

import re
from pathlib import Path

import pytest

from facetframe.queries import get_query_registry
from facetframe.queries.relevance import RANK_RELEVANCE_SQL
from tests.compare import assert_matches_sql, get_physical_plan


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_physical_plan(get_query_registry()[name](spark, sample_dir))


def count(operator, plan_text):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("match_exact", "EqualTo(origin.region,north)"),
        ("match_range", "GreaterThanOrEqual(sent_at,2024-02-01T00:00)"),
        ("match_any_of", "In(message_type"),
        ("scan_shards", "In(shard"),
        ("raw_query_search", "GreaterThanOrEqual(severity,3)"),
    ],
)
def test_predicates_are_pushed_down(plan, name, pushed):
    assert any(
        pushed in line
        for line in plan(name).splitlines()
        if line.startswith("PushedFilters")
    )


def test_cursor_predicate_is_pushed_down_and_avoids_global_sort(plan, monkeypatch):
    monkeypatch.setattr("facetframe.operators.search.checkpoint", lambda df: df)
    plan_text = plan("page_cursor")
    assert re.search(
        r"PushedFilters.*Or\(LessThan\(severity,4\),IsNull\(severity\)\)", plan_text
    )
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


def test_unselected_columns_are_pruned(plan):
    assert (
        "ReadSchema: struct<id:string,tags:array<string>,origin:struct<site:string>>"
        in plan("select_fields")
    )


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("match_term", 1, 0),
        ("field_as", 1, 0),
        ("highlight_hits", 1, 0),
        ("page_offset", 1, 0),
        ("none_of_table", 1, 0),
        ("facet_fields", 1, 1),
        ("facet_min_count", 1, 1),
        ("facet_multi_select", 1, 1),
        ("field_stats", 1, 1),
        ("stats_by_facet", 1, 1),
        ("group_by_field", 1, 1),
        ("term_statistics", 1, 1),
        ("saved_search_counts", 1, 1),
        ("reconcile_collections", 2, 1),
        ("rank_relevance", 2, 1),
    ],
)
def test_scan_and_shuffle_counts(plan, name, scans, shuffles):
    plan_text = plan(name)
    assert (count("Scan parquet", plan_text), count("Exchange", plan_text)) == (
        scans,
        shuffles,
    )
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan_text)


@pytest.mark.parametrize(
    "name", ["facet_limit", "group_limit", "group_sort_limit", "spellcheck_queries"]
)
def test_partial_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


@pytest.mark.parametrize(
    "name", ["top_rows", "page_offset", "raw_query_search", "weighted_collapsed_search"]
)
def test_pagination_avoids_global_sort(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


def test_single_row_group_is_repartitioned_for_term_statistics_but_not_scoring(
    spark, sample_dir
):
    larger_dir = str(Path(sample_dir).with_name("sf0.1"))
    query = get_query_registry()["rank_relevance"]
    assert (
        get_physical_plan(
            get_query_registry()["term_statistics"](spark, larger_dir)
        ).count("RoundRobinPartitioning")
        == 1
    )
    assert "RoundRobinPartitioning" not in get_physical_plan(query(spark, larger_dir))
    assert_matches_sql(query(spark, larger_dir), RANK_RELEVANCE_SQL, larger_dir)


def test_json_is_parsed_once_for_all_typed_reads(plan):
    plan_text = plan("field_as")
    # The second from_json is a fallback that only runs on rows the first one failed to parse.
    assert (
        plan_text.count("from_json("),
        len(re.findall(r"WHEN isnull\(_dynamic#\d+\) THEN from_json\(", plan_text)),
    ) == (2, 1)
