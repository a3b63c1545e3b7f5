"""Tests that each built-in query with reference SQL returns the same rows as that SQL in DuckDB."""

import inspect

import pytest

from facetframe.queries import get_query_registry
from tests.compare import assert_matches_sql
from tests.odd_tables import write_edge_case_tables

NON_EMPTY_QUERIES = (
    "match_exists",
    "facet_date_range",
    "field_stats",
    "group_count",
    "result_info",
    "select_request",
)
QUERY_SQL_CASES = [
    pytest.param(query, sql, id=name)
    for name, query in get_query_registry().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_CASES)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.fixture(scope="module")
def without_messages(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=["messages"])


@pytest.mark.parametrize(
    ("query", "sql"), [case for case in QUERY_SQL_CASES if case.id in NON_EMPTY_QUERIES]
)
def test_reports_totals_for_empty_collection(spark, without_messages, query, sql):
    assert_matches_sql(query(spark, without_messages), sql, without_messages)
