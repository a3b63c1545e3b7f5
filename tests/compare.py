"""Helpers for comparing Spark results with expected rows and DuckDB results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from facetframe.queries.tables import SCHEMAS, get_table_path


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples in sorted order, converting arrays and structs to tuples too."""
    return _normalise_rows(df.collect())


def read_records(data_dir: str, table_name: str) -> list[dict]:
    """Read a table as a list of dicts for use in brute-force reference queries."""
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()


def assert_rows_equal(df: DataFrame, expected_rows: Iterable[Iterable]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = collect_sorted_rows(df)
    expected = _normalise_rows(expected_rows)
    mismatches = [pair for pair in zip(actual, expected) if not _values_equal(*pair)]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {mismatches[:3]}"
    assert not mismatches, f"{len(mismatches)} rows differ: {mismatches[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns and rows match DuckDB's result for ``sql`` on the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(get_table_path(data_dir, table_name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_rows_equal(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan without truncation."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def measure_shuffle_rows(df: DataFrame) -> list[int]:
    """Run the query and return the number of rows written by each shuffle, in ascending order."""
    df.collect()
    counts = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if (name := node.nodeName()) == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            stack.append(
                node.plan() if name.endswith("QueryStage") else node.executedPlan()
            )
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return sorted(counts)


def _normalise_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted((_to_nested_tuples(tuple(row)) for row in rows), key=_sort_key)


def _to_nested_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 0, tuple(map(_sort_key, value))
    if value is None or value != value:
        return (1,) if value is None else (2,)
    return 0, value


def _values_equal(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
