"""Tests for the command-line interface."""

import json

import pytest

from facetframe import StoredTable, cli
from facetframe.queries.requests import raw_query_search
from facetframe.queries.tables import messages, get_table_path


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)

    def run_cli(*args):
        exit_code = cli.main(args)
        captured = capsys.readouterr()
        return (
            exit_code,
            [json.loads(line) for line in captured.out.splitlines()],
            captured.err,
        )

    return run_cli


def test_search_plain_parquet(spark, run, odd_dir):
    exit_code, rows, _ = run(
        "search",
        get_table_path(odd_dir, "messages"),
        "(fan AND -tags:urgent)",
        "--rows",
        "3",
    )
    expected = (
        raw_query_search(spark, odd_dir, "(fan AND -tags:urgent)", 3)
        .orderBy("pos")
        .collect()
    )
    assert (exit_code, rows) == (0, [row.asDict() for row in expected])


def test_compact_and_search_stored_collection(spark, run, odd_dir, store):
    store.create(messages(spark, odd_dir), by_shard=True)
    assert {row["file_count"] for row in run("compact", store.path)[1]} == {1}

    options = [
        "--sort",
        "id asc",
        "--fields",
        "id",
        "--rows",
        "1",
        "--cursor",
        "*",
        "--facets",
        "id",
    ]
    _, rows, stderr = run("search", store.path, "id:(8 OR f)", *options)
    assert [row.get("id") or row["facet_value"] for row in rows] == ["8", "8", "f"]
    assert 'next cursor: ["8"]' in stderr


def test_cluster_and_index_preserve_search_results(spark, run, odd_dir, store):
    store.create(messages(spark, odd_dir))
    search_args = ["search", store.path, "(fan AND severity:[3 TO 5])", "--rows", "50"]
    expected = run("search", get_table_path(odd_dir, "messages"), *search_args[2:])[1]

    assert run("cluster", store.path, "severity,sent_at", "--block-docs", "50")[1] == [
        {"commit": 2}
    ]
    assert run(*search_args)[1] == expected != []
    assert run("index", store.path)[1] == [{"indexed_commit": 2}]
    assert run(*search_args)[1] == expected


def test_invalid_query_exits_with_error(run, odd_dir):
    exit_code, rows, stderr = run(
        "search", get_table_path(odd_dir, "messages"), "(fan OR"
    )
    assert (exit_code, rows) == (1, []) and "unexpected" in stderr


def test_missing_collection_exits_with_error(run, tmp_path):
    exit_code, _, stderr = run("search", str(tmp_path / "nowhere"), "fan")
    assert exit_code == 1 and "no collection at" in stderr


def test_run_builtin_job(spark, run, odd_dir, tmp_path):
    assert run("run", "delete_by_id", odd_dir, "--out", str(tmp_path))[0] == 0
    result_df, messages_df = (
        StoredTable(spark, f"{tmp_path}/{name}").read()
        for name in ("result", "messages")
    )
    assert result_df.count() == messages_df.count()
    assert len(run("run", "faceted_search", odd_dir, "--rows", "2")[1]) == 2
    assert run("run", "unknown", odd_dir)[0] == 1


def test_list_builtin_queries(capsys):
    assert cli.main(["list"]) == 0
    assert "faceted_search" in capsys.readouterr().out
