"""Test saved searches against a brute-force evaluation of their query strings."""

import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from facetframe import StoredTable
from facetframe.jobs import saved_searches
from facetframe.queries.requests import (
    raw_query_search,
    saved_search_counts,
    saved_search_pages,
)
from facetframe.queries.streams import stream_search_alerts
from tests.brute_force import compile_query, sort_docs
from tests.compare import assert_rows_equal, read_records

SORTABLE_FIELDS = ("id", "device", "message_type", "severity", "duration_ms", "sent_at")


def expected_hits(search, docs):
    """Return the documents matching the search, or None if any of its queries is invalid."""
    try:
        predicates = [
            compile_query(query) for query in (search["q"], *(search["fq"] or ()))
        ]
    except ValueError:
        return None
    shard_docs = [
        doc for doc in docs if not search["shards"] or doc["shard"] in search["shards"]
    ]
    return [
        doc for doc in shard_docs if all(predicate(doc) for predicate in predicates)
    ]


def expected_page(search, docs):
    """Return the (position, id) pairs on the requested page, or None if the search is invalid."""
    hits = expected_hits(search, docs)
    start = search["page_start"]
    rows = search["page_rows"]
    cursor = search["cursor_mark"]
    terms = search["sort_spec"].split(",") if search["sort_spec"] else []
    sort_keys = {
        f"{name} {order}": (name, order == "desc")
        for name in SORTABLE_FIELDS
        for order in ("asc", "desc")
    }
    invalid_paging = (
        (start or 0) < 0
        or (rows or 0) < 0
        or cursor not in (None, "*")
        or (cursor and start is not None)
    )
    if hits is None or invalid_paging or not set(terms) <= set(sort_keys):
        return None
    ranked = [
        (pos, doc["id"])
        for pos, doc in enumerate(
            sort_docs(hits, [sort_keys[term] for term in terms]), start=1
        )
    ]
    return ranked[start or 0 :][: 10 if rows is None else rows]


def expected_counts(data_dir):
    docs = read_records(data_dir, "messages")
    results = {
        search["search_id"]: expected_hits(search, docs)
        for search in read_records(data_dir, "saved_searches")
    }
    return [
        (key, "invalid", None) if hits is None else (key, "ok", len(hits))
        for key, hits in results.items()
    ]


def test_counts_match_brute_force(spark, data_dir):
    assert_rows_equal(saved_search_counts(spark, data_dir), expected_counts(data_dir))


@pytest.mark.parametrize("batches", [1, 2.5])
def test_counts_are_independent_of_scan_batch_size(
    spark, odd_dir, monkeypatch, batches
):
    monkeypatch.setattr(
        saved_searches,
        "SEARCHES_PER_SCAN",
        int(len(read_records(odd_dir, "saved_searches")) / batches),
    )
    assert_rows_equal(saved_search_counts(spark, odd_dir), expected_counts(odd_dir))


def test_returns_pages_and_records_rejected_searches(spark, data_dir, tmp_path):
    docs = read_records(data_dir, "messages")
    pages = {
        search["search_id"]: expected_page(search, docs)
        for search in read_records(data_dir, "saved_searches")
    }

    result = saved_search_pages(spark, data_dir, str(tmp_path))

    assert_rows_equal(
        result, [(key, *hit) for key, page in pages.items() for hit in page or ()]
    )
    rejection_reasons = dict(
        StoredTable(spark, f"{tmp_path}/refused_searches").read().collect()
    )
    assert set(rejection_reasons) == {
        key for key, page in pages.items() if page is None
    }
    assert all(rejection_reasons.values())


def test_alerts_match_brute_force(spark, data_dir):
    adds = [
        row
        for row in read_records(data_dir, "change_log")
        if row["op"] == "add" and row["id"] is not None
    ]
    expected = {
        (search["search_id"], add["seq"], add["id"])
        for search in read_records(data_dir, "saved_searches")
        if search["q"]
        for add in expected_hits(search | {"fq": None, "shards": None}, adds) or ()
    }
    assert_rows_equal(stream_search_alerts(spark, data_dir), expected)


def test_supports_hundreds_of_nested_and_or_levels(spark, odd_dir, tmp_path):
    rng = random.Random(0)
    docs = read_records(odd_dir, "messages")
    adds = {
        row["seq"]: row
        for row in read_records(odd_dir, "change_log")
        if row["op"] == "add" and row["id"] is not None
    }
    clauses = [f"id:m{rng.randrange(390):03d}" for _ in range(400)]
    query = "severity:[4 TO *]"
    for level, clause in enumerate(clauses):
        query = f"{'-' * (level in (50, 121))}({f'{clause} OR' if level % 2 else f'-{clause} AND'} {query})"

    def score_doc(doc):
        """Compute the score from the innermost clause outward, returning None if the document does not match."""
        score = 1.0 if (doc["severity"] or 0) >= 4 else None
        for level, clause in enumerate(clauses):
            if clause == f"id:{doc['id']}":
                score = (score or 0.0) + 1 if level % 2 else None
            if level in (50, 121):
                score = 0.0 if score is None else None
        return score

    schema = pq.read_table(f"{odd_dir}/saved_searches.parquet").schema
    pq.write_table(
        pa.Table.from_pylist([{"search_id": 1, "q": query}], schema),
        tmp_path / "saved_searches.parquet",
    )
    for name in ("messages.parquet", "change_log.parquet"):
        shutil.copytree(f"{odd_dir}/{name}", tmp_path / name)
    hits = {doc["id"]: score_doc(doc) for doc in docs if score_doc(doc) is not None}
    data_dir = str(tmp_path)

    assert_rows_equal(
        raw_query_search(spark, data_dir, query).drop("pos"), hits.items()
    )
    assert_rows_equal(saved_search_counts(spark, data_dir), [(1, "ok", len(hits))])
    assert_rows_equal(
        saved_search_pages(spark, data_dir),
        [(1, *hit) for hit in enumerate(sorted(hits)[:10], start=1)],
    )
    alerts = [
        (1, seq, add["id"]) for seq, add in adds.items() if score_doc(add) is not None
    ]
    assert_rows_equal(stream_search_alerts(spark, data_dir), alerts)
