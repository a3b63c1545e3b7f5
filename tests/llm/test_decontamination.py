"""Tests for benchmark contamination detection."""

import random
import re
from collections import defaultdict

import pytest

from facetframe.llm.decontamination import _build_pattern_shards, find_contamination
from facetframe.llm.queries import benchmark_contamination, read_table
from tests.compare import (
    assert_rows_equal,
    get_physical_plan,
    read_records,
    collect_sorted_rows,
)
from tests.llm.corpus import ascii_lower, frame, prose, sha256

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize_normalised(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def test_contamination_matches_brute_force(spark, corpus_dir):
    ids_by_ngram = defaultdict(set)
    for item in read_records(corpus_dir, "benchmark"):
        tokens = tokenize_normalised(item["text"])
        for start in range(max(len(tokens) - 12, 1) if tokens else 0):
            ids_by_ngram[tokens[start : start + 13]].add(str(item["item_id"]))

    expected = []
    lengths = set(map(len, ids_by_ngram))
    for doc in read_records(corpus_dir, "documents"):
        tokens = tokenize_normalised(doc["text"])
        hits = set()
        ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if matched_ids := ids_by_ngram.get(tokens[start : start + length]):
                    hits.update(range(start, start + length))
                    ids |= matched_ids
        contaminated = bool(hits) and 20 * len(hits) >= len(tokens)
        expected.append(
            (
                doc["doc_id"],
                len(tokens),
                len(hits),
                len(ids),
                sha256(",".join(sorted(ids))),
                contaminated,
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(benchmark_contamination(spark, corpus_dir), expected)


@pytest.mark.parametrize("window", [1, 2, 5, 8, 13])
def test_finds_all_windows_when_tile_matches_are_dense(spark, window):
    rng = random.Random(window)
    items, docs = (
        [rng.choices("ab", k=rng.randint(0, 40)) for _ in range(n)] for n in (12, 200)
    )

    def get_expected_hits(doc: list[str]) -> tuple[int, str]:
        hits, ids = set(), set()
        for item_id, item in enumerate(items):
            length = min(window, len(item))
            for start in range(len(doc) - length + 1 if item else 0):
                if "".join(doc[start : start + length]) in "".join(item):
                    hits.update(range(start, start + length))
                    ids.add(str(item_id))
        return len(hits), ",".join(sorted(ids))

    doc_rows, item_rows = (
        list(enumerate(map(" ".join, texts))) for texts in (docs, items)
    )
    results = find_contamination(
        frame(spark, doc_rows), frame(spark, item_rows, ITEMS_SCHEMA), window=window
    ).collect()
    assert [(row.n_hit, ",".join(row["items"])) for row in sorted(results)] == list(
        map(get_expected_hits, docs)
    )


def test_automaton_stores_each_item_word_at_most_once():
    text = prose(0, 2000).encode()
    (shard,) = _build_pattern_shards([("1", text)], window=13, max_states=40_000)
    assert (
        len(shard.owners) == 2000 - 12
        and sum(len(tile.split()) for tile in shard.tiles) <= 2000
    )


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 Né: WHAT is -- two\tplus two? Not fourteen but... Four!"
    items_df = frame(
        spark,
        [(None, "What is two plus two", "four")],
        "item_id bigint, question string, answer string",
    )
    row = find_contamination(
        frame(spark, [(1, text)]), items_df, item_texts=["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHAT is -- two\tplus two",
        "Four",
    ]
    assert (row.n_words, row.n_hit, row["items"]) == (11, 6, [""])


def test_flags_contamination_at_five_percent_overlap(spark):
    docs_df = frame(spark, [(count, "needle" + " hay" * count) for count in (19, 20)])
    result_df = find_contamination(docs_df, frame(spark, [(1, "needle")], ITEMS_SCHEMA))
    assert_rows_equal(
        result_df.select("doc_id", "contaminated"), [(19, True), (20, False)]
    )


def test_sharded_benchmark_matches_single_automaton(spark, odd_corpus_dir):
    docs_df, items_df = (
        read_table(spark, odd_corpus_dir, name) for name in ("documents", "benchmark")
    )
    encoded_items = [
        (str(item.item_id), (item.text or "").encode()) for item in items_df.collect()
    ]
    assert (
        len(list(_build_pattern_shards(encoded_items, window=13, max_states=200))) > 2
    )
    assert collect_sorted_rows(
        find_contamination(docs_df, items_df, max_states=200)
    ) == collect_sorted_rows(find_contamination(docs_df, items_df))


def test_deduplicates_passage_shared_by_many_items():
    items = [(str(item_id), prose(0, 13).encode()) for item_id in range(500)] * 3
    (shard,) = _build_pattern_shards(items, window=13, max_states=1000)
    assert [len(ids) for ids in shard.owners.values()] == [500]


def test_handles_edge_case_inputs(spark):
    docs_df = frame(
        spark,
        [(None, "a b", "old", 7)] * 2,
        "doc_id bigint, text string, N_HIT string, _findings int",
    )
    result_df = find_contamination(docs_df, frame(spark, [], ITEMS_SCHEMA))
    assert_rows_equal(
        result_df.select("n_words", "n_hit", "contaminated", "_findings"),
        [(2, 0, False, 7)] * 2,
    )
    assert (
        find_contamination(
            frame(spark, []), frame(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_scans_texts_once_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(benchmark_contamination(spark, sample_dir))
    assert plan.count("scan_for_windows(") == 1 and "Exchange" not in plan
