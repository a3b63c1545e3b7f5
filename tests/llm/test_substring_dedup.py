"""Tests for the run-length index and substring deduplication."""

from itertools import groupby
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from facetframe.llm.phrases import split_into_phrases
from facetframe.llm.queries import repeated_passages
from facetframe.llm.run_index import RunLengthIndex
from facetframe.llm.substring_dedup import remove_duplicate_substrings
from tests.compare import assert_rows_equal, read_records
from tests.llm.corpus import DETERMINISTIC_SETTINGS, frame, prose, sha256

SMALL_ALPHABET_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"abababababab"]), max_size=25
).map(b"".join)


def reference_substring_dedup(
    texts: list[bytes], window_size: int
) -> list[tuple[bytes, int]]:
    """Deduplicate texts in order, returning the retained bytes and number of removed spans for each."""
    seen, results = set(), []
    for text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if (window := text[start : start + window_size]) in seen:
                removal_mask[start : start + window_size] = b"\x01" * window_size
            seen.add(window)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (kept_bytes, sum(is_removed for is_removed, _ in groupby(removal_mask)))
        )
    return results


@DETERMINISTIC_SETTINGS
@given(
    st.lists(SMALL_ALPHABET_STRATEGY, min_size=1, max_size=5),
    st.integers(1, 14),
    st.lists(st.integers(0, 9), max_size=4),
)
def test_index_matches_brute_force(texts, length, duplicate_indices):
    texts = [*texts, *(texts[i % len(texts)] for i in duplicate_indices)]
    index = RunLengthIndex(texts)
    suffixes = [text[start:] for text in texts for start in range(len(text) + 1)] + [
        b""
    ]
    visited = []
    for matches in index.matching_statistics():
        visited += matches.positions.tolist()
        for position, source, match_length in zip(
            matches.positions, matches.sources, matches.lengths
        ):
            assert match_length == len(
                commonprefix([suffixes[position], suffixes[source]])
            )
    assert sorted(visited) == [
        position for position, suffix in enumerate(suffixes) if suffix
    ]
    prefixes = [suffix[:length] for suffix in suffixes]
    repeats = {
        position
        for position, prefix in enumerate(prefixes)
        if len(prefix) == length and prefix in prefixes[:position]
    }
    assert set(index.repeats(length).tolist()) == repeats


def test_duplicate_texts_add_at_most_two_index_runs():
    text = prose(0, 100).encode()
    assert RunLengthIndex([text] * 200).n_runs <= RunLengthIndex([text]).n_runs + 2


@DETERMINISTIC_SETTINGS
@given(SMALL_ALPHABET_STRATEGY, st.integers(1, 20), st.integers(0, 12))
def test_equal_windows_have_equal_anchors(text, anchor_bytes, extra_bytes):
    window_size = anchor_bytes + extra_bytes
    anchor_by_window, covered_offsets = {}, []
    for phrases in split_into_phrases(
        text, 0, len(text) - window_size + 1, window_size, anchor_bytes
    ):
        for anchor, start, stop in zip(*phrases):
            windows = [
                text[offset : offset + window_size] for offset in range(start, stop)
            ]
            assert len(set(windows)) == len(windows)
            assert all(
                anchor_by_window.setdefault(window, anchor) == anchor
                for window in windows
            )
            covered_offsets += range(start, stop)
    assert covered_offsets == list(range(len(text) - window_size + 1))


def test_deduplication_matches_brute_force(spark, corpus_dir):
    texts = dict(
        sorted(
            (doc["doc_id"], (doc["text"] or "").encode())
            for doc in read_records(corpus_dir, "documents")
        )
    )
    expected = [
        (doc_id, len(text), len(text) - len(kept_bytes), n_spans, sha256(kept_bytes))
        for (doc_id, text), (kept_bytes, n_spans) in zip(
            texts.items(), reference_substring_dedup(list(texts.values()), 100)
        )
    ]
    assert_rows_equal(repeated_passages(spark, corpus_dir), expected)


def test_splitting_skewed_anchors_preserves_results(spark):
    passage = prose(0, 20)
    texts = [
        f"{prose(n, 9)}{passage[n % 7 : 50 + n]}{prose(-n, 9)}" for n in range(1, 80)
    ]
    deduped_df = remove_duplicate_substrings(
        frame(spark, list(enumerate(texts))), min_bytes=50, crowded_anchor=1
    )
    expected = reference_substring_dedup([text.encode() for text in texts], 50)
    assert {row.doc_id: bytes(row.kept_bytes) for row in deduped_df.collect()} == dict(
        enumerate(kept_bytes for kept_bytes, _ in expected)
    )


def test_non_skewed_anchors_use_only_index_to_find_repeats(spark, monkeypatch):
    texts = [
        prose(1, 60),
        prose(1, 60),
        *(f"{prose(n, 20)} {prose(2, 40)} {prose(n + 5, 20)}" for n in (3, 4)),
    ]
    docs = frame(spark, list(enumerate(texts)))
    assert_rows_equal(
        remove_duplicate_substrings(docs).where("size(removed) > 0").select("doc_id"),
        [(1,), (3,)],
    )
    monkeypatch.setattr(
        RunLengthIndex, "repeats", lambda index, length: index.text_ends[:0]
    )
    assert remove_duplicate_substrings(docs).where("size(removed) > 0").isEmpty()


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "<abcdé>"),
        (1, "abcdè"),
        (1, "abcdè"),
        (2, "ab"),
        (3, "cd xxxxxx"),
        (4, None),
    ]
    rows += [(5, "1234+"), (5, "1234-")]
    docs = frame(
        spark,
        [(*row, "old", 7) for row in rows],
        "doc_id bigint, text string, removed string, _doc int",
    )
    deduped_rows = (
        remove_duplicate_substrings(docs, min_bytes=4)
        .select("doc_id", "kept_text", "removed", "_doc")
        .collect()
    )
    rows_by_id = {
        doc_id: [tuple(row)[1:] for row in deduped_rows if row.doc_id == doc_id]
        for doc_id, _ in rows
    }
    assert sorted(len(text) for text, _, _ in rows_by_id.pop(5)) == [1, 5]
    assert rows_by_id == {
        None: [("<�>", [(1, 6)], 7)],
        1: [("abcdè", [], 7)] * 2,
        2: [("ab", [], 7)],
        3: [("cd x", [(4, 9)], 7)],
        4: [("", [], 7)],
    }


def test_handles_empty_input_and_rejects_zero_min_bytes(spark):
    assert remove_duplicate_substrings(frame(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_duplicate_substrings(frame(spark, []), min_bytes=0)
