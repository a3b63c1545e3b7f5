"""Tests for phrase counting and collocation mining against a brute-force reference implementation."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from facetframe.llm.collocations import mine_collocations, find_weakest_split
from facetframe.llm.phrase_counts import (
    _find_skewed_prefixes,
    _EncodedWords,
    count_phrases,
)
from facetframe.llm.queries import top_collocations
from facetframe.llm.suffix_sort import SuffixPartitions, find_frequent_prefixes
from tests.compare import assert_rows_equal, read_records
from tests.llm.corpus import DETERMINISTIC_SETTINGS, ascii_lower, frame

TEXTS_SCHEMA = "lang string, text string"


def reference_phrase_counts(rows, max_words) -> Counter:
    """Count occurrences by ``(language, phrase)``. The empty phrase holds the language's total word count."""
    counts = Counter()
    for language, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                stops = range(start, min(start + max_words, len(words)) + 1)
                counts.update(
                    ("und" if language is None else language, words[start:stop])
                    for stop in stops
                )
    return counts


def reference_collocations(
    rows, max_words=3, min_count=10, covered_percent=50, limit=2000
):
    counts = reference_phrase_counts(rows, max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    covered = {
        (language, words[start:stop])
        for (language, words), count in candidates.items()
        for stop in range(len(words) + 1)
        for start in range(stop)
        if stop - start < len(words)
        and 100 * count >= covered_percent * counts[language, words[start:stop]]
    }
    scored = []
    for language, words in candidates.keys() - covered:
        count = counts[language, words]
        split_counts = [
            (counts[language, words[:i]], counts[language, words[i:]])
            for i in range(1, len(words))
        ]
        score, _, *weakest_split = min(
            (10**6 * count**2 // (a * b), i, a, b)
            for i, (a, b) in enumerate(split_counts)
        )
        scored.append(
            (
                language,
                " ".join(words),
                count,
                *weakest_split,
                counts[language, ()],
                score,
            )
        )
    ranks = Counter()
    for language, *fields in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[language] += 1
        if ranks[language] <= limit:
            yield language, ranks[language], *fields


def generate_random_docs(n_docs: int) -> list[tuple]:
    rng = random.Random(0)
    vocab = ["the", "The", "of", "é", "É", "😀", "￿", "a\x00", *"bcd", ",", "\t", "x."]
    weights = [9, 9, 9, *[1] * (len(vocab) - 3)]
    texts = [" ".join(rng.choices(vocab, weights, k=80)) for _ in range(n_docs)]
    return [(rng.choice(["en", "a b", ""]), text) for text in texts]


def test_top_collocations_match_brute_force(spark, corpus_dir):
    expected = list(
        reference_collocations(
            (doc["lang"], doc["text"]) for doc in read_records(corpus_dir, "documents")
        )
    )
    assert expected
    assert_rows_equal(top_collocations(spark, corpus_dir), expected)


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.tuples(st.integers(-1, 3), st.integers(1, 3)), min_size=1, max_size=60),
    st.integers(1, 6),
)
def test_frequent_prefix_counts_match_brute_force(entries, min_count):
    words = np.array([word for word, _ in entries] + [-1])
    weights = np.array([weight for _, weight in entries])
    expected = Counter()
    for start, weight in enumerate(weights):
        phrases = (tuple(words[start : start + depth]) for depth in range(1, 5))
        expected.update({phrase: weight for phrase in phrases if -1 not in phrase})

    all_suffixes = SuffixPartitions(
        np.arange(len(weights)), weights, np.array([len(weights)])
    )
    prefixes = find_frequent_prefixes(words, all_suffixes, 4, min_count)

    counts = [
        (tuple(words[pos : pos + depth]), count)
        for depth, *pairs in prefixes
        for pos, count in zip(*pairs)
    ]
    assert sorted(counts) == sorted(
        entry for entry in expected.items() if entry[1] >= min_count
    )


@pytest.mark.parametrize(
    ("max_words", "words_per_task"), [(1, 100), (3, 10**6), (4, 400)]
)
def test_phrase_counts_are_independent_of_skew_handling(
    spark, max_words, words_per_task
):
    rows = generate_random_docs(60)
    docs_df = frame(spark, rows, TEXTS_SCHEMA).repartition(5)
    counts_df = count_phrases(
        docs_df, max_words=max_words, min_count=3, words_per_task=words_per_task
    )
    expected = [
        (lang, " ".join(words), n)
        for (lang, words), n in reference_phrase_counts(rows, max_words).items()
        if n >= 3
    ]
    assert_rows_equal(counts_df.groupBy("language", "phrase").sum("count"), expected)


def test_skewed_bigram_is_balanced_across_routes(spark):
    text = "".join(f"of the w{i}\n" for i in range(4_000)).encode()
    skewed = _find_skewed_prefixes(
        frame(spark, [("en", text)], "language string, text binary"),
        3,
        words_per_task=1_000,
    )
    words = _EncodedWords.of(pa.record_batch({"language": ["en"], "text": [text]}))

    def get_max_load_fraction(skewed_prefixes) -> float:
        loads = Counter()
        for block in pa.Table.from_batches(
            words.blocks(3, skewed_prefixes, routes=40)
        ).to_pylist():
            loads[block["route"]] += len(block["weights"])
        return max(loads.values()) / loads.total()

    assert (
        len(skewed) == 3
        and get_max_load_fraction(skewed) < 1.3 / 40
        and get_max_load_fraction(skewed[:0]) > 1 / 3
    )


def test_custom_settings_and_ties_match_brute_force(spark, no_broadcasts):
    rows = generate_random_docs(40)
    result_df = mine_collocations(
        frame(spark, rows, TEXTS_SCHEMA),
        max_words=4,
        min_count=2,
        covered_percent=70,
        limit=150,
    )
    assert_rows_equal(
        result_df.select(*result_df.columns[:-2], "total_words", "score"),
        reference_collocations(rows, 4, 2, 70, 150),
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_leftmost_split(spark):
    count = 10**15
    weakest_split = find_weakest_split(
        lit(count), lit([count + 2, count]), lit([count, count + 3])
    )
    assert_rows_equal(
        spark.range(1).select(weakest_split), [((count + 2, count, 999_999),)]
    )


def test_handles_edge_case_inputs(spark):
    rows = [
        *[(None, "A b")] * 5,
        *[("und", "a B.")] * 5,
        ("en", None),
        ("en", ""),
        ("de", "x y, " * 1_000_000),
    ]
    docs_df = frame(
        spark,
        [(*row, "own", "own") for row in rows],
        f"{TEXTS_SCHEMA}, language string, count string",
    )
    expected = [
        ("und", 1, "a b", 10, 10, 10, 10**6, 20),
        ("de", 1, "x y", *[10**6] * 4, 2 * 10**6),
    ]
    assert_rows_equal(mine_collocations(docs_df), expected)
    assert mine_collocations(frame(spark, [], TEXTS_SCHEMA)).collect() == []
    assert (
        mine_collocations(
            frame(spark, [("en", None), (None, " .")], TEXTS_SCHEMA)
        ).collect()
        == []
    )
