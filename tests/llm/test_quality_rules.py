"""Tests for the threshold-based quality rules and their metrics."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from facetframe.llm.quality_rules import QualityRule, apply_quality_rules
from facetframe.llm.queries import quality_rule_verdicts
from tests.compare import assert_rows_equal, get_physical_plan, read_records
from tests.llm.corpus import frame, prose, words


def reference_quality_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_reference(spark, corpus_dir):
    expected = [
        (doc["doc_id"], *reference_quality_metrics(doc["text"]))
        for doc in read_records(corpus_dir, "documents")
    ]
    assert_rows_equal(
        quality_rule_verdicts(spark, corpus_dir).drop("kept", "failed_rules"), expected
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda first, *rest: length(first))
    texts = [
        prose(0, 80),
        f"{prose(1, 12)} {prose(2, 30)} {prose(1, 12)}",
        "ab c d e f . a bc d e f",
    ]
    result_df = apply_quality_rules(frame(spark, list(enumerate(texts))))
    assert_rows_equal(
        result_df.select("doc_id", "n_repeat_words"), [(0, 0), (1, 24), (2, 0)]
    )


def test_rejects_low_quality_and_keeps_clean_documents(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in quality_rule_verdicts(spark, sample_dir).collect()
    }
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labelled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in read_records(sample_dir, "labels")
    ]
    assert all(
        row.kept for quality, row in labelled_rows if quality and not row.base_failed
    )
    assert not any(row.kept for quality, row in labelled_rows if not quality)


def test_reports_failed_rules_by_name(spark):
    sentences = [prose(seed, 8) for seed in range(8)]
    cases = [
        (prose(0, 80), []),
        (None, ["words"]),
        (prose(0, 80).upper(), ["capital_share"]),
        (prose(0, 80).replace(".", " # | #"), ["symbols_per_word"]),
        (" ".join(f"word{n}" for n in range(60)), ["stop_word_share"]),
        (" ".join(f"extraordinarily{n}" for n in range(30)), ["mean_word_length"]),
        ("\n".join(f" • {sentence}" for sentence in sentences), ["bullet_line_share"]),
        (
            "\n".join(f"{sentence}.. \r" for sentence in sentences),
            ["ellipsis_line_share"],
        ),
        ("Yes.\nNo.\nNo.\nYes.\nYes.\n" + prose(0, 12), ["duplicate_line_share"]),
        (f"{prose(0, 12)} {prose(0, 12)}", ["repeated_word_share"]),
    ]
    result_df = apply_quality_rules(
        frame(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    )
    expected = [
        (doc_id, failed_rules, not failed_rules)
        for doc_id, (_, failed_rules) in enumerate(cases)
    ]
    assert_rows_equal(result_df.select("doc_id", "failed_rules", "kept"), expected)


def test_threshold_is_inclusive(spark):
    fillers = [f"w{n}" for n in range(40)]
    texts = [" ".join([*"abcde", *fillers[:count], *"abcde"]) for count in (40, 39)]
    result_df = apply_quality_rules(
        frame(spark, list(enumerate(texts))),
        [QualityRule("repeated_word_share", at_most=0.2)],
    )
    assert_rows_equal(
        result_df.select("n_words", "n_repeat_words", "kept"),
        [(50, 10, True), (49, 10, False)],
    )


def test_edge_case_inputs(spark):
    schema = "`a.b` string, KEPT string, _result int"
    result_df = apply_quality_rules(
        frame(spark, [("x y", "old", 1)] * 2, schema), [], text="a.b"
    )
    assert_rows_equal(
        result_df.select("kept", "_result", "n_words"), [(True, 1, 2)] * 2
    )
    assert apply_quality_rules(frame(spark, [])).count() == 0
    with pytest.raises(ValueError, match="unknown measure"):
        QualityRule("beauty", at_least=1)


def test_plan_is_a_projection_without_python_udfs_or_shuffles(spark, sample_dir):
    plan = get_physical_plan(quality_rule_verdicts(spark, sample_dir))
    assert not re.search("Python|Exchange", plan)
    assert plan.count("regexp_extract_all") == 1
