"""Test that regex-based text matching agrees with a reference tokenizer on random edge-case strings."""

import random
from fnmatch import fnmatchcase

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, repeat

from facetframe.functions import text
from tests import brute_force

ALPHABET = "aaabbAB𠀋𐐀iİk\N{KELVIN SIGN}Σσ²é\N{COMBINING ACUTE ACCENT}🔥 -_.%\\\n"


def random_strings(alphabet, count, max_length):
    rng = random.Random(alphabet)
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
            for _ in range(count)
        }
    )


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(
        [(value,) for value in ["", *random_strings(ALPHABET, 1500, 9)]], "text string"
    )


def verdicts(df, predicate, arguments):
    rows = df.select(
        "text", array(*(predicate(col("text"), argument) for argument in arguments))
    ).collect()
    return [
        (value, argument, matched)
        for value, results in rows
        for argument, matched in zip(arguments, results)
    ]


@given(st.text())
def test_query_values_are_tokenized_by_unicode_category(value):
    assert text.tokenize(value) == brute_force.tokens(value)


def test_column_tokens_match_brute_force(texts):
    for value, tokens in texts.select("text", text.tokens(col("text"))).collect():
        assert tuple(tokens) == brute_force.tokens(value)


def test_phrase_matching(texts):
    phrases = {text.tokenize(value) for value in random_strings(ALPHABET, 150, 4)} - {
        ()
    }
    for value, terms, matched in verdicts(texts, text.has_phrase, sorted(phrases)):
        assert matched == brute_force.has_phrase(value, " ".join(terms)), (value, terms)


def test_wildcard_matching_on_tokens(texts):
    for value, pattern, matched in verdicts(
        texts, text.has_token_like, random_strings("aaB𠀋_***??", 150, 5)
    ):
        assert matched == any(
            fnmatchcase(token, pattern.lower()) for token in brute_force.tokens(value)
        ), (value, pattern)


def test_wildcard_matching_on_keywords(texts):
    for value, pattern, matched in verdicts(
        texts, text.is_like, random_strings("aB𠀋 _.%\\\n*****???", 150, 5)
    ):
        assert matched == fnmatchcase(value, pattern), (value, pattern)


def test_repeated_wildcards_avoid_catastrophic_backtracking(spark):
    long_token_df = spark.range(1).select(
        repeat(col("id").cast("string"), 100_000).alias("text")
    )
    for predicate in (text.has_token_like, text.is_like):
        assert not long_token_df.select(
            predicate(col("text"), "*0" * 12 + "*1")
        ).first()[0]
