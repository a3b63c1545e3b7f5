"""Mine collocations (strongly associated word sequences such as "power supply") for each language in a corpus.

The counts come from :mod:`~facetframe.llm.phrase_counts`. Every subphrase of a frequent phrase is also frequent, so the
counts of all of a phrase's prefixes and suffixes can be derived from its two subphrases that are one word shorter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    array_prepend,
    asc,
    call_function,
    coalesce,
    col,
    desc,
    element_at,
    get,
    lit,
    struct,
    transform,
)

from facetframe.collection import quoted
from facetframe.llm.phrase_counts import count_phrases
from facetframe.operators.joins import LookupTable
from facetframe.operators.ranking import top_n_per_group
from facetframe.scratch import checkpoint

UNKNOWN_LANGUAGE = "und"
MAX_SCORE = 1_000_000
"""The score of a phrase whose parts only ever occur together."""


def mine_collocations(
    docs: DataFrame,
    *,
    max_words: int = 3,
    min_count: int = 10,
    covered_percent: int = 50,
    limit: int = 2_000,
    text: str = "text",
    language: str = "lang",
    words_per_task: int = 1_000_000,
) -> DataFrame:
    """Return each language's top ``limit`` phrases of 2 to ``max_words`` words with at least ``min_count`` occurrences.

    The columns are ``language``, a 1-based ``rank``, ``phrase``, ``count``, the fields of :func:`find_weakest_split`,
    and the language's ``total_words``. A phrase is dropped if a longer one accounts for at least ``covered_percent`` of
    its occurrences. Score ties are broken by descending count, then by phrase in UTF-8 byte order.

    Null texts are treated as empty and null languages as ``und``. Texts are never truncated, and duplicate rows are
    counted separately. Empty input gives empty output, and other columns are ignored.
    """
    if max_words < 2:
        raise ValueError("a collocation has at least two words")
    language_col = coalesce(quoted(language).cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(language_col.alias("lang"), quoted(text).alias("text"))
    counts = checkpoint(
        count_phrases(
            texts,
            max_words=max_words,
            min_count=min_count,
            words_per_task=words_per_task,
        )
    )
    candidates = _drop_subsumed_phrases(
        _with_split_counts(counts, max_words), covered_percent
    )
    weakest_split = find_weakest_split(col("count"), col("lefts"), col("rights"))
    scored = candidates.withColumn("weakest", weakest_split).select(
        "language", "phrase", "count", "weakest.*"
    )
    top_phrases = top_n_per_group(
        scored,
        ["language"],
        [desc("score"), desc("count"), asc("phrase")],
        limit,
        "rank",
    )
    totals = (
        counts.where(col("n_words") == 0)
        .groupBy("language")
        .agg(F.sum("count").alias("total_words"))
    )
    return LookupTable(totals, ["language"]).join(
        top_phrases.select("language", "rank", *scored.columns[1:])
    )


def find_weakest_split(
    count: Column, left_counts: Column, right_counts: Column
) -> Column:
    """Return the ``left_count``, ``right_count`` and ``score`` of a phrase's lowest-scoring split (leftmost on ties).

    ``left_counts`` and ``right_counts`` hold the prefix and suffix counts for the split at each word boundary. A split
    scores ``MAX_SCORE * count**2 // (left_count * right_count)``, computed with exact arithmetic.
    """

    def score_split(left: Column, index: Column) -> Column:
        right = get(right_counts, index)
        score = call_function(
            "div",
            _multiply_as_decimal(count, count) * MAX_SCORE,
            _multiply_as_decimal(left, right),
        ).alias("score")
        split = struct(left.alias("left_count"), right.alias("right_count"), score)
        return struct(score, index.alias("number"), split.alias("cut"))

    return array_min(transform(left_counts, score_split))["cut"]


def _with_split_counts(counts: DataFrame, max_words: int) -> DataFrame:
    """Return the multi-word phrases with the prefix (``lefts``) and suffix (``rights``) counts of each split."""
    empty_counts = array().cast("array<bigint>")
    levels = [
        counts.where(col("n_words") == 1).withColumns(
            {"lefts": empty_counts, "rights": empty_counts}
        )
    ]
    for n_words in range(2, max_words + 1):
        split_counts = array_append("lefts", col("count")), array_prepend(
            "rights", col("count")
        )
        subphrases = (
            levels[-1]
            .select("language", "phrase", *split_counts)
            .toDF("language", "part", "as_head", "as_tail")
        )
        lookup = LookupTable(subphrases, ["language", "part"])
        phrases = counts.where(col("n_words") == n_words)
        phrases = (
            lookup.join(phrases.withColumn("part", _head()))
            .drop("as_tail")
            .withColumnRenamed("as_head", "lefts")
        )
        phrases = (
            lookup.join(phrases.withColumn("part", _drop_first_word()))
            .drop("as_head")
            .withColumnRenamed("as_tail", "rights")
        )
        levels.append(checkpoint(phrases.drop("part")))
    return reduce(DataFrame.union, levels[1:])


def _drop_subsumed_phrases(phrases: DataFrame, covered_percent: int) -> DataFrame:
    """Drop phrases for which a longer phrase accounts for at least ``covered_percent`` of the occurrences.

    The most frequent containing phrase is always one word longer, so only those are compared.
    """
    longer_phrases = phrases.where(col("n_words") > 2)
    prefixes, suffixes = (
        longer_phrases.where(
            100 * col("count") >= covered_percent * subphrase_count
        ).select("language", subphrase.alias("phrase"))
        for subphrase, subphrase_count in (
            (_head(), element_at("lefts", -1)),
            (_drop_first_word(), element_at("rights", 1)),
        )
    )
    return LookupTable(
        prefixes.union(suffixes).distinct(), ["language", "phrase"]
    ).screened_join(phrases, "left_anti")


def _head() -> Column:
    """Return the phrase without its last word."""
    return call_function("substring_index", col("phrase"), lit(" "), col("n_words") - 1)


def _drop_first_word() -> Column:
    """Return the phrase without its first word."""
    return call_function("substring_index", col("phrase"), lit(" "), 1 - col("n_words"))


def _multiply_as_decimal(left: Column, right: Column) -> Column:
    return left.cast("decimal(19, 0)") * right.cast("decimal(19, 0)")
