"""Rule-based quality filtering, with threshold rules compiled into a single projection of built-in functions.

The metrics follow Rae et al., *Scaling Language Models* (2021), appendix A. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    get,
    least,
    left,
    length,
    lit,
    ltrim,
    regexp_replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from facetframe.llm.columns import (
    WORD_PATTERN,
    let,
    safe_ratio,
    text_of,
    with_struct_fields,
    split_words,
)
from facetframe.llm.stop_words import STOP_WORDS

REPEAT_NGRAM_SIZE = 5
"""A word counts as repeated if it is part of an n-gram of this size that occurs more than once in its text."""

METRICS: dict[str, Callable[[Column], Column]] = {
    "words": lambda counts: counts.n_words,
    "mean_word_length": lambda counts: safe_ratio(counts.word_chars, counts.n_words),
    "symbols_per_word": lambda counts: safe_ratio(counts.n_symbols, counts.n_words),
    "stop_word_share": lambda counts: safe_ratio(counts.n_stop_words, counts.n_words),
    "repeated_word_share": lambda counts: safe_ratio(
        counts.n_repeat_words, counts.n_words
    ),
    "capital_share": lambda counts: safe_ratio(counts.n_capitals, counts.word_chars),
    "duplicate_line_share": lambda counts: safe_ratio(
        counts.n_dup_lines, counts.n_lines
    ),
    "bullet_line_share": lambda counts: safe_ratio(
        counts.n_bullet_lines, counts.n_lines
    ),
    "ellipsis_line_share": lambda counts: safe_ratio(
        counts.n_ellipsis_lines, counts.n_lines
    ),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on one of the :data:`METRICS`, applied to texts with at least ``from_words`` words."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def __post_init__(self) -> None:
        if self.measure not in METRICS:
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {', '.join(METRICS)}"
            )

    def is_broken(self, counts: Column) -> Column:
        value = METRICS[self.measure](counts)
        too_low = lit(False) if self.at_least is None else value < self.at_least
        too_high = lit(False) if self.at_most is None else value > self.at_most
        return (counts.n_words >= self.from_words) & (too_low | too_high)


PROSE_RULES = (
    QualityRule("words", at_least=10),
    QualityRule("repeated_word_share", at_most=0.2),
    QualityRule("mean_word_length", at_least=3, at_most=10, from_words=20),
    QualityRule("symbols_per_word", at_most=0.1),
    QualityRule("stop_word_share", at_least=0.02, from_words=50),
    QualityRule("capital_share", at_most=0.4),
    QualityRule("duplicate_line_share", at_most=0.4),
    QualityRule("bullet_line_share", at_most=0.9, from_words=50),
    QualityRule("ellipsis_line_share", at_most=0.3, from_words=50),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    *,
    text: str = "text",
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add count columns, ``failed_rules`` (the out-of-bounds metrics, in rule order) and ``kept``.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_stop_words``, ``n_repeat_words``,
    ``n_lines``, ``n_dup_lines``, ``n_bullet_lines`` and ``n_ellipsis_lines``. Only lines containing a word are
    counted. Pass ``stop_words`` for languages other than English, French, German and Spanish.

    Null texts are treated as empty, so all their counts and ratios are 0. Texts are never truncated. Rows are
    evaluated independently, so duplicates are preserved and empty input returns an empty DataFrame. Other columns
    pass through, but existing columns with the same name as an output column are overwritten.
    """

    def evaluate_rules(counts: Column) -> Column:
        violations = array(
            *(when(rule.is_broken(counts), rule.measure) for rule in rules)
        ).cast("array<string>")
        failed_rules = array_compact(violations)
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    return with_struct_fields(
        docs, let(compute_text_counts(text_of(text), stop_words), evaluate_rules)
    )


def compute_text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of all counts needed by the metrics, splitting the text into words and lines only once."""

    def build_counts(tokenized: Column) -> Column:
        words, lines = tokenized.words, tokenized.lines
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": length(regexp_replace(text, "[^#*$%&|<>]+", "")),
            "n_capitals": length(regexp_replace(text, r"\P{Lu}+", "")),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(_case_variants(stop_words)))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: left(ltrim(line), lit(1)).isin(*"-*•·"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        struct(split_words(text).alias("words"), lines.alias("lines")), build_counts
    )


def _case_variants(words: Sequence[str]) -> list[str]:
    """Return the case variants of each word. Matching these is cheaper than lowercasing every word in the corpus."""
    return sorted(
        {
            variant
            for word in words
            for variant in (word, word.capitalize(), word.upper())
        }
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words that are part of an n-gram occurring more than once.

    Only texts with duplicate n-gram hashes are sorted, and only those candidate n-grams are compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(REPEAT_NGRAM_SIZE)]

    def hash_ngram(start: Column) -> Column:
        return xxhash64(*get_ngram(start))

    def build_text_ngram(start: Column) -> Column:
        return _ngram_struct(concat_ws(" ", *get_ngram(start)), start)

    def count_from_hashes(hashes: Column) -> Column:
        candidate_starts = let(
            sort_array(transform(hashes, _ngram_struct)), _duplicate_ngram_starts
        )
        starts = let(
            sort_array(transform(candidate_starts, build_text_ngram)),
            _duplicate_ngram_starts,
        )
        return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(
            let(starts, _count_covered_words)
        )

    ngram_hashes = transform(
        sequence(lit(0), size(words) - REPEAT_NGRAM_SIZE), hash_ngram
    )
    return when(
        size(words) > REPEAT_NGRAM_SIZE, let(ngram_hashes, count_from_hashes)
    ).otherwise(0)


def _ngram_struct(window: Column, start: Column) -> Column:
    return struct(window.alias("window"), start.alias("start"))


def _duplicate_ngram_starts(ordered: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        return (ngram.window == get(ordered, index - 1).window) | (
            ngram.window == get(ordered, index + 1).window
        )

    return sort_array(F.filter(ordered, is_duplicate).start)


def _count_covered_words(starts: Column) -> Column:
    """Count the word positions covered by the n-grams at ``starts``, which must be sorted in ascending order."""
    increments = transform(
        starts,
        lambda start, index: least(
            start - get(starts, index - 1), lit(REPEAT_NGRAM_SIZE)
        ),
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
