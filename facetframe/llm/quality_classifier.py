"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions vote on every document. Expectation-maximisation estimates their accuracies from
vote pattern counts over the whole corpus. The posteriors then serve as soft labels for a logistic regression over
hashed features, which also scores the documents on which the labelling functions abstain or disagree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, arrow_udf, col, struct
from pyspark.sql.pandas.types import from_arrow_type

from facetframe.llm.columns import bytes_of, deterministic_uniform, with_struct_fields
from facetframe.llm.label_model import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    fit_label_model,
    sigmoid,
)
from facetframe.llm.text_profile import TextProfile
from facetframe.scratch import checkpoint

MAX_LABELLERS = 12
"""Vote pattern counts are collected to the driver, and ``n`` labellers can produce up to ``3**n`` patterns."""

_EXAMPLE_TYPE = pa.struct(
    [
        ("votes", pa.list_(pa.int8())),
        ("indices", pa.list_(pa.int32())),
        ("values", pa.list_(pa.float32())),
    ]
)
_LEARNING_RATE = 0.5
_MIN_EPOCHS = 4
_MIN_STEPS = 5_000


@dataclass(frozen=True)
class Labeller:
    """A labelling function that votes on one :class:`TextProfile` metric.

    It votes ``GOOD`` inside the ``good`` range and ``BAD`` outside the ``tolerated`` range. It abstains in between,
    and on texts with fewer than ``from_words`` words.
    """

    measure: str
    good: tuple[float, float]
    tolerated: tuple[float, float]
    from_words: int = 1

    def vote(self, profile: TextProfile) -> int:
        value = profile.measures[self.measure]
        if profile.n_words < self.from_words:
            return ABSTAIN
        if self.good[0] <= value <= self.good[1]:
            return GOOD
        return ABSTAIN if self.tolerated[0] <= value <= self.tolerated[1] else BAD


PROSE_LABELLERS = (
    Labeller("letters_per_word", good=(3.5, 9), tolerated=(3, 15), from_words=20),
    Labeller("symbols_per_word", good=(0, 0.02), tolerated=(0, 0.1)),
    Labeller("outcries_per_word", good=(0, 0.05), tolerated=(0, 0.3), from_words=5),
    Labeller("punctuation_share", good=(0, 0.07), tolerated=(0, 0.12), from_words=20),
    Labeller("capital_share", good=(0, 0.1), tolerated=(0, 0.4), from_words=5),
    Labeller(
        "stop_word_share", good=(0.12, 0.7), tolerated=(0.03, 0.85), from_words=40
    ),
    Labeller("top_word_share", good=(0, 0.12), tolerated=(0, 0.25), from_words=30),
    Labeller("word_variety", good=(0.8, 1), tolerated=(0.72, 1), from_words=20),
    Labeller("stutter_share", good=(0, 0.05), tolerated=(0, 0.3), from_words=10),
    Labeller(
        "repeated_triple_share", good=(0, 0.15), tolerated=(0, 0.5), from_words=10
    ),
    Labeller("duplicate_line_share", good=(0, 0.1), tolerated=(0, 0.4), from_words=20),
    Labeller("finished_line_share", good=(0.9, 1), tolerated=(0.4, 1), from_words=20),
)


@dataclass(frozen=True)
class QualityModel:
    """The labellers' estimated accuracies and the scorer's weight for each hashed feature."""

    label_model: LabelModel
    weights: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = PROSE_LABELLERS,
    *,
    text: str = "text",
    max_examples: int = 10_000,
    max_accuracy_on_bad: float = 0.7,
    dimensions: int = 1 << 17,
    seed: int = 0,
) -> QualityModel:
    """Fit the label model on all of ``docs``, and the scorer on a sample of at most ``max_examples`` distinct texts.

    Each labeller's estimated recall on low-quality documents is capped at ``max_accuracy_on_bad``, so that one
    dominant type of low-quality text does not cause the other types to be classified as good.

    Sampling is based on a hash of the text, so the model is independent of ids and partitioning, and duplicate texts
    count as one example. Null texts and texts without words do not contribute to training. If there are no other
    texts, the model scores every document that contains a word as 0.5.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"use from 1 to {MAX_LABELLERS} labellers")
    if not 0 < max_accuracy_on_bad <= 1:
        raise ValueError("max_accuracy_on_bad must be above 0 and at most 1")

    def apply_labellers(profile: TextProfile) -> list[int]:
        return [labeller.vote(profile) for labeller in labellers]

    def build_example(profile: TextProfile) -> tuple[list[int], np.ndarray, np.ndarray]:
        indices, values = profile.features(dimensions)
        return (
            apply_labellers(profile),
            indices.astype(np.int32),
            values.astype(np.float32),
        )

    @arrow_udf("array<tinyint>")
    def votes_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [apply_labellers(TextProfile(text.as_py())) for text in texts],
            pa.list_(pa.int8()),
        )

    @arrow_udf(from_arrow_type(_EXAMPLE_TYPE))
    def example_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [build_example(TextProfile(text.as_py())) for text in texts], _EXAMPLE_TYPE
        )

    texts = docs.select(bytes_of(text).alias("text"))
    pattern_counts = sorted(
        texts.groupBy(votes_udf("text"))
        .agg(F.count("*"), approx_count_distinct("text"))
        .collect()
    )
    votes = np.array([pattern for pattern, _, _ in pattern_counts], np.int8).reshape(
        -1, len(labellers)
    )
    label_model = fit_label_model(
        votes,
        np.array([count for _, count, _ in pattern_counts], float),
        max_accuracy_on_bad,
    )

    fraction = max_examples / max(
        sum(n_distinct for _, _, n_distinct in pattern_counts), 1
    )
    sampled_texts = (
        texts.withColumn("draw", deterministic_uniform(col("text"), seed=seed))
        .where(col("draw") < fraction)
        .distinct()
    )
    sample = checkpoint(
        sampled_texts.select("draw", example_udf("text").alias("example"))
    )
    examples = sample.orderBy("draw").limit(max_examples).select("example.*").toArrow()
    return QualityModel(label_model, _fit_scorer(examples, label_model, dimensions))


def score_quality(
    docs: DataFrame, model: QualityModel, *, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Add ``quality_score`` (the probability that the text is good) and ``kept`` (score is at least ``threshold``).

    Null texts and texts without words score 0. Texts are never truncated. Rows are scored independently, so
    duplicates are preserved and empty input returns an empty DataFrame. Other columns pass through, but existing
    columns with the same name as an output column are overwritten.
    """
    weights = model.weights.astype(np.float32)

    def predict_probability(profile: TextProfile) -> float:
        indices, values = profile.features(len(weights))
        return sigmoid((weights[indices] * values).sum()) if profile.n_words else 0.0

    @arrow_udf("double")
    def quality_score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [predict_probability(TextProfile(text.as_py())) for text in texts],
            pa.float64(),
        )

    score = quality_score_udf(bytes_of(text))
    return with_struct_fields(
        docs, struct(score.alias("quality_score"), (score >= threshold).alias("kept"))
    )


def _fit_scorer(
    examples: pa.Table, label_model: LabelModel, dimensions: int
) -> np.ndarray:
    """Fit a logistic regression to the posterior soft labels using stochastic gradient descent."""
    votes = np.array(examples["votes"].to_pylist(), np.int8).reshape(
        -1, len(label_model.accuracy_on_good)
    )
    rows = zip(
        examples["indices"],
        examples["values"],
        label_model.posterior(votes),
        (votes != ABSTAIN).any(axis=1),
    )
    labelled = [
        (indices.values.to_numpy(), values.values.to_numpy(), label)
        for indices, values, label, has_vote in rows
        if has_vote
    ]
    weights = np.zeros(dimensions)
    for epoch in range(max(_MIN_EPOCHS, _MIN_STEPS // max(len(labelled), 1))):
        learning_rate = _LEARNING_RATE / math.sqrt(epoch + 1)
        for indices, values, label in labelled:
            error = label - sigmoid((weights[indices] * values).sum())
            np.add.at(weights, indices, learning_rate * error * values)
    return weights
