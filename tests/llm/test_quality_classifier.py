"""Tests for the label model and the quality classifier trained on its labels."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from facetframe.llm.columns import deterministic_uniform
from facetframe.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from facetframe.llm.quality_classifier import (
    PROSE_LABELLERS,
    score_quality,
    train_quality_model,
)
from facetframe.llm.queries import quality_scores, read_table
from facetframe.llm.text_profile import TextProfile
from tests.compare import assert_rows_equal, read_records
from tests.llm.corpus import frame, prose


def test_expectation_maximisation_recovers_known_accuracies():
    rng = np.random.default_rng(0)
    good_accuracy = np.array([0.95, 0.9, 0.7, 0.99, 0.6])
    bad_accuracy = np.array([0.9, 0.6, 0.8, 0.4, 0.6])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, good_accuracy, bad_accuracy
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(good_accuracy, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(bad_accuracy, abs=0.02)


def reference_posteriors(votes: list[list[int]]) -> list[float]:
    """Return each document's posterior probability of being good, using unvectorised expectation-maximisation."""
    posteriors = [float(BAD not in doc_votes) for doc_votes in votes]
    for _ in range(500):
        prior = (sum(posteriors) + 2) / (len(votes) + 3)
        joint_good, joint_bad = [prior] * len(votes), [1 - prior] * len(votes)
        for labeller_votes in zip(*votes):
            good_counts = {
                vote: sum(p for p, v in zip(posteriors, labeller_votes) if v == vote)
                for vote in (GOOD, BAD)
            }
            bad_counts = {
                vote: labeller_votes.count(vote) - good_counts[vote]
                for vote in (GOOD, BAD)
            }
            good_accuracy = (good_counts[GOOD] + 9.9) / (
                good_counts[GOOD] + good_counts[BAD] + 10
            )
            bad_accuracy = min(
                (bad_counts[BAD] + 1) / (bad_counts[GOOD] + bad_counts[BAD] + 2), 0.7
            )
            for i, vote in enumerate(labeller_votes):
                joint_good[i] *= {
                    GOOD: good_accuracy,
                    BAD: 1 - good_accuracy,
                    ABSTAIN: 1,
                }[vote]
                joint_bad[i] *= {GOOD: 1 - bad_accuracy, BAD: bad_accuracy, ABSTAIN: 1}[
                    vote
                ]
        posteriors = [
            p_good / (p_good + p_bad) for p_good, p_bad in zip(joint_good, joint_bad)
        ]
    return posteriors


def test_training_and_scoring_match_reference(spark):
    texts = [
        *(prose(seed, 30 + seed) for seed in range(20)),
        *("BUY $$$ now!!! " * count for count in range(5, 10)),
    ]
    docs = frame(spark, list(enumerate(texts))).orderBy(
        deterministic_uniform(col("text").cast("binary"), seed=0)
    )
    profiles = {row.doc_id: TextProfile(row.text.encode()) for row in docs.collect()}
    labels = reference_posteriors(
        [
            [labeller.vote(profile) for labeller in PROSE_LABELLERS]
            for profile in profiles.values()
        ]
    )
    examples = [
        list(zip(*(part.tolist() for part in profile.features(512))))
        for profile in profiles.values()
    ]
    weights = [0.0] * 512

    def predict_proba(example) -> float:
        return 1 / (
            1 + math.exp(-sum(weights[index] * value for index, value in example))
        )

    for epoch in range(5_000 // len(texts)):
        for example, label in zip(examples, labels):
            step = 0.5 / math.sqrt(epoch + 1) * (label - predict_proba(example))
            for index, value in example:
                weights[index] += step * value

    scored_df = score_quality(docs, train_quality_model(docs, dimensions=512)).select(
        "doc_id", "quality_score"
    )
    assert dict(scored_df.collect()) == pytest.approx(
        dict(zip(profiles, map(predict_proba, examples))), abs=1e-5
    )


def test_accuracy_on_held_out_manual_labels(spark, sample_dir):
    kept_by_id = {
        row.doc_id: row.kept for row in quality_scores(spark, sample_dir).collect()
    }
    assert len(kept_by_id) == len(read_records(sample_dir, "documents"))
    labels = read_records(sample_dir, "labels")
    assert (
        np.mean([kept_by_id[label["doc_id"]] for label in labels if label["quality"]])
        >= 0.99
    )
    assert (
        np.mean(
            [kept_by_id[label["doc_id"]] for label in labels if not label["quality"]]
        )
        <= 0.05
    )


def test_high_volume_spam_does_not_mask_other_low_quality_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    # Synthetic near-duplicate spam that makes up a third of all rows.
    line = "CLICK, HERE, FOR THE BEST, CHEAP, WATCHES, ONLINE, TODAY, FRIENDS.\n"
    spam_df = frame(
        spark, [(-n, f"{line * 12}OFFER {n}.") for n in range(1, docs.count() // 2)]
    )
    scored_df = score_quality(
        docs.union(spam_df), train_quality_model(docs.union(spam_df))
    )
    kept_by_id = dict(scored_df.select("doc_id", "kept").collect())
    labels = read_records(sample_dir, "labels")
    assert not any(is_kept for doc_id, is_kept in kept_by_id.items() if doc_id < 0)
    assert (
        np.mean([kept_by_id[label["doc_id"]] for label in labels if label["quality"]])
        >= 0.99
    )
    assert (
        np.mean(
            [kept_by_id[label["doc_id"]] for label in labels if not label["quality"]]
        )
        <= 0.05
    )


def test_model_trained_on_sample_is_deterministic_and_classifies_unseen_texts(
    spark, sample_dir
):
    docs = read_table(spark, sample_dir, "documents")
    model, retrained_model = (
        train_quality_model(df, max_examples=400) for df in (docs, docs.repartition(3))
    )
    assert np.array_equal(model.weights, retrained_model.weights)
    cases = [
        (prose(0, 200), True),
        (prose(1, 100_000), True),
        ("buy now " * 90, False),
        (None, False),
        (" \n", False),
    ]
    scored_df = score_quality(
        frame(spark, [(n, text) for n, (text, _) in enumerate(cases)]), model
    )
    assert_rows_equal(
        scored_df.select("doc_id", "kept"),
        [(n, is_kept) for n, (_, is_kept) in enumerate(cases)],
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    rows = [
        (seed, prose(seed, 1 + seed**2 % 300), "old") for seed in [*range(60), 0, 0]
    ]
    docs = frame(spark, rows, "doc_id bigint, text string, kept string")
    assert_rows_equal(
        score_quality(docs, train_quality_model(docs)).select("kept"),
        [(True,)] * len(rows),
    )


def test_empty_input(spark):
    model = train_quality_model(frame(spark, []))
    assert score_quality(frame(spark, []), model).collect() == []
    assert (
        score_quality(frame(spark, [(1, "word")]), model).first().quality_score == 0.5
    )
