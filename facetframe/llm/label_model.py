"""Estimate the accuracy of noisy labellers from their agreement, without ground-truth labels.

This is the two-class model of Dawid and Skene, *Maximum likelihood estimation of observer error-rates using the EM
algorithm* (1979). A vote is :data:`GOOD`, :data:`BAD` or :data:`ABSTAIN`, and abstentions carry no information.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# Pseudo-counts of correct and incorrect votes per labeller. They assume that a heuristic rarely rejects a good document
# but often misses a bad one, which makes the two classes identifiable and stabilises the estimates on small samples.
_GOOD_ACCURACY_PRIOR = (9.9, 0.1)
_BAD_ACCURACY_PRIOR = (1.0, 1.0)
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and each labeller's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of votes."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_vote_weights
            + (votes == BAD) @ bad_vote_weights
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_accuracy_on_bad: float = 1.0
) -> LabelModel:
    """Fit the model by expectation-maximisation over the distinct rows of ``votes``, weighted by ``counts``.

    When one type of bad document dominates, the labellers that detect it appear to have near-perfect recall, so their
    ``GOOD`` votes cause other types to be classified as good. Setting ``max_accuracy_on_bad`` below 1 caps the weight
    of any ``GOOD`` vote.
    """
    prob_good = np.where((votes == BAD).any(axis=1), 0.0, 1.0)
    for _ in range(_MAX_ITERATIONS):
        n_good = counts * prob_good
        n_bad = counts * (1 - prob_good)
        accuracy_on_bad = _smoothed_accuracy(
            n_bad @ (votes == BAD), n_bad @ (votes == GOOD), _BAD_ACCURACY_PRIOR
        )
        model = LabelModel(
            good_share=(n_good.sum() + 2) / (counts.sum() + 3),
            accuracy_on_good=_smoothed_accuracy(
                n_good @ (votes == GOOD), n_good @ (votes == BAD), _GOOD_ACCURACY_PRIOR
            ),
            accuracy_on_bad=np.minimum(accuracy_on_bad, max_accuracy_on_bad),
        )
        prev_prob_good = prob_good
        prob_good = model.posterior(votes)
        if np.allclose(prob_good, prev_prob_good, rtol=0, atol=_TOLERANCE):
            break
    return model


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _smoothed_accuracy(
    correct: np.ndarray, incorrect: np.ndarray, prior: tuple[float, float]
) -> np.ndarray:
    return (correct + prior[0]) / (correct + incorrect + sum(prior))
