"""A linear-chain conditional random field over hashed features, vectorized across sequences with NumPy.

See Lafferty, McCallum and Pereira, *Conditional random fields* (2001).

Decoding splits a long sequence into chunks that are processed in parallel. Each chunk is recomputed with the boundary
scores of the previous chunk until those converge (Maleki, Musuvathi and Mytkowicz, *Parallelizing dynamic programming
through rank convergence*, 2014). Scores are quantized to integers, so the labels exactly match a single Viterbi pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from facetframe.llm.arrays import ranges

_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 0.002
# Together, these three values keep the cumulative scores within a chunk from overflowing int32.
_STRETCH_TOKENS = 512
_STEPS_PER_UNIT = 4096
_LARGEST_SCORE = 250


class Sequences(NamedTuple):
    """Concatenated sequences with the given positive ``lengths``. ``features`` has one column of indices per token."""

    features: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters: ``weights`` indexed by (feature, label) and ``transitions`` by (previous label, next label)."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(
        self,
        sequences: Sequences,
        initial_scores: np.ndarray | None = None,
        next_label: int | None = None,
    ) -> np.ndarray:
        """Return the most likely label sequence, one label per token, using the Viterbi algorithm.

        If the first sequence began in an earlier call, pass the :meth:`carried_scores` of those earlier tokens as
        ``initial_scores``. If the last sequence continues past this call, pass the following label as ``next_label``.
        """
        chunks = _SequenceChunks(sequences.lengths)
        transitions_to = _quantize_scores(self.transitions).T
        best_scores = self._best_scores(sequences, chunks, initial_scores)
        last_tokens = chunks.starts + chunks.lengths - 1
        if next_label is not None:
            best_scores[-1] += transitions_to[next_label]
        labels = np.zeros(len(best_scores), np.int8)
        stale_chunks = np.arange(len(last_tokens))
        boundaries = last_tokens[chunks.sequels - 1]
        labels[last_tokens] = best_scores[last_tokens].argmax(axis=1)

        def backtrack(tokens: np.ndarray) -> np.ndarray:
            return (
                best_scores.take(tokens, axis=0)
                + transitions_to.take(labels[tokens + 1], axis=0)
            ).argmax(axis=1)

        while len(stale_chunks):
            lattice = chunks.lattice(stale_chunks)
            for prev, _ in reversed(lattice.steps):
                labels[lattice.tokens[prev]] = backtrack(lattice.tokens[prev])
            boundary_labels = backtrack(boundaries)
            stale_chunks, labels[boundaries] = (
                chunks.sequels[boundary_labels != labels[boundaries]] - 1,
                boundary_labels,
            )
        return labels

    def carried_scores(
        self, sequences: Sequences, initial_scores: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the boundary scores that :meth:`decode` needs to continue the last sequence in a later call."""
        return self._handed_over(
            self._best_scores(
                sequences, _SequenceChunks(sequences.lengths), initial_scores
            )[-1:]
        )[0]

    def expectations(self, sequences: Sequences) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
        lattice = _PackedSequences(sequences.lengths)
        emissions = lattice.laid_out(self._emissions(sequences)).astype(float)
        exp_emissions = np.exp(emissions - emissions.max(axis=0))
        exp_transitions = np.exp(self.transitions.astype(float))
        forward = exp_emissions / exp_emissions.sum(axis=0)
        backward = np.ones_like(exp_emissions)
        pair_sums = np.zeros_like(exp_transitions)
        for prev, curr in lattice.steps:
            unnormalized = (exp_transitions.T @ forward[:, prev]) * exp_emissions[
                :, curr
            ]
            forward[:, curr] = unnormalized / unnormalized.sum(axis=0)
        for prev, curr in reversed(lattice.steps):
            message = exp_emissions[:, curr] * backward[:, curr]
            message /= (forward[:, prev] * (exp_transitions @ message)).sum(axis=0)
            backward[:, prev] = exp_transitions @ message
            pair_sums += forward[:, prev] @ message.T
        probabilities = np.empty_like(exp_emissions.T)
        probabilities[lattice.tokens] = (forward * backward).T
        return probabilities, pair_sums * exp_transitions

    def _emissions(self, sequences: Sequences) -> np.ndarray:
        scores = np.zeros(
            (sequences.features.shape[1], len(self.transitions)), self.weights.dtype
        )
        for indices in sequences.features:
            scores += self.weights.take(indices, axis=0)
        return scores

    def _best_scores(
        self,
        sequences: Sequences,
        chunks: _SequenceChunks,
        initial_scores: np.ndarray | None,
    ) -> np.ndarray:
        """Compute the score of the best path ending at each token and label, up to a constant offset per chunk."""
        emissions = _quantize_scores(self._emissions(sequences))
        transitions = _quantize_scores(self.transitions)[:, :, None]
        best_scores = np.empty_like(emissions)
        start_scores = np.zeros_like(emissions[chunks.starts])
        start_scores[:1] = 0 if initial_scores is None else initial_scores
        stale_chunks = np.arange(len(start_scores))
        while len(stale_chunks):
            lattice = chunks.lattice(stale_chunks)
            scores = lattice.laid_out(emissions)
            scores[:, : len(stale_chunks)] += start_scores[
                stale_chunks[lattice.longest_first]
            ].T
            for prev, curr in lattice.steps:
                scores[:, curr] += (scores[:, None, prev] + transitions).max(axis=0)
            best_scores[lattice.tokens] = scores.T
            boundary_scores = self._handed_over(
                best_scores[chunks.starts[chunks.sequels] - 1]
            )
            stale_chunks = chunks.sequels[
                (boundary_scores != start_scores[chunks.sequels]).any(axis=1)
            ]
            start_scores[chunks.sequels] = boundary_scores
        return best_scores

    def _handed_over(self, scores: np.ndarray) -> np.ndarray:
        """Normalize each token's Viterbi scores and apply one transition to get the next token's start scores."""
        return (
            (scores - scores.max(axis=1, keepdims=True))[:, :, None]
            + _quantize_scores(self.transitions)
        ).max(axis=1)


def fit_crf(
    batches: Sequence[tuple[Sequences, np.ndarray]],
    n_features: int,
    n_labels: int,
    epochs: int,
) -> LinearChainCRF:
    """Train a CRF by maximizing the likelihood of each batch's labels with AdaGrad."""
    model = LinearChainCRF(
        np.zeros((n_features, n_labels), np.float32),
        np.zeros((n_labels, n_labels), np.float32),
    )
    squared_grads = LinearChainCRF(
        np.full_like(model.weights, 0.1), np.full_like(model.transitions, 0.1)
    )
    batch_features = [
        np.unique(sequences.features.ravel(), return_inverse=True)
        for sequences, _ in batches
    ]
    for _ in range(epochs):
        for (sequences, labels), (features, inverse_indices) in zip(
            batches, batch_features
        ):
            probabilities, expected_transitions = model.expectations(sequences)
            errors = np.tile(
                (np.eye(n_labels)[labels] - probabilities).T, len(sequences.features)
            )
            gradient = np.stack(
                [np.bincount(inverse_indices, error) for error in errors], axis=1
            )
            _apply_adagrad_step(
                model.weights, squared_grads.weights, features, gradient
            )
            observed_transitions = _count_transitions(
                labels, sequences.lengths, n_labels
            )
            _apply_adagrad_step(
                model.transitions,
                squared_grads.transitions,
                slice(None),
                observed_transitions - expected_transitions,
            )
    return model


class _PackedSequences:
    """Tokens packed in time-major order, longest sequence first, so that each step is a pair of contiguous slices."""

    def __init__(self, lengths: np.ndarray, starts: np.ndarray | None = None):
        self.longest_first = longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        offsets = np.cumsum(batch_sizes) - batch_sizes
        first_tokens = (np.cumsum(lengths) - lengths if starts is None else starts)[
            longest_first
        ]
        self.tokens = first_tokens[
            ranges(np.zeros_like(batch_sizes), batch_sizes)
        ] + np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        self.last_columns = offsets[lengths[longest_first] - 1] + np.arange(
            len(lengths)
        )
        self.steps = [
            (
                slice(prev_offset, prev_offset + batch_size),
                slice(curr_offset, curr_offset + batch_size),
            )
            for prev_offset, curr_offset, batch_size in zip(
                offsets.tolist(), offsets[1:].tolist(), batch_sizes[1:].tolist()
            )
        ]

    def laid_out(self, scores: np.ndarray) -> np.ndarray:
        """Convert ``scores`` from one row per token to one column per token, in packed order."""
        return np.ascontiguousarray(scores.take(self.tokens, axis=0).T)


class _SequenceChunks:
    """Sequences split into chunks of bounded length. ``sequels`` indexes the chunks that continue the previous one."""

    def __init__(self, lengths: np.ndarray):
        chunk_counts = (lengths - 1) // _STRETCH_TOKENS + 1
        chunk_positions = ranges(np.zeros_like(chunk_counts), chunk_counts)
        self.lengths = np.minimum(
            np.repeat(lengths, chunk_counts) - chunk_positions * _STRETCH_TOKENS,
            _STRETCH_TOKENS,
        )
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.sequels = np.flatnonzero(chunk_positions)

    def lattice(self, chunk_indices: np.ndarray) -> _PackedSequences:
        return _PackedSequences(self.lengths[chunk_indices], self.starts[chunk_indices])


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    return np.rint(
        scores.clip(-_LARGEST_SCORE, _LARGEST_SCORE) * _STEPS_PER_UNIT
    ).astype(np.int32)


def _count_transitions(
    labels: np.ndarray, lengths: np.ndarray, n_labels: int
) -> np.ndarray:
    transition_ids = np.delete(
        labels[:-1].astype(np.intp) * n_labels + labels[1:], np.cumsum(lengths)[:-1] - 1
    )
    return np.bincount(transition_ids, minlength=n_labels**2).reshape(
        n_labels, n_labels
    )


def _apply_adagrad_step(
    values: np.ndarray,
    squared_grads: np.ndarray,
    rows: np.ndarray | slice,
    gradient: np.ndarray,
) -> None:
    gradient = gradient - _WEIGHT_DECAY * values[rows]
    squared_grads[rows] += gradient**2
    values[rows] += _LEARNING_RATE * gradient / np.sqrt(squared_grads[rows])
