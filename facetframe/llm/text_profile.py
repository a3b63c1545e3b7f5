"""Feature extraction for the quality classifier: text metrics for labeling functions, hashed features for scoring."""

from __future__ import annotations

import math
import string
from zlib import crc32

import numpy as np

from facetframe.llm.stop_words import STOP_WORDS

_STOP_WORDS = frozenset(word.encode() for word in STOP_WORDS)
_SENTENCE_TERMINATORS = tuple(char.encode() for char in ".!?\"'”»)。")
_BYTE_CLASSES = np.array(
    [
        [code in class_bytes for code in range(256)]
        for class_bytes in (
            string.ascii_letters.encode() + bytes(range(128, 256)),
            string.ascii_uppercase.encode(),
            string.punctuation.encode(),
            b"#*$%&|<>{}^~",
            b"!?",
        )
    ],
    np.int64,
)
_HASH_MULTIPLIER = 1_000_003
_BINS_PER_UNIT = 8
_METRIC_FEATURE_VALUE = 0.5


class TextProfile:
    """Quality metrics for one UTF-8 text, keyed by name in ``measures``. Lengths and character ratios count bytes."""

    def __init__(self, text: bytes):
        words = text.lower().split()
        lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
        self.n_words = len(words)
        self._byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        hashes = np.fromiter(map(crc32, words), np.int64, len(words))
        self._word_hashes, self._word_counts = np.unique(hashes, return_counts=True)
        trigram_hashes = np.sort(
            (hashes[:-2] * _HASH_MULTIPLIER + hashes[1:-1]) * _HASH_MULTIPLIER
            + hashes[2:]
        )
        n_letters, n_uppercase, n_punctuation, n_symbols, n_emphasis_marks = (
            _BYTE_CLASSES @ self._byte_counts
        ).tolist()
        per_word = 1 / max(len(words), 1)
        per_line = 1 / max(len(lines), 1)
        self.measures = {
            "letters_per_word": n_letters * per_word,
            "symbols_per_word": n_symbols * per_word,
            "outcries_per_word": n_emphasis_marks * per_word,
            "punctuation_share": n_punctuation / max(n_letters + n_punctuation, 1),
            "capital_share": n_uppercase / max(n_letters, 1),
            "stop_word_share": sum(map(_STOP_WORDS.__contains__, words)) * per_word,
            "top_word_share": int(self._word_counts.max(initial=0)) * per_word,
            # Unlike the plain type-token ratio, the ratio of logarithms barely decreases with text length.
            "word_variety": math.log(len(self._word_hashes) + 1)
            / math.log(max(len(words), 1) + 1),
            "stutter_share": np.count_nonzero(hashes[1:] == hashes[:-1]) * per_word,
            "repeated_triple_share": np.count_nonzero(
                trigram_hashes[1:] == trigram_hashes[:-1]
            )
            * per_word,
            "duplicate_line_share": (len(lines) - len(set(lines))) * per_line,
            "finished_line_share": sum(
                line.endswith(_SENTENCE_TERMINATORS) for line in lines
            )
            * per_line,
        }

    def features(self, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hashed feature indices (below ``dimensions``) and values for the words, bytes and binned metrics."""
        bins = [
            f"{name} {int(_BINS_PER_UNIT * math.sqrt(value))}"
            for name, value in self.measures.items()
        ]
        indicator_hashes = [
            crc32(indicator.encode())
            for indicator in (*bins, f"length {self.n_words.bit_length()}", "any text")
        ]
        distinct_bytes = np.flatnonzero(self._byte_counts)
        indices = (
            np.concatenate(
                [self._word_hashes, distinct_bytes * _HASH_MULTIPLIER, indicator_hashes]
            )
            % dimensions
        )
        values = [
            _to_unit_vector(self._word_counts),
            _to_unit_vector(self._byte_counts[distinct_bytes]),
            [_METRIC_FEATURE_VALUE] * len(indicator_hashes),
        ]
        return indices, np.concatenate(values)


def _to_unit_vector(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(counts / max(counts.sum(), 1))
