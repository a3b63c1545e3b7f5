"""The BM25 formula (Robertson and Zaragoza, "The Probabilistic Relevance Framework", 2009).

A word scores its :func:`idf` times its :func:`saturation`. Both work on columns and on NumPy arrays.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

Numbers = TypeVar("Numbers")

# The customary parameters: saturation of the word frequency, and strength of the length normalisation.
K1 = 1.2
B = 0.75


def idf(
    texts: Numbers, texts_with_word: Numbers, log: Callable[[Numbers], Numbers]
) -> Numbers:
    """The rarity of a word, in the form that is never negative."""
    return log(1 + (texts - texts_with_word + 0.5) / (texts_with_word + 0.5))


def saturation(frequency: Numbers, length: Numbers, mean_length: Numbers) -> Numbers:
    """What a word's ``frequency`` in a text of ``length`` tokens is worth."""
    return frequency * (K1 + 1) / (frequency + K1 * (1 - B + B * length / mean_length))
