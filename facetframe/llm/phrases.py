"""Split bytes into overlapping phrases so that identical windows get the same anchor wherever they occur.

A window's anchor is its minimizer: the minimum hash among its shorter, fixed-length substrings (Schleimer,
Wilkerson and Aiken, *Winnowing*, 2003). A phrase is a run of windows that share the same occurrence of an anchor, so
every window belongs to exactly one phrase and a phrase contains no duplicate windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from facetframe.llm.arrays import is_run_start, sliding_uint64

_WINDOWS_PER_BATCH = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class Phrases(NamedTuple):
    """A batch of phrases: the windows starting in ``[starts[i], stops[i])`` share the anchor ``anchors[i]``."""

    anchors: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def split_into_phrases(
    text: bytes, start: int, stop: int, window_bytes: int, anchor_bytes: int
) -> Iterator[Phrases]:
    """Yield the phrases for the windows of ``text`` that start in ``[start, stop)``, in batches of bounded size."""
    for batch_start in range(start, stop, _WINDOWS_PER_BATCH):
        n_windows = min(_WINDOWS_PER_BATCH, stop - batch_start)
        hashes = _hash_substrings(
            np.frombuffer(text, np.uint8, n_windows + window_bytes - 1, batch_start),
            anchor_bytes,
        )
        # Pack the position into the low 32 bits so that a window's minimum also gives its argmin.
        minimizers = (hashes & ~_LOW_32_BITS_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_steps(1, window_bytes - anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        run_starts = np.flatnonzero(is_run_start(minimizers))
        offsets = batch_start + np.append(run_starts, n_windows)
        yield Phrases(
            hashes[minimizers[run_starts] & _LOW_32_BITS_MASK].view(np.int64),
            offsets[:-1],
            offsets[1:],
        )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    width = min(length, 8)
    hashes = sliding_uint64(data)[: len(data) - width + 1] & np.uint64(256**width - 1)
    for step in _doubling_steps(width, length):
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed *= _HASH_MULTIPLIER
        mixed += hashes[step:]
        hashes = mixed
    return hashes * _HASH_MULTIPLIER


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a span from ``width`` to ``target_width``, at most doubling it at each step."""
    while width < target_width:
        step = min(width, target_width - width)
        yield step
        width += step
