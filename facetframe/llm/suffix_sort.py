"""Count frequent suffix prefixes using multikey three-way quicksort (Bentley and Sedgewick, 1997).

Each partition of suffix pointers is split on the word at the current depth into parts less than, equal to and greater
than a pivot. The lesser and greater parts are split again at the same depth, and the equal part at the next depth. The
size of an equal part is the count of the prefix its suffixes share. Parts below the minimum count cannot contain a
frequent phrase and are pruned. Each step is vectorized across all partitions as a single pass over flat arrays.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np


class SuffixPartitions(NamedTuple):
    """Suffix ``pointers`` in contiguous partitions of the given ``sizes``; ``weights`` counts each suffix's copies."""

    pointers: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes


def find_frequent_prefixes(
    words: np.ndarray, partitions: SuffixPartitions, max_depth: int, min_count: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(length, pointers, counts)`` for the prefixes that occur at least ``min_count`` times in a partition.

    Lengths start at 1. ``words`` holds integer word IDs, and a negative ID terminates a suffix.
    """
    rng = np.random.default_rng(0)
    for depth in range(max_depth):
        keys = words.take(partitions.pointers + depth)
        unsorted, keys = _split_and_prune_partitions(
            partitions, keys, [keys >= 0], min_count
        )
        equal_parts = []
        while len(unsorted.sizes):
            pivots = np.repeat(
                keys.take(unsorted.starts + rng.integers(unsorted.sizes)),
                unsorted.sizes,
            )
            equal_parts.append(
                _split_and_prune_partitions(
                    unsorted, keys, [keys == pivots], min_count
                )[0]
            )
            unsorted, keys = _split_and_prune_partitions(
                unsorted, keys, [keys < pivots, keys > pivots], min_count
            )
        if not any(len(part.sizes) for part in equal_parts):
            return
        partitions = SuffixPartitions(*map(np.concatenate, zip(*equal_parts)))
        yield depth + 1, partitions.pointers[partitions.starts], np.add.reduceat(
            partitions.weights, partitions.starts
        )


def _split_and_prune_partitions(
    partitions: SuffixPartitions,
    keys: np.ndarray,
    masks: Sequence[np.ndarray],
    min_count: int,
) -> tuple[SuffixPartitions, np.ndarray]:
    """Split each partition by ``masks`` and return the parts with total weight >= ``min_count``, plus their keys."""
    bounds = np.append(0, np.cumsum(partitions.sizes))
    index_arrays = []
    sizes = []
    for mask in masks:
        indices = np.flatnonzero(mask)
        part_bounds = np.searchsorted(indices, bounds)
        cumulative_weights = np.cumulative_sum(
            partitions.weights.take(indices), include_initial=True
        )
        is_frequent = np.diff(cumulative_weights[part_bounds]) >= min_count
        part_sizes = np.diff(part_bounds)
        index_arrays.append(indices[np.repeat(is_frequent, part_sizes)])
        sizes.append(part_sizes[is_frequent])
    frequent_indices = np.concatenate(index_arrays)
    parts = SuffixPartitions(
        partitions.pointers.take(frequent_indices),
        partitions.weights.take(frequent_indices),
        np.concatenate(sizes),
    )
    return parts, keys.take(frequent_indices)
