"""A run-length index over a bounded set of texts, with streaming matching statistics.

The index is a run-length encoded Burrows-Wheeler transform (BWT) with suffix array samples at run ends (Gagie, Navarro
and Prezza, *Fully functional suffix trees and optimal text searching in BWT-runs bounded space*, 2020). Once built, it
stores neither the texts nor their suffix array, only a few integers per run and per text, and two bits per row.

Duplicate texts only lengthen runs, so suffixes are sorted once per distinct text and each then represents one row per
copy, as in prefix-free parsing (Boucher et al., 2019).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np

from facetframe.llm.arrays import is_run_start, sliding_uint64, ranges

_TERMINATOR, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7
_SYMBOLS_PER_WORD = 4


class SuffixMatches(NamedTuple):
    """Matches between suffixes and their predecessors in suffix array order.

    The suffixes at ``positions`` occupy ``rows`` and share ``lengths`` bytes with the predecessors at ``sources``.
    """

    positions: np.ndarray
    rows: np.ndarray
    sources: np.ndarray
    lengths: np.ndarray


class RunLengthIndex:
    """An index of one or more ``texts``. Positions are offsets into their concatenation, with a separator after each."""

    def __init__(self, texts: Sequence[bytes]):
        self.text_lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.text_ends = np.cumsum(self.text_lengths + 1) - 1
        deduplicated = _DeduplicatedTexts(texts, self.text_ends)
        symbols = deduplicated.symbols
        suffix_array, suffix_ranks = build_suffix_array(symbols)
        block_start_rows = np.cumulative_sum(
            deduplicated.counts[suffix_array], include_initial=True
        )

        bwt = symbols[suffix_array - 1]
        run_start_blocks = np.flatnonzero(is_run_start(bwt))
        self._run_starts = block_start_rows[run_start_blocks]
        run_start_mask = np.zeros(block_start_rows[-1], bool)
        run_start_mask[self._run_starts] = True
        self._run_marks, run_lengths = _RankBitVector(run_start_mask), np.diff(
            self._run_starts, append=len(run_start_mask)
        )
        # The LF mapping (one byte backward) maps each run contiguously to its offset when runs are sorted by symbol.
        symbol_order = np.argsort(bwt[run_start_blocks], kind="stable")
        lf_starts = np.cumsum(run_lengths[symbol_order]) - run_lengths[symbol_order]
        self._run_targets = _scatter(lf_starts, symbol_order)

        # After LF mapping, a run follows the end of the previous run of its symbol, so store that sample with the run.
        run_ends = suffix_array[np.append(run_start_blocks[1:], len(suffix_array)) - 1]
        samples = _scatter(np.roll(run_ends[symbol_order], 1), symbol_order) - 1
        run_heads = suffix_array[run_start_blocks] - 1
        self._sampled_ends = deduplicated.in_last_copy(samples)
        self._sampled_lengths = _common_prefix_lengths(
            symbols, run_heads, samples, deduplicated.room_after(run_heads)
        )

        end_blocks = suffix_ranks[deduplicated.own_ends]
        self._end_rows = block_start_rows[end_blocks] + deduplicated.numbers
        # Row 0 holds the terminator, and the text ends occupy the rows directly after it.
        ends_by_row = _scatter(
            np.append(self.text_ends, self.text_ends[-1] + 1),
            np.append(self._end_rows, 0),
        )
        self._end_sources = ends_by_row[self._end_rows - 1]

    @property
    def n_runs(self) -> int:
        return len(self._run_starts)

    def matching_statistics(self) -> Iterator[SuffixMatches]:
        """Traverse all texts backward in lockstep, one byte at a time, and yield the matches at each step.

        Inside a run, the current match is extended by one byte. At the start of a run, it restarts from the
        sampled end of the previous run. Matches never cross a text boundary.
        """
        longest_first = np.argsort(-self.text_lengths)
        positions, rows, sources = (
            initial[longest_first]
            for initial in (self.text_ends, self._end_rows, self._end_sources)
        )
        lengths = np.zeros_like(rows)
        for n_active in len(rows) - np.cumsum(np.bincount(self.text_lengths))[:-1]:
            runs = self._run_marks.count_through(rows[:n_active]) - 1
            run_offsets = rows[:n_active] - self._run_starts[runs]
            lengths = np.where(
                run_offsets, lengths[:n_active] + 1, self._sampled_lengths[runs]
            )
            sources = np.where(
                run_offsets, sources[:n_active] - 1, self._sampled_ends[runs]
            )
            positions = positions[:n_active] - 1
            rows = self._run_targets[runs] + run_offsets
            yield SuffixMatches(positions, rows, sources, lengths)

    def repeats(self, length: int) -> np.ndarray:
        """Return the positions whose next ``length`` bytes also occur earlier. The result may contain duplicates."""
        positions, sources = np.full((2, self.text_ends[-1] + 2), -1, np.int32)
        for matches in islice(self.matching_statistics(), length - 1, None):
            long_match_indices = np.flatnonzero(matches.lengths >= length)
            rows = matches.rows[long_match_indices]
            positions[rows], sources[rows] = (
                matches.positions[long_match_indices],
                matches.sources[long_match_indices],
            )
        rows = np.flatnonzero(positions >= 0)
        positions = positions[rows]
        sources = sources[rows]
        # All occurrences of a substring occupy consecutive rows, each matching the previous row.
        group_starts = np.flatnonzero(is_run_start(rows - np.arange(len(rows))))
        earliest = np.minimum.reduceat(np.minimum(positions, sources), group_starts)
        earliest = np.repeat(earliest, np.diff(group_starts, append=len(rows)))
        return np.concatenate(
            [positions[positions > earliest], sources[sources > earliest]]
        )


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its inverse for 9-bit ``symbols`` that end in a unique 0 terminator.

    Uses prefix doubling: each pass sorts only the suffixes that are still tied, comparing twice as many symbols.
    """
    n_symbols = len(symbols)
    prefix_length = _SYMBOLS_PER_KEY
    keys = np.zeros(n_symbols, np.int64)
    for offset in range(prefix_length):
        keys <<= _SYMBOL_BITS
        keys[: max(n_symbols - offset, 0)] |= symbols[offset:]
    suffixes = np.arange(n_symbols)
    rows = np.arange(n_symbols)
    suffix_array = np.empty_like(rows)
    ranks = np.empty_like(rows)
    while len(suffixes):
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_group_start = is_run_start(keys[key_order])
        suffix_array[rows], ranks[suffixes] = suffixes, np.maximum.accumulate(
            rows * is_group_start
        )
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        suffixes, rows = suffixes[tied], rows[tied]
        keys = ranks[suffixes] * n_symbols + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array, ranks


class _DeduplicatedTexts:
    """The concatenated ``symbols`` of the distinct texts. Per symbol, ``counts`` holds how often its text occurs.

    For each input text, ``own_ends`` holds its end offset in ``symbols`` and ``numbers`` its zero-based copy index.
    """

    def __init__(self, texts: Sequence[bytes], text_ends: np.ndarray):
        text_to_id: dict[bytes, int] = {}
        text_ids = np.fromiter(
            (text_to_id.setdefault(text, len(text_to_id)) for text in texts),
            np.int64,
            len(texts),
        )
        # Treat the terminator as an extra one-symbol text.
        sizes = np.array([*map(len, text_to_id), 0]) + 1
        counts = np.append(np.bincount(text_ids), 1)
        self._ends = np.cumsum(sizes) - 1
        self._kind_at = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self.symbols = np.frombuffer(
            b"\0".join([*text_to_id, b"\0"]), np.uint8
        ) + np.uint16(_FIRST_BYTE)
        self.symbols[self._ends], self.symbols[-1] = _SEPARATOR, _TERMINATOR
        self.counts, self.own_ends = np.repeat(counts, sizes), self._ends[text_ids]

        id_order = np.argsort(text_ids, kind="stable")
        self.numbers = _scatter(ranges(np.zeros_like(counts), counts)[:-1], id_order)
        self._shifts = (
            np.append(text_ends[id_order], text_ends[-1] + 1)[np.cumsum(counts) - 1]
            - self._ends
        )

    def in_last_copy(self, offsets: np.ndarray) -> np.ndarray:
        """Map offsets in the deduplicated symbols to positions in the last copy of each input text."""
        return offsets + self._shifts[self._kind_at[offsets]]

    def room_after(self, offsets: np.ndarray) -> np.ndarray:
        return self._ends[self._kind_at[offsets]] - offsets % len(self.symbols)


class _RankBitVector:
    """A bit vector with constant-time rank queries, which count the set bits up to and including an index."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, -len(bits) % 64)), bitorder="little"
        ).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    def count_through(self, indices: np.ndarray) -> np.ndarray:
        word_indices = indices >> 6
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] << (~indices & 63).view(np.uint64)
        )


def _scatter(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    result = np.empty_like(values)
    result[indices] = values
    return result


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each suffix pair, capped at its limit, comparing a machine word at a time."""
    words = np.ascontiguousarray(sliding_uint64(symbols))
    lengths = np.zeros_like(limits)
    pending = np.flatnonzero(limits)
    offset = 0
    while len(pending):
        diff_bits = words[left[pending] + offset] ^ words[right[pending] + offset]
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        lengths[pending] += trailing_zeros // (8 * symbols.itemsize)
        offset += _SYMBOLS_PER_WORD
        pending = pending[(diff_bits == 0) & (limits[pending] > offset)]
    return np.minimum(lengths, limits)
