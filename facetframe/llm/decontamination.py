"""Detect benchmark contamination in a corpus using an Aho-Corasick automaton.

Benchmark items and documents are normalised the same way: A-Z are lower-cased, and each run of non-alphanumeric ASCII
characters becomes a single space. Each document is scanned once regardless of the number of items, and documents are
never shuffled.

Indexing overlapping windows (word n-grams) would add each word of an item to the automaton many times. Instead, items
are split into half-window tiles, so that every window contains a complete tile. Each tile match is then verified by
looking up the candidate windows around it.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, arrow_udf, col, explode, lit, struct
from pyspark.sql.pandas.types import from_arrow_type

from facetframe.llm.arrays import find_true_runs
from facetframe.llm.columns import (
    bytes_of,
    text_of,
    unique_column_name,
    with_struct_fields,
)
from facetframe.scratch import checkpoint

BenchmarkItem = tuple[str, bytes]

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("start", "end", "first_word", "n_words")]
)
_MATCH_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)
# Approximate memory cost of a window, in automaton states. Each of its item ids costs one more state.
_STATES_PER_WINDOW = 8


class _PatternShard(NamedTuple):
    """One shard of the benchmark index: window -> item ids, and tile -> (offset in window, window length) pairs."""

    owners: dict[bytes, set[str]]
    tiles: dict[bytes, set[tuple[int, int]]]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: float = 5,
    text: str = "text",
    item_key: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    max_states: int = 5_000_000,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items``, ``spans`` and ``contaminated`` columns to ``docs``.

    A window is ``window`` consecutive words from one of an item's ``item_texts`` columns, such as its question or
    answer; a shorter text forms a single window. A document word is a hit if it falls within a matched window. A
    document is contaminated if it has hits and they cover at least ``min_percent`` of its words. ``items`` holds the
    matched item ids as sorted strings. ``spans`` holds the runs of matched words, with ``start`` and exclusive ``end``
    as code point offsets into the original text.

    ``max_states`` caps the memory used by an automaton and its windows, in states of roughly 50 bytes each. The default
    fits about 300,000 windows. Larger benchmarks are sharded, which gives the same result but costs one extra pass over
    the corpus per additional shard.

    Null and empty texts have no words, and items with such texts match nothing. Texts are never truncated. Items with
    the same id count as one, and a null id is treated as an empty string. Rows are processed independently, so
    duplicates are preserved. Either input may be empty. Other columns pass through unless an output column has the
    same name, in which case they are overwritten.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items_df = benchmark.select(
        text_of(item_key), explode(array(*map(bytes_of, item_texts)))
    )
    temp_col = unique_column_name(docs, "findings")
    scanned_df = docs.withColumn(
        temp_col, lit(None).cast(from_arrow_type(_MATCH_RESULT_TYPE))
    )
    shard_broadcast = None
    for shard in _build_pattern_shards(items_df.toLocalIterator(), window, max_states):
        if shard_broadcast:
            scanned_df = checkpoint(scanned_df)
            shard_broadcast.unpersist()
        # Broadcasts pickle classes by reference, so send only built-in types: executors may not have this package.
        shard_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(shard))
        scanned_df = scanned_df.withColumn(
            temp_col, _scan(shard_broadcast, bytes_of(text), col(temp_col))
        )

    matches = col(temp_col)
    n_hit = aggregate(
        matches.spans, lit(0).cast("bigint"), lambda acc, span: acc + span.n_words
    )
    result = struct(
        matches.n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        matches["items"].alias("items"),
        matches.spans.alias("spans"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * matches.n_words)).alias(
            "contaminated"
        ),
    )
    return with_struct_fields(scanned_df, result).drop(temp_col)


def _normalize_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_with_padding(words: list[bytes]) -> bytes:
    """Join words with spaces and pad both ends, so that patterns match only on word boundaries."""
    return b" " + b" ".join(words) + b" "


def _build_pattern_shards(
    items: Iterable[BenchmarkItem], window: int, max_states: int
) -> Iterator[_PatternShard]:
    """Pack all windows and tiles into as few shards as ``max_states`` allows. Always yields at least one shard."""
    shard = _PatternShard(defaultdict(set), defaultdict(set))
    n_states = 0
    for item_id, text in items:
        for pattern, tile, placement in _iter_windows(
            _normalize_words(bytes(text)), window
        ):
            if (
                shard.owners
                and n_states + _estimate_added_states(shard, item_id, pattern, tile)
                > max_states
            ):
                yield shard
                shard = _PatternShard(defaultdict(set), defaultdict(set))
                n_states = 0
            n_states += _estimate_added_states(shard, item_id, pattern, tile)
            shard.owners[pattern].add(item_id)
            shard.tiles[tile].add(placement)
    yield shard


def _iter_windows(
    words: list[bytes], window: int
) -> Iterator[tuple[bytes, bytes, tuple[int, int]]]:
    """Yield each window of an item, its first complete tile, and ``(tile offset, window length)`` in words."""
    if 0 < len(words) < window:
        yield _join_with_padding(words), _join_with_padding(words), (0, len(words))
    stride = (window + 1) // 2
    for start in range(len(words) - window + 1):
        ngram = words[start : start + window]
        offset = -start % stride
        yield _join_with_padding(ngram), _join_with_padding(
            ngram[offset : offset + window - stride + 1]
        ), (offset, window)


def _estimate_added_states(
    shard: _PatternShard, item_id: str, pattern: bytes, tile: bytes
) -> int:
    window_cost = (
        item_id not in shard.owners[pattern]
        if pattern in shard.owners
        else _STATES_PER_WINDOW + 1
    )
    return window_cost + (0 if tile in shard.tiles else len(tile))


def _scan(shard_broadcast: Broadcast, text: Column, previous_result: Column) -> Column:
    @arrow_udf(from_arrow_type(_MATCH_RESULT_TYPE))
    def scan_for_windows(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        ids_by_window, tiles = shard_broadcast.value
        automaton = ahocorasick.Automaton()
        for tile, placements in tiles.items():
            automaton.add_word(tile.decode("latin-1"), (len(tile), placements))
        automaton.make_automaton()
        for texts, previous_results in batches:
            rows = zip(texts, previous_results.to_pylist())
            yield pa.array(
                [
                    _findings(automaton, ids_by_window, text.as_py(), previous)
                    for text, previous in rows
                ],
                _MATCH_RESULT_TYPE,
            )

    return scan_for_windows(text, previous_result)


def _find_window_matches(
    automaton: ahocorasick.Automaton,
    ids_by_window: dict[bytes, set[str]],
    normalized: bytes,
) -> Iterator[tuple[slice, bytes]]:
    """Yield ``(word slice, window)`` for every window match in a normalised text."""
    spaces = None
    for end_index, (tile_length, placements) in (
        automaton.iter(normalized.decode("latin-1")) if len(automaton) else ()
    ):
        spaces = (
            spaces
            or np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" ")).tolist()
        )
        first_word = bisect_left(spaces, end_index - tile_length + 1)
        for offset, length in placements:
            start = first_word - offset
            stop = first_word - offset + length
            if (
                start >= 0
                and stop < len(spaces)
                and (pattern := normalized[spaces[start] : spaces[stop] + 1])
                in ids_by_window
            ):
                yield slice(start, stop), pattern


def _findings(
    automaton: ahocorasick.Automaton,
    ids_by_window: dict[bytes, set[str]],
    text: bytes,
    previous_result: dict | None,
) -> dict:
    """Match a text against the current shard and merge the matches with ``previous_result`` from earlier shards."""
    words = _normalize_words(text)
    previous_result = previous_result or {
        "n_words": len(words),
        "items": [],
        "spans": [],
    }
    is_hit = np.zeros(len(words), bool)
    matched_patterns = set()
    for word_slice, pattern in _find_window_matches(
        automaton, ids_by_window, _join_with_padding(words)
    ):
        is_hit[word_slice] = True
        matched_patterns.add(pattern)
    if not matched_patterns:
        return previous_result

    for span in previous_result["spans"]:
        is_hit[span["first_word"] : span["first_word"] + span["n_words"]] = True
    word_offsets = [
        word.span() for word in _WORD.finditer(text.decode(errors="replace"))
    ]
    spans = [
        {
            "start": word_offsets[first][0],
            "end": word_offsets[stop - 1][1],
            "first_word": first,
            "n_words": stop - first,
        }
        for first, stop in zip(*find_true_runs(is_hit))
    ]
    item_ids = set(previous_result["items"]).union(
        *map(ids_by_window.get, matched_patterns)
    )
    return {"n_words": len(words), "items": sorted(item_ids), "spans": spans}
