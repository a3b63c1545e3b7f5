"""Exact substring deduplication: remove long passages seen earlier in a corpus, using a sharded run-length index.

The result matches that of a single suffix array over the whole corpus (Lee et al., *Deduplicating training data makes
language models better*, 2022), but each task holds only a small shard:

1. Texts are split into phrases whose windows share an anchor. Equal windows have equal anchors, so a phrase whose
   anchor is unique in the corpus cannot match anything and is not indexed.
2. The remaining phrases, including duplicates, are sharded by anchor. Each shard builds a :class:`RunLengthIndex`,
   streams its matching statistics and marks the long matches, which leaves the first occurrence of every window.
3. An anchor with too many phrases for one shard is *hot*. For hot anchors only, phrases are first deduplicated to
   their earliest occurrence and re-split using longer anchors. They are then indexed in the same way.
4. Every window that is not a first occurrence is removed.

Hashes only determine partitioning. Equality is always checked on the raw bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from facetframe.collection import quoted
from facetframe.llm.arrays import (
    is_run_start,
    gathered,
    ranges,
    slice_by_size,
    find_true_runs,
)
from facetframe.llm.columns import bytes_of, unique_column_name, with_struct_fields
from facetframe.llm.phrases import split_into_phrases
from facetframe.llm.run_index import RunLengthIndex
from facetframe.operators.joins import LookupTable
from facetframe.scratch import checkpoint

# A text is identified by its key plus its hash, in case of duplicate keys. These columns also define corpus order.
_TEXT_KEY_COLUMNS = ["doc", "variant"]
_POSITION_COLUMNS = [*_TEXT_KEY_COLUMNS, "start"]
_POSITION_FIELDS = [("doc", pa.int64()), ("variant", pa.int32()), ("start", pa.int32())]
_WINDOW_SCHEMA = pa.schema([*_POSITION_FIELDS, ("stop", pa.int32())])
_ANCHOR_SCHEMA = pa.schema([*_WINDOW_SCHEMA, ("anchor", pa.int64())])
_PHRASE_SCHEMA = pa.schema(
    [*_POSITION_FIELDS, ("anchor", pa.int64()), ("data", pa.binary())]
)
# Each row is either a range of first occurrences or a hot-anchor phrase that has not been indexed yet.
_MATCH_RESULT_SCHEMA = pa.unify_schemas([_WINDOW_SCHEMA, _PHRASE_SCHEMA])
_REMOVAL_TYPE = pa.struct(
    [
        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("rest", pa.binary()),
    ]
)

# Anchor length as a fraction of the window: for the initial pass, then for each re-split of a hot anchor.
_ANCHOR_LENGTH_RATIOS = (0.32, 0.8, 0.96, 1.0)
_MAX_KEY = 2**63 - 1
_TEXT_BYTES_PER_BATCH = 1 << 20
_PHRASES_PER_INDEX = 1 << 11
_SALTS_PER_TASK = 16


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = 100,
    crowded_anchor: int = 2048,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also starts at an earlier position in the corpus.

    Earlier means in a document with a smaller integer ``key``, or at a lower offset in the same document. Matches may
    overlap but never span documents. Adds three columns: ``removed``, the maximal removed byte ranges as ``start`` and
    exclusive ``end``; ``kept_bytes``, the remaining bytes; and ``kept_text``, those bytes decoded with U+FFFD for any
    split character. Anchors with more than ``crowded_anchor`` phrases are split; this never affects the result.

    Null texts are treated as empty, and texts are never truncated. Null keys sort last. Rows with the same key and
    text count as one document and get the same result; different texts with the same key are ordered by hash. Empty
    input gives empty output. Other columns pass through, unless an output column of the same name overwrites them.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    text_bytes = bytes_of(text)
    key_exprs = [
        coalesce(quoted(key).cast("bigint"), lit(_MAX_KEY)),
        F.hash(text_bytes),
    ]
    texts_df = (
        docs.select(*key_exprs, text_bytes)
        .toDF(*_TEXT_KEY_COLUMNS, "data")
        .where(length("data") >= min_bytes)
    )
    anchor_lengths = sorted(
        {max(1, round(ratio * min_bytes)) for ratio in _ANCHOR_LENGTH_RATIOS}
    )

    unique_ranges_df, hot_anchors = _find_unique_and_hot_anchors(
        texts_df, min_bytes, anchor_lengths[0], crowded_anchor
    )
    candidates_df = _with_unique_ranges(
        texts_df, unique_ranges_df, _TEXT_KEY_COLUMNS, "fresh"
    ).withColumn("start", lit(0))
    first_occurrences_df, hot_phrases_df = _indexed(
        hot_anchors.join(
            _extract_phrases(candidates_df, min_bytes, anchor_lengths[0]), "left"
        ),
        min_bytes,
    )
    if hot_anchors.row_count:
        dictionary_df = _build_balanced_dictionary(
            hot_phrases_df, min_bytes, anchor_lengths[1:], crowded_anchor
        )
        first_occurrences_df = first_occurrences_df.union(
            _indexed(dictionary_df.withColumn("is_crowded", lit(False)), min_bytes)[0]
        )

    *join_keys, bounds_col = (
        unique_column_name(docs, base_name)
        for base_name in (*_TEXT_KEY_COLUMNS, "fresh")
    )
    annotated_df = _with_unique_ranges(
        docs.withColumns(dict(zip(join_keys, key_exprs))),
        unique_ranges_df.union(first_occurrences_df),
        join_keys,
        bounds_col,
    )
    removal = _remove_duplicate_windows(text_bytes, col(bounds_col), min_bytes)
    kept_bytes = coalesce(removal.rest, text_bytes)
    result = struct(
        removal.removed.alias("removed"),
        kept_bytes.alias("kept_bytes"),
        make_valid_utf8(kept_bytes.cast("string")).alias("kept_text"),
    )
    return with_struct_fields(annotated_df, result).drop(*join_keys, bounds_col)


def _checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and clean up its shuffle files immediately, so only one step's files are on disk at a time."""
    checkpointed_df = checkpoint(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df


def _find_unique_and_hot_anchors(
    texts_df: DataFrame, window: int, anchor_bytes: int, max_phrases: int
) -> tuple[DataFrame, LookupTable]:
    """Return the window ranges whose anchor occurs only once, and the hot anchors, without shuffling any text."""
    anchors_df = texts_df.mapInArrow(
        partial(_iter_anchor_batches, window, anchor_bytes),
        from_arrow_schema(_ANCHOR_SCHEMA),
    )
    counts_df = anchors_df.groupBy("anchor").agg(
        count("*").alias("n"), *(F.max(c).alias(c) for c in _WINDOW_SCHEMA.names)
    )
    unique_df = counts_df.where(col("n") == 1).select(_WINDOW_SCHEMA.names)
    merged_df = (
        unique_df.repartition(*_TEXT_KEY_COLUMNS)
        .sortWithinPartitions("doc")
        .mapInArrow(_merge_adjacent_ranges, unique_df.schema)
    )
    # Compute both results in one query so that they reuse the same anchor shuffle.
    combined_df = _checkpoint_and_clean_shuffle(
        merged_df.unionByName(
            counts_df.where(col("n") > max_phrases).drop("n"), allowMissingColumns=True
        )
    )
    hot_anchors_df = combined_df.dropna(subset="anchor").select(
        "anchor", lit(True).alias("is_crowded")
    )
    return combined_df.where(isnull("anchor")).drop("anchor"), LookupTable(
        hot_anchors_df, ["anchor"]
    )


def _indexed(phrases: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Return the first-occurrence ranges for non-hot anchors, and the hot-anchor phrases, partially deduplicated."""
    # Salt hot anchors so that each task's rows for an anchor are spread over several partitions.
    salt = F.hash(
        spark_partition_id(), pmod(F.hash(*_POSITION_COLUMNS), lit(_SALTS_PER_TASK))
    )
    salted_df = phrases.withColumn("lane", when(col("is_crowded"), salt)).drop(
        "is_crowded"
    )
    partitioned_df = salted_df.repartition("anchor", "lane").sortWithinPartitions(
        isnotnull("lane"), "anchor"
    )
    results_df = _checkpoint_and_clean_shuffle(
        partitioned_df.mapInArrow(
            partial(_process_phrase_partition, window),
            from_arrow_schema(_MATCH_RESULT_SCHEMA),
        )
    )
    return results_df.dropna(subset="stop").select(
        _WINDOW_SCHEMA.names
    ), results_df.dropna(subset="data").select(_PHRASE_SCHEMA.names)


def _with_unique_ranges(
    df: DataFrame, unique_ranges_df: DataFrame, join_keys: list[str], output_col: str
) -> DataFrame:
    """Add a column with each text's known non-duplicate window ranges, flattened to alternating starts and stops."""
    bounds = flatten(sort_array(collect_list(array("start", "stop"))))
    return LookupTable(
        unique_ranges_df.groupBy(_TEXT_KEY_COLUMNS)
        .agg(bounds)
        .toDF(*join_keys, output_col),
        join_keys,
    ).join(df, "left")


def _extract_phrases(
    candidates_df: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    return candidates_df.mapInArrow(
        partial(_iter_phrase_batches, window, anchor_bytes),
        from_arrow_schema(_PHRASE_SCHEMA),
    )


def _build_balanced_dictionary(
    phrases: DataFrame, window: int, anchor_lengths: list[int], max_phrases: int
) -> DataFrame:
    """Return the distinct phrases, at most ``max_phrases`` per anchor. A window-length anchor has only one phrase."""
    pending_df = _deduplicate_phrases(phrases)
    completed_dfs = []
    for anchor_bytes in anchor_lengths:
        hot_anchors = LookupTable(
            pending_df.groupBy("anchor").count().where(col("count") > max_phrases),
            ["anchor"],
        )
        if not hot_anchors.row_count:
            break
        completed_dfs.append(hot_anchors.join(pending_df, "left_anti"))
        hot_phrases_df = hot_anchors.join(pending_df, "left_semi").withColumn(
            "fresh", lit(None).cast("array<int>")
        )
        pending_df = _deduplicate_phrases(
            _extract_phrases(hot_phrases_df, window, anchor_bytes)
        )
    return reduce(DataFrame.union, completed_dfs, pending_df)


def _deduplicate_phrases(phrases: DataFrame) -> DataFrame:
    earliest_df = phrases.groupBy("anchor", "data").agg(
        F.min(struct(*_POSITION_COLUMNS)).alias("place")
    )
    return _checkpoint_and_clean_shuffle(
        earliest_df.select("place.*", "anchor", "data")
    )


def _remove_duplicate_windows(
    text_bytes: Column, unique_bounds: Column, window: int
) -> Column:
    def deduplicate_text(
        text: bytes, bounds: list[int] | None
    ) -> tuple[list[tuple[int, int]], bytes | None]:
        cut_points = [0]
        for start, stop in _complement_ranges(bounds, len(text), window):
            if len(cut_points) > 1 and start <= cut_points[-1]:
                cut_points[-1] = stop + window - 1
            else:
                cut_points += [start, stop + window - 1]
        cut_points.append(len(text))
        kept_bytes = (
            b"".join(
                text[start:end] for start, end in zip(cut_points[::2], cut_points[1::2])
            )
            if len(cut_points) > 2
            else None
        )
        return list(zip(cut_points[1:-1:2], cut_points[2::2])), kept_bytes

    @arrow_udf(from_arrow_type(_REMOVAL_TYPE))
    def remove_windows(texts: pa.Array, bounds: pa.Array) -> pa.Array:
        return pa.array(
            [
                deduplicate_text(text.as_py(), text_bounds)
                for text, text_bounds in zip(texts, bounds.to_pylist())
            ],
            _REMOVAL_TYPE,
        )

    return remove_windows(text_bytes, unique_bounds)


def _complement_ranges(
    unique_bounds: list[int] | None, text_length: int, window: int
) -> list[tuple[int, int]]:
    """Return the ranges of window start offsets in a text that are not covered by ``unique_bounds``."""
    bounds = [0, *(unique_bounds or ()), text_length - window + 1]
    return [
        (start, stop) for start, stop in zip(bounds[::2], bounds[1::2]) if start < stop
    ]


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches by byte size to limit how much text is copied into Python objects at once."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["data"]).to_numpy(), _TEXT_BYTES_PER_BATCH
        ):
            yield batch[row_slice]


def _iter_anchor_batches(
    window: int, anchor_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        phrase_arrays = [
            (np.full(len(phrases.anchors), row_index), *phrases)
            for row_index, text in enumerate(batch["data"].to_pylist())
            for phrases in split_into_phrases(
                text, 0, len(text) - window + 1, window, anchor_bytes
            )
        ]
        row_indices, anchors, starts, stops = map(np.concatenate, zip(*phrase_arrays))
        yield pa.record_batch(
            [
                *batch.select(_TEXT_KEY_COLUMNS).take(row_indices).columns,
                starts,
                stops,
                anchors,
            ],
            schema=_ANCHOR_SCHEMA,
        )


def _merge_adjacent_ranges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [column.to_numpy() for column in batch.columns]
        order = np.lexsort(columns[-2::-1])
        doc_ids, variants, starts, stops = (column[order] for column in columns)
        is_range_start = (
            is_run_start(doc_ids)
            | is_run_start(variants)
            | (starts != np.roll(stops, 1))
        )
        merged = [
            doc_ids[is_range_start],
            variants[is_range_start],
            starts[is_range_start],
            stops[np.roll(is_range_start, -1)],
        ]
        yield pa.record_batch(merged, schema=_WINDOW_SCHEMA)


def _iter_phrase_batches(
    window: int, anchor_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the phrases that fall outside each text's known unique window ranges."""
    for batch in _slice_batches(batches):
        phrase_arrays, phrase_bytes = [], []
        for row_index, (text, unique_bounds) in enumerate(
            zip(batch["data"].to_pylist(), batch["fresh"].to_pylist())
        ):
            for bounds in _complement_ranges(unique_bounds, len(text), window):
                for anchors, starts, stops in split_into_phrases(
                    text, *bounds, window, anchor_bytes
                ):
                    phrase_arrays.append(
                        (np.full(len(anchors), row_index), anchors, starts)
                    )
                    phrase_bytes += [
                        text[start : stop + window - 1]
                        for start, stop in zip(starts.tolist(), stops.tolist())
                    ]
        if phrase_bytes:
            row_indices, anchors, starts = map(np.concatenate, zip(*phrase_arrays))
            doc_ids, variants, offsets = (
                batch[name].to_numpy()[row_indices] for name in _POSITION_COLUMNS
            )
            yield pa.record_batch(
                [doc_ids, variants, offsets + starts, anchors, phrase_bytes],
                schema=_PHRASE_SCHEMA,
            )


def _process_phrase_partition(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for is_hot, group in groupby(_split_by_hot_anchor(batches), itemgetter(0)):
        phrases = map(itemgetter(1), group)
        for result in (
            map(_deduplicate_phrase_batch, phrases)
            if is_hot
            else _find_first_occurrences(window, phrases)
        ):
            null_columns = {
                field.name: pa.nulls(len(result), field.type)
                for field in _MATCH_RESULT_SCHEMA
            }
            yield pa.record_batch(
                null_columns | dict(zip(result.column_names, result.columns))
            )


def _split_by_hot_anchor(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Split a partition's batches into ``(is_hot, phrases)`` pairs. Unsalted rows (null ``lane``) must come first."""
    for batch in batches:
        num_unsalted, phrases = batch["lane"].null_count, batch.select(
            _PHRASE_SCHEMA.names
        )
        yield from (
            (is_hot, chunk)
            for is_hot, chunk in (
                (False, phrases[:num_unsalted]),
                (True, phrases[num_unsalted:]),
            )
            if len(chunk)
        )


def _deduplicate_phrase_batch(phrases: pa.RecordBatch) -> pa.RecordBatch:
    sorted_phrases = phrases.sort_by(
        [(name, "ascending") for name in _POSITION_COLUMNS]
    )
    return sorted_phrases.take(
        np.unique(
            sorted_phrases["data"].dictionary_encode().indices, return_index=True
        )[1]
    )


def _find_first_occurrences(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index each shard's phrases in corpus order and yield the window ranges that have no earlier match."""
    for shard in _shards(batches):
        shard = shard.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
        index = RunLengthIndex(shard["data"].to_pylist())
        phrase_starts = index.text_ends - index.text_lengths
        is_first = np.zeros(index.text_ends[-1], bool)
        is_first[ranges(phrase_starts, index.text_lengths - window + 1)] = True
        is_first[index.repeats(window)] = False

        starts, stops = find_true_runs(is_first)
        row_indices = np.searchsorted(index.text_ends, starts)
        doc_ids, variants, offsets = (
            shard[name].to_numpy()[row_indices] for name in _POSITION_COLUMNS
        )
        shifts = offsets - phrase_starts[row_indices]
        yield pa.record_batch(
            [doc_ids, variants, starts + shifts, stops + shifts], schema=_WINDOW_SCHEMA
        )


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split phrases sorted by anchor into tables that fit in the CPU cache, keeping each anchor's phrases together."""
    buffer = None
    for table in gathered(batches, _PHRASES_PER_INDEX):
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        anchors = buffer["anchor"].to_numpy()
        while (
            len(anchors) > _PHRASES_PER_INDEX
            and anchors[_PHRASES_PER_INDEX - 1] != anchors[-1]
        ):
            split_index = np.searchsorted(
                anchors, anchors[_PHRASES_PER_INDEX - 1], side="right"
            )
            yield buffer.slice(0, split_index)
            buffer = buffer.slice(split_index)
            anchors = anchors[split_index:]
    if buffer is not None:
        yield buffer
