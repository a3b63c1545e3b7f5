"""Exact counts of all frequent words and phrases in a corpus, using a single shuffle.

Every word starts a suffix, which is truncated to the maximum phrase length. Suffixes are partitioned by prefix, so all
occurrences of a phrase reach the same task, which counts them with :mod:`~facetframe.llm.suffix_sort`. Identical
suffixes are aggregated map-side and serialized into one block per shuffle partition (the ``route`` column). The words
themselves are shuffled; hashes are only used to assign partitions.

The partition key is the shortest prefix that is not *skewed*, meaning frequent enough to overload a task: the first
word, or the first two if that is skewed, and so on. Its length is stored in the ``lead`` column. A skewed prefix is
emitted as a separate record to be counted, and each task outputs only phrases at least as long as their partition key.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, length, lit, rtrim

from facetframe.llm.arrays import (
    is_run_start,
    make_byte_mask,
    to_binary_array,
    flatten_binary_array,
    split_batches_by_bytes,
)
from facetframe.llm.columns import text_of
from facetframe.llm.suffix_sort import SuffixPartitions, find_frequent_prefixes

_SPACE_BYTE = ord(" ")
_PHRASE_DELIMITER_MASK = make_byte_mask(b".,;:!?\n\v\f\r")
_WORD_BYTE_MASK = ~(_PHRASE_DELIMITER_MASK | make_byte_mask(b" \t"))
_NORMALIZATION_TABLE = np.where(
    _WORD_BYTE_MASK, np.frombuffer(bytes(range(256)).lower(), np.uint8), _SPACE_BYTE
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BLOCKS_SCHEMA = "route int, language string, lead int, words binary, weights binary"
_COUNTS_SCHEMA = "language string, n_words int, phrase binary, count bigint"
_WEIGHT_TYPE = np.dtype("<u4")
_BYTES_PER_BATCH = 4 << 20
_TYPICAL_WORD_BYTES = 6
_SAMPLES_PER_TASK = 1_000
_MAX_SKEWED_PREFIXES = 1_000_000


def count_phrases(
    docs: DataFrame,
    *,
    max_words: int,
    min_count: int,
    text: str = "text",
    language: str = "lang",
    words_per_task: int = 1_000_000,
) -> DataFrame:
    """Return, per ``language``, each ``phrase`` of 1 to ``max_words`` words with a ``count`` of at least ``min_count``.

    ASCII letters are lowercased. Spaces and tabs separate words, and phrases never cross a line break or any of
    ``.,;:!?``. ``n_words`` is the phrase length. Rows where it is 0 have an empty phrase, and their counts sum to the
    total word count of their language. ``words_per_task`` controls task size and does not affect the counts.

    Null texts and languages are treated as empty strings. Texts are never truncated, and duplicate rows are each
    counted. Empty input returns an empty DataFrame, and other columns are ignored.
    """
    if min(max_words, min_count, words_per_task) < 1:
        raise ValueError(
            "the longest phrase, the least count and the size of a task are 1 or more"
        )
    sc = docs.sparkSession.sparkContext
    text_bytes = concat(text_of(text), lit("\n")).cast("binary")
    texts = docs.select(text_of(language).alias("language"), text_bytes.alias("text"))
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_partitions = max(
        math.ceil(total_bytes / _TYPICAL_WORD_BYTES / words_per_task),
        sc.defaultParallelism,
    )
    skewed_hashes = sc.broadcast(
        _find_skewed_prefixes(texts, max_words, words_per_task)
    )

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BYTES_PER_BATCH):
            yield from _EncodedWords.of(batch).blocks(
                max_words, skewed_hashes.value, n_partitions
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _read_shuffled_suffixes(batches, max_words, 4 * words_per_task):
            yield from _count_suffix_phrases(suffixes, max_words, min_count)

    counts = (
        texts.mapInArrow(emit_blocks, _BLOCKS_SCHEMA)
        .repartitionById(n_partitions, "route")
        .mapInArrow(count_partition, _COUNTS_SCHEMA)
    )
    return counts.withColumn("phrase", rtrim(col("phrase").cast("string")))


def _find_skewed_prefixes(
    texts: DataFrame, max_words: int, words_per_task: int
) -> np.ndarray:
    """Return the hashes of prefixes estimated to fill at least a quarter of a task.

    Sampling only affects partitioning, never the final counts.
    """

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BYTES_PER_BATCH):
            words = _EncodedWords.of(batch)
            for prefix_len in range(1, max_words):
                hashes, counts = np.unique(
                    words.hashes(np.flatnonzero(words.reach >= prefix_len), prefix_len),
                    return_counts=True,
                )
                yield pa.record_batch({"hash": hashes, "count": counts})

    fraction = min(_SAMPLES_PER_TASK / words_per_task, 1.0)
    partial_counts = texts.sample(fraction, seed=0).mapInArrow(
        count_prefixes, "hash bigint, count bigint"
    )
    totals = partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))
    skewed = (
        totals.where(col("count") >= fraction * words_per_task / 4)
        .orderBy(desc("count"))
        .limit(_MAX_SKEWED_PREFIXES)
    )
    return skewed.toArrow()["hash"].to_numpy()


@dataclass(frozen=True)
class _EncodedWords:
    """The dictionary-encoded words of a batch of texts, in order.

    For each word, ``numbers`` holds its vocabulary index, ``spoken`` its language index, and ``reach`` the length in
    words of the suffix from that word to the next phrase delimiter.

    Every ``vocabulary`` entry ends in a space. The last entry is a single space, used to pad short suffixes.
    """

    vocabulary: pa.Array
    word_hashes: np.ndarray
    languages: pa.Array
    numbers: np.ndarray
    spoken: np.ndarray
    reach: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _EncodedWords:
        data, text_offsets = flatten_binary_array(batch["text"])
        in_word = _WORD_BYTE_MASK[data]
        after_word = np.roll(in_word, 1)
        starts = np.flatnonzero(in_word & ~after_word)
        normalized = _NORMALIZATION_TABLE[data[in_word | after_word]]
        words = _split_on_spaces(normalized).dictionary_encode()
        languages = batch["language"].dictionary_encode()
        segment_ends = np.searchsorted(
            starts, np.flatnonzero(_PHRASE_DELIMITER_MASK[data])
        )
        return cls(
            vocabulary=pa.concat_arrays(
                [words.dictionary, pa.array([b" "], pa.large_binary())]
            ),
            word_hashes=_hashed(words.dictionary),
            languages=languages.dictionary,
            numbers=words.indices.to_numpy(),
            spoken=np.repeat(
                languages.indices.to_numpy(),
                np.diff(np.searchsorted(starts, text_offsets)),
            ),
            reach=np.repeat(segment_ends, np.diff(segment_ends, prepend=0))
            - np.arange(len(starts)),
        )

    def hashes(self, positions: np.ndarray, prefix_len: int) -> np.ndarray:
        """Hash the language and the first ``prefix_len`` words at each position, consistently across tasks."""
        combined = _hashed(self.languages)[self.spoken[positions]]
        for depth in range(prefix_len):
            combined = (
                combined ^ combined >> 29
            ) * _HASH_MULTIPLIER + self.word_hashes[self.numbers[positions + depth]]
        return combined.view(np.int64)

    def blocks(
        self, max_words: int, skewed_hashes: np.ndarray, routes: int
    ) -> Iterator[pa.RecordBatch]:
        positions = np.arange(len(self.numbers))
        for prefix_len in range(1, max_words + 1):
            if not len(positions):
                return
            hashes = self.hashes(positions, prefix_len)
            is_skewed = pc.is_in(pa.array(hashes), pa.array(skewed_hashes)).to_numpy(
                zero_copy_only=False
            )
            lengths = np.where(is_skewed, prefix_len, self.reach[positions])
            # "address" is a composite sort key: shuffle partition first, then language.
            columns = {
                "address": hashes % routes * len(self.languages)
                + self.spoken[positions]
            }
            for depth, name in enumerate(_word_column_names(max_words)):
                word_ids = self.numbers.take(positions + depth, mode="clip")
                columns[name] = np.where(
                    lengths > depth, word_ids, len(self.vocabulary) - 1
                )
            yield self._packed(
                _aggregate_suffixes(
                    pa.table(columns | {"weight": np.ones(len(positions), np.int64)})
                ),
                prefix_len,
            )
            positions = positions[is_skewed & (self.reach[positions] > prefix_len)]

    def _packed(self, suffixes: pa.Table, prefix_len: int) -> pa.RecordBatch:
        sort_keys, *word_columns, weights = (
            column.to_numpy() for column in suffixes.sort_by("address").columns
        )
        offsets = np.append(np.flatnonzero(is_run_start(sort_keys)), len(sort_keys))
        partition_ids, language_ids = np.divmod(
            sort_keys[offsets[:-1]], len(self.languages)
        )
        data, word_offsets = flatten_binary_array(
            self.vocabulary.take(np.stack(word_columns, axis=1).ravel())
        )
        block = {
            "route": partition_ids.astype(np.int32),
            "language": self.languages.take(language_ids),
            "lead": np.full(len(partition_ids), prefix_len, np.int32),
            "words": to_binary_array(
                data, word_offsets[offsets * len(word_columns)]
            ).cast(pa.binary()),
            "weights": to_binary_array(
                weights.astype(_WEIGHT_TYPE), offsets * _WEIGHT_TYPE.itemsize
            ).cast(pa.binary()),
        }
        return pa.record_batch(block)


def _read_shuffled_suffixes(
    blocks: Iterable[pa.RecordBatch], max_words: int, row_threshold: int
) -> Iterator[pa.Table]:
    """Yield the suffixes of a shuffle partition as one table, or nothing if the partition is empty.

    Identical suffixes from different map tasks are aggregated when the buffer exceeds ``row_threshold`` rows.
    """
    buffered = []
    for batch in split_batches_by_bytes(blocks, "words", _BYTES_PER_BATCH):
        words, (weights, offsets) = _split_on_spaces(
            flatten_binary_array(batch["words"])[0]
        ), flatten_binary_array(batch["weights"])
        block_indices = np.repeat(
            np.arange(batch.num_rows), np.diff(offsets) // _WEIGHT_TYPE.itemsize
        )
        columns = {
            "language": batch["language"].take(block_indices),
            "lead": batch["lead"].take(block_indices),
        }
        for depth, name in enumerate(_word_column_names(max_words)):
            columns[name] = words.take(np.arange(depth, len(words), max_words)).cast(
                pa.binary()
            )
        buffered.append(
            pa.table(columns | {"weight": weights.view(_WEIGHT_TYPE).astype(np.int64)})
        )
        if sum(map(len, buffered)) > row_threshold:
            buffered = [_aggregate_suffixes(pa.concat_tables(buffered))]
            row_threshold = max(row_threshold, 2 * len(buffered[0]))
    if buffered:
        yield pa.concat_tables(buffered)


def _count_suffix_phrases(
    suffixes: pa.Table, max_words: int, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Count the phrases in a shuffle partition by sorting its suffixes, grouped first by language and prefix length."""
    chunks = [
        chunk
        for name in _word_column_names(max_words)
        for chunk in suffixes[name].chunks
    ]
    encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
    word_ids = encoded.indices.to_numpy().reshape(max_words, -1).T.flatten()
    word_ids[word_ids == encoded.dictionary.index(b" ").as_py()] = -1
    languages = suffixes["language"].combine_chunks()
    prefix_lens = suffixes["lead"].to_numpy()
    group_keys = (
        languages.dictionary_encode().indices.to_numpy() * np.int64(max_words)
        + prefix_lens
    )
    order = np.argsort(group_keys, kind="stable")
    sizes = np.diff(np.flatnonzero(is_run_start(group_keys[order])), append=len(order))
    partitions = SuffixPartitions(
        order * max_words, suffixes["weight"].to_numpy()[order], sizes
    )

    def build_counts_batch(
        depth: int, pointers: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        has_full_count = prefix_lens[pointers // max_words] <= max(depth, 1)
        pointers, counts = pointers[has_full_count], counts[has_full_count]
        phrase_words = [
            encoded.dictionary.take(word_ids[pointers + offset])
            for offset in range(depth)
        ]
        phrases = pc.binary_join_element_wise(
            pa.repeat(b"", len(counts)), *phrase_words, b""
        )
        columns = [
            languages.take(pointers // max_words),
            np.full(len(counts), depth, np.int32),
            phrases,
            counts,
        ]
        return pa.record_batch(columns, ["language", "n_words", "phrase", "count"])

    yield build_counts_batch(
        0,
        partitions.pointers[partitions.starts],
        np.add.reduceat(partitions.weights, partitions.starts),
    )
    for frequent_prefixes in find_frequent_prefixes(
        word_ids, partitions, max_words, min_count
    ):
        yield build_counts_batch(*frequent_prefixes)


def _aggregate_suffixes(suffixes: pa.Table) -> pa.Table:
    *key_cols, weight_col = suffixes.column_names
    aggregated = suffixes.group_by(key_cols, use_threads=False).aggregate(
        [(weight_col, "sum")]
    )
    return aggregated.select([*key_cols, f"{weight_col}_sum"]).rename_columns(
        suffixes.column_names
    )


def _split_on_spaces(data: np.ndarray) -> pa.Array:
    return to_binary_array(data, np.append(0, np.flatnonzero(data == _SPACE_BYTE) + 1))


def _hashed(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(values),
    )


def _word_column_names(max_words: int) -> list[str]:
    return [f"word{depth}" for depth in range(max_words)]
