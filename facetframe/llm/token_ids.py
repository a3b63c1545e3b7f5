"""Tokenize documents and split their token IDs into chunks that fit a sequence.

A byte-level tokenizer never merges across word boundaries. Each task therefore splits its texts into words, tokenizes
only the unseen ones and reads the rest from a cache. The IDs are identical to those from tokenizing whole texts.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from facetframe.collection import quoted
from facetframe.llm.arrays import (
    make_byte_mask,
    to_binary_array,
    flatten_binary_array,
    split_batches_by_bytes,
    ranges,
    slice_by_size,
)
from facetframe.llm.columns import bytes_of

ID_TYPE = np.dtype("<u4")
"""The dtype of the token IDs packed in the ``ids`` column. Decode a value with ``np.frombuffer(ids, ID_TYPE)``."""

_BYTES_PER_STEP = 4 << 20
_BYTES_PER_CALL = 8 << 10
_REMEMBERED_BYTES = 32 << 20

# A word ends where the byte rank drops. From highest to lowest: ASCII letters and digits, punctuation, whitespace.
_RANKS = (
    3 * make_byte_mask((string.ascii_letters + string.digits).encode())
    + 2 * make_byte_mask(string.punctuation.encode())
    + make_byte_mask(b" \t\n\r")
).astype(np.uint8)


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    max_tokens: int,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per token chunk: ``key``, ``piece`` (zero-based index), ``start``, ``length`` and ``ids``.

    Each text is encoded with the ``tokenizers`` file at ``tokenizer_file``, a path on the driver, and ``end_id`` is
    appended. Only documents over ``max_tokens`` IDs are split: the first chunk holds the remainder, the rest are full.

    A null text is treated as empty and yields one chunk containing only ``end_id``. Texts are never truncated. Null
    keys stay null, duplicate rows each yield their chunks, and empty input gives empty output. Other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("a piece holds at least one token")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches_by_bytes(batches, "text", _BYTES_PER_STEP):
            encoder = encoder or CachingEncoder(tokenizer_broadcast.value)
            ids, offsets = encoder.encode(batch["text"])
            yield _pieces(
                batch["key"],
                np.insert(ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                max_tokens,
            )

    texts_df = docs.select(quoted(key).alias("key"), bytes_of(text).alias("text"))
    chunk_schema = StructType.fromDDL(
        "piece int, start bigint, length bigint, ids binary"
    )
    return texts_df.mapInArrow(
        tokenize, StructType([texts_df.schema["key"], *chunk_schema])
    ).withColumnRenamed("key", key)


class CachingEncoder:
    """A tokenizer with a bounded per-word cache of token IDs, used only if the tokenizer's config allows it."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._token_bytes = (
            _token_bytes(config) if _supports_word_cache(config) else None
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return their concatenated token IDs and the offsets that delimit each text's IDs."""
        texts = _replace_invalid_utf8(texts)
        if self._token_bytes is None:
            return _unpack_token_ids(self._one_by_one(texts))
        data, text_offsets = flatten_binary_array(texts)
        word_offsets = _find_word_boundaries(
            data, text_offsets, self._holds_added_token(texts)
        )
        ids, id_offsets = _unpack_token_ids(
            self._looked_up(to_binary_array(data, word_offsets))
        )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _looked_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        # Cached words keep their indices because dictionary encoding orders values by first appearance.
        num_cached = len(self._words)
        dictionary_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dictionary_array.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._of_new_words(self._words[num_cached:])]
        )
        return self._ids.take(dictionary_array.indices[num_cached:])

    def _of_new_words(self, words: pa.Array) -> pa.Array:
        """Encode uncached words, concatenating those that cannot merge with each other to reduce per-call overhead."""
        data, offsets = flatten_binary_array(words)
        can_concatenate = (_RANKS[data[offsets[:-1]]] == 1) & (
            _RANKS[data[offsets[1:] - 1]] > 1
        )
        can_concatenate &= ~self._holds_added_token(words)
        ids = [
            self._together(words.filter(can_concatenate)),
            self._one_by_one(words.filter(~can_concatenate)),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.argsort(~can_concatenate, kind="stable"))
        )

    def _together(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(words)
        batch_bounds = [
            0,
            *(
                word_slice.stop
                for word_slice in slice_by_size(np.diff(offsets), _BYTES_PER_CALL)
            ),
        ]
        ids, _ = _unpack_token_ids(
            self._one_by_one(to_binary_array(data, offsets[batch_bounds]))
        )
        id_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return to_binary_array(ids.view(np.uint8), id_offsets * ID_TYPE.itemsize)

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        # Encode one text per call: batch encoding is multithreaded and would use more than the task's own core.
        encodings = (
            self._tokenizer.encode(text.decode(), add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.large_binary(),
        )

    def _holds_added_token(self, texts: pa.Array) -> np.ndarray:
        has_added_token = np.zeros(len(texts), bool)
        for token in self._added:
            has_added_token |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        return has_added_token

    def _forget(self) -> None:
        self._words = self._ids = pa.array([], pa.large_binary())


def _supports_word_cache(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where a word's IDs do not depend on its context."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return each token's byte length, indexed by ID. A byte-level vocabulary stores each byte as one character."""
    vocabulary = config["model"]["vocab"]
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return byte_lengths


def _find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, skip_split: np.ndarray
) -> np.ndarray:
    ranks = _RANKS[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (ranks[:-1] > ranks[1:]) & (ranks[1:] > 0)
    for text_index in np.flatnonzero(skip_split):
        is_boundary[text_offsets[text_index] : text_offsets[text_index + 1]] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _replace_invalid_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes with the Unicode replacement character."""
    try:
        texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace").encode() for text in texts.to_pylist()],
            pa.large_binary(),
        )
    return texts


def _unpack_token_ids(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_binary_array(values)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def _pieces(
    keys: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    chunk_counts = (doc_lengths - 1) // max_tokens + 1
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = ranges(np.zeros_like(chunk_counts), chunk_counts)
    ends = (
        doc_lengths[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * max_tokens
    )
    lengths = np.minimum(ends, max_tokens)
    packed_ids = to_binary_array(
        ids.view(np.uint8), np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize
    ).cast(pa.binary())
    columns = [
        keys.take(doc_indices),
        chunk_indices.astype(np.int32),
        ends - lengths,
        lengths,
        packed_ids,
    ]
    return pa.record_batch(columns, ["key", "piece", "start", "length", "ids"])
