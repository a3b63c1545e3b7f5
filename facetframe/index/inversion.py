"""Group each Arrow batch's tokens by term, so Spark shuffles and sorts posting lists rather than single postings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NUM_SALTS = 1 << 31
POSTING_FIELDS = ("key", "version", "frequency", "positions", "field_length")

PartitionBound = tuple[str, int]
"""Lower bound of an output file: the term and field name joined by a space, and a salt below ``NUM_SALTS``."""


def invert(
    batches: Iterable[pa.RecordBatch],
    names: Sequence[str],
    mark: str,
    bounds: Sequence[PartitionBound],
) -> Iterator[pa.RecordBatch]:
    """Convert tokenized documents to posting lists with the columns ``term, field_name, file, postings``.

    Input batches contain ``key, version, lane`` (the salt), followed by one token column per field in ``names``.
    Every text must end with the token ``mark``, whose posting has no positions and the text length as its frequency.
    """
    for batch in filter(len, batches):
        docs = batch.sort_by("lane")
        for field_name, tokens in zip(names, docs.columns[-len(names) :]):
            yield _build_field_posting_lists(docs, field_name, tokens, mark, bounds)


def _build_field_posting_lists(
    docs: pa.RecordBatch,
    field_name: str,
    tokens: pa.ListArray,
    mark: str,
    bounds: Sequence[PartitionBound],
) -> pa.RecordBatch:
    encoded = tokens.flatten().dictionary_encode()
    token_counts = tokens.value_lengths().to_numpy()
    terms = encoded.dictionary
    sort_order = np.argsort(encoded.indices.to_numpy(), kind="stable")
    term_ids = encoded.indices.to_numpy()[sort_order]
    doc_ids = np.repeat(np.arange(len(docs)), token_counts)[sort_order]
    flat_positions = pa.array(
        sort_order - (np.cumsum(token_counts) - token_counts)[doc_ids] + 1, pa.int32()
    )

    offsets = _find_run_boundaries(term_ids, doc_ids)
    term_ids = term_ids[offsets[:-1]]
    doc_ids = doc_ids[offsets[:-1]]
    freqs = np.diff(offsets)
    is_marker = term_ids == terms.index(mark).as_py()
    lengths = (token_counts - freqs[is_marker])[doc_ids]
    positions = pa.ListArray.from_arrays(
        offsets, flat_positions, mask=pa.array(is_marker)
    )
    columns = (
        docs["key"].take(doc_ids),
        docs["version"].take(doc_ids),
        np.where(is_marker, lengths, freqs),
        positions,
        lengths,
    )

    file_numbers = _assign_file_numbers(
        terms, field_name, term_ids, docs["lane"].to_numpy()[doc_ids], bounds
    )
    offsets = _find_run_boundaries(term_ids, file_numbers)
    posting_lists = {
        "term": terms.take(term_ids[offsets[:-1]]),
        "field_name": pa.repeat(pa.scalar(field_name, terms.type), len(offsets) - 1),
        "file": pa.array(file_numbers[offsets[:-1]], pa.int32()),
        "postings": pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, POSTING_FIELDS)
        ),
    }
    return pa.record_batch(posting_lists)


def _assign_file_numbers(
    terms: pa.Array,
    field_name: str,
    term_ids: np.ndarray,
    salts: np.ndarray,
    bounds: Sequence[PartitionBound],
) -> np.ndarray:
    """Return each posting's file number: the number of partition bounds at or below it.

    The result does not depend on how rows are batched, so it is deterministic across task retries.
    """
    if not bounds:
        return np.zeros_like(term_ids)
    bound_keys = np.array([key for key, _ in bounds], object)
    bound_salts = np.array([salt for _, salt in bounds])

    def compute_ranks(sort_keys: np.ndarray) -> np.ndarray:
        return (
            bound_keys.searchsorted(sort_keys, "left")
            + bound_keys.searchsorted(sort_keys, "right")
        ) * NUM_SALTS

    sort_keys = pc.binary_join_element_wise(
        terms.cast(pa.string()), field_name, " "
    ).to_numpy(zero_copy_only=False)
    return (compute_ranks(bound_keys) + bound_salts).searchsorted(
        compute_ranks(sort_keys)[term_ids] + salts, "right"
    )


def _find_run_boundaries(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``(first, second)`` pairs, plus the end offset of the last run."""
    is_boundary = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    return np.flatnonzero(np.r_[True, is_boundary, True]).astype(np.int32)
