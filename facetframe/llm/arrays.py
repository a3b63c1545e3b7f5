"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def gathered(batches: Iterable[pa.RecordBatch], min_rows: int) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_rows += batch.num_rows
        if num_rows >= min_rows:
            yield pa.Table.from_batches(buffered)
            buffered, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffered)


def slice_by_size(sizes: Sequence[int] | np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``. An oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value. The first element is always true."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def sliding_uint64(values: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each element as a little-endian uint64, zero-padded past the end."""
    padded = values.tobytes() + bytes(8)
    return np.ndarray(len(values), "<u8", padded, strides=(values.itemsize,))


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes (zero-copy) and the value offsets of a binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from ``data`` and the offsets ``bounds``. Inverse of :func:`flatten_binary_array`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def make_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that each batch has at most ``max_bytes`` of the binary ``column``, or one oversized value."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        lengths = np.diff(flatten_binary_array(batch[column])[1]) + 1
        for chunk in slice_by_size(lengths, max(max_bytes // 8, 1)):
            chunk_bytes = int(lengths[chunk].sum())
            if buffered and buffered_bytes + chunk_bytes > max_bytes:
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
            buffered.append(batch[chunk])
            buffered_bytes += chunk_bytes
    if buffered:
        yield pa.concat_batches(buffered)
