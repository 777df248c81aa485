"""Executor-side helpers for ragged arrays, stored as a flat NumPy array plus row offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays use tens of bytes per byte of text and should fit in the CPU cache.
CHUNK_BYTES = 1 << 19
_ROW_OVERHEAD = 16


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``lengths`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def unpack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``values``, split at the element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slice_binary(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of each ``values[start:end]`` slice."""
    return pack_binary(
        values[concat_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat ``values`` and row ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(values: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return values.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from the given fields."""
    return pa.record_batch(fields).to_struct_array()


def take_columns(
    batch: pa.RecordBatch, names: Iterable[str], indices: np.ndarray
) -> dict:
    """Return a dict of the named columns of ``batch``, taken at the given row indices."""
    return {name: batch[name].take(indices) for name in names}


def chunk_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices, each smaller than ``limit`` excluding its last row."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(sizes)])]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of roughly ``limit`` bytes, measured on a binary column."""
    for batch in batches:
        yield from (batch[chunk] for chunk in _text_chunk_slices(batch[column], limit))


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that chunks input by the size of its first (binary) column."""

    def apply_in_chunks(*columns):
        chunks = _text_chunk_slices(columns[0], CHUNK_BYTES)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


def _text_chunk_slices(texts: pa.Array, limit: int) -> list[slice]:
    return chunk_slices(np.diff(unpack_binary(texts)[1]) + _ROW_OVERHEAD, limit)
