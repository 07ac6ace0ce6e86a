"""Utilities for processing Arrow batches as flat numpy arrays.

A ragged array is a flat array of values plus an array of offsets, ``bounds``: segment ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

SLICE_BYTES = 4 << 20


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid name collisions with an operator's columns."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        sanitize_text().alias("text"),
        *extra_cols
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], col_name: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into even slices with at most roughly ``size`` bytes in ``col_name``."""
    for batch in batches:
        if batch.num_rows:
            bounds = unpack_ragged(batch[col_name])[1]
            slice_ids = bounds[:-1] * (bounds[-1] // size + 1) // (bounds[-1] + 1)
            for start, end in pairwise(run_bounds(slice_ids)):
                yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no key spans two batches. The caller must limit the rows per key."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            batch = pa.concat_batches([*pending, batch])
            last_run_start = run_bounds(*(batch[name].to_numpy() for name in key_cols))[
                -2
            ]
            pending = [batch.slice(last_run_start)]
            if last_run_start:
                yield batch.slice(0, last_run_start)
    yield from pending


def unpack_ragged(
    values: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """View a string or binary array as a ragged array of ``dtype``."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    is_large = values.type in (pa.large_string(), pa.large_binary())
    bounds = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, values.offset + len(values) + 1
    )
    bounds = bounds[values.offset :].astype(np.int64)
    flat = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return flat, (bounds - bounds[0]) // flat.itemsize


def pack_ragged(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack a ragged array into one binary value per segment, which Spark transfers much faster than a list."""
    offsets = (
        pa.array(np.asarray(bounds) * values.itemsize).cast(pa.int32()).buffers()[1]
    )
    data = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive positions with equal values in all ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Return the sum of each segment, or 0 for empty segments."""
    totals = np.zeros(len(bounds) - 1, dtype)
    is_non_empty = bounds[1:] > bounds[:-1]
    totals[is_non_empty] = np.add.reduceat(
        values[: bounds[-1]], bounds[:-1][is_non_empty], dtype=dtype
    )
    return totals


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any range. Ranges may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
