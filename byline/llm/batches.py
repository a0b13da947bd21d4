"""Utilities for running NumPy code over Arrow batches in size-limited slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from byline.llm.expressions import or_empty
from byline.session import add_package_to_worker_path

# Intermediate arrays are tens of times larger than the input text, so this keeps worker memory around 100 MB.
SLICE_BYTES = 2_000_000


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to row slices of a text column in an Arrow UDF, treating nulls as empty strings."""
    add_package_to_worker_path()

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    return arrow_udf(process_batch, return_type)(or_empty(text))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield contiguous slices of ``texts``, each limited to :data:`SLICE_BYTES` plus one row."""
    return slices_by_size(pc.binary_length(texts).to_numpy())


def slices_by_size(sizes: np.ndarray) -> Iterator[slice]:
    """Yield one or more contiguous row slices, each limited to :data:`SLICE_BYTES` plus one row."""
    slice_ids = lengths_to_offsets(sizes)[:-1] // SLICE_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(bounds))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into a single index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer (zero-copy) and offsets of an Arrow array of non-null strings."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and offsets without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
