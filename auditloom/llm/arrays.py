"""Convert between Arrow batches and flat NumPy arrays within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Processing text takes many times its size in memory, so tasks work in chunks of this size.
_CHUNK_BYTES = 2**20


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """Split batches into chunks with about 1 MiB of data in `column`. Rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        chunk_ids = np.cumsum(sizes, dtype=np.int64) // _CHUNK_BYTES
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert arrays of 64-bit values to an Arrow list array with one int64 list per array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets of a list array."""
    offsets = np.zeros(len(lists) + 1, np.int64)
    np.cumsum(pc.list_value_length(lists).to_numpy(), out=offsets[1:])
    return pc.list_flatten(lists).to_numpy(), offsets


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert lists of length `width` to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by `starts` and `lengths`."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())
