"""Helpers to convert variable-length Arrow columns to flat NumPy arrays and split them into chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike

from reelrank.kernels.arrays import ArrowColumn, find_runs


def sizes_to_offsets(sizes: ArrayLike) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def unpack(
    column: ArrowColumn, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.empty(0, dtype), sizes_to_offsets([])
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat values and row offsets; the inverse of :func:`unpack`."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten(
    arrays: Sequence[np.ndarray], dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the arrays and return the flat values and offsets."""
    values = np.concatenate(
        [np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"
    )
    return values, sizes_to_offsets([len(array) for array in arrays])


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Split flat values at the given offsets; the inverse of :func:`flatten`."""
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values; much faster than ``np.unique`` on short arrays."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def iter_texts(column: pa.Array) -> Iterator[str]:
    """Yield each text, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    for value in column.cast(pa.large_binary()):
        yield (value.as_py() or b"").decode(errors="replace")


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def iter_slices_by_size(offsets: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices of about ``target_size``; each may overshoot by its last item."""
    starts, counts = find_runs(offsets[:-1] // target_size)
    return map(slice, starts.tolist(), (starts + counts).tolist())


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch a partition sorted by ``key`` so that no key spans two tables."""
    pending = None
    for batch in batches:
        pending = (
            pa.table(batch)
            if pending is None
            else pa.concat_tables([pending, pa.table(batch)])
        )
        keys = pending[key].to_numpy()
        if last_key_start := int(np.searchsorted(keys, keys[-1])):
            yield pending.slice(0, last_key_start)
            pending = pending.slice(last_key_start)
    if pending is not None:
        yield pending
