"""Conversions between Arrow columns and NumPy arrays, and operations on runs of equal keys."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

_VALUES_PER_CHUNK = 1 << 16


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix with one row per list."""
    if len(vectors) == 0:
        return np.empty((0, 0))
    values = np.asarray(pc.list_flatten(vectors), dtype=np.float64)
    return values.reshape(len(vectors), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one list per row."""
    n_rows, n_cols = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * n_cols
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def unnest(lists: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into row indices and values, treating null lists as empty."""
    lengths = np.asarray(pc.list_value_length(lists).fill_null(0))
    return np.repeat(np.arange(len(lists)), lengths), np.asarray(pc.list_flatten(lists))


def row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing left to right so equal rows give equal results."""
    if left.size == 0:
        return np.zeros(len(left))
    return np.cumsum(left * right, axis=1)[:, -1].copy()


def indexed_row_dots(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Apply :func:`row_dots` to the indexed rows of two matrices, in chunks."""
    dots = np.empty(len(left_rows))
    for chunk in iter_slices(len(dots), _VALUES_PER_CHUNK // max(left.shape[1], 1)):
        pairs = left.take(left_rows[chunk], axis=0), right.take(
            right_rows[chunk], axis=0
        )
        dots[chunk] = row_dots(*pairs)
    return dots


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt(row_dots(matrix, matrix))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = row_norms(matrix)
    return matrix / np.where(norms > 0, norms, 1.0)[:, None]


def find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal keys."""
    is_start = np.ones(len(keys), dtype=bool)
    is_start[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(keys))


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of consecutive equal keys."""
    starts, sizes = find_runs(keys)
    return np.arange(len(keys)) - np.repeat(starts, sizes)


def iter_groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its indices in ascending order."""
    order = np.argsort(keys, kind="stable")
    for start, size in zip(*find_runs(keys[order])):
        yield keys[order[start]], order[start : start + size]


def iter_slices(n_items: int, chunk_size: int) -> Iterator[slice]:
    """Yield consecutive slices covering ``n_items``, each up to ``max(chunk_size, 1)`` long."""
    chunk_size = max(chunk_size, 1)
    for start in range(0, n_items, chunk_size):
        yield slice(start, min(start + chunk_size, n_items))


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
    target_rows: int,
    keep_together: str | None = None,
) -> Iterator[pa.Table]:
    """Rebatch a partition into tables of approximately ``target_rows`` rows.

    If the partition is sorted by the ``keep_together`` column, no key is split across tables.
    """
    buffer = None
    for batch in batches:
        table = pa.table(batch)
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        if buffer.num_rows >= target_rows:
            split_idx = buffer.num_rows
            if keep_together:
                keys = buffer[keep_together].to_numpy()
                split_idx = int(np.searchsorted(keys, keys[-1]))
            if split_idx:
                yield buffer.slice(0, split_idx)
                buffer = buffer.slice(split_idx)
    if buffer is not None and buffer.num_rows:
        yield buffer


def iter_list_blocks(
    batches: Iterable[pa.RecordBatch], target_rows: int, column: str, target_values: int
) -> Iterator[pa.Table]:
    """Rebatch like :func:`iter_blocks`, also flushing at about ``target_values`` list elements."""
    buffer, n_rows, n_values = [], 0, 0
    for batch in batches:
        lengths = np.asarray(pc.list_value_length(batch[column]).fill_null(0))
        for start, size in zip(*find_runs(np.cumsum(lengths) // target_values)):
            n_new_values = lengths[start : start + size].sum()
            if buffer and (
                n_rows >= target_rows or n_values + n_new_values > target_values
            ):
                yield pa.Table.from_batches(buffer)
                buffer, n_rows, n_values = [], 0, 0
            buffer.append(batch.slice(start, size))
            n_rows = n_rows + size
            n_values = n_values + n_new_values
    if buffer:
        yield pa.Table.from_batches(buffer)
