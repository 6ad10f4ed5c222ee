"""Find equal fixed-length substrings in a block of bytes using the Burrows-Wheeler transform.

The block is treated as cyclic, so it needs no sentinel and may contain any byte value.
"""

from __future__ import annotations

import numpy as np

from reelrank.kernels.arrays import find_runs
from reelrank.llm.kernels.buffers import concat_ranges


def equal_string_classes(data: np.ndarray, length: int) -> np.ndarray:
    """Assign each position a class id, shared by positions starting with the same ``length`` bytes."""
    order = suffix_array(data, length)
    lcp = common_prefixes(data[order - 1], length)
    classes = np.empty(len(data), np.int64)
    classes[order] = np.cumsum(lcp < length) - 1
    return classes


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted on at least the first ``depth`` bytes, using prefix doubling.

    Each pass packs as many ranks into a 64-bit key as fit, so it usually triples the depth.
    """
    ranks, sorted_depth = data.astype(np.uint64), 1
    while True:
        bits = max(int(ranks.max()).bit_length(), 1)
        n_parts = min(64 // bits, -(-depth // sorted_depth))
        keys = ranks.copy()
        for part in range(1, n_parts):
            keys <<= np.uint64(bits)
            keys |= np.roll(ranks, -part * sorted_depth)
        order = np.argsort(keys)
        sorted_depth *= n_parts
        if sorted_depth >= depth:
            return order
        keys = keys[order]
        ranks[order[0]] = 0
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1])


def common_prefixes(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) array from the BWT, capping values at ``limit``.

    Uses the interval expansion of Beller, Gog, Ohlebusch and Schnattinger (2013). Rows that share a
    prefix form an interval, and backward search gives the intervals for that prefix with one byte
    prepended. In breadth-first order, a row's LCP is the first level at which an interval ends just
    before it. Only intervals that set a new LCP value are expanded further.
    """
    n_rows = len(bwt)
    run_starts, run_sizes = find_runs(bwt)
    run_ends = run_starts + run_sizes
    row_to_run = np.repeat(np.arange(len(run_starts)), run_sizes)
    lf_offsets, prev_ends, next_starts = _link_runs(
        bwt[run_starts], run_starts, run_sizes
    )

    lcp = np.full(n_rows + 1, limit, np.int32)
    lcp[0] = 0
    starts, ends = np.array([0]), np.array([n_rows])
    for level in range(limit):
        first_run = row_to_run[starts]
        n_runs = row_to_run[ends - 1] - first_run + 1
        run_ids = concat_ranges(first_run, n_runs)
        starts = np.repeat(starts, n_runs)
        ends = np.repeat(ends, n_runs)
        # A byte's first and last runs in an interval give the bounds of the extended interval.
        first_idx = np.flatnonzero(prev_ends[run_ids] <= starts)
        last_idx = np.flatnonzero(next_starts[run_ids] >= ends)
        start_runs = run_ids[first_idx]
        end_runs = run_ids[last_idx]
        # Intervals at the same level never overlap, so sorting pairs each start with its end.
        starts = np.sort(
            np.maximum(run_starts[start_runs], starts[first_idx])
            + lf_offsets[start_runs]
        )
        ends = np.sort(
            np.minimum(run_ends[end_runs], ends[last_idx]) + lf_offsets[end_runs]
        )

        unvisited = np.flatnonzero(lcp[ends] == limit)
        if len(unvisited) == 0:
            break
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = level
    return lcp[:n_rows]


def _link_runs(
    symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's LF-mapping offset, the end of the previous run of the same byte, and the
    start of the next one."""
    order = np.argsort(symbols, kind="stable")
    lf_offsets, prev_ends, next_starts = (
        np.empty(len(order), np.int64) for _ in range(3)
    )
    symbols = symbols[order]
    starts = starts[order]
    sizes = sizes[order]
    n_rows = sizes.sum()
    is_same_symbol = symbols[1:] == symbols[:-1]
    lf_offsets[order] = np.cumsum(sizes) - sizes - starts
    prev_ends[order] = np.append(0, np.where(is_same_symbol, (starts + sizes)[:-1], 0))
    next_starts[order] = np.append(np.where(is_same_symbol, starts[1:], n_rows), n_rows)
    return lf_offsets, prev_ends, next_starts
