"""Kernels that rank a block of candidate vectors for a block of query vectors.

A fast float32 matrix product approximates all scores. Only pairs that could affect the result,
given its error bound, are rescored in float64, so results and ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa

from reelrank.kernels.arrays import (
    iter_groups,
    row_norms,
    positions_in_runs,
    row_dots,
    find_runs,
    iter_slices,
    to_lists,
    to_matrix,
    normalize_rows,
)

Cells = tuple[np.ndarray, np.ndarray]
"""Score matrix coordinates: query rows (ascending) and the corresponding candidate positions."""

NO_CELLS: Cells = (np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))

_CELLS_PER_STEP = 1 << 19
_VALUES_PER_CHUNK = 1 << 16
_MIN_ROWS_PER_CHUNK = 16
_THRESHOLDS_PER_CHUNK = 32
_N_STRIPES = 256
_TIER_GROWTH = 4


class Candidates:
    """Candidate vectors sorted by id, so that breaking ties by position favors the smaller id."""

    def __init__(self, table: pa.Table, cosine: bool = False) -> None:
        table = table.sort_by("id")
        self.ids = table["id"].to_numpy()
        self.matrix = to_matrix(table["features"])
        if cosine:
            self.matrix = normalize_rows(self.matrix)
        self._longest = row_norms(self.matrix).max() or 1.0
        scaled = np.ascontiguousarray((self.matrix / self._longest).T, dtype=np.float32)
        self._screen = np.pad(scaled, ((0, 0), (0, -len(self.ids) % _N_STRIPES)))
        self._error = (self.matrix.shape[1] + 4) * float(np.finfo(np.float32).eps)
        self._earlier_copies = _earlier_copies(self.matrix)

    def cells(self, rows: np.ndarray, ids: np.ndarray) -> Cells:
        """Map query rows and candidate ids to score matrix coordinates, dropping unknown ids."""
        positions = np.searchsorted(self.ids, ids).clip(max=len(self.ids) - 1)
        is_match = self.ids[positions] == ids
        return rows[is_match], positions[is_match]

    def best(
        self,
        queries: np.ndarray,
        k: int,
        excluded: Cells = NO_CELLS,
        decimals: int | None = None,
        floors: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top ``k`` in rank order as (query rows, candidate positions, scores).

        If ``decimals`` is set, scores that are equal after rounding are tied. ``floors`` gives a
        minimum score per query; candidates below it may be omitted, which is much faster.
        """
        n_excluded = np.bincount(excluded[0], minlength=len(queries))
        tie_tolerance = 0.0 if decimals is None else 10.0**-decimals
        results = []
        for chunk, approx, scale in self._screens(queries):
            # All candidates tie for a zero query vector, so rank them by position.
            if (is_zero := ~queries[chunk].any(axis=1)).any():
                approx[is_zero] = np.linspace(1, -1, approx.shape[1])
            approx[:, len(self.ids) :] = approx[_slice_cells(excluded, chunk)] = -np.inf
            margins = 2 * (self._error + tie_tolerance / scale)
            if floors is None:
                rows, cols = _shortlist_top_k(approx, k, margins)
            else:
                rows, cols = _shortlist_above_threshold(
                    approx, k, margins, floors[chunk] / scale
                )
            rows += chunk.start

            is_eligible = self._earlier_copies[cols] < k + n_excluded[rows]
            rows, cols = rows[is_eligible], cols[is_eligible]
            scores = self._exact(queries, rows, cols)
            sort_keys = scores if decimals is None else np.rint(scores * 10.0**decimals)
            top_idx = np.lexsort((-sort_keys, rows))[positions_in_runs(rows) < k]
            results.append((rows[top_idx], cols[top_idx], scores[top_idx]))
        rows, cols, scores = (np.concatenate(parts) for parts in zip(*results))
        return rows, cols, scores

    def best_by_length(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like :meth:`best`, but scan by descending norm and stop once the top ``k`` is final."""
        k = min(k, len(self.ids))
        scores = np.full((len(queries), k), -np.inf)
        positions = np.zeros(scores.shape, dtype=np.int64)
        norm_bounds = row_norms(queries) * (1 + self._error)
        for tier in self._tiers:
            rows = np.flatnonzero(norm_bounds * tier._longest >= scores[:, -1])
            if not len(rows):
                break
            _, tier_idx, tier_scores = tier.best(queries[rows], k)
            merged_idx = np.hstack(
                [positions[rows], tier.ids[tier_idx].reshape(len(rows), -1)]
            )
            merged_scores = np.hstack(
                [scores[rows], tier_scores.reshape(len(rows), -1)]
            )
            top_idx = np.lexsort((merged_idx, -merged_scores))[:, :k]
            positions[rows] = np.take_along_axis(merged_idx, top_idx, axis=1)
            scores[rows] = np.take_along_axis(merged_scores, top_idx, axis=1)
        return np.repeat(np.arange(len(queries)), k), positions.ravel(), scores.ravel()

    @cached_property
    def _tiers(self) -> list[Candidates]:
        """Tiers of increasing size and decreasing norm, with positions in this set as their ids."""
        order = np.argsort(-row_norms(self.matrix))
        tiers = []
        size = 2 * _N_STRIPES
        while len(order):
            idx = order[:size]
            order = order[size:]
            size = _TIER_GROWTH * size
            tiers.append(
                Candidates(
                    pa.table({"id": idx, "features": to_lists(self.matrix[idx])})
                )
            )
        return tiers

    def count_beaten(
        self,
        queries: np.ndarray,
        query_rows: np.ndarray,
        thresholds: np.ndarray,
        excluded: Cells,
    ) -> np.ndarray:
        """Count the candidates that score below each threshold, with ties counting as 0.5.

        ``query_rows`` gives the query row of each threshold and must be sorted ascending.
        """
        n_eligible = len(self.ids) - np.bincount(excluded[0], minlength=len(queries))
        # These counts are already final for zero query vectors, where every candidate scores zero.
        counts = n_eligible[query_rows] * (np.sign(thresholds) + 1) / 2
        pending = np.flatnonzero(queries.any(axis=1)[query_rows])
        pending_cells = query_rows[pending], pending
        for chunk, approx, scale in self._screens(queries):
            approx[:, len(self.ids) :] = approx[_slice_cells(excluded, chunk)] = np.inf
            chunk_rows, threshold_idx = _slice_cells(pending_cells, chunk)
            for subchunk in iter_slices(len(threshold_idx), _THRESHOLDS_PER_CHUNK):
                rows = chunk_rows[subchunk]
                idx = threshold_idx[subchunk]
                scaled = np.clip(thresholds[idx] / scale[rows], -2, 2).astype(
                    np.float32
                )
                n_below, (near_ties, cols) = _compare_to_thresholds(
                    approx[rows], scaled, 2 * self._error
                )
                scores = self._exact(queries, rows[near_ties] + chunk.start, cols)
                weights = (np.sign(thresholds[idx][near_ties] - scores) + 1) / 2
                counts[idx] = n_below + np.bincount(near_ties, weights, len(rows))
        return counts

    def _screens(
        self, queries: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (query slice, approximate scores, scale) per chunk, with rows scaled to [-1, 1].

        Columns after the last candidate are padding to a multiple of ``_N_STRIPES``.
        """
        norms = row_norms(queries)
        norms[norms == 0] = 1.0
        normed = (queries / norms[:, None]).astype(np.float32)
        chunk_size = max(_CELLS_PER_STEP // len(self.ids), _MIN_ROWS_PER_CHUNK)
        buffer = np.empty(
            (min(chunk_size, len(queries)), self._screen.shape[1]), dtype=np.float32
        )
        for chunk in iter_slices(len(queries), chunk_size):
            approx = np.matmul(
                normed[chunk], self._screen, out=buffer[: chunk.stop - chunk.start]
            )
            yield chunk, approx, norms[chunk] * self._longest

    def _exact(
        self, queries: np.ndarray, rows: np.ndarray, cols: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(rows))
        for chunk in iter_slices(len(rows), _VALUES_PER_CHUNK // queries.shape[1]):
            pairs = queries.take(rows[chunk], axis=0), self.matrix.take(
                cols[chunk], axis=0
            )
            scores[chunk] = row_dots(*pairs)
        return scores


def top_k_in_groups(
    groups: Mapping[int, Candidates],
    queries: np.ndarray,
    probes: tuple[np.ndarray, np.ndarray],
    k: int,
    floors: np.ndarray,
    excluded_ids: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` across its groups as (query rows, candidate ids, scores).

    ``floors`` gives the minimum score per query. ``probes`` pairs query rows (ascending) with the
    groups to search, most promising first. Queries without a minimum score run their first probe
    in an initial pass, which sets a lower bound that prunes most candidates in the other groups.
    """
    floors = floors.copy()
    results = [(*NO_CELLS, np.empty(0))]
    is_first_pass = (positions_in_runs(probes[0]) == 0) & np.isinf(floors[probes[0]])
    for pass_mask in (is_first_pass, ~is_first_pass):
        probe_rows = probes[0][pass_mask]
        for group_id, probe_idx in iter_groups(probes[1][pass_mask]):
            if group_id not in groups:
                continue
            group = groups[group_id]
            idx = probe_rows[probe_idx]
            excluded = NO_CELLS
            if excluded_ids is not None:
                excluded = group.cells(np.arange(len(idx)), excluded_ids[idx])
            rows, positions, scores = group.best(
                queries[idx], k, excluded, floors=floors[idx]
            )
            rows, is_kth = idx[rows], positions_in_runs(rows) == k - 1
            floors[rows[is_kth]] = np.maximum(floors[rows[is_kth]], scores[is_kth])
            results.append((rows, group.ids[positions], scores))
    rows, ids, scores = (np.concatenate(parts) for parts in zip(*results))
    order = np.flatnonzero(scores >= floors[rows])
    order = order[np.lexsort((ids[order], -scores[order], rows[order]))]
    top_idx = order[positions_in_runs(rows[order]) < k]
    return rows[top_idx], ids[top_idx], scores[top_idx]


def select_by_mmr(
    scores: np.ndarray,
    positions: np.ndarray,
    unit_vectors: np.ndarray,
    k: int,
    decimals: int,
) -> np.ndarray:
    """Select ``k`` columns per row by maximal marginal relevance (Carbonell and Goldstein, 1998).

    Each step maximizes the score minus the highest cosine similarity to an already selected item.
    Ties go to the lowest column index. ``positions`` maps each cell to its row in ``unit_vectors``.
    """
    n_rows, n_cols = scores.shape
    selected = np.empty((n_rows, min(k, n_cols)), dtype=np.int64)
    for chunk in iter_slices(
        n_rows, 4 * _VALUES_PER_CHUNK // (n_cols * unit_vectors.shape[1])
    ):
        candidates = unit_vectors[positions[chunk]]
        remaining_scores = scores[chunk].copy()
        rows = np.arange(len(candidates))
        max_sims = 0.0
        for rank in range(selected.shape[1]):
            best_cols = np.rint(
                (remaining_scores - max_sims) * 10.0**decimals
            ).argmax(axis=1)
            selected[chunk, rank] = best_cols
            remaining_scores[rows, best_cols] = -np.inf
            sims = (candidates @ candidates[rows, best_cols][:, :, None])[:, :, 0]
            max_sims = np.maximum(max_sims, sims) if rank else sims
    return selected


def find_most_similar_likes(
    recs: np.ndarray,
    users: np.ndarray,
    likes: np.ndarray,
    unit_vectors: np.ndarray,
    decimals: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and cosine similarity of the user's nearest like for each recommendation.

    ``recs`` has one row of positions in ``unit_vectors`` per user. Like ``i`` has position
    ``likes[i]`` and belongs to row ``users[i]``; ``users`` must be sorted ascending. Ties go to the
    lowest like index. Self-matches and zero vectors are excluded, and the similarity is ``-inf``
    when there is no match.
    """
    best_likes = np.zeros(recs.shape, dtype=np.int64)
    best_sims = np.full(recs.shape, -np.inf)
    is_zero = ~unit_vectors.any(axis=1)
    for chunk in iter_slices(
        len(likes), _CELLS_PER_STEP // (recs.shape[1] * unit_vectors.shape[1])
    ):
        rec_pos = recs[users[chunk]]
        like_pos = likes[chunk, None]
        sims = (unit_vectors[rec_pos] @ unit_vectors[like_pos].transpose(0, 2, 1))[
            :, :, 0
        ]
        sims[(rec_pos == like_pos) | is_zero[rec_pos] | is_zero[like_pos]] = -np.inf
        sort_keys = np.rint(sims * 10.0**decimals)
        starts, sizes = find_runs(users[chunk])
        max_keys = np.maximum.reduceat(sort_keys, starts)
        rows = users[chunk][starts]
        offsets = np.arange(len(sort_keys))[:, None]
        is_max = sort_keys == np.repeat(max_keys, sizes, axis=0)
        argmax = np.minimum.reduceat(np.where(is_max, offsets, len(sort_keys)), starts)
        is_better = max_keys > np.rint(best_sims[rows] * 10.0**decimals)
        best_likes[rows] = np.where(is_better, argmax + chunk.start, best_likes[rows])
        best_sims[rows] = np.where(
            is_better, np.take_along_axis(sims, argmax, 0), best_sims[rows]
        )
    return best_likes, best_sims


def _shortlist_top_k(scores: np.ndarray, k: int, margins: np.ndarray) -> Cells:
    """Return a sorted shortlist including all cells near or above each row's ``k``-th best score.

    Columns are assigned to stripes round-robin. The ``k``-th largest stripe maximum is a lower
    bound on that score, so only stripes that reach the bound minus the margin are scanned.
    """
    n_cols = scores.shape[1]
    n_stripes = _N_STRIPES if 2 * k <= _N_STRIPES else n_cols
    striped = scores.reshape(len(scores), -1, n_stripes)
    maxima = striped.max(axis=1)
    kth = max(n_stripes - k, 0)
    floors = np.maximum(np.partition(maxima, kth, axis=1)[:, kth] - margins, -2)[
        :, None
    ]
    rows, stripes = _cells_where(maxima >= floors)
    hits, offsets = _cells_where(striped[rows, :, stripes] >= floors[rows])
    return np.divmod(
        np.sort(rows[hits] * n_cols + offsets * n_stripes + stripes[hits]), n_cols
    )


def _shortlist_above_threshold(
    scores: np.ndarray, k: int, margins: np.ndarray, floors: np.ndarray
) -> Cells:
    """Return cells near or above ``floors``; fall back to :func:`_shortlist_top_k` if too many."""
    is_shortlisted = (
        scores >= np.clip(floors - margins, -2, 2).astype(np.float32)[:, None]
    )
    if np.count_nonzero(is_shortlisted) > 2 * k * len(scores):
        return _shortlist_top_k(scores, k, margins)
    return _cells_where(is_shortlisted)


def _compare_to_thresholds(
    scores: np.ndarray, thresholds: np.ndarray, margin: float
) -> tuple[np.ndarray, Cells]:
    """Return per-row counts of scores below ``threshold - margin``, and cells within the margin."""
    is_below, is_not_above = (
        scores < thresholds[:, None] + shift for shift in (-margin, margin)
    )
    n_below, n_not_above = (
        np.bitwise_count(np.packbits(mask, axis=1).view(np.uint64)).sum(axis=1)
        for mask in (is_below, is_not_above)
    )
    ambiguous_rows = np.flatnonzero(n_below != n_not_above)
    rows, cols = _cells_where(is_below[ambiguous_rows] != is_not_above[ambiguous_rows])
    return n_below, (ambiguous_rows[rows], cols)


def _earlier_copies(matrix: np.ndarray) -> np.ndarray:
    """Count each row's preceding duplicates, which outrank it for every query by tie-breaking."""
    row_bytes = (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.shape[1] * matrix.itemsize}")
        .ravel()
    )
    order = np.argsort(row_bytes, kind="stable")
    duplicate_counts = np.empty(len(matrix), dtype=np.int64)
    duplicate_counts[order] = positions_in_runs(row_bytes[order])
    return duplicate_counts


def _cells_where(mask: np.ndarray) -> Cells:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _slice_cells(cells: Cells, chunk: slice) -> Cells:
    """Return the cells whose row is in ``chunk``, with row indices relative to its start."""
    start, stop = np.searchsorted(cells[0], [chunk.start, chunk.stop])
    return cells[0][start:stop] - chunk.start, cells[1][start:stop]
