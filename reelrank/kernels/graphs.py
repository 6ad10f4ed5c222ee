"""Graph kernels that operate on one block of the rating graph's edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from reelrank.kernels.arrays import find_runs

_CELLS_PER_STEP = 1 << 20


def component_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each node in edges ``(src[i], dst[i])`` and its connected component's minimum node."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    return nodes, nodes[roots]


def find_pruned_movies(
    users: np.ndarray, movies: np.ndarray, user_degrees: np.ndarray, min_degree: int
) -> np.ndarray:
    """Return the movies removed by iteratively pruning nodes with degree below ``min_degree``.

    The block contains all edges of its movies. ``user_degrees`` includes edges outside the block,
    which are assumed to remain, so every returned movie is guaranteed to be outside the k-core.
    """
    user_ids, user_nodes = np.unique(users, return_inverse=True)
    movie_ids, movie_nodes = np.unique(movies, return_inverse=True)
    movie_nodes = movie_nodes + len(user_ids)
    sources = np.concatenate([user_nodes, movie_nodes])
    order = np.argsort(sources, kind="stable")
    neighbors = np.concatenate([movie_nodes, user_nodes])[order]
    starts, sizes = find_runs(sources[order])

    degrees = sizes.copy()
    degrees[user_nodes] = user_degrees
    is_pruned = degrees < min_degree
    frontier = np.flatnonzero(is_pruned)
    while frontier.size:
        affected = neighbors[_concat_ranges(starts[frontier], sizes[frontier])]
        np.subtract.at(degrees, affected, 1)
        frontier = np.unique(
            affected[(degrees[affected] < min_degree) & ~is_pruned[affected]]
        )
        is_pruned[frontier] = True
    return movie_ids[is_pruned[len(user_ids) :]]


def count_co_likes(
    users: np.ndarray, movies: np.ndarray, is_local: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the strict upper triangle of sparse ``likes.T @ likes`` as (movie, other, count).

    Only rows for movies flagged in ``is_local`` are computed, in chunks. No pair is emitted twice.
    """
    order = np.lexsort((movies, users))
    movie_ids, movie_idx = np.unique(movies[order], return_inverse=True)
    starts, sizes = find_runs(users[order])
    n_pairs = np.repeat(starts + sizes, sizes) - np.arange(len(order)) - 1

    local_likes = np.flatnonzero(is_local[order])
    local_likes = local_likes[np.argsort(movie_idx[local_likes], kind="stable")]
    movie_starts, _ = find_runs(movie_idx[local_likes])
    pair_offsets = (np.cumsum(n_pairs[local_likes]) - n_pairs[local_likes])[
        movie_starts
    ]
    chunk_starts, _ = find_runs(pair_offsets // _CELLS_PER_STEP)
    for likes in np.split(local_likes, movie_starts[chunk_starts[1:]]):
        rows = np.repeat(movie_idx[likes], n_pairs[likes])
        cols = movie_idx[_concat_ranges(likes + 1, n_pairs[likes])]
        pair_keys, counts = np.unique(rows * len(movie_ids) + cols, return_counts=True)
        yield movie_ids[pair_keys // len(movie_ids)], movie_ids[
            pair_keys % len(movie_ids)
        ], counts


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
