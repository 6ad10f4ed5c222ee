"""Tests comparing the NumPy kernels with brute-force results on generated inputs."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.kernels import graphs, ridge
from reelrank.kernels.arrays import iter_blocks, to_lists
from reelrank.kernels.ranking import Candidates
from reelrank.operators import neighbors
from tests import brute_force

hypothesis_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)
seeds = st.integers(0, 2**32 - 1)


def _generate_edge_case_vectors(rng, n_rows, n_factors):
    """Generate vectors with duplicates, zeros, near ties and norms of widely varying magnitude."""
    matrix = rng.normal(size=(n_rows, n_factors))[rng.integers(n_rows, size=n_rows)]
    matrix *= rng.choice(
        [0, 1, 1, 1, 1 + 1e-12, rng.choice([1e-25, 1, 1e25])], size=(n_rows, 1)
    )
    return matrix


def _generate_ranking_inputs(seed, n_candidates):
    rng = np.random.default_rng(seed)
    n_factors = rng.integers(1, 9)
    queries = _generate_edge_case_vectors(rng, 20, n_factors)
    matrix = _generate_edge_case_vectors(rng, n_candidates, n_factors)
    candidates = Candidates(
        pa.table({"id": np.arange(n_candidates), "features": to_lists(matrix)})
    )
    scores = np.cumsum(queries[:, None] * matrix, axis=2)[:, :, -1]
    is_excluded = rng.random(scores.shape) < rng.choice([0, 0.3, 1], (len(queries), 1))
    return rng, queries, candidates, is_excluded, scores


@hypothesis_settings
@given(seeds, st.sampled_from([1, 7, 300, 30_000]), st.sampled_from([1, 10, 50]))
def test_top_k_matches_full_sort(seed, n_candidates, k):
    _, queries, candidates, is_excluded, scores = _generate_ranking_inputs(
        seed, n_candidates
    )
    expected = []
    for row, row_scores in enumerate(scores):
        order = np.argsort(-row_scores, kind="stable")
        expected += [
            (row, column, row_scores[column])
            for column in order[~is_excluded[row, order]][:k]
        ]
    assert list(zip(*candidates.best(queries, k, np.nonzero(is_excluded)))) == expected


@hypothesis_settings
@given(seeds, st.sampled_from([1, 7, 515, 9_000]), st.sampled_from([1, 10, 600]))
def test_norm_pruning_preserves_top_k(seed, n_candidates, k):
    _, queries, candidates, _, _ = _generate_ranking_inputs(seed, n_candidates)
    pruned = candidates.best_by_length(queries, k)
    np.testing.assert_array_equal(pruned, candidates.best(queries, k))


@hypothesis_settings
@given(seeds, st.sampled_from([1, 7, 300, 30_000]))
def test_lower_scoring_candidate_counts_match_brute_force(seed, n_candidates):
    rng, queries, candidates, is_excluded, scores = _generate_ranking_inputs(
        seed, n_candidates
    )
    query_indices = np.sort(rng.integers(len(queries), size=50))
    thresholds = scores[query_indices, rng.integers(n_candidates, size=50)]
    expected = (
        (np.sign(thresholds[:, None] - scores[query_indices]) + 1)
        / 2
        * ~is_excluded[query_indices]
    ).sum(axis=1)
    actual = candidates.count_beaten(
        queries, query_indices, thresholds, np.nonzero(is_excluded)
    )
    np.testing.assert_array_equal(actual, expected)


@hypothesis_settings
@given(seeds, st.integers(1, 12))
def test_compressing_equations_preserves_ridge_solution(seed, n_factors):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(30, 2)) @ rng.normal(size=(2, n_factors))
    vectors *= rng.integers(2, size=n_factors)
    entity_ids = rng.zipf(1.7, 400)
    vector_indices = rng.integers(30, size=400)
    ratings = rng.normal(3, 1, 400)
    accumulator = ridge.EquationAccumulator(max_rows=60)
    for batch in np.array_split(np.arange(400), 5):
        equations = ridge.from_ratings(
            entity_ids[batch], vector_indices[batch], ratings[batch], vectors
        )
        accumulator.add(
            ridge.Equations(*ridge.unpack(ridge.pack(ridge.condense(equations))))
        )

    ids, n_ratings, solutions = ridge.solve(accumulator.total(), penalty=0.1)
    expected = brute_force.solve_ridge(
        list(zip(entity_ids, vector_indices, ratings)), dict(enumerate(vectors))
    )
    assert dict(zip(ids, n_ratings)) == Counter(entity_ids)
    np.testing.assert_allclose(
        solutions, [expected[key] for key in ids], atol=1e-10, rtol=0
    )


def test_accumulator_stores_one_triangular_matrix_per_hot_key():
    rng = np.random.default_rng(0)
    accumulator = ridge.EquationAccumulator(max_rows=4_000)
    for _ in range(20):
        entity_ids = rng.integers(100, size=5_000)
        vector_indices = rng.integers(500, size=5_000)
        accumulator.add(
            ridge.from_ratings(
                entity_ids, vector_indices, rng.random(5_000), rng.random((500, 16))
            )
        )
    assert accumulator.n_values == 100 * (17 * 18 // 2)


def test_hot_key_compresses_to_n_factors_plus_one_rows():
    vectors = np.random.default_rng(0).normal(size=(10_000, 8))
    indices = np.arange(len(vectors))
    compressed = ridge.condense(
        ridge.from_ratings(0 * indices, indices, vectors[:, 0], vectors)
    )
    assert (len(compressed.owners), compressed.counts.sum()) == (9, 10_000)


@hypothesis_settings
@given(seeds)
def test_compression_handles_many_identical_equations(seed):
    vectors = np.random.default_rng(seed).random((1, 100)).astype(np.float32)
    zeros = np.zeros(20_000, dtype=np.int64)
    compressed = ridge.condense(ridge.from_ratings(zeros, zeros, zeros + 4.0, vectors))
    _, _, (solution,) = ridge.solve(compressed, penalty=0.1)
    expected = brute_force.solve_ridge([(0, 0, 4.0)], {0: vectors[0].astype(float)})[0]
    np.testing.assert_allclose(solution, expected, atol=1e-6)


def test_co_like_counts_match_brute_force(monkeypatch):
    monkeypatch.setattr(graphs, "_CELLS_PER_STEP", 50)
    likes = np.random.default_rng(0).random((40, 25)) < 0.3
    users, movies = np.nonzero(likes)
    expected = Counter(
        pair for row in likes for pair in combinations(np.flatnonzero(row), 2)
    )
    pair_counts = [
        ((movie, other_movie), count)
        for partition in range(3)
        for batch in graphs.count_co_likes(users, movies, movies % 2 == partition)
        for movie, other_movie, count in zip(*batch)
    ]
    assert sorted(pair_counts) == sorted(expected.items())


def test_sum_pair_counts_emits_each_pair_once_across_blocks():
    block = pa.table({"low": [1, 1, 2], "high": [2, 3, 3], "n_both": [1, 2, 3]})
    (sums,) = neighbors._sum_pair_counts(iter([block] * 100), most_held=10)
    assert sums["n_both"].to_pylist() == [100, 200, 300]


@hypothesis_settings
@given(st.lists(st.integers(0, 9)), st.integers(1, 5), st.integers(1, 5))
def test_blocks_keep_all_rows_and_never_split_a_key(keys, batch_size, block_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    blocks = [
        block["key"].to_pylist() for block in iter_blocks(batches, block_size, "key")
    ]
    assert [key for block in blocks for key in block] == sorted(keys)
    assert sum(len(set(block)) for block in blocks) == len(set(keys))
