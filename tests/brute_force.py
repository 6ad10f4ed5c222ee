"""Brute-force reference implementations for validating the distributed numerical jobs."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from reelrank.plans.shared_sql import ACCEPTED_SUBMISSIONS_CTE
from tests.helpers import collect_sorted_rows, run_sql

Vectors = dict[int, np.ndarray]
Triples = list[tuple[int, int, float]]


def load_finite_ratings(data_dir: str) -> Triples:
    """Load the finite ratings in ``data_dir`` as (user, movie, rating) tuples."""
    rows = collect_sorted_rows(pq.read_table(f"{data_dir}/ratings.parquet"))
    return [row[:3] for row in rows if row[2] is not None and math.isfinite(row[2])]


def load_saved_vectors(data_dir: str, side: str) -> Vectors:
    """Load the saved user or movie factor vectors from ``data_dir``."""
    rows = collect_sorted_rows(pq.read_table(f"{data_dir}/{side}_factors.parquet"))
    return {key: np.array(features) for key, features in rows}


def collect_vectors(df: DataFrame) -> tuple[Vectors, Vectors]:
    """Collect the user and movie vectors from a DataFrame with a ``side`` column."""
    rows = collect_sorted_rows(df.select("side", "id", "features"))
    users, movies = (
        {key: np.array(features) for side, key, features in rows if side == target_side}
        for target_side in ("user", "movie")
    )
    return users, movies


def load_accepted_submissions(data_dir: str) -> list[tuple[int, int, int, float]]:
    """Load accepted submissions as (seq, user, movie, rating) tuples in arrival order."""
    statement = f"WITH {ACCEPTED_SUBMISSIONS_CTE} SELECT seq, user_id, movie_id, rating FROM accepted"
    return collect_sorted_rows(run_sql(statement, data_dir))


def transpose_ratings(ratings: Triples) -> Triples:
    """Return the ratings as (movie, user, rating) tuples."""
    return [(movie, user, rating) for user, movie, rating in ratings]


def solve_ridge(
    ratings: Triples,
    fixed_factors: Vectors,
    reg_param: float = 0.1,
    unrated_weight: float = 0.0,
) -> Vectors:
    """Solve ridge regression per first id, using ratings whose second id has a fixed vector."""
    observations = defaultdict(list)
    for entity_id, fixed_id, rating in ratings:
        if fixed_id in fixed_factors:
            observations[entity_id].append((fixed_factors[fixed_id], rating))
    weighted_gram = unrated_weight and unrated_weight * sum(
        np.outer(v, v) for v in fixed_factors.values()
    )
    solutions = {}
    for entity_id, rows in observations.items():
        design, targets = (np.array(column) for column in zip(*rows))
        lhs = (
            design.T @ design
            + reg_param * len(rows) * np.eye(design.shape[1])
            + weighted_gram
        )
        solutions[entity_id] = np.linalg.solve(lhs, design.T @ targets)
    return solutions


def build_solution_rows(
    side: str, ratings: Triples, fixed_factors: Vectors
) -> list[tuple]:
    """Return the ``solve_ridge`` solutions as (side, id, n_ratings, features) rows."""
    counts = Counter(
        entity_id for entity_id, fixed_id, _ in ratings if fixed_id in fixed_factors
    )
    solutions = solve_ridge(ratings, fixed_factors)
    return [(side, key, counts[key], vector) for key, vector in solutions.items()]


def compute_refreshed_users(data_dir: str) -> list[tuple]:
    """Recompute vectors for users with an accepted submission for a movie in the saved model.

    Return (user, n_ratings, last_seq, features) rows.
    """
    movies = load_saved_vectors(data_dir, "movie")
    submissions = [
        row for row in load_accepted_submissions(data_dir) if row[2] in movies
    ]
    last_seq = {user: seq for seq, user, _, _ in submissions}
    ratings = [row for row in load_finite_ratings(data_dir) if row[0] in last_seq]
    solutions = build_solution_rows(
        "user", ratings + [row[1:] for row in submissions], movies
    )
    return [
        (user, count, last_seq[user], vector) for _, user, count, vector in solutions
    ]


def loss(
    ratings: Triples, users: Vectors, movies: Vectors, reg_param: float = 0.1
) -> float:
    """Compute the training objective: total squared error with L2 regularization."""
    observations = (
        (users[user], movies[movie], rating) for user, movie, rating in ratings
    )
    return sum(
        (rating - x @ y) ** 2 + reg_param * (x @ x + y @ y)
        for x, y, rating in observations
    )


def dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the dot product, summing from left to right."""
    return float(np.cumsum(left * right)[-1])


def cosine(left: np.ndarray, right: np.ndarray) -> float:
    """Return the cosine similarity of two vectors, or 0 if either is a zero vector."""
    return dot(left, right) / (math.sqrt(dot(left, left) * dot(right, right)) or 1.0)


def rank_movies(
    user_vector: np.ndarray, movies: Vectors, k: int = 10, decimals: int = 400
) -> list[tuple[int, float]]:
    """Return a user's top ``k`` movies with their scores, breaking ties by lowest movie id."""
    scores = [(movie, dot(user_vector, vector)) for movie, vector in movies.items()]
    return sorted(scores, key=lambda entry: (-round(entry[1], decimals), entry[0]))[:k]


def roc_auc(positives: list[float], negatives: list[float]) -> float:
    """Compute ROC AUC: the fraction of concordant positive-negative pairs, with ties as half."""
    sorted_negatives = np.sort(negatives)
    rank_sum = sum(
        np.searchsorted(sorted_negatives, positives, side).sum()
        for side in ("left", "right")
    )
    return rank_sum / (2 * len(positives) * len(negatives))
