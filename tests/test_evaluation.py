"""Tests for evaluating newly trained models and for the error bounds of approximate metrics."""

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelrank import schemas
from reelrank.model import TrainingParams
from reelrank.operators.factorization import fit
from reelrank.plans import evaluation as plans
from reelrank.plans.reports import approx_distinct_raters
from reelrank.plans.shared_sql import FINITE_RATINGS_CTE, GENRES_CTE
from reelrank.plans.training import warm_start_refit
from reelrank.sources.dataset import Dataset
from tests import brute_force
from tests.brute_force import load_finite_ratings, load_saved_vectors
from tests.helpers import assert_same_rows, collect_sorted_rows, run_sql

FAST_TRAINING_PARAMS = TrainingParams(n_factors=30, n_sweeps=2)


def _hash_bucket(user, movie, seed=42):
    return int(hashlib.md5(f"{seed}:{user}:{movie}".encode()).hexdigest()[:4], 16)


def _is_held_out(user, movie):
    return _hash_bucket(user, movie) >= 0xCCCD


def _train_and_score(spark, train_rows, test_rows):
    """Fit a model and return (rating, score) for test rows with a known user and movie."""
    ratings_df = spark.createDataFrame(
        [(*row, 0) for row in train_rows], schemas.RATINGS
    )
    user_vectors, movie_vectors = brute_force.collect_vectors(
        fit(ratings_df, FAST_TRAINING_PARAMS).vectors()
    )
    scorable_rows = [
        row for row in test_rows if row[0] in user_vectors and row[1] in movie_vectors
    ]
    return np.array(
        [
            (rating, brute_force.dot(user_vectors[u], movie_vectors[m]))
            for u, m, rating in scorable_rows
        ]
    )


def _compute_metrics(predictions):
    ratings, scores = predictions.T
    auc = brute_force.roc_auc(scores[ratings >= 4], scores[ratings < 4])
    return math.sqrt(np.mean((ratings - scores) ** 2)), auc


def test_default_model_meets_auc_thresholds(spark, larger_site_dir):
    row = plans.evaluate_model(spark, larger_site_dir).first()
    max_auc = (row.n_test + row.n_scored) / (2 * row.n_test)
    assert max_auc - 0.01 < row.grid_auc <= max_auc
    assert row.relevance_auc > 0.7


def test_default_model_predicts_holdout_ratings(spark, site_dir):
    rows = collect_sorted_rows(plans.predict_holdout_ratings(spark, site_dir))
    rmse, auc = _compute_metrics(np.array([row[2:] for row in rows]))
    assert 0.5 < rmse < 1.2 and auc > 0.6

    ratings = load_finite_ratings(site_dir)
    train_users, train_movies, _ = map(
        set, zip(*(row for row in ratings if not _is_held_out(*row[:2])))
    )
    assert [row[:3] for row in rows] == [
        row
        for row in ratings
        if _is_held_out(*row[:2]) and row[0] in train_users and row[1] in train_movies
    ]


def test_cross_validation_and_backtest_metrics_are_within_bounds(
    spark, larger_site_dir
):
    folds = plans.cross_validate_model(spark, larger_site_dir).collect()
    years = plans.backtest_by_year(spark, larger_site_dir).collect()
    assert (len(folds), len(years)) == (5, 3)
    assert all(
        0.5 < fold.rmse < 1.4 and 0.6 < fold.relevance_auc < 0.92 for fold in folds
    )
    assert all(0.55 < year.relevance_auc < 0.92 for year in years)


@pytest.mark.parametrize(
    ("folder", "tolerance"), [("site_dir", 0.003), ("awkward_dir", 1e-9)]
)
def test_approx_grid_auc_is_close_to_exact_auc(request, spark, folder, tolerance):
    data_dir = request.getfixturevalue(folder)
    user_vectors, movie_vectors = (
        load_saved_vectors(data_dir, side) for side in ("user", "movie")
    )
    rated_pairs = set(
        collect_sorted_rows(
            Dataset(spark, data_dir)["ratings"].select(*schemas.RATING_KEY)
        )
    )
    holdout_pairs = {
        row[:2] for row in load_finite_ratings(data_dir) if _is_held_out(*row[:2])
    }
    movie_matrix = np.array(list(movie_vectors.values()))
    positives = []
    negatives = []
    for user, vector in user_vectors.items():
        for movie, score in zip(
            movie_vectors, np.cumsum(movie_matrix * vector, axis=1)[:, -1].tolist()
        ):
            if (user, movie) in holdout_pairs:
                positives.append(score)
            elif (user, movie) not in rated_pairs:
                negatives.append(score)

    estimate = collect_sorted_rows(plans.approx_full_grid_auc(spark, data_dir))
    exact = (len(positives), len(negatives), brute_force.roc_auc(positives, negatives))
    assert_same_rows(estimate, [exact], tolerance)
    assert collect_sorted_rows(plans.approx_full_grid_auc(spark, data_dir)) == estimate


def test_error_quantiles_are_within_half_a_percentile(spark, larger_site_dir):
    user_vectors, movie_vectors = (
        load_saved_vectors(larger_site_dir, side) for side in ("user", "movie")
    )
    errors = defaultdict(list)
    for user, movie, rating in load_finite_ratings(larger_site_dir):
        if user in user_vectors and movie in movie_vectors:
            errors[movie].append(
                abs(rating - brute_force.dot(user_vectors[user], movie_vectors[movie]))
            )

    rows = collect_sorted_rows(plans.approx_error_quantiles(spark, larger_site_dir))
    assert {row[0]: row[1] for row in rows} == {
        movie: len(e) for movie, e in errors.items()
    }
    for movie, n, *estimates in rows:
        sorted_errors = sorted(errors[movie])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_bound = sorted_errors[max(math.floor((quantile - 0.005) * n), 1) - 1]
            assert (
                lower_bound
                <= estimate
                <= sorted_errors[min(math.ceil((quantile + 0.005) * n), n - 1)]
            )


@pytest.mark.parametrize("folder", ["larger_site_dir", "awkward_dir"])
def test_distinct_raters_are_within_five_percent(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    query = f"""
        WITH {FINITE_RATINGS_CTE}, {GENRES_CTE}
        SELECT genre, year(make_timestamp(rated_at * 1000000)), user_id, movie_id
        FROM finite JOIN genres USING (movie_id) WHERE rated_at > 0"""
    cube_rows = {
        (genre_key, year_key, user, movie)
        for genre, year, user, movie in collect_sorted_rows(run_sql(query, data_dir))
        for genre_key in (genre, "")
        for year_key in (year, 0)
    }
    n_raters = Counter(row[:2] for row in {row[:3] for row in cube_rows})

    rows = collect_sorted_rows(approx_distinct_raters(spark, data_dir))
    assert {row[:2]: row[2] for row in rows} == Counter(row[:2] for row in cube_rows)
    assert {row[:2]: row[3] for row in rows} == pytest.approx(n_raters, rel=0.05)


def test_list_churn_compares_recommendations_before_and_after_warm_start_refit(
    spark, awkward_dir
):
    saved_vectors = load_saved_vectors(awkward_dir, "user"), load_saved_vectors(
        awkward_dir, "movie"
    )
    refitted_vectors = brute_force.collect_vectors(warm_start_refit(spark, awkward_dir))
    expected = []
    for user in saved_vectors[0].keys() & refitted_vectors[0].keys():
        old_recs, new_recs = (
            [
                movie
                for movie, _ in brute_force.rank_movies(
                    user_vectors[user], movie_vectors
                )
            ]
            for user_vectors, movie_vectors in (saved_vectors, refitted_vectors)
        )
        rank_shifts = [
            abs(old_recs.index(movie) - new_recs.index(movie))
            for movie in old_recs
            if movie in new_recs
        ]
        expected.append(
            (
                user,
                len(rank_shifts),
                np.mean(rank_shifts) if rank_shifts else None,
                old_recs[0] == new_recs[0],
            )
        )
    assert_same_rows(plans.list_churn_after_refit(spark, awkward_dir), expected)
