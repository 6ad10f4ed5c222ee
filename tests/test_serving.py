"""Tests for recommendations and user segments whose expected results are not defined in SQL."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import avg, stddev_pop

from reelrank import schemas, settings
from reelrank.jobs import serving
from reelrank.model import FactorModel, TrainingParams
from reelrank.operators import approximate
from reelrank.operators.recommend import serve_requests, recommend_top_k
from reelrank.operators.segments import cluster_users
from reelrank.plans import serving as plans
from reelrank.plans.traffic import replay_live_predictions
from reelrank.plans.training import train_and_recommend
from reelrank.session import configured
from reelrank.sources.dataset import Dataset
from tests import brute_force
from tests.brute_force import cosine, rank_movies, load_saved_vectors
from tests.helpers import PARTITIONED_PLANS_CONF, assert_same_rows, collect_sorted_rows


def _create_factor_model(spark, users, movies):
    def create_factors_df(vectors, schema):
        return spark.createDataFrame(
            list(enumerate(np.array(vectors, float).tolist(), 1)), schema
        )

    return FactorModel(
        create_factors_df(users, schemas.USER_FACTORS),
        create_factors_df(movies, schemas.MOVIE_FACTORS),
    )


def _validate_and_compute_precision(
    top_k_df, query_vectors, candidate_vectors, by_cosine=False
):
    """Validate the ranks and scores of approximate top-k results and return precision@10."""
    ids = np.array(list(candidate_vectors))
    matrix = np.array(list(candidate_vectors.values()))
    results_by_query = defaultdict(list)
    for query_id, rank, candidate_id, score in collect_sorted_rows(top_k_df):
        results_by_query[query_id].append((rank, candidate_id, score))
    assert results_by_query.keys() == query_vectors.keys()

    hits = []
    for query_id, results in results_by_query.items():
        exact_scores = matrix @ query_vectors[query_id]
        if by_cosine:
            exact_scores /= np.linalg.norm(matrix, axis=1) * np.linalg.norm(
                query_vectors[query_id]
            )
            exact_scores[ids == query_id] = -np.inf
        k = min(10, np.isfinite(exact_scores).sum())
        ranks, result_ids, scores = zip(*results)
        assert ranks == tuple(range(1, k + 1)) and len(set(result_ids)) == k
        assert list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(
            [exact_scores[ids == candidate_id][0] for candidate_id in result_ids]
        )
        hits.extend(np.array(scores) >= np.sort(exact_scores)[-k] - 1e-9)
    return np.mean(hits)


def test_top_k_matches_hand_computed_results(spark, any_limits):
    model = _create_factor_model(
        spark, [[1, 0], [0, 1], [0, 0]], [[4, 5], [2, 2], [2, -1], [0, 3]]
    )
    expected = [
        *[(1, 1, 1, 4.0), (1, 2, 2, 2.0)],
        *[(2, 1, 1, 5.0), (2, 2, 4, 3.0)],
        *[(3, 1, 1, 0.0), (3, 2, 2, 0.0)],
    ]
    assert_same_rows(recommend_top_k(model.users, model.catalog, 2), expected)
    assert recommend_top_k(model.users, model.catalog, 10).count() == 12


def test_serve_requests_raises_on_factor_dimension_mismatch(spark, awkward):
    model = _create_factor_model(spark, [[1, 0, 0]], [[1, 0]])
    requests = spark.createDataFrame([(1, "1", None)], schemas.REQUESTS)
    with pytest.raises(Exception, match="mismatch"):
        serve_requests(requests, model, awkward["movies"], awkward["links"]).collect()


def test_diverse_recommendations_match_greedy_reranking(spark, awkward_dir, any_limits):
    movies = load_saved_vectors(awkward_dir, "movie")
    expected = []
    for user, vector in load_saved_vectors(awkward_dir, "user").items():
        candidates, selected = dict(rank_movies(vector, movies, 50)), []
        for rank in range(1, 11):
            adjusted_scores = {
                movie: score
                - max(
                    (cosine(movies[movie], movies[other]) for other in selected),
                    default=0,
                )
                for movie, score in candidates.items()
            }
            _, best_movie = min(
                (-round(score, 9), movie) for movie, score in adjusted_scores.items()
            )
            selected.append(best_movie)
            expected.append((user, rank, best_movie, candidates.pop(best_movie)))
    assert_same_rows(plans.recommend_diverse(spark, awkward_dir), expected)


def _compute_refreshed_recommendations(data_dir):
    movies = load_saved_vectors(data_dir, "movie")
    return [
        (user, rank, *entry)
        for user, _, _, vector in brute_force.compute_refreshed_users(data_dir)
        for rank, entry in enumerate(rank_movies(vector, movies, decimals=9), 1)
    ]


def test_refreshed_recommendations_use_updated_user_vectors(
    spark, awkward_dir, any_limits
):
    assert_same_rows(
        plans.refresh_changed_lists(spark, awkward_dir),
        _compute_refreshed_recommendations(awkward_dir),
    )


def test_train_and_serve_uses_saved_model(awkward, registry):
    store = awkward.working_copy("ratings", "movies", "links")
    params = TrainingParams(30, 2)
    responses = serving.train_and_serve(
        store, registry, awkward["requests"], params, k=3
    )
    actual = collect_sorted_rows(
        responses.select("user_id", "rank", "movie_id", "score")
    )
    users, movies = brute_force.collect_vectors(registry.current().model.vectors())
    expected = [
        (user, rank, *entry)
        for user in {row[0] for row in actual}
        for rank, entry in enumerate(rank_movies(users[user], movies, 3), 1)
    ]
    assert actual
    assert_same_rows(actual, expected)


def test_trained_model_recommends_movies_users_rate_highly(spark, site_dir):
    ratings = Dataset(spark, site_dir)["ratings"].filter("rating BETWEEN -1 AND 10")
    global_mean, stddev = ratings.agg(avg("rating"), stddev_pop("rating")).first()
    rated_df = train_and_recommend(spark, site_dir).join(ratings, schemas.RATING_KEY)
    recommended_mean, rmse = rated_df.selectExpr(
        "avg(rating)", "sqrt(avg(pow(rating - score, 2)))"
    ).first()
    assert recommended_mean > global_mean and rmse < stddev


def test_norm_pruning_has_perfect_precision(spark, larger_site_dir):
    users, movies = (
        load_saved_vectors(larger_site_dir, side) for side in ("user", "movie")
    )
    recommendations = plans.approx_recommend_all_users(spark, larger_site_dir)
    assert _validate_and_compute_precision(recommendations, users, movies) == 1


def test_norm_pruning_matches_exact_top_k_under_every_plan(awkward, any_limits):
    model = awkward.saved_model()
    assert_same_rows(
        approximate.recommend_with_norm_pruning(model),
        recommend_top_k(model.users, model.catalog),
    )


def test_live_predictions_are_point_in_time_correct(spark, awkward_dir, any_limits):
    users, movies = (
        load_saved_vectors(awkward_dir, side) for side in ("user", "movie")
    )
    prior_ratings = [
        row for row in brute_force.load_finite_ratings(awkward_dir) if row[1] in movies
    ]
    expected = []
    for seq, user, movie, rating in brute_force.load_accepted_submissions(awkward_dir):
        if movie in movies:
            history = [row for row in prior_ratings if row[0] == user]
            vectors = users.get(user), brute_force.solve_ridge(history, movies).get(
                user
            )
            scores = (
                None if vector is None else vector @ movies[movie] for vector in vectors
            )
            expected.append((seq, user, movie, rating, len(history), *scores))
            prior_ratings.append((user, movie, rating))
    assert_same_rows(replay_live_predictions(spark, awkward_dir), expected)


def test_similar_users_meet_precision_threshold(spark, larger_site_dir):
    users = {
        key: v
        for key, v in load_saved_vectors(larger_site_dir, "user").items()
        if v.any()
    }
    neighbors = plans.approx_similar_users(spark, larger_site_dir)
    assert (
        _validate_and_compute_precision(neighbors, users, users, by_cosine=True) > 0.85
    )


def test_similar_users_with_duplicate_vectors_and_many_cells(spark):
    matrix = np.random.default_rng(1).normal(size=(1500, 10))
    matrix[::3] = matrix[0]
    model = _create_factor_model(spark, matrix, matrix[:1])
    users, _ = brute_force.collect_vectors(model.vectors())
    neighbors = approximate.find_similar_users(model.users, cell_size=25)
    assert (
        _validate_and_compute_precision(neighbors, users, users, by_cosine=True) > 0.85
    )


def test_similar_users_do_not_depend_on_memory_limits(spark):
    users = _create_factor_model(
        spark, np.random.default_rng(2).normal(size=(150, 6)), [[0.0] * 6]
    ).users
    expected = collect_sorted_rows(
        approximate.find_similar_users(users, k=3, cell_size=20)
    )
    with configured(spark, PARTITIONED_PLANS_CONF):
        assert_same_rows(
            approximate.find_similar_users(users, k=3, cell_size=20), expected
        )


def test_similar_users_do_not_depend_on_cells_per_region(spark, monkeypatch):
    users = _create_factor_model(
        spark, np.random.default_rng(3).normal(size=(400, 6)), [[0.0] * 6]
    ).users
    expected = collect_sorted_rows(
        approximate.find_similar_users(users, k=3, cell_size=20)
    )
    monkeypatch.setattr(approximate, "_CELLS_PER_REGION", 5)
    with configured(spark, {settings.MATRIX_VALUES: "150"}):
        assert_same_rows(
            approximate.find_similar_users(users, k=3, cell_size=20), expected
        )


def test_similar_users_with_centroid_index(spark, monkeypatch):
    matrix = np.random.default_rng(4).normal(size=(1000, 10))
    model = _create_factor_model(spark, matrix, matrix[:1])
    users, _ = brute_force.collect_vectors(model.vectors())
    monkeypatch.setattr(approximate, "_FEW_CELLS", 1)
    neighbors = approximate.find_similar_users(model.users, cell_size=25)
    assert (
        _validate_and_compute_precision(neighbors, users, users, by_cosine=True) > 0.85
    )


def test_similar_users_are_exact_on_small_dataset(spark, awkward_dir, any_limits):
    users = {
        key: v for key, v in load_saved_vectors(awkward_dir, "user").items() if v.any()
    }
    neighbors = plans.approx_similar_users(spark, awkward_dir)
    assert _validate_and_compute_precision(neighbors, users, users, by_cosine=True) == 1


@pytest.mark.parametrize("folder", ["site_dir", "larger_site_dir", "awkward_dir"])
def test_taste_clusters_returns_twenty_compact_clusters(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    users, movies = (load_saved_vectors(data_dir, side) for side in ("user", "movie"))
    rows = collect_sorted_rows(plans.taste_clusters(spark, data_dir))
    members = defaultdict(list)
    for user, cluster, _, _ in rows:
        members[cluster].append(user)
    centroids = {
        label: np.mean([users[u] for u in user_ids], axis=0)
        for label, user_ids in members.items()
    }
    top_movies = {
        label: rank_movies(centroid, movies, 1)[0][0]
        for label, centroid in centroids.items()
    }

    assert len(members) == 20 and Counter(row[0] for row in rows) == Counter(
        users.keys()
    )
    expected = [
        (
            user,
            min(user_ids),
            np.linalg.norm(users[user] - centroids[label]),
            top_movies[label],
        )
        for label, user_ids in members.items()
        for user in user_ids
    ]
    assert_same_rows(rows, expected)
    assignments = {(tuple(users[user]), cluster) for user, cluster, _, _ in rows}
    assert len(assignments) == len({vector for vector, _ in assignments})

    matrix = np.array([users[row[0]] for row in rows])
    distances = np.array([row[2] for row in rows])
    min_distances = np.min(
        [np.linalg.norm(matrix - centroid, axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert np.mean(distances <= min_distances + 1e-9) > 0.97
    assert (distances**2).sum() < 0.65 * ((matrix - matrix.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("n_distinct", [1, 3, 20])
def test_few_distinct_vectors_form_separate_clusters(spark, n_distinct):
    vectors = [[10.0**i, 1.0] for i in range(n_distinct)] * 2
    segments = cluster_users(_create_factor_model(spark, vectors, []))
    expected = [(i + 1, i % n_distinct + 1, 0.0, None) for i in range(len(vectors))]
    assert_same_rows(segments, expected)
