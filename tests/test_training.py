"""Tests for fitting, extending, saving and promoting factor models."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    lit,
    mode,
    randn,
    rpad,
    sequence,
)

from reelrank import schemas, settings
from reelrank.functions.ratings import filter_finite_ratings
from reelrank.kernels import ridge
from reelrank.model import FactorModel, TrainingParams
from reelrank.operators import factorization, least_squares
from reelrank.operators.factorization import fit, fit_implicit, refit
from reelrank.operators.matching import VectorTable, map_block_pairs
from reelrank.plans import training as plans
from reelrank.session import configured
from reelrank.sources.dataset import Dataset
from tests import brute_force
from tests.brute_force import (
    solve_ridge,
    load_finite_ratings,
    transpose_ratings,
    load_saved_vectors,
    collect_vectors,
)
from tests.helpers import (
    PARTITIONED_PLANS_CONF,
    SMALL_BLOCKS_CONF,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.sample_data import write_tables

FAST_TRAINING_PARAMS = TrainingParams(n_factors=4, n_sweeps=2)


@pytest.fixture
def planted(spark):
    """Return a rank-2 rating matrix: 5 where user and movie IDs have the same parity, else 1."""
    rows = [
        (u, m, 5.0 - 4 * ((u + m) % 2), 1) for u in range(1, 61) for m in range(1, 41)
    ]
    return spark.createDataFrame(rows, schemas.RATINGS)


def test_default_fit_converges_near_loss_minimum(spark, site_dir):
    result = plans.train_and_save_model(spark, site_dir)
    users, movies = collect_vectors(result)
    triples = load_finite_ratings(site_dir)

    counts = Counter(
        entity for u, m, _ in triples for entity in (("user", u), ("movie", m))
    )
    assert_same_rows(result.drop("features"), [(*key, n) for key, n in counts.items()])
    assert {len(vector) for vector in [*users.values(), *movies.values()]} == {100}
    for movie, optimal_vector in solve_ridge(transpose_ratings(triples), users).items():
        assert np.linalg.norm(movies[movie] - optimal_vector) < 1e-4

    next_users = solve_ridge(triples, movies)
    next_loss = brute_force.loss(
        triples, next_users, solve_ridge(transpose_ratings(triples), next_users)
    )
    assert next_loss > 0.95 * brute_force.loss(triples, users, movies)


def test_fit_loss_is_no_worse_than_mllib_als(spark, site_dir):
    ratings = filter_finite_ratings(Dataset(spark, site_dir)["ratings"])
    triples = load_finite_ratings(site_dir)
    als_model = ALS(
        rank=10, regParam=0.1, userCol="user_id", itemCol="movie_id", seed=1
    ).fit(ratings)
    baseline_model = FactorModel(
        als_model.userFactors.toDF("user_id", "features"),
        als_model.itemFactors.toDF("movie_id", "features"),
    )
    fitted_model = fit(ratings, TrainingParams(n_factors=10))
    fitted_loss, baseline_loss = (
        brute_force.loss(triples, *collect_vectors(model.vectors()))
        for model in (fitted_model, baseline_model)
    )
    assert fitted_loss < 1.01 * baseline_loss


@pytest.mark.parametrize(
    "limits", [SMALL_BLOCKS_CONF, PARTITIONED_PLANS_CONF], ids=["blocks", "partitioned"]
)
def test_fit_is_independent_of_partitioning_and_plan(spark, awkward, limits):
    expected = collect_sorted_rows(
        fit(awkward["ratings"], FAST_TRAINING_PARAMS).vectors()
    )
    with configured(spark, limits):
        assert_same_rows(
            fit(awkward["ratings"].repartition(7), FAST_TRAINING_PARAMS).vectors(),
            expected,
            1e-4,
        )


def test_fitted_model_predict_matches_score(spark, awkward, any_limits):
    model = fit(awkward["ratings"], FAST_TRAINING_PARAMS)
    unknown_id_rows = [
        (None, 1, 1.0, 0),
        (1, None, 1.0, 0),
        (-(2**62), 1, 1.0, 0),
        (1, 2**62, 1.0, 0),
    ]
    pairs = awkward["ratings"].union(
        spark.createDataFrame(2 * unknown_id_rows, schemas.RATINGS)
    )
    expected = model.score(pairs, keep_unknown=True).select(*pairs.columns, "score")
    predicted = model.predict(pairs, keep_unknown=True).select(expected.columns)
    assert_same_rows(predicted, expected, tolerance=0)


def test_different_seeds_produce_different_vectors(awkward):
    first_model, second_model = (
        fit(awkward["ratings"], TrainingParams(4, 1, seed=seed)) for seed in (1, 2)
    )
    assert collect_sorted_rows(first_model.movies) != collect_sorted_rows(
        second_model.movies
    )


def test_fit_returns_finite_vectors_with_extreme_rating(spark, site_dir):
    ratings = Dataset(spark, site_dir)["ratings"]
    most_rated_movie = ratings.agg(mode("movie_id")).first()[0]
    ratings = ratings.union(
        spark.createDataFrame([(-9, most_rated_movie, 1e12, 1)], schemas.RATINGS)
    )
    users, movies = collect_vectors(fit(ratings).vectors())
    assert np.isfinite([*users.values(), *movies.values()]).all()


def test_refit_does_not_clip_extreme_rating(spark, tmp_path):
    ratings = [(1, 1, 1e35, 0), (2, 2, 4.0, 0)]
    movies = [(1, [1.0, 0.5]), (2, [0.5, 2.0])]
    data_dir = write_tables(tmp_path, ratings=ratings, movie_factors=movies)
    dataset = Dataset(spark, data_dir)
    users = refit(
        dataset["ratings"], dataset.catalog(), TrainingParams(n_sweeps=1)
    ).users
    expected = solve_ridge(
        load_finite_ratings(data_dir), load_saved_vectors(data_dir, "movie")
    )
    assert_same_rows(users.drop("n_ratings"), expected.items())


def test_task_output_size_stays_bounded_as_block_count_grows():
    rng = np.random.default_rng(0)
    users = rng.random((50, 8))
    buffer = least_squares._EquationBuffer(
        n_solvers=4, rows_per_step=500, most_values=1_000_000
    )

    def measure_output_bytes(n_blocks):
        blocks = (
            ridge.from_ratings(*rng.integers(50, size=(2, 500)), rng.random(500), users)
            for _ in range(n_blocks)
        )
        return sum(message.nbytes for message in buffer.messages(blocks))

    assert measure_output_bytes(200) < 2 * measure_output_bytes(4)


def test_training_blocks_are_read_in_small_arrow_batches(spark, planted):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    with factorization.training_set(planted) as training_data:
        blocks_df = training_data.blocks.select(
            "ratings", explode(sequence(lit(1), lit(4000)))
        )
        blocks_df = blocks_df.withColumn("ratings", rpad("ratings", 5000, lit(b"0")))
        sizes = [
            size
            for (size,) in blocks_df.mapInArrow(
                get_batch_sizes, "n_bytes bigint"
            ).collect()
        ]
    assert sum(sizes) >= 20_000_000 and max(sizes) < 5_000_000


def test_fit_is_unchanged_when_cached_blocks_are_evicted_between_sweeps(
    spark, awkward, monkeypatch
):
    expected = collect_sorted_rows(
        fit(awkward["ratings"], FAST_TRAINING_PARAMS).vectors()
    )
    original_sweep = factorization.sweep_movies
    evicted_rdd_ids = []
    cached_before = set(spark._jsc.getPersistentRDDs())

    def evict_blocks_and_sweep(*args):
        for rdd_id in set(spark._jsc.getPersistentRDDs()) - cached_before:
            spark._jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        return original_sweep(*args)

    monkeypatch.setattr(factorization, "sweep_movies", evict_blocks_and_sweep)
    assert (
        collect_sorted_rows(fit(awkward["ratings"], FAST_TRAINING_PARAMS).vectors())
        == expected
    )
    assert evicted_rdd_ids and set(spark._jsc.getPersistentRDDs()) <= cached_before


def test_saved_vectors_are_compressed_losslessly(spark, registry):
    features = array(*(randn(seed).cast("float") for seed in range(100))).alias(
        "features"
    )
    users = spark.range(5000, numPartitions=1).select(
        col("id").alias("user_id"), features
    )
    saved_model = registry.save(
        FactorModel(users, users.limit(1).toDF("movie_id", "features"))
    ).model
    assert (
        saved_model.users.select("_metadata.file_size").first()[0]
        < 0.97 * 5000 * 100 * 4
    )
    assert collect_sorted_rows(saved_model.users) == collect_sorted_rows(users)


def test_fit_without_ratings_returns_empty_model(spark, empty_dir):
    assert fit(Dataset(spark, empty_dir)["ratings"], FAST_TRAINING_PARAMS).is_empty()


@pytest.mark.parametrize("wrong", [{"n_factors": 0}, {"n_sweeps": 0}, {"penalty": 0.0}])
def test_invalid_training_params_are_rejected(wrong):
    with pytest.raises(ValueError):
        TrainingParams(**wrong)


def _compute_expected_warm_start_rows(data_dir, n_sweeps):
    triples = load_finite_ratings(data_dir)
    saved_vectors = load_saved_vectors(data_dir, "movie")
    zero_vector = 0 * next(iter(saved_vectors.values()))
    movies = {movie: saved_vectors.get(movie, zero_vector) for _, movie, _ in triples}
    for _ in range(n_sweeps - 1):
        movies = solve_ridge(transpose_ratings(triples), solve_ridge(triples, movies))
    movie_rows = brute_force.build_solution_rows(
        "movie", transpose_ratings(triples), solve_ridge(triples, movies)
    )
    return brute_force.build_solution_rows("user", triples, movies) + movie_rows


def test_warm_start_matches_ten_reference_sweeps(spark, site_dir):
    assert_same_rows(
        plans.warm_start_refit(spark, site_dir),
        _compute_expected_warm_start_rows(site_dir, 10),
        1e-10,
    )


def test_warm_start_is_exact_under_every_plan(awkward, awkward_dir, any_limits):
    model = refit(awkward["ratings"], awkward.catalog(), FAST_TRAINING_PARAMS)
    assert_same_rows(
        model.vectors(),
        _compute_expected_warm_start_rows(awkward_dir, FAST_TRAINING_PARAMS.n_sweeps),
        1e-10,
    )


def test_low_cardinality_blocks_use_about_one_byte_per_rating(spark):
    ratings = spark.range(100_000).selectExpr(
        "id div 50 AS user_id",
        "id % 50 * 4 + pmod(hash(id), 4) AS movie_id",
        "double(pmod(xxhash64(id), 5) + 1) AS rating",
    )
    blocks = least_squares.build_user_blocks(ratings, n_tasks=1)
    assert blocks.agg(F.sum(length("ratings"))).first()[0] < 150_000


def test_extend_saved_model_solves_only_new_users_and_movies(
    spark, awkward_dir, any_limits
):
    triples = load_finite_ratings(awkward_dir)
    users = load_saved_vectors(awkward_dir, "user")
    movies = load_saved_vectors(awkward_dir, "movie")
    new_user_ratings = [row for row in triples if row[0] not in users]
    new_movie_ratings = [
        row for row in transpose_ratings(triples) if row[0] not in movies
    ]
    expected = [
        *brute_force.build_solution_rows("user", new_user_ratings, movies),
        *brute_force.build_solution_rows("movie", new_movie_ratings, users),
    ]
    assert_same_rows(plans.extend_saved_model(spark, awkward_dir), expected)


def test_implicit_user_factors_use_one_python_worker_per_task(awkward, capsys):
    fit_implicit(awkward["ratings"], FAST_TRAINING_PARAMS).users.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_users_with_many_exclusions_are_ranked_in_smaller_blocks(spark):
    users, movies = (
        spark.range(n).withColumn("features", array(lit(1.0))) for n in (200, 300)
    )
    exclusions = (
        users.select("id")
        .crossJoin(movies.selectExpr("id AS match_id"))
        .filter("id > 0")
    )

    def count_users_and_exclusions(block, _):
        n_exclusions = len(block["marked"].combine_chunks().flatten())
        return pa.table({"n_users": [len(block)], "n_marks": [n_exclusions]})

    with configured(spark, {settings.ROWS_PER_TASK: "1000"}):
        catalog = VectorTable(movies, "id")
        schema = "n_users bigint, n_marks bigint"
        n_users, n_exclusions = zip(
            *map_block_pairs(
                users, catalog, count_users_and_exclusions, schema, marks=exclusions
            ).collect()
        )
    assert (sum(n_users), sum(n_exclusions)) == (200, 199 * 300)
    assert max(n_exclusions) <= 1000 + 300


def test_implicit_fit_solves_weighted_least_squares(awkward, awkward_dir, any_limits):
    model = fit_implicit(awkward["ratings"], FAST_TRAINING_PARAMS, unrated_weight=0.3)
    users, movies = collect_vectors(model.vectors())
    interactions = [
        (movie, user, 1.0) for user, movie, _ in load_finite_ratings(awkward_dir)
    ]
    expected = solve_ridge(
        interactions, users, FAST_TRAINING_PARAMS.penalty, unrated_weight=0.3
    )
    assert_same_rows(movies.items(), expected.items(), tolerance=1e-4)


def test_only_saved_versions_can_be_promoted(awkward, registry):
    registry.save(awkward.saved_model(), make_current=False)
    assert registry.current() is None
    with pytest.raises(LookupError):
        registry.promote(5)
    registry.promote(1)
    assert registry.current().version == 1
