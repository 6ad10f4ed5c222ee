"""Baseline predictor for evaluating factor models: the global mean plus user and movie biases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from reelrank import settings
from reelrank.functions.ratings import filter_finite_ratings
from reelrank.model import union_sides
from reelrank.operators.joins import lookup_join
from reelrank.operators.profiles import compute_rating_totals
from reelrank.session import cached
from reelrank.sources.scratch import materialize

_SWEEPS_PER_JOB = 3


def fit_biases(
    ratings: DataFrame, penalty: float = 0.1, n_sweeps: int = 10
) -> DataFrame:
    """Fit user and movie biases by alternating least squares.

    Biases start at zero. Each sweep updates the movie biases and then the user biases, with the
    same count-weighted regularization as the factor model. Returns ``side``, ``id``,
    ``n_ratings``, ``bias`` and ``overall_mean``.
    """
    spark = ratings.sparkSession
    global_aggs = (
        count("*"),
        F.sum("n_ratings"),
        F.sum("rating_sum") / F.sum("n_ratings"),
    )
    n_movies, n_ratings, mean = compute_rating_totals(ratings).agg(*global_aggs).first()
    overall_mean = lit(mean).cast("double")
    centered = filter_finite_ratings(ratings).select(
        "user_id", "movie_id", (col("rating") - overall_mean).alias("excess")
    )

    bias = F.sum(col("excess") - col("bias")) / ((1 + penalty) * count("*"))
    bias_aggs = count("*").alias("n_ratings"), bias.alias("bias")

    # A user has at most one rating per movie. If that many rows fit in a task, partition the
    # ratings by user once, so that each sweep shuffles only per-movie partial sums.
    is_small_catalog = n_movies <= settings.rows_per_task(spark)
    if is_small_catalog:
        centered = centered.repartition(
            settings.get_task_count(spark, n_ratings or 0), "user_id"
        )

    def fit_user_biases(movie_biases: DataFrame) -> DataFrame:
        if is_small_catalog:
            return (
                centered.join(broadcast(movie_biases), "movie_id")
                .groupBy("user_id")
                .agg(*bias_aggs)
            )
        return (
            lookup_join(centered, movie_biases, "movie_id")
            .groupBy("user_id")
            .agg(*bias_aggs)
        )

    def fit_movie_biases(user_biases: DataFrame) -> DataFrame:
        if is_small_catalog:
            joined = centered.join(user_biases.hint("shuffle_hash"), "user_id")
            return joined.groupBy("movie_id").agg(*bias_aggs)
        return (
            lookup_join(centered, user_biases, "user_id")
            .groupBy("movie_id")
            .agg(*bias_aggs)
        )

    with cached(centered):
        movie_biases = (
            centered.withColumn("bias", lit(0.0)).groupBy("movie_id").agg(*bias_aggs)
        )
        for n_remaining in reversed(range(n_sweeps - 1)):
            movie_biases = fit_movie_biases(fit_user_biases(movie_biases))
            if n_remaining % _SWEEPS_PER_JOB == 0:
                movie_biases = materialize(movie_biases)
    return union_sides(fit_user_biases(movie_biases), movie_biases).withColumn(
        "overall_mean", overall_mean
    )
