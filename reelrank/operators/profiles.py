"""Descriptive statistics of the ratings, by movie, by user and by genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from reelrank.functions.numbers import rounded_sort_key
from reelrank.functions.ratings import (
    filter_finite_ratings,
    has_timestamp,
    is_rating_out_of_range,
)
from reelrank.functions.times import DAY_SECONDS, HOUR_SECONDS, floor_div, utc_date
from reelrank.operators.catalog import movie_genres
from reelrank.operators.joins import lookup_join
from reelrank.operators.windows import with_running_sums, top_k_per_group

ALL_GENRES = ""
ALL_YEARS = 0

# 2^13 HyperLogLog registers give a standard error of about 1.2% and use 8 KB per genre and year.
_SKETCH_BITS = 13


def compute_movie_stats(ratings: DataFrame) -> DataFrame:
    """Compute each movie's rating count, mean, population stddev, exact median and time range.

    Ratings are pre-aggregated into a histogram before the shuffle, and the median is derived from
    its cumulative counts.
    """
    timestamp = when(has_timestamp(), col("rated_at"))
    histogram = (
        filter_finite_ratings(ratings)
        .groupBy("movie_id", "rating")
        .agg(
            count("*").alias("n"),
            F.min(timestamp).alias("since"),
            F.max(timestamp).alias("until"),
        )
    )
    n = col("n")
    rating = col("rating")
    n_ratings = col("n_ratings")
    cumulative_histogram = with_running_sums(
        histogram, ["rating"], ["movie_id"], n_so_far=n
    )
    totals = cumulative_histogram.groupBy("movie_id").agg(
        F.sum(n).alias("n_ratings"), (F.sum(n * rating) / F.sum(n)).alias("mean_rating")
    )
    lower_median = F.min(when(2 * col("n_so_far") >= n_ratings, rating))
    upper_median = F.min(when(2 * col("n_so_far") > n_ratings, rating))
    sum_squared_deviations = F.sum(n * F.pow(rating - col("mean_rating"), 2))
    return (
        lookup_join(cumulative_histogram, totals, "movie_id")
        .groupBy(*totals.columns)
        .agg(
            sqrt(sum_squared_deviations / n_ratings).alias("stddev_rating"),
            (lower_median / 2 + upper_median / 2).alias("median_rating"),
            F.min("since").alias("first_rated_at"),
            F.max("until").alias("last_rated_at"),
        )
    )


def build_user_profiles(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating volume, uniformity, bias and peak hourly count.

    ``top_value_share`` is the share of the user's most frequent rating value. ``mean_offset`` is
    the average of their rating minus other users' mean rating of the same movie.
    """
    finite_ratings = filter_finite_ratings(ratings)
    n, rating = col("n"), col("rating")
    offset = rating - try_divide(col("rating_sum") - rating, col("n_ratings") - 1)
    user_stats = (
        lookup_join(finite_ratings, compute_rating_totals(finite_ratings), "movie_id")
        .groupBy("user_id", "rating")
        .agg(
            count("*").alias("n"),
            F.sum(offset).alias("offset_sum"),
            count(offset).alias("n_shared"),
        )
        .groupBy("user_id")
        .agg(
            F.sum(n).alias("n_ratings"),
            (F.sum(n * rating) / F.sum(n)).alias("mean_rating"),
            F.sum(when(is_rating_out_of_range(), n).otherwise(0)).alias("n_off_scale"),
            (F.max(n) / F.sum(n)).alias("top_value_share"),
            try_divide(F.sum("offset_sum"), F.sum("n_shared")).alias("mean_offset"),
        )
    )
    return user_stats.join(
        _compute_peak_hourly_counts(finite_ratings), "user_id", "left"
    ).fillna({"max_per_hour": 0})


def _compute_peak_hourly_counts(ratings: DataFrame) -> DataFrame:
    """Compute each user's maximum rating count in any one-hour sliding window.

    Each window partition holds per-second counts for one day plus the next day's first hour, so
    its size is bounded regardless of user activity.
    """
    timestamp = col("rated_at")
    earliest_start = timestamp - HOUR_SECONDS + 1
    days = sequence(
        floor_div(earliest_start, DAY_SECONDS), floor_div(timestamp, DAY_SECONDS)
    )
    day_window = Window.partitionBy("user_id", "day").orderBy(timestamp)
    count_through_hour, count_before_hour = (
        zeroifnull(
            F.sum("count").over(day_window.rangeBetween(Window.unboundedPreceding, end))
        )
        for end in (HOUR_SECONDS - 1, -1)
    )
    return (
        ratings.filter(has_timestamp())
        .select("user_id", timestamp, explode(days).alias("day"))
        .groupBy("user_id", "day", timestamp)
        .count()
        .select("user_id", (count_through_hour - count_before_hour).alias("in_hour"))
        .groupBy("user_id")
        .agg(F.max("in_hour").alias("max_per_hour"))
    )


def compute_rating_totals(ratings: DataFrame) -> DataFrame:
    """Compute each movie's ``n_ratings`` and ``rating_sum`` over its finite ratings."""
    return (
        filter_finite_ratings(ratings)
        .groupBy("movie_id")
        .agg(count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum"))
    )


def rank_movies_by_genre(
    ratings: DataFrame, movies: DataFrame, k: int = 10, damping: int = 10
) -> DataFrame:
    """Return the top ``k`` movies per genre by damped mean rating (Bayesian average).

    Each movie's mean is smoothed with ``damping`` pseudo-ratings at the global mean.
    """
    totals = compute_rating_totals(ratings)
    global_mean = totals.agg(F.sum("rating_sum") / F.sum("n_ratings")).scalar()
    damped_mean = (col("rating_sum") + damping * global_mean) / (
        col("n_ratings") + damping
    )
    scored = totals.withColumn("damped_mean", damped_mean).join(
        movie_genres(movies), "movie_id"
    )
    order = [rounded_sort_key(col("damped_mean")).desc(), "movie_id"]
    return top_k_per_group(scored, "genre", order, k).drop("rating_sum")


def estimate_genre_reach(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count ratings and approximate distinct users per genre and UTC year, with rollups of each.

    Each task shuffles only one small HyperLogLog sketch per genre and year.
    """
    genres = movie_genres(movies)
    genres = genres.union(genres.select("movie_id", lit(ALL_GENRES)).distinct())
    year = F.year(utc_date(col("rated_at"))).alias("year")
    dated_ratings = (
        filter_finite_ratings(ratings)
        .filter(has_timestamp())
        .select("user_id", "movie_id", year)
    )
    return (
        lookup_join(dated_ratings, genres, "movie_id")
        .groupBy("genre", "year")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("user_id", _SKETCH_BITS).alias("raters"),
        )
        .withColumn("year", explode(array("year", lit(ALL_YEARS))))
        .groupBy("genre", "year")
        .agg(
            F.sum("n").alias("n_ratings"),
            hll_sketch_estimate(hll_union_agg("raters")).alias("n_users"),
        )
    )
