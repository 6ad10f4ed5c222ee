"""Filters and predicates for ratings: validity, likes, range checks and timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from reelrank.functions.numbers import is_finite

MIN_RATING = 0.5
MAX_RATING = 5.0
LIKE_THRESHOLD = 4.0


def filter_finite_ratings(ratings: DataFrame) -> DataFrame:
    """Drop rows whose rating is null, NaN or infinite."""
    return ratings.filter(is_finite(col("rating")))


def select_rating_triples(ratings: DataFrame) -> DataFrame:
    """Select the training triples: ``user_id``, ``movie_id`` and a finite ``rating``."""
    return filter_finite_ratings(ratings).select("user_id", "movie_id", "rating")


def sort_by_key(ratings: DataFrame) -> DataFrame:
    """Sort ratings by user and movie for storage, so user lookups benefit from data skipping."""
    return ratings.orderBy("user_id", "movie_id")


def is_like() -> Column:
    """Return whether the rating is finite and at least ``LIKE_THRESHOLD``."""
    return (col("rating") >= LIKE_THRESHOLD) & is_finite(col("rating"))


def is_rating_out_of_range() -> Column:
    """Return whether the rating is outside the range allowed by the rating form."""
    return ~col("rating").between(MIN_RATING, MAX_RATING)


def has_timestamp() -> Column:
    """Return whether the rating has a known timestamp. Form submissions store zero."""
    return col("rated_at") > 0


def has_valid_ids() -> Column:
    """Return whether ``user_id`` and ``movie_id`` are both valid 1-based ids."""
    return (col("user_id") >= 1) & (col("movie_id") >= 1)
