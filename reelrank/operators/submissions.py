"""Validation and deduplication of ratings submitted through the form.

Deduplication is first-write-wins on the (user, movie) key. An existing row takes precedence
regardless of its rating, and an invalid submission does not count as a write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from reelrank.functions import text
from reelrank.functions.times import floor_div
from reelrank.operators.joins import semi_join
from reelrank.operators.windows import with_running_sums
from reelrank.schemas import RATING_KEY

ACCEPTED = "accepted"
DUPLICATE_KEY = "duplicate_key"
RATINGS_PER_REFIT = 100

_FIELDS = {
    "user_id": (text.looks_like_integer, text.parse_integer),
    "movie_id": (text.looks_like_integer, text.parse_integer),
    "rating": (text.looks_like_number, text.parse_number),
}


def parse_submissions(submissions: DataFrame, *extra_cols: Column) -> DataFrame:
    """Parse the three form fields and report the first failure in ``fault`` (``bad_<field>``).

    Invalid fields become null, and ``fault`` is null for valid submissions. ``extra_cols`` are
    evaluated against the raw input. Supports streaming DataFrames.
    """
    parsed_cols = {name: parse(col(name)) for name, (_, parse) in _FIELDS.items()}
    error = coalesce(*(when(col(name).isNull(), f"bad_{name}") for name in _FIELDS))
    parsed = submissions.select(
        "seq", text.evaluate_once(**parsed_cols), "submitted_at", *extra_cols
    )
    return parsed.withColumn("fault", error)


def get_valid_submissions(submissions: DataFrame) -> DataFrame:
    """Return parsed submissions whose three fields are all valid. Supports streaming DataFrames."""
    return parse_submissions(submissions).filter(col("fault").isNull()).drop("fault")


def get_timestamped_submissions(submissions: DataFrame) -> DataFrame:
    """Return valid submissions with a non-null timestamp. Supports streaming DataFrames."""
    return get_valid_submissions(submissions).filter(col("submitted_at").isNotNull())


def find_field_errors(submissions: DataFrame) -> DataFrame:
    """Return one row per invalid field: ``missing``, ``not_a_number`` or ``out_of_range``."""
    field_checks = []
    for name, (matches_format, parse) in _FIELDS.items():
        value = col(name)
        error = (
            when(text.is_blank(value), "missing")
            .when(~matches_format(value), "not_a_number")
            .when(parse(value).isNull(), "out_of_range")
        )
        field_checks.append(
            struct(
                lit(name).alias("field"), value.alias("raw_value"), error.alias("fault")
            )
        )
    return submissions.select("seq", inline(array(*field_checks))).filter(
        "fault IS NOT NULL"
    )


def get_accepted_submissions(submissions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the first valid submission for each key not already in ``ratings``."""
    return deduplicate_submissions(get_valid_submissions(submissions), ratings)


def deduplicate_submissions(valid: DataFrame, ratings: DataFrame) -> DataFrame:
    """Like :func:`get_accepted_submissions`, for submissions that are already parsed and valid."""
    earliest = valid.groupBy(*RATING_KEY).agg(
        F.min("seq").alias("seq"),
        min_by("rating", "seq").alias("rating"),
        min_by("submitted_at", "seq").alias("submitted_at"),
    )
    return earliest.join(semi_join(ratings, valid, RATING_KEY), RATING_KEY, "left_anti")


def summarize_refit_batches(
    accepted: DataFrame, batch_size: int = RATINGS_PER_REFIT
) -> DataFrame:
    """Summarize accepted submissions in consecutive batches of ``batch_size``, in arrival order."""
    numbered = with_running_sums(accepted.select("seq"), ["seq"], number=lit(1))
    return numbered.groupBy(
        floor_div(col("number") - 1, batch_size).alias("batch_no")
    ).agg(
        count("*").alias("n_rows"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        (count("*") == batch_size).alias("is_full"),
    )


def summarize_rejected_duplicates(
    submissions: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the retained rating and the last rejected rating for each key with duplicates."""
    valid = get_valid_submissions(submissions)
    submission_stats = valid.groupBy(*RATING_KEY).agg(
        count("*").alias("n_posts"),
        min_by("rating", "seq").alias("first_rating"),
        F.max("seq").alias("last_seq"),
        max_by("rating", "seq").alias("last_rating"),
    )
    stored_ratings = semi_join(ratings, valid, RATING_KEY).withColumn(
        "is_stored", lit(True)
    )
    was_stored = col("is_stored").isNotNull()
    retained_rating = when(was_stored, col("rating")).otherwise(col("first_rating"))
    return (
        submission_stats.join(stored_ratings, RATING_KEY, "left")
        .select(
            *RATING_KEY,
            (col("n_posts") - when(was_stored, 0).otherwise(1)).alias("n_refused"),
            was_stored.alias("was_stored"),
            retained_rating.alias("kept_rating"),
            "last_seq",
            "last_rating",
            (~retained_rating.eqNullSafe(col("last_rating"))).alias("differs"),
        )
        .filter("n_refused > 0")
    )
