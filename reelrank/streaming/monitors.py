"""Streaming metrics for rating form submissions, computed with stateful aggregations.

By default all late data is counted, so state is never evicted. Setting ``max_lateness``, e.g. to
``"7 days"``, adds a watermark that bounds the state and drops rows arriving later than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.ratings import is_rating_out_of_range
from reelrank.operators.joins import lookup_join
from reelrank.operators.submissions import (
    parse_submissions,
    get_timestamped_submissions,
)
from reelrank.operators.windows import top_k_per_group
from reelrank.sources.store import Commit, Store
from reelrank.streaming.distinct import once_per_key
from reelrank.streaming.runner import apply_batches

_VALIDATION_ERRORS = ("bad_user_id", "bad_movie_id", "bad_rating")


def track_form_health(
    submissions: DataFrame,
    store: Store,
    max_lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``form_health``: valid, invalid and out-of-range submission counts per UTC hour."""
    error = col("fault")
    timestamped = parse_submissions(submissions).filter(col("submitted_at").isNotNull())
    counts = (
        _with_watermark(timestamped, max_lateness)
        .groupBy(F.window("submitted_at", "1 hour").alias("hour_start"))
        .agg(
            count_if(error.isNull()).alias("n_valid"),
            *(
                count_if(error == name).alias(f"n_{name}")
                for name in _VALIDATION_ERRORS
            ),
            count_if(error.isNull() & is_rating_out_of_range()).alias("n_off_scale"),
        )
        .withColumn("hour_start", col("hour_start.start"))
    )

    def upsert(commit: Commit, batch_df: DataFrame) -> None:
        commit.upsert("form_health", batch_df, ["hour_start"])

    return apply_batches(
        counts, store, "form_health", upsert, every=every, output_mode="update"
    )


def track_trending(
    submissions: DataFrame,
    store: Store,
    k: int = 10,
    window: str = "24 hours",
    slide: str = "6 hours",
    max_lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``trending`` table: the top ``k`` movies by distinct raters per sliding window.

    Counts never decrease, so a window's new top ``k`` can be computed from its previous top ``k``
    and the counts updated in this batch.
    """
    ratings = _with_watermark(get_timestamped_submissions(submissions), max_lateness)
    raters = ratings.select(
        F.window("submitted_at", window, slide), "movie_id", "user_id"
    )
    counts = (
        once_per_key(raters, raters.columns)
        .groupBy("window", "movie_id")
        .agg(count("*").alias("n_users"))
        .select(col("window.start").alias("window_start"), "movie_id", "n_users")
    )

    def get_top_movies(df: DataFrame) -> DataFrame:
        ranked = top_k_per_group(df, "window_start", [desc("n_users"), "movie_id"], k)
        return ranked.select("window_start", "rank", "movie_id", "n_users")

    def update(commit: Commit, batch_df: DataFrame) -> None:
        top_movies = commit.write(get_top_movies(batch_df))
        if "trending" in commit:
            updated_windows = top_movies.rows.filter("rank = 1").select("window_start")
            existing = lookup_join(
                commit.read("trending"), updated_windows, "window_start", "left_semi"
            )
            candidates = existing.unionByName(top_movies.rows).groupBy(
                "window_start", "movie_id"
            )
            top_movies = get_top_movies(
                candidates.agg(F.max("n_users").alias("n_users"))
            )
        commit.upsert("trending", top_movies, ["window_start"])

    return apply_batches(
        counts, store, "trending", update, every=every, output_mode="update"
    )


def _with_watermark(df: DataFrame, max_lateness: str | None) -> DataFrame:
    return df.withWatermark("submitted_at", max_lateness) if max_lateness else df
