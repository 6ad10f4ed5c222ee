"""Sessionize each user's streaming ratings, allowing arbitrarily late data.

Spark's session windows require a watermark and process all of a user's rows in a single task. This
module instead buckets time into slots the length of the inactivity gap. A user's submissions in
one slot always belong to the same session, so they are pre-aggregated, and only the partial
aggregates are merged into sessions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.times import MINUTE_MICROS, floor_div
from reelrank.operators.joins import lookup_join, prefilter_with_pushdown
from reelrank.operators.submissions import get_timestamped_submissions
from reelrank.sources.scratch import materialize
from reelrank.sources.store import Commit, Snapshot, Store
from reelrank.streaming.runner import apply_batches

_SESSION_KEY = ["user_id", "last_slot"]
_SLOTS_PER_PERIOD = 48


def track_sessions(
    submissions: DataFrame,
    store: Store,
    gap_minutes: int = 30,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the sessions returned by :func:`get_current_sessions`, including open ones.

    A session ends after more than ``gap_minutes`` of inactivity. Each batch reads and writes only
    the sessions close in time to its submissions. The ``session_movies`` table stores each
    session's distinct movies, so past submissions are never reread.
    """
    update = partial(update_sessions, gap=gap_minutes * MINUTE_MICROS)
    return apply_batches(
        get_timestamped_submissions(submissions), store, "sessions", update, every=every
    )


def get_current_sessions(snapshot: Snapshot) -> DataFrame:
    """Read ``sessions``, excluding the tombstones written when a session's last slot changes."""
    return (
        snapshot.read("sessions")
        .filter("first_at IS NOT NULL")
        .drop("last_slot", "rating_sum")
    )


def update_sessions(commit: Commit, posts: DataFrame, gap: int) -> None:
    """Merge new submissions into their users' sessions. ``gap`` is in microseconds."""
    posts = materialize(posts.withColumn("slot", _get_time_slot("submitted_at", gap)))
    min_slot = posts.agg(F.min("slot")).first()[0] or 0
    segments = posts.groupBy("user_id", col("slot").alias("last_slot")).agg(
        F.min("submitted_at").alias("first_at"),
        F.max("submitted_at").alias("last_at"),
        count("*").alias("n_submissions"),
        F.sum("rating").alias("rating_sum"),
        lit(True).alias("is_new"),
    )
    if "sessions" in commit:
        # The slot is part of the upsert key, so this predicate is pushed down to every file scan.
        recent = commit.read("sessions").filter(col("last_slot") >= min_slot - 1)
        existing = lookup_join(
            recent, posts.select("user_id").distinct(), "user_id", "left_semi"
        )
        existing = existing.filter("first_at IS NOT NULL").withColumn(
            "is_new", lit(False)
        )
        segments = segments.union(existing.select(*segments.columns))
    segments = materialize(_merge_changed_sessions(segments, gap))

    sessions = materialize(
        segments.groupBy("user_id", col("end").alias("last_slot")).agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_submissions").alias("n_submissions"),
            F.sum("rating_sum").alias("rating_sum"),
        )
    )
    bounds = sessions.select(
        *_SESSION_KEY, _get_time_slot("first_at", gap).alias("first_slot")
    )
    stats = sessions.join(_count_movies(commit, posts, bounds, min_slot), _SESSION_KEY)
    stats = stats.withColumn("mean_rating", col("rating_sum") / col("n_submissions"))
    tombstones = segments.filter("NOT is_new AND last_slot != end").select(
        *_SESSION_KEY
    )
    commit.upsert(
        "sessions",
        stats.unionByName(tombstones, allowMissingColumns=True),
        _SESSION_KEY,
    )


def _get_time_slot(timestamp_col: str, gap: int) -> Column:
    return floor_div(unix_micros(timestamp_col), gap)


def _merge_changed_sessions(segments: DataFrame, gap: int) -> DataFrame:
    """Group segments at most ``gap`` apart into sessions.

    Return only the segments of sessions with new data, with ``end`` set to the session's last slot.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_at")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_end = F.max(unix_micros("last_at")).over(preceding_window)
    is_start = coalesce(unix_micros("first_at") - previous_end > gap, lit(True))
    session_window = Window.partitionBy("user_id", "chain")
    return (
        segments.withColumn("is_start", is_start)
        .withColumn("chain", count_if("is_start").over(user_window))
        .withColumn("end", F.max("last_slot").over(session_window))
        .withColumn("is_changed", bool_or("is_new").over(session_window))
        .filter("is_changed")
    )


def _count_movies(
    commit: Commit, posts: DataFrame, bounds: DataFrame, min_slot: int
) -> DataFrame:
    """Append each session's new movies to ``session_movies`` and return its ``n_movies``."""
    columns = ["user_id", "movie_id", "slot"]
    rated_movies = posts.select(*columns, lit(True).alias("is_new"))
    if "session_movies" in commit:
        existing = commit.read("session_movies")
        cutoff = min_slot - _SLOTS_PER_PERIOD
        # Scan older files only for the few users whose sessions started before the cutoff.
        long_sessions = bounds.filter(col("first_slot") < cutoff)
        older = prefilter_with_pushdown(
            existing.filter(col("slot") < cutoff), long_sessions, "user_id"
        )
        existing = existing.filter(col("slot") >= cutoff).union(older)
        rated_movies = rated_movies.union(existing.select(*columns, lit(False)))

    first_period, last_period, rating_period = (
        floor_div(col(slot), _SLOTS_PER_PERIOD)
        for slot in ("first_slot", "last_slot", "slot")
    )
    periods = bounds.withColumn("period", explode(sequence(first_period, last_period)))
    movies = materialize(
        lookup_join(
            rated_movies.withColumn("period", rating_period),
            periods,
            ["user_id", "period"],
        )
        .filter("slot BETWEEN first_slot AND last_slot")
        .groupBy(*_SESSION_KEY, "movie_id")
        .agg(F.min("slot").alias("slot"), bool_and("is_new").alias("is_new"))
    )
    new_movies = (
        movies.filter("is_new").select(*columns).sortWithinPartitions("user_id")
    )
    commit.append("session_movies", new_movies)
    return movies.groupBy(*_SESSION_KEY).agg(count("*").alias("n_movies"))
