"""Attribute each new rating to the recommendation request that preceded it.

A stream-stream join would match every rating with all of its user's recent requests, and could
not retract an attribution when a more recent request arrives late. Instead, both streams are
appended to one event log, and each batch recomputes only the time ranges its events can affect.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.times import MINUTE_MICROS, floor_div
from reelrank.operators.joins import lookup_join
from reelrank.operators.requests import FOLLOW_UP_MINUTES, timed_requests
from reelrank.operators.submissions import get_timestamped_submissions
from reelrank.operators.windows import with_running_maxima
from reelrank.sources.store import Commit, Store
from reelrank.streaming.runner import apply_batches


def track_attributions(
    submissions: DataFrame,
    requests: DataFrame,
    store: Store,
    window_minutes: int = FOLLOW_UP_MINUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``credits`` table, attributing each rating to its user's latest prior request.

    The request must strictly precede the rating, by at most ``window_minutes``. Timestamp ties
    are broken by the highest request id.
    """
    rating_events = get_timestamped_submissions(submissions).selectExpr(
        "user_id",
        "unix_micros(submitted_at) AS at",
        "false AS is_request",
        "seq AS id",
        "movie_id",
    )
    request_events = timed_requests(requests).selectExpr(
        "user_id",
        "unix_micros(requested_at) AS at",
        "true AS is_request",
        "request_id AS id",
    )
    events = rating_events.unionByName(request_events, allowMissingColumns=True)
    update = partial(update_credits, span=window_minutes * MINUTE_MICROS)
    return apply_batches(events, store, "credits", update, every=every)


def update_credits(commit: Commit, events: DataFrame, span: int) -> None:
    """Append new events to the log and recompute attributions for the affected ratings.

    ``span`` is the attribution window in microseconds. Time is bucketed into slots of that length,
    so an event affects ratings in its own slot and the next, and those ratings look back one slot
    for their request.
    """
    slot = floor_div(col("at"), span)
    events = commit.append("events", events.distinct())
    slots_to_scan = (
        events.withColumn("shift", explode(lit([-1, 0, 1])))
        .groupBy("user_id", (slot + col("shift")).alias("slot"))
        .agg((F.max("shift") >= 0).alias("is_affected"))
    )
    # The timestamp lower bound lets the scan skip older event log files.
    min_timestamp = events.agg(F.min("at") - 2 * span).first()[0]
    recent_events = commit.read("events").filter(col("at") >= min_timestamp)
    candidates = lookup_join(
        recent_events.withColumn("slot", slot), slots_to_scan, ["user_id", "slot"]
    )

    # Ratings sort first on timestamp ties, so they are never attributed to a simultaneous request.
    request = when(col("is_request"), struct("at", "id"))
    enriched = with_running_maxima(
        candidates, ["at", "is_request", "id"], ["user_id"], request=request
    )
    delay = col("at") - col("request.at")
    attributions = enriched.filter(
        ~col("is_request") & col("is_affected") & (delay <= span)
    ).select(
        col("id").alias("seq"),
        "user_id",
        "movie_id",
        col("request.id").alias("request_id"),
        floor_div(delay, 1000).alias("delay_ms"),
    )
    commit.upsert("credits", attributions, ["seq"])
