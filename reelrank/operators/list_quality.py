"""Model evaluation metrics based on ranking the full catalog, including unrated movies."""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    expr,
    least,
    lit,
    log2,
    pmod,
    try_divide,
    xxhash64,
    zeroifnull,
)

from reelrank import settings
from reelrank.functions.numbers import is_finite
from reelrank.functions.ratings import filter_finite_ratings, is_like
from reelrank.kernels.arrays import to_matrix, unnest
from reelrank.kernels.ranking import Candidates
from reelrank.model import FactorModel
from reelrank.operators.catalog import movie_genres
from reelrank.operators.holdout import Holdout
from reelrank.operators.matching import map_block_pairs
from reelrank.operators.recommend import (
    LIST_LENGTH,
    to_match_pairs,
    to_query_vectors,
    recommend_top_k,
)
from reelrank.operators.roc import roc_area, score_levels
from reelrank.schemas import RATING_KEY
from reelrank.sources.scratch import materialize


def list_metrics(
    model: FactorModel, ratings: DataFrame, cutoff: int, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute per-user precision, recall, reciprocal rank and NDCG against future likes.

    Ratings at or after ``cutoff`` (Unix epoch seconds) form the test period. All others, including
    those with a null timestamp, are history, and their movies are not recommended to that user.
    """
    is_future = coalesce(col("rated_at") >= cutoff, lit(False))
    targets = ratings.filter(is_future & is_like()).select(*RATING_KEY)
    users = model.users.join(
        targets.select("user_id").distinct(), "user_id", "left_semi"
    )
    recommendations = recommend_top_k(
        users, model.catalog, k, excluded=ratings.filter(~is_future)
    )
    hits = (
        targets.join(model.users, "user_id", "left_semi")
        .join(recommendations, RATING_KEY, "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_targets"),
            count("rank").alias("n_hits"),
            F.min("rank").alias("best_rank"),
            F.sum(1 / log2(col("rank") + 1)).alias("gain"),
        )
    )
    ideal_dcgs = lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    ideal_dcg = element_at(ideal_dcgs, least("n_targets", lit(k)).cast("int"))
    return hits.select(
        "user_id",
        "n_targets",
        "n_hits",
        (col("n_hits") / k).alias("precision"),
        (col("n_hits") / col("n_targets")).alias("recall"),
        zeroifnull(1 / col("best_rank")).alias("reciprocal_rank"),
        (zeroifnull("gain") / ideal_dcg).alias("ndcg"),
    )


def per_user_auc(model: FactorModel, ratings: DataFrame, holdout: Holdout) -> DataFrame:
    """Compute exact per-user AUC of held-out movies against unrated movies, without sampling.

    Held-out scores are attached to each user's vector, and tasks count the unrated movies that
    score below each of them. The counts are additive across blocks.
    """

    def count_pairwise_wins(block: pa.Table, movies: Candidates) -> pa.Table:
        n_users = block.num_rows
        rated = movies.cells(*unnest(block["marked"]))
        user_rows, scores = unnest(block["held_out_scores"])
        win_counts = movies.count_beaten(
            to_matrix(block["features"]), user_rows, scores, rated
        )
        positive_rows, _ = movies.cells(*unnest(block["held_out_movies"]))
        n_unrated = len(movies.ids) - np.bincount(rated[0], minlength=n_users)
        return pa.table(
            {
                "user_id": block["id"],
                "n_positive": np.bincount(positive_rows, minlength=n_users),
                "n_pairs": np.bincount(user_rows, minlength=n_users) * n_unrated,
                "wins": np.bincount(user_rows, win_counts, n_users),
            }
        )

    n_buckets = model.catalog.count // settings.rows_per_task(ratings.sparkSession) + 1
    held_out = (
        model.score(holdout.test(ratings))
        .groupBy("user_id", pmod(xxhash64("movie_id"), n_buckets))
        .agg(
            collect_list("movie_id").alias("held_out_movies"),
            collect_list("score").alias("held_out_scores"),
        )
    )
    users = held_out.join(model.users, "user_id")
    queries = to_query_vectors(users, "held_out_movies", "held_out_scores")
    schema = "user_id bigint, n_positive bigint, n_pairs bigint, wins double"
    return (
        map_block_pairs(
            queries,
            model.catalog,
            count_pairwise_wins,
            schema,
            marks=to_match_pairs(ratings),
        )
        .groupBy("user_id")
        .agg(
            F.sum("n_positive").alias("n_positive"),
            expr("sum(n_pairs) div sum(n_positive)").alias("n_negative"),
            try_divide(F.sum("wins"), F.sum("n_pairs")).alias("auc"),
        )
    )


def sampled_grid_auc(
    model: FactorModel, ratings: DataFrame, holdout: Holdout, n_samples: int = 250_000
) -> DataFrame:
    """Estimate the global AUC of held-out user-movie pairs against unrated pairs.

    Scores all held-out pairs and about ``n_samples`` unrated ones: those whose user and movie
    hash to the same bucket. Samples are pairwise independent, so the standard error is at most
    ``0.5 / sqrt(n_samples)`` regardless of the size of the user-movie matrix.
    """
    rated = model.score(ratings)
    is_positive = is_finite(col("rating")) & holdout.is_test()
    n_rated, n_positive = rated.agg(count("*"), count_if(is_positive)).first()
    n_negative = model.users.count() * model.catalog.count - n_rated

    n_buckets = max(n_negative // n_samples, 1)
    users, movies = (
        df.select(key, pmod(xxhash64(lit(key), key), n_buckets).alias("lot"))
        for df, key in ((model.users, "user_id"), (model.movies, "movie_id"))
    )
    negative_samples = users.join(movies, "lot").join(ratings, RATING_KEY, "left_anti")
    labeled = rated.filter(is_positive).select("score", lit(True).alias("is_held_out"))
    labeled = labeled.union(model.score(negative_samples).select("score", lit(False)))
    return score_levels(labeled, col("is_held_out")).agg(
        lit(n_positive).cast("bigint").alias("n_positive"),
        lit(n_negative).cast("bigint").alias("n_negative"),
        roc_area().alias("auc"),
    )


def movie_exposure(
    model: FactorModel, ratings: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute recommendation frequency, mean rank and popularity for every movie in the model."""
    n_entries = model.users.count() * min(k, model.catalog.count)
    rated = ratings.select(*RATING_KEY, lit(True).alias("is_rated"))
    exposure = (
        recommend_top_k(model.users, model.catalog, k)
        .join(rated, RATING_KEY, "left")
        .groupBy("movie_id")
        .agg(
            count("*").alias("n_lists"),
            count("is_rated").alias("n_already_rated"),
            avg("rank").alias("mean_rank"),
        )
    )
    popularity = (
        filter_finite_ratings(ratings)
        .groupBy("movie_id")
        .agg(count("*").alias("n_ratings"))
    )
    return (
        model.movies.select("movie_id")
        .join(exposure, "movie_id", "left")
        .withColumn("slot_share", col("n_lists") / max(n_entries, 1))
        .join(popularity, "movie_id", "left")
        .fillna(0, ["n_lists", "n_already_rated", "slot_share", "n_ratings"])
    )


def genre_lift(
    recommendations: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute each genre's share of recommendations, share of likes, and their ratio (``lift``).

    A movie counts fully for each of its genres, so the shares need not add up to one.
    """
    events = recommendations.select("movie_id", lit(True).alias("is_entry")).union(
        ratings.filter(is_like()).select("movie_id", lit(False))
    )
    movie_counts = materialize(
        events.groupBy("movie_id").agg(
            count_if("is_entry").alias("n_entries"),
            count_if(~col("is_entry")).alias("n_likes"),
        )
    )
    sum_exprs = F.sum("n_entries").alias("n_entries"), F.sum("n_likes").alias("n_likes")
    totals = movie_counts.agg(*sum_exprs).first()
    return (
        movie_counts.join(movie_genres(movies), "movie_id")
        .groupBy("genre")
        .agg(*sum_exprs)
        .withColumn("entry_share", col("n_entries") / (totals.n_entries or 1))
        .withColumn("like_share", col("n_likes") / (totals.n_likes or 1))
        .withColumn("lift", try_divide("entry_share", "like_share"))
    )


def compare_recommendations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute overlap, mean absolute rank shift and top-1 agreement for users in both inputs."""
    joined = old.select(*RATING_KEY, col("rank").alias("old")).join(
        new.select(*RATING_KEY, col("rank").alias("new")), RATING_KEY, "full"
    )
    return (
        joined.groupBy("user_id")
        .agg(
            count("old").alias("n_old"),
            count("new").alias("n_new"),
            count(col("old") + col("new")).alias("n_kept"),
            avg(F.abs(col("old") - col("new"))).alias("mean_shift"),
            (count_if(expr("old = 1 AND new = 1")) > 0).alias("same_first"),
        )
        .filter("n_old > 0 AND n_new > 0")
        .drop("n_old", "n_new")
    )
