"""Top-k recommendations from a factor model.

Scores are raw dot products, never clipped to the rating scale, and ties are broken by smaller
id. Unless a function says otherwise, results may include movies the user has already rated.
Recommendations have the columns ``user_id``, ``rank`` (1-based), ``movie_id`` and ``score``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
)

from reelrank.functions.numbers import TIE_DECIMALS, rounded_sort_key
from reelrank.functions.ratings import filter_finite_ratings, is_like
from reelrank.functions.text import evaluate_once
from reelrank.functions.vectors import dot, is_nonzero
from reelrank.kernels.arrays import to_matrix, normalize_rows, unnest
from reelrank.kernels.ranking import Candidates, find_most_similar_likes, select_by_mmr
from reelrank.model import FactorModel
from reelrank.operators.catalog import movie_genres, with_details
from reelrank.operators.joins import lookup_join, prefilter_with_bloom
from reelrank.operators.matching import (
    MATCH_SCHEMA,
    VectorTable,
    find_top_k_matches,
    build_match_table,
    merge_matches,
    map_block_pairs,
)
from reelrank.operators.requests import requesters
from reelrank.operators.sizes import is_parallel_scan
from reelrank.operators.windows import top_k_per_group
from reelrank.sources.scratch import materialize

LIST_LENGTH = 10
LIST_COLUMNS = ["user_id", "rank", "movie_id", "score"]
TITLED_LIST_COLUMNS = ["user_id", "rank", "movie_id", "imdb_id", "score", "title"]

# Approximate shuffle size of one recommendation row, measured in vector factors.
_FACTORS_PER_ENTRY = 6

_EXPLANATION_COLUMN_TYPES = {
    "user_id": "bigint",
    "rank": "int",
    "movie_id": "bigint",
    "because_id": "bigint",
    "because_rating": "double",
    "similarity": "double",
}


def recommend_top_k(
    users: DataFrame,
    catalog: VectorTable,
    k: int = LIST_LENGTH,
    *,
    excluded: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Return the top ``k`` movies for each user vector, omitting ``excluded`` user-movie pairs."""
    pairs = None if excluded is None else to_match_pairs(excluded)
    matches = find_top_k_matches(
        to_query_vectors(users), catalog, k, excluded=pairs, decimals=decimals
    )
    return matches.toDF(*LIST_COLUMNS)


def to_query_vectors(users: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select user vectors with the column names :mod:`reelrank.operators.matching` expects."""
    return users.select(col("user_id").alias("id"), "features", *extra_columns)


def to_match_pairs(pairs: DataFrame) -> DataFrame:
    """Select user-movie pairs with the column names :mod:`reelrank.operators.matching` expects."""
    return pairs.select(col("user_id").alias("id"), col("movie_id").alias("match_id"))


def recommend_for_users(
    model: FactorModel, user_ids: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return recommendations for each of the given users present in the model.

    The Bloom prefilter leaves a few false positives, which a semi join removes. If a user's
    recommendations are smaller than their vector, ranking runs first, without a shuffle, and only
    the recommendations go through that join.
    """
    users = prefilter_with_bloom(model.users, user_ids, "user_id")
    catalog = model.catalog
    is_output_smaller = (
        catalog.fits_in_memory and k * _FACTORS_PER_ENTRY < catalog.n_factors
    )
    if is_output_smaller and users is not model.users and is_parallel_scan(users):
        return recommend_top_k(users, catalog, k).join(user_ids, "user_id", "left_semi")
    return recommend_top_k(users.join(user_ids, "user_id", "left_semi"), catalog, k)


def with_movie_details(
    recommendations: DataFrame, movies: DataFrame, links: DataFrame
) -> DataFrame:
    """Enrich recommendations with each movie's IMDb id and title for display."""
    return with_details(recommendations, movies, links).select(*TITLED_LIST_COLUMNS)


def serve_requests(
    requests: DataFrame,
    model: FactorModel,
    movies: DataFrame,
    links: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return enriched recommendations per requester, silently skipping malformed or unknown ids."""
    return with_movie_details(
        recommend_for_users(model, requesters(requests), k), movies, links
    )


def recommend_with_popularity_fallback(
    model: FactorModel, user_ids: DataFrame, ratings: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend movies for each distinct user, using popular movies for cold-start users.

    The ``source`` column is ``model`` or ``popular``. Popular movies are ordered by rating count
    and scored by mean rating.
    """
    top_movies = (
        filter_finite_ratings(ratings)
        .groupBy("movie_id")
        .agg((-count("*")).alias("order"), avg("rating").alias("score"))
        .orderBy("order", "movie_id")
        .limit(k)
        .agg(sort_array(collect_list(struct("order", "movie_id", "score"))))
    )
    fallback = (
        user_ids.join(model.users, "user_id", "left_anti")
        .select("user_id", top_movies.scalar().alias("chart"))
        .select("user_id", posexplode("chart").alias("place", "entry"))
        .select(
            "user_id", (col("place") + 1).alias("rank"), "entry.movie_id", "entry.score"
        )
    )
    personalized = recommend_for_users(model, user_ids, k).withColumn(
        "source", lit("model")
    )
    return personalized.unionByName(fallback.withColumn("source", lit("popular")))


def get_favorite_genres(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Return the ``genre`` with the most likes for each user, breaking ties lexicographically."""
    likes = ratings.filter(is_like()).select("user_id", "movie_id")
    counts = lookup_join(likes, genres, "movie_id").groupBy("user_id", "genre").count()
    return top_k_per_group(counts, "user_id", [desc("count"), "genre"], 1).drop(
        "count", "rank"
    )


def recommend_by_favorite_genre(
    model: FactorModel, ratings: DataFrame, movies: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``k`` movies within their favorite ``genre``."""
    genres = movie_genres(movies)
    candidates = model.movies.join(genres, "movie_id").withColumnRenamed(
        "genre", "group"
    )
    users_with_genre = model.users.join(get_favorite_genres(ratings, genres), "user_id")
    queries = to_query_vectors(users_with_genre, col("genre").alias("group"))
    matches = find_top_k_matches(queries, VectorTable(candidates, "movie_id"), k)
    return matches.toDF(*LIST_COLUMNS, "genre")


def find_top_users_per_movie(
    model: FactorModel, ratings: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each movie's top ``k`` users by score, excluding pairs present in ``ratings``.

    Users remain the query side, as in per-user recommendations. Each block of users computes its
    local top ``k`` per movie, and only these partial results are shuffled.
    """

    def rank_users_in_block(block: pa.Table, movies: Candidates) -> pa.Table:
        block = block.sort_by("id")
        users = Candidates(block)
        user_rows, movie_rows = movies.cells(*unnest(block["marked"]))
        movie_order = np.argsort(movie_rows, kind="stable")
        rated = movie_rows[movie_order], user_rows[movie_order]
        rows, positions, scores = users.best(movies.matrix, k, rated)
        return build_match_table(movies.ids, rows, users.ids[positions], scores)

    queries = to_query_vectors(model.users)
    partial_matches = map_block_pairs(
        queries,
        model.catalog,
        rank_users_in_block,
        MATCH_SCHEMA,
        marks=to_match_pairs(ratings),
    )
    return merge_matches(partial_matches, k).toDF(
        "movie_id", "rank", "user_id", "score"
    )


def recommend_with_explanations(
    model: FactorModel, ratings: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return recommendations, each with the most similar other movie the user liked, if any.

    The score is replaced by the liked movie's id (``because_id``), the user's rating of it
    (``because_rating``) and the cosine ``similarity``. If the catalog fits in memory, ranking and
    explanation run in the same task.
    """
    catalog = model.catalog
    likes = ratings.filter(is_like()).select(
        "user_id",
        col("movie_id").alias("because_id"),
        col("rating").alias("because_rating"),
    )
    likes = lookup_join(likes, catalog.ids("because_id"), "because_id", "left_semi")
    if not catalog.fits_in_memory:
        recommendations = materialize(
            recommend_top_k(model.users, catalog, k).drop("score")
        )
        return _explain_with_join(recommendations, catalog, likes)

    def rank_and_explain(block: pa.Table, movies: Candidates) -> pa.Table:
        rows, positions, scores = movies.best(to_matrix(block["features"]), k)
        liked_ids, liked_ratings = pc.list_flatten(block["likes"]).flatten()
        user_rows = pc.list_parent_indices(block["likes"]).to_numpy()
        liked = movies.cells(user_rows, liked_ids.to_numpy())
        unit_vectors = normalize_rows(movies.matrix)
        nearest = find_most_similar_likes(
            positions.reshape(len(block), -1), *liked, unit_vectors, TIE_DECIMALS
        )
        is_missing = np.isinf(nearest[1]).ravel()
        like_indices, cosines = (
            pa.array(values.ravel(), mask=is_missing) for values in nearest
        )
        matches = build_match_table(
            block["id"].to_numpy(), rows, movies.ids[positions], scores
        )
        explanations = (
            liked_ids.take(like_indices),
            liked_ratings.take(like_indices),
            cosines,
        )
        return pa.table(
            [*matches.columns[:3], *explanations], names=list(_EXPLANATION_COLUMN_TYPES)
        )

    sorted_likes = sort_array(
        collect_list(struct("because_id", "because_rating"))
    ).alias("likes")
    users = model.users.join(
        likes.groupBy("user_id").agg(sorted_likes), "user_id", "left"
    )
    schema = ", ".join(map(" ".join, _EXPLANATION_COLUMN_TYPES.items()))
    return map_block_pairs(
        to_query_vectors(users, "likes"), catalog, rank_and_explain, schema
    )


def _explain_with_join(
    recommendations: DataFrame, catalog: VectorTable, likes: DataFrame
) -> DataFrame:
    """Add explanations via joins, for large catalogs where a user's likes may not fit in a task."""
    norm = sqrt(dot("features", "features", catalog.n_factors))
    nonzero_vectors = catalog.rows.filter(is_nonzero("features")).select(
        "id", "features", norm
    )
    pairs = lookup_join(likes, recommendations, "user_id").unionByName(
        recommendations, allowMissingColumns=True
    )
    for key, prefix in (("movie_id", "listed"), ("because_id", "liked")):
        pairs = lookup_join(
            pairs, nonzero_vectors.toDF(key, prefix, f"{prefix}_length"), key, "left"
        )

    cosine = dot("listed", "liked", catalog.n_factors) / expr(
        "listed_length * liked_length"
    )
    similarity = col("similarity")
    explanation = when(
        similarity.isNotNull() & (col("because_id") != col("movie_id")),
        struct(
            (-rounded_sort_key(similarity)).alias("order"),
            "because_id",
            "because_rating",
            similarity,
        ),
    )
    return (
        pairs.select("*", evaluate_once(similarity=cosine))
        .groupBy(*recommendations.columns)
        .agg(F.min(explanation).alias("best"))
        .select(
            *recommendations.columns,
            "best.because_id",
            "best.because_rating",
            "best.similarity",
        )
    )


def recommend_with_diversity(
    model: FactorModel, k: int = LIST_LENGTH, n_candidates: int = 50
) -> DataFrame:
    """Re-rank each user's top ``n_candidates`` movies into ``k`` diverse recommendations.

    Uses maximal marginal relevance (MMR): each step maximizes a movie's score minus its highest
    cosine similarity to an already selected movie. ``score`` remains the raw score, so it may not
    be monotonic in rank.
    """

    def rank_and_diversify(block: pa.Table, movies: Candidates) -> pa.Table:
        _, positions, scores = movies.best(to_matrix(block["features"]), n_candidates)
        return _select_diverse_matches(
            block["id"].to_numpy(), positions, scores, movies.ids, movies.matrix, k
        )

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            movie_ids, scores, features = pc.list_flatten(batch["options"]).flatten()
            candidates = np.arange(len(scores)), scores.to_numpy()
            movies = movie_ids.to_numpy(), to_matrix(features)
            selected = _select_diverse_matches(
                batch["user_id"].to_numpy(), *candidates, *movies, k
            )
            yield from selected.to_batches()

    if model.catalog.fits_in_memory:
        matches = map_block_pairs(
            to_query_vectors(model.users),
            model.catalog,
            rank_and_diversify,
            MATCH_SCHEMA,
        )
    else:
        top_candidates = lookup_join(
            recommend_top_k(model.users, model.catalog, n_candidates),
            model.movies,
            "movie_id",
        )
        sorted_candidates = sort_array(
            collect_list(struct("movie_id", "score", "features"))
        )
        matches = (
            top_candidates.groupBy("user_id")
            .agg(sorted_candidates.alias("options"))
            .mapInArrow(rerank, MATCH_SCHEMA)
        )
    return matches.toDF(*LIST_COLUMNS)


def _select_diverse_matches(
    user_ids: np.ndarray,
    positions: np.ndarray,
    scores: np.ndarray,
    movie_ids: np.ndarray,
    movie_vectors: np.ndarray,
    k: int,
) -> pa.Table:
    """Select ``k`` matches per user by MMR.

    Each user must have the same number of candidates, with ``positions`` increasing with movie id.
    """
    positions = positions.reshape(len(user_ids), -1)
    scores = scores.reshape(len(user_ids), -1)
    id_order = np.argsort(positions, axis=1)
    positions = np.take_along_axis(positions, id_order, 1)
    scores = np.take_along_axis(scores, id_order, 1)
    selected = select_by_mmr(
        scores, positions, normalize_rows(movie_vectors), k, TIE_DECIMALS
    )
    rows = np.repeat(np.arange(len(user_ids)), selected.shape[1])
    columns = selected.ravel()
    return build_match_table(
        user_ids, rows, movie_ids[positions[rows, columns]], scores[rows, columns]
    )
