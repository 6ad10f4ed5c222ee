"""Reporting queries on movies, users and the structure of the rating matrix."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import graph, profiles
from reelrank.operators.catalog import movie_titles, with_details
from reelrank.operators.joins import lookup_join
from reelrank.operators.roc import matrix_extents
from reelrank.sources.dataset import Dataset


def ratings_with_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every stored rating with its movie's IMDb id and title."""
    data = Dataset(spark, data_dir)
    enriched = with_details(data["ratings"], data["movies"], data["links"])
    return enriched.select("user_id", "movie_id", "rating", "imdb_id", "title")


def rating_matrix_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the user-movie matrix: maximum ids, distinct id counts, cell count and density."""
    return matrix_extents(Dataset(spark, data_dir)["ratings"])


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's title and its rating count, mean, stddev, median and time range."""
    data = Dataset(spark, data_dir)
    stats = profiles.compute_movie_stats(data["ratings"])
    with_title = lookup_join(stats, movie_titles(data["movies"]), "movie_id", "left")
    return with_title.select("movie_id", "title", *stats.drop("movie_id").columns)


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each user's volume, uniformity, bias and bursts to find accounts that skew a fit."""
    return profiles.build_user_profiles(Dataset(spark, data_dir)["ratings"])


def top_movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's top 10 movies by damped mean rating (Bayesian average)."""
    data = Dataset(spark, data_dir)
    rankings = profiles.rank_movies_by_genre(data["ratings"], data["movies"])
    with_title = lookup_join(rankings, movie_titles(data["movies"]), "movie_id", "left")
    return with_title.select(
        "genre", "rank", "movie_id", "title", "n_ratings", "damped_mean"
    )


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters per genre and year; '' and 0 mark the totals."""
    data = Dataset(spark, data_dir)
    return profiles.estimate_genre_reach(data["ratings"], data["movies"])


def rating_graph_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-core membership to find users and movies connected enough for reliable vectors."""
    return graph.k_core_membership(Dataset(spark, data_dir)["ratings"])


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components; scores across components are meaningless."""
    return graph.connected_components(Dataset(spark, data_dir)["ratings"])
