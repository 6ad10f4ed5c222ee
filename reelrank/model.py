"""Matrix factorization model: a predicted rating is the dot product of user and movie vectors."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, col, count, lit, size

from reelrank.functions.vectors import dot
from reelrank.operators.joins import lookup_join
from reelrank.operators.matching import VectorTable


@dataclass(frozen=True)
class TrainingParams:
    """Hyperparameters for alternating least squares (ALS) training."""

    n_factors: int = 100
    n_sweeps: int = 10
    penalty: float = 0.1
    seed: int = 42

    def __post_init__(self) -> None:
        if self.n_factors < 1 or self.n_sweeps < 1 or self.penalty <= 0:
            raise ValueError(f"factors, sweeps and penalty must be positive: {self}")


@dataclass(frozen=True)
class FactorModel:
    """Latent factors (``features``) for ``users`` by ``user_id`` and ``movies`` by ``movie_id``.

    Models trained by this package also have ``n_ratings``, the training rating count per vector.
    """

    users: DataFrame
    movies: DataFrame

    @cached_property
    def catalog(self) -> VectorTable:
        """The movie vectors as ranking candidates, cached to size and broadcast them at most once."""
        return VectorTable(self.movies, "movie_id")

    def is_empty(self) -> bool:
        """Return whether either factor table is empty, in which case nothing can be scored."""
        return self.users.isEmpty() or self.movies.isEmpty()

    def vectors(self) -> DataFrame:
        """Return the union of the user and movie vectors, distinguished by ``side``."""
        return union_sides(self.users, self.movies)

    def summary(self) -> DataFrame:
        """Return one row per side with its size, id range and sum of squares, for validation."""
        squared_norm = aggregate("features", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        user_stats, movie_stats = (
            df.agg(
                lit(side).alias("side"),
                count("*").alias("n_vectors"),
                F.max(size("features")).alias("n_factors"),
                F.min(f"{side}_id").alias("min_id"),
                F.max(f"{side}_id").alias("max_id"),
                F.sum(squared_norm).alias("sum_squares"),
            )
            for df, side in ((self.users, "user"), (self.movies, "movie"))
        )
        return user_stats.union(movie_stats)

    def score(self, pairs: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add ``user_features``, ``movie_features`` and the unclipped ``score`` to each pair.

        Pairs with a missing vector are dropped, or get a null score if ``keep_unknown`` is set.
        """
        how = "left" if keep_unknown else "inner"
        users = self.users.select("user_id", col("features").alias("user_features"))
        movies = self.movies.select("movie_id", col("features").alias("movie_features"))
        if self.catalog.fits_in_memory:
            # Both sides of the first join are plain shuffles, so AQE can handle skewed user keys.
            joined = pairs.join(users, "user_id", how).join(
                broadcast(movies), "movie_id", how
            )
        else:
            joined = lookup_join(
                lookup_join(pairs, users, "user_id", how), movies, "movie_id", how
            )
        score = dot("user_features", "movie_features", self.catalog.n_factors)
        return joined.withColumn("score", score)

    def predict(self, ratings: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Score ``ratings`` as in :meth:`score`, adding only the ``score`` column."""
        return self.score(ratings, keep_unknown).drop("user_features", "movie_features")


def union_sides(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union a user table and a movie table into ``side``, ``id`` and the remaining columns."""
    user_rows, movie_rows = (
        df.select(lit(side).alias("side"), col(key).alias("id"), *df.drop(key).columns)
        for df, side, key in ((users, "user", "user_id"), (movies, "movie", "movie_id"))
    )
    return user_rows.unionByName(movie_rows)
