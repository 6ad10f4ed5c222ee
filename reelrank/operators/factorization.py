"""Train matrix factorization models with alternating least squares (ALS).

Each sweep (ALS iteration) solves the user factors with the movie factors fixed, then the reverse.
This uses :mod:`reelrank.operators.least_squares` instead of the ``pyspark.ml`` estimator, which
only supports 32-bit ids, cannot warm-start, and sends all ratings of a movie to one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from reelrank import settings
from reelrank.functions.ratings import filter_finite_ratings, select_rating_triples
from reelrank.kernels.ridge import max_condensed_rows
from reelrank.model import FactorModel, TrainingParams
from reelrank.operators.joins import lookup_join
from reelrank.operators.least_squares import (
    Objective,
    score_pairs_with_blocks,
    score_blocks,
    solve_movies,
    solve_user_blocks,
    solve_users,
    build_subset_blocks,
    sweep_movies,
    user_partition_id,
)
from reelrank.operators.matching import VectorTable, broadcast_vectors
from reelrank.schemas import RATING_KEY
from reelrank.session import cached, configured, release_shuffles
from reelrank.sources.scratch import materialize

# Most users rate only a few movies, so a larger model would overfit the sparse feedback.
IMPLICIT_PARAMS = TrainingParams(n_factors=6, n_sweeps=6, penalty=0.05)

# Close to the norm that vectors converge to on a five-point scale, which saves several sweeps.
_INITIAL_NORM = 2.0

# A task can sort the ratings of this many blocks without spilling.
_BLOCKS_PER_PARTITION = 4

# Cap the Arrow batch size (64 MB by default), since block data per task grows with the ratings.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def fit(
    ratings: DataFrame,
    params: TrainingParams = TrainingParams(),
    core_share: float = 1.0,
) -> FittedModel:
    """Fit a model to the finite ratings. The same seed gives the same model on any cluster.

    Ratings are not clipped. If one is large enough to overflow a factor vector, training fails
    with a descriptive error.

    ``core_share`` is the fraction of cluster cores to plan for when several fits run concurrently.
    """
    with training_set(ratings, core_share, params.n_factors) as dataset:
        return dataset.fit(params)


def fit_implicit(
    ratings: DataFrame,
    params: TrainingParams = IMPLICIT_PARAMS,
    unrated_weight: float = 0.5,
) -> FittedModel:
    """Fit an implicit feedback model: rated pairs target one, and all pairs weakly target zero."""
    interactions = filter_finite_ratings(ratings).withColumn("rating", lit(1.0))
    with training_set(interactions, min_factors=params.n_factors) as dataset:
        return dataset.fit(params, unrated_weight)


def refit(
    ratings: DataFrame, movies: VectorTable, params: TrainingParams = TrainingParams()
) -> FittedModel:
    """Warm-start from existing movie vectors in double precision, keeping versions comparable.

    Movies without an existing vector are initialized to zero. The number of factors is preserved.
    """
    params = replace(params, n_factors=movies.n_factors or params.n_factors)
    features = coalesce("features", array_repeat(lit(0.0), params.n_factors))
    with training_set(ratings, min_factors=params.n_factors) as dataset:
        start = (
            dataset.movie_ids()
            .join(movies.rows, "id", "left")
            .withColumn("features", features)
        )
        return dataset.alternate(start, params, Objective(params.penalty))


def fold_in(model: FactorModel, ratings: DataFrame, penalty: float) -> FactorModel:
    """Solve vectors for users and movies missing from ``model``, holding its vectors fixed."""
    ratings = filter_finite_ratings(ratings)
    objective = Objective(penalty)
    new_user_ratings = ratings.join(model.users, "user_id", "left_anti")
    new_movie_ratings = lookup_join(
        ratings, model.movies.select("movie_id"), "movie_id", "left_anti"
    )
    return FactorModel(
        solve_users(new_user_ratings, model.catalog, objective),
        solve_movies(new_movie_ratings, model.users, objective),
    )


@contextmanager
def training_set(
    ratings: DataFrame, core_share: float = 1.0, min_factors: int = 1
) -> Iterator[TrainingSet]:
    """Yield a training set of finite ratings, reusable by fits with at least ``min_factors``."""
    with training_sets(ratings, [lit(True)], core_share, min_factors) as (dataset,):
        yield dataset


@contextmanager
def training_sets(
    ratings: DataFrame,
    subsets: Sequence[Column],
    core_share: float = 1.0,
    min_factors: int = 1,
) -> Iterator[list[TrainingSet]]:
    """Build a :func:`training_set` for each predicate in ``subsets`` with a single shuffle.

    In every sweep, each task emits up to one triangular system per movie. Blocks are therefore
    repartitioned to one task per core, which bounds the shuffle size as the ratings grow.
    """
    spark = ratings.sparkSession
    ratings = filter_finite_ratings(ratings).filter(reduce(or_, subsets, lit(False)))
    totals, *sizes = _subset_sizes(ratings, [lit(True), *subsets])
    n_blocks = settings.get_task_count(spark, totals.n_ratings, core_share)
    n_join_tasks = min(n_blocks, settings.get_max_tasks(spark))
    n_tasks = min(n_blocks, settings.get_core_count(spark, core_share))
    n_partitions = n_tasks * math.ceil(n_blocks / (n_tasks * _BLOCKS_PER_PARTITION))
    subsets_to_pack = {
        subset_id: predicate
        for subset_id, predicate in enumerate(subsets)
        if sizes[subset_id].n_movies * min_factors
        <= settings.get_max_matrix_values(spark)
    }
    packed = (
        materialize(build_subset_blocks(ratings, subsets_to_pack, n_partitions))
        if subsets_to_pack
        else None
    )

    def build_training_set(subset_id: int, stack: ExitStack) -> TrainingSet:
        subset_ratings = select_rating_triples(ratings.filter(subsets[subset_id]))
        if subset_id not in subsets_to_pack:
            return TrainingSet(subset_ratings, *sizes[subset_id], n_join_tasks)
        stored = packed.filter(col("subset") == subset_id).drop("subset")
        blocks = stack.enter_context(
            cached(stored.repartitionById(n_tasks, user_partition_id(n_tasks)))
        )
        return TrainingSet(
            subset_ratings, *sizes[subset_id], n_partitions, n_tasks, stored, blocks
        )

    with configured(spark, _SMALL_BATCH_CONF), ExitStack() as stack:
        yield [
            build_training_set(subset_id, stack) for subset_id in range(len(subsets))
        ]


def _subset_sizes(ratings: DataFrame, subsets: Sequence[Column]) -> Row:
    """Count the ratings (``n_ratings``) and distinct movies (``n_movies``) in each subset."""
    per_movie = ratings.groupBy("movie_id").agg(
        array(*map(count_if, subsets)).alias("counts")
    )
    counts = (col("counts")[subset_id] for subset_id in range(len(subsets)))
    sizes = (
        struct(
            zeroifnull(F.sum(n)).alias("n_ratings"), count_if(n > 0).alias("n_movies")
        )
        for n in counts
    )
    return per_movie.agg(*sizes).first()


@dataclass(frozen=True)
class TrainingSet:
    """Training ratings as rows, and also as user blocks if the catalog fits in memory.

    ``stored`` holds the blocks materialized in ``n_parts`` partitions, which the model still reads
    after training. ``blocks`` is a copy cached in ``n_tasks`` partitions for the sweeps.
    """

    ratings: DataFrame
    n_ratings: int
    n_movies: int
    n_parts: int
    n_tasks: int = 0
    stored: DataFrame | None = None
    blocks: DataFrame | None = None

    def movie_ids(self) -> DataFrame:
        """Return the distinct ids of the rated movies as an ``id`` column."""
        return self.ratings.select(col("movie_id").alias("id")).distinct()

    def fit(self, params: TrainingParams, unrated_weight: float = 0.0) -> FittedModel:
        """Fit a model, initializing the movie vectors from non-negative seeded hashes."""
        n_buckets = 1 << 24
        scale = _INITIAL_NORM * math.sqrt(3 / params.n_factors) / n_buckets
        features = transform(
            sequence(lit(1), lit(params.n_factors)),
            lambda factor: scale
            * pmod(xxhash64(lit(params.seed), "id", factor), n_buckets),
        )
        start = self.movie_ids().withColumn("features", features.cast("array<float>"))
        return self.alternate(
            start, params, Objective(params.penalty, unrated_weight, "float")
        )

    def alternate(
        self, start: DataFrame, params: TrainingParams, objective: Objective
    ) -> FittedModel:
        """Run ALS from ``start``, the ``id`` and initial ``features`` of every rated movie."""
        fits_in_memory = (
            self.n_movies * params.n_factors
            <= settings.get_max_matrix_values(start.sparkSession)
        )
        if fits_in_memory and self.blocks is not None:
            return self._sweep_with_broadcasts(start, params, objective)
        return self._sweep_with_joins(start, params.n_sweeps, objective)

    def _sweep_with_broadcasts(
        self, start: DataFrame, params: TrainingParams, objective: Objective
    ) -> FittedModel:
        """Run ALS by broadcasting the movie vectors, without shuffling the rating blocks.

        Each sweep is one job that starts from the cached blocks, so neither lineage nor shuffle
        files accumulate.
        """
        max_equations = min(
            self.n_ratings, self.n_movies * max_condensed_rows(params.n_factors)
        )
        min_solvers = max_equations // settings.rows_per_task(start.sparkSession) + 1
        n_solvers = max(min(self.n_tasks, self.n_movies), min_solvers)
        movies = broadcast_vectors(start)
        for _ in range(params.n_sweeps - 1):
            updated_movies = sweep_movies(self.blocks, movies, objective, n_solvers)
            updated_movies = updated_movies.withColumnRenamed("movie_id", "id")
            stale_broadcast = movies
            movies = broadcast_vectors(updated_movies)
            release_shuffles(updated_movies)
            stale_broadcast.destroy()
        final_movies = materialize(
            sweep_movies(self.blocks, movies, objective, n_solvers)
        )
        users = solve_user_blocks(self.stored, movies, objective)
        return FittedModel(users, final_movies, self, objective, movies)

    def _sweep_with_joins(
        self, start: DataFrame, n_sweeps: int, objective: Objective
    ) -> FittedModel:
        """Run ALS with joins for factors of any size, materializing them to truncate lineage."""
        ratings = materialize(self.ratings.repartition(self.n_parts, *RATING_KEY))
        movies = materialize(start.withColumnRenamed("id", "movie_id"))
        for _ in range(n_sweeps):
            catalog = VectorTable(movies, "movie_id", may_broadcast=False)
            users = materialize(
                solve_users(ratings, catalog, objective, self.n_ratings)
            )
            movies = materialize(
                solve_movies(ratings, users, objective, self.n_ratings)
            )
        return FittedModel(users, movies, self, objective)


@dataclass(frozen=True)
class FittedModel(FactorModel):
    """A model that retains its training set so it can predict without shuffling user vectors.

    ``given`` holds the movie vectors used to solve the user vectors, if they fit in memory.
    """

    data: TrainingSet
    objective: Objective
    given: Broadcast | None = None

    def predict(self, ratings: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Score like :meth:`FactorModel.predict`, co-partitioning rows with the user blocks."""
        if self.given is None:
            return super().predict(ratings, keep_unknown)
        blocks = self.data.stored
        n_partitions = self.data.n_parts
        movies = self.catalog.shared
        scored = score_pairs_with_blocks(
            ratings, blocks, n_partitions, self.given, movies, self.objective
        )
        return scored if keep_unknown else scored.filter("score IS NOT NULL")

    def training_scores(self) -> DataFrame:
        """Return the ``rating`` and predicted ``score`` for every training row."""
        if self.given is None:
            return self.predict(self.data.ratings).select("rating", "score")
        return score_blocks(
            self.data.stored, self.given, self.catalog.shared, self.objective
        )
