"""Distributed least squares for user or movie factors, with the other side held fixed.

Map tasks convert their ratings to equations, pre-aggregate those of users or movies with many
ratings, and shuffle them to solver tasks as serialized messages. Even a movie with a third of all
ratings thus yields one small triangular system per task, regardless of the task's block count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, isnull, lit, pmod, xxhash64

from reelrank import settings
from reelrank.kernels import ridge
from reelrank.kernels.arrays import (
    iter_blocks,
    iter_groups,
    indexed_row_dots,
    iter_slices,
    to_lists,
    to_matrix,
)
from reelrank.operators.joins import lookup_join
from reelrank.operators.matching import VectorTable
from reelrank.operators.sizes import repartition_for_compute

Batches = Iterator[pa.RecordBatch]
SolvedBlock = tuple[ridge.RatingBlock, ridge.Solutions]

_MESSAGE_SCHEMA = "solver int, kind string, payload binary"
_ROWS, _ROOTS, _GRAM = "rows", "roots", "gram"
_BLOCK_CODEC = "zstd"
_VALUES_PER_MESSAGE = 1 << 21
_GOLDEN_RATIO_HASH = np.uint64(0x9E3779B97F4A7C15)

# A task flushes its buffered equations once they exceed this multiple of the matrix size limit.
_MATRICES_IN_MEMORY = 12
_OVERFLOW_MESSAGE = (
    "a rating is so large that the model's vectors overflow; correct it and fit again"
)


@dataclass(frozen=True)
class Objective:
    """The loss function minimized for each factor vector.

    The loss is the sum of squared errors plus ``penalty`` times the rating count times the squared
    L2 norm (Zhou et al., 2008). For implicit feedback, ``unrated_weight`` also pulls every matrix
    entry toward zero with that weight (Hu et al., 2008).
    Computation always uses double precision; ``precision`` sets the storage type of the vectors.
    """

    penalty: float = 0.1
    unrated_weight: float = 0.0
    precision: str = "double"

    def __post_init__(self) -> None:
        if self.penalty <= 0:
            raise ValueError(f"the penalty must be positive, not {self.penalty}")

    @property
    def dtype(self) -> type:
        """The NumPy dtype used to store vectors."""
        return {"float": np.float32, "double": np.float64}[self.precision]

    def rounded(self, vectors: np.ndarray) -> np.ndarray:
        """Cast vectors to the storage precision, raising ``OverflowError`` on non-finite values."""
        with _translate_overflow_errors():
            vectors = vectors.astype(self.dtype)
        if not np.isfinite(vectors).all():
            raise OverflowError(_OVERFLOW_MESSAGE)
        return vectors

    def schema(self, id_column: str) -> str:
        """Return the DDL schema for a table of solved vectors."""
        return f"{id_column} bigint, n_ratings bigint, features array<{self.precision}>"


def solve_users(
    ratings: DataFrame,
    movies: VectorTable,
    objective: Objective,
    n_ratings: int | None = None,
) -> DataFrame:
    """Return ``user_id``, ``n_ratings`` and ``features`` for each user who rated any of ``movies``.

    Pass the total number of ratings as ``n_ratings`` to avoid a possible count.
    """
    if not movies.fits_in_memory:
        movie_factors = movies.rows.withColumnRenamed("id", "movie_id")
        return _solve_by_join(
            ratings, "user_id", movie_factors, "movie_id", objective, n_ratings
        )
    matched_ratings = ratings.join(
        broadcast(movies.ids("movie_id")), "movie_id", "left_semi"
    )
    return solve_user_blocks(
        build_user_blocks(matched_ratings), movies.shared, objective
    )


def solve_movies(
    ratings: DataFrame,
    users: DataFrame,
    objective: Objective,
    n_ratings: int | None = None,
) -> DataFrame:
    """Return ``movie_id``, ``n_ratings`` and ``features`` for movies rated by any of ``users``."""
    return _solve_by_join(ratings, "movie_id", users, "user_id", objective, n_ratings)


def build_user_blocks(ratings: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Pack ratings into blocks of bounded size, one per row, without splitting any user.

    Intended for catalogs that fit in memory: a user rates a movie at most once, so the catalog
    size bounds the ratings per user. Each block is keyed by its first ``user_id``. If ``n_tasks``
    is set, each block covers a range of users with the same :func:`user_partition_id`.
    """
    return build_subset_blocks(ratings, {0: lit(True)}, n_tasks).drop("subset")


def build_subset_blocks(
    ratings: DataFrame, subsets: Mapping[int, Column], n_tasks: int | None = None
) -> DataFrame:
    """Build blocks as in :func:`build_user_blocks` for each predicate, tagged by ``subset``.

    Each rating is shuffled only once, even if it belongs to several subsets.
    """
    columns = ["user_id", "movie_id", "rating"]
    flag_columns = {subset_id: f"_in_{subset_id}" for subset_id in subsets}
    block_size = settings.rows_per_task(ratings.sparkSession)

    def pack_partition(batches: Batches) -> Batches:
        for rows in iter_blocks(batches, block_size, keep_together="user_id"):
            for subset_id, flag in flag_columns.items():
                if (subset_rows := rows.filter(rows[flag])).num_rows:
                    block = ridge.index_ratings(
                        *(subset_rows[name].to_numpy() for name in columns)
                    )
                    row = {
                        "user_id": block.user_ids[:1],
                        "ratings": [_serialize_block(block)],
                    }
                    yield pa.record_batch({"subset": [subset_id], **row})

    if n_tasks:
        partitioned = ratings.repartitionById(n_tasks, user_partition_id(n_tasks))
    else:
        partitioned = repartition_for_compute(ratings, "user_id")
    sorted_ratings = partitioned.sortWithinPartitions("user_id", "movie_id").select(
        *columns,
        *(subsets[subset_id].alias(flag) for subset_id, flag in flag_columns.items()),
    )
    return sorted_ratings.mapInArrow(
        pack_partition, "subset bigint, user_id bigint, ratings binary"
    )


def _serialize_block(block: ridge.RatingBlock) -> bytes:
    """Serialize and compress a block, as Spark's default codecs barely exploit skewed ratings."""
    sink = pa.BufferOutputStream()
    with pa.output_stream(sink, _BLOCK_CODEC) as stream:
        stream.write(ridge.pack(block))
    return sink.getvalue().to_pybytes()


def _deserialize_block(serialized: pa.Scalar) -> ridge.RatingBlock:
    with pa.input_stream(serialized.as_buffer(), _BLOCK_CODEC) as stream:
        return ridge.RatingBlock(*ridge.unpack(stream.read()))


def user_partition_id(n_partitions: int) -> Column:
    """Hash ``user_id`` to a partition id in ``[0, n_partitions)``."""
    return pmod(xxhash64("user_id"), lit(n_partitions)).cast("int")


def solve_user_blocks(
    blocks: DataFrame, movies: Broadcast, objective: Objective
) -> DataFrame:
    """Solve user vectors from :func:`build_user_blocks` and ``movies`` without a shuffle."""

    def solve_partition(batches: Batches) -> Batches:
        for _, solutions in _user_solutions(batches, movies.value, objective):
            yield _vector_batch("user_id", solutions, objective)

    return blocks.mapInArrow(solve_partition, objective.schema("user_id"))


def score_pairs_with_blocks(
    pairs: DataFrame,
    blocks: DataFrame,
    n_partitions: int,
    fixed_movies: Broadcast,
    movies: Broadcast,
    objective: Objective,
) -> DataFrame:
    """Add a ``score`` to each user-movie pair using ``movies``, or null if a vector is missing.

    User vectors are solved against ``fixed_movies``, as in :func:`solve_user_blocks`. Rating blocks
    are much smaller than user vectors, so the blocks are shuffled first and solved afterward.
    """

    def score_partition(batches: Batches) -> Batches:
        solve_block = _make_user_solver(fixed_movies.value, objective)
        movie_ids = movies.value["id"].to_numpy()
        movie_factors = to_matrix(movies.value["features"])
        user_ids = movie_ids[:0]
        user_factors = movie_factors[:0]
        for batch in batches:
            block_indices = np.flatnonzero(batch["_block"].is_valid()).tolist()
            for block_idx, end in pairwise([-1, *block_indices, batch.num_rows]):
                if block_idx >= 0:
                    _, (user_ids, _, user_factors) = solve_block(
                        batch["_block"][block_idx]
                    )
                    user_factors = objective.rounded(user_factors)
                if end > block_idx + 1:
                    block_pairs = batch.drop_columns("_block").slice(
                        block_idx + 1, end - block_idx - 1
                    )
                    user_idx = _places(user_ids, block_pairs["user_id"])
                    movie_idx = _places(movie_ids, block_pairs["movie_id"])
                    is_known = (user_idx >= 0) & (movie_idx >= 0)
                    scores = np.zeros(block_pairs.num_rows)
                    scores[is_known] = indexed_row_dots(
                        user_factors,
                        user_idx[is_known],
                        movie_factors,
                        movie_idx[is_known],
                    )
                    yield block_pairs.append_column(
                        "score", pa.array(scores, mask=~is_known)
                    )

    combined = pairs.drop("score").unionByName(
        blocks.withColumnRenamed("ratings", "_block"), allowMissingColumns=True
    )
    schema = (
        combined.drop("_block").withColumn("score", lit(None).cast("double")).schema
    )
    partitioned = combined.repartitionById(
        n_partitions, user_partition_id(n_partitions)
    )
    return partitioned.sortWithinPartitions("user_id", isnull("_block")).mapInArrow(
        score_partition, schema
    )


def score_blocks(
    blocks: DataFrame, fixed_movies: Broadcast, movies: Broadcast, objective: Objective
) -> DataFrame:
    """Score each rating in ``blocks`` like :func:`score_pairs_with_blocks`, without a shuffle."""

    def score_partition(batches: Batches) -> Batches:
        movie_ids = movies.value["id"].to_numpy()
        movie_factors = to_matrix(movies.value["features"])
        for block, (_, _, user_factors) in _user_solutions(
            batches, fixed_movies.value, objective
        ):
            movie_idx = np.searchsorted(movie_ids, block.movie_ids)[block.movie_slots]
            scores = indexed_row_dots(
                objective.rounded(user_factors),
                block.user_slots,
                movie_factors,
                movie_idx,
            )
            yield pa.record_batch({"rating": block.ratings, "score": scores})

    return blocks.mapInArrow(score_partition, "rating double, score double")


def _places(sorted_ids: np.ndarray, query_ids: pa.Array) -> np.ndarray:
    """Return each query id's index in the ascending ``sorted_ids``, or -1 if null or not found."""
    values = query_ids.fill_null(0).to_numpy()
    left, right = (
        np.searchsorted(sorted_ids, values, side) for side in ("left", "right")
    )
    return np.where((left < right) & np.asarray(query_ids.is_valid()), left, -1)


def sweep_movies(
    blocks: DataFrame, movies: Broadcast, objective: Objective, n_solvers: int
) -> DataFrame:
    """Run one ALS sweep from ``movies`` and return the updated movie vectors.

    User vectors are never materialized: each task turns them directly into movie equations.
    """
    buffer = _EquationBuffer.sized_for(blocks, n_solvers)

    def emit_messages(batches: Batches) -> Batches:
        gram = 0.0

        def iter_equations() -> Iterator[ridge.Equations]:
            nonlocal gram
            for block, (_, _, user_factors) in _user_solutions(
                batches, movies.value, objective
            ):
                if objective.unrated_weight:
                    gram = gram + user_factors.T @ user_factors
                yield ridge.movie_equations(block, objective.rounded(user_factors))

        yield from buffer.messages(iter_equations())
        if np.ndim(gram):
            yield _gram_messages(gram, n_solvers)

    return _solve_messages(
        blocks.mapInArrow(emit_messages, _MESSAGE_SCHEMA),
        "movie_id",
        objective,
        n_solvers,
    )


def _solve_by_join(
    ratings: DataFrame,
    id_column: str,
    fixed_factors: DataFrame,
    join_key: str,
    objective: Objective,
    n_ratings: int | None,
) -> DataFrame:
    """Solve one side by joining ratings to the other side's factors, which may be of any size."""
    spark = ratings.sparkSession
    n_solvers = settings.get_task_count(
        spark, ratings.count() if n_ratings is None else n_ratings
    )
    block_size = max(settings.rows_per_task(spark) // 5, 1)
    buffer = _EquationBuffer.sized_for(ratings, n_solvers)

    def emit_equations(batches: Batches) -> Batches:
        return buffer.messages(
            ridge.from_ratings(
                block[id_column].to_numpy(),
                np.arange(block.num_rows),
                block["rating"].to_numpy(),
                to_matrix(block["features"]).astype(objective.dtype),
            )
            for block in iter_blocks(batches, block_size)
        )

    def emit_gram_matrices(batches: Batches) -> Batches:
        for block in iter_blocks(batches, block_size):
            vectors = to_matrix(block["features"])
            yield _gram_messages(vectors.T @ vectors, n_solvers)

    joined = lookup_join(
        ratings.select(id_column, join_key, "rating"), fixed_factors, join_key
    )
    messages = joined.select(id_column, "rating", "features").mapInArrow(
        emit_equations, _MESSAGE_SCHEMA
    )
    if objective.unrated_weight:
        messages = messages.unionByName(
            fixed_factors.select("features").mapInArrow(
                emit_gram_matrices, _MESSAGE_SCHEMA
            )
        )
    return _solve_messages(messages, id_column, objective, n_solvers)


def _solve_messages(
    messages: DataFrame, id_column: str, objective: Objective, n_solvers: int
) -> DataFrame:
    max_rows = settings.rows_per_task(messages.sparkSession)

    def solve_partition(batches: Batches) -> Batches:
        accumulator = ridge.EquationAccumulator(max_rows)
        gram = 0.0
        for message in (row for batch in batches for row in batch.to_pylist()):
            arrays = ridge.unpack(message["payload"])
            if message["kind"] == _GRAM:
                gram = gram + arrays[0]
            elif message["kind"] == _ROOTS:
                accumulator.add(ridge.TriangularSystems(*arrays).equations())
            else:
                accumulator.add(ridge.Equations(*arrays))
        if accumulator:
            yield _vector_batch(
                id_column, _solve(accumulator.total(), gram, objective), objective
            )

    partitioned = messages.repartitionById(n_solvers, "solver")
    return partitioned.mapInArrow(solve_partition, objective.schema(id_column))


def _user_solutions(
    batches: Batches, movies: pa.Table, objective: Objective
) -> Iterator[SolvedBlock]:
    blocks = (value for batch in batches for value in batch["ratings"])
    return map(_make_user_solver(movies, objective), blocks)


def _make_user_solver(
    movies: pa.Table, objective: Objective
) -> Callable[[pa.Scalar], SolvedBlock]:
    movie_ids = movies["id"].to_numpy()
    movie_factors = to_matrix(movies["features"])
    gram = movie_factors.T @ movie_factors if objective.unrated_weight else 0.0

    def solve_block(serialized: pa.Scalar) -> SolvedBlock:
        block = _deserialize_block(serialized)
        equations = ridge.user_equations(
            block, movie_factors[np.searchsorted(movie_ids, block.movie_ids)]
        )
        return block, _solve(equations, gram, objective)

    return solve_block


def _solve(
    equations: ridge.Equations, gram: np.ndarray | float, objective: Objective
) -> ridge.Solutions:
    weighted_gram = (
        objective.unrated_weight * gram if objective.unrated_weight else None
    )
    with _translate_overflow_errors():
        return ridge.solve(equations, objective.penalty, weighted_gram)


@contextmanager
def _translate_overflow_errors() -> Iterator[None]:
    """Re-raise ``LinAlgError`` as ``OverflowError``, since the solvers only fail on overflow."""
    try:
        with np.errstate(over="ignore", invalid="ignore"):
            yield
    except np.linalg.LinAlgError as error:
        raise OverflowError(_OVERFLOW_MESSAGE) from error


@dataclass(frozen=True)
class _EquationBuffer:
    """Map-side combiner that pre-aggregates equations across a task's blocks before the shuffle."""

    n_solvers: int
    rows_per_step: int
    most_values: int

    @classmethod
    def sized_for(cls, df: DataFrame, n_solvers: int) -> _EquationBuffer:
        spark = df.sparkSession
        max_values = _MATRICES_IN_MEMORY * settings.get_max_matrix_values(spark)
        return cls(n_solvers, settings.rows_per_task(spark), max_values)

    def messages(self, equation_batches: Iterable[ridge.Equations]) -> Batches:
        accumulator = ridge.EquationAccumulator(self.rows_per_step)
        with _translate_overflow_errors():
            for equations in equation_batches:
                accumulator.add(equations)
                if accumulator.n_values > self.most_values:
                    yield from _equation_messages(accumulator, self.n_solvers)
                    accumulator = ridge.EquationAccumulator(self.rows_per_step)
            if accumulator:
                yield from _equation_messages(accumulator, self.n_solvers)


def _equation_messages(
    accumulator: ridge.EquationAccumulator, n_solvers: int
) -> Batches:
    cold_equations, hot_ids = accumulator.split()
    for solver_id, indices in _group_by_solver(cold_equations.owners, n_solvers):
        yield _message_batch(
            [solver_id], _ROWS, ridge.pack(ridge.select(cold_equations, indices))
        )
    for solver_id, hot_indices in _group_by_solver(hot_ids, n_solvers):
        for chunk in iter_slices(
            len(hot_indices),
            _VALUES_PER_MESSAGE // cold_equations.vectors.shape[1] ** 2,
        ):
            yield _message_batch(
                [solver_id],
                _ROOTS,
                ridge.pack(accumulator.roots(hot_ids[hot_indices[chunk]])),
            )


def _group_by_solver(
    ids: np.ndarray, n_solvers: int
) -> Iterator[tuple[int, np.ndarray]]:
    hashes = (ids.view(np.uint64) * _GOLDEN_RATIO_HASH) >> np.uint64(32)
    return iter_groups(hashes % np.uint64(n_solvers))


def _gram_messages(gram: np.ndarray, n_solvers: int) -> pa.RecordBatch:
    """Build messages that replicate a partial Gram matrix to every solver."""
    return _message_batch(range(n_solvers), _GRAM, ridge.pack([gram]))


def _message_batch(
    solver_ids: Sequence[int], kind: str, payload: bytes
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "solver": np.array(solver_ids, dtype=np.int32),
            "kind": [kind] * len(solver_ids),
            "payload": pa.array([payload] * len(solver_ids), pa.binary()),
        }
    )


def _vector_batch(
    id_column: str, solutions: ridge.Solutions, objective: Objective
) -> pa.RecordBatch:
    ids, n_ratings, factors = solutions
    features = to_lists(objective.rounded(factors))
    return pa.record_batch(
        {id_column: ids, "n_ratings": n_ratings, "features": features}
    )
