"""Item-item similarity based on movie vectors or on co-occurrence in user likes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    sqrt,
    stack,
    struct,
    when,
    xxhash64,
)

from reelrank import settings
from reelrank.functions.numbers import TIE_DECIMALS, rounded_sort_key
from reelrank.functions.ratings import is_like
from reelrank.functions.vectors import is_nonzero
from reelrank.kernels.arrays import iter_blocks
from reelrank.kernels.graphs import count_co_likes
from reelrank.operators.joins import lookup_join
from reelrank.operators.matching import VectorTable, find_top_k_matches
from reelrank.operators.recommend import LIST_COLUMNS, LIST_LENGTH
from reelrank.operators.sizes import repartition_for_compute
from reelrank.operators.windows import top_k_per_group
from reelrank.schemas import RATING_KEY
from reelrank.sources.scratch import materialize

# A task can count about this many matrix cells for the cost of processing one Spark row.
_CELLS_PER_ROW = 100
# Number of partial sums a task buffers before flushing, per row of its row limit.
_SUMS_PER_ROW = 20


def find_similar_movies(movie_vectors: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each movie's ``k`` nearest neighbors by cosine similarity, ignoring zero vectors."""
    movies = VectorTable(movie_vectors.filter(is_nonzero("features")), "movie_id")
    matches = find_top_k_matches(
        movies.rows, movies, k, neighbors=True, decimals=TIE_DECIMALS
    )
    return matches.toDF("movie_id", "rank", "similar_id", "similarity")


def co_liked(
    ratings: DataFrame, k: int = LIST_LENGTH, min_support: int = 2
) -> DataFrame:
    """Return each movie's ``k`` nearest neighbors by co-occurrence in user likes.

    ``n_both`` counts the users who like both movies and must be at least ``min_support``.
    ``similarity`` divides it by the geometric mean of the two movies' like counts. All users are
    included, regardless of activity level.
    """
    likes = ratings.filter(is_like()).select(*RATING_KEY)
    like_counts = likes.groupBy("movie_id").agg(count("*").alias("n_fans"))
    eligible = materialize(like_counts.filter(col("n_fans") >= min_support))
    n_likes = eligible.agg(F.sum("n_fans")).first()[0] or 0
    pair_counts = _count_co_likes(
        lookup_join(likes, eligible, "movie_id", "left_semi"), n_likes
    )

    symmetric_ids = stack(lit(2), "low", "high", "high", "low").alias(
        "movie_id", "other_id"
    )
    pairs = pair_counts.filter(col("n_both") >= min_support).select(
        symmetric_ids, "n_both"
    )
    pairs = lookup_join(
        lookup_join(pairs, eligible, "movie_id"),
        eligible.toDF("other_id", "n_others"),
        "other_id",
    )
    similarity = col("n_both") / sqrt(col("n_fans").cast("double") * col("n_others"))
    order = [rounded_sort_key(col("similarity")).desc(), "other_id"]
    neighbors = top_k_per_group(
        pairs.withColumn("similarity", similarity), "movie_id", order, k
    )
    return neighbors.select("movie_id", "rank", "other_id", "n_both", "similarity")


def recommend_from_neighbors(
    ratings: DataFrame, neighbors: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend unrated movies, scored by their summed similarity to the user's liked movies."""
    neighbor_lists = materialize(
        neighbors.groupBy("movie_id").agg(
            collect_list(struct("other_id", "similarity")).alias("neighbors")
        )
    )
    rated = ratings.select(*RATING_KEY, is_like().alias("is_liked"))
    # A user has at most one row per movie. If that many rows fit in a task, repartition the
    # ratings by user once to avoid shuffling the much larger set of exploded neighbor rows.
    if rated.select("movie_id").distinct().count() <= settings.rows_per_task(
        rated.sparkSession
    ):
        rated = repartition_for_compute(rated, "user_id")

    # Each rating emits a null-similarity sentinel that excludes the rated movie from the results.
    sentinel = array(
        struct(col("movie_id").alias("other_id"), lit(None).alias("similarity"))
    )
    contributions = coalesce(
        when(col("is_liked"), concat("neighbors", sentinel)), sentinel
    )
    scores = (
        lookup_join(rated, neighbor_lists, "movie_id", "left")
        .select("user_id", inline(contributions).alias("movie_id", "similarity"))
        .groupBy(*RATING_KEY)
        .agg(
            F.sum("similarity").alias("score"),
            bool_or(isnull("similarity")).alias("vetoed"),
        )
        .filter(~col("vetoed"))
    )
    order = [rounded_sort_key(col("score")).desc(), "movie_id"]
    return top_k_per_group(scores, "user_id", order, k).select(*LIST_COLUMNS)


def _count_co_likes(likes: DataFrame, n_likes: int) -> DataFrame:
    """Count co-likes (``n_both``) for each movie pair ``low < high`` that has at least one.

    This is a sparse matrix product. Each task multiplies the likes of one user shard block by
    block and emits only the aggregated counts, so its output is bounded by the catalog size.
    To handle skew, a shard with unusually active users is replicated, and each replica processes
    a slice of the movies.
    """
    spark = likes.sparkSession
    n_shards = min(
        settings.get_task_count(spark, n_likes), settings.get_max_tasks(spark)
    )
    block_size = settings.rows_per_task(spark)
    shard = pmod(xxhash64("user_id"), n_shards).alias("shard")
    shard_costs = (
        likes.groupBy("user_id")
        .count()
        .groupBy(shard)
        .agg(F.sum(F.pow("count", 2) / 2))
    )
    shards, n_cells = (column.to_numpy() for column in shard_costs.toArrow().columns)
    mean_task_cost = n_cells.sum() / settings.get_max_tasks(spark)
    n_slices = np.ceil(
        n_cells / max(block_size * _CELLS_PER_ROW, 2 * mean_task_cost)
    ).astype(np.int64)
    end_offsets = np.cumsum(n_slices)
    task_assignments = spark.createDataFrame(
        pa.table({"shard": shards, "n_slices": n_slices, "last_task": end_offsets - 1})
    )
    replicated_likes = (
        lookup_join(likes.select("*", shard), task_assignments, "shard")
        .withColumn("slice", explode(sequence(lit(0), col("n_slices") - 1)))
        .select(
            *RATING_KEY,
            (pmod(xxhash64("movie_id"), "n_slices") == col("slice")).alias("is_own"),
            (col("last_task") - col("slice")).cast("int").alias("task"),
        )
    )

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            pa.table(list(cells), names=["low", "high", "n_both"])
            for block in iter_blocks(batches, block_size, keep_together="user_id")
            for cells in count_co_likes(
                *(column.to_numpy() for column in block.columns)
            )
        )
        return _sum_pair_counts(partial_counts, block_size * _SUMS_PER_ROW)

    return (
        replicated_likes.repartitionById(int(end_offsets.max(initial=1)), "task")
        .drop("task")
        .sortWithinPartitions("user_id")
        .mapInArrow(count_partition_pairs, "low bigint, high bigint, n_both bigint")
        .groupBy("low", "high")
        .agg(F.sum("n_both").alias("n_both"))
    )


def _sum_pair_counts(
    partial_counts: Iterator[pa.Table], most_held: int
) -> Iterator[pa.RecordBatch]:
    """Sum ``n_both`` per pair, flushing early only if distinct pairs exceed ``most_held``."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        by_pair = pa.concat_tables(tables).group_by(["low", "high"], use_threads=False)
        return by_pair.aggregate([("n_both", "sum")]).rename_columns(
            {"n_both_sum": "n_both"}
        )

    buffer, n_new_rows = [], 0
    for table in partial_counts:
        buffer.append(table)
        n_new_rows += len(table)
        if 2 * n_new_rows > most_held:
            buffer, n_new_rows = [merge_counts(buffer)], 0
            if len(buffer[0]) > most_held:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from merge_counts(buffer).to_batches()
