"""Top-k searches that prune most comparisons. Scores are exact; only the candidate set is reduced.

Each search uses the same algorithm at any scale, and memory settings do not affect its results.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    min_by,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from reelrank.functions.vectors import is_nonzero
from reelrank.kernels.arrays import to_lists, to_matrix
from reelrank.kernels.ranking import Candidates
from reelrank.model import FactorModel
from reelrank.operators.joins import lookup_join
from reelrank.operators.matching import (
    MATCH_SCHEMA,
    VectorTable,
    find_top_k_matches,
    build_match_table,
    merge_matches,
    map_block_pairs,
)
from reelrank.operators.recommend import LIST_COLUMNS, LIST_LENGTH, to_query_vectors
from reelrank.operators.regions import find_top_k_in_cells
from reelrank.operators.windows import top_k_per_group
from reelrank.sources.scratch import materialize

_HASH_RANGE = 1 << 40
_SAMPLES_PER_CELL = 100
_N_REFINEMENTS = 2
_N_CALIBRATION_QUERIES = 1_000
_CENTROID_RECALL = 0.99
_INITIAL_PROBES = 32
_CELLS_PER_REGION = 256
# Centroids that fit in this many cells are not indexed: a search would probe most cells anyway.
_FEW_CELLS = 16
# Unit vectors are summed in fixed point so that centroids do not depend on summation order.
_FIXED_POINT_SCALE = 1 << 20


def recommend_with_norm_pruning(model: FactorModel, k: int = LIST_LENGTH) -> DataFrame:
    """Return the top ``k`` movies per user, pruning movies whose norm is too small to qualify.

    A score is bounded by the product of the two vector norms (Teflioudi et al., 2015). Every movie
    remains a candidate for every user, and a higher-scoring movie is never pruned.
    """

    def rank_block(block: pa.Table, movies: Candidates) -> pa.Table:
        rows, positions, scores = movies.best_by_length(to_matrix(block["features"]), k)
        return build_match_table(
            block["id"].to_numpy(), rows, movies.ids[positions], scores
        )

    matches = map_block_pairs(
        to_query_vectors(model.users), model.catalog, rank_block, MATCH_SCHEMA
    )
    merged = matches if model.catalog.fits_in_memory else merge_matches(matches, k)
    return merged.toDF(*LIST_COLUMNS)


def find_similar_users(
    user_vectors: DataFrame,
    k: int = LIST_LENGTH,
    recall: float = 0.93,
    cell_size: int = 2_000,
) -> DataFrame:
    """Find each user's approximate ``k`` nearest neighbors by cosine similarity.

    Uses an inverted file (IVF) index (Jegou et al., 2011): each user is assigned to the nearest
    centroid and probes the cells of the few nearest ones. There is one centroid per ``cell_size``
    users, and centroids are indexed recursively, so the index gains levels as it grows. The number
    of probes needed to reach ``recall`` is calibrated on the exact neighbors of a query sample.
    Self-matches and all-zero vectors are excluded.
    """
    if not 0 < recall <= 1:
        raise ValueError(f"recall must be above 0 and at most 1, not {recall}")
    users = VectorTable(user_vectors.filter(is_nonzero("features")), "user_id").rows
    # Among users with identical vectors, only the first k + 1 can appear in any top-k result.
    hashed_users = users.withColumn("taste", xxhash64("features"))
    capped_users = top_k_per_group(hashed_users, "taste", ["id"], k + 1)
    candidates = VectorTable(materialize(capped_users), "id", may_broadcast=False)
    matches = _search_index(users, candidates, k, recall, cell_size, neighbors=True)
    return matches.toDF("user_id", "rank", "similar_id", "similarity")


def _search_index(
    queries: DataFrame,
    candidates: VectorTable,
    k: int,
    recall: float,
    cell_size: int,
    neighbors: bool = False,
) -> DataFrame:
    """Build and search one index level. The top level is a single cell, searched exhaustively."""
    n_cells = math.ceil(candidates.count / max(cell_size, 2 * (k + 1)))
    if n_cells <= 1:
        return find_top_k_matches(queries, candidates, k, neighbors=neighbors)

    sample = materialize(
        _sample(candidates.rows, _SAMPLES_PER_CELL * n_cells / candidates.count)
    )
    centroids = _fit_centroids(sample, n_cells, cell_size)
    if n_cells > _CELLS_PER_REGION:
        regions = _fit_centroids(
            centroids, math.ceil(n_cells / _CELLS_PER_REGION), cell_size
        )
        cell_id = (col("group") * n_cells + col("id")).alias("id")
        centroids = materialize(
            _assign_to_centroids(centroids, regions, cell_size).select(
                cell_id, "features"
            )
        )

    # Drop cells with k or fewer vectors and reassign those vectors to the nearest remaining cell.
    assignments = materialize(
        _assign_to_centroids(candidates.rows, centroids, cell_size)
    )
    valid_cells = materialize(
        assignments.groupBy("group").count().filter(col("count") > k).drop("count")
    )
    centroids = materialize(centroids.join(valid_cells.toDF("id"), "id", "left_semi"))
    assigned, to_reassign = (
        lookup_join(assignments, valid_cells, "group", how)
        for how in ("left_semi", "left_anti")
    )
    if not to_reassign.isEmpty():
        assignments = materialize(
            assigned.unionByName(
                _assign_to_centroids(to_reassign, centroids, cell_size)
            )
        )

    query_sample = materialize(
        _sample(
            queries, _N_CALIBRATION_QUERIES / max(queries.count(), 1), purpose="pilots"
        )
    )
    ground_truth = find_top_k_matches(query_sample, candidates, k, neighbors=neighbors)
    neighbor_cells = ground_truth.join(
        assignments.selectExpr("id AS match_id", "group"), "match_id"
    )
    n_probes = _estimate_n_probes(
        query_sample,
        materialize(neighbor_cells.select("id", "group")),
        centroids,
        recall,
    )
    probes = materialize(_with_nearest_cells(queries, centroids, n_probes, cell_size))
    cells = VectorTable(assignments, "id", may_broadcast=False)
    return find_top_k_in_cells(probes, cells, n_cells, k, neighbors)


def _fit_centroids(vectors: DataFrame, n_centroids: int, cell_size: int) -> DataFrame:
    """Fit unit-norm centroids, with ids below ``n_centroids``, using spherical k-means."""
    seed_groups = vectors.groupBy(pmod(xxhash64("id"), n_centroids).alias("group"))
    centroids = _mean_directions(
        seed_groups.agg(min_by("features", xxhash64("id")).alias("features"))
    )
    for _ in range(_N_REFINEMENTS):
        centroids = _mean_directions(
            _assign_to_centroids(vectors, centroids, cell_size)
        )
    return centroids


def _assign_to_centroids(
    vectors: DataFrame, centroids: DataFrame, cell_size: int
) -> DataFrame:
    """Return each row's ``id`` and ``features``, with its nearest centroid as ``group``."""
    nearest = _with_nearest_cells(vectors, centroids, 1, cell_size)
    return nearest.selectExpr("id", "features", "cells[0] AS group")


def _with_nearest_cells(
    vectors: DataFrame, centroids: DataFrame, n_nearest: int, cell_size: int
) -> DataFrame:
    """Return each row's ``id`` and ``features``, with its nearest centroids in order as ``cells``."""
    vectors = vectors.select("id", "features")
    centroid_table = VectorTable(centroids, "id")

    def add_cells(block: pa.Table, candidates: Candidates) -> pa.Table:
        _, positions, _ = candidates.best(to_matrix(block["features"]), n_nearest)
        cells = candidates.ids[positions].reshape(block.num_rows, -1)
        return block.append_column("cells", to_lists(cells))

    if centroid_table.count > _FEW_CELLS * cell_size:
        nearest = _search_index(
            vectors, centroid_table, n_nearest, _CENTROID_RECALL, cell_size
        )
    elif centroid_table.fits_in_memory:
        schema = f"id bigint, features {dict(vectors.dtypes)['features']}, cells array<bigint>"
        return map_block_pairs(vectors, centroid_table, add_cells, schema)
    else:
        nearest = find_top_k_matches(vectors, centroid_table, n_nearest)
    cells = sort_array(collect_list(struct("rank", "match_id")))["match_id"]
    return vectors.join(nearest.groupBy("id").agg(cells.alias("cells")), "id")


def _mean_directions(vectors: DataFrame) -> DataFrame:
    """Return the mean direction of each ``group`` as a unit vector, with the group as ``id``."""
    sums = (
        vectors.select(
            "group", posexplode(_normalize(col("features"))).alias("place", "value")
        )
        .groupBy("group", "place")
        .agg(
            F.sum(F.round(col("value") * _FIXED_POINT_SCALE).cast("bigint")).alias(
                "total"
            )
        )
        .groupBy(col("group").alias("id"))
        .agg(
            sort_array(collect_list(struct("place", "total")))["total"].alias(
                "features"
            )
        )
    )
    return materialize(sums.withColumn("features", _normalize(col("features"))))


def _normalize(vector: Column) -> Column:
    return aggregate(
        vector,
        lit(0.0),
        lambda acc, x: acc + F.pow(x, 2),
        lambda acc: transform(vector, lambda x: zeroifnull(try_divide(x, sqrt(acc)))),
    )


def _estimate_n_probes(
    queries: DataFrame, neighbor_cells: DataFrame, centroids: DataFrame, recall: float
) -> int:
    """Return the number of nearest cells to probe to reach ``recall`` on the calibration queries."""
    centroid_table = VectorTable(centroids, "id")
    n_required = recall * neighbor_cells.count()
    max_probes = _INITIAL_PROBES
    while n_required:
        nearest = find_top_k_matches(
            queries, centroid_table, max_probes
        ).withColumnRenamed("match_id", "group")
        counts_by_rank = (
            neighbor_cells.join(nearest, ["id", "group"]).groupBy("rank").count()
        )
        n_found = 0
        for rank, count in sorted(counts_by_rank.collect()):
            n_found += count
            if n_found >= n_required:
                return rank
        max_probes *= 8
    return 1


def _sample(df: DataFrame, fraction: float, purpose: str = "sample") -> DataFrame:
    """Deterministically sample about ``fraction`` of the rows by hashing ``id`` with ``purpose``."""
    sample_hash = pmod(xxhash64("id", lit(purpose)), _HASH_RANGE)
    return df.filter(sample_hash < fraction * _HASH_RANGE)
