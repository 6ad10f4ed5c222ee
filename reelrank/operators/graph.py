"""Algorithms on the bipartite user-movie graph, where each finite rating is an edge."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
    zeroifnull,
)

from reelrank import settings
from reelrank.functions.ratings import filter_finite_ratings
from reelrank.kernels.arrays import iter_blocks
from reelrank.kernels.graphs import component_roots, find_pruned_movies
from reelrank.model import union_sides
from reelrank.operators.joins import lookup_join
from reelrank.schemas import RATING_KEY
from reelrank.sources.scratch import materialize

# Movies with a degree below this multiple of the minimum are checked for cascading removals.
_FRINGE_FACTOR = 5


def k_core_membership(ratings: DataFrame, min_degree: int = 5) -> DataFrame:
    """Flag users and movies in the k-core, the largest subgraph with all degrees >= ``min_degree``.

    Only the set of pruned movies is carried between iterations; the remaining users are derived
    from it. Each iteration also propagates removals among low-degree movies within each task, so
    a long cascade does not need one iteration per removal.
    """
    edges = filter_finite_ratings(ratings).select(*RATING_KEY)
    remaining_edges, pruned = edges, None
    while True:
        user_degrees = remaining_edges.groupBy("user_id").agg(
            count("*").alias("degree")
        )
        users = materialize(user_degrees.filter(col("degree") >= min_degree))
        active_edges = lookup_join(remaining_edges, users, "user_id")
        movies = materialize(
            active_edges.groupBy("movie_id").agg(count("*").alias("degree"))
        )
        fringe = movies.filter(col("degree") < _FRINGE_FACTOR * min_degree)
        lowest_degree, n_fringe_edges = fringe.agg(
            F.min("degree"), F.sum("degree")
        ).first()
        if lowest_degree is None or lowest_degree >= min_degree:
            break
        newly_pruned = _propagate_removals(
            lookup_join(active_edges, fringe, "movie_id", "left_semi"),
            n_fringe_edges,
            min_degree,
        )
        pruned = materialize(
            newly_pruned if pruned is None else pruned.union(newly_pruned)
        )
        remaining_edges = lookup_join(edges, pruned, "movie_id", "left_anti")

    user_rows, movie_rows = (
        edges.groupBy(key)
        .agg(count("*").alias("n_ratings"))
        .join(core_nodes, key, "left")
        for key, core_nodes in (("user_id", users), ("movie_id", movies))
    )
    return union_sides(user_rows, movie_rows).select(
        "side",
        "id",
        "n_ratings",
        col("degree").isNotNull().alias("in_core"),
        zeroifnull("degree").alias("n_core_ratings"),
    )


def _propagate_removals(edges: DataFrame, n_edges: int, min_degree: int) -> DataFrame:
    """Return the movies pruned by cascading low-degree removals locally within each task."""
    block_size = settings.rows_per_task(edges.sparkSession)

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, 2 * block_size, keep_together="movie_id"):
            columns = (
                block[name].to_numpy() for name in ("user_id", "movie_id", "degree")
            )
            yield pa.record_batch(
                {"movie_id": find_pruned_movies(*columns, min_degree)}
            )

    return (
        edges.repartitionByRange(math.ceil(n_edges / block_size), "movie_id")
        .sortWithinPartitions("movie_id")
        .mapInArrow(prune_partition, "movie_id bigint")
    )


def connected_components(ratings: DataFrame) -> DataFrame:
    """Label each user and movie with its ``component`` (smallest user id) and component size.

    The graph is first reduced to movies only. Linking each of a user's movies to the one with the
    smallest id preserves connectivity without the user nodes.
    """
    edges = filter_finite_ratings(ratings).select(*RATING_KEY)
    min_movies = materialize(
        edges.groupBy("user_id").agg(F.min("movie_id").alias("node"))
    )
    movie_edges = lookup_join(edges, min_movies, "user_id").select(
        col("movie_id").alias("other"), "node"
    )
    roots = connected_roots(_sparsify_links(movie_edges))

    users = lookup_join(min_movies, roots, "node").select("user_id", "root")
    members = union_sides(users, roots.select(col("node").alias("movie_id"), "root"))
    is_user = col("side") == "user"
    component_sizes = members.groupBy("root").agg(
        F.min(when(is_user, col("id"))).alias("component"),
        count_if(is_user).alias("n_users"),
        count_if(~is_user).alias("n_movies"),
    )
    return lookup_join(members, component_sizes, "root").drop("root")


def connected_roots(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Map each ``node`` in the (``node``, ``other``) edge list to its component's unique ``root``.

    Until the edges fit in one task, each node is merged into the node with the lowest hash among
    itself and its neighbors. This shrinks any graph, even a long path, by a constant factor in
    expectation (randomized contraction, Boegeholz et al., 2020).
    """
    edges = materialize(edges.distinct())
    is_self_loop = col("node") == col("other")
    if edges.filter(~is_self_loop).count() <= settings.rows_per_task(
        edges.sparkSession
    ):
        star_edges = _sparsify_links(
            edges.filter(~is_self_loop).repartition(1)
        ).unionByName(edges.filter(is_self_loop))
        return materialize(star_edges.groupBy("node").agg(F.min("other").alias("root")))

    endpoints = array("node", "other")
    node_mapping = materialize(
        edges.select(explode(endpoints).alias("end"), endpoints.alias("ends"))
        .select("end", explode("ends").alias("near"))
        .groupBy(col("end").alias("node"))
        .agg(min_by("near", xxhash64("near", lit(depth))).alias("head"))
    )
    contracted = lookup_join(edges, node_mapping, "node")
    contracted = lookup_join(contracted, node_mapping.toDF("other", "tail"), "other")
    roots = connected_roots(
        contracted.selectExpr("head AS node", "tail AS other"), depth + 1
    )
    return materialize(
        lookup_join(node_mapping, roots.toDF("head", "root"), "head").drop("head")
    )


def _sparsify_links(edges: DataFrame) -> DataFrame:
    """Reduce each block to one edge per node, to the smallest node in its local component."""
    block_size = settings.rows_per_task(edges.sparkSession)

    def build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, block_size):
            star_edges = component_roots(
                block["node"].to_numpy(), block["other"].to_numpy()
            )
            yield pa.record_batch(list(star_edges), names=["node", "other"])

    return edges.mapInArrow(build_star_edges, "node bigint, other bigint")
