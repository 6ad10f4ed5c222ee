"""User segmentation by k-means clustering of factor vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    lit,
    sqrt,
    zip_with,
)

from reelrank.model import FactorModel
from reelrank.operators.joins import lookup_join
from reelrank.operators.matching import VectorTable, find_top_k_matches
from reelrank.sources.scratch import materialize

_SEGMENT_SCHEMA = "user_id bigint, cluster bigint, distance double, top_movie_id bigint"
_MAX_FIT_ATTEMPTS = 20


def cluster_users(
    model: FactorModel, n_segments: int = 20, seed: int = 42
) -> DataFrame:
    """Return each user's ``cluster``, ``distance`` to its centroid, and the centroid's top movie.

    A cluster's id is its smallest user id. There are fewer than ``n_segments`` clusters only if
    there are fewer distinct vectors.
    """
    distinct_vectors = materialize(
        model.users.groupBy("features").agg(
            F.min("user_id").alias("id"), count("*").alias("n")
        )
    )
    vector_table = VectorTable(distinct_vectors, "id")
    if not vector_table.count:
        return vector_table.spark.createDataFrame([], _SEGMENT_SCHEMA)

    users = model.users.select("user_id", "features")
    if min(n_segments, vector_table.count) == 1:
        labeled = users.withColumn("prediction", lit(0))
    else:
        labeled = _fit_kmeans(
            distinct_vectors, min(n_segments, vector_table.count), seed
        ).transform(_with_ml_vector(users))

    mean_vector = array(
        *(expr(f"avg(features[{i}])") for i in range(vector_table.n_factors))
    )
    centroids = materialize(
        labeled.groupBy("prediction").agg(
            F.min("user_id").alias("id"), mean_vector.alias("features")
        )
    )
    top_movies = find_top_k_matches(
        centroids.select("id", "features"), model.catalog, 1
    )
    segments = centroids.join(top_movies, "id", "left").selectExpr(
        "prediction", "id AS cluster", "features AS center", "match_id AS top_movie_id"
    )
    squared_diffs = zip_with("features", "center", lambda x, y: F.pow(x - y, 2))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return lookup_join(labeled, segments, "prediction").select(
        "user_id", "cluster", distance.alias("distance"), "top_movie_id"
    )


def _fit_kmeans(distinct_vectors: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k-means on weighted distinct vectors, retrying if any cluster is empty."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        # Random initialization guarantees k distinct centroids; the default k-means|| does not.
        init_mode = "random" if attempt else "k-means||"
        model = KMeans(
            featuresCol="point",
            weightCol="n",
            k=k,
            seed=seed + attempt,
            initMode=init_mode,
        ).fit(_with_ml_vector(distinct_vectors))
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_FIT_ATTEMPTS} starts"
    )


def _with_ml_vector(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("point", array_to_vector(col("features")))
