"""Test that training shuffles ratings and per-movie sums, but not per-user or per-rating vectors."""

import pytest

from reelrank import schemas, settings
from reelrank.jobs import serving
from reelrank.model import TrainingParams
from reelrank.operators.factorization import fit
from reelrank.operators.recommend import recommend_top_k
from reelrank.session import configured
from reelrank.sources.csv import LINKS_CSV, MOVIES_CSV
from tests.helpers import measure_shuffle_bytes

N_USERS, N_MOVIES = 20_000, 6
SINGLE_SWEEP_PARAMS = TrainingParams(n_sweeps=1)
USER_VECTOR_BYTES = 4 * SINGLE_SWEEP_PARAMS.n_factors * N_USERS
BYTES_PER_MOVIE_AND_CORE = 45_000

# The ratings span many blocks, and only the catalog is small enough to be broadcast.
MANY_BLOCKS_CONF = {
    settings.ROWS_PER_TASK: "1000",
    settings.BROADCAST_BYTES: "100000",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def ratings(spark):
    """Return two ratings per user, with unique values so that all fitted vectors are distinct."""
    return spark.range(2 * N_USERS, numPartitions=2).selectExpr(
        "id div 2 + 1 AS user_id",
        f"(id div 2 + id % 2) % {N_MOVIES} + 1 AS movie_id",
        "3 + 2 * sin(id) AS rating",
        "bigint(if(id % 5 = 0, 1700000000, 1600000000)) AS rated_at",
    )


@pytest.fixture
def site(spark, store, ratings):
    with store.commit() as commit:
        commit.replace("ratings", ratings)
        commit.replace(
            "movies", spark.createDataFrame([(1, "One", "Drama")], schemas.MOVIES)
        )
        commit.replace("links", spark.createDataFrame([(1, 11, 111)], schemas.LINKS))
    return store


def _assert_user_vectors_not_shuffled(spark, job, n_fits=1):
    partial_sum_bytes = (
        spark.sparkContext.defaultParallelism * N_MOVIES * BYTES_PER_MOVIE_AND_CORE
    )
    with configured(spark, MANY_BLOCKS_CONF):
        assert (
            0
            < measure_shuffle_bytes(spark, job)
            < n_fits * (partial_sum_bytes + USER_VECTOR_BYTES / 2)
        )


def test_train_and_serve_does_not_shuffle_user_vectors(spark, site, registry):
    requests = spark.createDataFrame([(1, "7", None), (2, "8", None)], schemas.REQUESTS)
    _assert_user_vectors_not_shuffled(
        spark,
        lambda: serving.train_and_serve(
            site, registry, requests, SINGLE_SWEEP_PARAMS
        ).collect(),
    )
