"""Shared pytest fixtures for the Spark session and test data."""

import os

import pytest

from reelrank.session import configured, get_session
from reelrank.sources.dataset import Dataset
from reelrank.sources.models import ModelRegistry
from reelrank.sources.store import Store
from tests.helpers import PARTITIONED_PLANS_CONF, SMALL_BLOCKS_CONF
from tests.sample_data import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Results must not depend on the session time zone, so test with an unusual one.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def site_dir():
    """Return the path to the realistic dataset at the smallest scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_site_dir():
    """Return the path to the realistic dataset with 10x the users, for statistical quality tests."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def awkward(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def registry(spark, tmp_path):
    return ModelRegistry(spark, str(tmp_path / "models"))


@pytest.fixture(
    params=[{}, SMALL_BLOCKS_CONF, PARTITIONED_PLANS_CONF],
    ids=["plain", "blocks", "partitioned"],
)
def any_limits(request, spark):
    """Run the test once for each execution plan that the size thresholds can select."""
    with configured(spark, request.param):
        yield
