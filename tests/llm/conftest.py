"""Shared fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def documents(site_dir):
    """Return the rows of the small sample corpus as dicts."""
    return pq.read_table(f"{site_dir}/documents.parquet").to_pylist()
