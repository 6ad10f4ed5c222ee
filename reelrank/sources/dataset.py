"""Access to a folder of input tables stored as ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank import schemas
from reelrank.model import FactorModel
from reelrank.operators.matching import VectorTable
from reelrank.sources.files import Folder
from reelrank.sources.models import ModelRegistry
from reelrank.sources.scratch import new_scratch_path
from reelrank.sources.store import ParquetFiles, Store

TABLE_SCHEMAS = {
    "ratings": schemas.RATINGS,
    "movies": schemas.MOVIES,
    "links": schemas.LINKS,
    "user_factors": schemas.USER_FACTORS,
    "movie_factors": schemas.MOVIE_FACTORS,
    "rating_lines": schemas.LINES,
    "movie_lines": schemas.LINES,
    "link_lines": schemas.LINES,
    "submissions": schemas.SUBMISSIONS,
    "requests": schemas.REQUESTS,
}


class Dataset:
    """Read-only access to the input tables, for example ``Dataset(spark, path)["ratings"]``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)

    def __getitem__(self, table: str) -> DataFrame:
        return self.files(table).rows

    def files(self, table: str) -> ParquetFiles:
        """Return a table's Parquet path and DataFrame."""
        path = self._folder.child(f"{table}.parquet")
        return ParquetFiles(
            path, self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
        )

    def saved_model(self) -> FactorModel:
        """Load the model stored in ``user_factors`` and ``movie_factors``."""
        return FactorModel(self["user_factors"], self["movie_factors"])

    def catalog(self) -> VectorTable:
        """Load only the saved model's movie vectors."""
        return VectorTable(self["movie_factors"], "movie_id")

    def working_copy(self, *tables: str) -> Store:
        """Create a writable scratch store initialized with the given tables.

        A store never modifies files in place, so this is a zero-copy clone of the dataset's tables.
        """
        store = Store(self.spark, new_scratch_path(self.spark, "store"))
        with store.commit() as commit:
            for table in tables:
                commit.replace(table, self.files(table))
        return store

    def empty_registry(self) -> ModelRegistry:
        """Create an empty scratch model registry."""
        return ModelRegistry(self.spark, new_scratch_path(self.spark, "models"))

    def working_registry(self) -> ModelRegistry:
        """Create a scratch registry with the saved model as its first and current version."""
        registry = self.empty_registry()
        registry.register(self.files("user_factors"), self.files("movie_factors"))
        return registry
