"""A file-based model registry that stores numbered versions and tracks the current one."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelrank.model import FactorModel
from reelrank.session import map_concurrently
from reelrank.sources.store import ParquetFiles, Store

USERS_TABLE = "user_factors"
MOVIES_TABLE = "movie_factors"

# Vectors lack the repeated sequences Snappy needs, but Zstandard compresses signs and exponents.
_COMPRESSION = "zstd"

# Validates a persisted model. Returns whether to promote it and metadata to add to its details.
PromotionCheck = Callable[[FactorModel], tuple[bool, dict[str, Any]]]


@dataclass(frozen=True)
class SavedModel:
    """A model version loaded from the registry, with its saved metadata in ``details``."""

    version: int
    model: FactorModel
    details: dict[str, Any]


class ModelRegistry:
    """A registry of versioned models stored under ``path``.

    A version is committed only after both factor tables are written, so a partial save is never
    loaded and the previous model remains current. Older versions can still be loaded.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = Store(spark, path)
        self._last_loaded: SavedModel | None = None
        self.path = self._store.path

    def save(
        self,
        model: FactorModel,
        make_current: bool | PromotionCheck = True,
        **details: Any,
    ) -> SavedModel:
        """Save a model as a new version, along with JSON-serializable ``details``."""
        return self.register(model.users, model.movies, make_current, **details)

    def register(
        self,
        users: DataFrame | ParquetFiles,
        movies: DataFrame | ParquetFiles,
        make_current: bool | PromotionCheck = True,
        **details: Any,
    ) -> SavedModel:
        """Like :meth:`save`, but reference existing Parquet files in place without copying."""
        factor_tables = {USERS_TABLE: users, MOVIES_TABLE: movies}

        def stage_table(name: str) -> None:
            data = factor_tables[name]
            files = (
                data
                if isinstance(data, ParquetFiles)
                else commit.write(data, _COMPRESSION)
            )
            commit.replace(name, files)

        with self._store.commit() as commit:
            map_concurrently(commit.spark, stage_table, factor_tables)
            if callable(make_current):
                make_current, metadata = make_current(
                    FactorModel(*map(commit.read, factor_tables))
                )
                details |= metadata
            if "n_accepted" in details:
                commit.notes["n_accepted"] = details["n_accepted"]
            commit.notes["details"] = details
            commit.notes["saved"] = commit.version
            if make_current:
                commit.notes["current"] = commit.version
        return self.load(commit.version)

    def promote(self, version: int) -> None:
        """Set the current version, either to promote a candidate or to roll back."""
        self.load(version)
        with self._store.commit() as commit:
            commit.notes["current"] = version

    def current(self) -> SavedModel | None:
        """Return the current model, or ``None`` if none has been published."""
        version = self._store.snapshot().notes.get("current")
        return self.load(version) if version else None

    def accepted_at_last_refit(self) -> int:
        """Return the last saved ``n_accepted``, regardless of which version is current."""
        return self._store.snapshot().notes.get("n_accepted", 0)

    def require_current(self) -> SavedModel:
        """Return the current model, or raise ``LookupError`` if none has been published."""
        current = self.current()
        if current is None:
            raise LookupError(f"no model has been published in {self.path}")
        return current

    def load(self, version: int) -> SavedModel:
        """Load a model version. Consecutive loads of a version reuse its broadcast vectors."""
        saved = self._last_loaded
        if saved is None or saved.version != version:
            snapshot = self._store.snapshot(version)
            if snapshot.notes.get("saved") != version:
                raise LookupError(f"there is no model version {version} in {self.path}")
            model = FactorModel(snapshot.read(USERS_TABLE), snapshot.read(MOVIES_TABLE))
            saved = self._last_loaded = SavedModel(
                version, model, snapshot.notes["details"]
            )
        return saved
