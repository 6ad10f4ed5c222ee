"""Intermediate tables stored in the shared folder configured by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import configured
from reelrank.sources.files import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    return f"{_get_current_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created within this context when it exits."""
    with Folder(spark, _get_current_folder(spark)).temporary("scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the query planner
    accurate size statistics.
    """
    return _write_and_reload(
        df, new_scratch_path(df.sparkSession, "table"), compression
    )


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate files.

    Shuffle files are deleted as soon as each step is written, and scratch tables at the end.
    """
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark), configured(spark, _SHUFFLE_CLEANUP_CONF):
        return _write_and_reload(compute(), path)


def _write_and_reload(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _get_run_folder(spark, _get_shared_folder(spark))


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return f"file:{tempfile.gettempdir()}"


@cache
def _get_run_folder(spark: SparkSession, shared_folder: str) -> str:
    return Folder(spark, shared_folder).make_temporary("reelrank")
