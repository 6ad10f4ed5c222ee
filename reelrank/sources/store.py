"""A Parquet table store with atomic multi-table commits.

Spark's ``overwrite`` mode deletes a table before writing the new one, and ``append`` exposes
partial output if the job fails. Here every write goes to a new folder, and a small JSON commit
record, written last, lists the folders in each table. Readers see the previous snapshot until that
record exists, so a job can fail at any point and be safely rerun. Nothing is overwritten or
deleted.

A store supports a single writer and any number of concurrent readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from reelrank.session import map_concurrently
from reelrank.sources.files import Folder, JsonLog

# Compact this many small writes into one so streaming jobs don't accumulate small files.
MERGE_AFTER = 16

_MANAGED_DATA_PREFIX = "data/"


@dataclass(frozen=True)
class ParquetFiles:
    """Existing Parquet files that can be added to a table without copying."""

    path: str
    rows: DataFrame

    def select(self, *columns: str) -> ParquetFiles:
        """Return the same files projected to the given columns."""
        return ParquetFiles(self.path, self.rows.select(*columns))


@dataclass
class _Table:
    """Table metadata. ``folders`` maps each data folder, oldest first, to its number of writes."""

    schema: dict[str, Any]
    folders: dict[str, int] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)


class Snapshot:
    """A store's tables and job metadata (``notes``) as of a given commit."""

    def __init__(
        self, spark: SparkSession, root: str, version: int, record: dict
    ) -> None:
        self.spark = spark
        self.version = version
        self.notes: dict[str, Any] = record.get("notes", {})
        self._root = root
        self._tables = {
            name: _Table(**table) for name, table in record.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, or_empty: str | None = None) -> DataFrame:
        """Read a table.

        If it is missing, return an empty DataFrame with the schema given in ``or_empty``, or
        raise ``LookupError`` if no schema is given.
        """
        if name in self._tables:
            table = self._tables[name]
            return self._read(table, list(table.folders))
        if or_empty is None:
            raise LookupError(f"the store at {self._root} has no table {name!r}")
        return self.spark.createDataFrame([], or_empty).limit(0)

    def _read(self, table: _Table, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(table.schema))
        paths = [
            f"{self._root}/{f}" if f.startswith(_MANAGED_DATA_PREFIX) else f
            for f in folders
        ]
        if not table.key or len(paths) == 1:
            return reader.parquet(*paths)
        base_df, *delta_dfs = (reader.parquet(path) for path in paths)
        return _apply_upserts(base_df, delta_dfs, table.key)


class Commit(Snapshot):
    """An open transaction. It reads its own writes, which others cannot see until it commits."""

    def write(self, df: DataFrame, compression: str | None = None) -> ParquetFiles:
        """Write ``df`` to the store as Parquet files that one or more tables can reference."""
        path = (
            f"{self._root}/{_MANAGED_DATA_PREFIX}{self.version:010d}-{uuid.uuid4().hex}"
        )
        df.write.parquet(path, compression=compression)
        return ParquetFiles(path, self.spark.read.schema(df.schema).parquet(path))

    def write_all(self, *dfs: DataFrame) -> list[ParquetFiles]:
        """Write independent DataFrames concurrently using :meth:`write`."""
        return map_concurrently(self.spark, self.write, dfs)

    def replace(self, name: str, data: DataFrame | ParquetFiles) -> DataFrame:
        """Replace the table's contents with ``data`` and return the written rows."""
        self._tables[name] = _Table(_to_dataframe(data).schema.jsonValue())
        return self.append(name, data)

    def append(self, name: str, data: DataFrame | ParquetFiles) -> DataFrame:
        """Append ``data``, cast to the table schema by column name, and return the written rows."""
        table = self._tables.setdefault(
            name, _Table(_to_dataframe(data).schema.jsonValue())
        )
        files = self._conform(data, StructType.fromJson(table.schema))
        table.folders[files.path.removeprefix(f"{self._root}/")] = 1
        self._merge_small_writes(table)
        return files.rows

    def upsert(
        self, name: str, data: DataFrame | ParquetFiles, key: Sequence[str]
    ) -> DataFrame:
        """Upsert ``data``, replacing all existing rows with a matching key.

        Uses merge-on-read: only new rows are written, and reads filter out superseded rows.
        """
        table = self._tables.setdefault(
            name, _Table(_to_dataframe(data).schema.jsonValue())
        )
        if table.key and table.key != list(key):
            raise ValueError(
                f"table {name!r} is keyed by {table.key}, not by {list(key)}"
            )
        table.key = list(key)
        return self.append(name, data)

    def _conform(
        self, data: DataFrame | ParquetFiles, schema: StructType
    ) -> ParquetFiles:
        df = _to_dataframe(data)
        if df.schema.simpleString() != schema.simpleString():
            columns = (
                col(column.name).cast(column.dataType.simpleString())
                for column in schema
            )
            return self.write(df.select(*columns))
        return data if isinstance(data, ParquetFiles) else self.write(df)

    def _merge_small_writes(self, table: _Table) -> None:
        """Compact recent folders with equal write counts, skipping the oldest (largest) folder."""
        while len(table.folders) > MERGE_AFTER:
            recent_folders = list(table.folders)[-MERGE_AFTER:]
            if table.folders[recent_folders[0]] != table.folders[recent_folders[-1]]:
                return
            compacted = self.write(self._read(table, recent_folders))
            n_writes = sum(table.folders.pop(folder) for folder in recent_folders)
            table.folders[compacted.path.removeprefix(f"{self._root}/")] = n_writes

    def record(self) -> dict:
        """Build the commit log record for these changes."""
        tables = {name: asdict(table) for name, table in self._tables.items()}
        return {"notes": self.notes, "tables": tables}


class Store:
    """A transactional table store rooted at ``path``, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = Folder(spark, path).path
        self._log = JsonLog(spark, f"{self.path}/commits")

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot at ``version`` (default: latest), isolated from later commits."""
        version = self._log.last_number() if version is None else version
        return Snapshot(self.spark, self.path, version, self._record(version))

    def read(self, name: str, or_empty: str | None = None) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(name, or_empty)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Open a transaction and commit it atomically if the context exits without an error."""
        parent_version = self._log.last_number()
        commit = Commit(
            self.spark, self.path, parent_version + 1, self._record(parent_version)
        )
        yield commit
        self._log.write(commit.version, commit.record())

    def compact(self, name: str, order_by: Sequence[str] = ()) -> None:
        """Compact a table into a single folder so reads no longer need to merge upserts."""
        with self.commit() as commit:
            df = commit.read(name)
            commit.replace(name, df.orderBy(*order_by) if order_by else df)

    def _record(self, version: int) -> dict:
        return self._log.read(version) if version else {}


def _to_dataframe(data: DataFrame | ParquetFiles) -> DataFrame:
    return data.rows if isinstance(data, ParquetFiles) else data


def _apply_upserts(
    base_df: DataFrame, delta_dfs: list[DataFrame], key: list[str]
) -> DataFrame:
    """Return the rows from the latest write of each key. Only the deltas are sorted."""
    versioned_dfs = (
        df.withColumn("_write", lit(index)) for index, df in enumerate(delta_dfs)
    )
    updates_df = reduce(DataFrame.unionByName, versioned_dfs)
    write_rank = rank().over(Window.partitionBy(*key).orderBy(desc("_write")))
    latest_df = (
        updates_df.withColumn("_age", write_rank)
        .filter("_age = 1")
        .select(*base_df.columns)
    )
    return latest_df.unionByName(base_df.join(updates_df, key, "left_anti"))
