"""Utilities for small JSON files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def find_files_recursive(
    spark: SparkSession, location: str, name_pattern: str
) -> list[str]:
    """Recursively list matching files in a file, folder or glob location, including hidden ones."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    fs = hadoop_path(location).getFileSystem(spark._jsc.hadoopConfiguration())
    name_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(name_pattern)
    file_paths = []
    while len(fs.globStatus(hadoop_path(location)) or ()):
        matches = fs.globStatus(hadoop_path(location), name_filter) or ()
        file_paths += [
            match.getPath().toString() for match in matches if match.isFile()
        ]
        location += "/*"
    return file_paths


class Folder:
    """A folder on local disk, HDFS or an object store, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(location).toString()

    def child(self, name: str) -> str:
        """Return the full path of an entry in this folder."""
        return f"{self.path}/{name}"

    def contains(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._fs.exists(self._hadoop_path(self.child(name)))

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        with closing(self._fs.open(self._hadoop_path(self.child(name)))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def create_json(self, name: str, value: Any) -> None:
        """Atomically create a JSON file. Never overwrites an existing file."""
        temp_path = self._hadoop_path(self.child(f".draft-{uuid.uuid4().hex}"))
        target_path = self._hadoop_path(self.child(name))
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(json.dumps(value, indent=1).encode())
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.child(name)} was written by someone else")

    def copy_in(self, source: str, name: str) -> str:
        """Copy a file from any file system to a new entry in this folder and return its path."""
        source_path = self._hadoop_path(source)
        target_path = self._hadoop_path(self.child(name))
        with closing(
            source_path.getFileSystem(self._fs.getConf()).open(source_path)
        ) as reader:
            with closing(self._fs.create(target_path, False)) as writer:
                reader.transferTo(writer)
        return self.child(name)

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        path = self.child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._hadoop_path(path))
        self._fs.deleteOnExit(self._hadoop_path(path))
        return path

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield a unique subfolder path and delete it when the context exits."""
        path = self.child(f"{prefix}-{uuid.uuid4().hex}")
        try:
            yield path
        finally:
            self._fs.delete(self._hadoop_path(path), True)


class JsonLog:
    """An append-only log of JSON records, one per file, numbered sequentially from 1."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._last_seen = 0

    def last_number(self) -> int:
        """Return the latest record number, or 0 if the log is empty.

        Uses exponential search to avoid listing a large directory.
        """
        number, stride = self._last_seen, 1
        while stride:
            if self._folder.contains(_record_file_name(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        self._last_seen = number
        return number

    def read(self, number: int) -> Any:
        """Read the record with the given number."""
        if number > self._last_seen and number > self.last_number():
            raise LookupError(f"there is no record {number} in {self._folder.path}")
        return self._folder.read_json(_record_file_name(number))

    def latest(self) -> Any:
        """Return the latest record, or ``None`` if the log is empty."""
        number = self.last_number()
        return self.read(number) if number else None

    def write(self, number: int, record: Any) -> None:
        """Write a record with the given number. Fails if that number already exists."""
        self._folder.create_json(_record_file_name(number), record)

    def append(self, record: Any) -> None:
        """Append a record to the log."""
        self.write(self.last_number() + 1, record)


def _record_file_name(number: int) -> str:
    return f"{number:010d}.json"
