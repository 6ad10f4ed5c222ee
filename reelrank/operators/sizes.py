"""Helpers for estimating and measuring DataFrame sizes and inspecting query plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, get, lit, octet_length, struct, zeroifnull
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from reelrank import settings

# Approximate size of one rating in Parquet, used to derive a task count from a size in bytes.
_BYTES_PER_ROW = 10
_WORD_BYTES = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the compressed size of the input files."""
    return _get_optimized_plan(df).stats().sizeInBytes()


def measure_size_bytes(df: DataFrame) -> int:
    """Compute the in-memory size of ``df`` by scanning its rows."""
    return (
        df.agg(F.sum(_WORD_BYTES + _bytes_of(struct("*"), df.schema))).first()[0] or 0
    )


def has_fixed_width(df: DataFrame) -> bool:
    """Return whether all columns have fixed-width types."""
    variable_width_types = StringType | BinaryType | ArrayType | StructType
    return not any(
        isinstance(field.dataType, variable_width_types) for field in df.schema
    )


def is_scan(df: DataFrame) -> bool:
    """Return whether ``df`` only scans, projects and filters, making it cheap to recompute."""
    plan = _get_optimized_plan(df)
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.children().isEmpty()


def get_parquet_location(df: DataFrame) -> str | None:
    """Return the path if ``df`` is a plain read of a single unpartitioned Parquet location."""
    plan = df._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    relation = plan.relation()
    root_paths = relation.location().rootPaths()
    has_options = relation.options().size() > relation.options().contains("path")
    if root_paths.size() != 1 or has_options or relation.partitionSchema().nonEmpty():
        return None
    return root_paths.head().toString()


def is_parallel_scan(df: DataFrame) -> bool:
    """Return whether ``df`` reads at least one Parquet file per core, without a shuffle."""
    plan = _get_optimized_plan(df)
    while plan.nodeName() in ("Project", "Filter") or _is_broadcast_join(plan):
        plan = plan.children().head()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return False
    return len(plan.relation().inputFiles()) >= settings.get_core_count(df.sparkSession)


def repartition_for_compute(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` for compute-heavy work that costs far more than the shuffle.

    By default Spark sizes partitions by bytes, which gives such work too few tasks. Here even a
    modest input uses all cores, and a large one uses all shuffle partitions.
    """
    spark = df.sparkSession
    scans = _get_optimized_plan(df).collectLeaves()
    n_bytes = sum(scans.apply(i).stats().sizeInBytes() for i in range(scans.size()))
    n_tasks = min(
        settings.get_task_count(spark, n_bytes // _BYTES_PER_ROW),
        settings.get_max_tasks(spark),
    )
    return df.repartition(n_tasks, key)


def _bytes_of(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        payload_bytes = sum(
            _bytes_of(value[field.name], field.dataType) for field in data_type
        )
        return zeroifnull(payload_bytes)
    if isinstance(data_type, ArrayType):
        payload_bytes = array_size(value) * _bytes_of(
            get(value, 0), data_type.elementType
        )
        return _WORD_BYTES + zeroifnull(payload_bytes)
    if isinstance(data_type, StringType | BinaryType):
        return _WORD_BYTES + zeroifnull(octet_length(value))
    return lit(_WORD_BYTES)


def _is_broadcast_join(plan) -> bool:
    return (
        plan.nodeName() == "Join" and "broadcast" in plan.hint().rightHint().toString()
    )


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()
