"""Test helpers for comparing results, running reference SQL, and forcing large-scale plans."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from contextlib import suppress
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from reelrank import settings
from tests.sample_data import COLUMNS

# Thresholds low enough that a few hundred rows exercise every non-broadcast code path.
PARTITIONED_PLANS_CONF = {
    settings.ROWS_PER_TASK: "40",
    settings.BROADCAST_BYTES: "0",
    settings.MATRIX_VALUES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}

# The catalog is still broadcast, but each task processes its rows in many small batches.
SMALL_BLOCKS_CONF = {
    settings.ROWS_PER_TASK: "40",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows it read from files and caches."""
    return _sum_stage_metric(spark, action, "inputRecords")


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of shuffle bytes it wrote."""
    return _sum_stage_metric(spark, action, "shuffleWriteBytes")


def _sum_stage_metric(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> int:
    context = spark._jsc.sc()

    def run_marker_stage() -> int:
        spark.range(1).collect()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().jobsList(None).head().stageIds().head()

    start_stage_id, total = run_marker_stage(), 0
    action()
    for stage_id in range(start_stage_id, run_marker_stage()):
        # A skipped stage may already have been evicted from the status store.
        with suppress(Py4JJavaError):
            total += getattr(context.statusStore().lastStageAttempt(stage_id), metric)()
    return total


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET temp_directory = ''")
        for table in COLUMNS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps normalized to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted((tuple(map(_normalize_value, row)) for row in result), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, ignoring order; floats may differ by ``tolerance``."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the result has the same columns and rows as the SQL statement's output."""
    expected = run_sql(statement, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value.tolist() if hasattr(value, "tolist") else value


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        value for value in row if not isinstance(value, float | list | None)
    ]
    rounded_floats = [f"{value:.6g}" for value in row if isinstance(value, float)]
    return [value is None for value in row], exact_values, rounded_floats


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
