"""Size thresholds for choosing between in-memory and fully partitioned execution plans.

Each threshold is a Spark setting that can be tuned per cluster with ``--conf``. Thresholds affect
how a result is computed, never the result itself.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.reelrank.rowsPerTask"
BROADCAST_BYTES = "spark.reelrank.broadcastBytes"
MATRIX_VALUES = "spark.reelrank.matrixValues"

_MIN_ROWS_PER_TASK = 15_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows a task should hold in memory or receive for a single key."""
    return int(spark.conf.get(ROWS_PER_TASK, "500000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast lookup table, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def get_max_matrix_values(spark: SparkSession) -> int:
    """Return the maximum element count of a matrix that is broadcast or held by one task."""
    return int(spark.conf.get(MATRIX_VALUES, "8000000"))


def get_core_count(spark: SparkSession, core_share: float = 1.0) -> int:
    """Return the number of cores in the given fraction of the cluster, rounded up."""
    return math.ceil(core_share * spark.sparkContext.defaultParallelism)


def get_task_count(spark: SparkSession, n_rows: int, core_share: float = 1.0) -> int:
    """Return a task count that bounds rows per task and uses every core if ``n_rows`` warrants it.

    A job running concurrently with others uses only its ``core_share``, with fewer, larger tasks.
    """
    min_tasks = math.ceil(n_rows / rows_per_task(spark))
    n_cores = get_core_count(spark, core_share)
    full_wave_tasks = math.ceil(min_tasks / n_cores) * n_cores
    return max(min_tasks, min(full_wave_tasks, n_rows // _MIN_ROWS_PER_TASK), 1)


def get_max_tasks(spark: SparkSession) -> int:
    """Return the maximum useful task count for work that streams rows in bounded memory."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, spark.sparkContext.defaultParallelism)
