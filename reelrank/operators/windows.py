"""Window computations that avoid shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from reelrank.operators.joins import lookup_join
from reelrank.sources.scratch import materialize

Order = Sequence[Column | str]


def top_k_per_group(df: DataFrame, group_col: str, order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit within each input partition before the shuffle, so a task receives at
    most ``k`` rows per group from each partition.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def with_running_sums(
    df: DataFrame, order: Order, by: Sequence[str] = (), **values: Column
) -> DataFrame:
    """Add the running sum of each value, including the current row, within each ``by`` group.

    The values must not be null, and ``order`` must be unique within a group.
    """
    return _with_running_aggregates(
        df,
        order,
        by,
        values,
        F.sum,
        lambda local_sum, offset: local_sum + zeroifnull(offset),
    )


def with_running_maxima(
    df: DataFrame, order: Order, by: Sequence[str] = (), **values: Column
) -> DataFrame:
    """Like :func:`with_running_sums`, but add the running maximum, ignoring nulls."""
    return _with_running_aggregates(df, order, by, values, F.max, greatest)


def _with_running_aggregates(
    df: DataFrame,
    order: Order,
    by: Sequence[str],
    values: dict[str, Column],
    aggregate: Callable[[Column | str], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute running aggregates per range partition, then merge in those of preceding partitions.

    Range boundaries are sampled, so the partitions are materialized to keep both passes consistent.
    The cross-partition window sees one row per partition and is skipped if there is only one.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("_range", spark_partition_id())
    )
    partition_cols = [*by, "_range"]
    local_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_aggs = {
        name: aggregate(value).over(local_window) for name, value in values.items()
    }
    if len(partitioned.inputFiles()) <= 1:
        return partitioned.withColumns(local_aggs).drop("_range")

    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_aggs = (
        partitioned.groupBy(*partition_cols)
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .select(
            *partition_cols,
            *(aggregate(name).over(preceding_window).alias(name) for name in values),
        )
    )
    merged_aggs = {
        name: merge(local_agg, col(name)) for name, local_agg in local_aggs.items()
    }
    return (
        lookup_join(partitioned, preceding_aggs, partition_cols)
        .withColumns(merged_aggs)
        .drop("_range")
    )
