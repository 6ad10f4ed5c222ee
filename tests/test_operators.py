"""Tests for shared operators: skew-resistant joins and windows, and their query plans."""

from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id, when

from reelrank import settings
from reelrank.functions.vectors import dot
from reelrank.operators.joins import lookup_join
from reelrank.operators.windows import with_running_maxima, with_running_sums
from reelrank.session import configured
from reelrank.sources.scratch import materialize
from tests.helpers import PARTITIONED_PLANS_CONF, assert_same_rows, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id % 500 END AS key"
    return spark.range(3_000, numPartitions=4).selectExpr("id", key_expr)


def _get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, any_limits, how):
    lookup_df = spark.range(400).selectExpr("id div 2 AS key", "id AS value")
    assert_same_rows(
        lookup_join(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


def test_lookup_join_spreads_hot_key_across_partitions_without_broadcast(spark, skewed):
    with configured(
        spark, {**PARTITIONED_PLANS_CONF, "spark.sql.shuffle.partitions": "16"}
    ):
        joined_df = lookup_join(skewed, spark.range(500).toDF("key"), "key")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 6


@pytest.mark.parametrize("value", ["repeat('x', {})", "array_repeat(1d, int({} / 8))"])
def test_lookup_join_selects_strategy_by_in_memory_size(spark, skewed, capsys, value):
    def get_plan_for_row_size(n_bytes):
        lookup_df = spark.range(500).selectExpr(
            "id AS key", value.format(n_bytes) + " AS value"
        )
        return _get_query_plan(
            lookup_join(skewed, materialize(lookup_df.coalesce(1)), "key"), capsys
        )

    with configured(spark, {settings.BROADCAST_BYTES: "200000"}):
        assert "SortMergeJoin" not in get_plan_for_row_size(80)
        assert "SortMergeJoin" in get_plan_for_row_size(800)


def test_running_aggregates_carry_across_range_partitions(skewed, any_limits):
    df = skewed.filter("key IS NOT NULL")
    ids = sorted((row.id for row in df.collect()), reverse=True)
    running_sum_df = with_running_sums(df, [desc("id")], total=col("id"))
    assert_same_rows(running_sum_df.select("id", "total"), zip(ids, accumulate(ids)))

    sparse_id_col = when(col("id") % 700 == 0, col("id"))
    running_max_df = with_running_maxima(df, ["id"], ["key"], latest=sparse_id_col)
    reference_expr = (
        "max(if(id % 700 = 0, id, NULL)) OVER (PARTITION BY key ORDER BY id)"
    )
    assert_same_rows(
        running_max_df.select("id", "latest"), df.selectExpr("id", reference_expr)
    )


@pytest.mark.parametrize("n_factors", [1, 16, 100])
def test_dot_product_exactly_matches_sequential_sum(spark, n_factors):
    vectors_df = spark.range(50).selectExpr(
        f"if(id = 3, NULL, transform(sequence(1, {n_factors}), i -> float(sin(i * id)))) AS a",
        f"if(id < 9, NULL, transform(sequence(1, {n_factors}), i -> float(tan(i + id)))) AS b",
    )
    reference_expr = "aggregate(zip_with(a, b, (x, y) -> double(x) * y), 0d, (sum, term) -> sum + term)"
    pairs = collect_sorted_rows(
        vectors_df.select(dot("a", "b", n_factors), expr(reference_expr))
    )
    assert all(actual == expected for actual, expected in pairs)
