"""Predicates and sort keys for floating-point columns."""

from pyspark.sql import Column
from pyspark.sql.functions import rint

TIE_DECIMALS = 9


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input.

    Spark orders NaN above infinity, so two comparisons suffice, and both push down to Parquet.
    """
    return (value > float("-inf")) & (value < float("inf"))


def rounded_sort_key(value: Column) -> Column:
    """Return a sort key that compares values rounded to nine decimal places.

    Floating-point sums vary slightly with summation order. Ranking by this key prevents that
    rounding error from breaking ties between candidates.
    """
    return rint(value * 10.0**TIE_DECIMALS)
