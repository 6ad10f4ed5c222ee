"""Calendar arithmetic in UTC that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, date_from_unix_date, lit, pmod

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
MINUTE_MICROS = 60_000_000


def floor_div(value: Column, divisor: int) -> Column:
    """Compute exact integer floor division, so pre-epoch (negative) times also round down."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def utc_date(epoch_seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return date_from_unix_date(floor_div(epoch_seconds, DAY_SECONDS))
