"""Strict parsing of user-entered numbers.

Spark's casts accept inputs such as ``4.5f``, ``nan`` or a trailing tab, so a regex validates the
text and the cast only converts it. Leading and trailing spaces (U+0020) are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct, trim, when

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def looks_like_integer(text: Column) -> Column:
    """Return whether the text is an optional sign followed by ASCII digits, of any magnitude."""
    return text.rlike(_INTEGER)


def looks_like_number(text: Column) -> Column:
    """Return whether the text is a decimal number with an optional exponent, of any magnitude."""
    return text.rlike(_NUMBER)


def parse_integer(text: Column) -> Column:
    """Parse a signed 32-bit integer into a ``bigint``, returning null for invalid input."""
    return when(looks_like_integer(text), text.try_cast("int")).cast("bigint")


def parse_number(text: Column) -> Column:
    """Parse a finite number into a ``double``, returning null for invalid input."""
    value = text.try_cast("double")
    return when(looks_like_number(text) & (F.abs(value) < float("inf")), value)


def evaluate_once(**columns: Column) -> Column:
    """Project the named expressions so that each is evaluated once per row.

    The optimizer inlines a projected expression into every filter that references it, which would
    evaluate a parser's regexes repeatedly. A generator acts as an optimization barrier, and a
    single-row generator still supports whole-stage codegen.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )
