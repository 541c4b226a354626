"""Column expressions for numeric market data that may be null, non-finite or string-encoded."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARISON_DECIMALS = 9

# Regular expressions for numeric strings.
INTEGER_PATTERN = r"[+-]?+\d++"
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in a column with null.

    Spark orders NaN above every number, so an unreplaced NaN would cross any upper barrier.
    """
    return F.expr(f"IF(abs(`{name}`) < double('inf'), `{name}`, NULL)")


def round_for_comparison(name: str) -> Column:
    """Round to nine decimals so that floating-point summation order does not affect rankings."""
    return F.round(name, COMPARISON_DECIMALS)


def parse_double(text: Column) -> Column:
    """Parse a decimal string, ``inf`` or ``-inf`` to the nearest double; otherwise return null."""
    return F.when(text.rlike(rf"\A(?:{DECIMAL_PATTERN}|-?inf)\z"), text.cast("double"))


def parse_whole(text: Column) -> Column:
    """Parse a 64-bit integer, accepting forms like ``8.0`` and ``8e0``; otherwise return null."""
    double_value = parse_double(text)
    return F.when(
        text.rlike(rf"\A{INTEGER_PATTERN}(?:\.0*+)?\z"),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    ).when(double_value % 1 == 0, double_value.try_cast("bigint"))


def format_double(value: Column) -> Column:
    """Format a double as a string that round-trips exactly. Null and NaN become empty strings."""
    return (
        F.when(F.abs(value) < math.inf, value.cast("string"))
        .when(value == math.inf, "inf")
        .when(value == -math.inf, "-inf")
        .otherwise("")
    )
