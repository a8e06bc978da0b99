"""Numeric parsing helpers. Missing values are always represented as null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from peakrisk.functions.text import WHITESPACE_PATTERN

# A plain Spark cast would also accept "NaN", "Infinity", "1d" and hexadecimal numbers.
_DECIMAL_PATTERN = rf"^{WHITESPACE_PATTERN}*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?){WHITESPACE_PATTERN}*+\z"


def is_finite(number: Column) -> Column:
    """Check finiteness with two comparisons that push down to Parquet. NaN fails as Spark orders it above infinity."""
    return (number > -math.inf) & (number < math.inf)


def finite_or_null(number: Column, missing: float | None = None) -> Column:
    """Return ``number``, or null if it is NaN, infinite or equal to the sentinel ``missing``."""
    is_valid = (
        is_finite(number)
        if missing is None
        else is_finite(number) & (number != missing)
    )
    return F.when(is_valid, number)


def parse_decimal(text: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent. Return null for anything else."""
    number = F.nullif(F.regexp_extract(text, _DECIMAL_PATTERN, 1), F.lit("")).cast(
        "double"
    )
    # A large exponent can still overflow. Unlike a conditional, nullif evaluates the regex only once.
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def parse_decimal_comma(text: Column) -> Column:
    """Like :func:`parse_decimal`, but accept a decimal comma: ``,5`` parses to 0.5 and ``1.234,5`` to null."""
    return parse_decimal(F.replace(text, F.lit(","), F.lit(".")))


def round_mean(mean: Column, decimals: int = 6) -> Column:
    """Round half up, first removing floating-point summation error so it cannot affect how exact ties are rounded."""
    return F.round(F.round(mean, decimals + 4), decimals)


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Compute ``ceil(dividend / divisor)`` for non-negative integers using only integer arithmetic."""
    return F.call_function(
        "div", dividend.cast("bigint") + (divisor - 1), F.lit(divisor)
    )
