"""Exact integer arithmetic with no intermediate floating-point conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def floor_log2(number: Column) -> Column:
    """Return the base-2 logarithm of a positive integer, rounded down."""
    return F.length(F.bin(number)) - 1


def power_of_two(exponent: Column) -> Column:
    """Return ``2 ** exponent`` as a 64-bit integer."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), exponent.cast("int"))
