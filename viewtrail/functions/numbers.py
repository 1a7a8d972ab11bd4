"""Counter arithmetic that is exact for 64-bit integers and handles zero counts safely."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    when,
)


def trunc_div(dividend: Column, divisor: Column | int) -> Column:
    """Integer division, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Integer division by a positive divisor, rounded down."""
    return trunc_div(dividend - pmod(dividend, lit(divisor)), divisor)


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Integer division by a positive divisor, rounded up."""
    return -floor_div(-dividend, divisor)


def ratio(numerator: Column, denominator: Column, times: int = 1) -> Column:
    """Return `times * numerator / denominator` if the denominator is positive, otherwise 0."""
    return when(denominator > 0, numerator * float(times) / denominator).otherwise(0.0)


def rounded_ratio(
    numerator: Column, denominator: Column, places: int, times: int = 1
) -> Column:
    """Return `ratio` rounded half away from zero.

    Uses integer arithmetic because 201 / 200 is slightly less than 1.005 in floating point.
    """
    divisor = denominator.cast("decimal(19,0)")
    dividend = (
        F.abs(numerator.cast("decimal(19,0)")) * (2 * times * 10**places) + divisor
    )
    quotient = ((dividend - dividend % (divisor * 2)) / (divisor * 2)).cast(
        "decimal(28,0)"
    )
    value = when(numerator < 0, -quotient).otherwise(quotient) * lit(
        Decimal(10) ** -places
    )
    return when(denominator > 0, value.cast("double")).otherwise(0.0)


def log_count(count: Column) -> Column:
    """Return log(1 + count) for comparing view counts. Negative counts are clamped to 0."""
    return log1p(when(count < 0, 0).otherwise(count))


def from_log_count(value: Column) -> Column:
    """Invert `log_count`, clamping to [0, 10^18] and rounding to the nearest integer."""
    count = least(greatest(expm1(value), lit(0.0)), lit(1e18))
    return F.round(count).cast("bigint")
