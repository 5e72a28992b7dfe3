"""Division and rounding expressions that avoid floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    floor,
    get,
    lit,
    pmod,
    size,
    sqrt,
    when,
)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def rounded_ratio(
    numerator: Column, denominator: Column | float, decimals: int
) -> Column:
    """Round `numerator / denominator` to `decimals` places, with ties going toward positive infinity.

    The rounding offset is added before dividing, so ties are resolved exactly for integer operands
    (microseconds, bytes, frames). The denominator must be positive.
    """
    scale = 10.0**decimals
    return floor((numerator * (2 * scale) + denominator) / (denominator * 2.0)) / scale


def array_stddev(values: Column) -> Column:
    """Return the sample standard deviation of an integer array, or null for fewer than two elements.

    Values are shifted by the first element to keep the sums small and avoid catastrophic cancellation.
    """
    count = size(values)
    shift = get(values, 0).cast("double")
    total = aggregate(values, lit(0.0), lambda acc, x: acc + (x - shift))
    sum_squares = aggregate(
        values, lit(0.0), lambda acc, x: acc + (x - shift) * (x - shift)
    )
    return when(
        count > 1, sqrt((count * sum_squares - total * total) / (count * (count - 1.0)))
    )
