"""Rounding, ratios and other arithmetic."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of the normal tail approximation, from Abramowitz and Stegun, formula 26.2.17.
_TAIL_SCALE = 0.2316419
_TAIL_TERMS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def round2(value: Column) -> Column:
    """Round to match published figures: multiply by 100, round half to even, divide by 100.

    Spark's `round` and `bround` use the decimal representation and return 1.02 for 1.015, whereas
    this returns 1.01. Adding zero normalises -0.0 to 0.0.
    """
    return F.rint(value * 100) / 100 + 0.0


def round6(value: Column) -> Column:
    """Round to six decimals to hide floating-point noise caused by summation order."""
    return F.round(value, 6) + 0.0


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero.

    Equal fractions produce identical results.
    """
    return F.try_divide(part * 100.0, total)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`], preserving nulls."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of `columns`."""
    return reduce(add, columns)


def square(value: Column) -> Column:
    """Square `value` by multiplication, which is cheaper than `pow`."""
    return value * value


def sum_or_zero(value: Column | str) -> Column:
    """Return the aggregate sum of `value`, or zero if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def split_for_summing(value: Column) -> tuple[Column, Column]:
    """Split a score into high- and low-order parts, each with half of its significant bits.

    Either part can be summed over tens of millions of rows without rounding error. A mean computed
    from the two sums is therefore independent of partitioning, so reruns round ties the same way.
    """
    high_part = F.rint(value * 65536) / 65536
    return high_part, F.nanvl(value - high_part, F.lit(0.0))


def normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF to within 1e-7."""
    t = 1 / (1 + _TAIL_SCALE * F.abs(z))
    polynomial = reduce(
        lambda acc, coeff: (acc + coeff) * t, reversed(_TAIL_TERMS), F.lit(0.0)
    )
    tail = F.exp(-square(z) / 2) / math.sqrt(2 * math.pi) * polynomial
    return 0.5 + F.signum(z) * (0.5 - tail)
