"""The programme's indicator formulas.

Gaps, flags and growth are computed from the published (already rounded) rate. Flags are never
null: a missing input yields 0.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartilha.functions.literals import decode
from cartilha.functions.numeric import round2
from cartilha.schemas import target_column


def flag(condition: Column) -> Column:
    """Return 1 if `condition` is true, otherwise 0."""
    return F.when(condition, 1).otherwise(0).cast("bigint")


def classify_score(score: Column, cutoff: float) -> Column:
    """Return 1 if `score` meets the literacy cutoff, otherwise 0.

    NaN is excluded explicitly because Spark orders it above every number.
    """
    return flag((score >= cutoff) & ~F.isnan(score)).cast("int")


def risk_flag(rate: Column, threshold: float) -> Column:
    """Return 1 if `rate` is strictly below the risk threshold, otherwise 0."""
    return flag(rate < threshold)


def target_for(year: Column, target_years: Iterable[int]) -> Column:
    """Select the target for `year` from a wide row with one column for each of `target_years`."""
    return decode(
        year,
        {
            target_year: F.col(target_column(target_year))
            for target_year in target_years
        },
    )


def gap(rate: Column, benchmark: Column) -> Column:
    """Return `rate` minus `benchmark` (a target or another rate), in percentage points."""
    return round2(rate - benchmark)


def required_growth(rate: Column, target: Column, years_left: Column) -> Column:
    """Return the percentage points per year needed to reach `target`; null if `years_left` is 0."""
    return round2(F.try_divide(target - rate, years_left))
