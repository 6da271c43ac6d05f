"""Unit-level aggregates. A unit is a (municipality, network) pair tracked across years."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.frames import filter_not_null
from cartilha.operators.tallies import (
    in_both_years,
    pivot_years,
    aggregate_student_stats,
)
from cartilha.plans.scorecards import UNIT_KEY
from cartilha.programme import Programme


def get_units_in_both_years(students: DataFrame, programme: Programme) -> DataFrame:
    """Return the `base_` and `current_` statistics of units with students in both years."""
    yearly_stats = aggregate_student_stats(
        filter_not_null(students, "id_municipio"), *UNIT_KEY, "ano"
    )
    return pivot_years(yearly_stats, UNIT_KEY, programme).filter(in_both_years())


def resolve_unit_states(student_stats: DataFrame, programme: Programme) -> DataFrame:
    """Aggregate `build_student_stats` output by unit, assigning each its most frequent state.

    Some rows have an incorrect or misspelt state, so the state with the most students is used.
    Ties are broken alphabetically.
    """
    keys = [*UNIT_KEY, "sigla_uf"]
    by_state = pivot_years(
        filter_not_null(student_stats, "id_municipio"), keys, programme
    )
    student_count = F.col("base_students") + F.col("current_students")
    sort_key = F.struct(F.isnull("sigla_uf"), -student_count, "sigla_uf")
    return by_state.groupBy(*UNIT_KEY).agg(
        F.min_by("sigla_uf", sort_key).alias("sigla_uf"),
        *[F.sum(name).alias(name) for name in by_state.drop(*keys).columns],
    )
