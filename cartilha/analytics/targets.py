"""Shortfalls, projections and revisions of literacy targets."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.analytics.units import get_units_in_both_years
from cartilha.functions.indicators import gap, required_growth, target_for
from cartilha.functions.numeric import clamp, round2, round6
from cartilha.operators.frames import filter_not_null
from cartilha.operators.joins import lookup
from cartilha.operators.ordered import with_running_totals, get_top_n_per_group
from cartilha.operators.tallies import (
    exact_rate,
    published_rate,
    aggregate_student_stats,
)
from cartilha.plans import inputs
from cartilha.plans.inputs import Source
from cartilha.plans.scorecards import UNIT_KEY
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.schemas import MUNICIPAL_TARGETS, PUBLIC, STATE_TARGETS, target_column
from cartilha.sources.scratch import materialize

_MUNICIPALITY_KEY = ("sigla_uf", "id_municipio")


def priority_municipalities(
    spark: SparkSession,
    source: Source,
    per_state: int = 10,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Return each state's municipal networks with the largest target shortfall, in students."""
    municipal_stats = aggregate_student_stats(
        filter_not_null(
            inputs.read_municipal_students(spark, source, programme), *_MUNICIPALITY_KEY
        ),
        *_MUNICIPALITY_KEY,
    )
    target = F.col(target_column(programme.target_year)).alias("target")
    targets = inputs.read_municipal_targets(spark, source, programme).select(
        "id_municipio", target
    )
    # Cast to decimal: in floating point, 7% of 100 is slightly above 7 and would round up to 8.
    required_literate = F.ceil(
        F.col("target").cast("decimal(12,2)") * F.col("students") / 100
    ).cast("bigint")
    below_target = (
        municipal_stats.join(targets, "id_municipio")
        .withColumn("shortfall", required_literate - F.col("literate"))
        .filter(F.col("shortfall") > 0)
    )
    ranked = get_top_n_per_group(
        below_target,
        ["sigla_uf"],
        [F.desc("shortfall"), "id_municipio"],
        per_state,
        "priority",
    )
    return ranked.select(
        "sigla_uf",
        "priority",
        "id_municipio",
        "students",
        "literate",
        "target",
        "shortfall",
    )


def horizon_scenarios(
    spark: SparkSession,
    source: Source,
    boosts: Sequence[int] = (0, 1, 2, 5),
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Project whether each unit meets its final target on its trend plus `boosts` points a year."""
    final_target_col = target_column(programme.horizon)
    units = filter_not_null(
        _units_with_targets(spark, source, programme), final_target_col
    )
    rate = F.col("current_rate")
    target = F.col(final_target_col)
    annual_change = gap(rate, F.col("base_rate"))
    years_left = programme.horizon - programme.current_year
    projected = round2(
        clamp(rate + years_left * (annual_change + F.col("boost")), 0.0, 100.0)
    )
    return units.withColumn("boost", F.explode(F.lit(list(boosts)))).select(
        *UNIT_KEY,
        "boost",
        rate.alias(f"rate_{programme.current_year}"),
        annual_change.alias("pace"),
        target.alias(f"target_{programme.horizon}"),
        required_growth(rate, target, F.lit(years_left)).alias("required_growth"),
        projected.alias(f"projected_{programme.horizon}"),
        (projected < target).alias("needs_intervention"),
    )


def target_trajectory(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Compare each unit's yearly targets with a linear projection; find the first missed year."""
    rate = F.col("current_rate")
    year = F.col("target_year")
    projected = rate + (year - programme.current_year) * (rate - F.col("base_rate"))
    target = target_for(year, programme.target_years)
    trajectory = (
        _units_with_targets(spark, source, programme)
        .withColumn("target_year", F.explode(F.lit(list(programme.target_years))))
        .select(
            *UNIT_KEY,
            year,
            target.alias("target"),
            round2(clamp(projected, 0.0, 100.0)).alias("projected"),
        )
    )
    first_missed_year = F.min(F.when(F.col("gap") < 0, year)).over(
        Window.partitionBy(*UNIT_KEY)
    )
    return (
        filter_not_null(trajectory, "target")
        .withColumn("gap", gap(F.col("projected"), F.col("target")))
        .withColumn("first_miss", first_missed_year)
    )


def equalization_floor(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Compute the minimum municipal rate that would bring each state to its final target.

    For each rate, running totals give a candidate floor: the common rate that all municipalities
    at or below it would need for the state to meet its target. Including too few municipalities
    overestimates the floor. So does including too many, which lowers some that are already above
    it. The floor is therefore the minimum candidate, and no iterative search is needed.
    """
    students = filter_not_null(
        inputs.read_public_students(spark, source, programme, programme.current_year),
        *_MUNICIPALITY_KEY,
    )
    municipal_stats = aggregate_student_stats(students, *_MUNICIPALITY_KEY).select(
        *_MUNICIPALITY_KEY, "students", "literate", exact_rate().alias("rate")
    )
    municipal_stats = materialize(municipal_stats)
    final_target_col = target_column(programme.horizon)
    targets = (
        filter_not_null(
            inputs.read_current_targets(spark, source, STATE_TARGETS, programme),
            final_target_col,
        )
        .filter(F.col("rede") == PUBLIC)
        .select("sigla_uf", F.least(final_target_col, F.lit(100.0)).alias("target"))
    )

    running_totals = with_running_totals(
        municipal_stats,
        ["sigla_uf"],
        ["rate"],
        students=F.col("students"),
        literate=F.col("literate"),
    )
    deficit = F.col("target") * F.col("students_total") - 100 * F.col("literate_total")
    is_target_met = 100 * F.col("literate_total") / F.col("students_total") >= F.col(
        "target"
    )
    candidate_floor = (100 * F.col("literate_through") + deficit) / F.col(
        "students_through"
    )
    floors = (
        lookup(running_totals, targets, ["sigla_uf"], "inner")
        .groupBy("sigla_uf")
        .agg(
            F.min(F.when(is_target_met, 0.0).otherwise(candidate_floor)).alias(
                "floor_rate"
            )
        )
    )
    rate_increase = F.greatest(F.col("floor_rate") - F.col("rate"), F.lit(0.0))
    return lookup(municipal_stats, floors, ["sigla_uf"], "inner").select(
        *_MUNICIPALITY_KEY,
        "students",
        round6(F.col("rate")).alias("rate"),
        round6(F.col("floor_rate")).alias("floor_rate"),
        round6(F.col("students") * rate_increase / 100).alias("extra_literate"),
    )


def target_revisions(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Return the municipal targets that are `changed`, `new` or `withdrawn` in the current edition.

    `changes_verdict` is true if the unit's rate meets exactly one of the two versions. It is
    non-null only for changed current-year targets of units that have students.
    """

    def read_edition(edition: int, output_col: str) -> DataFrame:
        edition_programme = replace(programme, target_edition=edition)
        wide_targets = inputs.read_current_targets(
            spark, source, MUNICIPAL_TARGETS, edition_programme
        )
        target_array = F.array(*map(target_column, programme.target_years))
        return wide_targets.select(*UNIT_KEY, target_array.alias(output_col))

    students = inputs.read_eligible_students(
        spark, source, [programme.current_year], inputs.RATED_NETWORKS
    )
    rates = aggregate_student_stats(students, *UNIT_KEY).select(
        *UNIT_KEY, published_rate().alias("rate")
    )
    units = (
        read_edition(programme.target_edition - 1, "old_target")
        .join(
            read_edition(programme.target_edition, "new_target"), list(UNIT_KEY), "full"
        )
        .join(rates, list(UNIT_KEY), "left")
    )

    old = F.col("old_target")
    new = F.col("new_target")
    rate = F.col("rate")
    target_pairs = [
        F.struct(
            F.lit(year).alias("target_year"),
            old[index].alias("old_target"),
            new[index].alias("new_target"),
        )
        for index, year in enumerate(programme.target_years)
    ]
    status = (
        F.when(old.isNull(), "new").when(new.isNull(), "withdrawn").otherwise("changed")
    )
    changes_verdict = F.when(
        F.col("target_year") == programme.current_year, (rate >= old) != (rate >= new)
    )
    return (
        units.select(*UNIT_KEY, rate, F.inline(F.array(*target_pairs)))
        .filter(~old.eqNullSafe(new))
        .withColumns(
            {
                "status": status,
                "change": gap(new, old),
                "changes_verdict": changes_verdict,
            }
        )
        .drop("rate")
    )


def _units_with_targets(
    spark: SparkSession, source: Source, programme: Programme
) -> DataFrame:
    units = get_units_in_both_years(
        inputs.read_rated_students(spark, source, programme), programme
    )
    rates = [
        published_rate(prefix).alias(f"{prefix}rate")
        for prefix in ("base_", "current_")
    ]
    targets = inputs.read_current_targets(spark, source, MUNICIPAL_TARGETS, programme)
    return units.select(*UNIT_KEY, *rates).join(targets, list(UNIT_KEY))
