"""Year-over-year changes in municipal and state literacy rates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.analytics.units import get_units_in_both_years, resolve_unit_states
from cartilha.functions.indicators import gap
from cartilha.functions.numeric import percent, round6
from cartilha.operators.components import connected_components
from cartilha.operators.frames import filter_not_null, union_by_name
from cartilha.operators.joins import lookup
from cartilha.operators.tallies import (
    exact_rate,
    in_both_years,
    published_rate,
    pivot_years,
    aggregate_student_stats,
)
from cartilha.plans import inputs
from cartilha.plans.inputs import Source
from cartilha.plans.scorecards import UNIT_KEY, build_student_stats
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.sources.scratch import materialize


def risk_transitions(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Count municipalities by base-year and current-year risk status, per state and network."""

    def risk_status(prefix: str) -> Column:
        rate = published_rate(prefix)
        return (
            F.when(rate.isNull(), "untested")
            .when(rate < programme.risk_rate, "at_risk")
            .otherwise("ok")
        )

    units = resolve_unit_states(
        build_student_stats(inputs.read_rated_students(spark, source, programme)),
        programme,
    )
    return units.groupBy(
        "sigla_uf",
        "rede",
        risk_status("base_").alias(f"status_{programme.base_year}"),
        risk_status("current_").alias(f"status_{programme.current_year}"),
    ).agg(
        F.count("*").alias("municipalities"),
        F.sum("current_students").alias(f"students_{programme.current_year}"),
    )


def significant_changes(
    spark: SparkSession,
    source: Source,
    critical_z: float = 1.96,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Run a two-proportion z-test per unit to distinguish real change from small-sample noise."""
    units = get_units_in_both_years(
        inputs.read_rated_students(spark, source, programme), programme
    )
    n_base = F.col("base_students")
    n_current = F.col("current_students")
    change = F.col("current_literate") / n_current - F.col("base_literate") / n_base
    pooled = (F.col("base_literate") + F.col("current_literate")) / (n_base + n_current)
    z = F.try_divide(
        change, F.sqrt(pooled * (1 - pooled) * (1 / n_base + 1 / n_current))
    )
    return units.select(
        *UNIT_KEY,
        n_base.alias(f"students_{programme.base_year}"),
        n_current.alias(f"students_{programme.current_year}"),
        (100 * change).alias("rate_change"),
        z.alias("z"),
        F.when(z > critical_z, "up")
        .when(z < -critical_z, "down")
        .otherwise("unclear")
        .alias("verdict"),
    )


def batch_stream_series(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Compute each municipality's yearly rate and rate change across batch and streaming data."""
    students = union_by_name(
        [
            inputs.read_public_students(spark, source, programme),
            inputs.read_streamed_students(spark, source, programme),
        ]
    )
    yearly_stats = aggregate_student_stats(
        filter_not_null(students, "id_municipio"), "id_municipio", "ano"
    )
    window = Window.partitionBy("id_municipio").orderBy("ano")
    rates = yearly_stats.select(
        "id_municipio", "ano", "students", published_rate().alias("rate")
    )
    return rates.withColumns(
        {
            "previous_year": F.lag("ano").over(window),
            "rate_change": gap(F.col("rate"), F.lag("rate").over(window)),
        }
    )


def state_change_split(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Decompose each state's rate change into within-municipality and composition (mix) effects.

    Share-weighted sums are expressed as weighted means to avoid joining state totals back.
    """
    keys = ["sigla_uf", "id_municipio"]
    yearly_stats = aggregate_student_stats(
        filter_not_null(inputs.read_public_students(spark, source, programme), *keys),
        *keys,
        "ano",
    )
    municipal_stats = pivot_years(yearly_stats, keys, programme).filter(in_both_years())

    def weighted_mean(value: Column, prefix: str) -> Column:
        return F.sum(value * F.col(f"{prefix}students")) / F.sum(f"{prefix}students")

    def pooled_rate(prefix: str) -> Column:
        return percent(F.sum(f"{prefix}literate"), F.sum(f"{prefix}students"))

    change = exact_rate("current_") - exact_rate("base_")
    mean_rate = (exact_rate("current_") + exact_rate("base_")) / 2
    within_effect = (
        weighted_mean(change, "base_") + weighted_mean(change, "current_")
    ) / 2
    mix_effect = weighted_mean(mean_rate, "current_") - weighted_mean(
        mean_rate, "base_"
    )
    return municipal_stats.groupBy("sigla_uf").agg(
        F.count("*").alias("municipalities"),
        round6(pooled_rate("base_")).alias(f"rate_{programme.base_year}"),
        round6(pooled_rate("current_")).alias(f"rate_{programme.current_year}"),
        round6(within_effect).alias("within_effect"),
        round6(mix_effect).alias("mix_effect"),
    )


def comparable_areas(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Group municipalities that share schools into areas that are comparable across both years."""
    students = filter_not_null(
        inputs.read_public_students(spark, source, programme), "id_municipio"
    )
    keys = ["id_municipio", "id_escola", "ano"]
    school_stats = materialize(
        aggregate_student_stats(students, *keys).select(*keys, "students", "literate")
    )

    # Connect a school's municipalities to the one with the lowest ID to avoid generating all pairs.
    schools = filter_not_null(school_stats, "id_escola").select(
        "id_escola", "id_municipio"
    )
    hubs = schools.groupBy("id_escola").agg(
        F.min("id_municipio").alias("hub"), F.max("id_municipio").alias("last")
    )
    edges = lookup(schools, hubs.filter("hub != last"), ["id_escola"], "inner")
    edges = edges.select("id_municipio", "hub")
    components = connected_components(edges).toDF("id_municipio", "area_id")

    municipal_stats = pivot_years(
        school_stats.drop("id_escola"), ["id_municipio"], programme
    )
    municipal_stats = municipal_stats.join(components, "id_municipio", "left")
    municipal_stats = municipal_stats.withColumn(
        "area_id", F.coalesce("area_id", "id_municipio")
    )
    count_cols = municipal_stats.drop("id_municipio", "area_id").columns
    areas = municipal_stats.groupBy("area_id").agg(
        F.count("*").alias("area_size"),
        *[F.sum(name).alias(name) for name in count_cols],
    )
    return lookup(
        municipal_stats.select("id_municipio", "area_id"), areas, ["area_id"]
    ).select(
        "id_municipio",
        "area_id",
        "area_size",
        exact_rate("base_").alias(f"area_rate_{programme.base_year}"),
        exact_rate("current_").alias(f"area_rate_{programme.current_year}"),
    )
