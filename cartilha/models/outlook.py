"""Municipal rate forecasts up to the programme horizon, with prediction intervals."""

import math
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.indicators import target_for
from cartilha.functions.numeric import clamp, normal_cdf, square
from cartilha.operators.frames import filter_not_null, union_by_name
from cartilha.operators.joins import lookup
from cartilha.operators.tallies import aggregate_student_stats
from cartilha.plans import inputs
from cartilha.plans.geography import school_networks
from cartilha.plans.inputs import Source
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.schemas import MUNICIPAL, STUDENTS
from cartilha.sources.scratch import materialize

# Variance floor: assume municipalities differ by at least half a point in level and yearly trend.
_MIN_VARIANCE = 0.005**2


class _PooledEstimate(NamedTuple):
    """A parameter's national mean, and each municipality's shrunken estimate and its variance."""

    national: float
    estimate: Column
    variance: Column


def target_outlook(
    spark: SparkSession,
    source: Source,
    coverage: float = 0.9,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Forecast each municipal network's yearly rate, interval and probability of meeting its target.

    The history unions batch and streamed results for municipal schools. Rows run from the year
    after the current one to the horizon. The probability is null when there is no target.
    """
    networks = school_networks(inputs.read_raw_rows(spark, source, STUDENTS))
    streamed = lookup(
        inputs.read_streamed_students(spark, source, programme), networks, ["id_escola"]
    )
    students = union_by_name(
        [inputs.read_rated_students(spark, source, programme), streamed]
    )
    history = aggregate_student_stats(
        filter_not_null(students, "id_municipio").filter(F.col("rede") == MUNICIPAL),
        "id_municipio",
        "ano",
    )

    forecast_years = range(programme.current_year + 1, programme.horizon + 1)
    trends = fit_trends(history, programme.current_year)
    trends = trends.join(
        inputs.read_municipal_targets(spark, source, programme), "id_municipio", "left"
    )
    trends_by_year = trends.withColumn("ano", F.explode(F.lit(list(forecast_years))))

    years_from_centre = F.col("ano") - programme.current_year - F.col("centre")
    forecast_angle = F.col("level") + F.col("slope") * years_from_centre
    stddev = F.sqrt(
        F.col("level_variance")
        + F.col("slope_variance") * square(years_from_centre)
        + F.col("cohort_variance")
    )
    margin = NormalDist().inv_cdf(0.5 + coverage / 2) * stddev
    target = target_for(F.col("ano"), programme.target_years)
    target_angle = F.asin(F.sqrt(clamp(target, 0.0, 100.0) / 100))
    return trends_by_year.select(
        "id_municipio",
        "ano",
        "observed_years",
        _angle_to_rate(forecast_angle).alias("forecast_rate"),
        _angle_to_rate(forecast_angle - margin).alias("rate_low"),
        _angle_to_rate(forecast_angle + margin).alias("rate_high"),
        target.alias("target"),
        normal_cdf((forecast_angle - target_angle) / stddev).alias("probability"),
    )


def fit_trends(history: DataFrame, reference_year: int) -> DataFrame:
    """Fit an empirical Bayes linear trend per municipality from yearly `students` and `literate`.

    The share is arcsine square root transformed, so sampling variance depends only on cohort size.
    Between-cohort variance is estimated from the residuals. `level` is the fitted value at
    `centre`, measured in years from `reference_year`. Both `level` and `slope` are shrunk towards
    the national means, more strongly for shorter histories and smaller cohorts.
    """
    share = (F.col("literate") + 3 / 8) / (F.col("students") + 3 / 4)
    observations = materialize(
        history.select(
            "id_municipio",
            (F.col("ano") - reference_year).alias("time"),
            F.asin(F.sqrt(share)).alias("angle"),
            (1 / (4 * F.col("students") + 2)).alias("noise"),
        )
    )
    residual_dof = F.col("observed_years") - 2
    mean_weight = F.col("level_weight") / F.col("observed_years")
    excess_variance = F.sum(F.col("misfit") - residual_dof) / F.sum(
        mean_weight * residual_dof
    )
    cohort_variance = max(
        _fit_weighted_lines(observations, 0.0)
        .filter(residual_dof > 0)
        .agg(excess_variance)
        .first()[0]
        or 0.0,
        0.0,
    )

    trends = materialize(_fit_weighted_lines(observations, cohort_variance))
    slopes = _pool_estimate(trends, F.col("slope"), F.col("slope_weight"))
    drift = slopes.national * F.col("centre")
    levels = _pool_estimate(trends, F.col("level") - drift, F.col("level_weight"))
    return trends.select(
        "id_municipio",
        "observed_years",
        "centre",
        (levels.estimate + drift).alias("level"),
        levels.variance.alias("level_variance"),
        slopes.estimate.alias("slope"),
        slopes.variance.alias("slope_variance"),
        F.lit(cohort_variance).alias("cohort_variance"),
    )


def _fit_weighted_lines(observations: DataFrame, cohort_variance: float) -> DataFrame:
    """Fit weighted least squares per municipality. `*_weight` columns are inverse variances."""
    weight = 1 / (F.col("noise") + cohort_variance)
    time = F.col("time")
    angle = F.col("angle")
    total_weight = F.sum(weight)

    def weighted_scatter(x: Column, y: Column) -> Column:
        return (
            F.sum(weight * x * y) - F.sum(weight * x) * F.sum(weight * y) / total_weight
        )

    slope_weight = F.when(F.count("*") > 1, weighted_scatter(time, time)).otherwise(0.0)
    slope = F.coalesce(
        F.try_divide(weighted_scatter(time, angle), slope_weight), F.lit(0.0)
    )
    return observations.groupBy("id_municipio").agg(
        F.count("*").alias("observed_years"),
        (F.sum(weight * time) / total_weight).alias("centre"),
        (F.sum(weight * angle) / total_weight).alias("level"),
        total_weight.alias("level_weight"),
        slope.alias("slope"),
        slope_weight.alias("slope_weight"),
        (weighted_scatter(angle, angle) - slope * weighted_scatter(time, angle)).alias(
            "misfit"
        ),
    )


def _pool_estimate(
    trends: DataFrame, estimate: Column, weight: Column
) -> _PooledEstimate:
    """Shrink an estimate using the DerSimonian-Laird (1986) between-municipality variance."""
    valid_trends = trends.filter(weight > 0)
    total_weight = F.sum(weight)
    dof = F.count("*") - 1
    heterogeneity = (
        F.sum(weight * square(estimate))
        - square(F.sum(weight * estimate)) / total_weight
    )
    excess_variance = F.try_divide(
        heterogeneity - dof, total_weight - F.sum(square(weight)) / total_weight
    )
    between_variance = max(
        valid_trends.agg(F.when(dof > 0, excess_variance)).first()[0] or 0.0,
        _MIN_VARIANCE,
    )

    pooling_weight = 1 / (1 / weight + between_variance)
    mean, variance_of_mean = valid_trends.agg(
        F.sum(pooling_weight * estimate) / F.sum(pooling_weight),
        1 / F.sum(pooling_weight),
    ).first()
    mean = mean or 0.0
    variance_of_mean = variance_of_mean or 0.0
    shrinkage = 1 / (1 + between_variance * weight)
    return _PooledEstimate(
        mean,
        estimate + shrinkage * (mean - estimate),
        shrinkage * between_variance + square(shrinkage) * variance_of_mean,
    )


def _angle_to_rate(angle: Column) -> Column:
    return 100 * square(F.sin(clamp(angle, 0.0, math.pi / 2)))
