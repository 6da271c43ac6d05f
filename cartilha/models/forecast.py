"""Additive forecast of next year's municipal rate, with holdout validation and attribution."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.analytics.units import resolve_unit_states
from cartilha.functions.literals import decode
from cartilha.functions.numeric import sum_columns, clamp, percent
from cartilha.models.fitting import (
    Moments,
    is_held_out,
    moment_columns,
    with_group_effect,
)
from cartilha.models.regression import network_indicators
from cartilha.operators.tallies import (
    STAT_COLUMNS,
    exact_rate,
    in_both_years,
    mean_score,
    aggregate_student_stats,
)
from cartilha.plans.inputs import Source, read_enrolled_students, read_rated_students
from cartilha.plans.scorecards import UNIT_KEY, build_student_stats
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.sources.scratch import materialize

type Factors = Mapping[str, Mapping[str, Column]]

# Cohort size at which a unit's own results and the national mean have equal weight.
_HALF_WEIGHT_COHORT_SIZE = 10


def fit_forecast(units: DataFrame, factors: Factors, is_training: Column) -> DataFrame:
    """Fit the current rate on the training units and decompose each `predicted` rate by factor.

    Each factor is a group of features in a least-squares fit. A shrunken `state` effect is fitted
    to the residuals. The result has one column per factor; these sum with `baseline` to
    `predicted`. If the training set is empty, predictions fall back to the base-year rate.
    """
    features = {
        name: expr for factor in factors.values() for name, expr in factor.items()
    }
    rates = {"before": exact_rate("base_"), "after": exact_rate("current_")}
    units = units.filter(in_both_years()).withColumns(features | rates)
    units = materialize(units.select(*UNIT_KEY, "sigla_uf", *features, *rates))

    columns = [*features, "after"]
    feature_indices = range(len(features))
    moments = Moments.of(
        units.filter(is_training).agg(*moment_columns(columns)).first()
    )
    if not moments.size:
        zero_contributions = dict.fromkeys([*factors, "state"], F.lit(0.0))
        return units.withColumns(
            zero_contributions
            | dict.fromkeys(["baseline", "predicted"], F.col("before"))
        )

    terms = dict(zip(features, moments.terms(feature_indices, columns), strict=True))
    contributions = {
        factor: sum_columns(terms[name] for name in names)
        for factor, names in factors.items()
    }
    units = units.withColumns(
        contributions | {"baseline": F.lit(float(moments.mean[-1]))}
    )
    linear_prediction = sum_columns(map(F.col, ["baseline", *factors]))
    residual = F.when(is_training, F.col("after") - linear_prediction)
    noise_variance = moments.residual_variance(feature_indices)
    units = with_group_effect(
        units, "sigla_uf", residual, is_training.cast("int"), noise_variance, "state"
    )
    return units.withColumn("predicted", linear_prediction + F.col("state"))


def rate_forecast_holdout(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Predict every unit's current rate, holding out a fifth of municipalities from training."""
    units = resolve_unit_states(
        build_student_stats(read_rated_students(spark, source, programme)), programme
    )
    factors = {
        "past_results": _base_year_features(programme),
        "network": network_indicators(),
    }
    return fit_forecast(units, factors, ~is_held_out()).select(
        *UNIT_KEY,
        is_held_out().alias("held_out"),
        F.col("before").alias(f"rate_{programme.base_year}"),
        F.col("after").alias(f"rate_{programme.current_year}"),
        clamp(F.col("predicted"), 0.0, 100.0).alias(
            f"predicted_{programme.current_year}"
        ),
    )


def rate_factor_contributions(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Attribute each forecast to past results, network, size, attendance and state.

    Contributions are in percentage points. The model is additive, so they are its exact Shapley
    values: `baseline` plus a unit's five contributions equals its unclipped `predicted_rate`.
    `factor_rank` orders them by magnitude within the unit, and `importance` is a factor's mean
    absolute contribution over all units. They describe association, not causation.
    """
    stats = aggregate_student_stats(
        read_enrolled_students(spark, source, programme),
        "ano",
        "sigla_uf",
        *UNIT_KEY,
        "is_tested",
    )
    tested_only = {
        name: F.when(F.col("is_tested"), F.col(name)) for name in STAT_COLUMNS
    }
    stats = (
        stats.withColumn("enrolled", F.col("students"))
        .withColumns(tested_only)
        .drop("is_tested")
    )
    factors = {
        "past_results": _base_year_features(programme),
        "network": network_indicators(),
        "size": {"log_students": F.log("base_students")},
        "attendance": {
            "participation": percent(F.col("base_students"), F.col("base_enrolled"))
        },
    }
    fitted = fit_forecast(resolve_unit_states(stats, programme), factors, F.lit(True))

    factor_names = [*factors, "state"]
    importance = (
        fitted.agg(*[F.avg(F.abs(name)).alias(name) for name in factor_names])
        .first()
        .asDict()
    )
    contributions = [
        F.struct(
            -F.abs(name), F.lit(name).alias("factor"), F.col(name).alias("contribution")
        )
        for name in factor_names
    ]
    ranked = fitted.select(
        "*", F.posexplode(F.sort_array(F.array(*contributions))).alias("index", "part")
    )
    return ranked.select(
        *UNIT_KEY,
        "sigla_uf",
        "baseline",
        F.col("predicted").alias("predicted_rate"),
        "part.factor",
        "part.contribution",
        (F.col("index") + 1).alias("factor_rank"),
        decode(F.col("part.factor"), importance).cast("double").alias("importance"),
    )


def _base_year_features(programme: Programme) -> dict[str, Column]:
    """Build base-year rate and score margin features, down-weighted for small cohorts."""
    reliability = F.col("base_students") / (
        F.col("base_students") + _HALF_WEIGHT_COHORT_SIZE
    )
    score_margin = F.coalesce(mean_score("base_") - programme.cutoff, F.lit(0.0))
    return {
        "trust": reliability,
        "trusted_rate": reliability * exact_rate("base_"),
        "trusted_margin": reliability * score_margin,
    }
