"""Backtest municipal forecasts against subsequently observed results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.numeric import clamp, round6, square
from cartilha.models.regression import rate_regression
from cartilha.operators.frames import filter_not_null
from cartilha.operators.joins import lookup
from cartilha.operators.tallies import (
    roll_up_stats,
    exact_rate,
    aggregate_student_stats,
)
from cartilha.plans.geography import school_networks
from cartilha.plans.inputs import Source, read_raw_rows, read_streamed_students
from cartilha.plans.scorecards import UNIT_KEY
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.schemas import STUDENTS


def forecast_backtest(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Compute error metrics for three municipal rate forecasts, per streamed year and state.

    `persistence` carries the current rate forward, `pace` extrapolates the last change, and
    `regression` is the one-year-ahead forecast of `rate_regression`. None uses streamed events.
    Errors are predicted minus actual, weighted by the number of students with a result.
    """
    school_stats = aggregate_student_stats(
        read_streamed_students(spark, source, programme),
        "ano",
        "id_municipio",
        "id_escola",
    )
    networks = school_networks(read_raw_rows(spark, source, STUDENTS))
    actuals = roll_up_stats(
        lookup(school_stats, networks, ["id_escola"], "inner"), "ano", *UNIT_KEY
    )
    units = actuals.join(rate_regression(spark, source, programme), list(UNIT_KEY))

    base_rate, current_rate = (F.col(f"rate_{year}") for year in programme.years)
    years_ahead = F.col("ano") - programme.current_year
    annual_change = (current_rate - base_rate) / (
        programme.current_year - programme.base_year
    )
    predictions = {
        "persistence": current_rate,
        "pace": clamp(current_rate + years_ahead * annual_change, 0.0, 100.0),
        "regression": F.when(
            years_ahead == 1, F.col(f"forecast_{programme.current_year + 1}")
        ),
    }
    errors = units.withColumns(
        {model: rate - exact_rate() for model, rate in predictions.items()}
    )
    errors = errors.unpivot(
        ["ano", "sigla_uf", "students"], list(predictions), "model", "error"
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("students")) / F.sum("students")

    error = F.col("error")
    return (
        filter_not_null(errors, "error")
        .groupBy("model", "ano", "sigla_uf")
        .agg(
            F.count("*").alias("units"),
            F.sum("students").alias("students"),
            round6(weighted_mean(error)).alias("bias"),
            round6(weighted_mean(F.abs(error))).alias("mae"),
            round6(F.sqrt(weighted_mean(square(error)))).alias("rmse"),
        )
    )
