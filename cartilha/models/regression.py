"""Least-squares models of a municipal network's literacy rate."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.analytics.units import get_units_in_both_years, resolve_unit_states
from cartilha.functions.numeric import sum_columns, clamp, round6, square, sum_or_zero
from cartilha.models.fitting import FOLDS, Moments, fold, moment_columns
from cartilha.operators.frames import filter_not_null
from cartilha.operators.joins import lookup
from cartilha.operators.tallies import exact_rate, in_both_years, mean_score
from cartilha.plans.inputs import Source, read_rated_students, read_scored_students
from cartilha.plans.scorecards import UNIT_KEY, build_student_stats
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.schemas import FEDERAL, STATE_RUN
from cartilha.sources.scratch import materialize


def network_indicators() -> dict[str, Column]:
    """Return dummy variables for the rated networks, omitting the municipal baseline."""
    networks = {"is_federal": FEDERAL, "is_state_run": STATE_RUN}
    return {
        name: (F.col("rede") == label).cast("double")
        for name, label in networks.items()
    }


def rate_regression(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Regress the current rate on the base rate, network and state, and forecast the next year.

    State fixed effects are absorbed by centring within each state, so the linear system has three
    unknowns regardless of the number of states.
    """
    units = resolve_unit_states(
        build_student_stats(read_rated_students(spark, source, programme)), programme
    )
    variables = {
        **network_indicators(),
        "before": exact_rate("base_"),
        "after": exact_rate("current_"),
    }
    units = (
        filter_not_null(units, "sigla_uf")
        .filter(in_both_years())
        .withColumns(variables)
    )
    units = materialize(units.select(*UNIT_KEY, "sigla_uf", *variables))

    columns = list(variables)
    moments = _within_state_moments(units, columns)
    network_features, features = [0, 1], [0, 1, 2]
    if moments.rank(features) == moments.rank(network_features):
        features = network_features
    slopes = dict(zip(columns, moments.slopes(features), strict=False))
    linear_term = sum_columns(slope * F.col(name) for name, slope in slopes.items())
    state_effects = units.groupBy("sigla_uf").agg(
        F.avg(F.col("after") - linear_term).alias("state_effect")
    )

    slope = F.lit(slopes.get("before", 0.0))
    fitted = linear_term + F.col("state_effect")
    forecast = clamp(fitted + slope * (F.col("after") - F.col("before")), 0.0, 100.0)
    return lookup(units, state_effects, ["sigla_uf"]).select(
        *UNIT_KEY,
        "sigla_uf",
        round6(F.col("before")).alias(f"rate_{programme.base_year}"),
        round6(F.col("after")).alias(f"rate_{programme.current_year}"),
        round6(fitted).alias(f"fitted_{programme.current_year}"),
        round6(slope).alias("slope"),
        round6(forecast).alias(f"forecast_{programme.current_year + 1}"),
    )


def rate_model_cross_validation(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Cross-validate four simple models of the current rate, returning RMSE and MAE per fold.

    The first pass computes per-fold moments, which are sufficient to fit every model. The second
    pass evaluates the models on the held-out folds.
    """
    variables = {
        "before": exact_rate("base_"),
        "score": mean_score("base_"),
        "after": exact_rate("current_"),
    }
    columns = list(variables)
    units = get_units_in_both_years(
        read_scored_students(spark, source, programme), programme
    )
    units = materialize(
        units.withColumns(variables).select(fold().alias("fold"), *columns)
    )
    moments_by_fold = {
        row.fold: Moments.of(row)
        for row in units.groupBy("fold").agg(*moment_columns(columns)).collect()
    }

    def predict_out_of_fold(test_fold: int, features: list[int]) -> Column:
        train_moments = [
            moments
            for fold_id, moments in moments_by_fold.items()
            if fold_id != test_fold
        ]
        if not train_moments or (pooled := Moments.pooled(train_moments)).rank(
            features
        ) < len(features):
            return F.lit(None).cast("double")
        return pooled.prediction(features, columns)

    predictions = {"persistence": F.col("before")}
    for model, features in {"mean": [], "line": [0], "line_score": [0, 1]}.items():
        fold_predictions = F.array(
            *[predict_out_of_fold(fold_id, features) for fold_id in range(FOLDS)]
        )
        predictions[model] = fold_predictions[F.col("fold")]
    errors = units.withColumns(
        {
            model: prediction - F.col("after")
            for model, prediction in predictions.items()
        }
    )
    return (
        errors.unpivot("fold", list(predictions), "model", "error")
        .groupBy("model", "fold")
        .agg(
            F.count("*").alias("units"),
            F.sqrt(F.avg(square(F.col("error")))).alias("rmse"),
            F.avg(F.abs("error")).alias("mae"),
        )
    )


def _within_state_moments(units: DataFrame, columns: list[str]) -> Moments:
    """Compute the moments of `columns` after subtracting each state's means."""
    state_moments = units.groupBy("sigla_uf").agg(*moment_columns(columns))
    scatter_sums = [
        F.expr(f"coalesce(sum(scatter[{i}]), 0)") for i in range(len(columns) ** 2)
    ]
    centred_moments = state_moments.agg(
        sum_or_zero("size").alias("size"),
        F.lit([0.0] * len(columns)).alias("mean"),
        F.array(*scatter_sums).alias("scatter"),
    )
    return Moments.of(centred_moments.first())
