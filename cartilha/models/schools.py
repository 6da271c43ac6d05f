"""School mean scores under a random-effects model."""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.literals import create_report_df
from cartilha.operators.frames import filter_not_null
from cartilha.operators.tallies import SCORE
from cartilha.plans.inputs import Source, read_scored_students
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.sources.scratch import materialize

# Search grid used to bracket the optimal ratio of between-school variance to residual variance.
_VARIANCE_RATIOS = np.concatenate([[0.0], np.logspace(-12, 24, 361)])
_BISECTIONS = 60


def shrunken_school_means(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Shrink each school's mean score towards the national mean, more so for smaller schools.

    The likelihood depends only on a few sufficient statistics per school size. A year with n
    students has fewer than sqrt(2n) distinct sizes, so the model is fitted on a small summary
    computed in one pass over the schools.
    """
    students = filter_not_null(
        read_scored_students(spark, source, programme), "id_escola"
    )
    # Merging partial variances can introduce rounding error even when all scores are equal.
    has_variance = F.min(SCORE) < F.max(SCORE)
    schools = materialize(
        students.groupBy("ano", "id_escola").agg(
            F.count("*").alias("students"),
            F.avg(SCORE).alias("raw_mean"),
            F.when(has_variance, F.var_pop(SCORE) * F.count("*"))
            .otherwise(0.0)
            .alias("within_squares"),
        )
    )
    stats_by_size = schools.groupBy("ano", "students").agg(
        F.count("*"), F.avg("raw_mean"), F.var_pop("raw_mean"), F.sum("within_squares")
    )
    summaries = defaultdict(list)
    for year, *summary in sorted(stats_by_size.collect()):
        summaries[year].append(summary)
    fitted_params = [
        (year, *fit_variance_components(*np.array(summary, dtype=float).T))
        for year, summary in summaries.items()
        if any(within_ss > 0 for *_, within_ss in summary)
    ]
    params_df = create_report_df(
        spark,
        fitted_params,
        {"ano": "int", "mu": "double", "tau2": "double", "sigma2": "double"},
    )
    shrunken_mean = F.expr("mu + (raw_mean - mu) * tau2 / (tau2 + sigma2 / students)")
    return (
        schools.drop("within_squares")
        .join(F.broadcast(params_df), "ano")
        .withColumn("shrunken_mean", shrunken_mean)
    )


def fit_variance_components(
    sizes: np.ndarray,
    school_counts: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
    within_ss: np.ndarray,
) -> tuple[float, float, float]:
    """Return the maximum-likelihood national mean, between-school variance and residual variance.

    Each array has one entry per school size in `sizes`: the number of schools, the mean and
    variance of their mean scores, and their within-school sum of squares. The variance ratio
    determines all three estimates, so the profile likelihood is optimised over that ratio alone.
    """
    num_students = sizes @ school_counts

    def evaluate_profile(ratio: float) -> tuple[float, float, float, float]:
        """Return the optimal mean and residual variance, deviance and its derivative at `ratio`."""
        weights = sizes / (1 + sizes * ratio)
        mu = np.average(means, weights=weights * school_counts)
        between_ss = school_counts * (variances + (means - mu) ** 2)
        sigma2 = (within_ss.sum() + weights @ between_ss) / num_students
        deviance = num_students * np.log(sigma2) + school_counts @ np.log1p(
            sizes * ratio
        )
        return (
            mu,
            sigma2,
            deviance,
            weights @ school_counts - weights**2 @ between_ss / sigma2,
        )

    best_idx = int(
        np.argmin([evaluate_profile(ratio)[2] for ratio in _VARIANCE_RATIOS])
    )
    low = _VARIANCE_RATIOS[max(best_idx - 1, 0)]
    high = _VARIANCE_RATIOS[min(best_idx + 1, len(_VARIANCE_RATIOS) - 1)]
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        low, high = (mid, high) if evaluate_profile(mid)[3] < 0 else (low, mid)
    mu, sigma2, *_ = evaluate_profile(low)
    return float(mu), float(low * sigma2), float(sigma2)
