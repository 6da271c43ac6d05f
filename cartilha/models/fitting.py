"""Model fitting utilities: moments, least squares, standardisation and shrinkage."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartilha.functions.numeric import sum_columns, square
from cartilha.operators.frames import filter_not_null
from cartilha.operators.joins import lookup
from cartilha.sources.scratch import materialize

FOLDS = 5

# Relative tolerance below which variation is treated as floating-point error.
EPSILON = 1e-10


def fold() -> Column:
    """Return a municipality's validation fold, shared by all its networks to prevent leakage."""
    return F.pmod("id_municipio", F.lit(FOLDS)).cast("int")


def is_held_out() -> Column:
    """Return whether a municipality is in the holdout set."""
    return fold() == 0


def moment_columns(columns: Sequence[str]) -> list[Column]:
    """Build the aggregate expressions required by `Moments.of`."""
    means = ", ".join(f"avg({name})" for name in columns)
    pairs = map(sorted, product(columns, repeat=2))
    scatter = ", ".join(f"covar_pop({x}, {y}) * count(*)" for x, y in pairs)
    return [
        F.expr("count(*) AS size"),
        F.expr(f"array({means}) AS mean"),
        F.expr(f"array({scatter}) AS scatter"),
    ]


@dataclass(frozen=True)
class Moments:
    """Row count, means and scatter matrix of a set of columns, with the outcome column last."""

    size: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, row: Row) -> Self:
        """Create an instance from a row of `moment_columns` aggregates."""
        mean = np.array(row["mean"], dtype=float)
        return cls(
            row["size"],
            mean,
            np.array(row["scatter"], dtype=float).reshape(len(mean), -1),
        )

    @classmethod
    def pooled(cls, groups: Sequence[Self]) -> Self:
        """Merge the moments of one or more groups of rows."""
        size = sum(group.size for group in groups)
        mean = sum(group.size * group.mean for group in groups) / size
        scatter = sum(
            group.scatter + group.size * np.outer(group.mean - mean, group.mean - mean)
            for group in groups
        )
        return cls(size, mean, scatter)

    def rank(self, feature_indices: Sequence[int]) -> int:
        """Return the numerical rank of the selected features' correlation matrix."""
        correlation, _ = self._correlation(feature_indices)
        return int((np.linalg.eigvalsh(correlation) > EPSILON).sum())

    def slopes(self, feature_indices: Sequence[int]) -> list[float]:
        """Return least-squares coefficients, using the minimum-norm solution if rank-deficient."""
        correlation, scale = self._correlation(feature_indices)
        inverse = np.linalg.pinv(correlation, rcond=EPSILON, hermitian=True)
        return (
            scale * (inverse @ (scale * self.scatter[list(feature_indices), -1]))
        ).tolist()

    def terms(
        self, feature_indices: Sequence[int], columns: Sequence[str]
    ) -> list[Column]:
        """Return each feature's contribution to the prediction, relative to the mean outcome."""
        return [
            slope * (F.col(columns[index]) - float(self.mean[index]))
            for index, slope in zip(
                feature_indices, self.slopes(feature_indices), strict=True
            )
        ]

    def prediction(
        self, feature_indices: Sequence[int], columns: Sequence[str]
    ) -> Column:
        """Build the least-squares prediction column from the selected features."""
        return sum_columns(
            [F.lit(float(self.mean[-1])), *self.terms(feature_indices, columns)]
        )

    def residual_variance(self, feature_indices: Sequence[int]) -> float:
        """Return the mean squared error of `prediction` on the training rows."""
        explained = np.dot(
            self.slopes(feature_indices), self.scatter[list(feature_indices), -1]
        )
        return max(float(self.scatter[-1, -1] - explained), 0.0) / self.size

    def _correlation(
        self, feature_indices: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        feature_scatter = self.scatter[np.ix_(feature_indices, feature_indices)]
        norms = np.sqrt(np.diag(feature_scatter))
        has_variance = norms > EPSILON * np.sqrt(self.size) * (
            1 + np.abs(self.mean[list(feature_indices)])
        )
        scale = np.divide(1, norms, out=np.zeros_like(norms), where=has_variance)
        return feature_scatter * np.outer(scale, scale), scale


def standardize(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Materialize `df`, add z-scores of `columns` (0 if constant), and also return their names."""
    df = materialize(df)
    stddev_exprs = [
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in columns
    ]
    means, stddevs = df.agg(
        F.array(*map(F.avg, columns)), F.array(*stddev_exprs)
    ).first()
    z_scores = {
        f"z_{name}": (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(columns, means, stddevs, strict=True)
    }
    return df.withColumns(z_scores), list(z_scores)


def with_group_effect(
    df: DataFrame,
    group_col: str,
    residual: Column,
    sample_size: Column,
    noise_variance: float,
    output_col: str,
) -> DataFrame:
    """Add each group's mean residual, shrunk towards zero according to its sampling variance.

    Each row's `residual` is a sum over `sample_size` observations, each with `noise_variance`.
    Between-group variance is estimated by the method of moments. Null and unseen groups get zero.
    """
    totals = (
        filter_not_null(df, group_col)
        .groupBy(group_col)
        .agg(F.sum(residual).alias("sum"), F.sum(sample_size).alias("size"))
    )
    totals = materialize(totals.filter("size > 0"))
    excess_variance = square(F.col("sum")) / F.col("size") - noise_variance
    [between_variance] = totals.agg(F.sum(excess_variance) / F.sum("size")).first()
    if between_variance is None or between_variance <= 0:
        return df.withColumn(output_col, F.lit(0.0))
    effects = totals.select(
        group_col,
        (F.col("sum") / (F.col("size") + noise_variance / between_variance)).alias(
            output_col
        ),
    )
    return lookup(df, effects, [group_col]).fillna({output_col: 0.0})
