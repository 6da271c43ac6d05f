"""Iterative proportional fitting of weights to two sets of marginal totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.operators.joins import lookup
from cartilha.sources.scratch import Scratch


def rake(
    cells: DataFrame,
    observed_col: str,
    target_col: str,
    coarse_keys: Sequence[str],
    fine_keys: Sequence[str],
    num_iterations: int,
) -> DataFrame:
    """Add a `weight` column that scales the positive observed counts to the target marginals.

    Each iteration fits the totals of the coarse groups, which may be of any size, and then those
    of the fine groups, which must each have few cells. A weight is the product of a coarse and a
    fine factor. Fine factors are derived from the coarse ones, so only the coarse factors are kept
    between iterations. The cells are partitioned by `fine_keys` once, and no iteration reshuffles
    them as long as the factors are small enough to broadcast.
    """
    scratch = Scratch(cells.sparkSession)
    cells = scratch.keep(cells)
    fine_window = Window.partitionBy(*fine_keys)

    def compute_weights(df: DataFrame, factors: DataFrame) -> DataFrame:
        factor = F.col("factor")
        scale = F.sum(target_col).over(fine_window) / F.sum(
            factor * F.col(observed_col)
        ).over(fine_window)
        return lookup(df, factors, coarse_keys).withColumn("weight", factor * scale)

    def update_coarse_factors(df: DataFrame) -> DataFrame:
        scale = F.sum(target_col) / F.sum(F.col("weight") * F.col(observed_col))
        return scratch.keep(
            df.groupBy(*coarse_keys).agg((F.max("factor") * scale).alias("factor"))
        )

    factors = update_coarse_factors(
        cells.withColumns({"factor": F.lit(1.0), "weight": F.lit(1.0)})
    )
    partitioned_cells = (
        cells.repartition(*fine_keys).sortWithinPartitions(*fine_keys).persist()
    )
    try:
        for _ in range(num_iterations - 1):
            factors = update_coarse_factors(compute_weights(partitioned_cells, factors))
    finally:
        partitioned_cells.unpersist()
    return compute_weights(cells, factors).drop("factor")
