"""Skew-tolerant running totals, exact percentiles, top-N rows and latest rows per group.

A window function processes each group in a single task, which fails when one municipality or year
accounts for much of the data. These operators return the same results without that bottleneck.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.operators.joins import lookup
from cartilha.operators.slicing import RangeBoundaries


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **measures: Column
) -> DataFrame:
    """Add a running total and a group total for each measure, for groups of any size.

    `<name>_through` sums up to and including the current row and its ties, and `<name>_total` sums
    the whole group. The `order_by` columns must be numeric and the measures non-null. `df` is
    scanned several times, so it should be materialized.

    Rows are shuffled once, by group and slice. Only groups that contain a range boundary are split,
    so the table of slice offsets has at most three rows per boundary, which limits its broadcast
    size. A very frequent value becomes a boundary. Rows equal to a boundary get their totals from
    the offsets table alone, so they are salted across all tasks.
    """
    sliced, is_split = _assign_slices(df, keys, order_by)
    slice_keys = [*keys, "_slice", "_tied"]
    offsets = _compute_slice_offsets(sliced.filter(is_split), keys, measures)

    sliced = sliced.withColumn("_salt", F.when(F.col("_tied"), F.spark_partition_id()))
    running_window = Window.partitionBy(*slice_keys, "_salt").orderBy(*order_by)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_sums, group_sums = {}, {}
    for name, measure in measures.items():
        running_col = f"{name}_through"
        total_col = f"{name}_total"
        offset = F.col(f"_{name}")
        slice_sums[running_col] = F.sum(measure).over(running_window)
        slice_sums[total_col] = F.sum(measure).over(full_window)
        local_sum = F.when(F.col("_tied"), offset["own"]).otherwise(F.col(running_col))
        group_sums[running_col] = F.coalesce(offset["before"], F.lit(0)) + local_sum
        group_sums[total_col] = F.coalesce(offset["total"], F.col(total_col))
    joined = lookup(sliced.withColumns(slice_sums), F.broadcast(offsets), slice_keys)
    return joined.withColumns(group_sums).select(*df.columns, *group_sums)


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Add a `_slice` index and a `_tied` flag for rows equal to their slice's upper boundary.

    Also return a filter condition that matches the rows of split groups.
    """
    sliced = df.withColumn("_group", F.xxhash64(F.lit(0), *keys))
    boundaries = RangeBoundaries.sample(sliced, F.struct("_group", *order_by))
    split_groups = ", ".join(
        map(str, {boundary["_group"] for boundary in boundaries.values})
    )
    is_split = F.expr(f"_group IN ({split_groups})") if split_groups else F.lit(False)

    sort_key = F.col("_position")
    sliced = sliced.withColumn(
        "_position", F.when(is_split, F.struct("_group", *order_by))
    )
    sliced = sliced.withColumn("_slice", boundaries.count_below(sort_key))
    is_on_boundary = sort_key.isNotNull() & sort_key.eqNullSafe(
        boundaries.at(F.col("_slice"))
    )
    return sliced.withColumn("_tied", is_on_boundary), is_split


def _compute_slice_offsets(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Compute the running-total offsets for each group, `_slice` and `_tied` flag.

    Each measure gets a struct of its subtotal (`own`), the sum of the preceding subtotals
    (`before`) and the group `total`.
    """
    sum_exprs = [F.sum(measure).alias(f"_{name}") for name, measure in measures.items()]
    subtotals = df.groupBy(*keys, "_slice", "_tied").agg(
        F.max("_group").alias("_group"), *sum_exprs
    )
    group_window = Window.partitionBy("_group", *keys)
    preceding_window = group_window.orderBy("_slice", "_tied").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def build_offset(column: str) -> Column:
        return F.struct(
            F.col(column).alias("own"),
            F.sum(column).over(preceding_window).alias("before"),
            F.sum(column).over(group_window).alias("total"),
        )

    return subtotals.withColumns(
        {f"_{name}": build_offset(f"_{name}") for name in measures}
    ).drop("_group")


def percentile(value_col: str, count_prefix: str, quantile: float) -> Column:
    """Aggregate `with_running_totals` output into an exact, linearly interpolated percentile.

    `count_prefix` names the measure that counts rows in ascending order of `value_col`.
    """
    running_count = F.col(f"{count_prefix}_through")
    rank = quantile * (F.col(f"{count_prefix}_total") - 1)
    lower = F.min(F.when(running_count > F.floor(rank), F.col(value_col)))
    upper = F.min(F.when(running_count > F.ceil(rank), F.col(value_col)))
    fraction = F.max(rank - F.floor(rank))
    return F.when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Return each group's `row_count` and the named percentiles of `value_col`.

    `df` should be materialized and `value_col` must be non-null. `weight` optionally names a
    column of frequency weights.
    """
    weighted = df.select(
        *keys, value_col, (F.col(weight) if weight else F.lit(1)).alias("_weight")
    )
    running_counts = with_running_totals(
        weighted, keys, [value_col], rows=F.col("_weight")
    )
    return running_counts.groupBy(*keys).agg(
        F.sum("_weight").alias("row_count"),
        *[
            percentile(value_col, "rows", quantile).alias(name)
            for name, quantile in quantiles.items()
        ],
    )


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    For `n` up to 1,000, Spark also applies the limit before the shuffle, so each task emits at
    most `n` rows per group regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row of each group, followed by any `aggregates` over the whole group.

    Using an aggregation instead of a window allows partial aggregation before the shuffle and also
    works on streaming DataFrames.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    grouped = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("_latest"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return grouped.select(*keys, "_latest.*", *aggregates).select(
        *df.columns, *aggregates
    )
