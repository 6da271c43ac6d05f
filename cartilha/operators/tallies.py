"""Additive student counts and sums, from which every rate and mean is derived.

Students are aggregated once at the finest grain that a job needs. Coarser metrics roll up these
stats, which is cheap and, unlike averaging rates, weights every student equally.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.numeric import percent, round2, split_for_summing
from cartilha.programme import Programme

SCORE = "vl_proficiencia_lp"
OUTCOME = "in_alfabetizado"

STAT_COLUMNS = (
    "students",
    "literate",
    "outcome_sum",
    "scored",
    "score_coarse",
    "score_fine",
    "identified",
)


def aggregate_student_stats(students_df: DataFrame, *keys: str) -> DataFrame:
    """Compute all `STAT_COLUMNS` per group, including null keys. Spark prunes unused aggregates."""
    coarse, fine = split_for_summing(F.col(SCORE))
    return students_df.groupBy(*keys).agg(
        F.count("*").alias("students"),
        F.count_if(F.col(OUTCOME) == 1).alias("literate"),
        F.sum(OUTCOME).alias("outcome_sum"),
        F.count(SCORE).alias("scored"),
        F.sum(coarse).alias("score_coarse"),
        F.sum(fine).alias("score_fine"),
        F.count("id_aluno").alias("identified"),
    )


def roll_up_stats(stats_df: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    """Roll up finer-grained stats to `keys`, along with any `extra_aggs`."""
    aggs = {
        name: F.sum(name) for name in STAT_COLUMNS if name in stats_df.columns
    } | extra_aggs
    return stats_df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )


def explode_network_pools(
    stats_df: DataFrame, pools: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Explode each row into one for its network and one per pool that the network belongs to."""
    network = F.col("rede")
    pool_labels = [
        F.when(network.isin(*members), pool) for pool, members in pools.items()
    ]
    return stats_df.withColumn(
        "rede", F.explode(F.array(network, *pool_labels))
    ).filter(network.isNotNull())


def pivot_years(
    stats_df: DataFrame, keys: Sequence[str], programme: Programme
) -> DataFrame:
    """Pivot the two years' stats into `base_` and `current_` columns, defaulting to zero."""
    sum_exprs = [
        f"coalesce(sum({name}) FILTER (WHERE ano = {year}), 0) AS {prefix}{name}"
        for prefix, year in zip(("base_", "current_"), programme.years, strict=True)
        for name in stats_df.columns
        if name not in ("ano", *keys)
    ]
    return stats_df.groupBy(*keys).agg(*map(F.expr, sum_exprs))


def in_both_years() -> Column:
    """Return whether a `pivot_years` row has students in both the base and the current year."""
    return (F.col("base_students") > 0) & (F.col("current_students") > 0)


def published_rate(prefix: str = "") -> Column:
    """Return the mean outcome in percent, rounded as in the scorecards; null without students."""
    return round2(F.try_divide(f"{prefix}outcome_sum", f"{prefix}students") * 100)


def exact_rate(prefix: str = "") -> Column:
    """Return the unrounded percentage of literate students, or null if there are no students."""
    return percent(F.col(f"{prefix}literate"), F.col(f"{prefix}students"))


def mean_score(prefix: str = "") -> Column:
    """Return the unrounded mean of the non-null scores, or null if there are none."""
    total = F.col(f"{prefix}score_coarse") + F.col(f"{prefix}score_fine")
    return F.try_divide(total, f"{prefix}scored")
