"""Audit sampling, bootstrap standard errors and non-response weighting.

Random values come from a seeded hash of each row. Unlike `rand`, this is deterministic regardless
of partitioning or task retries.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.numeric import sum_columns, percent
from cartilha.functions.text import named
from cartilha.operators.frames import filter_not_null
from cartilha.operators.ordered import get_top_n_per_group
from cartilha.operators.raking import rake
from cartilha.operators.tallies import SCORE, aggregate_student_stats
from cartilha.plans.inputs import (
    Source,
    read_enrolled_students,
    read_public_students,
    read_scored_students,
)
from cartilha.programme import DEFAULT_PROGRAMME, Programme

# The Poisson(1) CDF, truncated at the resolution of a 32-bit uniform draw.
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def stratified_audit_sample(
    spark: SparkSession,
    source: Source,
    per_stratum: int = 20,
    seed: int = 0,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Sample up to `per_stratum` test results per year and municipality, with sampling weights."""
    stratum_key = ["ano", "id_municipio"]
    students = filter_not_null(
        read_scored_students(spark, source, programme), "id_municipio"
    )
    row_hash = F.xxhash64(F.lit(seed), *map(named, students.columns)).alias("lot")
    candidates = students.select(
        *stratum_key, "id_aluno", "id_escola", F.col(SCORE).alias("score"), row_hash
    )
    sample = get_top_n_per_group(
        candidates,
        stratum_key,
        ["lot", "id_aluno", "id_escola", "score"],
        per_stratum,
        "draw_no",
    )
    size = F.count("*")
    stratum_sizes = students.groupBy(*stratum_key).agg(
        size.alias("stratum_size"),
        (size / F.least(size, F.lit(per_stratum))).alias("weight"),
    )
    return sample.join(stratum_sizes, stratum_key).select(
        *stratum_key,
        "draw_no",
        "stratum_size",
        "weight",
        "id_aluno",
        "id_escola",
        "score"
    )


def bootstrap_rate_errors(
    spark: SparkSession,
    source: Source,
    resamples: int = 300,
    fewest_schools: int = 20,
    seed: int = 0,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Estimate the standard error and 95% confidence interval of each state's rate.

    Uses a Poisson bootstrap clustered by school, which needs no coordination between tasks.
    Resample 0 gives every school a weight of 1, so it yields the observed values.
    """
    state_key = ["ano", "sigla_uf"]
    students = filter_not_null(
        read_public_students(spark, source, programme), "sigla_uf", "id_escola"
    )
    is_observed = F.col("resample") == 0
    weight = F.when(is_observed, 1).otherwise(
        _poisson_draw(F.xxhash64("lot", "resample"))
    )
    resample_stats = (
        aggregate_student_stats(students, *state_key, "id_escola")
        .withColumn("lot", F.xxhash64(F.lit(seed), *state_key, "id_escola"))
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(resamples))))
        .withColumn("times", weight)
        .groupBy(*state_key, "resample")
        .agg(
            F.count("*").alias("schools"),
            F.sum(F.col("times") * F.col("students")).alias("students"),
            F.sum(F.col("times") * F.col("literate")).alias("literate"),
        )
    )
    rate = percent(F.col("literate"), F.col("students"))
    resampled_rate = F.when(~is_observed & (F.col("schools") >= fewest_schools), rate)
    return resample_stats.groupBy(*state_key).agg(
        F.max("schools").alias("schools"),
        F.max(F.when(is_observed, F.col("students"))).alias("students"),
        F.max(F.when(is_observed, rate)).alias("rate"),
        F.stddev_samp(resampled_rate).alias("std_error"),
        F.percentile(resampled_rate, 0.025).alias("rate_low"),
        F.percentile(resampled_rate, 0.975).alias("rate_high"),
    )


def absence_raking(
    spark: SparkSession,
    source: Source,
    sweeps: int = 15,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Rake tested students to match enrolment totals by state and network, and by municipality."""
    cell_key = ["ano", "sigla_uf", "id_municipio", "rede"]
    cells = (
        filter_not_null(read_enrolled_students(spark, source, programme), *cell_key)
        .filter(F.col("rede").isin(*programme.public_networks))
        .groupBy(*cell_key)
        .agg(F.count("*").alias("enrolled"), F.count_if("is_tested").alias("tested"))
        .filter(F.col("tested") > 0)
    )
    return rake(
        cells,
        "tested",
        "enrolled",
        ["ano", "sigla_uf", "rede"],
        ["ano", "id_municipio"],
        sweeps,
    )


def _poisson_draw(hash_value: Column) -> Column:
    uniform = F.shiftrightunsigned(hash_value, 32) / 2**32
    return sum_columns((uniform >= bound).cast("int") for bound in _POISSON_CDF)
