"""Inequality between municipalities, networks and schools."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.numeric import percent, round6, square
from cartilha.operators.frames import filter_not_null
from cartilha.operators.joins import lookup
from cartilha.operators.ordered import (
    exact_percentiles,
    percentile,
    with_running_totals,
)
from cartilha.operators.tallies import (
    OUTCOME,
    SCORE,
    exact_rate,
    mean_score,
    aggregate_student_stats,
)
from cartilha.plans.inputs import (
    Source,
    read_public_students,
    read_published_students,
    read_scored_students,
)
from cartilha.plans.scorecards import (
    RATE,
    STATE_KEY,
    compute_municipal_rates_by_state,
    build_student_stats,
)
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.schemas import MUNICIPAL, STATE_RUN
from cartilha.sources.scratch import materialize

_STATE_KEY = ("ano", "sigla_uf")
_MUNICIPALITY_KEY = (*_STATE_KEY, "id_municipio")

# The median absolute deviation of a standard normal distribution.
_NORMAL_MAD = 0.6745


def state_inequality(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Compute the range, p10, p90 and student-weighted Gini of each state's municipal rates.

    In the Gini coefficient's sum of pairwise differences, a rate is added once per student below
    it and subtracted once per student above it. Running totals give both counts, which avoids a
    self-join.
    """
    municipal_stats = aggregate_student_stats(
        filter_not_null(
            read_public_students(spark, source, programme), *_MUNICIPALITY_KEY
        ),
        *_MUNICIPALITY_KEY,
    )
    histogram = municipal_stats.groupBy(*_STATE_KEY, exact_rate().alias("rate")).agg(
        F.count("*").alias("places"), F.sum("students").alias("students")
    )
    running_totals = with_running_totals(
        materialize(histogram),
        _STATE_KEY,
        ["rate"],
        places=F.col("places"),
        students=F.col("students"),
    )
    students_below = F.col("students_through") - F.col("students")
    students_above = F.col("students_total") - F.col("students_through")
    weighted_rate = F.col("rate") * F.col("students")
    gini = F.try_divide(
        F.sum(
            weighted_rate * (students_below - students_above) / F.col("students_total")
        ),
        F.sum(weighted_rate),
    )
    return running_totals.groupBy(*_STATE_KEY).agg(
        F.sum("places").alias("municipalities"),
        round6(F.max("rate") - F.min("rate")).alias("spread"),
        round6(percentile("rate", "places", 0.1)).alias("p10"),
        round6(percentile("rate", "places", 0.9)).alias("p90"),
        round6(gini).alias("gini"),
    )


def spread_extremes(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Return the municipalities with the highest and lowest rate for each state scorecard spread.

    Student counts are included because a spread between two very small municipalities is noise.
    Ties are broken by lowest ID.
    """
    municipal_rates = compute_municipal_rates_by_state(
        materialize(
            build_student_stats(read_published_students(spark, source, programme))
        )
    )
    output_cols = [
        "id_municipio",
        F.col(RATE).alias("rate"),
        F.col("total_alunos_avaliados").alias("students"),
    ]
    extremes = [
        F.min_by(
            F.struct(F.lit(label).alias("extreme"), *output_cols),
            F.struct(sign * F.col(RATE), "id_municipio"),
        )
        for label, sign in (("best", -1), ("worst", 1))
    ]
    return municipal_rates.groupBy(*STATE_KEY).agg(F.inline(F.array(*extremes)))


def network_gap(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Compute the state-run minus municipal rate, overall and within municipalities with both."""
    counts = {}
    for prefix, network in (("state_", STATE_RUN), ("city_", MUNICIPAL)):
        is_in_network = F.col("rede") == network
        counts[f"{prefix}students"] = F.count_if(is_in_network)
        counts[f"{prefix}literate"] = F.count_if(is_in_network & (F.col(OUTCOME) == 1))
    students = filter_not_null(
        read_public_students(spark, source, programme), *_MUNICIPALITY_KEY
    )
    municipal_stats = students.groupBy(*_MUNICIPALITY_KEY).agg(
        *[count.alias(name) for name, count in counts.items()]
    )

    def pooled_rate(prefix: str) -> Column:
        return percent(F.sum(f"{prefix}literate"), F.sum(f"{prefix}students"))

    local_gap = exact_rate("state_") - exact_rate("city_")
    state_run_count = F.col("state_students").cast("double")
    municipal_count = F.col("city_students")
    weight = F.try_divide(
        state_run_count * municipal_count, state_run_count + municipal_count
    )
    gaps = municipal_stats.groupBy(*_STATE_KEY).agg(
        round6(pooled_rate("state_") - pooled_rate("city_")).alias("raw_gap"),
        F.count(local_gap).alias("paired_municipalities"),
        round6(F.try_divide(F.sum(weight * local_gap), F.sum(weight))).alias(
            "paired_gap"
        ),
    )
    return filter_not_null(gaps, "raw_gap")


def score_variance_split(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Decompose state score variance: between municipalities, between schools and within schools.

    Each level's sum of squares adds up its squared group totals divided by group size. A variance
    component comes from the difference of two such sums. Scores are centred on the cutoff to limit
    precision loss in the subtraction.
    """
    students = filter_not_null(
        read_scored_students(spark, source, programme), *_MUNICIPALITY_KEY, "id_escola"
    )
    centred_score = F.col(SCORE) - programme.cutoff
    stats = students.groupBy(*_MUNICIPALITY_KEY, "id_escola").agg(
        F.count("*").alias("students"),
        F.sum(centred_score).alias("total"),
        F.sum(square(centred_score)).alias("student"),
    )
    explained_sum_sq = square(F.col("total")) / F.col("students")
    sum_cols = ["students", "total", "student"]
    for finer_level, keys in (
        ("school", _MUNICIPALITY_KEY),
        ("municipality", _STATE_KEY),
    ):
        stats = stats.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in sum_cols],
            F.sum(explained_sum_sq).alias(finer_level),
        )
        sum_cols.append(finer_level)

    def variance(finer_level: str, coarser_level: str) -> Column:
        return round6((F.col(finer_level) - F.col(coarser_level)) / F.col("students"))

    return stats.withColumn("state", explained_sum_sq).select(
        *_STATE_KEY,
        "students",
        variance("student", "state").alias("total_variance"),
        variance("municipality", "state").alias("between_municipalities"),
        variance("school", "municipality").alias("between_schools"),
        variance("student", "school").alias("within_schools"),
    )


def school_outliers(
    spark: SparkSession,
    source: Source,
    fewest_students: int = 10,
    threshold: float = 3.5,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Return schools whose mean score has an absolute robust z-score above `threshold`.

    The z-score uses the median and median absolute deviation (MAD) of the state's school means.
    """
    students = filter_not_null(
        read_scored_students(spark, source, programme), "sigla_uf", "id_escola"
    )
    schools = materialize(
        aggregate_student_stats(students, *_STATE_KEY, "id_escola")
        .filter(F.col("students") >= fewest_students)
        .select(*_STATE_KEY, "id_escola", "students", mean_score().alias("mean_score"))
    )

    def with_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        medians = exact_percentiles(df, _STATE_KEY, value_col, {output_col: 0.5})
        return lookup(df, medians.drop("row_count"), _STATE_KEY)

    deviation = F.col("mean_score") - F.col("state_median")
    centred = with_median(schools, "mean_score", "state_median").withColumn(
        "distance", F.abs(deviation)
    )
    schools_with_mad = with_median(materialize(centred), "distance", "typical_distance")
    robust_z = F.try_divide(_NORMAL_MAD * deviation, F.col("typical_distance"))
    return (
        schools_with_mad.withColumn("robust_z", robust_z)
        .filter(F.abs("robust_z") > threshold)
        .drop("distance", "typical_distance")
    )
