"""Exact statistics of the score distribution."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.functions.numeric import sum_columns, clamp, percent, square
from cartilha.operators.frames import filter_not_null
from cartilha.operators.joins import lookup
from cartilha.operators.ordered import exact_percentiles, with_running_totals
from cartilha.operators.tallies import SCORE
from cartilha.plans.inputs import Source, read_scored_students
from cartilha.plans.silver import MUNICIPAL_KEY
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.schemas import LEVEL_BOUNDS, LEVEL_COLUMNS
from cartilha.sources.scratch import materialize


def proficiency_levels(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Return the percentage of students per proficiency level, in the official municipal layout."""
    level = sum_columns((F.col(SCORE) >= bound).cast("int") for bound in LEVEL_BOUNDS)
    students = filter_not_null(
        read_scored_students(spark, source, programme), "id_municipio"
    )
    students = students.withColumn("level", level)
    percentages = [
        percent(F.count_if(F.col("level") == index), F.count("*")).alias(name)
        for index, name in enumerate(LEVEL_COLUMNS)
    ]
    return students.groupBy(*MUNICIPAL_KEY).agg(
        F.count("*").alias("students"), *percentages
    )


def cutoff_sensitivity(
    spark: SparkSession,
    source: Source,
    lowest: int = 700,
    highest: int = 790,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Compute each state's rate and rank for every integer cutoff from `lowest` to `highest`.

    Students are aggregated once into a histogram with one bin per cutoff, so only the histogram
    is replicated for each cutoff.
    """
    students = filter_not_null(
        read_scored_students(spark, source, programme), "sigla_uf"
    )
    score_bin = F.floor(clamp(F.col(SCORE), lowest - 1, highest)).alias("reached")
    histograms = (
        students.groupBy("ano", "sigla_uf", score_bin)
        .count()
        .groupBy("ano", "sigla_uf")
        .agg(
            F.sum("count").alias("students"),
            F.collect_list(F.struct("reached", "count")).alias("bins"),
        )
    )
    passing_counts = F.filter("bins", lambda bin_: bin_["reached"] >= F.col("cutoff"))[
        "count"
    ]
    at_or_above = F.aggregate(
        passing_counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    rank_window = Window.partitionBy("ano", "cutoff").orderBy(F.desc("rate"))
    return (
        histograms.withColumn(
            "cutoff", F.explode(F.sequence(F.lit(lowest), F.lit(highest)))
        )
        .select(
            "ano", "sigla_uf", "cutoff", "students", at_or_above.alias("at_or_above")
        )
        .withColumn("rate", percent(F.col("at_or_above"), F.col("students")))
        .withColumn("state_rank", F.rank().over(rank_window).cast("bigint"))
    )


def cutoff_bunching(
    spark: SparkSession,
    source: Source,
    width: float = 5.0,
    critical_z: float = 3.0,
    least_excess: float = 0.05,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Test each municipality for bunching of scores within `width` points of the cutoff.

    A sloped distribution puts more scores on one side even without manipulation, so
    `expected_above` uses the slope estimated from the next three widths on either side. An excess
    greater than both `critical_z` standard deviations and `least_excess` times the expected count
    suggests that scores just below the cutoff were inflated.
    """
    margin = F.col(SCORE) - programme.cutoff
    bands = {
        "far_below": (-4, -1),
        "just_below": (-1, 0),
        "just_above": (0, 1),
        "far_above": (1, 4),
    }

    def is_in_band(low: int, high: int) -> Column:
        return (margin >= low * width) & (margin < high * width)

    students = filter_not_null(
        read_scored_students(spark, source, programme), "id_municipio"
    )
    band_counts = (
        students.filter(is_in_band(-4, 4))
        .groupBy("ano", "id_municipio")
        .agg(
            *[F.count_if(is_in_band(*band)).alias(name) for name, band in bands.items()]
        )
    )
    # The midpoints of the outer bands are five times as far apart as those of the inner bands.
    far_below = F.col("far_below") + 0.5
    far_above = F.col("far_above") + 0.5
    distance_ratio = 5
    expected_share = 1 / (1 + F.pow(far_below / far_above, 1 / distance_ratio))
    inner_count = F.col("just_below") + F.col("just_above")
    excess = F.col("just_above") - inner_count * expected_share
    variance = inner_count * expected_share * (1 - expected_share)
    z = excess / F.sqrt(
        variance + square(variance / distance_ratio) * (1 / far_below + 1 / far_above)
    )
    return band_counts.filter(inner_count > 0).select(
        "ano",
        "id_municipio",
        "just_below",
        "just_above",
        (inner_count * expected_share).alias("expected_above"),
        z.alias("z"),
        (
            (z > critical_z) & (excess > least_excess * inner_count * expected_share)
        ).alias("suspect"),
    )


def municipal_score_percentiles(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Compute the exact 10th, 25th, 50th, 75th and 90th score percentiles per municipality."""
    keys = ["ano", "id_municipio"]
    students = filter_not_null(
        read_scored_students(spark, source, programme), "id_municipio"
    )
    quantiles = {f"p{pct}": pct / 100 for pct in (10, 25, 50, 75, 90)}
    histogram = materialize(students.groupBy(*keys, SCORE).count())
    percentiles = exact_percentiles(histogram, keys, SCORE, quantiles, weight="count")
    return percentiles.withColumnRenamed("row_count", "students")


def student_percentile_rank(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Compute each student's national and municipal percentile rank (percent scoring at or below).

    Student rows are materialized once. The national rank comes from each year's score histogram.
    """
    students = materialize(
        read_scored_students(spark, source, programme).select(
            "id_aluno", "ano", "id_municipio", F.col(SCORE).alias("score")
        )
    )
    percentile_rank = percent(F.col("peers_through"), F.col("peers_total"))
    histogram = materialize(students.groupBy("ano", "score").count())
    national_ranks = with_running_totals(
        histogram, ["ano"], ["score"], peers=F.col("count")
    )
    national_ranks = national_ranks.select(
        "ano", "score", percentile_rank.alias("national_percentile")
    )
    municipal_ranks = with_running_totals(
        students, ["ano", "id_municipio"], ["score"], peers=F.lit(1)
    )
    return lookup(municipal_ranks, national_ranks, ["ano", "score"]).select(
        *students.columns,
        "national_percentile",
        F.when(F.isnotnull("id_municipio"), percentile_rank).alias(
            "municipal_percentile"
        ),
    )
