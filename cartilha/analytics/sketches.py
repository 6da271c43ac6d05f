"""Approximate quantiles and distinct counts from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.sketches import distinct_estimate, distinct_sketch
from cartilha.operators.frames import filter_not_null
from cartilha.operators.tallies import SCORE
from cartilha.plans.inputs import Source, read_raw_rows, read_scored_students
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.schemas import STUDENTS
from cartilha.sources.lake import Lake

COVERAGE_SKETCHES_TABLE = "gold/cobertura"

# Limits the quantile rank error to 0.1% of the group size.
_QUANTILE_ACCURACY = 1000


def approx_score_quantiles(
    spark: SparkSession,
    source: Source,
    points: Sequence[int] = (5, 25, 50, 75, 95),
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Estimate state and national score percentiles. Only the quantile sketches are shuffled."""
    estimates = F.percentile_approx(
        SCORE, [pct / 100 for pct in points], _QUANTILE_ACCURACY
    )
    quantiles = (
        read_scored_students(spark, source, programme)
        .groupingSets([["ano"], ["ano", "sigla_uf"]], "ano", "sigla_uf")
        .agg(
            F.when(F.grouping("sigla_uf") == 1, "brasil")
            .otherwise("uf")
            .alias("nivel"),
            F.count("*").alias("students"),
            F.map_from_arrays(F.lit(list(points)), estimates).alias("scores"),
        )
        .filter("nivel = 'brasil' OR sigla_uf IS NOT NULL")
    )
    exploded = quantiles.select("*", F.explode("scores").alias("pct", "score"))
    return exploded.select("nivel", "ano", "sigla_uf", "pct", "students", "score")


def coverage_sketches(raw_students: DataFrame) -> DataFrame:
    """Count rows and build student, school and municipality HLL sketches per year and state."""
    year = F.col(STUDENTS.year_column)
    # Student IDs are only unique within a year, so the key includes the year.
    student_key = F.when(F.isnotnull("id_aluno"), F.xxhash64(year, "id_aluno"))
    return (
        filter_not_null(raw_students, "sg_uf")
        .groupBy(year.alias("ano"), F.col("sg_uf").alias("sigla_uf"))
        .agg(
            F.count("*").alias("row_count"),
            distinct_sketch(student_key).alias("students"),
            distinct_sketch("id_escola").alias("schools"),
            distinct_sketch("co_municipio").alias("municipalities"),
        )
    )


def coverage_estimates(sketches: DataFrame) -> DataFrame:
    """Merge `coverage_sketches` into distinct count estimates over a cube of year and state."""
    return sketches.cube("ano", "sigla_uf").agg(
        F.sum("row_count").alias("row_count"),
        *[
            distinct_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("students", "schools", "municipalities")
        ],
    )


def approx_distinct_rollup(
    spark: SparkSession,
    source: Source,
    lake_root: str | None = None,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Write the coverage sketches and estimate distinct student, school and municipality counts."""
    sketches = coverage_sketches(
        read_raw_rows(spark, source, STUDENTS, programme.years)
    )
    stored_sketches = Lake.at(spark, lake_root).replace_years(
        COVERAGE_SKETCHES_TABLE, sketches, programme.years
    )
    return coverage_estimates(stored_sketches)
