"""Data profiling, coverage and completeness reports for the raw sources."""

from collections import defaultdict
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from cartilha.functions.indicators import classify_score
from cartilha.functions.literals import literal
from cartilha.functions.numeric import percent, sum_or_zero
from cartilha.functions.text import named
from cartilha.operators.frames import filter_not_null, union_by_name, union_with_label
from cartilha.operators.joins import lookup
from cartilha.operators.tallies import OUTCOME, SCORE
from cartilha.plans.cleaning import count_dropped_students
from cartilha.plans.inputs import (
    Source,
    read_clean_rows,
    read_eligible_students,
    read_public_students,
    read_raw_events,
    read_raw_rows,
    read_streamed_students,
)
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.schemas import (
    MUNICIPAL,
    MUNICIPAL_RESULTS,
    MUNICIPAL_TARGETS,
    SOURCE_TABLES,
    STUDENTS,
    SourceTable,
    target_column,
)
from cartilha.session import run_concurrently


def source_column_profile(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Compute the null count, exact distinct count, min and max of every raw column, per year.

    Columns of the same type are unpivoted together and partially aggregated before the shuffle.
    This gives far narrower rows than one `count_distinct` per column, which pads each value with
    nulls for all the other columns.
    """
    raw_dfs = run_concurrently(
        spark,
        lambda table: read_raw_rows(spark, source, table, programme.years),
        SOURCE_TABLES,
    )
    column_labels = []
    unpivoted_by_type = defaultdict(list)
    for table, df in raw_dfs.items():
        for dtype, fields in groupby(sorted(df.schema, key=_widest_type), _widest_type):
            columns = [field.name for field in fields]
            values = F.posexplode(
                F.array(*[named(column).cast(dtype) for column in columns])
            )
            unpivoted = df.select(
                F.col(table.year_column).alias("year"), values.alias("column", "value")
            )
            unpivoted_by_type[dtype].append(
                unpivoted.withColumn("column", F.col("column") + len(column_labels))
            )
            column_labels += [
                {"table_name": table.name, "column_name": column} for column in columns
            ]

    def profile_columns(dtype: str) -> DataFrame:
        numeric_value = (F.lit(None) if dtype == "string" else F.col("value")).cast(
            "double"
        )
        return (
            union_by_name(unpivoted_by_type[dtype])
            .groupBy("column", "year", "value")
            .count()
            .groupBy("column", "year")
            .agg(
                F.sum("count").alias("row_count"),
                sum_or_zero(F.when(F.isnull("value"), F.col("count"))).alias(
                    "null_count"
                ),
                F.count("value").alias("distinct_count"),
                F.min(numeric_value).alias("min_value"),
                F.max(numeric_value).alias("max_value"),
            )
        )

    profile = union_by_name(map(profile_columns, unpivoted_by_type))
    label = literal(
        column_labels, "array<struct<table_name:string, column_name:string>>"
    )[F.col("column")]
    measures = profile.drop("column", "year").columns
    return profile.withColumn("name", label).select(
        "name.table_name", "year", "name.column_name", *measures
    )


def _widest_type(field: StructField) -> str:
    """Return the widened type (bigint, double or string) that preserves distinct values."""
    if isinstance(field.dataType, IntegralType):
        return "bigint"
    return "double" if isinstance(field.dataType, NumericType) else "string"


def source_coverage_audit(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Find the municipal networks missing students, an official result or a target, per year."""

    def read_municipal_rows(table: SourceTable) -> DataFrame:
        return read_clean_rows(spark, source, table, programme.years).filter(
            F.col("rede") == MUNICIPAL
        )

    def flag_presence(
        df: DataFrame, flag_name: str, *required_columns: str
    ) -> DataFrame:
        return filter_not_null(df, "id_municipio", *required_columns).select(
            "ano", "id_municipio", F.lit(1).alias(flag_name)
        )

    presence_df = union_by_name(
        [
            flag_presence(
                read_eligible_students(spark, source, programme.years, [MUNICIPAL]),
                "student",
            ),
            flag_presence(
                read_municipal_rows(MUNICIPAL_RESULTS), "result", "taxa_alfabetizacao"
            ),
            flag_presence(
                read_municipal_rows(MUNICIPAL_TARGETS),
                "target",
                target_column(programme.target_year),
            ),
        ]
    )
    coverage = presence_df.groupBy("ano", "id_municipio").agg(
        F.count("student").alias("students"),
        (F.count("result") > 0).alias("has_result"),
        (F.count("target") > 0).alias("has_target"),
    )
    return coverage.filter("NOT (students > 0 AND has_result AND has_target)")


def cleaning_losses(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Count the student rows dropped by each cleaning rule, per year and municipality."""
    return count_dropped_students(
        read_raw_rows(spark, source, STUDENTS, programme.years), "ano", "id_municipio"
    )


def reporting_completeness(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Compute reporting completeness per municipality and streamed year.

    Each public school is expected to report as many students as it tested in the current year.
    `coverage` is the reported outcomes as a percentage of that baseline, and can exceed 100 if a
    cohort has grown. A live rate with low coverage is unreliable.
    """
    students = filter_not_null(
        read_public_students(spark, source, programme, programme.current_year),
        "id_municipio",
        "id_escola",
    )
    expected = students.groupBy("id_municipio", "id_escola").count()
    expected = expected.withColumn(
        "ano", F.explode(F.lit(list(programme.stream_years)))
    )
    school_key = ["ano", "id_municipio", "id_escola"]
    reported_by_school = read_streamed_students(spark, source, programme).groupBy(
        *school_key
    )
    schools = lookup(
        expected, reported_by_school.agg(F.count("*").alias("reported")), school_key
    )
    return schools.groupBy("ano", "id_municipio").agg(
        F.count("*").alias("expected_schools"),
        F.count("reported").alias("reporting_schools"),
        F.sum("count").alias("expected_students"),
        sum_or_zero("reported").alias("reported_students"),
        percent(sum_or_zero("reported"), F.sum("count")).alias("coverage"),
    )


def classify_scores(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Compare the outcome supplied in raw results and events to the one derived from the score."""
    tables = {
        "alunos": read_raw_rows(spark, source, STUDENTS),
        "eventos": read_raw_events(spark, source),
    }
    outcome = F.col(OUTCOME)
    return (
        union_with_label(tables, "table_name")
        .groupBy(
            "table_name",
            F.col("nu_ano_avaliacao").alias("ano"),
            F.isnotnull(SCORE).alias("has_score"),
            F.when(outcome == 0, 0).when(outcome == 1, 1).alias("supplied"),
            classify_score(F.col(SCORE), programme.cutoff).alias("derived"),
        )
        .agg(F.count("*").alias("row_count"))
    )
