"""Audits of duplicate rows and keys in silver, and the join fan-out they cause in gold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.functions.text import named
from cartilha.operators.duplicates import (
    count_duplicates,
    duplicate_examples,
    find_duplicate_keys,
)
from cartilha.operators.frames import filter_not_null, union_with_label
from cartilha.operators.joins import lookup
from cartilha.plans.cleaning import standardize
from cartilha.plans.inputs import Source, read_clean_rows, read_raw_rows
from cartilha.plans.silver import MUNICIPAL_KEY, clean_to_silver
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.schemas import MUNICIPAL_TARGETS, SOURCE_TABLES, STUDENTS, SourceTable
from cartilha.session import run_concurrently
from cartilha.sources.lake import Lake


def audit_duplicates(
    lake: Lake, years: Sequence[int] = DEFAULT_PROGRAMME.years
) -> DataFrame:
    """Count the total rows, duplicate rows and duplicate keys in each silver table. Read-only."""

    def audit_table(table: SourceTable) -> DataFrame:
        return count_duplicates(lake.read_years(table.silver, years), table.key)

    counts = run_concurrently(lake.spark, audit_table, SOURCE_TABLES)
    return union_with_label(
        {table.name: df for table, df in counts.items()}, "table_name"
    )


def silver_duplicate_audit(
    spark: SparkSession,
    folder: str,
    lake_root: str | None = None,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Clean all six extracts into silver and audit the written tables for duplicates."""
    lake = Lake.at(spark, lake_root)
    clean_to_silver(lake, folder, SOURCE_TABLES, programme.years)
    return audit_duplicates(lake, programme.years)


def silver_duplicate_examples(
    spark: SparkSession,
    source: Source,
    limit: int = 6,
    years: Sequence[int] | None = None,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Return the first `limit` rows with a duplicate primary key in each silver table."""
    tables = _read_silver_tables(spark, source, years or programme.years)
    examples = {
        table.name: duplicate_examples(df, table.key, limit)
        for table, df in tables.items()
    }
    return union_with_label(examples, "table_name").select(
        "table_name",
        "example_no",
        "id_aluno",
        "id_municipio",
        "sigla_uf",
        "rede",
        "ano",
    )


def student_key_conflicts(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Return each duplicate student key and the columns that differ between its rows.

    Keys are counted first, so the full column comparison runs only on the few duplicates. For
    extracts, keys are counted before cleaning, so only rows with those keys need to be cleaned.
    """
    students = read_clean_rows(spark, source, STUDENTS, programme.years)
    key_source_df = students
    if not isinstance(source, Lake):
        key_source_df = standardize(
            read_raw_rows(spark, source, STUDENTS, programme.years), STUDENTS
        )
    duplicates = lookup(
        students, find_duplicate_keys(key_source_df, STUDENTS.key), STUDENTS.key, "semi"
    )

    def has_conflict(column: Column) -> Column:
        return (F.min(column) != F.max(column)) | F.count(column).between(
            1, F.count("*") - 1
        )

    non_key_columns = sorted(set(students.columns) - set(STUDENTS.key))
    differing_columns = F.array_compact(
        F.array(*[F.when(has_conflict(named(name)), name) for name in non_key_columns])
    )
    conflicts = duplicates.groupBy(*STUDENTS.key).agg(
        F.count("*").alias("row_count"), differing_columns.alias("differing_columns")
    )
    return conflicts.filter("row_count > 1")


def gold_fanout_audit(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Find municipal scorecard keys that fan out by matching multiple states or target rows."""
    students = filter_not_null(
        read_clean_rows(spark, source, STUDENTS, programme.years), "id_municipio"
    )
    # The collected set is bounded: at most two years times four network values per municipality.
    distinct_keys = students.select("sigla_uf", *MUNICIPAL_KEY).distinct()
    municipalities = distinct_keys.groupBy("id_municipio").agg(
        F.count_distinct(F.struct("sigla_uf")).alias("states"),
        F.collect_set(F.struct("ano", "rede")).alias("groups"),
    )
    groups = filter_not_null(
        municipalities.select("id_municipio", "states", F.inline("groups")), "rede"
    )
    targets = read_clean_rows(spark, source, MUNICIPAL_TARGETS, programme.years)
    target_counts = targets.groupBy(*MUNICIPAL_KEY).agg(
        F.count("*").alias("target_rows")
    )
    return (
        groups.join(target_counts, list(MUNICIPAL_KEY), "left")
        .fillna({"target_rows": 0})
        .withColumn("copies", F.col("states") * F.greatest("target_rows", F.lit(1)))
        .filter(F.col("copies") > 1)
    )


def state_label_conflicts(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Find the inconsistent state codes that duplicate a municipality's scorecard rows.

    `home_state` is the expected code, the most frequent among its students. Each mismatch is
    classified as `missing`, `spelling` (differs only in case or padding) or `other_state`.
    """
    students = filter_not_null(
        read_clean_rows(spark, source, STUDENTS, programme.years), "id_municipio"
    )
    state_counts = students.groupBy("id_municipio", "sigla_uf").agg(
        F.count("*").alias("students")
    )
    frequency_window = Window.partitionBy("id_municipio").orderBy(
        F.isnull("sigla_uf"), F.desc("students"), "sigla_uf"
    )
    is_spelling_variant = F.upper(F.trim("sigla_uf")) == F.upper(F.trim("home_state"))
    mismatch_type = (
        F.when(F.isnull("sigla_uf"), "missing")
        .when(is_spelling_variant, "spelling")
        .otherwise("other_state")
    )
    return (
        state_counts.withColumn(
            "home_state", F.first("sigla_uf").over(frequency_window)
        )
        .filter("sigla_uf IS DISTINCT FROM home_state")
        .withColumn("fault", mismatch_type)
    )


def _read_silver_tables(
    spark: SparkSession, source: Source, years: Sequence[int]
) -> dict[SourceTable, DataFrame]:
    return run_concurrently(
        spark, lambda table: read_clean_rows(spark, source, table, years), SOURCE_TABLES
    )
