"""Silver layer: cleaned tables, and students joined with the official municipal results."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.errors import RowCountError
from cartilha.functions.literals import create_report_df
from cartilha.operators.frames import union_with_label
from cartilha.operators.joins import FanOut, lookup, measure_fan_out, require_no_fan_out
from cartilha.plans import bronze, cleaning
from cartilha.plans.inputs import Source, read_clean_rows, filter_years
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.schemas import (
    MUNICIPAL_RESULTS,
    SOURCE_TABLES,
    STATE_RESULTS,
    STUDENTS,
    TARGET_TABLES,
    SourceTable,
)
from cartilha.session import validate_and_write, run_concurrently
from cartilha.sources.lake import Lake

log = logging.getLogger(__name__)

INTEGRATED = "silver/integrado"
MUNICIPAL_KEY = ("ano", "id_municipio", "rede")
OFFICIAL_RATE = "mun_taxa_alfabetizacao"


def clean_layer(
    lake: Lake,
    years: Sequence[int] = DEFAULT_PROGRAMME.years,
    strict: bool = True,
    cluster: bool = False,
) -> DataFrame:
    """Clean the given years of all six bronze tables and return the row counts after each step.

    Args:
        strict: Fail without writing any table if a tested student has no outcome. Otherwise such
            students are counted as rejected and dropped.
        cluster: Cluster students by municipality, at the cost of an extra shuffle. Once there are
            more files than a municipality has students, downstream jobs need this to benefit from
            map-side aggregation. Spark splits very large municipalities across several files.
    """
    raw_dfs = run_concurrently(
        lake.spark, lambda table: lake.read_years(table.bronze, years), SOURCE_TABLES
    )
    return clean_tables(lake, raw_dfs, years, strict, cluster)


def clean_tables(
    lake: Lake,
    source_dfs: Mapping[SourceTable, DataFrame],
    years: Sequence[int],
    strict: bool = True,
    cluster: bool = False,
) -> DataFrame:
    """Validate and clean `source_dfs` and write them to silver. See `clean_layer` for details."""
    raw_dfs = {
        table: filter_years(df, table, years) for table, df in source_dfs.items()
    }

    def validate_table(table: SourceTable) -> cleaning.FilterCounts:
        counts = cleaning.compute_filter_counts(raw_dfs[table], table)
        if strict:
            counts.require_outcomes()
        return counts

    def write_table(table: SourceTable) -> int:
        df = cleaning.clean(raw_dfs[table], table)
        if cluster and table is STUDENTS:
            df = df.hint("rebalance", "ano", "id_municipio")
        return lake.replace_years(table.silver, df, years).count()

    filter_counts, rows_written = validate_and_write(
        lake.spark,
        lambda: run_concurrently(lake.spark, validate_table, raw_dfs),
        lambda: run_concurrently(lake.spark, write_table, raw_dfs),
        strict,
    )
    report_rows = [
        (
            table.name,
            *counts,
            counts.after_presence - counts.rejected - rows_written[table],
            rows_written[table],
        )
        for table, counts in filter_counts.items()
    ]
    count_columns = (
        *cleaning.FilterCounts._fields,
        "duplicates_removed",
        "silver_rows",
    )
    schema = {"table_name": "string"} | dict.fromkeys(count_columns, "bigint")
    return create_report_df(lake.spark, report_rows, schema)


def get_silver_student_count(report: DataFrame) -> int:
    """Return the silver student count from a `clean_layer` report."""
    return next(
        row.silver_rows for row in report.collect() if row.table_name == STUDENTS.name
    )


def with_official_results(df: DataFrame, results: DataFrame) -> DataFrame:
    """Add the official municipal rate and mean score. Duplicate results give nulls, not fan-out."""
    is_unique_key = F.count("*") == 1
    official_results = results.groupBy(*MUNICIPAL_KEY).agg(
        F.when(is_unique_key, F.max("taxa_alfabetizacao")).alias(OFFICIAL_RATE),
        F.when(is_unique_key, F.max("media_portugues")).alias("mun_media_portugues"),
    )
    return lookup(df, official_results, MUNICIPAL_KEY)


def integrate_layer(
    lake: Lake,
    years: Sequence[int] = DEFAULT_PROGRAMME.years,
    strict: bool = True,
    student_count: int | None = None,
) -> FanOut:
    """Build the integrated table from the given years of silver students and municipal results.

    Pass `student_count` if it is already known, to avoid an extra scan.
    """
    students = lake.read_years(STUDENTS.silver, years)
    results = lake.read_years(MUNICIPAL_RESULTS.silver, years)
    return integrate(lake, students, results, years, strict, student_count)


def integrate(
    lake: Lake,
    students: DataFrame,
    results: DataFrame,
    years: Sequence[int],
    strict: bool = True,
    student_count: int | None = None,
) -> FanOut:
    """Join cleaned `students` with official results and write `years`, preserving the row count.

    In strict mode, nothing is written if any student matches multiple official results. Returns
    the fan-out that a plain join would have produced.
    """
    check_fan_out = require_no_fan_out if strict else measure_fan_out
    fan_out, integrated_df = validate_and_write(
        lake.spark,
        lambda: check_fan_out(students, results, MUNICIPAL_KEY, student_count),
        lambda: lake.replace_years(
            INTEGRATED, with_official_results(students, results), years
        ),
        strict,
    )
    if (row_count := integrated_df.count()) != fan_out.rows:
        raise RowCountError(
            f"{INTEGRATED} has {row_count} rows for {fan_out.rows} students"
        )
    log.info(
        "%s has %d rows with the columns %s",
        INTEGRATED,
        row_count,
        ", ".join(integrated_df.columns),
    )
    return fan_out


def clean_to_silver(
    lake: Lake, source: Source, tables: Sequence[SourceTable], years: Sequence[int]
) -> list[DataFrame]:
    """Clean `tables` from `source` directly into silver (non-strict); return the written data."""

    def write_table(table: SourceTable) -> DataFrame:
        return lake.replace_years(
            table.silver, read_clean_rows(lake.spark, source, table, years), years
        )

    return list(run_concurrently(lake.spark, write_table, tables).values())


def cleaning_report(
    spark: SparkSession,
    folder: str,
    lake_root: str | None = None,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Ingest and clean all six extracts (non-strict), and report the row counts after each step."""
    lake = Lake.at(spark, lake_root)
    bronze.ingest_extracts(lake, folder, programme.years)
    return clean_layer(lake, programme.years, strict=False)


def silver_students(
    spark: SparkSession,
    folder: str,
    lake_root: str | None = None,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Write and return the tested students, excluding private schools."""
    return clean_to_silver(
        Lake.at(spark, lake_root), folder, [STUDENTS], programme.years
    )[0]


def silver_state_results(
    spark: SparkSession,
    folder: str,
    lake_root: str | None = None,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Write and return the cleaned official state results."""
    return clean_to_silver(
        Lake.at(spark, lake_root), folder, [STATE_RESULTS], programme.years
    )[0]


def silver_municipal_results(
    spark: SparkSession,
    folder: str,
    lake_root: str | None = None,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Write and return the cleaned official municipal results."""
    return clean_to_silver(
        Lake.at(spark, lake_root), folder, [MUNICIPAL_RESULTS], programme.years
    )[0]


def silver_targets(
    spark: SparkSession,
    folder: str,
    lake_root: str | None = None,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Write the three cleaned target tables and return their union."""
    silver_dfs = clean_to_silver(
        Lake.at(spark, lake_root), folder, TARGET_TABLES, programme.years
    )
    table_names = [table.name for table in TARGET_TABLES]
    targets = union_with_label(
        dict(zip(table_names, silver_dfs, strict=True)), "table_name"
    )
    leading_columns = ["table_name", "id_municipio", "sigla_uf"]
    return targets.select(
        *leading_columns,
        *[name for name in targets.columns if name not in leading_columns],
    )


def silver_integrated(
    spark: SparkSession,
    folder: str,
    lake_root: str | None = None,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Write and return the cleaned students joined with official municipal results (non-strict)."""
    lake = Lake.at(spark, lake_root)
    clean_to_silver(lake, folder, [STUDENTS, MUNICIPAL_RESULTS], programme.years)
    integrate_layer(lake, programme.years, strict=False)
    return lake.read_years(INTEGRATED, programme.years)
