"""Gold layer: jobs that write the indicator tables used by dashboards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.operators.frames import union_with_label
from cartilha.operators.tallies import aggregate_student_stats
from cartilha.plans import scorecards, silver
from cartilha.plans.inputs import Source, read_clean_rows, read_published_students
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.schemas import (
    MUNICIPAL_RESULTS,
    MUNICIPAL_TARGETS,
    STATE_RESULTS,
    STATE_TARGETS,
    STUDENTS,
)
from cartilha.session import run_concurrently
from cartilha.sources.lake import Lake
from cartilha.sources.scratch import Scratch
from cartilha.sources.write_settings import lean_tasks

MUNICIPALITIES = "gold/indicadores_municipio"
STATES = "gold/indicadores_uf"
NETWORKS = "gold/indicadores_rede"
EVOLUTION = "gold/evolucao_temporal"
YEARLY_TABLES = (MUNICIPALITIES, STATES, NETWORKS)


def build_layer(
    lake: Lake,
    years: Sequence[int] | None = None,
    programme: Programme = DEFAULT_PROGRAMME,
    guard: bool = False,
) -> None:
    """Rebuild the given years of the gold tables from silver, scanning the students once.

    The year-over-year comparison reads the stored municipal scorecard, so rebuilding one year
    preserves the other's values. With `guard`, a join that would duplicate rows raises instead.
    """
    years = years or programme.years
    silver_tables = (
        silver.INTEGRATED,
        STATE_RESULTS.silver,
        MUNICIPAL_TARGETS.silver,
        STATE_TARGETS.silver,
    )
    students_df, results_df, municipal_targets_df, state_targets_df = run_concurrently(
        lake.spark, lambda table: lake.read_years(table, years), silver_tables
    ).values()
    with Scratch(lake.spark) as scratch:
        with lean_tasks(students_df):
            stats_df = scratch.keep(scorecards.build_student_stats(students_df))
        gold_dfs = {
            MUNICIPALITIES: scorecards.build_municipal_scorecard(
                stats_df, municipal_targets_df, programme, guard
            ),
            STATES: scorecards.build_state_scorecard(
                stats_df, results_df, state_targets_df, programme, guard
            ),
            NETWORKS: scorecards.build_network_scorecard(stats_df),
        }
        run_concurrently(
            lake.spark,
            lambda table: lake.replace_years(table, gold_dfs[table], years),
            gold_dfs,
        )

    def read_available_years(table: str, requested_years: Sequence[int]) -> DataFrame:
        available_years = [
            year for year in requested_years if year in lake.years(table)
        ]
        return lake.read_years(table, available_years or years).filter(
            F.col("ano").isin(*requested_years)
        )

    rates_df = read_available_years(MUNICIPALITIES, programme.years)
    edition_targets_df = read_available_years(
        MUNICIPAL_TARGETS.silver, [programme.target_edition]
    )
    lake.replace(
        EVOLUTION,
        scorecards.build_evolution(rates_df, edition_targets_df, programme, guard),
    )


def summarize_gold_tables(lake: Lake) -> DataFrame:
    """Return each gold table's size and its counts of at-risk, improved and not improved rows."""

    def summarize_table(table: str, **conditions: Column) -> DataFrame:
        df = lake.read(table).drop("year")
        return df.agg(
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )

    has_improved = F.col("melhorou") == 1
    summaries = {
        MUNICIPALITIES: summarize_table(
            MUNICIPALITIES, at_risk=F.col("flag_risco") == 1
        ),
        STATES: summarize_table(STATES),
        EVOLUTION: summarize_table(
            EVOLUTION, improved=has_improved, not_improved=~has_improved
        ),
        NETWORKS: summarize_table(NETWORKS),
    }
    summaries_by_name = {
        table.removeprefix("gold/"): df for table, df in summaries.items()
    }
    return union_with_label(summaries_by_name, "table_name")


def gold_headlines(
    spark: SparkSession,
    folder: str,
    lake_root: str | None = None,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Build silver and all four gold tables from extracts, and return the gold table summary."""
    lake = Lake.at(spark, lake_root)
    source_tables = (
        STUDENTS,
        MUNICIPAL_RESULTS,
        STATE_RESULTS,
        MUNICIPAL_TARGETS,
        STATE_TARGETS,
    )
    silver.clean_to_silver(lake, folder, source_tables, programme.years)
    silver.integrate_layer(lake, programme.years, strict=False)
    build_layer(lake, programme.years, programme)
    return summarize_gold_tables(lake)


def gold_municipality(
    spark: SparkSession,
    source: Source,
    lake_root: str | None = None,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Write and return the municipal scorecard: rate, targets, gap, risk and required growth."""
    results_df = read_clean_rows(spark, source, MUNICIPAL_RESULTS, programme.years)
    targets_df = read_clean_rows(spark, source, MUNICIPAL_TARGETS, programme.years)
    stats_df = silver.with_official_results(
        _load_student_stats(spark, source, programme), results_df
    )
    with Scratch(spark) as scratch:
        scorecard_df = scorecards.build_municipal_scorecard(
            scratch.keep(stats_df), targets_df, programme
        )
        return Lake.at(spark, lake_root).replace_years(
            MUNICIPALITIES, scorecard_df, programme.years
        )


def gold_state(
    spark: SparkSession,
    source: Source,
    lake_root: str | None = None,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Write and return the state scorecard, with a pooled public network and municipal spreads."""
    results_df = read_clean_rows(spark, source, STATE_RESULTS, programme.years)
    targets_df = read_clean_rows(spark, source, STATE_TARGETS, programme.years)
    with Scratch(spark) as scratch:
        stats_df = scratch.keep(_load_student_stats(spark, source, programme))
        scorecard_df = scorecards.build_state_scorecard(
            stats_df, results_df, targets_df, programme
        )
        return Lake.at(spark, lake_root).replace_years(
            STATES, scorecard_df, programme.years
        )


def gold_evolution(
    spark: SparkSession,
    source: Source,
    lake_root: str | None = None,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Write and return the year-over-year comparison for each municipality and network."""
    stats_df = aggregate_student_stats(
        read_published_students(spark, source, programme), *silver.MUNICIPAL_KEY
    )
    rates_df = scorecards.compute_metrics(stats_df, silver.MUNICIPAL_KEY)
    targets_df = read_clean_rows(
        spark, source, MUNICIPAL_TARGETS, [programme.target_edition]
    )
    evolution_df = scorecards.build_evolution(rates_df, targets_df, programme)
    return Lake.at(spark, lake_root).replace(EVOLUTION, evolution_df)


def gold_network(
    spark: SparkSession,
    source: Source,
    lake_root: str | None = None,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Write and return the national comparison of school networks."""
    stats_df = aggregate_student_stats(
        read_published_students(spark, source, programme), "ano", "rede"
    )
    scorecard_df = scorecards.build_network_scorecard(stats_df)
    return Lake.at(spark, lake_root).replace_years(
        NETWORKS, scorecard_df, programme.years
    )


def _load_student_stats(
    spark: SparkSession, source: Source, programme: Programme
) -> DataFrame:
    return scorecards.build_student_stats(
        read_clean_rows(spark, source, STUDENTS, programme.years)
    )
