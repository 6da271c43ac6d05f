"""Input readers for reports.

Every report takes a `Source`. A folder of raw Parquet extracts is cleaned on the fly. A `Lake` is
read from its stored layers, which skips student deduplication, the largest shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha import schemas
from cartilha.operators.frames import filter_not_null, lowercase_columns, nan_to_null
from cartilha.operators.ordered import get_latest_rows
from cartilha.operators.tallies import OUTCOME, SCORE
from cartilha.plans import cleaning
from cartilha.programme import Programme
from cartilha.schemas import (
    FEDERAL,
    MUNICIPAL,
    STATE_RUN,
    STUDENTS,
    SourceTable,
    target_column,
)
from cartilha.sources.extracts import read_extract
from cartilha.sources.lake import Lake

type Source = str | Lake

RATED_NETWORKS = (FEDERAL, STATE_RUN, MUNICIPAL)
EVENT_TABLE = "bronze/streaming"


def filter_years(
    raw_df: DataFrame, table: SourceTable, years: Sequence[int]
) -> DataFrame:
    """Filter raw rows to the given years."""
    return raw_df.filter(F.col(table.year_column).isin(*years))


def read_raw_rows(
    spark: SparkSession,
    source: Source,
    table: SourceTable,
    years: Sequence[int] | None = None,
    where: Column | str = "true",
) -> DataFrame:
    """Read raw rows for `years` (default: all). `where` is applied before NaN becomes null."""
    if isinstance(source, Lake):
        bronze_df = source.read_years(table.bronze, years or source.years(table.bronze))
        return nan_to_null(lowercase_columns(bronze_df.filter(where)))
    df = read_extract(spark, source, table.name, where)
    return filter_years(df, table, years) if years else df


def read_raw_events(spark: SparkSession, source: Source) -> DataFrame:
    """Read all raw events received so far."""
    if isinstance(source, Lake):
        bronze_df = source.read(EVENT_TABLE, schemas.to_ddl(schemas.EVENT_COLUMNS))
        return nan_to_null(bronze_df.select(*schemas.EVENT_COLUMNS))
    return read_extract(spark, source, "eventos")


def read_clean_rows(
    spark: SparkSession, source: Source, table: SourceTable, years: Sequence[int]
) -> DataFrame:
    """Read the silver rows for `years`, cleaning on the fly if the source is an extract folder."""
    if isinstance(source, Lake):
        return source.read_years(table.silver, years)
    return cleaning.clean(read_raw_rows(spark, source, table, years), table)


def read_published_students(
    spark: SparkSession, source: Source, programme: Programme
) -> DataFrame:
    """Read the silver students with a non-null network, the input to the gold tables."""
    return filter_not_null(
        read_clean_rows(spark, source, STUDENTS, programme.years), "rede"
    )


def read_eligible_students(
    spark: SparkSession,
    source: Source,
    years: Sequence[int],
    networks: Sequence[str],
    required_columns: Sequence[str] = (),
) -> DataFrame:
    """Read the deduplicated tested students in `networks` with non-null `required_columns`.

    Reports use the raw outcome value, so only exactly 1 counts as literate. Silver truncates
    fractions, so it is used in place of the raw rows only if `years` have no fractional outcomes.
    """
    if isinstance(source, Lake) and not _has_fractional_outcomes(source, years):
        students = source.read_years(STUDENTS.silver, years)
        return filter_not_null(students, OUTCOME, *required_columns).filter(
            F.col("rede").isin(*networks)
        )
    condition = cleaning.is_eligible(networks, required_columns)
    return cleaning.select_eligible_students(
        read_raw_rows(spark, source, STUDENTS, years, condition),
        networks,
        required_columns,
    )


def _has_fractional_outcomes(lake: Lake, years: Sequence[int]) -> bool:
    if not set(years) <= set(lake.years(STUDENTS.bronze)):
        return False
    # The first two predicates let Parquet dictionary filtering skip nearly every row group.
    is_fractional = (
        f"{OUTCOME} != 0 AND {OUTCOME} != 1 AND {OUTCOME} != rint({OUTCOME})"
    )
    return not lake.read_years(STUDENTS.bronze, years).filter(is_fractional).isEmpty()


def read_rated_students(
    spark: SparkSession, source: Source, programme: Programme
) -> DataFrame:
    """Read the tested students in the federal, state-run and municipal networks."""
    return read_eligible_students(spark, source, programme.years, RATED_NETWORKS)


def read_public_students(
    spark: SparkSession, source: Source, programme: Programme, year: int | None = None
) -> DataFrame:
    """Read the tested public-network students for `year` (default: both programme years)."""
    years = [year] if year else programme.years
    return read_eligible_students(spark, source, years, programme.public_networks)


def read_scored_students(
    spark: SparkSession, source: Source, programme: Programme, year: int | None = None
) -> DataFrame:
    """Read the subset of `read_public_students` with a non-null score."""
    years = [year] if year else programme.years
    return read_eligible_students(
        spark, source, years, programme.public_networks, [SCORE]
    )


def read_municipal_students(
    spark: SparkSession, source: Source, programme: Programme
) -> DataFrame:
    """Read the current year's tested municipal-network students with a non-null municipality."""
    students = read_eligible_students(
        spark, source, [programme.current_year], [MUNICIPAL]
    )
    return filter_not_null(students, "id_municipio")


def read_streamed_students(
    spark: SparkSession, source: Source, programme: Programme
) -> DataFrame:
    """Read the last event sent per student and streamed year, using silver column names.

    Students whose latest event has a null outcome are dropped.
    """
    events = filter_years(
        filter_not_null(read_raw_events(spark, source), "id_aluno"),
        STUDENTS,
        programme.stream_years,
    )
    latest_events = get_latest_rows(
        events, schemas.EVENT_STUDENT_KEY, schemas.SEND_ORDER
    )
    return filter_not_null(latest_events, OUTCOME).withColumnsRenamed(
        schemas.STUDENT_RENAMES
    )


def read_enrolled_students(
    spark: SparkSession, source: Source, programme: Programme
) -> DataFrame:
    """Read the students in the rated networks, including absentees, with an `is_tested` flag."""
    raw_df = read_raw_rows(spark, source, STUDENTS, programme.years)
    standardized_df = cleaning.standardize(raw_df, STUDENTS)
    students = cleaning.deduplicate_and_decode(
        standardized_df, schemas.STUDENT_NETWORKS
    )
    is_tested = (cleaning.is_present() & F.isnotnull(OUTCOME)).eqNullSafe(True)
    return students.filter(F.col("rede").isin(*RATED_NETWORKS)).withColumn(
        "is_tested", is_tested
    )


def read_current_targets(
    spark: SparkSession, source: Source, table: SourceTable, programme: Programme
) -> DataFrame:
    """Read the current edition's targets per location and network, taking the max on conflict."""
    keys = [column for column in table.key if column != "ano"]
    targets = filter_not_null(
        read_raw_rows(spark, source, table, [programme.target_edition]), *keys
    )
    target_columns = [target_column(year) for year in programme.target_years]
    return targets.groupBy(*keys).agg(
        *[F.max(name).cast("double").alias(name) for name in target_columns]
    )


def read_municipal_targets(
    spark: SparkSession, source: Source, programme: Programme
) -> DataFrame:
    """Read each municipality's municipal-network targets using `read_current_targets`."""
    targets = read_current_targets(spark, source, schemas.MUNICIPAL_TARGETS, programme)
    return targets.filter(F.col("rede") == MUNICIPAL).drop("rede")
