"""Migration of a legacy bronze lake written with pandas on a single machine.

The legacy lake uses the publishers' long table names and upper-case student columns, stores integer
columns containing nulls as doubles, and includes a row index. It is never modified.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cartilha.errors import MigrationError, MissingDataError
from cartilha.functions.literals import create_report_df
from cartilha.functions.numeric import sum_columns, sum_or_zero
from cartilha.functions.text import named
from cartilha.operators.frames import lowercase_columns, nan_to_null
from cartilha.plans import bronze
from cartilha.schemas import SOURCE_TABLES, SourceTable
from cartilha.session import run_concurrently
from cartilha.sources.files import qualify_path
from cartilha.sources.lake import Lake
from cartilha.sources.scratch import Scratch

type Folder = tuple[SourceTable, int]

_REPORT_COLUMNS = {
    "table_name": "string",
    "year": "int",
    "row_count": "bigint",
    "distinct_rows": "bigint",
    "null_cells": "bigint",
    "column_count": "int",
    "integer_columns": "int",
}


def migrate_bronze(legacy_lake: Lake, target_lake: Lake) -> DataFrame:
    """Copy all six tables with the declared names and types, and profile each year partition.

    Unknown columns pass through. Every partition is staged and validated against the legacy data.
    Nothing is published if a cast is lossy or a row differs. The migration is idempotent.
    """
    spark = target_lake.spark
    if qualify_path(spark, legacy_lake.root) == qualify_path(spark, target_lake.root):
        raise MigrationError("the new lake must not be the old one")
    partitions = []
    for table in SOURCE_TABLES:
        if not (years := legacy_lake.years(_legacy_table_name(table))):
            raise MissingDataError(
                f"{legacy_lake.root} has no year of {_legacy_table_name(table)}"
            )
        partitions += [(table, year) for year in years]

    def stage_partition(partition: Folder) -> DataFrame:
        table, year = partition
        legacy_df = nan_to_null(
            lowercase_columns(legacy_lake.read_years(_legacy_table_name(table), [year]))
        )
        typed_df = _cast_columns(legacy_df, table.columns).where(
            F.col(table.year_column) == year
        )
        staged_df = scratch.keep(typed_df)
        expected = _compute_checksums(legacy_df)
        actual = _compute_checksums(_cast_columns(staged_df, dict(legacy_df.dtypes)))
        if actual != expected:
            mismatched_columns = [
                name for name in legacy_df.columns if actual[name] != expected[name]
            ]
            raise MigrationError(
                f"{table.name} of {year} has values of another type or year in {', '.join(mismatched_columns)}"
            )
        return staged_df

    def publish_partition(partition: Folder) -> tuple:
        table, year = partition
        return (
            table.name,
            year,
            *_profile_rows(
                bronze.land(target_lake, table, staged_dfs[partition], [year])
            ),
        )

    with Scratch(spark) as scratch:
        staged_dfs = run_concurrently(spark, stage_partition, partitions)
        # A table's partitions share its directory, so they are published sequentially.
        profiles = run_concurrently(
            spark,
            lambda table: [publish_partition(p) for p in partitions if p[0] is table],
            SOURCE_TABLES,
        )
    return create_report_df(
        spark, [row for rows in profiles.values() for row in rows], _REPORT_COLUMNS
    )


def _legacy_table_name(table: SourceTable) -> str:
    return f"bronze/{table.long_name or table.name}"


def _cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to `types`. Values may be truncated or nulled; a round-trip cast detects this."""
    return df.select(
        *[
            named(name).try_cast(types.get(name, dtype)).alias(name)
            for name, dtype in df.dtypes
        ]
    )


def _compute_checksums(df: DataFrame) -> Row:
    """Sum the 64-bit hashes of each column and of whole rows, without shuffling the rows."""

    def checksum(*names: str) -> Column:
        values = [
            part for name in names for part in (named(name).isNull(), named(name))
        ]
        return F.sum(F.xxhash64(*values).cast("decimal(38, 0)"))

    column_checksums = [checksum(name).alias(name) for name in df.columns]
    return df.agg(*column_checksums, checksum(*df.columns), F.count("*")).first()


def _profile_rows(df: DataFrame) -> tuple[int, ...]:
    columns = [*map(named, df.columns)]
    distinct_df = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    null_count = sum_columns(column.isNull().cast("int") for column in columns) * F.col(
        "_copies"
    )
    counts = distinct_df.agg(
        sum_or_zero("_copies"), F.count("*"), sum_or_zero(null_count)
    ).first()
    integer_column_count = sum(
        isinstance(field.dataType, IntegralType) for field in df.schema
    )
    return *counts, len(columns), integer_column_count
