"""Test helpers for comparing results, inspecting query plans and simulating crashes."""

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from cartilha.definitions import expand_sql_references
from tests.builders import COLUMNS

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
}


def data_folder(scale: str) -> str:
    """Return the path to the shared test extracts for the given scale."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each extract in `folder`."""
    connection = duckdb.connect()
    # Parquet statistics exclude NaN, so DuckDB would wrongly infer that the data has no NaNs.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for name in COLUMNS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def query(folder: str, statement: str) -> pd.DataFrame:
    """Run a DuckDB query, expanding `$name` references to the library's SQL definitions."""
    with connect(folder) as connection:
        return connection.sql(expand_sql_references(statement)).df()


def assert_matches_sql(actual_df: DataFrame, statement: str, folder: str) -> None:
    """Assert that column names, types and rows match `statement` run on `folder`'s extracts."""
    with connect(folder) as connection:
        expected = connection.sql(statement)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(
            zip(expected.columns, expected_types, strict=True)
        )
        assert_rows(actual_df, expected.fetchall())


def assert_rows(
    actual_df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1.1e-6
) -> None:
    """Assert that rows match, ignoring order. By default, doubles may differ by 1e-6."""
    actual = sorted(map(tuple, actual_df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        matches = [
            _values_match(*values, tolerance)
            for values in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"{actual_row} != {expected_row}"


def physical_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_student_scans(plan: str) -> int:
    """Count the scans in `plan` that read all student columns, as deduplication requires."""
    return sum(
        "FileScan" in line and "tx_observacao" in line for line in plan.splitlines()
    )


def list_parquet_files(folder: str) -> set[Path]:
    """List Parquet files under `folder` recursively, excluding staging and checkpoint files."""
    parquet_files = Path(folder).rglob("*.parquet")
    return {
        file
        for file in parquet_files
        if not any(part[0] in "_." for part in file.relative_to(folder).parts)
    }


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def stop(*arguments: object) -> None:
    """Raise `SimulatedCrash`. Patch this over a job step to inject a failure."""
    raise SimulatedCrash


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=0, abs_tol=tolerance)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:+020.7f}" for value in row if isinstance(value, float)
    ]
