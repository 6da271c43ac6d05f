"""Cleaning rules that transform raw rows into silver rows.

Order matters. Filters run first, so that an absent student's missing outcome is not an error.
Deduplication runs last, so that rows differing only in an unknown network code count as duplicates.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha import schemas
from cartilha.errors import MissingOutcomeError
from cartilha.functions.literals import decode
from cartilha.functions.numeric import sum_or_zero
from cartilha.functions.text import named
from cartilha.operators.frames import differs_from, lowercase_columns, nan_to_null
from cartilha.operators.tallies import OUTCOME
from cartilha.schemas import RESULT_TABLES, STUDENTS, TARGET_TABLES, SourceTable


class FilterCounts(NamedTuple):
    """Row counts after each filter, and the number of remaining rows that have no outcome."""

    bronze_rows: int
    after_network: int
    after_presence: int
    rejected: int

    def require_outcomes(self) -> None:
        """Raise if a tested student has no outcome."""
        if self.rejected:
            raise MissingOutcomeError(self.after_presence, self.rejected)


def standardize(raw_df: DataFrame, table: SourceTable) -> DataFrame:
    """Apply silver column names and replace NaN with null, without filtering or decoding."""
    if table is STUDENTS:
        raw_df = lowercase_columns(raw_df).withColumnsRenamed(schemas.STUDENT_RENAMES)
    return nan_to_null(raw_df)


def is_present() -> Column:
    """Return whether a student was present. Null and unknown attendance codes count as absent."""
    return F.col("in_presenca_lp") == 1


def clean(raw_df: DataFrame, table: SourceTable) -> DataFrame:
    """Build the silver rows of `table` in one shuffle, dropping students without an outcome."""
    network_filter, presence_filter, outcome_filter = _build_filters(table)
    df = standardize(raw_df, table).filter(
        network_filter & presence_filter & outcome_filter
    )
    if table in TARGET_TABLES:
        target_columns = [
            name
            for name in df.columns
            if name.lower().startswith(schemas.TARGET_PREFIX)
        ]
        return df.withColumns(
            {name: F.col(name).cast("double") for name in target_columns}
        ).distinct()
    if table in RESULT_TABLES:
        return deduplicate_and_decode(df, schemas.RESULT_NETWORKS)
    return deduplicate_and_decode(_with_integer_outcome(df), schemas.STUDENT_NETWORKS)


def is_eligible(
    networks: Sequence[str], required_columns: Sequence[str] = ()
) -> Column:
    """Return whether a raw student is in `networks`, was tested and has no null required values."""
    codes = [
        code for code, label in schemas.STUDENT_NETWORKS.items() if label in networks
    ]
    not_null_sql = " AND ".join(
        f"{name} IS NOT NULL" for name in (OUTCOME, *required_columns)
    )
    return F.col("tp_dependencia").isin(codes) & is_present() & F.expr(not_null_sql)


def select_eligible_students(
    raw_df: DataFrame, networks: Sequence[str], required_columns: Sequence[str] = ()
) -> DataFrame:
    """Return distinct students matching `is_eligible`, with silver names but the raw outcome."""
    eligible_df = (
        lowercase_columns(raw_df)
        .filter(is_eligible(networks, required_columns))
        .distinct()
    )
    return with_network_labels(eligible_df.withColumnsRenamed(schemas.STUDENT_RENAMES))


def with_network_labels(
    df: DataFrame, network_labels: Mapping[int, str] = schemas.STUDENT_NETWORKS
) -> DataFrame:
    """Replace the codes in `rede` with their labels; unknown codes become null."""
    return df.withColumn("rede", decode(F.col("rede"), network_labels))


def deduplicate_and_decode(
    df: DataFrame, network_labels: Mapping[int, str]
) -> DataFrame:
    """Deduplicate rows, then decode networks, so that only the shorter codes are shuffled."""
    return with_network_labels(
        _nullify_unknown_networks(df, network_labels).distinct(), network_labels
    )


def compute_filter_counts(raw_df: DataFrame, table: SourceTable) -> FilterCounts:
    """Compute row counts for the filters in `clean`, in one scan of the three filter columns.

    Observed metrics would avoid that scan, but they double-count when a lost task is retried.
    """
    network_filter, presence_filter, outcome_filter = _build_filters(table)
    counts_df = standardize(raw_df, table).agg(
        F.count("*"),
        F.count_if(network_filter),
        F.count_if(network_filter & presence_filter),
        F.count_if(network_filter & presence_filter & ~outcome_filter),
    )
    return FilterCounts(*counts_df.first())


def count_dropped_students(raw_students_df: DataFrame, *keys: str) -> DataFrame:
    """Count, per group, the raw student rows dropped by each rule in `clean` and those retained."""
    network_filter, presence_filter, outcome_filter = _build_filters(STUDENTS)
    filter_status = (
        F.when(~network_filter, "private")
        .when(~presence_filter.eqNullSafe(True), "absent")
        .when(~outcome_filter, "without_outcome")
        .otherwise("kept")
    )
    df = standardize(raw_students_df, STUDENTS).withColumn("_fate", filter_status)
    df = _nullify_unknown_networks(_with_integer_outcome(df), schemas.STUDENT_NETWORKS)
    distinct_df = df.groupBy(*map(named, df.columns)).agg(F.count("*").alias("_copies"))

    def count_raw_rows(status: str) -> Column:
        return sum_or_zero(F.when(F.col("_fate") == status, F.col("_copies")))

    retained_count = F.count_if(F.col("_fate") == "kept")
    return distinct_df.groupBy(*keys).agg(
        F.sum("_copies").alias("raw_rows"),
        *[
            count_raw_rows(status).alias(status)
            for status in ("private", "absent", "without_outcome")
        ],
        (count_raw_rows("kept") - retained_count).alias("repeats"),
        retained_count.alias("kept"),
    )


def _with_integer_outcome(df: DataFrame) -> DataFrame:
    return df.withColumn(OUTCOME, F.col(OUTCOME).cast("bigint"))


def _nullify_unknown_networks(
    df: DataFrame, network_labels: Mapping[int, str]
) -> DataFrame:
    return df.withColumn(
        "rede", F.when(F.col("rede").isin(*network_labels), F.col("rede"))
    )


def _build_filters(table: SourceTable) -> tuple[Column, Column, Column]:
    """Return the network, presence and outcome filters that a row of `table` must pass."""
    always_true = F.lit(True)
    if table is STUDENTS:
        return (
            differs_from("rede", schemas.PRIVATE_CODE),
            is_present(),
            F.isnotnull(OUTCOME),
        )
    if table in RESULT_TABLES:
        return (
            differs_from("rede", schemas.INVALID_RESULT_CODE),
            always_true,
            always_true,
        )
    return always_true, always_true, always_true
