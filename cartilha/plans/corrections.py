"""Upserts of late-arriving and corrected student results.

A correction replaces every stored row for its student and year. In addition to their student
columns, corrections have a receipt number `id_reenvio` and a timestamp `ts_reenvio`. The latest
corrections are stored with both, so an older one that arrives in a later run has no effect.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.numeric import percent, sum_or_zero
from cartilha.operators.frames import (
    filter_not_null,
    nan_to_null,
    union_by_name,
    union_with_label,
)
from cartilha.operators.joins import lookup
from cartilha.operators.ordered import get_latest_rows
from cartilha.operators.tallies import exact_rate, aggregate_student_stats
from cartilha.plans import bronze, cleaning
from cartilha.plans.inputs import RATED_NETWORKS, read_raw_rows
from cartilha.plans.silver import MUNICIPAL_KEY
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.schemas import STUDENTS
from cartilha.sources.extracts import read_extract
from cartilha.sources.lake import Lake
from cartilha.sources.scratch import Scratch, materialize

EXTRACT = "alunos_reenvio"
APPLIED_CORRECTIONS = "state/reenvios_aplicados"
MUNICIPAL_COUNTS = "gold/contagens_municipio"

_STUDENT_KEY = ("id_aluno", STUDENTS.year_column)
_RECEIPT_ORDER = ("ts_reenvio", "id_reenvio")
_RAW_GROUP_KEY = (STUDENTS.year_column, "co_municipio", "tp_dependencia")


def get_latest_corrections(
    lake: Lake, corrections_df: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Return the latest correction, new or already applied, per incoming student key in `years`."""
    valid_df = filter_not_null(corrections_df, "id_aluno").filter(
        F.col(STUDENTS.year_column).isin(*years)
    )
    applied_df = lookup(
        _read_applied_corrections(lake, valid_df, years),
        valid_df.select(*_STUDENT_KEY).distinct(),
        _STUDENT_KEY,
        "semi",
    )
    return get_latest_rows(
        union_by_name([valid_df, applied_df]), _STUDENT_KEY, _RECEIPT_ORDER
    )


def merge_corrections(students_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return the raw `students_df` with the corrections in `latest_df` upserted by student key."""
    return union_by_name(
        [
            lookup(students_df, latest_df.select(*_STUDENT_KEY), _STUDENT_KEY, "anti"),
            latest_df,
        ]
    )


def upsert_students(
    lake: Lake, corrections_df: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Upsert corrections into bronze and return the corrected keys with their `action`.

    Only year partitions with corrections are rewritten. An interruption loses no rows, and the
    upsert is idempotent, so it is safe to rerun after either failure or success.
    """
    lake.recover(STUDENTS.bronze)
    with Scratch(lake.spark) as scratch:
        latest_df = scratch.keep(get_latest_corrections(lake, corrections_df, years))
        affected_years = _collect_years(latest_df, STUDENTS.year_column)
        students_df = lake.read_years(STUDENTS.bronze, affected_years or years)

        keys_df = latest_df.select(*_STUDENT_KEY)
        matched_df = lookup(
            students_df.select(*_STUDENT_KEY), keys_df, _STUDENT_KEY, "semi"
        )
        action = (
            F.when(F.count("*") > 1, "updated").otherwise("inserted").alias("action")
        )
        actions_df = materialize(
            union_by_name([keys_df, matched_df]).groupBy(*_STUDENT_KEY).agg(action)
        )
        if affected_years:
            applied_df = merge_corrections(
                _read_applied_corrections(lake, latest_df, affected_years), latest_df
            )
            lake.rewrite_years(
                APPLIED_CORRECTIONS, applied_df, affected_years, STUDENTS.year_column
            )
            merged_df = merge_corrections(students_df, latest_df.drop(*_RECEIPT_ORDER))
            lake.rewrite_years(
                STUDENTS.bronze, merged_df, affected_years, STUDENTS.year_column
            )
    return actions_df


def compute_municipal_counts(students_df: DataFrame) -> DataFrame:
    """Count tested and literate students in raw rows, per year, municipality and network."""
    eligible_df = cleaning.select_eligible_students(
        nan_to_null(students_df), RATED_NETWORKS
    )
    stats_df = aggregate_student_stats(
        filter_not_null(eligible_df, *MUNICIPAL_KEY), *MUNICIPAL_KEY
    )
    return stats_df.select(
        *MUNICIPAL_KEY, "students", "literate", exact_rate().alias("rate")
    )


def refresh_counts(
    lake: Lake, students_df: DataFrame, corrections_df: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Refresh the stored municipal counts of the raw `students_df` and return the changed groups.

    Only groups that a corrected student leaves or enters are recomputed. Their totals are
    overwritten rather than incremented, which makes the refresh idempotent.
    """
    lake.recover(MUNICIPAL_COUNTS)
    with Scratch(lake.spark) as scratch:
        latest_df = scratch.keep(
            get_latest_corrections(lake, corrections_df, years).drop(*_RECEIPT_ORDER)
        )
        superseded_df = lookup(
            students_df, latest_df.select(*_STUDENT_KEY), _STUDENT_KEY, "semi"
        )
        group_keys_df = union_by_name([superseded_df, latest_df]).select(
            *_RAW_GROUP_KEY
        )
        affected_keys_df = scratch.keep(
            filter_not_null(group_keys_df, *_RAW_GROUP_KEY).distinct()
        )

        groups_df = cleaning.with_network_labels(
            cleaning.standardize(affected_keys_df, STUDENTS)
        )
        before_df = lookup(
            lake.read_years(MUNICIPAL_COUNTS, years), groups_df, MUNICIPAL_KEY, "semi"
        )
        after_df = compute_municipal_counts(
            merge_corrections(
                lookup(students_df, affected_keys_df, _RAW_GROUP_KEY, "semi"), latest_df
            )
        )
        changes_df = materialize(_find_changed_groups(before_df, after_df))

    if affected_years := _collect_years(changes_df, "ano"):
        unchanged_df = lookup(
            lake.read_years(MUNICIPAL_COUNTS, affected_years),
            changes_df,
            MUNICIPAL_KEY,
            "anti",
        )
        updated_columns = [
            F.col(f"{name}_after").alias(name)
            for name in ("students", "literate", "rate")
        ]
        updated_df = changes_df.filter(F.col("students_after") > 0).select(
            *MUNICIPAL_KEY, *updated_columns
        )
        lake.rewrite_years(
            MUNICIPAL_COUNTS, union_by_name([unchanged_df, updated_df]), affected_years
        )
    return changes_df


def apply_corrections(
    lake: Lake,
    corrections_df: DataFrame,
    years: Sequence[int] = DEFAULT_PROGRAMME.years,
    full_refresh: bool = False,
) -> DataFrame:
    """Update the municipal counts and then bronze; return the groups whose counts changed.

    Counts are updated first because only the uncorrected rows identify a student's previous group.
    They are built from bronze for years that have none yet, or for all years with `full_refresh`,
    which is required after a new main delivery.
    """
    lake.recover(STUDENTS.bronze)
    existing_years = [] if full_refresh else lake.years(MUNICIPAL_COUNTS)
    if years_to_build := [year for year in years if year not in existing_years]:
        counts_df = compute_municipal_counts(
            lake.read_years(STUDENTS.bronze, years_to_build)
        )
        lake.replace_years(MUNICIPAL_COUNTS, counts_df, years_to_build)
    changes_df = refresh_counts(
        lake, lake.read_years(STUDENTS.bronze, years), corrections_df, years
    )
    upsert_students(lake, corrections_df, years)
    return changes_df


def corrected_students(
    spark: SparkSession,
    folder: str,
    lake_root: str | None = None,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Ingest students, upsert their corrections, and return every stored row with its `action`."""
    lake = Lake.at(spark, lake_root)
    bronze.ingest_extracts(lake, folder, programme.years, [STUDENTS])
    actions_df = upsert_students(
        lake, read_extract(spark, folder, EXTRACT), programme.years
    )
    students_df = lake.read_years(STUDENTS.bronze, programme.years)
    return lookup(students_df, actions_df, _STUDENT_KEY).fillna({"action": "kept"})


def corrected_counts(
    spark: SparkSession,
    folder: str,
    lake_root: str | None = None,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Write the municipal counts, refresh them from corrections, and return the changed groups."""
    lake = Lake.at(spark, lake_root)
    students_df = read_raw_rows(spark, folder, STUDENTS, programme.years)
    lake.replace_years(
        MUNICIPAL_COUNTS, compute_municipal_counts(students_df), programme.years
    )
    return refresh_counts(
        lake, students_df, read_extract(spark, folder, EXTRACT), programme.years
    )


def _read_applied_corrections(
    lake: Lake, template_df: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Read the applied corrections for `years`; if none, return `template_df` with no rows."""
    lake.recover(APPLIED_CORRECTIONS)
    stored_years = [year for year in lake.years(APPLIED_CORRECTIONS) if year in years]
    return (
        lake.read_years(APPLIED_CORRECTIONS, stored_years)
        if stored_years
        else template_df.limit(0)
    )


def _find_changed_groups(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    count_exprs = [
        sum_or_zero(F.when(F.col("side") == side, F.col(name))).alias(f"{name}_{side}")
        for side in ("before", "after")
        for name in ("students", "literate")
    ]
    comparison_df = (
        union_with_label({"before": before_df, "after": after_df}, "side")
        .groupBy(*MUNICIPAL_KEY)
        .agg(*count_exprs)
    )
    changes_df = comparison_df.filter(
        "students_before != students_after OR literate_before != literate_after"
    )
    return changes_df.withColumn(
        "rate_after", percent(F.col("literate_after"), F.col("students_after"))
    )


def _collect_years(df: DataFrame, year_column: str) -> list[int]:
    """Collect the sorted distinct years. Assumes `df` is already filtered to a few years."""
    return sorted(year for [year] in df.select(year_column).distinct().collect())
