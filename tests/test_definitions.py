"""Tests that batch job outputs match their reference SQL definitions."""

import pytest

from cartilha import Lake, catalog
from cartilha.analytics import distributions
from cartilha.definitions import has_sql_definition
from cartilha.operators.duplicates import count_duplicates
from cartilha.plans import bronze, corrections, gold, silver
from cartilha.plans.inputs import read_scored_students
from cartilha.programme import DEFAULT_PROGRAMME
from cartilha.quality import duplicates
from cartilha.sources.extracts import read_extract
from cartilha.sources.scratch import materialize
from tests.builders import make_student, write_extracts
from tests.support import physical_plan

CATALOG_JOBS = [*catalog.REPORTS.values(), *catalog.DELIVERY_JOBS.values()]
JOBS_WITH_DEFINITIONS = [
    *[job for job in CATALOG_JOBS if has_sql_definition(job.__name__)],
    bronze.republication_history,
    silver.cleaning_report,
    silver.silver_students,
    silver.silver_state_results,
    silver.silver_municipal_results,
    silver.silver_targets,
    silver.silver_integrated,
    gold.gold_headlines,
    corrections.corrected_students,
    corrections.corrected_counts,
    duplicates.silver_duplicate_audit,
]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_job_name(job):
    return job.__name__


def test_student_filters_are_pushed_down_to_parquet_scan(spark, folders, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    plan = physical_plan(
        read_scored_students(spark, folders["small"], DEFAULT_PROGRAMME)
    )
    pushed_filters = plan.partition("PushedFilters")[2].partition("ReadSchema")[0]
    expected_filters = (
        "In(tp_dependencia",
        "IsNotNull(in_alfabetizado)",
        "IsNotNull(vl_proficiencia_lp)",
    )
    assert all(condition in pushed_filters for condition in expected_filters)


def test_only_gold_truncates_fractional_outcomes(spark, lake, tmp_path):
    folder = write_extracts(tmp_path, alunos=[make_student(1, in_alfabetizado=1.5)])
    silver.cleaning_report(spark, folder, lake.root)
    for report in ("indicator_rollup", "participation_rates"):
        assert {
            row.literate for row in catalog.REPORTS[report](spark, lake).collect()
        } == {0}
    assert gold.gold_network(spark, lake).first().taxa_real_calculada == 100


def test_audit_shuffles_only_rows_with_duplicate_keys(spark, folders):
    students_df = read_extract(spark, folders["small"], "alunos")
    plan_above_join, _, plan_below_join = physical_plan(
        count_duplicates(students_df, ["id_aluno"])
    ).partition("LeftSemi")
    assert (
        "Exchange hashpartitioning" in plan_above_join
        and "Exchange hashpartitioning" not in plan_below_join
    )


def test_percentiles_materialize_score_counts_and_ranks_materialize_students_once(
    spark, tmp_path, monkeypatch
):
    folder = write_extracts(
        tmp_path, alunos=[make_student(i, 700.0 + i % 3) for i in range(90)]
    )
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(distributions, "materialize", materialize_spy)
    distributions.municipal_score_percentiles(spark, folder)
    distributions.student_percentile_rank(spark, folder)
    assert row_counts == [3, 90, 3]
