"""Batch pipeline tests using fifteen synthetic student records and hand-computed results."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartilha import Lake, Programme
from cartilha.definitions import load_sql_definition
from cartilha.errors import MissingDataError, MissingOutcomeError, RowCountError
from cartilha.operators.joins import FanOutError
from cartilha.plans import bronze, cleaning, gold, scorecards, silver
from cartilha.plans.batch import run_batch
from cartilha.plans.inputs import read_clean_rows, read_raw_rows
from cartilha.quality import duplicates, gates
from cartilha.quality.inventory import build_inventory
from cartilha.schemas import (
    MUNICIPAL_RESULTS,
    MUNICIPAL_TARGETS,
    SOURCE_TABLES,
    STUDENTS,
)
from tests.builders import (
    make_correction,
    result,
    make_student,
    target,
    write_deliveries,
    write_extracts,
)
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    list_parquet_files,
    physical_plan,
    stop,
    count_student_scans,
)

YEARS = [2023, 2024]
BASE_TABLES = {
    "alunos": [
        make_student(1, 700.0, 2023),
        make_student(2, 743.0, 2023),
        make_student(3, 720.0, 2023),
        make_student(4, 800.0, 2023, town=102),
        make_student(5, 760.0, 2023, network=2),
        make_student(6, 750.25),
        make_student(7, 730.0),
        make_student(7, 730.0),
        make_student(8, 790.0, town=102),
        make_student(8, 650.0, state="BB", town=201),
        make_student(9, 900.0, state="BB", town=201, network=1),
        make_student(10, 880.0, state="BB", town=201, network=4),
        make_student(11, None, state="BB", town=201, in_presenca_lp=0),
        make_student(12, 770.0, state="BB", town=201, network=9),
        make_student(13, 780.0, 2022),
    ],
    "municipio": [
        result(101, 2023, 3, 35.0),
        result(101, 2024, 3, 52.0),
        result(102, 2024, 0, 10.0),
        result(201, 2024, 7, 61.0),
    ],
    "uf": [
        result("AA", 2023, 5, 58.0),
        result("AA", 2024, 5, 66.0),
        result("AA", 2024, 3, 65.0),
        result("BB", 2024, 0, 1.0),
    ],
    "meta_municipio": [
        target(101, 2023, 45.0),
        target(101, 2024, 50.0),
        target(102, 2024, 70.0),
    ],
    "meta_uf": [target("AA", 2023, 62.0), target("AA", 2024, 62.0)],
    "meta_brasil": [target("BR", 2024, 60.0)],
}
DIRTY_STUDENTS = [
    make_student(1),
    make_student(1),
    make_student(1, 700.0),
    make_student(None, town=None, network=None),
]
EXPECTED_EVOLUTION = [
    (101, "Estadual", 100.0, None, None, None, 0, 0, 0),
    (101, "Municipal", 33.33, 50.0, 50.0, 16.67, 0, 1, 1),
    (102, "Municipal", 100.0, 100.0, 70.0, 0.0, 1, 1, 0),
    (201, "Federal", None, 100.0, None, None, 0, 0, 0),
    (201, "Municipal", None, 0.0, None, None, 0, 0, 0),
]


def extend_base_tables(**extra_rows):
    return BASE_TABLES | {
        name: [*BASE_TABLES.get(name, []), *rows] for name, rows in extra_rows.items()
    }


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    run_batch(lake, write_deliveries(tmp_path_factory.mktemp("csv"), **BASE_TABLES))
    return lake


def test_municipal_scorecard(built):
    scorecard_df = built.read_years(gold.MUNICIPALITIES, YEARS)
    assert_rows(
        scorecard_df.drop(*[f"meta_mun_alf_{year}" for year in range(2024, 2031)]),
        [
            (2023, 101, "Estadual", 100.0, 760.0, 1, None, "AA", None, 0, 7, None),
            (2023, 101, "Municipal", 33.33, 721.0, 3, 35.0, "AA", -11.67, 1, 7, 6.67),
            (2023, 102, "Municipal", 100.0, 800.0, 1, None, "AA", None, 0, 7, None),
            (2024, 101, "Municipal", 50.0, 740.12, 2, 52.0, "AA", 0.0, 0, 6, 5.0),
            (2024, 102, "Municipal", 100.0, 790.0, 1, None, "AA", 30.0, 0, 6, -3.33),
            (2024, 201, "Federal", 100.0, 900.0, 1, None, "BB", None, 0, 6, None),
            (2024, 201, "Municipal", 0.0, 650.0, 1, None, "BB", None, 1, 6, None),
        ],
    )


def test_state_scorecard_excludes_federal_students_from_public_aggregate(built):
    assert_rows(
        built.read_years(gold.STATES, YEARS).drop(
            "uf_media_portugues", "meta_uf_alf_2024", "meta_uf_alf_2030"
        ),
        [
            (2023, "AA", "Estadual", 100.0, 760.0, 1, None, None, 100.0, 100.0, 0.0),
            (2023, "AA", "Municipal", 50.0, 740.75, 4, None, None, 100.0, 33.33, 66.67),
            (2023, "AA", "Pública", 60.0, 744.6, 5, 58.0, -2.0, None, None, None),
            (2024, "AA", "Municipal", 66.67, 756.75, 3, 65.0, None, 100.0, 50.0, 50.0),
            (2024, "AA", "Pública", 66.67, 756.75, 3, 66.0, 4.67, None, None, None),
            (2024, "BB", "Federal", 100.0, 900.0, 1, None, None, 100.0, 100.0, 0.0),
            (2024, "BB", "Municipal", 0.0, 650.0, 1, None, None, 0.0, 0.0, 0.0),
            (2024, "BB", "Pública", 0.0, 650.0, 1, None, None, None, None, None),
        ],
    )


def test_evolution_network_comparison_and_gold_summary(built):
    assert_rows(built.read(gold.EVOLUTION), EXPECTED_EVOLUTION)
    assert_rows(
        built.read_years(gold.NETWORKS, YEARS),
        [
            (2023, "Estadual", 100.0, 760.0, 1),
            (2023, "Municipal", 50.0, 740.75, 4),
            (2024, "Federal", 100.0, 900.0, 1),
            (2024, "Municipal", 50.0, 730.06, 4),
        ],
    )
    assert_rows(
        gold.summarize_gold_tables(built),
        [
            ("indicadores_municipio", 7, 19, 2, None, None),
            ("indicadores_uf", 8, 14, None, None, None),
            ("evolucao_temporal", 5, 9, None, 1, 4),
            ("indicadores_rede", 4, 5, None, None, None),
        ],
    )


def test_integration_joins_null_safely_on_network(built):
    integrated_df = built.read_years(silver.INTEGRATED, YEARS)
    assert integrated_df.count() == 11
    assert_rows(
        integrated_df.filter("id_aluno = 12").select("rede", silver.OFFICIAL_RATE),
        [(None, 61.0)],
    )


def test_audit_finds_duplicate_key_without_modifying_lake(spark, built):
    files_before = list_parquet_files(built.root)
    assert_rows(
        duplicates.audit_duplicates(built).filter("duplicate_keys > 0"),
        [("alunos", 11, 0, 1)],
    )
    examples_df = duplicates.silver_duplicate_examples(spark, built)
    assert_rows(
        examples_df.select("example_no", "id_aluno", "ano"),
        [(1, 8, 2024), (2, 8, 2024)],
    )
    assert list_parquet_files(built.root) == files_before


def test_inventory_lists_all_partitions_including_empty_ones(built):
    inventory = {row[:3]: row[3:] for row in build_inventory(built).collect()}
    assert len(inventory) == 33
    assert inventory["bronze", "alunos", 2024] == (9, 12, 11, None)
    assert inventory["silver", "meta_brasil", 2023] == (0, 9, 0, None)
    assert inventory["gold", "indicadores_rede", 2023] == (2, 5, 0, 5)
    assert inventory["gold", "evolucao_temporal", None][:2] == (5, 9)


def test_cleaning_pushes_down_filters_and_shuffles_once(spark, tmp_path, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = physical_plan(
        read_clean_rows(spark, write_extracts(tmp_path, **BASE_TABLES), STUDENTS, YEARS)
    )
    assert plan.count("Exchange") == 1
    assert "In(nu_ano_avaliacao, [2023,2024])" in plan
    assert "EqualTo(in_presenca_lp,1)" in plan


def test_gold_prunes_remarks_column_and_shuffles_once(built, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = physical_plan(
        scorecards.build_student_stats(built.read_years(silver.INTEGRATED, YEARS))
    )
    assert plan.count("Exchange") == 1
    assert "tx_observacao" not in plan


def test_build_evolution_scans_students_once(spark, tmp_path):
    folder = write_extracts(tmp_path, **BASE_TABLES)
    stats_df = scorecards.build_student_stats(
        read_clean_rows(spark, folder, STUDENTS, YEARS)
    )
    rates_df = scorecards.compute_metrics(stats_df, silver.MUNICIPAL_KEY)
    targets_df = read_clean_rows(spark, folder, MUNICIPAL_TARGETS, YEARS)
    assert (
        count_student_scans(
            physical_plan(scorecards.build_evolution(rates_df, targets_df, Programme()))
        )
        == 1
    )


def test_clustering_keeps_each_municipality_in_one_file(
    spark, lake, folders, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    raw_tables = {STUDENTS: read_raw_rows(spark, folders["odd"], STUDENTS)}
    silver.clean_tables(lake, raw_tables, YEARS, strict=False, cluster=True)
    silver_df = lake.read_years(STUDENTS.silver, YEARS)
    assert_matches_sql(
        silver_df, load_sql_definition("silver_students"), folders["odd"]
    )
    municipality_files = (
        silver_df.select("ano", "id_municipio", F.input_file_name())
        .distinct()
        .collect()
    )
    assert len(municipality_files) == len({row[:2] for row in municipality_files})
    assert len(silver_df.inputFiles()) > 8


def test_unknown_columns_are_preserved_and_used_in_deduplication(spark, tmp_path):
    students = [
        make_student(1, network=0),
        make_student(1, network=9),
        make_student(2, in_alfabetizado=1.9),
    ]
    raw_df = read_raw_rows(spark, write_extracts(tmp_path, alunos=students), STUDENTS)
    assert_rows(
        cleaning.clean(raw_df, STUDENTS).select("id_aluno", "in_alfabetizado"),
        [(1, 1), (2, 1)],
    )
    extended_df = cleaning.clean(
        raw_df.withColumn("CO.Extra", F.col("tp_dependencia") / 2), STUDENTS
    )
    assert (extended_df.columns[-1], extended_df.count()) == ("co.extra", 3)


def test_strict_run_writes_nothing_when_outcome_is_missing(lake, tmp_path):
    deliveries = write_deliveries(
        tmp_path / "csv", **extend_base_tables(alunos=[make_student(14, None)])
    )
    with pytest.raises(MissingOutcomeError, match="1 of 13"):
        run_batch(lake, deliveries)
    assert not Path(lake.root).exists()

    bronze.ingest(lake, deliveries)
    with pytest.raises(MissingOutcomeError):
        silver.clean_layer(lake)
    with pytest.raises(MissingDataError):
        silver.clean_layer(lake, [2022], strict=False)
    assert not lake.has("silver")
    funnel_df = silver.clean_layer(lake, strict=False)
    assert_rows(
        funnel_df.filter("table_name = 'alunos'"), [("alunos", 15, 14, 13, 1, 1, 11)]
    )


def test_strict_integration_fails_on_conflicting_official_results(lake, tmp_path):
    folder = write_extracts(
        tmp_path, **extend_base_tables(municipio=[result(101, 2024, 3, 53.0)])
    )
    silver.clean_to_silver(lake, folder, [STUDENTS, MUNICIPAL_RESULTS], YEARS)
    with pytest.raises(FanOutError, match="11 rows into 13"):
        silver.integrate_layer(lake)
    assert not lake.has(silver.INTEGRATED)
    silver.integrate_layer(lake, strict=False)
    conflicted_df = lake.read_years(silver.INTEGRATED, [2024]).filter(
        "id_municipio = 101"
    )
    assert_rows(
        conflicted_df.select("id_aluno", silver.OFFICIAL_RATE), [(6, None), (7, None)]
    )


def test_quality_gates_write_only_valid_deliveries(spark, lake, tmp_path):
    conflicting_results = [result(101, 2024, 3, 52.0), result(101, 2024, 3, 53.0)]
    tables = extend_base_tables(
        alunos_reenvio=[make_correction(1, 1, 6, None)],
        municipio_reenvio=conflicting_results,
    )
    folder = write_extracts(tmp_path, **tables)
    outcome_report_df = gates.missing_outcome_gate(spark, folder, lake.root)
    assert_rows(
        outcome_report_df, [("alunos", 12, 0, True), ("alunos_reenvio", 1, 1, False)]
    )
    join_report_df = gates.join_guard(spark, folder, lake.root)
    assert_rows(
        join_report_df,
        [("municipio", 11, 11, 0, 0, True), ("municipio_reenvio", 11, 13, 1, 1, False)],
    )
    assert (
        lake.read(f"alunos/{STUDENTS.silver}").count()
        == lake.read(f"municipio/{silver.INTEGRATED}").count()
        == 11
    )
    assert not lake.has("alunos_reenvio")
    assert not lake.has("municipio_reenvio")


def test_municipality_in_two_states_fans_out_unless_guarded(spark, tmp_path):
    folder = write_extracts(
        tmp_path, **extend_base_tables(alunos=[make_student(14, state="BB", network=9)])
    )
    assert (
        gold.gold_municipality(spark, folder).filter("id_municipio = 101").count() == 6
    )
    stats_df = scorecards.build_student_stats(silver.silver_integrated(spark, folder))
    with pytest.raises(FanOutError):
        scorecards.build_municipal_scorecard(
            stats_df,
            read_clean_rows(spark, folder, MUNICIPAL_TARGETS, YEARS),
            Programme(),
            guard=True,
        )


def test_year_without_students_yields_null_column(spark, tmp_path):
    evolution_df = gold.gold_evolution(
        spark, write_extracts(tmp_path, alunos=[make_student(1)])
    )
    assert_rows(evolution_df, [(101, "Municipal", None, 100.0, None, None, 0, 0, 0)])


def test_restart_skips_completed_stages_and_matches_uninterrupted_run(
    built, lake, tmp_path, monkeypatch
):
    deliveries = write_deliveries(tmp_path / "csv", **BASE_TABLES)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Lake, "replace", stop)
        run_batch(lake, deliveries, run_id="june")
    assert lake.has(gold.STATES)
    assert not lake.has(gold.EVOLUTION)
    silver_files = list_parquet_files(lake.path("silver"))
    run_batch(lake, deliveries, run_id="june")
    assert list_parquet_files(lake.path("silver")) == silver_files
    assert_rows(build_inventory(lake), build_inventory(built).collect())


@pytest.mark.parametrize("students, kept", [(DIRTY_STUDENTS, 3), ([], 0)])
def test_run_does_not_recount_cleaned_students(
    lake, tmp_path, monkeypatch, count_reads, students, kept
):
    rows_read = count_reads(STUDENTS.silver)
    monkeypatch.setattr(gold, "build_layer", stop)
    with pytest.raises(SimulatedCrash):
        run_batch(
            lake,
            write_deliveries(tmp_path / "csv", **BASE_TABLES | {"alunos": students}),
        )
    assert rows_read.value == lake.read(silver.INTEGRATED).count() == kept
    with pytest.raises(RowCountError):
        silver.integrate_layer(lake, student_count=kept + 1)


def test_restart_after_cleaning_recomputes_student_count(lake, tmp_path):
    tables = extend_base_tables(municipio=[result(101, 2024, 3, 53.0)])
    deliveries = write_deliveries(tmp_path / "csv", **tables)
    for _ in range(2):
        with pytest.raises(FanOutError, match="11 rows into 13"):
            run_batch(lake, deliveries, run_id="june")


def test_gold_can_be_built_one_year_at_a_time(lake, tmp_path):
    silver.clean_to_silver(
        lake, write_extracts(tmp_path, **BASE_TABLES), SOURCE_TABLES, YEARS
    )
    silver.integrate_layer(lake)
    for year in reversed(YEARS):
        gold.build_layer(lake, [year])
    assert_rows(lake.read(gold.EVOLUTION), EXPECTED_EVOLUTION)


def test_evolution_uses_configured_programme_years(spark, tmp_path):
    programme = Programme(base_year=2024, current_year=2025, target_year=2025)
    folder = write_extracts(
        tmp_path, **extend_base_tables(alunos=[make_student(1, 800.0, 2025)])
    )
    evolution_df = gold.gold_evolution(spark, folder, programme=programme).filter(
        "taxa_2025 IS NOT NULL"
    )
    assert_rows(
        evolution_df.select(
            "taxa_2024", "variacao", "meta_mun_alf_2025", "atingiu_meta_2025"
        ),
        [(50.0, 50.0, 55.0, 1)],
    )
