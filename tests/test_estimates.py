"""Tests comparing sketches, samples, standard errors and weights with exact reference values."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from cartilha.analytics import sampling, sketches
from tests.builders import make_student, write_extracts
from tests.support import assert_rows, query

both_data_sets = pytest.mark.parametrize("data", ["odd", "medium"])


def to_tuples(pdf):
    return [
        tuple(None if pd.isna(value) else value for value in row)
        for row in pdf.itertuples(index=False)
    ]


@both_data_sets
def test_approx_quantiles_are_within_rank_tolerance(spark, folders, data):
    students_pdf = query(
        folders[data], "SELECT ano, sigla_uf, score FROM $scored_students"
    )
    groups = dict(list(students_pdf.groupby(["ano", "sigla_uf"])["score"]))
    groups |= {
        (year, None): scores for year, scores in students_pdf.groupby("ano")["score"]
    }
    estimates = sketches.approx_score_quantiles(spark, folders[data]).collect()
    assert len(estimates) == 5 * len(groups)
    for level, year, state, percentile, group_size, score in estimates:
        scores = groups[year, state]
        rank = group_size * percentile / 100
        tolerance = 1 + group_size / 100
        assert (level, group_size) == ("brasil" if state is None else "uf", len(scores))
        assert (scores < score).sum() <= rank + tolerance
        assert (scores <= score).sum() >= rank - tolerance


@both_data_sets
def test_approx_distinct_counts_are_within_tolerance_and_use_stored_sketches(
    spark, lake, folders, data
):
    exact_pdf = query(
        folders[data],
        """SELECT nu_ano_avaliacao, sg_uf, count(*),
                  count(DISTINCT (nu_ano_avaliacao, id_aluno)) FILTER (id_aluno IS NOT NULL),
                  count(DISTINCT id_escola), count(DISTINCT co_municipio)
           FROM $bronze_students WHERE sg_uf IS NOT NULL GROUP BY CUBE (nu_ano_avaliacao, sg_uf)""",
    )
    expected_by_group = {row[:2]: row[2:] for row in to_tuples(exact_pdf)}
    estimates_df = sketches.approx_distinct_rollup(spark, folders[data], lake.root)
    assert all(
        sketches.COVERAGE_SKETCHES_TABLE in file for file in estimates_df.inputFiles()
    )
    for row in estimates_df.collect():
        row_count, *distinct_counts = expected_by_group.pop(row[:2])
        assert row.row_count == row_count
        assert list(row[3:]) == pytest.approx(distinct_counts, rel=0.05, abs=2)
    assert not expected_by_group


@both_data_sets
def test_audit_sample_is_deterministic_unbiased_subset(spark, folders, configure, data):
    columns = ["ano", "id_municipio", "id_aluno", "id_escola", "score"]
    students_pdf = query(
        folders[data], "SELECT * FROM $scored_students WHERE id_municipio IS NOT NULL"
    )[columns]
    sample_df = sampling.stratified_audit_sample(spark, folders[data])
    sample_pdf = sample_df.toPandas()
    assert Counter(to_tuples(sample_pdf[columns])) <= Counter(to_tuples(students_pdf))

    stratum_sizes = students_pdf.groupby(columns[:2]).size()
    assert len(sample_pdf) == stratum_sizes.clip(upper=20).sum()
    for stratum, rows in sample_pdf.groupby(columns[:2]):
        assert sorted(rows.draw_no) == list(
            range(1, min(stratum_sizes[stratum], 20) + 1)
        )
        assert (
            set(rows.stratum_size)
            == {stratum_sizes[stratum]}
            == {round(rows.weight.sum())}
        )
    for year, rows in sample_pdf.groupby("ano"):
        scores = students_pdf.score[students_pdf.ano == year]
        std_error = scores.std() * np.linalg.norm(rows.weight) / rows.weight.sum()
        assert np.average(rows.score, weights=rows.weight) == pytest.approx(
            scores.mean(), abs=5 * std_error
        )

    baseline_rows = sample_df.collect()
    configure("spark.sql.shuffle.partitions", "3")
    assert_rows(sampling.stratified_audit_sample(spark, folders[data]), baseline_rows)
    assert set(
        sampling.stratified_audit_sample(spark, folders[data], seed=1).collect()
    ) != set(baseline_rows)


@pytest.mark.parametrize("data", ["odd", "medium", "large"])
def test_bootstrap_standard_errors_match_linearised_estimates(spark, folders, data):
    schools_by_year_state = query(
        folders[data],
        """SELECT ano, sigla_uf, count(*) AS n, 100 * avg(in_alfabetizado) AS rate
           FROM $public_students WHERE sigla_uf IS NOT NULL AND id_escola IS NOT NULL
           GROUP BY ano, sigla_uf, id_escola""",
    ).groupby(["ano", "sigla_uf"])
    results = sampling.bootstrap_rate_errors(spark, folders[data]).collect()
    assert len(results) == schools_by_year_state.ngroups
    comparison_count = 0
    for row in results:
        schools_pdf = schools_by_year_state.get_group(row[:2])
        rate = np.average(schools_pdf.rate, weights=schools_pdf.n)
        assert (row.schools, row.students, row.rate) == (
            len(schools_pdf),
            schools_pdf.n.sum(),
            pytest.approx(rate),
        )
        if row.schools < 20:
            assert row[-3:] == (None, None, None)
        elif schools_pdf.n.max() <= row.students / 5:
            linearised_se = (
                np.linalg.norm(schools_pdf.n * (schools_pdf.rate - rate)) / row.students
            )
            assert row.std_error == pytest.approx(linearised_se, rel=0.3)
            assert 0.8 < (rate - row.rate_low) / linearised_se < 3.5
            assert 0.8 < (row.rate_high - rate) / linearised_se < 3.5
            comparison_count += 1
    assert comparison_count


def test_raking_matches_pandas_reference(spark, folders):
    cells_pdf = query(
        folders["odd"],
        """SELECT ano, sigla_uf, id_municipio, rede, count(*) AS enrolled,
                  count(in_alfabetizado) FILTER (in_presenca_lp = 1) AS tested
           FROM $enrolled_students
           WHERE rede IN ('Estadual', 'Municipal')
             AND sigla_uf IS NOT NULL AND id_municipio IS NOT NULL
           GROUP BY ALL HAVING tested > 0""",
    ).assign(weight=1.0)
    for margin in [["ano", "sigla_uf", "rede"], ["ano", "id_municipio"]] * 15:
        margin_groups = cells_pdf.assign(
            weighted=cells_pdf.weight * cells_pdf.tested
        ).groupby(margin)
        cells_pdf["weight"] *= margin_groups.enrolled.transform(
            "sum"
        ) / margin_groups.weighted.transform("sum")
    assert_rows(
        sampling.absence_raking(spark, folders["odd"]), to_tuples(cells_pdf), 1e-12
    )


def test_single_raking_iteration_matches_municipal_enrolment(spark, tmp_path):
    students = [
        make_student(1),
        make_student(2, None, in_presenca_lp=0),
        make_student(3, None, town=102, in_presenca_lp=0),
    ]
    weights_df = sampling.absence_raking(
        spark, write_extracts(tmp_path, alunos=students), sweeps=1
    )
    assert_rows(weights_df, [(2024, "AA", 101, "Municipal", 2, 1, 2.0)])
