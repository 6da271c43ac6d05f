"""Tests for models against small in-memory reference implementations and on held-out data."""

import numpy as np
import pandas as pd
import pytest

from cartilha.models import (
    classifiers,
    forecast,
    grouping,
    outlook,
    regression,
    schools,
)
from tests.builders import (
    make_event,
    make_dirty_tables,
    make_student,
    target,
    write_extracts,
)
from tests.support import assert_rows, query

UNIT_KEY = ["id_municipio", "rede"]
UNITS_IN_BOTH_YEARS_SQL = """
    SELECT *, 100 * k1 / n1 AS before, 100 * k2 / n2 AS after
    FROM $unit_counts LEFT JOIN $unit_states USING (id_municipio, rede)
    WHERE n1 > 0 AND n2 > 0 ORDER BY id_municipio, rede"""
VULNERABILITY_SQL = """
    SELECT id_municipio, 100 * k2 / n2 AS rate, rate - meta_alfabetizacao_2024 AS gap,
           (rate < 50)::INT AS risk,
           (meta_alfabetizacao_2030 - rate) / 6 AS growth
    FROM $unit_counts JOIN $targets_in_force USING (id_municipio, rede)
    WHERE rede = 'Municipal' AND n2 > 0 AND gap IS NOT NULL AND growth IS NOT NULL
    ORDER BY id_municipio"""

both_data_sets = pytest.mark.parametrize("data", ["odd", "medium"])


def to_sorted_pandas(df, keys):
    return df.toPandas().sort_values(keys, ignore_index=True)


def with_intercept(*columns):
    return np.column_stack([np.ones(len(columns[0])), *columns]).astype(float)


def rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def z_scores(pdf):
    return ((pdf - pdf.mean()) / pdf.std(ddof=0)).fillna(0).to_numpy()


def make_cohort(town, year, literate, size, **others):
    return [
        make_student(
            1000 * town + i, 800.0 if i < literate else 700.0, year, town=town, **others
        )
        for i in range(size)
    ]


def write_flipped_outcome_extracts(tmp_path, predicate):
    """Write dirty extracts with flipped 2024 outcomes and lower scores for matching students."""

    def flip_outcome(row):
        outcome = row["in_alfabetizado"]
        score = row["vl_proficiencia_lp"]
        if row["nu_ano_avaliacao"] != 2024 or outcome is None or not predicate(row):
            return row
        return row | {
            "in_alfabetizado": 1 - outcome,
            "vl_proficiencia_lp": score and score - 100,
        }

    return write_extracts(
        tmp_path, alunos=map(flip_outcome, make_dirty_tables()["alunos"])
    )


@both_data_sets
def test_regression_matches_least_squares_with_dummy_variables(spark, folders, data):
    units = query(folders[data], UNITS_IN_BOTH_YEARS_SQL).dropna(subset="sigla_uf")
    design = np.column_stack(
        [units.before, pd.get_dummies(units[["rede", "sigla_uf"]])]
    ).astype(float)
    coefficients = np.linalg.lstsq(design, units.after)[0]
    fitted = design @ coefficients
    slope = coefficients[0]
    result = to_sorted_pandas(
        regression.rate_regression(spark, folders[data]), UNIT_KEY
    )
    assert list(result.sigla_uf) == list(units.sigla_uf)
    np.testing.assert_allclose(result.slope, slope, atol=1e-6)
    np.testing.assert_allclose(result.fitted_2024, fitted, atol=1e-6)
    np.testing.assert_allclose(
        result.forecast_2025,
        (fitted + slope * (units.after - units.before)).clip(0, 100),
        atol=1e-6,
    )


def test_slope_is_zero_when_base_rate_is_collinear_with_state_and_network(
    spark, tmp_path
):
    students = []
    for town, (state, network) in enumerate(
        [("AA", 2), ("AA", 3), ("BB", 2), ("BB", 3)] * 2
    ):
        base_literate = network + 3 * (state == "BB")
        for year, literate in ((2023, base_literate), (2024, town)):
            students += make_cohort(
                town, year, literate, 7, state=state, network=network
            )
    result = to_sorted_pandas(
        regression.rate_regression(spark, write_extracts(tmp_path, alunos=students)),
        UNIT_KEY,
    )
    assert set(result.slope) == {0.0}
    np.testing.assert_allclose(
        result.fitted_2024, np.array([2, 3, 4, 5] * 2) * 100 / 7, atol=1e-6
    )


@both_data_sets
def test_cross_validation_matches_refitting_each_fold(spark, folders, data):
    units = query(
        folders[data],
        """SELECT id_municipio, 100 * avg(in_alfabetizado) FILTER (ano = 2023) AS before,
                  avg(score) FILTER (ano = 2023) AS mean_score,
                  100 * avg(in_alfabetizado) FILTER (ano = 2024) AS after
           FROM $scored_students GROUP BY id_municipio, rede""",
    ).dropna()
    expected = []
    design = with_intercept(units.before, units.mean_score)
    for fold in range(5):
        is_test = (units.id_municipio % 5 == fold).to_numpy(bool)
        predictions = {"persistence": units.before[is_test]}
        for ncols, model in enumerate(["mean", "line", "line_score"], start=1):
            predictions[model] = (
                design[is_test, :ncols]
                @ np.linalg.lstsq(design[~is_test, :ncols], units.after[~is_test])[0]
            )
        for model, predicted in predictions.items():
            errors = predicted - units.after[is_test]
            expected.append(
                (model, fold, len(errors), rmse(errors), float(errors.abs().mean()))
            )
    assert_rows(
        regression.rate_model_cross_validation(spark, folders[data]), expected, 1e-8
    )


def test_underdetermined_models_have_null_rmse(spark, tmp_path):
    students = (
        make_cohort(1, 2023, 1, 2)
        + make_cohort(1, 2024, 2, 2)
        + make_cohort(2, 2023, 0, 2)
        + make_cohort(2, 2024, 0, 2)
    )
    metrics = regression.rate_model_cross_validation(
        spark, write_extracts(tmp_path, alunos=students)
    )
    expected = [
        ("persistence", 50.0),
        ("mean", 100.0),
        ("line", None),
        ("line_score", None),
    ]
    assert_rows(metrics.where("fold = 1").select("model", "rmse"), expected)


@pytest.mark.parametrize(("data", "allowed"), [("medium", 1.15), ("large", 1.0)])
def test_forecast_holdout_rmse_is_within_allowed_ratio_of_linear_baseline(
    spark, folders, data, allowed
):
    result = forecast.rate_forecast_holdout(spark, folders[data]).toPandas()
    train = result[~result.held_out]
    test = result[result.held_out]
    baseline = np.polyval(
        np.polyfit(train.rate_2023, train.rate_2024, 1), test.rate_2023
    )
    assert len(result) == len(query(folders[data], UNITS_IN_BOTH_YEARS_SQL))
    assert result.predicted_2024.between(0, 100).all()
    assert rmse(test.predicted_2024 - test.rate_2024) < allowed * rmse(
        baseline - test.rate_2024
    )


def test_holdout_labels_do_not_leak_into_forecast(spark, folders, tmp_path):
    flipped_folder = write_flipped_outcome_extracts(
        tmp_path,
        lambda row: row["co_municipio"] is not None and row["co_municipio"] % 5 == 0,
    )
    original, flipped = (
        to_sorted_pandas(forecast.rate_forecast_holdout(spark, folder), UNIT_KEY)
        for folder in (folders["odd"], flipped_folder)
    )
    assert (original.rate_2024 != flipped.rate_2024).any()
    np.testing.assert_allclose(
        original.predicted_2024, flipped.predicted_2024, atol=1e-8
    )


def test_contributions_sum_to_prediction_and_identify_dominant_factor(spark, tmp_path):
    rng = np.random.default_rng(0)
    students = []
    for town in range(120):
        absent, state = int(rng.integers(0, 15)), f"S{town % 4}"
        students += make_cohort(town, 2023, int(rng.integers(5, 15)), 20, state=state)
        students += [
            make_student(-i, None, 2023, state, town, in_presenca_lp=0)
            for i in range(absent)
        ]
        students += make_cohort(
            town, 2024, 17 - absent + int(rng.integers(0, 3)), 20, state=state
        )
    contributions = forecast.rate_factor_contributions(
        spark, write_extracts(tmp_path, alunos=students)
    ).toPandas()
    units = contributions.sort_values("factor_rank").groupby(UNIT_KEY)
    np.testing.assert_allclose(
        units.baseline.first() + units.contribution.sum(), units.predicted_rate.first()
    )
    assert all(
        rows.contribution.abs().is_monotonic_decreasing and len(rows) == 5
        for _, rows in units
    )
    importance = contributions.groupby("factor").importance.first()
    assert importance["attendance"] > 5 * importance.drop("attendance").max()


@both_data_sets
def test_risk_classifier_matches_newton_solution(spark, folders, data):
    units = query(folders[data], UNITS_IN_BOTH_YEARS_SQL)
    design = with_intercept(
        units.k1 / units.n1, np.log(units.n1), units.rede == "Municipal"
    )
    at_risk = (2 * units.k2 < units.n2).to_numpy()
    is_train = (units.id_municipio % 5 != 0).to_numpy()
    x = design[is_train]
    penalty = np.diag([0, 0.001, 0.001, 0.001])
    weights = np.zeros(4)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - at_risk[is_train]) / len(x) + penalty @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x / len(x) + penalty, gradient)
    result = to_sorted_pandas(
        classifiers.risk_classifier(spark, folders[data]), UNIT_KEY
    )
    assert (result.at_risk_2024 == at_risk).all()
    assert (result.held_out != is_train).all()
    np.testing.assert_allclose(
        result.probability, 1 / (1 + np.exp(-design @ weights)), atol=1e-6
    )


def test_risk_probability_is_null_when_training_set_has_one_class(spark, tmp_path):
    students = (
        make_cohort(1, 2023, 1, 2)
        + make_cohort(1, 2024, 2, 2)
        + make_cohort(5, 2023, 1, 2)
        + make_cohort(5, 2024, 0, 2)
    )
    result = classifiers.risk_classifier(
        spark, write_extracts(tmp_path, alunos=students)
    )
    assert_rows(
        result, [(1, "Municipal", False, 0, None), (5, "Municipal", True, 1, None)]
    )


@pytest.mark.parametrize("data", ["medium", "large"])
def test_student_model_outperforms_municipal_rate_baseline(spark, folders, data):
    students_2023 = query(
        folders[data],
        "SELECT id_municipio, in_alfabetizado FROM $rated_students WHERE ano = 2023",
    )
    result = classifiers.student_literacy_model(spark, folders[data]).toPandas()
    municipal_rates = (
        students_2023.groupby("id_municipio").in_alfabetizado.mean().to_dict()
    )
    baseline = result.id_municipio.map(municipal_rates).fillna(
        students_2023.in_alfabetizado.mean()
    )

    def squared_error(p):
        return (
            result.literate * (1 - p) ** 2 + (result.students - result.literate) * p**2
        ).sum()

    assert result.students.sum() == len(
        query(folders[data], "SELECT 1 FROM $rated_students WHERE ano = 2024")
    )
    assert result.probability.between(0, 1, inclusive="neither").all()
    assert squared_error(result.probability) < squared_error(baseline)


def test_current_year_results_do_not_leak_into_student_model(spark, folders, tmp_path):
    original = classifiers.student_literacy_model(spark, folders["odd"])
    flipped = classifiers.student_literacy_model(
        spark, write_flipped_outcome_extracts(tmp_path, lambda row: True)
    )
    assert_rows(flipped.drop("literate"), original.drop("literate").collect(), 1e-12)


@both_data_sets
def test_school_means_match_expectation_maximisation(spark, folders, data):
    summaries = query(
        folders[data],
        """SELECT ano, id_escola, count(*) AS n, avg(score) AS raw, var_pop(score) * n AS within
           FROM $scored_students WHERE id_escola IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    result = to_sorted_pandas(
        schools.shrunken_school_means(spark, folders[data]), ["ano", "id_escola"]
    )
    for year, summary in summaries.groupby("ano"):
        n = summary.n.to_numpy()
        means = summary.raw.to_numpy()
        mu, tau2, sigma2 = means.mean(), 100.0, 100.0
        for _ in range(2000):
            posterior_var = 1 / (1 / tau2 + n / sigma2)
            shrunken = posterior_var * (mu / tau2 + n * means / sigma2)
            mu = shrunken.mean()
            tau2 = np.mean((shrunken - mu) ** 2 + posterior_var)
            sigma2 = (
                summary.within.sum() + n @ ((means - shrunken) ** 2 + posterior_var)
            ) / n.sum()
        fitted = result[result.ano == year]
        np.testing.assert_allclose(
            fitted[["mu", "tau2", "sigma2"]].iloc[0], [mu, tau2, sigma2], rtol=1e-9
        )
        np.testing.assert_allclose(fitted.shrunken_mean, shrunken, rtol=1e-9)


def test_similar_schools_shrink_fully_and_year_with_no_within_variance_is_skipped(
    spark, tmp_path
):
    similar = [
        make_student(1, 700.0),
        make_student(2, 800.0),
        make_student(3, 702.0, school=2),
        make_student(4, 802.0, school=2),
    ]
    zero_variance = [
        make_student(1, 700.1, 2023),
        make_student(2, 700.1, 2023),
        make_student(3, 700.1, 2023),
        make_student(4, 800.0, 2023, school=2),
    ]
    result = schools.shrunken_school_means(
        spark, write_extracts(tmp_path, alunos=similar + zero_variance)
    )
    assert_rows(
        result,
        [
            (2024, 1, 2, 750.0, 751.0, 0.0, 2501.0, 751.0),
            (2024, 2, 2, 752.0, 751.0, 0.0, 2501.0, 751.0),
        ],
    )


def within_cluster_sum_of_squares(points, labels):
    return sum(
        np.square(points[labels == label] - points[labels == label].mean(axis=0)).sum()
        for label in set(labels)
    )


def assert_converged(points, labels, k):
    assert set(labels) == set(range(1, k + 1))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, k + 1)]
    )
    nearest = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1) + 1
    assert np.mean(nearest == labels) >= 0.98
    assert list(centroids[:, 0]) == pytest.approx(sorted(centroids[:, 0]))


@both_data_sets
def test_vulnerability_clusters_converge_and_are_no_worse_than_quartiles(
    spark, folders, data
):
    municipalities = query(folders[data], VULNERABILITY_SQL)
    result = to_sorted_pandas(
        grouping.vulnerability_clusters(spark, folders[data]), "id_municipio"
    )
    np.testing.assert_allclose(
        result[municipalities.columns], municipalities, atol=1e-9
    )
    points = z_scores(municipalities.drop(columns="id_municipio"))
    assert_converged(points, result.cluster.to_numpy(), 4)
    quartiles = (
        (municipalities.rate.rank(method="first") - 1) * 4 // len(municipalities)
    )
    assert within_cluster_sum_of_squares(
        points, result.cluster.to_numpy()
    ) <= within_cluster_sum_of_squares(points, quartiles.to_numpy())


@both_data_sets
def test_chosen_cluster_count_maximises_calinski_harabasz_score(spark, folders, data):
    points = z_scores(
        query(folders[data], VULNERABILITY_SQL).drop(columns="id_municipio")
    )
    result = to_sorted_pandas(
        grouping.vulnerability_cluster_count(spark, folders[data]),
        ["k", "id_municipio"],
    )
    assert set(result.k) == set(range(2, 9))
    for k, clustering in result.groupby("k"):
        assert_converged(points, clustering.cluster.to_numpy(), k)
        wcss = within_cluster_sum_of_squares(points, clustering.cluster.to_numpy())
        score = (np.square(points).sum() - wcss) / (k - 1) / (wcss / (len(points) - k))
        np.testing.assert_allclose(clustering.score, score, rtol=1e-9)
    assert (result.chosen == (result.score == result.score.max())).all()


def test_cluster_count_does_not_exceed_number_of_distinct_points(spark, tmp_path):
    students = [
        row for town in range(9) for row in make_cohort(town, 2024, town % 3, 2)
    ]
    folder = write_extracts(
        tmp_path,
        alunos=students,
        meta_municipio=[target(town, 2024, 60.0) for town in range(9)],
    )
    clusters = grouping.vulnerability_clusters(spark, folder).select("rate", "cluster")
    assert_rows(clusters.distinct(), [(0.0, 1), (50.0, 2), (100.0, 3)])
    assert_rows(
        grouping.vulnerability_cluster_count(spark, folder)
        .select("k", "chosen")
        .distinct(),
        [(2, True)],
    )


@both_data_sets
def test_peer_municipalities_are_exact_nearest_neighbours(spark, folders, data):
    municipalities = query(
        folders[data],
        """SELECT id_municipio, avg(in_alfabetizado), avg(score), ln(count(*)) FROM $scored_students
           WHERE ano = 2023 AND id_municipio IS NOT NULL GROUP BY ALL ORDER BY id_municipio""",
    ).set_index("id_municipio")
    points = z_scores(municipalities)
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(distances, np.inf)
    result = to_sorted_pandas(
        grouping.peer_municipalities(spark, folders[data]),
        ["id_municipio", "peer_rank"],
    )
    assert list(result.peer_id) == list(
        municipalities.index[np.argsort(distances, kind="stable")[:, :5].ravel()]
    )
    np.testing.assert_allclose(
        result.distance, np.sort(distances)[:, :5].ravel(), atol=1e-9
    )


def test_outlook_is_calibrated_on_simulated_data(spark, tmp_path):
    rng = np.random.default_rng(0)
    num_towns = 500
    cohort_size = 40
    levels = rng.normal(0.85, 0.12, num_towns)
    slopes = rng.normal(0.03, 0.02, num_towns)

    def simulate_rates(year):
        return (
            np.sin(levels + slopes * (year - 2024) + rng.normal(0, 0.03, num_towns))
            ** 2
        )

    students, events = [], []
    for year in range(2023, 2027):
        for town, literate in enumerate(
            rng.binomial(cohort_size, simulate_rates(year))
        ):
            rows = make_cohort(town, year, literate, cohort_size, school=town)
            if year < 2025:
                students += rows
            else:
                events += [
                    make_event(len(events) + i)
                    | row
                    | {"in_alfabetizado": int(i < literate)}
                    for i, row in enumerate(rows)
                ]
    targets = [target(town, 2024, 55.0, 75) for town in range(1, num_towns)]
    folder = write_extracts(
        tmp_path, alunos=students, eventos=events, meta_municipio=targets
    )

    result = to_sorted_pandas(
        outlook.target_outlook(spark, folder), ["ano", "id_municipio"]
    )
    final_year = result[result.ano == 2030]
    actual = 100 * simulate_rates(2030)
    assert len(result) == 6 * num_towns
    assert set(result.observed_years) == {4}
    assert (
        0.83
        < np.mean((final_year.rate_low <= actual) & (actual <= final_year.rate_high))
        < 0.96
    )
    assert final_year.probability.isna().tolist() == [True] + [False] * (num_towns - 1)
    target_met = actual[1:] >= 75
    probability = final_year.probability[1:]
    assert probability.mean() == pytest.approx(target_met.mean(), abs=0.07)
    assert rmse(probability - target_met) < 0.9 * target_met.std()


def test_outlook_handles_dirty_data(spark, folders):
    result = outlook.target_outlook(spark, folders["odd"]).toPandas()
    assert not result.duplicated(["id_municipio", "ano"]).any()
    assert ((0 <= result.rate_low) & (result.rate_low <= result.forecast_rate)).all()
    assert (
        (result.forecast_rate <= result.rate_high) & (result.rate_high <= 100)
    ).all()
    assert (result.probability.between(0, 1) == result.target.notna()).all()
