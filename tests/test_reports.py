"""Test report and streaming jobs on small synthetic inputs against hand-calculated results."""

import math
from collections.abc import Callable
from datetime import date, timedelta
from itertools import count
from statistics import NormalDist
from typing import NamedTuple

import pytest

from cartilha import catalog
from tests.builders import (
    NAN,
    START,
    make_event,
    result,
    make_student,
    target,
    write_extracts,
)
from tests.support import assert_rows

JOBS = catalog.REPORTS | catalog.DELIVERY_JOBS | catalog.STREAM_JOBS
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)
_numbers = count(1000)


class Case(NamedTuple):
    """Input tables and the expected output rows after applying the `where` filter."""

    tables: dict[str, list[dict]]
    expected: list[tuple]
    where: str = "true"


CASES: dict[str, Callable[[], Case]] = {}


def case(build):
    """Register a test case for the job of the same name."""
    CASES[build.__name__] = build
    return build


def make_cohort(literate, size, **overrides):
    """Build `size` student records; the first `literate` score 800 and the rest score 700."""
    return [
        make_student(next(_numbers), 800.0 if i < literate else 700.0, **overrides)
        for i in range(size)
    ]


def make_two_year_cohorts(literate_2023, literate_2024, size, **overrides):
    return make_cohort(literate_2023, size, year=2023, **overrides) + make_cohort(
        literate_2024, size, **overrides
    )


def make_students_with_scores(*scores, **overrides):
    return [make_student(next(_numbers), float(score), **overrides) for score in scores]


def files(*contents):
    return [
        {"id_arquivo": file_id, "nu_linha": line_number, "texto": text}
        for file_id, lines in enumerate(contents)
        for line_number, text in enumerate(lines, start=5)
    ]


@case
def student_file_report():
    base_header = (
        "id_aluno,sg_uf,vl_proficiencia_lp,co_municipio,in_alfabetizado,in_presenca_lp"
    )
    header = f"\N{BYTE ORDER MARK}{base_header.upper()},NU_ANO_AVALIACAO"
    complete_line = '1,"A,A",7.5,NA,1,1,2024'
    lines = [
        header,
        "",
        "x,,,,,,,",
        "1.5",
        '1,AA,"7,5"',
        "1,AA",
        complete_line,
        complete_line,
    ]
    return Case(
        {
            "alunos_csv": files(
                lines, [f"{base_header},nu_ano_avaliacao,tp_dependencia,tp_serie"]
            )
        },
        [(0, 1, 1, 2, 1, 2, ["tp_dependencia", "tp_serie"]), (1, 0, 0, 0, 0, 0, [])],
    )


@case
def student_file_schemas():
    return Case(
        {
            "alunos_csv": files(
                ["A,B,C,D", '1,1.0,"7,5",1', "-2,2,NULL", "", "x,x,x,x,x"], ["E"]
            )
        },
        [
            (0, 1, "a", 0, "bigint"),
            (0, 2, "b", 0, "double"),
            (0, 3, "c", 1, "string"),
            (0, 4, "d", 1, "double"),
            (1, 1, "e", 0, "string"),
        ],
    )


@case
def student_key_conflicts():
    exact_duplicates = [make_student(1), make_student(1), make_student(1, year=2023)]
    unknown_codes = [make_student(2, network=0), make_student(2, network=9)]
    conflicts = [
        make_student(3),
        make_student(3, 700.0, state=None),
        make_student(None),
        make_student(None, school=2),
    ]
    return Case(
        {"alunos": exact_duplicates + unknown_codes + conflicts},
        [
            (3, 2024, 2, ["in_alfabetizado", "sigla_uf", "vl_proficiencia_lp"]),
            (None, 2024, 2, ["id_escola"]),
        ],
    )


@case
def gold_fanout_audit():
    students = [
        make_student(1),
        make_student(2, network=2),
        make_student(3, year=2023, state=None, network=9),
    ]
    targets = [
        target(101, 2024, 50),
        target(101, 2024, 60),
        *[target(102, 2024, 50)] * 2,
    ]
    return Case(
        {"alunos": [*students, make_student(4, town=102)], "meta_municipio": targets},
        [(2024, 101, "Municipal", 2, 2, 4), (2024, 101, "Estadual", 2, 0, 2)],
    )


@case
def state_label_conflicts():
    states = ["AA", "AA", "aa ", "BB", None, None, None]
    return Case(
        {
            "alunos": [
                make_student(student_id, state=state)
                for student_id, state in enumerate(states)
            ]
        },
        [
            (101, "aa ", 1, "AA", "spelling"),
            (101, "BB", 1, "AA", "other_state"),
            (101, None, 3, "AA", "missing"),
        ],
    )


@case
def source_column_profile():
    students = [
        make_student(1, 700.0, state=""),
        make_student(1, 700.0),
        make_student(2, NAN, state="aa"),
    ]
    return Case(
        {
            "alunos": [
                *students,
                make_student(3, 900.0, state=None),
                make_student(4, 400.0, 2022),
            ]
        },
        [
            ("alunos", 2024, "sg_uf", 4, 1, 3, None, None),
            ("alunos", 2024, "vl_proficiencia_lp", 4, 1, 2, 700.0, 900.0),
            ("alunos", 2024, "tx_observacao", 4, 4, 0, None, None),
        ],
        "column_name IN ('sg_uf', 'vl_proficiencia_lp', 'tx_observacao')",
    )


@case
def source_coverage_audit():
    return Case(
        {
            "alunos": [
                make_student(1),
                *[make_student(2, town=102)] * 2,
                make_student(3, town=105, network=2),
            ],
            "municipio": [
                result(municipality, 2024, 3, rate)
                for municipality, rate in ((101, 5.0), (102, NAN), (103, 5.0))
            ],
            "meta_municipio": [
                target(101, 2024, 50),
                target(102, 2024, 50),
                target(104, 2024, 50, 80, "municipal"),
            ],
        },
        [(2024, 102, 1, False, True), (2024, 103, 0, True, False)],
    )


@case
def cleaning_losses():
    private = make_student(1, network=4, in_presenca_lp=0)
    absent = make_student(2, None, in_presenca_lp=None)
    return Case(
        {
            "alunos": [
                private,
                absent,
                absent,
                make_student(3, None),
                *[make_student(4)] * 4,
                make_student(5),
            ]
        },
        [(2024, 101, 9, 1, 2, 1, 3, 2)],
    )


@case
def reporting_completeness():
    retried = [make_event(1), make_event(2)]
    without_outcome = make_event(3, pupil=2, score=None)
    return Case(
        {"alunos": make_cohort(0, 500), "eventos": [*retried, without_outcome]},
        [(2025, 101, 1, 1, 500, 1, 0.2), (2026, 101, 1, 0, 500, 0, 0.0)],
    )


@case
def official_reconciliation():
    published = [(3, 45.0), (3, 45.0), (3, 55.01), (5, 66.67), (2, None)]
    return Case(
        {
            "alunos": make_cohort(1, 2)
            + make_cohort(1, 1, network=2)
            + make_cohort(0, 1, network=1),
            "municipio": [
                result(101, 2024, *network_and_rate) for network_and_rate in published
            ],
        },
        [
            (2024, 101, "Municipal", 45.0, 2, 50.0, 5.0, False),
            (2024, 101, "Municipal", 55.01, 2, 50.0, -5.01, True),
            (2024, 101, "Pública", 66.67, 3, 66.67, 0.0, False),
        ],
    )


@case
def national_target_tracking():
    missing_location = make_cohort(0, 1, state=None, town=None, network=2)
    targets = [
        target("", 2024, 60, 70),
        target("", 2024, 50, 80),
        target("", 2023, 9, 9, "Publica"),
    ]
    return Case(
        {
            "alunos": make_two_year_cohorts(1, 1, 2)
            + missing_location
            + make_cohort(1, 1, network=1),
            "meta_brasil": targets,
        },
        [
            (2023, 2, 50.0, None, None, None, None),
            (2024, 3, 33.33, 60.0, 80.0, -26.67, 7.78),
        ],
    )


@case
def indicator_rollup():
    # A student counts as literate only when in_alfabetizado is exactly 1.
    federal = make_student(1, None, town=102, network=1, in_alfabetizado=1.5)
    municipal_stats = (2, 1, 50.0, 750.0)
    federal_stats = (1, 0, 0.0, None)
    total_stats = (3, 1, 100 / 3, 750.0)
    stats_by_network = {
        "Municipal": municipal_stats,
        "Pública": municipal_stats,
        "Federal": federal_stats,
        "Total": total_stats,
    }
    return Case(
        {
            "alunos": [
                *make_cohort(1, 2),
                federal,
                make_student(2, state=None),
                make_student(3, town=None),
            ]
        },
        [
            *[
                ("brasil", 2024, None, None, network, *stats)
                for network, stats in stats_by_network.items()
            ],
            *[
                ("uf", 2024, "AA", None, network, *stats)
                for network, stats in stats_by_network.items()
            ],
            *[
                ("municipio", 2024, "AA", 101, network, *municipal_stats)
                for network in ("Municipal", "Pública", "Total")
            ],
            *[
                ("municipio", 2024, "AA", 102, network, *federal_stats)
                for network in ("Federal", "Total")
            ],
        ],
    )


@case
def significant_changes():
    changes = {101: (0, 2, 2), 102: (3, 1, 4), 103: (1, 1, 1), 104: (6, 2, 8)}
    students = [
        student
        for municipality, counts in changes.items()
        for student in make_two_year_cohorts(*counts, town=municipality)
    ]
    return Case(
        {"alunos": students + make_cohort(1, 1, town=105)},
        [
            (101, "Municipal", 2, 2, 100.0, 2.0, "up"),
            (102, "Municipal", 4, 4, -50.0, -math.sqrt(2), "unclear"),
            (103, "Municipal", 1, 1, 0.0, None, "unclear"),
            (104, "Municipal", 8, 8, -50.0, -2.0, "down"),
        ],
    )


@case
def batch_stream_series():
    tied = [
        make_event(1, score=700.0, nu_ano_avaliacao=2026),
        make_event(2, nu_ano_avaliacao=2026),
    ]
    retracted = [make_event(3), make_event(4, score=None, sent=HOUR)]
    return Case(
        {
            "alunos": make_cohort(1, 3, year=2023),
            "eventos": [*tied, *retracted, make_event(5, pupil=None)],
        },
        [(101, 2023, 3, 33.33, None, None), (101, 2026, 1, 100.0, 2023, 66.67)],
    )


@case
def state_change_split():
    growing_cohorts = make_cohort(0, 2, year=2023) + make_cohort(3, 6)
    return Case(
        {
            "alunos": growing_cohorts
            + make_two_year_cohorts(2, 2, 2, town=102)
            + make_cohort(0, 9, town=103)
        },
        [("AA", 2, 50.0, 62.5, 50 * 0.625, 0.25 * 25 - 0.25 * 100)],
    )


@case
def priority_municipalities():
    tied_municipalities = range(1, 12)
    students = [
        student
        for municipality in tied_municipalities
        for student in make_cohort(0, 1, town=municipality)
    ]
    # In double precision, 28% of 25 evaluates to slightly more than 7.
    students += make_cohort(5, 25, town=20) + make_cohort(7, 25, state="BB", town=21)
    return Case(
        {
            "alunos": students,
            "meta_municipio": [
                target(municipality, 2024, 28)
                for municipality in (*tied_municipalities, 20, 21)
            ],
        },
        [
            ("AA", 1, 20, 25, 5, 28.0, 2),
            *[
                ("AA", municipality + 1, municipality, 1, 0, 28.0, 1)
                for municipality in tied_municipalities[:9]
            ],
        ],
    )


@case
def horizon_scenarios():
    students = (
        make_two_year_cohorts(1, 1, 2)
        + make_two_year_cohorts(2, 1, 2, town=102)
        + make_two_year_cohorts(0, 1, 1, town=103)
    )
    rate_by_uplift = {0: 50.0, 1: 56.0, 2: 62.0, 5: 80.0}
    return Case(
        {
            "alunos": students,
            "meta_municipio": [
                target(municipality, 2024, 50) for municipality in (101, 102)
            ],
        },
        [
            *[
                (
                    101,
                    "Municipal",
                    uplift,
                    50.0,
                    0.0,
                    80.0,
                    5.0,
                    rate_by_uplift[uplift],
                    uplift < 5,
                )
                for uplift in rate_by_uplift
            ],
            *[
                (102, "Municipal", uplift, 50.0, -50.0, 80.0, 5.0, 0.0, True)
                for uplift in rate_by_uplift
            ],
        ],
    )


@case
def target_trajectory():
    targets_by_year = {2024: 50.0, 2025: 75.01, 2030: 90}
    target_row = {"id_municipio": 101, "ano": 2024, "rede": "Municipal"}
    target_row |= {
        f"meta_alfabetizacao_{year}": value for year, value in targets_by_year.items()
    }
    return Case(
        {
            "alunos": make_two_year_cohorts(1, 2, 4),
            "meta_municipio": [target_row, target(101, 2023, 99)],
        },
        [
            (101, "Municipal", 2024, 50.0, 50.0, 0.0, 2025),
            (101, "Municipal", 2025, 75.01, 75.0, -0.01, 2025),
            (101, "Municipal", 2030, 90.0, 100.0, 10.0, 2025),
        ],
    )


@case
def equalization_floor():
    unequal_cohorts = (
        make_cohort(0, 2) + make_cohort(2, 4, town=102) + make_cohort(4, 4, town=103)
    )
    other_cohorts = [
        student
        for state in ("BB", "CC", "DD")
        for student in make_cohort(1, 2, state=state)
    ]
    final_targets = {"AA": 82, "BB": 50, "CC": 120}
    return Case(
        {
            "alunos": unequal_cohorts + other_cohorts,
            "meta_uf": [
                target(state, 2024, 9, final_targets[state]) for state in final_targets
            ],
        },
        [
            ("AA", 101, 2, 0.0, 70.0, 1.4),
            ("AA", 102, 4, 50.0, 70.0, 0.8),
            ("AA", 103, 4, 100.0, 70.0, 0.0),
            ("BB", 101, 2, 50.0, 0.0, 0.0),
            ("CC", 101, 2, 50.0, 100.0, 1.0),
        ],
    )


@case
def target_revisions():
    editions = [(101, 2023, 60), (101, 2024, 50), (102, 2024, 40), (103, 2023, 30)]
    unchanged = [target(104, year, 70) for year in (2023, 2024)]
    return Case(
        {
            "alunos": make_cohort(1, 2),
            "meta_municipio": [target(*edition) for edition in editions] + unchanged,
        },
        [
            (101, "Municipal", 2024, 60.0, 50.0, "changed", -10.0, True),
            (102, "Municipal", 2024, None, 40.0, "new", None, None),
            (103, "Municipal", 2024, 30.0, None, "withdrawn", None, None),
            (102, "Municipal", 2030, None, 80.0, "new", None, None),
            (103, "Municipal", 2030, 80.0, None, "withdrawn", None, None),
        ],
        "target_year IN (2024, 2030)",
    )


@case
def state_inequality():
    return Case(
        {
            "alunos": make_cohort(0, 3)
            + make_cohort(1, 1, town=102)
            + make_cohort(0, 1, state="BB")
        },
        [
            (2024, "AA", 2, 100.0, 10.0, 90.0, 0.75),
            (2024, "BB", 1, 0.0, 0.0, 0.0, None),
        ],
    )


@case
def spread_extremes():
    return Case(
        {
            "alunos": make_cohort(1, 3)
            + make_cohort(2, 2, town=102)
            + make_cohort(4, 4, town=103)
        },
        [
            (2024, "AA", "Municipal", "best", 102, 100.0, 2),
            (2024, "AA", "Municipal", "worst", 101, 33.33, 3),
        ],
    )


@case
def network_gap():
    paired = make_cohort(1, 1, network=2) + make_cohort(0, 1)
    paired += make_cohort(0, 3, network=2, town=102) + make_cohort(0, 3, town=102)
    unpaired = make_cohort(0, 1, network=2, state="BB") + make_cohort(
        1, 1, state="BB", town=103
    )
    return Case(
        {
            "alunos": paired
            + make_cohort(1, 1, town=104)
            + unpaired
            + make_cohort(1, 1, state="CC")
        },
        [
            (2024, "AA", 25.0 - 20.0, 2, 100 * 0.5 / (0.5 + 1.5)),
            (2024, "BB", -100.0, 0, None),
        ],
    )


@case
def score_variance_split():
    first_municipality = make_students_with_scores(
        699, 701
    ) + make_students_with_scores(703, 705, school=2)
    second_municipality = make_students_with_scores(
        705, 707, town=102
    ) + make_students_with_scores(709, 711, town=102, school=2)
    return Case(
        {
            "alunos": first_municipality
            + second_municipality
            + make_students_with_scores(400, school=None)
        },
        [(2024, "AA", 8, 14.0, 9.0, 4.0, 1.0)],
    )


@case
def school_outliers():
    school_means = {"AA": (700, 710, 720, 900), "BB": (700, 700, 700, 900)}
    students = [
        student
        for state in school_means
        for school, mean in enumerate(school_means[state])
        for student in make_students_with_scores(
            *[mean] * 10, state=state, school=school
        )
    ]
    return Case(
        {"alunos": students + make_students_with_scores(*[400] * 9, school=9)},
        [(2024, "AA", 3, 10, 900.0, 715.0, 0.6745 * 185 / 10)],
    )


@case
def proficiency_levels():
    return Case(
        {
            "alunos": make_students_with_scores(649.9999, 650, 675, 824.9999, 825)
            + make_students_with_scores(700, network=1)
        },
        [(2024, 101, "Municipal", 5, 20.0, 20.0, 20.0, 0.0, 0.0, 0.0, 0.0, 20.0, 20.0)],
    )


@case
def cutoff_sensitivity():
    students = make_students_with_scores(699.9, 790) + make_students_with_scores(
        700, 700, 900, 900, state="BB"
    )
    return Case(
        {"alunos": students + make_students_with_scores(789.9, state="CC")},
        [
            (2024, "AA", 700, 2, 1, 50.0, 3),
            (2024, "BB", 700, 4, 4, 100.0, 1),
            (2024, "CC", 700, 1, 1, 100.0, 1),
            (2024, "AA", 790, 2, 1, 50.0, 1),
            (2024, "BB", 790, 4, 2, 50.0, 1),
            (2024, "CC", 790, 1, 0, 0.0, 3),
        ],
        "cutoff <= 700 OR cutoff >= 790",
    )


@case
def cutoff_bunching():
    # With equal outer band counts, 8 of 16 are expected; the variance is 4 plus 0.512 for the slope.
    students = make_students_with_scores(
        723, 737.9, 748, 762.9, 763, 722.9, *[743] * 15, 738
    )
    return Case(
        {"alunos": students}, [(2024, 101, 1, 15, 8.0, 7 / math.sqrt(4.512), True)]
    )


@case
def forecast_backtest():
    # The regression line through both municipalities has a slope of 0.5 and an intercept of 50.
    students = make_two_year_cohorts(0, 2, 4) + make_two_year_cohorts(
        2, 3, 4, town=102, school=2
    )
    events = [
        make_event(1, score=700.0),
        make_event(2, sent=HOUR),
        make_event(3, pupil=2, id_escola=9),
    ]
    events += [
        make_event(i, i, 700.0, co_municipio=102, id_escola=2) for i in (4, 5, 6)
    ]
    events += [make_event(7, co_municipio=102, id_escola=2, nu_ano_avaliacao=2026)]

    def compute_error_metrics(first_error, second_error):
        """Return bias, MAE and RMSE for two municipalities weighted by result count (1 and 3)."""
        mse = (first_error**2 + 3 * second_error**2) / 4
        return (
            (first_error + 3 * second_error) / 4,
            (abs(first_error) + 3 * second_error) / 4,
            math.sqrt(mse),
        )

    return Case(
        {"alunos": students, "eventos": events},
        [
            ("persistence", 2025, "AA", 2, 4, *compute_error_metrics(-50, 75)),
            ("pace", 2025, "AA", 2, 4, *compute_error_metrics(0, 100)),
            ("regression", 2025, "AA", 2, 4, *compute_error_metrics(-25, 87.5)),
            ("persistence", 2026, "AA", 1, 1, -25.0, 25.0, 25.0),
            ("pace", 2026, "AA", 1, 1, 0.0, 0.0, 0.0),
        ],
    )


@case
def small_cell_suppression():
    sizes = {"AA": (9, 20, 20), "BB": (10, 11), "CC": (4,), "DD": (5, 5, 30)}
    students = [
        student
        for state in sizes
        for municipality, size in enumerate(sizes[state])
        for student in make_cohort(0, size, state=state, town=municipality)
    ]
    statuses = {
        "AA": ("shown", "small", "complement", "shown"),
        "BB": ("complement", "complement", "shown"),
        "CC": ("small", "small"),
        "DD": ("shown", "small", "small", "shown"),
    }
    cells = [("brasil", None, None, 114, "shown")]
    for state, (state_status, *municipality_statuses) in statuses.items():
        cells += [("uf", state, None, sum(sizes[state]), state_status)]
        cells += [
            ("municipio", state, municipality, sizes[state][municipality], status)
            for municipality, status in enumerate(municipality_statuses)
        ]
    return Case(
        {"alunos": students},
        [
            (level, 2024, state, municipality, network, size, status)
            + ((0.0, 700.0, 1) if status == "shown" else (None, None, None))
            for level, state, municipality, size, status in cells
            for network in ("Municipal", "Pública", "Total")
        ],
    )


@case
def stream_into_silver():
    networks_by_school = {1: (3, 2, 9, 9, 9), 2: (4, 4, 3)}
    students = [
        make_student(1, school=school, network=network)
        for school in networks_by_school
        for network in networks_by_school[school]
    ]
    valid_events = [
        make_event(1),
        make_event(2, sent=DAY),
        make_event(3, score=700.0, id_escola=None),
    ]
    dropped_events = [
        make_event(4, id_escola=2),
        make_event(5, score=None),
        make_event(6, nu_ano_avaliacao=2052),
    ]
    return Case(
        {"alunos": students, "eventos": valid_events + dropped_events},
        [
            (1, 2025, "AA", 101, 1, "Estadual", 1, 1, 750.0, 1),
            (1, 2025, "AA", 101, None, None, 1, 1, 700.0, 0),
        ],
    )


@case
def stream_latest_result():
    tied = [make_event(1, sent=HOUR), make_event(2, score=None, sent=HOUR)]
    other_events = [
        make_event(3, delay=DAY),
        make_event(4, nu_ano_avaliacao=2052),
        make_event(5, pupil=None),
    ]
    return Case(
        {"eventos": tied + other_events},
        [
            (2025, "AA", 101, 1, 1, None, None, 2, START + HOUR, 3),
            (2052, "AA", 101, 1, 1, 750.0, 1, 4, START, 1),
        ],
    )


@case
def stream_risk_alerts():
    # Nine failing scores are too few to trigger an alert, and a rate of exactly 50% is not at risk.
    scores = [700.0] * 9 + [800.0] * 9 + [None, 700.0]
    return Case(
        {
            "eventos": [
                make_event(-i, score=score, delay=i * HOUR)
                for i, score in enumerate(scores)
            ]
        },
        [
            (-9, 2025, 101, "entered", 10, 1),
            (-17, 2025, 101, "recovered", 18, 9),
            (-19, 2025, 101, "entered", 19, 9),
        ],
    )


@case
def stream_daily_windows():
    delayed = [
        make_event(1, delay=HOUR),
        make_event(2, score=None, delay=HOUR + 250_000 * MICROSECOND),
    ]
    return Case(
        {"eventos": [*delayed, make_event(3, sent=16 * HOUR, delay=-HOUR, sg_uf=None)]},
        [
            (date(2025, 12, 20), "AA", 2, 1, 1, 3600.25),
            (date(2025, 12, 21), None, 1, 1, 0, -3600.0),
        ],
    )


@case
def stream_sliding_week():
    around_midnight = [
        make_event(1, score=743.0, sent=16 * HOUR - MICROSECOND, in_alfabetizado=0),
        make_event(2, score=400.0, sent=16 * HOUR),
    ]
    return Case(
        {
            "eventos": [
                *around_midnight,
                make_event(3, score=950.01),
                make_event(4, sg_uf=None),
            ]
        },
        [
            (date(2025, 12, 14), "AA", 1, 100.0, 743.0),
            *[(date(2025, 12, day), "AA", 2, 50.0, 571.5) for day in range(15, 21)],
            (date(2025, 12, 21), "AA", 1, 0.0, 400.0),
        ],
    )


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(spark, tmp_path_factory, in_parallel, request, name):
    base_dir = tmp_path_factory.getbasetemp() / "by hand"

    def check_job(name):
        tables, expected, predicate = CASES[name]()
        assert_rows(
            JOBS[name](spark, write_extracts(base_dir / name, **tables)).filter(
                predicate
            ),
            expected,
        )

    in_parallel(request, check_job)


def test_cutoff_bunching_flags_inflated_scores_but_not_large_normal_cohort(
    spark, tmp_path
):
    def make_normal_scores(size):
        return [NormalDist(780, 45).inv_cdf((i + 0.5) / size) for i in range(size)]

    inflated_scores = [
        743 if 741 <= score < 743 else score for score in make_normal_scores(5000)
    ]
    students = make_students_with_scores(
        *make_normal_scores(300_000)
    ) + make_students_with_scores(*inflated_scores, town=102)
    normal_row, inflated_row = sorted(
        JOBS["cutoff_bunching"](
            spark, write_extracts(tmp_path, alunos=students)
        ).collect()
    )
    assert abs(normal_row.z) < 0.5 and not normal_row.suspect
    assert inflated_row.suspect
