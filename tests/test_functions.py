"""Tests for column functions."""

import csv
import math
import random
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartilha import Programme
from cartilha.functions import indicators, numeric, text
from cartilha.functions.literals import decode, create_report_df
from tests.builders import NAN


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, dtype="double"):
        df = spark.createDataFrame(list(enumerate(values)), f"at int, value {dtype}")
        return [
            row[1]
            for row in sorted(df.select("at", column_fn(F.col("value"))).collect())
        ]

    return evaluate


def test_round2_scales_then_rounds_half_to_even(apply):
    assert apply(numeric.round2, [740.125, 1.015, 0.545, None]) == [
        740.12,
        1.01,
        0.55,
        None,
    ]
    ties = [step / 1000 for step in range(-5000, 5000, 5)]
    assert apply(numeric.round2, ties) == np.round(ties, 2).tolist()


def test_rounding_never_returns_negative_zero(apply):
    for round_fn in (numeric.round2, numeric.round6):
        assert math.copysign(1, *apply(round_fn, [-1e-9])) == 1


def test_clamp_preserves_null(apply):
    assert apply(
        lambda value: numeric.clamp(value, 0.0, 100.0), [-1.0, 5.0, 101.0, None]
    ) == [0, 5, 100, None]


def test_split_sums_are_exact_under_any_partitioning(spark):
    rng = random.Random(0)
    scores = [round(rng.uniform(400, 950), 4) for _ in range(5000)]
    df = spark.createDataFrame([(score,) for score in scores], "score double")
    high_part, low_part = numeric.split_for_summing(F.col("score"))
    for num_partitions in (1, 7):
        assert df.repartition(num_partitions).agg(
            F.sum(high_part) + F.sum(low_part)
        ).first()[0] == math.fsum(scores)


def test_normal_cdf_matches_stdlib(apply):
    z_scores = [-40.0, -3.0, -0.5, 0.0, 1.96, 8.0]
    assert apply(numeric.normal_cdf, z_scores) == pytest.approx(
        [NormalDist().cdf(z) for z in z_scores], abs=1e-7
    )


def test_cutoff_is_inclusive_and_missing_score_is_not_literate(apply):
    assert apply(
        lambda score: indicators.classify_score(score, 743),
        [742.9999, 743.0, None, NAN],
    ) == [0, 1, 0, 0]


def test_risk_flag_requires_rounded_rate_strictly_below_threshold(apply):
    flags = apply(
        lambda rate: indicators.risk_flag(numeric.round2(rate), 50),
        [49.994, 49.996, 50.0, None],
    )
    assert flags == [1, 0, 0, 0]


def test_required_growth_is_null_when_no_years_remain(apply):
    growth = apply(
        lambda years: indicators.required_growth(F.lit(33.33), F.lit(80.0), years),
        [7, 0],
        "int",
    )
    assert growth == [6.67, None]


def test_unknown_codes_decode_to_null(apply):
    assert apply(lambda code: decode(code, {2: "b", 5: "ú"}), [5, 7, None], "int") == [
        "ú",
        None,
        None,
    ]


def test_missing_to_null_requires_exact_token_match(apply):
    assert apply(
        text.missing_to_null, [*text.MISSING_TOKENS, " NA", "na"], "string"
    ) == [None] * 6 + [" NA", "na"]


@pytest.mark.parametrize(
    ("kind", "spellings"),
    [
        (
            "int",
            {
                "-12": -12,
                "+3": 3,
                "1.0": None,
                " 1": None,
                "1\n": None,
                "3000000000": None,
            },
        ),
        (
            "double",
            {
                "1.5": 1.5,
                ".5": 0.5,
                "2e3": 2000.0,
                "7,5": None,
                "1d": None,
                "inf": None,
            },
        ),
    ],
)
def test_numbers_are_parsed_strictly(apply, kind, spellings):
    assert apply(lambda value: text.parse(value, kind), spellings, "string") == list(
        spellings.values()
    )


def test_csv_fields_matches_stdlib(apply):
    lines = [
        "a,b",
        ",",
        'a,"b,c",',
        '"""x""",""',
        '" a ", b ',
        'a\\,"b\\"',
        'x"y,z',
        '"' + 'ab"",' * 20000 + '",end',
    ]
    assert apply(text.csv_fields, lines, "string") == list(csv.reader(lines))


def test_create_report_df_preserves_types_and_nulls(spark):
    column_types = {"name": "string", "count": "bigint", "mean": "double"}
    df = create_report_df(spark, [("á", 2**60 + 1, 0.1), (None, 0, None)], column_types)
    assert df.dtypes == list(column_types.items())
    assert df.collect() == [("á", 2**60 + 1, 0.1), (None, 0, None)]


def test_programme_validates_year_order():
    with pytest.raises(ValueError, match="base_year"):
        Programme(base_year=2024)
