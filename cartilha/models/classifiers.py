"""Probabilistic classifiers for municipal risk and student literacy."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.analytics.units import get_units_in_both_years
from cartilha.functions.numeric import sum_columns, clamp, sum_or_zero
from cartilha.models.fitting import is_held_out, with_group_effect
from cartilha.operators.tallies import pivot_years, aggregate_student_stats
from cartilha.plans.inputs import Source, read_rated_students
from cartilha.plans.scorecards import UNIT_KEY
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.schemas import MUNICIPAL
from cartilha.sources.scratch import materialize

_MIN_PROBABILITY = 0.01


def risk_classifier(
    spark: SparkSession,
    source: Source,
    penalty: float = 0.0005,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Predict each unit's current risk probability from base-year literacy share, size and network.

    The logistic regression minimises mean log loss plus `penalty` times the squared coefficients,
    excluding held-out municipalities. The probability is null unless the training set contains
    both classes.
    """
    label_col = f"at_risk_{programme.current_year}"
    features = {
        "share": F.col("base_literate") / F.col("base_students"),
        "log_students": F.log("base_students"),
        "is_municipal": (F.col("rede") == MUNICIPAL).cast("double"),
    }
    is_at_risk = 100 * F.col("current_literate") < programme.risk_rate * F.col(
        "current_students"
    )
    split_and_label = {"held_out": is_held_out(), label_col: is_at_risk.cast("int")}
    units = get_units_in_both_years(
        read_rated_students(spark, source, programme), programme
    )
    units = materialize(
        units.withColumns(split_and_label | features).select(
            *UNIT_KEY, *split_and_label, *features
        )
    )

    training = units.filter(~F.col("held_out"))
    probability = F.lit(None).cast("double")
    if training.select(label_col).distinct().count() == 2:
        # MLlib scales the L2 penalty by 1/2, so double it to compensate.
        estimator = LogisticRegression(
            labelCol=label_col,
            regParam=2 * penalty,
            standardization=False,
            tol=1e-12,
            maxIter=500,
        )
        model = estimator.fit(
            training.withColumn("features", array_to_vector(F.array(*features)))
        )
        terms = [
            float(weight) * F.col(name)
            for name, weight in zip(features, model.coefficients.toArray(), strict=True)
        ]
        probability = 1 / (1 + F.exp(-(model.intercept + sum_columns(terms))))
    return units.select(*UNIT_KEY, *split_and_label, probability.alias("probability"))


def student_literacy_model(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Predict the student literacy probability for each current school from base-year results.

    Starting from the national share, network, state, municipality and school effects are added in
    turn. Each is the group's mean base-year residual, with more shrinkage for smaller samples. A
    new school therefore falls back to the estimate for its network, state and municipality.
    """
    keys = ["sigla_uf", "id_municipio", "id_escola", "rede"]
    yearly_stats = aggregate_student_stats(
        read_rated_students(spark, source, programme), "ano", *keys
    )
    schools = materialize(
        pivot_years(
            yearly_stats.select("ano", *keys, "students", "literate"), keys, programme
        )
    )
    total_literate, total_students = schools.agg(
        sum_or_zero("base_literate"), sum_or_zero("base_students")
    ).first()
    national_share = (total_literate + 0.5) / (total_students + 1)

    schools = schools.withColumn("expected", F.lit(national_share))
    cohort_size = F.col("base_students")
    residual = F.col("base_literate") - cohort_size * F.col("expected")
    for group_col in ("rede", "sigla_uf", "id_municipio", "id_escola"):
        schools = with_group_effect(
            schools,
            group_col,
            residual,
            cohort_size,
            national_share * (1 - national_share),
            "effect",
        )
        schools = schools.withColumn(
            "expected", F.col("expected") + F.col("effect")
        ).drop("effect")
    return schools.filter("current_students > 0").select(
        *keys,
        F.col("current_students").alias("students"),
        F.col("current_literate").alias("literate"),
        clamp(F.col("expected"), _MIN_PROBABILITY, 1 - _MIN_PROBABILITY).alias(
            "probability"
        ),
    )
