"""Dashboard indicators at aggregation levels that the gold tables do not cover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.indicators import flag, gap, required_growth, risk_flag
from cartilha.functions.numeric import percent
from cartilha.operators.frames import filter_not_null
from cartilha.operators.ordered import with_running_totals
from cartilha.operators.tallies import (
    OUTCOME,
    STAT_COLUMNS,
    exact_rate,
    mean_score,
    published_rate,
    aggregate_student_stats,
    explode_network_pools,
)
from cartilha.plans import inputs
from cartilha.plans.inputs import Source
from cartilha.plans.silver import MUNICIPAL_KEY
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.schemas import NATIONAL_TARGETS, PUBLIC, target_column
from cartilha.sources.scratch import materialize


def national_target_tracking(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Compare each year's national public network rate with that year's edition of the targets."""
    yearly_stats = aggregate_student_stats(
        inputs.read_public_students(spark, source, programme), "ano"
    )
    interim_col = f"target_{programme.target_year}"
    final_col = f"target_{programme.horizon}"
    targets = (
        inputs.read_clean_rows(spark, source, NATIONAL_TARGETS, programme.years)
        .filter(F.col("rede") == PUBLIC)
        .groupBy("ano")
        .agg(
            F.max(target_column(programme.target_year)).alias(interim_col),
            F.max(target_column(programme.horizon)).alias(final_col),
        )
    )
    rate = F.col("rate")
    years_left = programme.horizon - F.col("ano")
    return (
        yearly_stats.select("ano", "students", published_rate().alias("rate"))
        .join(targets, "ano", "left")
        .withColumn(f"gap_{programme.target_year}", gap(rate, F.col(interim_col)))
        .withColumn(
            "required_growth", required_growth(rate, F.col(final_col), years_left)
        )
    )


def get_network_subtotals(programme: Programme) -> dict[str, tuple[str, ...]]:
    """Map each subtotal label in the rollup to the networks it includes."""
    return {PUBLIC: programme.public_networks, "Total": inputs.RATED_NETWORKS}


def indicator_rollup(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Roll up counts, rate and mean score by country, state and municipality.

    Network subtotals are included. Students are pre-aggregated by municipality, so only those
    aggregates are expanded into the nine combinations of level and subtotal.
    """
    students = filter_not_null(
        inputs.read_rated_students(spark, source, programme), "sigla_uf", "id_municipio"
    )
    keys = ["ano", "rede", "sigla_uf", "id_municipio"]
    totals = (
        explode_network_pools(
            aggregate_student_stats(students, *keys), get_network_subtotals(programme)
        )
        .groupingSets([keys[:2], keys[:3], keys], *keys)
        .agg(*[F.sum(name).alias(name) for name in STAT_COLUMNS])
    )
    level = F.when(F.isnull("sigla_uf"), "brasil").when(F.isnull("id_municipio"), "uf")
    return totals.select(
        level.otherwise("municipio").alias("nivel"),
        "ano",
        "sigla_uf",
        "id_municipio",
        "rede",
        "students",
        "literate",
        exact_rate().alias("rate"),
        mean_score().alias("mean_score"),
    )


def school_scorecard(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Return each public school's rate, risk flag, gap to the municipal rate and municipal rank."""
    municipality_key = ["ano", "id_municipio"]
    students = filter_not_null(
        inputs.read_public_students(spark, source, programme), "id_municipio"
    )
    # Keep rows with a null school ID for now, because they count towards the municipal rate.
    schools = aggregate_student_stats(students, *municipality_key, "id_escola").select(
        *municipality_key,
        "id_escola",
        "students",
        "outcome_sum",
        published_rate().alias("rate"),
    )
    running_totals = with_running_totals(
        materialize(schools),
        municipality_key,
        ["rate"],
        schools=flag(F.isnotnull("id_escola")),
        students=F.col("students"),
        outcome_sum=F.col("outcome_sum"),
    ).withColumnsRenamed(
        {"students_total": "all_students", "outcome_sum_total": "all_outcome_sum"}
    )
    rate = F.col("rate")
    municipal_rate = published_rate("all_")
    return filter_not_null(running_totals, "id_escola").select(
        *municipality_key,
        "id_escola",
        "students",
        rate,
        municipal_rate.alias("municipal_rate"),
        gap(rate, municipal_rate).alias("gap"),
        risk_flag(rate, programme.risk_rate).alias("flag_risco"),
        (1 + F.col("schools_total") - F.col("schools_through")).alias("school_rank"),
    )


def participation_rates(
    spark: SparkSession, source: Source, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Compute test participation and literacy rate bounds per municipality and network.

    The lower bound assumes no absent student would have passed; the upper bound assumes all would.
    """
    students = filter_not_null(
        inputs.read_enrolled_students(spark, source, programme), "id_municipio"
    )
    enrolled = F.count("*")
    tested = F.count_if("is_tested")
    literate = F.count_if(F.col("is_tested") & (F.col(OUTCOME) == 1))
    return students.groupBy(*MUNICIPAL_KEY).agg(
        enrolled.alias("enrolled"),
        tested.alias("tested"),
        literate.alias("literate"),
        percent(tested, enrolled).alias("participation"),
        percent(literate, enrolled).alias("rate_low"),
        percent(literate + enrolled - tested, enrolled).alias("rate_high"),
    )
