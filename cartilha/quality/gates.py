"""Quality gates that process extracts in strict mode and report which ones fail validation."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.errors import MissingOutcomeError
from cartilha.functions.literals import create_report_df
from cartilha.operators.joins import FanOutError
from cartilha.plans import cleaning, silver
from cartilha.plans.inputs import filter_years
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.schemas import MUNICIPAL_RESULTS, STUDENTS
from cartilha.session import run_concurrently
from cartilha.sources.extracts import read_extract
from cartilha.sources.lake import Lake

STUDENT_DELIVERIES = ("alunos", "alunos_reenvio")
RESULT_DELIVERIES = ("municipio", "municipio_reenvio")


def missing_outcome_gate(
    spark: SparkSession,
    folder: str,
    lake_root: str | None = None,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Clean each student extract into `<lake_root>/<extract_name>` in strict mode.

    Extracts with missing outcomes are reported and not published.
    """
    lake = Lake.at(spark, lake_root)

    def try_publish(extract_name: str) -> tuple:
        source_dfs = {STUDENTS: read_extract(spark, folder, extract_name)}
        try:
            report = silver.clean_tables(
                Lake(spark, lake.path(extract_name)), source_dfs, programme.years
            )
        except MissingOutcomeError as error:
            return extract_name, error.checked_rows, error.missing_outcomes, False
        return extract_name, report.first()["after_presence"], 0, True

    schema = {
        "delivery": "string",
        "checked_rows": "bigint",
        "missing_outcomes": "bigint",
        "published": "boolean",
    }
    return create_report_df(
        spark, run_concurrently(spark, try_publish, STUDENT_DELIVERIES).values(), schema
    )


def join_guard(
    spark: SparkSession,
    folder: str,
    lake_root: str | None = None,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Integrate each results extract into `<lake_root>/<extract_name>` in strict mode.

    Extracts that would cause join fan-out are reported and not published.
    """
    lake = Lake.at(spark, lake_root)
    years = programme.years
    [students] = silver.clean_to_silver(lake, folder, [STUDENTS], years)

    def try_publish(extract_name: str) -> tuple:
        raw_df = filter_years(
            read_extract(spark, folder, extract_name), MUNICIPAL_RESULTS, years
        )
        results = cleaning.clean(raw_df, MUNICIPAL_RESULTS)
        try:
            fan_out = silver.integrate(
                Lake(spark, lake.path(extract_name)), students, results, years
            )
        except FanOutError as error:
            return extract_name, *error.fan_out, False
        return extract_name, *fan_out, True

    count_columns = dict.fromkeys(
        ("students", "joined_rows", "repeated_keys", "used_repeated_keys"), "bigint"
    )
    schema = {"delivery": "string", **count_columns, "published": "boolean"}
    return create_report_df(
        spark, run_concurrently(spark, try_publish, RESULT_DELIVERIES).values(), schema
    )
