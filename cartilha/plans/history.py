"""SCD Type 2 history of student results: every version with its validity period.

Results from the main delivery are version 0, with a null `valid_from`. Each correction that changes
the result closes the open rows and opens the next version. A no-op correction can become a change
once an older one arrives late, so all received corrections are stored, and each load rebuilds the
versions of the affected students from them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.clock import micros
from cartilha.operators.frames import filter_not_null, nan_to_null, union_by_name
from cartilha.operators.joins import lookup
from cartilha.operators.ordered import get_latest_rows, with_running_totals
from cartilha.plans.corrections import EXTRACT
from cartilha.plans.inputs import filter_years, read_raw_rows
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.schemas import STUDENTS
from cartilha.sources.extracts import read_extract
from cartilha.sources.lake import TO_REVISE, Lake
from cartilha.sources.scratch import Scratch

HISTORY = "silver/historico_alunos"

_RECEIVED_CORRECTIONS = "state/reenvios_recebidos"
_STUDENT_KEY = ("id_aluno", STUDENTS.year_column)
_RESULT_COLUMNS = (
    "sg_uf",
    "co_municipio",
    "id_escola",
    "tp_dependencia",
    "in_presenca_lp",
    "in_preenchimento_lp",
    "vl_proficiencia_lp",
    "in_alfabetizado",
)
_COLUMNS = (*_STUDENT_KEY, "version", "valid_from", "valid_to", *_RESULT_COLUMNS)


def initialize_history(
    lake: Lake, students_df: DataFrame, years: Sequence[int]
) -> None:
    """Overwrite the history of `years` with the distinct raw student results as version 0."""
    results_df = (
        _filter_identified_students(students_df, years)
        .select(*_STUDENT_KEY, *_RESULT_COLUMNS)
        .distinct()
    )
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    initial_df = results_df.withColumns(
        {"version": F.lit(0), "valid_from": null_timestamp, "valid_to": null_timestamp}
    )
    lake.replace_years(
        HISTORY, initial_df.select(*_COLUMNS), years, STUDENTS.year_column
    )


def load_corrections(
    lake: Lake, corrections_df: DataFrame, years: Sequence[int]
) -> None:
    """Merge corrections into the stored history. Order, batching and duplicates do not matter.

    Timestamp ties are broken by the highest receipt number. Rerun an interrupted load to
    complete it.
    """
    for table in (_RECEIVED_CORRECTIONS, HISTORY):
        lake.recover(table)
    incoming_df = _filter_identified_students(corrections_df, years).select(
        *_STUDENT_KEY, "ts_reenvio", "id_reenvio", *_RESULT_COLUMNS
    )
    with Scratch(lake.spark) as scratch:
        affected_keys_df = scratch.keep(incoming_df.select(*_STUDENT_KEY).distinct())
        affected_years = [
            year
            for [year] in affected_keys_df.select(STUDENTS.year_column)
            .distinct()
            .collect()
        ]
        if not affected_years:
            return
        _store_received_corrections(lake, incoming_df, affected_years)
        received_df = lookup(
            lake.read_years(_RECEIVED_CORRECTIONS, affected_years),
            affected_keys_df,
            _STUDENT_KEY,
            "semi",
        )

        def rebuild_versions(stored_df: DataFrame) -> DataFrame:
            return _build_versions(
                scratch, stored_df.filter("version = 0").drop("valid_to"), received_df
            )

        flagged_keys_df = affected_keys_df.withColumn(TO_REVISE, F.lit(True))
        history_df = lookup(
            lake.read_years(HISTORY, affected_years), flagged_keys_df, _STUDENT_KEY
        )
        lake.rewrite_years(
            HISTORY, history_df, affected_years, STUDENTS.year_column, rebuild_versions
        )


def as_of(history_df: DataFrame, timestamp: Column) -> DataFrame:
    """Return the results valid at `timestamp`, for reproducing point-in-time metrics."""
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= timestamp)
    return history_df.filter(
        has_started & (F.isnull("valid_to") | (F.col("valid_to") > timestamp))
    )


def student_result_history(
    spark: SparkSession,
    folder: str,
    lake_root: str | None = None,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Merge corrections into the result history, initializing any missing years, and return it."""
    lake = Lake.at(spark, lake_root)
    lake.recover(HISTORY)
    if new_years := [
        year for year in programme.years if year not in lake.years(HISTORY)
    ]:
        initialize_history(lake, read_raw_rows(spark, folder, STUDENTS), new_years)
    load_corrections(lake, read_extract(spark, folder, EXTRACT), programme.years)
    return lake.read_years(HISTORY, programme.years)


def _filter_identified_students(df: DataFrame, years: Sequence[int]) -> DataFrame:
    return nan_to_null(filter_years(filter_not_null(df, "id_aluno"), STUDENTS, years))


def _store_received_corrections(
    lake: Lake, incoming_df: DataFrame, years: Sequence[int]
) -> None:
    stored_dfs = [
        lake.read_years(_RECEIVED_CORRECTIONS, [year])
        for year in lake.years(_RECEIVED_CORRECTIONS)
        if year in years
    ]
    received_df = get_latest_rows(
        union_by_name([incoming_df, *stored_dfs]),
        [*_STUDENT_KEY, "ts_reenvio"],
        ["id_reenvio"],
    )
    lake.rewrite_years(_RECEIVED_CORRECTIONS, received_df, years, STUDENTS.year_column)


def _build_versions(
    scratch: Scratch, initial_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Build versioned history rows from the initial results and their corrections.

    Consecutive rows are joined on version number, because a window would put all rows of a skewed
    student key in one partition.
    """

    def assign_versions(df: DataFrame) -> DataFrame:
        timestamped_df = scratch.keep(
            df.withColumn("_time", micros(F.col("valid_from")))
        )
        numbered_df = with_running_totals(
            timestamped_df, _STUDENT_KEY, ["_time"], rows=F.lit(1)
        )
        version = F.col("rows_through").cast("int").alias("version")
        return scratch.keep(
            numbered_df.select(*_STUDENT_KEY, version, "valid_from", *_RESULT_COLUMNS)
        )

    def shift_versions(df: DataFrame, offset: int, value: Column) -> DataFrame:
        return df.select(
            *_STUDENT_KEY, (F.col("version") + offset).alias("version"), value
        )

    join_keys = [*_STUDENT_KEY, "version"]
    result_struct = F.struct(*_RESULT_COLUMNS)
    received_df = assign_versions(
        corrections_df.withColumnRenamed("ts_reenvio", "valid_from")
    )
    single_result_df = get_latest_rows(
        initial_df, _STUDENT_KEY, [], results=F.count("*")
    ).filter("results = 1")
    previous_df = shift_versions(
        union_by_name([received_df, single_result_df]),
        1,
        result_struct.alias("_before"),
    )
    new_versions_df = assign_versions(
        lookup(received_df, previous_df, join_keys).filter(
            ~result_struct.eqNullSafe(F.col("_before"))
        )
    )
    valid_to_df = shift_versions(
        new_versions_df, -1, F.col("valid_from").alias("valid_to")
    )
    return lookup(
        union_by_name([initial_df, new_versions_df]), valid_to_df, join_keys
    ).select(*_COLUMNS)
