"""Ingestion of student files from extra sittings, with varying schemas and malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.schemas import STUDENTS
from cartilha.sources import csv_lines
from cartilha.sources.extracts import read_extract
from cartilha.sources.lake import Lake
from cartilha.sources.scratch import Scratch

EXTRACT = "alunos_csv"
ACCEPTED_TABLE = f"bronze/{EXTRACT}"
QUARANTINE_TABLE = f"quarantine/{EXTRACT}"

COLUMNS = {**STUDENTS.columns, "co_caderno": "string"}
OPTIONAL_COLUMNS = ("id_escola", "in_preenchimento_lp", "tx_observacao", "co_caderno")


def load_student_files(
    spark: SparkSession, folder: str, lake_root: str | None = None
) -> DataFrame:
    """Write and return valid lines as typed rows; quarantine rejected lines with their raw text."""
    lake = Lake.at(spark, lake_root)
    is_rejected = F.isnotnull("rejection")
    parsed_df = csv_lines.parse_lines(read_extract(spark, folder, EXTRACT), COLUMNS)
    with Scratch(spark) as scratch:
        parsed_df = scratch.keep(
            parsed_df.withColumn("texto", F.when(is_rejected, F.col("texto")))
        )
        lake.replace(QUARANTINE_TABLE, parsed_df.filter(is_rejected).drop(*COLUMNS))
        return lake.replace(
            ACCEPTED_TABLE, parsed_df.filter(~is_rejected).drop("texto", "rejection")
        )


def student_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each file's line counts by kind and its missing required columns."""
    required_columns = [name for name in COLUMNS if name not in OPTIONAL_COLUMNS]
    return csv_lines.count_lines_by_kind(
        read_extract(spark, folder, EXTRACT), COLUMNS, required_columns
    )


def student_file_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each file's column types from all its lines to show schema drift between deliveries."""
    return csv_lines.infer_column_types(read_extract(spark, folder, EXTRACT))
