"""Parse potentially malformed CSV files stored as a table of lines.

Each row holds a file ID (`id_arquivo`), a line number (`nu_linha`) and the raw text (`texto`).
Lines are parsed independently against their file's header, so one large file parallelizes as well
as many small ones.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions import text
from cartilha.operators.joins import lookup
from cartilha.sources.scratch import materialize

FILE_ID = "id_arquivo"
LINE_KINDS = ("empty", "overlong", "bad_number", "short", "complete")


def extract_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header line number and lowercase column names.

    The result is materialized because Spark would otherwise estimate it to be as large as the input.
    """
    first_line = F.replace(F.min_by("texto", "nu_linha"), F.lit(text.BYTE_ORDER_MARK))
    names = text.csv_fields(F.lower(first_line))
    return materialize(
        lines_df.groupBy(FILE_ID).agg(
            F.min("nu_linha").alias("header_line"), names.alias("header")
        )
    )


def parse_lines(lines_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse non-empty data lines into typed `columns`, with a `rejection` reason if invalid."""
    positions = {
        f"at_{name}": F.array_position("header", name).cast("int") - 1
        for name in columns
    }
    headers_df = extract_file_headers(lines_df).withColumns(positions)
    data_df = _with_fields(lines_df, headers_df).filter(_is_data() & ~_is_empty())
    raw_df = data_df.withColumns(
        {
            f"written_{name}": text.missing_to_null(
                F.get("fields", F.col(f"at_{name}"))
            )
            for name in columns
        }
    )
    typed_df = raw_df.withColumns(
        {
            name: text.parse(F.col(f"written_{name}"), dtype)
            for name, dtype in columns.items()
        }
    )
    parse_failed = reduce(
        or_, [F.isnotnull(f"written_{name}") & F.isnull(name) for name in columns]
    )
    rejection = F.when(_is_overlong(), "overlong").when(parse_failed, "bad_number")
    return typed_df.select(
        FILE_ID, "nu_linha", "texto", rejection.alias("rejection"), *columns
    )


def count_lines_by_kind(
    lines_df: DataFrame, columns: Mapping[str, str], expected_columns: Sequence[str]
) -> DataFrame:
    """Count each file's data lines by `LINE_KINDS` category and list its missing columns.

    Columns not declared in `columns` must contain integer codes.
    """

    def has_type(name: Column, dtype: str) -> Column:
        return name.isin(
            [column for column, declared in columns.items() if declared == dtype]
        )

    def is_invalid(name: Column, field: Column) -> Column:
        value = text.missing_to_null(field)
        return (
            F.when(has_type(name, "string"), False)
            .when(has_type(name, "double"), ~text.is_number(value))
            .otherwise(~text.is_integer(value))
        )

    line_kind = (
        F.when(~_is_data(), "header")
        .when(_is_empty(), "empty")
        .when(_is_overlong(), "overlong")
        .when(
            F.array_contains(F.zip_with("header", "fields", is_invalid), True),
            "bad_number",
        )
        .when(F.size("fields") < F.size("header"), "short")
        .otherwise("complete")
    )
    classified_df = _with_fields(lines_df, extract_file_headers(lines_df)).select(
        FILE_ID, "header", line_kind.alias("kind")
    )
    counts_df = classified_df.groupBy(FILE_ID, "header").agg(
        *[
            F.count_if(F.col("kind") == name).alias(f"{name}_lines")
            for name in LINE_KINDS
        ]
    )
    missing = F.array_except(F.lit(sorted(expected_columns)), "header")
    return counts_df.withColumn("missing_columns", missing).drop("header")


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the type and count the missing values of each header column, per file."""
    headers_df = extract_file_headers(lines_df)
    # Check the field count inside the generator; a separate filter would split each line twice.
    padded_fields = F.when(~_is_overlong(), F.arrays_zip("header", "fields")["fields"])
    values_df = (
        _with_fields(lines_df, headers_df)
        .filter(_is_data() & ~_is_empty())
        .select(FILE_ID, F.posexplode(padded_fields).alias("index", "field"))
        .select(FILE_ID, "index", text.missing_to_null(F.col("field")).alias("value"))
    )
    stats_df = values_df.groupBy(FILE_ID, "index").agg(
        F.count_if(F.isnull("value")).alias("missing"),
        text.inferred_type(F.col("value")).alias("type"),
    )
    columns_df = headers_df.select(
        FILE_ID, F.posexplode("header").alias("index", "column_name")
    )
    return columns_df.join(stats_df, [FILE_ID, "index"], "left").select(
        FILE_ID,
        (F.col("index") + 1).alias("column_no"),
        "column_name",
        F.coalesce("missing", F.lit(0)).alias("missing_values"),
        F.coalesce("type", F.lit("string")).alias("inferred_type"),
    )


def _with_fields(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    return lookup(lines_df, headers_df, [FILE_ID]).withColumn(
        "fields", text.csv_fields(F.col("texto"))
    )


def _is_data() -> Column:
    return F.col("nu_linha") > F.col("header_line")


def _is_empty() -> Column:
    return F.col("texto") == ""


def _is_overlong() -> Column:
    return F.size("fields") > F.size("header")
