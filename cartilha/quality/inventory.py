"""Inventory of a lake's batch layers, computed from the stored files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.errors import MissingDataError
from cartilha.functions.literals import create_report_df
from cartilha.functions.text import quoted
from cartilha.operators.frames import union_by_name
from cartilha.plans import gold, silver
from cartilha.schemas import SOURCE_TABLES
from cartilha.session import run_concurrently
from cartilha.sources.lake import Lake

LAYERS = {
    "bronze": tuple(table.bronze for table in SOURCE_TABLES),
    "silver": (*(table.silver for table in SOURCE_TABLES), silver.INTEGRATED),
    "gold": (*gold.YEARLY_TABLES, gold.EVOLUTION),
}

_STUDENT_COUNT_COLUMN = "total_alunos_avaliados"
_FOLDER_COLUMNS = {
    "folder": "int",
    "layer": "string",
    "table_name": "string",
    "year": "int",
    "column_count": "int",
    "counts_students": "boolean",
}


def build_inventory(lake: Lake, layers: Sequence[str] = tuple(LAYERS)) -> DataFrame:
    """Count rows, columns, nulls and assessed students per year partition, including empty ones.

    An unpartitioned table has a null year. If `null_cells` is not selected, column pruning avoids
    reading almost all of the data.
    """
    partitions = [
        (table, year)
        for layer in layers
        for table in LAYERS[layer]
        for year in (
            [None] if table == gold.EVOLUTION and lake.has(table) else lake.years(table)
        )
    ]

    def read_partition(partition: tuple[str, int | None]) -> DataFrame:
        table, year = partition
        return lake.read(table) if year is None else lake.read_years(table, [year])

    metadata_rows, metric_dfs = [], []
    for index, df in enumerate(
        run_concurrently(lake.spark, read_partition, partitions).values()
    ):
        table, year = partitions[index]
        has_student_count = _STUDENT_COUNT_COLUMN in df.columns
        metadata_rows.append(
            (index, *table.split("/"), year, len(df.columns), has_student_count)
        )
        null_count = " + ".join(f"int({quoted(name)} IS NULL)" for name in df.columns)
        student_count = _STUDENT_COUNT_COLUMN if has_student_count else "0"
        metric_dfs.append(
            df.selectExpr(
                f"{index} AS folder",
                f"{null_count} AS nulls",
                f"{student_count} AS students",
            )
        )
    if not metric_dfs:
        raise MissingDataError(f"{lake.root} has no table in {', '.join(layers)}")
    totals = (
        union_by_name(metric_dfs)
        .groupBy("folder")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("nulls").alias("null_cells"),
            F.sum("students").alias("students"),
        )
    )
    inventory = (
        create_report_df(lake.spark, metadata_rows, _FOLDER_COLUMNS)
        .join(totals, "folder", "left")
        .fillna(0, totals.columns)
    )
    student_count = F.when(F.col("counts_students"), F.col("students")).alias(
        "students"
    )
    return inventory.select(
        "layer",
        "table_name",
        "year",
        "row_count",
        "column_count",
        "null_cells",
        student_count,
    )
