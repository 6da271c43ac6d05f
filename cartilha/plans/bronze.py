"""Bronze layer: raw source data, typed and partitioned by year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.errors import MissingDataError
from cartilha.functions.literals import create_report_df
from cartilha.operators.frames import filter_not_null, union_with_label
from cartilha.plans.cleaning import compute_filter_counts, is_present
from cartilha.plans.inputs import Source, filter_years
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.schemas import MUNICIPAL_RESULTS, SOURCE_TABLES, STUDENTS, SourceTable
from cartilha.session import run_concurrently
from cartilha.sources import files
from cartilha.sources.csv_files import read_csv
from cartilha.sources.extracts import read_extract
from cartilha.sources.lake import Lake
from cartilha.sources.scratch import Scratch


def read_delivery(
    spark: SparkSession,
    input_folder: str,
    table: SourceTable,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table's CSV data from all paths named `<name>`, `<name>.csv` or `<name>.csv.gz`."""
    names = [name for name in (table.name, table.long_name) if name]
    paths = [
        f"{input_folder}/{name}{suffix}"
        for name in names
        for suffix in ("", ".csv", ".csv.gz")
    ]
    if existing_paths := [path for path in paths if files.exists(spark, path)]:
        return read_csv(spark, existing_paths, table.csv_types, columns)
    raise MissingDataError(f"{input_folder} has no delivery of {table.name}")


def ingest(
    lake: Lake,
    input_folder: str,
    years: Sequence[int] = DEFAULT_PROGRAMME.years,
    strict: bool = False,
) -> None:
    """Ingest the given years of all six CSV deliveries into bronze, without a shuffle.

    All deliveries are opened before the first write, so a missing one leaves the lake unchanged.
    A `strict` ingest also writes nothing if a tested student has no outcome. It parses the students
    once, into a staging table that it validates and then publishes.
    """
    spark = lake.spark
    source_dfs = run_concurrently(
        spark, lambda table: read_delivery(spark, input_folder, table), SOURCE_TABLES
    )
    with Scratch(spark) as scratch:
        if strict:
            source_dfs[STUDENTS] = scratch.keep(
                filter_years(source_dfs[STUDENTS], STUDENTS, years)
            )
            compute_filter_counts(source_dfs[STUDENTS], STUDENTS).require_outcomes()
        run_concurrently(
            spark,
            lambda table: land(lake, table, source_dfs[table], years),
            SOURCE_TABLES,
        )


def ingest_extracts(
    lake: Lake,
    folder: str,
    years: Sequence[int],
    tables: Sequence[SourceTable] = SOURCE_TABLES,
) -> None:
    """Ingest the given years of `tables` from Parquet extracts into bronze."""
    spark = lake.spark
    run_concurrently(
        spark,
        lambda table: land(lake, table, read_extract(spark, folder, table.name), years),
        tables,
    )


def land(
    lake: Lake, table: SourceTable, rows: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Overwrite the given year partitions of a bronze table and return their stored rows."""
    return lake.replace_years(table.bronze, rows, years, table.year_column)


def municipalities_by_state(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return each state's sorted municipality list, parsing only two columns of the student CSV.

    Pairs are deduplicated before aggregation. Jobs that join on location use the pairs instead.
    """
    locations_df = read_delivery(
        spark, input_folder, STUDENTS, ["sg_uf", "co_municipio"]
    )
    municipalities = F.sort_array(F.collect_list("co_municipio"))
    return (
        filter_not_null(locations_df, "sg_uf")
        .distinct()
        .groupBy("sg_uf")
        .agg(
            municipalities.alias("municipalities"),
            F.count("co_municipio").alias("municipality_count"),
        )
    )


def year_census(
    spark: SparkSession,
    source: Source,
    lake_root: str | None = None,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Count rows, present students and schools per state and network code.

    Reads only the current year's partition. Extracts are first ingested into the lake at
    `lake_root`.
    """
    lake = source
    if not isinstance(source, Lake):
        lake = Lake.at(spark, lake_root)
        ingest_extracts(lake, source, programme.years, [STUDENTS])
    students_df = lake.read_years(STUDENTS.bronze, [programme.current_year])
    return students_df.groupBy("sg_uf", "tp_dependencia").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_present()).alias("present"),
        F.count_distinct("id_escola").alias("schools"),
    )


def stacked_student_deliveries(
    spark: SparkSession, folder: str, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Union the main and resubmitted student results by column name, labelled by delivery."""
    delivery_dfs = {
        name: read_extract(spark, folder, name) for name in ("alunos", "alunos_reenvio")
    }
    year_filter = F.col(STUDENTS.year_column).isin(*programme.years)
    return union_with_label(delivery_dfs, "delivery").filter(year_filter)


def reload_municipal_results(
    lake: Lake, loads: Sequence[tuple[DataFrame, Sequence[int]]]
) -> DataFrame:
    """Apply `(delivery, years to overwrite)` loads, summarizing every stored year after each."""
    report_rows = []
    for load_number, (delivery_df, years) in enumerate(loads, start=1):
        land(lake, MUNICIPAL_RESULTS, delivery_df, years)
        stored_years = lake.years(MUNICIPAL_RESULTS.bronze)
        summary_df = (
            lake.read_years(MUNICIPAL_RESULTS.bronze, stored_years)
            .groupBy("ano")
            .agg(
                F.count("*"),
                F.count_distinct("id_municipio"),
                F.avg("taxa_alfabetizacao"),
            )
        )
        metrics_by_year = {year: metrics for year, *metrics in summary_df.collect()}
        report_rows += [
            (load_number, year, *metrics_by_year.get(year, (0, 0, None)))
            for year in stored_years
        ]
    schema = {
        "load_no": "int",
        "year": "int",
        "row_count": "bigint",
        "municipalities": "bigint",
        "mean_rate": "double",
    }
    return create_report_df(lake.spark, report_rows, schema)


def republication_history(
    spark: SparkSession,
    folder: str,
    lake_root: str | None = None,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Show how the year list controls partition overwrites when municipal results are republished.

    The first publication is loaded for both years, then the second for the current year alone and
    finally for both, which empties the partition of the year that it does not cover.
    """
    original_df = read_extract(spark, folder, "municipio")
    republished_df = read_extract(spark, folder, "municipio_reenvio")
    loads = [
        (original_df, programme.years),
        (republished_df, [programme.current_year]),
        (republished_df, programme.years),
    ]
    return reload_municipal_results(Lake.at(spark, lake_root), loads)
