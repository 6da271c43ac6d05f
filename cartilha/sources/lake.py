"""Read and write the Parquet data lake, laid out as `<root>/<layer>/<table>/year=<year>`."""

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartilha.errors import MissingDataError
from cartilha.operators.frames import union_by_name
from cartilha.sources import files, rewrite
from cartilha.sources.scratch import Scratch
from cartilha.sources.write_settings import lean_tasks

log = logging.getLogger(__name__)

# Index column written by pandas. It is dropped because it would make every row unique.
_PANDAS_INDEX = "__index_level_0__"

TO_REVISE = "_to_revise"
# Staging folders next to the year partitions, for rows awaiting revision and their replacements.
_SET_ASIDE, _REVISED = "aside", "revised"

type Revision = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Lake:
    """Parquet tables under a common root, addressed by names such as `silver/alunos`.

    The year is stored twice: in the partition path, for partition pruning, and in the table's own
    year column, which is kept in the data files.
    """

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Self:
        """Return the lake at `root` or, if unset, an empty lake that is deleted on exit."""
        return cls(spark, root or Scratch(spark).path)

    def path(self, table: str) -> str:
        """Return the storage path of `table`."""
        return f"{self.root.rstrip('/')}/{table}"

    def has(self, table: str) -> bool:
        """Return whether `table` exists."""
        return files.exists(self.spark, self.path(table))

    def years(self, table: str) -> list[int]:
        """List the years for which `table` has a partition."""
        return _list_stored_years(self.spark, self.path(table))

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read an entire table. If `schema` is given, a table with no files reads as empty."""
        path = self.path(table)
        rewrite.require_no_pending_rewrite(self.spark, path)
        if not self.has(table):
            raise MissingDataError(f"{path} does not exist")
        return self.spark.read.load(path, "parquet", schema)

    def read_years(self, table: str, years: Sequence[int]) -> DataFrame:
        """Read the given years and union them by name, without listing other partitions' files."""
        path = self.path(table)
        rewrite.require_no_pending_rewrite(self.spark, path)
        if not years:
            raise MissingDataError(f"no year of {path} to read")
        if missing := sorted(set(years) - set(self.years(table))):
            raise MissingDataError(f"{path} has no folder for {missing}")
        year_dfs = [
            self.spark.read.parquet(folder)
            for folder in _year_partition_paths(path, years)
        ]
        return union_by_name(year_dfs).drop(_PANDAS_INDEX)

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table and read it back."""
        with lean_tasks(rows):
            rows.write.mode("overwrite").parquet(self.path(table))
        return self.read(table, rows.schema)

    def replace_years(
        self,
        table: str,
        rows: DataFrame,
        years: Sequence[int],
        year_column: str = "ano",
    ) -> DataFrame:
        """Overwrite the given year partitions, emptying any with no rows, and read them back.

        Rows for other years are ignored, and other partitions are left unchanged.
        """
        self.recover(table)
        path = self.path(table)
        _write_years(_with_year_partition(rows, years, year_column), path, years)
        return self.spark.read.schema(rows.schema).parquet(
            *_year_partition_paths(path, years)
        )

    def rewrite_years(
        self,
        table: str,
        rows: DataFrame,
        years: Sequence[int],
        year_column: str = "ano",
        revise: Revision | None = None,
    ) -> None:
        """Overwrite year partitions with rows derived from `table` itself.

        Like `replace_years`, but stages the rows first so an interrupted run loses no data.

        Args:
            revise: Receives the rows whose extra `TO_REVISE` column is true and returns their
                replacements. Flagged rows are staged separately, in the same pass as the others.
        """
        add_partition = partial(
            _with_year_partition, years=years, year_column=year_column
        )

        def stage(path: str) -> None:
            if revise:
                revised_df = add_partition(
                    revise(
                        _write_years_and_stage_revisions(
                            add_partition(rows), path, years
                        )
                    )
                )
                with lean_tasks(revised_df):
                    revised_df.write.parquet(f"{path}/{_REVISED}")
            else:
                _write_years(add_partition(rows), path, years)

        rewrite.rewrite(
            self.spark, self.path(table), stage, partial(self._copy_years, table)
        )

    def recover(self, table: str) -> None:
        """Complete an interrupted `rewrite_years`, if any."""
        rewrite.recover_rewrites(
            self.spark, self.path(table), partial(self._copy_years, table)
        )

    def _copy_years(self, table: str, staging_path: str) -> None:
        years = _list_stored_years(self.spark, staging_path)
        rows = self.spark.read.option("basePath", staging_path).parquet(
            *_year_partition_paths(staging_path, years)
        )
        if files.exists(self.spark, revised_path := f"{staging_path}/{_REVISED}"):
            rows = union_by_name([rows, self.spark.read.parquet(revised_path)])
        _write_years(rows, self.path(table), years)


def overwrite_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).parquet(path)


def _list_stored_years(spark: SparkSession, path: str) -> list[int]:
    matches = (
        re.fullmatch(r"year=(\d+)", name) for name in files.list_children(spark, path)
    )
    return [int(match[1]) for match in matches if match]


def _year_partition_paths(path: str, years: Sequence[int]) -> list[str]:
    return [f"{path}/year={year}" for year in sorted(set(years))]


def _with_year_partition(
    rows: DataFrame, years: Sequence[int], year_column: str
) -> DataFrame:
    year = F.col(year_column)
    return rows.where(year.isin(*years)).withColumn("year", year.cast("int"))


def _write_years_and_stage_revisions(
    rows: DataFrame, path: str, years: Sequence[int]
) -> DataFrame:
    """Like `_write_years`, but write `TO_REVISE` rows to a separate partition and return them."""
    spark = rows.sparkSession
    flagged_path = f"{path}/year={_SET_ASIDE}"
    partition = F.when(F.col(TO_REVISE), _SET_ASIDE).otherwise(
        F.col("year").cast("string")
    )
    rows = rows.withColumn("year", partition).drop(TO_REVISE)
    _write_years(rows, path, years)
    # Spark does not create the partition folder if no rows are flagged.
    files.make_folder(spark, flagged_path)
    return spark.read.schema(rows.drop("year").schema).parquet(flagged_path)


def _write_years(rows: DataFrame, path: str, years: Sequence[int]) -> None:
    """Write all year partitions in one pass, then empty those that received no rows.

    Each write generates new file names, so a partition that still has an old file was skipped.
    """
    spark = rows.sparkSession
    old_files = {
        folder: files.find_data_file(spark, folder)
        for folder in _year_partition_paths(path, years)
    }
    with lean_tasks(rows):
        overwrite_partitions(rows, path, "year")
    for folder, old_file in old_files.items():
        was_skipped = (
            files.exists(spark, old_file)
            if old_file
            else not files.find_data_file(spark, folder)
        )
        if was_skipped:
            rows.drop("year").limit(0).write.mode("overwrite").parquet(folder)
    log.info("stored the years %s in %s", list(years), path)
