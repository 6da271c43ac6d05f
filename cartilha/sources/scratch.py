"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, lets several branches share one computation and
survives executor loss. It also gives Spark accurate size statistics, so a later join broadcasts
the result only when it really is small.
"""

import re
import tempfile
from collections.abc import Iterable, Mapping
from itertools import count
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cartilha.sources.files import ManagedFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the session names in `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; it then uses the temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


class Scratch:
    """A private temp directory, deleted when its `with` block ends or the application exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ManagedFolder(spark, get_checkpoint_dir(spark))
        self._folder.remove_on_exit()
        self._numbers = count()
        self.path = self._folder.path

    def keep(
        self, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialize `df` as Parquet with the given write `options` and read it back."""
        path = f"{self.path}/{next(self._numbers)}"
        df.write.options(**(options or {})).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_all(self, dfs: Iterable[DataFrame]) -> DataFrame:
        """Materialize one or more same-schema DataFrames sequentially and return their union."""
        path = f"{self.path}/{next(self._numbers)}"
        for df in dfs:
            df.write.mode("append").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        """Delete the directory. DataFrames materialized in it can no longer be read."""
        self._folder.remove()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and store the result for the lifetime of the application."""
    return Scratch(df.sparkSession).keep(df)
