"""Read raw Parquet extracts, stored as one `<table>.parquet` file or folder per table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from cartilha.operators.frames import nan_to_null
from cartilha.schemas import to_ddl


def read_extract(
    spark: SparkSession, folder: str, name: str, predicate: Column | str = "true"
) -> DataFrame:
    """Read an extract, converting NaN (which exporters use for missing values) to null.

    `predicate` is applied before the conversion so Spark can push it down to the Parquet reader.
    """
    return nan_to_null(spark.read.parquet(f"{folder}/{name}.parquet").filter(predicate))


def stream_extract(
    spark: SparkSession,
    folder: str,
    name: str,
    columns: Mapping[str, str],
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read an extract as a stream with an explicit schema.

    A backlog is processed in micro-batches of about `batch_bytes`, or in one batch by default.
    """
    reader = spark.readStream.schema(to_ddl(columns))
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file stream source rejects a single-file path, but accepts a glob that matches it.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")
