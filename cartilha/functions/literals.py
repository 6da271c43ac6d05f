"""Helpers for converting small Python values to Spark expressions."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.schemas import to_ddl


def literal(value: object, data_type: str) -> Column:
    """Build a `data_type` literal from nested lists and dicts without a JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def decode(code: Column, mapping: Mapping[object, object]) -> Column:
    """Look up `code` in a small mapping of values or columns. Unknown codes yield null."""
    return F.coalesce(*[F.when(code == key, value) for key, value in mapping.items()])


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a job's summary rows without starting a Python worker."""
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    records_array = literal(records, f"array<struct<{to_ddl(schema)}>>")
    return spark.range(1, numPartitions=1).select(F.inline(records_array))
