"""Duplicate row and key detection. Nulls compare as equal, unlike in `count_distinct`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.numeric import sum_or_zero
from cartilha.operators.frames import union_by_name
from cartilha.operators.joins import lookup
from cartilha.sources.scratch import materialize


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of total rows, duplicate rows and duplicate keys.

    Duplicate counts exclude the first occurrence. Keys are counted first, and full rows are
    compared only for duplicate keys. Those keys are materialized so that Spark knows their size
    and, if there are few, avoids shuffling the other rows.
    """
    duplicate_keys = materialize(find_duplicate_keys(df, keys))
    distinct_rows = lookup(df, duplicate_keys.select(*keys), keys, "semi").distinct()
    partial_counts = [
        df.selectExpr("1 AS row_count"),
        duplicate_keys.selectExpr(
            "row_count AS duplicate_rows", "row_count - 1 AS duplicate_keys"
        ),
        distinct_rows.selectExpr("-1 AS duplicate_rows"),
    ]
    metrics = ("row_count", "duplicate_rows", "duplicate_keys")
    return union_by_name(partial_counts).agg(
        *[sum_or_zero(name).alias(name) for name in metrics]
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with their `row_count`."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def duplicate_examples(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the key columns of the first `limit` rows that have a duplicate key.

    Rows are sorted by key, nulls last, and numbered in `example_no`. They can only come from the
    first `limit` duplicate keys, so only those keys are sorted and exploded.
    """
    order_by = [F.asc_nulls_last(column) for column in keys]
    first_keys = find_duplicate_keys(df, keys).orderBy(*order_by).limit(limit)
    copies = F.array_repeat(
        F.struct(*keys), F.least("row_count", F.lit(limit)).cast("int")
    )
    sort_fields = [
        field for column in keys for field in (F.isnull(column), F.col(column))
    ]
    sorted_keys = F.sort_array(
        F.collect_list(F.struct(*sort_fields, copies.alias("copies")))
    )
    examples = first_keys.agg(
        F.slice(F.flatten(sorted_keys["copies"]), 1, limit).alias("examples")
    )
    indexed_examples = examples.select(
        F.posexplode("examples").alias("index", "example")
    )
    return indexed_examples.select(
        (F.col("index") + 1).alias("example_no"), "example.*"
    )
