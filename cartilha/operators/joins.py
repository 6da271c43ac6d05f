"""Skew-tolerant joins and many-to-one cardinality validation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.errors import LakeError
from cartilha.functions.numeric import sum_or_zero
from cartilha.operators.frames import union_by_name
from cartilha.session import get_shuffle_partitions


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, which may be skewed, to a lookup `table` with few rows per key.

    The join is null-safe; drop null keys from `table` if they should not match. The result has the
    columns of `rows` followed by the non-key columns of `table`.

    There is no join hint because most lookup tables grow with the data. Spark broadcasts `table`
    if it is small enough, and otherwise shuffles both sides and splits skewed partitions. Adaptive
    query execution (AQE) only splits joins that read directly from two shuffles. A plain equi-join
    that reuses the partitioning of an aggregated `table` does not qualify, whereas a null-safe
    join rehashes its keys and always does.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup_all(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a left `lookup` against a `table` whose join keys may be heavily skewed.

    Spark cannot split the right side of a left join, but it can split either side of an inner join.
    Unmatched rows are therefore added separately, reusing the shuffles that produced `rows`.
    """
    # An anti join would be pushed below the aggregations in `rows`, causing them to be recomputed.
    table_keys = table.select(*keys).distinct().withColumn("_matched", F.lit(True))
    unmatched = (
        lookup(rows, table_keys, keys).filter(F.isnull("_matched")).drop("_matched")
    )
    return union_by_name([lookup(rows, table, keys, "inner"), unmatched])


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_tile: int = 500
) -> DataFrame:
    """Perform a salted inner join for keys that may be skewed on both sides.

    AQE detects skew by input size and misses keys that are large only in the output. Salting both
    sides splits each key's cross product into tiles that are distributed across tasks. Both sides
    are scanned twice.

    Sort-merge joins are forced because Spark estimates size from the compressed files, ignoring
    row replication, and could collect gigabytes on the driver for a broadcast.
    """

    def count_salt_buckets(rows: DataFrame, salt_col: str) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.ceil(F.count("*") / rows_per_tile).alias(salt_col)
        )

    bucket_counts = count_salt_buckets(left, "_row").join(
        count_salt_buckets(right, "_column").hint("merge"), list(keys)
    )
    # Serialise the key: a floating-point join key would reshuffle the tiles and coalesce by size.
    bucket_counts = bucket_counts.withColumn("_key", F.to_json(F.struct(*keys)))
    salted_keys = ["_key", "_row", "_column"]

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        salt = F.pmod(F.xxhash64(*rows.columns), F.col(salt_col))
        salted = lookup(rows, bucket_counts.hint("merge"), keys, "inner").withColumn(
            salt_col, salt
        )
        replicated = salted.withColumn(
            replica_col, F.expr(f"explode(sequence(0, {replica_col} - 1))")
        )
        return replicated.repartition(
            get_shuffle_partitions(rows.sparkSession), *salted_keys
        )

    salted_right = salt_and_replicate(right, "_column", "_row").drop(*keys)
    return (
        salt_and_replicate(left, "_row", "_column")
        .join(salted_right.hint("merge"), salted_keys)
        .drop(*salted_keys)
    )


class FanOut(NamedTuple):
    """Row counts before and after a left `lookup`, with duplicate join key counts."""

    rows: int
    joined_rows: int
    repeated_keys: int
    used_repeated_keys: int


class FanOutError(LakeError):
    """Raised when duplicate join keys would increase the row count."""

    def __init__(self, keys: Sequence[str], fan_out: FanOut):
        super().__init__(
            f"joining on {', '.join(keys)} would turn {fan_out.rows} rows into "
            f"{fan_out.joined_rows}: {fan_out.used_repeated_keys} keys match more than once"
        )
        self.fan_out = fan_out


def measure_fan_out(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> FanOut:
    """Compute the row count of a left `lookup` from key frequencies, without running it.

    If `row_count` is provided, `rows` is scanned only when `table` has duplicate keys.
    """
    extra_matches = (F.count("*") - 1).alias("surplus")
    duplicate_keys = (
        table.groupBy(*keys).agg(extra_matches).filter(F.col("surplus") > 0)
    )
    if row_count is None:
        row_count = rows.count()
    duplicate_key_count = duplicate_keys.count()
    if not duplicate_key_count:
        return FanOut(row_count, row_count, 0, 0)
    matched_keys = lookup(rows.groupBy(*keys).count(), duplicate_keys, keys, "inner")
    extra_row_count, matched_key_count = matched_keys.agg(
        sum_or_zero(F.col("count") * F.col("surplus")), F.count("*")
    ).first()
    return FanOut(
        row_count, row_count + extra_row_count, duplicate_key_count, matched_key_count
    )


def require_no_fan_out(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> FanOut:
    """Raise if any row matches `table` more than once. Unmatched duplicate keys are allowed."""
    fan_out = measure_fan_out(rows, table, keys, row_count)
    if fan_out.joined_rows != fan_out.rows:
        raise FanOutError(keys, fan_out)
    return fan_out
