"""Config overrides that limit the memory usage of write tasks in any Spark session."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from cartilha.session import SETTINGS, get_shuffle_partitions

_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# These limits are in compressed bytes. The same rows take 10x the space in a hash table or sort.
_MAX_BYTES_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 32 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 64 << 20,
    # Row groups are not splittable, so a large one would overload the task that reads it later.
    "parquet.block.size": 8 << 20,
}
# AQE coalesces an aggregation's small partitions but never splits a large one.
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_INPUT_BYTES_PER_PARTITION = 8 << 20

_SETTINGS_LOCK = Lock()
_active_writes: Counter[SparkSession] = Counter()
_saved_settings: dict[SparkSession, dict[str, str | None]] = {}


@contextmanager
def lean_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily override session settings to limit task memory while writing `rows`.

    Concurrent writes share the session config, so the largest sets the partition count and the
    last to finish restores the original settings.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(_input_bytes(rows) / _INPUT_BYTES_PER_PARTITION)
    with _SETTINGS_LOCK:
        overrides = _compute_overrides(spark, num_partitions)
        previous_settings = {key: spark.conf.get(key, None) for key in overrides}
        _saved_settings[spark] = previous_settings | _saved_settings.get(spark, {})
        _apply_settings(spark, overrides)
        _active_writes[spark] += 1
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                del _active_writes[spark]
                _apply_settings(spark, _saved_settings.pop(spark))


def _input_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files of `rows`, from Spark's existing file listing."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    nodes = map(leaves.apply, range(leaves.size()))
    return sum(node.relation().sizeInBytes() for node in nodes if _is_file_source(node))


def _is_file_source(node) -> bool:
    return (
        node.nodeName() == "LogicalRelation"
        and node.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )


def _compute_overrides(spark: SparkSession, num_partitions: int) -> dict[str, str]:
    overrides = {}
    if num_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or get_shuffle_partitions(spark)
    ):
        overrides[_INITIAL_PARTITIONS_KEY] = str(num_partitions)
    # Without concurrent writers, a task must first sort all its rows by the partition columns.
    if not int(spark.conf.get(_MAX_WRITERS_KEY)):
        overrides[_MAX_WRITERS_KEY] = SETTINGS[_MAX_WRITERS_KEY]
    for key, max_bytes in _MAX_BYTES_SETTINGS.items():
        size = spark.conf.get(key, None)
        if size is None or _parse_bytes(size) > max_bytes:
            overrides[key] = str(max_bytes)
    return overrides


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
