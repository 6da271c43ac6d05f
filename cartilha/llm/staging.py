"""Limit the disk and memory usage of operators that materialize several intermediate results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cartilha.sources.scratch import Scratch

_SPARK_CONF = {
    # Without this, shuffle files remain on disk until JVM garbage collection runs.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Use a shuffled hash join to avoid sorting when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Arrow batches use off-heap memory in both the executor and its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def stored_steps(
    spark: SparkSession, extra: Mapping[str, str] | None = None
) -> Iterator[Scratch]:
    """Yield a `Scratch` for steps that run once and clean up their shuffle files on completion.

    Session config overrides, including those in `extra`, are reverted on exit.
    """
    overrides = {**_SPARK_CONF, **(extra or {})}
    original_conf = {key: spark.conf.get(key) for key in overrides}
    changed_keys = [
        key for key, value in overrides.items() if original_conf[key] != value
    ]
    try:
        for key in changed_keys:
            spark.conf.set(key, overrides[key])
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        for key in changed_keys:
            spark.conf.set(key, original_conf[key])


def release_finished_plans(spark: SparkSession) -> None:
    """Trigger driver garbage collection to free unreferenced query plans and their broadcasts.

    Spark keeps a broadcast on the driver and all executors until driver GC runs, which it only
    requests every 30 minutes by default.
    """
    spark._jvm.System.gc()
