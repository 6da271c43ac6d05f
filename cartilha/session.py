"""Spark session setup and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Master, memory, shuffle partitions and the checkpoint directory come from the cluster config.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each task writes only a few year or month partitions; concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A run compiles hundreds of query plans, and streams reuse theirs in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # There are no session-specific classes, and isolation makes each stream recompile its plans.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE resends the full plan description to listeners after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of each column takes longer than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Results may arrive weeks late, so streaming state is never evicted and is kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_session(
    app_name: str = "cartilha", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently[Item, Result](
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> dict[Item, Result]:
    """Apply `action` to the items concurrently, so small tables do not queue behind a large one.

    All actions finish before the first failure is raised. Worker threads inherit the caller's job
    group and tags, so cancelling the caller also cancels these jobs.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def validate_and_write[Findings, Stored](
    spark: SparkSession,
    validate: Callable[[], Findings],
    write: Callable[[], Stored],
    strict: bool,
) -> tuple[Findings, Stored]:
    """Run `validate` and `write` and return both results.

    If `strict`, validation must pass before anything is written. Otherwise they run concurrently.
    """
    if strict:
        return validate(), write()
    results = run_concurrently(spark, lambda step: step(), (write, validate))
    return results[validate], results[write]
