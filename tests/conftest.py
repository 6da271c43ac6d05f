"""Fixtures shared by all tests."""

from concurrent.futures import ThreadPoolExecutor
from itertools import islice

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from cartilha import Lake
from cartilha.session import start_session
from tests.builders import make_dirty_tables, write_extracts
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Allow task retries, as on a cluster.
        "spark.master": "local[*, 3]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # The inputs are tiny, so JVM startup and query planning dominate the runtime.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    session = start_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def set_conf(key, value):
        original_settings.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def count_reads(spark, monkeypatch):
    """Return a function that patches `Lake.read_years` to count the rows read from a table."""

    def track_reads(tracked_table):
        read_years = Lake.read_years
        counter = spark.sparkContext.accumulator(0)

        @F.udf("boolean")
        def count_row():
            counter.add(1)
            return True

        def read_and_count(lake, table, years):
            df = read_years(lake, table, years)
            return (
                df.filter(count_row.asNondeterministic()())
                if table == tracked_table
                else df
            )

        monkeypatch.setattr(Lake, "read_years", read_and_count)
        return counter

    return track_reads


@pytest.fixture
def losing_tasks(monkeypatch):
    """Fail every `mapInArrow` task twice: partway through its input, then after all its output."""
    map_in_arrow = DataFrame.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_after_first_batch(batches):
            yield from islice(batches, 1)
            raise ConnectionError("lost halfway")

        def run_attempt(batches):
            attempt_number = TaskContext.get().attemptNumber()
            yield from func(
                batches if attempt_number else fail_after_first_batch(batches)
            )
            if attempt_number < 2:
                raise ConnectionError("lost before reporting")

        return map_in_arrow(df, run_attempt, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", flaky_map_in_arrow)


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return the extract folders for the shared datasets, synthetic dirty data and empty tables."""
    return {
        "small": data_folder("sf0.001"),
        "medium": data_folder("sf0.01"),
        "large": data_folder("sf0.1"),
        "odd": write_extracts(tmp_path_factory.mktemp("odd"), **make_dirty_tables()),
        "empty": write_extracts(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def in_parallel(request):
    """Run `check(**params)` concurrently for a test's selected cases; each awaits its own result.

    Small Spark jobs spend most of their time in query planning, so this saves minutes.
    """
    pool, futures = ThreadPoolExecutor(6), {}

    def get_result(test_request, check):
        for item in request.session.items:
            if (
                getattr(item, "function", None) is test_request.function
                and item.nodeid not in futures
            ):
                futures[item.nodeid] = pool.submit(check, **item.callspec.params)
        return futures[test_request.node.nodeid].result()

    yield get_result
    pool.shutdown(cancel_futures=True)
