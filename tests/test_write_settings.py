"""Test lake writes from a session with Spark's default configuration."""

from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartilha.session import run_concurrently
from cartilha.sources import lake as lake_module
from cartilha.sources.scratch import materialize
from tests.support import assert_rows, list_parquet_files

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
YEARS = [2023, 2024]


@pytest.fixture
def open_files(spark, configure):
    """Return one row per year with its task's limit on open file writers before it must sort."""
    configure(MAX_WRITERS_KEY, "0")
    get_task_property = F.udf(
        lambda key: TaskContext.get().getLocalProperty(key), "string"
    )
    return spark.range(2023, 2025, 1, 1).select(
        F.col("id").alias("ano"), get_task_property(F.lit(MAX_WRITERS_KEY))
    )


@pytest.fixture(scope="module")
def large_rows(spark):
    """Materialize about 20 MB of data in a session configured with one shuffle partition."""
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m")
    return materialize(
        spark.range(2_500_000).selectExpr("2023 AS ano", "xxhash64(id) AS id")
    )


def test_replace_years_avoids_sort_and_restores_session_config(spark, lake, open_files):
    assert_rows(
        lake.replace_years("bronze/a", open_files, YEARS), [(2023, "4"), (2024, "4")]
    )
    assert spark.conf.get(MAX_WRITERS_KEY) == "0"


@pytest.mark.parametrize("size, tasks", [("128MB", 3), ("8m", 12)])
def test_write_caps_input_partition_size(spark, tmp_path, size, tasks):
    spark = spark.newSession()
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    lake = lake_module.Lake(spark, str(tmp_path))
    # Spark's file open cost makes every file count as at least 4 MB.
    df = materialize(spark.range(24, numPartitions=24).withColumn("ano", F.lit(2023)))
    assert lake.replace_years("silver/a", df, [2023]).count() == 24
    assert len(list_parquet_files(lake.path("silver/a"))) == tasks
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == size


def test_write_scales_shuffle_partitions_with_input_size(large_rows, tmp_path):
    lake = lake_module.Lake(large_rows.sparkSession, str(tmp_path))
    assert (
        lake.replace_years("silver/a", large_rows.distinct(), [2023]).count()
        == 2_500_000
    )
    assert len(list_parquet_files(lake.path("silver/a"))) == 3
    assert lake.spark.conf.get(INITIAL_PARTITIONS_KEY, None) is None


def test_large_file_is_split_into_row_groups_for_parallel_reads(large_rows, tmp_path):
    lake = lake_module.Lake(large_rows.sparkSession, str(tmp_path))
    lake.replace_years("bronze/a", large_rows.coalesce(1), [2023])
    (file,) = list_parquet_files(lake.path("bronze/a"))
    assert pq.read_metadata(file).num_row_groups == 3
    assert lake.spark.conf.get("parquet.block.size", None) is None


def test_concurrent_write_keeps_config_after_earlier_write_finishes(
    spark, lake, open_files, monkeypatch
):
    first_started = Event()
    second_started = Event()
    first_done = Event()
    original_overwrite = lake_module.overwrite_partitions

    def overwrite_with_overlap(df, path, *columns):
        is_first = path.endswith("first")
        (first_started if is_first else second_started).set()
        assert (second_started if is_first else first_done).wait(60)
        original_overwrite(df, path, *columns)

    def write_table(name):
        assert name == "first" or first_started.wait(60)
        written_df = lake.replace_years(f"silver/{name}", open_files, YEARS)
        first_done.set()
        return written_df

    monkeypatch.setattr(lake_module, "overwrite_partitions", overwrite_with_overlap)
    written_tables = run_concurrently(spark, write_table, ["first", "second"])
    assert_rows(written_tables["second"], [(2023, "4"), (2024, "4")])
    assert spark.conf.get(MAX_WRITERS_KEY) == "0"


def test_failed_write_restores_session_config_and_retry_avoids_sort(
    spark, lake, open_files
):
    with pytest.raises(PySparkException, match="stopped"):
        lake.replace_years(
            "gold/a", open_files.filter("isnull(raise_error('stopped'))"), YEARS
        )
    assert spark.conf.get(MAX_WRITERS_KEY) == "0"
    assert_rows(
        lake.replace_years("gold/a", open_files, YEARS), [(2023, "4"), (2024, "4")]
    )


def test_full_overwrite_scales_shuffle_partitions_after_failed_write(
    large_rows, tmp_path
):
    lake = lake_module.Lake(large_rows.sparkSession, str(tmp_path))
    with pytest.raises(PySparkException, match="stopped"):
        lake.replace("gold/a", large_rows.filter("isnull(raise_error('stopped'))"))
    assert lake.spark.conf.get(INITIAL_PARTITIONS_KEY, None) is None
    assert lake.replace("gold/a", large_rows.distinct()).count() == 2_500_000
    assert len(list_parquet_files(lake.path("gold/a"))) == 3
