"""Tests for reading and writing year-partitioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartilha import Lake
from cartilha.errors import MissingDataError, UnfinishedRewriteError
from cartilha.sources.scratch import Scratch, get_checkpoint_dir
from tests.support import SimulatedCrash, assert_rows, list_parquet_files

TABLE = "bronze/notes"
YEARS = [2023, 2024]
ROWS = [(2023, "a"), (2024, "b"), (2024, "b")]


@pytest.fixture
def notes(spark, lake):
    df = spark.createDataFrame(
        [*ROWS, (2022, "early"), (None, "undated")], "ano int, note string"
    )
    return lake.replace_years(TABLE, df, YEARS)


def test_writes_only_requested_years_and_keeps_year_column(lake, notes):
    assert lake.years(TABLE) == YEARS
    assert_rows(lake.read_years(TABLE, YEARS), ROWS)


def test_replacing_one_year_leaves_other_partitions_unchanged(spark, lake, notes):
    original_files = list_parquet_files(lake.path(f"{TABLE}/year=2023"))
    lake.replace_years(
        TABLE, spark.createDataFrame([(2023, "x"), (2024, "y")], notes.schema), [2024]
    )
    assert list_parquet_files(lake.path(f"{TABLE}/year=2023")) == original_files
    assert_rows(lake.read_years(TABLE, YEARS), [(2023, "a"), (2024, "y")])


def test_partition_without_input_rows_is_truncated_and_can_be_reloaded(
    spark, lake, notes
):
    lake.replace_years(TABLE, spark.createDataFrame([(2024, "y")], notes.schema), YEARS)
    empty_df = lake.read_years(TABLE, [2023])
    assert (empty_df.columns, empty_df.count()) == (["ano", "note"], 0)
    assert_rows(
        lake.replace_years(
            TABLE, spark.createDataFrame([(2023, "z")], notes.schema), YEARS
        ),
        [(2023, "z")],
    )


def test_failed_write_preserves_existing_partitions(spark, lake, notes):
    failing_df = spark.range(2023, 2025).select(
        F.col("id").alias("ano"), F.raise_error("bad row").cast("string")
    )
    with pytest.raises(PySparkException, match="bad row"):
        lake.replace_years(TABLE, failing_df.toDF("ano", "note"), YEARS)
    assert_rows(lake.read_years(TABLE, YEARS), ROWS)


def test_read_prunes_partitions_and_raises_on_missing_year(lake, notes):
    for file in list_parquet_files(lake.path(f"{TABLE}/year=2023")):
        file.write_text("deliberately corrupted for this test")
    assert lake.read_years(TABLE, [2024]).count() == 2
    with pytest.raises(MissingDataError, match="2025"):
        lake.read_years(TABLE, [2024, 2025])


def test_read_merges_schemas_of_partitions_written_by_pandas(lake):
    pdfs_by_year = {
        2023: pd.DataFrame({"ano": [2023], "target": [80]}, index=[7]),
        2024: pd.DataFrame(
            {"extra": ["x"], "target": [80.5], "ano": [2024]}, index=[3]
        ),
    }
    for year, pdf in pdfs_by_year.items():
        partition_dir = Path(lake.path(f"{TABLE}/year={year}"))
        partition_dir.mkdir(parents=True)
        pdf.to_parquet(partition_dir / "rows.parquet")
    assert_rows(lake.read_years(TABLE, YEARS), [(2023, 80.0, None), (2024, 80.5, "x")])


def test_table_can_be_rewritten_in_place(lake, notes):
    lake.rewrite_years(
        TABLE, notes.where("ano = 2024").withColumn("note", F.upper("note")), YEARS
    )
    assert_rows(lake.read_years(TABLE, YEARS), [(2024, "B"), (2024, "B")])
    assert not list(Path(lake.path("bronze/_rewrites/notes")).iterdir())


def test_recover_completes_rewrite_interrupted_after_truncation(
    lake, notes, monkeypatch
):
    def truncate_and_crash(self, table, staged):
        notes.limit(0).write.mode("overwrite").parquet(lake.path(f"{TABLE}/year=2024"))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Lake, "_copy_years", truncate_and_crash)
        lake.rewrite_years(TABLE, notes.withColumn("note", F.upper("note")), [2024])
    with pytest.raises(UnfinishedRewriteError):
        lake.read_years(TABLE, YEARS)
    lake.recover(TABLE)
    assert_rows(lake.read_years(TABLE, YEARS), [(2023, "a"), (2024, "B"), (2024, "B")])


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    with Scratch(spark) as outer:
        df = outer.keep(spark.range(3))
        with Scratch(spark) as inner:
            inner.keep(spark.range(1))
        assert inner.path.startswith(get_checkpoint_dir(spark))
        assert not Path(inner.path.removeprefix("file:")).exists()
        assert df.count() == 3


def test_checkpoint_dir_must_be_configured_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///x/"}
            )
        )
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
