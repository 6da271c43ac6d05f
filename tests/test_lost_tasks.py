"""Tests that lake writes are idempotent under task retries."""

import pyarrow as pa
from pyspark import TaskContext

from cartilha.sources.csv_files import read_csv
from tests.support import assert_rows


def test_tasks_succeed_only_on_third_attempt(spark, losing_tasks):
    def emit_attempt_number(batches):
        yield pa.record_batch({"attempt": [TaskContext.get().attemptNumber()]})

    attempts = spark.range(2, numPartitions=2).mapInArrow(
        emit_attempt_number, "attempt bigint"
    )
    assert_rows(attempts, [(2,), (2,)])


def test_csv_rows_are_ingested_exactly_once(spark, lake, tmp_path, losing_tasks):
    rows = [(2023 + i % 2, f"line {i}\nand another") for i in range(200)]
    csv_path = tmp_path / "remarks.csv"
    csv_path.write_text(
        "ano,remark\n" + "".join(f'{year},"{text}"\n' for year, text in rows)
    )
    parsed = read_csv(
        spark, str(csv_path), {"ano": "int", "remark": "string"}, split_bytes=2000
    )
    assert_rows(lake.replace_years("bronze/remarks", parsed, [2023, 2024]), rows)
