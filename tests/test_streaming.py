"""Test that streaming results are independent of micro-batch boundaries, restarts and replays."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from cartilha import catalog
from cartilha.definitions import has_sql_definition, load_sql_definition
from cartilha.plans.inputs import EVENT_TABLE
from cartilha.schemas import EVENT_FIELDS, to_ddl
from cartilha.sources import files, rewrite
from cartilha.streaming import results
from tests.builders import make_event
from tests.support import assert_matches_sql, stop

JOBS_WITH_DEFINITIONS = [
    name for name in catalog.STREAM_JOBS if has_sql_definition(name)
]


def remove_last_commit(lake_root):
    """Delete each checkpoint's latest commit to simulate a failure between write and commit."""
    commit_dirs = list(Path(lake_root, "_checkpoints").glob("*/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(file.name) for file in commit_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commit_dir / name).unlink()


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_single_run_matches_sql_definition(spark, folders, in_parallel, request, name):
    def check_job(name):
        result_df = catalog.STREAM_JOBS[name](spark, folders["small"])
        assert_matches_sql(result_df, load_sql_definition(name), folders["small"])

    in_parallel(request, check_job)


def make_spaced_events(first_id, count):
    """Build events ten days apart so that their arrival times span multiple months."""
    return [make_event(first_id + i, sent=timedelta(days=10 * i)) for i in range(count)]


def read_stored_event_ids(spark, lake):
    return sorted(
        row.id_evento for row in spark.read.parquet(lake.path(EVENT_TABLE)).collect()
    )
