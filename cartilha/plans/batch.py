"""The end-to-end batch pipeline, from CSV deliveries to gold."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict

from cartilha.errors import RunMismatchError
from cartilha.plans import bronze, gold, silver
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.sources import files
from cartilha.sources.lake import Lake

log = logging.getLogger(__name__)


def run_batch(
    lake: Lake,
    input_folder: str,
    years: Sequence[int] | None = None,
    strict: bool = True,
    cluster: bool = False,
    run_id: str | None = None,
    programme: Programme = DEFAULT_PROGRAMME,
) -> None:
    """Ingest, clean, integrate and build gold. Each stage reads the previous stage's stored output.

    Every write overwrites whole year partitions, so an interrupted run is safe to restart.

    Args:
        years: The years to overwrite. Defaults to the programme's years.
        strict: Fail before any write if a tested student has no outcome, and before integration
            if joining official results would duplicate student rows.
        cluster: Cluster silver students by municipality; see `silver.clean_layer`.
        run_id: An identifier for this run. A restart with the same ID skips completed stages,
            and is rejected if any other argument differs.
    """
    years = years or programme.years
    if run_id:
        settings = {
            "input": input_folder,
            "years": sorted(set(years)),
            "strict": strict,
        }
        _pin_run_settings(
            lake, run_id, settings | {"cluster": cluster} | asdict(programme)
        )
    stage_results = {}
    stages = {
        "ingest": lambda: bronze.ingest(lake, input_folder, years, strict),
        "clean": lambda: silver.get_silver_student_count(
            silver.clean_layer(lake, years, strict, cluster)
        ),
        # A restart that skips the clean stage has no student count, so it is recomputed.
        "integrate": lambda: silver.integrate_layer(
            lake, years, strict, stage_results.get("clean")
        ),
        "gold": lambda: gold.build_layer(lake, years, programme),
    }
    for name, run_stage in stages.items():
        marker_path = run_id and lake.path(f"_runs/{run_id}/{name}")
        if marker_path and files.exists(lake.spark, marker_path):
            log.info("run %s has already finished stage %s", run_id, name)
            continue
        log.info("starting stage %s", name)
        stage_results[name] = run_stage()
        if marker_path:
            files.touch(lake.spark, marker_path)


def _pin_run_settings(lake: Lake, run_id: str, settings: dict[str, object]) -> None:
    path = lake.path(f"_runs/{run_id}/settings.json")
    settings_json = json.dumps(settings, sort_keys=True)
    if not files.exists(lake.spark, path):
        files.write_bytes(lake.spark, path, settings_json.encode())
    elif (stored_json := files.read_bytes(lake.spark, path).decode()) != settings_json:
        raise RunMismatchError(f"run {run_id} began with other settings: {stored_json}")
