"""Safely overwrite a table with data derived from that same table.

An interrupted in-place overwrite destroys its own input. To avoid data loss, the new rows are first
staged next to the table and marked ready, so any later run can retry the overwrite from the staged
copy. Assumes a single writer per table.
"""

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from cartilha.errors import UnfinishedRewriteError
from cartilha.sources import files

log = logging.getLogger(__name__)


def rewrite(
    spark: SparkSession,
    table_path: str,
    stage: Callable[[str], None],
    publish: Callable[[str], None],
) -> None:
    """Call `stage` to write and validate data at a staging path, then `publish` from that path."""
    staging_folder = files.ManagedFolder(spark, _staging_path(table_path))
    try:
        stage(f"{staging_folder.path}/rows")
    except Exception:
        staging_folder.remove()
        raise
    files.touch(spark, f"{staging_folder.path}/ready")
    _publish(spark, staging_folder.path, publish)
    staging_folder.remove()


def recover_rewrites(
    spark: SparkSession, table_path: str, publish: Callable[[str], None]
) -> None:
    """Publish data marked ready by interrupted runs. Staged copies are left for manual cleanup."""
    for staging_path in _list_pending_rewrites(spark, table_path):
        _publish(spark, staging_path, publish)
        log.warning("finished a stopped rewrite; %s is no longer needed", staging_path)


def require_no_pending_rewrite(spark: SparkSession, table_path: str) -> None:
    """Raise if a rewrite is pending, since the table may be partially overwritten."""
    if _list_pending_rewrites(spark, table_path):
        raise UnfinishedRewriteError(
            f"a rewrite of {table_path} is running or must be run again"
        )


def _staging_path(table_path: str) -> str:
    """Return a staging path outside the table folder, which an overwrite may replace entirely."""
    layer_path, table_name = table_path.rsplit("/", 1)
    return f"{layer_path}/_rewrites/{table_name}"


def _list_pending_rewrites(spark: SparkSession, table_path: str) -> list[str]:
    staging_root = _staging_path(table_path)
    staging_paths = [
        f"{staging_root}/{name}" for name in files.list_children(spark, staging_root)
    ]
    return [path for path in staging_paths if files.exists(spark, f"{path}/ready")]


def _publish(
    spark: SparkSession, staging_path: str, publish: Callable[[str], None]
) -> None:
    publish(f"{staging_path}/rows")
    files.move(spark, f"{staging_path}/ready", f"{staging_path}/published")
