"""Make this package importable in the executors' Python workers."""

from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

from cartilha.sources.files import qualify_path, write_bytes
from cartilha.sources.scratch import Scratch

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to all current and future executors, once per application.

    Skipped if the package was imported from an archive, since `--py-files` already distributed it.
    """
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE.parent))
        path = f"{Scratch(spark).path}/{_PACKAGE.name}-source.zip"
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(qualify_path(spark, path))
        _shipped_app_ids.add(app_id)
