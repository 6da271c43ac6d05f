"""Read and write binary files from within tasks, at any URI that Arrow supports."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from cartilha.sources.files import find_data_file, make_folder, qualify_path

BUFFER_BYTES = 1 << 20


def create_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create `folder` and return its URI. It must be empty to avoid mixing files across runs."""
    if existing := find_data_file(spark, folder):
        raise FileExistsError(f"{folder} is not empty: it holds {existing}")
    make_folder(spark, folder)
    return qualify_path(spark, folder)


def list_files(
    spark: SparkSession, paths: str | list[str], pattern: str = "*"
) -> DataFrame:
    """Return the `path` (a URI) and `length` of matching files, skipping hidden and empty ones."""
    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    return reader.load(paths, "binaryFile").selectExpr(
        "_metadata.file_path AS path", "length"
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads, without decompressing it."""
    fs, path = _resolve_uri(uri)
    return fs.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename it to `uri` on success.

    A failed task leaves at most a hidden temp file. A task that runs twice overwrites its output.
    """
    fs, path = _resolve_uri(uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    # Map the Hadoop-specific s3a and s3n schemes to Arrow's s3.
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
