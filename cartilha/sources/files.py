"""File system operations not covered by DataFrame readers and writers. Supports any Hadoop URI."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

# Object store requests have high latency, but can run concurrently.
_PARALLEL_CALLS = 16


def _get_java_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file via a temporary file, so partial content is never visible at `path`."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)
    move(spark, temp_path, path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, creating the parent folders of `target` if needed."""
    fs, hadoop_path = _resolve_path(spark, target)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_resolve_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not move {source} to {target}")


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move all data files from `source` to `target`, preserving their relative paths."""

    def move_file(file: str) -> None:
        move(spark, file, target + file.removeprefix(source))

    with ThreadPoolExecutor(_PARALLEL_CALLS) as pool:
        list(pool.map(move_file, [file for file, _ in list_data_files(spark, source)]))


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_data_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Recursively yield each file's path and size, skipping the hidden files that Spark ignores."""
    fs, hadoop_path = _resolve_path(spark, path)

    def walk(status, current_path: str) -> Iterator[tuple[str, int]]:
        if status.isFile():
            yield current_path, status.getLen()
            return
        for child in fs.listStatus(status.getPath()):
            child_name = child.getPath().getName()
            if not child_name.startswith(("_", ".")):
                yield from walk(child, f"{current_path}/{child_name}")

    if fs.exists(hadoop_path):
        yield from walk(fs.getFileStatus(hadoop_path), path)


def find_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the first data file found at or under `path`, or None if there are none."""
    return next((file for file, _ in list_data_files(spark, path)), None)


class ManagedFolder:
    """A new, randomly named folder under `parent`. This module can delete only these folders."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/cartilha-{uuid4().hex}"
        self._system, self._location = _resolve_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Register the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._location)
