"""Read UTF-8, comma-separated files, plain or compressed, with the same parsing rules at any size.

The first non-blank line is the header. CR, LF and CRLF all terminate a record. A quote opens a
value only at the start of a field, and is escaped by doubling. Missing trailing fields are null.

The read fails on a line with too many fields, an unclosed quote or a value that cannot be cast to
its declared type. For files known to be malformed, use `csv_lines`, which flags invalid lines
instead of failing.

Spark's multiline CSV reader uses a single task per file. This reader first scans for splits that
start inside quotes, so that splits can be parsed in parallel without a shuffle.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.errors import MalformedCsvError, MissingDataError
from cartilha.functions.text import inferred_type, missing_to_null, named, quoted
from cartilha.operators.frames import nan_to_null
from cartilha.sources import files
from cartilha.sources.csv_splits import Split, infer_codec
from cartilha.sources.shipping import ship_package
from cartilha.sources.task_files import list_files

_SMALLEST_SPLIT_BYTES = 4 << 20
_LARGEST_SPLIT_BYTES = 256 << 20

type Tasks = list[list[Split]]


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    types: Mapping[str, str] | None = None,
    columns: Sequence[str] | None = None,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read CSV files or folders, mapping fields to columns using each file's own header.

    Args:
        types: Data types keyed by lowercase column name. Other columns are inferred as the
            narrowest type that fits all their values, which requires an extra pass.
        columns: The columns to read. Defaults to all columns.
        split_bytes: Target number of bytes per task; does not affect the result. A compressed file
            is always read by a single task.
    """
    raw_df = _read_as_text(
        spark, [path] if isinstance(path, str) else path, columns, split_bytes
    )
    raw_df = raw_df.select(
        *[missing_to_null(named(name)).alias(name) for name in raw_df.columns]
    )
    dtypes = {name: (types or {}).get(name.lower()) for name in raw_df.columns}
    if undeclared := [name for name, dtype in dtypes.items() if dtype is None]:
        inferred = raw_df.agg(
            *[inferred_type(named(name)) for name in undeclared]
        ).first()
        dtypes.update(zip(undeclared, inferred, strict=True))
    return nan_to_null(
        raw_df.select(
            *[_cast_or_fail(name, dtype).alias(name) for name, dtype in dtypes.items()]
        )
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new folder of CSV files that round-trip through `read_csv`."""
    writer = df.write.options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer.csv(path, header=True, escape='"')


def _cast_or_fail(name: str, dtype: str) -> Column:
    column = value_sql = quoted(name)
    if dtype == "string":
        return F.col(column)
    if dtype in ("int", "bigint"):
        # Exporters write integers as `3.0` when the column contains nulls.
        value_sql = f"if(endswith({column}, '.0'), left({column}, length({column}) - 2), {column})"
    error = F.raise_error(
        F.lit(f"column {name} holds a value that is not of type {dtype}")
    )
    return F.when(
        F.isnotnull(column),
        F.coalesce(F.expr(f"try_cast({value_sql} AS {dtype})"), error),
    )


def _read_as_text(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str] | None,
    split_bytes: int | None,
) -> DataFrame:
    tasks, headers = _scan_splits(spark, _plan_splits(spark, paths, split_bytes))
    header_names = {}
    for header in headers:
        if len({name.lower() for name in header}) < len(header):
            raise MalformedCsvError(f"a header names a column twice: {header}")
        header_names |= {
            name.lower(): name for name in header if name.lower() not in header_names
        }
    if not header_names:
        raise MissingDataError(f"{', '.join(paths)} holds no CSV file with a header")
    names = list(columns or header_names.values())
    if missing := [name for name in names if name.lower() not in header_names]:
        raise MissingDataError(
            f"no file of {', '.join(paths)} has the columns {missing}"
        )

    def parse_splits(splits: list[Split]) -> Iterator[pa.RecordBatch]:
        for split in splits:
            yield from split.rows(names)

    return _run_split_tasks(
        spark,
        tasks,
        parse_splits,
        ", ".join(f"{quoted(name)} string" for name in names),
    )


def _plan_splits(
    spark: SparkSession, paths: Sequence[str], split_bytes: int | None
) -> Tasks:
    """Divide the files into ordered splits, packing small splits into the same task."""
    existing_paths = [path for path in paths if files.exists(spark, path)]
    input_files = (
        sorted(list_files(spark, existing_paths).collect()) if existing_paths else []
    )
    if not split_bytes:
        bytes_per_core = (
            sum(length for _, length in input_files)
            // spark.sparkContext.defaultParallelism
        )
        split_bytes = min(
            max(bytes_per_core + 1, _SMALLEST_SPLIT_BYTES), _LARGEST_SPLIT_BYTES
        )
    tasks, task_bytes = [[]], 0
    for uri, length in input_files:
        step = length if infer_codec(uri) else split_bytes
        for start in range(0, length, step):
            if task_bytes >= split_bytes:
                tasks.append([])
                task_bytes = 0
            tasks[-1].append(Split(uri, start, step if start + step < length else None))
            task_bytes += min(step, length - start)
    return tasks


def _scan_splits(spark: SparkSession, tasks: Tasks) -> tuple[Tasks, list[list[str]]]:
    """Resolve each split's initial quote state and collect the distinct headers.

    Apart from headers, tasks return only two booleans per split to the driver.
    """

    def scan(splits: list[Split]) -> Iterator[pa.RecordBatch]:
        headers = dict.fromkeys(
            tuple(split.header()) for split in splits if not split.start
        )
        transitions = [
            split.quote_outcomes() if split.size else [False, False] for split in splits
        ]
        yield pa.record_batch({"report": [json.dumps([list(headers), transitions])]})

    resolved_tasks, all_headers, in_quotes = [], [], False
    for splits, [report] in zip(
        tasks,
        _run_split_tasks(spark, tasks, scan, "report string").collect(),
        strict=True,
    ):
        headers, transitions = json.loads(report)
        all_headers += [header for header in headers if header not in all_headers]
        resolved_tasks.append([])
        for split, transition in zip(splits, transitions, strict=True):
            resolved_tasks[-1].append(split._replace(starts_in_quotes=in_quotes))
            in_quotes = transition[in_quotes]
    return resolved_tasks, all_headers


def _run_split_tasks(
    spark: SparkSession,
    tasks: Tasks,
    process_splits: Callable[[list[Split]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `process_splits` to each list of splits in a separate Spark task."""
    ship_package(spark)
    # The broadcast holds one entry per split, like the file list of a native Spark scan.
    broadcast_tasks = spark.sparkContext.broadcast(tasks)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task_index in batch["id"].to_pylist():
                yield from process_splits(broadcast_tasks.value[task_index])

    return spark.range(len(tasks), numPartitions=len(tasks)).mapInArrow(
        process_partition, schema
    )
