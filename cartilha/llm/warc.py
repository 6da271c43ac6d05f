"""Write WARC archives, make them splittable, and read them in parallel.

An archive gzipped as a single stream is compact but not splittable: one task must read it from the
start. Normalisation decompresses it once and recompresses each record as a separate gzip member,
which any gzip reader still treats as one stream. A JSON Lines sidecar index stores each member's
offset and length, so readers can split a file across tasks or fetch a single record.
"""

import gzip
import json
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from cartilha.llm.staging import stored_steps
from cartilha.llm.warc_records import (
    RECORD_END,
    ArchiveError,
    parse_record,
    build_page_record,
    split_records,
)
from cartilha.operators.joins import lookup
from cartilha.session import get_shuffle_partitions
from cartilha.sources.files import qualify_path
from cartilha.sources.scratch import materialize
from cartilha.sources.shipping import ship_package
from cartilha.sources.task_files import (
    create_file,
    list_files,
    create_empty_folder,
    open_file,
)

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index"
MIN_REVISIT_BYTES = 1000
COMPRESSION_LEVEL = 1

_GZIP = zlib.MAX_WBITS | 16
_BYTES_PER_BATCH = 4 << 20
_CHUNK_BYTES = 8 << 20
_INDEX_SCHEMA = (
    "file string, offset bigint, length bigint, record_type string, url string"
)
_RECORDS_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
    "payload_digest string, payload binary, file string, offset bigint, length bigint"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = COMPRESSION_LEVEL,
) -> int:
    """Write one WARC record per (`page_id`, `url`, `html`) row and return the record count.

    `output_dir` must be empty. Each task writes one archive as a single gzip stream. Identical
    payloads of at least `min_revisit_bytes` are deduplicated: the highest id gets the response
    record and the others get revisit records. Duplicate rows produce identical records.

    A null html becomes an empty payload, a null url becomes `about:blank`, and a null id sorts
    lowest. Spaces, control characters and non-ASCII characters in a url are percent-encoded.
    """
    spark = pages.sparkSession
    ship_package(spark)
    root = create_empty_folder(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        uri = f"{root}/pages-{TaskContext.get().partitionId():08d}{ARCHIVE_SUFFIX}"
        count = 0
        with create_file(uri) as file:
            compressor = zlib.compressobj(compression_level, wbits=_GZIP)
            for page in _iter_rows(chain([first_batch], batches)):
                file.write(
                    compressor.compress(build_page_record(**page, captured=captured_at))
                )
                count += 1
            file.write(compressor.flush())
        yield pa.record_batch({"records": [count]})

    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("sha")
    )
    responses = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha")
        .agg(F.max("page_id").alias("response"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    with stored_steps(spark) as scratch:
        hashed_pages = lookup(hashed_pages, scratch.keep(responses), ["sha"])
        refers_to = F.nullif(F.col("response"), F.col("page_id")).alias("refers_to")
        record_counts = hashed_pages.select(
            "page_id", "url", "payload", refers_to
        ).mapInArrow(write_partition, "records long")
        return sum(archive.records for archive in record_counts.collect())


def normalise_archives(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    compression_level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Rewrite each archive in `input_dir` as a splittable archive and return `file` and `records`.

    `output_dir` must be empty. Record order and bytes are preserved regardless of record type or
    the input's gzip member boundaries. Records are streamed, so memory use is independent of record
    and file size. A truncated or malformed archive fails the job and leaves no file of that name.
    """
    ship_package(spark)
    root = create_empty_folder(spark, output_dir)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for archive in _iter_rows(batches):
            file_name = archive["path"].rpartition("/")[2]
            try:
                record_count = _normalise_archive(
                    archive["path"], root, file_name, compression_level
                )
            except (ArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ArchiveError(f"{archive['path']}: {error}") from error
            yield pa.record_batch({"file": [file_name], "records": [record_count]})

    archives = list_files(spark, input_dir, f"*{ARCHIVE_SUFFIX}")
    return materialize(
        archives.mapInArrow(normalise_partition, "file string, records bigint")
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the `file`, `offset`, `length`, `record_type` and `url` of every normalised record."""
    reader = spark.read.schema(_INDEX_SCHEMA).option(
        "pathGlobFilter", f"*{INDEX_SUFFIX}"
    )
    return reader.json(archive_dir, mode="FAILFAST")


def read_records(
    spark: SparkSession, archive_dir: str, index: DataFrame | None = None
) -> DataFrame:
    """Read and decompress only the records in `index` (rows of `read_index`), or all by default.

    `payload_bytes` and the hex SHA-1 in `payload_digest` describe the full payload, even for
    revisit records, whose `payload` is null. HTTP transfer encoding is not decoded.
    """
    ship_package(spark)
    root = qualify_path(spark, archive_dir)
    schema = to_arrow_schema(DataType.fromDDL(_RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, batch_bytes = [], 0
        for file_name, entries in groupby(_iter_rows(batches), itemgetter("file")):
            with open_file(f"{root}/{file_name}") as file:
                for entry in entries:
                    record = zlib.decompress(
                        file.read_at(entry["length"], entry["offset"]), _GZIP
                    )
                    records.append(entry | parse_record(record))
                    batch_bytes += len(record)
                    if batch_bytes >= _BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    locations = (read_index(spark, archive_dir) if index is None else index).select(
        "file", "offset", "length"
    )
    # Index entries are far smaller than their records, so size tasks by archive byte range.
    chunk_id = F.expr(f"offset DIV {_CHUNK_BYTES}")
    partitioned = locations.repartition(get_shuffle_partitions(spark), "file", chunk_id)
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, _RECORDS_SCHEMA
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _normalise_archive(
    input_path: str, output_dir: str, file_name: str, compression_level: int
) -> int:
    count = offset = 0
    # The sidecar index is committed last, so it never references a missing archive.
    with (
        open_file(input_path) as input_file,
        create_file(f"{output_dir}/{file_name}{INDEX_SUFFIX}") as sidecar,
        create_file(f"{output_dir}/{file_name}") as archive,
    ):
        for header, block in split_records(
            gzip.GzipFile(fileobj=input_file, mode="rb")
        ):
            compressor = zlib.compressobj(compression_level, wbits=_GZIP)
            chunks = chain([header.raw], block, [RECORD_END])
            length = sum(archive.write(compressor.compress(chunk)) for chunk in chunks)
            length += archive.write(compressor.flush())
            entry = {
                "file": file_name,
                "offset": offset,
                "length": length,
                "record_type": header.fields.get("warc-type"),
                "url": header.fields.get("warc-target-uri"),
            }
            sidecar.write(json.dumps(entry).encode() + b"\n")
            count, offset = count + 1, offset + length
    return count
