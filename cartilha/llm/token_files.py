"""Write and read a corpus as bit-packed token ids sorted by `doc_id`.

A token store is a folder of files in the `bit_packing` format, plus a Parquet `manifest` that maps
each `file` to its `start` offset in the corpus. The manifest is written last and lists the
committed files.
"""

from collections.abc import Iterator
from itertools import accumulate, chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.literals import create_report_df
from cartilha.llm.batches import split_by_size, iter_text_slices
from cartilha.llm.bit_packing import BLOCK_TOKENS, TokenFile, TokenFileWriter
from cartilha.llm.staging import stored_steps
from cartilha.llm.tokenizing import SLICE_BYTES, Encoder, ids_to_binary_array
from cartilha.schemas import to_ddl
from cartilha.session import get_shuffle_partitions
from cartilha.sources.files import qualify_path
from cartilha.sources.shipping import ship_package
from cartilha.sources.task_files import create_file, create_empty_folder, open_file

_MANIFEST_SCHEMA = {"file": "string", "start": "bigint", "n_tokens": "bigint"}
_DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "start": "bigint",
    "n_tokens": "bigint",
    "ids": "binary",
}
_TOKENS_PER_BATCH = 1 << 20


def write_tokens(
    documents: DataFrame,
    folder: str,
    vocabulary_path: str,
    end_id: int = 0,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each row using `vocabulary_path`, append `end_id` and write to an empty `folder`.

    A null or empty text produces only `end_id`. Rows are sorted in one shuffle by `doc_id`, nulls
    first, with a text hash as the tiebreaker. Duplicate rows are preserved. Each task attempt
    writes its own file, so failed or retried attempts are safe.
    """
    spark = documents.sparkSession
    encoder = Encoder.shared(spark, vocabulary_path, end_id)
    root = create_empty_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"tokens-{TaskContext.get().partitionId():08d}-{uuid4().hex}.bin"
        with create_file(f"{root}/{file_name}") as stream:
            bit_width = max(encoder.value.highest_id.bit_length(), 1)
            writer = TokenFileWriter(stream, bit_width, block_tokens)
            for batch in chain([first_batch], batches):
                for rows, texts in iter_text_slices(batch["text"], SLICE_BYTES):
                    writer.append(batch["doc_id"][rows], *encoder.value.encode(texts))
            writer.finish()
        yield pa.record_batch({"file": [file_name], "n_tokens": [writer.tokens]})

    input_docs = documents.select(F.col("doc_id").cast("bigint"), "text")
    sorted_docs = input_docs.orderBy("doc_id", F.xxhash64("text"))
    with stored_steps(spark):
        files = sorted(
            sorted_docs.mapInArrow(
                write_partition, "file string, n_tokens bigint"
            ).collect()
        )
    end_offsets = accumulate(n_tokens for _, n_tokens in files)
    manifest_rows = [
        (file_name, end - n_tokens, n_tokens)
        for (file_name, n_tokens), end in zip(files, end_offsets, strict=True)
    ]
    create_report_df(spark, manifest_rows, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's `doc_id`, `start` offset in the corpus, `n_tokens` and `ids`.

    The ids are little-endian unsigned 32-bit integers and include the end-of-text id.
    """
    ship_package(spark)
    root = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{root}/{entry['file']}") as file:
                yield from _documents(TokenFile(file), entry["start"])

    manifest = spark.read.schema(to_ddl(_MANIFEST_SCHEMA)).parquet(f"{folder}/manifest")
    return manifest.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, to_ddl(_DOCUMENTS_SCHEMA)
    )


def _documents(file: TokenFile, file_start: int) -> Iterator[pa.RecordBatch]:
    token_counts = np.diff(file.bounds)
    for doc_slice in split_by_size(token_counts, _TOKENS_PER_BATCH):
        offsets = file.bounds[doc_slice.start : doc_slice.stop + 1]
        ids = ids_to_binary_array(
            file.read(offsets[0], offsets[-1]), offsets - offsets[0]
        )
        columns = [
            file.doc_ids[doc_slice],
            file_start + offsets[:-1],
            token_counts[doc_slice],
            ids,
        ]
        yield pa.record_batch(columns, list(_DOCUMENTS_SCHEMA))
