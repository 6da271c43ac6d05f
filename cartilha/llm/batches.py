"""Helpers for running NumPy code over text in Spark tasks, in size-bounded batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cartilha.sources.shipping import ship_package

# Intermediate arrays use up to 50 times as much memory as the input text.
SLICE_BYTES = 1 << 20


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding the last item, is below `limit`."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    split_indices = np.flatnonzero(np.diff(starts // limit, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*split_indices, len(sizes)]))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def iter_text_slices(
    texts: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Yield (row slice, texts) pairs of about `limit` bytes each.

    Individual texts are never split, and nulls become empty strings.
    """
    for row_slice in split_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), limit
    ):
        yield row_slice, [text or "" for text in texts[row_slice].to_pylist()]


def make_text_udf(
    spark: SparkSession,
    batch_fn: Callable[[list[str]], Sequence | np.ndarray | pa.Array],
    data_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from `batch_fn`, which returns one `data_type` value per text."""
    ship_package(spark)
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(batch: pa.Array) -> pa.Array:
        slices = iter_text_slices(batch, slice_bytes)
        return pa.concat_arrays(
            [pa.array(batch_fn(texts), arrow_type) for _, texts in slices]
        )

    # Mark the UDF nondeterministic so Catalyst does not inline it into a filter and run it twice.
    return F.arrow_udf(process_batch, spark_type).asNondeterministic()
