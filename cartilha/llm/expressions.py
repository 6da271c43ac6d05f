"""Column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches a word (a run of letters, marks and digits). Used where case and punctuation are ignored.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def drop_first(array_col: Column, count: Column | int) -> Column:
    """Return the array without its first `count` elements."""
    return F.slice(array_col, count + 1, F.size(array_col))


def document_key() -> Column:
    """Build a composite key from `doc_id` and a hash of the text.

    The hash distinguishes documents with null or duplicate ids. The key sorts by id and is never
    null, so joins on it do not need null-safe equality.
    """
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def key_by_document(documents: DataFrame) -> DataFrame:
    """Add a `document` key and nest the input columns in a `row` struct to avoid name collisions."""
    return documents.select(
        F.struct("*").alias("row"), document_key().alias("document")
    )
