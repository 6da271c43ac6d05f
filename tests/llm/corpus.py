"""Builders for small test corpora. All words and documents are synthetic."""

import random
from collections.abc import Iterable, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = [
    consonant + vowel for consonant, vowel in product("bdfgklmnprstvz", "aeioué")
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "!!! ???",
    "x",
    "日本語のテキスト 😀 text\r\nİstanbul ß\x00",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "node",
    "leaks",
    "kept",
    "n_words",
    "line",
    "removed_lines",
    "score",
)


def random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate pronounceable random words that rarely repeat."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def random_sentence(rng: random.Random, num_words: int = 12) -> str:
    """Generate a capitalised sentence of random words, ending in a full stop."""
    return " ".join(random_words(rng, num_words)).capitalize() + "."


def random_prose(rng: random.Random, num_lines: int = 4) -> str:
    """Generate text with one random sentence per line."""
    return "\n".join(random_sentence(rng, rng.randint(8, 25)) for _ in range(num_lines))


def replace_words(rng: random.Random, text: str, num_words: int) -> str:
    """Return `text` with `num_words` of its words randomly replaced."""
    words = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(words)), num_words),
        random_words(rng, num_words),
        strict=True,
    ):
        words[index] = word
    return " ".join(words)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame of bigint and string columns, using Arrow to avoid a Python worker."""
    arrow_types = {"bigint": pa.int64(), "string": pa.string()}
    arrow_schema = pa.schema(
        [
            (name, arrow_types[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return make_dataframe(
        spark, "doc_id bigint, text string", enumerate(texts)
    ).coalesce(2)


def make_dirty_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create documents from (id, text) pairs, adding a null `source` and `CONFLICTING_COLUMNS`."""
    schema = ", ".join(
        [
            "doc_id bigint",
            *[f"{name} string" for name in ("text", "source", *CONFLICTING_COLUMNS)],
        ]
    )
    return make_dataframe(
        spark, schema, [(*row, None, *CONFLICTING_COLUMNS) for row in rows]
    ).coalesce(2)


def edit_distance(pattern: str, text: str, anywhere: bool = False) -> int:
    """Return the Levenshtein distance to `text`, or to its closest substring if `anywhere`."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, start=1):
        previous_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    previous_row[j] + (text_char != pattern_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def connected_component_labels(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels
