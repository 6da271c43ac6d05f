"""Detect and remove documents contaminated with benchmark items."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartilha.llm.batches import make_text_udf
from cartilha.llm.edit_matching import Matcher
from cartilha.llm.expressions import text_or_empty
from cartilha.operators.frames import union_by_name
from cartilha.operators.joins import lookup
from cartilha.sources.scratch import Scratch, materialize

_LEAKS_SCHEMA = "array<struct<item_id: bigint, whole: boolean, distance: int, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection settings. Matching ignores case, punctuation and whitespace.

    Attributes:
        error_rate: Maximum edits per character for a match to count as a leak.
        excerpt_chars: Length of a partial match that also counts as a leak (about twelve words
            by default). An excerpt can start anywhere in the item. `None` matches whole items only.
        shard_chars: Maximum characters of item text per broadcast. An item that exceeds this
            limit is broadcast on its own.
    """

    error_rate: float = 0.1
    excerpt_chars: int | None = 72
    shard_chars: int = 2_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 0.5:
            raise ValueError("the error rate must be at least 0 and below 0.5")


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return `doc_id` and its `leaks`, sorted by `item_id`, for every row, including duplicates.

    Each leak is the closest match of an item, with ties broken by earliest position. It records
    whether the `whole` item matched, the edit `distance`, and the `start` and exclusive `end`
    offsets in code points. `items` must have `item_id` and `text` columns and is deduplicated.
    Items and documents with no words, including null or empty text, never match.

    Documents are scanned once per item shard and never materialized. With multiple shards, leaks
    from earlier passes are joined back on a text digest. A single shard needs no shuffle.
    """
    leaks_df = _with_leaks(documents.select("doc_id", "text"), items, config)
    return leaks_df.select("row.doc_id", F.sort_array("leaks").alias("leaks"))


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak."""
    return (
        _with_leaks(documents, items, config)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


def _with_leaks(
    documents: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return each `row` with its `leaks`, using one pass per shard so a task loads only one shard."""
    spark = documents.sparkSession
    rows_df = documents.select(
        F.struct("*").alias("row"), F.sha2(text_or_empty(), 256).alias("digest")
    )
    leaks_df = rows_df.withColumn("leaks", F.array().cast(_LEAKS_SCHEMA))
    previous_dfs = []
    with Scratch(spark) as scratch:
        for shard_idx, shard in enumerate(_iter_shards(items, config.shard_chars)):
            if shard_idx:
                previous_dfs.append(
                    scratch.keep(
                        leaks_df.filter("size(leaks) > 0").drop("row").distinct()
                    )
                )
            leaks_df = rows_df.withColumn(
                "leaks", _detect_shard_leaks(spark, shard, config)
            )
        if previous_dfs:
            merged_leaks = F.flatten(F.collect_list("leaks")).alias("earlier")
            merged_df = materialize(
                union_by_name(previous_dfs).groupBy("digest").agg(merged_leaks)
            )
            all_leaks = F.concat("leaks", F.coalesce("earlier", F.array()))
            leaks_df = lookup(leaks_df, merged_df, ["digest"]).withColumn(
                "leaks", all_leaks
            )
    return leaks_df.select("row", "leaks")


def _iter_shards(items: DataFrame, max_chars: int) -> Iterator[list[Row]]:
    distinct_df = (
        items.select("item_id", text_or_empty().alias("text"))
        .filter("text != ''")
        .distinct()
    )
    shard, num_chars = [], 0
    for item in distinct_df.toLocalIterator():
        if shard and num_chars + len(item.text) > max_chars:
            yield shard
            shard, num_chars = [], 0
        shard.append(item)
        num_chars += len(item.text)
    if shard:
        yield shard


def _detect_shard_leaks(
    spark: SparkSession, shard: list[Row], config: LeakSearchConfig
) -> Column:
    matcher = Matcher(
        [item.text for item in shard], config.error_rate, config.excerpt_chars
    )
    shard_broadcast = spark.sparkContext.broadcast(
        (matcher, [item.item_id for item in shard])
    )

    def match_batch(texts: list[str]) -> list[list[tuple]]:
        matcher, item_ids = shard_broadcast.value
        return [
            [(item_ids[pattern_idx], *match) for pattern_idx, *match in matches]
            for matches in matcher.find(texts)
        ]

    return make_text_udf(spark, match_batch, _LEAKS_SCHEMA)("row.text")
