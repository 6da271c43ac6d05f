"""Packing documents into training sequences, splitting only those that exceed the sequence length.

Pieces are hash-partitioned into shards of bounded size, each an independent bin packing problem.
An island-model genetic algorithm solves each shard, running its islands in separate tasks. Between
epochs, a shuffle migrates each island's elite to the next island in a ring. The best final packing
of each shard is used.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    make_text_udf,
    concat_ranges,
)
from cartilha.llm.genetic_packing import Island
from cartilha.llm.staging import stored_steps
from cartilha.llm.tokenizing import ID_TYPE, SLICE_BYTES, Encoder, ids_to_binary_array
from cartilha.session import get_shuffle_partitions
from cartilha.sources.scratch import materialize
from cartilha.sources.shipping import ship_package

SEQUENCE_TOKENS = 2048
_PACKINGS_SCHEMA = "shard bigint, island bigint, lengths array<int>, bins array<int>, n_bins bigint, slack double"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each shard wastes half a sequence on average, out of thousands."""

    shard_pieces: int = 16_384
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children_per_epoch: int = 60
    seed: int = 0


def split_into_pieces(
    documents: DataFrame,
    vocabulary: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize every row, including duplicates, append `end_id`, and split every `capacity` tokens.

    Returns `doc_id`, the `piece` index, its `start` offset in the document, its `length` and its
    `ids` as little-endian unsigned 32-bit integers. A null or empty text yields only the end id.
    """
    spark = documents.sparkSession
    encoder = Encoder.shared(spark, vocabulary, end_id)

    def encode_and_split(texts: list[str]) -> pa.Array:
        ids, token_offsets = encoder.value.encode(texts)
        counts = -(-np.diff(token_offsets) // capacity)
        piece_offsets = sizes_to_offsets(counts)
        starts = token_offsets[
            offsets_to_segment_ids(piece_offsets)
        ] + capacity * concat_ranges(np.zeros_like(counts), counts)
        return pa.ListArray.from_arrays(
            piece_offsets, ids_to_binary_array(ids, np.append(starts, len(ids)))
        )

    encoded = make_text_udf(spark, encode_and_split, "array<binary>", SLICE_BYTES)(
        "text"
    )
    pieces = documents.select("doc_id", encoded.alias("pieces"))
    return pieces.select("doc_id", F.posexplode("pieces").alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        F.expr(f"length(ids) DIV {ID_TYPE.itemsize}").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` within it, replacing columns with those names.

    Each `length` must be between 1 and `capacity`. Sequences are filled contiguously from offset 0,
    longest piece first. Duplicate rows each get their own position. The packing is deterministic
    for the same input files. The search uses only lengths; full rows are shuffled once, at the end.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    length = F.col("length").cast("int")
    length_error = F.raise_error(
        F.lit(f"a piece must have between 1 and {capacity} tokens")
    )
    indexed_pieces = pieces.select(
        F.struct("*").alias("row"),
        F.monotonically_increasing_id().alias("item"),
        F.when(length.between(1, capacity), length)
        .otherwise(length_error)
        .alias("length"),
    )
    with stored_steps(spark) as scratch:
        indexed_pieces = materialize(indexed_pieces)
        short_pieces = indexed_pieces.filter(F.col("length") < capacity)
        shard_count = max(math.ceil(short_pieces.count() / config.shard_pieces), 1)
        shard = F.pmod(F.xxhash64("item"), F.lit(shard_count)).alias("shard")
        items = F.sort_array(F.collect_list(F.struct("length", "item"))).alias("items")
        shards = scratch.keep(short_pieces.groupBy(shard).agg(items))
        assignments = materialize(
            _assign_sequence_offsets(
                shards, _find_best_packings(shards, shard_count, capacity, config)
            )
        )

    row = F.col("row").withField("sequence_id", F.coalesce("sequence_id", "item"))
    row = row.withField("offset", F.coalesce("offset", F.lit(0)))
    return (
        indexed_pieces.join(assignments, "item", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated `ids`, with the `doc_ids` and `offsets` for its attention mask."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def run_epoch(
    packings: pa.Table, epoch: int, capacity: int, config: EvolutionConfig
) -> pa.Table:
    """Evolve one island and return its survivors, plus a copy of its elite for the next island.

    The result depends only on the arguments, so a retried task produces the same rows.
    """
    shard = packings["shard"][0].as_py()
    island_id = packings["island"][0].as_py()
    lengths = packings["lengths"][0].values.to_numpy()
    island = Island(
        lengths, capacity, np.random.default_rng([config.seed, shard, island_id, epoch])
    )
    population = [bins.values.to_numpy() for bins in packings["bins"] if bins.is_valid]
    parents = sorted(population, key=np.ndarray.tobytes) or island.founders(
        config.population
    )
    survivors = island.evolve(parents, config.population, config.children_per_epoch)
    output_packings = [*survivors, survivors[0]]
    n_bins, slack = zip(*map(island.cost, output_packings), strict=True)
    return pa.table(
        {
            "shard": [shard] * len(output_packings),
            "island": [*[island_id] * len(survivors), (island_id + 1) % config.islands],
            "lengths": [lengths] * len(output_packings),
            "bins": [packing.astype(np.int32) for packing in output_packings],
            "n_bins": list(n_bins),
            "slack": list(slack),
        }
    )


def _find_best_packings(
    shards: DataFrame, shard_count: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    def apply_epoch(packings: DataFrame, epoch: int) -> DataFrame:
        # Islands are small but compute-heavy, so their partitions must not be coalesced by size.
        islands = packings.repartition(partition_count, "shard", "island").groupBy(
            "shard", "island"
        )
        return islands.applyInArrow(
            lambda group: run_epoch(group, epoch, capacity, config), _PACKINGS_SCHEMA
        )

    partition_count = min(
        shard_count * config.islands, get_shuffle_partitions(shards.sparkSession)
    )
    packings = shards.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island"),
        F.col("items.length").alias("lengths"),
        F.lit(None).cast("array<int>").alias("bins"),
    )
    packings = reduce(apply_epoch, range(config.epochs), packings)
    best_bins = F.min(F.struct("n_bins", "slack", "bins"))["bins"]
    return packings.groupBy("shard").agg(best_bins.alias("bins"))


def _assign_sequence_offsets(shards: DataFrame, packings: DataFrame) -> DataFrame:
    items = shards.join(packings, "shard").select(
        "shard", F.inline(F.arrays_zip("items", "bins"))
    )
    sequence_window = Window.partitionBy("shard", "bins").orderBy(
        F.desc("length"), "item"
    )
    return items.select("shard", "bins", "items.*").select(
        "item",
        F.first("item").over(sequence_window).alias("sequence_id"),
        (F.sum("length").over(sequence_window) - F.col("length")).alias("offset"),
    )
