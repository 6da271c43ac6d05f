"""Exact and near-duplicate document grouping with ProbMinHash, LSH banding and verification."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm.batches import sizes_to_offsets, make_text_udf
from cartilha.llm.buckets import find_verified_components, find_shared_buckets
from cartilha.llm.expressions import document_key, key_by_document, text_or_empty
from cartilha.llm.shingles import (
    band_keys,
    probability_jaccard,
    shingle,
    compute_signatures,
    similarity_upper_bounds,
)
from cartilha.llm.staging import stored_steps
from cartilha.operators.joins import lookup
from cartilha.sources.scratch import Scratch, materialize

# Minimum weight of a text in a tile, which also bounds the number of pairs per tile.
_MIN_BYTES = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts are near duplicates if their count-weighted shingles of `shingle_words` words, ignoring
    case and punctuation, reach a probability Jaccard similarity of `threshold`. With the defaults,
    a pair exactly at the threshold shares at least one band with probability 0.99994.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 6
    tile_bytes: int = 1 << 20

    def buckets(self, texts: list[str]) -> pa.Array:
        """Return the LSH band keys of each text, or an empty list for a text with no words."""
        shingles = shingle(texts, self.shingle_words)
        keys = band_keys(
            compute_signatures(shingles, self.bands * self.band_registers), self.bands
        )
        has_words = np.diff(shingles.bounds) > 0
        return pa.ListArray.from_arrays(
            sizes_to_offsets(has_words * self.bands), keys[has_words].ravel()
        )

    def links(self, tile: pa.Table) -> pa.Table:
        """Return a spanning forest of the verified edges between the components of one tile."""
        shingles = shingle(tile["text"].to_pylist(), self.shingle_words)
        rows = np.flatnonzero(tile["is_row"].to_numpy())
        is_column = tile["is_column"].to_numpy()
        candidate_mask = (
            similarity_upper_bounds(shingles, rows) >= self.threshold
        ) & is_column
        components = tile["component"].to_numpy().copy()
        edges = []
        for row, is_candidate in zip(rows, candidate_mask, strict=True):
            for candidate in np.flatnonzero(
                is_candidate & (components != components[row])
            ):
                source = components[row]
                target = components[candidate]
                if source != target and self._reaches(
                    probability_jaccard(shingles, row, candidate)
                ):
                    edges.append((source, target))
                    components[components == target] = source
        return pa.table([*np.array(edges, np.int64).reshape(-1, 2).T], ["a", "b"])

    def _reaches(self, similarity: float) -> bool:
        return round(similarity, 9) >= self.threshold


def group_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `group_id`, `group_size` and a `kept` flag for every document.

    A group is a connected component of verified pairs, identified by its lowest `doc_id`, which is
    the document kept. Null ids sort last, and different texts with the same id are ordered by hash.
    Rows with the same id and text count as one document and produce one row. A text with no words,
    including a null or empty one, is grouped only with its exact duplicates.

    Exact duplicates are collapsed first and near-duplicate pairs are never fully enumerated, so a
    single group can safely hold any fraction of the documents.
    """
    return _assign_duplicate_groups(documents, config).select(
        "document.doc_id", "group_id", "group_size", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per group from `group_near_duplicates`: the row of its kept document."""
    representatives = _assign_duplicate_groups(documents, config).filter("kept")
    rows = key_by_document(documents).join(representatives, "document", "left_semi")
    return rows.dropDuplicates(["document"]).select("row.*")


def _assign_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    spark = documents.sparkSession
    texts = documents.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )
    with stored_steps(spark) as scratch:
        sketches = scratch.keep(
            texts.select(
                "document",
                F.unhex(F.md5("text")).alias("digest"),
                F.monotonically_increasing_id().alias("node"),
                F.greatest(F.octet_length("text"), F.lit(_MIN_BYTES)).alias("weight"),
                make_text_udf(spark, config.buckets, "array<bigint>")("text").alias(
                    "buckets"
                ),
            )
        )
        distinct_documents = sketches.groupBy("document", "digest").agg(
            F.min("node").alias("node")
        )
        distinct_texts = scratch.keep(
            distinct_documents.groupBy("digest").agg(
                F.min("node").alias("node"),
                F.min("document.doc_id").alias("doc_id"),
                F.min("document.text_hash").alias("text_hash"),
                F.count("*").alias("copies"),
            )
        )
        representatives = sketches.join(distinct_texts, "node", "left_semi")
        components = _cluster_similar_texts(scratch, texts, representatives, config)

        grouped = lookup(distinct_texts, components, ["node"])
        grouped = grouped.withColumn("component", F.coalesce("component", "node"))
        document = F.struct("doc_id", "text_hash")
        groups = grouped.groupBy("component").agg(
            F.min_by(document, F.struct(F.isnull("doc_id"), document)).alias("keeper"),
            F.sum("copies").alias("group_size"),
        )
        groups_by_digest = lookup(
            grouped.select("digest", "component"), groups, ["component"]
        )
        return materialize(
            lookup(distinct_documents, groups_by_digest, ["digest"]).select(
                "document",
                F.col("keeper.doc_id").alias("group_id"),
                "group_size",
                (F.col("document") == F.col("keeper")).alias("kept"),
            )
        )


def _cluster_similar_texts(
    scratch: Scratch, texts: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    members = sketches.select("node", "weight", F.explode("buckets").alias("bucket"))
    shared_buckets = scratch.keep(find_shared_buckets(members))
    candidates = sketches.select("document", "node").join(
        shared_buckets, "node", "left_semi"
    )
    candidate_texts = texts.join(candidates, "document").dropDuplicates(["document"])
    candidate_texts = scratch.keep(candidate_texts.select("node", "text"))

    def find_edges(tile: pa.Table) -> pa.Table:
        return config.links(tile)

    def verify(tiles: DataFrame) -> DataFrame:
        tiles_with_text = lookup(tiles, candidate_texts, ["node"], "inner")
        return tiles_with_text.groupBy("tile").applyInArrow(
            find_edges, "a bigint, b bigint"
        )

    return find_verified_components(shared_buckets, verify, config.tile_bytes)
