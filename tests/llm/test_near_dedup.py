"""Tests for weighted shingles, signatures and near-duplicate grouping against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartilha.llm.buckets import find_verified_components, find_shared_buckets
from cartilha.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from cartilha.llm.shingles import (
    probability_jaccard,
    shingle,
    compute_signatures,
    similarity_upper_bounds,
)
from tests.llm import corpus
from tests.support import assert_rows


def weights(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def similarity(x, y):
    """Compute the probability Jaccard similarity directly from its definition."""
    weight_pairs = Counter((x[j], y[j]) for j in x | y)
    return sum(
        n_shared
        / sum(count * max(xj / xi, yj / yi) for (xj, yj), count in weight_pairs.items())
        for (xi, yi), n_shared in weight_pairs.items()
        if xi and yi
    )


@pytest.fixture(scope="module")
def repetitive():
    rng = random.Random(0)
    sentences = [corpus.random_sentence(rng, 9) for _ in range(5)]
    texts = [" ".join(rng.choices(sentences, k=rng.randint(2, 12))) for _ in range(8)]
    return [*texts, "One, two.", "one TWO", "two one", ""]


def test_probability_jaccard_matches_reference_and_respects_upper_bound(repetitive):
    shingles = shingle(repetitive, 5)
    upper_bounds = similarity_upper_bounds(shingles, np.arange(len(repetitive)))
    for a, b in combinations(range(len(repetitive)), 2):
        expected = similarity(weights(repetitive[a]), weights(repetitive[b]))
        assert probability_jaccard(shingles, a, b) == pytest.approx(expected)
        assert expected <= upper_bounds[a, b]


def test_signature_match_rate_approximates_probability_jaccard(repetitive):
    shingles = shingle(repetitive, 5)
    signatures = compute_signatures(shingles, 4096)
    for a, b in combinations(range(len(repetitive)), 2):
        match_rate = np.mean(signatures[a] == signatures[b])
        assert match_rate == pytest.approx(
            probability_jaccard(shingles, a, b), abs=0.03
        )
    assert (
        compute_signatures(shingle(repetitive[3:4], 5), 4096) == signatures[3]
    ).all()


def test_groups_match_brute_force_when_buckets_span_many_tiles(spark):
    rng = random.Random(1)
    bases = [corpus.random_sentence(rng, 120) for _ in range(12)]
    texts = bases + [corpus.replace_words(rng, bases[0], 1 + i % 4) for i in range(40)]
    for _ in range(10):
        texts.append(corpus.replace_words(rng, texts[-1], 2))
    texts += [bases[1]] * 30 + [bases[2].upper(), bases[3] + (" " + bases[3][:60]) * 40]
    rng.shuffle(texts)
    counts = [*map(weights, texts)]
    pairs = combinations(range(len(texts)), 2)
    groups = corpus.connected_component_labels(
        len(texts),
        [(a, b) for a, b in pairs if similarity(counts[a], counts[b]) >= 0.8],
    )
    assert_rows(
        group_near_duplicates(
            corpus.make_documents(spark, texts), SimilarityConfig(tile_bytes=8192)
        ),
        [
            (doc_id, group, groups.count(group), doc_id == group)
            for doc_id, group in enumerate(groups)
        ],
    )


def test_large_duplicate_bucket_takes_linear_work_in_small_tiles(spark):
    members_df = spark.range(3000).select(
        F.lit(7).alias("bucket"), F.col("id").alias("node")
    )
    tile_sizes = []

    def link_all_pairs(tiles):
        tile_sizes.extend(size for _, size in tiles.groupBy("tile").count().collect())
        left_df = tiles.filter("is_row").alias("a")
        right_df = tiles.filter("is_column").alias("b")
        return left_df.join(right_df, "tile").select("a.component", "b.component")

    shared_buckets = find_shared_buckets(members_df.withColumn("weight", F.lit(1)))
    components_df = find_verified_components(
        shared_buckets, link_all_pairs, tile_weight=100
    )
    assert_rows(components_df.groupBy("component").count(), [(0, 3000)])
    assert max(tile_sizes) < 150 and sum(tile_sizes) < 3100


def test_drop_near_duplicates_handles_edge_cases(spark):
    rng = random.Random(2)
    shared, null_id_text, long_text = (
        corpus.random_sentence(rng, count) for count in (30, 30, 200_000)
    )
    base_words = corpus.random_words(rng, 12)
    rows = [
        (1, shared),
        (None, null_id_text),
        (2, None),
        (4, "!!!"),
        (5, "???"),
        (6, long_text),
        (8, " ".join(base_words)),
        # Sharing 8 of 10 shingles puts this pair exactly at the similarity threshold.
        (9, " ".join([*base_words, "two", "more"])),
        (1, shared),
        (None, shared),
        (3, ""),
        (7, long_text + " And more."),
    ]
    deduplicated_df = drop_near_duplicates(corpus.make_dirty_documents(spark, rows))
    assert_rows(deduplicated_df, corpus.make_dirty_documents(spark, rows[:7]).collect())
