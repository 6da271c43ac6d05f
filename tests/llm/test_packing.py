"""Tests for the grouping genetic algorithm and for packing every token exactly once."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from cartilha.llm.genetic_packing import Island
from cartilha.llm.packing import EvolutionConfig, pack_pieces, run_epoch
from tests.llm import corpus


def make_triplet_lengths(n_bins, seed=0):
    """Return lengths whose triplets exactly fill `n_bins` bins of 1000, which best fit misses."""
    rng = np.random.default_rng(seed)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(251, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


def validate_and_group_sequences(pieces, capacity):
    """Group pieces by sequence in offset order, asserting they fit `capacity` without gaps."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, end = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and end <= capacity
    return sequences


def test_crossover_injects_full_donor_bins_and_reinserts_displaced_items():
    island = Island(np.array([5, 4, 3, 3, 3, 2]), 10, np.random.default_rng(0))
    [receiver] = island.founders(1)
    assert island.cost(receiver)[0] == 3
    child = island.cross(receiver, donor=np.array([0, 1, 0, 2, 3, 0]))
    assert {frozenset(np.flatnonzero(child == bin_id)) for bin_id in child} == {
        frozenset({0, 2, 5}),
        frozenset({1, 3, 4}),
    }


def test_run_epoch_migrates_elite_to_next_island_and_is_deterministic():
    lengths = make_triplet_lengths(30).astype(np.int32)
    config = EvolutionConfig(islands=3, children_per_epoch=5)
    null_bins = pa.array([None], pa.list_(pa.int32()))
    initial_state = pa.table(
        {"shard": [0], "island": [2], "lengths": [lengths], "bins": null_bins}
    )
    *survivors, migrant = run_epoch(initial_state, 0, 1000, config).to_pylist()
    assert {row["island"] for row in survivors} == {2}
    assert migrant == min(survivors, key=lambda row: (row["n_bins"], row["slack"])) | {
        "island": 0
    }
    assert run_epoch(initial_state, 0, 1000, config).to_pylist() == [
        *survivors,
        migrant,
    ]


def test_sharded_genetic_packing_outperforms_best_fit_on_triplets(spark):
    lengths = make_triplet_lengths(400)
    island = Island(lengths, 1000, np.random.default_rng(0))
    best_fit_bins, _ = island.cost(island.founders(1)[0])
    pieces_df = corpus.make_dataframe(
        spark, "item bigint, length bigint", enumerate(lengths.tolist())
    )
    packed = pack_pieces(pieces_df, 1000, EvolutionConfig(shard_pieces=600)).collect()
    assert sorted(piece.item for piece in packed) == list(range(len(lengths)))
    assert (
        len(validate_and_group_sequences(packed, 1000)) <= 412 and best_fit_bins >= 450
    )


def test_pack_pieces_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="between 1 and 10 tokens"):
        pack_pieces(corpus.make_dataframe(spark, "length bigint", [(11,)]), 10)
