"""Weighted word shingles, ProbMinHash signatures and probability Jaccard similarity.

The similarity follows Moulton and Jiang (2018) and equals the standard Jaccard index for texts
with no repeated shingles. Signatures use the ProbMinHash1a algorithm from Ertl (2020).
"""

from typing import NamedTuple

import numpy as np

from cartilha.llm.batches import sizes_to_offsets, offsets_to_segment_ids, concat_ranges
from cartilha.llm.words import SPACE, fold

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_MAX_ARRIVALS_PER_BATCH = 32
_SHINGLES_PER_PRODUCT = 2048


class Shingles(NamedTuple):
    """Distinct shingle hashes and their counts for a batch of texts, sorted within each text."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def of(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and weights of the text at `text_index`."""
        segment = slice(self.bounds[text_index], self.bounds[text_index + 1])
        return self.hashes[segment], self.weights[segment]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudo-random permutation of unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _FIRST
    values = (values ^ values >> 27) * _SECOND
    return values ^ values >> 31


def shingle(texts: list[str], width: int) -> Shingles:
    """Hash and count the shingles of `width` normalized words in each text.

    A text with fewer words yields one shingle, or none if it has no words.
    """
    normalized = fold(texts)
    word_offsets = np.concatenate([[0], np.flatnonzero(normalized.points == SPACE) + 1])
    char_positions = concat_ranges(
        np.zeros(len(word_offsets) - 1, int), np.diff(word_offsets)
    ).view(np.uint64)
    word_hashes = np.add.reduceat(
        mix64(char_positions << 32 | normalized.points), word_offsets[:-1]
    )

    text_offsets = np.searchsorted(word_offsets, normalized.bounds)
    word_counts = np.diff(text_offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    # Zero-pad between texts so that a short text still fills one shingle.
    starts = text_offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(word_hashes) + width * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, word_counts)] = word_hashes
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        rolling_hashes = rolling_hashes * _FIRST + padded[offset : offset - width]

    hash_counts = [
        np.unique(rolling_hashes[start : start + count], return_counts=True)
        for start, count in zip(starts.tolist(), shingle_counts.tolist(), strict=True)
    ]
    hashes, weights = zip(*hash_counts, strict=True)
    return Shingles(
        np.concatenate(hashes),
        np.concatenate(weights),
        sizes_to_offsets([*map(len, hashes)]),
    )


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature of length `n_registers` for each text.

    The probability that two texts match in a given register equals their similarity.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate. Each arrival
    is assigned to a random register, which keeps the earliest shingle. Sampling stops once a
    shingle's arrival time passes those of all its text's registers, so most shingles in a long
    text need only one draw.
    """
    n_texts = len(shingles.bounds) - 1
    min_times = np.full(n_texts * n_registers, np.inf)
    signatures = np.zeros(n_texts * n_registers, np.uint64)
    hashes = shingles.hashes
    rates = shingles.weights
    text_ids = offsets_to_segment_ids(shingles.bounds)
    last_times, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        batch_size = min(n_drawn // 2 + 1, _MAX_ARRIVALS_PER_BATCH)
        draw_indices = np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)
        random_bits = mix64(hashes + draw_indices[:, None] * _STEP)
        interarrival_times = -np.log(((random_bits >> 24) + 0.5) / 2**40) / rates
        arrival_times = last_times + np.cumsum(interarrival_times, axis=0)
        registers = text_ids * n_registers + (
            (random_bits & 2**24 - 1) * n_registers >> 24
        ).view(np.int64)
        np.minimum.at(min_times, registers.ravel(), arrival_times.ravel())
        is_earliest = arrival_times == min_times[registers]
        signatures[registers[is_earliest]] = np.broadcast_to(hashes, is_earliest.shape)[
            is_earliest
        ]

        last_times = arrival_times[-1]
        n_drawn = n_drawn + batch_size
        active = np.flatnonzero(
            last_times < min_times.reshape(n_texts, n_registers).max(axis=1)[text_ids]
        )
        hashes = hashes[active]
        rates = rates[active]
        text_ids = text_ids[active]
        last_times = last_times[active]
    return signatures.reshape(n_texts, n_registers)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a signed 64-bit LSH key for each band of each signature."""
    position_salts = np.arange(signatures.shape[1], dtype=np.uint64) * _STEP
    hashes_by_band = mix64(signatures + position_salts).reshape(
        len(signatures), n_bands, -1
    )
    return hashes_by_band.sum(axis=2).view(np.int64)


def probability_jaccard(shingles: Shingles, left_index: int, right_index: int) -> float:
    """Compute the exact probability Jaccard similarity of two texts.

    This is the sum of `1 / sum_j max(xj/xi, yj/yi)` over shared shingles `i`. Sorting the shingles
    by `x/y` reduces the inner sum to a prefix sum of `y` and a suffix sum of `x`.
    """
    (hashes_x, weights_x), (hashes_y, weights_y) = shingles.of(left_index), shingles.of(
        right_index
    )
    _, indices_x, indices_y = np.intersect1d(
        hashes_x, hashes_y, assume_unique=True, return_indices=True
    )
    order = np.argsort(weights_x[indices_x] / weights_y[indices_y])
    x = weights_x[indices_x[order]]
    y = weights_y[indices_y[order]]
    x_suffix_sums = weights_x.sum() - np.cumsum(x)
    y_prefix_sums = weights_y.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sums / x + y_prefix_sums / y)))


def similarity_upper_bounds(
    shingles: Shingles, query_indices: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the similarity between each text in `query_indices` and every text.

    If the shared shingles account for fractions `a` and `b` of the two texts' total weights, the
    similarity is at most `1 / (1/a + 1/b - 1)`, with equality if no shingle repeats. The fractions
    for all pairs are computed with two matrix products.
    """
    n_texts = len(shingles.bounds) - 1
    text_ids = offsets_to_segment_ids(shingles.bounds)
    normalized_weights = (
        shingles.weights / np.bincount(text_ids, shingles.weights)[text_ids]
    )
    _, shingle_ids, doc_freqs = np.unique(
        shingles.hashes, return_inverse=True, return_counts=True
    )
    shared_entries = np.flatnonzero(doc_freqs[shingle_ids] > 1)
    block_ids, block_columns = np.divmod(
        (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[shared_entries]],
        _SHINGLES_PER_PRODUCT,
    )
    a, b = np.zeros((2, len(query_indices), n_texts))
    for block_id in range(block_ids.max(initial=-1) + 1):
        entries = shared_entries[block_ids == block_id]
        columns = block_columns[block_ids == block_id]
        weight_matrix = np.zeros((n_texts, columns.max() + 1), np.float32)
        weight_matrix[text_ids[entries], columns] = normalized_weights[entries]
        indicator_matrix = np.sign(weight_matrix)
        a += weight_matrix[query_indices] @ indicator_matrix.T
        b += indicator_matrix[query_indices] @ weight_matrix.T
    single_precision_error = 1e-3
    return a * b / np.maximum(a + b - a * b, 1e-30) + single_precision_error
