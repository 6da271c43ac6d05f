"""Approximate multi-pattern string matching with pigeonhole filtering.

A pattern that allows `k` edits is split into `k + 1` pieces, so at least one piece must match
exactly. An Aho-Corasick automaton finds these exact hits, and the bit-parallel algorithm of Myers
(1999) verifies the surrounding text. Most hits are false positives, so verification is hierarchical
(Navarro and Baeza-Yates, 1999): adjacent pieces are grouped into blocks of two or three, and every
match has a block with fewer edits than pieces. This check runs first, is vectorised across hits,
and has no false negatives.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np

from cartilha.llm.batches import split_by_size, sizes_to_offsets, concat_ranges
from cartilha.llm.words import NormalisedTexts, fold, from_code_points

# Maximum pattern length whose bit vectors fit in a signed 64-bit integer, with room for a carry.
_LANE_BITS = 62
_HITS_PER_BATCH = 16_384


class PatternSpan(NamedTuple):
    """Consecutive pattern pieces, as offsets into the concatenated patterns, with an edit budget."""

    start: int
    end: int
    budget: int


class Match(NamedTuple):
    """The closest match of a pattern, or of one of its excerpts, in a text."""

    pattern: int
    whole: bool
    distance: int
    start: int
    end: int


def edit_distances[Bits: (int, np.ndarray)](
    match_masks: Iterable[Bits], length: Bits
) -> Iterator[Bits]:
    """Yield the minimum edit distance from a pattern to any substring ending at each text position.

    `match_masks` gives, for each text character, a bitmask of the pattern positions it matches.
    Pass Python integers for one pattern of any `length`, or arrays for a batch of short patterns.
    """
    full_mask = (1 << length) - 1
    last_bit = length - 1
    v_pos, v_neg, distance = full_mask, 0, length
    for match_mask in match_masks:
        vertical = match_mask | v_neg
        horizontal = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
        h_pos = v_neg | ~(horizontal | v_pos)
        h_neg = v_pos & horizontal
        distance = distance + (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        v_pos = (h_neg << 1 | ~(vertical | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & vertical
        yield distance


def find_best_match(pattern: str, text: str) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of `text` closest to `pattern`."""
    char_masks = defaultdict(int)
    for pos, character in enumerate(pattern):
        char_masks[character] |= 1 << pos
    distances = [
        len(pattern),
        *edit_distances(map(char_masks.__getitem__, text), len(pattern)),
    ]
    return min(distances), distances.index(min(distances))


class Matcher:
    """Finds `patterns` within `error_rate` edits per character, ignoring case and punctuation.

    If the whole pattern does not match, the search falls back to runs of consecutive blocks that
    cover `excerpt_chars` characters, allowing `n - 1` edits for `n` pieces. If none matches, it
    tries every sliding window of exactly that length, within `error_rate`. Set `excerpt_chars` to
    `None` to disable both fallbacks.
    """

    def __init__(
        self, patterns: list[str], error_rate: float, excerpt_chars: int | None
    ):
        normalised = fold(patterns)
        self._points = normalised.points
        self._joined = from_code_points(normalised.points)
        self._excerpt_chars = excerpt_chars
        self._window_budget = _edit_budget(excerpt_chars or 0, error_rate)
        self._blocks: list[list[PatternSpan]] = []
        postings = defaultdict(list)
        for pattern_idx, (start, end) in enumerate(
            pairwise(normalised.bounds.tolist())
        ):
            blocks = _split_pattern(start, end - 1, error_rate)
            self._blocks.append([*map(_block_span, blocks)])
            for cuts in blocks + _split_pattern_for_windows(
                start, end - 1, error_rate, excerpt_chars
            ):
                block = _block_span(cuts)
                for piece_start, piece_end in pairwise(cuts):
                    postings[self._joined[piece_start:piece_end]].append(
                        (pattern_idx, piece_end, *block)
                    )
        self._uses = np.array(
            [entry for entries in postings.values() for entry in entries], np.int64
        )
        self._use_bounds = sizes_to_offsets([*map(len, postings.values())])
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()

    def find(self, texts: list[str]) -> list[list[Match]]:
        """Return each text's matches, sorted by pattern index, with original code point offsets."""
        normalised = fold(texts)
        joined = from_code_points(normalised.points)
        anchors_by_pair = defaultdict(set)
        for text_idx, pattern_idx, block_start, shift in self._anchors(
            normalised, joined
        ):
            anchors_by_pair[text_idx, pattern_idx].add((block_start, shift))
        matches = [[] for _ in texts]
        for (text_idx, pattern_idx), anchors in sorted(anchors_by_pair.items()):
            text_bounds = (
                normalised.bounds[text_idx],
                normalised.bounds[text_idx + 1] - 1,
            )
            blocks = self._blocks[pattern_idx]
            full_match = self._verify(
                [_merge_spans(blocks)], anchors, joined, text_bounds
            )
            best_match = full_match or self._verify(
                self._excerpts(blocks), anchors, joined, text_bounds
            )
            if best_match := best_match or self._verify_windows(
                blocks, anchors, joined, text_bounds
            ):
                distance, start, end = best_match
                first, last = (
                    normalised.original_offset(text_idx, pos)
                    for pos in (start, end - 1)
                )
                matches[text_idx].append(
                    Match(pattern_idx, bool(full_match), distance, first, last + 1)
                )
        return matches

    def _anchors(self, normalised: NormalisedTexts, joined: str) -> Iterator[list[int]]:
        """Yield `[text index, pattern index, block start, shift]` for each hit whose block matches.

        Adding the shift to a pattern offset gives the corresponding text offset.
        """
        hits = self._automaton.iter(joined) if len(self._uses) else ()
        for batch in batched(hits, _HITS_PER_BATCH):
            last_positions, piece_ids = np.array(batch).T
            posting_starts = self._use_bounds[piece_ids]
            counts = self._use_bounds[piece_ids + 1] - posting_starts
            for chunk in split_by_size(counts, _HITS_PER_BATCH):
                postings = self._uses[
                    concat_ranges(posting_starts[chunk], counts[chunk])
                ]
                pattern_idx, piece_end, *block = postings.T
                last_pos = np.repeat(last_positions[chunk], counts[chunk])
                text_idx = np.searchsorted(normalised.bounds, last_pos, "right") - 1
                shift = last_pos + 1 - piece_end
                is_match = self._blocks_match(normalised.points, shift, block)
                yield from np.column_stack([text_idx, pattern_idx, block[0], shift])[
                    is_match
                ].tolist()

    def _blocks_match(
        self, code_points: np.ndarray, shift: np.ndarray, block: list
    ) -> np.ndarray:
        start, end, budget = block
        # Truncation is safe: a longer block is a single piece that has already matched exactly.
        length = np.minimum(end - start, _LANE_BITS)
        width = 32 if length.max() <= 32 else 64
        pattern_chars = self._points.take(
            start[:, None] + np.arange(width), mode="clip"
        )

        def get_match_mask(offset: int) -> np.ndarray:
            character = code_points.take(start + shift - budget + offset, mode="clip")
            bits = np.packbits(
                (pattern_chars == character[:, None]).ravel(), bitorder="little"
            )
            return bits.view(f"<i{width // 8}") & (1 << length) - 1

        match_masks = map(get_match_mask, range((length + 2 * budget).max()))
        return np.min(list(edit_distances(match_masks, length)), axis=0) <= budget

    def _excerpts(self, blocks: list[PatternSpan]) -> Iterator[PatternSpan]:
        if self._excerpt_chars is not None:
            starts, ends, _ = np.transpose(blocks)
            last_indices = np.searchsorted(ends, starts + self._excerpt_chars)
            for first, last in enumerate(
                last_indices[last_indices < len(blocks)].tolist()
            ):
                yield _merge_spans(blocks[first : last + 1])

    def _verify_windows(
        self,
        blocks: list[PatternSpan],
        anchors: set[tuple[int, int]],
        joined: str,
        text_bounds: tuple[int, int],
    ) -> tuple[int, int, int] | None:
        """Return the closest match among all sliding windows of the pattern, if any."""
        if self._excerpt_chars is None:
            return None
        size = self._excerpt_chars
        budget = self._window_budget
        pattern_start = blocks[0].start
        pattern_end = blocks[-1].end

        # At least half of a window lies on one side of its anchor. Use this to prune false positives.
        def matches_half_window(anchor: tuple[int, int]) -> bool:
            pos, half_size = anchor[0], (size + 1) // 2
            halves = [
                PatternSpan(start, start + half_size, budget)
                for start in (pos + 1 - half_size, pos)
            ]
            in_bounds = [
                half
                for half in halves
                if pattern_start <= half.start and half.end <= pattern_end
            ]
            return self._verify(in_bounds, {anchor}, joined, text_bounds) is not None

        if not (anchors := set(filter(matches_half_window, anchors))):
            return None
        windows = (
            PatternSpan(start, start + size, budget)
            for start in range(pattern_start, pattern_end - size + 1)
        )
        return self._verify(windows, anchors, joined, text_bounds)

    def _verify(
        self,
        spans: Iterable[PatternSpan],
        anchors: set[tuple[int, int]],
        joined: str,
        text_bounds: tuple[int, int],
    ) -> tuple[int, int, int] | None:
        """Search around each span's anchors and return the best `(distance, start, end)`, if any."""
        matches = []
        for start, end, budget in spans:
            pattern = self._joined[start:end]
            shifts = sorted(
                {shift for block_start, shift in anchors if start <= block_start < end}
            )
            for low, high in _merge_windows(
                (start + shift - budget, end + shift + budget) for shift in shifts
            ):
                low = max(low, text_bounds[0])
                high = min(high, text_bounds[1])
                distance, end_offset = find_best_match(pattern, joined[low:high])
                if distance <= budget:
                    _, match_length = find_best_match(
                        pattern[::-1], joined[low : low + end_offset][::-1]
                    )
                    matches.append(
                        (distance, low + end_offset - match_length, low + end_offset)
                    )
        return min(matches, default=None)


def _edit_budget(length: int, error_rate: float) -> int:
    return int(length * error_rate + 1e-9)


def _split_pattern(start: int, end: int, error_rate: float) -> list[list[int]]:
    """Return a pattern's piece boundaries, grouped by block. An empty pattern has no blocks."""
    length = end - start
    if length <= 0:
        return []
    num_pieces = _edit_budget(length, error_rate) + 1
    cuts = [start + length * i // num_pieces for i in range(num_pieces + 1)]
    block_size = (
        2 if num_pieces > 1 and 3 * (length // num_pieces + 1) <= _LANE_BITS else 1
    )
    block_bounds = [*range(0, num_pieces - block_size + 1, block_size), num_pieces]
    return [cuts[first : last + 1] for first, last in pairwise(block_bounds)]


def _split_pattern_for_windows(
    start: int, end: int, error_rate: float, window_size: int | None
) -> list[list[int]]:
    """Split a pattern into overlapping blocks so every window has more pieces than allowed edits."""
    if not window_size or end - start <= window_size:
        return []
    block_size = min(2, window_size)
    num_pieces = (_edit_budget(window_size, error_rate) // block_size + 1) * block_size
    cuts = [
        *range(
            start,
            end + 1,
            min((window_size + 1) // (num_pieces + 1), _LANE_BITS // block_size),
        )
    ]
    return [
        cuts[first : first + block_size + 1] for first in range(len(cuts) - block_size)
    ]


def _block_span(cuts: list[int]) -> PatternSpan:
    return PatternSpan(cuts[0], cuts[-1], len(cuts) - 2)


def _merge_spans(blocks: list[PatternSpan]) -> PatternSpan:
    num_pieces = sum(block.budget + 1 for block in blocks)
    return PatternSpan(blocks[0].start, blocks[-1].end, num_pieces - 1)


def _merge_windows(windows: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping windows, which must be of equal size and in ascending order."""
    merged = []
    for low, high in windows:
        if merged and low <= merged[-1][1]:
            merged[-1][1] = high
        else:
            merged.append([low, high])
    return merged
