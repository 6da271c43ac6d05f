"""Normalise texts to lower-case words, stored as arrays of Unicode code points."""

import sys
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import regex

from cartilha.llm.batches import sizes_to_offsets
from cartilha.llm.expressions import WORD_PATTERN

SPACE = ord(" ")


def to_code_points(text: str) -> np.ndarray:
    """Convert `text` to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def from_code_points(code_points: np.ndarray) -> str:
    """Convert code points to a string; the inverse of `to_code_points`."""
    return (
        code_points.astype("<u4", copy=False)
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )


def code_point_mask(pattern: str) -> np.ndarray:
    """Return a boolean mask of the Unicode code points in the character class `pattern`."""
    mask = np.zeros(sys.maxunicode + 1, bool)
    for match in regex.finditer(pattern, from_code_points(np.arange(len(mask)))):
        mask[match.start() : match.end()] = True
    return mask


@cache
def _case_folding_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype="<u4")
    for code_point in np.flatnonzero(code_point_mask(r"[\p{Lu}\p{Lt}]+")).tolist():
        table[code_point] = ord(chr(code_point).lower()[0])
    table[~code_point_mask(WORD_PATTERN)] = SPACE
    return table


class NormalisedTexts(NamedTuple):
    """A batch of texts normalised to lower-case words, each followed by one space."""

    points: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray
    original_bounds: np.ndarray

    def texts(self) -> list[str]:
        """Return each normalised text as a string of space-separated words."""
        joined = from_code_points(self.points)
        return [joined[start:end][:-1] for start, end in pairwise(self.bounds.tolist())]

    def original_offset(self, text_index: int, position: int) -> int:
        """Map `position` in `points` to its offset in the original text at `text_index`."""
        return int(self.origins[position] - self.original_bounds[text_index])


def fold(texts: list[str]) -> NormalisedTexts:
    """Lower-case `texts` and collapse punctuation and whitespace into single spaces."""
    code_points = _case_folding_table()[to_code_points(" ".join([*texts, ""]))]
    in_word = code_points != SPACE
    original_offsets = np.flatnonzero(in_word | np.roll(in_word, 1))
    original_bounds = sizes_to_offsets([len(text) + 1 for text in texts])
    bounds = np.searchsorted(original_offsets, original_bounds)
    return NormalisedTexts(
        code_points[original_offsets], bounds, original_offsets, original_bounds
    )
