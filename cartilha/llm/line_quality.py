"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

Line features are structural rather than lexical, so one model serves all languages: character
classes, word length and diversity, and how the line begins and ends. The CRF also uses the features
of the previous and next lines, and learns the transitions between labels.
"""

import zlib
from functools import cache
from itertools import pairwise
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartilha.llm.batches import sizes_to_offsets, offsets_to_segment_ids, make_text_udf
from cartilha.llm.crf import ChainModel, non_start_positions
from cartilha.llm.training import sample_texts, resolve_labels
from cartilha.llm.words import to_code_points, code_point_mask

SAMPLE_DOCUMENTS, SAMPLE_LINES = 5000, 50

# Lowercase letters, uppercase letters, digits, whitespace, periods and commas, and exclamation and
# question marks. Everything else is a symbol.
_CHARACTER_KINDS = (
    r"[\p{L}\p{M}]+",
    r"\p{Lu}+",
    r"\p{N}+",
    r"\s+",
    r"[.,;:。，、]+",
    r"[!?]+",
)
_SENTENCE_ENDS = tuple(".!?。\"'”»)")
_WORD_FEATURE_COUNT = 9
_FEATURE_COUNT = _WORD_FEATURE_COUNT + len(_CHARACTER_KINDS) + 1
# Features range from about 0 to 1. Scaling down neighbour features regularizes them more strongly.
_NEIGHBOUR_SCALE = 0.3
_L2_PENALTY = 0.03


class LineFeatures(NamedTuple):
    """The non-blank lines of a batch of texts and their features. `bounds` holds each text's offsets."""

    contents: list[str]
    bounds: np.ndarray
    features: np.ndarray


def extract_line_features(texts: list[str]) -> LineFeatures:
    """Split `texts` on line feeds and compute the features of every non-blank line."""
    lines_by_doc = [
        [line for line in text.split("\n") if line.strip()] for text in texts
    ]
    lines = [line for doc_lines in lines_by_doc for line in doc_lines]
    lengths = np.array([len(line) for line in lines], np.int64)
    kind_count = len(_CHARACTER_KINDS) + 1
    bin_ids = (
        offsets_to_segment_ids(sizes_to_offsets(lengths)) * kind_count
        + _character_kind_table()[to_code_points("".join(lines))]
    )
    char_counts = np.bincount(bin_ids, minlength=len(lines) * kind_count).reshape(
        -1, kind_count
    )
    word_features = np.array([_word_features(line) for line in lines]).reshape(
        -1, _WORD_FEATURE_COUNT
    )
    features = np.hstack([np.sqrt(char_counts / lengths[:, None]), word_features])
    return LineFeatures(lines, sizes_to_offsets([*map(len, lines_by_doc)]), features)


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_lines: int = SAMPLE_LINES,
) -> ChainModel:
    """Fit the CRF on documents whose `label` is 1 for good and 0 for bad.

    The training sample is limited to `sample_lines` consecutive lines, at a pseudo-random offset,
    from each of `sample_documents` documents. A line inherits its document's label, except that a
    line found in any good document is always labelled good. Null and conflicting labels are
    ignored. With no labels, every line is equally likely to be good or bad.
    """

    def extract_excerpts(texts: list[str]) -> list[tuple[list[int], bytes]]:
        lines, excerpts = extract_line_features(texts), []
        for text, (start, end) in zip(
            texts, pairwise(lines.bounds.tolist()), strict=True
        ):
            start += zlib.crc32(text.encode()) % (
                max(end - start - sample_lines, 0) + 1
            )
            span = slice(start, min(end, start + sample_lines))
            digests = [zlib.crc32(line.encode()) for line in lines.contents[span]]
            excerpts.append((digests, lines.features[span].tobytes()))
        return excerpts

    excerpt_udf = make_text_udf(
        documents.sparkSession,
        extract_excerpts,
        "digests array<bigint>, features binary",
    )
    sample = sample_texts(documents, resolve_labels(labels), sample_documents)
    sample = sample.select("doc_id", "label", excerpt_udf("text").alias("lines"))
    rows = sorted(sample.select("doc_id", "label", "lines.*").collect())

    good_digests = {digest for row in rows if row.label for digest in row.digests}
    line_labels = np.array(
        [digest in good_digests for row in rows for digest in row.digests], int
    )
    offsets = sizes_to_offsets([len(row.digests) for row in rows])
    features = np.frombuffer(b"".join(row.features for row in rows)).reshape(
        -1, _FEATURE_COUNT
    )
    return ChainModel.fit(
        _with_neighbour_features(features, offsets), line_labels, offsets, _L2_PENALTY
    )


def score_quality(documents: DataFrame, model: ChainModel) -> DataFrame:
    """Return `doc_id`, `score` and `line_scores` for every row, including duplicates.

    A line's score is its marginal probability of being good; blank lines are skipped. The document
    score is their length-weighted mean, or 0 for null, empty or blank text. No shuffle is needed.
    """

    def score_batch(texts: list[str]) -> pa.Array:
        lines = extract_line_features(texts)
        marginals = model.infer(
            _with_neighbour_features(lines.features, lines.bounds), lines.bounds
        ).marginals
        doc_indices = offsets_to_segment_ids(lines.bounds)
        lengths = np.array([*map(len, lines.contents)], float)
        doc_lengths = np.maximum(np.bincount(doc_indices, lengths, len(texts)), 1)
        doc_scores = (
            np.bincount(doc_indices, lengths * marginals, len(texts)) / doc_lengths
        )
        line_scores = pa.ListArray.from_arrays(lines.bounds, marginals)
        return pa.StructArray.from_arrays(
            [doc_scores, line_scores], ["score", "line_scores"]
        )

    score_udf = make_text_udf(
        documents.sparkSession, score_batch, "score double, line_scores array<double>"
    )
    return documents.select("doc_id", score_udf("text").alias("it")).select(
        "doc_id", "it.*"
    )


@cache
def _character_kind_table() -> np.ndarray:
    masks = [code_point_mask(pattern) for pattern in reversed(_CHARACTER_KINDS)]
    return np.select(masks, np.arange(len(masks), 0, -1, dtype=np.uint8), np.uint8(0))


def _word_features(line: str) -> tuple[float, ...]:
    words = line.split()
    word_count = len(words)
    bigram_count = max(len(words) - 1, 1)
    return (
        min(word_count, 100) / 100,
        1 / word_count,
        min(len(line) / word_count, 20) / 10,
        1 - len(set(words)) / word_count,
        ((word_count - 1 - len(set(pairwise(words)))) / bigram_count) ** 0.5,
        (sum(map(eq, words, words[1:])) / bigram_count) ** 0.5,
        sum(map(str.isalpha, words)) / word_count,
        words[0][0].isupper(),
        words[-1].endswith(_SENTENCE_ENDS),
    )


def _with_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate each line's features and bias term with those of both neighbours, or zeros if absent."""
    features = np.column_stack([features, np.ones(len(features))])
    previous = np.zeros_like(features)
    following = np.zeros_like(features)
    non_starts = non_start_positions(offsets)
    previous[non_starts], following[non_starts - 1] = (
        features[non_starts - 1],
        features[non_starts],
    )
    return np.hstack(
        [features, _NEIGHBOUR_SCALE * previous, _NEIGHBOUR_SCALE * following]
    )
