"""Tests for the conditional random field (CRF) and line quality scoring."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from cartilha.llm.crf import ChainModel, forward_backward
from cartilha.llm.line_quality import fit_line_model, score_quality
from tests.llm import corpus

LABEL_SCHEMA = "doc_id bigint, label bigint"


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 0, 1, 7, 7, 10, 10])
    transitions = rng.normal(size=(2, 2))
    emissions = rng.normal(size=10) * 2
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0
    for start, end in pairwise(bounds):
        paths = np.array(list(product((0, 1), repeat=end - start)), int)
        label_pairs = paths[:, :-1], paths[:, 1:]
        weights = np.exp(
            paths @ emissions[start:end] + transitions[label_pairs].sum(axis=1)
        )
        probabilities = weights / weights.sum()
        marginals.extend(probabilities @ paths)
        np.add.at(transition_counts, label_pairs, probabilities[:, None])
        log_partition += np.log(weights.sum())
    posterior = forward_backward(emissions, transitions, bounds)
    assert posterior.marginals == pytest.approx(marginals)
    assert posterior.transitions == pytest.approx(transition_counts)
    assert posterior.log_partition == pytest.approx(log_partition)


def test_crf_outperforms_per_position_baseline():
    rng = np.random.default_rng(1)
    labels = np.cumsum(rng.random(4000) < 0.05) % 2
    features = np.column_stack([labels + rng.normal(size=4000) * 0.8, np.ones(4000)])
    bounds = np.arange(0, 2001, 20)
    model = ChainModel.fit(features[:2000], labels[:2000], bounds, penalty=0.1)
    crf_correct = (model.infer(features[2000:], bounds).marginals > 0.5) == labels[
        2000:
    ]
    baseline_correct = (features[2000:, 0] > 0.5) == labels[2000:]
    assert crf_correct.mean() > 0.88 > 0.78 > baseline_correct.mean()


def test_document_score_is_fraction_of_high_quality_characters(spark):
    rng = random.Random(2)
    footer = corpus.random_sentence(rng)

    def random_junk(n_lines):
        return "\n".join(
            " | ".join(corpus.random_words(rng, rng.randint(5, 20)))
            for _ in range(n_lines)
        )

    texts = [
        f"{corpus.random_prose(rng) if i % 3 else random_junk(4)}\n{footer}"
        for i in range(90)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)] + [
        (1, 0),
        (None, 1),
        (2, None),
    ]
    model = fit_line_model(
        corpus.make_documents(spark, texts),
        corpus.make_dataframe(spark, LABEL_SCHEMA, labels),
        60,
        4,
    )

    good = corpus.random_prose(rng, 3)
    bad = random_junk(2)
    rows = [
        (1, f"{good}\n\n{bad}"),
        (2, corpus.random_prose(rng, 5000)),
        (3, bad),
        (3, bad),
    ]
    rows += [(None, text) for text in corpus.EDGE_CASE_TEXTS]
    scores_df = score_quality(corpus.make_dirty_documents(spark, rows), model)
    mixed_doc, long_doc, bad_doc, duplicate_doc, *edge_cases = scores_df.collect()
    assert [round(score) for score in mixed_doc.line_scores] == [1, 1, 1, 0, 0]
    assert mixed_doc.score == pytest.approx(len(good) / len(good + bad), abs=0.1)
    assert long_doc.score > 0.9 and len(long_doc.line_scores) == 5000
    assert bad_doc.score == pytest.approx(duplicate_doc.score) and bad_doc.score < 0.1
    assert [row.score for row in edge_cases[:3]] == [0, 0, 0] and all(
        0 <= row.score <= 1 for row in edge_cases
    )
