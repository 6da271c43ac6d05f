"""Tests for the label model on simulated votes and the toxicity classifier on synthetic text."""

import random
from itertools import combinations

import numpy as np
import pytest

from cartilha.llm.label_model import LabelModel
from cartilha.llm.toxicity import fit_toxicity_model, score_toxicity
from cartilha.llm.toxicity_voters import DEFAULT_VOTERS, extract_terms
from tests.llm import corpus


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(50_000) < 0.2
    vote_probs = np.where(
        y_true[:, None], [0.7, 0.6, 0.5, 0.6, 0.5], [0.02, 0.05, 0.01, 0.03, 0.2]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    correlated_votes = votes[:, 4] ^ (rng.random(len(votes)) < 0.02)
    votes = np.column_stack([votes, correlated_votes]).astype(np.int8)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert model.balance == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        votes[y_true].sum(axis=0) / votes.sum(axis=0), abs=0.02
    )
    assert (
        model.negative.correlations[4, 5]
        > 0.9
        > 0.05
        > abs(model.negative.correlations[0, 1])
    )
    [correlated_posterior] = model.posterior(np.array([[0, 0, 0, 0, 1, 1]]))
    assert correlated_posterior == pytest.approx(
        y_true[(votes == [0, 0, 0, 0, 1, 1]).all(axis=1)].mean(), abs=0.01
    )


def test_label_model_predicts_positive_when_unrelated_voters_agree():
    pairs = [
        [voter in pair for voter in range(4)] for pair in combinations(range(4), 2)
    ]
    patterns = np.array([*pairs, [False] * 4], np.int8)
    model = LabelModel.fit(
        patterns, np.array([8, 12, 10, 9, 11, 10, 240]), np.full(7, np.nan)
    )
    assert model.posterior(patterns) == pytest.approx([1] * 6 + [0], abs=0.02)


def test_terms_are_stems_and_voters_match_whole_words():
    stems = {"foo", "fool", "fool$", "fools", "fools$", "ah$"}
    assert extract_terms(["Fool, ah FOOLS!", ""]) == [stems | {"foo+", "fool+"}, set()]
    assert extract_terms(["Fool, ah FOOLS!"], among={"fool+", "fools+", "ah$"}) == [
        {"fool+", "ah$"}
    ]
    votes = DEFAULT_VOTERS.vote(["Shut up, you IDIOT!!!", "a foolproof plan"])
    matched_voters = [
        [name for name, vote in zip(DEFAULT_VOTERS.names, row, strict=True) if vote]
        for row in votes
    ]
    assert matched_voters == [
        ["stupidity", "name_calling", "dismissal", "exclaiming"],
        [],
    ]


def test_classifier_learns_term_unknown_to_voters_without_labels(spark):
    rng = random.Random(1)
    insults = ["idiot", "loser", "scum", "jerk"]
    texts = [
        corpus.random_prose(rng, 2)
        + ("" if i % 5 else f" {' '.join(rng.sample(insults, 2))} xyzzy")
        for i in range(300)
    ]
    null_labels_df = corpus.make_dataframe(
        spark, "doc_id bigint, label bigint", [(None, 1), (1, None)]
    )
    training_df = corpus.make_dirty_documents(
        spark, [*enumerate(texts), (None, None), (1, texts[1])]
    )
    model = fit_toxicity_model(training_df, null_labels_df)
    assert model.score(["what a xyzzy"])[0] > 0.3

    toxic = [
        (1, corpus.random_sentence(rng, 100_000) + " Idiot, xyzzy scum"),
        (1, texts[0]),
        (1, texts[0]),
    ]
    non_toxic = [
        (None, text) for text in (corpus.random_prose(rng), *corpus.EDGE_CASE_TEXTS)
    ]
    scores = score_toxicity(
        corpus.make_dirty_documents(spark, toxic + non_toxic), model
    ).collect()
    assert [round(row.score, 1) for row in scores] == [1] * len(toxic) + [0] * len(
        non_toxic
    )


@pytest.mark.parametrize("changed_words", [0, 2])
def test_classifier_generalizes_despite_many_duplicates_of_long_toxic_text(
    spark, changed_words
):
    # The long toxic text, its duplicates and the other toxic documents are synthetic.
    rng = random.Random(2)
    insults = ["idiot", "loser", "scum", "jerk"]
    long_text = corpus.random_sentence(rng, 1000)

    def make_toxic_text():
        return f"{corpus.random_prose(rng, 2)} {' '.join(rng.sample(insults, 2))}"

    duplicates = [
        corpus.replace_words(rng, long_text, changed_words) for _ in range(100)
    ]
    toxic = [f"{text} vile moron" for text in duplicates] + [
        make_toxic_text() for _ in range(50)
    ]
    texts = toxic + [corpus.random_prose(rng, 2) for _ in range(150)]
    labels = [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))]
    model = fit_toxicity_model(
        corpus.make_documents(spark, texts),
        corpus.make_dataframe(spark, "doc_id bigint, label bigint", labels),
    )
    assert min(model.score([toxic[0], *[make_toxic_text() for _ in range(20)]])) > 0.7
    assert max(model.score([corpus.random_prose(rng, 2) for _ in range(20)])) < 0.3
