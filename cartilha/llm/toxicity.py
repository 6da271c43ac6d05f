"""Toxicity scoring with weak supervision (Ratner et al., 2016).

1. The supplied voters (labelling functions) are extended with lexicons mined from any labelled
   documents.
2. The voters are applied to all documents, and Spark counts each vote pattern.
3. A generative label model learns the voters' accuracies and correlations from those counts.
4. Its posteriors label a sample of the corpus, which is used to train a logistic regression on word
   stems. Only this classifier is used for scoring, and it can learn terms that no voter covers.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.batches import make_text_udf
from cartilha.llm.label_model import LabelModel
from cartilha.llm.staging import stored_steps
from cartilha.llm.toxicity_voters import (
    DEFAULT_VOTERS,
    Voters,
    are_nested,
    extract_terms,
)
from cartilha.llm.training import minimise, sample_texts, resolve_labels, sigmoid
from cartilha.sources.scratch import Scratch

# Caps the label model's input, one row per vote pattern and label, at 3 * 2^20 rows.
MAX_VOTERS = 20
_MINED_LEXICONS = 8
_LEXICON_PRECISION, _FEATURE_PRECISION = 0.85, 0.5
# Minimum log-likelihood ratio for a term's association with toxicity to be significant.
_MIN_EVIDENCE = 8.0
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class SampleLimits:
    """Maximum sample sizes for lexicon mining and classifier training."""

    labelled_documents: int = 8_000
    training_documents: int = 10_000


class ToxicityModel(NamedTuple):
    """A linear classifier, with the voters and label model used to train it."""

    weights: dict[str, float]
    bias: float
    voters: Voters
    label_model: LabelModel

    def score(self, texts: list[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        term_sets = extract_terms(texts, among=set(self.weights))
        weight_sums = [sum(map(self.weights.get, sorted(terms))) for terms in term_sets]
        return sigmoid(self.bias + np.array(weight_sums))


class _Evidence(NamedTuple):
    """A sample's targets and an inverted index of significant terms to rows, strongest first."""

    targets: np.ndarray
    holders: dict[str, np.ndarray]


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    voters: Voters = DEFAULT_VOTERS,
    limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Train on all `documents`. `labels` gives a `label` (1 = toxic) for some or none of them.

    A known label overrides the document's posterior. Null and conflicting labels are ignored.
    Duplicate rows each contribute votes, but identical texts form a single training example.
    """
    if len(voters.names) + _MINED_LEXICONS > MAX_VOTERS or not voters.names:
        raise ValueError(f"give between 1 and {MAX_VOTERS - _MINED_LEXICONS} voters")
    spark = documents.sparkSession
    with stored_steps(spark) as scratch:
        labels = scratch.keep(resolve_labels(labels))
        terms_udf = make_text_udf(
            spark, lambda texts: [*map(list, extract_terms(texts))], "array<string>"
        )
        labelled = _distinct_sample(documents, labels, limits.labelled_documents)
        # Count each text once so that duplicates cannot promote benign words into the lexicons.
        labelled = labelled.select(
            "doc_id", terms_udf("text"), "label", F.lit(1).alias("copies")
        )
        mined_lexicons = _mine_lexicons(
            _collect_term_evidence(scratch, labelled, _LEXICON_PRECISION)
        )
        voters = Voters({**voters.lexicons, **mined_lexicons}, voters.patterns)
        label_model = _fit_label_model(documents, labels, voters)

        def assign_weak_labels(texts: list[str]) -> list[tuple[list[str], float]]:
            posteriors = label_model.posterior(voters.vote(texts))
            return list(zip(map(list, extract_terms(texts)), posteriors, strict=True))

        weak_label_udf = make_text_udf(
            spark, assign_weak_labels, "terms array<string>, posterior double"
        )
        doc_labels = (
            documents.select("doc_id").distinct().join(labels, "doc_id", "left")
        )
        sample = _distinct_sample(documents, doc_labels, limits.training_documents)
        sample = sample.withColumn("it", weak_label_udf("text"))
        sample = sample.select(
            "doc_id", "it.terms", F.coalesce("label", "it.posterior"), "copies"
        )
        evidence = _collect_term_evidence(scratch, sample, _FEATURE_PRECISION)
    return ToxicityModel(*_fit_logistic(evidence), voters, label_model)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` in [0, 1] per row, including duplicates, with no shuffle.

    Terms are binary features, so abuse is not diluted in a long text. A null or empty text gets
    the same score as any text with no significant terms.
    """
    score_udf = make_text_udf(documents.sparkSession, model.score, "double")
    return documents.select("doc_id", score_udf("text").alias("score"))


def _distinct_sample(
    documents: DataFrame, doc_labels: DataFrame, sample_size: int
) -> DataFrame:
    """Deduplicate `sample_texts` by text, keeping the number of `copies` and their mean label."""
    grouped_by_text = sample_texts(documents, doc_labels, sample_size).groupBy("text")
    return grouped_by_text.agg(
        F.min("doc_id").alias("doc_id"),
        F.avg("label").alias("label"),
        F.count("*").alias("copies"),
    )


def _fit_label_model(
    documents: DataFrame, labels: DataFrame, voters: Voters
) -> LabelModel:
    bits = np.arange(len(voters.names))
    pattern_udf = make_text_udf(
        documents.sparkSession, lambda texts: voters.vote(texts) @ 2**bits, "bigint"
    )
    votes = documents.select("doc_id", pattern_udf("text").alias("pattern"))
    counts = (
        votes.join(labels, "doc_id", "left")
        .groupBy("pattern", "label")
        .count()
        .toArrow()
    )
    patterns = (counts["pattern"].to_numpy()[:, None] >> bits & 1).astype(np.int8)
    known_labels = counts["label"].to_numpy().astype(float)
    return LabelModel.fit(patterns, counts["count"].to_numpy(), known_labels)


def _collect_term_evidence(
    scratch: Scratch, sample: DataFrame, min_precision: float
) -> _Evidence:
    """Collect the terms that are significantly associated with toxicity.

    `sample` has id, terms, target and copies columns, in that order. A term can qualify with texts
    weighted by their copies, which keeps the terms of a heavily duplicated text, or with each text
    counted once, which keeps the terms that such a text would outweigh.
    """
    sample = scratch.keep(sample.toDF("doc_id", "terms", "target", "copies"))
    examples = sorted(sample.drop("terms").collect())
    targets = {row.doc_id: row.target for row in examples}

    def relative_entropy(observed: Column, expected: float) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    def log_likelihood_ratio(weight: Column, n_toxic: float, n_total: int) -> Column:
        base_rate = (n_toxic + 1) / (n_total + 2)
        toxic_rate = F.sum(weight * F.col("target")) / F.sum(weight)
        kl_divergence = relative_entropy(toxic_rate, base_rate) + relative_entropy(
            1 - toxic_rate, 1 - base_rate
        )
        return F.when(
            toxic_rate >= max(min_precision, base_rate), F.sum(weight) * kl_divergence
        )

    unweighted_llr = log_likelihood_ratio(F.lit(1), sum(targets.values()), len(targets))
    n_toxic_rows = sum(row.copies * row.target for row in examples)
    weighted_llr = log_likelihood_ratio(
        F.col("copies"), n_toxic_rows, sum(row.copies for row in examples)
    )
    doc_terms = sample.select(
        "doc_id", "target", "copies", F.explode("terms").alias("term")
    )
    significant_terms = (
        doc_terms.groupBy("term")
        .agg(F.round(F.greatest(unweighted_llr, weighted_llr), 6).alias("evidence"))
        .filter(f"evidence >= {_MIN_EVIDENCE}")
    )
    postings = doc_terms.join(F.broadcast(significant_terms), "term").groupBy(
        "term", "evidence"
    )
    postings = postings.agg(F.collect_list("doc_id").alias("holders")).toArrow()
    postings = postings.sort_by([("evidence", "descending"), ("term", "descending")])
    doc_ids = np.array(list(targets))
    row_indices = [
        np.sort(np.searchsorted(doc_ids, term_doc_ids.as_py()))
        for term_doc_ids in postings["holders"]
    ]
    rows_by_term = dict(zip(postings["term"].to_pylist(), row_indices, strict=True))
    return _Evidence(np.array(list(targets.values())), rows_by_term)


def _mine_lexicons(evidence: _Evidence) -> dict[str, frozenset[str]]:
    """Greedily select terms that add toxic coverage and assign them to lexicons round-robin.

    The benign words in a heavily duplicated toxic text all correlate with toxicity, but are
    redundant with each other.
    """
    coverage = np.zeros(len(evidence.targets))
    selected_terms = []
    for term, rows in evidence.holders.items():
        required_votes = (
            1 if any(are_nested(term, other) for other in selected_terms) else 2
        )
        if evidence.targets[rows] @ (coverage[rows] < required_votes) >= 2:
            selected_terms.append(term)
            coverage[rows] += 1
    return {
        f"mined_{i}": frozenset(selected_terms[i::_MINED_LEXICONS])
        for i in range(min(_MINED_LEXICONS, len(selected_terms)))
    }


def _fit_logistic(evidence: _Evidence) -> tuple[dict[str, float], float]:
    """Fit term weights and a bias to the soft targets using L2-regularized cross-entropy loss."""
    targets = evidence.targets
    terms = list(evidence.holders)
    rows_by_feature = [*evidence.holders.values(), np.arange(len(targets))]
    rows = np.concatenate(rows_by_feature)
    columns = np.repeat(np.arange(len(rows_by_feature)), [*map(len, rows_by_feature)])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = np.bincount(rows, weights[columns], len(targets))
        loss = np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
        gradient = np.bincount(
            columns, (sigmoid(log_odds) - targets)[rows], len(weights)
        )
        return (
            loss + _L2_PENALTY / 2 * (weights @ weights),
            gradient + _L2_PENALTY * weights,
        )

    *weights, bias = minimise(objective, len(rows_by_feature)).tolist()
    return dict(zip(terms, weights, strict=True)), bias
