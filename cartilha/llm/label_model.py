"""A generative label model that estimates the probability of a latent label from noisy votes.

Each voter (labelling function) either fires or abstains. Within each class, the voters form a
dependence tree (Chow and Liu, 1968) to avoid double-counting correlated votes. Expectation
maximisation (EM) learns the class balance, the trees and their conditional probability tables from
counts of vote patterns.
"""

from typing import NamedTuple, Self

import numpy as np

from cartilha.llm.training import sigmoid

# Prior class balance, prior firing rates (negative, positive), and their document pseudo-count.
_PRIOR_BALANCE = 0.1
_PRIOR_FIRING = (0.001, 0.1)
_PRIOR_WEIGHT = 2.0
# Ignore weaker correlations: modelling them lets one class absorb some examples of the other.
_MIN_CORRELATION = 0.25
_ANCHOR_WEIGHT = 20
_QUORUMS = (2, 3)
_MOST_ITERATIONS, _TOLERANCE = 100, 1e-6


class VoterTree(NamedTuple):
    """A Chow-Liu tree over the voters for one class.

    The root is stored as its own parent, but its firing probability is unconditional.
    """

    firing: np.ndarray
    correlations: np.ndarray
    parents: np.ndarray
    given_parent: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        weights: np.ndarray,
        prior_firing: float,
        apart: np.ndarray | bool,
    ) -> Self:
        """Fit a tree to weighted vote patterns, treating pairs flagged in `apart` as independent."""
        states = np.stack([1 - votes, votes])
        prior = np.array([1 - prior_firing, prior_firing])
        counts = np.einsum(
            "api,bpj->ijab", states * weights[:, None], states, optimize=True
        )
        joint = (counts + _PRIOR_WEIGHT * np.outer(prior, prior)) / (
            weights.sum() + _PRIOR_WEIGHT
        )
        firing_rates = joint[:, 0, 1].sum(axis=1)
        marginals = np.column_stack([1 - firing_rates, firing_rates])
        independent = np.einsum("ia,jb->ijab", marginals, marginals)
        voters = np.arange(len(firing_rates))
        joint[voters, voters] = independent[voters, voters]

        std = np.sqrt(firing_rates * (1 - firing_rates))
        correlations = (joint - independent)[:, :, 1, 1] / np.outer(std, std)
        is_independent = apart | (np.abs(correlations) < _MIN_CORRELATION)
        joint[is_independent] = independent[is_independent]
        parents = _maximum_spanning_tree(
            (joint * np.log(joint / independent)).sum(axis=(2, 3))
        )
        given_parent = joint[parents, voters, :, 1] / marginals[parents]
        return cls(
            firing_rates,
            correlations + np.eye(len(firing_rates)),
            parents,
            given_parent,
        )

    def log_likelihood(self, votes: np.ndarray) -> np.ndarray:
        """Return the log probability of each vote pattern."""
        firing_probs = self.given_parent[
            np.arange(len(self.parents)), votes[:, self.parents]
        ]
        return np.log(np.where(votes, firing_probs, 1 - firing_probs)).sum(axis=1)


class LabelModel(NamedTuple):
    """The positive class prior and the voter trees for the negative and positive classes."""

    balance: float
    negative: VoterTree
    positive: VoterTree

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> Self:
        """Fit the model to binary vote patterns with the given `counts` and `labels` (NaN if unknown).

        Labels are optional and anchor the class identities. Labelled examples are upweighted to
        outweigh unlabelled ones (Nigam et al., 2000), so that a large corpus cannot pull the model
        towards an unrelated class split.
        """
        is_labelled = ~np.isnan(labels)
        label_weight = max(
            _ANCHOR_WEIGHT
            * counts[~is_labelled].sum()
            / max(counts[is_labelled].sum(), 1),
            1,
        )
        weights = counts * np.where(is_labelled, label_weight, 1)

        def run_em(probs: np.ndarray) -> Self:
            for _ in range(_MOST_ITERATIONS):
                model = cls._likeliest(
                    votes, weights, np.where(is_labelled, labels, probs)
                )
                prev_probs, probs = probs, model.posterior(votes)
                if np.abs(probs - prev_probs).max(initial=0) < _TOLERANCE:
                    break
            return model

        def weighted_log_likelihood(model: Self) -> float:
            negative, positive = model._log_joints(votes)
            marginal = np.logaddexp(negative, positive)
            return weights @ np.select(
                [labels == 0, labels == 1], [negative, positive], marginal
            )

        # Try several initialisations: a single EM run can mistake two correlated voters for a class.
        supervised_probs = cls._likeliest(
            votes, counts * is_labelled, np.nan_to_num(labels)
        ).posterior(votes)
        initial_probs = [
            supervised_probs,
            *[votes.sum(axis=1) >= min_votes for min_votes in _QUORUMS],
        ]
        return max(map(run_em, initial_probs), key=weighted_log_likelihood)

    @property
    def accuracies(self) -> np.ndarray:
        """Each voter's estimated precision: the probability of a positive label when it fires."""
        true_positives = self.balance * self.positive.firing
        return true_positives / (
            true_positives + (1 - self.balance) * self.negative.firing
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each vote pattern."""
        negative, positive = self._log_joints(votes)
        return sigmoid(positive - negative)

    def _log_joints(self, votes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.log(1 - self.balance) + self.negative.log_likelihood(votes),
            np.log(self.balance) + self.positive.log_likelihood(votes),
        )

    @classmethod
    def _likeliest(
        cls, votes: np.ndarray, weights: np.ndarray, probs: np.ndarray
    ) -> Self:
        positive_weight = weights @ probs + _PRIOR_WEIGHT * _PRIOR_BALANCE
        positive = VoterTree.fit(votes, weights * probs, _PRIOR_FIRING[1], apart=False)
        # Redundant voters are correlated in both classes. Other agreement is evidence for the label.
        is_independent = positive.correlations < _MIN_CORRELATION
        negative = VoterTree.fit(
            votes, weights * (1 - probs), _PRIOR_FIRING[0], is_independent
        )
        return cls(
            positive_weight / (weights.sum() + _PRIOR_WEIGHT), negative, positive
        )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0 (Prim's algorithm)."""
    parents = np.zeros(len(weights), int)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(np.outer(visited, ~visited), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = parent, True
    return parents
