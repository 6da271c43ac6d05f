"""A binary linear-chain conditional random field (CRF), vectorised over many sequences.

Sequences are concatenated and delimited by `offsets`. With two labels, each forward-backward
message is a single log-odds value, so one array operation advances all sequences by one position.
"""

from typing import NamedTuple, Self

import numpy as np

from cartilha.llm.training import minimise, sigmoid


class Posterior(NamedTuple):
    """Per-position marginals of label 1, expected transition counts and log partition function."""

    marginals: np.ndarray
    transitions: np.ndarray
    log_partition: float


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> Posterior:
    """Run exact inference with the forward-backward algorithm.

    `emissions` scores label 1 at each position; `transitions[a, b]` scores label `b` following `a`.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    starts = offsets[:-1][longest_first]
    negated_lengths = -lengths[longest_first]
    active_counts = np.searchsorted(
        negated_lengths, -np.arange(1, lengths.max(initial=0))
    )
    steps = [
        starts[:count] + position
        for position, count in enumerate(active_counts.tolist(), 1)
    ]

    forward = emissions.copy()
    backward = emissions.copy()
    for indices in steps:
        forward[indices] += _message(forward[indices - 1], transitions)
    for indices in reversed(steps):
        backward[indices - 1] += _message(backward[indices], transitions.T)

    non_starts = non_start_positions(offsets)
    labels = np.arange(2)
    log_alpha = np.outer(forward[non_starts - 1], labels)
    log_beta = np.outer(backward[non_starts], labels)
    pair_scores = (log_alpha[:, :, None] + transitions + log_beta[:, None, :]).reshape(
        -1, 4
    )
    expected = np.exp(
        pair_scores - np.logaddexp.reduce(pair_scores, axis=1, keepdims=True)
    ).sum(axis=0)
    # Per-step increments of the forward log score for label 0.
    log_increments = np.logaddexp(
        transitions[0, 0], forward[non_starts - 1] + transitions[1, 0]
    )
    final_terms = np.logaddexp(0, forward[offsets[1:][lengths > 0] - 1])
    marginals = sigmoid(forward + backward - emissions)
    return Posterior(
        marginals, expected.reshape(2, 2), log_increments.sum() + final_terms.sum()
    )


def non_start_positions(offsets: np.ndarray) -> np.ndarray:
    """Return all positions except the first of each sequence."""
    has_predecessor = np.ones(offsets[-1] + 1, bool)
    has_predecessor[offsets] = False
    return np.flatnonzero(has_predecessor)


def _message(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    label_scores = np.logaddexp(transitions[0], log_odds[:, None] + transitions[1])
    return label_scores[:, 1] - label_scores[:, 0]


class ChainModel(NamedTuple):
    """CRF parameters: feature weights and a 2x2 matrix of transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        penalty: float,
    ) -> Self:
        """Fit by maximising the conditional log-likelihood of `labels` with an L2 `penalty`."""
        non_starts = non_start_positions(offsets)
        transition_counts = np.bincount(
            2 * labels[non_starts - 1] + labels[non_starts], minlength=4
        )
        observed = np.concatenate([labels @ features, transition_counts])

        def build_model(parameters: np.ndarray) -> Self:
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            posterior = build_model(parameters).infer(features, offsets)
            expected = np.concatenate(
                [posterior.marginals @ features, posterior.transitions.ravel()]
            )
            loss = posterior.log_partition + parameters @ (
                penalty / 2 * parameters - observed
            )
            return loss, expected - observed + penalty * parameters

        return build_model(minimise(objective, len(observed)))

    def infer(self, features: np.ndarray, offsets: np.ndarray) -> Posterior:
        """Compute the posterior for sequences with one row of `features` per position."""
        return forward_backward(features @ self.weights, self.transitions, offsets)
