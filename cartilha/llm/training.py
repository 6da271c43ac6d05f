"""Shared classifier training utilities: bounded document sampling and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm.expressions import text_or_empty

_LBFGS_HISTORY_SIZE = 12
_TOLERANCE = 1e-7


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflowing on extreme values."""
    return np.exp(-np.logaddexp(0, -log_odds))


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one binary `label` per `doc_id`, dropping nulls and conflicting labels."""
    valid = labels.select("doc_id", F.col("label").cast("int"))
    valid = valid.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    label_ranges = valid.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("most")
    )
    return label_ranges.filter("label = most").drop("most")


def sample_texts(documents: DataFrame, ids: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` rows of `ids` by hash and join one `text` to each `doc_id`.

    Sampling before the join bounds the broadcast size and avoids shuffling unsampled text. If an
    id has several texts, the lexicographically smallest is kept.
    """
    sampled_ids = F.broadcast(
        ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        sampled_ids, "doc_id"
    )
    return texts.groupBy(*ids.columns).agg(F.min("text").alias("text"))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    max_iter: int = 200,
) -> np.ndarray:
    """Minimise a smooth convex `objective` with L-BFGS. It must return its value and gradient."""
    params = np.zeros(num_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        step = -_newton_step(gradient, history)
        new_loss, new_gradient = objective(params + step)
        while (
            new_loss > loss + 1e-4 * (step @ gradient)
            and np.abs(step).max() > _TOLERANCE
        ):
            step = step / 2
            new_loss, new_gradient = objective(params + step)
        if loss - new_loss <= _TOLERANCE * max(abs(loss), 1):
            break
        history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    step, alphas = gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ step / (param_delta @ grad_delta))
        step = step - alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        step = (
            step
            + (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
        )
    return step
