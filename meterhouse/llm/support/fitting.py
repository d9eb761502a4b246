"""Utilities for fitting small models on a bounded sample of labelled documents."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

LBFGS_HISTORY_SIZE = 10


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` of at most ``max_documents`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` columns. Sampling is by id hash, so it is deterministic.
    Labels other than 0 and 1, and ids with conflicting labels, are dropped. Rows with the same id
    are deduplicated by taking the maximum text.
    """
    valid_labels = labels.select("doc_id", col("label").try_cast("int")).filter(
        "label IN (0, 1)"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    matched_labels = consistent_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return sample.groupBy("doc_id", col("label").cast("int").alias("label")).agg(
        F.max("text").alias("text")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimise(
    objective: Objective, x0: np.ndarray, max_iterations: int = 100
) -> np.ndarray:
    """Minimise ``objective`` with L-BFGS. ``objective`` returns the loss and its gradient."""
    x, (loss, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_inverse_hessian_times(gradient, history)
        for _ in range(40):
            new_loss, new_gradient = objective(x + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            return x
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        improvement = loss - new_loss
        x = x + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= 1e-6 * max(abs(loss), 1):
            break
    return x


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append((step @ result) / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        result += step * (alpha - (grad_delta @ result) / (step @ grad_delta))
    return result
