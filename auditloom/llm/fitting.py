"""Utilities for fitting small models on bounded-size samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def bounded_sample(df: DataFrame, size: int, row_count: int) -> DataFrame:
    """Sample at most `size` distinct rows out of `row_count` by content hash, independent of partitioning."""
    sample_key = pmod(xxhash64(*df.columns), lit(2**52)) / 2**52
    return (
        df.filter(sample_key < 1.5 * size / max(row_count, 1))
        .distinct()
        .orderBy(sample_key)
        .limit(size)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    objective: Objective, x0: np.ndarray, max_steps: int = 100, tolerance: float = 1e-5
) -> np.ndarray:
    """Minimize a smooth convex `objective` with L-BFGS. The objective must return its value and gradient."""
    x, history = x0, deque(maxlen=6)
    value, gradient = objective(x)
    for _ in range(max_steps):
        step = -_solve_curvature(gradient, history)
        while (trial := objective(x + step))[0] > value + 1e-4 * (
            gradient @ step
        ) and np.abs(step).max() > 1e-12:
            step /= 2
        x = x + step
        improvement = value - trial[0]
        grad_diff = trial[1] - gradient
        value, gradient = trial
        if improvement <= tolerance * max(abs(value), 1) or step @ grad_diff <= 0:
            break
        history.append((step, grad_diff))
    return x


def _solve_curvature(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from recent steps and gradient differences."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, sample_weight=1.0
) -> np.ndarray:
    """Fit logistic regression weights, L2-regularized towards `prior`. With no rows, the weights equal `prior`."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        delta = weights - prior
        loss = np.sum(sample_weight * (np.logaddexp(0, logits) - labels * logits))
        return (
            loss + delta @ delta / 2,
            (sample_weight * (sigmoid(logits) - labels)) @ features + delta,
        )

    return minimize(objective, np.array(prior, float), tolerance=1e-9)
