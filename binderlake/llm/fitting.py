"""Optimization helpers for fitting small models on a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize(
    loss_fn: Objective, num_weights: int, penalty: float, steps: int = 100
) -> np.ndarray:
    """Fit weights by L-BFGS with an L2 term of ``penalty / 2 * ||w||^2``. ``loss_fn`` returns ``(loss, gradient)``."""

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        loss, loss_gradient = loss_fn(point)
        return loss + penalty / 2 * point @ point, loss_gradient + penalty * point

    weights = np.zeros(num_weights)
    history = deque(maxlen=20)
    loss, gradient = objective(weights)
    for _ in range(steps):
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(weights + step))[
            0
        ] > loss + 1e-4 * step @ gradient and abs(step).max() > 1e-9:
            step /= 2
        grad_delta = trial[1] - gradient
        if step @ grad_delta > 1e-12:
            history.append((step, grad_delta))
        improvement, weights, (loss, gradient) = loss - trial[0], weights + step, trial
        if improvement <= 1e-7 * abs(loss):
            break
    return weights


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
