"""Shared utilities for the small classifiers: the sigmoid function and the Adam optimiser."""

from collections.abc import Callable, Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def optimize_adam(
    weights: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
    after_step: Callable[[], None] = lambda: None,
) -> None:
    """Update `weights` in place with Adam (Kingma and Ba, 2015) and linear learning rate decay."""
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weight, m, v, grad in zip(
            weights, first_moments, second_moments, grad_fn(), strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
        after_step()
