"""Gradient descent for small models trained on bounded samples."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99


def optimize_adam(
    weights: Weights,
    gradient_fn: Callable[[], Weights],
    num_steps: int,
    learning_rate: float,
) -> None:
    """Update weights in place with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * (1 - SQUARE_DECAY**step) ** 0.5
            / (1 - MEAN_DECAY**step)
        )
        for name, gradient in gradient_fn().items():
            first_moments[name] += (1 - MEAN_DECAY) * (gradient - first_moments[name])
            second_moments[name] += (1 - SQUARE_DECAY) * (
                gradient**2 - second_moments[name]
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )
