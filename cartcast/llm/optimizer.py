"""Gradient descent for the small NumPy models."""

from collections.abc import Sequence

import numpy as np

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._moments = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one optimization step, given one gradient per parameter."""
        self._steps += 1
        step_size = (
            learning_rate
            * (1 - _SQUARE_DECAY**self._steps) ** 0.5
            / (1 - _MEAN_DECAY**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._moments, gradients, strict=True
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
