"""The Adam optimiser (Kingma and Ba, 2015)."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np


class Adam:
    """Adam optimiser that updates the arrays in ``parameters`` in place."""

    def __init__(self, parameters: Mapping[str, np.ndarray], rate: float):
        self.rate = rate
        self._parameters = parameters
        self._steps = 0
        self._means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self._squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Perform one optimisation step using ``gradients``."""
        self._steps += 1
        step_size = self.rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._parameters[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
