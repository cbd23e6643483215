"""Adam optimiser for small models trained in NumPy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimiser that updates parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float):
        self._state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._rate = rate
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self._steps += 1
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-8
            parameter -= (
                self._rate * first_moment / (1 - 0.9**self._steps) / denominator
            )
