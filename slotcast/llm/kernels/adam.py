"""The Adam optimiser (Kingma and Ba, ICLR 2015)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_MOMENTUM, _MEMORY, _EPSILON = 0.9, 0.99, 1e-8


class Adam:
    """Adam optimiser that updates the given parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - _MEMORY**self._steps) ** 0.5 / (
            1 - _MOMENTUM**self._steps
        )
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _MEMORY) * (gradient * gradient - second_moment)
            parameter -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + _EPSILON)
            )
