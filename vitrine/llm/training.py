"""Gradient descent for small models trained on a bounded sample."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with in-place updates and linear learning rate decay to zero."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, n_steps: int
    ) -> None:
        self._parameters = parameters
        self._rate = learning_rate
        self._n_steps = n_steps
        self._n_taken = 0
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(
        self,
        gradients: Sequence[np.ndarray],
        l1_penalties: Sequence[np.ndarray | float] = (),
    ) -> None:
        """Apply one gradient update, then soft-threshold each parameter by its L1 penalty."""
        learning_rate = self._rate * (1 - self._n_taken / self._n_steps)
        self._n_taken += 1
        state = zip(
            self._parameters,
            self._means,
            self._squares,
            gradients,
            l1_penalties or [0.0] * len(gradients),
        )
        for parameter, first_moment, second_moment, gradient, penalty in state:
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            step_size = learning_rate / (
                np.sqrt(second_moment / (1 - 0.999**self._n_taken)) + 1e-8
            )
            parameter -= step_size * first_moment / (1 - 0.9**self._n_taken)
            if l1_penalties:
                parameter -= np.clip(
                    parameter, -step_size * penalty, step_size * penalty
                )
