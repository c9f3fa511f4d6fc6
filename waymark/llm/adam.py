"""The Adam optimizer (Kingma and Ba, 2015), for the models that are trained in NumPy."""

import numpy as np

BETA1 = 0.9
BETA2 = 0.99


class Adam:
    """Adam optimizer that updates a single parameter array in place to minimize a loss."""

    def __init__(self, parameters: np.ndarray, learning_rate: float):
        self._parameters = parameters
        self._learning_rate = learning_rate
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Perform one optimization step."""
        self._steps += 1
        # Add an epsilon so the moments of zero-gradient parameters don't decay into subnormal
        # floats, which are slow to compute with.
        gradient = gradient + 1e-15
        self._mean += (1 - BETA1) * (gradient - self._mean)
        self._square += (1 - BETA2) * (gradient * gradient - self._square)
        bias_correction = (1 - BETA2**self._steps) ** 0.5 / (1 - BETA1**self._steps)
        step_size = self._learning_rate * bias_correction
        self._parameters -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)
