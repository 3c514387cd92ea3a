"""Adam steps for models that are small enough to train in numpy."""

from __future__ import annotations

import numpy as np


class Adam:
    """Updates a dictionary of arrays in place from gradients under the same names."""

    def __init__(self, params: dict[str, np.ndarray], rate: float):
        self.params, self.rate, self.step = params, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in params.items()}
        self.square = {k: np.zeros_like(v) for k, v in params.items()}

    def update(self, grads: dict[str, np.ndarray]) -> None:
        self.step += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
        for k, g in grads.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.params[k] -= (scale * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)).astype(np.float32)
