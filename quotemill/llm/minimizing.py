"""L-BFGS optimizer for small models with smooth loss functions."""

from collections import deque
from collections.abc import Callable

import numpy as np

from quotemill.errors import ConvergenceError


def minimize(
    objective: Callable,
    params: np.ndarray,
    max_steps: int = 2000,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimize a strictly convex function with L-BFGS until the relative loss decrease is at most ``tolerance``."""
    history = deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction *= step @ grad_delta / (grad_delta @ grad_delta)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step

        direction /= max(1.0, np.abs(direction).max() / 2)
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        if loss - trial[0] <= tolerance * loss:
            return params + direction
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    raise ConvergenceError(f"the minimisation did not settle in {max_steps} steps")
