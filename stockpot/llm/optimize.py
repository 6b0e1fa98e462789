"""Limited-memory BFGS (L-BFGS) optimizer for fitting the logistic models."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_MAX_HALVINGS = 30


def minimize(
    objective: Objective, n_params: int, max_steps: int, tolerance: float
) -> np.ndarray:
    """Minimize a smooth convex ``objective`` returning (value, gradient), starting at the origin.

    Stops once the gradient norm falls to ``tolerance`` times its initial value.
    """
    params = np.zeros(n_params)
    value, gradient = objective(params)
    norm_threshold = tolerance * np.linalg.norm(gradient)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        if np.linalg.norm(gradient) <= norm_threshold:
            break
        step = -_quasi_newton_step(gradient, history)
        for _ in range(_MAX_HALVINGS):
            next_value, next_gradient = objective(params + step)
            if next_value <= value + 1e-4 * (gradient @ step):
                break
            step /= 2
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        params = params + step
        value = next_value
        gradient = next_gradient
    return params


def _quasi_newton_step(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
