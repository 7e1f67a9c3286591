"""Limited-memory BFGS (L-BFGS) optimizer for this package's small linear models."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_MAX_HALVINGS = 30


def minimize(
    objective: Objective, initial_params: np.ndarray, max_steps: int, tolerance: float
) -> np.ndarray:
    """Minimize ``objective``, stopping once the relative loss decrease is at most ``tolerance``.

    ``objective`` returns the loss and gradient for a parameter vector.
    """
    params, (loss, gradient) = initial_params, objective(initial_params)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(_MAX_HALVINGS):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step):
                break
            step /= 2
        else:
            break
        if step @ (grad_diff := new_gradient - gradient) > 0:
            history.append((step, grad_diff))
        improvement = loss - new_loss
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * loss:
            break
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
