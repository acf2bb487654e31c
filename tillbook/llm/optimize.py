"""Gradient descent for the small classifiers in this package."""

from collections.abc import Callable, Sequence

import numpy as np

_MOMENTUM, _MEMORY = 0.9, 0.99


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def minimize(
    gradient_fn: Callable[..., Sequence[np.ndarray]],
    initial_params: Sequence[np.ndarray],
    num_steps: int,
    learning_rate: float,
    per_entry: bool,
) -> list[np.ndarray]:
    """Run `num_steps` of Adam (Kingma and Ba, 2015) and return the optimized parameters.

    The learning rate decays linearly to zero. With `per_entry`, each element has its own step size,
    so rare features are learned as fast as frequent ones. Otherwise each array shares a step size,
    so rare features get smaller updates, which limits overfitting to noisy labels.
    """
    params = [np.array(values, float) for values in initial_params]
    first_moments = [0.0] * len(initial_params)
    second_moments = [0.0] * len(initial_params)
    for step in range(1, num_steps + 1):
        step_size = learning_rate * (1 - (step - 1) / num_steps)
        step_size *= np.sqrt(1 - _MEMORY**step) / (1 - _MOMENTUM**step)
        for i, grad in enumerate(gradient_fn(*params)):
            squared_grad = grad**2 if per_entry else (grad**2).sum() / max(grad.size, 1)
            first_moments[i] = _MOMENTUM * first_moments[i] + (1 - _MOMENTUM) * grad
            second_moments[i] = (
                _MEMORY * second_moments[i] + (1 - _MEMORY) * squared_grad
            )
            params[i] -= (
                step_size * first_moments[i] / (np.sqrt(second_moments[i]) + 1e-12)
            )
    return params
