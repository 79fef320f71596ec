"""A bidirectional GRU with attention pooling, and its gradients, in NumPy.

See Cho et al. (2014) for the recurrent unit and Yang et al. (2016) for the pooling. Inputs have the shape
(steps, features, windows); with windows last, every operation runs along contiguous memory. Both directions
are computed together, as the first axis of their weights and states.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
_MASKED_LOGIT = np.float32(-1e4)


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights scaled by fan-in, with zero biases."""

    def init_matrix(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": init_matrix(2, 3 * n_hidden, n_inputs),
        "recurrent": init_matrix(2, 3 * n_hidden, n_hidden),
        "gate_bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "key": init_matrix(n_hidden, 2 * n_hidden),
        "query": init_matrix(1, n_hidden),
        "output": init_matrix(2 * n_hidden),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Return each window's logit and a backward function, attending only to steps where `mask` is true.

    The backward function takes the loss gradient with respect to the logits and returns the gradients with
    respect to the weights and the inputs.
    """
    n_steps = len(inputs)
    n_hidden = weights["recurrent"].shape[-1]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((n_steps + 1, 2, n_hidden, inputs.shape[-1]), inputs.dtype)
    cache = []
    for step in range(n_steps):
        x_proj = weights["input"] @ bidir_inputs[step] + weights["gate_bias"]
        h_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(x_proj[:, n_hidden:] + h_proj[:, n_hidden:])
        reset, update, h_candidate_proj = (
            gates[:, :n_hidden],
            gates[:, n_hidden:],
            h_proj[:, :n_hidden],
        )
        candidate = np.tanh(x_proj[:, :n_hidden] + reset * h_candidate_proj)
        np.add(candidate, update * (states[step] - candidate), out=states[step + 1])
        cache.append((reset, update, h_candidate_proj, candidate))
    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    keys = np.tanh(weights["key"] @ outputs)
    scores = np.where(mask[:, None], weights["query"] @ keys, _MASKED_LOGIT)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"][None] @ outputs
    pooled_logits = (attention * step_logits).sum(axis=0)

    def backward(grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        grad_step_logits = attention * grad_logits
        grad_scores = grad_step_logits * (step_logits - pooled_logits)
        grad_key_proj = weights["query"].T * grad_scores * (1 - keys**2)
        grad_outputs = (
            weights["output"][:, None] * grad_step_logits
            + weights["key"].T @ grad_key_proj
        )
        grad_states = np.stack(
            [grad_outputs[:, :n_hidden], grad_outputs[::-1, n_hidden:]], axis=1
        )
        grad_x_proj, grad_h_proj = np.empty(
            (2, n_steps, 2, 3 * n_hidden, len(grad_logits)), inputs.dtype
        )
        grad_carry = 0
        for step in reversed(range(n_steps)):
            reset, update, h_candidate_proj, candidate = cache[step]
            grad_state = grad_states[step] + grad_carry
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_reset = grad_candidate * h_candidate_proj * reset * (1 - reset)
            grad_update = (
                grad_state * (states[step] - candidate) * update * (1 - update)
            )
            np.concatenate(
                [grad_candidate, grad_reset, grad_update], axis=1, out=grad_x_proj[step]
            )
            np.concatenate(
                [grad_candidate * reset, grad_reset, grad_update],
                axis=1,
                out=grad_h_proj[step],
            )
            grad_carry = (
                grad_state * update + weights["recurrent"].mT @ grad_h_proj[step]
            )
        grad_bidir_inputs = weights["input"].mT @ grad_x_proj
        gradients = {
            "input": (grad_x_proj @ bidir_inputs.mT).sum(axis=0),
            "recurrent": (grad_h_proj @ states[:-1].mT).sum(axis=0),
            "gate_bias": grad_x_proj.sum(axis=(0, 3))[..., None],
            "key": (grad_key_proj @ outputs.mT).sum(axis=0),
            "query": (grad_scores @ keys.mT).sum(axis=0),
            "output": (grad_step_logits @ outputs.mT).sum(axis=(0, 1)),
            "output_bias": grad_logits.sum(keepdims=True),
        }
        return gradients, grad_bidir_inputs[:, 0] + grad_bidir_inputs[::-1, 1]

    return pooled_logits[0] + weights["output_bias"], backward


class Adam:
    """The Adam optimiser (Kingma and Ba 2015). Updates the weights in place."""

    def __init__(self, weights: Weights, rate: float):
        self._weights = weights
        self._rate = rate
        self._n_steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        """Apply one bias-corrected update to the weights."""
        self._n_steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
