"""A bidirectional GRU with attention pooling (Cho et al., 2014; Yang et al., NAACL 2016).

Arrays use a batch-last layout so that each gate is one contiguous block, and both directions are
computed in the same call.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def initial_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize small random weights. Each direction's rows hold its reset gate, update gate and candidate state."""
    weights = {
        "input": rng.normal(0, n_inputs**-0.5, (2, 3 * n_hidden, n_inputs)),
        "recurrent": rng.normal(0, 0.5 * n_hidden**-0.5, (2, 3 * n_hidden, n_hidden)),
        "bias": np.zeros((2, 3 * n_hidden, 1)),
        "attention": rng.normal(0, 0.1, 2 * n_hidden),
        "output": rng.normal(0, 0.1, 2 * n_hidden),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def logits(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Return one logit per sequence for ``inputs`` of shape (steps, sequences, features)."""
    attention, values = _compute_attention(
        weights, _compute_hidden_states(weights, inputs, tape=None)
    )
    return (attention * values).sum(axis=0) + weights["output_bias"]


def gradients(
    weights: Weights, inputs: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute the weight and input gradients of the mean cross-entropy loss using backpropagation through time."""
    tape: list[tuple[np.ndarray, ...]] = []
    states = _compute_hidden_states(weights, inputs, tape)
    attention, values = _compute_attention(weights, states)
    pooled = (attention * values).sum(axis=0)
    d_logits = (sigmoid(pooled + weights["output_bias"]) - labels) / len(labels)
    d_values = attention * d_logits
    d_energies = d_values * (values - pooled)

    grads = {name: np.zeros_like(param) for name, param in weights.items()}
    grads["output_bias"] += d_logits.sum()
    grads["output"] += np.einsum("thb,tb->h", states, d_values)
    grads["attention"] += np.einsum("thb,tb->h", states, d_energies)
    d_states = (
        weights["output"][:, None] * d_values[:, None]
        + weights["attention"][:, None] * d_energies[:, None]
    )
    d_forward, d_backward = np.split(d_states, 2, axis=1)

    d_inputs, d_state = np.zeros_like(inputs), 0
    for step in reversed(range(len(inputs))):
        x, prev_state, reset, update, h_proj_candidate, candidate = tape[step]
        d_state = d_state + np.stack([d_forward[step], d_backward[-1 - step]])
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * h_proj_candidate * reset * (1 - reset)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_x_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
        d_h_proj = np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
        grads["input"] += d_x_proj @ x
        grads["recurrent"] += d_h_proj @ prev_state.mT
        grads["bias"] += d_x_proj.sum(axis=2, keepdims=True)
        d_x = d_x_proj.mT @ weights["input"]
        d_inputs[step] += d_x[0]
        d_inputs[-1 - step] += d_x[1]
        d_state = d_state * update + weights["recurrent"].mT @ d_h_proj
    return grads, d_inputs


class Adam:
    """Adam optimizer that updates weights in place (Kingma and Ba, ICLR 2015)."""

    def __init__(self, weights: Weights) -> None:
        self._weights = weights
        self._means = {name: np.zeros_like(param) for name, param in weights.items()}
        self._squares = {name: np.zeros_like(param) for name, param in weights.items()}
        self._n_steps = 0

    def step(self, grads: Weights, learning_rate: float) -> None:
        """Apply one optimization step using the gradients ``grads``."""
        self._n_steps += 1
        learning_rate *= (1 - 0.999**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for name, grad in grads.items():
            self._means[name] += 0.1 * (grad - self._means[name])
            self._squares[name] += 0.001 * (grad**2 - self._squares[name])
            self._weights[name] -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-8)
            )


def _compute_hidden_states(
    weights: Weights, inputs: np.ndarray, tape: list | None
) -> np.ndarray:
    """Return the hidden states of both directions, with shape (steps, 2 * hidden units, sequences)."""
    n_steps, n_sequences, _ = inputs.shape
    n_hidden = weights["recurrent"].shape[2]
    states = np.empty((n_steps, 2, n_hidden, n_sequences), inputs.dtype)
    state = np.zeros_like(states[0])
    for step in range(n_steps):
        x = inputs[[step, -1 - step]]
        x_proj = weights["input"] @ x.mT + weights["bias"]
        h_proj = weights["recurrent"] @ state
        gates = sigmoid(x_proj[:, : 2 * n_hidden] + h_proj[:, : 2 * n_hidden])
        reset = gates[:, :n_hidden]
        update = gates[:, n_hidden:]
        h_proj_candidate = h_proj[:, 2 * n_hidden :]
        candidate = np.tanh(x_proj[:, 2 * n_hidden :] + reset * h_proj_candidate)
        if tape is not None:
            tape.append((x, state, reset, update, h_proj_candidate, candidate))
        state = candidate + update * (state - candidate)
        states[step, 0], states[-1 - step, 1] = state
    return states.reshape(n_steps, 2 * n_hidden, n_sequences)


def _compute_attention(
    weights: Weights, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the attention weight and the unpooled logit at each position."""
    energies = weights["attention"] @ states
    attention = np.exp(energies - energies.max(axis=0))
    return attention / attention.sum(axis=0), weights["output"] @ states
