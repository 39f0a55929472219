"""A bidirectional GRU (Cho et al., 2014) with attention pooling.

Inputs have the shape (steps, features, windows). With the windows (the batch axis) last, every gate
is a contiguous block, and both directions are computed in the same calls.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise weights, stacking reset gate, update gate and candidate rows per direction."""

    def scaled_normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": scaled_normal(2, 3 * hidden_size, input_size),
        "recurrent": scaled_normal(2, 3 * hidden_size, hidden_size) / 2,
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": scaled_normal(2 * hidden_size),
        "output": scaled_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def compute_logits(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the logit of each window, attending only to steps where ``mask`` is true."""
    return _attention_pool(
        weights, _compute_hidden_states(weights, inputs, tape=None), mask
    )[0]


def compute_gradients(
    weights: Weights,
    inputs: np.ndarray,
    mask: np.ndarray,
    loss_grad_fn: Callable[[np.ndarray], np.ndarray],
) -> tuple[Weights, np.ndarray]:
    """Return weight and input gradients, given the loss gradient with respect to the logits."""
    tape = []
    states = _compute_hidden_states(weights, inputs, tape)
    logits, attention, step_logits = _attention_pool(weights, states, mask)
    d_logits = loss_grad_fn(logits).astype(inputs.dtype)
    d_step_logits = attention * d_logits
    d_scores = d_step_logits * (step_logits - (attention * step_logits).sum(axis=0))
    grads = {
        name: np.zeros_like(weights[name]) for name in ("input", "recurrent", "bias")
    } | {
        "attention": np.einsum("thw,tw->h", states, d_scores),
        "output": np.einsum("thw,tw->h", states, d_step_logits),
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_states = weights["attention"][:, None] * d_scores[:, None]
    d_states += weights["output"][:, None] * d_step_logits[:, None]
    d_states = d_states.reshape(len(inputs), 2, -1, inputs.shape[2])

    d_inputs, d_state = np.zeros_like(inputs), 0
    for step, (x, prev_state, reset, update, h_candidate, candidate) in reversed(
        [*enumerate(tape)]
    ):
        d_state = d_state + np.stack([d_states[step, 0], d_states[~step, 1]])
        d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
        d_reset = d_candidate * h_candidate * reset * (1 - reset)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_x_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
        d_h_proj = np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
        grads["input"] += d_x_proj @ x.mT
        grads["bias"] += d_x_proj.sum(axis=2, keepdims=True)
        grads["recurrent"] += d_h_proj @ prev_state.mT
        d_x = weights["input"].mT @ d_x_proj
        d_inputs[step] += d_x[0]
        d_inputs[~step] += d_x[1]
        d_state = d_state * update + weights["recurrent"].mT @ d_h_proj
    return grads, d_inputs


def _compute_hidden_states(
    weights: Weights, inputs: np.ndarray, tape: list | None
) -> np.ndarray:
    n_steps, _, n_windows = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    state = np.zeros((2, hidden_size, n_windows), inputs.dtype)
    states = np.empty((n_steps, *state.shape), inputs.dtype)
    for step in range(n_steps):
        x = inputs[[step, ~step]]
        x_proj = weights["input"] @ x
        h_proj = weights["recurrent"] @ state
        x_proj += weights["bias"]
        gates = 0.5 + 0.5 * np.tanh(
            0.5 * (x_proj[:, : 2 * hidden_size] + h_proj[:, : 2 * hidden_size])
        )
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        h_candidate = h_proj[:, 2 * hidden_size :]
        candidate = np.tanh(x_proj[:, 2 * hidden_size :] + reset * h_candidate)
        if tape is not None:
            tape.append((x, state, reset, update, h_candidate, candidate))
        state = candidate + update * (state - candidate)
        states[step, 0], states[~step, 1] = state
    return states.reshape(n_steps, 2 * hidden_size, n_windows)


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the pooled logits, the attention weights and the per-step logits."""
    scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ states
    return (
        (attention * step_logits).sum(axis=0) + weights["output_bias"],
        attention,
        step_logits,
    )
