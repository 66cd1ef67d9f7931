"""Small recurrent and attention networks that forecast quantiles from a window of monthly values.

Inputs have shape (example, month, channel). Each encoder returns an encoding per example and a backward
function that maps the loss gradient with respect to the encoding to the gradients of its weights.
"""

from collections.abc import Iterable

import numpy as np

WIDTH = 16
HEADS = 4

Weights = dict[str, np.ndarray]


def _encode_recurrent(weights: Weights, inputs: np.ndarray):
    """Encode inputs with a gated recurrent cell that blends a candidate into the hidden state at each step."""
    state = np.zeros((len(inputs), WIDTH), inputs.dtype)
    cache = []
    for step_input in inputs.swapaxes(0, 1):
        cell_input = np.hstack([state, step_input])
        gate_tanh, candidate = np.tanh(cell_input @ weights["gate"]), np.tanh(
            cell_input @ weights["proposal"]
        )
        cache.append((cell_input, gate_tanh, candidate, state))
        state = state + (gate_tanh + 1) / 2 * (candidate - state)

    def backward(grad_state: np.ndarray) -> Weights:
        grads = {"gate": 0, "proposal": 0}
        for cell_input, gate_tanh, candidate, prev_state in reversed(cache):
            gate = (gate_tanh + 1) / 2
            grad_gate = grad_state * (candidate - prev_state) / 2 * (1 - gate_tanh**2)
            grad_candidate = grad_state * gate * (1 - candidate**2)
            grad_state = grad_state * (1 - gate)
            for name, grad_preactivation in (
                ("gate", grad_gate),
                ("proposal", grad_candidate),
            ):
                grads[name] += cell_input.T @ grad_preactivation
                grad_state += grad_preactivation @ weights[name][:WIDTH].T
        return grads

    return state, backward


def _encode_attention(weights: Weights, inputs: np.ndarray):
    """Encode inputs by attention pooling, using learned queries to weight months by content and position."""
    tokens = np.tanh(inputs @ weights["embedding"] + weights["positions"])
    scores = np.exp(tokens @ weights["queries"])
    attention = scores / scores.sum(axis=1, keepdims=True)

    def backward(grad_encoding: np.ndarray) -> Weights:
        grad_encoding = grad_encoding.reshape(-1, HEADS, WIDTH)
        grad_attention = tokens @ grad_encoding.swapaxes(1, 2)
        grad_logits = attention * (
            grad_attention - (attention * grad_attention).sum(axis=1, keepdims=True)
        )
        grad_preactivation = (
            attention @ grad_encoding + grad_logits @ weights["queries"].T
        ) * (1 - tokens**2)
        return {
            "queries": np.tensordot(tokens, grad_logits, [(0, 1), (0, 1)]),
            "embedding": np.tensordot(inputs, grad_preactivation, [(0, 1), (0, 1)]),
            "positions": grad_preactivation.sum(axis=0),
        }

    return (attention.swapaxes(1, 2) @ tokens).reshape(len(inputs), -1), backward


ENCODERS = {"recurrent": _encode_recurrent, "attention": _encode_attention}


def initialize_weights(
    encoder_type: str, n_months: int, n_channels: int, horizon: int, levels, seed: int
) -> Weights:
    """Initialize random encoder weights, zero output weights and biases that spread the quantiles around zero."""
    if encoder_type == "recurrent":
        shapes, encoding_dim = (
            dict.fromkeys(["gate", "proposal"], (WIDTH + n_channels, WIDTH)),
            WIDTH,
        )
    else:
        shapes = {
            "embedding": (n_channels, WIDTH),
            "positions": (n_months, WIDTH),
            "queries": (WIDTH, HEADS),
        }
        encoding_dim = HEADS * WIDTH
    rng = np.random.default_rng(seed)
    return {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    } | {
        "output": np.zeros((encoding_dim, horizon * len(levels))),
        "offsets": np.tile(np.subtract(levels, 0.5), (horizon, 1)),
    }


def _forward(encoder_type: str, weights: Weights, inputs: np.ndarray):
    encoding, backward = ENCODERS[encoder_type](weights, inputs)
    outputs = (encoding @ weights["output"]).reshape(
        -1, *weights["offsets"].shape
    ) + weights["offsets"]
    return outputs, encoding, backward


def quantiles(encoder_type: str, weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Return forecasts of shape (example, step, level), sorted to prevent quantile crossing."""
    return np.sort(_forward(encoder_type, weights, inputs)[0])


def compute_gradients(
    encoder_type: str, weights: Weights, inputs: np.ndarray, targets: np.ndarray, levels
) -> Weights:
    """Compute the gradients of the mean pinball loss, ignoring NaN targets."""
    outputs, encoding, backward = _forward(encoder_type, weights, inputs)
    pinball_grads = (
        (outputs > targets[:, :, None]) - np.asarray(levels)
    ) * np.isfinite(targets)[:, :, None]
    grad_outputs = (pinball_grads / len(inputs)).astype(inputs.dtype)
    grad_flat = grad_outputs.reshape(len(inputs), -1)
    return {
        "output": encoding.T @ grad_flat,
        "offsets": grad_outputs.sum(axis=0),
        **backward(grad_flat @ weights["output"].T),
    }


def run_adam(
    encoder_type: str,
    weights: Weights,
    minibatches: Iterable[tuple],
    levels,
    learning_rate: float,
) -> Weights:
    """Take one step of Adam (Kingma and Ba, 2015) for each minibatch of inputs and targets."""
    weights = {name: values.astype(np.float32) for name, values in weights.items()}
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step, (inputs, targets) in enumerate(minibatches, 1):
        step_size = learning_rate * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for name, gradient in compute_gradients(
            encoder_type, weights, inputs, targets, levels
        ).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.99 * second_moment[name] + 0.01 * gradient**2
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-6)
            )
    return weights
