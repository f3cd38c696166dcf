"""A bidirectional GRU with attention pooling, and the Adam optimizer used to train it.

Inputs have shape (steps, windows, features). Hidden states have shape (units, windows), so that every operation runs
along long contiguous rows even when there are few hidden units.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(features: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialize the weights. GRU weights are per direction, with rows ordered reset gate, update gate, candidate."""
    weights = {
        "input": rng.normal(0, features**-0.5, (2, 3 * units, features)),
        "state": rng.normal(0, 0.5 * units**-0.5, (2, 3 * units, units)),
        "gate_bias": np.zeros((2, 3 * units, 1)),
        "attention": rng.normal(0, 0.1, 2 * units),
        "output": rng.normal(0, 0.1, 2 * units),
        "output_bias": np.zeros(1),
    }
    # Spread the update gate biases so that initial memory timescales range from two steps to a few dozen.
    weights["gate_bias"][:, units : 2 * units, 0] = np.linspace(0, 4, units)
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _compute_hidden_states(
    weights: Weights, inputs: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return the hidden states of both directions, with shape (steps, 2 * units, windows).

    If ``tape`` is given, each step's activations are appended to it for backpropagation.
    """
    steps, windows, _ = inputs.shape
    units = weights["state"].shape[2]
    states = np.empty((steps, 2, units, windows), inputs.dtype)
    for direction, order in enumerate((range(steps), reversed(range(steps)))):
        input_weights, state_weights, bias = (
            weights[name][direction] for name in ("input", "state", "gate_bias")
        )
        state = np.zeros((units, windows), inputs.dtype)
        for step in order:
            input_proj = input_weights @ inputs[step].T + bias
            state_proj = state_weights @ state
            gates = sigmoid(input_proj[: 2 * units] + state_proj[: 2 * units])
            reset, update = gates[:units], gates[units:]
            candidate = np.tanh(
                input_proj[2 * units :] + reset * state_proj[2 * units :]
            )
            if tape is not None:
                tape.append(
                    (
                        direction,
                        step,
                        state,
                        reset,
                        update,
                        candidate,
                        state_proj[2 * units :],
                    )
                )
            state = np.add(
                candidate, update * (state - candidate), out=states[step, direction]
            )
    return states.reshape(steps, 2 * units, windows)


def _compute_attention(
    weights: Weights, states: np.ndarray, present: np.ndarray
) -> np.ndarray:
    scores = np.where(present, weights["attention"] @ states, -1e9)
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def logits(weights: Weights, inputs: np.ndarray, present: np.ndarray) -> np.ndarray:
    """Return one logit per window. ``present`` is the attention mask, which is false at padding steps."""
    states = _compute_hidden_states(weights, inputs)
    return (
        _compute_attention(weights, states, present) * (weights["output"] @ states)
    ).sum(axis=0) + weights["output_bias"]


def gradients(
    weights: Weights, inputs: np.ndarray, present: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean cross-entropy over windows with respect to the weights and the inputs."""
    tape = []
    states = _compute_hidden_states(weights, inputs, tape)
    attention = _compute_attention(weights, states, present)
    step_logits = weights["output"] @ states
    pooled = (attention * step_logits).sum(axis=0)
    d_logits = (
        (sigmoid(pooled + weights["output_bias"]) - labels) / len(labels)
    ).astype(inputs.dtype)
    d_step_logits = attention * d_logits
    d_scores = d_step_logits * (step_logits - pooled)

    grads = {
        name: np.zeros_like(weights[name]) for name in ("input", "state", "gate_bias")
    }
    grads["attention"] = np.einsum("tuw,tw->u", states, d_scores)
    grads["output"] = np.einsum("tuw,tw->u", states, d_step_logits)
    grads["output_bias"] = d_logits.sum(keepdims=True)
    d_states = (
        weights["output"][:, None] * d_step_logits[:, None]
        + weights["attention"][:, None] * d_scores[:, None]
    )
    d_states = d_states.reshape(len(inputs), 2, -1, len(labels))

    d_inputs, d_carry = np.zeros_like(inputs), [0, 0]
    for direction, step, prev_state, reset, update, candidate, state_proj in reversed(
        tape
    ):
        d_state = d_states[step, direction] + d_carry[direction]
        d_candidate = d_state * (1 - update)
        d_pre_tanh = d_candidate * (1 - candidate * candidate)
        d_gates = [
            d_pre_tanh * state_proj * reset * (1 - reset),
            d_candidate * (prev_state - candidate) * update,
        ]
        d_input_proj = np.concatenate([*d_gates, d_pre_tanh])
        d_state_proj = np.concatenate([*d_gates, d_pre_tanh * reset])
        grads["input"][direction] += d_input_proj @ inputs[step]
        grads["state"][direction] += d_state_proj @ prev_state.T
        grads["gate_bias"][direction] += d_input_proj.sum(axis=1, keepdims=True)
        d_inputs[step] += d_input_proj.T @ weights["input"][direction]
        d_carry[direction] = (
            d_state * update + weights["state"][direction].T @ d_state_proj
        )
    return grads, d_inputs


def make_adam_optimizer(
    weights: Weights,
) -> Callable[[Weights, dict[str, float]], None]:
    """Return a function that applies one Adam step to ``weights`` in place, with a learning rate per weight array."""
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    steps = 0

    def apply_gradients(grads: Weights, learning_rates: dict[str, float]) -> None:
        nonlocal steps
        steps += 1
        for name, grad in grads.items():
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.01 * (grad * grad - second_moments[name])
            rms = np.sqrt(second_moments[name] / (1 - 0.99**steps))
            weights[name] -= (
                learning_rates[name]
                * first_moments[name]
                / (1 - 0.9**steps)
                / (rms + 1e-5)
            )

    return apply_gradients
