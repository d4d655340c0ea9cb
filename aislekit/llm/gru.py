"""NumPy implementation of a GRU language model (Cho et al., 2014) that runs on the tokens of a single task.

Inputs and targets are vocabulary ids, called units. The softmax is class-factored (Goodman, 2001): first over the
classes, then over the units in the target's class, so each token needs two small softmaxes instead of one large one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from aislekit.llm.words import lengths_to_offsets

Weights = dict[str, np.ndarray]

# End-of-document marker, also used as the input for predicting the next document's first unit.
END_UNIT = 0
SCORING_WINDOW_TOKENS = 1 << 14
MAX_LOGIT = 40
ADAM_DECAYS = 0.9, 0.99


def init_weights(unit_counts: np.ndarray, hidden_size: int, seed: int) -> Weights:
    """Initialize weights to predict the unigram distribution. ``unit_counts`` has one row per class."""
    rng = np.random.default_rng(seed)
    num_classes, class_size = unit_counts.shape
    smoothed_counts = unit_counts + 1e-3
    weights = {
        "embedding": rng.normal(0, 0.1, (num_classes * class_size, hidden_size)),
        "class_embedding": rng.normal(0, 0.5, (num_classes, hidden_size)),
        "input": rng.normal(0, hidden_size**-0.5, (3, hidden_size, hidden_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (3, hidden_size, hidden_size)
        ),
        # Bias the update gate towards zero so the hidden state is retained from the start of training.
        "bias": np.array([-2.0, 0, 0])[:, None, None] * np.ones(hidden_size),
        "class_output": np.zeros((hidden_size, num_classes)),
        "class_bias": np.log(smoothed_counts.sum(axis=1) / smoothed_counts.sum()),
        "unit_output": np.zeros((num_classes, hidden_size, class_size)),
        "unit_bias": np.log(
            smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
        ),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _embeddings(weights: Weights) -> np.ndarray:
    return weights["embedding"] + weights["class_embedding"].repeat(
        weights["unit_bias"].shape[1], axis=0
    )


def _gru_step(
    weights: Weights, state: np.ndarray, input_proj: np.ndarray
) -> tuple[np.ndarray, tuple]:
    """Return the next state and backprop cache, given the input projections for both gates and the candidate."""
    hidden_proj = state @ weights["recurrent"]
    update, reset = 0.5 + 0.5 * np.tanh(0.5 * (input_proj[:2] + hidden_proj[:2]))
    candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
    delta = update * (candidate - state)
    return state + delta, (state, update, reset, candidate, delta, hidden_proj[2])


def _softmax(states: np.ndarray, matrix: np.ndarray, bias: np.ndarray) -> np.ndarray:
    logits = states @ matrix + bias
    probs = np.exp(logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits), out=logits)
    probs /= probs @ np.ones((len(bias), 1), probs.dtype)
    return probs


def _softmax_factors(
    weights: Weights, targets: np.ndarray
) -> Iterator[tuple[str, object, np.ndarray, np.ndarray]]:
    """Yield the weight name prefix, weight index, row indices and labels for each softmax the targets require."""
    classes, unit_labels = np.divmod(targets, weights["unit_bias"].shape[1])
    yield "class", ..., np.arange(len(targets)), classes
    order = classes.astype(np.int16).argsort(kind="stable")
    for class_id, (start, end) in enumerate(
        pairwise(lengths_to_offsets(np.bincount(classes)))
    ):
        if end > start:
            yield "unit", class_id, order[start:end], unit_labels[order[start:end]]


def _log10_probabilities(
    weights: Weights, states: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    log_probs = np.zeros(len(targets))
    for name, index, rows, labels in _softmax_factors(weights, targets):
        probs = _softmax(
            states.take(rows, 0),
            weights[f"{name}_output"][index],
            weights[f"{name}_bias"][index],
        )
        log_probs[rows] += np.log10(probs[np.arange(len(rows)), labels])
    return log_probs


def score(weights: Weights, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the log10 probability of each document, from its first unit through its ``END_UNIT``.

    Documents are processed as one batch, sorted by descending length, and leave the batch as they end. The
    output layer is evaluated in windows, with hidden states carried across them.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts = offsets[order]
    batch_sizes = len(lengths) - np.bincount(lengths).cumsum()[:-1]
    input_proj = _embeddings(weights) @ weights["input"] + weights["bias"]
    state = np.zeros((len(lengths), input_proj.shape[2]), input_proj.dtype)
    inputs = np.full(len(lengths), END_UNIT)
    log_probs = np.zeros(len(lengths))
    window = []
    buffered_tokens = 0
    for step, batch_size in enumerate(batch_sizes.tolist()):
        state, _ = _gru_step(
            weights, state[:batch_size], input_proj.take(inputs[:batch_size], axis=1)
        )
        inputs = units[starts[:batch_size] + step]
        window.append((state, inputs, order[:batch_size]))
        buffered_tokens += batch_size
        if buffered_tokens >= SCORING_WINDOW_TOKENS or step == len(batch_sizes) - 1:
            states, targets, doc_indices = map(np.concatenate, zip(*window))
            log_probs += np.bincount(
                doc_indices,
                _log10_probabilities(weights, states, targets),
                len(lengths),
            )
            window, buffered_tokens = [], 0
    return log_probs


def gradients(
    weights: Weights, state: np.ndarray, inputs: np.ndarray, targets: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the summed loss over one (steps, batch) window, and the final hidden state.

    Backpropagation is truncated at the start of the window, and the state is reset at document boundaries.
    """
    embeddings = _embeddings(weights)
    input_proj = embeddings @ weights["input"] + weights["bias"]
    states, caches = [], []
    for units in inputs:
        state = state.copy()
        state[units == END_UNIT] = 0
        state, cache = _gru_step(weights, state, input_proj.take(units, axis=1))
        states.append(state)
        caches.append(cache)

    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    step_grads = _output_gradients(
        weights, np.concatenate(states), targets.ravel(), grads
    ).reshape(*inputs.shape, -1)
    w_input_t, w_recurrent_t = (
        weights[name].transpose(0, 2, 1).copy() for name in ("input", "recurrent")
    )
    d_next = np.zeros_like(state)
    ones = np.ones((1, len(state)), state.dtype)
    for step in reversed(range(len(inputs))):
        prev_state, update, reset, candidate, delta, hidden_proj = caches[step]
        d_state = step_grads[step] + d_next
        d_skip = d_state * (1 - update)
        d_candidate = (d_state - d_skip) * (1 - candidate * candidate)
        d_hidden_proj = d_candidate * reset
        d_gates = np.stack(
            [d_skip * delta, d_hidden_proj * hidden_proj * (1 - reset), d_candidate]
        )
        grads["input"] += embeddings.take(inputs[step], 0).T @ d_gates
        grads["bias"] += ones @ d_gates
        step_grads[step] = (d_gates @ w_input_t).sum(axis=0)
        d_gates[2] = d_hidden_proj
        grads["recurrent"] += prev_state.T @ d_gates
        d_next = d_skip + (d_gates @ w_recurrent_t).sum(axis=0)
        d_next[inputs[step] == END_UNIT] = 0

    units = inputs.ravel().astype(np.intp)
    for column, values in enumerate(step_grads.reshape(len(units), -1).T):
        grads["embedding"][:, column] = np.bincount(units, values, len(embeddings))
    grads["class_embedding"] = (
        grads["embedding"].reshape(*weights["unit_bias"].shape, -1).sum(axis=1)
    )
    return grads, state


def _output_gradients(
    weights: Weights, states: np.ndarray, targets: np.ndarray, grads: Weights
) -> np.ndarray:
    """Write the output layer gradients to ``grads`` in place and return the hidden state gradients."""
    d_states = np.zeros_like(states)
    for name, index, rows, labels in _softmax_factors(weights, targets):
        matrix = weights[f"{name}_output"][index]
        layer_inputs = states.take(rows, 0)
        d_logits = _softmax(layer_inputs, matrix, weights[f"{name}_bias"][index])
        d_logits[np.arange(len(rows)), labels] -= 1
        grads[f"{name}_output"][index] = layer_inputs.T @ d_logits
        grads[f"{name}_bias"][index] = np.ones(len(rows), d_logits.dtype) @ d_logits
        d_states[rows] = d_states.take(rows, 0) + d_logits @ matrix.T
    return d_states


def train(
    weights: Weights,
    units: np.ndarray,
    batch_size: int,
    bptt_steps: int,
    learning_rate: float,
) -> Weights:
    """Return new weights after one epoch of Adam over a document stream, with linear learning rate decay to zero.

    The stream is split into ``batch_size`` contiguous sequences processed in parallel, wrapping around at the end.
    """
    weights = {name: values.copy() for name, values in weights.items()}
    num_steps = -(-len(units) // batch_size)
    inputs, targets = (
        np.resize(stream, (batch_size, num_steps)).T.copy()
        for stream in (np.roll(units, 1), units)
    )
    state = np.zeros((batch_size, weights["embedding"].shape[1]), np.float32)
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    beta1, beta2 = ADAM_DECAYS
    for iteration, start in enumerate(range(0, num_steps, bptt_steps), 1):
        grads, state = gradients(
            weights,
            state,
            inputs[start : start + bptt_steps],
            targets[start : start + bptt_steps],
        )
        step_size = (
            learning_rate
            * (1 - start / num_steps)
            * (1 - beta2**iteration) ** 0.5
            / (1 - beta1**iteration)
        )
        for name, grad in grads.items():
            first_moments[name] = beta1 * first_moments[name] + (1 - beta1) * grad
            second_moments[name] = (
                beta2 * second_moments[name] + (1 - beta2) * grad * grad
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 0.1)
            )
    return weights
