"""A small bidirectional LSTM in NumPy for binary sequence labelling.

One layer embeds each element's dense features and sparse keys, and feeds a forward and a backward
LSTM. An element's logit is linear in its embedding and both hidden states. Sequences are packed
into batches without padding: time step t holds the t-th element of every sequence that has one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np


class SequenceFeatures(NamedTuple):
    """Features of one sequence: a `dense` row and a list of sparse `keys` per element."""

    dense: np.ndarray
    keys: list[list[int]]


Weights = dict[str, np.ndarray]
Example = tuple[SequenceFeatures, np.ndarray]

BATCH_SEQUENCES = 48
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.02
MAX_GRADIENT = 1.0


def initial_weights(
    n_features: int, n_keys: int, width: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. The first axis of the LSTM weights indexes the two directions."""

    def random_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

    # Gate order is input, forget, output, candidate. A forget bias of 1 helps early training.
    gate_bias = np.repeat(np.float32([0, 1, 0, 0]), width)
    return {
        "embed": random_normal(n_features, width),
        # Keys unseen in training keep a zero embedding, so they do not affect predictions.
        "keys": np.zeros((n_keys, width), np.float32),
        "embed_bias": np.zeros(width, np.float32),
        "input": random_normal(2, width, 4 * width),
        "recurrent": random_normal(2, width, 4 * width),
        "gate_bias": np.tile(gate_bias, (2, 1, 1)),
        "output": random_normal(3 * width, 1)[:, 0],
        "output_bias": np.zeros(1, np.float32),
    }


def log_odds(
    weights: Weights, sequences: Sequence[SequenceFeatures]
) -> list[np.ndarray]:
    """Return the positive-class log-odds for every element of each sequence."""
    ends = np.cumsum([len(sequence.dense) for sequence in sequences])
    return np.split(_forward(weights, sequences).log_odds, ends[:-1])


def train(
    examples: Sequence[Example], n_keys: int, width: int, epochs: int, seed: int
) -> Weights:
    """Fit (features, labels) pairs with Adam and learning rate decay, ignoring negative labels."""
    # Few keys occur in the data, so training only their embeddings makes each step cheaper.
    key_to_index: dict[int, int] = {}

    def reindex_keys(sequence: SequenceFeatures) -> SequenceFeatures:
        rows = [
            [key_to_index.setdefault(key, len(key_to_index)) for key in row]
            for row in sequence.keys
        ]
        return SequenceFeatures(sequence.dense, rows)

    reindexed = [(reindex_keys(sequence), labels) for sequence, labels in examples]
    weights = _run_adam(reindexed, len(key_to_index), width, epochs, seed)
    key_embeddings = np.zeros((n_keys, width), "f")
    key_embeddings[list(key_to_index)] = weights["keys"]
    return weights | {"keys": key_embeddings}


def _run_adam(
    examples: Sequence[Example], n_keys: int, width: int, epochs: int, seed: int
) -> Weights:
    rng = np.random.default_rng(seed)
    weights = initial_weights(examples[0][0].dense.shape[1], n_keys, width, rng)
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    batch_starts = range(0, len(order), BATCH_SEQUENCES)
    for step, start in enumerate(batch_starts, 1):
        batch = [examples[n] for n in order[start : start + BATCH_SEQUENCES]]
        _, gradients = loss_and_gradients(weights, batch)
        learning_rate = LEARNING_RATE * (1 - (step - 1) / len(batch_starts))
        for name, gradient in gradients.items():
            gradient = gradient.clip(-MAX_GRADIENT, MAX_GRADIENT)
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            denominator = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
            update = first_moments[name] / (1 - 0.9**step) / denominator
            weights[name] -= learning_rate * (update + WEIGHT_DECAY * weights[name])
    return weights


def loss_and_gradients(
    weights: Weights, examples: Sequence[Example]
) -> tuple[float, Weights]:
    """Compute the mean cross-entropy over known labels and backpropagate its gradients."""
    cache = _forward(weights, [features for features, _ in examples])
    labels = np.concatenate([labels for _, labels in examples]).astype(
        cache.log_odds.dtype
    )
    sample_weights = (labels >= 0) / labels.dtype.type(
        max(np.count_nonzero(labels >= 0), 1)
    )
    loss = sample_weights @ (np.logaddexp(0, cache.log_odds) - labels * cache.log_odds)
    d_logits = sample_weights * (_sigmoid(cache.log_odds) - labels)
    d_embedded, *d_states = np.split(np.outer(d_logits, weights["output"]), 3, axis=1)

    d_packed_states = np.stack(
        [d_states[direction][cache.order[direction]] for direction in range(2)]
    )
    d_preactivations, d_recurrent = _backprop_through_time(
        cache, d_packed_states, weights["recurrent"]
    )
    for direction in range(2):
        d_embedded[cache.order[direction]] += (
            d_preactivations[direction] @ weights["input"][direction].T
        )
    d_embedded *= 1 - cache.embedded**2
    d_keys = np.zeros_like(weights["keys"])
    np.add.at(d_keys, cache.keys, d_embedded[cache.key_rows])
    return loss, {
        "keys": d_keys,
        "embed": cache.features.T @ d_embedded,
        "embed_bias": d_embedded.sum(axis=0),
        "input": cache.embedded[cache.order].swapaxes(1, 2) @ d_preactivations,
        "recurrent": d_recurrent,
        "gate_bias": d_preactivations.sum(axis=1, keepdims=True),
        "output": d_logits @ cache.summary,
        "output_bias": d_logits.sum(keepdims=True),
    }


@dataclass
class _ForwardCache:
    """Values saved from the forward pass. `order` holds each direction's packed row order."""

    features: np.ndarray
    keys: np.ndarray
    key_rows: np.ndarray
    embedded: np.ndarray
    order: np.ndarray
    steps: list[tuple]
    summary: np.ndarray
    log_odds: np.ndarray


def _forward(weights: Weights, sequences: Sequence[SequenceFeatures]) -> _ForwardCache:
    features = np.concatenate([sequence.dense for sequence in sequences])
    keys_per_row = [keys for sequence in sequences for keys in sequence.keys]
    keys = np.fromiter(chain.from_iterable(keys_per_row), int)
    key_rows = np.repeat(
        np.arange(len(keys_per_row)), np.fromiter(map(len, keys_per_row), int)
    )
    projected = features @ weights["embed"] + weights["embed_bias"]
    np.add.at(projected, key_rows, weights["keys"][keys])
    embedded = np.tanh(projected)
    width = embedded.shape[1]
    order, step_sizes = _reading_order(
        np.array([len(sequence.dense) for sequence in sequences])
    )
    inputs = embedded[order] @ weights["input"] + weights["gate_bias"]

    states = np.empty((2, *embedded.shape), embedded.dtype)
    state = cell = np.zeros((2, len(sequences), width), embedded.dtype)
    steps, start = [], 0
    for size in step_sizes:
        rows = slice(start, start + size)
        prev_state = state[:, :size]
        prev_cell = cell[:, :size]
        preactivations = inputs[:, rows] + prev_state @ weights["recurrent"]
        gates = _sigmoid(preactivations[..., :-width])
        candidate = np.tanh(preactivations[..., -width:])
        cell = gates[..., width:-width] * prev_cell + gates[..., :width] * candidate
        tanh_cell = np.tanh(cell)
        states[:, rows] = state = gates[..., -width:] * tanh_cell
        steps.append((rows, prev_state, prev_cell, gates, candidate, tanh_cell))
        start += size

    unpacked_states = (
        states[direction][np.argsort(order[direction])] for direction in range(2)
    )
    output_features = np.hstack([embedded, *unpacked_states])
    logits = output_features @ weights["output"] + weights["output_bias"]
    return _ForwardCache(
        features, keys, key_rows, embedded, order, steps, output_features, logits
    )


def _backprop_through_time(
    cache: _ForwardCache, d_states: np.ndarray, recurrent: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return gradients for the gate pre-activations (in packed order) and the recurrent weights."""
    width = d_states.shape[2]
    d_preactivations = np.empty((*d_states.shape[:2], 4 * width), d_states.dtype)
    prev_states = np.empty_like(d_states)
    d_state_next = np.zeros_like(d_states)
    d_cell_next = np.zeros_like(d_states)
    for rows, prev_state, prev_cell, gates, candidate, tanh_cell in reversed(
        cache.steps
    ):
        size = rows.stop - rows.start
        d_state = d_states[:, rows] + d_state_next[:, :size]
        d_cell = (
            d_state * gates[..., -width:] * (1 - tanh_cell**2) + d_cell_next[:, :size]
        )
        d_gates = np.concatenate(
            [d_cell * candidate, d_cell * prev_cell, d_state * tanh_cell], 2
        )
        d_preactivations[:, rows, :-width] = d_gates * gates * (1 - gates)
        d_preactivations[:, rows, -width:] = (
            d_cell * gates[..., :width] * (1 - candidate**2)
        )
        d_state_next[:, :size] = d_preactivations[:, rows] @ recurrent.swapaxes(1, 2)
        d_cell_next[:, :size] = d_cell * gates[..., width:-width]
        prev_states[:, rows] = prev_state
    return d_preactivations, prev_states.swapaxes(1, 2) @ d_preactivations


def _reading_order(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each direction's row order (by time step, longest sequence first) and step sizes."""
    sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
    ends = np.cumsum(lengths)[sequence_ids]
    time_steps = np.arange(len(sequence_ids)) - (ends - lengths[sequence_ids])
    forward_order = np.lexsort((sequence_ids, -lengths[sequence_ids], time_steps))
    return np.stack(
        [forward_order, (ends - 1 - time_steps)[forward_order]]
    ), np.bincount(time_steps)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
