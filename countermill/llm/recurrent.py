"""A NumPy bidirectional GRU with attention pooling for scoring windows of words.

Each word's embedding is concatenated with the mean embedding of its character trigrams, so that
misspelled and inflected words resemble known ones. Hidden states have shape (step, window, unit),
and the three gates are ordered (reset, update, candidate).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from countermill.llm.arrays import lengths_to_offsets, concat_ranges

Weights = dict[str, np.ndarray]

PADDING = -1
N_TRIGRAM_BUCKETS = 1 << 14

_EMBEDDING_SIZE = 8
_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


@dataclass(frozen=True)
class WordInputs:
    """The embedding row index and character trigrams of each distinct word."""

    rows: np.ndarray
    trigrams: np.ndarray
    offsets: np.ndarray

    def used_by(self, windows: np.ndarray) -> tuple[WordInputs, np.ndarray]:
        """Return the inputs for the words in ``windows``, and the windows reindexed to match."""
        unique_ids, reindexed = np.unique(
            np.append(PADDING, windows), return_inverse=True
        )
        starts = self.offsets[unique_ids[1:]]
        lengths = np.diff(self.offsets)[unique_ids[1:]]
        inputs = WordInputs(
            self.rows[unique_ids[1:]],
            self.trigrams[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths),
        )
        return inputs, reindexed[1:].reshape(windows.shape) - 1


def init_weights(
    word_priors: np.ndarray, n_units: int, rng: np.random.Generator
) -> Weights:
    """Initialize layers randomly and embeddings to zero, with each word's prior in dimension 0."""

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-2] ** -0.5, shape)

    weights = {
        "words": np.pad(word_priors[:, None], ((0, 0), (0, _EMBEDDING_SIZE - 1))),
        "trigrams": np.zeros((N_TRIGRAM_BUCKETS, _EMBEDDING_SIZE)),
        "attention": np.zeros(2 * n_units),
        "output": init_layer(2 * n_units, 1)[:, 0],
        "output_bias": np.zeros(1),
    }
    for direction in _DIRECTIONS:
        weights[f"{direction}_input"] = init_layer(3, 2 * _EMBEDDING_SIZE, n_units)
        weights[f"{direction}_state"] = init_layer(3, n_units, n_units) / 2
        weights[f"{direction}_bias"] = np.zeros((3, 1, n_units))
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """Computes ``logits`` and their gradients for word ids of shape (step, window)."""

    def __init__(self, weights: Weights, inputs: WordInputs, windows: np.ndarray):
        self._weights = weights
        self._inputs = inputs
        self._windows = windows
        self._embedded = _embed(weights, inputs)
        self._traces: dict[str, list] = {direction: [] for direction in _DIRECTIONS}
        self._states = _read(
            weights,
            _project_gate_inputs(weights, self._embedded),
            windows,
            self._traces,
        )
        self._attention, self._votes, self.logits = _attention_pool(
            weights, self._states, windows
        )

    def gradients(self, d_logits: np.ndarray) -> Weights:
        """Compute all weight gradients of ``d_logits @ logits`` by backpropagation through time."""
        weights, states = self._weights, self._states
        d_step_logits = self._attention * d_logits
        d_scores = d_step_logits * (
            self._votes - (self._attention * self._votes).sum(axis=0)
        )
        gradients = {
            "output_bias": d_logits.sum(keepdims=True),
            "output": np.tensordot(d_step_logits, states, 2),
            "attention": np.tensordot(d_scores, states, 2),
        }
        d_states = d_step_logits[..., None] * weights["output"]
        d_states += d_scores[..., None] * weights["attention"]

        embedded = self._embedded[self._windows.ravel()]
        d_embedded = np.zeros_like(self._embedded)
        for (direction, order), d_direction_states in zip(
            _DIRECTIONS.items(), np.split(d_states, 2, axis=2)
        ):
            d_gates, gradients[f"{direction}_state"] = _backprop_through_time(
                weights[f"{direction}_state"],
                self._traces[direction],
                d_direction_states[order],
            )
            d_gates = d_gates[:, order].reshape(3, len(embedded), -1)
            gradients[f"{direction}_bias"] = d_gates.sum(axis=1, keepdims=True)
            gradients[f"{direction}_input"] = embedded.T @ d_gates
            d_inputs = (d_gates @ weights[f"{direction}_input"].mT).sum(axis=0)
            np.add.at(d_embedded, self._windows.ravel(), d_inputs)

        d_words, d_trigram_means = np.split(d_embedded[:PADDING], 2, axis=1)
        lengths = np.diff(self._inputs.offsets)
        d_trigrams = np.repeat(d_trigram_means / lengths[:, None], lengths, axis=0)
        gradients |= {
            name: np.zeros_like(weights[name]) for name in ("words", "trigrams")
        }
        np.add.at(gradients["words"], self._inputs.rows, d_words)
        np.add.at(gradients["trigrams"], self._inputs.trigrams, d_trigrams)
        return gradients


def window_logits(
    weights: Weights, inputs: WordInputs, windows: np.ndarray, batch_size: int = 1024
) -> np.ndarray:
    """Compute window logits in batches, without caching activations for backpropagation."""
    gate_inputs = _project_gate_inputs(weights, _embed(weights, inputs))
    batches = np.split(windows, range(batch_size, windows.shape[1], batch_size), axis=1)
    return np.concatenate(
        [
            _attention_pool(weights, _read(weights, gate_inputs, batch, {}), batch)[2]
            for batch in batches
        ]
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _embed(weights: Weights, inputs: WordInputs) -> np.ndarray:
    """Return one embedding per distinct word, plus a final row of zeros for ``PADDING``."""
    pooled_trigrams = np.add.reduceat(
        weights["trigrams"].take(inputs.trigrams, axis=0), inputs.offsets[:-1]
    )
    pooled_trigrams /= np.diff(inputs.offsets)[:, None]
    return np.pad(
        np.hstack([weights["words"].take(inputs.rows, axis=0), pooled_trigrams]),
        ((0, 1), (0, 0)),
    )


def _project_gate_inputs(
    weights: Weights, embedded: np.ndarray
) -> dict[str, np.ndarray]:
    """Precompute gate input projections once per distinct word instead of once per occurrence."""
    return {
        direction: embedded @ weights[f"{direction}_input"]
        + weights[f"{direction}_bias"]
        for direction in _DIRECTIONS
    }


def _read(
    weights: Weights,
    gate_inputs: dict[str, np.ndarray],
    windows: np.ndarray,
    activations: dict[str, list],
) -> np.ndarray:
    """Run the GRU in both directions and return the concatenated hidden states.

    Each step's intermediate values are appended to ``activations``, unless it is an empty dict.
    """
    states = np.empty((*windows.shape, len(weights["output"])), weights["output"].dtype)
    for (direction, order), direction_states in zip(
        _DIRECTIONS.items(), np.split(states, 2, axis=2)
    ):
        state = np.zeros_like(direction_states[0])
        for word_ids, step_output in zip(windows[order], direction_states[order]):
            input_proj = gate_inputs[direction].take(word_ids, axis=1)
            state_proj = state @ weights[f"{direction}_state"]
            reset, update = sigmoid(input_proj[:2] + state_proj[:2])
            candidate = np.tanh(input_proj[2] + reset * state_proj[2])
            if activations:
                activations[direction].append(
                    (state, reset, update, candidate, state_proj[2])
                )
            step_output[:] = state = candidate + update * (state - candidate)
    return states


def _backprop_through_time(
    state_weights: np.ndarray, activations: list, d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the per-step gate inputs and recurrent weights for one direction."""
    d_gates = np.empty((3, *d_states.shape), d_states.dtype)
    d_weights = np.zeros_like(state_weights)
    d_state = 0
    for step, (prev_state, reset, update, candidate, candidate_state_proj) in reversed(
        list(enumerate(activations))
    ):
        d_state = d_state + d_states[step]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_reset = d_candidate * candidate_state_proj * reset * (1 - reset)
        d_gates[:, step] = d_reset, d_update, d_candidate
        d_state_proj = np.stack([d_reset, d_update, d_candidate * reset])
        d_weights += prev_state.T @ d_state_proj
        d_state = d_state * update + (d_state_proj @ state_weights.mT).sum(axis=0)
    return d_gates, d_weights


def _attention_pool(
    weights: Weights, states: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the attention weights, per-step logits and pooled logits."""
    heads = np.stack([weights["attention"], weights["output"]])
    scores, step_logits = (heads @ states.reshape(windows.size, -1).T).reshape(
        2, *windows.shape
    )
    scores[windows == PADDING] -= 1e4
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return (
        attention,
        step_logits,
        (attention * step_logits).sum(axis=0) + weights["output_bias"],
    )
