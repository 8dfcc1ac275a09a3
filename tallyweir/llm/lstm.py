"""A small bidirectional LSTM in NumPy that outputs one logit per timestep."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyweir.llm.batches import expand_ranges, lengths_to_offsets

Weights = dict[str, np.ndarray]


class Batch(NamedTuple):
    """Concatenated sequences and their lengths, with one input row and label per timestep."""

    inputs: np.ndarray
    labels: np.ndarray
    lengths: Sequence[int]


@dataclass(frozen=True)
class BiLstm:
    """A dense layer, forward and backward LSTMs, and a linear output layer over all three.

    Sequences are packed time-major, longest first, to avoid padding. The recurrent arrays have
    the direction as their first axis, so both directions are computed in the same loop.
    """

    weights: Weights

    @classmethod
    def new(cls, input_size: int, hidden_size: int, rng: np.random.Generator) -> BiLstm:
        """Create a network with randomly initialised weights."""
        shapes = {
            "embed": (input_size, hidden_size),
            "input": (2, hidden_size, 4 * hidden_size),
            "recurrent": (2, hidden_size, 4 * hidden_size),
            "gate_bias": (2, 1, 4 * hidden_size),
            "read": (3, hidden_size),
        }
        return cls(
            {k: rng.normal(0, 0.05, v).astype(np.float32) for k, v in shapes.items()}
        )

    def logits(self, inputs: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
        """Return one logit per row of ``inputs``, which holds sequences of the given lengths."""
        return self._forward(inputs, *_pack_sequences(lengths), trace=None)[0]

    def gradients(self, batch: Batch) -> Weights:
        """Compute the gradient of the mean logistic loss by backpropagation through time."""
        w, trace = self.weights, []
        rows, offsets = _pack_sequences(batch.lengths)
        logits, layers = self._forward(batch.inputs, rows, offsets, trace)
        d_logits = (_sigmoid(logits) - batch.labels) / len(logits)
        d_layers = d_logits[:, None] * w["read"][:, None]
        d_states = np.stack([d_layers[1][rows[0]], d_layers[2][rows[1]]])
        d_gates = np.empty((*rows.shape, w["input"].shape[2]), d_logits.dtype)
        d_recurrent = np.zeros_like(w["recurrent"])
        d_state, d_cell = np.zeros(
            (2, 2, len(batch.lengths), layers.shape[2]), d_logits.dtype
        )
        for (start, stop), step in reversed(list(zip(pairwise(offsets), trace))):
            state, cell, in_gate, forget_gate, out_gate, candidate, cell_tanh = step
            count = stop - start
            d_out = d_states[:, start:stop] + d_state[:, :count]
            d_next_cell = d_cell[:, :count] + d_out * out_gate * (1 - cell_tanh**2)
            d_gates[:, start:stop] = d_step = np.concatenate(
                [
                    d_next_cell * candidate * in_gate * (1 - in_gate),
                    d_next_cell * cell * forget_gate * (1 - forget_gate),
                    d_out * cell_tanh * out_gate * (1 - out_gate),
                    d_next_cell * in_gate * (1 - candidate**2),
                ],
                axis=2,
            )
            d_recurrent += state.mT @ d_step
            d_state[:, :count], d_cell[:, :count] = (
                d_step @ w["recurrent"].mT,
                d_next_cell * forget_gate,
            )
        d_embedded = d_layers[0]
        for direction, d_packed in enumerate(d_gates @ w["input"].mT):
            d_embedded[rows[direction]] += d_packed
        return {
            "embed": batch.inputs.T @ (d_embedded * (1 - layers[0] ** 2)),
            "input": layers[0][rows].mT @ d_gates,
            "recurrent": d_recurrent,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "read": d_logits @ layers,
        }

    def train(
        self,
        batches: Iterable[Batch],
        learning_rates: Iterable[float],
        weight_decay: float,
    ) -> None:
        """Run one Adam step with decoupled weight decay (AdamW) for each learning rate."""
        exp_avg = {name: np.zeros_like(value) for name, value in self.weights.items()}
        exp_avg_sq = {
            name: np.zeros_like(value) for name, value in self.weights.items()
        }
        for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
            for name, gradient in self.gradients(batch).items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                denominator = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-6
                update = exp_avg[name] / (1 - 0.9**step) / denominator
                self.weights[name] -= lr * (update + weight_decay * self.weights[name])

    def _forward(
        self,
        inputs: np.ndarray,
        rows: np.ndarray,
        offsets: list[int],
        trace: list | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        w = self.weights
        embedded = np.tanh(inputs @ w["embed"])
        hidden_size = embedded.shape[1]
        packed = embedded[rows]
        states = np.empty_like(packed)
        state = cell = np.zeros_like(packed)
        for start, stop in pairwise(offsets):
            state = state[:, : stop - start]
            cell = cell[:, : stop - start]
            gates = (
                packed[:, start:stop] @ w["input"]
                + state @ w["recurrent"]
                + w["gate_bias"]
            )
            activations, candidate = _sigmoid(gates[..., :-hidden_size]), np.tanh(
                gates[..., -hidden_size:]
            )
            in_gate, forget_gate, out_gate = (
                activations[..., k * hidden_size : (k + 1) * hidden_size]
                for k in range(3)
            )
            next_cell = forget_gate * cell + in_gate * candidate
            cell_tanh = np.tanh(next_cell)
            if trace is not None:
                trace.append(
                    (state, cell, in_gate, forget_gate, out_gate, candidate, cell_tanh)
                )
            state, cell = out_gate * cell_tanh, next_cell
            states[:, start:stop] = state
        layers = np.stack([embedded] * 3)
        layers[1][rows[0]], layers[2][rows[1]] = states
        return np.einsum("lnh,lh->n", layers, w["read"]), layers


def _pack_sequences(lengths: Sequence[int]) -> tuple[np.ndarray, list[int]]:
    """Return the time-major row indices for each direction and the offset of each timestep."""
    lengths = np.asarray(lengths, np.int64)
    steps = expand_ranges(np.zeros_like(lengths), lengths)
    seq_len = np.repeat(lengths, lengths)
    rows = np.stack(
        [np.lexsort((-seq_len, steps)), np.lexsort((-seq_len, seq_len - 1 - steps))]
    )
    return rows, lengths_to_offsets(np.bincount(steps)).tolist()


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
