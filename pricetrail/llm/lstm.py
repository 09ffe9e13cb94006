"""A NumPy bidirectional LSTM that predicts a probability for each item in a batch of sequences."""

from collections.abc import Sequence

import numpy as np

from pricetrail.llm.fitting import Adam, sigmoid
from pricetrail.llm.ragged import lengths_to_offsets, row_indices, positions_in_row

_DIRECTION_INDEX = np.arange(2)[:, None]


def _pack_sequences(offsets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Pack sequences in time-major order, longest first, to avoid padding.

    Returns each item's forward and backward packed indices, and a slice for each time step.
    """
    lengths = np.diff(offsets)
    sequence_ids = row_indices(offsets)
    positions = positions_in_row(offsets)
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))[sequence_ids]
    bounds = lengths_to_offsets(np.bincount(positions))
    packed_idx = (
        np.stack([bounds[positions], bounds[lengths[sequence_ids] - 1 - positions]])
        + length_rank
    )
    return packed_idx, list(map(slice, bounds[:-1].tolist(), bounds[1:].tolist()))


class SequenceLabeller:
    """A BiLSTM labeller. Arrays have direction as their first axis, so both directions run together.

    Input is one `features` matrix with a row per item, plus the `offsets` of the sequences.
    """

    def __init__(self, input_size: int, hidden_size: int, dtype=np.float32):
        rng = np.random.default_rng(0)
        # Zero-initialise the input weights so that features unseen in training have no effect.
        self.parameters = [
            values.astype(dtype)
            for values in (
                np.zeros((2, input_size, 4 * hidden_size)),
                rng.normal(
                    0, 0.5 / hidden_size**0.5, (2, hidden_size, 4 * hidden_size)
                ),
                np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], hidden_size), (2, 1, 1)),
                rng.normal(0, 1 / hidden_size**0.5, (2, hidden_size, 1)),
                np.zeros(1),
            )
        ]
        self._width = hidden_size

    def probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self._forward(features, *_pack_sequences(offsets))[0]

    def _quarters(self, gates: np.ndarray) -> list[np.ndarray]:
        """Return views of the input, forget and output gates and the candidate cell state."""
        return [gates[..., n * self._width : (n + 1) * self._width] for n in range(4)]

    def _forward(
        self, features: np.ndarray, packed_idx: np.ndarray, steps: list[slice]
    ) -> tuple:
        w_input, w_recurrent, gate_bias, w_output, output_bias = self.parameters
        gates = np.empty((2, len(features), 4 * self._width), w_input.dtype)
        gates[_DIRECTION_INDEX, packed_idx] = features @ w_input + gate_bias
        cells, states = np.zeros((2, 2, len(features), self._width), w_input.dtype)
        cell = np.zeros_like(cells)
        state = np.zeros_like(states)
        for step in steps:
            step_gates = gates[:, step]
            batch_size = step.stop - step.start
            step_gates += state[:, :batch_size] @ w_recurrent
            step_gates[..., : -self._width] = sigmoid(step_gates[..., : -self._width])
            input_gate, forget_gate, output_gate, candidate = self._quarters(step_gates)
            np.tanh(candidate, out=candidate)
            cells[:, step] = cell = (
                forget_gate * cell[:, :batch_size] + input_gate * candidate
            )
            states[:, step] = state = output_gate * np.tanh(cell)
        logits = (states @ w_output)[_DIRECTION_INDEX, packed_idx, 0].sum(
            axis=0
        ) + output_bias
        return sigmoid(logits), gates, cells, states

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> list:
        """Compute mean cross-entropy gradients for `parameters` by backpropagation through time."""
        _, w_recurrent, _, w_output, _ = self.parameters
        packed_idx, steps = _pack_sequences(offsets)
        predictions, gates, cells, states = self._forward(features, packed_idx, steps)
        errors = ((predictions - labels) / len(labels)).astype(gates.dtype)
        grad_logits = np.empty((2, len(labels), 1), gates.dtype)
        grad_logits[_DIRECTION_INDEX, packed_idx, 0] = errors

        prev_cells = np.zeros_like(cells)
        prev_states = np.zeros_like(states)
        for prev_step, step in zip(steps, steps[1:]):
            prev_slice = slice(
                prev_step.start, prev_step.start + step.stop - step.start
            )
            prev_cells[:, step], prev_states[:, step] = (
                cells[:, prev_slice],
                states[:, prev_slice],
            )
        (input_gate, forget_gate, output_gate, candidate), tanh_cells = self._quarters(
            gates
        ), np.tanh(cells)
        grad_gates = np.concatenate(
            [candidate, prev_cells, tanh_cells, input_gate], axis=2
        )
        grad_gates[..., : -self._width] *= (gates * (1 - gates))[..., : -self._width]
        grad_gates[..., -self._width :] *= 1 - candidate**2

        grad_states = grad_logits * w_output.mT
        grad_cells = np.zeros_like(cells)
        dstate_dcell = output_gate * (1 - tanh_cells**2)
        for t in reversed(range(len(steps))):
            step = steps[t]
            grad_cell = (
                grad_cells[:, step] + grad_states[:, step] * dstate_dcell[:, step]
            )
            grad_gates[:, step] *= np.concatenate(
                [grad_cell, grad_cell, grad_states[:, step], grad_cell], axis=2
            )
            if t:
                prev_slice = slice(
                    steps[t - 1].start, steps[t - 1].start + grad_cell.shape[1]
                )
                grad_states[:, prev_slice] += grad_gates[:, step] @ w_recurrent.mT
                grad_cells[:, prev_slice] = grad_cell * forget_gate[:, step]
        return [
            features.T @ grad_gates[_DIRECTION_INDEX, packed_idx],
            prev_states.mT @ grad_gates,
            grad_gates.sum(axis=1, keepdims=True),
            states.mT @ grad_logits,
            errors.sum(keepdims=True),
        ]

    def fit(
        self, batches: Sequence[tuple], num_steps: int, learning_rate: float
    ) -> None:
        """Train for `num_steps` steps over shuffled batches, each a tuple of `gradients` arguments."""
        optimiser = Adam(self.parameters)
        rng = np.random.default_rng(0)
        epochs = [
            rng.permutation(len(batches)) for _ in range(0, num_steps, len(batches))
        ]
        for step, batch_idx in enumerate(np.concatenate(epochs)[:num_steps]):
            optimiser.step(
                self.gradients(*batches[batch_idx]),
                learning_rate * (1 - step / num_steps),
            )
