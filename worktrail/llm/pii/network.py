"""A character-level bidirectional LSTM with a linear-chain CRF layer, and its gradients.

Arrays are time-major with the batch of windows on the last axis, so that each time step works on
contiguous rows. During training, both directions are computed together along an axis of length two.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np

from worktrail.llm.arrays import code_points

# ASCII characters use their code points as symbol ids.
NON_ASCII, PADDING = 128, 129
N_SYMBOLS = 130

_CHAR_CLASSES = (
    string.digits,
    string.ascii_letters,
    string.ascii_uppercase,
    string.whitespace,
)
# Symbol and character-class embeddings are summed, which gives rare symbols a sensible starting point.
_FEATURES = np.hstack(
    [
        np.eye(N_SYMBOLS),
        [
            [chr(code) in char_class for char_class in _CHAR_CLASSES]
            for code in range(N_SYMBOLS)
        ],
    ]
).astype(np.float32)

# With this many squarings in ``_one_plus_exp``, sigmoid and tanh are accurate to about 0.0001.
_SQUARINGS = 6
# Stored as arrays because NumPy would convert Python scalars on every call.
_HALF, _ROOT_HALF, _ONE, _TWO = (np.array(x, np.float32) for x in (0.5, 0.5**0.5, 1, 2))
_CACHE_LINE = 64
# Finished windows are dropped from the batch in blocks of this size.
_WINDOW_TRIM_STEP = 32


def encode_symbols(text: str) -> np.ndarray:
    return np.minimum(code_points(text), NON_ASCII).astype(np.uint8)


def _one_plus_exp(values: np.ndarray, n_squarings: int) -> None:
    """Map each ``(1 + z / n) * _ROOT_HALF`` to ``1 + exp(z)`` in place, with n = 2 ** n_squarings.

    Uses the second-order Taylor approximation of ``exp(z / n)`` raised to the n-th power, which is
    valid for z >= -n. Unlike exp and tanh, NumPy vectorises these operations on every processor.
    """
    np.square(values, out=values)
    values += _HALF
    for _ in range(n_squarings):
        np.square(values, out=values)
    values += _ONE


def _allocate_aligned(n_rows: int, width: int) -> np.ndarray:
    """Allocate an uninitialised, cache-line-aligned array so vector loads do not span two lines."""
    n_bytes = 4 * n_rows * width
    buffer = np.empty(n_bytes + _CACHE_LINE, np.uint8)
    start = -buffer.ctypes.data % _CACHE_LINE
    return buffer[start : start + n_bytes].view(np.float32).reshape(n_rows, width)


def _resize_state(state: np.ndarray, width: int) -> np.ndarray:
    """Resize ``state`` to ``width`` windows by truncating it or repeating its last column."""
    resized = _allocate_aligned(len(state), width)
    resized[:, : state.shape[1]] = state[:, :width]
    resized[:, state.shape[1] :] = state[:, -1:]
    return resized


def _trim_padded_windows(symbols: np.ndarray) -> list[np.ndarray]:
    """Return the symbols for each time step, dropping trailing windows with only padding left.

    In the backward direction these windows all share the same state, so one is kept to represent them.
    """
    window_numbers = np.arange(1, symbols.shape[1] + 1, dtype=np.int32)
    last_with_text = ((symbols != PADDING) * window_numbers).max(axis=1, initial=0)
    n_active = np.maximum.accumulate(last_with_text[::-1])[::-1]
    widths = (n_active // _WINDOW_TRIM_STEP + 1) * _WINDOW_TRIM_STEP
    return [row[:width] for row, width in zip(symbols, widths.tolist())]


class _LstmStep(NamedTuple):
    """Activations for one time step. ``inputs`` stacks the embedding, previous output and bias input."""

    inputs: np.ndarray
    gates: np.ndarray
    last_cell: np.ndarray
    squashed_cell: np.ndarray
    output: np.ndarray


def crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood of ``tags`` and its gradients using forward-backward."""
    max_scores = scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores - max_scores)
    exp_transitions = np.exp(transitions)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty_like(max_scores)
    for t in range(len(scores)):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scales[t] = forward[t].sum(axis=0)
        forward[t] /= scales[t]
    exp_scores /= scales
    for t in range(len(scores) - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (exp_scores[t] * backward[t])
    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        scores.dtype
    )
    expected = exp_transitions * (forward[:-1] @ (exp_scores * backward)[1:].mT).sum(
        axis=0
    )
    observed = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    loss = (
        (np.log(scales) + max_scores).sum()
        - (scores * one_hot).sum()
        - (transitions * observed).sum()
    )
    return float(loss), forward * backward - one_hot, expected - observed


class TaggerNetwork(NamedTuple):
    """BiLSTM-CRF weights. ``transitions[a, b]`` scores tag b after tag a, and tag 0 means "no span"."""

    embedding: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    transitions: np.ndarray

    @classmethod
    def random(
        cls, n_tags: int, n_units: int, n_inputs: int, rng: np.random.Generator
    ) -> TaggerNetwork:
        embedding = rng.normal(0, 0.5, (_FEATURES.shape[1], n_inputs))
        embedding[:N_SYMBOLS][_FEATURES[:, N_SYMBOLS:].any(axis=1)] *= 0.1
        recurrent = rng.normal(0, 0.12, (2, 4 * n_units, n_inputs + n_units + 1))
        recurrent[:, n_units : 2 * n_units, -1] = np.linspace(0, 1.5, n_units)
        weights = (
            embedding,
            recurrent,
            rng.normal(0, 0.1, (2, n_tags, n_units)),
            np.eye(n_tags) * 4,
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def _steps(self, symbols: np.ndarray) -> Iterator[_LstmStep]:
        """Run both LSTM directions. The first three gates (input, forget, output) are sigmoids."""
        n_units = self.readout.shape[2]
        n_windows = symbols.shape[1]
        embeddings = np.ascontiguousarray((_FEATURES @ self.embedding).T)
        cell = output = np.zeros((2, n_units, n_windows), embeddings.dtype)
        ones = np.ones((2, 1, n_windows), embeddings.dtype)
        for step_symbols in np.stack([symbols, symbols[::-1]], axis=1):
            inputs = np.concatenate(
                [embeddings.take(step_symbols, axis=1).swapaxes(0, 1), output, ones],
                axis=1,
            )
            gates = (
                (self.recurrent @ inputs)
                .reshape(2, 4, n_units, n_windows)
                .swapaxes(0, 1)
            )
            np.tanh(gates, out=gates)
            gates[:3] += 1
            gates[:3] *= 0.5
            prev_cell, cell = cell, gates[1] * cell
            cell += gates[0] * gates[3]
            tanh_cell = np.tanh(cell)
            output = gates[2] * tanh_cell
            yield _LstmStep(inputs, gates, prev_cell, tanh_cell, output)

    def _read_out(
        self, steps: Iterable[_LstmStep], length: int, n_windows: int
    ) -> np.ndarray:
        scores = np.zeros(
            (length, len(self.transitions), n_windows), self.readout.dtype
        )
        for t, step in enumerate(steps):
            forward_scores, backward_scores = self.readout @ step.output
            scores[t] += forward_scores
            scores[-1 - t] += backward_scores
        return scores

    def _outputs(
        self, direction: int, symbols: list[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Run one direction without storing activations. Each output overwrites the previous one."""
        embeddings = np.ascontiguousarray((_FEATURES @ self.embedding).T, np.float32)
        # A gate is 1 / (1 + exp(z)) and tanh is 2 / (1 + exp(z)) - 1, where z = -2 * pre-activation.
        exponents = -2 * self.recurrent[direction].astype(np.float32)
        exponent_bounds = abs(exponents[:, : len(embeddings)] @ embeddings).max(axis=1)
        exponent_bounds += abs(exponents[:, len(embeddings) :]).sum(axis=1)
        n_squarings = max(_SQUARINGS, int(exponent_bounds.max()).bit_length())
        weights = exponents * (_ROOT_HALF / 2**n_squarings)
        weights[:, -1] += _ROOT_HALF
        # Per-gate matrix products are small enough for BLAS to compute without repacking.
        gate_weights = weights.reshape(4, -1, weights.shape[1])
        # The cell state is stored pre-scaled for its tanh approximation.
        cell_scale, twice_cell_scale = (
            np.array(x * _ROOT_HALF / 2**_SQUARINGS) for x in (-2, -4)
        )

        inputs = np.zeros((weights.shape[1], 1))
        cell = np.zeros((self.readout.shape[2], 1))
        inputs[-1] = 1
        for width, rows in groupby(symbols, len):
            inputs = _resize_state(inputs, width)
            cell = _resize_state(cell, width)
            embedded = inputs[: len(embeddings)]
            output = inputs[len(embeddings) : -1]
            denominators = _allocate_aligned(len(weights), width).reshape(
                4, *cell.shape
            )
            input_denom, forget_denom, output_denom, candidate = denominators
            zeros = np.zeros_like(cell)
            for step_symbols in rows:
                embeddings.take(step_symbols, axis=1, out=embedded, mode="wrap")
                _one_plus_exp(
                    np.matmul(gate_weights, inputs, out=denominators), n_squarings
                )
                cell /= forget_denom
                np.divide(twice_cell_scale, candidate, out=candidate)
                candidate -= cell_scale
                candidate /= input_denom
                cell += candidate
                np.add(cell, _ROOT_HALF, out=output)
                _one_plus_exp(np.maximum(output, zeros, out=output), _SQUARINGS)
                np.divide(_TWO, output, out=output)
                output -= _ONE
                output /= output_denom
                yield output

    @np.errstate(over="ignore")
    def scores(self, symbols: np.ndarray, margin: int = 0) -> np.ndarray:
        """Return emission scores by position, tag and window. The ``margin`` at each end is context only.

        Trailing padding may be left unscored, which saves the most work if the longest windows come first.
        """
        end = len(symbols) - margin
        rows = _trim_padded_windows(symbols)
        scores = np.zeros(
            (end - margin, len(self.transitions), symbols.shape[1]), np.float32
        )
        for direction, stride in enumerate((1, -1)):
            outputs = islice(self._outputs(direction, rows[::stride]), margin, end)
            readout = self.readout[direction]
            for step_scores, output in zip(scores[::stride], outputs):
                active_scores = step_scores[:, : output.shape[1]]
                active_scores += readout @ output
        return scores

    def gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, TaggerNetwork]:
        """Compute the loss and gradients for a batch of tagged windows by backpropagation through time."""
        steps = list(self._steps(symbols))
        scores = self._read_out(steps, *symbols.shape)
        loss, d_scores, d_transitions = crf_gradients(scores, self.transitions, tags)
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        inputs, gates, prev_cell, tanh_cell, output = map(np.stack, zip(*steps))
        input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
        # Derivative of the cell state (the output, for the output gate) w.r.t. each pre-activation.
        d_gates = np.stack(
            [
                2 * input_gate * (1 - input_gate) * candidate,
                2 * forget_gate * (1 - forget_gate) * prev_cell,
                2 * (1 - output_gate) * output,
                (1 - candidate * candidate) * input_gate,
            ],
            axis=2,
        )
        d_output_d_cell = output_gate - output * tanh_cell
        d_output = self.readout.mT @ d_scores
        n_inputs = self.embedding.shape[1]
        d_gates_flat = d_gates.reshape(len(steps), 2, -1, symbols.shape[1])
        d_inputs = np.empty_like(inputs)
        d_output_next = 0
        d_cell = 0
        for t in reversed(range(len(steps))):
            d_output_total = d_output[t] + d_output_next
            d_cell = d_cell + d_output_total * d_output_d_cell[t]
            d_gates[t] *= np.stack([d_cell, d_cell, d_output_total, d_cell], axis=1)
            d_inputs[t] = self.recurrent.mT @ d_gates_flat[t]
            d_output_next = d_inputs[t, :, n_inputs:-1]
            d_cell = d_cell * forget_gate[t]
        d_embedded = (
            d_inputs[:, 0, :n_inputs] + d_inputs[::-1, 1, :n_inputs]
        ).swapaxes(0, 1)
        d_embeddings = [
            np.bincount(symbols.ravel(), row.ravel(), N_SYMBOLS) for row in d_embedded
        ]
        return loss, TaggerNetwork(
            embedding=(np.array(d_embeddings, d_embedded.dtype) @ _FEATURES).T,
            recurrent=(d_gates_flat @ inputs.mT).sum(axis=0),
            readout=(d_scores @ output.mT).sum(axis=0),
            transitions=d_transitions,
        )
