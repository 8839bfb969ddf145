"""Array utilities for vectorized processing of text batches within a task."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike

_MAX_VECTORIZED_REPAIRS = 3

Step = Callable[[np.ndarray, np.ndarray], np.ndarray]


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype: DTypeLike = np.uint8) -> RaggedArray:
        """View the bytes of a string or binary array as ``dtype``. Nulls become empty rows."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = strings.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_owners(
        cls, values: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> RaggedArray:
        """Build from ``values`` and their ``row_indices``, which must be in ascending order."""
        return cls(values, np.searchsorted(row_indices, np.arange(n_rows + 1)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def owners_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each given position in ``values``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def take(self, indices: np.ndarray) -> RaggedArray:
        lengths = self.lengths[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def merged(self, group_offsets: np.ndarray) -> RaggedArray:
        """Concatenate groups of consecutive rows. ``group_offsets`` are measured in rows."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def sums(self) -> np.ndarray:
        """Return the sum of each row of integers or booleans."""
        totals = np.zeros(len(self), np.int64)
        nonempty = np.flatnonzero(self.lengths)
        totals[nonempty] = np.add.reduceat(
            self.values, self.offsets[nonempty], dtype=np.int64
        )
        return totals

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order, along with their counts."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_boundary = np.append(run_starts(values), True)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return RaggedArray(
            values[boundaries[:-1]], np.searchsorted(boundaries, self.offsets)
        ), np.diff(boundaries)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding each row's raw bytes."""
        data = np.ascontiguousarray(self.values).view(np.uint8)
        byte_offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def _repair_lanes_vectorized(
    step: Step, inputs: np.ndarray, states: np.ndarray, lanes: np.ndarray
) -> np.ndarray:
    """Recompute ``lanes`` until they converge to their stored states. Return those that do not."""
    state = states[-1][..., lanes - 1]
    for step_inputs, stored_states in zip(inputs, states):
        if not len(lanes):
            break
        state = step(state, step_inputs[..., lanes])
        is_changed = (
            (state != stored_states[..., lanes]).reshape(-1, len(lanes)).any(axis=0)
        )
        lanes = lanes[is_changed]
        state = state[..., is_changed]
        stored_states[..., lanes] = state
    return lanes


def _repair_lanes_sequentially(
    step: Step, inputs: np.ndarray, states: np.ndarray, lanes: np.ndarray
) -> None:
    """Recompute ``lanes`` and any affected downstream lanes, once each.

    Failure to converge from a wrong initial state is caused by periodic input, so most of these
    lanes are duplicates and can reuse a cached result.
    """
    stale_lanes, lane_cache = set(lanes.tolist()), {}
    for lane in range(min(stale_lanes, default=states.shape[-1]), states.shape[-1]):
        if lane not in stale_lanes:
            continue
        state = states[-1][..., [lane - 1]]
        lane_inputs = inputs[..., [lane]]
        cached_lane = lane_cache.setdefault(
            (state.tobytes(), lane_inputs.tobytes()), lane
        )
        if cached_lane == lane:
            lane_states = np.array(
                list(accumulate(lane_inputs, step, initial=state))[1:]
            )[..., 0]
        else:
            lane_states = states[..., cached_lane]
        if (lane_states[-1] != states[-1][..., lane]).any():
            stale_lanes.add(lane + 1)
        states[..., lane] = lane_states


def run_in_lanes(
    step: Step, inputs: np.ndarray, initial_state: np.ndarray
) -> np.ndarray:
    """Compute every state of ``state = step(state, input)`` over a sequence split into lanes.

    The first axis of ``inputs`` is the position within a lane and the last axis is the lane. All
    lanes run speculatively in parallel from ``initial_state``. Each is then recomputed from the
    previous lane's actual final state until it converges to its stored states, so the result
    matches a sequential left-to-right scan.
    """
    states = np.empty((len(inputs), *initial_state.shape), initial_state.dtype)
    state = initial_state
    for position, step_inputs in enumerate(inputs):
        states[position] = state = step(state, step_inputs)
    n_lanes = initial_state.shape[-1]
    lanes = np.arange(1, n_lanes)
    for _ in range(_MAX_VECTORIZED_REPAIRS):
        unconverged_lanes = _repair_lanes_vectorized(step, inputs, states, lanes)
        lanes = unconverged_lanes[unconverged_lanes < n_lanes - 1] + 1
    _repair_lanes_sequentially(step, inputs, states, lanes)
    return states
