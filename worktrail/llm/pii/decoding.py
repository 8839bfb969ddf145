"""Sliding-window inference and Viterbi decoding for texts of arbitrary length.

The fixed-size windows overlap, so every character is scored once with context on both sides. Each
window is first decoded independently. Path scores are then propagated across window boundaries
until convergence, which gives the optimal tag sequence for the whole text.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from worktrail.llm.arrays import lengths_to_offsets, run_in_lanes, run_offsets
from worktrail.llm.pii.network import N_SYMBOLS, PADDING, TaggerNetwork, encode_symbols
from worktrail.llm.pii.patterns import KINDS, Span

STRIDE = 384
MARGIN = 32

# Sized so that a batch's gate activations fit in the CPU cache.
_WINDOWS_PER_BATCH = 1_216
# Path scores use 16-bit fixed point for exact sums. These set the units per nat and the minimum.
_FIXED_POINT_SCALE = 64
_MIN_SCORE = -8_000
_IS_ALPHANUMERIC = np.array([bytes([symbol]).isalnum() for symbol in range(N_SYMBOLS)])


def _to_fixed_point(scores: np.ndarray, axis: int | None) -> np.ndarray:
    """Quantize ``scores`` relative to the maximum along ``axis``. Overwrites the input."""
    scores -= scores.max(axis=axis, keepdims=True)
    scores *= _FIXED_POINT_SCALE
    lower_bound = np.full_like(scores[0], _MIN_SCORE)
    return np.maximum(scores, lower_bound, out=scores).astype(np.int16)


def _score_windows(network: TaggerNetwork, windows: np.ndarray) -> np.ndarray:
    """Score each row of ``windows``, returning integers with shape (position, tag, window)."""
    is_padding = windows == PADDING
    padding_order = np.argsort(is_padding[:, MARGIN:].sum(axis=1), kind="stable")
    scores = np.empty((STRIDE, len(network.transitions), len(windows)), np.int16)
    for batch_start in range(0, len(windows), _WINDOWS_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        symbols = windows[padding_order[batch_slice]].T.copy()
        # Mask the right margin of a text's last window, which contains the start of the next text.
        symbols[-MARGIN:, symbols[-MARGIN - 1] == PADDING] = PADDING
        scores[..., batch_slice] = _to_fixed_point(
            network.scores(symbols, MARGIN), axis=1
        )
    inverse_order = np.argsort(padding_order)
    for position_scores in scores:
        position_scores[:] = position_scores.take(inverse_order, axis=1, mode="wrap")
    padding_scores = np.where(
        np.arange(scores.shape[1]) == 0, 0, 2 * _MIN_SCORE
    ).astype(np.int16)
    np.copyto(
        scores, padding_scores[:, None], where=is_padding.T[MARGIN:-MARGIN, None].copy()
    )
    return scores


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the flattened Viterbi path for integer ``scores`` of shape (position, tag, window)."""
    n_tags, n_windows = scores.shape[1:]
    tie_break_weights = np.arange(n_tags, 0, -1, dtype=np.uint8)[:, None]

    def forward_step(path_scores: np.ndarray, emissions: np.ndarray) -> np.ndarray:
        path_scores = (path_scores[:, None] + transitions[:, :, None]).max(
            axis=0
        ) + emissions
        return path_scores - path_scores.max(axis=0)

    def backtrack_step(next_tags: np.ndarray, path_scores: np.ndarray) -> np.ndarray:
        totals = path_scores + transitions.take(next_tags, axis=1, mode="wrap")
        # Select the first top-scoring tag. NumPy's argmax would process windows one at a time.
        return n_tags - ((totals == totals.max(axis=0)) * tie_break_weights).max(axis=0)

    path_scores = run_in_lanes(
        forward_step, scores, np.zeros((n_tags, n_windows), scores.dtype)
    )
    tags = run_in_lanes(
        backtrack_step, path_scores[::-1, :, ::-1], np.zeros(n_windows, np.uint8)
    )
    return tags.T.ravel()[::-1]


def tag_spans(network: TaggerNetwork, texts: list[str]) -> list[list[Span]]:
    """Return spans of identically tagged characters for each text, expanded to word boundaries.

    Each text starts in a new window and is followed by padding, so texts are tagged independently.
    """
    offsets = lengths_to_offsets(
        [-(-(len(text) + MARGIN) // STRIDE) * STRIDE for text in texts]
    )
    symbols = np.full(offsets[-1] + 2 * MARGIN, PADDING, np.uint8)
    for start, text in zip(offsets + MARGIN, texts):
        symbols[start : start + len(text)] = encode_symbols(text)
    scores = _score_windows(
        network, sliding_window_view(symbols, STRIDE + 2 * MARGIN)[::STRIDE]
    )
    tags = viterbi_decode(
        scores, _to_fixed_point(network.transitions.copy(), axis=None)
    )
    in_word = _IS_ALPHANUMERIC.take(symbols[MARGIN - 1 : 1 - MARGIN])
    boundaries = np.flatnonzero(~(in_word[:-1] & in_word[1:]))
    runs = run_offsets(tags)
    pii_runs = np.flatnonzero(tags[runs[:-1]])
    starts = boundaries[np.searchsorted(boundaries, runs[pii_runs], side="right") - 1]
    ends = boundaries[np.searchsorted(boundaries, runs[pii_runs + 1])]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    span_records = np.column_stack(
        [rows, starts - offsets[rows], ends - offsets[rows], tags[runs[pii_runs]]]
    )
    spans = [[] for _ in texts]
    for row, start, end, tag in np.unique(span_records, axis=0).tolist():
        spans[row].append(Span(KINDS[tag - 1], start, end, learned=True))
    return spans
