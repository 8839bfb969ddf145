"""Segment text into SentencePiece tokens using a suffix array.

The chunks in a batch are concatenated and indexed. Binary search finds the suffix range for each
piece, and each occurrence becomes a lattice edge between two byte positions. Edges are sorted by
end offset within their chunk and relaxed in that order, vectorised across all chunks.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from worktrail.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    run_starts,
)
from worktrail.llm.tokens.piece_model import PieceModel

# UTF-8 never uses this byte, so no piece matches across it.
_SEPARATOR = b"\xff"
_NO_MERGE_RANK = np.iinfo(np.int32).max
_PAIR_CACHE_SLOTS = 1_000_003


class Edges(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray


def _prefixes(text: np.ndarray, width: int) -> np.ndarray:
    """Return the first ``width`` bytes of each suffix, one row per suffix."""
    padded = np.append(text, np.full(width - 1, _SEPARATOR[0], np.uint8))
    return np.ascontiguousarray(sliding_window_view(padded, width))


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first ``depth`` bytes."""
    keys = _prefixes(text, 8).view(">u8").ravel().astype(np.uint64)
    prefix_len = 8
    order = np.argsort(keys)
    while prefix_len < depth:
        ranks = np.full(len(text) + prefix_len, len(text) + 1, np.uint64)
        ranks[order] = np.cumsum(run_starts(keys[order]))
        keys = ranks[: len(text)] << 32 | ranks[prefix_len:]
        order = np.argsort(keys)
        prefix_len = 2 * prefix_len
    return order


class UnigramRelaxation:
    """Viterbi relaxation for unigram models: keep the best path's final edge at each position."""

    def __init__(self, model: PieceModel):
        self._scores = model.scores

    def relax(
        self,
        edge_batches: Iterator[Edges],
        is_start: np.ndarray,
        backpointers: np.ndarray,
    ) -> None:
        best_scores = np.where(is_start, 0.0, -np.inf)
        for start, end, piece in edge_batches:
            score = best_scores[start] + self._scores[piece]
            np.maximum.at(best_scores, end, score)
            is_best = score == best_scores[end]
            backpointers[end[is_best]] = piece[is_best]


class BpeRelaxation:
    """Edge relaxation for BPE models, whose scores are merge priorities and are not additive.

    A piece sequence is a valid BPE encoding if and only if every adjacent pair, encoded in
    isolation, yields the same two pieces. Each position therefore keeps the one edge compatible
    with the piece selected at that edge's start, which reproduces the model's own segmentation.
    """

    def __init__(self, model: PieceModel):
        self._size = len(model.surfaces)
        histories = [
            [(piece_id, piece_id, _NO_MERGE_RANK)] for piece_id in range(self._size)
        ]
        self._reachable = np.ones(self._size, bool)
        merge_ranks = {self._size**2: _NO_MERGE_RANK}
        for text, piece_id in model.ids.items():
            histories[piece_id] = self._history(text, model)
            self._reachable[piece_id] = histories[piece_id][-1][0] == piece_id
            for left in accumulate(text[:-1]):
                if left in model.ids and (right := text[len(left) :]) in model.ids:
                    merge_ranks[model.ids[left] * self._size + model.ids[right]] = (
                        model.ranks[text]
                    )
        self._first_step = lengths_to_offsets([len(history) for history in histories])
        steps = np.array([step for history in histories for step in history], np.int32)
        self._head, self._tail, self._next_rank = np.ascontiguousarray(steps.T)
        self._joined, self._join_rank = np.ascontiguousarray(
            np.array(sorted(merge_ranks.items())).T
        )
        self._verdicts: np.ndarray | None = None

    @staticmethod
    def _history(text: str, model: PieceModel) -> list[tuple[int, int, int]]:
        """Return (first symbol id, last symbol id, next merge rank) per BPE step on ``text``."""
        symbols, steps = list(text), []
        while True:
            ranks = [
                model.ranks.get(left + right, _NO_MERGE_RANK)
                for left, right in pairwise(symbols)
            ]
            rank = min(ranks, default=_NO_MERGE_RANK)
            steps.append((model.ids[symbols[0]], model.ids[symbols[-1]], rank))
            if rank == _NO_MERGE_RANK:
                return steps
            idx = ranks.index(rank)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]

    def _replay(self, pairs: np.ndarray) -> np.ndarray:
        """Replay each pair's merges in rank order; return True where none crosses the boundary."""
        left, right = np.divmod(pairs, self._size)
        is_compatible = self._reachable[right]
        left = self._first_step[left]
        right = self._first_step[right]
        active = np.arange(len(pairs))
        while len(active):
            boundary = (
                self._tail[left].astype(np.int64) * self._size + self._head[right]
            )
            idx = np.searchsorted(self._joined, boundary)
            cross_rank = np.where(
                self._joined[idx] == boundary, self._join_rank[idx], _NO_MERGE_RANK
            )
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            crosses_boundary = (cross_rank < left_rank) & (cross_rank <= right_rank)
            is_compatible[active[crosses_boundary]] = False
            has_next = ~crosses_boundary & (
                np.minimum(left_rank, right_rank) < _NO_MERGE_RANK
            )
            left_first = left_rank <= right_rank
            left = (left + left_first)[has_next]
            right = (right + ~left_first)[has_next]
            active = active[has_next]
        return is_compatible

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check pair compatibility with ``_replay``, caching each as ``2 * pair + result``."""
        if self._verdicts is None:
            self._verdicts = np.full(_PAIR_CACHE_SLOTS, -1, np.int64)
        pairs = left.astype(np.int64) * self._size + right
        entries = self._verdicts[pairs % _PAIR_CACHE_SLOTS]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            entries[misses] = 2 * pairs[misses] + self._replay(pairs[misses])
            self._verdicts[pairs[misses] % _PAIR_CACHE_SLOTS] = entries[misses]
        return (entries & 1).astype(bool)

    def relax(
        self,
        edge_batches: Iterator[Edges],
        is_start: np.ndarray,
        backpointers: np.ndarray,
    ) -> None:
        for start, end, piece in edge_batches:
            is_compatible = self._stay_apart(backpointers[start], piece)
            is_valid = np.where(is_start[start], self._reachable[piece], is_compatible)
            backpointers[end[is_valid]] = piece[is_valid]


class Segmenter:
    """Encodes chunks of normalised text as token ids, packed as 32-bit integers."""

    def __init__(self, model: PieceModel):
        self._rule = BpeRelaxation(model) if model.is_bpe else UnigramRelaxation(model)
        self._byte_ids = model.byte_ids
        self._lengths = np.array([len(surface) for surface in model.surfaces])
        pieces = sorted(model.ids, key=str.encode)
        self._ids = np.array([model.ids[piece] for piece in pieces], np.int32)
        self._is_character = np.zeros(len(model.surfaces), bool)
        self._is_character[self._ids] = [len(piece) == 1 for piece in pieces]
        self._width = int(self._lengths[self._ids].max())
        self._least, self._greatest = (
            np.array([piece.encode().ljust(self._width, fill) for piece in pieces])
            for fill in (b"\0", _SEPARATOR)
        )

    def _occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of each piece match, with byte fallback for unknown characters."""
        order = suffix_array(text, self._width)
        suffixes = _prefixes(text, self._width).view(self._least.dtype).ravel()
        first = np.searchsorted(suffixes, self._least, "left", sorter=order)
        counts = (
            np.searchsorted(suffixes, self._greatest, "right", sorter=order) - first
        )
        starts = order[concat_ranges(first, counts)]
        pieces = np.repeat(self._ids, counts)
        is_single_char = self._is_character[pieces]
        is_unmatched = text != _SEPARATOR[0]
        is_unmatched[
            concat_ranges(starts[is_single_char], self._lengths[pieces[is_single_char]])
        ] = False
        fallback_idx = np.flatnonzero(is_unmatched)
        return np.append(starts, fallback_idx), np.append(
            pieces, self._byte_ids[text[fallback_idx]]
        )

    def _waves(self, text: np.ndarray, local_offsets: np.ndarray) -> Iterator[Edges]:
        """Yield edges batched by end offset within their chunk, in ascending order."""
        starts, pieces = self._occurrences(text)
        ends = starts + self._lengths[pieces]
        order = np.argsort(local_offsets[ends], kind="stable")
        starts = starts[order]
        ends = ends[order]
        pieces = pieces[order]
        for low, high in pairwise(run_offsets(local_offsets[ends])):
            yield Edges(starts[low:high], ends[low:high], pieces[low:high])

    def __call__(self, chunks: list[bytes]) -> np.ndarray:
        text = np.frombuffer(_SEPARATOR.join(chunks) + _SEPARATOR, np.uint8)
        ends = np.flatnonzero(text == _SEPARATOR[0])
        sizes = np.diff(ends, prepend=-1)
        local_offsets = concat_ranges(np.zeros_like(sizes), sizes).astype(
            np.min_scalar_type(sizes.max())
        )
        backpointers = np.zeros(len(text), np.int32)
        self._rule.relax(
            self._waves(text, local_offsets), local_offsets == 0, backpointers
        )
        on_path, cursors = np.zeros(len(text), bool), ends
        while len(cursors := cursors[local_offsets[cursors] > 0]):
            on_path[cursors] = True
            cursors = cursors - self._lengths[backpointers[cursors]]
        path = np.flatnonzero(on_path)
        ids = RaggedArray(
            backpointers[path], np.searchsorted(path, lengths_to_offsets(sizes))
        )
        return ids.to_binary().to_numpy(zero_copy_only=False)
