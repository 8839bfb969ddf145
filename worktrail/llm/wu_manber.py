"""Wu-Manber multi-pattern search (1994) over sequences of integer symbols.

The block of symbols ending at the cursor is looked up in the *shift* table, which gives how far
the cursor can advance without skipping a match. When the shift is zero, the block hash selects a
bucket of candidate patterns, which are filtered by prefix hash and verified by direct comparison.
"""

import numpy as np

from worktrail.llm.arrays import mix64

_MAX_BLOCK_SIZE = 3
_SLOTS_PER_BLOCK = 8
_SYMBOLS_PER_CURSOR = 256


class WuManber:
    """Finds all occurrences of distinct, equal-length patterns, given as the rows of an array."""

    def __init__(self, patterns: np.ndarray):
        self._patterns = patterns
        n_patterns, self.length = patterns.shape
        self._block = min(_MAX_BLOCK_SIZE, (self.length + 1) // 2)
        self._slot_bits = max(12, (_SLOTS_PER_BLOCK * patterns.size).bit_length())
        symbols = patterns.ravel()
        ends = np.arange(1, n_patterns + 1) * self.length
        max_shift = min(self.length - self._block + 1, np.iinfo(np.uint8).max)
        self._shifts = np.full(1 << self._slot_bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(symbols, ends - shift)] = shift
        keys = self._bucket_keys(symbols, ends)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def _slots(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the block preceding each offset in ``ends`` to a shift table slot."""
        hashes = np.zeros(len(ends), np.uint64)
        for lookback in range(1, self._block + 1):
            hashes = mix64(hashes + symbols[ends - lookback].astype(np.uint64))
        return (hashes >> (64 - self._slot_bits)).astype(np.int64)

    def _bucket_keys(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack the suffix (high bits) and prefix (low bits) hashes of windows ending at ``ends``."""
        prefix_hashes = self._slots(symbols, ends - self.length + self._block)
        return self._slots(symbols, ends) << self._slot_bits | prefix_hashes

    def _stops(self, symbols: np.ndarray) -> np.ndarray:
        """Find zero-shift positions using a vectorised scan with one cursor per input segment."""
        cursors = np.arange(self.length, len(symbols) + 1, _SYMBOLS_PER_CURSOR)
        limits = np.minimum(cursors + _SYMBOLS_PER_CURSOR, len(symbols) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(symbols, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < limits
            cursors = cursors[in_bounds]
            limits = limits[in_bounds]
        return np.concatenate(candidate_ends)

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        ends = self._stops(symbols)
        keys = self._bucket_keys(symbols, ends)
        probes, bucket_ends = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        starts = ends - self.length
        pattern_ids = np.full(len(ends), -1)
        pending = np.flatnonzero(probes < bucket_ends)
        while len(pending):
            candidates = self._by_bucket[probes[pending]]
            windows = symbols[starts[pending, None] + np.arange(self.length)]
            is_match = (windows == self._patterns[candidates]).all(axis=1)
            pattern_ids[pending[is_match]] = candidates[is_match]
            probes[pending] += 1
            pending = pending[~is_match & (probes[pending] < bucket_ends[pending])]
        return starts[pattern_ids >= 0], pattern_ids[pattern_ids >= 0]
