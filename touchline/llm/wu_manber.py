"""Wu-Manber search for multiple equal-length patterns in a sequence of integer symbols.

Based on Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994).
"""

from __future__ import annotations

import numpy as np

from touchline.llm.arrays import GOLDEN_RATIO, concat_ranges

# Number of positions each cursor scans. All cursors advance together in one vectorised step.
SEGMENT_LENGTH = 512
_PREFIX_BITS = 32


def _hash(
    symbols: np.ndarray, starts: np.ndarray, length: int, bits: int
) -> np.ndarray:
    """Hash the ``length`` symbols at each start position to a value below ``2**bits``."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = (hashes + symbols[starts + offset].astype(np.uint64)) * GOLDEN_RATIO
    return (hashes >> (64 - bits)).astype(np.int64)


class WuManber:
    """Shift and hash tables for the patterns ``source[start:start + width]``, indexed in the order of ``starts``."""

    def __init__(self, source: np.ndarray, starts: np.ndarray, width: int) -> None:
        self.width = width
        self._source, self._starts = source, starts
        self._block = min(3, (width + 1) // 2)
        self._bits = min(24, (16 * width * len(starts)).bit_length())
        # Shift table: how far a window can advance before its final block aligns with some pattern.
        max_shift = width - self._block + 1
        self._shifts = np.full(2**self._bits, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self._shifts[self._suffix(source, starts - shift)] = shift
        # Sort patterns by suffix bucket, then by the hash of the prefix (everything before the suffix).
        keys = self._keys(source, starts)
        self._bucketed = np.argsort(keys, kind="stable")
        self._sorted_keys = keys[self._bucketed]

    def _suffix(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _hash(
            symbols, starts + self.width - self._block, self._block, self._bits
        )

    def _keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        prefix_hash = _hash(symbols, starts, self.width - self._block, _PREFIX_BITS)
        return self._suffix(symbols, starts) << _PREFIX_BITS | prefix_hash

    def stops(self, symbols: np.ndarray) -> np.ndarray:
        """Return the start positions of candidate windows that the shift table cannot rule out."""
        n_windows = max(0, len(symbols) - self.width + 1)
        cursors = np.arange(0, n_windows, SEGMENT_LENGTH)
        limits = np.minimum(cursors + SEGMENT_LENGTH, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._suffix(symbols, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, verified symbol by symbol."""
        starts = self.stops(symbols)
        keys = self._keys(symbols, starts)
        left, right = (
            np.searchsorted(self._sorted_keys, keys, side) for side in ("left", "right")
        )
        starts = np.repeat(starts, right - left)
        pattern_idx = self._bucketed[concat_ranges(left, right - left)]
        for offset in range(self.width):
            is_match = (
                symbols[starts + offset]
                == self._source[self._starts[pattern_idx] + offset]
            )
            starts = starts[is_match]
            pattern_idx = pattern_idx[is_match]
        return starts, pattern_idx
