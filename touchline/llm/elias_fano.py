"""Elias-Fano encoding of a non-decreasing sequence, with random access."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 64
_HEADER = "<III"


@dataclass(frozen=True)
class EliasFano:
    """A sequence of ``count`` values encoded in about ``2 + log2(last / count)`` bits each.

    The lowest ``low_bits`` bits of each value are bit-packed into ``low``. The upper bits of value ``i``
    set bit ``upper + i`` of ``high``, so they are recovered by selecting the ``i``-th set bit.
    ``ones_before`` is a rank index with one 32-bit count per block of ``high``, used to find the block to scan.
    """

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        if len(values) == 0 or (np.diff(values, prepend=0) < 0).any():
            raise ValueError("Values must exist, be at least 0 and never fall")
        low_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        unpacked_low = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(-1, 8),
            1,
            low_bits,
            bitorder="little",
        )
        high_positions = (values >> low_bits) + np.arange(len(values))
        blocks = np.zeros(
            (high_positions[-1] // (8 * BLOCK_BYTES) + 1, 8 * BLOCK_BYTES), bool
        )
        blocks.ravel()[high_positions] = True
        ones_before = np.searchsorted(
            high_positions, np.arange(len(blocks)) * 8 * BLOCK_BYTES
        ).astype("<u4")
        low = np.packbits(unpacked_low, bitorder="little")
        high = np.packbits(blocks, 1, bitorder="little")
        return cls(len(values), low_bits, low, high, ones_before)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions in ``high`` of the set bits with the given zero-based ranks."""
        block = np.searchsorted(self.ones_before, ranks, "right") - 1
        cumulative_ones = np.unpackbits(self.high[block], 1, bitorder="little").cumsum(
            1, dtype=np.int16
        )
        return block * 8 * BLOCK_BYTES + (
            cumulative_ones > (ranks - self.ones_before[block])[:, None]
        ).argmax(1)

    def take(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at the given indexes without decoding the rest."""
        indexes = np.asarray(indexes, np.int64)
        if ((indexes < 0) | (indexes >= self.count)).any():
            raise IndexError(f"Indexes must lie in range({self.count})")
        bit_offsets = np.arange(self.low_bits)
        bit_positions = indexes[:, None] * self.low_bits + bit_offsets
        low = (
            ((self.low[bit_positions >> 3] >> (bit_positions & 7)) & 1) << bit_offsets
        ).sum(1)
        return ((self.select(indexes) - indexes) << self.low_bits) | low

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER, self.count, self.low_bits, len(self.high))
        return (
            header
            + self.ones_before.tobytes()
            + self.high.tobytes()
            + self.low.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_bits, n_blocks = struct.unpack_from(_HEADER, data)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER))
        ones_before, high, low = np.split(
            body, [4 * n_blocks, (4 + BLOCK_BYTES) * n_blocks]
        )
        return cls(
            count,
            low_bits,
            low,
            high.reshape(n_blocks, BLOCK_BYTES),
            ones_before.view("<u4"),
        )
