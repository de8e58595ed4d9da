"""Compressed integer arrays with vectorized, in-place random access."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_HEADER_BYTES = 8


@dataclass(frozen=True, eq=False)
class PackedIntegers:
    """Bit-packed integers of up to 56 bits each, stored in ``data`` after a bit-width header."""

    data: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, width: int) -> PackedIntegers:
        """Pack the lowest ``width`` bits of each value."""
        as_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(as_bytes, axis=1, count=width, bitorder="little")
        data = np.pad(np.packbits(bits.ravel(), bitorder="little"), _HEADER_BYTES)
        data[0] = width
        return cls(data)

    @property
    def width(self) -> int:
        """The number of bits per value."""
        return int(self.data[0])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        int64_view = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=1)
        bit_offsets = positions * self.width + 8 * _HEADER_BYTES
        return int64_view[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self.width) - 1


@dataclass(frozen=True, eq=False)
class EliasFano:
    """Stores ``n`` non-decreasing integers below ``u`` in about ``2 + log2(u / n)`` bits each.

    The low bits of each value are bit-packed. The high bits, its *bucket*, are unary-coded:
    ``high`` has a 1 bit for every value and a 0 bit at the end of every bucket.
    """

    low: PackedIntegers
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode one or more values."""
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        one_positions = (values >> width) + np.arange(len(values))
        bits = np.zeros(one_positions[-1] + 2, bool)
        bits[one_positions] = True
        return cls(PackedIntegers.of(values, width), np.packbits(bits))

    def __len__(self) -> int:
        return len(self._ones)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self._ones[positions] - positions) << self.low.width | self.low[
            positions
        ]

    def successors(self, values: np.ndarray) -> np.ndarray:
        """Return the position of the first element >= each value, or ``len(self)`` if none."""
        buckets = values >> self.low.width
        low_bits = values & (1 << self.low.width) - 1
        positions = self._bucket_starts.take(buckets, mode="clip")
        remaining = self._bucket_starts.take(buckets + 1, mode="clip") - positions
        pending = np.flatnonzero(remaining)
        starts = positions[pending]
        remaining = remaining[pending]
        low_bits = low_bits[pending]
        while len(pending):
            half = remaining >> 1
            search_right = self.low[starts + half] < low_bits
            positions[pending] = starts = starts + search_right * (remaining - half)
            active = np.flatnonzero(half)
            pending, starts = pending[active], starts[active]
            remaining = half[active]
            low_bits = low_bits[active]
        return positions

    # The two select indexes are not persisted. They are built lazily from ``high``.
    @cached_property
    def _ones(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self.high).view(bool))

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        zero_positions = np.flatnonzero(np.unpackbits(~self.high).view(bool))
        return np.append(0, zero_positions - np.arange(len(zero_positions)))
