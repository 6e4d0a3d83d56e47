"""Elias-Fano coding of non-decreasing integers.

The low bits of each value are stored as they are; the high bits as gaps in
unary, one set bit per value.  That takes about two bits more per value than
the logarithm of the mean gap.  The position of every 256th set bit is kept,
so that a single value is found by scanning a few bytes.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from functools import cached_property

import numpy as np

SAMPLED = 256
_HEADER = struct.Struct("<qqB")


@dataclass(frozen=True)
class EliasFano:
    """A coded sequence; ``first`` is taken off every value before coding."""

    n: int
    first: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        if n == 0:
            none = np.zeros(0, np.uint8)
            return cls(0, 0, 0, none, none, np.zeros(0, np.uint32))
        if (np.diff(values) < 0).any():
            raise ValueError("the values must not decrease")
        rest = (values - values[0]).astype(np.uint64)
        low_bits = max(0, (int(rest[-1]) // n).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        lows = np.packbits((rest[:, None] >> shifts & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        ones = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1, np.uint8)
        bits[ones] = 1
        return cls(
            n, int(values[0]), low_bits, lows, np.packbits(bits, bitorder="little"), ones[::SAMPLED].astype(np.uint32)
        )

    def select(self, i: int) -> int:
        """The ``i``-th value."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at = int(self.samples[i // SAMPLED])
        byte = at // 8
        # Set bits in front of the sampled one within its byte don't count.
        wanted = i % SAMPLED + int(np.bitwise_count(self.highs[byte] & np.uint8((1 << at % 8) - 1)))
        while (ones := int(np.bitwise_count(self.highs[byte]))) <= wanted:
            wanted, byte = wanted - ones, byte + 1
        inside = np.flatnonzero(np.unpackbits(self.highs[byte : byte + 1], bitorder="little"))[wanted]
        high = byte * 8 + int(inside) - i
        return self.first + (high << self.low_bits | self._low(i))

    def _low(self, i: int) -> int:
        start = i * self.low_bits
        data = int.from_bytes(self.lows[start // 8 : (start + self.low_bits + 7) // 8].tobytes(), "little")
        return data >> start % 8 & (1 << self.low_bits) - 1

    @cached_property
    def values(self) -> np.ndarray:
        """All values."""
        if self.n == 0:
            return np.zeros(0, np.int64)
        ones = np.flatnonzero(np.unpackbits(self.highs, bitorder="little"))[: self.n]
        bits = np.unpackbits(self.lows, bitorder="little")[: self.n * self.low_bits].reshape(self.n, self.low_bits)
        lows = bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return self.first + ((ones - np.arange(self.n)) << self.low_bits | lows)

    def to_bytes(self) -> bytes:
        parts = [self.lows.tobytes(), self.highs.tobytes(), self.samples.astype("<u4").tobytes()]
        return _HEADER.pack(self.n, self.first, self.low_bits) + b"".join(
            len(part).to_bytes(8, "little") + part for part in parts
        )

    @classmethod
    def from_bytes(cls, data: bytes, at: int = 0) -> tuple[EliasFano, int]:
        """The sequence that starts at ``at``, and where it ends."""
        n, first, low_bits = _HEADER.unpack_from(data, at)
        at, parts = at + _HEADER.size, []
        for kind in (np.uint8, np.uint8, np.dtype("<u4")):
            size = int.from_bytes(data[at : at + 8], "little")
            parts.append(np.frombuffer(data, kind, size // np.dtype(kind).itemsize, at + 8))
            at += 8 + size
        return cls(n, first, low_bits, *parts), at
