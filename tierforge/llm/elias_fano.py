"""Elias-Fano coding of a non-decreasing sequence, with random access (Vigna, 2013).

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each. The low bits of each value are bit-packed. The high
bits are unary-coded: value ``i`` sets bit ``high + i`` of a bitmap. A rank directory of 32-bit counts, one per 512
bits, locates the ``i``-th set bit. The serialized layout is little-endian: header, rank directory, bitmap, low bits.
"""

import struct
from dataclasses import dataclass

import numpy as np

_BLOCK_BITS = 512
# Header fields: value count, low bits per value, bitmap block count.
_HEADER = "<III"


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_width: int
    ones_before: np.ndarray
    bitmap: np.ndarray
    low_bits: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = values.astype(np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must not decrease")
        count = len(values)
        max_value = int(values[-1]) if len(values) else 0
        low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        unary = np.zeros(
            (((max_value >> low_width) + count) // _BLOCK_BITS + 1, _BLOCK_BITS), bool
        )
        unary.flat[
            (values >> np.uint64(low_width)).astype(np.int64) + np.arange(count)
        ] = True
        popcounts = unary.sum(axis=1)
        value_bits = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(count, 8),
            axis=1,
            bitorder="little",
        )
        bitmap = np.packbits(unary, axis=1, bitorder="little")
        low_bits = np.packbits(value_bits[:, :low_width], bitorder="little")
        return cls(
            count,
            low_width,
            (np.cumsum(popcounts) - popcounts).astype("<u4"),
            bitmap,
            low_bits,
        )

    def select(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at ``positions``, decoding only one bitmap block per lookup."""
        if ((positions < 0) | (positions >= self.count)).any():
            raise IndexError(f"positions must be from 0 to {self.count - 1}")
        blocks = (
            np.searchsorted(self.ones_before, positions.astype(np.uint32), "right") - 1
        )
        ranks = np.cumsum(
            np.unpackbits(self.bitmap[blocks], axis=1, bitorder="little"),
            axis=1,
            dtype=np.int16,
        )
        offsets_in_block = (
            ranks > (positions - self.ones_before[blocks]).astype(np.int16)[:, None]
        ).argmax(axis=1)
        high = (blocks * _BLOCK_BITS + offsets_in_block - positions).astype(np.uint64)
        bit_offsets = positions[:, None] * self.low_width + np.arange(self.low_width)
        bits = (self.low_bits[bit_offsets >> 3] >> (bit_offsets & 7) & 1).astype(
            np.uint64
        )
        return high << np.uint64(self.low_width) | (
            bits << np.arange(self.low_width, dtype=np.uint64)
        ).sum(axis=1)

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER, self.count, self.low_width, len(self.bitmap))
        return (
            header
            + self.ones_before.tobytes()
            + self.bitmap.tobytes()
            + self.low_bits.tobytes()
        )

    @classmethod
    def read(cls, stream) -> "EliasFano":
        """Deserialize one sequence from a binary stream, leaving the stream positioned immediately after it."""
        count, low_width, n_blocks = struct.unpack(
            _HEADER, stream.read(struct.calcsize(_HEADER))
        )
        ones_before = np.frombuffer(stream.read(4 * n_blocks), "<u4")
        bitmap = np.frombuffer(
            stream.read(n_blocks * _BLOCK_BITS // 8), np.uint8
        ).reshape(n_blocks, -1)
        low_bits = np.frombuffer(stream.read(-(-count * low_width // 8)), np.uint8)
        return cls(count, low_width, ones_before, bitmap, low_bits)
