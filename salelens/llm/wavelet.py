"""A wavelet matrix over token ids (Claude, Navarro and Ordóñez, 2015).

The ids are stored bit by bit, highest bit first.  After each bit-plane the
ids with a 0 bit move before those with a 1 bit, keeping their order.  Counts
of 1 bits per block of 512 answer ``rank`` in constant time, so any position,
count or occurrence is found from the planes alone, without decoding the ids.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 512
HEADER = struct.Struct("<4sIQ")
MAGIC = b"WVM1"


class WaveletMatrix:
    """Ids of at most 32 bits.  ``to_bytes`` and ``from_bytes`` give the stored form."""

    def __init__(self, size: int, zeros: np.ndarray, planes: np.ndarray, ranks: np.ndarray):
        self.size, self.zeros, self.planes, self.ranks = size, zeros, planes, ranks

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        blocks = len(ids) // BLOCK + 1
        planes = np.zeros((levels, blocks * BLOCK // 8), np.uint8)
        zeros = np.zeros(levels, np.uint64)
        for level in range(levels):
            ones = (ids & ids.dtype.type(1 << (levels - 1 - level))) != 0
            packed = np.packbits(ones, bitorder="little")
            planes[level, : len(packed)] = packed
            low = ids[~ones]
            zeros[level] = len(low)
            ids = np.concatenate([low, ids[ones]])
        per_block = np.bitwise_count(planes.view(np.uint64)).reshape(levels, blocks, -1).sum(axis=2, dtype=np.uint32)
        return cls(len(ids), zeros, planes, (np.cumsum(per_block, axis=1, dtype=np.uint32) - per_block).astype(np.uint32))

    def to_bytes(self) -> bytes:
        return HEADER.pack(MAGIC, len(self.zeros), self.size) + self.zeros.tobytes() + self.ranks.tobytes() + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, levels, size = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix")
        blocks, at = size // BLOCK + 1, HEADER.size
        zeros = np.frombuffer(data, np.uint64, levels, at)
        ranks = np.frombuffer(data, np.uint32, levels * blocks, at + zeros.nbytes).reshape(levels, blocks)
        planes = np.frombuffer(data, np.uint8, levels * blocks * BLOCK // 8, at + zeros.nbytes + ranks.nbytes).reshape(levels, -1)
        return cls(size, zeros, planes, ranks)

    def _ones_before(self, level: int, i: int) -> int:
        block = i // BLOCK
        bits = int.from_bytes(self.planes[level, block * BLOCK // 8 : (i + 7) // 8].tobytes(), "little")
        return int(self.ranks[level, block]) + (bits & ((1 << (i - block * BLOCK)) - 1)).bit_count()

    def _bits(self, token: int) -> list[int]:
        levels = len(self.zeros)
        return [token >> (levels - 1 - level) & 1 for level in range(levels)]

    def __getitem__(self, i: int) -> int:
        """The id at position ``i``."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        token = 0
        for level, zeros in enumerate(self.zeros):
            bit = int(self.planes[level, i // 8]) >> (i % 8) & 1
            ones = self._ones_before(level, i)
            i = int(zeros) + ones if bit else i - ones
            token = token << 1 | bit
        return token

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end`` (all positions by default)."""
        if token >> len(self.zeros):
            return 0
        start, end = 0, self.size if end is None else min(end, self.size)
        for level, bit in enumerate(self._bits(token)):
            a, b = self._ones_before(level, start), self._ones_before(level, end)
            start, end = (int(self.zeros[level]) + a, int(self.zeros[level]) + b) if bit else (start - a, end - b)
        return end - start

    def find(self, token: int, nth: int = 0) -> int:
        """The position of occurrence ``nth`` (from 0) of ``token``, or -1."""
        if not 0 <= nth < self.count(token):
            return -1
        low, high = 0, self.size - 1
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(token, middle + 1) > nth else (middle + 1, high)
        return low

    def ids(self) -> np.ndarray:
        """All ids in order."""
        levels = len(self.zeros)
        ids = np.zeros(self.size, np.uint16 if levels <= 16 else np.uint32)
        for level in range(levels - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)
            before, zeros = np.empty_like(ids), int(self.zeros[level])
            before[~ones] = ids[:zeros]
            before[ones] = ids[zeros:] | ids.dtype.type(1 << (levels - 1 - level))
            ids = before
        return ids
