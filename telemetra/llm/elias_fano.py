"""Monotone integer sequences in Elias-Fano form, read in bulk.

A sequence of m values below u takes about 2 + log2(u / m) bits a value: the
low bits are stored as they are, the high bits in unary, as a bit vector with a
one for each value and a zero for each step of the high part. All parts lie in
one buffer, which may be a memory-mapped file.
"""

from __future__ import annotations

import numpy as np

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_ONES = _BITS.sum(axis=1).astype(np.uint8)
#: Position of the r-th zero and of the r-th one (from 0) in each byte value; 8 where there are fewer.
_PLACE = np.full((2, 256, 9), 8, np.uint8)
for _bit in range(2):
    for _value in range(256):
        _found = np.flatnonzero(_BITS[_value] == _bit)
        _PLACE[_bit, _value, :len(_found)] = _found
_BLOCK = 8


class EliasFano:
    """Read-only view of an encoded sequence."""

    def __init__(self, buffer: np.ndarray):
        """``buffer`` holds bytes as :func:`encoded` returns them."""
        self.size, self.low_bits, high_bytes, blocks = (int(x) for x in buffer[:32].view(np.int64))
        low_bytes = 8 * (-(-self.size * self.low_bits // 64) + 2)
        self.low = buffer[32:32 + low_bytes].view(np.uint64)
        at = 32 + low_bytes
        self.zeros = buffer[at:at + 8 * blocks].view(np.int64)
        self.high = buffer[at + 8 * blocks:at + 8 * blocks + high_bytes]

    def _low(self, index: np.ndarray) -> np.ndarray:
        bit = index * self.low_bits
        word, shift = bit >> 6, (bit & 63).astype(np.uint64)
        first = self.low[word] >> shift
        # Shifting by 64 isn't defined, so the next word is shifted in two steps.
        rest = (self.low[word + 1] << np.uint64(1)) << (np.uint64(63) - shift)
        return ((first | rest) & np.uint64((1 << self.low_bits) - 1)).astype(np.int64)

    def _select(self, bit: int, rank: np.ndarray) -> np.ndarray:
        """Position of the ``rank``-th zero or one of the high part, from 0."""
        before = self.zeros if not bit else 8 * _BLOCK * np.arange(len(self.zeros)) - self.zeros
        block = np.searchsorted(before, rank, "right") - 1
        left = rank - before[block]
        byte = block * _BLOCK
        for _ in range(_BLOCK - 1):
            ones = _ONES[self.high[byte]].astype(np.int64)
            here = ones if bit else 8 - ones
            go = left >= here
            if not go.any():
                break
            left = np.where(go, left - here, left)
            byte = np.where(go, byte + 1, byte)
        return byte * 8 + _PLACE[bit, self.high[byte], np.minimum(left, 8)]

    def _after_zeros(self, count: np.ndarray) -> np.ndarray:
        """How many values have a high part below ``count``."""
        return np.where(count > 0, self._select(0, np.maximum(count - 1, 0)) + 1 - count, 0)

    def values(self, index: np.ndarray) -> np.ndarray:
        """The elements at the given places."""
        return (self._select(1, index) - index << self.low_bits) | self._low(index)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each value the index of the first element not below it, and whether it is equal."""
        high = values >> self.low_bits
        low = values & ((1 << self.low_bits) - 1)
        index, stop = self._after_zeros(high), self._after_zeros(high + 1)
        equal = np.zeros(len(values), bool)
        going = np.flatnonzero(index < stop)
        while len(going):
            found = self._low(index[going])
            equal[going[found == low[going]]] = True
            going = going[found < low[going]]
            index[going] += 1
            going = going[index[going] < stop[going]]
        return index, equal


def encoded(values: np.ndarray, universe: int) -> np.ndarray:
    """Bytes of a non-decreasing sequence of integers from 0 to below ``universe``."""
    size = len(values)
    low_bits = max(0, (universe // max(1, size)).bit_length() - 1)
    low = np.zeros(-(-size * low_bits // 64) + 2, np.uint64)
    if low_bits:
        bit = np.arange(size) * low_bits
        part = (values & ((1 << low_bits) - 1)).astype(np.uint64)
        shift = (bit & 63).astype(np.uint64)
        np.bitwise_or.at(low, bit >> 6, part << shift)
        over = shift + np.uint64(low_bits) > 64
        np.bitwise_or.at(low, (bit[over] >> 6) + 1, part[over] >> (np.uint64(64) - shift[over]))
    high = values >> low_bits
    length = size + (universe >> low_bits) + 2
    length += -length % (8 * _BLOCK)
    bits = np.zeros(length, np.uint8)
    bits[high + np.arange(size)] = 1
    packed = np.packbits(bits, bitorder="little")
    zeros = 8 * _BLOCK - _ONES[packed].reshape(-1, _BLOCK).sum(axis=1, dtype=np.int64)
    before = np.r_[0, np.cumsum(zeros)[:-1]]
    head = np.array([size, low_bits, len(packed), len(before)], np.int64)
    return np.concatenate([x.view(np.uint8) for x in (head, low, before, packed)])
