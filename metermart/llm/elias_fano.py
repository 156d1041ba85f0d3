"""Elias-Fano coding of sorted whole numbers, held in numpy arrays that can be memory-mapped.

A number is split into low bits, stored as they are, and a high part, stored as a bit vector in
which the n-th number sets bit ``high + n``. A sequence of n numbers below u takes about
2 + log2(u / n) bits a number, and both access and successor search work on whole arrays of
queries at once.
"""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


_BYTES, _TOPS = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
#: The place of the n-th set bit of each byte, at n * 256 + byte.
_IN_BYTE = np.array([([i for i in range(8) if byte >> i & 1] + [0] * 8)[n] for n in range(8) for byte in range(256)], np.int64)


def _nth_bit(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The place of the n-th set bit (from 0) of each 64-bit word: its byte by counts of all bytes at once, then a table."""
    n = n.astype(np.uint64)
    sums = words - ((words >> _ONE) & np.uint64(0x5555555555555555))
    sums = (sums & np.uint64(0x3333333333333333)) + ((sums >> np.uint64(2)) & np.uint64(0x3333333333333333))
    sums = ((sums + (sums >> np.uint64(4))) & np.uint64(0x0F0F0F0F0F0F0F0F)) * _BYTES  # set bits up to each byte's end
    before = ((n * _BYTES | _TOPS) - sums) & _TOPS  # marks the bytes that end at or before the n-th set bit
    place = np.bitwise_count(before).astype(np.uint64) << np.uint64(3)
    n -= (sums << np.uint64(8)) >> place & np.uint64(255)
    return place.astype(np.int64) + _IN_BYTE[(n << np.uint64(8) | words >> place & np.uint64(255)).astype(np.int64)]


class EliasFano:
    """A non-decreasing sequence of whole numbers below 2^63."""

    def __init__(self, size: int, low_bits: int, low: np.ndarray, high: np.ndarray, ones: np.ndarray, zeros: np.ndarray):
        # ``ones`` and ``zeros`` count the set and the clear bits before each word of ``high``.
        self.size, self.low_bits, self.high, self.ones, self.zeros = size, low_bits, high, ones, zeros
        # The low bits' bytes read as 64-bit numbers that start at any byte.
        self._low = np.ndarray((len(low) - 7,), "<u8", low, strides=(1,))
        self.low = low

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        size = len(values)
        top = int(values[-1]) if size else 0
        low_bits = min(56, max(0, (top // max(size, 1)).bit_length() - 1))
        shifts = np.arange(low_bits, dtype=np.uint64)
        # Parts of a multiple of eight numbers end on whole bytes.
        low = [np.packbits(((values[i:i + 65_536, None] >> shifts) & _ONE).astype(np.uint8), bitorder="little")
               for i in range(0, size, 65_536)]
        low = np.concatenate([*low, np.zeros(8, np.uint8)])
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(size)
        high = np.zeros(((top >> low_bits) + size) // 64 + 2, np.uint64)
        np.bitwise_or.at(high, places >> 6, _ONE << (places & 63).astype(np.uint64))
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])[:-1]
        return cls(size, low_bits, low, high, ones, np.arange(len(ones), dtype=np.int64) * 64 - ones)

    def arrays(self) -> dict[str, np.ndarray]:
        """What to store; ``EliasFano.stored`` takes the same arrays back, memory-mapped or not."""
        return {"shape": np.array([self.size, self.low_bits]), "low": self.low, "high": self.high,
                "ones": self.ones, "zeros": self.zeros}

    @classmethod
    def stored(cls, arrays: dict[str, np.ndarray]) -> EliasFano:
        return cls(*map(int, arrays["shape"]), *(arrays[part] for part in ("low", "high", "ones", "zeros")))

    def _low_at(self, index: np.ndarray) -> np.ndarray:
        bit = index * self.low_bits
        # Up to 7 bits precede the number in its first byte, so 57 bits can be read at once.
        return ((self._low[bit >> 3] >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)).astype(
            np.int64)

    def get(self, index: np.ndarray) -> np.ndarray:
        """The numbers at the given positions."""
        word = np.searchsorted(self.ones, index, side="right") - 1
        place = word * 64 + _nth_bit(self.high[word], index - self.ones[word])
        return ((place - index) << self.low_bits) | self._low_at(index)

    def _before_high(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have a smaller high part: the set bits before the high-th clear bit."""
        nth = np.maximum(high - 1, 0)
        word = np.searchsorted(self.zeros, nth, side="right") - 1
        place = word * 64 + _nth_bit(~self.high[word], nth - self.zeros[word])
        return np.where(high > 0, place - nth, 0)

    def successor(self, value: np.ndarray) -> np.ndarray:
        """The position of the first number not below each value; ``size`` if there is none."""
        high = value >> self.low_bits
        limit = len(self.high) * 64 - self.size - 1
        beyond = high >= limit
        high = np.minimum(high, limit - 1)
        low = value & ((1 << self.low_bits) - 1)
        first, end = self._before_high(high), self._before_high(high + 1)
        while (searching := np.flatnonzero(first < end)).size:
            middle = (first[searching] + end[searching]) >> 1
            smaller = self._low_at(middle) < low[searching]
            first[searching] = np.where(smaller, middle + 1, first[searching])
            end[searching] = np.where(smaller, end[searching], middle)
        return np.where(beyond, self.size, first)
