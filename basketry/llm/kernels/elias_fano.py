"""Succinct integer sequences that support vectorized queries without decompression.

Each structure is a view over a single array of 64-bit words, which may be part of a memory-mapped file.
"""

from __future__ import annotations

import numpy as np

from basketry.llm.kernels.arrays import sizes_to_offsets

_ONE = np.uint64(1)
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = np.uint64(0x8080808080808080)
# Lookup table: entry 8 * byte + rank is the position of the set bit with that rank in that byte.
_SELECT_IN_BYTE = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).ravel()


class BitPackedArray:
    """Array of non-negative integers packed at a fixed bit width."""

    def __init__(self, words: np.ndarray):
        self.width, self._words = int(words[0]), words[1:]

    @staticmethod
    def encode(values: np.ndarray, width: int | None = None) -> np.ndarray:
        """Pack the low ``width`` bits of each value. The width defaults to the bit length of the largest value."""
        width = int(values.max(initial=0)).bit_length() if width is None else width
        values = values.astype(np.uint64) & np.uint64((1 << width) - 1)
        bit_offsets = np.arange(len(values)) * width
        shifts = (bit_offsets & 63).view(np.uint64)
        words = np.zeros(len(values) * width // 64 + 2, np.uint64)
        np.add.at(words, bit_offsets >> 6, values << shifts)
        np.add.at(words, (bit_offsets >> 6) + 1, values >> _ONE >> (63 - shifts))
        return np.append(np.uint64(width), words)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        word_indices = bit_offsets >> 6
        shifts = (bit_offsets & 63).view(np.uint64)
        bits = self._words[word_indices] >> shifts | self._words[
            word_indices + 1
        ] << _ONE << (63 - shifts)
        return bits.view(np.int64) & (1 << self.width) - 1


class EliasFano:
    """Elias-Fano encoding of ``n`` non-decreasing integers up to ``u``, using about ``2 + log2(u / n)`` bits each.

    The low bits of each value are bit-packed. The high bits are unary-coded: value ``i`` sets bit
    ``high + i``, so the zeros delimit buckets of values with the same high bits.
    """

    def __init__(self, words: np.ndarray):
        self._largest = int(words[0])
        n_low_words = int(words[1])
        self._low = BitPackedArray(words[2 : 2 + n_low_words])
        self._high = words[2 + n_low_words :]
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._high))
        self._zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode a non-decreasing sequence as an array of 64-bit words."""
        max_value = int(values.max(initial=0))
        width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        bits = np.zeros(((max_value >> width) + len(values)) // 64 * 64 + 64, bool)
        bits[(values >> width) + np.arange(len(values))] = True
        low = BitPackedArray.encode(values, width)
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        return np.concatenate([np.array([max_value, len(low)], np.uint64), low, high])

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._select(indices, ones=True) - indices
        ) << self._low.width | self._low[indices]

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether that element is an exact match."""
        clamped = np.minimum(values, self._largest)
        bucket = clamped >> self._low.width
        low = clamped & (1 << self._low.width) - 1
        low += values > clamped
        left = np.where(
            bucket > 0,
            self._select(np.maximum(bucket - 1, 0), ones=False) - bucket + 1,
            0,
        )
        right = self._select(bucket, ones=False) - bucket
        found = np.zeros(len(values), bool)
        active = np.flatnonzero(left < right)
        while len(active):
            middle = (left[active] + right[active]) >> 1
            diff = self._low[middle] - low[active]
            found[active[diff == 0]] = True
            left[active] = new_left = np.where(diff < 0, middle + 1, left[active])
            right[active] = new_right = np.where(diff < 0, right[active], middle)
            active = active[new_left < new_right]
        return left, found

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions of the one (or zero) bits with the given ranks, by broadword select (Vigna, WEA 2008)."""
        prefix_counts = self._ones_before if ones else self._zeros_before
        word_indices = np.searchsorted(prefix_counts, ranks, "right") - 1
        words = self._high[word_indices] if ones else ~self._high[word_indices]
        ranks = (ranks - prefix_counts[word_indices]).view(np.uint64)
        byte_prefix_sums = (
            np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _BYTE_LSB_MASK
        )
        skipped_bytes = (
            (ranks * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - byte_prefix_sums
        ) & _BYTE_MSB_MASK
        shifts = np.bitwise_count(skipped_bytes).astype(np.uint64) << 3
        table_indices = (
            (words >> shifts & 0xFF) * 8
            + ranks
            - (byte_prefix_sums << 8 >> shifts & 0xFF)
        )
        return (
            64 * word_indices
            + shifts.view(np.int64)
            + _SELECT_IN_BYTE[table_indices.view(np.int64)]
        )
