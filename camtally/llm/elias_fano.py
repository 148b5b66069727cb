"""Compressed integer sequences that support vectorized queries directly on memory-mapped data."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from camtally.llm.arrays import lengths_to_offsets, run_offsets

# Lookup table: entry 8 * byte + k is the position of the k-th set bit in that byte.
_SELECT_IN_BYTE = np.argsort(
    1
    - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
    kind="stable",
).ravel()


class PackedInts(NamedTuple):
    """Bit-packed non-negative integers of `width` bits each (at most 56)."""

    width: int
    words: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, width: int | None = None) -> PackedInts:
        width = int(values.max(initial=0)).bit_length() if width is None else width
        values = values.astype(np.uint64) & (1 << width) - 1
        bit_offsets = np.arange(len(values)) * width
        word_idx = bit_offsets >> 6
        shift = (bit_offsets & 63).view(np.uint64)
        runs = run_offsets(word_idx)
        first, last = runs[:-1], runs[1:] - 1
        words = np.zeros(len(values) * width // 64 + 2, np.uint64)
        words[word_idx[first]] = np.bitwise_or.reduceat(values << shift, first)
        words[word_idx[last] + 1] |= values[last] >> 1 >> 63 - shift[last]
        return cls(width, words)

    @classmethod
    def restore(cls, arrays: Iterator[np.ndarray]) -> PackedInts:
        return cls(int(next(arrays)[0]), next(arrays))

    def arrays(self) -> list[np.ndarray]:
        return [np.array([self.width]), self.words]

    def get(self, indices: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(
            self.words.nbytes - 7, "<i8", self.words, strides=(1,)
        )
        bit_offsets = indices * self.width
        return (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self.width) - 1
        )


class EliasFano(NamedTuple):
    """A non-decreasing sequence encoded in about 4 + log2(max / length) bits per value.

    Low bits are bit-packed. High bits are unary-coded, with a zero for each bucket and a one for
    each value in it. Per-word cumulative counts of ones and zeros support fast select queries.
    """

    low: PackedInts
    high: np.ndarray
    ones_before: np.ndarray
    zeros_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty sorted array of non-negative integers."""
        width = int(values[-1] // len(values)).bit_length()
        positions = (values >> width) + np.arange(1, len(values) + 1)
        bits = np.zeros((positions[-1] // 64 + 2) * 64, bool)
        bits[positions] = True
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        counts = (
            lengths_to_offsets(np.bitwise_count(words)).astype(np.uint32)
            for words in (high, ~high)
        )
        return cls(PackedInts.of(values, width), high, *counts)

    @classmethod
    def restore(cls, arrays: Iterator[np.ndarray]) -> EliasFano:
        return cls(PackedInts.restore(arrays), next(arrays), next(arrays), next(arrays))

    def arrays(self) -> list[np.ndarray]:
        return [*self.low.arrays(), self.high, self.ones_before, self.zeros_before]

    def get(self, indices: np.ndarray) -> np.ndarray:
        buckets = self._select(indices, ones=True) - indices - 1
        return buckets << self.low.width | self.low.get(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        buckets = np.minimum(targets >> self.low.width, int(self.zeros_before[-1]) - 2)
        runs = run_offsets(buckets)
        target_low_bits = targets & (1 << self.low.width) - 1
        indices, bucket_ends = (
            np.repeat(self._select(bucket, ones=False) - bucket, np.diff(runs))
            for bucket in (buckets[runs[:-1]], buckets[runs[:-1]] + 1)
        )
        ends = bucket_ends.copy()
        active = np.flatnonzero(indices < bucket_ends)
        while len(active):
            low, high = indices[active], ends[active]
            mid = (low + high) >> 1
            is_below = self.low.get(mid) < target_low_bits[active]
            indices[active] = low = np.where(is_below, mid + 1, low)
            ends[active] = high = np.where(is_below, high, mid)
            active = active[low < high]
        return indices, (indices < bucket_ends) & (
            self.low.get(indices) == target_low_bits
        )

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the bit position for each rank: select1 if `ones` is true, otherwise select0."""
        cum_counts = self.ones_before if ones else self.zeros_before
        ranks = ranks.astype(np.uint32)
        idx = np.searchsorted(cum_counts, ranks, side="right") - 1
        word = self.high[idx] if ones else ~self.high[idx]
        remaining = (ranks - cum_counts[idx]).astype(np.uint8)
        offset = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            popcount = np.bitwise_count(word & (1 << half_width) - 1)
            in_upper_half = (remaining >= popcount).view(np.uint8)
            remaining -= popcount * in_upper_half
            word >>= half_width * in_upper_half
            offset += half_width * in_upper_half
        return (
            (idx << 6)
            + offset
            + _SELECT_IN_BYTE[((word & 255) << 3).view(np.int64) + remaining]
        )
