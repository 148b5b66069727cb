"""Vectorized word tokenization and hashing for text batches, without a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from camtally.llm.arrays import (
    lengths_to_offsets,
    strings_to_buffers,
    mix64,
    concat_ranges,
    buffers_to_binary_array,
)
from camtally.llm.tasks import split_balanced_ranges

SPACE = ord(" ")
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if fold_case else table


# Byte translation tables that map every separator to a space. Case folding only affects A-Z.
PRESERVE_CASE = _build_translation_table(string.whitespace, fold_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, fold_case=True)
WITHOUT_PUNCTUATION = _build_translation_table(
    string.whitespace + string.punctuation, fold_case=True
)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts.

    Word i is `data[starts[i]:ends[i]]`, and text t contains words `bounds[t]:bounds[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes = PRESERVE_CASE) -> Words:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        joined, offsets = strings_to_buffers(
            pc.binary_join_element_wise(texts, empty, space)
        )
        # Pad the buffer so that an 8-byte read from the start of any word stays in bounds.
        data = np.frombuffer(
            joined.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_bytes` bytes if given."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        if max_bytes:
            lengths = np.minimum(lengths, max_bytes)
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.view(np.uint64) * _HASH_MULTIPLIER

        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) >> 3
        word_ids = np.repeat(long_words, n_extra_blocks)
        block_offsets = concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks) << 3
        blocks = uint64_view[self.starts[word_ids] + block_offsets]
        blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - block_offsets, 8)]
        blocks = mix64(mix64(blocks) + block_offsets.view(np.uint64))
        hashes[long_words] += np.add.reduceat(
            blocks, lengths_to_offsets(n_extra_blocks)[:-1]
        )
        return mix64(hashes)

    def single_spaced(self) -> Words:
        """Normalize whitespace to one space after each word, so equal phrases have equal bytes."""
        if np.all(self.starts[1:] - self.ends[:-1] == 1):
            return self
        keep_mask = self.data != SPACE
        keep_mask[self.ends] = keep_mask[-8:] = True
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        return Words(self.data[keep_mask], offsets[:-1], offsets[1:] - 1, self.bounds)

    def phrases(self, first_words: np.ndarray, n_words: np.ndarray | int) -> pa.Array:
        """Extract `n_words` words from each index in `first_words`, with one trailing space."""
        starts = self.starts[first_words]
        lengths = self.ends[first_words + n_words - 1] - starts + 1
        offsets = lengths_to_offsets(lengths)
        data = np.empty(offsets[-1], np.uint8)
        for start, stop in split_balanced_ranges(lengths, 1 << 15):
            byte_indices = concat_ranges(starts[start:stop], lengths[start:stop])
            data[offsets[start] : offsets[stop]] = self.data.take(byte_indices)
        return buffers_to_binary_array(data, offsets)

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `width`-word window within a text, and per-text offsets."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], n_windows), lengths_to_offsets(n_windows)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` entries along the last axis."""
    n_windows = max(hashes.shape[-1] - width + 1, 0)
    combined = hashes[..., :n_windows].copy()
    for offset in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[..., offset : offset + n_windows]
    return mix64(combined)
