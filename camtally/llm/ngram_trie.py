"""One shard of an n-gram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

Each level stores its nodes in parent order, so child pointers are monotone. Word ids are also made
monotone by offsetting each sibling group by the last value before it. Looking up a word in a
context is then a successor search for that base offset plus the word id.

Probabilities are smoothed by interpolated absolute discounting (Ney, Essen and Kneser, 1994). Each
node stores its discounted probability, and each context stores its backoff weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from camtally.llm.arrays import lengths_to_offsets, distinct, lookup_sorted, run_offsets
from camtally.llm.elias_fano import EliasFano, PackedInts
from camtally.llm.files import mmap_arrays, save_arrays

# A probability p is quantised to about -log10(p) * STEPS_PER_DECADE, accurate to within 2%.
STEPS_PER_DECADE = 128
UNSEEN_CODE = 4095
PROBABILITIES = np.append(10.0 ** (-np.arange(UNSEEN_CODE) / STEPS_PER_DECADE), 0.0)

_QUERY_BATCH_SIZE = 1 << 15


def quantise_ratios(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    """Encode ratios as log-scale codes. Each term is rounded separately so codes add exactly."""
    log_numerators, log_denominators = (
        np.rint(np.log10(values) * STEPS_PER_DECADE)
        for values in (numerators, denominators)
    )
    return (log_denominators - log_numerators).astype(np.int64)


class TrieLevel(NamedTuple):
    """One trie level, mapping contexts of a given length to the words that follow them."""

    pointers: EliasFano
    backoffs: PackedInts
    words: EliasFano
    probabilities: PackedInts

    @classmethod
    def of(
        cls,
        parents: np.ndarray,
        word_ids: np.ndarray,
        counts: np.ndarray,
        parent_counts: np.ndarray,
        discount: float,
    ) -> TrieLevel:
        """Encode nodes that are sorted by parent and word id."""
        n_children = np.bincount(parents, minlength=len(parent_counts))
        pointers = lengths_to_offsets(n_children)
        has_children = n_children > 0
        deltas = np.diff(word_ids, prepend=0)
        first_children = pointers[:-1][has_children]
        deltas[first_children] = word_ids[first_children] + 1
        backoffs = np.zeros_like(n_children)
        backoffs[has_children] = quantise_ratios(
            discount * n_children[has_children], parent_counts[has_children]
        )
        return cls(
            EliasFano.of(pointers),
            PackedInts.of(backoffs),
            EliasFano.of(lengths_to_offsets(deltas)),
            PackedInts.of(quantise_ratios(counts - discount, parent_counts[parents])),
        )

    @classmethod
    def restore(cls, arrays: Iterator[np.ndarray]) -> TrieLevel:
        return cls(*(codec.restore(arrays) for codec in (EliasFano, PackedInts) * 2))

    def children(self, parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return each word's node under its parent, or -1 if absent. Sorted queries are fastest."""
        runs = run_offsets(parents)
        contexts = parents[runs[:-1]]
        run_lengths = np.diff(runs)
        bases = np.repeat(self.words.get(self.pointers.get(contexts)), run_lengths)
        ends = np.repeat(self.pointers.get(contexts + 1), run_lengths)
        positions, is_exact = self.words.successor(bases + word_ids + 1)
        return np.where(is_exact & (positions <= ends), positions - 1, -1)


class NgramTrie(NamedTuple):
    """Trie for one shard. Word ids index into `vocabulary`, the shard's sorted word hashes."""

    vocabulary: np.ndarray
    running_counts: EliasFano
    levels: list[TrieLevel]

    @classmethod
    def of(cls, ngrams: np.ndarray, counts: np.ndarray, discount: float) -> NgramTrie:
        """Build a trie from rows of word hashes and their counts. Duplicate rows are allowed."""
        vocabulary, word_ids = distinct(ngrams.ravel())
        nodes, *suffix_columns = word_ids.reshape(ngrams.shape).T
        unigram_counts = parent_counts = np.bincount(nodes, counts, len(vocabulary))
        levels = []
        for next_ids in suffix_columns:
            keys, nodes = np.unique(nodes << 32 | next_ids, return_inverse=True)
            node_counts = np.bincount(nodes, counts)
            parents, children = keys >> 32, keys & 0xFFFFFFFF
            levels.append(
                TrieLevel.of(parents, children, node_counts, parent_counts, discount)
            )
            parent_counts = node_counts
        return cls(vocabulary, EliasFano.of(lengths_to_offsets(unigram_counts)), levels)

    @classmethod
    def mapped(cls, url: str, order: int) -> NgramTrie:
        arrays = iter(mmap_arrays(url))
        vocabulary = next(arrays)
        counts = EliasFano.restore(arrays)
        return cls(
            vocabulary, counts, [TrieLevel.restore(arrays) for _ in range(order - 1)]
        )

    def save(self, url: str) -> None:
        parts = [
            self.running_counts,
            *(part for level in self.levels for part in level),
        ]
        save_arrays(
            url,
            [self.vocabulary, *(array for part in parts for array in part.arrays())],
        )

    def counts(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the number of n-gram occurrences in this shard that start with each word."""
        return self.running_counts.get(word_ids + 1) - self.running_counts.get(word_ids)

    def n_followers(self, word_ids: np.ndarray) -> np.ndarray:
        return self.levels[0].pointers.get(word_ids + 1) - self.levels[0].pointers.get(
            word_ids
        )

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return first-word counts, backoff codes and probability codes for rows of word hashes.

        Each word after the first gets its context's backoff weight and its conditional probability.
        """
        hashes, inverse = distinct(ngrams.ravel())
        is_known, known_ids = lookup_sorted(self.vocabulary, hashes)
        word_ids = np.full(len(hashes), -1)
        counts = np.zeros(len(hashes), np.int64)
        word_ids[is_known], counts[is_known] = known_ids, self.counts(known_ids)
        inverse = inverse.reshape(ngrams.shape)

        shape = len(ngrams), len(self.levels)
        backoffs = np.zeros(shape, np.uint16)
        probabilities = np.full(shape, UNSEEN_CODE, np.uint16)
        rows = np.flatnonzero(is_known[inverse[:, 0]])
        nodes = word_ids[inverse[rows, 0]]
        for depth, level in enumerate(self.levels):
            backoffs[rows, depth] = level.backoffs.get(nodes)
            next_ids = word_ids[inverse[rows, depth + 1]]
            keys, key_indices = np.unique(
                (nodes << 32 | next_ids)[next_ids >= 0], return_inverse=True
            )
            chunks = np.array_split(keys, len(keys) // _QUERY_BATCH_SIZE + 1)
            children = [
                level.children(chunk >> 32, chunk & 0xFFFFFFFF) for chunk in chunks
            ]
            nodes = np.concatenate(children)[key_indices]
            rows = rows[next_ids >= 0][nodes >= 0]
            nodes = nodes[nodes >= 0]
            probabilities[rows, depth] = level.probabilities.get(nodes)
        return counts[inverse[:, 0]], backoffs, probabilities
