"""Quality scoring with a small byte-level convolutional network, implemented in NumPy.

Each text is split into overlapping chunks. Convolution, max pooling and a hidden layer produce a
logit per chunk, and the mean logit gives the text's probability. Low-quality content is therefore
weighted by its fraction of the text, regardless of its position.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from camtally.llm.arrays import (
    lengths_to_offsets,
    strings_to_buffers,
    segment_ids,
    segment_sums,
)
from camtally.llm.learning import optimize_adam, sigmoid
from camtally.llm.sampling import collect_labelled_sample
from camtally.llm.tasks import map_slices, select_texts

CHUNK_BYTES = 128
CHUNK_STRIDE = 120

_PADDING_BYTE = 0xFF  # Never occurs in valid UTF-8.
_FILTER_WIDTH = 4
_N_FILTERS = 32
_HIDDEN_SIZE = 32
_CHUNK_BATCH_SIZE = 24  # Small enough for the feature maps to fit in the CPU cache.
_TEXTS_PER_STEP = 32
_CHUNKS_PER_TEXT = 6


@dataclass(frozen=True)
class Chunks:
    """Chunks covering each text. The last is aligned to the text's end; short texts are padded."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Chunks:
        data, offsets = strings_to_buffers(texts)
        sizes = np.diff(offsets)
        max_starts = np.maximum(sizes - CHUNK_BYTES, 0)
        bounds = lengths_to_offsets(1 - (-max_starts // CHUNK_STRIDE))
        text_idx = segment_ids(bounds)
        relative_starts = np.minimum(
            (np.arange(len(text_idx)) - bounds[text_idx]) * CHUNK_STRIDE,
            max_starts[text_idx],
        )
        padded = np.concatenate([data, np.zeros(CHUNK_BYTES, np.uint8)])
        return cls(
            padded,
            offsets[text_idx] + relative_starts,
            np.minimum(sizes, CHUNK_BYTES)[text_idx],
            bounds,
        )

    def read(self, chunk_idx: np.ndarray | slice) -> np.ndarray:
        """Return the bytes of the selected chunks as a (position, chunk) array."""
        values = sliding_window_view(self.data, CHUNK_BYTES)[self.starts[chunk_idx]]
        values[np.arange(CHUNK_BYTES) >= self.lengths[chunk_idx, None]] = _PADDING_BYTE
        return values.T.astype(np.intp, order="C")


class ByteNetwork(NamedTuple):
    """Byte-level CNN. `filters[k, b, f]` is the weight of byte b at position k of filter f."""

    filters: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        return cls(
            rng.normal(0, 0.1, (_FILTER_WIDTH, 256, _N_FILTERS)).astype(np.float32),
            rng.normal(0, _N_FILTERS**-0.5, (_N_FILTERS, _HIDDEN_SIZE)).astype(
                np.float32
            ),
            *(np.zeros(size, np.float32) for size in (_HIDDEN_SIZE, _HIDDEN_SIZE, 1)),
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, using all of its chunks."""
        chunks = Chunks.of(texts)
        logits = np.empty(len(chunks.starts))
        for start in range(0, len(logits), _CHUNK_BATCH_SIZE):
            batch = slice(start, start + _CHUNK_BATCH_SIZE)
            pooled = self._responses(chunks.read(batch)).max(axis=0).astype(np.float64)
            logits[batch] = self._hidden(pooled) @ self.output_weights
        return sigmoid(
            segment_sums(logits, chunks.bounds) / np.diff(chunks.bounds)
            + self.output_bias
        )

    def gradients(self, inputs: np.ndarray, targets: np.ndarray) -> ByteNetwork:
        """Compute gradients of the mean log loss. Each text must have the same number of chunks."""
        chunks_per_text = inputs.shape[1] // len(targets)
        feature_maps = self._responses(inputs)
        max_positions = feature_maps.argmax(axis=0)
        pooled = feature_maps.max(axis=0)
        hidden = self._hidden(pooled)
        logits = (
            (hidden @ self.output_weights).reshape(-1, chunks_per_text).mean(axis=1)
        )

        grad_logits = (sigmoid(logits + self.output_bias) - targets) / len(targets)
        grad_chunks = np.repeat(grad_logits / chunks_per_text, chunks_per_text)
        grad_hidden = np.outer(grad_chunks, self.output_weights) * (hidden > 0)
        grad_pooled = (grad_hidden @ self.hidden_weights.T).ravel()
        chunk_idx = np.arange(inputs.shape[1])[:, None]
        grad_filters = np.empty_like(self.filters)
        for position, grad in enumerate(grad_filters):
            flat_idx = inputs[
                max_positions + position, chunk_idx
            ] * _N_FILTERS + np.arange(_N_FILTERS)
            grad.flat = np.bincount(flat_idx.ravel(), grad_pooled, grad.size)
        return ByteNetwork(
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_chunks @ hidden,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, inputs: np.ndarray) -> np.ndarray:
        n_positions = CHUNK_BYTES - _FILTER_WIDTH + 1
        feature_maps = self.filters[0].take(inputs[:n_positions], axis=0)
        for position in range(1, _FILTER_WIDTH):
            feature_maps += self.filters[position].take(
                inputs[position : position + n_positions], axis=0
            )
        return feature_maps

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden_weights + self.hidden_bias, 0)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    steps: int = 800,
    sample_rows: int = 6_000,
    sample_bytes: int = 24 << 20,
) -> ByteNetwork:
    """Train a network on the 0/1 column `label_col` of `labels`, where 1 means high quality.

    The sample has at most `sample_rows` labelled documents and `sample_bytes` of untruncated text.
    Each step samples both classes with equal probability and takes chunks from across each text.
    If no documents are labelled, every score is 0.5.
    """
    sample = collect_labelled_sample(
        documents, labels, [label_col], sample_rows, sample_bytes
    )
    rng = np.random.default_rng(0)
    network = ByteNetwork.untrained(rng)
    if not len(sample):
        return network
    chunks = Chunks.of(sample["text"].combine_chunks())
    targets = sample[label_col].to_numpy()
    sampling_probs = 1 / np.bincount(targets)[targets]
    sampling_probs /= sampling_probs.sum()

    def compute_batch_gradients() -> ByteNetwork:
        text_idx = rng.choice(len(targets), _TEXTS_PER_STEP, p=sampling_probs)
        first_chunk = chunks.bounds[text_idx, None]
        n_chunks = np.diff(chunks.bounds)[text_idx, None]
        fractions = (
            np.arange(_CHUNKS_PER_TEXT) + rng.random(first_chunk.shape)
        ) / _CHUNKS_PER_TEXT
        chunk_idx = first_chunk + (fractions * n_chunks).astype(np.int64)
        return network.gradients(chunks.read(chunk_idx.ravel()), targets[text_idx])

    optimize_adam(network, compute_batch_gradients, steps, rate=0.02)
    return network


def score_quality(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return `doc_id` and a quality `score` from 0 to 1 for each row, without a shuffle.

    A null or empty text is scored as one chunk of padding. Ids are passed through unchanged.
    """

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "score": network.predict(batch["text"])}
        )

    return map_slices(select_texts(documents), score_batch, "doc_id long, score double")
