"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of the byte contexts seen in its training texts. A byte is encoded in the
longest context where it was observed, after an escape from each longer one. Escape probabilities
use method C (Moffat, 1990), and bytes predicted by a longer context are excluded from shorter ones.
The counts are static, so a text's code length is an exact sum over its bytes. The predicted
language is the one with the shortest code length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from camtally.llm.arrays import (
    strings_to_buffers,
    distinct,
    lookup_sorted,
    segment_sums,
)
from camtally.llm.sampling import sample_stratified
from camtally.llm.tasks import Batches, map_partitions, map_slices, select_texts

UNDETERMINED = "und"

_ALPHABET_SIZE = 257  # 256 byte values plus a reserved end-of-stream symbol.
_STRETCH_BYTES = 4 << 20


@dataclass(frozen=True)
class _ContextLevel:
    """Statistics for one context length. A gram packs a context and its next byte into an int."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """A static PPM model for one language, with levels from the empty context to the longest."""

    levels: tuple[_ContextLevel, ...]

    @classmethod
    def from_counts(
        cls, grams: np.ndarray, counts: np.ndarray, order: int
    ) -> ContextTree:
        levels: list[_ContextLevel] = []
        for depth in range(order + 1):
            keys, inverse = np.unique(
                grams & _low_byte_mask(depth + 1), return_inverse=True
            )
            contexts, ctx_idx = np.unique(keys >> 8, return_inverse=True)
            freqs = np.bincount(inverse, counts)
            n_symbols = np.bincount(ctx_idx)
            totals = np.bincount(ctx_idx, freqs) + n_symbols
            if levels:
                suffix_idx = np.searchsorted(
                    levels[-1].grams, keys & _low_byte_mask(depth)
                )
                excluded_mass = np.bincount(
                    ctx_idx, np.exp2(-levels[-1].gram_bits[suffix_idx])
                )
            else:
                excluded_mass = n_symbols / _ALPHABET_SIZE
            # Exclusion rescales the shorter context's remaining probabilities by a common factor.
            escape = n_symbols / totals / (1 - excluded_mass)
            levels.append(
                _ContextLevel(
                    keys, -np.log2(freqs / totals[ctx_idx]), contexts, -np.log2(escape)
                )
            )
        return cls(tuple(levels))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for depth, level in reversed(list(enumerate(self.levels))):
            keys = grams[pending] & _low_byte_mask(depth + 1)
            matched, indices = lookup_sorted(level.grams, keys)
            bits[pending[matched]] += level.gram_bits[indices]
            pending = pending[~matched]
            escaped, indices = lookup_sorted(level.contexts, keys[~matched] >> 8)
            bits[pending[escaped]] += level.escape_bits[indices]
        bits[pending] += np.log2(_ALPHABET_SIZE)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return total code lengths in bits, with shape (n_texts, n_languages)."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for grams, offsets in _iter_byte_ngrams(texts, self.order):
            unique_grams, inverse = distinct(grams)
            for lang_idx, tree in enumerate(self.trees.values()):
                lengths[:, lang_idx] += segment_sums(
                    tree.bits(unique_grams)[inverse], offsets
                )
        return lengths


def fit_languages(
    documents: DataFrame, order: int = 4, sample_bytes: int = 8 << 20
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns, using contexts of up to `order` bytes.

    Training samples whole texts totalling at most `sample_bytes`, split equally across languages,
    which also bounds the model size. Rows with a null language or null or empty text are ignored.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must lie between 0 and 6")
    labelled = documents.select("doc_id", "text", "lang").filter(
        "lang IS NOT NULL AND text != ''"
    )
    sample = sample_stratified(labelled, ["lang"], octet_length("text"), sample_bytes)

    def count_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            for lang in batch["lang"].unique():
                for grams, _ in _iter_byte_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    values, n = pc.value_counts(grams).flatten()
                    yield pa.record_batch(
                        {"lang": pa.repeat(lang, len(n)), "gram": values, "n": n}
                    )

    partial_counts = map_partitions(
        sample, count_ngrams, "lang string, gram long, n long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        rows = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = ContextTree.from_counts(
            rows["gram"].to_numpy(), rows["n"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `code_bits` for each row, without a shuffle.

    `score` is the predicted language's posterior probability under a uniform prior. Ties are broken
    alphabetically. Texts that are null or contain no letters get `und`, a score of 0 and null
    `code_bits`, as do all texts if the model has no languages. IDs are passed through unchanged.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        langs = list(model_bc.value.trees)
        bits = (
            model_bc.value.code_lengths(batch["text"])
            if langs
            else np.zeros((len(batch), 1))
        )
        min_bits = bits.min(axis=1)
        has_prediction = batch["has_letter"].to_numpy(zero_copy_only=False) & bool(
            langs
        )
        lang_idx = np.where(has_prediction, bits.argmin(axis=1), len(langs))
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array([*langs, UNDETERMINED]).take(lang_idx),
                "score": has_prediction / np.exp2(min_bits[:, None] - bits).sum(axis=1),
                "code_bits": pa.array(min_bits, mask=~has_prediction),
            }
        )

    texts = select_texts(documents).withColumn(
        "has_letter", col("text").rlike(r"\p{L}")
    )
    schema = "doc_id long, lang_pred string, score double, code_bits double"
    return map_slices(texts, predict_batch, schema, max_bytes=4 * _STRETCH_BYTES)


def _low_byte_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def _iter_byte_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte, with per-text offsets, in chunks of bounded size.

    Each text is treated as left-padded with 0xFF, which never occurs in UTF-8.
    """
    data, offsets = strings_to_buffers(texts)
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    for start in range(0, len(data), _STRETCH_BYTES):
        size = min(_STRETCH_BYTES, len(data) - start)
        grams = np.ndarray(size, ">i8", padded, start, (1,)) & _low_byte_mask(order + 1)
        for n_before in range(order):
            pos = offsets[:-1] + n_before
            in_chunk = (pos < offsets[1:]) & (pos >= start) & (pos < start + size)
            grams[pos[in_chunk] - start] |= _low_byte_mask(order + 1) ^ _low_byte_mask(
                n_before + 1
            )
        yield grams, np.clip(offsets - start, 0, size)
