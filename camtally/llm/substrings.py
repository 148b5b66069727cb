"""Substring deduplication across documents using super-k-mer partitioning.

A window's minimiser is the minimum hash of its short n-grams, so identical windows have identical
minimisers. Consecutive windows usually share a minimiser and are shuffled to its bucket as a single
string, a super-k-mer (Li et al., 2013). Each word is therefore shuffled about three times instead
of once per window that contains it. Within a bucket, sorting groups identical windows. They are
compared byte by byte, so a hash collision can never remove a word.

Two measures limit skew. A super-k-mer that a task has seen in an earlier document is marked as a
duplicate map-side, and its string is not shuffled. Windows with a hot minimiser are partitioned by
their own hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct

from camtally.llm import arrays
from camtally.llm.arrays import (
    lengths_to_offsets,
    strings_to_buffers,
    is_in,
    mix64,
    segment_ids,
    run_offsets,
    buffers_to_binary_array,
)
from camtally.llm.parcels import (
    SHUFFLE_CLEANUP_CONF,
    batch_by_size,
    compress_array,
    map_buckets,
    plan_buckets,
    decompress_array,
)
from camtally.llm.tasks import (
    Batches,
    split_balanced_ranges,
    map_partitions,
    make_sliced_udf,
    slice_batches,
    select_texts,
)
from camtally.llm.words import Words, window_hashes
from camtally.session import configured
from camtally.sources.workspace import materialize

# Bytes of corpus text per bucket, and bytes of super-k-mers that a task buffers at a time.
BUCKET_BYTES = 3 << 20
HELD_BYTES = 16 << 20

_CHUNK_BYTES = (
    512 << 10
)  # Text processed at a time. Hashing needs over ten times as much memory.
_MINIMISER_WORDS = 3
_MAX_WINDOWS = (
    32  # Splits repetitive text into identical super-k-mers that can be deduplicated.
)

# `variant` is a hash of the text that distinguishes rows with the same id.
_SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("variant", "<i4"), ("start", "<i4"), ("n_words", "<i4")]
)
_SPAN_SCHEMA = "doc_id long, variant int, start int, n_words int"


def find_repeated_spans(documents: DataFrame, window: int = 13) -> DataFrame:
    """Return the word spans covered by windows that also occur in a document with a lower id.

    Each span has `doc_id`, `variant` (Spark's `hash` of the text), `start` (0-based) and `n_words`.
    Spans may overlap. Words are split on ASCII whitespace and compared without normalisation.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    spark = documents.sparkSession
    texts = select_texts(documents).filter("doc_id IS NOT NULL")

    def compute_minimisers(batch: pa.Array) -> np.ndarray:
        words = Words.of(batch)
        return _minimisers(words.hashes(), window)[words.window_starts(window)[0]]

    n_buckets, hot_minimisers, _ = plan_buckets(texts, BUCKET_BYTES, compute_minimisers)
    hot_broadcast = spark.sparkContext.broadcast(hot_minimisers)
    buffer_bytes = HELD_BYTES

    def pack_partition(batches: Batches) -> Batches:
        chunks = slice_batches(batches, max_bytes=_CHUNK_BYTES)
        keyed_kmers = (
            _SuperKmers.of(chunk, window, hot_broadcast.value) for chunk in chunks
        )
        return _pack_super_kmers(keyed_kmers, n_buckets, buffer_bytes)

    def find_bucket_spans(_: int, blocks: Iterator[dict]) -> Batches:
        for origins in _find_bucket_duplicates(
            map(_SuperKmers.from_parcel, blocks), window, buffer_bytes
        ):
            yield _merge_spans(origins)

    # Sort so that a retried task marks the same super-k-mers as duplicates.
    sorted_df = texts.withColumn("variant", F.hash("text")).sortWithinPartitions(
        "doc_id", "variant"
    )
    schema = "bucket int, origins binary, lengths binary, strings binary"
    blocks_df = map_partitions(sorted_df, pack_partition, schema)
    with configured(spark, SHUFFLE_CLEANUP_CONF):
        return materialize(
            map_buckets(blocks_df, n_buckets, find_bucket_spans, _SPAN_SCHEMA)
        )


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove repeated spans from `text`, and add `n_words` (before removal) and `n_removed`.

    `find_repeated_spans` runs on the original input, so the first document containing a passage
    keeps every occurrence of it. Whitespace in the remaining text is preserved. Null and short
    texts are unchanged. Rows with the same id are not deduplicated against each other, and rows
    with a null id are excluded from matching. Existing columns with the output names are replaced;
    the rest are passed through.
    """
    spans = (
        find_repeated_spans(documents, window)
        .groupBy("doc_id", "variant")
        .agg(collect_set(struct("start", "n_words")).alias("spans"))
    )
    keyed_df = documents.select(
        col("doc_id").cast("long"),
        F.hash("text").alias("variant"),
        struct("*").alias("row"),
    )
    remove_udf = make_sliced_udf(
        documents.sparkSession,
        _remove_spans,
        "text string, n_words long, n_removed long",
    )
    joined_df = keyed_df.join(
        materialize(spans).hint("shuffle_hash"), ["doc_id", "variant"], "left"
    )
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    result_df = joined_df.select(
        "row", remove_udf.asNondeterministic()("row.text", "spans").alias("cut")
    )
    output_names = ("text", "n_words", "n_removed")
    columns = {name.lower(): col("row")[name].alias(name) for name in documents.columns}
    columns |= {name: col("cut")[name].alias(name) for name in output_names}
    return result_df.select(*columns.values())


@dataclass(frozen=True)
class _SuperKmers:
    """Super-k-mer strings and their source spans. An empty string marks a known duplicate."""

    origins: np.ndarray
    strings: pa.Array

    @classmethod
    def of(
        cls, batch: pa.RecordBatch, window: int, hot: np.ndarray
    ) -> tuple[_SuperKmers, np.ndarray]:
        """Extract the super-k-mers of a batch of texts, along with their partition keys."""
        words = Words.of(batch["text"]).single_spaced()
        hashes = words.hashes()
        starts, offsets = words.window_starts(window)
        keys = _minimisers(hashes, window)[starts]
        text_ids = segment_ids(offsets)
        if (is_hot := is_in(keys, hot)).any():
            keys[is_hot] = window_hashes(hashes, window)[starts[is_hot]]

        runs = run_offsets(keys, text_ids)
        n_kmers = -(-np.diff(runs) // _MAX_WINDOWS)
        first_windows = np.repeat(
            runs[:-1], n_kmers
        ) + _MAX_WINDOWS * arrays.concat_ranges(0 * n_kmers, n_kmers)
        kmer_text_ids = text_ids[first_windows]
        origins = np.empty(len(first_windows), _SPAN_DTYPE)
        origins["doc_id"] = batch["doc_id"].to_numpy()[kmer_text_ids]
        origins["variant"] = batch["variant"].to_numpy()[kmer_text_ids]
        origins["start"] = starts[first_windows] - words.bounds[kmer_text_ids]
        origins["n_words"] = np.diff(first_windows, append=len(starts)) + window - 1
        return (
            cls(origins, words.phrases(starts[first_windows], origins["n_words"])),
            keys[first_windows],
        )

    @classmethod
    def from_parcel(cls, block: dict) -> _SuperKmers:
        offsets = lengths_to_offsets(decompress_array(block["lengths"], np.int32))
        strings = buffers_to_binary_array(
            decompress_array(block["strings"], np.uint8), offsets
        )
        return cls(decompress_array(block["origins"], _SPAN_DTYPE), strings)

    @classmethod
    def joined(cls, parts: Sequence[_SuperKmers]) -> _SuperKmers:
        origins = np.concatenate([part.origins for part in parts], dtype=_SPAN_DTYPE)
        return cls(origins, pa.concat_arrays([part.strings for part in parts]))

    @property
    def n_bytes(self) -> int:
        return self.origins.nbytes + self.strings.nbytes

    def settled(self) -> np.ndarray:
        """Return a mask of duplicates: already marked, or in an earlier document of this batch."""
        group_ids = pc.rank(self.strings, tiebreaker="dense").to_numpy()
        is_empty = pc.binary_length(self.strings).to_numpy() == 0
        return is_empty | _in_later_document(group_ids, self.origins["doc_id"])

    def parcels(self, keys: np.ndarray, n_buckets: int) -> pa.RecordBatch:
        """Pack one row per bucket. Duplicates omit their string and are bucketed by `doc_id`."""
        is_duplicate = self.settled()
        keys = np.where(is_duplicate, self.origins["doc_id"].astype(np.uint64), keys)
        buckets = (mix64(keys) % n_buckets).astype(np.int32)
        order = np.argsort(buckets, kind="stable")
        sizes = np.where(is_duplicate, 0, pc.binary_length(self.strings).to_numpy())
        origins = self.origins[order]
        lengths = sizes[order].astype(np.int32)
        bucket_offsets = run_offsets(buckets[order])

        def compress_strings() -> Iterator[bytes]:
            """Compress a few buckets at a time to avoid a full copy of the strings in memory."""
            byte_offsets = lengths_to_offsets(lengths)[bucket_offsets]
            for first, last in split_balanced_ranges(
                np.diff(byte_offsets), _CHUNK_BYTES
            ):
                indices = order[bucket_offsets[first] : bucket_offsets[last]]
                data, _ = strings_to_buffers(
                    self.strings.take(indices[~is_duplicate[indices]])
                )
                for start, stop in pairwise(
                    byte_offsets[first : last + 1] - byte_offsets[first]
                ):
                    yield compress_array(data[start:stop])

        compressed = {
            "origins": (
                compress_array(origins[start:stop])
                for start, stop in pairwise(bucket_offsets)
            ),
            "lengths": (
                compress_array(lengths[start:stop])
                for start, stop in pairwise(bucket_offsets)
            ),
            "strings": compress_strings(),
        }
        columns = {
            name: pa.array(values, pa.binary()) for name, values in compressed.items()
        }
        return pa.record_batch(
            {"bucket": buckets[order[bucket_offsets[:-1]]], **columns}
        )

    def repeated_windows(self, window: int) -> np.ndarray:
        """Return the source spans of windows that also occur in an earlier document."""
        window_offsets = lengths_to_offsets(self.origins["n_words"] - window + 1)
        hashes = np.empty(window_offsets[-1], np.uint64)
        for start, stop in split_balanced_ranges(
            pc.binary_length(self.strings).to_numpy(), _CHUNK_BYTES
        ):
            words = Words.of(self.strings[start:stop])
            window_starts, _ = words.window_starts(window)
            hashes[window_offsets[start] : window_offsets[stop]] = window_hashes(
                words.hashes(), window
            )[window_starts]
        sorted_hashes = np.sort(hashes)
        candidates = np.flatnonzero(
            is_in(hashes, sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
        )

        kmer_ids = segment_ids(window_offsets)[candidates]
        origins = self.origins[kmer_ids]
        word_offsets = candidates - window_offsets[kmer_ids]
        origins["start"] += word_offsets
        origins["n_words"] = window
        unique_kmer_ids, inverse = np.unique(kmer_ids, return_inverse=True)
        words = Words.of(self.strings.take(unique_kmer_ids))
        phrases = words.phrases(words.bounds[inverse] + word_offsets, window)
        group_ids = pc.rank(phrases, tiebreaker="dense").to_numpy()
        return origins[_in_later_document(group_ids, origins["doc_id"])]


def _pack_super_kmers(
    keyed_kmers: Iterable[tuple[_SuperKmers, np.ndarray]],
    n_buckets: int,
    buffer_bytes: int,
) -> Batches:
    """Pack about `buffer_bytes` of super-k-mers at a time, releasing each copy after use."""
    for buffered in batch_by_size(
        keyed_kmers, lambda entry: entry[0].n_bytes, buffer_bytes
    ):
        kmers = _SuperKmers.joined([part for part, _ in buffered])
        keys = np.concatenate([keys for _, keys in buffered])
        buffered.clear()
        yield kmers.parcels(keys, n_buckets)
        del kmers, keys


def _minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum n-gram hash of the window starting at each position."""
    ngram_size = min(_MINIMISER_WORDS, window)
    min_hashes = window_hashes(hashes, ngram_size)
    n_covered, n_ngrams = 1, window - ngram_size + 1
    while n_covered < n_ngrams:
        step = min(n_covered, n_ngrams - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered += step
    return min_hashes


def _in_later_document(kinds: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(len(kinds) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, kinds, doc_ids)
    return doc_ids > min_doc_ids[kinds]


def _find_bucket_duplicates(
    blocks: Iterator[_SuperKmers], window: int, buffer_bytes: int
) -> Iterator[np.ndarray]:
    """Yield a bucket's duplicate spans, deduplicating incrementally so copies never accumulate."""
    distinct: list[_SuperKmers] = []
    for buffered in batch_by_size(blocks, lambda block: block.n_bytes, buffer_bytes):
        kmers = _SuperKmers.joined(distinct + buffered)
        buffered.clear()
        is_duplicate = kmers.settled()
        yield kmers.origins[is_duplicate]
        distinct = [
            _SuperKmers(
                kmers.origins[~is_duplicate], kmers.strings.filter(~is_duplicate)
            )
        ]
        del kmers
    yield from (kmers.repeated_windows(window) for kmers in distinct)


def _merge_spans(origins: np.ndarray) -> pa.RecordBatch:
    """Merge adjacent or overlapping spans within each text."""
    origins = origins[
        np.lexsort([origins[name] for name in ("start", "variant", "doc_id")])
    ]
    starts = (
        segment_ids(run_offsets(origins["doc_id"], origins["variant"])) << 32
    ) + origins["start"]
    max_ends = np.maximum.accumulate(starts + origins["n_words"])
    offsets = run_offsets(np.cumsum(starts > np.roll(max_ends, 1)))
    merged = origins[offsets[:-1]]
    merged["n_words"] = max_ends[offsets[1:] - 1] - starts[offsets[:-1]]
    return pa.record_batch({name: merged[name] for name in _SPAN_DTYPE.names})


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the words covered by `spans`, along with their trailing whitespace."""
    words = Words.of(texts)
    flat_spans = spans.flatten()
    n_spans = pc.list_value_length(spans).fill_null(0).to_numpy()
    span_starts = (
        np.repeat(words.bounds[:-1], n_spans) + flat_spans.field("start").to_numpy()
    )
    is_removed = np.zeros(len(words.starts), bool)
    is_removed[
        arrays.concat_ranges(span_starts, flat_spans.field("n_words").to_numpy())
    ] = True

    data, offsets = strings_to_buffers(texts)
    cleaned_texts = []
    for i in np.flatnonzero(n_spans):
        word_slice = slice(*words.bounds[i : i + 2])
        content = data[offsets[i] : offsets[i + 1]]
        # Subtract `i` because `Words` appends one space to each preceding text.
        lengths = np.diff(
            words.starts[word_slice] - offsets[i] - i, prepend=0, append=len(content)
        )
        cleaned = content[
            np.repeat(np.append(True, ~is_removed[word_slice]), lengths)
        ].tobytes()
        cleaned_texts.append(
            cleaned.rstrip() if is_removed[word_slice.stop - 1] else cleaned
        )
    cleaned_texts = pa.array(cleaned_texts, pa.binary()).view(pa.string())
    columns = {
        "text": pc.replace_with_mask(
            texts.cast(pa.string()), pa.array(n_spans > 0), cleaned_texts
        ),
        "n_words": words.counts,
        "n_removed": arrays.segment_sums(is_removed, words.bounds),
    }
    return pa.record_batch(columns).to_struct_array()
