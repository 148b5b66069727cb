"""Train an n-gram language model on a full corpus and score texts with it.

The model grows with the corpus, so it is never collected or broadcast. It is stored as bounded-size
trie shards, partitioned by each n-gram's first word; hot words are further split by the second
word. To score a block of texts, its distinct n-grams are shuffled to their shards, a task
memory-maps each shard file and looks them up, and the results are regrouped by block.

Text is split on ASCII whitespace, A-Z are lowercased, and each text gets one end-of-text token.
Words are identified by 64-bit hashes.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from camtally.llm import arrays
from camtally.llm.arrays import (
    lengths_to_offsets,
    strings_to_buffers,
    run_offsets,
    buffers_to_binary_array,
    segment_sums,
)
from camtally.llm.ngram_trie import (
    PROBABILITIES,
    UNSEEN_CODE,
    NgramTrie,
    quantise_ratios,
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
    map_partitions,
    map_slices,
    slice_batches,
    select_texts,
)
from camtally.llm.words import LOWER_CASE, Words, window_hashes
from camtally.session import configured, get_shuffle_partitions
from camtally.sources.storage import Storage

# Bytes of corpus text per shard, and per block whose n-grams are aggregated before the shuffle.
SHARD_BYTES = 8 << 20
BLOCK_BYTES = 4 << 20

_PAYLOAD_BATCH_BYTES = 1 << 20
_NGRAM_BATCH_SIZE = 1_500_000
_BOUNDARY_TOKEN = (
    b"\xff"  # Never occurs in UTF-8. Marks both the start and the end of a text.
)
_METADATA_FILE = "model.json"
_TEXT_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])


@dataclass(frozen=True)
class Sharding:
    """N-gram partitioning. Word hash `hot_words[i]` is split across `hot_splits[i]` shards."""

    order: int
    n_shards: int
    hot_words: Sequence[int]
    hot_splits: Sequence[int]

    def hot(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of hot words in `words`, and their indices in `hot_words`."""
        hot_indices = pc.index_in(words, pa.array(self.hot_words, pa.uint64()))
        return (
            np.flatnonzero(hot_indices.is_valid()),
            hot_indices.drop_null().to_numpy(),
        )

    def shards(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = (first >> 1).view(np.int64)
        rows, hot_indices = self.hot(first)
        keys[rows] += (second[rows] >> 1).view(np.int64) % np.array(
            self.hot_splits, int
        )[hot_indices]
        return keys % self.n_shards


@dataclass(frozen=True)
class NgramModel:
    """Model metadata: the shard location and the totals aggregated across shards."""

    folder: str
    sharding: Sharding
    discount: float
    n_tokens: int
    n_distinct: int
    hot_counts: Sequence[int]
    hot_followers: Sequence[int]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        fields = json.loads(Storage(spark, folder).read_text(_METADATA_FILE))
        return cls(
            **fields | {"folder": folder, "sharding": Sharding(**fields["sharding"])}
        )


def train_ngram_model(
    documents: DataFrame, folder: str, order: int = 2, discount: float = 0.9
) -> NgramModel:
    """Count all n-grams in the `text` column and write the model to a new shared `folder`.

    Nothing is pruned, so each additional order adds about the compressed corpus size to the model.
    Null texts are treated as empty, and duplicate rows are counted each time.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            "order must be at least 2, and discount must lie between 0 and 1"
        )
    spark = documents.sparkSession
    texts = select_texts(documents)
    storage = Storage(spark, folder)
    if storage.children():
        raise FileExistsError(f"{folder} is not empty")
    n_shards, hot_words, loads = plan_buckets(
        texts, SHARD_BYTES, lambda batch: _tokenize_with_padding(batch, 1).hashes()
    )
    splits = np.minimum(np.ceil(16 * loads), n_shards).astype(int)
    sharding = Sharding(order, n_shards, hot_words.tolist(), splits.tolist())
    sharding_bc = spark.sparkContext.broadcast(sharding)

    def count_block_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        block = _NgramBlock.of(batch["text"], sharding_bc.value)
        counts = [
            compress_array(block.counts[start:stop])
            for start, stop in pairwise(block.cuts)
        ]
        return pa.record_batch(
            {"bucket": block.shards, "grams": block.parcels, "counts": counts}
        )

    def build_shard(shard: int, payloads: Iterator[dict]) -> Batches:
        trie = NgramTrie.of(*_count_ngrams(payloads, order), discount)
        trie.save(_shard_url(folder, shard))
        yield _compute_shard_totals(trie, sharding_bc.value)

    schema = "bucket int, grams binary, counts binary"
    payloads = map_slices(texts, count_block_ngrams, schema, max_bytes=BLOCK_BYTES)
    # Add an empty payload per shard so that every shard writes a file.
    empty_payload = lit(compress_array(np.empty(0, np.uint8)))
    payloads = payloads.union(
        spark.range(n_shards).select(
            col("id").cast("int"), empty_payload, empty_payload
        )
    )
    totals = map_buckets(
        payloads,
        n_shards,
        build_shard,
        "hot int, n long, kinds long",
        buckets_per_task=4,
    )
    with configured(spark, SHUFFLE_CLEANUP_CONF):
        totals = totals.groupBy("hot").agg(F.sum("n"), F.sum("kinds")).collect()

    counts = [0] * (len(hot_words) + 1)
    distinct_counts = [0] * (len(hot_words) + 1)
    for hot_index, n_tokens, distinct_count in totals:
        counts[hot_index], distinct_counts[hot_index] = n_tokens, distinct_count
    n_distinct = distinct_counts[-1] + sum(map(bool, counts[:-1]))
    model = NgramModel(
        folder,
        sharding,
        discount,
        sum(counts),
        n_distinct,
        counts[:-1],
        distinct_counts[:-1],
    )
    storage.create_text(_METADATA_FILE, json.dumps(model, default=vars))
    return model


def score_texts(documents: DataFrame, model: NgramModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each input row.

    `score` is the model's log10 probability of the whole text. `base_score` uses unigrams only,
    where a token seen c times has probability (c + 1) / (tokens + distinct tokens + 1).
    `n_known` counts the tokens seen in training. A null or empty text is a single end-of-text
    token. Rows are scored independently, and ids are passed through unchanged.
    """
    spark = documents.sparkSession
    texts = select_texts(documents)
    model_bc = spark.sparkContext.broadcast(model)
    block_bytes = BLOCK_BYTES
    n_shards = model.sharding.n_shards
    total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    n_buckets = max(-(-total_bytes // SHARD_BYTES), get_shuffle_partitions(spark))
    # Use multiple reader tasks per shard when the input is larger than the training corpus.
    n_readers = max(n_buckets // n_shards, 1)

    def build_requests(batches: Batches) -> Batches:
        for block_index, batch in enumerate(
            slice_batches(batches, max_bytes=block_bytes)
        ):
            block_id = TaskContext.get().partitionId() << 32 | block_index
            yield _build_lookup_requests(
                batch, block_id, model_bc.value.sharding, n_readers
            )

    def serve_requests(bucket: int, payloads: Iterator[dict]) -> Batches:
        return _serve_lookup_requests(payloads, bucket % n_shards, model_bc.value)

    def score_blocks(_: int, payloads: Iterator[dict]) -> Batches:
        blocks: dict[int, dict[int, bytes]] = {}
        for payload in payloads:
            blocks.setdefault(payload["block"], {})[payload["part"]] = payload[
                "content"
            ]
        return (_interpolate_scores(parts, model_bc.value) for parts in blocks.values())

    # Sort so that a retried task produces the same blocks.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    requests = map_partitions(
        sorted_texts, build_requests, "bucket int, block long, part int, content binary"
    )
    schema = "block long, part int, content binary"
    responses = map_buckets(
        requests, n_shards * n_readers, serve_requests, schema, buckets_per_task=4
    )
    block_bucket = pmod(xxhash64("block"), lit(16 * n_buckets)).cast("int")
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return map_buckets(
        responses.withColumn("bucket", block_bucket),
        16 * n_buckets,
        score_blocks,
        schema,
        64,
    )


@dataclass(frozen=True)
class _NgramBlock:
    """The distinct n-grams in a block of texts, sorted by shard.

    Shard `shards[i]` receives n-grams `cuts[i]` to `cuts[i + 1]` as compressed text in
    `parcels[i]`. For each token, `places` holds the index of the n-gram that starts just before it.
    """

    shards: np.ndarray
    cuts: np.ndarray
    parcels: list[bytes]
    counts: np.ndarray
    places: np.ndarray
    n_tokens: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, sharding: Sharding) -> _NgramBlock:
        words = _tokenize_with_padding(texts, sharding.order)
        hashes = words.hashes()
        starts, text_offsets = words.window_starts(sharding.order)
        first_words = hashes[starts]
        ngrams = window_hashes(hashes, sharding.order)[starts]
        shards = sharding.shards(first_words, hashes[starts + 1])
        # Group n-grams by first word within each shard to improve compression.
        shard_bits = sharding.n_shards.bit_length()
        secondary_keys = (first_words >> 44 << 44 | ngrams >> 20) >> shard_bits
        sort_order = np.argsort(
            shards.view(np.uint64) << 64 - shard_bits | secondary_keys
        )

        runs = run_offsets(ngrams[sort_order])
        unique_indices = sort_order[runs[:-1]]
        inverse = np.empty(len(sort_order), np.int32)
        inverse[sort_order] = arrays.segment_ids(runs)
        shard_offsets = run_offsets(shards[unique_indices])
        ngram_bytes, byte_offsets = strings_to_buffers(
            words.phrases(starts[unique_indices], sharding.order)
        )
        payloads = [
            compress_array(ngram_bytes[start:stop])
            for start, stop in pairwise(byte_offsets[shard_offsets])
        ]
        shard_ids = shards[unique_indices[shard_offsets[:-1]]].astype(np.int32)
        counts = np.diff(runs).astype(np.int32)
        return cls(
            shard_ids, shard_offsets, payloads, counts, inverse, np.diff(text_offsets)
        )


def _shard_url(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08}.arrow"


def _tokenize_with_padding(texts: pa.Array, order: int) -> Words:
    """Tokenize each text, with one boundary token before it and `order` - 1 after."""
    padding = b" ".join([_BOUNDARY_TOKEN] * (order - 1))
    padded = pc.binary_join_element_wise(
        _BOUNDARY_TOKEN, texts.cast(pa.binary()), padding, b" "
    )
    return Words.of(padded, LOWER_CASE)


def _decode_ngrams(
    payloads: Sequence[bytes], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode payloads into rows of word hashes, and return them with per-payload offsets."""
    hashes, sizes = [], []
    for chunk in batch_by_size(payloads, len, _PAYLOAD_BATCH_BYTES):
        buffers = [decompress_array(payload, np.uint8) for payload in chunk]
        words = Words.of(
            buffers_to_binary_array(
                np.concatenate(buffers), lengths_to_offsets(list(map(len, buffers)))
            )
        )
        hashes.append(words.hashes())
        sizes.append(words.counts // order)
    return np.concatenate(hashes).reshape(-1, order), lengths_to_offsets(
        np.concatenate(sizes)
    )


def _count_ngrams(
    payloads: Iterator[dict], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's n-grams and counts, periodically merging duplicates across blocks."""
    ngrams = np.empty((0, order), np.uint64)
    counts = np.empty(0)
    merge_threshold = _NGRAM_BATCH_SIZE
    for chunk in batch_by_size(
        payloads, lambda payload: len(payload["grams"]), _PAYLOAD_BATCH_BYTES
    ):
        if len(ngrams) > merge_threshold:
            keys = window_hashes(ngrams, order).ravel()
            _, unique_indices, inverse = np.unique(
                keys, return_index=True, return_inverse=True
            )
            ngrams = ngrams[unique_indices]
            counts = np.bincount(inverse, counts)
            merge_threshold = max(merge_threshold, 2 * len(ngrams))
        ngrams = np.concatenate(
            [ngrams, _decode_ngrams([payload["grams"] for payload in chunk], order)[0]]
        )
        counts = np.concatenate(
            [
                counts,
                *(decompress_array(payload["counts"], np.int32) for payload in chunk),
            ]
        )
    return ngrams, counts


def _compute_shard_totals(trie: NgramTrie, sharding: Sharding) -> pa.RecordBatch:
    """Return each hot word's count and number of distinct successors in this shard.

    The row with `hot` = -1 holds the total and distinct counts of all other words.
    """
    counts = trie.counts(np.arange(len(trie.vocabulary)))
    hot_ids, hot_indices = sharding.hot(trie.vocabulary)
    hot_ids, hot_indices, other_counts = (
        hot_ids[counts[hot_ids] > 0],
        hot_indices[counts[hot_ids] > 0],
        np.delete(counts, hot_ids),
    )
    return pa.record_batch(
        {
            "hot": np.append(hot_indices, -1).astype(np.int32),
            "n": np.append(counts[hot_ids], other_counts.sum()),
            "kinds": np.append(
                trie.n_followers(hot_ids), np.count_nonzero(other_counts)
            ),
        }
    )


def _response_dtype(order: int) -> np.dtype:
    code_spec = "<u2", (order - 1,)
    return np.dtype(
        [("count", "<i8"), ("backoffs", *code_spec), ("probabilities", *code_spec)]
    )


def _build_lookup_requests(
    batch: pa.RecordBatch, block_id: int, sharding: Sharding, n_readers: int
) -> pa.RecordBatch:
    """Build a block's lookup requests, with the target shard id as `part`.

    Negative parts pass through the shards unchanged. Part -1 holds per-text metadata; the others
    hold the block's `places` index, split into one chunk per request to balance the shuffle.
    """
    block = _NgramBlock.of(batch["text"], sharding)
    text_entries = np.empty(len(batch), _TEXT_ENTRY_DTYPE)
    text_entries["doc_id"], text_entries["has_id"] = (
        batch["doc_id"].fill_null(0),
        batch["doc_id"].is_valid(),
    )
    text_entries["n_tokens"] = block.n_tokens
    index_chunks = np.array_split(
        np.frombuffer(compress_array(block.places), np.uint8), len(block.shards)
    )
    reader_id = hash((block_id,)) % n_readers
    buckets = np.concatenate([block.shards, block.shards[:1], block.shards])
    return pa.record_batch(
        {
            "bucket": buckets + np.int32(reader_id * sharding.n_shards),
            "block": np.full(len(buckets), block_id),
            "part": np.concatenate([block.shards, [-1], -2 - block.shards]).astype(
                np.int32
            ),
            "content": [
                *block.parcels,
                compress_array(text_entries),
                *(chunk.tobytes() for chunk in index_chunks),
            ],
        }
    )


def _serve_lookup_requests(
    payloads: Iterator[dict], shard: int, model: NgramModel
) -> Batches:
    order = model.sharding.order
    trie = NgramTrie.mapped(_shard_url(model.folder, shard), order)
    for chunk in batch_by_size(
        payloads, lambda payload: len(payload["content"]) + 100, 6 << 20
    ):
        requests = [payload for payload in chunk if payload["part"] >= 0]
        if requests:
            ngrams, offsets = _decode_ngrams(
                [payload["content"] for payload in requests], order
            )
            results = np.empty(len(ngrams), _response_dtype(order))
            results["count"], results["backoffs"], results["probabilities"] = (
                trie.look_up(ngrams)
            )
            _renormalize_hot_words(results, ngrams[:, 0], model)
            for payload, (start, stop) in zip(requests, pairwise(offsets)):
                payload["content"] = compress_array(results[start:stop])
        schema = pa.schema(
            {"block": pa.int64(), "part": pa.int32(), "content": pa.binary()}
        )
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _renormalize_hot_words(
    results: np.ndarray, first_words: np.ndarray, model: NgramModel
) -> None:
    """Rescale hot-word results in place to global totals, since a shard has only partial counts."""
    rows, hot_indices = model.sharding.hot(first_words)
    totals = np.array(model.hot_counts, np.int64)[hot_indices]
    n_successors = np.array(model.hot_followers, np.int64)[hot_indices]
    scale_codes = quantise_ratios(np.maximum(results["count"][rows], 1), totals)
    results["probabilities"][rows, 0] = np.minimum(
        results["probabilities"][rows, 0] + scale_codes, UNSEEN_CODE
    )
    results["backoffs"][rows, 0] = quantise_ratios(
        model.discount * n_successors, totals
    )
    results["count"][rows] = totals


def _interpolate_scores(parts: dict[int, bytes], model: NgramModel) -> pa.RecordBatch:
    """Score a block by interpolating its lookup results from unigrams up to the highest order."""
    order = model.sharding.order
    shards = sorted(part for part in parts if part >= 0)
    text_entries = decompress_array(parts[-1], _TEXT_ENTRY_DTYPE)
    dtype = _response_dtype(order)
    inverse = decompress_array(
        b"".join(parts[-2 - shard] for shard in shards), np.int32
    )
    responses = [decompress_array(parts[shard], dtype) for shard in shards]
    results = np.concatenate(responses, dtype=dtype).take(inverse)

    # A text's first n-gram starts with the boundary token, so it supplies the last token's count.
    offsets = lengths_to_offsets(text_entries["n_tokens"])
    counts = np.roll(results["count"], -1)
    counts[offsets[1:] - 1] = results["count"][offsets[:-1]]
    probs = unigram_probs = (counts + 1) / (model.n_tokens + model.n_distinct + 1)
    token_positions = arrays.concat_ranges(0 * offsets[:-1], text_entries["n_tokens"])
    for depth in range(order - 1):
        discounted_probs, backoffs = (
            PROBABILITIES[np.roll(results[name][:, depth], depth)]
            for name in ("probabilities", "backoffs")
        )
        probs = np.where(
            token_positions >= depth, discounted_probs + backoffs * probs, probs
        )
    return pa.record_batch(
        {
            "doc_id": pa.array(
                text_entries["doc_id"].copy(), mask=~text_entries["has_id"]
            ),
            "n_tokens": text_entries["n_tokens"],
            "n_known": segment_sums(counts > 0, offsets),
            "base_score": segment_sums(np.log10(unigram_probs), offsets),
            "score": segment_sums(np.log10(np.minimum(probs, 1)), offsets),
        }
    )
