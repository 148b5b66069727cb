"""Byte-level BPE tokenization implemented as a tree reduction.

Encodings form a monoid: the encoding of two concatenated strings can be derived from their
individual encodings. Each half of a piece is encoded recursively, and adjacent encodings are joined
by re-encoding a window around their boundary. The window expands until it is compatible with the
surrounding tokens.

This is sufficient because a token sequence is the encoding of its bytes if and only if every
adjacent pair re-encodes to itself in isolation: the first merge across any token boundary would
also occur in that pair alone. Pairs inside the window and on either side of it already come from
valid encodings, so only the two pairs at the window's edges need to be checked.
"""

from __future__ import annotations

import base64
import heapq
import re
import struct
import weakref
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from camtally.llm.arrays import strings_to_buffers
from camtally.llm.tasks import map_partitions, map_slices, select_texts

# Pre-tokenization pattern: splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points of letters and digits added after Unicode 16.0. The `regex` module recognizes them,
# but tiktoken splits text using Unicode 16.0, where they are unassigned.
_RECENT_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT_RANGES = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _RECENT_CODE_POINTS
)
# A single range check rules out common scripts before the individual ranges are tested.
_RECENT_CHAR_PATTERN = re.compile(
    f"[{_RECENT_RANGES[0]}-{_RECENT_RANGES[-1]}](?<=[{_RECENT_RANGES}])"
)
_NONCHARACTER = "\uffff"

_LEAF_BYTES = 8
_LEAF_TOKENS = 512
_MAX_CACHE_KEY_LENGTH = 48

Tokens = tuple[int, ...]


class _MethodCache(dict):
    """Memoize a method's results for short keys, clearing the cache when it is full.

    The method is held by weak reference to avoid a cycle, so the cache and its owner are freed as
    soon as a worker releases them.
    """

    def __init__(self, method: Callable, capacity: int):
        self._method = weakref.WeakMethod(method)
        self._capacity = capacity

    def __missing__(self, key):
        value = self._method()(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value


class Tokenizer:
    """Byte-level BPE tokenizer that uses merge ranks as token IDs and has no special tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("The split pattern must not have capturing groups")
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._pieces = _MethodCache(self._encode_piece, 600_000)
        self._windows = _MethodCache(self._merge, 80_000)

    def __reduce__(self):
        return Tokenizer, (self._ranks, self._pattern.pattern)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a tokenizer from a file with one Base64-encoded token and its rank per line."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return cls(ranks, pattern)

    def encode(self, text: str) -> bytes:
        """Encode text into token IDs packed as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def decode(self, token_ids: Sequence[int]) -> bytes:
        """Decode token IDs to bytes, recursively splitting long sequences in half."""
        if len(token_ids) <= _LEAF_TOKENS:
            return b"".join(map(self._spellings.__getitem__, token_ids))
        mid = len(token_ids) // 2
        return self.decode(token_ids[:mid]) + self.decode(token_ids[mid:])

    def reduce(self, data: bytes) -> Tokens:
        """Apply all BPE merges to `data` by tree reduction and return the token IDs."""
        if len(data) <= _LEAF_BYTES:
            return self._windows[data]
        mid = len(data) // 2
        return self.join(self.reduce(data[:mid]), self.reduce(data[mid:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two adjacent encodings into one. The empty sequence is the identity."""
        tokens = left + right
        boundary = len(left)
        left_width = 1
        right_width = 1
        while left and right:
            start = max(boundary - left_width, 0)
            end = min(boundary + right_width, len(tokens))
            window = self._windows[self.decode(tokens[start:end])]
            if (
                start > 0
                and window[0] != tokens[start]
                and not self._fit(tokens[start - 1], window[0])
            ):
                left_width *= 2
            elif (
                end < len(tokens)
                and window[-1] != tokens[end - 1]
                and not self._fit(window[-1], tokens[end])
            ):
                right_width *= 2
            else:
                return tokens[:start] + window + tokens[end:]
        return tokens

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize text using the Unicode 16.0 definitions of letters and digits."""
        masked, num_masked = _RECENT_CHAR_PATTERN.subn(_NONCHARACTER, text)
        if not num_masked:
            return self._pattern.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _fit(self, *pair: int) -> bool:
        return self._windows[self.decode(pair)] == pair

    def _encode_piece(self, piece: str) -> bytes:
        """Encode one piece. An exact vocabulary match is one token, even if no merges produce it."""
        data = piece.encode()
        token_ids = (self._ranks[data],) if data in self._ranks else self.reduce(data)
        return struct.pack(f"<{len(token_ids)}I", *token_ids)

    def _merge(self, data: bytes) -> Tokens:
        """Encode a leaf or window by repeatedly merging the lowest-rank pair, leftmost on ties."""
        size = len(data)
        ranks = self._ranks
        candidates = []
        end_by_start = dict(enumerate(range(1, size + 1)))
        start_by_end = dict(enumerate(range(size), 1))

        def push_candidate(boundary: int) -> None:
            if 0 < boundary < size:
                start = start_by_end[boundary]
                end = end_by_start[boundary]
                if (rank := ranks.get(data[start:end])) is not None:
                    heapq.heappush(candidates, (rank, start, boundary, end))

        for boundary in range(1, size):
            push_candidate(boundary)
        while candidates:
            _, start, boundary, end = heapq.heappop(candidates)
            if (
                end_by_start.get(start) == boundary
                and end_by_start.get(boundary) == end
            ):
                del end_by_start[boundary]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return tuple(ranks[data[start:end]] for start, end in end_by_start.items())


def encode(documents_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each document without a shuffle, returning `doc_id` and `token_ids`.

    Null or empty text yields no tokens, and invalid UTF-8 bytes are replaced with U+FFFD. Document
    IDs are passed through unchanged.
    """
    tokenizer_bc = documents_df.sparkSession.sparkContext.broadcast(tokenizer)

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids = _unpack_token_ids(_encode_batch(batch["text"], tokenizer_bc.value))
        return pa.record_batch({"doc_id": batch["doc_id"], "token_ids": token_ids})

    return map_slices(
        _sanitize_texts(documents_df),
        process_batch,
        "doc_id long, token_ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id` and the `decoded` bytes.

    `decoded` is null if `token_ids` is null or contains a null or out-of-vocabulary ID.
    """
    tokenizer_bc = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        decoded = _decode_batch(batch["token_ids"], tokenizer_bc.value)
        return pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    tokens_df = encoded_df.select(col("doc_id").cast("long"), "token_ids")
    return map_partitions(
        tokens_df,
        lambda batches: map(process_batch, batches),
        "doc_id long, decoded binary",
    )


def encode_and_decode(documents_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `token_ids`, `packed_ids` and `decoded`.

    `packed_ids` stores the IDs as little-endian unsigned 32-bit integers, as in training shards.
    """
    tokenizer_bc = documents_df.sparkSession.sparkContext.broadcast(tokenizer)

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        packed_ids = _encode_batch(batch["text"], tokenizer_bc.value)
        token_ids = _unpack_token_ids(packed_ids)
        columns = [
            batch["doc_id"],
            token_ids,
            packed_ids,
            _decode_batch(token_ids, tokenizer_bc.value),
        ]
        return pa.record_batch(
            columns, ["doc_id", "token_ids", "packed_ids", "decoded"]
        )

    schema = "doc_id long, token_ids array<int>, packed_ids binary, decoded binary"
    return map_slices(
        _sanitize_texts(documents_df), process_batch, schema, max_bytes=1 << 20
    )


def _sanitize_texts(documents_df: DataFrame) -> DataFrame:
    return select_texts(documents_df).withColumn("text", make_valid_utf8("text"))


def _encode_batch(texts: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    return pa.array(map(tokenizer.encode, texts.to_pylist()), pa.binary())


def _unpack_token_ids(packed_ids: pa.Array) -> pa.Array:
    data, offsets = strings_to_buffers(packed_ids)
    return pa.ListArray.from_arrays((offsets // 4).astype(np.int32), data.view("<i4"))


def _decode_batch(token_ids: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    def decode_row(ids: pa.Array | None) -> bytes | None:
        if ids is None or ids.null_count:
            return None
        try:
            return tokenizer.decode(ids.to_numpy().tolist())
        except KeyError:
            return None

    return pa.array((decode_row(row.values) for row in token_ids), pa.binary())
