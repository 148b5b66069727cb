import base64
import os
import struct
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from camtally.llm import bpe, queries
from camtally.llm.corpus import RANK_FILE, load_multilingual_tokenizer
from tests.compare import collect_multiset
from tests.llm.made_up import EDGE_CASE_ROWS, prose, read_stored_rows, table

BYTES = [bytes([byte]) for byte in range(256)]


def build_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return load_multilingual_tokenizer()


@pytest.fixture(scope="module")
def oracle():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    return build_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def pack_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@given(text=st.text("the ing'sS\n\t\r\x1c\x85  é́ß漢字🚲٣1.=-<|>", max_size=200))
@settings(deadline=None, database=None, max_examples=300)
def test_token_ids_match_tiktoken(tokenizer, oracle, text):
    assert tokenizer.encode(text) == pack_token_ids(oracle(text))


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(kind):
    ranks = {token: rank for rank, token in enumerate(BYTES)}
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    encoding = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    expected = set(bytes(encoding.encode_ordinary(text)).decode())
    actual = set(bpe.Tokenizer(ranks, kind).encode(text)[::4].decode())
    assert not actual ^ expected


def test_pretokenization_handles_recent_unicode_letters_and_digits(tokenizer, oracle):
    text = "the\ua7ce's \U000323b0't 12\U00011de0'll \u0378\u088f'd"
    assert tokenizer.encode(text) == pack_token_ids(oracle(text))


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("ab", min_size=6, max_size=90),
    st.integers(0, 90),
)
@settings(deadline=None, database=None, max_examples=300)
def test_join_matches_tiktoken_for_any_split_point_and_ranks(tokens, text, split_at):
    ranks = {
        token: rank for rank, token in enumerate([*BYTES, *map(str.encode, tokens)])
    }
    tokenizer = bpe.Tokenizer(ranks)
    data = text.encode()
    joined = tokenizer.join(
        tokenizer.reduce(data[:split_at]), tokenizer.reduce(data[split_at:])
    )
    assert list(joined) == build_reference_encoder(ranks)(text)


def test_edge_cases_and_long_texts_round_trip(spark, tokenizer, oracle):
    repetitive_text = "<|endoftext|>" + " " * 9_001 + "=" * 7_777
    documents = [*EDGE_CASE_ROWS, (1, prose(1, 100_000)), (2, repetitive_text)]
    encoded_df = bpe.encode(table(spark, documents), tokenizer)
    actual = Counter((row.doc_id, *row.token_ids) for row in encoded_df.collect())
    assert actual == Counter(
        (doc_id, *oracle(text or "")) for doc_id, text in documents
    )
    decoded = collect_multiset(bpe.decode(encoded_df, tokenizer))
    assert decoded == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in documents
    )


def test_null_or_unknown_token_ids_decode_to_null(spark, tokenizer):
    rows = [(1, None), (2, [0, None]), (3, [99_999]), (4, [-1]), (5, [0])]
    decoded_df = bpe.decode(
        table(spark, rows, "doc_id long, token_ids array<int>"), tokenizer
    )
    assert dict(decoded_df.collect()) == {1: None, 2: None, 3: None, 4: None, 5: b"!"}


def test_token_digests_match_reference_on_sample_corpus(spark, sample_dir, oracle):
    expected = Counter(
        (
            doc_id,
            len(token_ids),
            sha256(pack_token_ids(token_ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
        for token_ids in [oracle(text)]
    )
    assert collect_multiset(queries.token_digests(spark, sample_dir)) == expected
