import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from camtally.llm import substrings
from camtally.llm.parcels import decompress_array
from camtally.llm.substrings import remove_repeated_passages
from tests.compare import collect_multiset
from tests.llm.made_up import EDGE_CASE_ROWS, prose, split, table


def brute_force_deduplicate(documents, window):
    """Yield each document's ID, original word count and words remaining after deduplication."""
    ngrams_per_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in (
            split(text if doc_id is not None else "") for doc_id, text in documents
        )
    ]
    min_id_by_ngram = {}
    for (doc_id, _), ngrams in zip(documents, ngrams_per_doc):
        for ngram in ngrams:
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    for (doc_id, text), ngrams in zip(documents, ngrams_per_doc):
        starts = [
            start
            for start, ngram in enumerate(ngrams)
            if min_id_by_ngram[ngram] < doc_id
        ]
        duplicate_indices = {
            start + offset for start in starts for offset in range(window)
        }
        words = split(text)
        yield doc_id, len(words), tuple(
            w for i, w in enumerate(words) if i not in duplicate_indices
        )


def assert_equals_brute_force(spark, documents, window=13):
    rows = remove_repeated_passages(table(spark, documents), window).collect()
    actual = Counter((row.doc_id, row.n_words, tuple(split(row.text))) for row in rows)
    assert actual == Counter(brute_force_deduplicate(documents, window))
    assert all(row.n_words - row.n_removed == len(split(row.text)) for row in rows)
    assert any(0 < row.n_removed < row.n_words for row in rows)


@pytest.mark.parametrize(
    "window, alphabet", [(13, "ab"), (5, "abcdE"), (2, "abcdefghijklmnopqrst")]
)
def test_random_texts_match_brute_force_with_small_buckets(
    spark, monkeypatch, window, alphabet
):
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 400)
    monkeypatch.setattr(substrings, "HELD_BYTES", 300)
    rng = random.Random(window)

    def generate_text():
        separators = rng.choices([" ", " ", " ", "\n", " \t "], k=rng.randrange(120))
        return "".join(separator + rng.choice(alphabet) for separator in separators)

    assert_equals_brute_force(
        spark, [(rng.randrange(-50, 50), generate_text()) for _ in range(80)], window
    )


def test_edge_cases_shared_passage_and_long_texts_match_brute_force(spark):
    passage = prose(0, 60)
    long_text = prose(1, 150_000)
    documents = [
        (n, f"{prose(n, 9)} {passage} {prose(-n - 99, n % 7)}") for n in range(10, 60)
    ]
    documents += [(None, passage), (1, long_text), (2, f"new {long_text[-900:]}")]
    documents += [(3, f"{prose(3, 20)} " * 2)]
    documents += [
        (4, "ha " * 5_000),
        (5, "ha " * 700 + "ho"),
        (6, prose(6, 30)),
        (6, prose(6, 40)),
    ]
    assert_equals_brute_force(spark, documents + EDGE_CASE_ROWS)


def test_preserves_remaining_whitespace_and_other_columns(spark):
    documents = [
        (1, "b c d"),
        (2, " A\n\nb  c d\nE\tf "),
        (3, "g\nb c d\n"),
        (4, " h "),
        (5, None),
    ]
    deduplicated_df = remove_repeated_passages(table(spark, documents), window=3)
    expected = ["b c d", " A\n\nE\tf ", "g", " h ", None]
    assert collect_multiset(deduplicated_df, "text", "spans") == Counter(
        (text, "extra") for text in expected
    )


def test_shared_passage_is_deduplicated_before_shuffle():
    texts = [prose(0, 200)] * 500
    batch = pa.record_batch({"doc_id": range(500), "variant": [0] * 500, "text": texts})
    super_kmers, keys = substrings._SuperKmers.of(batch, 13, np.empty(0, np.uint64))
    payloads = [
        decompress_array(strings, np.uint8)
        for strings in super_kmers.parcels(keys, 16)["strings"].to_pylist()
    ]
    assert len(texts[0]) < sum(map(len, payloads)) < 4 * len(texts[0])


def test_bucket_serialization_and_duplicate_detection_use_bounded_memory():
    texts = [prose(n, 1_000) for n in range(400)] + [prose(0, 20)]
    batch = pa.record_batch({"doc_id": range(401), "variant": [0] * 401, "text": texts})
    super_kmers, keys = substrings._SuperKmers.of(batch, 13, np.empty(0, np.uint64))
    tracemalloc.start()
    try:
        serialized = super_kmers.parcels(keys, 64)
        duplicates = super_kmers.repeated_windows(13)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * super_kmers.n_bytes
    assert duplicates[["doc_id", "start"]].tolist() == [
        (400, start) for start in range(8)
    ]
    deserialized = [
        substrings._SuperKmers.from_parcel(block) for block in serialized.to_pylist()
    ]
    assert (
        substrings._SuperKmers.joined(deserialized).strings.sort()
        == super_kmers.strings.sort()
    )
