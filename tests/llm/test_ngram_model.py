import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from camtally.llm import ngram_model, queries
from camtally.llm.elias_fano import EliasFano
from camtally.llm.ngram_model import NgramModel, score_texts, train_ngram_model
from camtally.llm.ngram_trie import PROBABILITIES, NgramTrie
from tests.llm.made_up import EDGE_CASE_ROWS, prose, split, read_stored_rows, table


class ReferenceNgramModel:
    """Counter-based model with interpolated absolute discounting, quantised like the stored model."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter()
        self.totals = Counter()
        self.kinds = Counter()
        for text in texts:
            for contexts, token in self.events(text):
                for context in contexts:
                    self.kinds[context] += not self.counts[context, token]
                    self.counts[context, token] += 1
                    self.totals[context] += 1

    def events(self, text):
        tokens = (None, *split(text, fold_case=True), None)
        for end in range(1, len(tokens)):
            yield [
                tokens[end - n : end] for n in range(min(self.order, end + 1))
            ], tokens[end]

    def row(self, text):
        def quantise(value):
            return 10 ** (round(math.log10(value) * 128) / 128) if value > 0 else 0

        n_tokens = n_known = base_score = score = 0
        for (_, *contexts), token in self.events(text):
            probability = (self.counts[(), token] + 1) / (
                self.totals[()] + self.kinds[()] + 1
            )
            n_tokens = n_tokens + 1
            n_known = n_known + bool(self.counts[(), token])
            base_score += math.log10(probability)
            for context in filter(self.totals.get, contexts):
                discounted_count = self.counts[context, token] - 0.9
                backoff_mass = 0.9 * self.kinds[context]
                probability = (
                    quantise(discounted_count) + quantise(backoff_mass) * probability
                ) / quantise(self.totals[context])
            score += math.log10(min(probability, 1))
        return n_tokens, n_known, base_score, score


def assert_scores_match_reference(rows, documents, reference_model):
    expected = {doc_id: reference_model.row(text) for doc_id, text in documents}
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in documents
    )
    for row in rows:
        actual = row.n_tokens, row.n_known, row.base_score, row.score
        assert actual == pytest.approx(expected[row.doc_id], rel=1e-9)


@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**45), min_size=1, max_size=300),
    st.data(),
)
@settings(deadline=None, database=None)
def test_elias_fano_access_and_search_match_sorted_array(values, data):
    values = np.sort(values)
    targets = np.concatenate([values, values + 1, [data.draw(st.integers(0, 2**50))]])
    sequence = EliasFano.of(values)
    indices, is_exact_match = sequence.successor(targets)
    assert np.array_equal(sequence.get(np.arange(len(values))), values)
    assert np.array_equal(indices, np.searchsorted(values, targets))
    assert np.array_equal(is_exact_match, np.isin(targets, values))


def test_memory_mapped_trie_is_compact_and_probabilities_sum_to_one(tmp_path):
    ngrams = (
        np.random.default_rng(0).zipf(1.3, (200_000, 3)).clip(0, 999).astype(np.uint64)
    )
    NgramTrie.of(ngrams, np.ones(len(ngrams)), 0.9).save(f"{tmp_path}/shard")
    trie = NgramTrie.mapped(f"{tmp_path}/shard", 3)
    assert not trie.levels[1].words.high.flags.owndata
    assert (tmp_path / "shard").stat().st_size < 5 * len(np.unique(ngrams, axis=0))
    _, backoffs, codes = trie.look_up(
        np.array([(2, 3, word) for word in range(1_000)], np.uint64)
    )
    total = PROBABILITIES[codes[:, 1]].sum() + PROBABILITIES[backoffs[0, 1]]
    assert total == pytest.approx(1, abs=0.02)


@pytest.mark.parametrize(
    "order, shard_bytes", [(2, 1 << 20), (2, 2_000), (3, 2_000), (4, 9_000)]
)
def test_scores_match_reference_regardless_of_sharding(
    spark, folder, monkeypatch, order, shard_bytes
):
    monkeypatch.setattr(ngram_model, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(ngram_model, "BLOCK_BYTES", 1_500)
    training_rows = [
        (n, prose(n % 40, n).replace(" ", " THE ", n // 2)) for n in range(60)
    ] + EDGE_CASE_ROWS
    documents = [*training_rows, (100, "the unseen\nthe ba"), (101, prose(101, 20_000))]
    train_ngram_model(table(spark, training_rows), folder, order)
    rows = score_texts(
        table(spark, documents), NgramModel.load(spark, folder)
    ).collect()
    assert_scores_match_reference(
        rows, documents, ReferenceNgramModel([text for _, text in training_rows], order)
    )


def test_empty_model_has_no_known_tokens_and_cannot_be_overwritten(spark, folder):
    model = train_ngram_model(table(spark, []), folder)
    assert tuple(score_texts(table(spark, [(1, "a b")]), model).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
    )
    with pytest.raises(FileExistsError):
        train_ngram_model(table(spark, []), folder)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    documents = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    training_texts = [
        text for doc_id, text in documents if zlib.crc32(b"%d" % doc_id) % 7 != 2
    ]
    reference_model = ReferenceNgramModel(training_texts, 2)
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert_scores_match_reference(rows, documents, reference_model)
    assert {row.train_tokens for row in rows} == {reference_model.totals[()]}
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
