import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from camtally.llm import language_id, queries
from camtally.llm.language_id import fit_languages, identify_languages
from tests.compare import collect_multiset
from tests.llm.made_up import EDGE_CASE_ROWS, prose, read_stored_rows, table

LABELLED_SCHEMA = "doc_id long, text string, lang string"
TRAINING = [
    (1, prose(1, 200), "aa"),
    (2, "ba", "aa"),
    (3, "Ωμέγα ψι " * 9, "el"),
    (4, "zz", None),
]


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length in bits, byte by byte, using PPM method C with exclusion."""

    def iter_events(sample):
        data = b"\xff" * order + sample.encode()
        for end in range(order, len(data)):
            yield [data[end - depth : end] for depth in range(order, -1, -1)], data[end]

    counts_by_context = defaultdict(Counter)
    for contexts, byte in (
        event for sample in training_texts for event in iter_events(sample)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1

    bits = 0.0
    for contexts, byte in iter_events(text):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(257 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 4])
def test_code_lengths_match_reference(spark, monkeypatch, order):
    model = fit_languages(
        table(spark, [*TRAINING, (5, None, "no")], LABELLED_SCHEMA), order
    )
    texts = [prose(1, 30), "", "b", prose(2, 50), "ψι Ω unseen ☃ bytes"]
    monkeypatch.setattr(language_id, "_STRETCH_BYTES", 37)
    lengths = model.code_lengths(pa.array(texts))
    assert list(model.trees) == ["aa", "el"]
    for lang_index, lang in enumerate(model.trees):
        training_texts = [text for _, text, label in TRAINING if label == lang]
        assert lengths[:, lang_index] == pytest.approx(
            [reference_code_length(training_texts, t, order) for t in texts]
        )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert len(is_correct) > len(rows) / 5 and sum(is_correct) >= 0.98 * len(is_correct)


def test_handles_edge_cases_and_long_text_starting_in_another_language(spark):
    model = fit_languages(table(spark, TRAINING, LABELLED_SCHEMA))
    documents = [*EDGE_CASE_ROWS, (1, prose(3, 2_000) + " Ωμέγα ψι" * 100_000)]
    predictions_df = identify_languages(table(spark, documents), model)
    undetermined = collect_multiset(
        predictions_df.filter("lang_pred = 'und'"), "doc_id", "score", "code_bits"
    )
    assert set(undetermined) == {(n, 0.0, None) for n in (9001, 9002, 9003, 9004)}
    assert collect_multiset(predictions_df, "doc_id") == Counter(
        (row[0],) for row in documents
    )
    assert predictions_df.filter("doc_id = 1").first().lang_pred == "el"


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    documents_df = table(spark, [(1, "same")])
    tied_model = fit_languages(
        table(spark, [(1, "same", "b"), (2, "same", "a")], LABELLED_SCHEMA)
    )
    assert collect_multiset(
        identify_languages(documents_df, tied_model), "lang_pred", "score"
    ) == {("a", 0.5): 1}
    empty_model = fit_languages(table(spark, [], LABELLED_SCHEMA))
    assert collect_multiset(
        identify_languages(documents_df, empty_model), "lang_pred", "score"
    ) == {("und", 0.0): 1}
