"""Toxicity classifier tests. All insults and threats are meaningless synthetic tokens."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from camtally.llm.toxicity import (
    CategoryClassifier,
    SparseFeatures,
    fit_chain,
    predict_out_of_fold,
    score_toxicity,
)
from tests.compare import collect_multiset
from tests.llm.made_up import TOXIC_WORDS, EDGE_CASE_ROWS, prose, table

LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


def example(n):
    is_insult, is_threat = n % 5 == 0, n % 7 == 0
    text = f"{prose(n, 20 + n % 90)} {TOXIC_WORDS[n % 3] * is_insult} {'qqkill' * is_threat} {prose(-n, 9)}"
    return (n, text), (n, int(is_insult), int(is_threat), int(is_insult or is_threat))


@pytest.fixture(scope="module")
def chain(spark):
    documents, labels = map(list, zip(*map(example, range(500))))
    edge_case_labels = [
        (9001, 0, 0, 0),
        (9002, None, 1, 1),
        (None, 1, 1, 1),
        (777, 1, 1, 1),
        labels[0],
    ]
    training_dfs = table(spark, documents + EDGE_CASE_ROWS), table(
        spark, labels + edge_case_labels, LABEL_SCHEMA
    )
    return fit_chain(*training_dfs, CATEGORIES)


def test_predicts_all_categories_on_unseen_texts(spark, chain):
    documents, labels = zip(*map(example, range(1_000, 1_200)))
    prediction_exprs = [f"int({category}_score >= 0.5)" for category in CATEGORIES]
    predictions_df = score_toxicity(table(spark, documents), chain).selectExpr(
        "doc_id", *prediction_exprs
    )
    assert collect_multiset(predictions_df) == Counter(labels)


def test_last_classifier_depends_on_earlier_categories(chain):
    assert [len(classifier.chain_weights) for classifier in chain.links.values()] == [
        0,
        1,
        2,
    ]
    assert np.all(chain.links["toxic"].chain_weights > 1)


def test_out_of_fold_scores_have_no_label_leakage():
    labels = np.arange(400) % 40 < 8
    features = SparseFeatures.of(
        pa.array([f"only{n % 40} here{n % 40}" for n in range(400)])
    )
    chain_features = np.zeros((400, 0))
    in_sample_scores = CategoryClassifier.fit(
        features, chain_features, labels, np.ones(400, bool)
    ).predict(features, chain_features)
    assert (
        in_sample_scores[labels].mean()
        > 0.5
        > predict_out_of_fold(features, chain_features, labels, 4).max()
    )


def test_flags_insults_at_end_of_long_text_but_not_edge_case_rows(spark, chain):
    long_text = prose(1, 200_000)
    documents = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, f"{long_text} “{TOXIC_WORDS[0].upper()}”, {TOXIC_WORDS[1]}!"),
    ]
    scored_df = score_toxicity(table(spark, documents), chain)
    assert collect_multiset(scored_df, "doc_id", "score") == Counter(
        (row[0], "extra") for row in documents
    )
    assert collect_multiset(scored_df.filter("toxic_score >= 0.5"), "doc_id") == {
        (2,): 1
    }


def test_predicts_non_toxic_without_labels(spark):
    documents_df = table(spark, [(1, TOXIC_WORDS[0])])
    chain = fit_chain(documents_df, table(spark, [], LABEL_SCHEMA), CATEGORIES)
    assert score_toxicity(documents_df, chain).first().toxic_score < 0.1


def test_recall_and_specificity_on_held_out_documents(spark, large_sample_dir):
    documents_df, labels_df = (
        spark.read.parquet(f"{large_sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    chain = fit_chain(documents_df, labels_df.filter("doc_id % 4 > 0"), ["toxic"])
    scored_df = score_toxicity(
        documents_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"), chain
    )
    confusion = collect_multiset(
        scored_df.selectExpr("toxic = 1", "toxic_score >= 0.5")
    )
    assert confusion[True, True] >= 9 * confusion[True, False]
    assert confusion[False, False] >= 99 * confusion[False, True]
