from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from camtally.llm import queries
from camtally.llm.quality import (
    CHUNK_BYTES,
    ByteNetwork,
    Chunks,
    fit_quality,
    score_quality,
)
from tests.compare import collect_multiset
from tests.llm.made_up import EDGE_CASE_ROWS, prose, read_stored_rows, table

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed, count):
    """Generate synthetic, deliberately corrupted text."""
    return prose(seed, count).replace(" ", "$$$ ")


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 248, 249, 5_000])
def test_chunks_cover_every_filter_window(size):
    data = np.random.default_rng(size).integers(0, 255, size, np.uint8).tobytes()
    chunks = Chunks.of(pa.array([b"before", data, b"after"]))
    doc_chunks = [
        bytes(chunk.tolist()) for chunk in chunks.read(slice(*chunks.bounds[1:3])).T
    ]
    assert doc_chunks and all(chunk.rstrip(b"\xff") in data for chunk in doc_chunks)
    assert all(
        any(data[start : start + 4] in chunk for chunk in doc_chunks)
        for start in range(size)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(0, 0.2, w.shape) for w in ByteNetwork.untrained(rng))
    )
    texts = pa.array([prose(1, 99)[: CHUNK_BYTES + 9], junk(2, 99)[:200]])
    labels = np.array([1, 0])

    def compute_loss():
        return -np.log(abs(1 - labels - network.predict(texts))).mean()

    gradients = network.gradients(Chunks.of(texts).read(slice(None)), labels)
    for weights, gradient in zip(network, gradients):
        step = rng.normal(0, 1e-8, weights.shape)
        loss_before = compute_loss()
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, sample_dir).collect()
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    confusion = Counter((labels[row.doc_id], row.predicted) for row in held_out_rows)
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert (
        confusion[0, 0] >= 4 * confusion[0, 1]
        and confusion[1, 1] >= 30 * confusion[1, 0]
    )


def test_scores_edge_cases_and_long_documents_beyond_their_prefix(spark):
    training_rows = [
        (n, (prose if n % 2 else junk)(n, 60)) for n in range(40)
    ] + EDGE_CASE_ROWS
    labels = [(n, n % 2) for n in range(40)] + [
        (0, 0),
        (9001, 0),
        (9002, None),
        (None, 1),
    ]
    network = fit_quality(
        table(spark, training_rows), table(spark, labels, LABEL_SCHEMA), steps=60
    )
    documents = [
        *EDGE_CASE_ROWS,
        (1, prose(99, 100_000)),
        (2, f"{prose(99, 2_000)} {junk(98, 98_000)}"),
    ]
    rows = score_quality(table(spark, documents), network).collect()
    scores = dict(rows)
    assert Counter(row.doc_id for row in rows) == Counter(row[0] for row in documents)
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[1] > 0.9 > 0.1 > scores[2]
    )
    assert scores[9001] == pytest.approx(scores[9002])


def test_scores_are_one_half_without_labels(spark):
    documents_df = table(spark, EDGE_CASE_ROWS)
    network = fit_quality(documents_df, table(spark, [], LABEL_SCHEMA))
    assert set(collect_multiset(score_quality(documents_df, network), "score")) == {
        (0.5,)
    }
