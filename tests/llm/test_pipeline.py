"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from camtally.llm.corpus import DOCUMENT_COLUMNS, load_multilingual_tokenizer
from tests.compare import collect_multiset
from tests.llm.made_up import TOXIC_WORDS, EDGE_CASE_ROWS, prose, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM, PASSAGE = prose(1_000, 30), prose(1_001, 60)

CLEAN_DOCS = [(n, prose(n, 80) + "\n") for n in range(60)]
CLEAN_DOCS += [(60, prose(60, 100_000)), (61, f"{prose(61, 90)}\n{PASSAGE}")]
TOXIC_DOCS = [
    (n, f"{prose(n, 40)} {TOXIC_WORDS[n % 3]} {TOXIC_WORDS[n % 2]}")
    for n in range(100, 130)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, CLEAN_DOCS[1][1].upper() + " and more"),
]
SHARED_PASSAGE_DOCS = [(300, f"{PASSAGE}\n{prose(300, 90)}"), (301, PASSAGE)]
CONTAMINATED_DOCS = [(400, f"{prose(400, 50)} {ITEM}")]


def create_documents_df(spark, rows):
    return table(
        spark,
        [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 1, 0) for doc_id, _ in CLEAN_DOCS[:50]] + [
        (doc_id, 1, 1) for doc_id, _ in TOXIC_DOCS[:24]
    ]
    tables = {
        "documents": create_documents_df(
            spark,
            CLEAN_DOCS
            + TOXIC_DOCS
            + DUPLICATE_DOCS
            + SHARED_PASSAGE_DOCS
            + CONTAMINATED_DOCS
            + EDGE_CASE_ROWS,
        ),
        "labels": table(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": table(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_each_stage_removes_only_expected_documents(spark, corpus_dir, folder):
    documents_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    removed_by_stage = [
        TOXIC_DOCS,
        [*DUPLICATE_DOCS, (9007, "")],
        SHARED_PASSAGE_DOCS[1:],
        CONTAMINATED_DOCS,
    ]
    for (name, stage), expected_removed in zip(
        corpus_pipeline.STAGES, removed_by_stage
    ):
        stage(spark, documents_df, corpus_dir).write.parquet(f"{folder}/{name}")
        input_ids = collect_multiset(documents_df, "doc_id")
        documents_df = spark.read.parquet(f"{folder}/{name}")
        assert tuple(documents_df.columns) == DOCUMENT_COLUMNS
        assert input_ids == collect_multiset(documents_df, "doc_id") + Counter(
            (doc_id,) for doc_id, _ in expected_removed
        )
    assert documents_df.filter("n_chars != length(text)").isEmpty()


def test_output_tokens_decode_to_cleaned_texts(spark, corpus_dir):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    tokenizer = load_multilingual_tokenizer()
    texts = {row.doc_id: tokenizer.decode(row.token_ids) for row in rows}
    expected = [*CLEAN_DOCS, *EDGE_CASE_ROWS, (300, prose(300, 90))]
    assert len(rows) == len(texts) and texts == {
        doc_id: (text or "").encode() for doc_id, text in expected
    }
    assert all(
        row.decoded_sha256 == sha256(texts[row.doc_id]).hexdigest() for row in rows
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, corpus_dir, name, stage):
    assert stage(spark, create_documents_df(spark, []), corpus_dir).collect() == []
