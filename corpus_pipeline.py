"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT

Each stage takes the Spark session, the previous stage's output and the corpus directory. All but
the last return the `documents` schema and drop any extra columns. Null and empty texts pass through
every stage and produce no tokens. Rows with a null ID are never treated as duplicates.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from camtally.llm import bpe, near_duplicates, substrings
from camtally.llm.corpus import (
    DOCUMENT_COLUMNS,
    TOXICITY_THRESHOLD,
    Corpus,
    load_multilingual_tokenizer,
)
from camtally.llm.decontamination import drop_contaminated
from camtally.llm.tasks import limit_arrow_batch_size
from camtally.llm.toxicity import score_toxicity
from camtally.session import create_session
from camtally.sources.workspace import materialize, scratch_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the corpus's labelled documents."""
    corpus = Corpus(spark, sf_dir)
    toxicity_model = corpus.moderation_chain(corpus.table("documents"))
    scored_df = score_toxicity(_prepare_documents(docs), toxicity_model)
    return scored_df.filter(col("toxic_score") < TOXICITY_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact or near duplicates, and one row per ID."""
    return near_duplicates.drop_near_duplicates(_prepare_documents(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, dropping documents that lose all words."""
    deduped_df = substrings.remove_repeated_passages(_prepare_documents(docs))
    is_unchanged = col("n_removed") == 0
    return (
        deduped_df.filter(is_unchanged | (col("n_removed") < col("n_words")))
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the corpus's benchmark."""
    benchmark_df = Corpus(spark, sf_dir).table("benchmark")
    return drop_contaminated(_prepare_documents(docs), benchmark_df)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, token count and SHA-256 digest of the decoded bytes."""
    return bpe.encode_and_decode(
        _prepare_documents(docs), load_multilingual_tokenizer()
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _prepare_documents(docs: DataFrame) -> DataFrame:
    """Limit the Arrow batch size and select the document columns.

    Stages run consecutively on the same executors, so each keeps its buffers small.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(*DOCUMENT_COLUMNS)


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_overlaps),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, persisting each to shared storage so a failure recomputes at most one."""
    docs = Corpus(spark, sf_dir).table("documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark) as persist:
        for stage in filter_stages:
            docs = persist(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(create_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
