"""Queries that run each operator on a full corpus folder and return one row per input row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    regexp_replace,
    sha1,
    sha2,
    trim,
    when,
)

from camtally.llm import bpe, warc
from camtally.llm.corpus import (
    TOXICITY_THRESHOLD,
    Corpus,
    in_fold,
    load_multilingual_tokenizer,
)
from camtally.llm.decontamination import flag_contaminated
from camtally.llm.embeddings import cluster_similar_vectors
from camtally.llm.language_id import fit_languages, identify_languages
from camtally.llm.near_duplicates import cluster_near_duplicates
from camtally.llm.ngram_model import score_texts, train_ngram_model
from camtally.llm.quality import fit_quality, score_quality
from camtally.llm.substrings import remove_repeated_passages
from camtally.llm.toxicity import score_toxicity
from camtally.sources.workspace import materialize, new_folder

QUALITY_THRESHOLD = 0.3


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that share a 13-word span with a benchmark item, up to two substitutions."""
    corpus = Corpus(spark, folder)
    return flag_contaminated(corpus.table("documents"), corpus.table("benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` fold (1 of 4) from training."""
    documents = Corpus(spark, folder).table("documents")
    held_out = in_fold(4, 2)
    predictions = identify_languages(
        documents, fit_languages(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC archives, read them back through the index, and return their metadata.

    A revisit record reports the payload size and digest of the response it refers to.
    """
    archive_dir = new_folder(spark, "archives")
    index = warc.write_archives(Corpus(spark, folder).table("pages"), archive_dir)
    size = length("payload").cast("long")
    digest = sha1("payload")
    records = materialize(
        warc.read_records(index, archive_dir)
        .withColumns({"n": size, "sha1": digest})
        .drop("payload")
    )
    responses = (
        records.filter("record_type = 'response'")
        .select("record_id", "n", "sha1", "page_id")
        .toDF("holder", "payload_bytes", "payload_digest", "holder_page")
    )
    resolved = records.withColumn("holder", coalesce("refers_to_record", "record_id"))
    return resolved.join(materialize(responses.distinct()), "holder").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("holder_page")).alias("refers_to"),
    )


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's neighbour count and cluster at a cosine similarity of at least 0.95."""
    return cluster_similar_vectors(Corpus(spark, folder).table("embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document's passages that repeat earlier documents; hash the rest."""
    documents = Corpus(spark, folder).table("documents")
    deduplicated = remove_repeated_passages(documents.select("doc_id", "text"))
    whitespace_pattern = r" [ \t-\r]+|[\t-\r][ \t-\r]*"
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute document log probabilities, excluding the `held_out` fold (1 of 7) from training."""
    documents = Corpus(spark, folder).table("documents")
    held_out = in_fold(7, 2)
    model = train_ngram_model(documents.filter(~held_out), new_folder(spark, "ngrams"))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities, and a `toxic` flag."""
    corpus = Corpus(spark, folder)
    documents = corpus.table("documents").select("doc_id", "text")
    scored = score_toxicity(documents, corpus.moderation_chain(documents))
    is_toxic = (col("toxic_score") >= TOXICITY_THRESHOLD).alias("toxic")
    return scored.select("doc_id", is_toxic, "toxic_score", "spam_score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, excluding the `held_out` fold (1 of 5) from training."""
    corpus = Corpus(spark, folder)
    held_out = in_fold(5, 0)
    documents = corpus.table("documents")
    network = fit_quality(documents, corpus.table("labels").filter(~held_out))
    scored = score_quality(documents, network)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    documents = Corpus(spark, folder).table("documents")
    return bpe.encode_and_decode(documents, load_multilingual_tokenizer()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates at a Jaccard similarity of at least 0.75 on five-word shingles."""
    return cluster_near_duplicates(Corpus(spark, folder).table("documents"))
