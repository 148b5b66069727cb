"""Load corpus tables stored as `<name>.parquet` in a directory and train models on them."""

import os
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from camtally.llm.bpe import Tokenizer
from camtally.llm.toxicity import ClassifierChain, fit_chain

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class Corpus:
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{str(self.folder).rstrip('/')}/{name}.parquet")

    def moderation_chain(self, documents: DataFrame) -> ClassifierChain:
        """Fit a classifier chain on the corpus labels to predict spam, then toxicity."""
        labels = self.table("labels").withColumn("spam", 1 - col("quality"))
        return fit_chain(documents, labels, ["spam", "toxic"])


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether `doc_id` is in `fold`. CRC-32 makes the split reproducible outside Spark."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def load_multilingual_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load the tokenizer from `RANK_FILE` in a local `folder` (default: `$TOKENIZER_DIR`)."""
    return Tokenizer.from_file(Path(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))
