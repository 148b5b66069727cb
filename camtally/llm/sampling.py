"""Training samples with a hard size limit, regardless of corpus size."""

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from camtally.llm.tasks import select_texts
from camtally.sources.workspace import scratch_tables

_SLOTS_PER_DOUBLING = 16


def sample_stratified(
    df: DataFrame, strata: Sequence[str], cost: Column, budget: int, key: str = "doc_id"
) -> DataFrame:
    """Sample whole rows with a total `cost` of at most `budget`, split equally across strata.

    Hashing `key` assigns each row to one of about a thousand slots of geometrically increasing
    size. A single aggregation computes each slot's cost, and the slots that fit are selected. The
    sample is therefore independent of partitioning, and a stratum within budget is kept in full.
    """
    stratum = xxhash64(lit(0), *strata)
    key_hash = shiftrightunsigned(xxhash64(key), 2) + 1
    slot = floor(_SLOTS_PER_DOUBLING * log2(key_hash))
    bucket = xxhash64(stratum, slot)
    bucket_costs = sorted(df.groupBy(stratum, slot, bucket).agg(F.sum(cost)).collect())
    stratum_budget = budget / max(len({key for key, *_ in bucket_costs}), 1)
    used_budget, selected_buckets = Counter(), []
    for key, _, bucket_id, bucket_cost in bucket_costs:
        if used_budget[key] + bucket_cost <= stratum_budget:
            used_budget[key] += bucket_cost
            selected_buckets.append(bucket_id)
    return df.filter(bucket.isin(selected_buckets))


def collect_labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_rows: int,
    max_bytes: int,
) -> pa.Table:
    """Collect a sorted sample of `text` and the 0/1 `label_cols`, within the row and byte limits.

    Each label combination gets an equal budget. Rows with a null label are dropped, and duplicate
    rows are removed.
    """
    binary_labels = [
        (col(name).cast("int") != 0).cast("int").alias(name) for name in label_cols
    ]
    labels = labels.select(col("doc_id").cast("long"), *binary_labels).dropna()
    sampled_labels = sample_stratified(labels, label_cols, lit(1), max_rows).distinct()
    with scratch_tables(documents.sparkSession) as materialize:
        texts = materialize(
            select_texts(documents).join(broadcast(sampled_labels), "doc_id")
        )
        sample = sample_stratified(
            texts, label_cols, octet_length("text") + 1, max_bytes
        )
        table = sample.withColumn("text", make_valid_utf8("text")).toArrow()
    columns = table.column_names
    return (
        table.group_by(columns)
        .aggregate([])
        .sort_by([(name, "ascending") for name in columns])
    )
