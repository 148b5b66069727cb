"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

Identical sets are deduplicated first. An LSH forest then generates candidate pairs in two passes,
and every edge is verified against the full sets. The first pass checks only a spanning forest of
the best-matching neighbours, which connects a large cluster with about one comparison per document.
The second checks all remaining candidates that are not already connected or provably dissimilar.
The forest covers only some of the pairs under a hot root, so an exact similarity join over those
documents then finds any remaining edges that would merge two clusters.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from camtally.llm import linking
from camtally.llm.linking import EDGE_SCHEMA, filter_by_ids, find_connected_components
from camtally.llm.lsh_forest import (
    LshForest,
    find_hot_root_documents,
    select_hubs,
    generate_hub_pairs,
)
from camtally.llm.parities import compute_parities
from camtally.llm.prefix_join import possible_pairs
from camtally.llm.tasks import Batches, map_partitions, map_slices, select_texts
from camtally.llm.words import LOWER_CASE, Words, window_hashes
from camtally.operators.dedup import keep_first
from camtally.operators.hot_keys import hot_key_test, salt_buckets
from camtally.operators.joins import look_up
from camtally.session import cached
from camtally.sources.workspace import materialize, scratch_tables


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and match threshold. `percent` is the minimum Jaccard similarity."""

    shingle_words: int = 5
    percent: int = 75

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A short text has just one."""
        words = Words.of(texts, LOWER_CASE)
        hashes = words.hashes()
        shingles = window_hashes(hashes, self.shingle_words)
        shingle_sets = []
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start >= self.shingle_words:
                doc_shingles = np.sort(shingles[start : stop - self.shingle_words + 1])
                shingle_sets.append(
                    doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]
                )
            else:
                shingle_sets.append(
                    window_hashes(hashes[start:stop], max(stop - start, 1))
                )
        return shingle_sets

    def holds(self, first: np.ndarray, second: np.ndarray) -> bool:
        overlap = len(np.intersect1d(first, second, assume_unique=True))
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(first) + len(second) - overlap
        )


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Text is split on ASCII whitespace, and A-Z are lowercased. `component_id` is the smallest id in
    a connected component of similar documents, and that document is marked `kept`. Null or blank
    texts match nothing. Rows with a null id also match nothing and are kept with a null component.
    Rows that share an id are treated as one document, which matches if any of its texts does.
    """
    spark = documents.sparkSession
    texts = select_texts(documents)
    threshold = similarity.percent / 100
    with scratch_tables(spark) as checkpoint, ExitStack() as cache_stack:

        def cache(df: DataFrame) -> DataFrame:
            """Cache data that is cheap to recompute from a stored table if an executor is lost."""
            return cache_stack.enter_context(cached(df))

        def verify_pairs(pairs: DataFrame, texts: DataFrame = texts) -> DataFrame:
            ids = cache(_explode_pair_ids(pairs).distinct())
            return _filter_similar_pairs(
                pairs, checkpoint(filter_by_ids(texts, ids)).distinct(), similarity
            )

        signatures = checkpoint(_signed(texts, similarity, forest))
        valid_docs = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
        unique_docs = cache(
            keep_first(valid_docs.drop("parities"), ["fingerprint"], ["doc_id"])
        )
        leaves = checkpoint(forest.leaves(unique_docs, threshold))

        spanning_pairs = checkpoint(
            _select_spanning_pairs(cache(_find_neighbour_pairs(leaves)))
        )
        components = find_connected_components(cache(verify_pairs(spanning_pairs)))
        indexed_docs = filter_by_ids(
            valid_docs, cache(leaves.select("doc_id").distinct())
        )
        sketches = checkpoint(
            indexed_docs.select("doc_id", "n_shingles", "parities").distinct()
        )
        annotated_leaves = leaves.join(
            cache(_assign_groups(sketches, components)), ["doc_id", "n_shingles"]
        )
        hot_roots = checkpoint(forest.crowds(annotated_leaves))
        hot_docs = checkpoint(find_hot_root_documents(leaves, hot_roots))
        candidates = forest.pairs_across_groups(annotated_leaves, hot_roots, threshold)
        if has_hot_roots := not hot_roots.isEmpty():
            hubs = checkpoint(select_hubs(annotated_leaves, hot_roots, hot_docs))
            candidates = candidates.union(
                generate_hub_pairs(annotated_leaves, hubs, threshold)
            )
        edges = (
            verify_pairs(cache(candidates.distinct()))
            .union(components)
            .union(_link_exact_duplicates(valid_docs, unique_docs))
        )
        components = find_connected_components(cache(edges))
        if has_hot_roots:
            hot_texts = checkpoint(filter_by_ids(texts, hot_docs.select("doc_id")))
            remaining_pairs = possible_pairs(
                hot_texts,
                _assign_groups(sketches, components),
                similarity.sets,
                similarity.percent,
                checkpoint,
            )
            if not (remaining_pairs := checkpoint(remaining_pairs)).isEmpty():
                components = find_connected_components(
                    cache(verify_pairs(remaining_pairs, hot_texts).union(components))
                )
        assignments = _assign_groups(signatures, components).select(
            "doc_id",
            "n_shingles",
            col("group").alias("component_id"),
            col("group").eqNullSafe(col("doc_id")).alias("kept"),
        )
        return materialize(assignments)


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Keep one document per near-duplicate cluster, preserving all columns.

    Among rows that share an id, the one whose text sorts first is kept. Null-id rows are all kept.
    """
    clusters = cluster_near_duplicates(documents, similarity, forest).filter(
        "doc_id IS NOT NULL"
    )
    id_counts = clusters.groupBy("doc_id", "kept").count()
    affected_ids = materialize(id_counts.filter("NOT kept OR count > 1"))
    unaffected_docs = filter_by_ids(
        documents, affected_ids.select("doc_id"), "left_anti"
    )
    duplicate_ids = affected_ids.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        keep_first(filter_by_ids(documents, duplicate_ids), ["doc_id"], ["text"])
    )


def _signed(
    texts: DataFrame, similarity: SimilarityConfig, forest: LshForest
) -> DataFrame:
    def compute_signatures(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = similarity.sets(batch["text"])
        sizes = pa.array(map(len, shingle_sets), pa.int64())
        fingerprints = pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary())
        columns = [
            batch["doc_id"],
            sizes,
            fingerprints,
            *forest.sign(shingle_sets),
            compute_parities(shingle_sets),
        ]
        names = [
            "doc_id",
            "n_shingles",
            "fingerprint",
            "roots",
            "signature",
            "parities",
        ]
        return pa.record_batch(columns, names)

    schema = (
        "doc_id long, n_shingles long, fingerprint binary, "
        "roots array<long>, signature binary, parities binary"
    )
    return map_slices(texts, compute_signatures, schema)


def _link_exact_duplicates(valid_docs: DataFrame, unique_docs: DataFrame) -> DataFrame:
    """Link each document to the lowest id with the same shingle set. The join salts hot keys."""
    canonical_ids = unique_docs.select("fingerprint", col("doc_id").alias("low"))
    member_ids = valid_docs.select("fingerprint", col("doc_id").alias("high"))
    return (
        look_up(member_ids, canonical_ids, ["fingerprint"])
        .filter("high > low")
        .select("high", "low")
    )


def _assign_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components.toDF("doc_id", "group"), "doc_id", "left")
    return labelled.withColumn("group", coalesce("group", "doc_id"))


def _find_neighbour_pairs(leaves: DataFrame) -> DataFrame:
    endpoints = greatest("doc_id", "neighbour"), least("doc_id", "neighbour")
    pairs = leaves.filter("neighbour IS NOT NULL").select(*endpoints, "agreement")
    return pairs.toDF("high", "low", "agreement").distinct()


def _select_spanning_pairs(pairs: DataFrame) -> DataFrame:
    """Select a maximum spanning forest of each partition's pairs, weighted by `agreement`."""

    def build_spanning_forest(batches: Batches) -> Batches:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while node in parents:
                parents[node] = node = parents.get(parents[node], parents[node])
            return node

        def try_union(high: int, low: int) -> bool:
            high, low = find_root(high), find_root(low)
            if high != low:
                parents[max(high, low)] = min(high, low)
            return high != low

        for batch in batches:
            keep_mask = map(
                try_union, batch["high"].to_pylist(), batch["low"].to_pylist()
            )
            yield batch.select(["high", "low"]).filter(pa.array(keep_mask, pa.bool_()))

    partitioned = pairs.repartition(pairs.count() // linking.LINKS_PER_TASK + 1)
    sorted_pairs = partitioned.sortWithinPartitions(desc("agreement"), "high", "low")
    return map_partitions(sorted_pairs, build_spanning_forest, EDGE_SCHEMA)


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the similarity threshold."""

    def verify_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = similarity.sets(batch["text"]), similarity.sets(
            batch["other_text"]
        )
        is_similar = pa.array(map(similarity.holds, *shingle_sets), pa.bool_())
        return batch.select(["high", "low"]).filter(is_similar)

    return map_slices(_join_pair_texts(pairs, texts), verify_batch, EDGE_SCHEMA)


def _explode_pair_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("high", "low")).alias("doc_id"))


def _join_pair_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each pair to its texts: `text` for the `high` id and `other_text` for the `low` id.

    A document paired with all its duplicates can skew the join. Pairs with such a hot key are
    salted, and only the hot documents' texts are replicated for every salt.
    """
    join_keys, salt_columns = ["doc_id"], {}
    if (is_hot := hot_key_test(_explode_pair_ids(pairs), join_keys)) is not None:
        n_salts = (
            when(is_hot, salt_buckets(pairs.sparkSession)).otherwise(1).cast("long")
        )
        texts = texts.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
        join_keys = ["doc_id", "salt"]
        salt_columns = {"salt": pmod(xxhash64("high", "low"), n_salts)}
    for id_column, text_column in (("low", "other_text"), ("high", "text")):
        keyed_pairs = pairs.withColumn("doc_id", col(id_column)).withColumns(
            salt_columns
        )
        pairs = keyed_pairs.join(
            texts.withColumnRenamed("text", text_column), join_keys
        ).drop(*join_keys)
    return pairs
