"""Cluster vectors by cosine similarity using a product-quantised inverted index (IVF-PQ).

Identical vectors are deduplicated first. Each distinct vector is encoded as a member of its
inverted list and, as a query (`visitor` in column names), probes every list close enough to hold a
match. Each list's members and queries are split into bounded tiles, which spreads a skewed list
across many tasks. Within a tile, distance table lookups prune most pairs, allowing for each code's
quantisation error to avoid false negatives. The remaining candidates are verified by exact cosine
similarity. Tiles return neighbour counts and a spanning star per component rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    first,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from camtally.llm.arrays import strings_to_buffers, buffers_to_binary_array
from camtally.llm.linking import find_local_components, find_connected_components
from camtally.llm.product_quantiser import ProductQuantiser
from camtally.llm.sampling import sample_stratified
from camtally.llm.tasks import map_groups, map_partitions
from camtally.operators.dedup import keep_first
from camtally.sources.workspace import materialize, scratch_tables

_TILE_RESULT_SCHEMA = "node long, n_links long, root long"
_ROUNDING_MARGIN = 1e-3


@dataclass(frozen=True)
class SearchConfig:
    """Similarity search settings.

    A `recall` of 1 finds every match; lower values shrink the probe radius proportionally. The
    index is trained on a sample with at most `sample_components` vector elements in total. It uses
    sqrt(n) inverted lists for n vectors, capped by what the sample size can support.
    """

    cosine: float = 0.95
    recall: float = 1.0
    sample_components: int = 4_000_000
    tile_side: int = 1024

    def __post_init__(self):
        if not (0 < self.cosine < 1 and 0 < self.recall <= 1):
            raise ValueError("cosine and recall must lie between 0 and 1")


def cluster_similar_vectors(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    `n_links` counts other vectors with similarity >= `config.cosine`, in double precision.
    `component_id` is the smallest ID in the connected component, and that vector is marked `kept`.
    Null vectors, zero vectors and vectors with null or non-finite elements never match, nor do
    vectors of different dimensions. Rows with a null ID are kept, with a null `component_id`. Rows
    with the same ID are treated as one vector: the first valid one in sort order.
    """
    spark = embeddings.sparkSession
    vector = col("embedding")
    df = embeddings.select(col("vec_id").cast("long"), vector)
    valid_df = df.filter(isnotnull("vec_id") & _is_valid_vector(vector))
    valid_df = keep_first(valid_df, ["vec_id"], [vector])
    fingerprint = struct(
        *(xxhash64(lit(seed), vector).alias(f"h{seed}") for seed in (0, 1))
    )
    with scratch_tables(spark) as checkpoint:
        fingerprinted = checkpoint(valid_df.withColumn("fingerprint", fingerprint))
        nodes = checkpoint(
            fingerprinted.groupBy("fingerprint").agg(
                F.min("vec_id").alias("node"),
                count("*").alias("copies"),
                first(vector).alias("embedding"),
            )
        )
        dim_counts = nodes.groupBy(size(vector)).count().filter("count > 1").collect()
        dim_results = [
            _search_similar_vectors(
                nodes.filter(size(vector) == dim), n_nodes, config, checkpoint
            )
            for dim, n_nodes in dim_counts
        ]
        empty_df = spark.createDataFrame([], _TILE_RESULT_SCHEMA)
        matches = checkpoint(reduce(DataFrame.union, dim_results or [empty_df]))

        components = find_connected_components(
            matches.filter("node != root").select("node", "root")
        )
        degrees = matches.groupBy("node").agg(F.sum("n_links").alias("degree"))
        assignments = (
            nodes.join(degrees, "node", "left")
            .join(components, "node", "left")
            .join(fingerprinted.select("fingerprint", "vec_id"), "fingerprint")
        )
        n_links = zeroifnull("degree") + zeroifnull(col("copies") - 1)
        component_id = coalesce("root", "node", "vec_id")
        return materialize(
            df.join(assignments, "vec_id", "left").select(
                "vec_id",
                n_links.alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return is_finite & exists(vector, lambda x: x != 0)


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


def _scale_vectors(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and their norms, scaled by powers of two to avoid overflow."""
    vectors = _to_matrix(embeddings).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1, keepdims=True)


def _search_similar_vectors(
    nodes: DataFrame,
    n_nodes: int,
    config: SearchConfig,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run a tiled similarity search over distinct vectors of the same dimension."""
    sampled = sample_stratified(
        nodes, [], size("embedding"), config.sample_components, key="node"
    )
    sample_table = sampled.select("node", "embedding").toArrow().sort_by("node")
    if not len(sample_table):
        raise ValueError("sample_components is too small for a single vector")
    unit_vectors = np.divide(
        *_scale_vectors(sample_table["embedding"].combine_chunks())
    )
    n_lists = max(min(round(n_nodes**0.5), len(unit_vectors) // 16), 1)
    index = ProductQuantiser.fit(unit_vectors, n_lists, config.cosine, config.recall)
    index_bc = nodes.sparkSession.sparkContext.broadcast(index)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        unit_vectors = np.divide(*_scale_vectors(batch["embedding"]))
        list_ids = index_bc.value.homes(unit_vectors)
        offsets = np.arange(len(batch) + 1, dtype=np.int32)
        probes, probe_offsets = index_bc.value.probes(unit_vectors, list_ids)
        codes, errors = index_bc.value.encode(unit_vectors, list_ids)
        new_columns = {
            "home": list_ids,
            "probes": pa.ListArray.from_arrays(probe_offsets.astype(np.int32), probes),
            "codes": buffers_to_binary_array(
                codes.ravel(), offsets * codes.shape[1]
            ).cast(pa.binary()),
            "error": errors,
        }
        return pa.record_batch(
            dict(zip(batch.column_names, batch.columns)) | new_columns
        )

    df = nodes.select("node", "copies", "embedding")
    schema = (
        f"{df.schema.toDDL()}, home int, probes array<int>, codes binary, error float"
    )
    encoded = checkpoint(
        map_partitions(df, lambda batches: map(encode_batch, batches), schema)
    )
    return map_groups(
        _assign_tiles(encoded, config.tile_side),
        ["list", "visitor_slice", "member_slice"],
        lambda tile: _summarize_tile(tile, index_bc.value, config.cosine),
        _TILE_RESULT_SCHEMA,
    )


def _assign_tiles(encoded: DataFrame, tile_side: int) -> DataFrame:
    """Assign each vector to tiles as a member of its own list and a query of each probed list."""
    probes = encoded.select("*", explode("probes").alias("list"))
    # Safe to broadcast: one row per inverted list, and the sample size bounds the list count.
    slice_counts = probes.groupBy("list").agg(
        ceil(count("*") / tile_side).alias("visitor_slices"),
        ceil(count_if(col("list") == col("home")) / tile_side).alias("member_slices"),
    )
    probes = probes.join(broadcast(slice_counts.filter("member_slices > 0")), "list")

    def replicate_to_tiles(df: DataFrame, role: str, other: str) -> DataFrame:
        return df.select(
            *encoded.columns,
            "list",
            lit(role == "member").alias("is_member"),
            pmod(xxhash64("node"), col(f"{role}_slices")).alias(f"{role}_slice"),
            explode(sequence(lit(0), col(f"{other}_slices") - 1)).alias(
                f"{other}_slice"
            ),
        )

    members = replicate_to_tiles(probes.filter("list = home"), "member", "visitor")
    queries = replicate_to_tiles(probes, "visitor", "member").drop("probes")
    return members.unionByName(queries, allowMissingColumns=True)


def _summarize_tile(
    tile: pa.Table, index: ProductQuantiser, min_cosine: float
) -> pa.Table:
    """Return the neighbour count and smallest connected node for each matched vector in a tile."""
    batch = tile.combine_chunks().to_batches()[0]
    nodes = batch["node"].to_numpy()
    copies = batch["copies"].to_numpy()
    member_idx, query_idx = _find_similar_pairs(batch, index, min_cosine)

    # If two vectors probe each other's list, count the pair only when the query has the smaller ID.
    probes = batch["probes"]
    is_probed = np.zeros((len(batch), len(index.centroids)), bool)
    is_probed[probes.value_parent_indices().to_numpy(), probes.flatten().to_numpy()] = (
        True
    )
    is_mutual = is_probed[member_idx, batch["home"].to_numpy()[query_idx]]
    should_count = (nodes[query_idx] < nodes[member_idx]) | ~is_mutual
    member_idx, query_idx = member_idx[should_count], query_idx[should_count]

    ids, inverse = np.unique(nodes, return_inverse=True)
    edges = inverse[member_idx], inverse[query_idx]
    n_links = sum(
        np.bincount(src, copies[dst], len(ids))
        for src, dst in zip(edges, (query_idx, member_idx))
    )
    roots = ids[find_local_components(*edges, len(ids))]
    summary = pa.table(
        {"node": ids, "n_links": n_links.astype(np.int64), "root": roots}
    )
    return summary.filter(n_links > 0)


def _find_similar_pairs(
    batch: pa.RecordBatch, index: ProductQuantiser, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return matching pairs as parallel arrays of member and query row indices."""
    is_member = batch["is_member"].to_numpy(zero_copy_only=False)
    members = np.flatnonzero(is_member)
    queries = np.flatnonzero(~is_member)
    if not len(members) or not len(queries):
        return members[:0], queries[:0]
    vectors, norms = _scale_vectors(batch["embedding"])
    codes = strings_to_buffers(batch["codes"])[0].reshape(len(batch), -1)[members]
    distances = index.squared_distances(
        (vectors / norms)[queries], batch["list"][0].as_py(), codes
    )
    radius = (
        (2 - 2 * min_cosine) ** 0.5
        + batch["error"].to_numpy()[members]
        + _ROUNDING_MARGIN
    )
    candidates = distances <= (radius**2)[:, None]

    row_mask = candidates.any(axis=1)
    col_mask = candidates.any(axis=0)
    members = members[row_mask]
    queries = queries[col_mask]
    cosines = (
        vectors[members] @ vectors[queries].T / (norms[members] * norms[queries].T)
    )
    rows, cols = np.nonzero(
        candidates[np.ix_(row_mask, col_mask)] & (cosines >= min_cosine)
    )
    return members[rows], queries[cols]
