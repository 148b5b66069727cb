"""Generate candidate pairs from an LSH forest (Bawa, Condie and Ganesan, 2005) of sorted rows.

Each tree orders documents by a different rotation of their MinHash signature. The first few hashes
form the `root`, and four bits of each subsequent hash form the `path`. Sorting makes documents with
the longest common prefixes adjacent, so a single range-partitioned sort builds all trees and
distributes even a region that holds most of the corpus. During region search, only a hot root can
span tasks or pages. Its hubs are selected across the whole root and paired with all its documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    posexplode,
    row_number,
    struct,
    substring,
    when,
)

from camtally.llm.arrays import (
    strings_to_buffers,
    mix64,
    run_offsets,
    buffers_to_binary_array,
)
from camtally.llm.linking import EDGE_SCHEMA
from camtally.llm.parities import may_reach_threshold
from camtally.llm.tasks import Batches, map_partitions
from camtally.llm.words import window_hashes
from camtally.operators.joins import look_up

_PAGE_ROWS = 16_384
_SHINGLE_BATCH_SIZE = 1024
_HUBS_PER_ROOT = 4
_SCREEN_SIGMAS = 4.5
_SORT_COLUMNS = ["root", "path", "doc_id"]
_ANNOTATED_LEAF_COLUMNS = [*_SORT_COLUMNS, "n_shingles", "group", "parities"]


@dataclass(frozen=True)
class LshForest:
    """MinHash LSH forest. By default, P(no shared root) is 5e-6 at Jaccard similarity 0.75."""

    trees: int = 32
    root_depth: int = 4
    region_size: int = 32

    def __post_init__(self):
        if (
            min(self.trees, self.root_depth, self.region_size - 1) < 1
            or self.n_hashes % 2
        ):
            raise ValueError(
                "A forest needs an even number of hashes and regions of two or more"
            )

    @property
    def n_hashes(self) -> int:
        return self.trees * self.root_depth

    def sign(self, shingle_sets: list[np.ndarray]) -> tuple[pa.Array, pa.Array]:
        """Return the per-tree roots and 4-bit MinHash signature of each set of 64-bit hashes."""
        multipliers = (
            mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        minhashes = np.full((len(shingle_sets), self.n_hashes), 0xFFFFFFFF, np.uint32)
        for minhash, shingles in zip(minhashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                chunk = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32) | 1
                )
                np.minimum(
                    minhash,
                    np.multiply.outer(multipliers, chunk).min(axis=1),
                    out=minhash,
                )
        hashes = mix64(minhashes + (np.arange(self.n_hashes, dtype=np.uint64) << 32))
        roots = window_hashes(
            hashes.reshape(-1, self.root_depth), self.root_depth
        ).view(np.int64)
        low_bytes = hashes.astype(np.uint8)
        packed = low_bytes[:, 0::2] << 4 | low_bytes[:, 1::2] & 15
        offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32)
        return (
            pa.ListArray.from_arrays(offsets * self.trees, roots.ravel()),
            buffers_to_binary_array(packed.ravel(), offsets * packed.shape[1]).cast(
                pa.binary()
            ),
        )

    def leaves(self, signatures: DataFrame, threshold: float) -> DataFrame:
        """Return one row per document and tree, pruning rows that are alone under their root.

        `neighbour` is the preceding document, if the signatures indicate the two may be similar.
        `agreement` is the number of hashes they share.
        """
        rotation = floor((col("tree") + 1) * self.root_depth / 2).cast("int")
        path = substring(
            concat("signature", "signature"), rotation + 1, self.n_hashes // 2
        )
        leaves = signatures.select("*", posexplode("roots").alias("tree", "root"))

        def add_neighbours(batch: pa.RecordBatch) -> pa.RecordBatch:
            page = _Page.of(batch, threshold)
            successors = np.flatnonzero(page.roots[1:] == page.roots[:-1]) + 1
            # Keep the first and last rows, since their roots may continue on adjacent pages.
            keep_mask = np.zeros(len(batch), bool)
            keep_mask[successors] = keep_mask[successors - 1] = keep_mask[[0, -1]] = (
                True
            )
            agreement = np.zeros(len(batch), np.int32)
            agreement[successors] = page.agreement(successors, successors - 1)
            neighbour = pa.array(np.roll(page.ids, 1), mask=agreement == 0)
            batch = batch.append_column("neighbour", neighbour)
            return batch.append_column("agreement", pa.array(agreement)).filter(
                keep_mask
            )

        schema = "root long, path binary, doc_id long, n_shingles long"
        leaves = leaves.select("root", path.alias("path"), "doc_id", "n_shingles")
        leaves = leaves.repartitionByRange(*_SORT_COLUMNS)
        return self._per_page(
            leaves, add_neighbours, f"{schema}, neighbour long, agreement int"
        )

    def crowds(self, leaves: DataFrame) -> DataFrame:
        """Return each hot `root` (over `region_size` leaves) with its leaf count as `crowd`."""
        leaf_counts = leaves.groupBy("root").agg(count("*").alias("crowd"))
        return leaf_counts.filter(col("crowd") > self.region_size)

    def pairs_across_groups(
        self, leaves: DataFrame, hot_roots: DataFrame, threshold: float
    ) -> DataFrame:
        """Return candidate edges between adjacent or same-region documents whose `group` differs.

        A root not in `hot_roots` forms a single region and is never split across tasks or pages.
        """

        def generate_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
            candidates = _Page.of(batch, threshold).candidates(self.region_size)
            return _filter_candidates(batch, candidates, threshold)

        joined = look_up(leaves.select(*_ANNOTATED_LEAF_COLUMNS), hot_roots, ["root"])
        split_keys = [
            when(isnotnull("crowd"), col(name)) for name in ("path", "doc_id")
        ]
        return self._per_page(
            joined.repartitionByRange("root", *split_keys), generate_pairs, EDGE_SCHEMA
        )

    def _per_page(
        self,
        places: DataFrame,
        func: Callable[[pa.RecordBatch], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        sorted_leaves = places.sortWithinPartitions(*_SORT_COLUMNS)
        page_size = max(_PAGE_ROWS, self.region_size)
        return map_partitions(
            sorted_leaves,
            lambda batches: map(func, _paginate_by_root(batches, page_size)),
            schema,
        )


def find_hot_root_documents(leaves: DataFrame, hot_roots: DataFrame) -> DataFrame:
    """Return each `doc_id` under a hot root, with its hot roots' total size as `typicality`."""
    hot_leaves = look_up(leaves, hot_roots, ["root"]).filter("crowd IS NOT NULL")
    return hot_leaves.groupBy("doc_id").agg(F.sum("crowd").alias("typicality"))


def select_hubs(
    leaves: DataFrame, hot_roots: DataFrame, hot_docs: DataFrame
) -> DataFrame:
    """Return each hot `root` with its `hubs`, the leaves with the highest `typicality`."""
    hot_leaves = (
        look_up(leaves, hot_roots, ["root"])
        .filter("crowd IS NOT NULL")
        .join(hot_docs, "doc_id")
    )
    # Spark applies the limit before the shuffle, so a huge root is not sent to a single task.
    rank = row_number().over(
        Window.partitionBy("root").orderBy(desc("typicality"), "doc_id")
    )
    top_leaves = hot_leaves.withColumn("rank", rank).filter(
        col("rank") <= _HUBS_PER_ROOT
    )
    return top_leaves.groupBy("root").agg(
        collect_list(struct(*_ANNOTATED_LEAF_COLUMNS)).alias("hubs")
    )


def generate_hub_pairs(
    leaves: DataFrame, hubs: DataFrame, threshold: float
) -> DataFrame:
    """Return candidate edges from each leaf of a hot root to its hubs in a different `group`.

    Near-duplicates may be similar to their original without being similar to each other.
    """

    def filter_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
        stacked = pa.concat_batches(
            [
                pa.record_batch(side.flatten(), _ANNOTATED_LEAF_COLUMNS)
                for side in batch.columns
            ]
        )
        return _filter_candidates(
            stacked, [np.arange(len(stacked)).reshape(2, -1)], threshold
        )

    joined = look_up(leaves.select(*_ANNOTATED_LEAF_COLUMNS), hubs, ["root"])
    pairs = joined.select(
        struct(*_ANNOTATED_LEAF_COLUMNS).alias("leaf"), explode("hubs").alias("hub")
    )
    cross_group_pairs = pairs.filter("leaf.group != hub.group")
    return map_partitions(
        cross_group_pairs,
        lambda batches: map(filter_pairs, filter(len, batches)),
        EDGE_SCHEMA,
    )


def _filter_candidates(
    batch: pa.RecordBatch, candidates: Iterable, threshold: float
) -> pa.RecordBatch:
    """Return edges for the candidate row pairs that are in different groups and may be similar.

    A hot root has many pairs just below the threshold, which signatures cannot distinguish from
    true matches. Pairs that `parities` prove dissimilar are dropped.
    """
    page = _Page.of(batch, threshold)
    groups = batch["group"].to_numpy()
    parities = strings_to_buffers(batch["parities"])[0].reshape(len(batch), -1)
    edges = []
    for first, second in candidates:
        is_cross_group = groups[first] != groups[second]
        pairs = np.stack([first[is_cross_group], second[is_cross_group]])
        pairs = pairs[:, page.agreement(*pairs) > 0]
        may_match = may_reach_threshold(
            threshold, *parities[pairs], page.sizes[pairs].sum(axis=0)
        )
        edges.append(page.ids[pairs[:, may_match]])
    ids = np.concatenate(edges, axis=1)
    return pa.record_batch({"high": ids.max(axis=0), "low": ids.min(axis=0)})


@dataclass(frozen=True)
class _Page:
    """Consecutive rows of the sorted forest."""

    roots: np.ndarray
    paths: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray
    threshold: float

    @classmethod
    def of(cls, batch: pa.RecordBatch, threshold: float) -> _Page:
        roots, ids, sizes = (
            batch[name].to_numpy() for name in ("root", "doc_id", "n_shingles")
        )
        return cls(
            roots,
            strings_to_buffers(batch["path"])[0].reshape(len(batch), -1),
            ids,
            sizes,
            threshold,
        )

    def agreement(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Count matching hashes per row pair; 0 if the count or set sizes rule out a match."""
        diff_bits = self.paths[first] ^ self.paths[second]
        n_matches = (diff_bits < 16).sum(axis=1) + (diff_bits & 15 == 0).sum(axis=1)
        n = 2 * self.paths.shape[1]
        match_prob = self.threshold + (1 - self.threshold) / 16
        min_matches = (
            n * match_prob - _SCREEN_SIGMAS * (n * match_prob * (1 - match_prob)) ** 0.5
        )
        min_size, max_size = np.sort([self.sizes[first], self.sizes[second]], axis=0)
        return n_matches * (
            (n_matches >= min_matches) & (min_size + 1 > self.threshold * max_size)
        )

    def regions(self, size: int) -> np.ndarray:
        """Assign each row a region id by the shortest prefix shared by at most `size` rows."""
        diff_bits = self.paths[1:] ^ self.paths[:-1]
        diff_bits = np.pad(diff_bits, ((0, 0), (0, 1)), constant_values=255)
        first_diff = (diff_bits != 0).argmax(axis=1)
        depth = 2 * first_diff + (
            diff_bits[np.arange(len(first_diff)), first_diff] < 16
        )
        depth = np.concatenate(
            [[-1], np.where(self.roots[1:] == self.roots[:-1], depth, -1)]
        )
        windows = sliding_window_view(np.pad(depth, size - 1, constant_values=-1), size)
        split_depth = sliding_window_view(windows.min(axis=1), size).max(axis=1)
        return np.cumsum(depth <= split_depth)

    def candidates(self, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        regions = self.regions(size)
        for offset in range(1, size):
            blocking_keys = self.roots if offset == 1 else regions
            first = np.flatnonzero(blocking_keys[offset:] == blocking_keys[:-offset])
            yield first, first + offset


def _paginate_by_root(batches: Batches, page_size: int) -> Batches:
    """Rebatch sorted rows at root boundaries. Pages of an oversized root overlap by one row."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_root_start = run_offsets(rows["root"].to_numpy())[-2]
        if len(rows) - last_root_start > page_size:
            yield rows
            last_root_start = len(rows) - 1
        elif last_root_start:
            yield rows.slice(0, last_root_start)
        pending = [rows.slice(last_root_start)]
    yield from pending
