"""Candidate pairs for a set similarity join, using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

Shingles are sorted in one global order, rarest first. The first shingle shared by two similar sets
must be in both prefixes, because the rest of their overlap has to follow it. Each set probes all
of its prefix shingles (the `visitor` role) and is indexed under those that leave enough overlap for
a set of the same size (the `member` role). Index and probe rows are joined in tiles of bounded
size, skipping the self-join of each shingle's largest group.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from camtally.llm.arrays import (
    strings_to_buffers,
    lookup_sorted,
    concat_ranges,
    run_offsets,
)
from camtally.llm.linking import EDGE_SCHEMA
from camtally.llm.parities import may_reach_threshold
from camtally.llm.tasks import Batches, map_partitions, map_slices
from camtally.operators.joins import look_up

_TILE_SIDE = 256
# Limits on the frequency table used to order shingles. The order affects speed, not recall.
_COMMON_SHINGLE_THRESHOLD = 16
_MOST_COMMON = 1_000_000

ShingleSetFn = Callable[[pa.Array], list[np.ndarray]]


def possible_pairs(
    texts: DataFrame,
    signatures: DataFrame,
    shingle_fn: ShingleSetFn,
    threshold_pct: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return distinct candidate edges covering every similar pair of `texts` in different groups.

    `signatures` provides the `group` and `parities` for each `doc_id` and `n_shingles`.
    """
    join_keys = ["doc_id", "n_shingles"]
    prefixes = materialize(
        _extract_prefixes(texts, shingle_fn, threshold_pct).join(signatures, join_keys)
    )
    postings = prefixes.select(
        "*", posexplode("prefix").alias("place", "shingle")
    ).drop("prefix")
    # Positional filter: if this is the first shared shingle, the other set can only be similar
    # when its `need` (scaled size) is at most this row's `room` (maximum scaled size).
    scaled_size = threshold_pct * col("n_shingles")
    max_scaled_size = (100 + threshold_pct) * (
        col("n_shingles") - col("place")
    ) - scaled_size
    postings = postings.withColumns(
        {
            "need": scaled_size,
            "room": max_scaled_size,
            "is_member": scaled_size <= max_scaled_size,
        }
    )
    postings = look_up(
        postings, materialize(_find_cross_group_shingles(postings)), ["shingle"]
    )
    tiled = _assign_tiles(postings.filter("room >= least_need AND need <= most_room"))
    ordered = tiled.repartition("shingle", "tile").sortWithinPartitions(
        "shingle", "tile"
    )
    flattened = ordered.select("*", "tile.*").drop("tile")
    return map_partitions(
        flattened,
        lambda batches: _generate_candidate_pairs(batches, threshold_pct / 100),
        EDGE_SCHEMA,
    ).distinct()


def _extract_prefixes(
    texts: DataFrame, shingle_fn: ShingleSetFn, threshold_pct: int
) -> DataFrame:
    """Return enough of each text's rarest shingles that any similar text contains at least one."""

    def count_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, counts = np.unique(
            np.concatenate(shingle_fn(batch["text"])), return_counts=True
        )
        return pa.record_batch({"shingle": shingles.view(np.int64), "n": counts})

    by_shingle = map_slices(texts, count_shingles, "shingle long, n long").groupBy(
        "shingle"
    )
    common = by_shingle.agg(F.sum("n").alias("n")).filter(
        col("n") >= _COMMON_SHINGLE_THRESHOLD
    )
    top_shingles = (
        common.orderBy(desc("n"), "shingle")
        .limit(_MOST_COMMON)
        .toArrow()
        .sort_by("shingle")
    )
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in top_shingles.columns]
    )

    def build_prefixes(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets, (common_shingles, counts) = (
            shingle_fn(batch["text"]),
            broadcast_counts.value,
        )
        sizes = np.array(list(map(len, sets)))
        shingles = np.concatenate(sets).view(np.int64)
        is_common, positions = lookup_sorted(common_shingles, shingles)
        frequency = np.zeros(len(shingles), np.int64)
        frequency[is_common] = counts[positions]
        # The sort is stable and the sets are already sorted, so ties break the same way in each.
        shingles = shingles[
            np.lexsort((frequency, np.repeat(np.arange(len(sets)), sizes)))
        ]
        lengths = np.minimum((100 - threshold_pct) * sizes // 100 + 1, sizes)
        prefix_shingles = shingles[concat_ranges(np.cumsum(sizes) - sizes, lengths)]
        prefix = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(lengths)).astype(np.int32), prefix_shingles
        )
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "n_shingles": sizes, "prefix": prefix}
        )

    return map_slices(
        texts, build_prefixes, "doc_id long, n_shingles long, prefix array<long>"
    )


def _find_cross_group_shingles(postings: DataFrame) -> DataFrame:
    """Return statistics for shingles that have an index row and probe rows from multiple groups."""
    by_group = postings.groupBy("shingle", "group").agg(
        F.count("*").alias("visitors"),
        count_if("is_member").alias("members"),
        F.min(when(col("is_member"), col("need"))).alias("need"),
        F.max(when(col("is_member"), col("room"))).alias("room"),
    )
    totals = by_group.groupBy("shingle").agg(
        F.sum("visitors").alias("visitors"),
        F.sum("members").alias("members"),
        F.min("need").alias("least_need"),
        F.max("room").alias("most_room"),
        F.max(struct("visitors", "members", "group")).alias("largest"),
    )
    return totals.filter("members > 0 AND visitors > largest.visitors")


def _assign_tiles(postings: DataFrame) -> DataFrame:
    """Assign index and probe rows to join tiles.

    Index rows `inside` the largest group are paired only with probe rows outside it. All other
    index rows are paired with every probe row.
    """
    in_largest = col("group") == col("largest.group")
    inside = col("inside")
    outside_counts = {
        name: col(name) - col(f"largest.{name}") for name in ("members", "visitors")
    }
    counts = {
        "member": when(inside, col("largest.members")).otherwise(
            outside_counts["members"]
        ),
        "visitor": when(inside, outside_counts["visitors"]).otherwise(col("visitors")),
    }
    n_slices = {role: ceil(count / _TILE_SIDE) for role, count in counts.items()}

    def salt_and_replicate(
        df: DataFrame, inside_flags: Column, role: str, other_role: str
    ) -> DataFrame:
        return (
            df.withColumn("inside", explode(inside_flags))
            .filter(n_slices[other_role] > 0)
            .withColumn(f"{role}_slice", pmod(xxhash64("doc_id"), n_slices[role]))
            .withColumn(
                f"{other_role}_slice",
                explode(sequence(lit(0), n_slices[other_role] - 1)),
            )
            .withColumn("tile", struct("inside", "member_slice", "visitor_slice"))
            .withColumn("is_member", lit(role == "member"))
        )

    index_rows = salt_and_replicate(
        postings.filter("is_member"), array(in_largest), "member", "visitor"
    )
    probe_rows = salt_and_replicate(
        postings, array_distinct(array(lit(False), ~in_largest)), "visitor", "member"
    )
    return index_rows.unionByName(probe_rows).select(
        "shingle",
        "tile",
        "is_member",
        "doc_id",
        "group",
        "n_shingles",
        "need",
        "room",
        "parities",
    )


def _batch_by_tile(batches: Batches) -> Batches:
    """Regroup sorted rows into one batch per tile."""
    keys = "shingle", "inside", "member_slice", "visitor_slice"
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        offsets = run_offsets(
            *(rows[key].to_numpy(zero_copy_only=False) for key in keys)
        )
        yield from (rows[start:stop] for start, stop in pairwise(offsets[:-1]))
        pending = [rows[offsets[-2] :]]
    yield from pending


def _generate_candidate_pairs(batches: Batches, threshold: float) -> Batches:
    """Yield each tile's cross-group pairs that pass the size, positional and bitmap filters."""
    for tile in _batch_by_tile(batches):
        doc_ids, groups, sizes, scaled_size, max_scaled_size = (
            tile[name].to_numpy()
            for name in ("doc_id", "group", "n_shingles", "need", "room")
        )
        is_indexed = tile["is_member"].to_numpy(zero_copy_only=False)
        index_rows = np.flatnonzero(is_indexed)[:, None]
        probe_rows = np.flatnonzero(~is_indexed)
        index_matches, probe_matches = np.nonzero(
            (groups[index_rows] != groups[probe_rows])
            & (
                scaled_size[index_rows]
                <= np.minimum(scaled_size, max_scaled_size)[probe_rows]
            )
            & (scaled_size[probe_rows] <= max_scaled_size[index_rows])
        )
        pairs = np.stack([index_rows[index_matches, 0], probe_rows[probe_matches]])
        parities = (
            strings_to_buffers(tile["parities"])[0]
            .view(np.uint64)
            .reshape(len(tile), -1)
        )
        candidates = doc_ids[
            pairs[
                :,
                may_reach_threshold(
                    threshold, *parities[pairs], sizes[pairs].sum(axis=0)
                ),
            ]
        ]
        if candidates.size:
            yield pa.record_batch(
                {"high": candidates.max(axis=0), "low": candidates.min(axis=0)}
            )
