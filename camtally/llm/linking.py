"""Find connected components in edge lists and filter DataFrames by ID."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from camtally.llm.tasks import Batches, map_partitions
from camtally.operators.components import component_roots

EDGE_SCHEMA = "high long, low long"
LINKS_PER_TASK = 1_000_000
BROADCAST_IDS = 1_000_000


def find_local_components(
    high: np.ndarray, low: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Map each node in `range(n_nodes)` to the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while len(high):
        np.minimum.at(roots, np.maximum(high, low), np.minimum(high, low))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        high, low = roots[high], roots[low]
        high, low = high[high != low], low[high != low]
    return roots


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its root, the smallest node in its component. Roots get no output row.

    `edges` should be materialized or cached. Each bounded partition is first contracted to star
    graphs locally, which avoids most distributed iterations.
    """

    def contract_partition(batches: Batches) -> Batches:
        if buffered := list(batches):
            table = pa.Table.from_batches(buffered)
            endpoints = np.concatenate([column.to_numpy() for column in table.columns])
            nodes, inverse = np.unique(endpoints, return_inverse=True)
            roots = find_local_components(*inverse.reshape(2, -1), len(nodes))
            yield pa.record_batch({"high": nodes, "low": nodes[roots]})

    partitioned = edges.repartition(edges.count() // LINKS_PER_TASK + 1)
    return component_roots(map_partitions(partitioned, contract_partition, EDGE_SCHEMA))


def filter_by_ids(df: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep rows whose ID is in `ids`, or drop them if `how` is `left_anti`. The join is null-safe.

    `ids` should be materialized or cached. If it has at most `BROADCAST_IDS` rows, it is broadcast
    to avoid shuffling `df`.
    """
    (key,) = ids.columns
    hint = "broadcast" if ids.count() <= BROADCAST_IDS else "shuffle_hash"
    join_condition = col(f"rows.{key}").eqNullSafe(col(f"ids.{key}"))
    return df.alias("rows").join(ids.alias("ids").hint(hint), join_condition, how)
