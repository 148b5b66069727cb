"""Connected components by alternating large-star and small-star steps.

Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond" (SoCC 2014). Long paths shrink geometrically, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from camtally.operators.joins import look_up
from camtally.sources.workspace import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum node of its component.

    Root nodes have no row of their own.
    """
    endpoints = edges.columns
    edges = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges = materialize(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _min_neighbour(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_column)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours.

    Most edges of a large component end up at its root, so this join has a hot key.
    """
    joined = look_up(edges, _min_neighbour(edges, "low"), ["low"])
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        edges.join(_min_neighbour(edges, "high"), "high")
        .select(new_high.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf with a single edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_leaf", "node"))
    node_checks = endpoints.groupBy("node").agg(
        (F.sum("is_leaf") > 0) & (count("*") > 1)
    )
    return node_checks.toDF("node", "is_tangled").filter("is_tangled").isEmpty()
