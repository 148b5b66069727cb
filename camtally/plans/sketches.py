"""Approximations from mergeable sketches, for results too expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from camtally.functions.clock import MICROS_PER_SECOND, week_start
from camtally.functions.detections import event_date, has_valid_event_time, lag_micros
from camtally.model import DETECTION, ITEM, LOCATION, TOP_X
from camtally.operators.bloom import required_blocks, build_filter, probe_filter
from camtally.operators.ranking import RANK, count_rows
from camtally.sources.tables import SnapshotTable

# A frequent-items sketch of this size has a count error below 0.2% of a location's rows.
TRACKED_ITEMS = 1_500
# HyperLogLog with 2^14 registers has a standard error of 0.8%.
HLL_BITS = 14
QUANTILES = {"p50_lag_s": 0.5, "p95_lag_s": 0.95, "p99_lag_s": 0.99}


def estimate_top_items(detections: DataFrame, top_x: int = TOP_X) -> DataFrame:
    """Estimate the top items per location, in fixed memory regardless of item cardinality."""
    top_k = expr(f"approx_top_k({ITEM}, {top_x}, {max(top_x, TRACKED_ITEMS)})")
    sorted_items = sort_array(
        transform("top", lambda x: struct((-x["count"]).alias("negated"), x["item"]))
    )
    return (
        detections.filter(isnotnull(ITEM))
        .groupBy(LOCATION)
        .agg(top_k.alias("top"))
        .select(LOCATION, posexplode(sorted_items).alias("index", "entry"))
        .select(
            LOCATION,
            (col("index") + 1).alias(RANK),
            col("entry.item").alias(ITEM),
            (-col("entry.negated")).alias("estimated_count"),
        )
    )


def estimate_lag_percentiles(feed: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 event lag per location, with a rank error within 0.01%."""
    percentiles = percentile_approx(
        lag_micros() / MICROS_PER_SECOND, list(QUANTILES.values()), 10_000
    )
    return (
        feed.filter(has_valid_event_time())
        .groupBy(LOCATION)
        .agg(count("*").alias("n_rows"), percentiles.alias("estimates"))
        .select(
            LOCATION,
            "n_rows",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def build_daily_sketches(detections: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of ids and items per location and day."""
    return (
        detections.filter(has_valid_event_time())
        .groupBy(event_date(), LOCATION)
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(DETECTION, HLL_BITS).alias("ids"),
            # Hash the items first: the sketch ignores empty strings, which are valid labels.
            hll_sketch_agg(when(isnotnull(ITEM), xxhash64(ITEM)), HLL_BITS).alias(
                "items"
            ),
        )
    )


def estimate_weekly_distinct_counts(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into weekly estimates; a value seen on multiple days counts once."""
    return daily_sketches.groupBy(
        week_start(col("event_date")).alias("week_start"), LOCATION
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        _estimate_union_cardinality("ids").alias("estimated_detections"),
        _estimate_union_cardinality("items").alias("estimated_items"),
    )


class ArchiveBloomFilter:
    """A persisted Bloom filter of the archive's detection ids, using under three bytes per id."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path)

    def build(self, archive: DataFrame) -> None:
        n_blocks = required_blocks(archive.count())
        self.table.overwrite(
            build_filter(archive, DETECTION, n_blocks), notes={"blocks": n_blocks}
        )

    def screen(self, feed: DataFrame) -> DataFrame:
        """Flag each feed id with `maybe_seen`; false means it is definitely not in the archive."""
        delivery_counts = count_rows(
            feed.filter(isnotnull(DETECTION)), [DETECTION], "n_deliveries"
        )
        n_blocks = self.table.notes["blocks"]
        return probe_filter(
            delivery_counts, self.table.read(), DETECTION, n_blocks, "maybe_seen"
        )


def _estimate_union_cardinality(sketch_column: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_column))
