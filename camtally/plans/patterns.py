"""Frequent itemset mining, location clustering, volume forecasting and label prediction."""

from __future__ import annotations

import math
from datetime import date, timedelta
from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    date_sub,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    weekday,
    when,
    zeroifnull,
    zip_with,
)

from camtally.functions.clock import day_start_epoch
from camtally.functions.detections import event_date
from camtally.model import CAMERA, DETECTED, DETECTION, ITEM, LOCATION
from camtally.operators.joins import look_up
from camtally.operators.ranking import COUNT, count_rows, most_frequent
from camtally.plans.common import get_dated_detections, deduplicate_detections
from camtally.session import cached
from camtally.sources.workspace import materialize

_ITEM_SET_SCHEMA = (
    "item_set array<string>, set_size int, n_scenes bigint, support double"
)
_CLUSTER_SCHEMA = (
    f"{LOCATION} bigint, {COUNT} bigint, cluster_id int, squared_distance double"
)


def mine_frequent_item_sets(
    detections: DataFrame,
    min_scenes: int = 5,
    min_support: Fraction = Fraction(1, 1_000),
) -> DataFrame:
    """Find sets of two or more items that frequently co-occur in a scene (one camera, one minute).

    FP-growth finds itemsets of any size without enumerating pairs. Infrequent items cannot belong
    to a frequent itemset, so they are filtered out before each scene is collected into a basket.
    """
    scene_keys = [CAMERA, "minute"]
    empty_result = detections.sparkSession.createDataFrame([], _ITEM_SET_SCHEMA)
    scene_items = (
        get_dated_detections(detections)
        .select(CAMERA, expr(f"{DETECTED} div 60").alias("minute"), ITEM)
        .dropna()
    )
    with cached(scene_items):
        n_scenes = scene_items.select(*scene_keys).distinct().count()
        min_count = max(min_scenes, math.ceil(min_support * n_scenes))
        frequent_items = count_rows(scene_items, [ITEM]).filter(col(COUNT) >= min_count)
        baskets = materialize(
            look_up(scene_items, materialize(frequent_items), [ITEM])
            .filter(isnotnull(COUNT))
            .groupBy(*scene_keys)
            .agg(collect_set(ITEM).alias("items"))
            .filter(size("items") > 1)
            .select("items")
        )
    n_baskets = baskets.count()
    if n_baskets < min_count:
        return empty_result
    # FP-growth rounds minSupport * n_baskets up, so subtracting 0.5 yields exactly `min_count`.
    item_sets = (
        FPGrowth(minSupport=(min_count - 0.5) / n_baskets).fit(baskets).freqItemsets
    )
    return item_sets.filter(size("items") > 1).select(
        sort_array("items").alias("item_set"),
        size("items").alias("set_size"),
        col("freq").alias("n_scenes"),
        (col("freq") / n_scenes).alias("support"),
    )


def cluster_locations(
    detections: DataFrame,
    n_clusters: int = 8,
    n_features: int = 50,
    min_rows: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Cluster locations by k-means on their shares of the most frequent items."""
    counts = materialize(
        count_rows(deduplicate_detections(detections), [LOCATION, ITEM]).dropna()
    )
    item_totals = counts.groupBy(ITEM).agg(F.sum(COUNT).alias(COUNT))
    features = [
        row[ITEM] for row in item_totals.orderBy(desc(COUNT), ITEM).take(n_features)
    ]
    feature_counts = map_from_entries(
        collect_list(when(col(ITEM).isin(features), struct(ITEM, COUNT)))
    )
    item_shares = transform(
        lit(features).cast("array<string>"),
        lambda item: zeroifnull(try_element_at("feature_counts", item)) / col(COUNT),
    )
    location_features = materialize(
        counts.groupBy(LOCATION)
        .agg(F.sum(COUNT).alias(COUNT), feature_counts.alias("feature_counts"))
        .filter(col(COUNT) >= min_rows)
        .select(LOCATION, COUNT, item_shares.alias("mix"))
    )
    if location_features.isEmpty():
        return detections.sparkSession.createDataFrame([], _CLUSTER_SCHEMA)

    vectors = location_features.withColumn("features", array_to_vector(col("mix")))
    clustered = (
        KMeans(k=n_clusters, seed=seed, predictionCol="cluster_id")
        .fit(vectors)
        .transform(vectors)
    )
    centroid = expr(
        f"array({', '.join(f'avg(mix[{i}])' for i in range(len(features)))})"
    )
    centroids = clustered.groupBy("cluster_id").agg(centroid.alias("centre"))
    squared_diffs = zip_with("mix", "centre", lambda share, mean: (share - mean) ** 2)
    squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    # Safe to broadcast: there are at most `n_clusters` centroids.
    return clustered.join(broadcast(centroids), "cluster_id").select(
        LOCATION, COUNT, "cluster_id", squared_distance.alias("squared_distance")
    )


def forecast_volume(
    detections: DataFrame, forecast_start: date, history_days: int = 28
) -> DataFrame:
    """Forecast each location's daily count for the week beginning on `forecast_start`.

    The forecast is the location's median weekday or weekend count over the prior `history_days`.
    Medians are robust to spikes and outages, and pooling days reduces noise for the many low-volume
    locations. The actual count and the count a week earlier are included for comparison.
    """
    start = forecast_start - timedelta(history_days)
    end = forecast_start + timedelta(7)
    dated = get_dated_detections(
        detections.filter(col(DETECTED) < day_start_epoch(end))
    )
    daily_counts = count_rows(
        dated.filter(col(DETECTED) >= day_start_epoch(start)), [LOCATION, event_date()]
    )
    series = (
        daily_counts.dropna()
        .groupBy(LOCATION)
        .agg(
            map_from_entries(collect_list(struct("event_date", COUNT))).alias("counts"),
            F.min("event_date").alias("first_seen"),
        )
        .filter(col("first_seen") < forecast_start)
    )

    def get_daily_count(day: Column) -> Column:
        return zeroifnull(try_element_at("counts", day))

    def is_weekend(day: Column) -> Column:
        return weekday(day) >= 5

    target_date = col("forecast_date")
    history = col("past")
    comparable_days = F.filter(
        _date_range(start, forecast_start),
        lambda day: is_weekend(day) == is_weekend(target_date),
    )
    lower_median, upper_median = (
        history[shiftright(size(history) - offset, 1)] for offset in (1, 0)
    )
    return (
        series.withColumn("forecast_date", explode(_date_range(forecast_start, end)))
        .withColumn("past", sort_array(transform(comparable_days, get_daily_count)))
        .select(
            LOCATION,
            target_date,
            get_daily_count(target_date).alias("actual_count"),
            get_daily_count(date_sub(target_date, 7)).alias("naive_count"),
            ((lower_median + upper_median) / 2).alias("predicted_count"),
        )
    )


def predict_items(detections: DataFrame, train_before: date) -> DataFrame:
    """Predict an item for every unique detection outside the training set.

    The training set is the labelled rows before `train_before`. The prediction is the location's
    most frequent item, falling back to the camera's and then to the most frequent item overall.
    """
    is_training = isnotnull(ITEM) & (
        col(DETECTED) < day_start_epoch(train_before)
    ).eqNullSafe(True)
    # Training rows are aggregated into counts; other rows keep their id and so remain separate.
    split_columns = [
        is_training.alias("is_training"),
        when(~is_training, col(DETECTION)).alias("id"),
    ]
    counts = materialize(
        count_rows(
            deduplicate_detections(detections), [LOCATION, CAMERA, ITEM, *split_columns]
        )
    )
    training_counts = counts.filter("is_training")

    def get_most_frequent_item(*keys: str) -> DataFrame:
        totals = (
            training_counts.groupBy(*keys, ITEM).agg(F.sum(COUNT).alias(COUNT)).dropna()
        )
        return totals.groupBy(*keys).agg(
            most_frequent(ITEM).alias("_".join(["usual", *keys]))
        )

    inference_rows = counts.filter("NOT is_training").withColumnRenamed("id", DETECTION)
    for key in (LOCATION, CAMERA):
        inference_rows = look_up(
            inference_rows, materialize(get_most_frequent_item(key)), [key]
        )
    prediction = coalesce(
        f"usual_{LOCATION}", f"usual_{CAMERA}", get_most_frequent_item().scalar()
    )
    return inference_rows.select(DETECTION, ITEM, prediction.alias("predicted_item"))


def _date_range(start: date, end: date) -> Column:
    """Return an array of dates from `start` (inclusive) to `end` (exclusive)."""
    return sequence(lit(start), lit(end - timedelta(1)))
