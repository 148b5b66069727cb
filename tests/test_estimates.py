"""Test sketches against exact results, itemsets against brute force and models on held-out rows."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from camtally.plans import patterns, sketches
from camtally.queries import estimates
from camtally.queries.common_sql import (
    DATED,
    EVENT_DATE,
    IS_DATED,
    LAG_MICROS,
    DEDUPLICATED,
)
from camtally.sources.dataset import DataFolder
from tests.compare import collect_multiset, fetch_sql_rows
from tests.made_up import APRIL_1, SECONDS_PER_DAY

MARCH_31 = APRIL_1 - SECONDS_PER_DAY


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def assert_top_items_within_one_percent(result_df, pairs):
    rows_by_location = group_by_key(
        (row[0], row) for row in result_df.orderBy("item_rank").collect()
    )
    items_by_location = group_by_key(pairs)
    assert set(rows_by_location) == set(items_by_location)
    for location, items in items_by_location.items():
        exact_counts, tolerance, rows = (
            Counter(items),
            len(items) / 100,
            rows_by_location[location],
        )
        assert [row.item_rank for row in rows] == list(range(1, len(rows) + 1)) and len(
            rows
        ) <= 10
        assert rows == sorted(
            rows, key=lambda row: (-row.estimated_count, row.item_name)
        )
        assert all(
            abs(row.estimated_count - exact_counts.pop(row.item_name)) <= tolerance
            for row in rows
        )
        cutoff_count = rows[9].estimated_count if len(rows) == 10 else 0
        assert max(exact_counts.values(), default=0) <= cutoff_count + tolerance


def test_top_item_estimates_are_within_tolerance(spark, data_dir):
    sql = "SELECT geographical_location_oid, item_name FROM detections WHERE item_name IS NOT NULL"
    result_df = estimates.approx_top_items(spark, data_dir)
    assert_top_items_within_one_percent(result_df, fetch_sql_rows(sql, data_dir))


def test_top_item_estimates_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(60_000).selectExpr(
        "1L AS geographical_location_oid",
        "string(IF(id % 3 = 0, int(sqrt(id % 200)), id)) AS item_name",
    )
    assert_top_items_within_one_percent(sketches.estimate_top_items(df), df.collect())


def test_weekly_distinct_counts_are_within_tolerance(spark, data_dir):
    expected = fetch_sql_rows(
        f"""SELECT CAST(date_trunc('week', {EVENT_DATE}) AS DATE), geographical_location_oid,
                   count(*), count(DISTINCT detection_oid), count(DISTINCT item_name)
            FROM detections WHERE {IS_DATED} GROUP BY ALL""",
        data_dir,
    )
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_weekly_uniques(spark, data_dir).collect()
    }
    assert {key: row[0] for key, row in actual.items()} == {
        row[:2]: row[2] for row in expected
    }
    for row in expected:
        for estimate, exact_count in zip(actual[row[:2]][1:], row[3:]):
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_lag_percentiles_are_within_rank_error_bounds(spark, data_dir):
    sql = f"SELECT geographical_location_oid, {LAG_MICROS} FROM detection_feed WHERE {IS_DATED}"
    lags = group_by_key(fetch_sql_rows(sql, data_dir))
    rows = estimates.approx_lag_percentiles(spark, data_dir).collect()
    assert {row[0]: row.n_rows for row in rows} == {
        key: len(values) for key, values in lags.items()
    }
    for location, n, *percentiles in rows:
        assert percentiles == sorted(percentiles)
        for estimate, quantile in zip(percentiles, (0.5, 0.95, 0.99)):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n) + 1, n)
            assert (
                lags[location][min_rank - 1] / 1e6
                <= estimate
                <= lags[location][max_rank - 1] / 1e6
            )


def test_bloom_filter_has_no_false_negatives(spark, data_dir):
    expected = fetch_sql_rows(
        """SELECT detection_oid, count(*), (detection_oid IN (SELECT detection_oid FROM detections))
                  IS TRUE FROM detection_feed WHERE detection_oid IS NOT NULL GROUP BY 1""",
        data_dir,
    )
    actual = sorted(estimates.approx_seen_before(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    confusion = Counter(
        (expected_row[2], row.maybe_seen) for expected_row, row in zip(expected, actual)
    )
    assert set(confusion) <= {(True, True), (False, True), (False, False)}
    assert confusion[False, True] <= 0.01 * confusion[False, False] + 10


def test_bloom_filter_has_low_false_positive_rate(spark, folder):
    bloom_filter = sketches.ArchiveBloomFilter(spark, folder)
    bloom_filter.build(spark.range(200_000).toDF("detection_oid"))
    positives_df = bloom_filter.screen(
        spark.range(400_000).toDF("detection_oid")
    ).filter("maybe_seen")
    assert positives_df.filter("detection_oid < 200000").count() == 200_000
    assert positives_df.count() - 200_000 < 600


def test_frequent_item_sets_match_brute_force(spark, data_dir):
    sql = f"""SELECT item_name, video_camera_oid, timestamp_detected // 60 FROM {DATED}
              WHERE video_camera_oid IS NOT NULL AND item_name IS NOT NULL"""
    occurrences = group_by_key(
        (row[0], row[1:]) for row in fetch_sql_rows(sql, data_dir)
    )
    baskets_by_item = {item: set(baskets) for item, baskets in occurrences.items()}
    all_baskets = set().union(*baskets_by_item.values())
    expected, stack = set(), [((), all_baskets)]
    while stack:
        items, baskets = stack.pop()
        if len(items) > 1:
            expected.add(
                (items, len(items), len(baskets), len(baskets) / len(all_baskets))
            )
        for item, item_baskets in baskets_by_item.items():
            shared_baskets = baskets & item_baskets if (item,) > items[-1:] else ()
            if len(shared_baskets) >= 5 and 1_000 * len(shared_baskets) >= len(
                all_baskets
            ):
                stack.append(((*items, item), shared_baskets))
    actual = estimates.frequent_item_sets(spark, data_dir).collect()
    assert sorted((tuple(row[0]), *row[1:]) for row in actual) == sorted(expected)


def test_clusters_have_correct_distances_and_explain_half_the_variance(
    spark, data_dir, sample_dir
):
    sql = f"""SELECT geographical_location_oid, item_name FROM {DEDUPLICATED}
              WHERE geographical_location_oid IS NOT NULL AND item_name IS NOT NULL"""
    pairs = fetch_sql_rows(sql, data_dir)
    item_counts = Counter(item for _, item in pairs)
    features = sorted(item_counts, key=lambda item: (-item_counts[item], item))[:50]
    items_by_location = {
        location: items
        for location, items in group_by_key(pairs).items()
        if len(items) >= 20
    }
    feature_vectors = {
        location: np.array([items.count(item) / len(items) for item in features])
        for location, items in items_by_location.items()
    }
    rows = estimates.location_mix_clusters(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (key, len(items)) for key, items in items_by_location.items()
    ]
    vectors_by_cluster = group_by_key(
        (row.cluster_id, feature_vectors[row[0]]) for row in rows
    )
    assert set(vectors_by_cluster) <= set(range(8))
    for row in rows:
        centroid = np.mean(vectors_by_cluster[row.cluster_id], axis=0)
        assert row.squared_distance == pytest.approx(
            ((feature_vectors[row[0]] - centroid) ** 2).sum()
        )
    if data_dir == sample_dir:
        total_sum_of_squares = np.var(
            list(feature_vectors.values()), axis=0
        ).sum() * len(feature_vectors)
        assert sum(row.squared_distance for row in rows) <= total_sum_of_squares / 2


def test_forecast_reports_actual_counts_and_beats_seasonal_naive_baseline(
    spark, data_dir, sample_dir
):
    sql = f"""SELECT geographical_location_oid, event_date FROM {DATED}
              WHERE geographical_location_oid IS NOT NULL"""
    counts = Counter(fetch_sql_rows(sql, data_dir))
    active_locations = {
        location
        for location, day in counts
        if date(2025, 3, 3) <= day <= date(2025, 3, 30)
    }
    forecast_dates = [date(2025, 3, 31) + timedelta(days) for days in range(7)]
    rows = estimates.location_volume_forecast(spark, data_dir).collect()
    assert sorted(row[:4] for row in rows) == [
        (location, day, counts[location, day], counts[location, day - timedelta(7)])
        for location in sorted(active_locations)
        for day in forecast_dates
    ]
    assert all(0 <= row.predicted_count < math.inf for row in rows)
    if data_dir == sample_dir:
        total_abs_error = sum(
            abs(row.predicted_count - row.actual_count) for row in rows
        )
        assert total_abs_error <= 0.95 * sum(
            abs(row.naive_count - row.actual_count) for row in rows
        )


def test_predictions_use_training_labels_and_beat_majority_baseline(
    spark, data_dir, sample_dir
):
    sql = f"""SELECT detection_oid, item_name,
                     (item_name IS NOT NULL AND timestamp_detected < {MARCH_31}) IS TRUE
              FROM {DEDUPLICATED}"""
    deduplicated_rows = fetch_sql_rows(sql, data_dir)
    training_counts = Counter(
        item for _, item, is_training in deduplicated_rows if is_training
    )
    rows = estimates.missing_item_prediction(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        row[:2] for row in deduplicated_rows if not row[2]
    )
    assert all(row.predicted_item in training_counts for row in rows)
    if data_dir == sample_dir:
        majority_class = training_counts.most_common(1)[0][0]
        num_correct = sum(row.item_name == row.predicted_item for row in rows)
        assert num_correct >= 1.5 * sum(row.item_name == majority_class for row in rows)


def test_models_have_no_target_leakage(spark, awkward_dir):
    detections_df = DataFolder(spark, awkward_dir).detections()
    cutoff_date = date(2025, 3, 31)
    history_df = detections_df.filter(f"timestamp_detected < {MARCH_31}")
    forecasts = (
        patterns.forecast_volume(df, cutoff_date).drop("actual_count")
        for df in (detections_df, history_df)
    )
    assert collect_multiset(next(forecasts)) == collect_multiset(next(forecasts))

    mask_expr = f"IF(timestamp_detected < {MARCH_31}, item_name, 'hidden') AS item_name"
    masked_df = detections_df.selectExpr("* EXCEPT (item_name)", mask_expr)
    predictions = (
        patterns.predict_items(df, cutoff_date).drop("item_name")
        for df in (detections_df, masked_df)
    )
    assert collect_multiset(next(predictions)) == collect_multiset(next(predictions))
    untrained_predictions_df = patterns.predict_items(
        detections_df.filter("timestamp_detected >= 0"), date(1970, 1, 1)
    )
    assert set(collect_multiset(untrained_predictions_df, "predicted_item")) == {
        (None,)
    }
