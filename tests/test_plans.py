"""Tests for the query plan properties that keep jobs fast on large tables."""

import re

import pytest
from pyspark.sql.functions import count, count_distinct, grouping_id, lit

from camtally.operators import cube
from camtally.operators.hot_keys import hot_key_test
from camtally.queries import dashboard, duplicates, locations, monitoring, ranking
from camtally.session import configured
from tests.compare import collect_multiset, get_query_plan


def count_plan_nodes(df, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", get_query_plan(df), re.MULTILINE))


def test_duplicates_are_dropped_before_single_shuffle(spark, awkward_dir):
    deduplicated_df = duplicates.unique_detections(spark, awkward_dir)
    assert count_plan_nodes(deduplicated_df, "Exchange") == 1
    assert "row_number(), 1, Partial" in get_query_plan(deduplicated_df)


def test_ranking_uses_column_pruning_partial_aggregation_and_partial_limit(
    spark, awkward_dir
):
    plan = get_query_plan(ranking.top_items_without_dedup(spark, awkward_dir))
    assert (
        "ReadSchema: struct<geographical_location_oid:bigint,item_name:string>" in plan
    )
    assert "partial_count" in plan and "row_number(), 10, Partial" in plan


def test_enrichment_shuffles_only_lookup_table(spark, awkward_dir):
    enriched_df = locations.enrich_detections(spark, awkward_dir)
    assert (
        count_plan_nodes(enriched_df, "Exchange"),
        count_plan_nodes(enriched_df, "BroadcastHashJoin"),
    ) == (1, 1)


def test_drill_down_pushes_down_end_time_filter(spark, awkward_dir):
    assert "LessThan(timestamp_detected," in get_query_plan(
        dashboard.drill_down_slice(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "query", [dashboard.daily_summary, monitoring.lateness_tradeoff]
)
def test_multi_metric_report_scans_input_once(spark, awkward_dir, query):
    assert count_plan_nodes(query(spark, awkward_dir), "Scan parquet") == 1


@pytest.mark.parametrize(
    "query",
    [
        dashboard.volume_trend,
        locations.enrich_as_of_detection_time,
        monitoring.feed_backlog,
        monitoring.location_day_coverage,
        monitoring.watermark_late_rows,
    ],
)
def test_range_and_grid_queries_avoid_nested_loop_joins(spark, awkward_dir, query):
    assert not re.search(
        "NestedLoop|Cartesian|Python", get_query_plan(query(spark, awkward_dir))
    )


def test_hot_key_threshold_depends_on_shuffle_partitions(spark):
    df = spark.range(3_000_000).selectExpr("IF(id % 100 = 0, -1, id) AS key")
    assert hot_key_test(df, ["key"]) is None
    with configured(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert df.filter(hot_key_test(df, ["key"])).count() == 30_000


def test_cube_shuffle_partitions_scale_with_input_size(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(cube, "TASK_BYTES", 10_000)
    plan = get_query_plan(dashboard.drill_down_cube(spark, sample_dir))
    (num_partitions,) = re.findall(
        r"hashpartitioning\(.*video_camera_oid.*, (\d+)\)", plan
    )
    assert int(num_partitions) > 30


@pytest.mark.parametrize("has_hot_member", [False, True])
def test_cube_counts_match_builtin_cube(spark, monkeypatch, has_hot_member):
    monkeypatch.setattr(
        cube, "hot_key_test", lambda *_: lit(True) if has_hot_member else None
    )
    df = spark.range(2_000).selectExpr(
        "nullif(id % 5, 0) AS a",
        "nullif(id % 7, 0) AS b",
        "nullif(least(id % 97, 40), 3) AS who",
    )
    agg_exprs = grouping_id().alias("bits"), count("*"), count_distinct("who")
    expected_df = df.cube("a", "b").agg(*agg_exprs)
    result_df = cube.cube_counts(df, ["a", "b"], "who", "n_who", df)
    assert collect_multiset(
        result_df, "a", "b", "rolled_up", "n_detections", "n_who"
    ) == collect_multiset(expected_df)
