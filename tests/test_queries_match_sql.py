"""Check every query that has an exact result against its reference SQL."""

import pytest

from camtally.operators import hot_keys, joins
from camtally.queries import (
    dashboard,
    dashboard_sql,
    duplicates,
    duplicates_sql,
    files,
    files_sql,
    layers,
    layers_sql,
    locations,
    locations_sql,
    monitoring,
    monitoring_sql,
    ranking,
    ranking_sql,
    skew,
    skew_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_matches_sql

QUERY_SQL_PAIRS = [
    (ranking.top_items_by_location_job, ranking_sql.TOP_ITEMS),
    (ranking.top_items_skew_aware_job, ranking_sql.TOP_ITEMS),
    (ranking.top_items_csv_job, ranking_sql.TOP_ITEMS_FROM_CSV),
    (ranking.top_items_json_job, ranking_sql.TOP_ITEMS_FROM_JSON),
    (ranking.top_items_quality_gated_job, ranking_sql.TOP_ITEMS_FROM_VALID_ROWS),
    (ranking.top_items_daily_append_job, ranking_sql.DAILY_TOP_ITEMS),
    (ranking.top_items_incremental_job, ranking_sql.TOP_ITEMS_WITH_FEED),
    (ranking.location_item_ranks, ranking_sql.ALL_ITEM_RANKS),
    (ranking.top_items_by_location_camera, ranking_sql.TOP_ITEMS_PER_CAMERA),
    (ranking.top_items_without_dedup, ranking_sql.TOP_ITEMS_WITH_DUPLICATES),
    (ranking.top_locations_per_item, ranking_sql.TOP_LOCATIONS),
    (ranking.weekly_rank_changes, ranking_sql.WEEKLY_RANK_CHANGES),
    (ranking.dedup_rank_impact, ranking_sql.RANK_DISTORTION),
    (files.csv_text_scan, files_sql.CSV_AS_TEXT),
    (files.csv_typed_load, files_sql.CSV_VALIDATION_RESULTS),
    (files.json_schema_discovery, files_sql.JSON_FIELD_TYPES),
    (files.message_dead_letters, files_sql.DEAD_LETTERS),
    (files.dead_letter_retry_job, files_sql.RETRIED_DEAD_LETTERS),
    (files.detections_export_formats, files_sql.EXPORT_SUMMARIES),
    (files.schema_enforced_write, files_sql.REJECTED_ROWS),
    (files.input_quality_check, files_sql.INPUT_RULE_COUNTS),
    (files.output_quality_check, files_sql.OUTPUT_RULE_COUNTS),
    (duplicates.unique_detections, duplicates_sql.UNIQUE_DETECTIONS),
    (duplicates.flag_duplicates, duplicates_sql.FLAGGED_DETECTIONS),
    (duplicates.duplicate_report, duplicates_sql.DUPLICATE_IDS),
    (duplicates.composite_key_duplicates, duplicates_sql.DUPLICATE_SIGHTINGS),
    (duplicates.archive_feed_reconciliation, duplicates_sql.RECONCILIATION),
    (duplicates.camera_overlap_groups, duplicates_sql.CAMERA_GROUPS),
    (skew.location_skew_profile, skew_sql.SKEW_PROFILE),
    (skew.salted_item_counts, skew_sql.ITEM_COUNTS),
    (locations.current_location_names, locations_sql.CURRENT_NAMES),
    (locations.enrich_detections, locations_sql.NAMED_DETECTIONS),
    (locations.enrich_by_sort_merge, locations_sql.NAMED_DETECTIONS),
    (locations.enrich_by_shuffle_hash, locations_sql.NAMED_DETECTIONS),
    (locations.unknown_location_report, locations_sql.UNKNOWN_LOCATIONS),
    (locations.enrich_as_of_detection_time, locations_sql.NAMES_AT_DETECTION_TIME),
    (locations.location_version_merge, locations_sql.NAME_HISTORY),
    (locations.location_rollback, locations_sql.ROLLBACK_CHANGES),
    (dashboard.dashboard_refresh_job, dashboard_sql.PANELS),
    (dashboard.dashboard_from_layers_job, dashboard_sql.PANELS_OF_ON_TIME_ROWS),
    (dashboard.hourly_rollup, dashboard_sql.HOURLY_COUNTS),
    (dashboard.daily_summary, dashboard_sql.DAILY_SUMMARY),
    (dashboard.volume_trend, dashboard_sql.VOLUME_TREND),
    (dashboard.volume_surges, dashboard_sql.VOLUME_SURGES),
    (dashboard.geo_breakdown, dashboard_sql.GEO_BREAKDOWN),
    (dashboard.drill_down_cube, dashboard_sql.CUBE_COUNTS),
    (dashboard.drill_down_slice, dashboard_sql.WEEK_PEDESTRIAN_COUNTS),
    (dashboard.recent_events, dashboard_sql.RECENT_EVENTS),
    (monitoring.event_lag_hourly, monitoring_sql.HOURLY_EVENT_LAG),
    (monitoring.processing_lag_alerts, monitoring_sql.LAG_ALERTS),
    (monitoring.feed_backlog, monitoring_sql.BACKLOG),
    (monitoring.watermark_late_rows, monitoring_sql.ROWS_BEHIND_WATERMARK),
    (monitoring.lateness_tradeoff, monitoring_sql.LATENESS_TRADEOFF),
    (monitoring.camera_quality_scorecard, monitoring_sql.CAMERA_SCORECARD),
    (monitoring.camera_silence_gaps, monitoring_sql.CAMERA_SILENCES),
    (monitoring.location_day_coverage, monitoring_sql.DAY_COVERAGE),
    (layers.processed_layer_load, layers_sql.PROCESSED_TABLE),
    (layers.enriched_layer_refresh, layers_sql.ENRICHED_BY_REFRESH),
    (layers.raw_layer_replay, layers_sql.REPLAYED_TABLE),
    (layers.layers_replay_job, layers_sql.REPLAYED_LAYERS),
    (layers.layers_retention_job, layers_sql.TIERS_BY_RUN),
    (layers.raw_layer_retention, layers_sql.RAW_PURGE),
    (layers.processed_layer_retention, layers_sql.STORAGE_TIERS),
    (layers.archive_feed_merge, layers_sql.MERGED_DETECTIONS),
    (layers.late_arrival_merge, layers_sql.CORRECTED_HOURLY_COUNTS),
    (streams.stream_three_layer_job, streams_sql.ENRICHED_TABLE),
    (streams.stream_bus_to_layers_job, streams_sql.MESSAGE_OUTCOMES),
    (streams.raw_layer_load, streams_sql.RAW_TABLE),
    (streams.stream_message_ingest, files_sql.DECODED_MESSAGES),
    (streams.stream_watermark_dedup, streams_sql.ON_TIME_DETECTIONS),
    (streams.stream_bounded_dedup, streams_sql.ON_TIME_DETECTIONS_BY_HORIZON),
    (streams.stream_enrich_with_reload, streams_sql.NAMES_AT_INGEST_TIME),
    (streams.stream_location_counts, streams_sql.LOCATION_COUNTS),
    (streams.stream_hourly_counts, streams_sql.HOURLY_COUNTS),
    (streams.stream_top_items, streams_sql.TOP_ITEMS),
    (streams.stream_duplicate_rate, streams_sql.DUPLICATE_RATES),
    (streams.stream_restart_exactly_once, streams_sql.DELIVERY_TOTALS),
]


@pytest.mark.parametrize(
    "query, sql", QUERY_SQL_PAIRS, ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS]
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(
    "query",
    [
        ranking.top_items_skew_aware_job,
        ranking.top_items_incremental_job,
        ranking.location_item_ranks,
        ranking.weekly_rank_changes,
        ranking.dedup_rank_impact,
        duplicates.flag_duplicates,
        duplicates.duplicate_report,
        duplicates.composite_key_duplicates,
        duplicates.camera_overlap_groups,
        locations.unknown_location_report,
        locations.enrich_as_of_detection_time,
        dashboard.recent_events,
        layers.processed_layer_load,
        layers.enriched_layer_refresh,
        layers.layers_replay_job,
        layers.archive_feed_merge,
        streams.stream_three_layer_job,
    ],
)
def test_large_input_plan_matches_reference_sql(spark, awkward_dir, monkeypatch, query):
    """Set all size thresholds to zero to disable broadcasts and force salting of hot keys."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_IDS", 0)
    monkeypatch.setattr(hot_keys, "HOT_KEY_ROWS", 0)
    monkeypatch.setattr("camtally.operators.ranking.ONE_TASK_BYTES", 0)
    assert_matches_sql(
        query(spark, awkward_dir), dict(QUERY_SQL_PAIRS)[query], awkward_dir
    )
