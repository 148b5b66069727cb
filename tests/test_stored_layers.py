"""Tests for jobs that modify stored tables: write scope, failure recovery and idempotency."""

import json
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from camtally.model import (
    DELIVERY,
    DETECTION,
    DETECTION_FIELDS,
    ITEM,
    LOCATION,
    MESSAGE,
    NAME,
    VERSION,
)
from camtally.operators.versions import get_version_timestamps
from camtally.plans.dashboard import refresh_panels
from camtally.plans.layers import Layers, normalize_labels, replay_raw
from camtally.plans.live_dashboard import LiveDashboard
from camtally.plans.locations import LocationHistory, EnrichedDetections
from camtally.plans.merges import CorrectedHourlyCounts, UniqueDetectionTable
from camtally.plans.messages import MessageTables
from camtally.plans.replay import accept_late_and_normalize, replay_layers
from camtally.plans.retention import (
    TieredDetections,
    TieredTable,
    apply_layer_retention,
    purge_raw,
)
from camtally.queries import layers_sql, locations_sql
from camtally.queries.layers import layer_compaction
from camtally.sources.dataset import DataFolder
from tests.compare import (
    assert_matches_sql,
    collect_multiset,
    reset_written_files,
    stop_at,
)
from tests.made_up import (
    APRIL_1,
    SECONDS_PER_DAY,
    epoch_to_datetime,
    make_feed_row,
    create_df,
    make_payload,
)


@pytest.fixture
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


def test_processed_backfill_is_idempotent_and_clustered_by_location(
    spark, data, folder
):
    for _ in range(2):
        table = Layers(spark, folder).backfill_processed(data.feed(), data.locations())
    assert_matches_sql(table.read(), layers_sql.PROCESSED_AS_STORED, data.folder)
    for partition_dir in table.folders():
        assert "/event_date=" in partition_dir
        files = sorted(Path(table.path, partition_dir).glob("*.parquet"))
        location_ids = [
            key
            for path in files
            for key in pq.ParquetFile(path).read()[LOCATION].to_pylist()
        ]
        assert location_ids == sorted(location_ids)


def test_refresh_writes_only_date_partitions_with_new_rows(spark, folder):
    rows = [
        make_feed_row(1, 0, 1, 0),
        make_feed_row(2, SECONDS_PER_DAY, 1, 0),
        make_feed_row(3, SECONDS_PER_DAY, 2, SECONDS_PER_DAY),
    ]
    feed_df = create_df(spark, "detection_feed", rows)
    locations_df = create_df(spark, "locations", [])
    Layers(spark, folder).refresh_enriched(
        feed_df, locations_df, epoch_to_datetime(APRIL_1)
    )
    first_day_dirs = Layers(spark, folder).enriched.folders()
    for _ in range(2):
        Layers(spark, folder).refresh_enriched(
            feed_df, locations_df, epoch_to_datetime(APRIL_1 + SECONDS_PER_DAY)
        )
    enriched_table = Layers(spark, folder).enriched
    assert collect_multiset(enriched_table.read(), DETECTION, "refresh_no") == {
        (1, 1): 1,
        (2, 2): 1,
    }
    assert enriched_table.folders([date(2025, 4, 1)]) == first_day_dirs
    assert enriched_table.notes["read_up_to"] == "2025-04-02T00:00:00+00:00"


def test_raw_purge_and_subsequent_replay_are_idempotent(spark, folder):
    rows = [
        make_feed_row(1, 0, 1, 0, "OLD"),
        make_feed_row(2, 7 * SECONDS_PER_DAY, 1, 0, "COPY"),
    ]
    rows += [make_feed_row(3, SECONDS_PER_DAY, 2, 0, " NÉW ")]
    raw_table = Layers(spark, folder).backfill_raw(
        create_df(spark, "detection_feed", rows)
    )
    replay_raw(raw_table, f"{folder}/derived", lambda df: df)
    (expired_dir,), retained_dirs = raw_table.folders(
        raw_table.dates()[:1]
    ), raw_table.folders(raw_table.dates()[1:])

    assert collect_multiset(purge_raw(raw_table), "age_days", "n_after") == {
        (7, 0): 1,
        (6, 1): 1,
        (0, 1): 1,
    }
    assert collect_multiset(purge_raw(raw_table), "is_purged") == {(False,): 2}
    assert (
        raw_table.folders() == retained_dirs
        and not Path(raw_table.path, expired_dir).exists()
    )
    for _ in range(2):
        derived_table = replay_raw(raw_table, f"{folder}/derived", normalize_labels)
        assert collect_multiset(derived_table.read(), DETECTION, ITEM) == {
            (1, "OLD"): 1,
            (2, "nÉw"): 1,
        }


def test_storage_tiering_moves_rows_exactly_once_after_failure(spark, folder):
    ages = [-1, 29, 30, 364, 365]
    rows = [(1, 1, age, "car", APRIL_1 - age * SECONDS_PER_DAY) for age in ages] + [
        (1, 1, 999, "car", -1)
    ]
    today = date(2025, 4, 1)
    tiers = TieredDetections(spark, folder)
    tiers.add(create_df(spark, "detections", rows))

    def get_ids_by_tier():
        reloaded_tiers = TieredDetections(spark, folder)
        tables = (reloaded_tiers.hot, reloaded_tiers.cold, reloaded_tiers.undated)
        return [
            sorted(row[DETECTION] for row in table.read().collect()) for table in tables
        ]

    tiers.age(today)
    assert get_ids_by_tier() == [[-1, 29], [30, 364], [999]]
    with stop_at(tiers.hot, "publish"):
        tiers.age(today + timedelta(1))
    assert (
        collect_multiset(TieredDetections(spark, folder).read(), DETECTION).total() == 4
    )
    TieredDetections(spark, folder).age(today + timedelta(1))
    assert get_ids_by_tier() == [[-1], [29, 30], [999]]


def test_feed_merge_is_atomic_idempotent_and_does_not_rewrite_valid_rows(
    spark, data, folder
):
    target = UniqueDetectionTable(spark, folder)
    target.load(data.detections())
    rows_before = collect_multiset(target.read())
    valid_dirs = target.table.folders(["valid"])
    with stop_at(target.table, "publish"):
        target.merge(data.feed())
    assert collect_multiset(UniqueDetectionTable(spark, folder).read()) == rows_before
    for _ in range(2):
        target = UniqueDetectionTable(spark, folder)
        target.merge(data.feed())
        assert_matches_sql(target.read(), layers_sql.MERGED_DETECTIONS, data.folder)
    assert set(valid_dirs) <= set(target.table.folders())


def test_late_rows_are_merged_exactly_once_after_failure_and_rerun(spark, data, folder):
    hourly = CorrectedHourlyCounts(spark, folder)
    hourly.load(data.feed())
    with stop_at(hourly.counts, "publish"):
        hourly.merge_late_rows()
    for _ in range(2):
        hourly = CorrectedHourlyCounts(spark, folder)
        hourly.merge_late_rows()
        assert_matches_sql(
            hourly.read(), layers_sql.CORRECTED_HOURLY_COUNTS, data.folder
        )


def test_incremental_loads_count_each_detection_as_either_on_time_or_recovered(
    spark, folder
):
    initial_rows = [make_feed_row(1, 0, 1, 0), make_feed_row(2, 500, 2, 0)]
    all_rows = [
        *initial_rows,
        make_feed_row(3, 600, 2, 600),
        make_feed_row(4, 600, 3, 600),
        make_feed_row(5, 900, 1, 0),
    ]
    for feed_rows in (initial_rows, all_rows):
        hourly = CorrectedHourlyCounts(spark, folder)
        hourly.load(create_df(spark, "detection_feed", feed_rows))
        hourly.merge_late_rows()
    assert collect_multiset(hourly.read(), "n_on_time", "n_recovered") == {(2, 1): 1}


def test_incremental_version_merges_build_full_history(spark, data, folder):
    versions_df = data.location_versions()
    timestamps = get_version_timestamps(versions_df, VERSION)
    for published_at in [*timestamps, timestamps[-1], timestamps[0]]:
        LocationHistory(spark, folder).merge(versions_df, published_at)
    history_df = LocationHistory(spark, folder).table.read()
    assert_matches_sql(history_df, locations_sql.NAME_HISTORY, data.folder)


def test_rollback_restores_location_names_and_rewrites_only_affected_files(
    spark, folder
):
    detections_df = create_df(
        spark, "detections", [(n % 20, 1, 1, "car", 0) for n in range(40)]
    )
    version_rows = [
        (1, epoch_to_datetime(0), 1, "Quay"),
        (2, epoch_to_datetime(9), 1, "Pier"),
        (3, epoch_to_datetime(9), 2, "Mill"),
    ]
    versions_df = create_df(spark, "location_versions", version_rows)
    enriched = EnrichedDetections(spark, folder)
    enriched.load(detections_df, versions_df, epoch_to_datetime(9), files=8)
    files_before = set(enriched.table.files())

    changes_df = enriched.restore(versions_df, epoch_to_datetime(0))
    assert set(collect_multiset(changes_df)) == {
        (1, "Pier", "Quay", 2),
        (2, "Mill", "Unknown", 2),
    }
    assert collect_multiset(
        enriched.table.read(), *DETECTION_FIELDS
    ) == collect_multiset(detections_df)
    assert collect_multiset(enriched.table.read(), NAME) == {
        ("Quay",): 2,
        ("Unknown",): 38,
    }
    assert (
        len(files_before) == 8 and len(files_before - set(enriched.table.files())) <= 2
    )
    assert enriched.restore(versions_df, epoch_to_datetime(0)).isEmpty()
    with pytest.raises(ValueError, match="No version"):
        enriched.restore(versions_df, epoch_to_datetime(5))


def test_dashboard_refresh_overwrites_all_panels(spark, data, folder):
    panels = refresh_panels(data.feed(), data.locations(), folder)
    assert panels.partitions() == ["day", "item", "location", "quality"]
    panels = refresh_panels(data.feed().limit(0), data.locations(), folder)
    assert collect_multiset(panels.read(), "panel", "n_rows") == {("quality", 0): 4}


def test_incremental_refresh_with_tied_timestamps_matches_full_rebuild(spark, tmp_path):
    batches = [
        [make_feed_row(5, 9, 1, 0), make_feed_row(6, 9, 2, 0)],
        [
            make_feed_row(7, 9, 3, 0),
            make_feed_row(4, 9, 1, SECONDS_PER_DAY),
            make_feed_row(8, 2, 4, 0),
            make_feed_row(9, 9, 2, 0),
        ],
    ]
    for rows in batches:
        create_df(spark, "detection_feed", rows).write.mode("append").parquet(
            f"{tmp_path}/feed"
        )
        feed_df = spark.read.parquet(f"{tmp_path}/feed")
        layers = Layers(spark, f"{tmp_path}/layers")
        layers.refresh_enriched(
            feed_df, create_df(spark, "locations", []), epoch_to_datetime(APRIL_1 + 9)
        )
    assert collect_multiset(layers.enriched.read(), DELIVERY) == {
        (n,): 1 for n in (4, 6, 7, 8)
    }
    assert len(set(layers.enriched.notes["files_read"])) == len(
        layers.enriched.notes["files_read"]
    )


def test_compaction_reduces_file_count_without_changing_data(spark, data_dir):
    report_df = layer_compaction(spark, data_dir)
    file_counts = collect_multiset(
        report_df, "table_name", "files_before", "files_after"
    )
    contents_df = report_df.drop("files_before", "files_after")
    assert_matches_sql(contents_df, layers_sql.LAYER_CONTENTS, data_dir)
    assert all(after == 1 for _, _, after in file_counts)
    assert {name for name, before, _ in file_counts if before > 1} == {
        name for name, _, _ in file_counts
    }


def test_replay_recovers_from_failure_and_updates_later_duplicate_flags(spark, folder):
    rows = [
        make_feed_row(1, 0, 1, 0, "Kept"),
        make_feed_row(2, SECONDS_PER_DAY + 500, 2, SECONDS_PER_DAY, " LATE"),
    ]
    rows += [make_feed_row(3, 2 * SECONDS_PER_DAY, 2, 2 * SECONDS_PER_DAY, "Copy")]
    locations_df = create_df(spark, "locations", [])
    replay_date = date(2025, 4, 2)
    layers = Layers(spark, folder).load(
        create_df(spark, "detection_feed", rows), locations_df
    )
    unaffected_dirs = layers.raw.folders(), layers.processed.folders([date(2025, 4, 1)])
    with stop_at(layers.processed, "publish"):
        replay_layers(
            layers, locations_df, accept_late_and_normalize, replay_date, replay_date
        )
    layers.align()
    assert collect_multiset(layers.enriched.read(), ITEM) == {
        ("Kept",): 1,
        ("Copy",): 1,
    }

    for _ in range(2):
        layers = Layers(spark, folder)
        replay_layers(
            layers, locations_df, accept_late_and_normalize, replay_date, replay_date
        )
    duplicate_flags = collect_multiset(layers.processed.read(), ITEM, "is_duplicate")
    assert duplicate_flags == {
        ("Kept", False): 1,
        ("late", False): 1,
        ("Copy", True): 1,
    }
    assert collect_multiset(layers.enriched.read(), ITEM) == {
        ("Kept",): 1,
        ("late",): 1,
    }
    assert layers.late.read().isEmpty()
    assert unaffected_dirs == (
        layers.raw.folders(),
        layers.processed.folders([date(2025, 4, 1)]),
    )


@pytest.mark.parametrize("same_run", [True, False])
def test_retention_deletes_or_reports_expired_files(spark, tmp_path, same_run):
    rows = [
        make_feed_row(1, 0, 1, 0),
        make_feed_row(2, 500, 2, 0),
        make_feed_row(3, 0, None, 0),
    ]
    folder, as_of = str(tmp_path), date(2025, 5, 1)
    Layers(spark, folder).load(
        create_df(spark, "detection_feed", rows), create_df(spark, "locations", [])
    )
    if not same_run:
        reset_written_files()
    tier_counts = collect_multiset(
        apply_layer_retention(spark, folder, as_of), "tier", "n_after"
    )
    assert tier_counts == {("cold", 1): 2, ("expired", 0): 3}

    (report_file,) = tmp_path.glob("unfreed/*.json")
    reported_paths = {
        path for paths in json.loads(report_file.read_text()).values() for path in paths
    }
    remaining_paths = {
        path for path in map(str, tmp_path.glob("*/*/*_date=*")) if "_cold" not in path
    }
    assert reported_paths == remaining_paths and len(reported_paths) == (
        0 if same_run else 5
    )
    assert collect_multiset(apply_layer_retention(spark, folder, as_of), "tier") == {
        ("cold",): 2
    }
    assert TieredTable(Layers(spark, folder).enriched).cold.version == 1


def test_dashboard_reads_only_requested_date_partitions(spark, tmp_path):
    rows = [
        make_feed_row(1, 0, 1, 0),
        make_feed_row(2, SECONDS_PER_DAY + 3, 2, SECONDS_PER_DAY),
        make_feed_row(3, SECONDS_PER_DAY + 4.5, 2, SECONDS_PER_DAY),
    ]
    locations_df = create_df(spark, "locations", [(1, 1, "Quay")])
    layers = Layers(spark, str(tmp_path)).load(
        create_df(spark, "detection_feed", rows), locations_df
    )
    # Deliberately corrupt the out-of-range partitions so that reading them fails the test.
    for path in tmp_path.glob("*/*/*_date=2025-04-01/*.parquet"):
        path.write_bytes(b"unreadable")
    dashboard = LiveDashboard(spark, f"{tmp_path}/dashboard")
    dashboard.refresh(layers, first=date(2025, 4, 2))
    labels = [("hour", "2025-04-02 00"), ("location", "Quay"), ("recent", "Quay")]
    assert collect_multiset(dashboard.panels()) == {
        (*label, 1, 1, 0.5, 4.5): 1 for label in labels
    }
    assert collect_multiset(dashboard.events(), DETECTION, NAME) == {(2, "Quay"): 1}


def test_interrupted_dead_letter_retry_neither_loses_nor_duplicates_messages(
    spark, folder
):
    # The malformed payloads are synthetic test data.
    payloads = [make_payload(), make_payload(detection_oid="7"), "{cut"]
    tables = MessageTables(spark, folder)
    messages = [
        (n, epoch_to_datetime(0), payload) for n, payload in enumerate(payloads)
    ]
    tables.load(create_df(spark, "detection_messages", messages * 2))
    with stop_at(tables.dead_letters, "publish"):
        tables.retry()
    for _ in range(2):
        tables = MessageTables(spark, folder)
        assert collect_multiset(tables.landed.read(), MESSAGE, DETECTION) == {
            (0, 3): 1,
            (1, 7): 1,
        }
        assert collect_multiset(tables.queue(), MESSAGE, "payload") == {(2, "{cut"): 1}
        assert tables.retry()[:2] == (1, 1)
